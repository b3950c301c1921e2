"""Small test corpora. All texts, including the low-quality and toxic ones, are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = [
    "an",
    "be",
    "co",
    "dü",
    "el",
    "fa",
    "gi",
    "ho",
    "in",
    "ju",
    "ké",
    "lo",
    "mi",
    "no",
    "or",
    "pa",
]

# Names that the operators use for temporary columns. Input columns with these names must pass through unchanged.
PASSTHROUGH_COLUMNS = "row found digest key Class identity node group turn arrival place stratum cutoffs scores address".split()


def generate_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def reference_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


# Nulls, empty and wordless texts, a very long text and word, a duplicate row, a duplicate id and min/max bigint ids.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "!!! ### ..."),
    (5, generate_text("long", 60_000)),
    (6, "x" * 30_000),
    (7, generate_text("twice", 40)),
    (7, generate_text("twice", 40)),
    (7, generate_text("same id", 40)),
    (None, generate_text("no id", 40)),
    (
        -(2**63),
        "Ünï\x00code 🌡\xa0wide\u2003 \u2028 spaces  and <|endoftext|> it's\r\n\n \nover ",
    ),
    (2**63 - 1, "one"),
]


def create_df(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    arrow_types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    arrow_schema = pa.schema(
        [
            (name, arrow_types[sql_type])
            for name, sql_type in map(str.split, schema.split(","))
        ]
    )
    columns = [
        pa.array([row[i] for row in rows], field.type)
        for i, field in enumerate(arrow_schema)
    ]
    return spark.createDataFrame(pa.table(columns, schema=arrow_schema)).coalesce(3)


def with_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add ``PASSTHROUGH_COLUMNS`` and stale ``output_columns``, each filled with its own column name."""
    return df.withColumns(
        {name: lit(name) for name in (*PASSTHROUGH_COLUMNS, *output_columns)}
    )


def assert_passthrough_columns_unchanged(rows: Sequence) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in PASSTHROUGH_COLUMNS
    )
    assert len({name.lower() for name in rows[0].__fields__}) == len(rows[0])
