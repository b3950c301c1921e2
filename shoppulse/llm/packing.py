"""Pack tokenised documents into training sequences using three-dimensional vector bin packing.

Each sequence has limits on token count, document count and attention cost. With attention masked
between documents, that cost is the sum of their squared lengths. Packing uses best-fit decreasing:
pieces are assigned longest first to the best-fitting open sequence that satisfies all three limits
(Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for vector bin packing", 2011).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from shoppulse.llm.columns import unique_column_name
from shoppulse.llm.tokenizer import ID_TYPE, Encoding
from shoppulse.llm.workers import prepare_workers
from shoppulse.plans.lineage import stage


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence capacity limits and best-fit scoring settings."""

    tokens: int = 1024
    documents: int = 128
    attention: int | None = None
    """Maximum sum of squared piece lengths. Defaults to ``tokens ** 2``, the cost of one full-length piece."""
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    """Weights for residual token, document and attention capacity, each normalised by its limit."""
    fit: Literal["norm", "dot"] = "norm"
    """Score to minimise: the residual capacity's weighted norm, or its weighted dot product with the piece's demand."""

    def __post_init__(self):
        if min(self.capacity) < 1 or self.fit not in ("norm", "dot"):
            raise ValueError(
                f"limits must be positive and the fit 'norm' or 'dot': {self}"
            )

    @property
    def capacity(self) -> tuple[int, int, int]:
        return (
            self.tokens,
            self.documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        """Maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.capacity[2]))


def split_into_pieces(
    docs: DataFrame, encoding: Encoding, piece_size: int
) -> DataFrame:
    """Tokenise ``docs`` and split each into pieces of ``piece_size`` tokens; the first piece may be shorter.

    Returns only ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document), ``length``
    and ``ids``. A null or empty text yields one piece containing just the end-of-text token.
    """
    encoded = docs.select("doc_id", encoding.ids("text").alias("ids"))
    with_last_index = encoded.withColumn(
        "last", expr(f"octet_length(ids) DIV {ID_TYPE.itemsize} - 1")
    )
    ends = sequence(
        col("last") % piece_size + 1, col("last") + 1, lit(piece_size).cast("bigint")
    )
    pieces = with_last_index.select(
        "doc_id", "ids", posexplode_outer(ends).alias("piece", "end")
    )
    return pieces.withColumn("length", least("end", lit(piece_size))).selectExpr(
        "doc_id",
        "piece",
        "end - length AS start",
        "length",
        f"substring(ids, (end - length) * {ID_TYPE.itemsize} + 1, length * {ID_TYPE.itemsize}) AS ids",
    )


def pack_pieces(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), group_size: int = 8192
) -> DataFrame:
    """Assign each piece of ``length`` tokens a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    Full-length pieces skip the shuffle. The rest are hash-partitioned, independently of document id and
    length, into groups of about ``group_size`` that are packed separately. Each group reflects the corpus's
    length distribution, so efficiency is close to that of a global packing. Ties go to the earlier row
    and the earlier-opened sequence. Raises ``ValueError`` if a length is null or fits no sequence.
    """
    prepare_workers(pieces.sparkSession)
    initial_assignment = {
        "sequence_id": monotonically_increasing_id(),
        "offset": lit(0).cast("bigint"),
    }
    staged = stage(pieces.withColumns(initial_assignment))
    is_full = col("length") == limits.tokens
    is_valid = col("length").between(1, limits.longest_piece)
    n_partial, n_invalid = staged.agg(
        count_if(~is_full), count_if(~is_valid.eqNullSafe(True))
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} pieces don't have a length from 1 to {limits.longest_piece}"
        )

    group_col = unique_column_name(staged, "group")

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.drop_columns(group_col).sort_by(
            [("length", "descending"), ("sequence_id", "ascending")]
        )
        first_pieces, offsets = pack_best_fit(table["length"].to_numpy(), limits)
        assignment = {
            "sequence_id": table["sequence_id"].take(first_pieces),
            "offset": pa.array(offsets),
        }
        return pa.table(
            {name: assignment.get(name, table[name]) for name in table.column_names}
        )

    n_groups = max(math.ceil(n_partial / group_size), 1)
    partial_pieces = staged.filter(~is_full).withColumn(
        group_col, pmod(xxhash64("sequence_id"), lit(n_groups))
    )
    return (
        partial_pieces.groupBy(group_col)
        .applyInArrow(pack_group, staged.schema)
        .unionByName(staged.filter(is_full))
    )


def pack_best_fit(
    lengths: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order. For each, return the index of its sequence's first piece and its own offset."""
    capacity = np.array(limits.capacity, dtype=np.int64)
    weights = np.array(limits.weights) / capacity.astype(float) ** 2
    lengths = lengths.astype(np.int64)
    free_capacity = np.repeat(capacity[:, None], len(lengths), axis=1)
    first_piece_by_seq: list[int] = []
    first_pieces = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    for piece, demand in enumerate(
        np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)
    ):
        candidates = np.flatnonzero(
            free_capacity[0, : len(first_piece_by_seq)] >= demand[0]
        )
        residual = free_capacity[:, candidates] - demand[:, None]
        feasible = residual.min(axis=0) >= 0
        if feasible.any():
            cost = (
                weights @ np.square(residual, dtype=float)
                if limits.fit == "norm"
                else (weights * demand) @ residual
            )
            seq_idx = candidates[np.where(feasible, cost, np.inf).argmin()]
        else:
            seq_idx = len(first_piece_by_seq)
            first_piece_by_seq.append(piece)
        first_pieces[piece], offsets[piece] = (
            first_piece_by_seq[seq_idx],
            capacity[0] - free_capacity[0, seq_idx],
        )
        free_capacity[:, seq_idx] -= demand
    return first_pieces, offsets


def pack_documents(
    docs: DataFrame, encoding: Encoding, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Split ``docs`` with ``split_into_pieces`` and assign each piece a ``sequence_id`` and ``offset``."""
    return pack_pieces(split_into_pieces(docs, encoding, limits.longest_piece), limits)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``: concatenated ``ids``, plus ``doc_ids`` and ``lengths`` in order."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
