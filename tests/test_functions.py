"""Edge-case tests for the column expressions. All values, including the malformed ones, are synthetic."""

from __future__ import annotations

import random
import struct
from datetime import UTC, datetime, timedelta
from functools import reduce

import numpy as np
from pyspark.sql.functions import col, expr

from shoppulse.functions.hashing import decimal_text_hash, register_text_hash
from shoppulse.functions.text import (
    plain_decimal,
    shortest_decimal,
    space_separated,
    parse_unsigned,
    words,
)
from shoppulse.functions.time import utc_day, window_label


def apply(spark, column_fn, values, sql_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {sql_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_space_separated_drops_only_trailing_empty_tokens(spark):
    cases = {
        "": [""],
        "  ": [],
        " a": ["", "a"],
        "a  b  ": ["a", "", "b"],
        "a\tb\t": ["a\tb\t"],
        None: None,
    }
    assert apply(spark, space_separated, cases) == list(cases.values())


def test_words_splits_on_ascii_whitespace_only(spark):
    assert apply(spark, words, [" a\tb\x0bc\fd\r\ne\u00a0f\u3000g\x1f ", " "]) == [
        ["a", "b", "c", "d", "e\u00a0f\u3000g\x1f"],
        [],
    ]


def test_numeric_parsers_return_null_for_malformed_input(spark):
    malformed = ["", " 1", "1\r", "1\n", "+1", "1e3", "１", "NaN", "1.", ".5", None]
    assert (
        apply(
            spark,
            lambda text: parse_unsigned(text, 3),
            ["007", "1234", "-1", *malformed],
        )
        == [7] + [None] * 13
    )
    assert apply(spark, plain_decimal, ["-1.50", *malformed]) == [-1.5] + [None] * 11


def test_shortest_decimal_has_no_exponent_or_redundant_digits(spark):
    cases = {
        65.0: "65.0",
        0.1 + 0.2: "0.30000000000000004",
        -1e-7: "-0.0000001",
        2e23: f"2{'0' * 23}.0",
        None: None,
    }
    assert apply(spark, shortest_decimal, cases, "double") == list(cases.values())


def test_shortest_decimal_matches_numpy_across_double_range(spark):
    rng = random.Random(0)
    numbers = [
        rng.uniform(-9, 9) * 10.0 ** rng.choice([0, 1, rng.randint(-320, 307)])
        for _ in range(3000)
    ]
    numbers += [-0.0, 5e-324, 1e7, 0.001, 1.7976931348623157e308]
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert apply(
        spark, shortest_decimal, [*numbers, float("inf"), float("nan")], "double"
    ) == [*expected, None, None]


def test_time_functions_use_utc_across_dst_transitions_and_before_epoch(spark):
    spring = range(1_710_030_600, 1_710_060_000, 1800)
    autumn = range(1_730_590_200, 1_730_620_000, 1800)
    epoch_seconds = [-1, 0, *spring, *autumn, 9_999_999_999]
    timestamps = [
        datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)
        for seconds in epoch_seconds
    ]
    assert apply(spark, window_label, epoch_seconds, "bigint") == [
        f"{ts:%Y/%m/%d-%H:%M:%S}" for ts in timestamps
    ]
    assert apply(spark, utc_day, epoch_seconds, "bigint") == [
        ts.date() for ts in timestamps
    ]
    assert apply(spark, window_label, [253_402_300_800], "bigint") == [
        "10000/01/01-00:00:00"
    ]


def test_text_hash_uses_utf16_code_units_and_int32_wraparound(spark):
    def reference_hash(text, factor):
        code_units = [
            unit for (unit,) in struct.iter_unpack(">H", text.encode("utf-16-be"))
        ]
        return (
            reduce(lambda h, unit: h * 31 + unit, code_units, 0) * factor + 2**31
        ) % 2**32 - 2**31

    register_text_hash(spark, "scaled_hash", factor=10)
    assert apply(spark, lambda _: expr("scaled_hash(value)"), ["sensor_1", None]) == [
        -263751368,
        None,
    ]
    texts = ["", "\x00a", "炉温", "a🌡b\U0010ffff", "z" * 500]
    for factor in (1, -7, 2**31 - 1, -(2**31)):
        hashes = apply(
            spark, lambda _, factor=factor: expr(f"scaled_hash(value, {factor})"), texts
        )
        assert hashes == [reference_hash(text, factor) for text in texts]


def test_unrolled_id_hash_matches_polynomial_hash_of_decimal_string(spark):
    ids = [0, 7, -7, 10, -100, 10_000_104_996, 10**18, 2**63 - 1, -(2**63)]
    hashes = apply(
        spark,
        lambda _: decimal_text_hash("value", seed=61, bits=29),
        [*ids, None],
        "bigint",
    )
    assert hashes == [
        *(
            reduce(lambda h, char: (h * 61 + ord(char)) % 2**29, str(value), 0)
            for value in ids
        ),
        None,
    ]
