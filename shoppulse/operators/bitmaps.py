"""Integer sets stored as sparse bitmaps, with one row per non-zero 64-bit word.

Each word is a plain bigint, so bitmaps are built and merged with ``bit_or`` in a regular hash
aggregate, a single bitmap is distributed across tasks, and empty ranges use no storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    explode,
    expr,
    getbit,
    lit,
    sequence,
    shiftright,
)

WORD_BITS = 64


def to_bitmap(df: DataFrame, keys: Sequence[Column | str], member: Column) -> DataFrame:
    """Aggregate ``member`` values into one bitmap per key. Returns the keys, ``word_no`` and ``bits``."""
    grouped = df.withColumn("_member", member).groupBy(
        *keys, shiftright("_member", 6).alias("word_no")
    )
    return grouped.agg(
        expr("bit_or(shiftleft(1L, CAST(_member & 63 AS INT)))").alias("bits")
    )


def union() -> Column:
    """Return an aggregate expression that merges all versions of a word by bitwise OR of ``bits``."""
    return bit_or("bits").alias("bits")


def subtract_bitmap(
    bitmap: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Remove the members of ``other`` from ``bitmap``. ``other`` may contain multiple versions of a word."""
    masks = other.groupBy(*keys, "word_no").agg(bit_or("bits").alias("_taken"))
    difference = bitmap.join(masks, [*keys, "word_no"], "left").withColumn(
        "bits", expr("bits & ~coalesce(_taken, 0L)")
    )
    return difference.filter("bits != 0").drop("_taken")


def filter_in_bitmap(
    df: DataFrame, bitmap: DataFrame, keys: Sequence[str], member: Column
) -> DataFrame:
    """Return the rows whose ``member`` is set in the bitmap for their ``keys``."""
    return (
        _join_bitmap_words(df, bitmap, keys, member)
        .filter(contains(col("bits"), member))
        .select(*df.columns)
    )


def filter_not_in_bitmap(
    df: DataFrame, bitmap: DataFrame, keys: Sequence[str], member: Column
) -> DataFrame:
    """Return the rows whose ``member`` is not set in the bitmap for their ``keys``."""
    return (
        _join_bitmap_words(df, bitmap, keys, member, "left")
        .filter(~contains(col("bits"), member))
        .select(*df.columns)
    )


def _join_bitmap_words(
    df: DataFrame, bitmap: DataFrame, keys: Sequence[str], member: Column, how="inner"
) -> DataFrame:
    return df.withColumn("word_no", shiftright(member, 6)).join(
        bitmap, [*keys, "word_no"], how
    )


def count_set_bits() -> Column:
    """Return an aggregate expression for the cardinality of each group's bitmap."""
    return F.sum(bit_count("bits"))


def explode_members(bitmap: DataFrame, output_col: str) -> DataFrame:
    """Explode each word into one row per set bit in ``bits``, with the member value in ``output_col``."""
    positions = bitmap.withColumn("_bit", explode(sequence(lit(0), lit(63))))
    set_bits = positions.filter("getbit(bits, _bit) = 1")
    return set_bits.withColumn(output_col, expr("shiftleft(word_no, 6) | _bit")).drop(
        "_bit"
    )


def contains(word: Column, member: Column) -> Column:
    """Check whether ``member`` is set in ``word``, which must be the word covering it. A null word counts as empty."""
    return getbit(word, member.bitwiseAND(63).cast("int")).eqNullSafe(1)
