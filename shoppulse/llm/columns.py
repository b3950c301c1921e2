"""Helpers for collision-free temporary column names and hash-based sampling."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftrightunsigned


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(hash_col, 12) + 0.5) / float(1 << 52)


def bounded_sample(df: DataFrame, hash_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the smallest unsigned values of the unique hash column ``hash_col``.

    Rows are prefiltered by a hash threshold, so the size of the sort doesn't grow with the input.
    """
    sample_key = hash_to_unit_interval(col(hash_col))
    fraction = (max_rows + 6 * math.sqrt(max_rows) + 20) / max(df.count(), 1)
    return df.filter(sample_key < fraction).orderBy(sample_key).limit(max_rows)
