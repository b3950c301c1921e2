"""Pruning predicates that let a scan skip files a downstream join cannot match."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, log
from pyspark.sql.types import IntegralType


def build_range_filter(
    df: DataFrame, source_col: str, target_col: str | None = None, width: int = 0
) -> Column:
    """Build a predicate on ``target_col`` from a few ranges that cover every ``source_col`` value in ``df``.

    Each upper bound is extended by ``width``. Integers are bucketed by the order of magnitude of their
    distance from the maximum, which gives at most 22 ranges. A single very late row therefore adds its
    own range instead of pulling in everything in between.
    """
    dtype = df.schema[source_col].dataType
    bucket = lit(0)
    if isinstance(dtype, IntegralType):
        bucket = floor(
            log(
                8.0,
                df.agg(F.max(source_col)).scalar().cast("double") - col(source_col) + 1,
            )
        )
    # Collect the bounds as strings, since Python dates cannot go beyond the year 9999.
    bound_exprs = F.min(source_col).cast("string"), (
        F.max(source_col) + width if width else F.max(source_col)
    ).cast("string")
    bounds = (
        df.select(source_col, bucket.alias("_band"))
        .groupBy("_band")
        .agg(*bound_exprs)
        .collect()
    )
    predicates = (
        col(target_col or source_col).between(
            lit(low).cast(dtype), lit(high).cast(dtype)
        )
        for _, low, high in bounds
    )
    return reduce(lambda left, right: left | right, predicates, lit(False))


def build_bucket_filter(df: DataFrame, bucket: Column, target_col: str) -> Column:
    """Build an IN predicate on ``target_col`` from the ``bucket`` values in ``df``: low-cardinality integers."""
    bucket_ids = sorted(
        bucket_id for (bucket_id,) in df.select(bucket).distinct().collect()
    )
    return (
        expr(f"{target_col} IN ({', '.join(map(str, bucket_ids))})")
        if bucket_ids
        else lit(False)
    )
