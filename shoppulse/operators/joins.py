"""Skew-resistant joins between event logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from shoppulse.operators.ordered import OrderedGroups, latest


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table of any size with one row per key.

    Adaptive query execution (AQE) splits a skewed join partition only when both sides come directly
    from a shuffle. A lookup built by grouping on ``keys`` would reuse its existing partitioning and
    prevent the split, so the rebalance hint reintroduces that shuffle.
    """
    return df.join(lookup_df.hint("rebalance"), list(keys), how)


def join_nearest(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
    *,
    forward: bool,
    tie_break: str | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """As-of join each left row to the nearest right row with the same keys, added as the struct ``partner``.

    For a row at time t, the match is the first right row in ``[t, t + tolerance)`` if ``forward``,
    otherwise the last in ``(t - tolerance, t]``; it is null if there is none. ``tie_break`` must exist
    on both sides and orders right rows with equal times. The two sides are unioned and sorted, and the
    right rows are forward-filled, which avoids generating candidate pairs. See ``OrderedGroups.of``
    for ``like``.
    """
    direction = -1 if forward else 1

    def add_sort_columns(df: DataFrame, side_order: int) -> DataFrame:
        tie_value = lit(0) if tie_break is None else col(tie_break) * direction
        return df.withColumns(
            {
                "_time": col(time_col) * direction,
                "_turn": lit(side_order),
                "_tie": tie_value,
            }
        )

    order_cols = ["_time", "_turn", "_tie"]
    right_struct = struct(
        *(name for name in right_df.columns if name not in keys)
    ).alias("_offer")
    candidates = add_sort_columns(right_df, 0).select(*keys, *order_cols, right_struct)
    unioned = add_sort_columns(left_df, 1).unionByName(
        candidates, allowMissingColumns=True
    )
    groups = OrderedGroups.of(
        unioned,
        keys,
        order_cols,
        like=None if like is None else add_sort_columns(like, 0),
    )
    filled = groups.scan(partner=latest(col("_offer"))).rows.filter("_turn = 1")
    within_tolerance = F.abs(col("partner")[time_col] - col(time_col)) < tolerance
    return filled.select(
        *left_df.columns, when(within_tolerance, col("partner")).alias("partner")
    )
