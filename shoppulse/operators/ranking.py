"""Top-N selection and ranking within groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct, when

from shoppulse.operators.ordered import OrderedGroups, lag, row_number, running_max
from shoppulse.session import shuffle_partitions


@dataclass(frozen=True)
class RankingLists:
    """Multiple ranked lists per key with a shared sort order. A row is shuffled once, even if it is in many lists."""

    includes: Sequence[Column]
    """One membership predicate per list."""
    repeat: Callable[[DataFrame], DataFrame]
    """Explodes each row into one row per list it belongs to."""
    list_no: Column
    """The 0-based list index of an exploded row."""

    def numbered(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        rank_col: str,
    ) -> DataFrame:
        """Return the exploded rows with their list position in ``rank_col``, using one running count per list."""
        counts = {
            f"_count_{i}": row_number(condition)
            for i, condition in enumerate(self.includes)
        }
        # Fix the partition count because a small input can explode into many output rows.
        groups = OrderedGroups.of(
            df, keys, order_cols, tasks=shuffle_partitions(df.sparkSession)
        )
        counted = (
            groups.presorted()
            .scan(**counts)
            .rows.select(*df.columns, array(*counts).alias(rank_col))
        )
        return self.repeat(counted).withColumn(rank_col, col(rank_col)[self.list_no])


def should_limit_before_shuffle(df: DataFrame, n: int | None) -> bool:
    """Return whether ``n`` is small enough for each task to apply a window group limit before the shuffle."""
    return n is not None and n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def get_first_n_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    n: int | None,
    rank_col: str,
    lists: RankingLists | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key (all if None) by ascending ``order_cols``, numbered from 1 in ``rank_col``.

    For a small ``n``, Spark limits every group to ``n`` rows per task before the shuffle, so skewed keys
    cost nothing extra. Above that optimisation's threshold, skewed keys are numbered in slices.
    ``rank_col`` is an int, or a bigint if ``n`` is None. With ``lists``, each list is numbered separately.
    """
    if lists is not None:
        ranked = lists.numbered(df, keys, order_cols, rank_col)
    elif should_limit_before_shuffle(df, n):
        ranked = df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols)),
        )
    else:
        ranked = (
            OrderedGroups.of(df, keys, order_cols).scan(**{rank_col: row_number()}).rows
        )
    return (
        ranked
        if n is None
        else ranked.filter(col(rank_col) <= n).withColumn(
            rank_col, col(rank_col).cast("int")
        )
    )


def get_top_n_rows(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    tie_break: str,
    n: int | None,
    lists: RankingLists | None = None,
) -> DataFrame:
    """Return the top ``n`` rows per key by ``score_col``, with ``rank_no``. Ties sort by ascending ``tie_break``."""
    with_sort_key = df.withColumn("_descending", -col(score_col))
    return get_first_n_rows(
        with_sort_key, keys, ["_descending", tie_break], n, "rank_no", lists
    ).drop("_descending")


def get_last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_cols``, using an aggregate so rows are reduced before the shuffle."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    last_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_cols, *value_cols)).alias("_last")
    )
    return last_rows.select(*keys, "_last.*").select(*df.columns)


def rank_all(
    df: DataFrame, keys: Sequence[str], score_col: str, tie_break: str
) -> DataFrame:
    """Add SQL's RANK as ``rank_no`` and ROW_NUMBER as ``row_no``, by ``score_col`` descending within each key."""
    groups = OrderedGroups.of(
        df.withColumn("_descending", 0 - col(score_col)),
        keys,
        ["_descending", tie_break],
    )
    groups = groups.scan(row_no=row_number(), _before=lag(score_col))
    is_new_rank = ~col("_before")[score_col].eqNullSafe(col(score_col))
    groups = groups.scan(rank_no=running_max(when(is_new_rank, col("row_no"))))
    return groups.rows.select(*df.columns, "rank_no", "row_no")
