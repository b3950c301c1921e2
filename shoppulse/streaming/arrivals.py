"""Stateful per-key operations that process rows in arrival order across micro-batches.

Each key's state row is prepended to its new rows, and the batch is scanned like any other table.
This spreads a hot key across many tasks, which a per-key callback cannot do.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from shoppulse.operators.joins import join_lookup
from shoppulse.operators.ordered import OrderedGroups, lag, running_sum
from shoppulse.operators.ranking import get_first_n_rows, get_last_row_per_key
from shoppulse.plans.lineage import cached
from shoppulse.sinks.tables import KeyedTable


def with_running_count(
    rows: DataFrame, totals: KeyedTable, number: int, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Add ``cnt``, the running row count per key, and write the updated ``totals`` as commit ``number``.

    ``totals`` stores the key columns and ``cnt``.
    """
    weighted_df = rows.withColumn("cnt", lit(1).cast("bigint"))
    weighted_df = weighted_df.unionByName(
        totals.lookup(rows, before=number), allowMissingColumns=True
    )
    totals.upsert(
        weighted_df.groupBy(*totals.keys).agg(F.sum("cnt").alias("cnt")), number
    )
    # Stored totals have null ordering columns, so they sort first and seed the running sum.
    counted_df = (
        OrderedGroups.of(weighted_df, totals.keys, order, like=rows)
        .scan(_so_far=running_sum(col("cnt")))
        .rows
    )
    return counted_df.filter(col(order[0]).isNotNull()).select(
        *rows.columns, col("_so_far").alias("cnt")
    )


@contextmanager
def first_arrivals(
    rows: DataFrame, totals: KeyedTable, number: int, n: int
) -> Iterator[DataFrame]:
    """Like ``with_running_count``, but yield only each key's first ``n`` rows, pruning extra rows before the shuffle.

    The result stays cached until the ``with`` block exits.
    """
    state_df = totals.lookup(rows, before=number).withColumnRenamed("cnt", "_earlier")
    ranked_df = join_lookup(
        get_first_n_rows(rows, totals.keys, ["seq"], n, "_place"),
        state_df,
        totals.keys,
        "left",
    )
    counted_df = ranked_df.select(
        *rows.columns, expr("coalesce(_earlier, 0) + _place AS cnt")
    )
    with cached(counted_df.filter(col("cnt") <= n)) as first_n_df:
        totals.upsert(
            first_n_df.groupBy(*totals.keys).agg(F.max("cnt").alias("cnt")), number
        )
        yield first_n_df


def with_previous_row(
    rows: DataFrame, state_table: KeyedTable, number: int
) -> DataFrame:
    """Add ``before``, a struct of the key's previous row by ``seq``, and upsert the latest rows into ``state_table``.

    ``state_table`` has the same columns as ``rows``.
    """
    keys = state_table.keys
    state_df = state_table.lookup(rows, before=number)
    state_table.upsert(get_last_row_per_key(rows, keys, ["seq"]), number)
    combined_df = rows.withColumn("_is_new", lit(True)).unionByName(
        state_df, allowMissingColumns=True
    )
    prev_row = lag(*(name for name in rows.columns if name not in keys))
    return (
        OrderedGroups.of(combined_df, keys, ["seq"], like=rows)
        .scan(before=prev_row)
        .rows.filter("_is_new")
        .drop("_is_new")
    )


def filter_unseen_keys(
    rows: DataFrame, seen_keys: KeyedTable, number: int
) -> DataFrame:
    """Deduplicate against earlier batches and commit the new keys to ``seen_keys``. ``rows`` must be unique by key."""
    unseen_df = rows.join(
        seen_keys.lookup(rows, before=number), seen_keys.keys, "left_anti"
    )
    seen_keys.upsert(unseen_df, number)
    return unseen_df
