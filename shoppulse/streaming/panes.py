"""Sliding window state, stored as panes (partial aggregates) so that late rows can update their windows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from shoppulse.operators.joins import join_lookup
from shoppulse.operators.sliding import SlidingWindows
from shoppulse.plans.pruning import build_range_filter
from shoppulse.sinks.tables import KeyedTable
from shoppulse.streaming.job import Batch, StreamJob


class PaneStore:
    """Stores a job's panes. ``keys`` maps key columns to SQL types, and ``agg_expr`` merges the ``value`` column."""

    def __init__(
        self,
        job: StreamJob,
        windows: SlidingWindows,
        keys: Mapping[str, str],
        value: str,
        agg_expr: Column,
    ):
        keys = {"first_end": "bigint", "last_end": "bigint", **keys}
        schema = ", ".join(
            [*(f"{name} {sql_type}" for name, sql_type in keys.items()), value]
        )
        self._table = KeyedTable(job.state / "panes", schema, list(keys))
        self._windows = windows
        self._merged = agg_expr

    @classmethod
    def of_counts(
        cls, job: StreamJob, windows: SlidingWindows, **keys: str
    ) -> PaneStore:
        """Create a store for the counts returned by ``windows.panes``."""
        return cls(job, windows, keys, "cnt bigint", F.sum("cnt").alias("cnt"))

    def add(self, batch: Batch, panes_df: DataFrame) -> None:
        self._table.merge(panes_df, batch.number, self._merged)

    def touched_by(self, batch: Batch, keys: Sequence[str] = ()) -> DataFrame:
        """Return the stored panes, restricted to the windows that the batch updated for the same ``keys``.

        Only those windows can have changed, so a row that is hours late costs no more than an on-time row.
        """
        batch_panes_df = self._table.read_commit(batch.number)
        if not self._table.commits(before=batch.number):
            return batch_panes_df
        windows = self._windows
        affected_df = windows.covered(batch_panes_df, keys)
        spans_df = affected_df.select(
            *keys, explode(array("span", col("span") - windows.size)).alias("span")
        )
        in_range = build_range_filter(spans_df, "span", "first_end", width=windows.size)

        def prune_panes(panes_df: DataFrame) -> DataFrame:
            candidates_df = panes_df.filter(in_range).withColumn("span", windows.span())
            return join_lookup(
                candidates_df, spans_df.distinct(), ["span", *keys], "left_semi"
            ).drop("span")

        return windows.within(
            self._table.read(batch.number + 1, prune_panes), affected_df, keys
        )
