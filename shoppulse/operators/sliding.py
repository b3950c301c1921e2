"""Counts, rankings and distinct counts over sliding event-time windows.

Spark's ``window()`` duplicates each row into all of its windows: 3,600 copies for a one-hour window
with a one-second slide. This module avoids that duplication:

1. Rows are pre-aggregated into *panes*: ``cnt`` rows of a key that all belong to the windows ending
   from ``first_end`` to ``last_end``.
2. Each pane emits a positive delta when it enters the window and a negative delta when it expires.
   A running sum of the deltas gives *runs*, ranges of consecutive windows with a constant total.
3. Runs are exploded into one row per window, which is the size of the result.

The running sum restarts in every *block* of a few hundred windows, or of one window length if that is
larger, so no group grows with the data. A pane is shuffled once, or twice if it overlaps two blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from shoppulse.functions.time import floor_to
from shoppulse.operators.joins import join_lookup
from shoppulse.operators.ranking import (
    RankingLists,
    get_top_n_rows,
    should_limit_before_shuffle,
)
from shoppulse.plans.lineage import materialize
from shoppulse.session import shuffle_partitions

GRID_WINDOWS = 12
BLOCK_WINDOWS = 32 * GRID_WINDOWS


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows ``[end - size, end)`` for every ``end`` that is a multiple of ``slide``.

    ``size``, ``slide`` and the output column ``window_end`` use the unit of the time column. Empty
    windows produce no output.
    """

    size: int
    slide: int

    def __post_init__(self):
        if self.slide <= 0 or self.size <= 0 or self.size % self.slide:
            raise ValueError(
                f"the size {self.size} must be a positive multiple of the slide {self.slide}"
            )

    def first_end_after(self, time: int) -> int:
        """Return the end of the first window that contains ``time``."""
        return (time // self.slide + 1) * self.slide

    def assign(self, rows: DataFrame, time: Column | str) -> DataFrame:
        """Add ``first_end`` and ``last_end``, the ends of the first and last windows that contain each row."""
        start = floor_to(time, self.slide)
        return rows.withColumns(
            {"first_end": start + self.slide, "last_end": start + self.size}
        )

    def panes(
        self, rows: DataFrame, time: Column | str, keys: Sequence[str]
    ) -> DataFrame:
        """Count rows per key and slide interval, returning ``first_end``, ``last_end``, the keys and ``cnt``."""
        return (
            self.assign(rows, time)
            .groupBy("first_end", "last_end", *keys)
            .agg(count("*").alias("cnt"))
        )

    def from_window(self, panes: DataFrame, end: Column) -> DataFrame:
        """Restrict ``panes`` to windows that end at or after ``end``."""
        return panes.withColumn("first_end", greatest("first_end", end)).filter(
            "first_end <= last_end"
        )

    def before_window(self, panes: DataFrame, end: Column) -> DataFrame:
        """Restrict ``panes`` to windows before the one that ends at ``end``."""
        return panes.withColumn("last_end", least("last_end", end - self.slide)).filter(
            "first_end <= last_end"
        )

    def covered(self, panes: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the windows covered by each key's ``panes``, as one row per key and ``span``.

        Within a span, these are the windows up to ``stays_until``, after which the previous span's last
        pane expires, and those from ``enters`` onwards, when the first new pane enters. Either may be null.
        """
        bounds = panes.withColumn("span", self.span()).selectExpr(
            *(f"`{name}`" for name in keys),
            f"stack(2, span, first_end, NULL, span + {self.size}, NULL, last_end) AS (span, enters, stays_until)",
        )
        return bounds.groupBy("span", *keys).agg(
            F.min("enters").alias("enters"), F.max("stays_until").alias("stays_until")
        )

    def within(
        self, panes: DataFrame, coverage: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Restrict ``panes`` to the windows listed for their ``keys`` in ``coverage``, the output of ``covered``."""
        spans = panes.withColumn(
            "span", explode(array(self.span(), self.span() + self.size))
        )
        intervals = join_lookup(spans, coverage, ["span", *keys]).selectExpr(
            *(f"`{name}`" for name in panes.columns),
            f"""stack(2,
                span, stays_until,
                greatest(enters, stays_until + {self.slide}), IF(enters IS NULL, NULL, span + {self.size - self.slide})
            ) AS (_from, _to)""",
        )
        clipped = {
            "first_end": greatest("first_end", "_from"),
            "last_end": least("last_end", "_to"),
        }
        return (
            intervals.withColumns(clipped)
            .filter("_to IS NOT NULL AND first_end <= last_end")
            .drop("_from", "_to")
        )

    def expand(self, intervals: DataFrame) -> DataFrame:
        """Explode each interval into one row per ``window_end`` from ``first_end`` to ``last_end``."""
        window_ends = sequence("first_end", "last_end", lit(self.slide).cast("bigint"))
        return intervals.withColumn("window_end", explode(window_ends)).drop(
            "first_end", "last_end"
        )

    def counts(
        self, panes: DataFrame, keys: Sequence[str], sum_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Sum ``cnt`` and each additional pane column in ``sum_cols`` per window and key."""
        return self.expand(self._runs(panes, keys, ["cnt", *sum_cols])).select(
            "window_end", *keys, "cnt", *sum_cols
        )

    def top(
        self, panes: DataFrame, item_col: str, n: int | None, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Return the ``n`` most frequent items (all if None) per window and ``keys``, with ``rank_no`` and ``cnt``.

        Ties sort by ascending ``item_col``.
        """
        use_local_top_n = bool(keys) and should_limit_before_shuffle(panes, n)
        runs = self._runs(panes, [item_col, *keys], ["cnt"], with_task=use_local_top_n)
        if n is None:
            # A segment's count is constant across its windows, so one sort per grid cell ranks every window in it.
            segments = materialize(self._pieces(runs))
            ranked = get_top_n_rows(
                segments, ["_cell", *keys], "cnt", item_col, n, self._cell_windows()
            )
        elif use_local_top_n:
            # With many groups, few segments in a task cover the same windows, so Spark's group limit prunes little.
            # Compute a local top-N in each task instead; one shuffle by cell then serves both subsequent rankings.
            cell_keys = ["_cell", *keys]
            local_top_n = self._leaders(
                self._pieces(runs), item_col, n, [*cell_keys, "_task"]
            ).drop("_task")
            shuffled = local_top_n.repartition(
                shuffle_partitions(panes.sparkSession), *cell_keys
            )
            candidates = self._contenders(shuffled, item_col, n, cell_keys)
            ranked = get_top_n_rows(
                self.expand(candidates), ["window_end", *cell_keys], "cnt", item_col, n
            )
        else:
            candidates = self._contenders(runs, item_col, n, keys)
            ranked = get_top_n_rows(
                self.expand(candidates), ["window_end", *keys], "cnt", item_col, n
            )
        return ranked.select("window_end", *keys, "rank_no", item_col, "cnt")

    def distinct_counts(
        self, rows: DataFrame, time: Column | str, value_col: str
    ) -> DataFrame:
        """Return the exact distinct count of ``value_col`` per window as ``cnt``.

        Within a span, a value is present until its last row from the previous span expires, and again
        once its first new row enters. Only those two bounds are kept for each value.
        """
        coverage = self.covered(
            self.assign(rows.filter(col(value_col).isNotNull()), time), [value_col]
        )
        counts = coverage.groupBy("span", "enters", "stays_until").agg(
            count("*").alias("cnt")
        )
        span_bounds = {
            "first_end": col("span"),
            "last_end": col("span") + (self.size - self.slide),
        }
        active = self.expand(counts.withColumns(span_bounds)).filter(
            "window_end >= enters OR window_end <= stays_until"
        )
        return active.groupBy("window_end").agg(F.sum("cnt").alias("cnt"))

    def span(self) -> Column:
        """Return the first window end of the span (an aligned interval of length ``size``) in which a pane enters."""
        return floor_to("first_end", self.size)

    def _runs(
        self,
        panes: DataFrame,
        keys: Sequence[str],
        sum_cols: Sequence[str],
        with_task: bool = False,
    ) -> DataFrame:
        """Return the keys, ``first_end``, ``last_end`` and totals of each non-empty run.

        ``with_task`` adds ``_task``, the run's partition ID. Grouping by it requires no extra shuffle.
        """
        block_size = max(self.size, BLOCK_WINDOWS * self.slide)
        # Nearly all panes have the same length, so the length compresses far better than last_end.
        blocks = self._cut(panes, block_size, "_block").select(
            *keys,
            *sum_cols,
            "_block",
            expr(f"last_end - first_end + {self.slide} AS _length"),
            "first_end",
        )
        delta_expr = expr(
            "stack(2, first_end, 1, first_end + _length, -1) AS (first_end, _sign)"
        )
        # Fix the partition count because a small set of panes can explode into many output rows.
        num_partitions = shuffle_partitions(panes.sparkSession)
        if with_task:
            # All panes expire by the end of their block, so a key's blocks in one partition can share a running sum.
            blocks = blocks.withColumn(
                "_task", pmod(F.hash(*keys, "_block"), num_partitions)
            )
            keys = group_cols = [*keys, "_task"]
            deltas = blocks.repartitionById(num_partitions, "_task").select(
                *group_cols, *sum_cols, delta_expr
            )
        else:
            group_cols = [*keys, "_block"]
            deltas = blocks.repartition(num_partitions, *group_cols).select(
                *group_cols, *sum_cols, delta_expr
            )
            deltas = deltas.filter(f"first_end < _block + {block_size}")
        window = Window.partitionBy(*group_cols).orderBy("first_end")
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        next_change = coalesce(
            lead("first_end").over(window),
            floor_to("first_end", block_size) + block_size,
        )
        totals = [
            F.sum(col(name) * col("_sign")).over(running_window).alias(name)
            for name in sum_cols
        ]
        runs = deltas.select(
            *keys, "first_end", (next_change - self.slide).alias("last_end"), *totals
        )
        return runs.filter("first_end <= last_end AND cnt > 0")

    def _cut(self, intervals: DataFrame, length: int, start_col: str) -> DataFrame:
        """Split ``intervals`` at multiples of ``length``; ``start_col`` is the multiple at or before each segment."""
        starts = sequence(
            floor_to("first_end", length), "last_end", lit(length).cast("bigint")
        )
        clipped = {
            "first_end": greatest("first_end", start_col),
            "last_end": least("last_end", col(start_col) + (length - self.slide)),
        }
        return intervals.withColumn(start_col, explode(starts)).withColumns(clipped)

    def _pieces(self, runs: DataFrame) -> DataFrame:
        """Split runs into segments on a fixed grid; ``_cell`` is the first window end of a segment's grid cell."""
        return self._cut(runs, GRID_WINDOWS * self.slide, "_cell")

    def _cell_windows(self) -> RankingLists:
        """Return one ranking list per window of a grid cell, containing the segments that cover that window."""
        ends = (col("_cell") + i * self.slide for i in range(GRID_WINDOWS))
        window_no = expr(f"int((window_end - _cell) div {self.slide})")
        return RankingLists(
            [end.between(col("first_end"), col("last_end")) for end in ends],
            self.expand,
            window_no,
        )

    def _contenders(
        self, runs: DataFrame, item_col: str, n: int, keys: Sequence[str]
    ) -> DataFrame:
        """Split runs into segments on a fixed grid and keep the top ``n`` among those covering the same windows.

        The rest cannot reach the top ``n`` in any of their windows. A grid cell has a bounded number of
        distinct window ranges, so the row count left to expand no longer depends on the number of items.
        """
        # Encode both bounds in one number, which sorts faster than two columns.
        range_key = expr(f"first_end * {GRID_WINDOWS} + (last_end - first_end)")
        segments = self._cut(runs, GRID_WINDOWS * self.slide, "_start").withColumn(
            "_piece", range_key
        )
        return get_top_n_rows(segments, ["_piece", *keys], "cnt", item_col, n).select(
            *runs.columns
        )

    def _leaders(
        self, segments: DataFrame, item_col: str, n: int, keys: Sequence[str]
    ) -> DataFrame:
        """Return the segments that rank in the top ``n`` for their ``keys`` in at least one window."""
        order_cols = [desc("cnt"), item_col]
        running_window = (
            Window.partitionBy(*keys)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        ranks = [
            when(in_window, count_if(in_window).over(running_window))
            for in_window in self._cell_windows().includes
        ]
        # Sort first so that the sort doesn't include an extra column per window.
        ranked = segments.sortWithinPartitions(*keys, *order_cols).withColumn(
            "_best_place", least(*ranks)
        )
        return ranked.filter(col("_best_place") <= n).drop("_best_place")
