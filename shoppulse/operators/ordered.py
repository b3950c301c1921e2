"""Skew-resistant window functions over the ordered rows of each key.

``Window.partitionBy(key)`` sorts all rows of a key in one task, which becomes a straggler when a
crawler or a stop word accounts for a large share of a log. ``OrderedGroups`` samples the input and
range-partitions only these skewed keys into slices of roughly equal size. The window runs per key and
slice. State carried over from earlier slices (a count, a maximum, the last row) comes from a summary
with one row per slice. Sampling only determines the slice boundaries, so results are always exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    greatest,
    inline,
    last,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    try_element_at,
    when,
)

from shoppulse.operators.slices import SliceBoundaries
from shoppulse.session import shuffle_partitions

_SLICE = "_slice"
_IS_HEAVY = "_is_heavy"


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation over preceding rows, decomposed so that it can be computed across slices."""

    within_slice: Callable[[WindowSpec], Column]
    """Computes the value within a slice, ignoring earlier slices."""
    summary: Callable[[Column], Column]
    """Aggregates a slice into a summary; its argument is the row's sort key."""
    carry: Callable[[Column], Column]
    """Aggregates the summaries of all preceding slices, in order."""
    combine: Callable[[Column, Column], Column]
    """Computes the final value from the slice-local value and the carry, which is null in a key's first slice."""


def _so_far(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _null_safe_add(value: Column, carry: Column) -> Column:
    return coalesce(value + carry, value, carry)


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the sum of ``value`` up to and including the current row."""
    return WindowMeasure(
        lambda window: F.sum(value).over(_so_far(window)),
        lambda _: F.sum(value),
        F.sum,
        _null_safe_add,
    )


def row_number(condition: Column | None = None) -> WindowMeasure:
    """Return a measure for the 1-based bigint row number per key, counting only rows matching ``condition`` if set."""
    return running_sum(lit(1) if condition is None else condition.cast("int"))


def running_max(value: Column) -> WindowMeasure:
    """Return a measure for the maximum of ``value`` up to and including the current row."""
    return WindowMeasure(
        lambda window: F.max(value).over(_so_far(window)),
        lambda _: F.max(value),
        F.max,
        greatest,
    )


def running_min(value: Column) -> WindowMeasure:
    """Return a measure for the minimum of ``value`` up to and including the current row."""
    return WindowMeasure(
        lambda window: F.min(value).over(_so_far(window)),
        lambda _: F.min(value),
        F.min,
        least,
    )


def latest(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null ``value`` up to and including the current row (forward fill)."""
    return WindowMeasure(
        lambda window: _last_non_null(value).over(_so_far(window)),
        lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        _last_non_null,
        coalesce,
    )


def lag(*columns: Column | str) -> WindowMeasure:
    """Return a measure for the previous row's ``columns`` as a struct, which is null for a key's first row."""
    row = struct(*columns)
    return WindowMeasure(
        lambda window: F.lag(row).over(window),
        lambda sort_key: max_by(row, sort_key),
        _last_non_null,
        coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``.

    The input is read and shuffled once, regardless of how many scans are chained. With skewed keys,
    each scan rereads the shuffle output once to compute their slice summaries.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: SliceBoundaries | None
    """The slice boundaries, or None if no key is skewed, in which case every scan uses a plain window."""

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        like: DataFrame | None = None,
        tasks: int | None = None,
    ) -> OrderedGroups:
        """Group ``df`` by ``keys``. This triggers one sampling job over the key and order columns.

        Rows that tie on ``order_cols`` stay in one slice, so those columns should be unique within a key.
        If ``df`` is expensive to compute, pass a cheaper DataFrame with the same key and order columns as
        ``like`` to sample instead. ``tasks`` fixes the number of shuffle partitions regardless of data size.
        """
        boundaries = SliceBoundaries.find(
            df if like is None else like, keys, order_cols
        )
        if boundaries is None:
            return cls(
                df.repartition(tasks, *keys) if tasks else df,
                tuple(keys),
                tuple(order_cols),
                None,
            )
        tagged = boundaries.with_slice(df, _SLICE)
        shuffled = (
            tagged.repartition(tasks, *keys, _SLICE)
            if tasks
            else tagged.repartition(*keys, _SLICE)
        )
        # Spark reuses an exchange only when its plan is identical for all consumers. Passing whole rows
        # through a generator keeps their different filters and projections from being pushed down into it.
        row_struct = struct(
            *df.drop(*keys).columns, boundaries.is_heavy(col(_SLICE)).alias(_IS_HEAVY)
        )
        sliced = shuffled.select(*keys, _SLICE, inline(array(row_struct))).select(
            *df.columns, _SLICE, _IS_HEAVY
        )
        return cls(sliced, tuple(keys), tuple(order_cols), boundaries)

    @classmethod
    def by_weight(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> list[OrderedGroups]:
        """Split ``df`` into separate ``OrderedGroups`` for the non-skewed keys and, if any, the skewed keys.

        Skewed keys cost one extra read of the input. In return, only their rows are sliced, reread for
        summaries, and reshuffled by a later grouping within the keys.
        """
        # Fix the partition count so that highly compressible rows aren't coalesced into fewer, larger sorts.
        tasks = shuffle_partitions(df.sparkSession)
        groups = cls.of(df, keys, order_cols, tasks=tasks)
        if groups.cuts is None:
            return [groups.presorted()]
        is_skewed = groups.cuts.has_cut(df.sparkSession, keys)
        non_skewed = replace(
            groups, sliced=df.filter(~is_skewed).repartition(tasks, *keys), cuts=None
        )
        return [
            non_skewed.presorted(),
            replace(groups, sliced=groups.sliced.filter(is_skewed)),
        ]

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE, _IS_HEAVY)

    def presorted(self) -> OrderedGroups:
        """Sort within partitions up front, so the sort excludes the per-measure columns that a scan adds."""
        return replace(
            self,
            sliced=self.sliced.sortWithinPartitions(*self._slice_key(), *self.order),
        )

    def scan(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add one column per measure."""
        window = self._within_slice().orderBy(*self.order)
        scanned = self.sliced.withColumns(
            {name: measure.within_slice(window) for name, measure in measures.items()}
        )
        if self.cuts is None:
            return replace(self, sliced=scanned)

        sort_key = struct(*self.order)
        preceding = self._earlier_slices(Window.unboundedPreceding)
        summaries = self._heavy_rows().groupBy(*self.keys, _SLICE)
        summaries = summaries.agg(
            *(
                measure.summary(sort_key).alias(name)
                for name, measure in measures.items()
            )
        )
        carry = struct(
            *(
                measure.carry(col(name)).over(preceding).alias(name)
                for name, measure in measures.items()
            )
        )
        combined = {
            name: measure.combine(col(name), col("_carry")[name])
            for name, measure in measures.items()
        }
        return self._with_carry(scanned, summaries, carry, combined)

    def look_back(self, columns: Sequence[str], names: Sequence[str]) -> OrderedGroups:
        """Add lagged structs of ``columns``: ``names[0]`` at lag 1, ``names[1]`` at lag 2, and so on."""
        row, max_lag = struct(*columns), len(names)
        window = self._within_slice().orderBy(*self.order)
        scanned = self.sliced.withColumns(
            {
                name: F.lag(row, offset).over(window)
                for offset, name in enumerate(names, 1)
            }
        )
        if self.cuts is None:
            return replace(self, sliced=scanned)

        reverse_row_no = F.row_number().over(
            self._within_slice().orderBy(*map(desc, self.order))
        )
        tail_rows = (
            self._heavy_rows()
            .withColumn("_from_end", reverse_row_no)
            .filter(col("_from_end") <= max_lag)
        )
        tail_array = sort_array(
            collect_list(struct("_from_end", row.alias("row"))), asc=False
        )["row"]
        summaries = tail_rows.groupBy(*self.keys, _SLICE).agg(tail_array.alias("_tail"))
        carry = flatten(collect_list("_tail").over(self._earlier_slices(-max_lag)))
        combined = {
            name: when(col("_place") > offset, col(name)).otherwise(
                try_element_at("_carry", col("_place") - offset - 1)
            )
            for offset, name in enumerate(names, 1)
        }
        return self._with_carry(
            scanned.withColumn("_place", F.row_number().over(window)),
            summaries,
            carry,
            combined,
        )

    def _slice_key(self) -> tuple[str, ...]:
        return self.keys if self.cuts is None else (*self.keys, _SLICE, _IS_HEAVY)

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._slice_key())

    def _earlier_slices(self, start: int) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE).rowsBetween(start, -1)

    def _heavy_rows(self) -> DataFrame:
        return self.sliced.filter(_IS_HEAVY)

    def _with_carry(
        self,
        scanned: DataFrame,
        summaries: DataFrame,
        carry: Column,
        combined: dict[str, Column],
    ) -> OrderedGroups:
        slice_id = struct(*self.keys, _SLICE)
        carry_df = broadcast(
            summaries.select(slice_id.alias("_slice_id"), carry.alias("_carry"))
        )
        joined = scanned.join(carry_df, slice_id == col("_slice_id"), "left")
        return replace(
            self,
            sliced=joined.withColumns(combined).drop("_slice_id", "_carry", "_place"),
        )
