"""Tumbling event-time windows per key, with room for the caller's own functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pandas.api.typing import DataFrameGroupBy
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from shoppulse.functions.time import floor_to
from shoppulse.operators.ordered import WindowMeasure, OrderedGroups

WINDOW_BOUND_COLUMNS = ("window_start", "window_end")


@dataclass(frozen=True)
class MergeableAggregate:
    """An incremental aggregate: partial accumulators are built in each task and merged after the shuffle."""

    lift: Mapping[str, Column]
    """The fields of the accumulator of a single row."""
    merge: Mapping[str, Callable[[Column], Column]]
    """For each field, the aggregate function that merges its values."""
    finish: Callable[..., Column]
    """The result, from the merged fields as keyword arguments."""

    @property
    def result(self) -> Column:
        return self.finish(
            **{name: self.merge[name](value) for name, value in self.lift.items()}
        )


@dataclass(frozen=True)
class WindowFunction:
    """A function of a window's rows in their order, and of its bounds."""

    result: Column
    """An aggregate over the rows, which have ``window_start``, ``window_end`` and the ``measures``."""
    measures: Mapping[str, WindowMeasure] = field(default_factory=dict)
    """Values that run along the window's rows, such as the previous row or a running sum."""


@dataclass(frozen=True)
class TumblingWindows:
    """Each key's epoch-aligned windows ``[window_start, window_end)`` of ``size``, in the unit of ``time``."""

    keys: Sequence[str]
    time: str
    size: int

    def assign(self, rows: DataFrame) -> DataFrame:
        start = floor_to(self.time, self.size)
        return rows.withColumns(
            {"window_start": start, "window_end": start + self.size}
        )

    def aggregate(
        self,
        rows: DataFrame,
        tie_break: Sequence[str] = (),
        **outputs: Column | MergeableAggregate | WindowFunction,
    ) -> DataFrame:
        """One row per key and non-empty window, with the bounds and a column for each of ``outputs``.

        Window functions see the rows by time, then ``tie_break``. No window has to fit into one task.
        """
        group = [*self.keys, *WINDOW_BOUND_COLUMNS]
        windowed = self.assign(rows)
        measures = [
            output.measures
            for output in outputs.values()
            if isinstance(output, WindowFunction)
        ]
        named = {name: measure for each in measures for name, measure in each.items()}
        if len(named) < sum(map(len, measures)):
            raise ValueError(
                "the window functions must give their measures different names"
            )
        if named:
            windowed = (
                OrderedGroups.of(windowed, group, [self.time, *tie_break])
                .scan(**named)
                .rows
            )
        results = {
            name: output if isinstance(output, Column) else output.result
            for name, output in outputs.items()
        }
        return windowed.groupBy(*group).agg(
            *(result.alias(name) for name, result in results.items())
        )

    def aggregate_in_pandas(
        self,
        rows: DataFrame,
        accumulate: Callable[[DataFrameGroupBy], pd.DataFrame],
        merge: Callable[[DataFrameGroupBy], pd.DataFrame],
        accumulator_schema: str,
    ) -> DataFrame:
        """A mergeable aggregate written in pandas, for logic that no expression can state.

        ``accumulate`` reduces grouped rows, and ``merge`` grouped accumulators, to one accumulator per
        group. Only accumulators are shuffled, and they are merged one Arrow batch at a time.
        """
        group = [*self.keys, *WINDOW_BOUND_COLUMNS]
        windowed = self.assign(rows)
        schema = self._with_group(windowed, accumulator_schema)

        def accumulate_batches(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield accumulate(batch.groupby(group, dropna=False)).reset_index()

        def merge_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            merged = None
            for batch in batches:
                merged = merge(
                    pd.concat([merged, batch]).groupby(group, dropna=False)
                ).reset_index()
            yield merged

        return (
            windowed.mapInPandas(accumulate_batches, schema)
            .groupBy(*group)
            .applyInPandas(merge_batches, schema)
        )

    def apply_in_pandas(
        self,
        rows: DataFrame,
        function: Callable[[int, int, Iterator[pd.DataFrame]], pd.DataFrame],
        schema: str,
    ) -> DataFrame:
        """Call ``function(window_start, window_end, batches)`` for each key and window, and return its rows.

        The rows come in Arrow batches and in no order. A window passes through one task, so prefer
        ``aggregate`` where one key may be very busy.
        """
        group = [*self.keys, *WINDOW_BOUND_COLUMNS]
        windowed = self.assign(rows)

        def call(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            yield function(key[-2], key[-1], batches).assign(
                **dict(zip(group, key, strict=True))
            )

        return windowed.groupBy(*group).applyInPandas(
            call, self._with_group(windowed, schema)
        )

    def _with_group(self, windowed: DataFrame, schema: str) -> StructType:
        return StructType(
            [
                *windowed.select(*self.keys, *WINDOW_BOUND_COLUMNS).schema,
                *StructType.fromDDL(schema),
            ]
        )
