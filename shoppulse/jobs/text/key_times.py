"""Collect each key's distinct event times per two-second tumbling window from a stream of text lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, sort_array

from shoppulse.functions.time import window_end
from shoppulse.sinks.tables import AppendTable
from shoppulse.sources.lines import parse_key_times
from shoppulse.sources.logs import KEY_TIME_LINES
from shoppulse.streaming.job import DEFAULT_OPTIONS, StreamJob, StreamOptions
from shoppulse.streaming.watermark import EventTimeRule, run_by_event_time


@dataclass(frozen=True)
class _WindowSetProcessor(EventTimeRule):
    """Emit a window's set of timestamps per key once the max event time is ``disorder_ms`` past its end.

    Each set holds at most ``size_ms`` timestamps.
    """

    size_ms: int
    disorder_ms: int
    held_schema = "event_key string, window_end_ms bigint, ts_ms bigint"

    def admit(self, new_rows: DataFrame) -> DataFrame:
        windowed = new_rows.withColumn(
            "window_end_ms", window_end("ts_ms", self.size_ms)
        )
        on_time = windowed.filter(
            col("window_end_ms") > col("clock") - self.disorder_ms
        )
        return on_time.select("event_key", "window_end_ms", "ts_ms")

    def release(
        self, state: DataFrame, prev_max_event_time: int, max_event_time: int
    ) -> tuple[DataFrame, DataFrame]:
        is_open = col("window_end_ms") > max_event_time - self.disorder_ms
        closed_windows = state.filter(~is_open).groupBy("event_key", "window_end_ms")
        return closed_windows.agg(
            sort_array(collect_set("ts_ms")).alias("times_ms")
        ), state.filter(is_open)


def stream_key_time_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    size_ms: int = 2000,
    disorder_ms: int = 1000,
) -> DataFrame:
    """Write each key's distinct event times once per window, dropping lines that arrive after the window closes."""
    job = StreamJob(spark, "key_time_sets", data_dir, out_dir, options)
    time_sets = AppendTable(
        job.folder / "time_sets",
        "event_key string, window_end_ms bigint, times_ms array<bigint>",
    )
    events = (
        parse_key_times(job.read(KEY_TIME_LINES))
        .filter("ts_ms IS NOT NULL")
        .drop("line")
    )
    run_by_event_time(
        job,
        events,
        "ts_ms",
        _WindowSetProcessor(size_ms, disorder_ms),
        time_sets,
        cache=True,
    )
    return time_sets.read()
