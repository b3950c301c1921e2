"""Streaming marketing event counts over one-hour sliding windows. Late events count in their event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoppulse.functions.time import MAX_ABS_SECONDS_FOR_TIMESTAMP, window_label
from shoppulse.jobs.marketing.campaigns import (
    CHANNEL_BEHAVIOR_KEYS,
    HOURLY_SLIDING_WINDOWS,
    prepare_marketing_events,
    with_formatted_window_bounds,
)
from shoppulse.sinks.tables import KeyedTable, SnapshotTable
from shoppulse.sources.logs import MARKETING
from shoppulse.streaming.job import DEFAULT_OPTIONS, Batch, StreamJob, StreamOptions
from shoppulse.streaming.panes import PaneStore


def _read_event_stream(job: StreamJob) -> DataFrame:
    return prepare_marketing_events(job.read(MARKETING).filter("ts_ms IS NOT NULL"))


def stream_marketing_last_hour(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain counts per channel and behaviour, and their total, for the hour ending at the latest event.

    The window only moves forward, so the state holds only the per-second counts of the last hour.
    """
    job = StreamJob(spark, "marketing_board", data_dir, out_dir, options)
    per_second_counts = SnapshotTable(
        job.state / "seconds",
        "channel string, behavior string, ts_s bigint, cnt bigint",
    )
    dashboard = SnapshotTable(
        job.folder / "board",
        "channel string, behavior string, window_end string, cnt bigint, total_cnt bigint",
    )
    sum_counts = F.sum("cnt").alias("cnt")

    def process_batch(batch: Batch) -> None:
        window_end_s = batch.clock + 1
        combined_counts = batch.rows.withColumn("cnt", lit(1)).unionByName(
            per_second_counts.read(before=batch.number)
        )
        in_window = combined_counts.filter(
            col("ts_s") >= window_end_s - HOURLY_SLIDING_WINDOWS.size
        )
        per_second_counts.replace(
            in_window.groupBy(*CHANNEL_BEHAVIOR_KEYS, "ts_s").agg(sum_counts),
            batch.number,
        )
        last_hour_counts = per_second_counts.read(before=batch.number + 1)
        summary_columns = {
            "window_end": window_label(lit(window_end_s)),
            "total_cnt": last_hour_counts.agg(sum_counts).scalar(),
        }
        dashboard.replace(
            last_hour_counts.groupBy(*CHANNEL_BEHAVIOR_KEYS)
            .agg(sum_counts)
            .withColumns(summary_columns),
            batch.number,
        )

    job.run(
        _read_event_stream(job),
        process_batch,
        time="ts_s",
        reach=MAX_ABS_SECONDS_FOR_TIMESTAMP,
    )
    return dashboard.read()


def stream_marketing_by_channel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain counts per channel and behaviour for every one-hour sliding window, not just the latest."""
    job = StreamJob(spark, "marketing_history", data_dir, out_dir, options)
    panes = PaneStore.of_counts(
        job, HOURLY_SLIDING_WINDOWS, channel="string", behavior="string"
    )
    counts = KeyedTable(
        job.folder / "counts",
        "window_start string, window_end string, channel string, behavior string, cnt bigint",
        keys=["window_end", *CHANNEL_BEHAVIOR_KEYS],
    )

    def process_batch(batch: Batch) -> None:
        panes.add(
            batch,
            HOURLY_SLIDING_WINDOWS.panes(batch.rows, "ts_s", CHANNEL_BEHAVIOR_KEYS),
        )
        counts.upsert(
            with_formatted_window_bounds(
                HOURLY_SLIDING_WINDOWS.counts(
                    panes.touched_by(batch, CHANNEL_BEHAVIOR_KEYS),
                    CHANNEL_BEHAVIOR_KEYS,
                )
            ),
            batch.number,
        )

    job.run(
        _read_event_stream(job),
        process_batch,
        time="ts_s",
        reach=MAX_ABS_SECONDS_FOR_TIMESTAMP,
    )
    return counts.read()
