"""Streaming jobs that apply the daily click limit, counting clicks in arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, unix_seconds

from shoppulse.functions.time import (
    MAX_ABS_SECONDS_FOR_DATE,
    MAX_ABS_SECONDS_FOR_TIMESTAMP,
    utc_day,
    window_label,
)
from shoppulse.jobs.ads.limit import DAILY_LIMIT, warning_click_no, with_verdict
from shoppulse.jobs.ads.provinces import (
    HOURLY_SLIDING_WINDOWS,
    count_clicks_by_province_pane,
)
from shoppulse.sinks.tables import AppendTable, KeyedTable, append_by_tag, read_all
from shoppulse.sources.logs import AD_CLICKS
from shoppulse.streaming.arrivals import with_running_count, first_arrivals
from shoppulse.streaming.job import DEFAULT_OPTIONS, Batch, StreamJob, StreamOptions
from shoppulse.streaming.panes import PaneStore

VERDICT_SCHEMA = f"{AD_CLICKS.schema}, utc_day date, verdict string, msg string"
COUNTS_SCHEMA = "utc_day date, user_id bigint, ad_id bigint, cnt bigint"
COUNTS_KEYS = ["utc_day", "user_id", "ad_id"]
VERDICT_OUTPUTS = {"pass": "passed", "warn": "warnings", "drop": "dropped"}


def _read_click_stream(job: StreamJob, day: Column) -> DataFrame:
    clicks = job.read(AD_CLICKS).filter(
        "user_id IS NOT NULL AND ad_id IS NOT NULL AND ts_s IS NOT NULL"
    )
    return clicks.withColumn("utc_day", day)


def _route_by_verdict(
    job: StreamJob, day: Column, counts: KeyedTable, limit: int, time: str | None
) -> DataFrame:
    outputs = {
        verdict: AppendTable(job.folder / name, VERDICT_SCHEMA)
        for verdict, name in VERDICT_OUTPUTS.items()
    }

    def process_batch(batch: Batch) -> None:
        classified = with_verdict(
            with_running_count(batch.rows, counts, batch.number), col("cnt"), limit
        )
        append_by_tag(classified, "verdict", outputs, batch.number)

    job.run(
        _read_click_stream(job, day),
        process_batch,
        time=time,
        reach=MAX_ABS_SECONDS_FOR_DATE,
        in_seq_order=True,
    )
    return read_all(outputs.values()).select(
        "seq", "user_id", "ad_id", "utc_day", "verdict", "msg"
    )


def stream_click_blacklist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    limit: int = DAILY_LIMIT,
) -> DataFrame:
    """Apply the daily limit to a click stream. Verdicts are final, and late clicks count toward their event date."""
    job = StreamJob(spark, "click_blacklist", data_dir, out_dir, options)
    counts = KeyedTable(job.state / "click_counts", COUNTS_SCHEMA, COUNTS_KEYS)
    return _route_by_verdict(job, utc_day("ts_s"), counts, limit, time="ts_s")


def wall_clock_day() -> Column:
    """Return the micro-batch's UTC start date. Spark checkpoints the batch timestamp, so replays get the same date."""
    return utc_day(unix_seconds(current_timestamp()))


def _filter_latest_day(counts: DataFrame) -> DataFrame:
    return counts.filter(col("utc_day") == counts.agg(F.max("utc_day")).scalar())


def stream_click_blacklist_wall_clock(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    limit: int = DAILY_LIMIT,
) -> DataFrame:
    """Apply the daily limit to a click stream by processing time, resetting counts at midnight UTC.

    A bot cannot bypass this limit by forging event timestamps.
    """
    job = StreamJob(spark, "wall_clock_blacklist", data_dir, out_dir, options)
    counts = KeyedTable(
        job.state / "click_counts",
        COUNTS_SCHEMA,
        COUNTS_KEYS,
        retain=_filter_latest_day,
    )
    return _route_by_verdict(job, wall_clock_day(), counts, limit, time=None)


def stream_ad_clicks_by_province(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    limit: int = DAILY_LIMIT,
) -> DataFrame:
    """Drop clicks over the daily limit as they arrive, and upsert sliding-window counts per province."""
    job = StreamJob(spark, "clicks_by_province", data_dir, out_dir, options)
    counts = KeyedTable(job.state / "click_counts", COUNTS_SCHEMA, COUNTS_KEYS)
    pane_store = PaneStore.of_counts(job, HOURLY_SLIDING_WINDOWS, province="string")
    warnings = AppendTable(job.folder / "warnings", VERDICT_SCHEMA)
    province_counts = KeyedTable(
        job.folder / "province_counts",
        "window_end string, province string, cnt bigint",
        ["window_end", "province"],
    )

    def process_batch(batch: Batch) -> None:
        with first_arrivals(
            batch.rows, counts, batch.number, warning_click_no(limit)
        ) as clicks:
            classified = with_verdict(clicks, col("cnt"), limit)
            warnings.append(classified.filter("verdict = 'warn'"), batch.number)
            pane_store.add(
                batch,
                count_clicks_by_province_pane(classified.filter("verdict = 'pass'")),
            )
        updated_counts = HOURLY_SLIDING_WINDOWS.counts(
            pane_store.touched_by(batch, ["province"]), ["province"]
        )
        province_counts.upsert(
            updated_counts.withColumn("window_end", window_label("window_end")),
            batch.number,
        )

    job.run(
        _read_click_stream(job, utc_day("ts_s")),
        process_batch,
        time="ts_s",
        reach=MAX_ABS_SECONDS_FOR_TIMESTAMP,
        in_seq_order=True,
    )
    return province_counts.read()
