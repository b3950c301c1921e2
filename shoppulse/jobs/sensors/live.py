"""Streaming queries over sensor readings: changelogs, a chained aggregation and inactivity alerts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, when

from shoppulse.functions.time import MINUTE, floor_to
from shoppulse.jobs.sensors.readings import HOT_THRESHOLD, nan_as_null
from shoppulse.operators.changelog import to_retraction_messages, to_upsert_messages
from shoppulse.plans.lineage import cached
from shoppulse.plans.pruning import build_range_filter
from shoppulse.sinks.tables import AppendTable, KeyedTable
from shoppulse.sources.logs import SENSOR_READINGS
from shoppulse.streaming.arrivals import with_running_count, with_previous_row
from shoppulse.streaming.job import DEFAULT_OPTIONS, Batch, StreamJob, StreamOptions


def _read_sensor_stream(job: StreamJob) -> DataFrame:
    return job.read(SENSOR_READINGS).filter("sensor_id IS NOT NULL")


def _open_reading_counts_table(job: StreamJob) -> KeyedTable:
    return KeyedTable(
        job.state / "reading_counts",
        "sensor_id string, cnt bigint",
        ["sensor_id"],
        hashed=True,
    )


def stream_sensor_count_retractions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Publish each sensor's running count as a changelog: a reading retracts the old count and adds the new one."""
    job = StreamJob(spark, "count_retractions", data_dir, out_dir, options)
    counts = _open_reading_counts_table(job)
    changelog = AppendTable(
        job.folder / "changelog",
        "seq bigint, is_add boolean, sensor_id string, cnt bigint",
    )

    def process_batch(batch: Batch) -> None:
        updates = with_running_count(batch.rows, counts, batch.number)
        changelog.append(
            to_retraction_messages(updates, "cnt", expr("nullif(cnt - 1, 0)")),
            batch.number,
        )

    job.run(
        _read_sensor_stream(job).select("seq", "sensor_id"),
        process_batch,
        in_seq_order=True,
    )
    return changelog.read()


def stream_hot_sensor_upserts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    hot_above: float = HOT_THRESHOLD,
) -> DataFrame:
    """Publish the sensors whose latest reading exceeds ``hot_above`` as upsert and delete messages keyed by sensor."""
    job = StreamJob(spark, "hot_sensors", data_dir, out_dir, options)
    latest_readings = KeyedTable(
        job.state / "newest",
        "seq bigint, sensor_id string, temperature double",
        ["sensor_id"],
        hashed=True,
    )
    changelog = AppendTable(
        job.folder / "changelog",
        "seq bigint, change_type string, sensor_id string, temperature double",
    )

    def null_unless_hot(column: str) -> Column:
        return when(col(column) > hot_above, col(column))

    def process_batch(batch: Batch) -> None:
        readings = with_previous_row(batch.rows, latest_readings, batch.number)
        messages = to_upsert_messages(
            readings,
            "temperature",
            null_unless_hot("temperature"),
            null_unless_hot("before.temperature"),
        )
        changelog.append(messages, batch.number)

    valid_readings = nan_as_null(_read_sensor_stream(job)).filter(
        "temperature IS NOT NULL"
    )
    job.run(valid_readings.drop("ts_s"), process_batch, in_seq_order=True)
    return changelog.read()


def stream_sensor_count_histogram(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain a histogram of the number of sensors per reading count.

    The second aggregation consumes the retractions of the first: a sensor moves from its old count's
    bin to the new one, and empty bins are deleted.
    """
    job = StreamJob(spark, "count_histogram", data_dir, out_dir, options)
    counts = _open_reading_counts_table(job)
    histogram = KeyedTable(
        job.folder / "histogram",
        "reading_cnt bigint, sensor_cnt bigint",
        ["reading_cnt"],
    )
    total = F.sum("sensor_cnt").alias("sensor_cnt")

    def process_batch(batch: Batch) -> None:
        increments = batch.rows.groupBy("sensor_id").agg(count("*").alias("gain"))
        old_counts = counts.lookup(increments, before=batch.number).withColumnRenamed(
            "cnt", "old_cnt"
        )
        updates = increments.join(old_counts, "sensor_id", "left").withColumn(
            "cnt", expr("coalesce(old_cnt, 0) + gain")
        )
        with cached(updates):
            messages = to_retraction_messages(updates, "cnt", col("old_cnt"))
            deltas = messages.selectExpr(
                "cnt AS reading_cnt", "IF(is_add, 1, -1) AS sensor_cnt"
            )
            histogram.merge(
                deltas, batch.number, total, delete_if=col("sensor_cnt") == 0
            )
            counts.upsert(updates, batch.number)

    job.run(_read_sensor_stream(job).select("sensor_id"), process_batch)
    return histogram.read()


def find_inactivity_gaps(
    activity: DataFrame, max_event_time: int, silence_s: int
) -> DataFrame:
    """Return the readings followed by more than ``silence_s`` of sensor inactivity as of ``max_event_time``.

    ``activity`` holds each sensor's first and last timestamp per time bucket of ``silence_s`` seconds.
    Only a bucket's last reading can start a gap, and only the next bucket's first reading can rule it out.
    """
    boundaries = activity.selectExpr(
        "sensor_id",
        f"stack(2, cell_s, last_s, NULL, cell_s - {silence_s:d}, NULL, first_s) AS (cell_s, last_seen_s, next_s)",
    )
    buckets = boundaries.groupBy("sensor_id", "cell_s").agg(
        F.max("last_seen_s").alias("last_seen_s"), F.min("next_s").alias("next_s")
    )
    candidates = buckets.withColumn("alert_s", col("last_seen_s") + silence_s)
    gaps = candidates.filter(
        f"alert_s < {max_event_time:d} AND (next_s IS NULL OR next_s > alert_s)"
    )
    return gaps.select("sensor_id", "last_seen_s", "alert_s")


def _update_alerts(
    batch: Batch, activity: KeyedTable, alerts: KeyedTable, silence_s: int
) -> None:
    """Recompute alerts for the time buckets affected by this batch.

    These are the buckets that event time has just passed and, for each sensor, the buckets that
    contain or immediately precede its new readings.
    """
    changed = activity.read_commit(batch.number)
    cutoff_s = (batch.clock_before // silence_s - 1) * silence_s

    def build_bucket_filter(
        time_col: str, *offsets: int
    ) -> Callable[[DataFrame], DataFrame]:
        buckets = explode(
            array(*(col("cell_s") + offset * silence_s for offset in offsets))
        )
        affected = changed.select(buckets.alias("_cell"), "sensor_id")
        is_recent = col(time_col) >= cutoff_s
        in_range = build_range_filter(affected, "_cell", time_col, width=silence_s)

        def apply_filter(df: DataFrame) -> DataFrame:
            older = df.filter(in_range & ~is_recent).withColumn(
                "_cell", floor_to(time_col, silence_s)
            )
            return df.filter(is_recent).unionByName(
                older.join(affected, affected.columns, "left_semi").drop("_cell")
            )

        return apply_filter

    filter_affected = build_bucket_filter("last_seen_s", -1, 0)
    new_alerts = find_inactivity_gaps(
        activity.read(batch.number + 1, build_bucket_filter("cell_s", -1, 0, 1)),
        batch.clock,
        silence_s,
    )
    alerts.revise(
        alerts.read(batch.number, filter_affected),
        filter_affected(new_alerts),
        batch.number,
    )


def stream_sensor_silence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    silence_s: int = 10 * MINUTE,
) -> DataFrame:
    """Alert when a sensor is inactive for more than ``silence_s`` of event time. Late readings retract false alerts."""
    job = StreamJob(spark, "sensor_silence", data_dir, out_dir, options)
    activity = KeyedTable(
        job.state / "spells",
        "cell_s bigint, sensor_id string, first_s bigint, last_s bigint",
        ["cell_s", "sensor_id"],
    )
    alerts = KeyedTable(
        job.folder / "alerts",
        "sensor_id string, last_seen_s bigint, alert_s bigint",
        ["last_seen_s", "sensor_id"],
    )

    def process_batch(batch: Batch) -> None:
        buckets = batch.rows.withColumn("cell_s", floor_to("ts_s", silence_s))
        buckets = buckets.groupBy(*activity.keys).agg(
            F.min("ts_s").alias("first_s"), F.max("ts_s").alias("last_s")
        )
        activity.merge(
            buckets,
            batch.number,
            F.min("first_s").alias("first_s"),
            F.max("last_s").alias("last_s"),
        )
        if batch.clock_before is None:
            alerts.upsert(
                find_inactivity_gaps(
                    activity.read_commit(batch.number), batch.clock, silence_s
                ),
                batch.number,
            )
        else:
            _update_alerts(batch, activity, alerts, silence_s)

    job.run(
        _read_sensor_stream(job).filter("ts_s IS NOT NULL").select("sensor_id", "ts_s"),
        process_batch,
        time="ts_s",
    )
    return alerts.read()
