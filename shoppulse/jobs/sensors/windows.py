"""Per-sensor aggregations over ten-minute tumbling event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, timestamp_seconds, window

from shoppulse.functions.time import (
    MAX_ABS_ARITHMETIC_TIME,
    MAX_ABS_SECONDS_FOR_MILLIS,
    MINUTE,
    MAX_ABS_SECONDS_FOR_TIMESTAMP,
    floor_to,
    window_end_ms,
)
from shoppulse.jobs.sensors.readings import KELVIN_OFFSET
from shoppulse.operators.ordered import lag
from shoppulse.operators.tumbling import (
    MergeableAggregate,
    TumblingWindows,
    WindowFunction,
)
from shoppulse.sinks.outputs import JobOutput
from shoppulse.sinks.tables import KeyedTable
from shoppulse.sources.logs import SENSOR_READINGS
from shoppulse.streaming.job import DEFAULT_OPTIONS, Batch, StreamJob, StreamOptions

TEN_MINUTE_TUMBLING_WINDOWS = TumblingWindows(
    keys=["sensor_id"], time="ts_s", size=10 * MINUTE
)


def sensor_tumble_count(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each sensor's readings per ten-minute window, regardless of their temperature."""
    output = JobOutput(spark, out_dir)
    readings = output.require(
        SENSOR_READINGS.read(spark, data_dir),
        "sensor_id",
        "ts_s",
        reach=MAX_ABS_SECONDS_FOR_MILLIS,
    )
    counts = TEN_MINUTE_TUMBLING_WINDOWS.aggregate(readings, cnt=F.count("*"))
    return output.publish(
        "counts",
        counts.selectExpr("sensor_id", "window_end * 1000 AS window_end_ms", "cnt"),
    )


def stream_sensor_tumble_count(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    lateness: str | None = None,
) -> DataFrame:
    """Maintain each sensor's reading count per ten-minute window, allowing unbounded lateness by default.

    A ``lateness`` such as "3 hours" bounds the state with Spark's watermark: a window is evicted, and
    its late readings are dropped, once an earlier micro-batch has seen an event time that far past its
    end. The watermark starts at the epoch, so all windows before 1970 are also dropped, as are event
    times outside the timestamp range.
    """
    job = StreamJob(spark, "sensor_windows", data_dir, out_dir, options)
    table = KeyedTable(
        job.folder / "counts",
        "sensor_id string, window_end_ms bigint, cnt bigint",
        ["window_end_ms", "sensor_id"],
    )
    readings = job.read(SENSOR_READINGS).filter(
        "sensor_id IS NOT NULL AND ts_s IS NOT NULL"
    )
    if lateness is None:
        window_start = floor_to(
            greatest("ts_s", lit(-MAX_ABS_ARITHMETIC_TIME)),
            TEN_MINUTE_TUMBLING_WINDOWS.size,
        )
        updates = readings.groupBy("sensor_id", window_start.alias("start_s")).count()
    else:
        events = readings.filter(
            col("ts_s").between(
                -MAX_ABS_SECONDS_FOR_TIMESTAMP, MAX_ABS_SECONDS_FOR_TIMESTAMP
            )
        )
        events = events.withColumn(
            "event_time", timestamp_seconds("ts_s")
        ).withWatermark("event_time", lateness)
        counts = events.groupBy(
            "sensor_id",
            window("event_time", f"{TEN_MINUTE_TUMBLING_WINDOWS.size} seconds"),
        ).count()
        updates = counts.selectExpr(
            "sensor_id", "unix_seconds(window.start) AS start_s", "count"
        )

    def process_batch(batch: Batch) -> None:
        window_end = window_end_ms("start_s", TEN_MINUTE_TUMBLING_WINDOWS.size)
        table.upsert(
            batch.rows.select("sensor_id", window_end, col("count").alias("cnt")),
            batch.number,
        )

    job.run(
        updates,
        process_batch,
        output_mode="update",
        time="start_s",
        reach=MAX_ABS_SECONDS_FOR_MILLIS,
        cache=True,
    )
    return table.read()


def mean_kelvin() -> MergeableAggregate:
    """Build an aggregate for the mean temperature in kelvin, accumulated as a sum and a count."""
    return MergeableAggregate(
        lift={"total": col("temperature") + KELVIN_OFFSET, "count": lit(1)},
        merge={"total": F.sum, "count": F.sum},
        finish=lambda total, count: total / count,
    )


def max_temperature_delta() -> WindowFunction:
    """Compute the largest absolute temperature change between consecutive readings, or null for a single reading."""
    return WindowFunction(
        measures={"before": lag("temperature")},
        result=expr("max(abs(temperature - before.temperature))"),
    )


def compute_window_stats(
    readings: DataFrame, **statistics: MergeableAggregate | WindowFunction
) -> DataFrame:
    """Return the window bounds, reading count and custom ``statistics`` for each sensor and window."""
    stats = TEN_MINUTE_TUMBLING_WINDOWS.aggregate(
        readings, tie_break=["seq"], cnt=F.count("*"), **statistics
    )
    bounds = [
        "window_start * 1000 AS window_start_ms",
        "window_end * 1000 AS window_end_ms",
    ]
    return stats.selectExpr("sensor_id", *bounds, "cnt", *statistics)


def sensor_window_custom_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each sensor's mean temperature and largest temperature change per ten-minute window.

    Only finite temperatures are included. This is an example of user-defined window statistics;
    pass others to ``compute_window_stats``.
    """
    output = JobOutput(spark, out_dir)
    is_valid = expr(
        "sensor_id IS NOT NULL AND ts_s IS NOT NULL AND abs(temperature) < double('inf')"
    )
    readings = output.keep(
        SENSOR_READINGS.read(spark, data_dir),
        is_valid,
        reach=MAX_ABS_SECONDS_FOR_MILLIS,
    )
    return output.publish(
        "stats",
        compute_window_stats(
            readings, mean_kelvin=mean_kelvin(), max_jump=max_temperature_delta()
        ),
    )
