"""Exact page view and visitor counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from shoppulse.functions.time import (
    HOUR,
    MAX_ABS_SECONDS_FOR_MILLIS,
    MINUTE,
    window_end_ms,
)
from shoppulse.operators.sliding import SlidingWindows
from shoppulse.sinks.outputs import JobOutput
from shoppulse.sources.logs import USER_BEHAVIOR

HOURLY_SLIDING_WINDOWS = SlidingWindows(size=HOUR, slide=5 * MINUTE)


def page_views(behavior: DataFrame) -> DataFrame:
    """Filter the behaviour log to page views. Duplicate and late rows are kept."""
    return behavior.filter("behavior = 'pv'")


def read_valid_views(
    spark: SparkSession,
    data_dir: str,
    output: JobOutput,
    *required_cols: str,
    reach: int = MAX_ABS_SECONDS_FOR_MILLIS,
) -> DataFrame:
    """Read page views with non-null ``required_cols`` and ``ts_s`` within ``reach`` of the epoch; reject the rest."""
    return output.require(
        page_views(USER_BEHAVIOR.read(spark, data_dir)),
        *required_cols,
        "ts_s",
        reach=reach,
    )


def page_views_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count page views per hour, the shop's basic traffic metric.

    Views without a timestamp are rejected; views with a null user or item are still counted.
    """
    output = JobOutput(spark, out_dir)
    views = read_valid_views(spark, data_dir, output)
    return output.publish(
        "page_views",
        views.groupBy(window_end_ms("ts_s", HOUR)).agg(count("*").alias("views")),
    )


def unique_visitors_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the exact number of distinct users who viewed a page in each hour."""
    output = JobOutput(spark, out_dir)
    views = read_valid_views(spark, data_dir, output, "user_id")
    views_by_hour = views.groupBy(window_end_ms("ts_s", HOUR))
    return output.publish(
        "visitors", views_by_hour.agg(count_distinct("user_id").alias("visitors"))
    )


def unique_visitors_sliding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute exact unique visitor counts over one-hour windows that slide every five minutes.

    This gives a smoother curve than tumbling hourly windows.
    """
    output = JobOutput(spark, out_dir)
    views = read_valid_views(spark, data_dir, output, "user_id")
    counts = HOURLY_SLIDING_WINDOWS.distinct_counts(views, "ts_s", "user_id")
    return output.publish(
        "visitors",
        counts.selectExpr("window_end * 1000 AS window_end_ms", "cnt AS visitors"),
    )
