"""App marketing event counts over one-hour windows sliding every second, and conversion rates by channel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from shoppulse.functions.time import (
    HOUR,
    MILLIS,
    MINUTE,
    MAX_ABS_SECONDS_FOR_TIMESTAMP,
    to_epoch_units,
    window_label,
)
from shoppulse.operators.joins import join_nearest
from shoppulse.operators.sliding import SlidingWindows
from shoppulse.sinks.outputs import JobOutput
from shoppulse.sources.logs import MARKETING

HOURLY_SLIDING_WINDOWS = SlidingWindows(size=HOUR, slide=1)
CHANNEL_BEHAVIOR_KEYS = ["channel", "behavior"]


def prepare_marketing_events(events: DataFrame) -> DataFrame:
    """Drop uninstalls, fill null channels and behaviours with an empty string, and derive ``ts_s`` in epoch seconds."""
    filtered_events = events.filter("behavior IS DISTINCT FROM 'UNINSTALL'").fillna(
        "", CHANNEL_BEHAVIOR_KEYS
    )
    return filtered_events.select(
        *CHANNEL_BEHAVIOR_KEYS, to_epoch_units("ts_ms", MILLIS).alias("ts_s")
    )


def with_formatted_window_bounds(counts: DataFrame) -> DataFrame:
    """Replace ``window_end`` in epoch seconds with formatted start and end timestamps as the leading columns."""
    start = window_label(col("window_end") - HOURLY_SLIDING_WINDOWS.size)
    end = window_label("window_end")
    return counts.select(
        start.alias("window_start"),
        end.alias("window_end"),
        *counts.drop("window_end").columns,
    )


def count_events_by_window(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count events per sliding window and ``keys``, excluding uninstalls."""
    return with_formatted_window_bounds(
        HOURLY_SLIDING_WINDOWS.counts(
            HOURLY_SLIDING_WINDOWS.panes(
                prepare_marketing_events(events), "ts_s", keys
            ),
            keys,
        )
    )


def marketing_by_channel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count events by channel and behaviour over one-hour windows sliding every second, excluding uninstalls."""
    out = JobOutput(spark, out_dir)
    events = out.require(
        MARKETING.read(spark, data_dir), "ts_ms", reach=MAX_ABS_SECONDS_FOR_TIMESTAMP
    )
    return out.publish("counts", count_events_by_window(events, CHANNEL_BEHAVIOR_KEYS))


def marketing_total(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count events across all channels over one-hour windows sliding every second, excluding uninstalls."""
    out = JobOutput(spark, out_dir)
    totals = count_events_by_window(
        out.require(
            MARKETING.read(spark, data_dir),
            "ts_ms",
            reach=MAX_ABS_SECONDS_FOR_TIMESTAMP,
        ),
        keys=[],
    )
    labelled = totals.selectExpr(
        "window_start", "window_end", "'total' AS channel", "'total' AS behavior", "cnt"
    )
    return out.publish("totals", labelled)


def compute_channel_conversion(events: DataFrame, within_ms: int) -> DataFrame:
    """Compute conversion per channel. A click converts if its user purchases on that channel in under ``within_ms``."""
    join_keys = ["user_id", "channel"]
    events = events.filter("behavior IN ('CLICK', 'PURCHASE')").fillna("", ["channel"])
    # The log has no tiebreaker column, so aggregate duplicates before the join.
    clicks = (
        events.filter("behavior = 'CLICK'")
        .groupBy(*join_keys, "ts_ms")
        .agg(count("*").alias("clicks"))
    )
    purchases = (
        events.filter("behavior = 'PURCHASE'").select(*join_keys, "ts_ms").distinct()
    )
    joined = join_nearest(
        clicks, purchases, join_keys, "ts_ms", within_ms, forward=True, like=events
    )
    channel_counts = joined.groupBy("channel").agg(
        F.sum("clicks").alias("click_cnt"),
        expr("sum(IF(partner IS NULL, 0, clicks)) AS converted_cnt"),
    )
    return channel_counts.withColumn(
        "conversion_rate", col("converted_cnt") / col("click_cnt")
    )


def marketing_channel_conversion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    within_s: int = 15 * MINUTE,
) -> DataFrame:
    """Report each channel's conversion rate: the share of clicks followed by a purchase in under ``within_s``."""
    out = JobOutput(spark, out_dir)
    events = out.require(MARKETING.read(spark, data_dir), "user_id", "ts_ms")
    return out.publish(
        "conversion", compute_channel_conversion(events, within_s * MILLIS)
    )
