"""Ad clicks per province in one-hour windows sliding every five seconds. Null provinces become empty strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoppulse.functions.time import HOUR, MAX_ABS_SECONDS_FOR_TIMESTAMP, window_label
from shoppulse.jobs.ads.limit import (
    DAILY_LIMIT,
    read_valid_clicks,
    filter_clicks_by_limit,
)
from shoppulse.operators.sliding import SlidingWindows
from shoppulse.sinks.outputs import JobOutput
from shoppulse.sources.logs import AD_CLICKS

HOURLY_SLIDING_WINDOWS = SlidingWindows(size=HOUR, slide=5)


def count_clicks_by_province_pane(clicks: DataFrame) -> DataFrame:
    """Count clicks per province and five-second pane."""
    return HOURLY_SLIDING_WINDOWS.panes(
        clicks.fillna("", ["province"]), "ts_s", ["province"]
    )


def ad_clicks_by_province(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count ad clicks per province in one-hour sliding windows, including clicks over the daily limit."""
    out = JobOutput(spark, out_dir)
    clicks = out.require(
        AD_CLICKS.read(spark, data_dir), "ts_s", reach=MAX_ABS_SECONDS_FOR_TIMESTAMP
    )
    counts = HOURLY_SLIDING_WINDOWS.counts(
        count_clicks_by_province_pane(clicks), ["province"]
    )
    return out.publish(
        "province_counts", counts.withColumn("window_end", window_label("window_end"))
    )


def ad_clicks_by_province_filtered(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    limit: int = DAILY_LIMIT,
) -> DataFrame:
    """Count the clicks passed and blocked by the daily limit, per province and one-hour sliding window."""
    out = JobOutput(spark, out_dir)
    clicks = read_valid_clicks(spark, data_dir, out, MAX_ABS_SECONDS_FOR_TIMESTAMP)
    # Derive the blocked count as total minus passed to avoid sorting large volumes of blocked clicks.
    passed = count_clicks_by_province_pane(
        filter_clicks_by_limit(clicks, limit).filter("verdict = 'pass'")
    )
    panes = count_clicks_by_province_pane(clicks).withColumn("passed_cnt", lit(0))
    panes = panes.unionByName(
        passed.withColumns({"passed_cnt": col("cnt"), "cnt": lit(0)})
    )
    counts = HOURLY_SLIDING_WINDOWS.counts(
        panes, ["province"], ["passed_cnt"]
    ).withColumn("window_end", window_label("window_end"))
    return out.publish(
        "province_counts",
        counts.selectExpr(
            "window_end", "province", "passed_cnt", "cnt - passed_cnt AS blocked_cnt"
        ),
    )
