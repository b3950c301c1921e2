"""Last-click attribution of purchases to ads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.time import MINUTE
from shoppulse.jobs.ads.limit import read_valid_clicks
from shoppulse.operators.joins import join_nearest
from shoppulse.sinks.outputs import JobOutput
from shoppulse.sources.logs import USER_BEHAVIOR


def attribute_purchases(
    clicks: DataFrame, purchases: DataFrame, within_s: int
) -> DataFrame:
    """Count clicks, last-click attributed purchases and distinct buyers for each clicked ad."""
    attributed = join_nearest(
        purchases.select("user_id", "ts_s", "seq"),
        clicks.select("user_id", "ts_s", "seq", "ad_id"),
        ["user_id"],
        "ts_s",
        within_s,
        forward=False,
        tie_break="seq",
    )
    buyers = (
        attributed.filter("partner IS NOT NULL")
        .groupBy("partner.ad_id", "user_id")
        .count()
    )
    counts = buyers.selectExpr(
        "ad_id", "0 AS click_cnt", "count AS purchase_cnt", "1 AS buyer_cnt"
    )
    counts = counts.unionByName(
        clicks.selectExpr(
            "ad_id", "1 AS click_cnt", "0 AS purchase_cnt", "0 AS buyer_cnt"
        )
    )
    return counts.groupBy("ad_id").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )


def ad_click_conversion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    within_s: int = 15 * MINUTE,
) -> DataFrame:
    """Attribute each purchase to the buyer's last ad click, by default less than 15 minutes earlier."""
    out = JobOutput(spark, out_dir)
    purchases = USER_BEHAVIOR.read(spark, data_dir).filter("behavior = 'buy'")
    purchases = out.require(purchases, "user_id", "ts_s", name="set_aside_purchases")
    return out.publish(
        "conversion",
        attribute_purchases(
            read_valid_clicks(spark, data_dir, out), purchases, within_s
        ),
    )
