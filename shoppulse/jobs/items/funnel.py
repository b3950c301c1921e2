"""Conversion funnel from view to add-to-cart to purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from shoppulse.functions.time import MINUTE
from shoppulse.operators.patterns import match_followed_by
from shoppulse.sinks.outputs import JobOutput
from shoppulse.sources.logs import USER_BEHAVIOR


def compute_funnel_by_category(events: DataFrame, within_s: int) -> DataFrame:
    """Count views and how many reached the cart and purchase stages, grouped by the view's category."""
    stages = {
        "viewed": expr("behavior = 'pv' AND category_id IS NOT NULL"),
        "carted": expr("behavior = 'cart'"),
        "bought": expr("behavior = 'buy'"),
    }
    matches = match_followed_by(
        events, ["user_id", "item_id"], "ts_s", "seq", stages, within_s
    )
    return matches.groupBy("category_id").agg(
        count("*").alias("views"),
        count("carted").alias("carted"),
        count("bought").alias("bought"),
    )


def purchase_funnel_by_category(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    within_s: int = 15 * MINUTE,
) -> DataFrame:
    """Compute the view, cart and purchase funnel per category, with a default conversion window of 15 minutes."""
    out = JobOutput(spark, out_dir)
    events = out.require(
        USER_BEHAVIOR.read(spark, data_dir), "user_id", "item_id", "ts_s"
    )
    return out.publish("funnel", compute_funnel_by_category(events, within_s))
