"""Hourly view counts per item."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline

from shoppulse.functions.time import HOUR, window_end_ms
from shoppulse.jobs.items.rankings import item_views
from shoppulse.locations import resolve_output_folder
from shoppulse.sinks.outputs import JobOutput
from shoppulse.sinks.tables import KeyedTable
from shoppulse.streaming.portions import merge_incrementally


def hourly_item_views(views: DataFrame) -> DataFrame:
    return views.groupBy(window_end_ms("ts_s", HOUR), "item_id").agg(
        count("*").alias("views")
    )


def item_views_incremental_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, portions: int = 2
) -> DataFrame:
    """Incrementally merge new rows into the hourly item views table. Late rows count toward their event-time hour."""
    table = KeyedTable(
        resolve_output_folder(spark, out_dir) / "item_views",
        "window_end_ms bigint, item_id bigint, views bigint",
        keys=["window_end_ms", "item_id"],
    )
    views = item_views(spark, data_dir, JobOutput(spark, out_dir))
    merge_incrementally(
        views, table, hourly_item_views, [F.sum("views").alias("views")], portions
    )
    return table.read()


def heavy_items(views: DataFrame, share: float) -> DataFrame:
    """Find heavy hitters: all items with at least ``share`` of an hour's views, and none below half that share.

    Each hour is aggregated into a mergeable frequent-items sketch. With k counters, the error is at most
    3.5 / k of the hour's views, and k is chosen to keep it within ``share / 8``. A threshold of
    ``0.75 * share`` therefore leaves a margin on both sides.
    """
    num_counters = math.ceil(28 / share)
    max_items = math.ceil(2 / share)
    hourly_top = views.groupBy(window_end_ms("ts_s", HOUR)).agg(
        expr(f"approx_top_k(item_id, {max_items}, {num_counters})").alias("items"),
        count("*").alias("hour_views"),
    )
    estimates = hourly_top.select(
        "window_end_ms", inline("items").alias("item_id", "views_est"), "hour_views"
    )
    return estimates.filter(col("views_est") >= col("hour_views") * (0.75 * share))


def hot_items_approx(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    share: float = 0.01,
) -> DataFrame:
    """Find items with a large share of each hour's views, using a fixed-size sketch instead of exact counts."""
    out = JobOutput(spark, out_dir)
    return out.publish(
        "heavy_items", heavy_items(item_views(spark, data_dir, out), share)
    )
