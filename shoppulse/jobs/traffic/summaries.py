"""Visitor counts from compact persisted bitmaps and sketches, which avoid rescanning historical logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
)

from shoppulse.functions.hashing import decimal_text_hash
from shoppulse.functions.time import (
    MAX_ABS_SECONDS_FOR_DATE,
    DAY,
    HOUR,
    floor_to,
    utc_day,
    window_end_ms,
)
from shoppulse.jobs.traffic.counts import page_views, read_valid_views
from shoppulse.locations import Location, resolve_output_folder
from shoppulse.operators.bitmaps import (
    count_set_bits,
    contains,
    explode_members,
    to_bitmap,
    union,
)
from shoppulse.plans.lineage import cached
from shoppulse.sinks.outputs import JobOutput
from shoppulse.sinks.tables import KeyedTable
from shoppulse.sources.logs import USER_BEHAVIOR
from shoppulse.streaming.portions import merge_incrementally

# Multiplier and bit width of the hash that maps a user id to a position in the hourly bitmap.
BITMAP_SEED = 61
BITMAP_BITS = 29
# 2^14 registers take at most 16 KB and have a standard error of 0.8%.
SKETCH_PRECISION = 14


def visitor_sketch() -> Column:
    """Aggregate a group's user ids into a mergeable HyperLogLog ``sketch``."""
    return hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch")


def merged_sketch() -> Column:
    """Aggregate a group's sketches into their union."""
    return hll_union_agg("sketch").alias("sketch")


def estimated_visitors() -> Column:
    """Aggregate a group's sketches into ``visitors_est``, the estimated number of distinct users."""
    return hll_sketch_estimate(merged_sketch()).alias("visitors_est")


def open_visitor_bitmap_table(folder: Location) -> KeyedTable:
    """Open the table of hourly visitor bitmaps."""
    schema = "window_end_ms bigint, word_no bigint, bits bigint"
    return KeyedTable(folder / "bitmaps", schema, keys=["window_end_ms", "word_no"])


def build_visitor_bitmap_words(views: DataFrame) -> DataFrame:
    """Hash the user ids in ``views`` into hourly bitmaps and return the non-zero words."""
    return to_bitmap(
        views,
        [window_end_ms("ts_s", HOUR)],
        decimal_text_hash("user_id", BITMAP_SEED, BITMAP_BITS),
    )


def count_visitor_bits(words: DataFrame) -> DataFrame:
    return words.groupBy("window_end_ms").agg(count_set_bits().alias("visitors"))


def unique_visitors_bitmap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count hourly unique visitors using persisted bitmaps, each capped at 2^29 bits regardless of user count.

    Each user id is hashed to one bit, so users whose hashes collide count once. Later runs with the same
    output folder merge into the existing bitmaps. Reprocessing is idempotent, because previously seen rows
    set the same bits.
    """
    output = JobOutput(spark, out_dir)
    views = read_valid_views(spark, data_dir, output, "user_id")
    bitmap_table = open_visitor_bitmap_table(resolve_output_folder(spark, out_dir))
    bitmap_table.merge(
        build_visitor_bitmap_words(views), bitmap_table.next_commit(), union()
    )
    return output.publish("visitors", count_visitor_bits(bitmap_table.read()))


def hourly_summaries(views: DataFrame) -> DataFrame:
    """Compute the ``views`` count and visitor ``sketch`` for each ``hour_start_s``."""
    views_by_hour = views.groupBy(floor_to("ts_s", HOUR).alias("hour_start_s"))
    return views_by_hour.agg(count("*").alias("views"), visitor_sketch())


def roll_up_hourly_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up hourly summaries into view counts and visitor estimates per hour, per day and overall."""
    periods = summaries.withColumn(
        "day_start_s", floor_to("hour_start_s", DAY)
    ).selectExpr(
        "stack(3, 'hour', hour_start_s, 'day', day_start_s, 'all', 0L) AS (grain, period_start_s)",
        "views",
        "sketch",
    )
    return periods.groupBy("grain", "period_start_s").agg(
        F.sum("views").alias("views"), estimated_visitors()
    )


def unique_visitors_sketch_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate unique visitors per hour, per day and overall from one persisted sketch per hour.

    Distinct counts are not additive, but sketches can be merged, so longer periods need no second pass
    over the log. Later runs with the same output folder incrementally merge only the new rows.
    """
    output = JobOutput(spark, out_dir)
    views = read_valid_views(spark, data_dir, output, "user_id")
    summary_table = KeyedTable(
        resolve_output_folder(spark, out_dir) / "hourly_summaries",
        "hour_start_s bigint, views bigint, sketch binary",
        keys=["hour_start_s"],
    )
    merge_incrementally(
        views,
        summary_table,
        hourly_summaries,
        [F.sum("views").alias("views"), merged_sketch()],
        portions=1,
    )
    return output.publish("visitors", roll_up_hourly_summaries(summary_table.read()))


def returning_visitors_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag each day's visitors as new or returning for retention analysis, starting from the input's first day.

    Visitor history is stored as one bitmap of user ids per day, which takes a few bits per user when
    ids are dense. Unlike a Bloom filter, it needs no preset capacity and has no false positives.
    Each daily run needs only that day's log.
    """
    output = JobOutput(spark, out_dir)
    views = output.require(
        page_views(USER_BEHAVIOR.read(spark, data_dir)),
        "user_id",
        "ts_s",
        reach=MAX_ABS_SECONDS_FOR_DATE,
    )
    history_table = KeyedTable(
        resolve_output_folder(spark, out_dir) / "visitor_record",
        "utc_day date, word_no bigint, bits bigint",
        keys=["utc_day", "word_no"],
    )
    with cached(to_bitmap(views, [utc_day("ts_s")], col("user_id"))) as words:
        history_table.merge(words, history_table.next_commit(), union())
        min_epoch_day = words.agg(F.min(unix_date("utc_day"))).first()[0]

    # Each bitmap word has one row per day, so very active users can't skew the window partitions.
    prior_days_window = (
        Window.partitionBy("word_no")
        .orderBy("utc_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = history_table.read().withColumn(
        "seen_before", bit_or("bits").over(prior_days_window)
    )
    visitors = explode_members(
        history.filter(unix_date("utc_day") >= min_epoch_day), "user_id"
    )
    is_returning = contains(col("seen_before"), col("user_id"))
    return output.publish(
        "visitors",
        visitors.select("utc_day", "user_id", is_returning.alias("is_returning")),
    )
