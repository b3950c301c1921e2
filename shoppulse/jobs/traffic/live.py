"""Streaming page view and visitor counts. Late rows update their event-time window."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from shoppulse.functions.time import HOUR, MAX_ABS_SECONDS_FOR_MILLIS, window_end_ms
from shoppulse.jobs.traffic.counts import HOURLY_SLIDING_WINDOWS, page_views
from shoppulse.jobs.traffic.summaries import (
    count_visitor_bits,
    estimated_visitors,
    merged_sketch,
    open_visitor_bitmap_table,
    build_visitor_bitmap_words,
    visitor_sketch,
)
from shoppulse.operators.bitmaps import union, subtract_bitmap
from shoppulse.plans.lineage import cached
from shoppulse.sinks.tables import AppendTable, KeyedTable
from shoppulse.sources.logs import USER_BEHAVIOR
from shoppulse.streaming.arrivals import with_running_count, filter_unseen_keys
from shoppulse.streaming.job import DEFAULT_OPTIONS, Batch, StreamJob, StreamOptions
from shoppulse.streaming.panes import PaneStore

VISIT_KEYS = ["window_end_ms", "user_id"]


def _read_visit_stream(job: StreamJob) -> DataFrame:
    return page_views(job.read(USER_BEHAVIOR)).filter(
        "user_id IS NOT NULL AND ts_s IS NOT NULL"
    )


def _group_by_visit(views: DataFrame) -> GroupedData:
    return views.groupBy(window_end_ms("ts_s", HOUR), "user_id")


def _open_seen_visitors_table(job: StreamJob) -> KeyedTable:
    return KeyedTable(
        job.state / "seen_visitors", "window_end_ms bigint, user_id bigint", VISIT_KEYS
    )


def stream_site_traffic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain hourly page view and exact unique visitor counts for a live dashboard.

    Anonymous views count towards views but not visitors.
    """
    job = StreamJob(spark, "site_traffic", data_dir, out_dir, options)
    seen_visitors = _open_seen_visitors_table(job)
    traffic_table = KeyedTable(
        job.folder / "traffic",
        "window_end_ms bigint, views bigint, visitors bigint",
        keys=["window_end_ms"],
    )
    agg_exprs = [F.sum("views").alias("views"), F.sum("visitors").alias("visitors")]

    def process_batch(batch: Batch) -> None:
        with cached(
            _group_by_visit(batch.rows).agg(count("*").alias("views"))
        ) as visits:
            new_visitors = filter_unseen_keys(
                visits.filter("user_id IS NOT NULL"), seen_visitors, batch.number
            )
            increments = visits.selectExpr(
                "window_end_ms", "views", "0 AS visitors"
            ).unionByName(
                new_visitors.selectExpr("window_end_ms", "0 AS views", "1 AS visitors")
            )
            traffic_table.merge(
                increments.groupBy("window_end_ms").agg(*agg_exprs),
                batch.number,
                *agg_exprs,
            )

    views = page_views(job.read(USER_BEHAVIOR)).filter("ts_s IS NOT NULL")
    job.run(
        views.select("user_id", "ts_s"),
        process_batch,
        time="ts_s",
        reach=MAX_ABS_SECONDS_FOR_MILLIS,
    )
    return traffic_table.read()


def stream_unique_visitors_running(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Emit a row for each user's first view in an hour, with that hour's running unique visitor count."""
    job = StreamJob(spark, "running_visitors", data_dir, out_dir, options)
    seen_visitors = _open_seen_visitors_table(job)
    totals_table = KeyedTable(
        job.state / "totals", "window_end_ms bigint, cnt bigint", ["window_end_ms"]
    )
    running_counts_table = AppendTable(
        job.folder / "early_counts",
        "window_end_ms bigint, user_id bigint, seq bigint, visitors_so_far bigint",
    )

    def process_batch(batch: Batch) -> None:
        with cached(
            _group_by_visit(batch.rows).agg(F.min("seq").alias("seq"))
        ) as visits:
            counts = with_running_count(
                filter_unseen_keys(visits, seen_visitors, batch.number),
                totals_table,
                batch.number,
            )
            running_counts_table.append(
                counts.withColumnRenamed("cnt", "visitors_so_far"), batch.number
            )

    views = _read_visit_stream(job).select("seq", "user_id", "ts_s")
    job.run(
        views,
        process_batch,
        time="ts_s",
        reach=MAX_ABS_SECONDS_FOR_MILLIS,
        in_seq_order=True,
    )
    return running_counts_table.read()


def stream_unique_visitors_bitmap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain hourly unique visitor counts using a persisted, bounded-size bitmap of hashed user ids per hour."""
    job = StreamJob(spark, "bitmap_visitors", data_dir, out_dir, options)
    bitmap_table = open_visitor_bitmap_table(job.folder)
    visitors_table = KeyedTable(
        job.folder / "visitors",
        "window_end_ms bigint, visitors bigint",
        ["window_end_ms"],
    )

    def process_batch(batch: Batch) -> None:
        with cached(build_visitor_bitmap_words(batch.rows)) as words:
            new_bits = subtract_bitmap(
                words,
                bitmap_table.lookup(words, before=batch.number),
                ["window_end_ms"],
            )
            visitors_table.merge(
                count_visitor_bits(new_bits),
                batch.number,
                F.sum("visitors").alias("visitors"),
            )
            bitmap_table.merge(words, batch.number, union())

    job.run(
        _read_visit_stream(job).select("user_id", "ts_s"),
        process_batch,
        time="ts_s",
        reach=MAX_ABS_SECONDS_FOR_MILLIS,
    )
    return visitors_table.read()


def stream_unique_visitors_approx(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain unique visitor estimates for sliding one-hour windows, using one HLL sketch per five-minute pane."""
    job = StreamJob(spark, "estimated_visitors", data_dir, out_dir, options)
    sketch_store = PaneStore(
        job, HOURLY_SLIDING_WINDOWS, {}, "sketch binary", merged_sketch()
    )
    estimates_table = KeyedTable(
        job.folder / "visitors",
        "window_end_ms bigint, visitors_est bigint",
        ["window_end_ms"],
    )

    def process_batch(batch: Batch) -> None:
        sketch_store.add(
            batch,
            HOURLY_SLIDING_WINDOWS.assign(batch.rows, "ts_s")
            .groupBy("first_end", "last_end")
            .agg(visitor_sketch()),
        )
        windows = HOURLY_SLIDING_WINDOWS.expand(sketch_store.touched_by(batch)).groupBy(
            expr("window_end * 1000 AS window_end_ms")
        )
        estimates_table.upsert(windows.agg(estimated_visitors()), batch.number)

    job.run(
        _read_visit_stream(job).select("user_id", "ts_s"),
        process_batch,
        time="ts_s",
        reach=MAX_ABS_SECONDS_FOR_MILLIS,
    )
    return estimates_table.read()
