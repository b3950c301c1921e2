"""Most viewed items in one-hour windows sliding every five minutes. Ties are broken by ascending item id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.time import (
    MILLIS,
    MAX_ABS_SECONDS_FOR_MILLIS,
    MAX_ABS_SECONDS_FOR_TIMESTAMP,
)
from shoppulse.jobs.traffic.counts import (
    HOURLY_SLIDING_WINDOWS,
    page_views,
    read_valid_views,
)
from shoppulse.sinks.outputs import JobOutput
from shoppulse.sinks.reports import ReportLayout, publish_reports
from shoppulse.sinks.tables import KeyedTable
from shoppulse.sources.logs import USER_BEHAVIOR
from shoppulse.streaming.job import DEFAULT_OPTIONS, Batch, StreamJob, StreamOptions
from shoppulse.streaming.panes import PaneStore

# The format the shop's display expects: the window end, followed by rank, item id and view count.
REPORT_LAYOUT = ReportLayout(
    top_rule="=" * 28,
    title="窗口结束时间是：%s.0",
    entry="第%s名的商品id是：%s，浏览量是：%s",
    bottom_rule="=" * 28,
)


def rank_panes(
    panes: DataFrame, top: int | None, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``top`` items per window (all if None) from five-minute pane view counts."""
    ranked = HOURLY_SLIDING_WINDOWS.top(panes, "item_id", top, group_cols)
    return ranked.selectExpr(
        "window_end * 1000 AS window_end_ms",
        *group_cols,
        "rank_no",
        "item_id",
        "cnt AS views",
    )


def rank_items(
    views: DataFrame, top: int | None, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``top`` items per window (all if None), with rankings partitioned by ``group_cols``."""
    return rank_panes(
        HOURLY_SLIDING_WINDOWS.panes(views, "ts_s", [*group_cols, "item_id"]),
        top,
        group_cols,
    )


def item_views(
    spark: SparkSession, data_dir: str, out: JobOutput, *extra_required_cols: str
) -> DataFrame:
    """Read page views that have an item, a timestamp and all ``extra_required_cols``, and quarantine the rest."""
    return read_valid_views(spark, data_dir, out, "item_id", *extra_required_cols)


def hot_items_top3(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, top: int = 3
) -> DataFrame:
    """Rank the most viewed items (three by default) in one-hour windows sliding every five minutes."""
    out = JobOutput(spark, out_dir)
    return out.publish("rankings", rank_items(item_views(spark, data_dir, out), top))


def hot_items_full_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank all viewed items in each window, so any item's rank can be tracked over time."""
    out = JobOutput(spark, out_dir)
    ranked = rank_items(item_views(spark, data_dir, out), top=None)
    return out.publish(
        "rankings", ranked.select("window_end_ms", "item_id", "views", "rank_no")
    )


def hot_items_per_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, top: int = 3
) -> DataFrame:
    """Rank the most viewed items per category and window, using the category recorded on each view."""
    out = JobOutput(spark, out_dir)
    return out.publish(
        "rankings",
        rank_items(
            item_views(spark, data_dir, out, "category_id"), top, ["category_id"]
        ),
    )


def hot_items_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, top: int = 3
) -> DataFrame:
    """Render each window's top items as a text report for the shop's display."""
    out = JobOutput(spark, out_dir)
    ranked = rank_items(
        read_valid_views(
            spark, data_dir, out, "item_id", reach=MAX_ABS_SECONDS_FOR_TIMESTAMP
        ),
        top,
    )
    return publish_reports(out, REPORT_LAYOUT.render(ranked, "item_id", "views"))


def compute_rank_changes(ranked: DataFrame) -> DataFrame:
    """Return items whose rank changed since the previous window. A null rank means unranked.

    Each rank is also emitted as the next window's ``old_rank``, so an item's exit is detected even if
    that window is empty.
    """
    slide_ms = HOURLY_SLIDING_WINDOWS.slide * MILLIS
    stacked_ranks = ranked.selectExpr(
        "item_id",
        f"stack(2, window_end_ms, NULL, rank_no, window_end_ms + {slide_ms}, rank_no, NULL)"
        " AS (window_end_ms, old_rank, new_rank)",
    )
    rank_pairs = stacked_ranks.groupBy("window_end_ms", "item_id").agg(
        F.max("old_rank").alias("old_rank"), F.max("new_rank").alias("new_rank")
    )
    return rank_pairs.filter("old_rank IS DISTINCT FROM new_rank")


def hot_items_rank_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, top: int = 3
) -> DataFrame:
    """Report items that enter, leave or move within the top ranking, for consumers that only need changes."""
    out = JobOutput(spark, out_dir)
    return out.publish(
        "changes",
        compute_rank_changes(rank_items(item_views(spark, data_dir, out), top)),
    )


def stream_hot_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    top: int = 3,
) -> DataFrame:
    """Update each window's top items from a stream of views. Late views may change earlier rankings."""
    job = StreamJob(spark, "hot_items", data_dir, out_dir, options)
    pane_store = PaneStore.of_counts(job, HOURLY_SLIDING_WINDOWS, item_id="bigint")
    # A window only gains items, so upserting its new ranking overwrites every existing rank.
    rankings = KeyedTable(
        job.folder / "rankings",
        "window_end_ms bigint, rank_no int, item_id bigint, views bigint",
        keys=["window_end_ms", "rank_no"],
    )

    def process_batch(batch: Batch) -> None:
        pane_store.add(
            batch, HOURLY_SLIDING_WINDOWS.panes(batch.rows, "ts_s", ["item_id"])
        )
        rankings.upsert(rank_panes(pane_store.touched_by(batch), top), batch.number)

    views = page_views(job.read(USER_BEHAVIOR)).filter(
        "item_id IS NOT NULL AND ts_s IS NOT NULL"
    )
    job.run(
        views.select("item_id", "ts_s"),
        process_batch,
        time="ts_s",
        reach=MAX_ABS_SECONDS_FOR_MILLIS,
    )
    return rankings.read()
