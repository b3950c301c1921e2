"""Parse the access log and rank the most requested pages in ten-minute windows that slide every five seconds.

Rankings exclude style sheets and scripts. URLs are compared exactly, and ties are broken by URL in ascending byte order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    lit,
    substring_index,
    timestamp_seconds,
    unix_seconds,
)

from shoppulse.functions.time import MINUTE, utc_day, format_utc, window_end
from shoppulse.operators.sliding import SlidingWindows
from shoppulse.sinks.outputs import JobOutput
from shoppulse.sinks.reports import ReportLayout, publish_reports
from shoppulse.sinks.tables import AppendTable
from shoppulse.sources.lines import parse_request_times, parse_requests
from shoppulse.sources.logs import ACCESS_LOG
from shoppulse.streaming.job import DEFAULT_OPTIONS, StreamJob, StreamOptions
from shoppulse.streaming.watermark import EventTimeRule, run_by_event_time

TEN_MINUTE_SLIDING_WINDOWS = SlidingWindows(size=10 * MINUTE, slide=5)

# The format expected by the shop's display: the window end, then rank, URL and request count.
REPORT_LAYOUT = ReportLayout(
    top_rule="=" * 33,
    title="时间:%s.0",
    entry="NO%s: URL=%s 流量=%s",
    bottom_rule="=" * 31,
)


def _read_valid_requests(
    spark: SparkSession, data_dir: str, output: JobOutput
) -> DataFrame:
    parsed = parse_requests(ACCESS_LOG.read(spark, data_dir))
    output.publish("quarantine", parsed.filter("NOT is_valid").select("seq", "line"))
    return parsed.filter("is_valid")


def _rank_panes(panes: DataFrame, top: int) -> DataFrame:
    ranked = TEN_MINUTE_SLIDING_WINDOWS.top(panes, "url", top)
    return ranked.selectExpr(
        "window_end * 1000 AS window_end_ms", "rank_no", "url", "cnt AS requests"
    )


def rank_pages(requests: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` most requested pages per window, given valid parsed requests."""
    return _rank_panes(
        TEN_MINUTE_SLIDING_WINDOWS.panes(
            requests.filter("NOT is_static"), "ts_s", ["url"]
        ),
        top,
    )


def access_log_parse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the access log into one typed row per request and quarantine invalid lines."""
    output = JobOutput(spark, out_dir)
    requests = _read_valid_requests(spark, data_dir, output).selectExpr(
        "seq",
        "ip",
        "user_name",
        "ts_s * 1000 AS event_ms",
        "http_method",
        "url",
        "is_static",
    )
    return output.publish("requests", requests)


def access_log_times(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each line's logged date and time, its offset-adjusted UTC timestamp, and the run's time of day.

    This shows which servers log in local time. Missing or malformed values are null.
    """
    times = parse_request_times(ACCESS_LOG.read(spark, data_dir)).select(
        "seq",
        utc_day("ts_s").alias("local_day"),
        timestamp_seconds("ts_s").alias("logged_at"),
        timestamp_seconds(expr("ts_s - offset_s")).alias("happened_at"),
        substring_index(format_utc(unix_seconds(current_timestamp())), " ", -1).alias(
            "run_time"
        ),
    )
    return JobOutput(spark, out_dir).publish("times", times)


def hot_urls_top5(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, top: int = 5
) -> DataFrame:
    """Rank the ``top`` most requested pages in ten-minute windows that slide every five seconds."""
    output = JobOutput(spark, out_dir)
    return output.publish(
        "rankings", rank_pages(_read_valid_requests(spark, data_dir, output), top)
    )


def hot_urls_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, top: int = 5
) -> DataFrame:
    """Render each window's most requested pages as a text report for the shop's display."""
    output = JobOutput(spark, out_dir)
    ranked = rank_pages(_read_valid_requests(spark, data_dir, output), top)
    return publish_reports(output, REPORT_LAYOUT.render(ranked, "url", "requests"))


@dataclass(frozen=True)
class _WindowRankingProcessor(EventTimeRule):
    """Buffer the panes of open windows and rank a window once the max event time is ``disorder_s`` past its end."""

    top: int
    disorder_s: int
    held_schema = "first_end bigint, last_end bigint, url string, cnt bigint"

    def admit(self, new_rows: DataFrame) -> DataFrame:
        first_open_end = window_end(
            col("clock") - self.disorder_s, TEN_MINUTE_SLIDING_WINDOWS.slide
        )
        pages = TEN_MINUTE_SLIDING_WINDOWS.assign(
            new_rows.filter("NOT is_static"), "ts_s"
        )
        panes = TEN_MINUTE_SLIDING_WINDOWS.from_window(pages, first_open_end).groupBy(
            "first_end", "last_end", "url"
        )
        return panes.agg(count("*").alias("cnt"))

    def release(
        self, state: DataFrame, prev_max_event_time: int, max_event_time: int
    ) -> tuple[DataFrame, DataFrame]:
        first_open_end = lit(
            TEN_MINUTE_SLIDING_WINDOWS.first_end_after(max_event_time - self.disorder_s)
        )
        closed_panes = TEN_MINUTE_SLIDING_WINDOWS.before_window(state, first_open_end)
        return _rank_panes(
            closed_panes, self.top
        ), TEN_MINUTE_SLIDING_WINDOWS.from_window(state, first_open_end)


def stream_hot_urls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    top: int = 5,
    disorder_s: int = 1,
) -> DataFrame:
    """Rank pages from the access log stream, emitting a window's final ranking ``disorder_s`` after its end.

    A late request is counted only in its windows that are still open.
    """
    job = StreamJob(spark, "hot_urls", data_dir, out_dir, options)
    rankings = AppendTable(
        job.folder / "rankings",
        "window_end_ms bigint, rank_no int, url string, requests bigint",
    )
    requests = (
        parse_requests(job.read(ACCESS_LOG))
        .filter("is_valid")
        .select("seq", "ts_s", "url", "is_static")
    )
    run_by_event_time(
        job,
        requests,
        "ts_s",
        _WindowRankingProcessor(top, disorder_s),
        rankings,
        cache=True,
    )
    return rankings.read()
