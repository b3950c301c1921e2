"""Streaming traffic metrics computed directly from raw files in the landing directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from shoppulse.functions.time import HOUR, window_end_ms
from shoppulse.locations import Location
from shoppulse.sinks.tables import AppendTable, KeyedTable
from shoppulse.sources.feeds import BEHAVIOR_FEED, check_lines
from shoppulse.sources.lines import parse_requests
from shoppulse.sources.logs import ACCESS_LOG, USER_BEHAVIOR, Log
from shoppulse.sources.raw_files import stream_lines
from shoppulse.streaming.job import DEFAULT_OPTIONS, Batch, StreamJob, StreamOptions


def _read_line_stream(job: StreamJob, log: Log) -> DataFrame:
    # Use a glob pattern so the directory does not have to exist before the first file arrives.
    landing_glob = Location(job.spark, job.data_dir) / f"{{{log.name}}}"
    return stream_lines(job.spark, landing_glob.path, job.options.files_per_batch)


def _parse_behavior_events(lines: DataFrame) -> DataFrame:
    validated = check_lines(
        lines.withColumn("feed", lit(BEHAVIOR_FEED.name)), [BEHAVIOR_FEED]
    )
    typed = validated.select(
        "file_name", "line", "reason", *BEHAVIOR_FEED.typed_fields()
    )
    return typed.selectExpr(
        "file_name",
        "line",
        "reason",
        "ts_s",
        "bigint(behavior = 'pv') AS views",
        "0L AS requests",
    )


def _parse_request_events(lines: DataFrame) -> DataFrame:
    reason_expr = "IF(is_valid, NULL, 'bad_request') AS reason"
    count_exprs = "0L AS views", "bigint(NOT is_static) AS requests"
    return parse_requests(lines).selectExpr(
        "file_name", "line", reason_expr, "ts_s", *count_exprs
    )


def stream_raw_file_traffic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Update hourly page view and page request counts from raw files, without a separate ingestion step.

    Reads headerless behaviour CSV files from the input's ``user_behavior`` directory and web server logs from
    ``access_log``. Each file is counted once, regardless of when it arrives. Malformed lines are quarantined.
    """
    job = StreamJob(spark, "raw_file_traffic", data_dir, out_dir, options)
    quarantine = AppendTable(
        job.folder / "quarantine", "file_name string, line string, reason string"
    )
    traffic = KeyedTable(
        job.folder / "traffic",
        "window_end_ms bigint, views bigint, requests bigint",
        keys=["window_end_ms"],
    )
    agg_exprs = [F.sum("views").alias("views"), F.sum("requests").alias("requests")]

    def process_batch(batch: Batch) -> None:
        page_events = batch.rows.filter("reason IS NULL AND views + requests > 0")
        traffic.merge(
            page_events.groupBy(window_end_ms("ts_s", HOUR)).agg(*agg_exprs),
            batch.number,
            *agg_exprs,
        )
        quarantine.append(batch.rows.filter("reason IS NOT NULL"), batch.number)

    events = _parse_behavior_events(_read_line_stream(job, USER_BEHAVIOR)).unionByName(
        _parse_request_events(_read_line_stream(job, ACCESS_LOG))
    )
    job.run(
        events.withColumn("line", expr("IF(reason IS NULL, NULL, line)")),
        process_batch,
        cache=True,
    )
    return traffic.read()
