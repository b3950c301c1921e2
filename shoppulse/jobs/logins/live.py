"""Streaming alerts for failed logins."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoppulse.jobs.logins.failures import (
    IS_FAIL,
    MAX_FAILURE_GAP_S,
    WARNING_TEMPLATE,
    build_burst_alerts,
    assign_failure_bursts,
    to_pattern_matches,
    find_consecutive_failure_pairs,
)
from shoppulse.sinks.tables import AppendTable, KeyedTable
from shoppulse.sources.logs import LOGINS
from shoppulse.streaming.arrivals import with_previous_row
from shoppulse.streaming.job import DEFAULT_OPTIONS, Batch, StreamJob, StreamOptions
from shoppulse.streaming.watermark import EventTimeRule, run_by_event_time

MAX_OUT_OF_ORDER_S = 3


def _read_login_stream(job: StreamJob) -> DataFrame:
    return job.read(LOGINS).filter("user_id IS NOT NULL AND ts_s IS NOT NULL")


@dataclass(frozen=True)
class _WatermarkedLogins(EventTimeRule):
    """Drop late attempts at or before the watermark (``clock - disorder_s``), so data up to it is final."""

    disorder_s: int
    within_s: int
    held_schema = LOGINS.schema

    def admit(self, incoming: DataFrame) -> DataFrame:
        return incoming.filter(col("ts_s") > col("clock") - self.disorder_s).select(
            *LOGINS.columns
        )


class _FailurePairProcessor(_WatermarkedLogins):
    """Emit a failure pair once the watermark reaches its later event."""

    def release(
        self, buffered: DataFrame, previous_clock: int, clock: int
    ) -> tuple[DataFrame, DataFrame]:
        watermark = clock - self.disorder_s
        is_newly_final = col("second.ts_s").between(
            previous_clock - self.disorder_s + 1, watermark
        )
        matches = to_pattern_matches(
            find_consecutive_failure_pairs(buffered, self.within_s).filter(
                is_newly_final
            )
        )
        return matches, buffered.filter(col("ts_s") > watermark - self.within_s)


class _FailureBurstProcessor(_WatermarkedLogins):
    """Finalize a burst once the watermark reaches the last second of its window."""

    def prepare(self, buffered: DataFrame) -> DataFrame:
        return assign_failure_bursts(buffered)

    def release(
        self, buffered: DataFrame, previous_clock: int, clock: int
    ) -> tuple[DataFrame, DataFrame]:
        is_final = col("burst_start") + (self.within_s - 1) <= clock - self.disorder_s
        return build_burst_alerts(buffered.filter(is_final)), buffered.filter(~is_final)


def stream_login_fail_pattern(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    within_s: int = MAX_FAILURE_GAP_S,
    disorder_s: int = MAX_OUT_OF_ORDER_S,
) -> DataFrame:
    """Emit each pair of rapid consecutive failures once, with a ``disorder_s`` watermark delay for out-of-order data."""
    job = StreamJob(spark, "login_pattern", data_dir, out_dir, options)
    matches = AppendTable(
        job.folder / "matches",
        "seq bigint, begin_seq bigint, user_id bigint, ip string, event_type string",
    )
    run_by_event_time(
        job,
        _read_login_stream(job),
        "ts_s",
        _FailurePairProcessor(disorder_s, within_s),
        matches,
    )
    return matches.read()


def stream_login_fail_buffered(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    disorder_s: int = MAX_OUT_OF_ORDER_S,
) -> DataFrame:
    """Buffer a user's failures for two seconds of event time, and emit one alert if there is more than one."""
    job = StreamJob(spark, "login_bursts", data_dir, out_dir, options)
    alerts = AppendTable(
        job.folder / "alerts",
        "seq bigint, user_id bigint, ip string, ts_s bigint, fails bigint",
    )
    run_by_event_time(
        job,
        _read_login_stream(job),
        "ts_s",
        _FailureBurstProcessor(disorder_s, MAX_FAILURE_GAP_S),
        alerts,
    )
    return alerts.read()


def stream_login_fail_pairwise(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    within_s: int = MAX_FAILURE_GAP_S,
) -> DataFrame:
    """Warn immediately when a failure arrives directly after another that is less than ``within_s`` seconds older.

    Attempts are compared in arrival order, so a late failure that follows a failure always triggers a warning.
    """
    job = StreamJob(spark, "login_pairs", data_dir, out_dir, options)
    schema = "user_id bigint, seq bigint, is_fail boolean, ts_s bigint"
    last_attempts = KeyedTable(
        job.state / "last_attempts", schema, ["user_id"], hashed=True
    )
    warnings = AppendTable(
        job.folder / "warnings",
        "seq bigint, user_id bigint, first_fail_s bigint, last_fail_s bigint, msg string",
    )

    def process_batch(batch: Batch) -> None:
        attempts = with_previous_row(batch.rows, last_attempts, batch.number)
        pairs = attempts.filter(
            f"is_fail AND before.is_fail AND ts_s < before.ts_s + {within_s:d}"
        )
        failure_times = pairs.selectExpr(
            "seq", "user_id", "before.ts_s AS first_fail_s", "ts_s AS last_fail_s"
        )
        warnings.append(
            failure_times.withColumn("msg", lit(WARNING_TEMPLATE.format(within_s))),
            batch.number,
        )

    job.run(
        _read_login_stream(job).selectExpr(
            "user_id", "seq", f"{IS_FAIL} AS is_fail", "ts_s"
        ),
        process_batch,
        in_seq_order=True,
    )
    return warnings.read()
