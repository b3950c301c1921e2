"""Detect repeated login failures within a short time interval.

Each user's attempts are ordered by event time, then ``seq``. By default, two failures match if they are
less than two seconds apart. Except in burst detection, they must also be consecutive attempts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from shoppulse.functions.time import MINUTE
from shoppulse.operators.ordered import OrderedGroups
from shoppulse.operators.patterns import label_bursts, label_runs, match_consecutive
from shoppulse.sinks.outputs import JobOutput
from shoppulse.sources.logs import LOGINS

# Default exclusive limit on the gap between failures, and the message format downstream consumers expect.
MAX_FAILURE_GAP_S = 2
WARNING_TEMPLATE = "login fail in {} seconds."

EVENT_TIME_ORDER = ["ts_s", "seq"]
IS_FAIL = "event_type = 'fail'"


def read_valid_logins(spark: SparkSession, data_dir: str, out: JobOutput) -> DataFrame:
    """Read login attempts, quarantining rows without a user ID or timestamp."""
    return out.require(
        LOGINS.read(spark, data_dir), "user_id", "ts_s", name="set_aside_logins"
    )


def find_consecutive_failure_pairs(
    logins: DataFrame, within_s: int = MAX_FAILURE_GAP_S
) -> DataFrame:
    """Return each user's consecutive failures less than ``within_s`` apart, as ``first`` and ``second`` structs."""
    stages = {"first": expr(IS_FAIL), "second": expr(IS_FAIL)}
    return match_consecutive(
        logins, ["user_id"], EVENT_TIME_ORDER, "ts_s", stages, within_s
    )


def to_pattern_matches(pairs: DataFrame) -> DataFrame:
    """Flatten each pair to its second event, with the first event's ``seq`` as ``begin_seq``."""
    return pairs.selectExpr(
        "second.seq",
        "first.seq AS begin_seq",
        "user_id",
        "second.ip",
        "second.event_type",
    )


def assign_failure_bursts(logins: DataFrame) -> DataFrame:
    """Assign each user's failures to two-second bursts, identified by ``burst_start``."""
    return label_bursts(logins.filter(IS_FAIL), ["user_id"], "ts_s", "seq")


def build_burst_alerts(bursts: DataFrame) -> DataFrame:
    """Return the first failure and the failure count (``fails``) of each burst with multiple failures."""
    burst_stats = bursts.groupBy("user_id", "burst_start").agg(
        F.min(struct("ts_s", "seq", "ip", "event_type")).alias("first"),
        count("*").alias("fails"),
    )
    alerts = burst_stats.filter("fails > 1")
    return alerts.select(
        "first.seq", "user_id", "first.ip", "first.event_type", "first.ts_s", "fails"
    )


def find_failure_runs(logins: DataFrame, within_s: int) -> DataFrame:
    """Summarize each run of two or more consecutive failures with gaps under ``within_s``, counting distinct IPs."""
    continues_run = expr(
        f"{IS_FAIL} AND before.{IS_FAIL} AND ts_s < before.ts_s + {within_s:d}"
    )
    groups = OrderedGroups.of(logins, ["user_id"], EVENT_TIME_ORDER)
    failures = label_runs(
        groups, ["event_type", "ts_s"], continues_run, col("seq")
    ).rows.filter(IS_FAIL)
    runs = failures.groupBy(col("run").alias("first_seq"), "user_id").agg(
        F.min("ts_s").alias("start_s"),
        F.max("ts_s").alias("end_s"),
        count("*").alias("fails"),
        expr("count(DISTINCT nullif(ip, '')) AS ip_cnt"),
    )
    return runs.filter("fails > 1")


def takeovers(logins: DataFrame, num_failures: int, within_s: int) -> DataFrame:
    """Find successful logins directly after ``num_failures`` failures and less than ``within_s`` after the first."""
    stages = {f"fail_{i}": expr(IS_FAIL) for i in range(num_failures)}
    stages["success"] = expr("event_type = 'success'")
    matches = match_consecutive(
        logins, ["user_id"], EVENT_TIME_ORDER, "ts_s", stages, within_s
    )
    return matches.selectExpr(
        "success.seq",
        "user_id",
        "success.ip",
        "success.ts_s",
        "fail_0.ts_s AS first_fail_s",
    )


def login_fail_pattern(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    within_s: int = MAX_FAILURE_GAP_S,
) -> DataFrame:
    """Find every failed login that directly follows another by the same user in under ``within_s`` seconds."""
    out = JobOutput(spark, out_dir)
    return out.publish(
        "matches",
        to_pattern_matches(
            find_consecutive_failure_pairs(
                read_valid_logins(spark, data_dir, out), within_s
            )
        ),
    )


def login_fail_pairwise(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    within_s: int = MAX_FAILURE_GAP_S,
) -> DataFrame:
    """Emit a warning with both timestamps for each pair of consecutive failures less than ``within_s`` apart."""
    out = JobOutput(spark, out_dir)
    pairs = find_consecutive_failure_pairs(
        read_valid_logins(spark, data_dir, out), within_s
    )
    warnings = pairs.selectExpr(
        "second.seq",
        "user_id",
        "first.ts_s AS first_fail_s",
        "second.ts_s AS last_fail_s",
    )
    return out.publish(
        "warnings", warnings.withColumn("msg", lit(WARNING_TEMPLATE.format(within_s)))
    )


def login_fail_buffered(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one alert per burst, rather than per pair, when a user has multiple failures in two seconds."""
    out = JobOutput(spark, out_dir)
    return out.publish(
        "alerts",
        build_burst_alerts(
            assign_failure_bursts(read_valid_logins(spark, data_dir, out))
        ),
    )


def login_fail_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    within_s: int = MAX_FAILURE_GAP_S,
) -> DataFrame:
    """Report one incident per run of rapid failures, with failure and IP counts to assess brute-force attacks."""
    out = JobOutput(spark, out_dir)
    return out.publish(
        "incidents",
        find_failure_runs(read_valid_logins(spark, data_dir, out), within_s),
    )


def login_fail_then_success(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fails: int = 3,
    within_s: int = MINUTE,
) -> DataFrame:
    """Detect possible account takeovers: by default, three failures and then a success, all within a minute."""
    out = JobOutput(spark, out_dir)
    return out.publish(
        "takeovers", takeovers(read_valid_logins(spark, data_dir, out), fails, within_s)
    )
