"""Measure out-of-order arrival in the logs to show which rows a lateness threshold would drop."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit

from shoppulse.operators.ordered import OrderedGroups, running_max
from shoppulse.sinks.outputs import JobOutput
from shoppulse.sources.logs import (
    AD_CLICKS,
    LOGINS,
    ORDERS,
    RECEIPTS,
    SENSOR_READINGS,
    USER_BEHAVIOR,
)

TIMESTAMPED_LOGS = (USER_BEHAVIOR, AD_CLICKS, LOGINS, ORDERS, RECEIPTS, SENSOR_READINGS)


def with_lag(df: DataFrame) -> DataFrame:
    """Add ``lag_s``, the number of seconds a row is behind its log's running maximum event time.

    On overflow, the lag is capped at the maximum bigint value.
    """
    with_max_time = (
        OrderedGroups.of(df, ["log_no"], ["seq"])
        .scan(clock=running_max(col("ts_s")))
        .rows
    )
    lag_expr = f"IF(ts_s IS NULL, NULL, coalesce(try_subtract(clock, ts_s), {2**63 - 1})) AS lag_s"
    return with_max_time.selectExpr(*df.columns, lag_expr)


def late_row_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """For each log, count the rows with no timestamp and those at least one and three seconds late."""
    logs = [
        log.read(spark, data_dir).selectExpr(f"{log_no} AS log_no", "seq", "ts_s")
        for log_no, log in enumerate(TIMESTAMPED_LOGS)
    ]
    # Add one placeholder row per log so that empty logs still appear in the report.
    placeholders = spark.range(len(logs), numPartitions=1).selectExpr(
        "CAST(id AS INT) AS log_no"
    )
    lags = with_lag(reduce(DataFrame.unionByName, logs)).unionByName(
        placeholders, allowMissingColumns=True
    )
    report = lags.groupBy("log_no").agg(
        expr("count(seq) AS row_cnt"),
        expr("count(seq) - count(ts_s) AS untimed_cnt"),
        expr("count_if(lag_s >= 1) AS behind_1s_cnt"),
        expr("count_if(lag_s >= 3) AS behind_3s_cnt"),
        expr("coalesce(max(lag_s), 0) AS max_lag_s"),
    )
    log_name = get(lit([log.name for log in TIMESTAMPED_LOGS]), "log_no").alias(
        "log_name"
    )
    return JobOutput(spark, out_dir).publish(
        "lateness", report.select(log_name, *report.columns[1:])
    )
