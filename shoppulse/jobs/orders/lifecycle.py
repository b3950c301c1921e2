"""Current order state, payment deadlines and payment delay statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, timestamp_seconds

from shoppulse.functions.time import (
    DAY,
    HOUR,
    MAX_ABS_SECONDS_FOR_MILLIS,
    MAX_ABS_SECONDS_FOR_TIMESTAMP,
    utc_day,
    format_utc,
    window_end,
    window_end_ms,
)
from shoppulse.jobs.orders.timeouts import PAYMENT_TIMEOUT_S, read_create_and_pay_events
from shoppulse.locations import resolve_output_folder
from shoppulse.operators.ordered import OrderedGroups, running_min
from shoppulse.sinks.outputs import JobOutput
from shoppulse.sinks.tables import KeyedTable
from shoppulse.sources.logs import ORDERS
from shoppulse.streaming.portions import merge_incrementally

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

ORDER_STATE_SCHEMA = """
    order_id bigint, first_create_s bigint, first_pay_s bigint,
    last_event struct<ts_s: bigint, seq: bigint, event_type: string>, event_cnt bigint
"""


def order_deadline_times(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    within_s: int = PAYMENT_TIMEOUT_S,
) -> DataFrame:
    """Derive UTC date columns and the payment deadline for each create event, flagging deadlines on a later day."""
    out = JobOutput(spark, out_dir)
    create_events = out.require(
        ORDERS.read(spark, data_dir).filter("event_type = 'create'"),
        "ts_s",
        reach=MAX_ABS_SECONDS_FOR_TIMESTAMP,
    )
    created_at = timestamp_seconds("ts_s")
    deadlines = create_events.select(
        "seq",
        "order_id",
        created_at.alias("created_at"),
        format_utc("ts_s").alias("created_text"),
        utc_day("ts_s").alias("created_day"),
        (created_at + expr(f"INTERVAL {within_s:d} SECONDS")).alias("pay_deadline"),
        timestamp_seconds(window_end("ts_s", DAY)).alias("next_midnight"),
    )
    return out.publish(
        "deadlines",
        deadlines.withColumn("crosses_midnight", expr("pay_deadline >= next_midnight")),
    )


def _state_merge_exprs() -> list[Column]:
    return [
        F.min("first_create_s").alias("first_create_s"),
        F.min("first_pay_s").alias("first_pay_s"),
        F.max("last_event").alias("last_event"),
        F.sum("event_cnt").alias("event_cnt"),
    ]


def order_states(events: DataFrame) -> DataFrame:
    """Aggregate events into one mergeable row per order: first create and pay times, latest event and event count."""
    partial_states = events.selectExpr(
        "order_id",
        "IF(event_type = 'create', ts_s, NULL) AS first_create_s",
        "IF(event_type = 'pay', ts_s, NULL) AS first_pay_s",
        "struct(ts_s, seq, event_type) AS last_event",
        "1 AS event_cnt",
    )
    return partial_states.groupBy("order_id").agg(*_state_merge_exprs())


def order_state_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, portions: int = 2
) -> DataFrame:
    """Incrementally merge new order events into a persisted table of each order's current state."""
    table = KeyedTable(
        resolve_output_folder(spark, out_dir) / "order_state",
        ORDER_STATE_SCHEMA,
        ["order_id"],
    )
    events = JobOutput(spark, out_dir).require(
        ORDERS.read(spark, data_dir), "order_id", "ts_s"
    )
    merge_incrementally(events, table, order_states, _state_merge_exprs(), portions)
    return table.read().selectExpr(
        "order_id",
        "first_create_s",
        "first_pay_s",
        "last_event.event_type AS last_event_type",
        "last_event.ts_s AS last_ts_s",
        "event_cnt",
    )


def compute_payment_delays(events: DataFrame) -> DataFrame:
    """Return each order's earliest ``create_s`` and the ``delay_s`` until its first payment at or after that time."""
    flagged_events = events.withColumn("is_pay", col("event_type") == "pay")
    groups = OrderedGroups.of(flagged_events, ["order_id"], ["ts_s", "is_pay", "seq"])
    with_create_time = groups.scan(
        create_s=running_min(expr("IF(is_pay, NULL, ts_s)"))
    ).rows
    payments = with_create_time.filter("is_pay AND create_s IS NOT NULL")
    return payments.groupBy("order_id", "create_s").agg(
        expr("min(ts_s - create_s) AS delay_s")
    )


def payment_delay_quantiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report approximate p50, p90 and p99 payment delays by creation hour, to assess the 15-minute timeout."""
    out = JobOutput(spark, out_dir)
    delays = compute_payment_delays(
        read_create_and_pay_events(spark, data_dir, out, MAX_ABS_SECONDS_FOR_MILLIS)
    )
    by_hour = delays.groupBy(window_end_ms("create_s", HOUR))
    quantiles = percentile_approx("delay_s", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    summary = by_hour.agg(count("*").alias("order_cnt"), quantiles.alias("q"))
    return out.publish(
        "delays",
        summary.selectExpr(
            "window_end_ms",
            "order_cnt",
            "q[0] AS p50_s",
            "q[1] AS p90_s",
            "q[2] AS p99_s",
        ),
    )
