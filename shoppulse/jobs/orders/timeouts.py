"""Detect orders that are not paid within 15 minutes, using two rules that differ in edge cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shoppulse.functions.time import MAX_ABS_ARITHMETIC_TIME, MINUTE
from shoppulse.jobs.orders.paid_flag import missed_deadlines
from shoppulse.operators.patterns import match_followed_by
from shoppulse.sinks.outputs import JobOutput
from shoppulse.sources.logs import ORDERS

PAYMENT_TIMEOUT_S = 15 * MINUTE
OUTCOME_OUTPUTS = {"success": "successes", "timeout": "timeouts"}
IS_CREATE_OR_PAY = "event_type IN ('create', 'pay')"


def read_create_and_pay_events(
    spark: SparkSession,
    data_dir: str,
    out: JobOutput,
    max_abs_time: int = MAX_ABS_ARITHMETIC_TIME,
) -> DataFrame:
    """Read create and pay events, quarantining rows with no order ID or a missing or out-of-range timestamp."""
    return out.require(
        ORDERS.read(spark, data_dir).filter(IS_CREATE_OR_PAY),
        "order_id",
        "ts_s",
        reach=max_abs_time,
    )


def match_creates_to_payments(events: DataFrame, within_s: int) -> DataFrame:
    """Return create events with ``pay_s``, the order's first payment in ``[create_s, create_s + within_s)`` or null."""
    stages = {
        "create_s": expr("event_type = 'create'"),
        "pay_s": expr("event_type = 'pay'"),
    }
    matches = match_followed_by(events, ["order_id"], "ts_s", "seq", stages, within_s)
    return matches.selectExpr("seq", "order_id", "ts_s AS create_s", "pay_s")


def order_timeout_pattern(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    within_s: int = PAYMENT_TIMEOUT_S,
) -> DataFrame:
    """Classify each create event as a success if a payment follows in under ``within_s``, otherwise as a timeout."""
    out = JobOutput(spark, out_dir)
    create_events = match_creates_to_payments(
        read_create_and_pay_events(spark, data_dir, out), within_s
    )
    outcomes = create_events.withColumn(
        "outcome", expr("IF(pay_s IS NULL, 'timeout', 'success')")
    )
    return out.route(outcomes, "outcome", OUTCOME_OUTPUTS)


def order_timeout_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    within_s: int = PAYMENT_TIMEOUT_S,
) -> DataFrame:
    """Warn about orders unpaid at their deadline. Payments before the create event or exactly at the deadline count."""
    out = JobOutput(spark, out_dir)
    return out.publish(
        "warnings",
        missed_deadlines(read_create_and_pay_events(spark, data_dir, out), within_s),
    )
