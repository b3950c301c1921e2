"""Match payments and receipts by transaction id, with no time limit.

A payment is any order event with a transaction id. Each side is deduplicated by transaction id,
keeping the latest row by event time, then ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, expr, when

from shoppulse.functions.time import MAX_ABS_SECONDS_FOR_DATE, utc_day
from shoppulse.jobs.orders.timeouts import PAYMENT_TIMEOUT_S, read_create_and_pay_events
from shoppulse.operators.joins import join_lookup
from shoppulse.operators.ranking import get_last_row_per_key
from shoppulse.sinks.outputs import JobOutput
from shoppulse.sources.feeds import ORDER_FEED, RECEIPT_FEED, bad_lines, check_lines
from shoppulse.sources.logs import CSV_LANDING, ORDERS, RECEIPTS

HAS_TRANSACTION = "tx_id != '' AND ts_s IS NOT NULL"
UNMATCHED_OUTPUTS = {
    "unmatched_pay": "unmatched_pays",
    "unmatched_receipt": "unmatched_receipts",
}
STATUS_OUTPUTS = {"matched": "matched", **UNMATCHED_OUTPUTS}


def match_status() -> Column:
    """Build the ``match_status`` column, treating a null ``pay_s`` or ``receipt_s`` as a missing side."""
    return expr(
        "CASE WHEN receipt_s IS NULL THEN 'unmatched_pay' WHEN pay_s IS NULL THEN 'unmatched_receipt' "
        "ELSE 'matched' END AS match_status"
    )


def _read_valid_payments(
    spark: SparkSession,
    data_dir: str,
    output: JobOutput,
    max_abs_time: int | None = None,
) -> DataFrame:
    # Other event types normally have no transaction id, so filter them out first to avoid quarantining them.
    payment_candidates = ORDERS.read(spark, data_dir).filter(
        "event_type = 'pay' OR tx_id != ''"
    )
    return output.keep(
        payment_candidates, expr(HAS_TRANSACTION), "set_aside_pays", max_abs_time
    )


def _read_valid_receipts(
    spark: SparkSession,
    data_dir: str,
    output: JobOutput,
    max_abs_time: int | None = None,
) -> DataFrame:
    return output.keep(
        RECEIPTS.read(spark, data_dir),
        expr(HAS_TRANSACTION),
        "set_aside_receipts",
        max_abs_time,
    )


def _get_latest_per_transaction(
    df: DataFrame, value_col: str, time_alias: str
) -> DataFrame:
    latest = get_last_row_per_key(
        df.select("tx_id", "ts_s", "seq", value_col), ["tx_id"], ["ts_s", "seq"]
    )
    return latest.select("tx_id", value_col, col("ts_s").alias(time_alias))


def match_transactions(payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Deduplicate payments and receipts by transaction id, then full outer join them into one row per transaction."""
    joined = _get_latest_per_transaction(payments, "order_id", "pay_s").join(
        _get_latest_per_transaction(receipts, "pay_channel", "receipt_s"),
        "tx_id",
        "full",
    )
    return joined.select(
        "tx_id", match_status(), "order_id", "pay_s", "pay_channel", "receipt_s"
    )


def tx_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile payments with receipts, writing matches, unmatched payments and unmatched receipts separately."""
    output = JobOutput(spark, out_dir)
    transactions = match_transactions(
        _read_valid_payments(spark, data_dir, output),
        _read_valid_receipts(spark, data_dir, output),
    )
    return output.route(transactions, "match_status", STATUS_OUTPUTS)


def reconciliation_by_channel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate match status counts and payment-to-receipt time gaps by day and payment channel."""
    output = JobOutput(spark, out_dir)
    payments = _read_valid_payments(spark, data_dir, output, MAX_ABS_SECONDS_FOR_DATE)
    receipts = _read_valid_receipts(spark, data_dir, output, MAX_ABS_SECONDS_FOR_DATE)
    transactions = match_transactions(payments, receipts)
    gap = F.abs(col("receipt_s") - col("pay_s"))
    day = utc_day(coalesce("pay_s", "receipt_s"))
    grouped = transactions.fillna("", ["pay_channel"]).groupBy(day, "pay_channel")
    counts = [
        count_if(col("match_status") == status).alias(f"{status}_cnt")
        for status in STATUS_OUTPUTS
    ]
    return output.publish(
        "channels",
        grouped.agg(
            *counts, avg(gap).alias("mean_gap_s"), F.max(gap).alias("max_gap_s")
        ),
    )


def compute_settlement_status(
    events: DataFrame, receipts: DataFrame, within_s: int
) -> DataFrame:
    """Derive each order's status from its earliest create event, its first payment and that payment's receipt."""
    orders = events.groupBy("order_id").agg(
        expr("min(IF(event_type = 'create', ts_s, NULL)) AS create_s"),
        expr("min(IF(event_type = 'pay', struct(ts_s, seq, tx_id), NULL)) AS pay"),
    )
    orders = orders.selectExpr("order_id", "create_s", "pay.ts_s AS pay_s", "pay.tx_id")
    joined = join_lookup(
        orders,
        _get_latest_per_transaction(receipts, "pay_channel", "receipt_s"),
        ["tx_id"],
        "left",
    )
    status = (
        when(col("create_s").isNull(), "no_create")
        .when(col("pay_s").isNull(), "unpaid")
        .when(col("receipt_s").isNull(), "no_receipt")
        .when(col("pay_s") >= col("create_s") + within_s, "settled_late")
        .otherwise("settled")
    )
    return joined.select(
        "order_id", "create_s", "pay_s", "pay_channel", status.alias("order_status")
    )


def order_settlement_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    within_s: int = PAYMENT_TIMEOUT_S,
) -> DataFrame:
    """Report whether each order was created, paid and confirmed by a receipt, and whether payment was on time."""
    output = JobOutput(spark, out_dir)
    events = read_create_and_pay_events(spark, data_dir, output)
    receipts = _read_valid_receipts(spark, data_dir, output)
    return output.publish(
        "orders", compute_settlement_status(events, receipts, within_s)
    )


def landing_unmatched_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find unmatched transactions in the order and receipt landing files before they are loaded."""
    output = JobOutput(spark, out_dir)
    feeds = (ORDER_FEED, RECEIPT_FEED)
    lines = CSV_LANDING.read(spark, data_dir).filter(
        col("feed").isin([feed.name for feed in feeds])
    )
    validated = output.share(check_lines(lines.distinct(), feeds))
    output.publish("quarantine", bad_lines(validated))

    payments = ORDER_FEED.records(validated).selectExpr("tx_id", "ts_s AS pay_s")
    receipts = RECEIPT_FEED.records(validated).selectExpr("tx_id", "ts_s AS receipt_s")
    events = payments.unionByName(receipts, allowMissingColumns=True).filter(
        "tx_id != ''"
    )
    transactions = events.groupBy("tx_id").agg(
        F.max("pay_s").alias("pay_s"),
        F.max("receipt_s").alias("receipt_s"),
        count("*").alias("line_cnt"),
    )
    unmatched = transactions.filter("pay_s IS NULL OR receipt_s IS NULL").select(
        "tx_id",
        match_status(),
        "line_cnt",
        coalesce("pay_s", "receipt_s").alias("last_ts_s"),
    )
    return output.route(unmatched, "match_status", UNMATCHED_OUTPUTS)
