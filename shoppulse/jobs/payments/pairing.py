"""One-to-one matching of payments and receipts within a time tolerance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from shoppulse.functions.time import MINUTE
from shoppulse.jobs.payments.reconciliation import (
    HAS_TRANSACTION,
    STATUS_OUTPUTS,
    match_status,
)
from shoppulse.operators.joins import join_lookup
from shoppulse.operators.ordered import OrderedGroups, latest, lag, row_number
from shoppulse.plans.lineage import cached
from shoppulse.sinks.tables import KeyedTable, read_all
from shoppulse.sources.logs import ORDERS, RECEIPTS
from shoppulse.streaming.job import DEFAULT_OPTIONS, Batch, StreamJob, StreamOptions

OUTCOME_SCHEMA = """
    last_s bigint, tx_id string, outcome_id bigint, match_status string,
    pay_seq bigint, pay_s bigint, order_id bigint, receipt_seq bigint, receipt_s bigint, pay_channel string
"""


def union_payments_and_receipts(payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Union the payments and receipts that have a transaction id and a timestamp, adding an ``is_receipt`` flag."""
    payments = payments.selectExpr(
        "tx_id", "ts_s", "false AS is_receipt", "seq", "order_id"
    )
    receipts = receipts.selectExpr(
        "tx_id", "ts_s", "true AS is_receipt", "seq", "pay_channel"
    )
    return payments.unionByName(receipts, allowMissingColumns=True).filter(
        HAS_TRANSACTION
    )


def match_one_to_one(events: DataFrame, wait_s: int) -> DataFrame:
    """Return one outcome per matched pair or unmatched event from ``union_payments_and_receipts``.

    Each transaction's events are ordered by time, with payments first on ties. An event matches the
    previous one if that is still unmatched, of the opposite type and at most ``wait_s`` older. In a
    chain of events that could each match their neighbour, the first two pair, then the next two, and so on.
    """
    groups = OrderedGroups.of(events, ["tx_id"], ["ts_s", "is_receipt", "seq"])
    groups = groups.scan(place=row_number(), before=lag("is_receipt", "ts_s"))
    chain_start = expr(
        f"IF(is_receipt != before.is_receipt AND ts_s <= before.ts_s + {wait_s:d}, NULL, place)"
    )
    chained = groups.scan(chain_start=latest(chain_start)).rows
    outcomes = chained.groupBy(
        "tx_id", expr("place - (place - chain_start) % 2 AS first_place")
    ).agg(
        F.max("ts_s").alias("last_s"),
        expr("max(IF(is_receipt, NULL, seq)) AS pay_seq"),
        expr("max(IF(is_receipt, NULL, ts_s)) AS pay_s"),
        F.max("order_id").alias("order_id"),
        expr("max(IF(is_receipt, seq, NULL)) AS receipt_seq"),
        expr("max(IF(is_receipt, ts_s, NULL)) AS receipt_s"),
        F.max("pay_channel").alias("pay_channel"),
    )
    # The two logs have independent sequence numbers, so this id is unique only within one status.
    outcome_id = coalesce("pay_seq", "receipt_seq").alias("outcome_id")
    return outcomes.drop("first_place").select("*", outcome_id, match_status())


def _unpack_outcomes(outcomes: DataFrame) -> DataFrame:
    """Unpivot outcomes into their original payment and receipt events."""
    events = outcomes.selectExpr(
        "tx_id",
        "stack(2, pay_s, false, pay_seq, order_id, NULL, receipt_s, true, receipt_seq, NULL, pay_channel)"
        " AS (ts_s, is_receipt, seq, order_id, pay_channel)",
    )
    return events.filter("seq IS NOT NULL")


def stream_tx_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    wait_s: int = MINUTE,
) -> DataFrame:
    """Match streaming payments and receipts one to one by transaction id if they are at most ``wait_s`` apart.

    Late events are never dropped. The three output tables are the job's only state: a new event reopens
    its transaction's outcomes from ``wait_s`` before its timestamp onwards, and their events are rematched.
    """
    job = StreamJob(spark, "transaction_pairs", data_dir, out_dir, options)
    tables = {
        status: KeyedTable(
            job.folder / name, OUTCOME_SCHEMA, ["last_s", "tx_id", "outcome_id"]
        )
        for status, name in STATUS_OUTPUTS.items()
    }

    def process_batch(batch: Batch) -> None:
        tx_cutoffs = batch.rows.groupBy("tx_id").agg(
            (F.min("ts_s") - wait_s).alias("reopens_from")
        )

        def filter_affected(outcomes: DataFrame) -> DataFrame:
            recent = outcomes.filter(col("last_s") >= batch.earliest - wait_s)
            return join_lookup(recent, tx_cutoffs, ["tx_id"]).filter(
                "last_s >= reopens_from"
            )

        reopened = reduce(
            DataFrame.unionByName,
            (table.read(batch.number, filter_affected) for table in tables.values()),
        )
        # In the first batch, caching would stop the optimiser from detecting that reopened is empty.
        with (
            cached(reopened, only_if=batch.clock_before is not None),
            cached(
                match_one_to_one(
                    batch.rows.unionByName(_unpack_outcomes(reopened)), wait_s
                )
            ) as outcomes,
        ):
            for status, table in tables.items():
                has_status = col("match_status") == status
                table.revise(
                    reopened.filter(has_status),
                    outcomes.filter(has_status),
                    batch.number,
                )

    job.run(
        union_payments_and_receipts(job.read(ORDERS), job.read(RECEIPTS)),
        process_batch,
        time="ts_s",
    )
    return read_all(tables.values()).drop("last_s", "outcome_id", "pay_s", "receipt_s")
