"""The two order timeout rules on a live stream. Events count however late they come, and correct the outputs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, least, lit, when

from shoppulse.jobs.orders import paid_flag
from shoppulse.jobs.orders.timeouts import (
    IS_CREATE_OR_PAY,
    OUTCOME_OUTPUTS,
    PAYMENT_TIMEOUT_S,
    match_creates_to_payments,
)
from shoppulse.operators.joins import join_lookup
from shoppulse.plans.lineage import cached
from shoppulse.sinks.tables import KeyedTable, SnapshotTable, read_all
from shoppulse.sources.logs import ORDERS
from shoppulse.streaming.job import DEFAULT_OPTIONS, Batch, StreamJob, StreamOptions

NEEDS_RECOMPUTE = "ts_s >= since_s"


def _read_event_stream(job: StreamJob) -> DataFrame:
    return (
        job.read(ORDERS)
        .filter(f"{IS_CREATE_OR_PAY} AND order_id IS NOT NULL AND ts_s IS NOT NULL")
        .drop("tx_id")
    )


def _get_orders_to_reevaluate(batch: Batch, pending: SnapshotTable) -> DataFrame:
    """Return the IDs of orders that have new events or are still pending."""
    return (
        batch.rows.select("order_id")
        .union(pending.read(before=batch.number).select("order_id"))
        .distinct()
    )


def _with_outcome(create_events: DataFrame, clock: int, within_s: int) -> DataFrame:
    """Add the ``outcome`` as of event time ``clock`` (null while pending) and its decision time, ``decided_s``."""
    deadline = col("create_s") + within_s
    outcome = when(col("pay_s").isNotNull(), "success").when(
        deadline <= clock, "timeout"
    )
    return create_events.withColumns(
        {"outcome": outcome, "decided_s": coalesce("pay_s", deadline)}
    )


def stream_order_timeout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    within_s: int = PAYMENT_TIMEOUT_S,
) -> DataFrame:
    """Report each create event as paid on time or, once event time reaches its deadline, as timed out.

    A late-arriving payment can turn a timeout into a success. Each micro-batch re-evaluates only its own orders
    and the pending ones, and only over the time range it can affect.
    """
    job = StreamJob(spark, "order_timeout", data_dir, out_dir, options)
    history = KeyedTable(
        job.state / "events",
        "seq bigint, order_id bigint, event_type string, ts_s bigint",
        ["ts_s", "order_id", "seq"],
    )
    pending = SnapshotTable(
        job.folder / "pending", "seq bigint, order_id bigint, create_s bigint"
    )
    schema = (
        "seq bigint, order_id bigint, create_s bigint, outcome string, decided_s bigint"
    )
    outputs = {
        outcome: KeyedTable(job.folder / name, schema, ["create_s", "order_id", "seq"])
        for outcome, name in OUTCOME_OUTPUTS.items()
    }

    def process_batch(batch: Batch) -> None:
        orders = _get_orders_to_reevaluate(batch, pending)

        def read_affected_rows(table: KeyedTable) -> DataFrame:
            in_lookback = col(table.keys[0]) > batch.reaches_back_to - within_s
            return table.read(
                batch.number,
                lambda df: join_lookup(df.filter(in_lookback), orders, ["order_id"]),
            )

        create_events = match_creates_to_payments(
            batch.rows.unionByName(read_affected_rows(history)), within_s
        )
        with cached(_with_outcome(create_events, batch.clock, within_s)) as outcomes:
            for outcome, output in outputs.items():
                output.revise(
                    read_affected_rows(output),
                    outcomes.filter(col("outcome") == outcome),
                    batch.number,
                )
            pending.replace(outcomes.filter("outcome IS NULL"), batch.number)
        history.upsert(batch.rows, batch.number)

    job.run(_read_event_stream(job), process_batch, time="ts_s")
    return read_all(outputs.values())


class _ReplayState:
    """Stores per-second event aggregates for all orders, and replay traces for orders created more than once."""

    def __init__(self, job: StreamJob, within_s: int):
        keys = ["ts_s", "order_id"]
        schema = "order_id bigint, ts_s bigint, create_seq bigint, pay_seq bigint"
        self._seconds = KeyedTable(job.state / "seconds", schema, keys)
        self._traces = KeyedTable(job.state / "traces", paid_flag.TRACE_SCHEMA, keys)
        self._within_s = within_s

    @contextmanager
    def advance(self, batch: Batch, orders: DataFrame) -> Iterator[DataFrame]:
        """Merge the batch into the state and yield warnings for the recreated ``orders`` from ``since_s`` onward."""
        min_seq_exprs = [F.min(name).alias(name) for name in ("create_seq", "pay_seq")]
        self._seconds.merge(
            paid_flag.aggregate_order_seconds(batch.rows), batch.number, *min_seq_exprs
        )
        replay_starts = orders.select("order_id", "since_s")
        in_range = col("ts_s") >= lit(replay_starts.agg(F.min("since_s")).first()[0])

        def with_replay_start(df: DataFrame) -> DataFrame:
            return join_lookup(df, replay_starts, ["order_id"])

        seconds_to_replay = self._seconds.read(
            batch.number + 1,
            lambda df: with_replay_start(df.filter(in_range)).filter(NEEDS_RECOMPUTE),
        )
        prior_traces = self._traces.read(
            batch.number,
            lambda df: with_replay_start(df).filter(f"NOT ({NEEDS_RECOMPUTE})"),
        )
        order_seconds = paid_flag.restore_order_seconds(
            with_replay_start(prior_traces), self._within_s
        ).unionByName(seconds_to_replay)
        with cached(paid_flag.replay_orders(order_seconds, self._within_s)) as replayed:
            self._traces.upsert(
                with_replay_start(replayed.filter("NOT is_warning")).filter(
                    NEEDS_RECOMPUTE
                ),
                batch.number,
            )
            yield paid_flag.extract_warnings(replayed)


def _get_orders_to_recompute(batch: Batch, summaries: KeyedTable) -> DataFrame:
    """Return updated summaries of the batch's orders, with the time ``since_s`` from which warnings may change.

    ``since_s`` is the earliest new event time for a previously replayed order, and the earliest overall otherwise.
    """
    first_event_time = least("first_create_s", "first_pay_s")
    batch_summaries = paid_flag.summarize_orders(batch.rows).withColumn(
        "news_s", first_event_time
    )
    stored_summaries = summaries.lookup(batch.rows, before=batch.number).withColumn(
        "has_trace", expr(paid_flag.IS_RECREATED)
    )
    by_order = batch_summaries.unionByName(
        stored_summaries, allowMissingColumns=True
    ).groupBy("order_id")
    resume_time = when(bool_or("has_trace"), F.min("news_s")).alias("since_s")
    return by_order.agg(*paid_flag.summary_merge_exprs(), resume_time).withColumn(
        "since_s", coalesce("since_s", first_event_time)
    )


def stream_order_timeout_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    within_s: int = PAYMENT_TIMEOUT_S,
) -> DataFrame:
    """Emit warnings for orders that are unpaid at their deadline, as soon as event time passes it.

    Uses the same rule as ``order_timeout_state``. A late-arriving payment retracts any warning it invalidates.
    An order that is created repeatedly is replayed only from its earliest new event onward.
    """
    job = StreamJob(spark, "missed_deadlines", data_dir, out_dir, options)
    summaries = KeyedTable(job.state / "orders", paid_flag.SUMMARY_SCHEMA, ["order_id"])
    replay_state = _ReplayState(job, within_s)
    schema = "order_id bigint, deadline_s bigint, outcome string"
    pending = SnapshotTable(job.folder / "pending", schema)
    warnings = KeyedTable(job.folder / "warnings", schema, ["deadline_s", "order_id"])

    def process_batch(batch: Batch) -> None:
        with (
            cached(_get_orders_to_recompute(batch, summaries)) as orders,
            replay_state.advance(
                batch, orders.filter(paid_flag.IS_RECREATED)
            ) as replayed_warnings,
        ):
            summaries.upsert(orders, batch.number)
            in_range = col("deadline_s") >= orders.agg(F.min("since_s")).first()[0]

            def find_stale_warnings(df: DataFrame) -> DataFrame:
                return join_lookup(df.filter(in_range), orders, ["order_id"]).filter(
                    "deadline_s >= since_s"
                )

            pending_warnings = join_lookup(
                pending.read(before=batch.number), orders, ["order_id"], "left"
            )
            pending_warnings = pending_warnings.filter(
                "since_s IS NULL OR deadline_s < since_s"
            ).select(*pending.schema.names)
            candidates = pending_warnings.union(replayed_warnings).union(
                paid_flag.find_single_create_timeouts(orders, within_s)
            )
            is_expired = col("deadline_s") < batch.clock
            warnings.revise(
                warnings.read(batch.number, find_stale_warnings),
                candidates.filter(is_expired),
                batch.number,
            )
            pending.replace(candidates.filter(~is_expired), batch.number)

    job.run(_read_event_stream(job), process_batch, time="ts_s")
    return warnings.read()
