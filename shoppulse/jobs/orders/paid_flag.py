"""The paid-flag rule for order timeouts.

A pay marks its order as paid, and a create sets a deadline unless the order is so marked. A deadline
comes after the events of its second, warns unless the mark is set, and clears it.

For an order that is created in one second only, that comes down to comparing two times. Otherwise each
create depends on all earlier deadlines, and the order has to be replayed in sequence. A replay takes one
step per second in which the order has events, however many, and no more memory than its open deadlines.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by

from shoppulse.operators.joins import join_lookup
from shoppulse.plans.lineage import materialize

TIMEOUT_OUTCOME = "order timeout"
SUMMARY_SCHEMA = (
    "order_id bigint, first_create_s bigint, last_create_s bigint, first_pay_s bigint"
)
TRACE_SCHEMA = "order_id bigint, ts_s bigint, sets_deadline boolean, paid_until bigint"
IS_RECREATED = "first_create_s < last_create_s"
_MAX_TIME_SENTINEL = 1 << 62


def summary_merge_exprs() -> list[Column]:
    return [
        F.min("first_create_s").alias("first_create_s"),
        F.max("last_create_s").alias("last_create_s"),
        F.min("first_pay_s").alias("first_pay_s"),
    ]


def summarize_orders(events: DataFrame) -> DataFrame:
    """Aggregate events into one mergeable row per order: first and last create times and first payment time."""
    partial_summaries = events.selectExpr(
        "order_id",
        "IF(event_type = 'create', ts_s, NULL) AS first_create_s",
        "IF(event_type = 'create', ts_s, NULL) AS last_create_s",
        "IF(event_type = 'pay', ts_s, NULL) AS first_pay_s",
    )
    return partial_summaries.groupBy("order_id").agg(*summary_merge_exprs())


def find_single_create_timeouts(summaries: DataFrame, within_s: int) -> DataFrame:
    """Return warnings for orders with a single create time and no payment at or before their deadline."""
    deadlines = summaries.where("first_create_s = last_create_s").withColumn(
        "ts_s", col("first_create_s") + within_s
    )
    return _as_warnings(deadlines.where("first_pay_s IS NULL OR first_pay_s > ts_s"))


def aggregate_order_seconds(events: DataFrame) -> DataFrame:
    """Return the ``seq`` of the first create and pay events per order and second, which is all a replay needs."""
    return events.groupBy("order_id", "ts_s").agg(
        expr("min(IF(event_type = 'create', seq, NULL)) AS create_seq"),
        expr("min(IF(event_type = 'pay', seq, NULL)) AS pay_seq"),
    )


def replay_orders(order_seconds: DataFrame, within_s: int) -> DataFrame:
    """Replay ``aggregate_order_seconds`` output, emitting warning rows (``is_warning``) and a trace row per second.

    A trace row records ``sets_deadline`` and ``paid_until``, the time until which the order counts as paid if no
    more events occur. That is enough for ``restore_order_seconds`` to resume the replay from any point in time.
    """

    def replay_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_order_id, is_paid, deadlines = None, False, deque()

        def expire_deadlines(before: int) -> Iterator[tuple]:
            nonlocal is_paid
            while deadlines and deadlines[0] < before:
                deadline = deadlines.popleft()
                if not is_paid:
                    yield current_order_id, deadline, False, -_MAX_TIME_SENTINEL, True
                is_paid = False

        columns = ["order_id", "ts_s", "sets_deadline", "paid_until", "is_warning"]
        for batch in batches:
            rows = []
            for order_id, ts_s, starts_with_create, has_payment in batch.itertuples(
                index=False, name=None
            ):
                rows.extend(
                    expire_deadlines(
                        before=(
                            ts_s if order_id == current_order_id else _MAX_TIME_SENTINEL
                        )
                    )
                )
                if order_id != current_order_id:
                    current_order_id, is_paid = order_id, False
                if sets_deadline := starts_with_create and not is_paid:
                    deadlines.append(ts_s + within_s)
                is_paid = is_paid or has_payment
                paid_until = (
                    (deadlines[0] if deadlines else _MAX_TIME_SENTINEL)
                    if is_paid
                    else -_MAX_TIME_SENTINEL
                )
                rows.append((order_id, ts_s, sets_deadline, paid_until, False))
            yield pd.DataFrame(rows, columns=columns)
        yield pd.DataFrame(
            list(expire_deadlines(before=_MAX_TIME_SENTINEL)), columns=columns
        )

    steps = order_seconds.selectExpr(
        "order_id",
        "ts_s",
        "create_seq <=> least(create_seq, pay_seq)",
        "pay_seq IS NOT NULL",
    )
    sorted_steps = steps.repartition("order_id").sortWithinPartitions(
        "order_id", "ts_s"
    )
    return sorted_steps.mapInPandas(
        replay_partition, f"{TRACE_SCHEMA}, is_warning boolean"
    )


def extract_warnings(replayed: DataFrame) -> DataFrame:
    return _as_warnings(replayed.where("is_warning"))


def restore_order_seconds(trace: DataFrame, within_s: int) -> DataFrame:
    """Build ``aggregate_order_seconds`` rows that restore each order's state at ``since_s`` from its prior ``trace``.

    These are the create events with open deadlines, plus a synthetic payment at ``since_s - 1`` if the flag is set.
    """
    create_events = trace.where(f"sets_deadline AND ts_s + {within_s:d} >= since_s")
    create_events = create_events.selectExpr(
        "order_id", "ts_s", "'create' AS event_type", "0L AS seq"
    )
    latest_state = trace.groupBy("order_id", "since_s").agg(
        max_by("paid_until", "ts_s").alias("paid_until")
    )
    pay_events = latest_state.where("paid_until >= since_s").selectExpr(
        "order_id", "since_s - 1", "'pay'", "1L"
    )
    return aggregate_order_seconds(create_events.union(pay_events))


def missed_deadlines(events: DataFrame, within_s: int) -> DataFrame:
    """Return a warning for each ``deadline_s`` at which an order is unpaid, given all its create and pay events."""
    is_paid_on_time = f"first_create_s = last_create_s AND first_pay_s <= first_create_s + {within_s:d}"
    summaries = materialize(
        summarize_orders(events).where(f"({is_paid_on_time}) IS NOT TRUE")
    )
    recreated_events = join_lookup(
        events, summaries.where(IS_RECREATED), ["order_id"], "left_semi"
    )
    return find_single_create_timeouts(summaries, within_s).union(
        extract_warnings(
            replay_orders(aggregate_order_seconds(recreated_events), within_s)
        )
    )


def _as_warnings(deadlines: DataFrame) -> DataFrame:
    return deadlines.select(
        "order_id",
        col("ts_s").alias("deadline_s"),
        lit(TIMEOUT_OUTCOME).alias("outcome"),
    )
