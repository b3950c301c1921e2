from __future__ import annotations

from pathlib import Path

from shoppulse import read_table
from shoppulse.jobs.orders.lifecycle import order_state_merge
from shoppulse.jobs.orders.live import stream_order_timeout, stream_order_timeout_state
from shoppulse.jobs.orders.timeouts import order_timeout_pattern, order_timeout_state
from shoppulse.jobs.payments.pairing import stream_tx_match
from shoppulse.jobs.payments.reconciliation import STATUS_OUTPUTS, tx_match
from shoppulse.session import default_settings
from shoppulse.sources.logs import ORDERS, RECEIPTS
from tests.comparison import assert_matches_sql_definition, collect_sorted_rows
from tests.failures import stopped
from tests.odd_logs import generate_edge_case_logs


def events(*rows, first_seq=0):
    return [
        (first_seq + i, order_id, event_type, None, ts_s)
        for i, (order_id, event_type, ts_s) in enumerate(rows)
    ]


def test_pattern_and_state_timeouts_differ_for_payments_before_create_and_at_deadline(
    spark, inbox, out_dir
):
    create_events = [(order_id, "create", 0) for order_id in (1, 2, 3, 4)]
    inbox.deliver(
        ORDERS,
        events(
            *create_events,
            (1, "pay", 899),
            (2, "pay", 900),
            (3, "pay", 901),
            (4, "pay", -1),
        ),
    )
    order_timeout_pattern(spark, inbox.path, out_dir)

    assert collect_sorted_rows(
        read_table(spark, f"{out_dir}/successes"), "order_id"
    ) == [(1,)]
    assert collect_sorted_rows(
        read_table(spark, f"{out_dir}/timeouts"), "order_id"
    ) == [(2,), (3,), (4,)]
    assert collect_sorted_rows(order_timeout_state(spark, inbox.path)) == [
        (3, 900, "order timeout")
    ]


def test_repeated_creates_respect_paid_flag_and_stream_replays_incrementally(
    spark, inbox, out_dir
):
    # The payment at 100 meets deadline 900 and suppresses the create at 200, leaving deadline 950 unpaid.
    # The paid flag set at 5000 still applies at 9000. The late create at 4500 clears that flag at 5400.
    batches = [
        ([(1, "create", 0), (1, "create", 50), (1, "pay", 100), (2, "create", 0)], []),
        ([(1, "create", 200), (1, "pay", 5000)], [(1, 950), (2, 900)]),
        ([(1, "create", 9000), (3, "pay", 20_000)], [(1, 950), (2, 900)]),
        (
            [(1, "create", 4500), (2, "create", -10)],
            [(1, 950), (1, 9900), (2, 890), (2, 900)],
        ),
    ]
    for batch_index, (rows, expected) in enumerate(batches):
        inbox.deliver(ORDERS, events(*rows, first_seq=10 * batch_index))
        assert (
            collect_sorted_rows(
                stream_order_timeout_state(spark, inbox.path, out_dir),
                "order_id",
                "deadline_s",
            )
            == expected
        )
    assert (
        collect_sorted_rows(
            order_timeout_state(spark, inbox.path), "order_id", "deadline_s"
        )
        == expected
    )

    replayed_df = spark.read.parquet(f"{out_dir}/state/traces").filter("commit < 3")
    assert collect_sorted_rows(replayed_df, "order_id", "ts_s") == [
        (1, ts_s) for ts_s in (0, 50, 100, 200, 5000, 9000)
    ]


def test_order_replay_preserves_state_across_arrow_batches(spark, odd_data):
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_matches_sql_definition(
            "order_timeout_state", order_timeout_state(spark, odd_data), odd_data
        )


def test_pending_order_times_out_and_late_payment_retracts_timeout(
    spark, inbox, out_dir
):
    def process_event(seq, event):
        inbox.deliver(ORDERS, events(event, first_seq=seq))
        return collect_sorted_rows(
            stream_order_timeout(spark, inbox.path, out_dir), "outcome", "decided_s"
        )

    assert process_event(0, (1, "create", 0)) == []
    assert process_event(1, (2, "pay", 900)) == [("timeout", 900)]
    assert process_event(2, (1, "pay", 30)) == [("success", 30)]
    assert read_table(spark, f"{out_dir}/timeouts").isEmpty()


def test_merge_resumes_after_failure_and_processes_each_row_exactly_once(
    spark, inbox, out_dir
):
    logs = {ORDERS: generate_edge_case_logs(seed=4)[ORDERS]}
    inbox.deliver_part(logs, 0, of=2)
    with stopped(out_dir, after_commits=4):
        order_state_merge(spark, inbox.path, out_dir, portions=3)
    assert len(list(Path(out_dir, "order_state").glob("commit=*"))) == 1

    inbox.deliver_part(logs, 1, of=2)
    for _ in range(2):
        assert_matches_sql_definition(
            "order_state_merge",
            order_state_merge(spark, inbox.path, out_dir),
            inbox.path,
        )
    assert len(list(Path(out_dir, "order_state").glob("commit=*"))) == 4


def test_out_of_order_files_are_merged_exactly_once(spark, inbox, out_dir):
    for seq in (10, 5, 1000, -70):
        merged_df = order_state_merge(
            spark, inbox.deliver(ORDERS, events((1, "pay", 0), first_seq=seq)), out_dir
        )
    assert (
        collect_sorted_rows(merged_df, "event_cnt")
        == collect_sorted_rows(
            order_state_merge(spark, inbox.path, out_dir), "event_cnt"
        )
        == [(4,)]
    )


def test_reconciliation_writes_three_outputs_and_quarantines_invalid_rows(
    spark, inbox, out_dir
):
    inbox.deliver(
        ORDERS,
        [
            (0, 1, "create", "", 0),
            (1, 1, "pay", "a", 5),
            (2, 2, "pay", "b", 5),
            (3, 3, "pay", "", 5),
        ],
    )
    inbox.deliver(
        RECEIPTS, [(0, "a", "card", 9999), (1, "B", "card", 5), (2, "b", "card", None)]
    )
    tx_match(spark, inbox.path, out_dir)

    outputs = [
        collect_sorted_rows(read_table(spark, f"{out_dir}/{name}"), "tx_id")
        for name in STATUS_OUTPUTS.values()
    ]
    assert outputs == [[("a",)], [("b",)], [("B",)]]
    assert collect_sorted_rows(
        read_table(spark, f"{out_dir}/set_aside_pays"), "seq"
    ) == [(3,)]
    assert collect_sorted_rows(
        read_table(spark, f"{out_dir}/set_aside_receipts"), "seq"
    ) == [(2,)]


def test_late_receipt_rematches_entire_chain_of_pairs(spark, inbox, out_dir):
    inbox.deliver(ORDERS, [(1, 1, "pay", "a", 100), (2, 2, "pay", "a", 200)])
    inbox.deliver(RECEIPTS, [(1, "a", "card", 150), (2, "a", "card", 250)])
    assert collect_sorted_rows(
        stream_tx_match(spark, inbox.path, out_dir), "pay_seq", "receipt_seq"
    ) == [(1, 1), (2, 2)]

    inbox.deliver(RECEIPTS, [(3, "a", "card", 40)])
    assert collect_sorted_rows(
        stream_tx_match(spark, inbox.path, out_dir), "pay_seq", "receipt_seq"
    ) == [(None, 2), (1, 3), (2, 1)]


def test_pairs_stay_distinct_when_payment_and_receipt_seqs_collide(
    spark, inbox, out_dir
):
    inbox.deliver(ORDERS, [(9, 1, "pay", "a", 90), (1, 2, "pay", "a", 100)])
    inbox.deliver(
        RECEIPTS, [(7, "a", "card", 80), (8, "a", "card", 95), (1, "a", "card", 100)]
    )
    inbox.deliver(ORDERS, [(2, 3, "pay", "a", 100)])
    expected = [(1, 8), (2, 1), (9, 7)]
    assert (
        collect_sorted_rows(
            stream_tx_match(spark, inbox.path, out_dir), "pay_seq", "receipt_seq"
        )
        == expected
    )

    inbox.deliver(ORDERS, [(10, 4, "pay", "b", 100)])
    assert collect_sorted_rows(
        stream_tx_match(spark, inbox.path, out_dir), "pay_seq", "receipt_seq"
    ) == [*expected, (10, None)]
