from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from shoppulse import StreamOptions
from shoppulse.jobs.logins.failures import (
    login_fail_buffered,
    login_fail_pairwise,
    login_fail_then_success,
)
from shoppulse.jobs.logins.live import (
    stream_login_fail_pairwise,
    stream_login_fail_pattern,
)
from shoppulse.sources.logs import LOGINS
from tests.comparison import collect_sorted_rows


def make_login_attempts(*events, first_seq=0):
    """Build login rows for one synthetic user. Each event is a timestamp (a failure) or a (timestamp, type) tuple."""
    typed_events = [
        event if isinstance(event, tuple) else (event, "fail") for event in events
    ]
    return [
        (first_seq + i, 1, "192.0.2.1", event_type, ts_s)
        for i, (ts_s, event_type) in enumerate(typed_events)
    ]


def test_failure_bursts_do_not_overlap_and_ignore_successes(spark, inbox):
    inbox.deliver(LOGINS, make_login_attempts(4, 3, 2, (2, "success"), 1, 0))
    assert collect_sorted_rows(
        login_fail_buffered(spark, inbox.path), "ts_s", "fails"
    ) == [(0, 2), (2, 2)]


def test_failure_pairs_may_overlap_but_must_be_consecutive_with_gap_below_threshold(
    spark, inbox
):
    inbox.deliver(LOGINS, make_login_attempts(0, 0, 1, 3, (3, None), 3))
    assert collect_sorted_rows(
        login_fail_pairwise(spark, inbox.path), "first_fail_s", "last_fail_s"
    ) == [(0, 0), (0, 1)]
    assert login_fail_pairwise(spark, inbox.path, within_s=3).count() == 3


def test_takeover_window_starts_at_earliest_of_last_n_failures(spark, inbox):
    inbox.deliver(
        LOGINS,
        make_login_attempts(
            0, 100, 101, 102, (159, "success"), 200, 201, 202, (260, "success")
        ),
    )
    assert collect_sorted_rows(
        login_fail_then_success(spark, inbox.path), "first_fail_s", "ts_s"
    ) == [(100, 159)]


def test_match_waits_for_watermark_and_is_flushed_once_at_end_of_input(
    spark, inbox, out_dir
):
    def run_stream(**options):
        return collect_sorted_rows(
            stream_login_fail_pattern(
                spark, inbox.path, out_dir, StreamOptions(**options)
            ),
            "seq",
        )

    inbox.deliver(LOGINS, make_login_attempts(10, 11))
    assert run_stream() == []
    # The first success arrives in time to break up the buffered failure pair. The second is late and is dropped.
    inbox.deliver(
        LOGINS,
        make_login_attempts(
            (10, "success"), 20, 21, 24, 24, (20, "success"), first_seq=2
        ),
    )
    assert run_stream() == [(4,)]
    assert (
        run_stream(end_of_input=True) == run_stream(end_of_input=True) == [(4,), (6,)]
    )

    inbox.deliver(LOGINS, make_login_attempts(30, first_seq=8))
    with pytest.raises(StreamingQueryException, match="declared to have ended"):
        run_stream()


def test_stream_rejects_out_of_order_seq_across_batches(spark, inbox, out_dir):
    inbox.deliver(LOGINS, make_login_attempts(0, first_seq=5))
    inbox.deliver(LOGINS, make_login_attempts(1, first_seq=4))
    with pytest.raises(StreamingQueryException, match="needs rising seq"):
        stream_login_fail_pairwise(
            spark, inbox.path, out_dir, StreamOptions(files_per_batch=1)
        )
    assert collect_sorted_rows(
        stream_login_fail_pairwise(spark, inbox.path), "seq"
    ) == [(5,)]


def test_stream_options_reject_end_of_input_with_trigger_interval():
    with pytest.raises(ValueError, match="keeps running"):
        StreamOptions(interval="1 second", end_of_input=True)
