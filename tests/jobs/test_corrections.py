"""Tests that streaming jobs write only the rows a batch changed, however late its events are."""

from __future__ import annotations

import pytest

from shoppulse.jobs.registry import JOBS, get_sql_definition
from shoppulse.sources import logs
from tests.comparison import assert_matches_sql_definition
from tests.inbox import Inbox
from tests.parallel import run_checks_in_parallel

NOW = 40_000
HISTORY = [(key, ts) for ts in range(0, NOW, 1000) for key in range(3)]
ROW_FACTORIES = {
    logs.AD_CLICKS: lambda seq, key, ts: (seq, seq, 1, f"province {key}", "town", ts),
    logs.MARKETING: lambda seq, key, ts: (seq, "CLICK", f"channel {key}", ts * 1000),
    logs.USER_BEHAVIOR: lambda seq, key, ts: (seq, seq, key, 1, "pv", ts),
    logs.SENSOR_READINGS: lambda seq, key, ts: (seq, f"sensor {key}", ts, 1.0),
}
# Each job's output table, and the maximum rows written for one on-time event and one very late event.
MAX_ROWS = {
    "stream_ad_clicks_by_province": ("province_counts", 2 * 720),
    "stream_marketing_by_channel": ("counts", 2 * 3600),
    "stream_hot_items": ("rankings", 2 * 12 * 3),
    "stream_unique_visitors_approx": ("visitors", 2 * 12),
    "stream_unique_visitors_bitmap": ("visitors", 2),
    "stream_sensor_silence": ("alerts", 1 + 3),
}


def make_logs(events, first_seq):
    events_with_seq = [(seq, *event) for seq, event in enumerate(events, first_seq)]
    return {
        log: [make_row(*event) for event in events_with_seq]
        for log, make_row in ROW_FACTORIES.items()
    }


@pytest.fixture(scope="module")
def corrected_runs(request, spark, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("corrections")

    def check_job(name: str) -> None:
        (output, max_rows), inbox, out_dir = (
            MAX_ROWS[name],
            Inbox(tmp_dir / name / "in"),
            str(tmp_dir / name / "out"),
        )
        JOBS[name](spark, inbox.deliver_part(make_logs(HISTORY, 0)), out_dir)
        result_df = JOBS[name](
            spark, inbox.deliver_part(make_logs([(0, NOW), (1, 500)], 1000)), out_dir
        )
        assert (
            0 < spark.read.parquet(f"{out_dir}/{output}/commit=1").count() <= max_rows
        )
        if get_sql_definition(name):
            assert_matches_sql_definition(name, result_df, inbox.path)

    return run_checks_in_parallel(request, check_job)


@pytest.mark.parametrize("name", MAX_ROWS)
def test_on_time_and_late_events_rewrite_only_affected_windows(corrected_runs, name):
    corrected_runs[name].result()
