"""Tests that no job fails on timestamps in the wrong unit or at the limits of the bigint range."""

from __future__ import annotations

import pytest

from shoppulse import StreamOptions, read_table
from shoppulse.jobs.registry import JOBS, is_streaming
from tests.comparison import collect_sorted_rows
from tests.inbox import Inbox
from tests.odd_logs import generate_edge_case_logs
from tests.parallel import run_checks_in_parallel

MICROSECONDS = 1_716_163_200_000_000
EXTREME_TIMES = [MICROSECONDS, MICROSECONDS * 1000, 2**63 - 1, -(2**63)]
DEFAULT_VALUES = {
    "behavior": "pv",
    "event_type": "create",
    "sensor_id": "sensor_1",
    "temperature": 70.0,
    **dict.fromkeys(["user_id", "item_id", "category_id", "ad_id", "order_id"], 7),
}
JOB_DOMAINS = (
    "ads",
    "items",
    "logins",
    "marketing",
    "orders",
    "payments",
    "quality",
    "sensors",
    "traffic",
)
EVENT_TIME_JOBS = [
    name for name, job in JOBS.items() if job.__module__.split(".")[2] in JOB_DOMAINS
]
# Jobs that retain the row because they need no date conversion, and a filter that finds it in the result.
RETAINED_ROW_FILTERS = {
    "ad_click_filter": f"ts_s = {MICROSECONDS}",
    "page_views_hourly": f"window_end_ms > {MICROSECONDS}",
    "sensor_tumble_count": f"window_end_ms > {MICROSECONDS}",
    "stream_sensor_tumble_count": f"window_end_ms > {MICROSECONDS}",
}
# Jobs that would need to convert the timestamp to a date, and the output where they quarantine the row.
QUARANTINE_OUTPUTS = {
    "ad_clicks_by_province": "set_aside",
    "ad_clicks_by_province_filtered": "set_aside_clicks",
    "order_deadline_times": "set_aside",
    "reconciliation_by_channel": "set_aside_pays",
    "returning_visitors_approx": "set_aside",
    "stream_ad_clicks_by_province": "set_aside",
    "stream_click_blacklist": "set_aside",
}


def with_extreme_times(log, rows):
    if not {"ts_s", "ts_ms"} & set(log.columns):
        return rows
    extreme_rows = [
        {**DEFAULT_VALUES, "seq": 10**9 + index, "ts_s": ts, "ts_ms": ts}
        for index, ts in enumerate(EXTREME_TIMES)
    ]
    return [
        *rows,
        *(
            tuple(row.get(name, f"text {row['seq']}") for name in log.columns)
            for row in extreme_rows
        ),
    ]


@pytest.fixture(scope="module")
def extreme_runs(request, spark, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("extreme")
    input_logs = {
        log: with_extreme_times(log, rows[:60])
        for log, rows in generate_edge_case_logs(seed=6).items()
    }
    data_dir = Inbox(tmp_dir / "in").deliver_part(input_logs)

    def check_job(name: str) -> None:
        options = [StreamOptions(end_of_input=True)] if is_streaming(JOBS[name]) else []
        result_df = JOBS[name](spark, data_dir, str(tmp_dir / name), *options)
        if name in RETAINED_ROW_FILTERS:
            assert result_df.filter(RETAINED_ROW_FILTERS[name]).count() == 1
        if name in QUARANTINE_OUTPUTS:
            quarantined_df = read_table(
                spark, f"{tmp_dir}/{name}/{QUARANTINE_OUTPUTS[name]}"
            )
            assert sorted(EXTREME_TIMES) == [
                ts
                for (ts,) in collect_sorted_rows(
                    quarantined_df.filter("reason LIKE 'time%'"), "ts_s"
                )
            ]

    return run_checks_in_parallel(request, check_job)


@pytest.mark.parametrize("name", EVENT_TIME_JOBS)
def test_job_completes_and_retains_or_quarantines_extreme_timestamps(
    extreme_runs, name
):
    extreme_runs[name].result()
