"""All log lines in these tests, including the malformed ones, are synthetic."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from shoppulse import read_table
from shoppulse.jobs.landing.live import stream_raw_file_traffic
from shoppulse.sources.logs import CSV_LANDING
from tests.comparison import collect_sorted_rows
from tests.failures import stopped

CLEAN_ROWS = [("clean.csv", 1, "behavior", "007,2,3,pv,10,extra")]
DIRTY_ROWS = [
    ("dirty.csv", 1, "behavior", "1,2,3,,20"),
    ("dirty.csv", 2, "behavior", "1,2,3,pv,30\r"),
]


@pytest.fixture
def raw(tmp_path) -> Path:
    (tmp_path / "raw").mkdir()
    return tmp_path / "raw"


def write_landing_file(raw_dir: Path, name: str, content: str) -> Path:
    (raw_dir / name).parent.mkdir(exist_ok=True)
    (raw_dir / name).write_bytes(content.encode())
    return raw_dir / name


def test_raw_files_are_counted_exactly_once_regardless_of_age_or_restart(
    spark, raw, out_dir
):
    write_landing_file(
        raw, "user_behavior/z.csv", "\ufeff1,2,3,pv,3599\r\n1,2,3,buy,7200\n1,2,3,pv,x"
    )
    assert collect_sorted_rows(stream_raw_file_traffic(spark, str(raw), out_dir)) == [
        (3_600_000, 1, 0)
    ]

    request_prefix = "192.0.2.1 - - 01/01/1970:01:00:00 +0800 GET "
    os.utime(
        write_landing_file(raw, "user_behavior/a [1].csv", "1,2,3,pv,0"),
        (86_400, 86_400),
    )
    write_landing_file(
        raw,
        "access_log/a.log",
        f"{request_prefix}/\n{request_prefix}/a.js\r\n{request_prefix}\n",
    )
    with stopped(out_dir, after_commits=1):
        stream_raw_file_traffic(spark, str(raw), out_dir)
    assert collect_sorted_rows(stream_raw_file_traffic(spark, str(raw), out_dir)) == [
        (3_600_000, 2, 0),
        (7_200_000, 0, 1),
    ]
    assert collect_sorted_rows(
        read_table(spark, f"{out_dir}/quarantine"), "reason"
    ) == [("bad_request",), ("bad_time",)]
