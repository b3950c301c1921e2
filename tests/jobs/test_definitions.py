"""Tests that jobs with a SQL definition produce the same result as that SQL."""

from __future__ import annotations

import pytest

from shoppulse import StreamOptions
from shoppulse.jobs.registry import JOBS, is_streaming, get_sql_definition
from shoppulse.operators.slices import MIN_SLICE_ROWS_SETTING
from shoppulse.session import default_settings
from shoppulse.streaming.job import STREAM_SETTINGS
from tests.comparison import assert_matches_sql_definition
from tests.failures import stopped
from tests.inbox import Inbox
from tests.odd_logs import generate_edge_case_logs
from tests.parallel import run_checks_in_parallel

JOBS_WITH_SQL = [name for name in JOBS if get_sql_definition(name)]
STREAMING_JOBS = [name for name in JOBS_WITH_SQL if is_streaming(JOBS[name])]
BATCH_JOBS = [name for name in JOBS_WITH_SQL if name not in STREAMING_JOBS]


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    return run_checks_in_parallel(
        request,
        lambda name: assert_matches_sql_definition(
            name, JOBS[name](spark, data_dir), data_dir
        ),
    )


@pytest.fixture(scope="module")
def odd_runs(request, spark, odd_data, tmp_path_factory):
    output_root = tmp_path_factory.mktemp("outputs")

    def check_job(name: str) -> None:
        assert_matches_sql_definition(
            name, JOBS[name](spark, odd_data, str(output_root / name)), odd_data
        )

    with default_settings(spark, {MIN_SLICE_ROWS_SETTING: "8"}):
        return run_checks_in_parallel(request, check_job)


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("streams")
    logs = generate_edge_case_logs(seed=2)

    def check_job(name: str) -> None:
        job = JOBS[name]
        inbox = Inbox(tmp_dir / name / "in")
        out_dir = str(tmp_dir / name / "out")
        job(spark, inbox.deliver_part(logs, 0, of=3), out_dir)
        with stopped(out_dir, after_commits=1):
            job(spark, inbox.deliver_part(logs, 1, of=3), out_dir)
        result_df = job(
            spark,
            inbox.deliver_part(logs, 2, of=3),
            out_dir,
            StreamOptions(end_of_input=True),
        )
        assert_matches_sql_definition(name, result_df, inbox.path)

    with default_settings(spark, STREAM_SETTINGS):
        return run_checks_in_parallel(request, check_job)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_written_output_matches_sql_on_edge_case_logs_with_hot_keys(odd_runs, name):
    odd_runs[name].result()
