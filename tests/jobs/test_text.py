from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shoppulse import StreamOptions
from shoppulse.jobs.registry import JOBS
from shoppulse.jobs.text.words import stream_word_count, word_count
from shoppulse.sources.logs import TEXT_LINES
from tests.comparison import assert_matches_sql_definition, collect_sorted_rows
from tests.odd_logs import generate_edge_case_logs


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize("name", ["stream_word_count", "stream_key_time_sets"])
def test_state_persists_across_batches_with_skewed_keys(spark, inbox, name):
    for part in range(2):
        inbox.deliver_part(generate_edge_case_logs(seed=5), part, of=2)
    assert_matches_sql_definition(
        name,
        JOBS[name](spark, inbox.path, options=StreamOptions(files_per_batch=1)),
        inbox.path,
    )


def test_job_with_trigger_interval_keeps_ingesting_new_files(spark, inbox, out_dir):
    def wait_for_commit(batch_id):
        deadline = time.monotonic() + 120
        while not list(Path(out_dir).glob(f"checkpoints/*/*/commits/{batch_id}")):
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.1)

    inbox.deliver(TEXT_LINES, [(1, "a b")])
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            stream_word_count,
            spark,
            inbox.path,
            out_dir,
            StreamOptions(interval="200 milliseconds"),
        )
        try:
            wait_for_commit(batch_id=0)
            inbox.deliver(TEXT_LINES, [(2, "b")])
            wait_for_commit(batch_id=1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(job_future.result()) == [
        (1, 1, "a", 1),
        (1, 2, "b", 1),
        (2, 1, "b", 2),
    ]


def test_stream_rejects_output_directory_of_another_job(spark, inbox, out_dir):
    word_count(spark, inbox.deliver(TEXT_LINES, [(1, "a")]), out_dir)
    with pytest.raises(ValueError, match="no checkpoint"):
        stream_word_count(spark, inbox.path, out_dir)
