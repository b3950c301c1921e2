from __future__ import annotations

import pytest

from shoppulse import read_table
from shoppulse.cli import build_parser, main
from shoppulse.jobs.registry import JOBS
from shoppulse.sources.logs import KEY_TIME_LINES, TEXT_LINES
from tests.comparison import collect_sorted_rows


def test_every_job_has_help(capsys):
    parser = build_parser()
    assert "page_views_hourly" in parser.format_help()
    for name in JOBS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0
        assert "--output" in capsys.readouterr().out


def test_list_option_writes_one_partition_per_keyword(spark, inbox, out_dir):
    inbox.deliver(TEXT_LINES, [(1, "red and a/b"), (2, "bored"), (3, "Red")])
    main(
        [
            "lines_by_keyword",
            "--input",
            inbox.path,
            "--output",
            out_dir,
            "--keywords",
            "red",
            "a/b",
            "red",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/lines/commit=0/keyword=red"), "seq"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        read_table(spark, f"{out_dir}/lines"), "seq", "keyword"
    ) == [(1, "a/b"), (1, "red"), (2, "red")]


def test_stream_and_numeric_options_are_passed_to_job(spark, inbox, out_dir):
    inbox.deliver(KEY_TIME_LINES, [(1, "a 100"), (2, "a 400")])
    main(
        [
            "stream_key_time_sets",
            "--input",
            inbox.path,
            "--output",
            out_dir,
            "--size-ms",
            "500",
            "--end-of-input",
        ]
    )
    assert collect_sorted_rows(read_table(spark, f"{out_dir}/time_sets")) == [
        ("a", 500, [100, 400])
    ]


@pytest.mark.usefixtures("spark")
def test_prints_result_or_plan_when_output_is_omitted(tmp_path, capsys):
    (tmp_path / "words.txt").write_text("hello hello\n")
    command = ["word_count", "--input", str(tmp_path / "words.txt"), "--plain-text"]
    main(command)
    assert "|hello|2  |" in capsys.readouterr().out
    main([*command, "--explain"])
    assert "Optimized Logical Plan" in capsys.readouterr().out
