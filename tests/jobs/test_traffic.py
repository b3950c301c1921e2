from __future__ import annotations

import random
from datetime import date
from pathlib import Path

import pytest

from shoppulse import read_table
from shoppulse.jobs.items.rankings import hot_items_report
from shoppulse.jobs.pages.requests import access_log_parse, hot_urls_report
from shoppulse.jobs.traffic.counts import page_views_hourly
from shoppulse.jobs.traffic.summaries import (
    returning_visitors_approx,
    unique_visitors_bitmap,
    unique_visitors_sketch_rollup,
)
from shoppulse.jobs.traffic.visits import visitor_sessions
from shoppulse.sources.logs import ACCESS_LOG, USER_BEHAVIOR
from tests.comparison import assert_matches_sql_definition, collect_sorted_rows
from tests.inbox import Inbox


def views(*visits):
    return [
        (seq, user_id, 5, 1, "pv", ts_s) for seq, (user_id, ts_s) in enumerate(visits)
    ]


def test_rerun_publishes_a_new_snapshot_and_keeps_the_old_one(spark, inbox, out_dir):
    page_views_hourly(
        spark,
        inbox.deliver(USER_BEHAVIOR, views((1, 3599), (None, 3600), (1, None))),
        out_dir,
    )
    page_views_hourly(spark, inbox.deliver(USER_BEHAVIOR, views((1, 0))), out_dir)

    assert collect_sorted_rows(read_table(spark, f"{out_dir}/page_views")) == [
        (3_600_000, 2),
        (7_200_000, 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/page_views/commit=0")
    ) == [(3_600_000, 1), (7_200_000, 1)]
    assert collect_sorted_rows(read_table(spark, f"{out_dir}/set_aside"), "seq") == [
        (2,)
    ]


def test_bitmaps_merge_new_rows_and_ignore_duplicates(spark, tmp_path, out_dir):
    first_dir = Inbox(tmp_path / "first").deliver(USER_BEHAVIOR, views((1, 0), (2, 0)))
    second_dir = Inbox(tmp_path / "second").deliver(
        USER_BEHAVIOR, views((2, 9), (3, 9), (3, 3600))
    )
    assert collect_sorted_rows(unique_visitors_bitmap(spark, first_dir, out_dir)) == [
        (3_600_000, 2)
    ]
    for data_dir in (second_dir, first_dir):
        assert collect_sorted_rows(
            unique_visitors_bitmap(spark, data_dir, out_dir)
        ) == [(3_600_000, 3), (7_200_000, 1)]


def test_sketches_retain_earlier_hours_and_count_late_row_once(
    spark, tmp_path, out_dir
):
    rows = views((1, 0), (2, 0), (2, 3600), (3, 5))
    unique_visitors_sketch_rollup(
        spark, Inbox(tmp_path / "first").deliver(USER_BEHAVIOR, rows[:2]), out_dir
    )
    rollup_df = unique_visitors_sketch_rollup(
        spark, Inbox(tmp_path / "second").deliver(USER_BEHAVIOR, rows[1:]), out_dir
    )
    assert collect_sorted_rows(rollup_df) == [
        ("all", 0, 4, 3),
        ("day", 0, 4, 3),
        ("hour", 0, 3, 3),
        ("hour", 3600, 1, 1),
    ]


def test_returning_visitors_need_only_new_log_and_persisted_state(
    spark, tmp_path, out_dir
):
    first_day_dir = Inbox(tmp_path / "first").deliver(
        USER_BEHAVIOR, views((63, 0), (-1, 0))
    )
    next_day_dir = Inbox(tmp_path / "second").deliver(
        USER_BEHAVIOR, views((63, 86_400), (62, 86_400), (-1, 86_400))
    )
    returning_visitors_approx(spark, first_day_dir, out_dir)
    day = date(1970, 1, 2)
    assert collect_sorted_rows(
        returning_visitors_approx(spark, next_day_dir, out_dir)
    ) == [
        (day, -1, True),
        (day, 62, False),
        (day, 63, True),
    ]


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize(("crawled", "others"), [(600, 600), (600, 0), (0, 60), (0, 0)])
def test_sessionization_handles_skewed_users_nulls_and_duplicates(
    spark, inbox, crawled, others
):
    rng = random.Random(0)
    user_ids = [None, *[-1] * crawled, *(i // 3 for i in range(others))]
    item_ids = [None, 1, 2, 3]
    behaviors = [None, "pv", "PV", "buy"]
    timestamps = [None, -1, 0, 0, 1799, 3599, 9000]
    events = [
        (
            user_id,
            rng.choice(item_ids),
            1,
            rng.choice(behaviors),
            rng.choice(timestamps),
        )
        for user_id in user_ids
    ]
    data_dir = inbox.deliver(
        USER_BEHAVIOR, [(seq, *event) for seq, event in enumerate(events + events[::7])]
    )
    assert_matches_sql_definition(
        "visitor_sessions", visitor_sessions(spark, data_dir), data_dir
    )


def test_reports_are_written_as_utf8_text_in_time_order(spark, inbox, out_dir):
    hot_items_report(
        spark, inbox.deliver(USER_BEHAVIOR, views((1, 0), (2, 0))), out_dir
    )
    text = "".join(
        file.read_text("utf-8")
        for file in sorted(Path(out_dir).glob("reports_text/commit=0/part-*"))
    )
    separator = "=" * 28
    assert text.startswith(
        f"{separator}\n窗口结束时间是：1970-01-01 00:05:00.0\n第1名的商品id是：5，浏览量是：2\n{separator}\n"
    )
    assert text.count(separator) == 24


def test_page_reports_are_written_as_text(spark, odd_data, out_dir):
    reports = collect_sorted_rows(hot_urls_report(spark, odd_data, out_dir))
    files = sorted(Path(out_dir).glob("reports_text/commit=0/part-*"))
    assert b"".join(file.read_bytes() for file in files).decode() == "".join(
        f"{report}\n" for _, report in reports
    )


def test_every_request_line_is_either_parsed_or_quarantined(spark, odd_data, out_dir):
    parsed_df = access_log_parse(spark, odd_data, out_dir)
    unparsed_df = ACCESS_LOG.read(spark, odd_data).join(parsed_df, "seq", "left_anti")
    assert (
        collect_sorted_rows(read_table(spark, f"{out_dir}/quarantine"))
        == collect_sorted_rows(unparsed_df)
        != []
    )
