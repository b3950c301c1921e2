"""Tests for the shuffle volume of jobs, measured in rows and columns."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from shoppulse.jobs.registry import JOBS
from shoppulse.jobs.traffic.counts import HOURLY_SLIDING_WINDOWS
from shoppulse.operators.slices import MIN_SLICE_ROWS_SETTING
from shoppulse.session import default_settings, shuffle_partitions
from shoppulse.sources.logs import USER_BEHAVIOR


class Shuffle(NamedTuple):
    written: int
    read: int
    columns: int


def collect_shuffles(df: DataFrame) -> list[Shuffle]:
    """Execute ``df`` and return the metrics of each shuffle, starting with the last."""

    def walk_plan(node) -> Iterator[Shuffle]:
        if node.nodeName() == "Exchange":
            row_counts = (
                node.metrics().apply(name).value()
                for name in ("shuffleRecordsWritten", "recordsRead")
            )
            yield Shuffle(*row_counts, node.output().size())
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))


def make_one_view_per_item(num_items: int) -> list[tuple]:
    """Generate one page view per item, spread over an hour."""
    return [(item, 1, item, 1, "pv", item * 97 % 3600) for item in range(num_items)]


def test_full_ranking_expands_items_into_windows_only_after_shuffle(spark, inbox):
    ranking = JOBS["hot_items_full_ranking"](
        spark, inbox.deliver(USER_BEHAVIOR, make_one_view_per_item(500))
    )
    assert 500 <= collect_shuffles(ranking)[0].written <= 2 * 500
    assert ranking.count() == 12 * 500


def test_each_pane_is_shuffled_once_for_running_sum(spark, inbox):
    views = USER_BEHAVIOR.read(
        spark, inbox.deliver(USER_BEHAVIOR, make_one_view_per_item(500))
    )
    counts = HOURLY_SLIDING_WINDOWS.counts(
        HOURLY_SLIDING_WINDOWS.panes(views, "ts_s", ["item_id"]), ["item_id"]
    )
    assert [shuffle.written for shuffle in collect_shuffles(counts)] == [500, 500]


def test_sessionization_shuffles_each_event_once_without_duplicate_columns(
    spark, inbox
):
    sessions = JOBS["visitor_sessions"](
        spark, inbox.deliver(USER_BEHAVIOR, make_one_view_per_item(500))
    )
    assert collect_shuffles(sessions) == [Shuffle(written=500, read=500, columns=6)]


def test_skewed_user_does_not_add_shuffles_for_other_users(spark, inbox):
    num_crawler_events = 4_000
    num_other_events = 16_000
    users = [-1] * num_crawler_events + [
        index // 4 for index in range(num_other_events)
    ]
    events = [(seq, user, seq, 1, "pv", seq) for seq, user in enumerate(users)]
    with default_settings(spark, {MIN_SLICE_ROWS_SETTING: "512"}):
        shuffles = collect_shuffles(
            JOBS["visitor_sessions"](spark, inbox.deliver(USER_BEHAVIOR, events))
        )
    *smaller, largest = sorted(shuffles)
    assert largest.written == largest.read == num_other_events
    assert max(shuffle.written for shuffle in smaller) == num_crawler_events


def test_skewed_category_ranking_shuffles_only_top_n_per_partition(spark, inbox):
    ranking = JOBS["hot_items_per_category"](
        spark, inbox.deliver(USER_BEHAVIOR, make_one_view_per_item(20_000))
    )
    top_n_shuffle, *pane_shuffles = collect_shuffles(ranking)
    assert [shuffle.written for shuffle in pane_shuffles] == [20_000, 20_000]
    assert top_n_shuffle.written < ranking.count() * shuffle_partitions(spark)
