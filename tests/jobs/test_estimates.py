"""Tests that approximate jobs stay within their error bounds."""

from __future__ import annotations

import random

import pytest

from shoppulse import StreamOptions, read_table
from shoppulse.jobs.items.hourly import hot_items_approx
from shoppulse.jobs.orders.lifecycle import payment_delay_quantiles
from shoppulse.jobs.registry import get_sql_definition
from shoppulse.jobs.traffic.live import stream_unique_visitors_approx
from shoppulse.jobs.traffic.summaries import (
    roll_up_hourly_summaries,
    unique_visitors_sketch_rollup,
)
from shoppulse.sources.logs import ORDERS, USER_BEHAVIOR
from tests.comparison import query, collect_sorted_rows
from tests.inbox import Inbox
from tests.odd_logs import generate_edge_case_logs


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write the edge-case logs plus three hours of synthetic users, items and orders far exceeding sketch capacity."""
    rng = random.Random(0)
    inbox = Inbox(tmp_path_factory.mktemp("crowded"))
    views, orders = [], []
    for seq in range(10**7, 10**7 + 150_000):
        item_id = (
            int(rng.expovariate(0.05)) if rng.random() < 0.5 else rng.randrange(10**6)
        )
        views.append(
            (
                seq,
                rng.randrange(80_000),
                item_id,
                1,
                "pv",
                165_600 + rng.randrange(10_800),
            )
        )
    for order_id in range(10**7, 10**7 + 60_000):
        created_at = 165_600 + rng.randrange(3700)
        orders.append((2 * order_id, order_id, "create", None, created_at))
        orders.append(
            (
                2 * order_id + 1,
                order_id,
                "pay",
                "t",
                created_at + int(rng.lognormvariate(6, 1)),
            )
        )
    inbox.deliver_part(generate_edge_case_logs(seed=3))
    for part in range(2):
        inbox.deliver_part({USER_BEHAVIOR: views, ORDERS: orders}, part, of=2)
    return inbox.path


def assert_close_counts(estimates: dict, exact_counts: dict) -> None:
    assert estimates.keys() == exact_counts.keys()
    for key, exact in exact_counts.items():
        assert estimates[key] >= 1
        assert abs(estimates[key] - exact) <= max(2, 0.05 * exact), key


def test_finds_all_heavy_hitters_and_excludes_infrequent_items(spark, crowded):
    views = {
        (end, item): count
        for end, item, count in query(
            crowded, get_sql_definition("item_views_incremental_merge")
        )
    }
    totals = {
        end: sum(count for (hour, _), count in views.items() if hour == end)
        for end in {end for end, _ in views}
    }
    hot_items = {
        (row.window_end_ms, row.item_id): row
        for row in hot_items_approx(spark, crowded).collect()
    }

    assert hot_items.keys() >= {
        key for key, count in views.items() if count >= 0.01 * totals[key[0]]
    }
    for key, row in hot_items.items():
        assert row.hour_views == totals[key[0]]
        assert views[key] >= 0.005 * row.hour_views
        assert abs(row.views_est - views[key]) <= 0.005 * row.hour_views


def test_sketches_roll_up_to_daily_and_overall_counts(spark, crowded, out_dir):
    expected = query(
        crowded,
        """
        SELECT grain, floor(ts_s / size)::BIGINT * size * (grain != 'all')::INT, count(*), count(DISTINCT user_id)
        FROM user_behavior, (VALUES ('hour', 3600), ('day', 86400), ('all', 1)) grains(grain, size)
        WHERE behavior = 'pv' AND user_id IS NOT NULL AND ts_s IS NOT NULL
        GROUP BY ALL
        """,
    )
    result = collect_sorted_rows(unique_visitors_sketch_rollup(spark, crowded, out_dir))
    assert_close_counts(
        {row[:3]: row[3] for row in result}, {row[:3]: row[3] for row in expected}
    )

    summaries_df = read_table(spark, f"{out_dir}/hourly_summaries")
    assert summaries_df.selectExpr("max(length(sketch))").first()[0] < 17_000
    assert_close_counts(
        {
            row[:3]: row[3]
            for row in collect_sorted_rows(roll_up_hourly_summaries(summaries_df))
        },
        {row[:3]: row[3] for row in expected},
    )


def test_streaming_visitor_estimates_stay_within_tolerance_across_batches(
    spark, crowded, out_dir
):
    estimates_df = stream_unique_visitors_approx(
        spark, crowded, out_dir, StreamOptions(files_per_batch=1)
    )
    assert_close_counts(
        dict(collect_sorted_rows(estimates_df)),
        dict(query(crowded, get_sql_definition("unique_visitors_sliding"))),
    )


def test_delay_quantiles_are_observed_values_within_rank_error(spark, crowded):
    hourly_delays = query(
        crowded,
        """
        SELECT (floor(create_s / 3600)::BIGINT + 1) * 3600000, list(delay)
        FROM (
            SELECT create_s, min(ts_s) - create_s AS delay
            FROM (SELECT order_id, min(ts_s) AS create_s FROM order_log WHERE event_type = 'create' GROUP BY ALL)
            JOIN order_log USING (order_id)
            WHERE event_type = 'pay' AND ts_s >= create_s
            GROUP BY order_id, create_s
        )
        GROUP BY ALL
        """,
    )
    result = collect_sorted_rows(payment_delay_quantiles(spark, crowded))
    assert [row[:2] for row in result] == sorted(
        (end, len(delays)) for end, delays in hourly_delays
    )
    for end, count, *estimates in result:
        delays = dict(hourly_delays)[end]
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in delays
            assert (
                sum(delay < estimate for delay in delays) <= (quantile + 0.005) * count
            )
            assert (
                sum(delay <= estimate for delay in delays) >= (quantile - 0.005) * count
            )
