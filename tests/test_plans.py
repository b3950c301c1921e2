"""Tests for query plan properties that affect performance at scale but are not visible in the results."""

from __future__ import annotations

import pytest

from shoppulse.jobs.registry import JOBS
from shoppulse.plans.explain import get_plan_text
from shoppulse.streaming.job import Batch, StreamJob, StreamOptions
from shoppulse.streaming.repeats import with_deduplication


def test_filter_and_projection_are_pushed_down(spark, odd_data):
    plan = get_plan_text(JOBS["page_views_hourly"](spark, odd_data), "formatted")
    assert "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<behavior:string,ts_s:bigint>" in plan


def test_ad_click_filter_applies_window_group_limit_before_shuffle(spark, odd_data):
    plan = get_plan_text(JOBS["ad_click_filter"](spark, odd_data), "simple")
    assert "WindowGroupLimit" in plan.split("Exchange")[-1]


def test_deduplication_pre_aggregates_in_jvm_before_shuffle(spark, out_dir):
    messages = spark.range(30_000, numPartitions=2).selectExpr(
        "0 AS shard", "IF(id % 3 = 0, -1, id) AS place", "'a'"
    )
    job = StreamJob(spark, "flood", "", out_dir, StreamOptions())
    captured = []

    def capture_count_and_plan(batch):
        captured.extend([batch.rows.count(), get_plan_text(batch.rows, "simple")])

    with_deduplication(job, messages, ["shard", "place"], capture_count_and_plan)(
        Batch(messages, 0, None, None, None)
    )
    count, plan = captured
    assert (
        count == 20_001
        and "Aggregate" in plan.split("Exchange")[-1]
        and "Arrow" not in plan
    )


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize(
    "name",
    [
        "login_fail_buffered",
        "login_fail_pattern",
        "sensor_reading_ranks",
        "purchase_funnel_by_category",
    ],
)
def test_chained_scans_over_skewed_keys_read_input_once(spark, odd_data, name):
    result = JOBS[name](spark, odd_data)
    result.collect()
    final_plan = get_plan_text(result, "simple").split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final_plan and final_plan.count("FileScan") == 1


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("marketing_by_channel", 2),
        ("hot_urls_top5", 4),
        ("login_fail_runs", 1),
        ("tx_match", 2),
        ("sensor_id_hash", 0),
    ],
)
def test_number_of_shuffles(spark, odd_data, name, shuffles):
    assert (
        get_plan_text(JOBS[name](spark, odd_data), "simple").count("Exchange")
        == shuffles
    )


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize(
    "name",
    ["late_row_report", "ad_click_conversion", "marketing_total", "hot_items_top3"],
)
def test_plan_avoids_single_partition_cartesian_joins_and_python_udfs(
    spark, odd_data, name
):
    plan = get_plan_text(JOBS[name](spark, odd_data), "simple")
    for operator in ("SinglePartition", "CartesianProduct", "NestedLoop", "Python"):
        assert operator not in plan
