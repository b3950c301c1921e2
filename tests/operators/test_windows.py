from __future__ import annotations

import random
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from shoppulse.operators.ordered import lag
from shoppulse.operators.sliding import SlidingWindows
from shoppulse.operators.tumbling import (
    MergeableAggregate,
    TumblingWindows,
    WindowFunction,
)
from shoppulse.session import default_settings
from tests.comparison import collect_sorted_rows


@pytest.mark.parametrize(("size", "slide"), [(10, 10), (14, 7), (50, 1), (75, 3)])
def test_sliding_windows_match_brute_force(spark, size, slide):
    rng = random.Random(size)
    events = [
        (rng.randint(-120, 120), int(rng.expovariate(0.3))) for _ in range(400)
    ] + [(5000, 1)]
    expected_counts = defaultdict(Counter)
    for time, item in events:
        for end in range(time + 1, time + size + 1):
            if end % slide == 0:
                expected_counts[end][item] += 1
    ranked = [
        (end, rank, item, count)
        for end, counts in sorted(expected_counts.items())
        for rank, (item, count) in enumerate(
            sorted(counts.items(), key=lambda pair: (-pair[1], pair[0])), 1
        )
    ]

    windows = SlidingWindows(size, slide)
    df = spark.createDataFrame(events, "time bigint, item bigint")
    panes = windows.panes(df, "time", ["item"])
    assert collect_sorted_rows(windows.counts(panes, ["item"])) == sorted(
        (end, item, count) for end, _, item, count in ranked
    )
    assert collect_sorted_rows(windows.top(panes, "item", 2)) == [
        row for row in ranked if row[1] <= 2
    ]
    assert collect_sorted_rows(windows.distinct_counts(df, "time", "item")) == sorted(
        (end, len(c)) for end, c in expected_counts.items()
    )


def assert_ranks_match_native_window(
    spark, windows: SlidingWindows, n: int | None
) -> None:
    """Assert that counts and ranks match native Spark, covering duplicates, nulls, extreme times and empty input."""
    rng = random.Random(windows.size)
    times = [None, -(10**15), 10**15, *range(-60, 60)]
    shelves = ["a", "a", "", None]
    items = [None, *range(40)]
    data = [
        (rng.choice(times), rng.choice(shelves), rng.choice(items)) for _ in range(500)
    ]
    df = spark.createDataFrame(
        data + data[:50], "time bigint, shelf string, item bigint"
    )
    counts = (
        windows.expand(windows.assign(df, "time"))
        .groupBy("window_end", "shelf", "item")
        .count()
    )
    rank = row_number().over(
        Window.partitionBy("window_end", "shelf").orderBy(desc("count"), "item")
    )
    expected = collect_sorted_rows(
        counts.select("window_end", "shelf", rank, "item", "count")
    )

    panes = windows.panes(df, "time", ["shelf", "item"])
    assert collect_sorted_rows(
        windows.counts(panes, ["shelf", "item"])
    ) == collect_sorted_rows(counts)
    ranked = windows.top(panes, "item", n, ["shelf"])
    assert collect_sorted_rows(ranked) == [
        row for row in expected if n is None or row[2] <= n
    ]
    assert dict(ranked.dtypes)["rank_no"] == ("bigint" if n is None else "int")
    assert (
        collect_sorted_rows(windows.top(panes.where("item < 0"), "item", n, ["shelf"]))
        == []
    )


@pytest.mark.parametrize(("size", "slide"), [(10, 10), (24, 2), (50, 1)])
def test_full_ranking_handles_edge_cases(spark, size, slide):
    assert_ranks_match_native_window(spark, SlidingWindows(size, slide), None)


@pytest.mark.usefixtures("small_slices")
def test_full_ranking_of_large_windows_continues_across_slices(spark):
    assert_ranks_match_native_window(spark, SlidingWindows(120, 10), None)


@pytest.mark.parametrize(
    ("size", "slide", "n"), [(10, 10, 3), (24, 2, 1), (50, 1, 2), (120, 10, 1001)]
)
def test_top_n_per_group_handles_edge_cases(spark, size, slide, n):
    assert_ranks_match_native_window(spark, SlidingWindows(size, slide), n)


@pytest.mark.parametrize(("size", "slide"), [(10, 3), (0, 1), (5, 0)])
def test_window_size_must_be_positive_multiple_of_slide(size, slide):
    with pytest.raises(ValueError, match="multiple of the slide"):
        SlidingWindows(size, slide)


SIZE_10_WINDOWS = TumblingWindows(["key"], "time", 10)


@pytest.fixture
def values(spark):
    data = [
        ("a", -1, 5.0),
        ("a", 7, 2.0),
        ("a", 0, 3.0),
        ("a", 9, 10.0),
        ("b", 10, 4.0),
    ]
    return spark.createDataFrame(data, "key string, time bigint, value double")


def test_custom_aggregate_and_window_function_respect_order_and_bounds(values):
    spread = MergeableAggregate(
        lift={"low": col("value"), "high": col("value")},
        merge={"low": F.min, "high": F.max},
        finish=lambda low, high: high - low,
    )
    longest_wait = WindowFunction(
        measures={"before": lag("time")},
        result=expr("max(time - coalesce(before.time, window_start))"),
    )
    assert collect_sorted_rows(
        SIZE_10_WINDOWS.aggregate(values, spread=spread, longest_wait=longest_wait)
    ) == [
        ("a", -10, 0, 0.0, 9),
        ("a", 0, 10, 8.0, 7),
        ("b", 10, 20, 0.0, 0),
    ]
    with pytest.raises(ValueError, match="different names"):
        SIZE_10_WINDOWS.aggregate(values, one=longest_wait, other=longest_wait)


def test_custom_pandas_functions_work_across_arrow_batches(spark, values):
    def compute_gap_to_window_end(start, end, batches):
        return pd.DataFrame(
            {"gap": [end - max(batch["time"].max() for batch in batches)]}
        )

    products = SIZE_10_WINDOWS.aggregate_in_pandas(
        values,
        accumulate=lambda grouped: grouped.agg(product=("value", "prod")),
        merge=lambda accumulators: accumulators.prod(),
        accumulator_schema="product double",
    )
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert collect_sorted_rows(products) == [
            ("a", -10, 0, 5.0),
            ("a", 0, 10, 60.0),
            ("b", 10, 20, 4.0),
        ]
        gaps = SIZE_10_WINDOWS.apply_in_pandas(
            values, compute_gap_to_window_end, "gap bigint"
        )
        assert collect_sorted_rows(gaps) == [
            ("a", -10, 0, 1),
            ("a", 0, 10, 1),
            ("b", 10, 20, 10),
        ]
