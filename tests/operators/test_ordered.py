from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, median, struct

from shoppulse.operators.ordered import (
    OrderedGroups,
    latest,
    lag,
    row_number,
    running_max,
    running_min,
    running_sum,
)
from shoppulse.operators.ranking import get_first_n_rows
from shoppulse.operators.slices import SliceBoundaries
from tests.comparison import collect_sorted_rows

SCHEMA = "key string, time double, seq bigint, value bigint"
ORDER = ["time", "seq"]


@pytest.fixture
def rows(spark):
    rng = random.Random(0)
    keys = ["heavy"] * 6 + [None] * 3 + ["light"]
    times = [1.0] * 5 + [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        -0.0,
        0.0,
        2.5,
    ]
    data = [
        (
            rng.choice([*keys, f"rare {seq}"]),
            rng.choice(times),
            seq,
            rng.choice([None] * 30 + [rng.randint(-9, 9)]),
        )
        for seq in rng.sample(range(-500, 500), 1000)
    ]
    return spark.createDataFrame(data, SCHEMA)


def assert_matches_native_windows(groups: OrderedGroups, df) -> None:
    value = col("value")
    window = Window.partitionBy("key").orderBy(*ORDER)
    scanned = groups.scan(
        number=row_number(),
        total=running_sum(value),
        high=running_max(value),
        low=running_min(value),
        known=latest(value),
        before=lag("seq", "value"),
    )
    scanned = scanned.scan(chained=running_sum(col("known"))).look_back(
        ["seq"], ["back_1", "back_2", "back_3"]
    )
    expected = df.select(
        "*",
        *(
            expr.over(window)
            for expr in (F.row_number(), F.sum(value), F.max(value), F.min(value))
        ),
        last(value, ignorenulls=True).over(window).alias("known"),
        F.lag(struct("seq", "value")).over(window),
    )
    lags = (F.lag(struct("seq"), offset).over(window) for offset in (1, 2, 3))
    expected = expected.select("*", F.sum("known").over(window), *lags)
    assert collect_sorted_rows(scanned.rows.drop("key", "time")) == collect_sorted_rows(
        expected.drop("key", "time")
    )


def test_small_input_is_scanned_without_slices(rows):
    groups = OrderedGroups.of(rows, ["key"], ORDER)
    assert groups.cuts is None
    assert_matches_native_windows(groups, rows)


@pytest.mark.usefixtures("small_slices")
def test_sliced_scans_match_native_windows(rows):
    groups = OrderedGroups.of(rows, ["key"], ORDER)
    assert groups.cuts.length > 20
    assert_matches_native_windows(groups, rows)


@pytest.mark.usefixtures("small_slices")
def test_sparse_slices_from_reused_boundaries_do_not_change_results(rows):
    subset_df = rows.filter("seq % 17 = 0")
    assert_matches_native_windows(
        OrderedGroups.of(subset_df, ["key"], ORDER, like=rows), subset_df
    )


def test_hot_key_with_identical_timestamps_is_sliced_evenly(spark):
    num_rows = 3_000_000
    df = spark.range(num_rows).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS key", "0 AS time", "id * id AS seq"
    )
    sliced = SliceBoundaries.find(df, ["key"], ORDER).with_slice(df, "slice")
    sizes = sliced.groupBy("key", "slice").count()
    assert sizes.agg(F.max("count")).first()[0] < num_rows / 25
    assert sizes.filter("key >= 0").count() == 1000


@pytest.mark.usefixtures("small_slices")
def test_slice_boundaries_scale_to_many_shuffle_partitions(spark):
    df = spark.range(200_000).selectExpr(
        "id % 2 AS key", "id div 1000 AS time", "id AS seq"
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("shoppulse.operators.slices.shuffle_partitions", lambda _: 20_000)
        groups = OrderedGroups.of(df, ["key"], ORDER)
    assert groups.cuts.length == 200_000 / 8
    numbered = groups.scan(number=row_number()).rows
    assert numbered.filter("number = seq div 2 + 1").count() == 200_000


@pytest.mark.usefixtures("small_slices")
def test_slice_sizes_are_balanced(spark, monkeypatch):
    monkeypatch.setattr("shoppulse.operators.slices.shuffle_partitions", lambda _: 1024)
    df = spark.range(139_000).selectExpr("0 AS key", "0 AS time", "id AS seq")
    sizes = (
        SliceBoundaries.find(df, ["key"], ORDER)
        .with_slice(df, "slice")
        .groupBy("slice")
        .count()
    )
    max_size, median_size = sizes.agg(F.max("count"), median("count")).first()
    assert max_size <= 4 * median_size


def test_hot_key_exploded_from_small_input_is_sliced(spark):
    words = spark.range(30).selectExpr(
        "id AS time", "posexplode(array_repeat('the', 100000)) AS (seq, key)"
    )
    assert SliceBoundaries.find(words, ["key"], ORDER).length > 30


def test_rank_type_is_consistent_across_limit_pushdown_threshold(rows):
    pushdown_df, sliced_df = (
        get_first_n_rows(rows, ["key"], ORDER, n, "place") for n in (1000, 1001)
    )
    assert pushdown_df.dtypes == sliced_df.dtypes
