from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if

from shoppulse.locations import get_shared_folder
from shoppulse.operators.components import connected_components, iter_contractions
from shoppulse.operators.joins import join_lookup, join_nearest
from shoppulse.plans.explain import get_plan_text
from shoppulse.plans.lineage import scratch_tables
from shoppulse.session import default_settings
from tests.comparison import collect_sorted_rows


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize("forward", [True, False])
def test_join_nearest_matches_brute_force(spark, forward):
    rng = random.Random(1)
    left, right = (
        [(rng.choice("aaab"), rng.randint(-200, 200), seq) for seq in range(200)]
        for _ in range(2)
    )

    def find_nearest(key, time):
        time_range = range(time, time + 3) if forward else range(time - 2, time + 1)
        candidates = [
            (right_time, seq)
            for right_key, right_time, seq in right
            if right_key == key and right_time in time_range
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    left_df, right_df = (
        spark.createDataFrame(side, "key string, time bigint, seq bigint")
        for side in (left, right)
    )
    joined = join_nearest(
        left_df, right_df, ["key"], "time", 3, forward=forward, tie_break="seq"
    )
    assert collect_sorted_rows(joined, "seq", "partner.seq") == [
        (seq, find_nearest(key, time)) for key, time, seq in left
    ]


def test_lookup_join_splits_skewed_partition(spark):
    df = spark.range(200_000).selectExpr("IF(id % 4 = 0, id, -1) AS key", "id")
    lookup_df = df.groupBy("key").agg(F.min("id").alias("least"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100kb",
    }
    with default_settings(spark, skew_join_conf):
        count_df = join_lookup(df, lookup_df, ["key"]).agg(
            count_if(col("least") <= col("id"))
        )
        assert count_df.collect()[0][0] == 200_000
        assert "skew=true" in get_plan_text(count_df, "simple")


def test_components_of_a_long_chain_a_star_and_a_self_loop(spark):
    chain = [(node, node + 1) for node in range(-150, 150)]
    star = [(1000, leaf) for leaf in range(1001, 1100)]
    edges = spark.createDataFrame(
        [*chain, *star, *star, (2000, 2000), (3001, 3000)], "a bigint, b bigint"
    )
    components = (
        connected_components(edges)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
    )
    assert collect_sorted_rows(components.drop("component")) == [
        (-150, 150, 301),
        (1000, 1099, 100),
        (3000, 3001, 2),
    ]


def test_components_match_brute_force_and_retain_one_scratch_table(spark):
    rng = random.Random(2)
    edges = [(f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(200)]
    expected: list[set[str]] = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        merged = edge.union(*(group for group in expected if group & edge))
        expected = [merged, *(group for group in expected if not group & edge)]

    tables_before = set(get_shared_folder(spark).names())
    components = connected_components(
        spark.createDataFrame([*edges, ("alone", None)], "a string, b string")
    )
    actual = components.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(map(sorted, expected))
    assert all(component in nodes for component, nodes in actual)
    assert len(set(get_shared_folder(spark).names()) - tables_before) == 1


def test_graph_with_only_self_loops_has_no_components(spark):
    assert (
        collect_sorted_rows(
            connected_components(spark.range(3).selectExpr("id AS a", "id AS b")),
            "node",
            "component",
        )
        == []
    )


def test_star_graphs_of_any_size_contract_in_one_iteration(spark):
    stars = spark.range(10, 30_000).selectExpr("id % 10 AS a", "id AS b")
    with scratch_tables(spark) as materialize:
        (merged,) = iter_contractions(stars, materialize)
        assert (
            collect_sorted_rows(merged.groupBy("component").count(), "count")
            == [(3000,)] * 10
        )
