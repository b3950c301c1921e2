from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from shoppulse.llm.queries import shard_placement
from shoppulse.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.comparison import query, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    assert_passthrough_columns_unchanged,
    create_df,
    with_clashing_columns,
)

TREE = ShardTree.uniform(regions=3, racks_per_region=2, shards_per_rack=4)
NUM_KEYS = 100_000


def count_shard_moves(
    spark, before: ShardTree, after: ShardTree
) -> dict[tuple[int, int], int]:
    assignments = (
        spark.range(NUM_KEYS)
        .select(before.shard_of(col("id")), after.shard_of(col("id")))
        .toDF("old", "new")
    )
    return {
        (old, new): count
        for old, new, count in assignments.groupBy("old", "new").count().collect()
    }


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    }


def test_distribution_follows_weights_and_rows_move_only_to_upweighted_subtree(spark):
    counts = count_shard_moves(spark, TREE, TREE.reweighted(0, 4.0))
    fractions = Counter()
    for (old, new), count in counts.items():
        fractions[new] += count / NUM_KEYS
        upweighted_subtree = (
            range(8) if old >= 8 else range(4) if old >= 4 else range(1)
        )
        assert old == new or new in upweighted_subtree
    assert [fractions[shard] for shard in range(24)] == pytest.approx(
        [4 / 27] + [1 / 27] * 23, rel=0.07
    )


def test_drained_shard_is_empty_and_rows_in_other_regions_do_not_move(spark):
    assert all(
        new != 0 and (old == new or old < 8)
        for old, new in count_shard_moves(spark, TREE, TREE.reweighted(0, 0))
    )


@pytest.mark.parametrize("tree", [TREE, TREE.grown()], ids=["24", "25"])
def test_added_shard_gets_proportional_share_and_no_other_rows_move(spark, tree):
    moved = {
        pair: count
        for pair, count in count_shard_moves(spark, tree, tree.grown()).items()
        if pair[0] != pair[1]
    }
    assert {new for _, new in moved} == {len(tree.shards)}
    assert sum(moved.values()) / NUM_KEYS == pytest.approx(
        1 / (len(tree.shards) + 1), rel=0.07
    )


@pytest.mark.usefixtures("small_slices")
def test_edge_case_rows_and_hot_key_get_contiguous_slots_and_are_written_once(
    spark, out_dir
):
    docs = [
        *EDGE_CASE_DOCS,
        *[(99, "copy")] * 300,
        *[(None, "")] * 50,
        *((doc_id, "text") for doc_id in range(100, 700)),
    ]
    write_shards(
        with_clashing_columns(create_df(spark, docs), "shard", "slot"), TREE, out_dir
    )
    rows = spark.read.parquet(out_dir).collect()

    assert Counter((row.doc_id, row.text) for row in rows) == Counter(docs)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert_contiguous_slots(rows)
    assert_passthrough_columns_unchanged(rows)


def test_empty_table_and_invalid_trees(spark):
    assert assign_shards(create_df(spark, []), TREE).isEmpty()
    for shards in [
        (),
        (Shard(0, "a", "a", -1),),
        (Shard(0, "a", "a"), Shard(0, "b", "b")),
    ]:
        with pytest.raises(ValueError, match="must be"):
            ShardTree(shards)


def test_sample_corpus_placement_has_correct_sizes_and_checksums(spark, corpus):
    assignments = shard_placement(spark, corpus)
    docs = query(corpus, "SELECT doc_id, encode(text) FROM documents ORDER BY doc_id")
    assert collect_sorted_rows(assignments, "doc_id", "size", "text_crc32") == [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in docs
    ]
    assert assignments.filter("grown_shard NOT IN (shard, 24)").isEmpty()
    assert_contiguous_slots(assignments.collect())
