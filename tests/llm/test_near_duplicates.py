from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct

from shoppulse.llm import near_duplicates
from shoppulse.llm.bag_minhash import ShingleMultisets
from shoppulse.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicates,
    remove_near_duplicates,
)
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    assert_passthrough_columns_unchanged,
    create_df,
    reference_words,
    generate_text,
    with_clashing_columns,
)


def bag(text, width=5):
    words = reference_words(text)
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def jaccard(left, right):
    intersection_size = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection_size / max(left.total() + right.total() - intersection_size, 1)


def brute_force_clusters(texts):
    multisets = {text or "": bag(text) for text in texts}
    clusters = {text: frozenset([text]) for text in multisets}
    for left, right in combinations(multisets, 2):
        if jaccard(multisets[left], multisets[right]) >= 0.8:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return set(clusters.values())


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ("a", "a b"),
        ("a " * 3, "a " * 4),
        ("a " * 1000 + "b", "a " * 700 + "b " * 90),
        ("a b c d " * 5 + "e", "a b " * 8 + "c d e"),
        (generate_text(1, 3000), apply_random_edits(generate_text(1, 3000), 0, 400)),
    ],
    ids=range(5),
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(left, right):
    num_hashes = 40_000
    expected = jaccard(bag(left, 1), bag(right, 1))
    left_signature, right_signature = ShingleMultisets.of(
        [left.encode(), right.encode()], width=1
    ).signatures(num_hashes)
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=4 * np.sqrt(expected * (1 - expected) / num_hashes)
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [b"", b"one", generate_text(1, 2000).encode(), b"la " * 300]
    batch_signatures = ShingleMultisets.of(texts, 5).signatures(125)
    assert all(
        np.array_equal(ShingleMultisets.of([text], 5).signatures(125)[0], signature)
        for text, signature in zip(texts, batch_signatures)
    )


@pytest.fixture(scope="module")
def tangled():
    """Return documents with transitive matches, near misses, texts differing only in shingle counts, and shared boilerplate."""
    base = generate_text("base", 120)
    boilerplate = generate_text("passage", 80)
    texts = [apply_random_edits(base, seed, 1 + seed % 4) for seed in range(60)]
    texts += [f"{boilerplate} {generate_text(seed, 2 + seed)}" for seed in range(50)]
    texts += ["ha ho hi hu he " * repeats for repeats in (10, 12, 20, 50)] + [
        "Two words",
        "two, WORDS!",
        "words two",
    ]
    texts += [
        " ".join(generate_text("edge", 14).split()[:length]) for length in (12, 14)
    ] + [generate_text("chain", 100)]
    for seed in range(12):
        texts.append(apply_random_edits(texts[-1], seed, 2))
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts + texts[:1] * 30, 100),
        *EDGE_CASE_DOCS,
        (None, apply_random_edits(generate_text("twice", 40), 0, 0)),
    ]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(crowd=2, block_shingles=900)]
)
def test_clusters_match_brute_force_pairwise_comparison(spark, tangled, similarity):
    rows = find_near_duplicates(
        with_clashing_columns(create_df(spark, tangled), "class_id"), similarity
    ).collect()

    assert Counter((row.doc_id, row.text) for row in rows) == Counter(tangled)
    assert_passthrough_columns_unchanged(rows)
    clusters = [
        [row for row in rows if row.class_key == key]
        for key in {row.class_key for row in rows}
    ]
    assert {
        frozenset(row.text or "" for row in cluster) for cluster in clusters
    } == brute_force_clusters(text for _, text in tangled)
    for members in clusters:
        min_doc_id = min(
            (row.doc_id for row in members if row.doc_id is not None), default=None
        )
        assert (
            {row.class_id for row in members}
            == {row.doc_id for row in members if row.is_representative}
            == {min_doc_id}
        )


def test_hot_buckets_from_boilerplate_and_large_clusters_skip_pairwise_comparison(
    spark, monkeypatch
):
    boilerplate = generate_text("passage", 100)
    base = generate_text("base", 200)
    texts = [f"{boilerplate} {generate_text(seed, 40)}" for seed in range(600)] + [
        apply_random_edits(base, seed, 1) for seed in range(600)
    ]
    tiled_rows = []
    original_tiles = near_duplicates._tiles
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda df, size: tiled_rows.extend(df.collect()) or original_tiles(df, size),
    )

    clusters_df = find_near_duplicates(create_df(spark, list(enumerate(texts))))

    assert clusters_df.agg(count_distinct("class_id")).first()[0] == 601
    assert (
        max(Counter(row.bucket for row in tiled_rows).values(), default=0)
        <= SimilarityConfig().crowd
    )


def test_salting_splits_hot_leader_evenly_and_leaves_small_group_intact(spark):
    pairs_df = spark.range(8_010).selectExpr(
        "id AS node", "500 AS size", "IF(id < 10, -1, -2) AS leader"
    )
    salt_counts = (
        near_duplicates._salt_by_leader(pairs_df, SimilarityConfig().block_shingles)
        .groupBy("leader", "team")
        .count()
        .collect()
    )
    assert [size for leader, _, size in salt_counts if leader == -1] == [10]
    assert [size for leader, _, size in salt_counts if leader == -2] == pytest.approx(
        [1000] * 8, rel=0.15
    )


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    docs = [
        *EDGE_CASE_DOCS,
        (50, apply_random_edits(generate_text("long", 60_000), 0, 100)),
        (None, generate_text("no id", 40)),
    ]
    deduplicated_rows = remove_near_duplicates(
        with_clashing_columns(create_df(spark, docs))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in deduplicated_rows) == Counter(
        set(EDGE_CASE_DOCS) - {(2, "")}
    )
    assert_passthrough_columns_unchanged(deduplicated_rows)


def test_empty_table(spark):
    assert find_near_duplicates(create_df(spark, [])).isEmpty()
