from __future__ import annotations

import random

import numpy as np
import pytest

from shoppulse.llm.decontamination import (
    find_contamination,
    remove_contaminated,
    winnow,
)
from shoppulse.llm.queries import benchmark_overlap, get_reference_sql
from shoppulse.llm.words import WordHashes
from shoppulse.plans.explain import get_plan_text
from tests.comparison import assert_same_rows, connect, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    assert_passthrough_columns_unchanged,
    create_df,
    reference_words,
    generate_text,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"
BOTH_JOIN_STRATEGIES = pytest.mark.parametrize(
    "limit", [1_000_000, 0], ids=["in place", "shuffled"]
)


def brute_force_contamination(text, items):
    words = reference_words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = reference_words(item)
        width = min(len(item), 10)
        ngrams = (
            {
                tuple(item[start : start + width])
                for start in range(len(item) - width + 1)
            }
            if item
            else ()
        )
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_item_ids - {None})


@BOTH_JOIN_STRATEGIES
def test_contamination_matches_brute_force_ngram_search(spark, limit):
    rng = random.Random(0)
    passage = generate_text("item", 30).split()
    items = [
        (1, " ".join(passage)),
        (1, "Short, ITEM!"),
        (20, " ".join(passage[5:17])),
        (None, "one"),
        (4, None),
    ]
    items += [
        (5, "..."),
        (6, "la " * 12),
        *((100 + n, " ".join(rng.choices("ab", k=7 + n))) for n in range(8)),
    ]
    docs = [
        (
            10 + n,
            f"{generate_text(n, n)} {' '.join(passage[n : 2 * n]).upper()}; {generate_text(-n, 5)}",
        )
        for n in range(8, 14)
    ]
    docs += [(30 + n, " ".join(rng.choices("ab", k=60))) for n in range(20)]
    docs += [
        (60, " ".join(passage[:5])),
        (61, " ".join(passage[5:10])),
        (62, "short item short item"),
        *EDGE_CASE_DOCS,
    ]
    docs += [
        (63, "la " * 5000),
        (64, f"{generate_text('tail', 50_000)} {' - '.join(passage[:10])}"),
    ]
    docs_df = with_clashing_columns(create_df(spark, docs), "n_hit", "spans")

    rows = find_contamination(
        docs_df, create_df(spark, items, ITEMS_SCHEMA), max_broadcast_windows=limit
    ).collect()

    assert len(rows) == len(docs) and sum(row.contaminated for row in rows) > 15
    assert_passthrough_columns_unchanged(rows)
    for row in rows:
        hit_positions = [
            position for span in row.spans for position in range(span.start, span.end)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_contamination(
            row.text, items
        )
        assert (row.n_hit, row.contaminated) == (
            len(hit_positions),
            bool(hit_positions),
        )
        assert all(
            left.end < right.start for left, right in zip(row.spans, row.spans[1:])
        )


@BOTH_JOIN_STRATEGIES
def test_empty_tables(spark, limit):
    docs_df = create_df(spark, [(1, "a b")])
    items_df = create_df(spark, [(1, "a")], ITEMS_SCHEMA)
    assert find_contamination(
        docs_df.limit(0), items_df, max_broadcast_windows=limit
    ).isEmpty()
    clean_df = find_contamination(
        docs_df, items_df.limit(0), max_broadcast_windows=limit
    )
    assert collect_sorted_rows(clean_df, "n_words", "contaminated", "item_ids") == [
        (2, False, [])
    ]


def test_winnowing_has_expected_fingerprint_density():
    fingerprints = winnow(
        WordHashes.of([generate_text(0, 50_000).encode()]), width=10, gram=5
    )
    assert len(fingerprints.firsts) / 50_000 == pytest.approx(2 / 7, rel=0.03)
    assert np.array_equal(
        fingerprints.firsts[1:], (fingerprints.firsts + fingerprints.counts)[:-1]
    )


def test_remove_contaminated_preserves_clean_rows_without_shuffle(spark):
    docs_df = with_clashing_columns(
        create_df(spark, [(1, "a b c"), (2, "a c"), (3, None)]), "contaminated"
    )
    clean_df = remove_contaminated(
        docs_df, create_df(spark, [(1, "B C")], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        docs_df.filter("doc_id > 1")
    )
    assert "Exchange" not in get_plan_text(clean_df, "simple")


def test_sample_corpus_overlap_matches_reference_sql(spark, corpus):
    with connect(corpus) as connection:
        expected = connection.sql(
            get_reference_sql("benchmark_overlap")
        ).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_overlap(spark, corpus).toArrow(), expected)
