from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate, takewhile
from math import comb

from pyspark.sql.functions import col, product

from shoppulse.llm.quality_rules import (
    STAT_COLUMNS,
    RiskLimit,
    calibrate_cutoffs,
    with_text_stats,
    remove_low_quality,
    max_allowed_failures,
)
from shoppulse.llm.queries import quality_rule_verdicts, get_reference_sql
from shoppulse.plans.explain import get_plan_text
from tests.comparison import assert_same_rows, connect, query, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    assert_passthrough_columns_unchanged,
    create_df,
    generate_text,
    with_clashing_columns,
)

DOCS = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, quality int"


def reference_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols, n_capitals = sum(char in "#*$%&|<>" for char in text), sum(
        map(str.isupper, text)
    )
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_capitals,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_stats_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "ab",
        "\n",
        "\r\n",
        "\x0b",
        "É",
        "<|",
        "\xa0",
        "🌡 ",
    ]
    docs = [
        *EDGE_CASE_DOCS,
        *((100 + n, "".join(rng.choices(fragments, k=n))) for n in range(150)),
        (300, "la " * 40_000),
    ]
    rows = with_text_stats(
        with_clashing_columns(create_df(spark, docs), "n_words", "base_failed")
    ).collect()

    assert len(rows) == len(docs)
    assert_passthrough_columns_unchanged(rows)
    for row in rows:
        assert tuple(row[name] for name in STAT_COLUMNS) == reference_statistics(
            row.text
        )
        assert row.base_failed == (
            row.n_words < 10 or row.n_repeat_words > row.n_words / 5
        )


def test_max_allowed_failures_matches_exact_binomial_tail(spark):
    def exact_max_failures(n, rate=Fraction(1, 20)):
        tails = accumulate(
            comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(n + 1)
        )
        return len(list(takewhile(lambda tail: tail <= Fraction(1, 100), tails))) - 1

    sizes = [0, 1, 89, 90, 200, 1000, 3000]
    counts = create_df(spark, [(n,) for n in sizes], "n bigint").select(
        "n", max_allowed_failures(col("n"), 0.05, 0.01)
    )
    assert collect_sorted_rows(counts) == [(n, exact_max_failures(n)) for n in sizes]


def test_false_rejection_limit_holds_per_stratum_even_at_the_cost_of_recall(spark):
    # Good documents have uniformly distributed ratios, so each cutoff's true false rejection rate is known.
    # Low-quality documents are concentrated in the upper half of the range.
    def random_count_sql(seed):
        return f"IF(id % 4 = 0, floor(rand({seed}) * 1000) + 1, floor(rand({seed + 9}) * 500) + 501)"

    numerators = [
        f"{random_count_sql(seed)} AS {name}"
        for seed, name in enumerate(["n_symbols", "n_capitals", "n_dup_lines"])
    ]
    denominators = [f"1000L AS {name}" for name in ("n_words", "word_chars", "n_lines")]
    stats_df = spark.range(160_000, numPartitions=1).selectExpr(
        "id AS doc_id",
        "id DIV 4000 AS lang",
        *numerators,
        *denominators,
        "0L AS n_repeat_words",
        "false AS base_failed",
    )
    cutoffs = calibrate_cutoffs(
        stats_df, stats_df.selectExpr("doc_id", "int(doc_id % 4 = 0) AS quality")
    )
    retention_rates = [
        row[1]
        for row in cutoffs.groupBy("stratum")
        .agg(product(col("cutoff") / 1000))
        .collect()
    ]
    assert (
        len(retention_rates) == 40
        and 0.95 <= min(retention_rates)
        and max(retention_rates) < 0.995
    )


def test_cutoffs_are_per_stratum_and_need_enough_labels(spark):
    def make_document(doc_id, lang, uppercase):
        return (
            doc_id,
            (
                generate_text(doc_id, 30).upper()
                if uppercase
                else generate_text(doc_id, 30)
            ),
            lang,
        )

    docs = [make_document(n, None, n % 5 == 0) for n in range(300)] + [
        make_document(n, "loud", True) for n in range(300, 600)
    ]
    docs += [make_document(n, "rare", n % 5 == 0) for n in range(600, 650)]
    labels = [(n, int(n % 5 > 0 or 300 <= n < 600)) for n in range(650)] * 2 + [
        (None, 0),
        (1, None),
        (2, 0),
    ]
    edge_cases = [
        (1000, None, None),
        (1001, "", "loud"),
        (None, generate_text(0, 30), "new"),
        *[docs[1]] * 2,
    ]
    input_df = with_clashing_columns(
        create_df(spark, docs + edge_cases, DOCS), "kept", "n_words"
    )

    filtered_df = remove_low_quality(input_df, create_df(spark, labels, LABELS))

    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        input_df.filter("text > '' AND (lang IS NOT NULL OR doc_id % 5 > 0)")
    )
    assert "Python" not in get_plan_text(filtered_df)


def test_without_labels_only_the_base_rules_apply_and_an_empty_table_stays_empty(spark):
    docs = create_df(
        spark, [(1, generate_text(1, 10), "en"), (2, generate_text(2, 9), "en")], DOCS
    )
    labels = create_df(spark, [], LABELS)
    assert collect_sorted_rows(
        remove_low_quality(docs, labels, RiskLimit(strata=())), "doc_id"
    ) == [(1,)]
    assert remove_low_quality(docs.limit(0), labels).isEmpty()


def test_sample_corpus_matches_reference_sql_and_cutoffs_reject_only_low_quality(
    spark, corpus
):
    verdicts = quality_rule_verdicts(spark, corpus)
    with connect(corpus) as conn:
        expected = conn.sql(get_reference_sql("quality_rule_verdicts")).to_arrow_table()
    assert_same_rows(verdicts.drop("kept", "failed_rules").toArrow(), expected)

    labels = dict(query(corpus, "SELECT doc_id, quality FROM labels"))
    rejected_labels = [
        labels.get(row.doc_id)
        for row in verdicts.filter("NOT kept AND NOT base_failed").collect()
    ]
    assert rejected_labels.count(0) > 10 and rejected_labels.count(1) == 0
    assert verdicts.filter("kept AND base_failed").isEmpty()
