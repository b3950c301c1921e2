"""Tests for the toxicity classifier. The toxic terms are synthetic nonsense words."""

from __future__ import annotations

import numpy as np
import pytest

from shoppulse.llm.logistic import sigmoid
from shoppulse.llm.queries import toxicity_scores
from shoppulse.llm.ragged import RaggedArray
from shoppulse.llm.toxicity import (
    SparseFeatures,
    ToxicityTrainingConfig,
    fit_non_negative_pu,
    remove_toxic,
    score_toxicity,
    train_toxicity,
)
from shoppulse.session import default_settings
from tests.comparison import query, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    assert_passthrough_columns_unchanged,
    create_df,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
CORPUS = [
    (n, generate_text(n, 60) + f" zorx{'ab'[n % 2]} Grrzt!" * (n % 5 == 0))
    for n in range(100, 700)
]


@pytest.fixture(scope="module")
def model(spark):
    """Train on positive labels only: a third of the toxic documents are labelled, and one is heavily duplicated."""
    labels = [(n, 1) for n in range(105, 700, 15)] * 2 + [
        (None, 1),
        (101, None),
        (1, 1),
        (9999, 1),
    ]
    docs = create_df(spark, CORPUS + EDGE_CASE_DOCS + [CORPUS[0]] * 900)
    config = ToxicityTrainingConfig(max_positives=30, max_unlabelled=400, prior=0.2)
    return train_toxicity(
        with_clashing_columns(docs), create_df(spark, labels, LABELS_SCHEMA), config
    )


def test_removes_unlabelled_toxic_documents_and_keeps_clean_ones(spark, model):
    docs = with_clashing_columns(create_df(spark, CORPUS), "score", "predicted")
    assert collect_sorted_rows(remove_toxic(docs, model)) == collect_sorted_rows(
        docs.filter("doc_id % 5 > 0")
    )


def test_edge_case_rows_are_scored_on_full_text_only(spark, model):
    docs = [
        *EDGE_CASE_DOCS,
        (20, f"{generate_text('long', 60_000)}{' zorxunseen grrzt' * 8}"),
    ]
    rows = score_toxicity(
        with_clashing_columns(create_df(spark, docs), "score"), model
    ).collect()

    assert [row.doc_id for row in rows if row.predicted] == [20] and len(rows) == len(
        docs
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert {row.score for row in rows if not row.text} == {
        min(row.score for row in rows)
    }
    assert_passthrough_columns_unchanged(rows)


def test_duplicating_every_document_does_not_change_the_model(spark):
    filler_docs = spark.range(1000, 31_000).selectExpr(
        "id AS doc_id", "concat('filler ', id) AS text"
    )
    docs = create_df(spark, CORPUS).unionByName(filler_docs, allowMissingColumns=True)
    labels = create_df(spark, [(n, 1) for n in range(105, 700, 15)], LABELS_SCHEMA)
    config = ToxicityTrainingConfig(max_unlabelled=400, prior=0.004)

    expected = train_toxicity(docs, labels, config)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = train_toxicity(docs.union(docs).union(docs), labels, config)

    assert len(expected.terms) > 0 and expected.terms.equals(actual.terms)
    assert (
        np.array_equal(expected.weights, actual.weights)
        and expected.bias == actual.bias
    )


def test_non_negative_correction_prevents_overfitting_to_labelled_positives():
    is_positive = np.arange(1000) < 50
    sample_weights = np.full(1000, 0.001)
    one_hot_features = SparseFeatures(
        RaggedArray(np.arange(1000), np.arange(1001)), np.ones(1000), np.ones(1000)
    )
    weights, bias = fit_non_negative_pu(
        one_hot_features, is_positive, sample_weights, 0.3, np.zeros(1000), steps=500
    )
    margins = weights + bias
    assert (sample_weights - 0.3 * is_positive / 50) @ np.logaddexp(0, margins) > -0.02
    assert sigmoid(margins[is_positive]).max() < 0.99


@pytest.mark.parametrize(
    "labels", [[], [(100, 0)], [(100, 1)]], ids=["none", "clean only", "one toxic"]
)
def test_too_few_labels_flag_nothing(spark, labels):
    docs = create_df(spark, CORPUS[:50])
    assert (
        remove_toxic(
            docs, train_toxicity(docs, create_df(spark, labels, LABELS_SCHEMA))
        ).count()
        == 50
    )


def test_empty_table(spark):
    docs = create_df(spark, [])
    assert score_toxicity(
        docs, train_toxicity(docs, create_df(spark, [(1, 1)], LABELS_SCHEMA))
    ).isEmpty()


def test_held_out_accuracy_on_the_sample_corpus(spark, sample_data):
    labels = dict(query(sample_data / "sf0.1", "SELECT doc_id, toxic FROM labels"))
    rows = (
        toxicity_scores(spark, str(sample_data / "sf0.1")).filter("held_out").collect()
    )
    y_true, y_pred = np.array(
        [(labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels],
        bool,
    ).T
    assert (
        y_true.sum() > 100
        and y_pred[y_true].mean() > 0.9
        and y_pred[~y_true].mean() < 0.005
    )
