from __future__ import annotations

import numpy as np
import pytest

from shoppulse.llm.quality_classifier import (
    CoTrainingConfig,
    score_quality,
    train_quality_model,
)
from shoppulse.llm.queries import quality_scores
from tests.comparison import query, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    assert_passthrough_columns_unchanged,
    create_df,
    generate_text,
    with_clashing_columns,
)

DOCS = "doc_id bigint, text string, source string, lang string"
LABELS = "doc_id bigint, quality int"
EDGE_CASE_ROWS = [(doc_id, text, None, None) for doc_id, text in EDGE_CASE_DOCS]


def make_page(doc_id, source, is_low_quality):
    text = generate_text(doc_id, 60 + doc_id % 50)
    return doc_id, text.upper() if is_low_quality else text, source, "en"


def test_co_training_propagates_content_labels_to_unlabelled_source(spark):
    sources = ["library", "library", "library", "spam"]
    docs = [make_page(n, sources[n % 4], n % 4 == 3) for n in range(100, 1100)]
    docs += [make_page(n, "new spam", True) for n in range(2000, 2300)]
    docs = with_clashing_columns(
        create_df(spark, docs + EDGE_CASE_ROWS, DOCS), "score", "kept"
    )
    labels = create_df(
        spark,
        [(n, int(n % 4 < 3)) for n in range(100, 500)] * 2 + [(None, 1), (7, None)],
        LABELS,
    )

    def mean_spam_probability(config):
        rows = score_quality(docs, train_quality_model(docs, labels, config)).collect()
        assert len(rows) == 1300 + len(EDGE_CASE_ROWS) and all(
            0 <= row.score <= 1 for row in rows
        )
        assert not any(row.kept for row in rows if not row.text)
        assert_passthrough_columns_unchanged(rows)
        return np.mean(
            [1 - row.metadata_score for row in rows if row.source == "new spam"]
        )

    assert (
        mean_spam_probability(CoTrainingConfig(passes=0)) < 0.7
        and mean_spam_probability(CoTrainingConfig(passes=2, picks=200)) > 0.9
    )


@pytest.mark.parametrize(
    ("labels", "kept"),
    [([], True), ([(n, 0) for n in range(20)], False)],
    ids=["none", "bad"],
)
def test_empty_or_single_class_labels(spark, labels, kept):
    docs = create_df(spark, [make_page(n, "library", False) for n in range(30)], DOCS)
    model = train_quality_model(
        docs,
        create_df(spark, labels, LABELS),
        CoTrainingConfig(metadata_columns=(), passes=1),
    )
    assert set(collect_sorted_rows(score_quality(docs, model), "kept")) == {(kept,)}


def test_empty_table(spark):
    docs = create_df(spark, [], DOCS)
    assert score_quality(
        docs, train_quality_model(docs, create_df(spark, [(1, 1)], LABELS))
    ).isEmpty()


def test_held_out_accuracy_and_calibration_on_the_sample_corpus(spark, sample_data):
    labels = dict(query(sample_data / "sf0.1", "SELECT doc_id, quality FROM labels"))
    rows = (
        quality_scores(spark, str(sample_data / "sf0.1")).filter("held_out").collect()
    )
    y_true, y_pred, y_score = np.array(
        [
            (labels[row.doc_id], row.kept, row.score)
            for row in rows
            if row.doc_id in labels
        ]
    ).T
    assert y_pred[y_true == 1].mean() > 0.99 and y_pred[y_true == 0].mean() < 0.05
    assert np.mean((y_score - y_true) ** 2) < 0.01
