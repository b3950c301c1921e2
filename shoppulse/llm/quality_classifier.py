"""Semi-supervised document quality classifier trained by co-training (Blum and Mitchell, 1998).

Two classifiers use different feature views. The *content* view uses character and word features. The
*metadata* view uses what a crawler can record without interpreting the page: source, language, raw and
compressed size, and layout. In each pass, both classifiers score all unlabelled documents, and each
passes a sample of its high-confidence predictions to the other as pseudo-labels. A third, small model
combines the two calibrated outputs into the final score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from shoppulse.llm.columns import bounded_sample, unique_column_name
from shoppulse.llm.corpus import get_consistent_labels
from shoppulse.llm.logistic import LogisticModel, sigmoid
from shoppulse.llm.words import WordHashes
from shoppulse.llm.workers import apply_text_udf, encode_utf8
from shoppulse.operators.joins import join_lookup
from shoppulse.plans.lineage import Stage, scratch_tables

VIEWS = ("content", "metadata")
WORD_BUCKETS = 64
CATEGORY_BUCKETS = 128
# About one in this many labelled documents is held out for calibration.
CALIBRATION_STRIDE = 3
_SCORE_COLUMNS = ("content_score", "metadata_score", "score")
_SCORES_TYPE = f"struct<{', '.join(f'{name}: double' for name in _SCORE_COLUMNS)}>"


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters and limits on the training data held in memory."""

    metadata_columns: Sequence[str] = ("source", "lang")
    max_labelled: int = 20_000
    """Maximum number of distinct labelled documents to train on, sampled by hash."""
    passes: int = 3
    picks: int = 1_000
    """Maximum pseudo-labels per view per pass, split according to the class ratio of the labelled data."""
    confidence: float = 0.95
    ridge: float = 3.0


@dataclass(frozen=True)
class QualityModel:
    content: LogisticModel
    metadata: LogisticModel
    combined: LogisticModel
    metadata_columns: Sequence[str]
    n_pseudo_labels: int

    def scores(self, content: np.ndarray, metadata: np.ndarray) -> pa.StructArray:
        margins = np.column_stack(
            [self.content.margins(content), self.metadata.margins(metadata)]
        )
        return pa.StructArray.from_arrays(
            [*map(sigmoid, margins.T), sigmoid(self.combined.margins(margins))],
            _SCORE_COLUMNS,
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train a model on the ``quality`` column of ``labels`` (1 good, 0 bad) and the unlabelled ``docs``.

    Documents are deduplicated by text and metadata. If the labels contain only one class, the model always
    predicts that class. With no labels, every document scores 0.5.
    """

    def pack_features(texts: Sequence[bytes], categories: pa.Array) -> pa.Array:
        views = _extract_content_features(texts), _extract_metadata_features(
            texts, categories
        )
        return pa.StructArray.from_arrays(
            [pa.array([row.tobytes() for row in view]) for view in views], VIEWS
        )

    categories = _hash_categories(config.metadata_columns)
    views = apply_text_udf(
        pack_features, "struct<content: binary, metadata: binary>", "text", categories
    )
    features = docs.select(
        "doc_id",
        xxhash64(encode_utf8("text"), categories).alias("key"),
        views.alias("views"),
    )
    with_labels = join_lookup(
        features, get_consistent_labels(labels, "quality"), ["doc_id"], "left"
    )
    with scratch_tables(docs.sparkSession) as materialize:
        deduped = materialize(
            with_labels.groupBy("key", "views.content", "views.metadata").agg(
                F.max("label").alias("label")
            )
        )
        labelled = bounded_sample(
            deduped.filter("label IS NOT NULL"), "key", config.max_labelled
        ).toArrow()
        unlabelled = deduped.filter("label IS NULL").drop("label")
        pseudo_labelled = labelled.slice(0, 0).append_column(
            "teacher", pa.array([], pa.string())
        )
        model = _fit(labelled, pseudo_labelled, config)
        for _ in range(config.passes if len(labelled) else 0):
            selected = materialize(
                _select_pseudo_labels(
                    unlabelled,
                    model,
                    labelled["label"].to_numpy().mean(),
                    config,
                    materialize,
                )
            )
            new_examples = (
                unlabelled.join(broadcast(selected), "key")
                .select(*pseudo_labelled.column_names)
                .toArrow()
            )
            pseudo_labelled = pa.concat_tables(
                [
                    pseudo_labelled,
                    new_examples.cast(pseudo_labelled.schema).sort_by("key"),
                ]
            )
            unlabelled = unlabelled.join(broadcast(selected), "key", "anti")
            model = _fit(labelled, pseudo_labelled, config)
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``content_score``, ``metadata_score`` and ``score`` probabilities and a ``kept`` flag (score >= threshold).

    Null metadata is treated as its own category. Null or empty text is scored, but ``kept`` is always false.
    """

    def score_batch(texts: Sequence[bytes], categories: pa.Array) -> pa.Array:
        return model.scores(
            _extract_content_features(texts),
            _extract_metadata_features(texts, categories),
        )

    scores_col = unique_column_name(docs, "scores")
    scored = docs.withColumn(
        scores_col,
        apply_text_udf(
            score_batch, _SCORES_TYPE, "text", _hash_categories(model.metadata_columns)
        ),
    )
    scored = scored.withColumns(
        {name: col(scores_col)[name] for name in _SCORE_COLUMNS}
    ).drop(scores_col)
    return scored.withColumn(
        "kept", (col("score") >= threshold) & (octet_length(encode_utf8("text")) > 0)
    )


def _hash_categories(columns: Sequence[str]) -> Column:
    buckets = (
        pmod(xxhash64(lit(name), col(name).cast("string")), lit(CATEGORY_BUCKETS))
        for name in columns
    )
    return array(*buckets).cast("array<int>")


def _extract_content_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return square-root relative frequencies of ASCII characters and hashed words, and distinct word and bigram ratios."""
    char_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=128)[:128]
            for text in texts
        ]
    )
    words = WordHashes.of(texts)
    buckets = words.owners() * WORD_BUCKETS + (words.values % WORD_BUCKETS).astype(
        np.int64
    )
    word_counts = np.bincount(buckets, minlength=len(texts) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    sqrt_freqs = [
        np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
        for counts in (char_counts, word_counts)
    ]
    distinct_ratios = [
        (ngrams.sorted().runs()[0].lengths + 1) / (ngrams.lengths + 1)
        for ngrams in (words, words.grams(2))
    ]
    return np.column_stack([*sqrt_freqs, *distinct_ratios]).astype(np.float16)


def _extract_metadata_features(
    texts: Sequence[bytes], categories: pa.ListArray
) -> np.ndarray:
    """Return one-hot hashed categories, and log size, compression ratio, line length and word length with their squares."""
    one_hot = np.zeros((len(texts), CATEGORY_BUCKETS))
    np.put_along_axis(
        one_hot, categories.flatten().to_numpy().reshape(len(texts), -1), 1, axis=1
    )
    codec = pa.Codec("lz4_raw")
    stats = [
        (len(text), codec.compress(text).size, text.count(b"\n"), text.count(b" "))
        for text in texts
    ]
    log_size, *log_counts = np.log1p(stats).T
    layout = np.column_stack(
        [log_size, *(log_size - log_count for log_count in log_counts)]
    )
    return np.column_stack([one_hot, layout, layout**2]).astype(np.float16)


def _unpack_features(rows: Sequence[bytes], view: str) -> np.ndarray:
    template = (
        _extract_content_features([b""])
        if view == "content"
        else _extract_metadata_features([b""], pa.array([[0]]))
    )
    return np.frombuffer(b"".join(rows), template.dtype).reshape(-1, template.shape[1])


def _fit(
    labelled: pa.Table, pseudo_labelled: pa.Table, config: CoTrainingConfig
) -> QualityModel:
    """Fit each view on the true labels and the other view's pseudo-labels. Calibration uses true labels only."""
    holdout_mask = labelled["key"].to_numpy() % CALIBRATION_STRIDE == 0
    labels = labelled["label"].to_numpy()
    models = []
    margins = []
    for view in VIEWS:
        features = _unpack_features(labelled[view].to_pylist(), view)
        pseudo_rows = pseudo_labelled.filter(
            pseudo_labelled["teacher"].to_numpy() != view
        )
        train_features = np.vstack(
            [
                features[~holdout_mask],
                _unpack_features(pseudo_rows[view].to_pylist(), view),
            ]
        )
        model = LogisticModel.fit(
            train_features,
            np.append(labels[~holdout_mask], pseudo_rows["label"].to_numpy()),
            config.ridge,
        )
        models.append(model.calibrated(features[holdout_mask], labels[holdout_mask]))
        margins.append(models[-1].margins(features[holdout_mask]))
    combined = LogisticModel.fit(
        np.column_stack(margins), labels[holdout_mask], ridge=0.1
    )
    return QualityModel(
        *models, combined, config.metadata_columns, len(pseudo_labelled)
    )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    model: QualityModel,
    positive_rate: float,
    config: CoTrainingConfig,
    materialize: Stage,
) -> DataFrame:
    """Select the pseudo-labels for one pass, returning ``key``, ``label`` and ``teacher`` (the labelling view).

    Samples uniformly from each view's high-confidence predictions, because the top-scoring ones lack diversity.
    """

    def score_batch(content: Sequence[bytes], metadata: pa.Array) -> pa.Array:
        return model.scores(
            _unpack_features(content, "content"),
            _unpack_features(metadata.to_pylist(), "metadata"),
        )

    scored = materialize(
        unlabelled.select(
            "key",
            apply_text_udf(score_batch, _SCORES_TYPE, "content", col("metadata")).alias(
                "scores"
            ),
        )
    )
    samples = []
    for view in VIEWS:
        score = col(f"scores.{view}_score")
        for label, probability, class_prior in (
            (1, score, positive_rate),
            (0, 1 - score, 1 - positive_rate),
        ):
            sample = bounded_sample(
                scored.filter(probability >= config.confidence),
                "key",
                int(config.picks * class_prior),
            )
            samples.append(
                sample.select(
                    "key", lit(label).alias("label"), lit(view).alias("teacher")
                )
            )
    return reduce(DataFrame.union, samples)
