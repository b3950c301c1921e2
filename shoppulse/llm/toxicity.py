"""Toxicity classifier trained with positive-unlabelled (PU) learning, which needs no negative examples.

Moderation yields confirmed toxic examples but few reliable negatives. Given the class prior, the negative
risk can be estimated as the risk on all documents minus the prior-weighted risk on the positives.
Overfitting drives this estimate below zero, which is impossible for a true risk, so training then switches to
gradient ascent on it (Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative risk
estimator", 2017).

The model is linear in *terms*: words and their four-byte stems, which generalise to unseen suffixes.
Weights are constrained to be non-negative, so benign words can't offset toxic ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    struct,
    xxhash64,
)

from shoppulse.llm.columns import bounded_sample
from shoppulse.llm.corpus import get_consistent_labels
from shoppulse.llm.logistic import logit, sigmoid
from shoppulse.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from shoppulse.llm.words import WordHashes
from shoppulse.llm.workers import iter_chunk_slices, apply_text_udf, encode_utf8
from shoppulse.operators.joins import join_lookup
from shoppulse.plans.lineage import scratch_tables

TOXICITY_THRESHOLD = 0.7
STEM_BYTES = 4
# Longer texts are split into equal-length passages of at most this many words for scoring.
PASSAGE_WORDS = 1000
# Term counts are length-normalised by sqrt((word count + PADDING_WORDS) / UNIT_WORDS).
PADDING_WORDS = 50
UNIT_WORDS = 100


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters and the size limits that bound memory usage."""

    max_positives: int = 5_000
    """Maximum number of distinct positive texts to train on, sampled by hash."""
    max_unlabelled: int = 50_000
    """Maximum number of distinct unlabelled texts to train on, sampled by hash."""
    max_candidates: int = 100_000
    """Maximum number of candidate terms to count across the corpus, ranked by frequency in positive texts."""
    max_terms: int = 8_192
    """Maximum vocabulary size. The candidates most significantly associated with positive texts are selected."""
    min_evidence: float = 8.0
    """Minimum likelihood-ratio (G) statistic for a term to be selected."""
    min_lift: float = 2.0
    """Minimum ratio of a term's frequency in positive texts to that in all texts. Keep it below ``1 / prior``."""
    ridge: float = 4.0
    """L2 strength. A term's penalty coefficient is ``(ridge / G) ** 2``, relative to one example's loss weight."""
    steps: int = 300
    prior: float | None = None
    """Fraction of toxic texts in the corpus. Defaults to the fraction among labelled texts."""


@dataclass(frozen=True)
class SparseFeatures:
    """Sparse document-term matrix of length-normalised term counts."""

    columns: RaggedArray
    counts: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, words: WordHashes, terms: pd.Index) -> SparseFeatures:
        return cls(
            *_count_known_terms(words, terms),
            np.sqrt((words.lengths + PADDING_WORDS) / UNIT_WORDS),
        )

    @cached_property
    def rows(self) -> np.ndarray:
        return self.columns.owners()

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            self.rows, self.counts * weights[self.columns.values], len(self.scales)
        )
        return sums / self.scales

    def transposed_times(self, vector: np.ndarray, n_terms: int) -> np.ndarray:
        return np.bincount(
            self.columns.values,
            self.counts * (vector / self.scales)[self.rows],
            n_terms,
        )


@dataclass(frozen=True)
class ToxicityModel:
    terms: pd.Index
    weights: np.ndarray
    bias: float

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's maximum passage score, so length neither dilutes toxicity nor accumulates noise."""
        words = WordHashes.of(texts)
        n_passages = words.lengths // PASSAGE_WORDS + 1
        text_idx = np.repeat(np.arange(len(texts)), n_passages)
        starts = (
            words.offsets[text_idx]
            + concat_ranges(0, n_passages)
            * words.lengths[text_idx]
            // n_passages[text_idx]
        )
        passages = replace(words, offsets=np.append(starts, len(words.values)))
        passage_scores = SparseFeatures.of(passages, self.terms).times(self.weights)
        return sigmoid(
            np.maximum.reduceat(passage_scores, lengths_to_offsets(n_passages)[:-1])
            + self.bias
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model using ``toxic`` = 1 in ``labels`` as positives. Labels of 0 are only used to estimate the prior.

    Identical texts are deduplicated and count as positive if any copy is. If there are no positives, the
    model scores every text close to 0. If there is no configured prior and no text labelled 0, the prior
    falls back to the fraction of the corpus labelled positive.
    """
    hashed = docs.select("doc_id", encode_utf8("text").alias("text")).withColumn(
        "key", xxhash64("text")
    )
    with scratch_tables(docs.sparkSession) as materialize:
        labelled = join_lookup(
            hashed.drop("text"),
            get_consistent_labels(labels, "toxic"),
            ["doc_id"],
            "left",
        )
        texts = materialize(
            labelled.groupBy("key").agg(
                F.max("label").alias("label"), count("*").alias("copies")
            )
        )
        is_toxic = col("label").eqNullSafe(1)
        n_texts, n_labelled, n_positive = texts.agg(
            count("*"), count("label"), count_if(is_toxic)
        ).first()
        if not n_positive:
            return ToxicityModel(pd.Index([], dtype=np.uint64), np.zeros(0), logit(0.0))

        positives = bounded_sample(texts.where(is_toxic), "key", config.max_positives)
        unlabelled = bounded_sample(
            texts.where(~is_toxic), "key", config.max_unlabelled
        )
        sampled_keys = positives.union(unlabelled).select(
            "key", is_toxic.alias("confirmed")
        )
        sample = materialize(
            hashed.drop("doc_id").join(broadcast(sampled_keys), "key").distinct()
        )
        weighted = _with_duplicate_weights(
            hashed, materialize(texts.where("copies > 1").select("key", "copies"))
        )
        terms, g_stats = _select_terms(
            weighted, n_texts, sample.where("confirmed"), config
        )
        is_positive, features = _collect_features(sample, terms)

    # Positives are also part of the corpus, so weight each stratum by its inverse sampling rate.
    sample_weights = (
        np.where(is_positive, n_positive, n_texts - n_positive)
        / np.bincount(is_positive)[is_positive * 1]
    )
    prior = n_positive / n_labelled if config.prior is None else config.prior
    if not 0 < prior < 1:
        prior = n_positive / (n_texts + 1)
    penalties = (config.ridge / g_stats) ** 2
    weights, bias = fit_non_negative_pu(
        features, is_positive, sample_weights / n_texts, prior, penalties, config.steps
    )
    return ToxicityModel(terms, weights, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1, based only on the text) and ``predicted`` (1 if ``score >= threshold``, else 0).

    A null or empty text gets the model's lowest score.
    """
    scored = docs.withColumn(
        "score",
        apply_text_udf(lambda texts: pa.array(model.score(texts)), "double", "text"),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with their original columns."""
    scored = score_toxicity(
        docs.select(struct("*").alias("row"), "text"), model, threshold
    )
    return scored.where("predicted = 0").select("row.*")


def _extract_terms(words: WordHashes) -> RaggedArray:
    return RaggedArray(
        np.stack([words.values, words.stems(STEM_BYTES)], axis=1).ravel(),
        2 * words.offsets,
    )


def _count_known_terms(
    words: WordHashes, terms: pd.Index
) -> tuple[RaggedArray, np.ndarray]:
    """Return the indices and occurrence counts of the ``terms`` found in each text."""
    doc_terms = _extract_terms(words)
    term_indices = terms.get_indexer(doc_terms.values)
    in_vocab = np.flatnonzero(term_indices >= 0)
    return (
        RaggedArray(
            term_indices[in_vocab], np.searchsorted(in_vocab, doc_terms.offsets)
        )
        .sorted()
        .runs()
    )


def _with_duplicate_weights(docs: DataFrame, duplicate_counts: DataFrame) -> DataFrame:
    """Return each row's ``text`` with a ``share`` weight of 1 / copies, so duplicates count as one document.

    Otherwise a heavily duplicated text would make its toxic terms look like common words.
    """
    return join_lookup(docs, duplicate_counts, ["key"], "left").selectExpr(
        "text", "1 / coalesce(copies, 1) AS share"
    )


def _select_terms(
    docs: DataFrame, n_texts: int, positives: DataFrame, config: ToxicityTrainingConfig
) -> tuple[pd.Index, np.ndarray]:
    """Return the terms that are significantly overrepresented in ``positives``, and their G statistics."""
    distinct_terms = apply_text_udf(
        lambda texts: _extract_terms(WordHashes.of(texts))
        .sorted()
        .runs()[0]
        .to_arrow(),
        "array<bigint>",
        "text",
    )
    term_counts = (
        positives.select(explode_outer(distinct_terms).alias("term"))
        .groupBy("term")
        .count()
    )
    frequent_terms = term_counts.where("count > 1 AND term IS NOT NULL").orderBy(
        desc("count"), "term"
    )
    candidates = frequent_terms.limit(config.max_candidates).toArrow()
    terms = pd.Index(candidates["term"].to_numpy().view(np.uint64))

    doc_freqs = _compute_document_frequencies(docs, terms)
    positive_rates = (
        candidates["count"].to_numpy() / doc_freqs,
        positives.count() / n_texts,
    )
    observed, expected = (np.clip(rate, 1e-15, 1 - 1e-9) for rate in positive_rates)
    g_stats = (
        2
        * doc_freqs
        * (
            observed * np.log(observed / expected)
            + (1 - observed) * np.log((1 - observed) / (1 - expected))
        )
    )
    significant = np.flatnonzero(
        (observed >= config.min_lift * expected) & (g_stats >= config.min_evidence)
    )
    top_indices = significant[
        np.argsort(-g_stats[significant], kind="stable")[: config.max_terms]
    ]
    return terms[top_indices], g_stats[top_indices]


def _compute_document_frequencies(docs: DataFrame, terms: pd.Index) -> np.ndarray:
    """Compute each term's document frequency, weighted by ``share`` and pre-aggregated within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms))
        for batch in batches:
            weights = batch["share"].to_numpy()
            for chunk in iter_chunk_slices(batch["text"]):
                term_indices, _ = _count_known_terms(
                    WordHashes.of(batch["text"][chunk].to_pylist()), terms
                )
                np.add.at(
                    counts,
                    term_indices.values,
                    np.repeat(weights[chunk], term_indices.lengths),
                )
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"term": nonzero, "n": counts[nonzero]})

    partial_counts = docs.mapInArrow(count_partition, "term bigint, n double")
    totals = (
        partial_counts.groupBy("term").agg(F.round(F.sum("n")).alias("n")).toArrow()
    )
    return np.bincount(totals["term"].to_numpy(), totals["n"].to_numpy(), len(terms))


def _collect_features(
    sample: DataFrame, terms: pd.Index
) -> tuple[np.ndarray, SparseFeatures]:
    """Collect the sample's positive mask and features to the driver. The raw texts stay on the executors."""

    def extract_features(texts: Sequence[bytes]) -> pa.Array:
        matrix = SparseFeatures.of(WordHashes.of(texts), terms)
        entries = matrix.columns.values, matrix.counts
        list_arrays = [
            RaggedArray(values.astype(np.int32), matrix.columns.offsets).to_arrow()
            for values in entries
        ]
        return pa.StructArray.from_arrays(
            [*list_arrays, matrix.scales], ["terms", "counts", "scale"]
        )

    features = apply_text_udf(
        extract_features,
        "struct<terms: array<int>, counts: array<int>, scale: double>",
        "text",
    )
    rows = sample.select("key", "confirmed", features.alias("features")).select(
        "key", "confirmed", "features.*"
    )
    rows = rows.toArrow().sort_by("key")
    columns = rows["terms"].combine_chunks()
    counts = rows["counts"].combine_chunks()
    columns = RaggedArray(
        columns.flatten().to_numpy().astype(np.intp), columns.offsets.to_numpy()
    )
    return rows["confirmed"].to_numpy(), SparseFeatures(
        columns, counts.flatten().to_numpy(), rows["scale"].to_numpy()
    )


def fit_non_negative_pu(
    features: SparseFeatures,
    is_positive: np.ndarray,
    sample_weights: np.ndarray,
    prior: float,
    penalties: np.ndarray,
    steps: int,
    learning_rate: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative positive-unlabelled logistic risk with Adam and return the weights and bias.

    ``sample_weights`` is the fraction of the corpus that each row of ``features`` represents.
    """
    weight_per_positive = prior / is_positive.sum()
    positive_weights = is_positive * weight_per_positive
    negative_weights = sample_weights - positive_weights
    params = np.append(np.zeros(len(penalties)), logit(prior))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, steps + 1):
        logits = features.times(params[:-1]) + params[-1]
        scores = sigmoid(logits)
        if negative_weights @ np.logaddexp(0, logits) >= 0:
            logit_grad = positive_weights * (scores - 1) + negative_weights * scores
        else:
            logit_grad = -negative_weights * scores
        weight_grad = features.transposed_times(logit_grad, len(penalties))
        gradient = np.append(
            weight_grad + weight_per_positive * penalties * params[:-1],
            logit_grad.sum(),
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        params -= (
            learning_rate
            * (first_moment / (1 - 0.9**step))
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        np.maximum(params[:-1], 0, out=params[:-1])
    return params[:-1], params[-1]
