"""Detect benchmark contamination in training documents using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every n-gram of ``gram`` words and selects the
minimum hash in each sliding window of ``window`` words as its fingerprint. Identical windows have the
same fingerprint, so joining documents to benchmark items on it finds every shared span of at least
``window`` words while looking up only about 2 / (window - gram + 2) of the hashes. Each candidate match
is then verified by checking the full windows that selected the fingerprint against the benchmark.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    struct,
    unhex,
)

from shoppulse.llm.columns import unique_column_name
from shoppulse.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from shoppulse.llm.words import WordHashes
from shoppulse.llm.workers import apply_text_udf, encode_utf8
from shoppulse.operators.joins import join_lookup
from shoppulse.plans.lineage import stage

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 5,
    max_broadcast_windows: int = 1_000_000,
) -> DataFrame:
    """Annotate ``docs`` with all word spans that match a window of a ``benchmark`` item (item_id, text).

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. Adds:

    * ``n_words``: the word count. Null or empty texts have no words, and such items have no windows.
    * ``spans``: maximal runs of matched words, as zero-based ``start`` and ``end`` (exclusive) offsets.
    * ``n_hit`` and ``contaminated``: the number of matched words and whether it is nonzero.
    * ``item_ids``: sorted distinct ids of the matched items. Items with a null id match but aren't listed.

    Benchmarks with up to ``max_broadcast_windows`` windows (about 100 bytes each per worker) are
    broadcast to avoid shuffling the documents. Larger ones use shuffle joins and give the same result.
    """
    if not 1 <= gram <= window:
        raise ValueError(
            f"the gram length {gram} must be between 1 and the window {window}"
        )
    windows = stage(_build_benchmark_windows(benchmark, window, gram))
    counts_by_width = dict(windows.groupBy("width").count().collect())
    match_col = unique_column_name(docs, "found")
    if sum(counts_by_width.values()) <= max_broadcast_windows:
        annotated = docs.withColumn(match_col, _match_by_broadcast(windows, gram))
    else:
        annotated = _match_by_shuffle(
            docs, windows, sorted(counts_by_width), gram, match_col
        )
    spans = col(match_col)["spans"]
    output_cols = {
        "n_words": col(match_col)["n_words"],
        "spans": spans,
        "n_hit": aggregate(
            spans,
            lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        "contaminated": size(spans) > 0,
        "item_ids": array_sort(array_compact(col(match_col)["item_ids"])),
    }
    return annotated.withColumns(output_cols).drop(match_col)


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, **kwargs: int
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination`` and return the rest unchanged."""
    annotated = find_contamination(
        docs.select(struct("*").alias("row"), "text"), benchmark, **kwargs
    )
    return annotated.where(~col("contaminated")).select("row.*")


@dataclass(frozen=True)
class Fingerprints:
    """Winnowed hashes, each selected by ``counts`` consecutive windows starting at word offset ``firsts``."""

    hashes: RaggedArray
    firsts: np.ndarray
    counts: np.ndarray


def winnow(words: WordHashes, width: int, gram: int) -> Fingerprints:
    """Select the minimum n-gram hash (n = ``gram``) in each sliding window of ``width`` words."""
    gram = min(gram, width)
    ngrams = words.grams(gram)
    minima = ngrams.values.copy()
    for shift in range(1, width - gram + 1):
        np.minimum(minima[:-shift], ngrams.values[shift:], out=minima[:-shift])
    n_windows = np.maximum(words.lengths - width + 1, 0)
    hashes, counts = RaggedArray(
        minima[concat_ranges(ngrams.offsets[:-1], n_windows)],
        lengths_to_offsets(n_windows),
    ).runs()
    return Fingerprints(
        hashes,
        concat_ranges(words.offsets[:-1], n_windows)[lengths_to_offsets(counts)[:-1]],
        counts,
    )


def _word_count() -> Column:
    return apply_text_udf(
        lambda texts: pa.array(WordHashes.of(texts).lengths), "bigint", "text"
    )


def _fingerprints(gram: int) -> Column:
    """Winnow ``text`` at the row's ``width`` and emit one row per fingerprint with the hashes of its windows."""

    def fingerprint_for_width(texts: Sequence[bytes], width: int) -> pa.Array:
        words = WordHashes.of(texts)
        winnowed = winnow(words, width, gram)
        windows = RaggedArray(
            words.hash_at(concat_ranges(winnowed.firsts, winnowed.counts), width),
            lengths_to_offsets(winnowed.counts),
        )
        starts = winnowed.firsts - words.offsets[winnowed.hashes.owners()]
        fields = [winnowed.hashes.values.view(np.int64), starts, windows.to_arrow()]
        entries = pa.StructArray.from_arrays(
            fields, ["fingerprint", "first", "windows"]
        )
        return pa.ListArray.from_arrays(
            winnowed.hashes.offsets.astype(np.int32), entries
        )

    def fingerprint_batch(texts: Sequence[bytes], widths: pa.Array) -> pa.Array:
        widths = widths.to_numpy()
        parts = [
            fingerprint_for_width([texts[i] for i in np.flatnonzero(widths == w)], w)
            for w in np.unique(widths)
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(widths, kind="stable"))
        )

    result_type = (
        "array<struct<fingerprint: bigint, first: bigint, windows: array<bigint>>>"
    )
    return inline_outer(
        apply_text_udf(fingerprint_batch, result_type, "text", col("width"))
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Return each item's distinct windows as ``item_id``, ``width``, ``fingerprint`` and ``window`` (its hash)."""
    width = least(greatest(_word_count(), lit(1)), lit(window))
    fingerprints = benchmark.withColumn("width", width).select(
        "item_id", "width", _fingerprints(gram)
    )
    return fingerprints.select(
        "item_id", "width", "fingerprint", explode("windows").alias("window")
    ).distinct()


class _BenchmarkIndex:
    """In-memory hash index of a benchmark's fingerprints and windows."""

    def __init__(self, windows: pa.Table, gram: int):
        windows = windows.sort_by("window")
        hashes, counts = np.unique(windows["window"].to_numpy(), return_counts=True)
        items = (
            windows["item_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        self._gram = gram
        self._widths = np.unique(windows["width"].to_numpy()).tolist()
        self._fingerprints = pd.Index(
            np.unique(windows["fingerprint"].to_numpy()).view(np.uint64)
        )
        self._windows = pd.Index(hashes.view(np.uint64))
        self._items_of_window = RaggedArray(
            items.indices.to_numpy(), lengths_to_offsets(counts)
        )
        self._item_ids = items.dictionary

    def match(self, texts: Sequence[bytes]) -> pa.StructArray:
        words = WordHashes.of(texts)
        matches = np.hstack(
            [
                np.empty((3, 0), np.int64),
                *(self._hits(words, width) for width in self._widths),
            ]
        )
        starts, ends, window_ids = matches[:, np.argsort(matches[0])]
        bounds = np.searchsorted(starts, words.offsets)
        spans = [[] for _ in texts]
        items = [[] for _ in texts]
        for row in np.flatnonzero(np.diff(bounds)):
            row_slice = slice(bounds[row], bounds[row + 1])
            spans[row] = _merged(
                starts[row_slice] - words.offsets[row],
                ends[row_slice] - words.offsets[row],
            )
            items[row] = np.unique(
                np.concatenate(
                    [self._items_of_window[i] for i in np.unique(window_ids[row_slice])]
                )
            )
        item_indices = pa.array(items, pa.list_(pa.int32()))
        item_ids = pa.ListArray.from_arrays(
            item_indices.offsets, self._item_ids.take(item_indices.values)
        )
        fields = [words.lengths, pa.array(spans, _ARROW_SPANS_TYPE), item_ids]
        return pa.StructArray.from_arrays(fields, ["n_words", "spans", "item_ids"])

    def _hits(self, words: WordHashes, width: int) -> np.ndarray:
        """Return a (3, n) array with the start, end and benchmark window id of each match of this width."""
        winnowed = winnow(words, width, self._gram)
        is_candidate = self._fingerprints.get_indexer(winnowed.hashes.values) >= 0
        starts = concat_ranges(
            winnowed.firsts[is_candidate], winnowed.counts[is_candidate]
        )
        window_ids = self._windows.get_indexer(words.hash_at(starts, width))
        return np.stack([starts, starts + width, window_ids])[:, window_ids >= 0]


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent intervals. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return list(
        zip(
            starts[np.r_[0, gaps + 1]].tolist(),
            max_ends[np.r_[gaps, -1]].tolist(),
            strict=True,
        )
    )


def _match_by_broadcast(windows: DataFrame, gram: int) -> Column:
    index = windows.sparkSession.sparkContext.broadcast(
        _BenchmarkIndex(windows.toArrow(), gram)
    )
    id_type = windows.schema["item_id"].dataType.simpleString()
    result_type = (
        f"struct<n_words: bigint, spans: {SPANS_TYPE}, item_ids: array<{id_type}>>"
    )
    return apply_text_udf(lambda texts: index.value.match(texts), result_type, "text")


def _match_by_shuffle(
    docs: DataFrame,
    windows: DataFrame,
    widths: Sequence[int],
    gram: int,
    match_col: str,
) -> DataFrame:
    """Match using shuffle joins, aggregating per distinct text so that no group is larger than one document."""
    digest = unhex(md5(encode_utf8("text")))
    texts = docs.select(
        digest.alias("digest"), "text", explode(lit(list(widths))).alias("width")
    )
    fingerprints = texts.select("digest", "width", _fingerprints(gram))
    candidates = join_lookup(
        fingerprints, windows.select("fingerprint").distinct(), ["fingerprint"], "semi"
    )
    candidate_windows = candidates.select(
        "digest", "width", "first", posexplode("windows").alias("step", "window")
    )
    matches = join_lookup(
        candidate_windows, windows.select("window").distinct(), ["window"], "semi"
    )
    matches = stage(
        matches.selectExpr(
            "digest", "window", "first + step AS start", "first + step + width AS end"
        ).distinct()
    )

    window_spec = Window.partitionBy("digest").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    labelled = matches.withColumn("gap", col("start") > prev_max_end).withColumn(
        "span", count_if("gap").over(window_spec)
    )
    spans = labelled.groupBy("digest", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    spans = spans.groupBy("digest").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    matched_items = (
        matches.select("digest", "window").distinct().join(windows, "window")
    )
    results = spans.join(
        matched_items.groupBy("digest").agg(collect_set("item_id").alias("item_ids")),
        "digest",
    )

    join_key = unique_column_name(docs, "digest")
    lookup = results.select(
        col("digest").alias(join_key), struct("spans", "item_ids").alias(match_col)
    )
    joined = join_lookup(
        docs.withColumn(join_key, digest), lookup, [join_key], "left"
    ).drop(join_key)
    array_cols = (
        coalesce(col(match_col)[name], array()).alias(name)
        for name in ("spans", "item_ids")
    )
    return joined.withColumn(
        match_col, struct(_word_count().alias("n_words"), *array_cols)
    )
