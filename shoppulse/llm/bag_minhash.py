"""Bags (multisets) of word shingles and their BagMinHash signatures (Ertl, 2018).

A bag's weights are integer counts, so an element of weight w occupies levels 1 to w. Every level of
every element generates points from a Poisson process of rate 1. Each point is assigned to a signature
slot, and each slot keeps its minimum arrival time. The probability that two bags match in a slot is
then exactly their weighted Jaccard similarity: the sum of the element-wise minimum weights divided by
the sum of the maximum weights.

Two optimisations make this fast. Levels are the leaves of a binary tree, and one process represents a whole
subtree, so an element needs about log2(w) processes rather than w. A process is also pruned as soon as its
time exceeds the signature's maximum value, which for most elements of a large bag happens at the first point.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shoppulse.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from shoppulse.llm.words import GOLDEN_RATIO_64, WordHashes, mix64

MAX_BURST_LENGTH = 64


@dataclass(frozen=True)
class ShingleMultisets:
    """The distinct shingle hashes of each text and their occurrence counts."""

    elements: RaggedArray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], width: int) -> ShingleMultisets:
        """Build bags of ``width``-word shingles. A non-empty text with fewer words becomes a single shingle."""
        words = WordHashes.of(texts)
        ngrams = words.grams(width)
        is_short = (words.lengths > 0) & (words.lengths < width)
        short_rows = np.flatnonzero(is_short)
        short_hashes = np.array(
            [
                words.hash_at(words.offsets[[row]], len(words[row]))[0]
                for row in short_rows
            ],
            np.uint64,
        )
        shingles = RaggedArray(
            np.insert(ngrams.values, ngrams.offsets[short_rows], short_hashes),
            lengths_to_offsets(ngrams.lengths + is_short),
        )
        return cls(*shingles.sorted().runs())

    def sizes(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return np.diff(lengths_to_offsets(self.weights)[self.elements.offsets])

    def occurrences(self) -> RaggedArray:
        """Expand the bags into sets with one hash per element occurrence, preserving intersection sizes."""
        occurrence_hashes = np.repeat(
            self.elements.values, self.weights
        ) + concat_ranges(0, self.weights).astype(np.uint64)
        return RaggedArray(occurrence_hashes, lengths_to_offsets(self.sizes()))

    def signatures(self, num_hashes: int) -> np.ndarray:
        """Compute the BagMinHash signatures, one row of ``num_hashes`` 32-bit values per bag."""
        # Subtrees cover levels 1, 2, 3 to 4, 5 to 8 and so on, up to the element's weight.
        n_subtrees = np.frexp(self.weights - 1)[1] + 1
        element_idx = np.repeat(np.arange(len(self.weights)), n_subtrees)
        subtree_idx = concat_ranges(0, n_subtrees)
        level_offset = (1 << subtree_idx) >> 1
        rate, remaining_weight = (
            np.maximum(level_offset, 1),
            self.weights[element_idx] - level_offset,
        )
        seed, bag_idx = (
            mix64(self.elements.values[element_idx] + subtree_idx.astype(np.uint64)),
            self.elements.owners()[element_idx],
        )

        min_times = np.full((len(self.elements), num_hashes), np.inf)
        last_time, n_drawn = np.zeros(len(seed)), 0
        while len(seed):
            burst_length = min(max(n_drawn, 1), MAX_BURST_LENGTH)
            random_bits = mix64(
                seed
                + np.arange(n_drawn, n_drawn + burst_length, dtype=np.uint64)[:, None]
                * GOLDEN_RATIO_64
            )
            uniform = ((random_bits >> 12).view(np.int64) + 0.5) / (1 << 52)
            times = last_time + np.cumsum(np.log(uniform), axis=0) / -rate
            point_hashes = mix64(random_bits)
            slot = (((point_hashes >> 32) * num_hashes) >> 32).view(np.int64)
            # The low hash bits select a leaf level, one bit per branch. Accept only levels within the element's weight.
            is_accepted = (point_hashes.view(np.int64) & (rate - 1)) < remaining_weight
            np.minimum.at(
                min_times.ravel(),
                (bag_idx * num_hashes + slot).ravel(),
                np.where(is_accepted, times, np.inf).ravel(),
            )
            active_idx = np.flatnonzero(times[-1] < min_times.max(axis=1)[bag_idx])
            seed, bag_idx, rate, remaining_weight, last_time = (
                array[active_idx]
                for array in (seed, bag_idx, rate, remaining_weight, times[-1])
            )
            n_drawn += burst_length
        # Round to float32 to discard the logarithm's low-order bits, which can differ between CPUs.
        return min_times.astype(np.float32).view(np.uint32)

    def band_keys(self, num_bands: int, rows_per_band: int) -> RaggedArray:
        """Compute each bag's LSH keys, one per band of ``rows_per_band`` signature values. Empty bags have no keys."""
        salted = (
            self.signatures(num_bands * rows_per_band).astype(np.uint64)
            + np.arange(num_bands * rows_per_band, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        keys = mix64(salted).reshape(-1, num_bands, rows_per_band).sum(axis=2)
        is_nonempty = self.elements.lengths > 0
        return RaggedArray(
            keys[is_nonempty].ravel(), lengths_to_offsets(is_nonempty * num_bands)
        )
