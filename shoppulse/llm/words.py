"""Vectorised word splitting and 64-bit hashing for batches of texts.

A word is a run of ASCII letters, digits and non-ASCII characters. ASCII letters are lowercased.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shoppulse.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_SEPARATORS_TO_ZERO = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


@dataclass(frozen=True)
class WordHashes(RaggedArray):
    """Ragged array of word hashes, with one row per text."""

    heads: np.ndarray
    """The first eight bytes of each word."""

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> WordHashes:
        """Split UTF-8 ``texts`` into words and hash each word in eight-byte blocks."""
        data = b"\0".join([b"", *texts, bytes(8)]).translate(_SEPARATORS_TO_ZERO)
        is_word_byte = np.frombuffer(data, np.uint8) != 0
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
        heads = uint64_view[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]

        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_blocks)
        byte_offsets = 8 * concat_ranges(1, n_tail_blocks)
        blocks = (
            uint64_view[starts[word_idx] + byte_offsets]
            & _PREFIX_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        sums = heads.copy()
        sums[long_words] += np.add.reduceat(
            mix64(blocks + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(n_tail_blocks)[:-1],
        )
        return cls(
            mix64(sums),
            np.searchsorted(
                starts, lengths_to_offsets([len(text) + 1 for text in texts])
            ),
            heads,
        )

    def stems(self, n_bytes: int) -> np.ndarray:
        """Hash each word's first ``n_bytes`` bytes (at most eight), salted to differ from whole-word hashes."""
        return mix64((self.heads & _PREFIX_MASKS[n_bytes]) + GOLDEN_RATIO_64)

    def hash_at(self, starts: np.ndarray, n: int) -> np.ndarray:
        """Hash the word n-grams that begin at ``starts``, which are indices into ``values``."""
        hashes = self.values[starts]
        for offset in range(1, n):
            hashes *= _MULTIPLIERS[0]
            hashes += self.values[offset:][starts]
        return mix64(hashes)

    def grams(self, n: int) -> RaggedArray:
        """Return the hashes of all word n-grams in each text."""
        counts = np.maximum(self.lengths - n + 1, 0)
        return RaggedArray(
            self.hash_at(concat_ranges(self.offsets[:-1], counts), n),
            lengths_to_offsets(counts),
        )
