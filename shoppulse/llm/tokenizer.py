"""Text tokenization. Token ids are stored in Spark binary columns as packed little-endian uint32 values."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column

from shoppulse.llm.ragged import RaggedArray, lengths_to_offsets
from shoppulse.llm.words import mix64
from shoppulse.llm.workers import apply_text_udf

ID_TYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Each worker's cache has 2^21 slots of 65 bytes. A slot holds one word shorter than 24 bytes and up to 10 token ids.
CACHE_BITS = 21
KEY_BYTES = 24
MAX_CACHED_IDS = 10
WORDS_PER_CALL = 4096

# Non-ASCII code points that current or earlier Unicode versions classify as whitespace.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
# Lookup table indexed by a character's last two bytes (big-endian): true if the character may be whitespace.
_MAY_BE_SPACE = np.arange(1 << 16) % 256 <= 0x20
_MAY_BE_SPACE[
    [int.from_bytes(chr(code_point).encode()[-2:]) for code_point in _UNICODE_SPACES]
] = True
# Indexed the same way: true if the character is definitely a letter (covers ASCII and Latin-1 only).
_IS_LETTER = np.isin(np.arange(1 << 16) % 256, list(string.ascii_letters.encode()))
_IS_LETTER[
    [
        int.from_bytes(chr(code_point).encode())
        for code_point in range(0xC0, 0x100)
        if chr(code_point).isalpha()
    ]
] = True


@dataclass(frozen=True)
class Encoding:
    """Encodes documents with a ``tokenizers`` file, appending ``end_id`` and adding no other special tokens."""

    vocabulary: str
    """Path to the tokenizer file. Must be the same on all executors."""
    end_id: int
    special_as_text: bool = False
    """Whether special token strings in the input are encoded as plain text."""

    @classmethod
    def default(cls, end_id: int = 2, special_as_text: bool = False) -> Encoding:
        """Return the default byte-level encoding, located via the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY),
            end_id,
            special_as_text,
        )

    def narrowest_type(self) -> np.dtype:
        """Return the smallest storage dtype that can represent every token id."""
        max_id = max(
            self.end_id,
            *tokenizers.Tokenizer.from_file(self.vocabulary).get_vocab().values(),
        )
        return np.dtype("<u2") if max_id < 1 << 16 else ID_TYPE

    def encode(self, texts: Sequence[bytes]) -> RaggedArray:
        """Return the token ids of each UTF-8 text. An empty text yields only ``end_id``."""
        ids = _load(self.vocabulary, self.special_as_text).encode(texts)
        return RaggedArray(
            np.insert(ids.values, ids.offsets[1:], self.end_id),
            lengths_to_offsets(ids.lengths + 1),
        )

    def ids(self, text: Column | str) -> Column:
        """Tokenize a text column into a binary column of token ids."""
        return apply_text_udf(
            lambda texts: ids_to_arrow(self.encode(texts)), "binary", text
        )


def ids_to_arrow(ids: RaggedArray) -> pa.BinaryArray:
    """Pack each row of token ids into an Arrow binary value."""
    offsets = (ids.offsets * ID_TYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(ids.values.astype(ID_TYPE, copy=False)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


class _WordCache:
    """Direct-mapped cache from words to token ids. Lookups compare the full key to rule out hash collisions."""

    def __init__(self):
        self._keys = np.zeros((1 << CACHE_BITS, KEY_BYTES // 8), dtype=np.uint64)
        self._ids = np.zeros((1 << CACHE_BITS, MAX_CACHED_IDS), dtype=ID_TYPE)
        self._counts = np.zeros(1 << CACHE_BITS, dtype=np.uint8)

    def look_up(self, words: pa.LargeBinaryArray) -> tuple[np.ndarray, pa.ListArray]:
        """Return a cache hit mask for ``words`` and the token ids of the hits."""
        keys, slots, fits_key = self._locate(words)
        is_hit = fits_key & (self._keys.take(slots, axis=0) == keys).all(axis=1)
        counts = self._counts[slots[is_hit]]
        ids = self._ids.take(slots[is_hit], axis=0)[
            np.arange(MAX_CACHED_IDS) < counts[:, None]
        ]
        return is_hit, RaggedArray(ids, lengths_to_offsets(counts)).to_arrow()

    def store(self, words: pa.LargeBinaryArray, ids: pa.ListArray) -> None:
        keys, slots, fits_key = self._locate(words)
        counts = np.diff(ids.offsets.to_numpy())
        cacheable = np.flatnonzero(fits_key & (counts <= MAX_CACHED_IDS))
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        selected = cacheable[first_indices]
        rows = np.zeros((len(selected), MAX_CACHED_IDS), dtype=ID_TYPE)
        rows[np.arange(MAX_CACHED_IDS) < counts[selected, None]] = (
            ids.take(selected).flatten().to_numpy()
        )
        self._keys[slots], self._ids[slots], self._counts[slots] = (
            keys[selected],
            rows,
            counts[selected],
        )

    @staticmethod
    def _locate(
        words: pa.LargeBinaryArray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's cache key (padded bytes plus length), its slot, and whether it fits in a key."""
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(words) + 1)
        lengths = np.diff(offsets)
        padded = np.frombuffer(data.to_pybytes() + bytes(KEY_BYTES), np.uint8)
        key_bytes = np.lib.stride_tricks.sliding_window_view(padded, KEY_BYTES)[
            offsets[:-1]
        ]
        key_bytes *= np.arange(KEY_BYTES) < lengths[:, None]
        key_bytes[:, -1] = lengths
        keys = key_bytes.view(np.uint64)
        hashes = reduce(lambda acc, block: mix64(acc + block), keys.T, 0)
        return keys, (hashes >> (64 - CACHE_BITS)).view(np.int64), lengths < KEY_BYTES


class _CachingTokenizer:
    """Tokenizer wrapper that caches the token ids of frequent words without changing the output.

    A byte-level tokenizer never merges a character with the following whitespace, or a letter with a period
    or comma, so splitting at those boundaries preserves the token ids. Other tokenizers receive unsplit texts.
    """

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._tokenizer = tokenizer
        self._cache = _WordCache()
        self._may_cut = (
            isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and not any(
                token.rstrip or re.search(r"[\s.,]", token.content)
                for token in added_tokens
            )
        )

    def encode(self, texts: Sequence[bytes]) -> RaggedArray:
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        splits = self._cuts(data, text_offsets)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        is_hit, cached_ids = self._cache.look_up(words.dictionary)
        uncached_words = words.dictionary.filter(~is_hit)
        new_ids = self._ask_tokenizer(uncached_words.to_pylist())
        self._cache.store(uncached_words, new_ids)
        positions = (
            np.where(is_hit, np.cumsum(is_hit), len(cached_ids) + np.cumsum(~is_hit))
            - 1
        )
        ids = pa.concat_arrays([cached_ids, new_ids]).take(
            positions[words.indices.to_numpy()]
        )
        return RaggedArray(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(splits, text_offsets)],
        )

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        if self._may_cut:
            byte_values = np.frombuffer(data, np.uint8)
            spaces = np.flatnonzero(
                (byte_values == ord(" ")) | (byte_values == ord("\n"))
            )
            punctuation = np.flatnonzero(
                (byte_values == ord(".")) | (byte_values == ord(","))
            )
            prev_two_bytes = np.ndarray(len(data), ">u2", b"  " + data, strides=1)
            is_boundary[spaces] = ~_MAY_BE_SPACE[prev_two_bytes[spaces]]
            is_boundary[punctuation] = _IS_LETTER[prev_two_bytes[punctuation]]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ask_tokenizer(self, words: list[bytes]) -> pa.ListArray:
        batches = batched(
            (word.decode(errors="replace") for word in words), WORDS_PER_CALL
        )
        results = (
            self._tokenizer.encode_batch_fast(list(batch), add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [encoding.ids for encodings in results for encoding in encodings],
            pa.list_(pa.uint32()),
        )


@lru_cache(maxsize=1)
def _load(vocabulary: str, special_as_text: bool) -> _CachingTokenizer:
    """Load one tokenizer per worker process, single-threaded because Spark already runs a task on every core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = special_as_text
    return _CachingTokenizer(tokenizer)
