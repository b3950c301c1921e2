from __future__ import annotations

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoppulse.llm.tokenizer import Encoding
from shoppulse.llm.words import WordHashes
from tests.llm.texts import EDGE_CASE_DOCS, reference_words

TEXT_FRAGMENTS = [
    *"aZ09 \n\t\r\x00\x1c_'.#é\x85\xa0\u1680\u2003\u2028\u3000🌡",
    "'s",
    "  ",
    "abcdefgh",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
    min_size=1,
    max_size=5,
)


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = WordHashes.of([text.encode() for text in texts])
    expected = [reference_words(text) for text in texts]
    assert hashes.lengths.tolist() == [len(words) for words in expected]
    pairs = set(zip(hashes.values.tolist(), sum(expected, []), strict=True))
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


def test_ngrams_depend_on_word_order_and_do_not_cross_text_boundaries():
    ngrams = WordHashes.of([b"a b", b"", b"b a b", b"a"]).grams(2)
    assert ngrams.lengths.tolist() == [1, 0, 2, 0]
    assert ngrams[0][0] == ngrams[2][1] != ngrams[2][0]


@settings(database=None, deadline=None, derandomize=True, max_examples=500)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_tokenization(plain_ids, texts):
    encoded = Encoding.default().encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == [plain_ids(text) for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [
        text for _, text in EDGE_CASE_DOCS if text is not None and len(text) < 1000
    ]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    encoded = Encoding(path, end_id=70_000).encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == [
        [*encoding.ids, 70_000] for encoding in expected
    ]
    assert Encoding(path, end_id=70_000).narrowest_type() == np.uint32


def test_special_as_text_prevents_literal_end_token_from_ending_document():
    ids = Encoding.default(50256, special_as_text=True).encode([b"a <|endoftext|> b"])[
        0
    ]
    assert ids.tolist().count(50256) == 1
