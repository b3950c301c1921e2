from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoppulse.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
    pack_pieces,
)
from shoppulse.llm.queries import packed_pieces
from shoppulse.llm.tokenizer import Encoding
from tests.comparison import query
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    assert_passthrough_columns_unchanged,
    create_df,
    with_clashing_columns,
)


def reference_chunks(doc_id, token_ids, chunk_size):
    ends = range((len(token_ids) - 1) % chunk_size + 1, len(token_ids) + 1, chunk_size)
    bounds = [(max(end - chunk_size, 0), end) for end in ends]
    return [
        (doc_id, i, start, end - start, np.array(token_ids[start:end], "<u4"))
        for i, (start, end) in enumerate(bounds)
    ]


def validate_and_group_sequences(rows, limits):
    """Group chunks by sequence in offset order, asserting that they are contiguous and within the limits."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(chunk.length for chunk in sequences[row.sequence_id])
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        assert all(
            np.sum([(chunk.length, 1, chunk.length**2) for chunk in chunks], axis=0)
            <= limits.capacity
        )
    return sequences


def test_chunk_is_assigned_to_best_fit_sequence_within_all_limits():
    lengths = np.array([7, 5, 4, 1])
    assert pack_best_fit(lengths, SequenceLimits(10))[0].tolist() == [0, 1, 1, 1]
    assert pack_best_fit(lengths, SequenceLimits(10, documents=2))[0].tolist() == [
        0,
        1,
        1,
        0,
    ]
    assert pack_best_fit(lengths, SequenceLimits(10, documents=2, attention=49))[
        0
    ].tolist() == [0, 1, 1, 3]
    assert pack_best_fit(lengths, SequenceLimits(10, weights=(0, 0, 1)))[
        0
    ].tolist() == [0, 1, 1, 0]


@pytest.mark.parametrize(
    "limits",
    [SequenceLimits(), SequenceLimits(256, documents=3, attention=40_000, fit="dot")],
)
def test_edge_case_documents_round_trip_through_packing(spark, plain_ids, limits):
    docs_df = with_clashing_columns(
        create_df(spark, EDGE_CASE_DOCS), "ids", "length", "offset"
    )
    packed_df = pack_documents(docs_df, Encoding.default(), limits)
    rows = packed_df.collect()

    expected = [
        chunk
        for doc_id, text in EDGE_CASE_DOCS
        for chunk in reference_chunks(doc_id, plain_ids(text), limits.longest_piece)
    ]
    assert Counter(row[:5] for row in rows) == Counter(
        (*chunk[:4], chunk[4].tobytes()) for chunk in expected
    )
    expected_sequences = {
        sequence_id: b"".join(chunk.ids for chunk in chunks)
        for sequence_id, chunks in validate_and_group_sequences(rows, limits).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected_sequences


def test_identical_chunks_are_distributed_across_groups_and_keep_passthrough_columns(
    spark,
):
    chunks_df = with_clashing_columns(
        spark.range(3000).selectExpr("1L AS doc_id", "256L AS length"), "sequence_id"
    )
    rows = pack_pieces(chunks_df, group_size=300).collect()
    assert (
        len(rows) == 3000
        and 750 < len(validate_and_group_sequences(rows, SequenceLimits())) <= 760
    )
    assert_passthrough_columns_unchanged(rows)


def test_empty_input_returns_no_rows_and_invalid_chunk_lengths_are_rejected(spark):
    assert pack_documents(create_df(spark, []), Encoding.default()).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_df(spark, [(None,), (0,), (1025,), (1024,)], "length bigint")
        )


def test_sample_corpus_packing_is_lossless_and_within_one_percent_of_optimal(
    spark, corpus, plain_ids
):
    rows = packed_pieces(spark, corpus).collect()
    docs = query(corpus, "SELECT doc_id, text FROM documents")
    expected = [
        chunk
        for doc_id, text in docs
        for chunk in reference_chunks(doc_id, plain_ids(text), 1024)
    ]
    assert sorted(row[:5] for row in rows) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    assert (
        len(validate_and_group_sequences(rows, SequenceLimits()))
        < 1.01 * sum(row.length for row in rows) / 1024
    )
