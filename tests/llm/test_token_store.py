from __future__ import annotations

import io
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoppulse.llm.elias_fano import EliasFano
from shoppulse.llm.queries import stored_tokens
from shoppulse.llm.token_store import TokenShard, read_token_store, write_token_store
from shoppulse.llm.tokenizer import Encoding
from tests.comparison import query, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_DOCS, create_df, with_clashing_columns


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1)).map(sorted))
def test_elias_fano_round_trips_sorted_values(values):
    encoded = EliasFano.read(
        io.BytesIO(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    )
    assert encoded.select(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_offsets_beyond_32_bits_use_near_optimal_space():
    lengths = np.random.default_rng(0).geometric(1e-5, 200_000)
    lengths[1000] = 5_000_000_000
    offsets = np.cumsum(lengths)
    encoded = EliasFano.encode(offsets)
    assert np.array_equal(encoded.select(np.arange(len(offsets))), offsets)
    assert (
        8 * len(encoded.to_bytes()) / len(offsets)
        < np.log2(offsets[-1] / len(offsets)) + 2.25
    )
    with pytest.raises(IndexError):
        encoded.select([len(offsets)])
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(np.array([2, 1]))


def test_edge_case_documents_round_trip_in_order_across_shards(
    spark, tmp_path, plain_ids
):
    docs, store_dir = [
        *EDGE_CASE_DOCS,
        *((doc_id, f"# {doc_id}") for doc_id in range(9000, 10, -1)),
    ], tmp_path / "a store"
    input_df = with_clashing_columns(create_df(spark, docs), "ids")
    write_token_store(input_df, str(store_dir), Encoding.default(), shard_tokens=99)
    (store_dir / "shard-00000000-000000-lost.ids").write_bytes(
        b"left behind by a failed task"
    )
    rows = sorted(
        read_token_store(spark, str(store_dir)).collect(), key=lambda row: row.start
    )

    expected = [
        (doc_id, np.array(plain_ids(text), "<u4").tobytes()) for doc_id, text in docs
    ]
    assert Counter((row.doc_id, row.ids) for row in rows) == Counter(expected)
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(doc_id for doc_id, _ in docs if doc_id is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]

    shards = [
        TokenShard.open(f"file:{path.with_suffix('')}")
        for path in sorted(store_dir.glob("*.index"))
    ]
    assert len(shards) > 2 and shards[-1][len(shards[-1]) - 1].tolist() == plain_ids(
        "one"
    )
    assert sum(len(shard.boundaries.to_bytes()) for shard in shards) < len(docs)


def test_empty_store_round_trips_and_cannot_be_overwritten(spark, out_dir):
    write_token_store(create_df(spark, []), out_dir, Encoding.default())
    assert read_token_store(spark, out_dir).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(create_df(spark, []), out_dir, Encoding.default())


def test_stored_sample_corpus_matches_tokenizer_output(
    spark, corpus, out_dir, plain_ids
):
    docs = [
        (doc_id, plain_ids(text))
        for doc_id, text in query(
            corpus, "SELECT doc_id, text FROM documents ORDER BY 1"
        )
    ]
    starts = accumulate((len(ids) for _, ids in docs), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(docs, starts)
    ]
    assert collect_sorted_rows(stored_tokens(spark, corpus, out_dir)) == expected
    assert sum(
        path.stat().st_size for path in Path(out_dir).glob("*.index")
    ) < 2.5 * len(docs)
