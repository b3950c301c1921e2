from __future__ import annotations

import numpy as np
import pytest

from shoppulse.llm.token_counts import count_document_tokens
from tests.comparison import collect_sorted_rows

END_TOKEN_ID = 0x0101


def write(folder, files, id_type="<u2"):
    folder.mkdir()
    for file_index, ids in enumerate(files):
        np.array(ids, id_type).tofile(folder / f"part {file_index:02d}%.bin")
    return str(folder)


def reference_counts(files):
    documents, start = [], 0
    stream = [token for ids in files for token in ids]
    for end, token in enumerate(stream, 1):
        if token == END_TOKEN_ID or end == len(stream):
            documents.append(
                (len(documents), start, end - start, token == END_TOKEN_ID)
            )
            start = end
    return documents


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize(
    ("id_type", "block_tokens", "tail"),
    [("<u2", 7, [5, 5]), ("<u4", 1 << 22, [END_TOKEN_ID])],
)
def test_counts_tokens_across_block_and_file_boundaries(
    spark, tmp_path, id_type, block_tokens, tail
):
    # When adjacent, the other two ids contain the end token's byte pattern at an unaligned offset.
    random_ids = (
        np.random.default_rng(0)
        .choice([END_TOKEN_ID, 0x0100, 0x0001], 700, p=[0.1, 0.45, 0.45])
        .tolist()
    )
    files = [
        [END_TOKEN_ID, END_TOKEN_ID, *random_ids],
        [],
        [9] * 100,
        [9] * 6 + [END_TOKEN_ID],
        random_ids,
        tail,
    ]
    counts = count_document_tokens(
        spark,
        write(tmp_path / "in", files, id_type),
        END_TOKEN_ID,
        id_type,
        block_tokens,
    )
    assert collect_sorted_rows(counts.drop("file")) == reference_counts(files)


@pytest.mark.parametrize(
    "files", [[], [[]], [[1, 2, 3]]], ids=["no files", "empty file", "no end id"]
)
def test_input_without_end_token(spark, tmp_path, files):
    counts = count_document_tokens(spark, write(tmp_path / "in", files), END_TOKEN_ID)
    assert collect_sorted_rows(counts.drop("file")) == reference_counts(files)


def test_rejects_file_truncated_mid_token(spark, tmp_path):
    with pytest.raises(Exception, match="stops in the middle of an id"):
        count_document_tokens(
            spark, write(tmp_path / "in", [[1, 2, 3]], "u1"), END_TOKEN_ID
        )
