"""Count tokens per document in flat, unindexed token files.

Files are split into blocks, and each block is scanned independently for the end-of-document (EOD) token.
A prefix scan over one summary row per block then gives each block's global token and document offsets
and the start of its first document, even when that document spans several blocks or files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode, size, try_element_at

from shoppulse.llm.files import open_for_read, read_ids
from shoppulse.llm.ragged import RaggedArray, lengths_to_offsets
from shoppulse.llm.workers import prepare_workers
from shoppulse.operators.ordered import OrderedGroups, lag, running_sum
from shoppulse.plans.lineage import stage
from shoppulse.session import shuffle_partitions

_BLOCK_KEYS = ["file", "first"]


def count_document_tokens(
    spark: SparkSession,
    path: str,
    eod_id: int,
    id_type: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return one row per document in the token files at ``path`` (a directory or glob), read as NumPy dtype ``id_type``.

    The files are treated as one stream in filename order, so a document may span files.
    Returns ``doc_no`` (zero-based), ``start`` (global token offset), ``n_tokens`` (including the EOD token), the
    ``file`` in which the document ends, and ``terminated``, which is false only for tokens after the last EOD token.
    Consecutive EOD tokens produce a one-token document. Empty files and directories produce no rows, and a file
    truncated in the middle of a token id raises an error.
    """
    blocks = stage(
        _find_document_ends(spark, path, eod_id, np.dtype(id_type), block_tokens)
    )
    summaries = blocks.drop("ends").withColumn("stream", lit(0))
    totals = OrderedGroups.of(summaries, ["stream"], _BLOCK_KEYS).scan(
        tokens=running_sum(col("size")), docs=running_sum(col("n_ends"))
    )
    block_offsets = totals.rows.withColumns(
        {"base": expr("tokens - size"), "closed": expr("tokens - size + last_end")}
    )
    eod_blocks = OrderedGroups.of(
        block_offsets.filter("n_ends > 0"), ["stream"], _BLOCK_KEYS, like=summaries
    )
    with_prev_end = eod_blocks.scan(before=lag("closed")).rows.join(
        blocks.select(*_BLOCK_KEYS, "ends"), _BLOCK_KEYS
    )

    start = expr("IF(place = 0, coalesce(before.closed, 0), base + ends[place - 1])")
    terminated = with_prev_end.select(
        "*", posexplode("ends").alias("place", "end")
    ).withColumn("start", start)
    terminated = terminated.selectExpr(
        "docs - n_ends + place AS doc_no",
        "start",
        "base + end - start AS n_tokens",
        "file",
        "true AS terminated",
    )
    unterminated = block_offsets.selectExpr(
        "max(docs) AS doc_no",
        "coalesce(max(closed), 0) AS start",
        "max(tokens) - coalesce(max(closed), 0) AS n_tokens",
        "max(file) AS file",
        "false AS terminated",
    )
    return terminated.unionByName(unterminated.filter("n_tokens > 0"))


def _find_document_ends(
    spark: SparkSession, path: str, eod_id: int, id_type: np.dtype, block_tokens: int
) -> DataFrame:
    """Return the block-relative document ``ends`` for each block of ``size`` tokens at offset ``first`` in ``file``."""
    prepare_workers(spark)

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.to_pylist()):
                with open_for_read(block["file"]) as file:
                    if file.size() % id_type.itemsize:
                        raise ValueError(
                            f"{block['file']} stops in the middle of an id"
                        )
                    ends = (
                        np.flatnonzero(
                            read_ids(file, block["first"], block["size"], id_type)
                            == eod_id
                        )
                        + 1
                    )
                yield batch.slice(i, 1).append_column(
                    "ends",
                    RaggedArray(ends, lengths_to_offsets([len(ends)])).to_arrow(),
                )

    files = spark.read.format("binaryFile").load(path).filter("length > 0")
    files = files.selectExpr(
        "path AS file", f"(length - 1) DIV {id_type.itemsize} AS last"
    )
    blocks = files.selectExpr(
        "file", "last", f"explode(sequence(0L, last, {block_tokens}L)) AS first"
    )
    blocks = blocks.selectExpr(
        *_BLOCK_KEYS, f"least(last - first + 1, {block_tokens}) AS size"
    )
    scanned = blocks.repartition(shuffle_partitions(spark)).mapInArrow(
        scan_blocks, "file string, first bigint, size bigint, ends array<bigint>"
    )
    return scanned.withColumns(
        {"n_ends": size("ends"), "last_end": try_element_at("ends", lit(-1))}
    )
