"""Incremental batch merges from an append-only log into a keyed table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoppulse.operators.bitmaps import (
    WORD_BITS,
    filter_in_bitmap,
    to_bitmap,
    subtract_bitmap,
)
from shoppulse.plans.lineage import materialize
from shoppulse.sinks.tables import AppendTable, KeyedTable


def merge_incrementally(
    log_df: DataFrame,
    table: KeyedTable,
    aggregate: Callable[[DataFrame], DataFrame],
    merge_exprs: Sequence[Column],
    portions: int,
) -> None:
    """Merge unprocessed rows of ``log_df`` into ``table``, in up to ``portions`` chunks of increasing ``seq``.

    ``aggregate`` turns a chunk into table rows, and ``merge_exprs`` combine them with the stored rows.
    Each chunk's ``seq`` values are recorded in a write-ahead bitmap, so every row is counted exactly
    once, regardless of file names or arrival order. Reruns are idempotent, and after an interruption
    the next run first completes the chunk that was already recorded.
    """
    if portions < 1:
        raise ValueError(f"portions must be at least 1, not {portions}")
    processed_seqs = AppendTable(table.folder / "_taken", "word_no bigint, bits bigint")
    seq = col("seq")
    commit_id = table.next_commit()
    if commit_id > processed_seqs.next_commit():
        raise ValueError(f"{table.folder.path} has no record of the rows that it holds")
    if commit_id < processed_seqs.next_commit():
        pending_bitmap = processed_seqs.read_commit(commit_id)
        if not subtract_bitmap(
            pending_bitmap, to_bitmap(log_df, [], seq), []
        ).isEmpty():
            raise ValueError(
                f"the log lacks rows that a stopped run was merging into {table.folder.path}"
            )
        table.merge(
            aggregate(filter_in_bitmap(log_df, pending_bitmap, [], seq)),
            commit_id,
            *merge_exprs,
        )

    max_word_no = processed_seqs.read().agg(F.max("word_no")).first()[0]
    unmerged_df = log_df
    if max_word_no is not None:
        # Most new rows are above the high-water mark and need no bitmap lookup.
        is_above_max = seq > (max_word_no + 1) * WORD_BITS - 1
        late_bitmap = subtract_bitmap(
            to_bitmap(log_df.filter(~is_above_max), [], seq), processed_seqs.read(), []
        )
        unmerged_df = log_df.filter(is_above_max).unionByName(
            filter_in_bitmap(
                log_df.filter(~is_above_max), materialize(late_bitmap), [], seq
            )
        )

    min_seq, max_seq = unmerged_df.agg(F.min("seq"), F.max("seq")).first()
    if min_seq is None:
        return
    chunk_width = (max_seq - min_seq) // portions + 1
    for commit_id, start in enumerate(
        range(min_seq, max_seq + 1, chunk_width), table.next_commit()
    ):
        chunk_df = unmerged_df.filter(
            seq.between(start, min(start + chunk_width - 1, max_seq))
        )
        processed_seqs.append(to_bitmap(chunk_df, [], seq), commit_id)
        table.merge(aggregate(chunk_df), commit_id, *merge_exprs)
