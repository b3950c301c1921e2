"""Deduplication for streams with at-least-once delivery."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoppulse.operators.bitmaps import filter_not_in_bitmap, to_bitmap, union
from shoppulse.plans.lineage import cached
from shoppulse.sinks.tables import KeyedTable
from shoppulse.streaming.job import Batch, StreamJob

Handler = Callable[[Batch], None]


def with_deduplication(
    job: StreamJob, stream_df: DataFrame, dedup_keys: Sequence[str], handler: Handler
) -> Handler:
    """Wrap ``handler`` so that it receives only the first delivery of each row in ``stream_df``.

    The two ``dedup_keys`` columns are a row's source, such as a shard or a file, and its offset in that
    source. Seen offsets are stored as a bitmap per source, which is exact and takes a few bits per row.
    Duplicates within a batch are dropped by an aggregation, which reduces them before the shuffle.
    """
    source_col = dedup_keys[0]
    offset = col(dedup_keys[1])
    schema = f"{source_col} {stream_df.schema[source_col].dataType.simpleString()}, word_no bigint, bits bigint"
    seen_offsets = KeyedTable(job.state / "seen", schema, ["word_no", source_col])

    def handle_new_rows(batch: Batch) -> None:
        batch_bitmap = to_bitmap(batch.rows, [source_col], offset)
        deduped_df = batch.rows.dropDuplicates(list(dedup_keys))
        with cached(
            filter_not_in_bitmap(
                deduped_df,
                seen_offsets.lookup(batch_bitmap, before=batch.number),
                [source_col],
                offset,
            )
        ) as new_df:
            handler(replace(batch, rows=new_df))
            seen_offsets.merge(
                to_bitmap(new_df, [source_col], offset), batch.number, union()
            )

    return handle_new_rows
