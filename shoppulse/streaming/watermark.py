"""Per-row watermarking: each result is emitted once, when the watermark passes it.

Spark's built-in watermark advances only between micro-batches, so the rows it drops depend on batch
boundaries, and it never closes the last windows of a bounded input. This watermark advances with
every row: it is the maximum event time up to that row's ``seq``. A single-batch backfill and a live
run with thousands of batches therefore drop the same rows and emit the same results.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit

from shoppulse.operators.ordered import OrderedGroups, running_max
from shoppulse.plans.lineage import cached
from shoppulse.sinks.tables import AppendTable, SnapshotTable
from shoppulse.streaming.job import Batch, StreamJob

# Greater than any event time, with headroom to add a duration without overflow.
MAX_WATERMARK = 1 << 62


class EventTimeRule(ABC):
    """Defines which rows a job buffers in state and when it emits results."""

    held_schema: str

    @abstractmethod
    def admit(self, incoming_df: DataFrame) -> DataFrame:
        """Drop late rows and return the rows to buffer. The ``clock`` column is each row's watermark on arrival."""

    def prepare(self, state_df: DataFrame) -> DataFrame:
        """Preprocess the existing and new buffered rows once, for use by both outputs of ``release``."""
        return state_df

    @abstractmethod
    def release(
        self, state_df: DataFrame, prev_watermark: int, watermark: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the results finalized by the watermark advance, and the rows that must remain in state."""


def run_by_event_time(
    job: StreamJob,
    stream_df: DataFrame,
    time_col: str,
    rule: EventTimeRule,
    output: AppendTable,
    cache: bool = False,
) -> None:
    """Apply ``rule`` to a stream that arrives in ``seq`` order, appending each result to ``output`` once."""
    state_table = SnapshotTable(job.state / "held", rule.held_schema)

    def process_batch(batch: Batch) -> None:
        prev_watermark = (
            -MAX_WATERMARK if batch.clock_before is None else batch.clock_before
        )
        watermark = running_max(greatest(time_col, lit(prev_watermark)))
        incoming_df = (
            OrderedGroups.of(batch.rows, ["_stream"], ["seq"])
            .scan(clock=watermark)
            .rows
        )
        state_df = rule.admit(incoming_df).unionByName(
            state_table.read(before=batch.number)
        )
        with cached(rule.prepare(state_df)) as prepared_df:
            finalized_df, pending_df = rule.release(
                prepared_df, prev_watermark, batch.clock
            )
            output.append(finalized_df, batch.number)
            state_table.replace(pending_df, batch.number)

    # The watermark is global across keys, so the whole stream is treated as one hot key and sliced by seq.
    job.run(
        stream_df.withColumn("_stream", lit(0)),
        process_batch,
        time=time_col,
        in_seq_order=True,
        cache=cache,
    )
    if job.input_ends:
        progress = job.end_input()
        if progress.clock is not None:
            finalized_df, _ = rule.release(
                rule.prepare(state_table.read()), progress.clock, MAX_WATERMARK
            )
            output.append(finalized_df, progress.number + 1)
