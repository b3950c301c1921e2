"""A streaming job: its sources, its tables and the Structured Streaming queries between them.

The output folder contains everything a job needs to resume: the outputs, the job state under
``state/`` and Spark's checkpoints under ``checkpoints/``. Table commits are keyed by micro-batch ID,
so a batch that Spark replays after a failure is written exactly once.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from shoppulse.functions.time import MAX_ABS_ARITHMETIC_TIME
from shoppulse.locations import Location, resolve_output_folder
from shoppulse.plans.lineage import cached
from shoppulse.session import default_settings, local_defaults
from shoppulse.sinks.outputs import QUARANTINE, TIME_OUT_OF_RANGE
from shoppulse.sinks.tables import AppendTable
from shoppulse.sources.logs import Log

END_MARKER = "input_ended"

STREAM_SETTINGS = {
    # Lets AQE coalesce the partitions of a small cached batch, which produces fewer output files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Keeps aggregation state off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and source options. By default a job processes the available input, stops and can be resumed."""

    files_per_batch: int | None = None
    """Maximum number of files per micro-batch."""
    interval: str | None = None
    """Keep running with this processing-time trigger interval, e.g. ``"30 seconds"``."""
    end_of_input: bool = False
    """Treat the input as complete, and flush results still waiting on the watermark at the end of this run."""
    start: str = "earliest"
    """Starting offsets for a topic's first run: "earliest" reads the backlog, "latest" only new messages."""
    messages_per_batch: int | None = None
    """Maximum number of Kafka messages per micro-batch."""
    consumer_settings: Sequence[str] = ()
    """Additional Kafka consumer settings, each as ``name=value``."""

    def __post_init__(self):
        if self.interval and self.end_of_input:
            raise ValueError("a job that keeps running can't know the end of its input")
        if self.start not in ("earliest", "latest"):
            raise ValueError(f"start must be earliest or latest, not {self.start!r}")


DEFAULT_OPTIONS = StreamOptions()


@dataclass(frozen=True)
class Progress:
    """Query progress: the last non-empty batch ID, and the maximum ``seq`` and event time so far."""

    number: int = -1
    last_seq: int | None = None
    clock: int | None = None


@dataclass(frozen=True)
class Batch:
    """A non-empty micro-batch. The time fields are set if the query specifies an event time column."""

    rows: DataFrame
    number: int
    earliest: int | None
    latest: int | None
    clock_before: int | None
    """The maximum event time of all previous batches; None for the first batch."""

    @property
    def clock(self) -> int | None:
        """The watermark: the maximum event time so far, including this batch."""
        return (
            self.latest
            if self.clock_before is None
            else max(self.latest, self.clock_before)
        )

    @property
    def reaches_back_to(self) -> int:
        """The earliest event time this batch affects, either through its rows or by advancing the watermark."""
        return (
            self.earliest
            if self.clock_before is None
            else min(self.earliest, self.clock_before)
        )


class ProgressLog:
    """Stores progress as one small JSON file per batch, so a replayed batch can read the preceding progress."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._written: list[Location] = []

    def read(self, before: int | None = None) -> Progress:
        batch_ids = [int(name) for name in self._folder.names() if name.isdigit()]
        last_id = max(
            (batch_id for batch_id in batch_ids if before is None or batch_id < before),
            default=None,
        )
        return (
            Progress()
            if last_id is None
            else Progress(**json.loads((self._folder / str(last_id)).read_text()))
        )

    def write(self, progress: Progress) -> None:
        name = str(progress.number)
        if not (self._folder / name).exists():
            self._written.append(
                self._folder.add_file(name, json.dumps(asdict(progress)))
            )
        if len(self._written) > 2:
            self._written.pop(0).remove()


class StreamJob:
    """Runs a job's streaming queries. Without ``out_dir``, it uses a new folder and treats its input as complete."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        out_dir: str | None,
        options: StreamOptions,
    ):
        self.spark = spark
        self.name = name
        self.data_dir = data_dir
        self.options = options
        self.input_ends = options.end_of_input or (
            out_dir is None and not options.interval
        )
        self.folder = resolve_output_folder(spark, out_dir)
        self.state = self.folder / "state"
        self._queries: list[StreamingQuery] = []
        self._checkpoints = self.folder / "checkpoints" / name
        # Without a checkpoint, batch IDs would restart at 0 and the job would mistake existing commits for its own.
        if self.folder.names() and not self._checkpoints.exists():
            raise ValueError(
                f"{self.folder.path} is not empty, and has no checkpoint of {name} to resume from"
            )
        self.has_begun = bool(self._checkpoints.create().names())

    def read(self, log: Log) -> DataFrame:
        return log.read_stream(self.spark, self.data_dir, self.options.files_per_batch)

    def run(
        self, stream_df: DataFrame, handler: Callable[[Batch], None], **query_options
    ) -> None:
        """Start one query and wait for the job to finish."""
        self.start(stream_df, handler, **query_options)
        self.wait()

    def start(
        self,
        stream_df: DataFrame,
        handler: Callable[[Batch], None],
        *,
        part: str = "main",
        output_mode: str = "append",
        time: str | None = None,
        reach: int = MAX_ABS_ARITHMETIC_TIME,
        in_seq_order: bool = False,
        cache: bool = False,
    ) -> None:
        """Start a query that calls ``handler`` for each non-empty micro-batch of ``stream_df``.

        ``time`` names a non-null integer event time column. Rows where its absolute value exceeds ``reach``
        are quarantined. With ``in_seq_order``, a batch that is out of ``seq`` order fails the query,
        because results would depend on batch boundaries. ``cache`` avoids recomputing each batch, which
        helps if the stream parses text or is stateful. In complete output mode a batch is the whole
        result, so it is handled even when empty.
        """
        progress_log = self._progress_log(part)
        seq, time = "seq" if in_seq_order else "NULL", time or "NULL"
        stats_exprs = [
            "count(*)",
            f"min({seq})",
            f"max({seq})",
            f"min({time})",
            f"max({time})",
        ]

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df, only_if=cache):
                row_count, min_seq, max_seq, min_time, max_time = batch_df.selectExpr(
                    *stats_exprs
                ).first()
                if min_time is not None and max(-min_time, max_time) > reach:
                    batch_df = self._keep(
                        batch_df, col(time).between(-reach, reach), batch_id
                    )
                    row_count, min_seq, max_seq, min_time, max_time = (
                        batch_df.selectExpr(*stats_exprs).first()
                    )
                if not row_count and output_mode != "complete":
                    return
                if (self.state / END_MARKER).exists():
                    raise RuntimeError(
                        f"{self.name} got new rows after its input was declared to have ended"
                    )
                previous = progress_log.read(before=batch_id)
                if previous.last_seq is not None and min_seq <= previous.last_seq:
                    raise RuntimeError(
                        f"{self.name} needs rising seq, but got {min_seq} after {previous.last_seq}"
                    )
                batch = Batch(batch_df, batch_id, min_time, max_time, previous.clock)
                handler(batch)
                progress_log.write(Progress(batch_id, max_seq, batch.clock))

        trigger = (
            {"processingTime": self.options.interval}
            if self.options.interval
            else {"availableNow": True}
        )
        # Spark allows only one active query per name, which prevents concurrent runs on the same folder.
        query_name = f"{self.name}.{part}.{zlib.crc32(self.folder.uri().encode()):08x}"
        writer = (
            stream_df.writeStream.queryName(query_name)
            .outputMode(output_mode)
            .trigger(**trigger)
        )
        writer = writer.option("checkpointLocation", (self._checkpoints / part).path)
        with default_settings(self.spark, STREAM_SETTINGS | local_defaults(self.spark)):
            self._queries.append(writer.foreachBatch(process_batch).start())

    def wait(self) -> None:
        """Wait for all started queries. If one of them fails, stop the others and raise its error."""
        try:
            active_queries = list(self._queries)
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            while self._queries:
                self._queries.pop().stop()

    def end_input(self, part: str = "main") -> Progress:
        """Mark the input as complete so that further rows are rejected, and return the query's progress."""
        if not (self.state / END_MARKER).exists():
            self.state.add_file(END_MARKER, "")
        return self._progress_log(part).read()

    def _keep(self, df: DataFrame, in_range: Column, batch_id: int) -> DataFrame:
        quarantined_df = df.filter(~in_range).withColumn(
            "reason", lit(TIME_OUT_OF_RANGE)
        )
        AppendTable(self.folder / QUARANTINE, quarantined_df.schema).append(
            quarantined_df, batch_id
        )
        return df.filter(in_range)

    def _progress_log(self, part: str) -> ProgressLog:
        return ProgressLog(self.state / "progress" / part)
