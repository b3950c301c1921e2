"""Jobs that process a topic's raw payloads without decoding them."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import replace
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shoppulse.jobs.text.words import count_words
from shoppulse.locations import resolve_output_folder
from shoppulse.operators.ranking import get_last_row_per_key
from shoppulse.sinks.outputs import JobOutput
from shoppulse.sinks.tables import AppendTable, KeyedTable, read_all
from shoppulse.sources.logs import SENSOR_TOPIC
from shoppulse.sources.topics import MESSAGE_ID
from shoppulse.streaming.job import DEFAULT_OPTIONS, Batch, StreamJob, StreamOptions
from shoppulse.streaming.repeats import with_deduplication
from shoppulse.streaming.subscriptions import subscribe


def stream_topic_word_count(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain running counts of the space-separated words in the topic's payloads, deduplicating redeliveries."""
    job = StreamJob(spark, "topic_words", data_dir, out_dir, options)
    totals_table = KeyedTable(
        job.folder / "word_totals", "word string, cnt bigint", ["word"], hashed=True
    )

    def process_batch(batch: Batch) -> None:
        totals_table.merge(
            count_words(batch.rows, "payload"), batch.number, F.sum("cnt").alias("cnt")
        )

    messages = (
        subscribe(job).filter("payload IS NOT NULL").select(*MESSAGE_ID, "payload")
    )
    job.run(messages, with_deduplication(job, messages, MESSAGE_ID, process_batch))
    return totals_table.read()


def _start_consumer(
    job: StreamJob, group_id: str, subscription_time: datetime | None
) -> AppendTable:
    sink = AppendTable(
        job.folder / "messages",
        "group_id string, shard int, msg_offset bigint, payload string",
    )
    messages = subscribe(job, subscription_time).select(
        lit(group_id).alias("group_id"), *MESSAGE_ID, "payload"
    )
    job.start(
        messages,
        with_deduplication(
            job,
            messages,
            MESSAGE_ID,
            lambda batch: sink.append(batch.rows, batch.number),
        ),
    )
    return sink


def stream_topic_consumer_groups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    groups: Sequence[str] = ("backfill=earliest", "consumer-group=latest"),
    subscribed_at: str = "2024-05-21 00:00:00",
) -> DataFrame:
    """Deliver every raw message once to each consumer group. Each group has its own output and checkpoint.

    A group is specified as ``id``, ``id=earliest`` or ``id=latest``, and writes to the folder ``group-<id>``.
    A group that starts at the latest offset skips messages appended before ``subscribed_at``, a UTC timestamp
    or "now". Later runs resume from each group's checkpoint, regardless of its starting position.
    """
    folder = resolve_output_folder(spark, out_dir)
    subscription_time = (
        None if subscribed_at == "now" else datetime.fromisoformat(subscribed_at)
    )
    subscription_time = subscription_time and subscription_time.replace(
        tzinfo=subscription_time.tzinfo or UTC
    )
    sinks = []
    with ExitStack() as stack:
        for group_spec in groups:
            group_id, _, start_position = group_spec.partition("=")
            settings = (*options.consumer_settings, f"group.id={group_id}")
            group_options = replace(
                options,
                start=start_position or options.start,
                consumer_settings=settings,
            )
            group_folder = folder / f"group-{quote(group_id, safe='')}"
            job = StreamJob(
                spark, "consumer_group", data_dir, group_folder.path, group_options
            )
            sinks.append(_start_consumer(job, group_id, subscription_time))
            stack.callback(job.wait)
    return read_all(sinks)


def apply_changes(messages: DataFrame, table: KeyedTable) -> None:
    """Upsert the latest message per key, ordered by offset then shard, if it is newer than the stored one.

    Deletes are stored as tombstones (rows with a null payload), so that an older upsert can't restore the key.
    """
    latest = get_last_row_per_key(
        messages.select(*table.schema.names), ["msg_key"], ["msg_offset", "shard"]
    )
    existing = table.lookup(latest).selectExpr(
        "msg_key", "struct(msg_offset, shard) AS stored_at"
    )
    joined = latest.join(existing, "msg_key", "left")
    table.upsert(
        joined.filter("stored_at IS NULL OR struct(msg_offset, shard) > stored_at")
    )


def sensor_changelog_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge a keyed changelog into a table of each key's current value. A null payload deletes its key.

    The merge is idempotent and does not depend on message order or batch boundaries.
    """
    table = KeyedTable(
        resolve_output_folder(spark, out_dir) / "current_values",
        "msg_key string, payload string, shard int, msg_offset bigint",
        keys=["msg_key"],
        hashed=True,
    )
    apply_changes(
        JobOutput(spark, out_dir).require(
            SENSOR_TOPIC.read(spark, data_dir), "msg_key"
        ),
        table,
    )
    return table.read().filter("payload IS NOT NULL")
