"""Streaming message sources, backed by Kafka or by files of stored messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoppulse.sinks.tables import SnapshotTable
from shoppulse.sources.logs import SENSOR_TOPIC
from shoppulse.sources.topics import (
    KAFKA_SCHEME,
    from_kafka_records,
    kafka_source_options,
)
from shoppulse.streaming.job import StreamJob


def subscribe(job: StreamJob, start_time: datetime | None = None) -> DataFrame:
    """Return a stream of messages from the job's input, either a ``kafka://`` address or a data folder.

    A job that starts from the latest offsets skips each shard's backlog as of its first run, or as of
    ``start_time`` if given. Kafka requires Spark's ``spark-sql-kafka`` package on the classpath.
    """
    options = job.options
    if job.data_dir.startswith(KAFKA_SCHEME):
        start = (
            start_time if start_time and options.start == "latest" else options.start
        )
        kafka_options = kafka_source_options(
            job.data_dir, start, options.messages_per_batch, options.consumer_settings
        )
        return from_kafka_records(
            job.spark.readStream.format("kafka").options(**kafka_options).load()
        )

    messages_df = job.read(SENSOR_TOPIC)
    backlog_offsets = SnapshotTable(
        job.state / "backlog", "shard int, backlog_end bigint"
    )
    if options.start == "latest" and not job.has_begun:
        stored_df = SENSOR_TOPIC.read(job.spark, job.data_dir)
        backlog_df = (
            stored_df
            if start_time is None
            else stored_df.filter(col("appended_at") < lit(start_time))
        )
        backlog_offsets.replace(
            backlog_df.groupBy("shard").agg(F.max("msg_offset").alias("backlog_end")), 0
        )
    if not backlog_offsets.commits():
        return messages_df
    recent_df = (
        messages_df
        if start_time is None
        else messages_df.filter(col("appended_at") >= lit(start_time))
    )
    joined_df = recent_df.join(backlog_offsets.read(), "shard", "left")
    return joined_df.filter("backlog_end IS NULL OR msg_offset > backlog_end").select(
        *messages_df.columns
    )
