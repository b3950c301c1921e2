"""Jobs that decode, filter and count sensor readings from a topic of CSV messages.

A broker may redeliver a message, so each job deduplicates by message id. Invalid messages are
written to a quarantine table with the rejection reason.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    concat_ws,
    count,
    current_timestamp,
    expr,
    timestamp_seconds,
    when,
)

from shoppulse.functions.text import shortest_decimal
from shoppulse.jobs.sensors.readings import WATCHED_SENSOR
from shoppulse.sinks.jdbc import JdbcTable, connection_properties
from shoppulse.sinks.kafka import send_to_kafka
from shoppulse.sinks.tables import AppendTable, KeyedTable
from shoppulse.sources.topics import MESSAGE_ID, decode_readings
from shoppulse.streaming.job import DEFAULT_OPTIONS, Batch, StreamJob, StreamOptions
from shoppulse.streaming.repeats import with_deduplication
from shoppulse.streaming.subscriptions import subscribe

MAX_ID_LENGTH = 20
UNTRIMMED_CSV = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def start_readings_query(
    job: StreamJob,
    write_batch: Callable[[DataFrame, int], None],
    sensor: str | None = None,
    **rejection_rules: Column,
) -> None:
    """Start a query that calls ``write_batch`` with each batch's deduplicated readings and its batch id.

    Readings are filtered to ``sensor`` if given. Invalid messages are quarantined, as are readings that
    match one of ``rejection_rules``, with the rule's name as the reason.
    """
    quarantine = AppendTable(
        job.folder / "quarantine",
        "shard int, msg_offset bigint, payload string, reason string",
    )

    def process_batch(batch: Batch) -> None:
        write_batch(batch.rows.filter("reason IS NULL"), batch.number)
        quarantine.append(batch.rows.filter("reason IS NOT NULL"), batch.number)

    messages = decode_readings(subscribe(job).select(*MESSAGE_ID, "payload"))
    if sensor is not None:
        messages = messages.filter(~col("is_valid") | (col("sensor_id") == sensor))
    all_rules = {"invalid_payload": ~col("is_valid"), **rejection_rules}
    messages = messages.withColumn(
        "reason", coalesce(*(when(rule, name) for name, rule in all_rules.items()))
    )
    # Only quarantined rows need the payload, so null it for valid messages to reduce the shuffle size.
    messages = messages.withColumns(
        {
            "payload": expr("IF(reason IS NULL, NULL, payload)"),
            "processed_at": current_timestamp(),
        }
    )
    job.start(messages, with_deduplication(job, messages, MESSAGE_ID, process_batch))


def stream_sensor_topic_decode(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Append the topic's readings to a typed table, with their event time and processing time."""
    job = StreamJob(spark, "topic_decode", data_dir, out_dir, options)
    table = AppendTable(
        job.folder / "readings",
        "shard int, msg_offset bigint, sensor_id string, event_time timestamp, temperature double, "
        "processed_at timestamp",
    )

    def write_batch(readings: DataFrame, batch_id: int) -> None:
        table.append(
            readings.withColumn("event_time", timestamp_seconds("ts_s")), batch_id
        )

    start_readings_query(job, write_batch)
    job.wait()
    return table.read()


def stream_sensor_to_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    sensor: str = WATCHED_SENSOR,
) -> DataFrame:
    """Append one sensor's id and temperatures to a folder of headerless CSV files."""
    job = StreamJob(spark, "topic_to_csv", data_dir, out_dir, options)
    table = AppendTable(
        job.folder / "readings_csv",
        "sensor_id string, temperature double",
        "csv",
        UNTRIMMED_CSV,
    )
    start_readings_query(job, table.append, sensor)
    job.wait()
    return table.read()


def stream_sensor_relay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    sensor: str = WATCHED_SENSOR,
    kafka_url: str | None = None,
) -> DataFrame:
    """Forward one sensor's readings as ``id,temperature`` messages to an outbox, and to ``kafka_url`` if given.

    Temperatures that overflow a double can't be formatted as plain decimals, so they are quarantined.
    """
    job = StreamJob(spark, "topic_relay", data_dir, out_dir, options)
    outbox = AppendTable(
        job.folder / "outbox", "shard int, msg_offset bigint, out_payload string"
    )

    def write_batch(readings: DataFrame, batch_id: int) -> None:
        payload = concat_ws(",", "sensor_id", shortest_decimal(col("temperature")))
        outbox.append(readings.withColumn("out_payload", payload), batch_id)
        if kafka_url is not None:
            send_to_kafka(
                readings, kafka_url, key=concat_ws(":", *MESSAGE_ID), value=payload
            )

    start_readings_query(
        job, write_batch, sensor, number_too_large=F.abs("temperature") == float("inf")
    )
    job.wait()
    return outbox.read()


def stream_sensor_count_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    jdbc_url: str | None = None,
    jdbc_table: str = "sensor_count",
    jdbc_driver: str | None = None,
    jdbc_user: str | None = None,
    jdbc_password_variable: str | None = None,
) -> DataFrame:
    """Upsert per-sensor reading counts into ``sensor_count``, and into the database at ``jdbc_url`` if given.

    Sensor ids are limited to 20 characters. Longer ids are quarantined, as truncation could cause collisions.
    The database password is read from the environment variable named by ``jdbc_password_variable``.
    """
    job = StreamJob(spark, "sensor_count", data_dir, out_dir, options)
    table = KeyedTable(
        job.folder / "sensor_count",
        "sensor_id string, cnt bigint",
        ["sensor_id"],
        hashed=True,
    )
    table.create()
    column_types = {"sensor_id": f"VARCHAR({MAX_ID_LENGTH})", "cnt": "BIGINT"}
    properties = connection_properties(jdbc_driver, jdbc_user, jdbc_password_variable)

    def write_batch(readings: DataFrame, batch_id: int) -> None:
        table.merge(
            readings.groupBy("sensor_id").agg(count("*").alias("cnt")),
            batch_id,
            F.sum("cnt").alias("cnt"),
        )
        if jdbc_url is not None:
            JdbcTable(
                jdbc_url, jdbc_table, column_types, table.keys, properties
            ).upsert(table.read_commit(batch_id))

    start_readings_query(
        job, write_batch, id_too_long=char_length("sensor_id") > MAX_ID_LENGTH
    )
    job.wait()
    return table.read()
