"""Kafka source helpers: URL parsing, reader options, record conversion and sensor payload decoding."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit, nullif, split

from shoppulse.functions.text import plain_decimal, parse_unsigned
from shoppulse.functions.time import MILLIS
from shoppulse.plans.lineage import with_columns_no_pushdown

KAFKA_SCHEME = "kafka://"
MESSAGE_ID = ["shard", "msg_offset"]


def parse_kafka_url(url: str) -> tuple[str, str]:
    """Parse ``kafka://host:port[,host:port...]/topic`` into its brokers and topic."""
    brokers, _, topic = url.removeprefix(KAFKA_SCHEME).partition("/")
    if not (url.startswith(KAFKA_SCHEME) and brokers and topic):
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, not {url!r}")
    return brokers, topic


def kafka_source_options(
    url: str,
    start: str | datetime = "earliest",
    messages_per_batch: int | None = None,
    settings: Sequence[str] = (),
) -> dict[str, str]:
    """Build options for Spark's Kafka source, with extra consumer ``settings`` given as ``name=value``.

    A new query begins at ``start``: earliest, latest or a timestamp. A restarted query resumes from its checkpoint.
    """
    brokers, topic = parse_kafka_url(url)
    if not all("=" in setting for setting in settings):
        raise ValueError("consumer settings must be given as name=value")
    options = {
        f"kafka.{name}": value
        for name, value in (setting.split("=", 1) for setting in settings)
    }
    options |= {"kafka.bootstrap.servers": brokers, "subscribe": topic}
    if isinstance(start, datetime):
        options["startingTimestamp"] = str(round(start.timestamp() * MILLIS))
        options["startingOffsetsByTimestampStrategy"] = "latest"
    else:
        options["startingOffsets"] = start
    if messages_per_batch is not None:
        options["maxOffsetsPerTrigger"] = str(messages_per_batch)
    return options


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the stored topic schema, casting keys and values to strings."""
    return records_df.selectExpr(
        "`offset` AS msg_offset",
        "`partition` AS shard",
        "CAST(key AS STRING) AS msg_key",
        "CAST(value AS STRING) AS payload",
        "`timestamp` AS appended_at",
    )


def decode_readings(messages_df: DataFrame) -> DataFrame:
    """Decode payloads of the form ``id,epoch_seconds,temperature[,...]``, without trimming or quote handling.

    Adds ``sensor_id``, ``ts_s``, ``temperature`` and ``is_valid``, which is true if all three are well formed.
    """
    fields = col("_fields")
    decoded_df = with_columns_no_pushdown(
        messages_df.withColumn("_fields", split("payload", ",", 4)),
        sensor_id=nullif(get(fields, 0), lit("")),
        ts_s=parse_unsigned(get(fields, 1), max_digits=10),
        temperature=plain_decimal(get(fields, 2)),
    )
    is_valid = expr(
        "sensor_id IS NOT NULL AND ts_s IS NOT NULL AND temperature IS NOT NULL"
    )
    return decoded_df.drop("_fields").withColumn("is_valid", is_valid)
