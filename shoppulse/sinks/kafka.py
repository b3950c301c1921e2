"""Kafka sink for text messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from shoppulse.sources.topics import parse_kafka_url


def kafka_sink_options(url: str) -> dict[str, str]:
    brokers, topic = parse_kafka_url(url)
    return {"kafka.bootstrap.servers": brokers, "topic": topic}


def send_to_kafka(df: DataFrame, url: str, key: Column, value: Column) -> None:
    """Send one message per row with at-least-once delivery. Consumers can deduplicate on ``key``."""
    df.select(key.alias("key"), value.alias("value")).write.format("kafka").options(
        **kafka_sink_options(url)
    ).save()
