"""Tests for the Kafka and JDBC connectors. No broker or database server is started; all addresses are fake."""

from __future__ import annotations

from unittest.mock import MagicMock

import duckdb
import pytest

from shoppulse.sinks.jdbc import JdbcTable, connection_properties
from shoppulse.sinks.kafka import kafka_sink_options
from shoppulse.sources.logs import SENSOR_TOPIC
from shoppulse.sources.topics import from_kafka_records, kafka_source_options
from tests.comparison import collect_sorted_rows
from tests.odd_logs import EPOCH

COLUMNS = {"sensor_id": "VARCHAR(20)", "cnt": "BIGINT"}


def test_kafka_url_is_parsed_into_options():
    url = "kafka://a.example:9092,b.example:9092/readings"
    brokers = "a.example:9092,b.example:9092"
    expected_source_options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": "readings",
        "startingOffsets": "earliest",
    }
    assert kafka_source_options(url) == expected_source_options
    assert kafka_sink_options(url) == {
        "kafka.bootstrap.servers": brokers,
        "topic": "readings",
    }
    with pytest.raises(ValueError, match="expected kafka://"):
        kafka_source_options("kafka://a.example:9092")


def test_kafka_options_include_start_position_batch_size_and_consumer_settings():
    url = "kafka://a.example:9092/readings"
    expected = {
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
        "kafka.group.id": "a=b",
    }
    assert (
        kafka_source_options(url, "latest", 500, ["group.id=a=b"]).items()
        >= expected.items()
    )
    assert (
        kafka_source_options(url, EPOCH.replace(second=2))["startingTimestamp"]
        == "2000"
    )
    with pytest.raises(ValueError, match="name=value"):
        kafka_source_options(url, settings=["group.id"])


def test_jdbc_password_is_passed_to_writer_but_hidden_from_repr(monkeypatch):
    # Dummy password for this test only.
    monkeypatch.setenv("SHOP_DB_PASSWORD", "not-a-real-password")
    properties = connection_properties(
        "org.postgresql.Driver", "shop", "SHOP_DB_PASSWORD"
    )
    table = JdbcTable(
        "jdbc:postgresql://db.example/shop", "t", COLUMNS, ["sensor_id"], properties
    )
    mock_df = MagicMock()
    table.upsert(mock_df)
    expected = {
        "driver": "org.postgresql.Driver",
        "user": "shop",
        "password": "not-a-real-password",
    }
    assert (
        mock_df.select().write.option().jdbc.call_args.kwargs["properties"] == expected
    )
    assert (
        "not-a-real-password" not in repr(table)
        and connection_properties(None, None, None) == {}
    )


def test_kafka_records_are_converted_to_stored_topic_schema(spark):
    records = spark.sql(
        "SELECT binary('键') AS key, binary(NULL) AS value, 2 AS partition, 7L AS offset, timestamp(0) AS timestamp"
    )
    messages = from_kafka_records(records)
    assert messages.dtypes == spark.createDataFrame([], SENSOR_TOPIC.schema).dtypes
    assert collect_sorted_rows(messages.drop("appended_at")) == [(7, 2, "键", None)]


def test_postgres_upsert_inserts_updates_and_is_idempotent():
    table = JdbcTable(
        "jdbc:postgresql://db.example/shop", "counts", COLUMNS, ["sensor_id"]
    )
    with duckdb.connect() as conn:
        for name in ("counts", "counts", "staging"):
            conn.execute(table.create_statement(name, keyed=name == "counts"))
        conn.execute("INSERT INTO counts VALUES ('a', 1), ('b', 1)")
        conn.execute("INSERT INTO staging VALUES ('b', 2), ('c', 3), ('c', 3)")
        for _ in range(2):
            conn.execute(table.upsert_statement("staging"))
        assert conn.execute("FROM counts ORDER BY ALL").fetchall() == [
            ("a", 1),
            ("b", 2),
            ("c", 3),
        ]


def test_mysql_statements_compare_keys_with_binary_collation():
    table = JdbcTable("jdbc:mysql://db.example/shop", "counts", COLUMNS, ["sensor_id"])
    assert table.create_statement("counts").endswith(
        "PRIMARY KEY (sensor_id)) COLLATE utf8mb4_0900_bin"
    )
    assert table.upsert_statement("staging").endswith(
        "ON DUPLICATE KEY UPDATE cnt = staged.cnt"
    )


def test_failed_staging_write_skips_upsert_and_drops_staging_table():
    mock_df = MagicMock()
    mock_df.select().write.option().jdbc.side_effect = OSError("connection lost")
    with pytest.raises(OSError, match="connection lost"):
        JdbcTable(
            "jdbc:postgresql://db.example/shop", "counts", COLUMNS, ["sensor_id"]
        ).upsert(mock_df)

    mock_execute = (
        mock_df.sparkSession._jvm.java.sql.DriverManager.getConnection()
        .createStatement()
        .execute
    )
    statements = [call.args[0] for call in mock_execute.call_args_list]
    assert [statement.split()[0] for statement in statements] == [
        "CREATE",
        "CREATE",
        "DROP",
    ]
    assert statements[-1].startswith("DROP TABLE counts_")
