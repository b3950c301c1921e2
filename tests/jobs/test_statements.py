"""Tests for user-supplied SQL and consumer groups. All messages are synthetic."""

from __future__ import annotations

from datetime import timedelta

from shoppulse import StreamOptions, read_table
from shoppulse.jobs.topics.messages import stream_topic_consumer_groups
from shoppulse.jobs.topics.statements import stream_topic_sql
from shoppulse.jobs.warehouse.statements import catalog_log_sql
from shoppulse.sources.logs import LOGINS, SENSOR_TOPIC
from tests.comparison import collect_sorted_rows
from tests.odd_logs import EPOCH


def make_message(offset, payload=None, shard=0, second=0):
    return offset, shard, None, payload, EPOCH + timedelta(seconds=second)


def test_aggregate_row_is_retracted_when_it_no_longer_qualifies(spark, inbox, out_dir):
    inbox.deliver(SENSOR_TOPIC, [make_message(0, "a,5,65.5"), make_message(1, "junk")])
    assert collect_sorted_rows(stream_topic_sql(spark, inbox.path, out_dir)) == [
        ("a", 1, 1, 65.5, 5)
    ]
    inbox.deliver(
        SENSOR_TOPIC, [make_message(0, "a,5,65.5"), make_message(2, "a,1,65")]
    )
    assert collect_sorted_rows(stream_topic_sql(spark, inbox.path, out_dir)) == []
    assert collect_sorted_rows(
        read_table(spark, f"{out_dir}/quarantine"), "payload"
    ) == [("junk",)]


def test_select_result_is_appended_once_per_message(spark, inbox, out_dir):
    statement = "SELECT upper(id) AS name, timestamp FROM topic WHERE temperature < 0"
    for offset in (0, 1):
        inbox.deliver(
            SENSOR_TOPIC,
            [
                make_message(0, "a,0,-1"),
                make_message(offset, f"a,{offset},-1"),
                make_message(9, "b,9,1"),
            ],
        )
        result_df = stream_topic_sql(
            spark, inbox.path, out_dir, statement=statement, table="topic"
        )
    assert collect_sorted_rows(result_df) == [("A", 0), ("A", 1)]


def test_consumer_group_starting_at_latest_skips_backlog_only_on_first_run(
    spark, inbox, out_dir
):
    def consume(*groups, subscribed_at="now"):
        consumed_df = stream_topic_consumer_groups(
            spark,
            inbox.path,
            out_dir,
            StreamOptions(files_per_batch=1),
            groups=groups,
            subscribed_at=subscribed_at,
        )
        return collect_sorted_rows(consumed_df, "group_id", "shard", "msg_offset")

    inbox.deliver(
        SENSOR_TOPIC,
        [
            make_message(1, second=10),
            make_message(2, second=9),
            make_message(3, second=10),
        ],
    )
    assert consume("new=latest") == []
    inbox.deliver(
        SENSOR_TOPIC,
        [
            make_message(3, second=10),
            make_message(4, second=11),
            make_message(0, shard=1, second=11),
        ],
    )
    assert consume("new=latest") == [("new", 0, 4), ("new", 1, 0)]
    assert consume("a/b=latest", subscribed_at="1970-01-01 00:00:10") == [
        ("a/b", 0, 3),
        ("a/b", 0, 4),
        ("a/b", 1, 0),
    ]
    assert len(consume("all")) == len(consume("all=latest")) == 5


def test_statement_uses_its_own_database_and_is_isolated_from_caller_session(
    spark, inbox, out_dir
):
    spark.range(0).createTempView("login_log")
    job_kwargs = {
        "statement": "SELECT count(*) AS n FROM login_log",
        "logs": ["login_log"],
        "database": "audit",
    }
    for seq in (1, 2):
        inbox.deliver(LOGINS, [(seq, 1, "192.0.2.1", "fail", 0)])
        result_df = catalog_log_sql(
            spark, inbox.path, out_dir, result_table="reports.logins", **job_kwargs
        )
        assert (
            collect_sorted_rows(result_df)
            == collect_sorted_rows(spark.table("reports.logins"))
            == [(seq,)]
        )
    assert spark.catalog.currentDatabase() == "default" and spark.catalog.dropTempView(
        "login_log"
    )
