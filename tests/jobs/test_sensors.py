from __future__ import annotations

import time
from pathlib import Path

from pyspark.sql.functions import unix_seconds

from shoppulse import read_table
from shoppulse.jobs.sensors.catalog import sensor_catalog_query
from shoppulse.jobs.sensors.live import (
    stream_sensor_count_histogram,
    stream_sensor_silence,
)
from shoppulse.jobs.sensors.windows import stream_sensor_tumble_count
from shoppulse.jobs.topics.messages import sensor_changelog_merge
from shoppulse.jobs.topics.readings import (
    stream_sensor_count_upsert,
    stream_sensor_to_csv,
    stream_sensor_topic_decode,
)
from shoppulse.sources.logs import SENSOR_READINGS, SENSOR_TOPIC
from tests.comparison import (
    assert_matches_sql_definition,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.failures import stopped
from tests.inbox import Inbox
from tests.odd_logs import EPOCH


def messages(*payloads, first_offset=0):
    """Build synthetic messages that share one key and one shard."""
    return [
        (first_offset + i, 0, "key", payload, EPOCH)
        for i, payload in enumerate(payloads)
    ]


def run_per_reading(spark, inbox, out_dir, job, readings, **job_kwargs):
    """Run the job after each (sensor_id, timestamp) pair in ``readings`` and return the result of every run."""
    results = []
    for seq, (sensor_id, ts_s) in enumerate(readings):
        inbox.deliver(SENSOR_READINGS, [(seq, sensor_id, ts_s, 1.0)])
        results.append(
            collect_sorted_rows(job(spark, inbox.path, out_dir, **job_kwargs))
        )
    return results


def test_catalog_table_round_trips_values_and_registration_is_idempotent(
    spark, odd_data, out_dir
):
    for _ in range(2):
        result_df = sensor_catalog_query(spark, odd_data, out_dir, database="plant")
        assert_matches_sql_definition("sensor_catalog_query", result_df, odd_data)
    source_df = SENSOR_READINGS.read(spark, odd_data).drop("seq")
    assert_same_rows(spark.table("plant.readings_csv").toArrow(), source_df.toArrow())
    assert spark.sql(
        "SELECT * FROM plant.readings WHERE processed_at IS NULL"
    ).isEmpty()


def test_histogram_drops_empty_buckets(spark, inbox, out_dir):
    results = run_per_reading(
        spark, inbox, out_dir, stream_sensor_count_histogram, [("a", 0), ("a", 0)]
    )
    assert results == [[(1, 1)], [(2, 1)]]


def test_late_reading_retracts_silence_alert(spark, inbox, out_dir):
    results = run_per_reading(
        spark, inbox, out_dir, stream_sensor_silence, [("a", 0), ("b", 601), ("a", 600)]
    )
    assert results == [[], [("a", 0, 600)], []]


def test_watermark_drops_reading_for_expired_window(spark, inbox, out_dir):
    readings = [("a", 0), ("a", 700), ("a", 1)]
    results = run_per_reading(
        spark, inbox, out_dir, stream_sensor_tumble_count, readings, lateness="1 minute"
    )
    assert results[-1] == [("a", 600_000, 1), ("a", 1_200_000, 1)]


def test_messages_are_decoded_and_timestamped_once_despite_redelivery_and_restart(
    spark, inbox, out_dir
):
    start_time = time.time()
    inbox.deliver(SENSOR_TOPIC, messages("a,100,1.5,extra", "a, 100,1.5", None) * 2)
    with stopped(out_dir, after_commits=1):
        stream_sensor_topic_decode(spark, inbox.path, out_dir)
    inbox.deliver(
        SENSOR_TOPIC,
        messages("a,100,1.5,extra", "a, 100,1.5", None, "b ,0,-2", ",1,1", "a,1,1."),
    )
    decoded_df = stream_sensor_topic_decode(spark, inbox.path, out_dir)

    readings_df = decoded_df.select(
        "shard", "msg_offset", "sensor_id", unix_seconds("event_time"), "temperature"
    )
    assert collect_sorted_rows(readings_df) == [
        (0, 0, "a", 100, 1.5),
        (0, 3, "b ", 0, -2.0),
    ]
    assert all(
        start_time <= processed_at <= time.time()
        for (processed_at,) in collect_sorted_rows(
            decoded_df.selectExpr("double(processed_at)")
        )
    )
    assert collect_sorted_rows(
        read_table(spark, f"{out_dir}/quarantine"), "msg_offset"
    ) == [(1,), (2,), (4,), (5,)]


def test_redeliveries_are_deduplicated_across_batches_with_one_bitmap_word_per_64_offsets(
    spark, inbox, out_dir
):
    for first_offset in (64, 0, 60):
        inbox.deliver(
            SENSOR_TOPIC, messages(*["a,1,1"] * 62, first_offset=first_offset) * 2
        )
        decoded_df = stream_sensor_topic_decode(spark, inbox.path, out_dir)
    assert collect_sorted_rows(decoded_df, "msg_offset") == [
        (offset,) for offset in range(126)
    ]
    assert read_table(spark, f"{out_dir}/state/seen").count() == 2


def test_csv_output_is_plain_and_headerless(spark, inbox, out_dir):
    stream_sensor_to_csv(
        spark,
        inbox.deliver(SENSOR_TOPIC, messages("sensor_1,1,65", "sensor_2,1,1")),
        out_dir,
    )
    assert (
        "".join(file.read_text() for file in Path(out_dir).glob("readings_csv/*/*.csv"))
        == "sensor_1,65.0\n"
    )


def test_count_table_rejects_overlong_ids_by_code_points(spark, inbox, out_dir):
    inbox.deliver(SENSOR_TOPIC, messages("🌡" * 20 + ",1,1", "x" * 21 + ",1,1", "junk"))
    stream_sensor_count_upsert(spark, inbox.path, out_dir)
    assert collect_sorted_rows(read_table(spark, f"{out_dir}/sensor_count")) == [
        ("🌡" * 20, 1)
    ]
    quarantine_df = read_table(spark, f"{out_dir}/quarantine")
    assert collect_sorted_rows(quarantine_df, "msg_offset", "reason") == [
        (1, "id_too_long"),
        (2, "invalid_payload"),
    ]


def test_count_table_exists_before_the_first_message(spark, inbox, out_dir):
    stream_sensor_count_upsert(spark, inbox.deliver(SENSOR_TOPIC, []), out_dir)
    assert read_table(spark, f"{out_dir}/sensor_count").columns == ["sensor_id", "cnt"]


def test_stale_upsert_does_not_override_tombstone_and_merge_is_atomic(
    spark, tmp_path, out_dir
):
    def merge_message(offset, payload):
        data_dir = Inbox(tmp_path / str(offset)).deliver(
            SENSOR_TOPIC, messages(payload, first_offset=offset)
        )
        return collect_sorted_rows(
            sensor_changelog_merge(spark, data_dir, out_dir), "payload"
        )

    assert merge_message(5, None) == merge_message(4, "old") == []
    assert merge_message(6, "") == merge_message(5, None) == [("",)]
    with stopped(out_dir, after_commits=1):
        merge_message(7, "new")
    assert collect_sorted_rows(
        read_table(spark, f"{out_dir}/current_values"), "payload"
    ) == [("",)]
