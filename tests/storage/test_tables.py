from __future__ import annotations

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name

from shoppulse.jobs.warehouse.retention import superseded_folders
from shoppulse.locations import Location, get_shared_folder
from shoppulse.plans.explain import get_plan_text
from shoppulse.session import default_settings
from shoppulse.sinks.tables import (
    BUCKET_COLUMN,
    NUM_BUCKETS,
    AppendTable,
    KeyedTable,
    SnapshotTable,
    read_table,
)
from tests.comparison import collect_sorted_rows
from tests.failures import stopped

SCHEMA = "key bigint, value string"


@pytest.fixture
def folder(spark, out_dir) -> Location:
    return Location(spark, out_dir)


@pytest.fixture
def frame(spark):
    return lambda values: spark.sql(
        f"SELECT * FROM VALUES {values} AS given(key, value)"
    )


def list_partition_dirs(path: str) -> set[str]:
    return {partition_dir.name for partition_dir in Path(path).glob("*=*")}


def test_append_is_atomic_and_idempotent(spark, folder, frame):
    table = AppendTable(folder, SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    table.append(frame("(1, 'a')"), 0)
    with stopped(folder.path, after_commits=0):
        table.append(frame("(2, 'lost')"), 1)
    table.append(frame("(1, 'again')"), 0)
    table.append(frame("(2, 'b')"), 1)

    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(folder.path), "key", "value")
        == [(1, "a"), (2, "b")]
    )
    assert collect_sorted_rows(table.read(before=1)) == [(1, "a")]


def test_snapshots_are_cleaned_up_only_by_the_run_that_wrote_them(folder, frame):
    SnapshotTable(folder, SCHEMA).replace(frame("(0, 'earlier run')"))
    table = SnapshotTable(folder, SCHEMA)
    for key in (1, 2, 3):
        table.replace(frame(f"({key}, 'this run')"))
    assert collect_sorted_rows(table.read(), "key") == [(3,)]
    assert list_partition_dirs(folder.path) == {"commit=0", "commit=2", "commit=3"}


def test_keyed_table_stays_consistent_across_deletes_and_compaction(
    spark, folder, frame
):
    table, expected = KeyedTable(folder, SCHEMA, ["key"], compact_every=2), {}
    changes = [
        (1, "a"),
        (2, "b"),
        (1, "gone"),
        (3, "c"),
        (2, "gone"),
        (1, "d"),
        (4, "e"),
        (3, "f"),
        (4, "gone"),
    ]
    for commit_id, (key, value) in enumerate(changes):
        expected_before = sorted(expected.items())
        table.upsert(
            frame(f"({key}, '{value}')"), commit_id, delete_if=col("value") == "gone"
        )
        expected = {k: v for k, v in {**expected, key: value}.items() if v != "gone"}
        assert collect_sorted_rows(table.read(before=commit_id)) == expected_before

    assert collect_sorted_rows(read_table(spark, folder.path)) == [(1, "d"), (3, "f")]
    assert collect_sorted_rows(table.lookup(frame("(2, ''), (3, ''), (3, '')"))) == [
        (3, "f")
    ]
    active_dirs = {"merged3=7", "commit=8"}
    superseded_dirs = {"merged2=3", "merged1=5", "commit=6", "commit=7"}
    assert list_partition_dirs(folder.path) == active_dirs | superseded_dirs
    assert spark.read.parquet(f"{folder.path}/merged3=7").count() == 3


def test_deleting_superseded_folders_limits_storage_without_data_loss(
    spark, folder, frame
):
    for run in range(6):
        df = frame(f"({run}, 'a')")
        SnapshotTable(folder / "snapshot", SCHEMA).replace(df)
        AppendTable(folder / "append", SCHEMA).append(df)
        KeyedTable(folder / "state" / "keyed", SCHEMA, ["key"], compact_every=2).upsert(
            df
        )
        for (path,) in superseded_folders(spark, folder.path).collect():
            shutil.rmtree(path.removeprefix("file:"))

    assert list_partition_dirs(f"{folder.path}/snapshot") == {"commit=4", "commit=5"}
    assert list_partition_dirs(f"{folder.path}/state/keyed") == {
        "merged2=3",
        "commit=4",
        "commit=5",
    }
    assert [
        read_table(spark, f"{folder.path}/{name}").count()
        for name in ("append", "state/keyed")
    ] == [6, 6]


def test_compaction_applies_retention_filter(folder, frame):
    table = KeyedTable(
        folder, SCHEMA, ["key"], compact_every=2, retain=lambda df: df.filter("key > 1")
    )
    for key in (1, 2, 3):
        table.upsert(frame(f"({key}, 'a')"))
    assert collect_sorted_rows(table.read(), "key") == [(2,), (3,)]


def test_lookup_pushes_down_key_range_filters(folder, frame):
    table = KeyedTable(folder, SCHEMA, ["key"])
    for key in (1, 2):
        table.upsert(frame(f"({key}, 'a')"))
    plan = get_plan_text(
        table.lookup(frame("(2, ''), (5, ''), (9000, '')")), "formatted"
    )
    assert "And(GreaterThanOrEqual(key,2),LessThanOrEqual(key,5))" in plan
    assert "And(GreaterThanOrEqual(key,9000),LessThanOrEqual(key,9000))" in plan


def test_hashed_table_compacts_by_bucket_and_lookup_pushes_down_bucket_filter(
    spark, folder, frame
):
    table = KeyedTable(folder, SCHEMA, ["key"], compact_every=2, hashed=True)
    table.upsert(spark.range(5000).selectExpr("id AS key", "'old' AS value"))
    table.upsert(frame("(7, 'new'), (8, 'gone')"), delete_if=col("value") == "gone")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table.upsert(frame("(4999, 'newer')"))

    matched_df = table.lookup(frame("(0, ''), (7, ''), (8, ''), (4999, ''), (-1, '')"))
    assert collect_sorted_rows(matched_df) == [(0, "old"), (7, "new"), (4999, "newer")]
    assert f"In({BUCKET_COLUMN}, " in get_plan_text(matched_df, "formatted")
    assert collect_sorted_rows(table.lookup(matched_df.limit(0))) == []
    assert read_table(spark, folder.path).count() == 4999

    compacted_df = spark.read.parquet(f"{folder.path}/merged1=1").withColumn(
        "file", input_file_name()
    )
    bucket_ranges = collect_sorted_rows(
        compacted_df.groupBy("file")
        .agg(F.min(BUCKET_COLUMN), F.max(BUCKET_COLUMN))
        .drop("file")
    )
    assert max(last - first for first, last in bucket_ranges) < NUM_BUCKETS / 4


def test_rejects_write_to_folder_of_different_table(folder, frame):
    AppendTable(folder, SCHEMA).append(frame("(1, 'a')"))
    with pytest.raises(ValueError, match="different table"):
        SnapshotTable(folder, SCHEMA).replace(frame("(1, 'a')"))


def test_revise_writes_only_changed_rows(spark, folder, frame):
    table = KeyedTable(folder, SCHEMA, ["key"])
    table.upsert(frame("(1, NULL), (2, 'b'), (3, 'c'), (9, 'out of scope')"), 0)
    table.revise(
        table.read().filter("key < 9"), frame("(1, NULL), (2, NULL), (4, 'd')"), 1
    )

    assert collect_sorted_rows(table.read()) == [
        (1, None),
        (2, None),
        (4, "d"),
        (9, "out of scope"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(table.commit_folder(1).path), "key"
    ) == [(2,), (3,), (4,)]


def test_rejects_cluster_without_shared_folder():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
