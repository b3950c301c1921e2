"""Expose sensor readings as an external CSV table in the catalog for analysts to query with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.jobs.sensors.readings import WATCHED_SENSOR
from shoppulse.locations import resolve_output_folder
from shoppulse.sinks.tables import SnapshotTable
from shoppulse.sources.catalog import (
    LOSSLESS_CSV,
    create_database,
    register_external_table,
    quote_sql_identifier,
)
from shoppulse.sources.logs import SENSOR_READINGS

FILE_SCHEMA = "sensor_id string, ts_s bigint, temperature double"


def sensor_catalog_query(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    database: str = "sensors",
    sensor: str = WATCHED_SENSOR,
) -> DataFrame:
    """Export the readings as CSV, register an external table and a view over them, and query one sensor's rows.

    The ``readings`` view aliases the event time as ``ts`` and adds ``processed_at``, the time of the query.
    A rerun points the table at the new export only after that export is complete.
    """
    folder = resolve_output_folder(spark, out_dir)
    snapshot = SnapshotTable(folder / "readings_csv", FILE_SCHEMA, "csv", LOSSLESS_CSV)
    commit_id = snapshot.next_commit()
    snapshot.replace(SENSOR_READINGS.read(spark, data_dir), commit_id)

    create_database(spark, database, folder / "database")
    export_dir = snapshot.commit_folder(commit_id)
    table = register_external_table(
        spark,
        database,
        "readings_csv",
        snapshot.schema,
        export_dir,
        "csv",
        LOSSLESS_CSV,
    )
    view = quote_sql_identifier(database, "readings")
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS "
        f"SELECT sensor_id, ts_s AS ts, temperature, current_timestamp() AS processed_at FROM {table}"
    )
    return spark.sql(
        f"SELECT sensor_id, ts, temperature FROM {view} WHERE sensor_id = :sensor",
        {"sensor": sensor},
    )
