"""Run user-supplied SQL as a streaming query over a topic's sensor readings."""

from __future__ import annotations

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shoppulse.jobs.topics.readings import start_readings_query
from shoppulse.sinks.tables import AppendTable, SnapshotTable, Table
from shoppulse.sources.logs import create_file_stream_reader
from shoppulse.streaming.job import DEFAULT_OPTIONS, StreamJob, StreamOptions

MOSTLY_HOT_SENSORS_SQL = """
    SELECT id AS sensor_id, count(*) AS reading_cnt, count_if(temperature > 65) AS hot_cnt,
           max(temperature) AS max_temperature, max(timestamp) AS last_ts_s
    FROM readings GROUP BY id HAVING 2 * hot_cnt > reading_cnt
"""


def _start_sink(job: StreamJob, result: DataFrame) -> Table:
    """Write ``result`` in append mode if Spark supports it, otherwise in complete mode, and return the sink table."""
    append_table, snapshot_table = (
        cls(job.folder / "result", result.schema)
        for cls in (AppendTable, SnapshotTable)
    )
    start_query = partial(job.start, result, part="statement", cache=True)
    try:
        start_query(lambda batch: append_table.append(batch.rows, batch.number))
        return append_table
    except AnalysisException as exc:
        if exc.getCondition() != "STREAMING_OUTPUT_MODE.UNSUPPORTED_OPERATION":
            raise
    start_query(
        lambda batch: snapshot_table.replace(batch.rows, batch.number),
        output_mode="complete",
    )
    return snapshot_table


def stream_topic_sql(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    statement: str = MOSTLY_HOT_SENSORS_SQL,
    table: str = "readings",
) -> DataFrame:
    """Run a streaming SQL statement over the topic. The default finds sensors with mostly hot readings.

    Valid, deduplicated messages are exposed as the view ``table`` (id, timestamp, temperature). Any statement
    supported by Structured Streaming is allowed. Non-aggregating queries append to the output ``result``.
    Aggregations are updated from state and overwrite the previous snapshot, so rows can drop out of the result.
    """
    job = StreamJob(spark, "topic_sql", data_dir, out_dir, options)
    staging = AppendTable(
        job.folder / "readings", "id string, timestamp bigint, temperature double"
    )
    staging.create()
    staged_stream = (
        create_file_stream_reader(spark, None)
        .schema(staging.schema)
        .parquet(staging.folder.path, recursiveFileLookup=True)
    )
    staged_stream.createTempView(table)
    try:
        result = spark.sql(statement)
    finally:
        spark.catalog.dropTempView(table)

    def write_batch(readings: DataFrame, batch_id: int) -> None:
        staging.append(
            readings.withColumnsRenamed({"sensor_id": "id", "ts_s": "timestamp"}),
            batch_id,
        )

    start_readings_query(job, write_batch)
    if not options.interval:
        job.wait()
    sink = _start_sink(job, result)
    job.wait()
    return sink.read()
