"""Schemas and readers for the shop's source logs.

Each log is stored in the data folder as ``<name>.parquet``, either a single file or a folder. ``seq``
is a unique sequence number in arrival order; ``ts_s`` and ``ts_ms`` are event times in epoch
seconds and milliseconds. Schemas are never inferred from the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shoppulse.locations import Location


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that accepts files of any age. By default Spark skips files a week behind the newest."""
    reader = spark.readStream.option("maxFileAge", "100000d")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


@dataclass(frozen=True)
class Log:
    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(",")]

    def location(self, spark: SparkSession, data_dir: str) -> Location:
        return Location(spark, data_dir) / f"{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return (
            spark.read.schema(self.schema)
            .parquet(self.location(spark, data_dir).path)
            .selectExpr(*self.columns)
        )

    def read_stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the log's files, oldest first. By default, all available files form one micro-batch."""
        reader = create_file_stream_reader(spark, files_per_batch).schema(self.schema)
        location = self.location(spark, data_dir)
        if location.is_file():
            # The file source only accepts directories and globs, so match a single file with a glob.
            location = Location(spark, data_dir) / f"{{{self.name}.parquet}}"
        return reader.parquet(location.path).selectExpr(*self.columns)


USER_BEHAVIOR = Log(
    "user_behavior",
    "seq bigint, user_id bigint, item_id bigint, category_id bigint, behavior string, ts_s bigint",
)
AD_CLICKS = Log(
    "ad_click_log",
    "seq bigint, user_id bigint, ad_id bigint, province string, city string, ts_s bigint",
)
LOGINS = Log(
    "login_log", "seq bigint, user_id bigint, ip string, event_type string, ts_s bigint"
)
ORDERS = Log(
    "order_log",
    "seq bigint, order_id bigint, event_type string, tx_id string, ts_s bigint",
)
RECEIPTS = Log(
    "receipt_log", "seq bigint, tx_id string, pay_channel string, ts_s bigint"
)
MARKETING = Log(
    "marketing_log", "user_id bigint, behavior string, channel string, ts_ms bigint"
)
SENSOR_READINGS = Log(
    "sensor_readings", "seq bigint, sensor_id string, ts_s bigint, temperature double"
)
SENSOR_TOPIC = Log(
    "sensor_topic",
    "msg_offset bigint, shard int, msg_key string, payload string, appended_at timestamp",
)
ACCESS_LOG = Log("access_log", "seq bigint, line string")
TEXT_LINES = Log("text_lines", "seq bigint, line string")
KEY_TIME_LINES = Log("key_time_lines", "seq bigint, line string")
CSV_LANDING = Log(
    "csv_landing", "file_name string, line_no bigint, feed string, line string"
)

LOGS = {
    log.name: log
    for log in (
        USER_BEHAVIOR,
        AD_CLICKS,
        LOGINS,
        ORDERS,
        RECEIPTS,
        MARKETING,
        SENSOR_READINGS,
        SENSOR_TOPIC,
        ACCESS_LOG,
        TEXT_LINES,
        KEY_TIME_LINES,
        CSV_LANDING,
    )
}
