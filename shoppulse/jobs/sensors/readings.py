"""Flags, derived fields, totals and ranks for temperature readings. NaN temperatures are treated as null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    collate,
    count,
    expr,
    lit,
    sum_distinct,
    upper,
)

from shoppulse.functions.hashing import register_text_hash
from shoppulse.operators.ranking import rank_all
from shoppulse.sinks.outputs import JobOutput
from shoppulse.sources.logs import SENSOR_READINGS

WATCHED_SENSOR = "sensor_1"
HOT_THRESHOLD = 65.0
KELVIN_OFFSET = 273.15


def nan_as_null(readings: DataFrame) -> DataFrame:
    """Replace NaN temperatures with null, since Spark would otherwise sort them above every number."""
    return readings.withColumn("temperature", expr("nanvl(temperature, NULL)"))


def sensor_condition_flags(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sensor: str = WATCHED_SENSOR,
    hot_above: float = HOT_THRESHOLD,
) -> DataFrame:
    """Flag whether each reading is from ``sensor`` and whether it exceeds ``hot_above``, using SQL null semantics."""
    flags = nan_as_null(SENSOR_READINGS.read(spark, data_dir)).select(
        "seq",
        (col("sensor_id") == sensor).alias("is_target"),
        (col("temperature") > hot_above).alias("is_hot"),
    )
    flags = flags.selectExpr(
        "*",
        "is_target OR is_hot AS target_or_hot",
        "NOT is_hot AS not_hot",
        "is_hot IS FALSE AS surely_not_hot",
    )
    return JobOutput(spark, out_dir).publish("flags", flags)


def sensor_derived_fields(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive each reading's temperature in kelvin, its fourth power, and labels from the sensor id."""
    kelvin = col("temperature") + KELVIN_OFFSET
    fields = nan_as_null(SENSOR_READINGS.read(spark, data_dir)).select(
        "seq",
        kelvin.alias("kelvin"),
        F.pow(kelvin, 4).alias("kelvin_pow4"),
        # The UNICODE collation makes upper-casing independent of the system locale.
        upper(collate("sensor_id", "UNICODE")).cast("string").alias("id_upper"),
        char_length("sensor_id").alias("id_length"),
        expr("sensor_id || '@' || CAST(ts_s AS STRING) AS reading_label"),
    )
    return JobOutput(spark, out_dir).publish("fields", fields)


def sensor_id_hash(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, factor: int = 10
) -> DataFrame:
    """Hash each reading's sensor id with the ``text_hash`` SQL function, which stays registered in the session."""
    register_text_hash(spark)
    hashes = SENSOR_READINGS.read(spark, data_dir).selectExpr(
        "seq", "sensor_id", f"text_hash(sensor_id, {factor:d}) AS id_hash"
    )
    return JobOutput(spark, out_dir).publish("hashes", hashes)


def sensor_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute counts and sums per sensor, for deriving means and detecting failed sensors.

    For a sensor with no temperature values, ``temp_sum`` and ``distinct_sum`` are null and
    ``temp_sum0`` is zero.
    """
    output = JobOutput(spark, out_dir)
    readings = nan_as_null(
        output.require(SENSOR_READINGS.read(spark, data_dir), "sensor_id")
    )
    totals = readings.groupBy("sensor_id").agg(
        count("*").alias("row_cnt"),
        count("temperature").alias("value_cnt"),
        F.sum("temperature").alias("temp_sum"),
        sum_distinct("temperature").alias("distinct_sum"),
    )
    return output.publish(
        "totals", totals.withColumn("temp_sum0", coalesce("temp_sum", lit(0.0)))
    )


def sensor_reading_ranks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank each sensor's readings by temperature. Ties share a rank and get row numbers in arrival order."""
    output = JobOutput(spark, out_dir)
    readings = output.require(
        nan_as_null(SENSOR_READINGS.read(spark, data_dir)), "sensor_id", "temperature"
    )
    return output.publish(
        "ranks", rank_all(readings.drop("ts_s"), ["sensor_id"], "temperature", "seq")
    )
