"""Helpers for reading corpus tables and preparing their labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third holdout excluded from classifier training. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~held_out())


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``doc_id``, dropping nulls, other values and ids with conflicting labels."""
    valid_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    label_bounds = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_bounds.filter("label = highest").drop("highest")
