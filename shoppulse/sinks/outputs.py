"""Writer for the named outputs of a batch job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from shoppulse.functions.time import MAX_ABS_ARITHMETIC_TIME, MILLIS
from shoppulse.locations import Location
from shoppulse.plans.lineage import materialize
from shoppulse.sinks.tables import SnapshotTable

QUARANTINE = "set_aside"
MISSING_VALUE = "missing_value"
TIME_OUT_OF_RANGE = "time_out_of_range"


class JobOutput:
    """Writes each output of a job as a new snapshot of ``<out_dir>/<name>``.

    Without ``out_dir`` nothing is written and the DataFrames pass through unevaluated, so the same
    function can run as a scheduled job or be composed into a larger query.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None):
        self._folder = None if out_dir is None else Location(spark, out_dir)

    def publish(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` as a new snapshot and return its rows, read back from storage if written as Parquet."""
        if self._folder is None:
            return df
        table = SnapshotTable(
            self._folder / name, df.schema, file_format, partition_by=partition_by
        )
        table.replace(df)
        return table.read().select(*df.columns) if file_format == "parquet" else df

    def share(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for reuse across several outputs. No-op without an output directory."""
        return df if self._folder is None else materialize(df)

    def route(
        self, df: DataFrame, tag_col: str, outputs: Mapping[str, str]
    ) -> DataFrame:
        """Write each row to the output mapped to its ``tag_col`` value, and return all rows."""
        df = self.share(df)
        for tag, name in outputs.items():
            self.publish(name, df.filter(col(tag_col) == tag))
        return df

    def keep(
        self,
        df: DataFrame,
        condition: Column,
        name: str = QUARANTINE,
        reach: int | None = None,
    ) -> DataFrame:
        """Return the rows that satisfy ``condition`` and quarantine the rest with a ``reason`` column.

        If ``reach`` is set, the event time must also be within that many seconds of the epoch.
        """
        is_valid = condition
        if reach is not None:
            time_col, units_per_second = (
                ("ts_s", 1) if "ts_s" in df.columns else ("ts_ms", MILLIS)
            )
            max_abs_time = min(reach * units_per_second, MAX_ABS_ARITHMETIC_TIME)
            is_valid &= col(time_col).between(-max_abs_time, max_abs_time)
        if self._folder is not None:
            reason = when(condition, TIME_OUT_OF_RANGE).otherwise(MISSING_VALUE)
            self.publish(
                name, df.filter(~is_valid.eqNullSafe(True)).withColumn("reason", reason)
            )
        return df.filter(is_valid)

    def require(
        self,
        df: DataFrame,
        *columns: str,
        name: str = QUARANTINE,
        reach: int = MAX_ABS_ARITHMETIC_TIME,
    ) -> DataFrame:
        """Keep rows with no nulls in ``columns``. If an event time column is listed, it must be within ``reach``."""
        all_not_null = expr(
            " AND ".join(f"`{column}` IS NOT NULL" for column in columns)
        )
        return self.keep(
            df, all_not_null, name, reach if {"ts_s", "ts_ms"} & set(columns) else None
        )
