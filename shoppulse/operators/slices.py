"""Range partitioning of skewed keys into ordered slices of roughly equal size."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    expr,
    from_json,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from shoppulse.plans.lineage import cached, with_columns_no_pushdown
from shoppulse.session import shuffle_partitions

MIN_SLICE_ROWS_SETTING = "spark.shoppulse.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 32_768
SLICES_PER_TASK = 8
SAMPLES_PER_SLICE = 16

_HASH = "_key_hash"


@dataclass(frozen=True)
class SliceBoundaries:
    """Slice boundaries for skewed keys. They are a literal in the plan, so retried tasks assign the same slices."""

    place: Column
    """A row's sort key: a struct of its key hash and order columns."""
    places: Column
    """The sorted array of sort keys that mark the slices' upper bounds."""
    length: int

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> SliceBoundaries | None:
        """Compute boundaries from one sample of ``df``, or return None if no key would fill two slices.

        A slice is a fraction of a shuffle partition, but no smaller than ``spark.shoppulse.minSliceRows``.
        The number of boundaries therefore scales with the partition count, not the input size.
        """
        spark = df.sparkSession
        min_slice_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
        )
        target_samples = min(SAMPLES_PER_SLICE, min_slice_rows)
        key_hash = xxhash64(*keys)
        sample = df.select(*keys, *order_cols).sample(
            target_samples / min_slice_rows, seed=0
        )
        with cached(sample.select(key_hash.alias(_HASH), *order_cols)) as sample:
            total, max_key_count = (
                sample.groupBy(_HASH)
                .count()
                .agg(F.sum("count"), F.max("count"))
                .first()
            )
            slice_samples = max(
                target_samples,
                math.ceil((total or 0) / (SLICES_PER_TASK * shuffle_partitions(spark))),
            )
            if not max_key_count or max_key_count < 2 * slice_samples:
                return None
            row_no = row_number().over(Window.partitionBy(_HASH).orderBy(*order_cols))
            downsampled = sample.sample(
                target_samples / slice_samples, seed=1
            ).withColumn("_number", row_no)
            boundary_rows = downsampled.filter(col("_number") % target_samples == 0)
            boundaries_json = boundary_rows.agg(
                to_json(collect_list(struct(_HASH, *order_cols)))
            ).first()[0]

        sort_key_type = sample.schema.toNullable()
        boundaries = sort_array(
            from_json(lit(boundaries_json), ArrayType(sort_key_type))
        )
        return cls(
            struct(key_hash, *order_cols).cast(sort_key_type),
            boundaries,
            len(json.loads(boundaries_json)),
        )

    def is_heavy(self, slice_no: Column) -> Column:
        """Return whether a row's key is skewed, i.e. its hash matches either boundary of the row's slice."""
        boundary_hashes = (
            get(self.places, index)[_HASH] for index in (slice_no - 1, slice_no)
        )
        return self.place[_HASH].isin(*boundary_hashes).eqNullSafe(True)

    def has_cut(self, spark: SparkSession, keys: Sequence[str]) -> Column:
        """Like ``is_heavy``, but uses only ``keys``, so Spark can evaluate it before the slice lookup."""
        skewed_hashes = (
            spark.range(1, numPartitions=1)
            .select(array_distinct(self.places[_HASH]))
            .first()[0]
        )
        return xxhash64(*keys).isin(skewed_hashes)

    def with_slice(self, df: DataFrame, slice_col: str) -> DataFrame:
        """Add ``slice_col``, the number of boundaries below each row. All rows of a non-skewed key share one value.

        The binary search is unrolled into one projection per step, which unlike a fold supports codegen.
        """
        search_df = df.withColumns(
            {"_place": self.place, "_cuts": self.places, "_below": lit(0)}
        )
        for bit in reversed(range(self.length.bit_length())):
            probe = f"_below + {1 << bit}"
            step = expr(f"IF(get(_cuts, {probe} - 1) < _place, {probe}, _below)")
            search_df = search_df.withColumn("_below", step)
        # Block pushdown, or the optimiser would inline each step into the next and grow the expression exponentially.
        return with_columns_no_pushdown(search_df, **{slice_col: col("_below")}).drop(
            "_place", "_cuts", "_below"
        )
