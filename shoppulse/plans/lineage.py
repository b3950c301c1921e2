"""Checkpointing, staging and caching helpers that avoid recomputing DataFrames and columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from shoppulse.locations import Location, get_shared_folder

Stage = Callable[[DataFrame], DataFrame]


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, folder: Location | None = None) -> DataFrame:
    """Like ``materialize``, but writes Parquet so the optimiser knows the actual size. Use this in loops.

    A checkpoint keeps the size estimate of its plan. Joins multiply those estimates, so after a dozen
    iterations they have millions of digits, and planning takes far longer than execution.
    """
    location = (
        folder or get_shared_folder(rows.sparkSession)
    ) / f"table-{uuid.uuid4().hex}"
    rows.write.parquet(location.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(location.path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a ``stage`` function whose tables are deleted when the context exits."""
    folder = get_shared_folder(spark) / f"scratch-{uuid.uuid4().hex}"
    try:
        yield partial(stage, folder=folder)
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame, only_if: bool = True) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors for the duration of the context. Lost cache blocks are recomputed."""
    if not only_if or rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but blocks predicate pushdown. Use it for expensive expressions that are filtered on later.

    The optimiser pushes a filter below a projection by inlining the projected expressions, so each
    input line would be reparsed for every predicate. It doesn't do this for a generator's output columns.
    """
    row = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(row)))
