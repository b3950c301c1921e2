"""Helpers for running this package's NumPy code in Spark's Python workers with bounded memory."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

import shoppulse
from shoppulse.locations import get_shared_folder

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20
# Per-row overhead added to each text's size, which bounds the row count of a chunk of short texts.
ROW_BYTES = 512


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on workers and cap the Arrow batch size, unless a limit is already set."""
    _ship_library(spark.sparkContext)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


@cache
def _ship_library(context: SparkContext) -> None:
    """Zip the package and ship it to the executors, unless it was already loaded from a ``--py-files`` archive."""
    root = Path(shoppulse.__file__).parent
    if not root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(root.rglob("*.py")):
            archive.writestr(
                source.relative_to(root.parent).as_posix(), source.read_bytes()
            )
    name = f"shoppulse-{uuid.uuid4().hex}.zip"
    context.addPyFile(
        get_shared_folder(SparkSession.active()).add_file(name, buffer.getvalue()).uri()
    )


def encode_utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(text.cast("binary"), lit(b""))


def iter_chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about ``size`` bytes, exceeded by at most one text."""
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column,
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as a chunked Arrow UDF, passing a list of UTF-8 texts and Arrow arrays for ``extra_cols``."""
    prepare_workers(SparkSession.active())

    def process_batch(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        results = (
            func(texts[chunk].to_pylist(), *(column[chunk] for column in columns))
            for chunk in iter_chunk_slices(texts, size)
        )
        return pa.concat_arrays(list(results))

    return arrow_udf(process_batch, return_type)(encode_utf8(text), *extra_cols)
