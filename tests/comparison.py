"""Helpers for comparing results with expected rows and SQL definitions."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shoppulse.jobs.registry import get_sql_definition


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each log in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "**" / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}', hive_partitioning = false)"
        )
    return connection


def _normalize_type(dtype: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(dtype):
        return pa.timestamp("us")
    if pa.types.is_list(dtype):
        return pa.list_(dtype.value_type)
    return (
        pa.string()
        if pa.types.is_large_string(dtype) or pa.types.is_string_view(dtype)
        else dtype
    )


def _sort_table(table: pa.Table) -> pa.Table:
    normalized = table.cast(
        pa.schema([(field.name, _normalize_type(field.type)) for field in table.schema])
    )
    sortable_fields = [
        field for field in normalized.schema if not pa.types.is_list(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return normalized.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. Doubles use a tolerance, as summation order can vary."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nshould be\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows should be {expected.num_rows}"
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        ):
            assert _values_match(
                *pair
            ), f"{actual.take([index]).to_pylist()} should be {expected.take([index]).to_pylist()}"


def assert_matches_sql_definition(
    job_name: str, result_df: DataFrame, data_dir: Path | str
) -> None:
    with connect(data_dir) as connection:
        assert_same_rows(
            result_df.toArrow(),
            connection.sql(get_sql_definition(job_name)).to_arrow_table(),
        )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def query(data_dir: Path | str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()
