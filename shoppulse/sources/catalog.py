"""Register data folders as external tables in the Spark session catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from shoppulse.locations import Location

# Headerless CSV options for a lossless round trip: no trimming, and nulls stay distinct from empty strings.
LOSSLESS_CSV = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "true",
    "escape": '"',
    "nullValue": "\\N",
    "multiLine": "true",
}


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_sql_identifier(*parts: str) -> str:
    """Build a qualified identifier with each part quoted in backticks."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def create_database(spark: SparkSession, database: str, folder: Location) -> None:
    """Create the database in ``folder`` if it does not already exist in the catalog."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_sql_identifier(database)} LOCATION {quote_sql_string(folder.uri())}"
    )


def register_external_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: StructType,
    folder: Location,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> str:
    """Create an external table over ``folder``, or update its location if it exists. Return the qualified name."""
    name = quote_sql_identifier(database, table)
    location = quote_sql_string(folder.uri())
    if not spark.catalog.tableExists(name):
        options_sql = ", ".join(
            f"{key} {quote_sql_string(value)}" for key, value in (options or {}).items()
        )
        source = (
            f"{file_format} OPTIONS ({options_sql})" if options_sql else file_format
        )
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING {source} LOCATION {location}"
        )
    elif [
        (column.name, column.dataType) for column in spark.catalog.listColumns(name)
    ] == _get_column_types(schema):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
    else:
        raise ValueError(f"the catalog already has a table {name} with other columns")
    return name


def _get_column_types(schema: StructType) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in schema]
