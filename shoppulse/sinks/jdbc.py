"""JDBC sink that upserts rows into a relational database table."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

MAX_CONNECTIONS = 16


def connection_properties(
    driver: str | None, user: str | None, password_env_var: str | None
) -> dict[str, str]:
    """Build JDBC connection properties, omitting any that are not set.

    The password is read from the named environment variable to keep it off the command line.
    """
    password = password_env_var and os.environ[password_env_var]
    properties = {"driver": driver, "user": user, "password": password}
    return {name: value for name, value in properties.items() if value is not None}


@dataclass(frozen=True)
class JdbcTable:
    """A MySQL or PostgreSQL table with a primary key. The JDBC driver jar must be on Spark's classpath."""

    url: str
    name: str
    columns: Mapping[str, str]
    """Mapping of column name to SQL type."""
    keys: Sequence[str]
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, creating the table if it does not exist. This operation is idempotent.

        Executors write to a staging table in parallel, then a single statement merges it atomically.
        The staging table has no primary key because retried tasks can insert duplicate rows.
        """
        spark = df.sparkSession
        staging_table = f"{self.name}_{uuid4().hex[:12]}"
        self._execute(
            spark,
            self.create_statement(self.name),
            self.create_statement(staging_table, keyed=False),
        )
        try:
            writer = df.select(*self.columns).write.option(
                "numPartitions", MAX_CONNECTIONS
            )
            writer.jdbc(
                self.url, staging_table, mode="append", properties=dict(self.properties)
            )
            self._execute(spark, self.upsert_statement(staging_table))
        finally:
            self._execute(spark, f"DROP TABLE {staging_table}")

    def create_statement(self, table_name: str, keyed: bool = True) -> str:
        column_defs = ", ".join(
            f"{column} {sql_type} NOT NULL" for column, sql_type in self.columns.items()
        )
        primary_key = f", PRIMARY KEY ({', '.join(self.keys)})" if keyed else ""
        # MySQL's default collation is case- and accent-insensitive, so distinct keys would collide.
        collation = " COLLATE utf8mb4_0900_bin" if self._is_mysql else ""
        return f"CREATE TABLE IF NOT EXISTS {table_name} ({column_defs}{primary_key}){collation}"

    def upsert_statement(self, staging_table: str) -> str:
        cols = ", ".join(self.columns)
        value_cols = [name for name in self.columns if name not in self.keys]
        insert = f"INSERT INTO {self.name} ({cols}) SELECT {cols} FROM (SELECT DISTINCT * FROM {staging_table}) staged"
        if self._is_mysql:
            return f"{insert} ON DUPLICATE KEY UPDATE " + ", ".join(
                f"{name} = staged.{name}" for name in value_cols
            )
        assignments = ", ".join(f"{name} = excluded.{name}" for name in value_cols)
        return (
            f"{insert} ON CONFLICT ({', '.join(self.keys)}) DO UPDATE SET {assignments}"
        )

    @property
    def _is_mysql(self) -> bool:
        return self.url.startswith("jdbc:mysql:")

    def _execute(self, spark: SparkSession, *statements: str) -> None:
        jvm = spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            if name == "driver":
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                    value
                )
            else:
                properties.setProperty(name, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            for statement in statements:
                connection.createStatement().execute(statement)
