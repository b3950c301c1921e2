"""Run user-supplied SQL over the logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoppulse.locations import resolve_output_folder
from shoppulse.session import create_isolated_session
from shoppulse.sinks.tables import SnapshotTable, read_table
from shoppulse.sources.catalog import (
    create_database,
    register_external_table,
    quote_sql_identifier,
)
from shoppulse.sources.logs import LOGS

USER_PROFILES_SQL = """
    SELECT user_id, count_if(is_view) AS views, count_if(is_buy) AS buys, count_if(is_click) AS ad_clicks,
           count_if(is_failure) AS failed_logins, min(ts_s) AS first_seen_s, max(ts_s) AS last_seen_s
    FROM (
        SELECT user_id, ts_s, behavior = 'pv', behavior = 'buy', false, false FROM user_behavior
        UNION ALL SELECT user_id, ts_s, false, false, true, false FROM ad_click_log
        UNION ALL SELECT user_id, ts_s, false, false, false, event_type = 'fail' FROM login_log
    ) AS events (user_id, ts_s, is_view, is_buy, is_click, is_failure)
    WHERE user_id IS NOT NULL GROUP BY user_id
"""


def catalog_log_sql(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    statement: str = USER_PROFILES_SQL,
    logs: Sequence[str] = ("user_behavior", "ad_click_log", "login_log"),
    catalog: str = "spark_catalog",
    database: str = "sdata",
    result_table: str = "test.user_profiles",
) -> DataFrame:
    """Run a SQL statement over the logs and save the result as a catalog table. The default builds user profiles.

    The ``logs`` are registered as external tables in ``database`` of ``catalog``, so the statement can use
    their unqualified names. Missing databases are created. The query is isolated from the caller's current
    database and temporary views. A later run repoints ``result_table`` only after its result is fully written.
    """
    session = create_isolated_session(spark)
    folder = resolve_output_folder(session, out_dir)
    result_database, _, result_name = result_table.rpartition(".")
    session.catalog.setCurrentCatalog(catalog)
    for name in {database, result_database or database}:
        create_database(session, name, folder / "databases" / name)
    session.catalog.setCurrentDatabase(quote_sql_identifier(database))
    for log in (LOGS[name] for name in logs):
        register_external_table(
            session,
            database,
            log.name,
            StructType.fromDDL(log.schema),
            log.location(session, data_dir),
        )

    result = session.sql(statement)
    snapshot = SnapshotTable(folder / "result", result.schema)
    version = snapshot.next_commit()
    snapshot.replace(result, version)
    qualified_name = register_external_table(
        session,
        result_database or database,
        result_name,
        snapshot.schema,
        snapshot.commit_folder(version),
    )
    spark.catalog.refreshTable(f"{quote_sql_identifier(catalog)}.{qualified_name}")
    return read_table(spark, snapshot.folder.path)
