"""SparkSession creation and configuration helpers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(app_name: str = "shoppulse", *, hive: bool = False) -> SparkSession:
    """Get or create the session shared by batch and streaming jobs.

    The master, memory and partition counts are left to ``spark-submit``. With ``hive``, catalog
    tables are registered in the Hive metastore configured in ``hive-site.xml`` and persist across sessions.
    """
    builder = SparkSession.builder.appName(app_name)
    if hive:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings and catalogs, but its own current database and no temporary views."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if new_session.conf.get(key, None) != value:
            new_session.conf.set(key, value)
    return new_session


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return local-mode defaults: one shuffle partition per core instead of Spark's 200. Empty on a cluster."""
    return (
        {SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session for the duration of the context."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
