"""Find superseded commits from earlier runs that are eligible for cleanup."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from shoppulse.locations import Location
from shoppulse.sinks.outputs import JobOutput
from shoppulse.sinks.tables import METADATA_FILE, open_table


def _find_superseded_commits(folder: Location) -> Iterator[Location]:
    child_names = [] if folder.is_file() else folder.names()
    if METADATA_FILE in child_names:
        yield from open_table(folder).superseded()
    else:
        for name in set(child_names) - {"checkpoints"}:
            yield from _find_superseded_commits(folder / name)


def superseded_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the commits that a retention task may delete under ``data_dir``, which is a job's output folder.

    Each table retains its current and previous versions, which an active reader or a replayed batch
    may still need. The library itself never deletes data written by another run.
    """
    paths = sorted(
        (folder.uri(),)
        for folder in _find_superseded_commits(Location(spark, data_dir))
    )
    return JobOutput(spark, out_dir).publish(
        "superseded", spark.createDataFrame(paths, "path string"), "text"
    )
