"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from pathlib import Path

from pyspark.sql import DataFrame

from shoppulse import jobs

Job = Callable[..., DataFrame]


def _find_jobs() -> Iterator[tuple[str, Job]]:
    """Discover public functions in the job packages whose first parameters are ``spark, data_dir, out_dir``."""
    for module_info in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        if module_info.name != __name__:
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(function).parameters)
                if parameters[:3] == [
                    "spark",
                    "data_dir",
                    "out_dir",
                ] and not name.startswith("_"):
                    yield name, function


JOBS: dict[str, Job] = dict(_find_jobs())


def is_streaming(job: Job) -> bool:
    """Return whether the job accepts ``StreamOptions``."""
    return "options" in inspect.signature(job).parameters


def get_sql_definition(name: str) -> str | None:
    """Return the DuckDB query over the logs that is equivalent to the job with default parameters, if one exists.

    A streaming job with the same final result as its batch counterpart reuses the batch job's SQL.
    """
    folder = Path(inspect.getfile(JOBS[name])).parent
    for stem in (name, name.removeprefix("stream_")):
        if (folder / f"{stem}.sql").exists():
            return (folder / f"{stem}.sql").read_text(encoding="utf-8")
    return None
