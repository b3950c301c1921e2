"""Fault injection for interrupting a job partway through its writes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from shoppulse.locations import Location
from shoppulse.sinks.tables import METADATA_FILE

_commits_left: dict[str, int] = {}
_original_rename_to = Location.rename_to


def unreliable_rename(draft: Location, target: Location) -> None:
    """Inject failures into ``Location.rename_to``, the step that makes a commit visible."""
    for folder, remaining in _commits_left.copy().items():
        if target.path.startswith(folder) and not target.path.endswith(METADATA_FILE):
            if not remaining:
                raise OSError("simulated stop")
            _commits_left[folder] = remaining - 1
    _original_rename_to(draft, target)


@contextmanager
def stopped(folder: str, after_commits: int) -> Iterator[None]:
    """Allow ``after_commits`` commits under ``folder``, then fail the next. The block must raise that error."""
    _commits_left[folder] = after_commits
    try:
        with pytest.raises(Exception, match="simulated stop"):
            yield
    finally:
        del _commits_left[folder]
