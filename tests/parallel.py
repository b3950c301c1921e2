"""Running the jobs of many parametrised tests at once, since one small job leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_checks_in_parallel(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run ``check`` for the ``name`` of every selected test that uses the requesting fixture."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in names}
