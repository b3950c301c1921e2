"""Capture query plans as text."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_plan_text(df: DataFrame, mode: str = "extended") -> str:
    """Return the output of ``df.explain(mode)``: by default the parsed, analysed, optimised and physical plans."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()
