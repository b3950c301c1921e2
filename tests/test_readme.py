from __future__ import annotations

import re
from pathlib import Path

from shoppulse.jobs.registry import JOBS

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_python_examples_run(spark, odd_data, out_dir):
    examples = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    assert examples
    for example in examples:
        exec(
            example.replace("/data/logs", odd_data).replace("/data/out", out_dir),
            {"spark": spark},
        )


def test_every_job_is_listed():
    assert [name for name in JOBS if f"| `{name}` |" not in README] == []
