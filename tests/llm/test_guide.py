from __future__ import annotations

import re
from pathlib import Path

from shoppulse import llm


def test_operator_example_runs(spark, sample_data, out_dir):
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    example = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)[-1]
    exec(
        example.replace("/data/corpus", str(sample_data / "sf0.001")).replace(
            "/data/out", out_dir
        ),
        {"spark": spark},
    )
