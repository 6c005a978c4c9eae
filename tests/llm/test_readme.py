"""Test that the package README stays in sync with the code."""

import importlib
import re
from pathlib import Path

from loglantern import llm

README = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")


def test_documented_operators_exist():
    operators = re.findall(r"`([a-z_]+)\.([a-z_]{8,})`", README)
    assert len(operators) >= 10
    assert all(
        hasattr(importlib.import_module(f"{llm.__name__}.{module}"), name)
        for module, name in operators
    )


def test_readme_example_runs(spark, small_dir, tmp_path):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    exec(
        example.replace('"corpus/', f'"{small_dir}/').replace('"out/', f'"{tmp_path}/'),
        {"spark": spark},
    )
    mixed_df = spark.read.parquet(str(tmp_path / "mixed"))
    assert (
        mixed_df.count()
        == mixed_df.filter("source = 'src0' OR lang IN ('de', 'fr')").count()
        > 0
    )
