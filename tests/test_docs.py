"""Test that the documentation stays in sync with the code."""

import re
from pathlib import Path

from loglantern.plans.catalog import QUERIES
from tests.builders import generate_learnable_lines

ROOT = Path(__file__).resolve().parents[1]


def test_every_query_is_documented():
    query_docs = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []


def test_readme_python_examples_run(spark, tmp_path, monkeypatch, capsys):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "main.log").write_text(
        "\n".join(generate_learnable_lines(100))
    )
    monkeypatch.setattr("loglantern.session.build_session", lambda: spark)
    examples = re.findall(
        r"```python\n(.*?)```",
        (ROOT / "README.md").read_text(encoding="utf-8"),
        re.DOTALL,
    )
    exec(re.sub(r'"(logs|models)/', rf'"{tmp_path}/\1/', "\n".join(examples)), {})
    assert "predicted" in capsys.readouterr().out
