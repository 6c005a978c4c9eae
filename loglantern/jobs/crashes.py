"""Extract and store stack traces from raw log lines, and build a crash report from them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loglantern.operators.traces import group_crashes, assemble_stack_traces
from loglantern.sources.store import TableStore

TRACES_TABLE = "traces"


def report_crashes(store: TableStore, lines: DataFrame, year: int) -> DataFrame:
    """Overwrite the ``traces`` table with the stack traces in ``lines``, and return them grouped into crashes."""
    with store.commit() as commit:
        commit.replace(TRACES_TABLE, assemble_stack_traces(lines, year))
    return group_crashes(store.read(TRACES_TABLE))
