"""Test per-thread stack trace assembly across interleaved threads and block boundaries. All traces are synthetic."""

import pytest

from loglantern.operators.traces import group_crashes, assemble_stack_traces
from tests.builders import YEAR, at, make_log_line_rows, log_line, table
from tests.comparison import assert_rows

LINES = [
    log_line("at Orphan.call(O.java:1)"),
    log_line("Oops: first: detail", "F"),
    log_line("at A.top(A.java:1)", "E"),
    log_line("Another component", component="Net"),
    log_line("at Padded.pid(P.java:1)").replace(" 412", "0412"),
    "junk",
    log_line("at A.below(A.java:2)"),
    log_line("at no call"),
    log_line("Oops", when=at(hours=1)),
    log_line("at A.top(A.java:9)"),
]


@pytest.mark.parametrize("lines_per_block", [2, 100])
def test_assembles_stack_traces_and_groups_crashes(spark, lines_per_block):
    rows = [
        *make_log_line_rows(LINES),
        *make_log_line_rows([log_line("at Other.upload(U.java:1)")], 2, 20),
    ]
    traces_df = assemble_stack_traces(
        table(spark, "log_lines", rows), YEAR, lines_per_block
    )
    assert_rows(
        traces_df.select("line_id", "sites"),
        [(2, ["A.top", "A.below"]), (9, ["A.top"])],
    )
    assert_rows(
        group_crashes(traces_df),
        [("Oops", "A.top", 2, 3, 1, at(), at(hours=1), 2, ["A.top", "A.below"])],
    )
