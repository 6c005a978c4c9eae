import re
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loglantern.operators.parsing import (
    FIELDS,
    LOG_FORMAT,
    WIDE_LOG_FORMAT,
    with_calendar_parts,
    filter_levels,
    parse_log_lines,
    parse_timestamp,
    triage_lines,
    union_logs,
)
from tests.awkward_tables import MALFORMED_LINES
from tests.builders import YEAR, collect_column, make_log_lines_df, log_line
from tests.comparison import assert_rows

UNMATCHED_FIELDS = ("", "", None, None, "", "", "")


def parse_fields(spark, lines, **options):
    parsed = parse_log_lines(make_log_lines_df(spark, lines), **options).orderBy(
        "line_id"
    )
    return [tuple(row) for row in parsed.select(*FIELDS).collect()]


def test_parses_line_into_seven_fields(spark):
    lines = [
        "2024-04-09 08:15:30.250  412  977 E Net_Monitor: dial: refused ",
        "no header",
        None,
    ]
    assert parse_fields(spark, lines) == [
        ("04-09", "08:15:30.250", 412, 977, "E", "Net_Monitor", "dial: refused "),
        UNMATCHED_FIELDS,
        (None,) * 7,
    ]


def test_id_overflowing_int32_is_null(spark):
    ((_, _, pid, tid, *_),) = parse_fields(
        spark, ["04-09 08:15:30.250 2147483648 2147483647 I Clock: tick"]
    )
    assert (pid, tid) == (None, 2147483647)


def test_wide_format_parses_dotted_and_padded_tags(spark):
    lines = [log_line(component="net.sync"), log_line(component="vold   ")]
    assert parse_fields(spark, lines) == [UNMATCHED_FIELDS] * 2
    assert [row[5] for row in parse_fields(spark, lines, pattern=WIDE_LOG_FORMAT)] == [
        "net.sync",
        "vold",
    ]


fragments = st.sampled_from(
    [*filter(None, MALFORMED_LINES), " ", "\n", "\r", "\u2028", "$1", "\\", ":"]
)


@given(st.lists(st.lists(fragments, max_size=4).map("".join), min_size=40, max_size=80))
def test_single_match_parser_agrees_with_python_regex_search(spark, lines):
    pattern = re.compile(
        LOG_FORMAT.replace("(.*)", "([^\n\r\x85\u2028\u2029]*)"), re.ASCII
    )

    def get_expected_fields(line):
        if not (match := pattern.search(line)):
            return UNMATCHED_FIELDS
        ids = [
            int(digits) if int(digits) < 2**31 else None for digits in match.group(3, 4)
        ]
        return (*match.group(1, 2), *ids, *match.group(5, 6, 7))

    assert parse_fields(spark, lines) == [get_expected_fields(line) for line in lines]


def test_level_filter_is_configurable(spark):
    parsed = parse_log_lines(
        make_log_lines_df(spark, [log_line(level=level) for level in "DdFW"])
    )
    assert collect_column(filter_levels(parsed), "level") == ["D", "W"]
    assert collect_column(filter_levels(parsed, ["F"]), "level") == ["F"]


def test_leap_day_parses_only_in_leap_years(spark):
    parsed = parse_log_lines(
        make_log_lines_df(spark, ["02-29 23:59:07.250 1 1 I Clock: leap"])
    )
    columns = ["datetime", "minute", "day", "month"]
    leap_year_df = with_calendar_parts(parse_timestamp(parsed, 2024)).select(*columns)
    assert_rows(leap_year_df, [(datetime(2024, 2, 29, 23, 59, 7, 250_000), 59, 29, 2)])
    assert_rows(
        with_calendar_parts(parse_timestamp(parsed, 2023)).select(*columns),
        [(None,) * 4],
    )


def test_triage_assigns_first_matching_status(spark):
    lines = [
        None,
        "",
        " ",
        "02-30 10:00:00.000 1 1 F A: b",
        "02-30 10:00:00.000 1 1 I A: b",
        log_line(),
    ]
    statuses = collect_column(
        triage_lines(make_log_lines_df(spark, lines), YEAR), "status"
    )
    assert statuses == [
        "blank",
        "blank",
        "unparsed",
        "other_level",
        "bad_time",
        "loaded",
    ]


def test_union_preserves_duplicates_and_requires_at_least_one_input(spark):
    lines = make_log_lines_df(spark, ["a", "a"])
    assert union_logs(lines).count() == 2
    assert union_logs(lines, lines, lines).count() == 6
    with pytest.raises(ValueError, match="at least one"):
        union_logs()
