import time

import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from loglantern.jobs.attribute_table import (
    ATTRIBUTES_TABLE,
    read_attribute_keys,
    write_attribute_table,
)
from loglantern.operators.attributes import (
    COLUMN_PREFIX,
    column_names,
    get_most_frequent_keys,
    extract_key_values,
    filter_has_pairs,
    map_to_columns,
    numeric_key_values,
)
from loglantern.operators.parsing import filter_standard_records
from loglantern.sources.store import TableStore
from tests.builders import collect_column, make_contents_df, make_log_lines_df, log_line
from tests.comparison import assert_rows

KEY_VALUE_PATTERN = regex.compile(
    r"([\p{L}\p{N}_]+)\p{White_Space}*[:=]\p{White_Space}*([^\p{White_Space},]+)"
)

CASES = [
    ("focusShift: 190", {"focusShift": "190"}, {"focusShift": 190.0}),
    (
        "on=TRUE, idle = false mode=eco",
        {"on": "TRUE", "idle": "false", "mode": "eco"},
        {"on": 1.0, "idle": 0.0},
    ),
    ("n=1 n=2", {"n": "2"}, {"n": 2.0}),
    ("n=1 n=x", {"n": "x"}, {}),
    (
        "a=-1.5e2 b=10d c=nan d=1e999",
        {"a": "-1.5e2", "b": "10d", "c": "nan", "d": "1e999"},
        {"a": -150.0},
    ),
    ("state: id=5", {"state": "id=5"}, {}),
    ("{id=7}", {"id": "7}"}, {}),
    ("at 12:30", {"12": "30"}, {"12": 30.0}),
    ("when=1709625699739", {"when": "1709625699739"}, {"when": 1709625699739.0}),
    ("no pairs here", {}, {}),
    (None, {}, {}),
]


def make_numeric_attributes_df(spark, contents):
    return numeric_key_values(extract_key_values(make_contents_df(spark, contents)))


def test_extracts_key_value_pairs_and_numeric_values(spark):
    contents, expected_pairs, expected_numeric = zip(*CASES)
    result_df = make_numeric_attributes_df(spark, contents)
    assert collect_column(result_df, "pairs") == list(expected_pairs)
    assert collect_column(result_df, "numeric_pairs") == list(expected_numeric)


@given(
    st.lists(
        st.text("ab1_é𐐀 \t\u3000\n,:==-🔋$\\", max_size=25), min_size=100, max_size=150
    )
)
def test_pairs_match_reference_regex(spark, contents):
    expected = [dict(KEY_VALUE_PATTERN.findall(content)) for content in contents]
    df = make_contents_df(spark, contents)
    assert collect_column(extract_key_values(df), "pairs") == expected
    assert collect_column(filter_has_pairs(df), "line_id") == [
        i for i, pairs in enumerate(expected) if pairs
    ]


def test_very_long_messages_take_linear_time(spark):
    size = 400_000
    contents = [
        "a" * size,
        "a" * size + "-=1",
        "a" + " " * size + "=",
        "=" * size,
        "k=1 j=2 " * (size // 8),
    ]
    start_time = time.monotonic()
    assert collect_column(
        make_numeric_attributes_df(spark, contents), "numeric_pairs"
    ) == [{}, {}, {}, {}, {"j": 2.0, "k": 1.0}]
    assert filter_has_pairs(make_contents_df(spark, contents)).count() == 1
    assert time.monotonic() - start_time < 30


@pytest.mark.parametrize(
    ("keys", "names"),
    [
        (["id", "ID", "Id"], ["id", "id_2", "id_3"]),
        (["ID", "id", "id_2"], ["ID", "id_3", "id_2"]),
        (["größe", "12"], ["größe", "12"]),
    ],
)
def test_keys_that_differ_in_case_get_distinct_columns(keys, names):
    assert column_names(keys) == [COLUMN_PREFIX + name for name in names]


def test_most_frequent_keys_become_columns(spark):
    attributes_df = make_numeric_attributes_df(
        spark, ["z=1 b=2 c=3", "z=4 a=text", "z=5"]
    ).select("line_id", "numeric_pairs")
    assert get_most_frequent_keys(attributes_df) == ["z", "b", "c"]
    wide_df = map_to_columns(attributes_df, max_keys=2, fill=0.0)
    assert wide_df.columns == ["line_id", f"{COLUMN_PREFIX}z", f"{COLUMN_PREFIX}b"]
    assert_rows(wide_df, [(0, 1.0, 2.0), (1, 4.0, 0.0), (2, 5.0, 0.0)])


def test_persisted_keys_preserve_wide_table_schema_for_new_data(spark, tmp_path):
    lines_df = make_log_lines_df(
        spark, map(log_line, ["id=1 ID=2", "id=3", "mode=eco", "no pairs"])
    )
    write_attribute_table(
        TableStore(spark, tmp_path), filter_standard_records(lines_df)
    )
    store = TableStore(spark, tmp_path)
    assert_rows(
        store.read(ATTRIBUTES_TABLE), [(1, 1.0, 2.0), (2, 3.0, None), (3, None, None)]
    )
    new_attributes_df = make_numeric_attributes_df(spark, ["ID=9 new=1"]).select(
        "line_id", "numeric_pairs"
    )
    new_wide_df = map_to_columns(new_attributes_df, keys=read_attribute_keys(store))
    assert new_wide_df.columns == store.read(ATTRIBUTES_TABLE).columns
    assert_rows(new_wide_df, [(0, None, 9.0)])
