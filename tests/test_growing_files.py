"""Tests for incremental ingestion of log files that are appended to, end in a partial line, or are rotated."""

import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    split_part,
    substring_index,
    url_decode,
)

from loglantern.jobs import ingest, uploads
from loglantern.jobs.growing_files import read_file_lines, load_file_snapshots
from loglantern.operators.lookup import BROADCAST_CONFIG_KEY, Lookup
from loglantern.session import create_small_df
from loglantern.sources.store import TableStore
from loglantern.sources.text_files import read_log_text
from tests.builders import YEAR, at, log_line
from tests.comparison import assert_rows
from tests.faults import stop_before_commit

SCHEMA = "file_path string, version long, uploaded_at timestamp, line_no long, raw_line string"
FILE_SNAPSHOTS = [["a", "b"], ["a", "bc"], ["a", "bc"], ["a", "bcd", "", ""]]
FILE_SNAPSHOTS += [["a", "bcd"], ["A", "bcd", "e"], ["A", "bcd", "x"]]
# Each row is (generation, position, text, index of the first snapshot containing that position).
EXPECTED_STORED_ROWS = [
    *[(1, 1, "a", 0), (1, 2, "bcd", 0), (1, 3, "", 3), (1, 4, "", 3)],
    *[(2, 1, "a", 4), (2, 2, "bcd", 4)],
    *[(3, 1, "A", 5), (3, 2, "bcd", 5), (3, 3, "e", 5)],
    *[(4, 1, "A", 6), (4, 2, "bcd", 6), (4, 3, "x", 6)],
]


@pytest.mark.parametrize(
    "runs",
    [[range(7)], [[0, 1], [1, 2, 3], [0, 4, 5, 6]]],
    ids=["at once", "with replays"],
)
def test_snapshot_load_is_independent_of_batching_and_replays(spark, tmp_path, runs):
    rows = [
        ("log", n, at(hours=n), *line)
        for n, snapshot in enumerate(FILE_SNAPSHOTS)
        for line in enumerate(snapshot, 1)
    ]
    lines = create_small_df(spark, rows, SCHEMA)
    for versions in runs:
        load_file_snapshots(
            TableStore(spark, tmp_path), lines.filter(col("version").isin(*versions))
        )
    assert_rows(
        read_file_lines(TableStore(spark, tmp_path)),
        [("log", *line[:3], at(hours=line[3])) for line in EXPECTED_STORED_ROWS],
    )


@pytest.fixture
def shuffled_lines(configure, monkeypatch):
    """Disable lookup broadcasts and record the input and output DataFrames of each lookup join on log lines."""
    joins, original_attach = [], Lookup.attach

    def attach_spy(lookup, rows, how="left"):
        joined = original_attach(lookup, rows, how)
        if "raw_line" in rows.columns:
            joins.append((rows, joined))
        return joined

    configure(BROADCAST_CONFIG_KEY, "0")
    monkeypatch.setattr(Lookup, "attach", attach_spy)
    return joins


def test_lines_are_rejoined_only_for_snapshot_comparison(
    spark, tmp_path, shuffled_lines
):
    rows = [
        ("log", n, at(hours=n), *line)
        for n, snapshot in enumerate(FILE_SNAPSHOTS[2:4])
        for line in enumerate(snapshot, 1)
    ]
    rows += [("new", 0, at(), line_no, "x") for line_no in range(1, 21)]
    load_file_snapshots(
        store := TableStore(spark, tmp_path), create_small_df(spark, rows, SCHEMA)
    )
    assert sum(joined.count() for _, joined in shuffled_lines) == len(rows) + len(
        FILE_SNAPSHOTS[3]
    )
    expected = [
        (1, *line)
        for snapshot in (FILE_SNAPSHOTS[3], ["x"] * 20)
        for line in enumerate(snapshot, 1)
    ]
    assert_rows(
        read_file_lines(store).select("generation", "position", "raw_line"), expected
    )


def test_line_numbering_does_not_shuffle_file_paths(spark, tmp_path, shuffled_lines):
    for name in ("a.log", "b.log"):
        (tmp_path / name).write_text(f"{name}\nend\n")
    lines = read_log_text(spark, tmp_path).select(
        substring_index("file_path", "/", -1), "line_no", "raw_line"
    )
    assert_rows(
        lines,
        [
            (name, *line)
            for name in ("a.log", "b.log")
            for line in enumerate([name, "end"], 1)
        ],
    )
    assert ["file_path" in rows.columns for rows, _ in shuffled_lines] == [False]


@pytest.fixture
def changing_logs(tmp_path):
    """Write the initial snapshots of three log files and return a function that writes their next snapshots."""

    def write_logs(text_by_folder):
        for name, text in text_by_folder.items():
            (tmp_path / "logs" / name).mkdir(parents=True, exist_ok=True)
            (tmp_path / "logs" / name / "main.log").write_text(text)

    line1 = log_line("one")
    line2 = log_line("two of them")
    line3 = log_line("three", "E", when=at(days=1))
    write_logs(
        {
            "grows": f"{line1}\n{line2[:-5]}",
            "cut early": line3[:12],
            "rotates": f"{line1}\n{line1}\n",
        }
    )
    return lambda: write_logs(
        {
            "grows": f"{line1}\n{line2}\n{line3}\n",
            "cut early": line3,
            "rotates": f"{line2}\njunk\n{line1}",
        }
    )


def test_ingest_handles_appends_partial_lines_and_rotation(
    spark, tmp_path, changing_logs
):
    def run_ingest():
        ingest.ingest_log_files(
            store := TableStore(spark, tmp_path / "store"), tmp_path / "logs", YEAR
        )
        return store

    run_ingest()
    changing_logs()
    with stop_before_commit():
        run_ingest()
    store = run_ingest()
    folder = url_decode(split_part("file_path", lit("/"), lit(-2)))
    appended = [
        ("grows", 1, "one"),
        ("grows", 2, "two of them"),
        ("grows", 3, "three"),
        ("cut early", 1, "three"),
    ]
    rotated = [
        ("rotates", 1, "one"),
        ("rotates", 2, "one"),
        ("rotates", 1, "two of them"),
        ("rotates", 3, "one"),
    ]
    assert_rows(
        store.read(ingest.RECORDS).select(folder, "line_no", "content"),
        appended + rotated,
    )
    assert_rows(
        store.read(ingest.RECORDS).select(
            count_distinct("file_id"), count_distinct("line_id")
        ),
        [(4, 8)],
    )
    assert_rows(store.read(ingest.QUARANTINE).select("raw_line"), [("junk",)])
    assert_rows(
        store.read(ingest.ACCOUNTS).groupBy("status").sum("line_count"),
        [("loaded", 8), ("unparsed", 1)],
    )


def test_hourly_counts_handle_appends_partial_lines_and_rotation(
    spark, tmp_path, changing_logs
):
    store = TableStore(spark, tmp_path / "store")
    uploads.refresh_from_log_files(store, tmp_path / "logs", YEAR)
    changing_logs()
    uploads.refresh_from_log_files(store, tmp_path / "logs", YEAR)
    assert_rows(
        store.read(uploads.HOURLY_SPIKES).drop("anomaly"),
        [(at(), "I", 6), (at(days=1), "E", 2)],
    )
