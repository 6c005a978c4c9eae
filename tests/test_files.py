import csv
import gzip
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    spark_partition_id,
    substring_index,
    url_decode,
)

from loglantern.jobs.ingest import QUARANTINE, RECORDS, ingest_csv_files
from loglantern.operators.csv_lines import parse_csv_lines
from loglantern.session import build_session
from loglantern.sources.csv_files import read_csv, read_csv_strict
from loglantern.sources.filesystem import Folder
from loglantern.sources.store import TableStore
from loglantern.sources.text_files import (
    read_log_text,
    scan_log_text,
    write_text_files,
    extract_key_from_path,
)
from tests.builders import make_log_line_rows, make_log_lines_df, table
from tests.comparison import assert_rows, collect_sorted_rows


def test_reads_multiple_files_into_one_dataframe(spark, tmp_path):
    (tmp_path / "nested").mkdir()
    (tmp_path / "bug report.log").write_bytes(b"one\r\n\r\none\r\n")
    (tmp_path / "nested" / "old.log.gz").write_bytes(
        gzip.compress("zwei größer".encode())
    )
    lines = read_log_text(spark, [tmp_path / "bug report.log", tmp_path / "nested"])
    result = lines.select(url_decode(substring_index("file_path", "/", -1)), "raw_line")
    assert_rows(
        result,
        [
            *[("bug report.log", line) for line in ("one", "", "one")],
            ("old.log.gz", "zwei größer"),
        ],
    )
    assert lines.select("file_id").distinct().count() == 2


def test_line_numbers_and_unique_ids_are_stable_across_split_sizes(
    spark, tmp_path, configure
):
    texts = ["same", "same", *map(str, range(200))]
    for folder in ("a", "b"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "main.log").write_text("\n".join(texts))
    baseline_df = read_log_text(spark, tmp_path)
    assert_rows(baseline_df.select("line_no", "raw_line"), [*enumerate(texts, 1)] * 2)
    assert baseline_df.select("line_id").distinct().count() == 2 * len(texts)
    configure("spark.sql.files.maxPartitionBytes", "90")
    assert_rows(read_log_text(spark, tmp_path), collect_sorted_rows(baseline_df))


def test_reads_text_in_session_reused_with_different_settings(spark, tmp_path):
    (tmp_path / "main.log").write_text("one\n")
    timezone_key = "spark.sql.session.timeZone"
    reused_session = build_session(
        settings={
            "spark.executor.memory": "3g",
            timezone_key: spark.conf.get(timezone_key),
        }
    )
    assert_rows(scan_log_text(reused_session, tmp_path).select("raw_line"), [("one",)])


def test_read_log_text_rejects_empty_path_list(spark):
    with pytest.raises(ValueError, match="At least one"):
        read_log_text(spark, [])


def test_single_and_multipart_files_use_same_layout_and_one_file_id_each(
    spark, tmp_path
):
    rows = [
        *make_log_line_rows(["a", None, "\ufeffc\r\nd", "e", "f"], file_id=7),
        *make_log_line_rows(["z"], file_id=-2),
    ]
    write_text_files(
        table(spark, "log_lines", rows[::-1]),
        str(tmp_path / "out"),
        "file_id",
        "head",
        lines_per_part=3,
    )
    partition_dirs = sorted(
        path.parts[-3:-1] for path in Path(tmp_path).glob("out/*/*/*/part-*")
    )
    assert partition_dirs == [
        ("file=-2", "text_part=0"),
        ("file=7", "text_part=0"),
        ("file=7", "text_part=1"),
    ]
    lines = read_log_text(spark, tmp_path / "out")
    lines_by_file = {7: ["head", "a", "", "\ufeffc  d", "e", "f"], -2: ["head", "z"]}
    expected = [
        (key, *line)
        for key, file_lines in lines_by_file.items()
        for line in enumerate(file_lines, 1)
    ]
    assert_rows(
        lines.select(extract_key_from_path(col("file_path")), "line_no", "raw_line"),
        expected,
    )
    assert lines.select("file_id").distinct().count() == 2


def test_small_files_are_written_without_sidecars_and_read_in_few_partitions(
    spark, tmp_path, configure
):
    lines = spark.range(400).selectExpr(
        "id AS file_id", "1 AS line_no", "'short' AS raw_line"
    )
    write_text_files(lines, str(tmp_path / "out"), "file_id")
    assert sum(path.is_file() for path in tmp_path.rglob("*")) == 400
    original_conf = spark.conf.getAll
    scanned_df = scan_log_text(spark, tmp_path / "out")
    assert scanned_df.count() == 400 and scanned_df.rdd.getNumPartitions() <= 5
    assert scanned_df.sparkSession is spark and spark.conf.getAll == original_conf
    configure("spark.sql.files.openCostInBytes", "4m")
    assert scan_log_text(spark, tmp_path / "out").rdd.getNumPartitions() == 13


@pytest.mark.parametrize("line_end", [None, "\x1e"])
def test_output_is_identical_on_mounted_and_remote_storage(
    spark, tmp_path, configure, monkeypatch, line_end
):
    def write_and_read_parts(name):
        write_text_files(
            lines, str(tmp_path / name), "file_id", "head", line_end, lines_per_part=6
        )
        part_files = (tmp_path / name).rglob("part-*")
        return {
            path.parent.relative_to(tmp_path / name): path.read_bytes()
            for path in part_files
        }

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    texts = ["a", None, "", "größe\r\n🔋", "b\x1e", "\ufeffc", "\ufeffd"]
    lines = table(
        spark,
        "log_lines",
        [
            row
            for key in range(1, 8)
            for row in make_log_line_rows(texts[:key], file_id=key)
        ],
    )
    lines = lines.withColumn("file_id", nullif("file_id", lit(3)))
    mounted_output = write_and_read_parts("on disk")
    with pytest.raises(FileExistsError):
        write_and_read_parts("on disk")
    monkeypatch.setattr(Folder, "mounted_path", None)
    assert len(mounted_output) == 9 and mounted_output == write_and_read_parts(
        "elsewhere"
    )


@pytest.mark.parametrize("schema", [None, "n double, note string"])
def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path, schema):
    (tmp_path / "first.csv").write_text("n,note\n1,a\n")
    (tmp_path / "second [copy].csv").write_text("note,n\n7,2.5\n")
    assert_rows(read_csv(spark, tmp_path, schema), [(1.0, "a"), (2.5, "7")])
    (tmp_path / "third.csv").write_text("n\n3\n")
    with pytest.raises(ValueError, match="third.csv lacks the column.* note"):
        read_csv(spark, tmp_path, schema, required=["note"])


def test_read_csv_strict_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("note,n\n7,2\n")
    with pytest.raises(
        ValueError, match="sheet.csv does not start with the header n,note"
    ):
        read_csv_strict(spark, tmp_path, "n int, note string")


def test_single_multiline_csv_file_is_repartitioned(spark, tmp_path):
    (tmp_path / "large.csv").write_text("text\n" + '"two\nlines"\n' * 100)
    assert (
        read_csv(spark, tmp_path, multiline=True)
        .select(spark_partition_id())
        .distinct()
        .count()
        == 4
    )


def test_quoted_csv_values_are_preserved(spark, tmp_path):
    values = [
        ' padded, "quoted" ',
        "two\nlines",
        "cr\r\nlf\r",
        "nul\0byte",
        "back\\",
        '\\"',
        "größe 🔋",
        None,
    ]
    with open(tmp_path / "new.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n", quoting=csv.QUOTE_ALL).writerows(
            [("n", "text"), *enumerate(values)]
        )
    assert_rows(
        read_csv(spark, tmp_path, "n int, text string", multiline=True),
        enumerate(values),
    )


def test_csv_schema_is_inferred_unless_disabled(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("a,b,c\n1,2.5,x\n")
    assert read_csv(spark, tmp_path).dtypes == [
        ("a", "int"),
        ("b", "double"),
        ("c", "string"),
    ]
    assert {dtype for _, dtype in read_csv(spark, tmp_path, infer=False).dtypes} == {
        "string"
    }


def test_malformed_csv_lines_are_quarantined_with_raw_text(spark, tmp_path):
    malformed = [
        "1.5,half",
        '3,"open',
        "4",
        "5,x,extra",
        "2147483648,wide",
        "   ",
        "\uffff6,x\uffff",
        "n,note",
    ]
    (tmp_path / "sheet.csv").write_text(
        "\r\n".join(["n,note", '1,"a,b"', "", ",", *malformed]), newline=""
    )
    store = TableStore(spark, tmp_path / "store")
    ingest_csv_files(store, tmp_path / "sheet.csv", "n int, note string")
    assert_rows(store.read(RECORDS).drop("file_path"), [(1, "a,b"), (None, None)])
    quarantined = store.read(QUARANTINE).select(
        col("file_path").endswith("sheet.csv"), "raw_line"
    )
    assert_rows(quarantined, [(True, line) for line in malformed])


def test_custom_line_separator_preserves_newlines_in_fields(spark, tmp_path):
    write_text_files(
        make_log_lines_df(spark, ['1,"a\r\nb"', "2,\n"]),
        str(tmp_path / "out"),
        "file_id",
        "n,note",
        "\x1e",
    )
    rows = read_csv_strict(spark, tmp_path / "out", "n int, note string", "\x1e")
    assert_rows(
        rows.select("n", "note", "well_formed"), [(1, "a\r\nb", True), (2, "\n", True)]
    )


def test_parse_csv_lines_rejects_unsupported_column_type(spark):
    with pytest.raises(ValueError, match="day has type date"):
        parse_csv_lines(make_log_lines_df(spark, []), "day date")
