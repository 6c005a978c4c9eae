"""End-to-end tests that run the jobs through the CLI, from input files to results."""

import logging

import pytest

from loglantern.cli import build_parser, run
from loglantern.sources.store import TableStore
from tests.builders import (
    CONTENT_BY_LEVEL,
    YEAR,
    at,
    generate_learnable_lines,
    make_log_line_rows,
    log_line,
    write_rows,
    write_tables,
)
from tests.comparison import assert_rows


@pytest.fixture
def command(spark):
    return lambda *args: run(
        spark, build_parser().parse_args([str(arg) for arg in args])
    )


@pytest.fixture
def logs(tmp_path):
    lines = generate_learnable_lines(300)
    paths = [tmp_path / "first.log", tmp_path / "bug report.log"]
    paths[0].write_text("\n".join(["--------- ring main opens here", *lines[:200]]))
    paths[1].write_text("\n".join([*lines[200:], *lines[::10]]))
    return paths


def test_classify_then_label(spark, tmp_path, command, logs):
    model_dir = tmp_path / "model"
    input_csv = tmp_path / "new.csv"
    output_dir = tmp_path / "labelled"
    command("classify", *logs, "--year", YEAR, "--model", model_dir)
    with pytest.raises(FileExistsError):
        command("classify", *logs, "--year", YEAR, "--model", model_dir)
    input_csv.write_text(f"component,content\nNet,{CONTENT_BY_LEVEL['E']}\n")
    command("label", input_csv, "--model", model_dir, "--output", output_dir)
    assert_rows(spark.read.parquet(str(output_dir)).select("predicted"), [("E",)])


def test_train_on_features_then_label(spark, tmp_path, command):
    features_csv = tmp_path / "sheet.csv"
    model_dir = tmp_path / "model"
    output_dir = tmp_path / "labelled"
    features_csv.write_text(
        "\n".join(
            [
                "load,level",
                *(f"{load},{'DE'[load > 9]}" for load in range(20)),
                "n/a,D",
                "30,",
            ]
        )
    )
    command(
        "train-features",
        features_csv,
        "--model",
        model_dir,
        "--features",
        "load",
        "--schema",
        "load double, level string",
    )
    command(
        "label",
        features_csv,
        "--model",
        model_dir,
        "--features",
        "load",
        "--output",
        output_dir,
    )
    assert_rows(
        spark.read.parquet(str(output_dir)).filter("level IS NULL").select("predicted"),
        [("E",)],
    )


def test_ingest_skips_already_loaded_files(spark, tmp_path, command, logs, capsys):
    store_dir = tmp_path / "store"
    command("ingest", logs[0], "--year", YEAR, "--store", store_dir)
    command("ingest", *logs, "--year", YEAR, "--store", store_dir)
    command("table", "records", "--store", store_dir, "--output", tmp_path / "copy")
    assert spark.read.parquet(str(tmp_path / "copy")).count() == 330
    command("table", "quarantine", "--store", store_dir)
    assert "ring main opens here" in capsys.readouterr().out
    command("compact", "--store", store_dir, "--output", tmp_path / "days")
    compaction_report_df = spark.read.parquet(str(tmp_path / "days"))
    assert_rows(
        compaction_report_df.select("line_count", "files_before", "files_after"),
        [(330, 2, 1)],
    )


def test_follow_file_and_report_crashes(spark, tmp_path, command):
    log_path = tmp_path / "main.log"
    log_path.write_text(
        f"{log_line('Oops: made up')}\n{log_line('at A.top(A.java:1)')}"
    )
    command(
        "follow",
        log_path,
        "--store",
        tmp_path / "files",
        "--output",
        tmp_path / "lines",
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "lines")).select("generation", "position"),
        [(1, 1), (1, 2)],
    )
    command(
        "crashes",
        log_path,
        "--year",
        YEAR,
        "--store",
        tmp_path / "traces",
        "--output",
        tmp_path / "report",
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "report")).select("fault", "top_site"),
        [("Oops", "A.top")],
    )


def test_tune_then_label_stream(spark, tmp_path, command, logs):
    model_dir, store_dir, feed_dir, stop_words_path = (
        tmp_path / name for name in ("model", "store", "feed", "stop.txt")
    )
    stop_words_path.write_text("of\nthe\n")
    command("tune", *logs, "--model", model_dir, "--stop-words", stop_words_path)
    write_rows(
        feed_dir / "1.parquet",
        "live_lines",
        [(1, 1, at(), log_line(CONTENT_BY_LEVEL["E"], "D"))],
    )
    command(
        "stream-labels", "--feed", feed_dir, "--model", model_dir, "--store", store_dir
    )
    assert_rows(
        TableStore(spark, store_dir)
        .read("labelled_records")
        .select("logged_level", "predicted"),
        [("D", "E")],
    )


def test_stream_accuracy_writes_daily_accuracy(spark, tmp_path, command):
    write_rows(
        tmp_path / "feed" / "1.parquet",
        "holdout_results",
        [(1, 7, 0, 0, 0.9, at()), (2, 7, 0, 1, 0.6, at())],
    )
    command(
        "stream-accuracy", "--feed", tmp_path / "feed", "--store", tmp_path / "store"
    )
    assert_rows(
        TableStore(spark, tmp_path / "store").read("daily_accuracy"),
        [(7, at().date(), 2, 0, 1, 0.5)],
    )


def test_merge_uploads_and_refresh_spikes(spark, tmp_path, command, logs):
    data_dir = write_tables(
        tmp_path / "data",
        log_lines=[
            *make_log_line_rows(["old", "kept"], file_id=1),
            *make_log_line_rows(["new"], file_id=2, first_id=3),
        ],
        log_files=[(1, "main.log", at()), (2, "main.log", at(hours=1))],
    )
    command(
        "merge-uploads",
        "--data",
        data_dir,
        "--store",
        tmp_path / "files",
        "--output",
        tmp_path / "current",
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "current")).select("line_no", "raw_line"),
        [(1, "new"), (2, "kept")],
    )
    command(
        "refresh-spikes",
        *logs,
        "--year",
        YEAR,
        "--store",
        tmp_path / "spikes",
        "--output",
        tmp_path / "hourly",
    )
    assert (
        sum(
            row.line_count
            for row in spark.read.parquet(str(tmp_path / "hourly")).collect()
        )
        == 330
    )
