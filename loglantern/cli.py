"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loglantern.jobs.anomaly_detection import detect_anomalies_in_files
from loglantern.jobs.crashes import report_crashes
from loglantern.jobs.feature_sheets import score_feature_csv, train_on_feature_csv
from loglantern.jobs.growing_files import read_file_lines, load_growing_files
from loglantern.jobs.ingest import ACCOUNTS, compact_records, ingest_log_files
from loglantern.jobs.level_classification import classify_log_files, tune_level_model
from loglantern.jobs.scoring import label_message_csv
from loglantern.jobs.uploads import (
    CURRENT_LINES,
    HOURLY_SPIKES,
    merge_uploads,
    refresh_from_log_files,
)
from loglantern.plans.catalog import QUERIES
from loglantern.session import build_session
from loglantern.sources.store import TARGET_FILE_BYTES, TableStore
from loglantern.sources.tables import SCHEMAS, read_table
from loglantern.sources.text_files import read_log_text
from loglantern.streaming import alerts, live_tables
from loglantern.streaming.feed import read_feed

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_LINE_STREAMS = {
    "ingest": live_tables.start_log_ingest,
    "level-counts": live_tables.start_level_counts,
    "latest-attributes": live_tables.start_latest_attributes,
}
_ALERT_STREAM = "spike-alerts"


def _read_word_list(path: str) -> list[str]:
    return Path(path).read_text(encoding="utf-8").split()


def _run_classify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, evaluate and save the level model on log files."""
    training_run = classify_log_files(
        spark, args.logs, args.model, args.year, args.stop_words, args.overwrite
    )
    return training_run.predictions.select(
        "line_id", "component", "level", "split", "predicted", "confidence"
    )


def _run_tune(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Choose the level model's penalty by cross-validation on log files, and save the best model."""
    return tune_level_model(
        read_log_text(spark, args.logs),
        args.model,
        args.stop_words,
        overwrite=args.overwrite,
    )


def _run_train_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and save a level model on the numeric columns of CSV files."""
    train_on_feature_csv(
        spark,
        args.model,
        args.csv,
        args.features.split(","),
        args.schema,
        args.overwrite,
    )


def _run_detect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Flag spikes in the volume of log files, and train and evaluate the spike forest."""
    return detect_anomalies_in_files(spark, args.logs, args.year, args.cut).predictions


def _run_label(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Label CSV files with a saved model: log messages, or the numeric columns named by --features."""
    if args.features:
        return score_feature_csv(
            spark, args.model, args.csv, args.features.split(","), args.schema
        )
    return label_message_csv(
        spark, args.model, args.csv, multiline=not args.single_line
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load what is new in log files into a store of records by day, with a quarantine."""
    store = TableStore(spark, args.store)
    ingest_log_files(store, args.logs, args.year)
    return store.read(ACCOUNTS)


def _run_follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a store of every line of log files that grow or are replaced under the same name."""
    store = TableStore(spark, args.store)
    load_growing_files(store, args.logs)
    return read_file_lines(store)


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the small files of a store's record table."""
    return compact_records(TableStore(spark, args.store), args.file_bytes)


def _run_crashes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the stack traces of log files and group them into crashes. Each file counts as one device."""
    lines = read_log_text(spark, args.logs).withColumn("device_id", col("file_id"))
    return report_crashes(TableStore(spark, args.store), lines, args.year)


def _run_merge_uploads(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert a batch of uploads into a store that holds one current copy of each log file."""
    store = TableStore(spark, args.store)
    merge_uploads(
        store,
        read_table(spark, args.data, "log_lines"),
        read_table(spark, args.data, "log_files"),
    )
    return store.read(CURRENT_LINES)


def _run_refresh_spikes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add what is new in log files to a store of hourly level counts and spike flags."""
    store = TableStore(spark, args.store)
    refresh_from_log_files(store, args.logs, args.year)
    return store.read(HOURLY_SPIKES)


def _run_stream_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a store current from a feed of live lines."""
    stream_args = TableStore(spark, args.store), args.year, args.every
    if args.job == _ALERT_STREAM:
        alerts.start_spike_alerts(args.feed, *stream_args).awaitTermination()
    else:
        _LINE_STREAMS[args.job](
            read_feed(spark, args.feed, SCHEMAS["live_lines"]), *stream_args
        ).awaitTermination()


def _run_stream_labels(spark: SparkSession, args: argparse.Namespace) -> None:
    """Label a feed of live lines with the saved level model."""
    feed = read_feed(spark, args.feed, SCHEMAS["live_lines"])
    live_tables.start_level_scoring(
        feed, TableStore(spark, args.store), args.model, args.every
    ).awaitTermination()


def _run_stream_accuracy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Track daily accuracy from a feed of labelled outcomes."""
    feed = read_feed(spark, args.feed, SCHEMAS["holdout_results"])
    live_tables.start_daily_accuracy(
        feed, TableStore(spark, args.store), args.every
    ).awaitTermination()


def _table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read a table of a store."""
    return TableStore(spark, args.store).read(args.name)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a folder of input tables."""
    return QUERIES[args.name](spark, args.data)


_ARGUMENTS = {
    "logs": {"nargs": "+", "help": "log text files, folders or globs"},
    "csv": {"nargs": "+", "help": "CSV files with a header"},
    "--data": {"required": True, "help": "the folder of the input tables"},
    "--year": {
        "type": int,
        "required": True,
        "help": "the year of the logs, which their lines do not state",
    },
    "--model": {"required": True, "help": "the folder of the model"},
    "--overwrite": {
        "action": "store_true",
        "help": "supersede a model that is already there",
    },
    "--stop-words": {
        "type": _read_word_list,
        "help": "a local file of stop words; default: Spark's English list",
    },
    "--store": {"required": True, "help": "the folder of this job's tables"},
    "--feed": {
        "required": True,
        "help": "the folder in which the feed's Parquet files arrive",
    },
    "--every": {
        "help": 'run at this interval, such as "1 minute"; default: stop once caught up'
    },
    "--output": {
        "help": "a new folder for the result as Parquet; default: print the first rows"
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="loglantern", description="Analyse device logs with Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *shared_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in shared_args:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        return subparser

    add_command(
        "classify",
        _run_classify,
        "logs",
        "--year",
        "--model",
        "--overwrite",
        "--stop-words",
        "--output",
    )
    add_command(
        "tune", _run_tune, "logs", "--model", "--overwrite", "--stop-words", "--output"
    )
    detect_parser = add_command("detect", _run_detect, "logs", "--year", "--output")
    detect_parser.add_argument(
        "--cut",
        type=float,
        default=0.5,
        help="the probability above which a spike is predicted",
    )

    train_parser = add_command(
        "train-features", _run_train_features, "csv", "--model", "--overwrite"
    )
    label_parser = add_command("label", _run_label, "csv", "--model", "--output")
    for subparser, required in ((train_parser, True), (label_parser, False)):
        subparser.add_argument(
            "--features", required=required, help="comma-separated numeric columns"
        )
        subparser.add_argument(
            "--schema",
            required=required,
            help='all columns, as in "a double, level string"',
        )
    label_parser.add_argument(
        "--single-line",
        action="store_true",
        help="no message holds a line break, so split big files",
    )

    add_command("ingest", _run_ingest, "logs", "--year", "--store", "--output")
    add_command("merge-uploads", _run_merge_uploads, "--data", "--store", "--output")
    add_command(
        "refresh-spikes", _run_refresh_spikes, "logs", "--year", "--store", "--output"
    )
    add_command("follow", _run_follow, "logs", "--store", "--output")
    add_command("crashes", _run_crashes, "logs", "--year", "--store", "--output")
    compact_parser = add_command("compact", _run_compact, "--store", "--output")
    compact_parser.add_argument(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the size that files should have",
    )

    stream_parser = add_command(
        "stream", _run_stream_lines, "--feed", "--year", "--store", "--every"
    )
    stream_parser.add_argument("job", choices=[*_LINE_STREAMS, _ALERT_STREAM])
    add_command(
        "stream-labels", _run_stream_labels, "--feed", "--model", "--store", "--every"
    )
    add_command("stream-accuracy", _run_stream_accuracy, "--feed", "--store", "--every")
    add_command("table", _table, "--store", "--output").add_argument("name")

    query_parser = add_command("query", _run_query, "--data", "--output")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=f"one of: {', '.join(QUERIES)}"
    )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, and write or print its result."""
    result = args.command(spark, args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=80)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, start a Spark session and run the command. Reports are logged to stderr."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("loglantern").setLevel(logging.INFO)
    run(build_session(), args)
