"""Queries that read files and load uploads into persisted tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, row_number

from loglantern.functions.times import utc_date
from loglantern.jobs import growing_files, ingest, uploads
from loglantern.operators import csv_lines
from loglantern.operators.layout import use_all_cores
from loglantern.operators.lookup import Lookup
from loglantern.operators.parsing import filter_timestamped_records
from loglantern.plans import inputs
from loglantern.plans.definitions import (
    CSV_ROWS_CTE,
    LIVE_RECORDS_CTE,
    RECORDS_CTE,
    STATUS_SQL,
    parse_boolean_sql,
    build_counts_subquery,
    build_flagged_cte,
    parse_number_sql,
    to_utc_sql,
)
from loglantern.scratch import materialize, new_scratch_path
from loglantern.sources.backlog import assign_batches, write_batches
from loglantern.sources.tables import read_table
from loglantern.sources.text_files import (
    read_log_text,
    scan_log_text,
    write_text_files,
    extract_key_from_path,
)


def read_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the uploads as text files, read them as one table, and count lines and characters per file."""
    export_dir = new_scratch_path(spark, "log-files")
    write_text_files(read_table(spark, data_dir, "log_lines"), export_dir, "file_id")
    line_length = length("raw_line")
    return (
        scan_log_text(spark, [export_dir])
        .groupBy(extract_key_from_path(col("file_path")).alias("file_id"))
        .agg(
            count("*").alias("line_count"),
            count_if(line_length == 0).alias("empty_lines"),
            F.sum(line_length).alias("char_count"),
        )
    )


READ_LOG_FILES_SQL = """
SELECT file_id, count(*) AS line_count, count(*) FILTER (coalesce(raw_line, '') = '') AS empty_lines,
    coalesce(sum(length(raw_line)), 0)::BIGINT AS char_count
FROM log_lines GROUP BY file_id"""


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each CSV file from all of its values."""
    return csv_lines.infer_csv_schema(
        use_all_cores(read_table(spark, data_dir, "csv_lines"), "row_id"), "sheet_id"
    )


INFER_CSV_SCHEMA_SQL = f"""WITH {CSV_ROWS_CTE},
cells AS (
    SELECT sheet_id, line_no, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS cell FROM csv_rows),
headers AS (SELECT sheet_id, position, cell AS column_name FROM cells WHERE line_no = 1),
filled_cells AS (
    SELECT *, CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+') THEN cell END AS digits
    FROM cells WHERE line_no <> 1 AND cell IS NOT NULL)
SELECT sheet_id, position, column_name,
    CASE WHEN bool_and(try_cast(digits AS INT) IS NOT NULL) THEN 'int'
        WHEN bool_and(try_cast(digits AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and({parse_number_sql("cell")} IS NOT NULL) THEN 'double'
        WHEN bool_and({parse_boolean_sql("cell")} IS NOT NULL) THEN 'boolean' ELSE 'string' END AS column_type,
    count(cell) AS filled
FROM headers LEFT JOIN filled_cells USING (sheet_id, position) GROUP BY sheet_id, position, column_name"""


def log_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw lines into a date-partitioned table, quarantine rejected lines, and summarise each upload."""
    store = inputs.create_scratch_store(spark, "ingest")
    lines = use_all_cores(read_table(spark, data_dir, "log_lines"), "file_id")
    ingest.ingest_uploads(store, lines, inputs.LOG_YEAR)
    return store.read(ingest.ACCOUNTS)


LOG_INGEST_JOB_SQL = f"""WITH {RECORDS_CTE}
SELECT file_id, status, count(*) AS line_count, min(datetime) FILTER (status = 'loaded') AS first_datetime,
    max(datetime) FILTER (status = 'loaded') AS last_datetime
FROM (SELECT *, {STATUS_SQL} AS status FROM parsed) GROUP BY file_id, status"""


def merge_reuploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploads by file path and line number, so that re-uploaded files create no duplicates."""
    num_batches = 2
    lines = read_table(spark, data_dir, "log_lines")
    batched_files = assign_batches(
        read_table(spark, data_dir, "log_files"), "uploaded_at", num_batches
    )
    store = inputs.create_scratch_store(spark, "current-files")
    for batch_id in range(num_batches):
        uploads.merge_uploads(
            store, lines, batched_files.filter(col("batch") == batch_id)
        )
    return store.read(uploads.CURRENT_LINES).select(
        "file_path", "line_no", "file_id", "raw_line"
    )


MERGE_REUPLOADED_FILES_SQL = """
SELECT file_path, line_no, file_id, raw_line FROM log_lines JOIN log_files USING (file_id)
QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY uploaded_at DESC, file_id DESC) = 1"""


def incremental_spike_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hourly level counts and spike flags without reprocessing earlier uploads."""
    counts = uploads.upload_counts(inputs.lines(spark, data_dir), inputs.LOG_YEAR)
    store = inputs.create_scratch_store(spark, "hourly-spikes")
    for batch in uploads.split_by_arrival(
        counts, read_table(spark, data_dir, "log_files"), batches=3
    ):
        uploads.add_upload_counts(store, batch)
    hourly_counts = store.read(uploads.HOURLY_SPIKES)
    return hourly_counts.select(
        "level", col("datetime").alias("hour_start"), "line_count", "anomaly"
    )


INCREMENTAL_SPIKE_REFRESH_SQL = f"""WITH {RECORDS_CTE},
{build_flagged_cte(build_counts_subquery("hour"), "PARTITION BY level ORDER BY datetime")}
SELECT level, datetime AS hour_start, line_count, anomaly FROM flagged"""


def growing_log_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each upload as a file snapshot and ingest incrementally, handling appends and file replacement."""
    num_batches = 2
    snapshot_dir = new_scratch_path(spark, "file-states")
    write_text_files(read_table(spark, data_dir, "log_lines"), snapshot_dir, "file_id")
    lines = read_log_text(spark, snapshot_dir).select(
        extract_key_from_path(col("file_path")).alias("file_id"), "line_no", "raw_line"
    )
    version = (
        row_number()
        .over(Window.partitionBy("file_path").orderBy("uploaded_at", "file_id"))
        .cast("bigint")
    )
    snapshots = assign_batches(
        read_table(spark, data_dir, "log_files"), "uploaded_at", num_batches
    )
    snapshots = Lookup(
        materialize(snapshots.withColumn("version", version), "versions"), ("file_id",)
    )
    store = inputs.create_scratch_store(spark, "growing-files")
    for batch in write_batches(
        snapshots.attach(lines, "inner").drop("file_id"), num_batches
    ):
        growing_files.load_file_snapshots(store, batch)
    return growing_files.read_file_lines(store)


GROWING_LOG_INGEST_JOB_SQL = rf"""WITH states AS (
    SELECT file_path, uploaded_at, file_id,
        list(regexp_replace(coalesce(raw_line, ''), '[\r\n]', ' ', 'g') ORDER BY line_no, line_id) AS lines
    FROM log_files JOIN log_lines USING (file_id) GROUP BY ALL),
paired AS (SELECT *, lag(lines) OVER (PARTITION BY file_path ORDER BY uploaded_at, file_id) AS earlier FROM states),
generations AS (
    SELECT *, (count(*) FILTER (
        (lines[1 : len(earlier) - 1] = earlier[1 : len(earlier) - 1]
            AND starts_with(lines[len(earlier)], earlier[-1])) IS NOT TRUE)
        OVER (PARTITION BY file_path ORDER BY uploaded_at, file_id))::INT AS generation FROM paired)
SELECT file_path, generation, position, last(raw_line ORDER BY uploaded_at, file_id) AS raw_line,
    {to_utc_sql("min(uploaded_at)")} AS first_uploaded_at
FROM (SELECT file_path, generation, uploaded_at, file_id, generate_subscripts(lines, 1) AS position,
    unnest(lines) AS raw_line FROM generations)
GROUP BY file_path, generation, position"""


def record_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the live lines into a record table in five batches, compact its small files, and return daily stats."""
    num_batches = 5
    messages = assign_batches(
        read_table(spark, data_dir, "live_lines"), "received_at", num_batches
    )
    records = filter_timestamped_records(
        messages.dropDuplicates(["message_id"]), inputs.LOG_YEAR
    )
    records = records.select(
        "batch", "message_id", "datetime", "level", "component", "content"
    )
    store = inputs.create_scratch_store(spark, "records")
    for batch in write_batches(records, num_batches):
        with store.commit() as commit:
            commit.append(ingest.RECORDS, batch, utc_date(col("datetime")))
    return ingest.compact_records(store)


DAILY_RECORDS_SQL = f"""WITH {LIVE_RECORDS_CTE}
SELECT datetime::DATE AS log_date, count(*) AS line_count, sum(length(content))::BIGINT AS char_count,
    min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM timed GROUP BY log_date"""
