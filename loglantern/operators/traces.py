"""Assemble stack traces from per-thread log records and group them by crash signature."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    count_distinct,
    last,
    lit,
    min_by,
    nullif,
    regexp_extract,
    size,
    sort_array,
    struct,
    substring_index,
    when,
)

from loglantern.operators.lookup import Lookup
from loglantern.operators.parsing import (
    filter_matching_uploads,
    parse_log_lines,
    parse_timestamp,
)
from loglantern.scratch import materialize

# Matches the start of a stack frame message and captures its call site.
STACK_FRAME_PATTERN = r"\Aat ([^\s(]+)\("
LINES_PER_BLOCK = 100_000

_THREAD_KEY = ("file_id", "component", "pid", "tid")


def assemble_stack_traces(
    lines: DataFrame, year: int, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Return one row per stack trace, with its header record and its call ``sites``.

    Header columns include ``line_id``, ``device_id``, ``datetime`` and ``content``. Records of all levels are
    partitioned into threads by file, component and raw pid and tid, and ordered by ``line_no``. A trace is a
    non-frame record (the header) immediately followed by one or more frames; frames without a header are dropped.
    Long threads are split into blocks by line number, and the last preceding header is carried into each block.
    """
    call_site = nullif(regexp_extract("content", STACK_FRAME_PATTERN, 1), lit(""))
    parsed = parse_log_lines(
        filter_matching_uploads(lines, r":\s+at [^\s(]+\("), ids_as_written=True
    )
    records = parse_timestamp(parsed.filter(col("level") != ""), year)
    records = records.select(
        *_THREAD_KEY,
        "line_no",
        "line_id",
        "device_id",
        "datetime",
        "content",
        call_site.alias("site"),
    )
    records = materialize(records, "thread-records")

    sort_key = struct("line_no", "line_id")
    block_records = records.select(
        *_THREAD_KEY,
        call_function("div", "line_no", lit(lines_per_block)).alias("block"),
        sort_key.alias("place"),
        when(col("site").isNull(), sort_key).alias("head"),
        "site",
    )
    running_window = (
        Window.partitionBy(*_THREAD_KEY, "block")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_blocks_window = (
        Window.partitionBy(*_THREAD_KEY)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_headers = block_records.groupBy(*_THREAD_KEY, "block").agg(
        F.max("head").alias("head")
    )
    prior_headers = last_headers.withColumn(
        "head", F.max("head").over(prior_blocks_window)
    ).filter(col("head").isNotNull())
    frames = (
        block_records.unionByName(prior_headers, allowMissingColumns=True)
        .withColumn(
            "line_id", last("head", ignorenulls=True).over(running_window)["line_id"]
        )
        .dropna(subset=["site", "line_id"])
    )
    call_sites = frames.groupBy("line_id").agg(
        sort_array(collect_list(struct("place", "site")))["site"].alias("sites")
    )
    call_sites = materialize(call_sites, "sites")
    headers = Lookup(call_sites.select("line_id"), ("line_id",)).attach_to_few(
        records.drop("site"), "left_semi"
    )
    return headers.join(call_sites, "line_id")


def group_crashes(traces: DataFrame) -> DataFrame:
    """Aggregate trace, frame and device counts and first and last seen times by ``fault`` and ``top_site``.

    ``fault`` is the header message up to its first colon. The example is the trace with the lowest ``line_id``.
    """
    crash_signature = substring_index("content", ":", 1).alias("fault"), col("sites")[
        0
    ].alias("top_site")
    return traces.groupBy(*crash_signature).agg(
        count("*").alias("trace_count"),
        F.sum(size("sites")).alias("call_count"),
        count_distinct("device_id").alias("device_count"),
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
        F.min("line_id").alias("example_line_id"),
        min_by("sites", "line_id").alias("example_sites"),
    )
