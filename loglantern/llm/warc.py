"""Indexed reader and writer for web archives (WARC 1.1).

Each record is a separate gzip member, so it can be fetched by offset and length. Writing returns an index of these
byte ranges, with each record's URL and digest. Readers filter the index and fetch only the matching records, with
nearby ranges coalesced into a single read. Tasks access the files through ``pyarrow.fs``, so the directory must be
on a filesystem that it can open from every executor: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    when,
)

from loglantern.llm.batches import arrow_schema, slice_batches
from loglantern.operators.lookup import Lookup
from loglantern.scratch import materialize
from loglantern.sources.filesystem import Folder

# Payloads smaller than this are stored in full instead of being deduplicated.
MIN_REVISIT_BYTES = 100
FILE_BYTES = 1024**3
# Records at most MAX_GAP_BYTES apart are coalesced into one read, with a soft size limit of MAX_READ_BYTES.
MAX_GAP_BYTES = 64 * 1024
MAX_READ_BYTES = 4 * 1024 * 1024

INDEX_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long,"
    " file string, offset long, length long"
)
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"
# Join keys from a revisit to its response. The page ID alone is ambiguous, as a changed page may have been recrawled.
REVISIT_KEYS = ("refers_to", "payload_digest")

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_LEVEL, _GZIP_FORMAT = 4, 31


def _records_dir_uri(spark: SparkSession, path: str) -> str:
    """Return the Arrow-compatible URI of the records directory, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    return quote(
        re.sub("^s3a:", "s3:", Folder(spark, f"{path}/records").uri), safe=":/@"
    )


def _target_uri(url: str | None) -> str:
    """Percent-encode any characters in the URL that could break a header line."""
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else "about:blank"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}')}>"


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_FORMAT)
    return (
        compressor.compress(
            header.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR
        )
        + compressor.flush()
    )


def _build_file_header(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _record(fields, b"software: loglantern\r\nformat: WARC File Format 1.1\r\n")


def _build_page_record(page: dict, date: str) -> bytes:
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], page["payload_digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["record_type"] == "revisit":
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["refers_to"], page["payload_digest"]),
            "WARC-Refers-To-Target-URI": _target_uri(page["first_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    return _record(
        fields, header.encode() + _HEADER_TERMINATOR + (page["payload"] or b"")
    )


def _parse_warc_record(member: bytes) -> dict:
    """Parse one gzip member into the fields of ``RECORD_SCHEMA``. Decompression verifies its checksum."""
    header, _, body = zlib.decompress(member, _GZIP_FORMAT).partition(
        _HEADER_TERMINATOR
    )
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if not version.startswith("WARC/") or len(body) != int(
        fields["Content-Length"]
    ) + len(_HEADER_TERMINATOR):
        raise ValueError("The index does not point at a whole WARC record")
    page_ids = {
        name: int(fields[name])
        for name in ("Page-ID", "Refers-To-Page-ID")
        if name in fields
    }
    payload = body[: -len(_HEADER_TERMINATOR)].partition(_HEADER_TERMINATOR)[2]
    return {
        "page_id": page_ids.get("Page-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": page_ids.get("Refers-To-Page-ID"),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new ``path`` and return the index.

    The payload is the UTF-8 encoded HTML, or empty for null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the lowest ``page_id`` gets a ``response`` record and the others get ``revisit`` records that
    refer to it. Duplicate rows each get a record, a row with a null ``page_id`` is always a response, and a null URL
    is written as ``about:blank``. Other columns are ignored, and empty input produces an empty index.

    Each task attempt writes uniquely named files, and only the attempt that Spark commits is indexed.
    Executor loss can therefore leave orphan files, but no record is lost or indexed twice.
    """
    spark = pages.sparkSession
    records_uri = _records_dir_uri(spark, path)
    schema = arrow_schema(INDEX_SCHEMA)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("payload_digest"),
        octet_length(payload).cast("long").alias("payload_bytes"),
    )
    canonical_pages = (
        hashed_pages.filter(
            (col("payload_bytes") >= min_revisit_bytes) & col("page_id").isNotNull()
        )
        .groupBy("payload_digest")
        .agg(
            F.min(struct("page_id", "url")).alias("first"),
            F.max("page_id").alias("last_id"),
        )
        .filter("first.page_id < last_id")
        .selectExpr(
            "payload_digest", "first.page_id AS first_id", "first.url AS first_url"
        )
    )
    is_revisit = col("page_id") > col("first_id")
    records = Lookup(
        materialize(canonical_pages, "repeated-payloads"), ("payload_digest",)
    ).attach_to_few(hashed_pages)
    records = records.withColumns(
        {
            "record_type": when(is_revisit, "revisit").otherwise("response"),
            "refers_to": when(is_revisit, col("first_id")),
            "payload": when(is_revisit, None).otherwise(col("payload")),
        }
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(records_uri)
        slices = slice_batches(batches, "payload")
        for first_slice in slices:
            filesystem.create_dir(root)
            filename = f"{uuid.uuid4().hex}.warc.gz"
            with filesystem.open_output_stream(
                f"{root}/{filename}", compression=None, buffer_size=1 << 20
            ) as file:
                offset = file.write(_build_file_header(filename, date))
                for batch in chain([first_slice], slices):
                    rows = batch.to_pylist()
                    for row in rows:
                        row |= {
                            "file": filename,
                            "offset": offset,
                            "length": file.write(_build_page_record(row, date)),
                        }
                        offset += row["length"]
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    if offset >= file_bytes:
                        break

    records.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(f"{path}/index")
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's index with ``INDEX_SCHEMA``. File names are relative, so the archive can be moved."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def coalesce_ranges(
    ranges: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[list[dict]]:
    """Group one file's sorted byte ranges (``offset``, ``length``) so that each group is fetched in a single read."""
    group, end, requested_bytes = [], 0, 0
    for entry in ranges:
        if group and (
            entry["offset"] - end > max_gap
            or max(end - group[0]["offset"], requested_bytes) >= max_read
        ):
            yield group
            group, requested_bytes = [], 0
        group.append(entry)
        end = entry["offset"] + entry["length"]
        requested_bytes = requested_bytes + entry["length"]
    if group:
        yield group


def _fetch_ranges(
    ranges: DataFrame, path: str, max_gap: int, max_read: int
) -> DataFrame:
    """Read the record at each (``file``, ``offset``, ``length``). Other input columns override the parsed fields.

    The input is range partitioned and sorted, so even many requests for one record are spread across tasks.
    """
    spark = ranges.sparkSession
    records_uri = _records_dir_uri(spark, path)
    schema = arrow_schema(RECORD_SCHEMA)

    def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        filesystem, root = fs.FileSystem.from_uri(records_uri)
        for filename, rows in groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches),
            itemgetter("file"),
        ):
            with filesystem.open_input_file(f"{root}/{filename}") as file:
                for group in coalesce_ranges(rows, max_gap, max_read):
                    start = group[0]["offset"]
                    data = memoryview(
                        file.read_at(
                            group[-1]["offset"] + group[-1]["length"] - start, start
                        )
                    )
                    yield from (
                        _parse_warc_record(
                            data[row["offset"] - start :][: row["length"]]
                        )
                        | row
                        for row in group
                    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in iter_records(batches):
            buffer.append(record)
            buffered_bytes += record["length"] + len(record["payload"] or b"")
            if buffered_bytes >= max_read:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    sort_cols = [
        "file",
        "offset",
        *(["page_id"] if "page_id" in ranges.columns else []),
    ]
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        ranges.repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(read_partition, RECORD_SCHEMA)
    )


def read_records(
    index_df: DataFrame,
    path: str,
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> DataFrame:
    """Read the records referenced by the index rows in ``index_df``, taking every value from the archive files.

    The output has ``RECORD_SCHEMA``. ``url`` is percent-encoded as in the header, and ``payload`` is null for a
    revisit. A corrupt record raises an error.
    """
    return _fetch_ranges(
        index_df.select("file", "offset", "length"), path, max_gap, max_read
    )


def read_pages(
    index_df: DataFrame,
    path: str,
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` for the given index rows, resolving revisits to their response's HTML."""
    responses = (
        read_index(index_df.sparkSession, path)
        .filter("record_type = 'response'")
        .withColumn("refers_to", col("page_id"))
        .join(
            index_df.select(*REVISIT_KEYS).distinct(), list(REVISIT_KEYS), "left_semi"
        )
        .groupBy(*REVISIT_KEYS)
        .agg(F.min(struct("file", "offset", "length")).alias("place"))
        .select(*REVISIT_KEYS, "place.*")
    )
    responses = Lookup(materialize(responses, "revisited"), REVISIT_KEYS)
    revisits = responses.attach(
        index_df.select("page_id", "url", *REVISIT_KEYS), "inner"
    ).drop(*REVISIT_KEYS)
    ranges = (
        index_df.filter("record_type = 'response'")
        .select(*revisits.columns)
        .unionByName(revisits)
    )
    return _fetch_ranges(ranges, path, max_gap, max_read).selectExpr(
        "page_id", "url", "string(payload) AS html"
    )
