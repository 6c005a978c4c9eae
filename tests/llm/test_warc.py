"""Test that archives are valid WARC and that records can be read through the index."""

import gzip
import re

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from loglantern.llm.tables import SCHEMAS
from loglantern.llm.warc import (
    coalesce_ranges,
    read_index,
    read_pages,
    read_records,
    write_archive,
)
from loglantern.session import create_small_df
from tests.comparison import assert_rows
from tests.llm.plain import sha256

# Synthetic pages, including a payload that mimics a WARC record and a URL that attempts header injection.
PAGES = [
    (5, "http://a.example/é", "é" * 50),
    (3, "http://a.example/\r\nWARC-Type: forged", "é" * 50),
    (9, None, "é" * 50),
    (9, None, "é" * 50),
    (None, "", "é" * 50),
    (10, "http://b.example/", "x" * 99),
    (11, "http://b.example/", "x" * 99),
    (12, "http://b.example/", None),
    (13, "http://b.example/", ""),
    (14, "http://c.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 40_000),
    (15, "http://c.example/", "long " * 200_000),
]


@pytest.fixture
def archive(spark, tmp_path):
    pages_df = create_small_df(spark, PAGES, SCHEMAS["pages"]).withColumns(
        dict.fromkeys(["offset", "payload"], lit("x"))
    )
    write_archive(pages_df.coalesce(1), str(tmp_path / "an archive"), file_bytes=1000)
    return tmp_path / "an archive"


def test_records_and_pages_round_trip(spark, archive):
    index_df = read_index(spark, str(archive))
    records_df = read_records(index_df, str(archive)).select(
        "page_id", "record_type", "refers_to", "payload_digest"
    )
    revisits = {5: ("revisit", 3), 9: ("revisit", 3)}
    assert_rows(
        records_df,
        [
            (page_id, *revisits.get(page_id, ("response", None)), sha256(html or ""))
            for page_id, _, html in PAGES
        ],
    )
    assert_rows(
        read_pages(index_df, str(archive), max_read=300),
        [(*page[:2], page[2] or "") for page in PAGES],
    )
    assert_rows(
        read_pages(index_df.filter("page_id IN (5, 11)"), str(archive)),
        [PAGES[0], PAGES[6]],
    )


def test_revisits_resolve_to_correct_page_version(spark, tmp_path):
    old_html, new_html = "old " * 30, "newer " * 30
    pages = [
        (1, "http://a.example/", old_html),
        (1, "http://a.example/", new_html),
        (2, None, old_html),
        (3, None, new_html),
    ]
    index_df = write_archive(
        create_small_df(spark, pages, SCHEMAS["pages"]), str(tmp_path)
    )
    assert_rows(read_pages(index_df, str(tmp_path)), pages)


def test_files_can_be_read_sequentially_without_index(archive):
    record_types = []
    files = list(archive.glob("records/*.warc.gz"))
    for remaining in (gzip.decompress(file.read_bytes()) for file in files):
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            length = int(re.search(rb"\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            record_types += re.findall(r"\nWARC-Type: (\w+)", header.decode())
            remaining = remaining[length + 4 :]
    assert len(files) > 1
    assert sorted(record_types) == ["response"] * 8 + ["revisit"] * 3 + [
        "warcinfo"
    ] * len(files)


def test_corrupt_record_raises_only_when_selected(spark, archive):
    index_df = read_index(spark, str(archive))
    corrupt_entry = index_df.filter("page_id = 10").first()
    with open(archive / "records" / corrupt_entry.file, "r+b") as file:
        file.seek(corrupt_entry.offset + 30)
        file.write(b"\0" * 8)
    assert read_records(index_df.filter("page_id != 10"), str(archive)).count() == 9
    with pytest.raises(PythonException):
        read_records(index_df, str(archive)).collect()


def test_coalesces_nearby_byte_ranges():
    ranges = [
        {"offset": offset, "length": 10}
        for offset in (0, 10, 25, 100, 110, 120, 130, 140)
    ]
    groups = coalesce_ranges(ranges, max_gap=5, max_read=40)
    assert [[byte_range["offset"] for byte_range in group] for group in groups] == [
        [0, 10, 25],
        [100, 110, 120, 130],
        [140],
    ]
