"""Test lossless page round trips, chunked reads and WARC format compliance."""

import gzip
import hashlib
import re
from datetime import datetime
from itertools import accumulate

import pytest

from millwatch.llm import warc
from millwatch.session import create_local_dataframe
from tests.llm.corpora import collect_by_id, with_conflicting_columns

DATE = datetime(2026, 1, 1)

# Synthetic pages; some mimic WARC record headers or attempt header injection.
PAGES = [
    (1, "http://a.test/", None),
    (2, None, ""),
    (
        3,
        "http://a.test/ü b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
    ),
    (5, "", "x" * 99),
    (4, "", "x" * 99),
    (8, "", "é" * 50),
    (-7, "", "é" * 50),
    (9, "", "é" * 50),
    (10, "", "y" * 2000),
    (11, "", "€ long " * 50_000),
]


def archive(spark, rows, output_dir):
    pages_df = create_local_dataframe(
        spark, rows, {"page_id": "long", "url": "string", "html": "string"}
    )
    records_df, chunks_df = warc.build_page_records(
        with_conflicting_columns(pages_df), chunk_bytes=1000
    )
    return warc.write_archives(records_df, chunks_df, str(output_dir), DATE)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warc") / "crawl one"
    edge_case_rows = [PAGES[3], (10, "", "lesser"), (None, "", "no id")]
    assert archive(spark, PAGES + edge_case_rows, output_dir) == len(PAGES)
    return output_dir


def test_pages_round_trip_as_response_or_revisit_records(spark, folder):
    result_df = warc.payload_summaries(warc.read_archives(spark, str(folder))).select(
        warc.parse_page_id("record_id"),
        *(
            "payload_bytes",
            "payload_digest",
            "record_type",
            warc.parse_page_id("refers_to"),
        ),
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    assert collect_by_id(result_df) == {
        page_id: (len(payload), hashlib.sha256(payload).hexdigest())
        + (("revisit", -7) if page_id in (8, 9) else ("response", None))
        for page_id, payload in payloads.items()
    }


def test_large_payload_is_read_in_chunks_with_running_digest(spark, folder):
    chunks_df = warc.read_archives(spark, str(folder), chunk_bytes=70_000)
    rows = (
        chunks_df.filter(warc.parse_page_id("record_id") == 11)
        .orderBy("chunk_no")
        .collect()
    )
    prefixes = list(accumulate(row.chunk for row in rows))
    assert prefixes[-1] == PAGES[-1][2].encode()
    assert [row.is_last for row in rows] == [False] * 6 + [True]
    assert [row.digest_so_far for row in rows] == [
        hashlib.sha256(x).hexdigest() for x in prefixes
    ]


def test_records_can_be_parsed_by_content_length(folder):
    remaining = b"".join(
        gzip.decompress(x.read_bytes()) for x in folder.glob("*.warc.gz")
    )
    headers = []
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and remaining[length : length + 4] == b"\r\n\r\n"
        )
        assert (
            header.count(b"\r\nWARC-Type: ") == 1
            and b"Date: 2026-01-01T00:00:00Z" in header
        )
        remaining = remaining[length + 4 :]
        headers = [*headers, header]
    assert len(headers) == len(PAGES)


def make_warc_record(header_fields, block):
    return b"WARC/1.0\r\n%scontent-length: %d\r\n\r\n%s\r\n\r\n" % (
        header_fields,
        len(block),
        block,
    )


def test_reads_records_from_other_writers(spark, tmp_path):
    header_fields = b"WARC-Record-ID:\r\n <urn:x:1>\r\nwarc-type: resource\r\n"
    (tmp_path / "plain.warc").write_bytes(
        make_warc_record(header_fields, b"a\r\n\r\nb")
    )
    row = warc.read_archives(spark, str(tmp_path)).first()
    assert (row.record_id, row.record_type, row.chunk) == (
        "urn:x:1",
        "resource",
        b"a\r\n\r\nb",
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (make_warc_record(b"", b"0123456789")[:-9], "cut off"),
        (
            make_warc_record(b"WARC-Payload-Digest: sha256:00\r\n", b"x"),
            "does not match",
        ),
        (b"<html>", "Expected a record"),
    ],
)
def test_corrupt_archive_fails_on_read(spark, tmp_path, content, complaint):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(Exception, match=complaint):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_failed_write_commits_no_files(spark, tmp_path):
    pages_df = create_local_dataframe(
        spark, PAGES[-1:], {"page_id": "long", "url": "string", "html": "string"}
    )
    records_df, chunks_df = warc.build_page_records(pages_df)
    with pytest.raises(Exception, match="do not match"):
        warc.write_archives(
            records_df, chunks_df.filter("chunk_no <> 2"), str(tmp_path), DATE
        )
    assert not list(tmp_path.glob("part-*"))


def test_empty_input_writes_no_records(spark, tmp_path):
    assert archive(spark, [], tmp_path) == 0
    assert warc.payload_summaries(warc.read_archives(spark, str(tmp_path))).count() == 0
