"""Read and write WARC 1.1 archives as DataFrames of chunks, so no record has to fit in memory.

In a DataFrame, a payload is a sequence of rows with ``record_id``, ``chunk_no`` and ``chunk``.
The writer streams these rows through a compressor, one gzip member per record, and the reader
streams files back into such rows. Both compute a SHA-256 digest incrementally and verify it against
the record's header after the last chunk.
"""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    lit,
    posexplode,
    regexp_extract,
    sequence,
    sha2,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from millwatch.functions.times import as_utc
from millwatch.llm.frames import prepare_keyed_input, prepare_input
from millwatch.llm.shards import new_shard, open_shard
from millwatch.session import materialized, working_tables
from millwatch.sources.files import StoragePath

CHUNK_BYTES = 64 << 10

_PAGE_URN = "urn:millwatch:page:"
_HTML_CONTENT_TYPE = "text/html; charset=utf-8"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_MAX_HEADER_BYTES = 16 << 20
_BATCH_BYTES = 4 << 20
_READ_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "chunk": pa.binary(),
        "is_last": pa.bool_(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
    }
)


class WarcError(ValueError):
    """A record is malformed, cut off or does not match its digest."""


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 100, chunk_bytes: int = CHUNK_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Build WARC records and payload chunks from ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` becomes a response record and the
    others become revisit records. Rows with a null ``page_id`` are dropped; for a duplicate
    ``page_id``, the row that sorts last by HTML and URL is kept.
    """
    payload = coalesce("html", lit("")).cast("binary")
    payloads = prepare_keyed_input(pages, "page_id", "html", "url").withColumn(
        "payload", payload
    )
    with working_tables(pages.sparkSession) as materialize:
        size = F.length("payload").cast("long").alias("payload_bytes")
        digest = sha2("payload", 256).alias("payload_digest")
        digests = materialize(payloads.select("page_id", "url", size, digest))
        originals = materialize(
            digests.where(col("payload_bytes") >= min_revisit_bytes)
            .groupBy("payload_digest")
            .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
            .where("copies > 1")
        )
        refers_to = when(col("original") != col("page_id"), _record_id("original"))
        records = materialized(
            digests.join(originals, "payload_digest", "left")
            .withColumns({"record_id": _record_id("page_id"), "refers_to": refers_to})
            .select("record_id", "url", "payload_bytes", "payload_digest", "refers_to")
        )
    starts = sequence(lit(1), greatest(F.length("payload"), lit(1)), lit(chunk_bytes))
    chunks = transform(
        starts, lambda start: substring("payload", start, lit(chunk_bytes))
    )
    record_id = _record_id("page_id").alias("record_id")
    return records, payloads.select(
        record_id, posexplode(chunks).alias("chunk_no", "chunk")
    )


def parse_page_id(record_id: str | Column) -> Column:
    """Extract the page ID from a :func:`build_page_records` record ID; null for other records."""
    return regexp_extract(record_id, rf"^{_PAGE_URN}(-?\d+)$", 1).try_cast("long")


def write_archives(
    records: DataFrame, chunks: DataFrame, folder: str, date: datetime
) -> int:
    """Write ``part-*.warc.gz`` files to a new or empty folder and return the record count.

    ``records`` has one row per ``record_id`` with ``url``, ``payload_bytes``, the hexadecimal
    ``payload_digest``, and for a revisit the ID that it ``refers_to``. The job fails if a
    response's chunks do not match its digest; a revisit needs no chunks. URLs are percent-encoded
    as needed, and a null or empty URL becomes ``about:blank``. Empty input writes no files.
    """
    target = StoragePath(records.sparkSession, folder)
    target.make_empty_folder()
    fields = "record_id", "url", "payload_bytes", "payload_digest", "refers_to"
    headers = prepare_input(records, *fields, lit(-1).alias("chunk_no"))
    rows = headers.unionByName(chunks.select("record_id", "chunk_no", "chunk"), True)
    write = partial(_write_archive, target.uri, f"{as_utc(date):%Y-%m-%dT%H:%M:%SZ}")
    sorted_rows = rows.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    return (
        sorted_rows.mapInArrow(write, "records long").agg(F.sum("records")).first()[0]
        or 0
    )


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all records in a folder's ``.warc`` and ``.warc.gz`` files as payload chunks.

    Besides ``record_id``, ``chunk_no`` and ``chunk``, a row has ``is_last``, ``bytes_so_far`` and
    ``digest_so_far``, and the record's ``record_type``, ``url`` and ``refers_to``. Payloads exclude
    HTTP headers, and a record without a payload has one empty chunk. Files are read in parallel,
    and a corrupt file fails the job with a :class:`WarcError`.
    """
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}"
    )
    read = partial(_read_files, chunk_bytes)
    return prepare_input(files, "_metadata.file_path").mapInArrow(
        read, from_arrow_schema(_READ_CHUNK_SCHEMA)
    )


def payload_summaries(chunks: DataFrame) -> DataFrame:
    """Return the ``payload_bytes`` and ``payload_digest`` of each record's full payload.

    A revisit takes both from the record it refers to; they are null if that record is missing.
    """
    fields = "record_id", "record_type", "url", "refers_to"
    size = col("bytes_so_far")
    digest = col("digest_so_far")
    last_chunks = chunks.where("is_last")
    last_chunks = materialized(
        last_chunks.select(
            *fields, size.alias("payload_bytes"), digest.alias("payload_digest")
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = last_chunks.where(~is_revisit)
    payloads = originals.selectExpr(
        "record_id AS refers_to", "payload_bytes", "payload_digest"
    )
    revisits = (
        last_chunks.where(is_revisit)
        .select(*fields)
        .join(payloads, "refers_to", "left")
    )
    return originals.unionByName(revisits)


def _record_id(page_id_col: str) -> Column:
    return concat(lit(_PAGE_URN), col(page_id_col).cast("string"))


def _write_archive(
    folder_uri: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    if (first_row := next(rows, None)) is None:
        return
    record_count = 0
    with new_shard(
        folder_uri, f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    ) as stream:
        for _, record_rows in groupby(
            chain([first_row], rows), itemgetter("record_id")
        ):
            compressor = zlib.compressobj(level=3, wbits=zlib.MAX_WBITS | 16)
            for part in _serialize_record(next(record_rows), record_rows, date):
                stream.write(compressor.compress(part))
            stream.write(compressor.flush())
            record_count += 1
    yield pa.record_batch({"records": [record_count]})


def _serialize_record(
    header: dict, chunks: Iterable[dict], date: str
) -> Iterator[bytes]:
    if header["chunk_no"] >= 0:
        raise WarcError(f"{header['record_id']} has chunks but no record")
    is_revisit = header["refers_to"] is not None
    size = header["payload_bytes"]
    http_header = _serialize_header(
        "HTTP/1.1 200 OK", {"Content-Type": _HTML_CONTENT_TYPE, "Content-Length": size}
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{header['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(header["url"] or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{header['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + (0 if is_revisit else size),
    }
    if is_revisit:
        fields |= {
            "WARC-Refers-To": f"<{header['refers_to']}>",
            "WARC-Profile": _REVISIT_PROFILE,
        }
    yield _serialize_header("WARC/1.1", fields) + http_header
    if not is_revisit:
        digest = hashlib.sha256()
        for row in chunks:
            digest.update(row["chunk"])
            size -= len(row["chunk"])
            yield row["chunk"]
        if size or digest.hexdigest() != header["payload_digest"]:
            raise WarcError(
                f"The chunks of {header['record_id']} do not match its digest"
            )
    yield b"\r\n\r\n"


def _serialize_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items())
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _read_files(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        with open_shard(uri) as file:
            stream = (
                pa.CompressedInputStream(file, "gzip") if uri.endswith(".gz") else file
            )
            for row in _iter_chunk_rows(
                io.BufferedReader(stream, 1 << 20), chunk_bytes
            ):
                rows.append(row)
                buffered_bytes += len(row["chunk"]) + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _READ_CHUNK_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _READ_CHUNK_SCHEMA)


def _iter_chunk_rows(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    while line := stream.readline(64):
        if line.startswith(b"WARC/"):
            yield from _read_record_chunks(stream, chunk_bytes)
        elif line.strip():
            raise WarcError(f"Expected a record but found {line!r}")


def _read_header_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Read up to a blank line; return the header fields by lower-case name and the byte count."""
    fields, bytes_read, name = {}, 0, ""
    while line := stream.readline(min(max_bytes, _MAX_HEADER_BYTES) - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace")
        if not text.strip():
            break
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".lstrip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields, bytes_read


def _read_record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    fields, _ = _read_header_fields(stream, _MAX_HEADER_BYTES)
    header_names = {
        "record_id": "record-id",
        "record_type": "type",
        "url": "target-uri",
    }
    record = {
        column: fields.get(f"warc-{name}", "").strip("<>") or None
        for column, name in (header_names | {"refers_to": "refers-to"}).items()
    }
    if not fields.get("content-length", "").isdecimal():
        raise WarcError(f"{record['record_id']} has no length")
    length = int(fields["content-length"])
    if fields.get("content-type", "").startswith("application/http"):
        length -= _read_header_fields(stream, length)[1]
    digest, bytes_read = hashlib.sha256(), 0
    for chunk_no in count():
        read_size = min(chunk_bytes, length - bytes_read)
        if len(chunk := stream.read(read_size)) < read_size:
            raise WarcError(f"{record['record_id']} is cut off")
        digest.update(chunk)
        bytes_read += read_size
        is_last = bytes_read == length
        if is_last and record["record_type"] != "revisit":
            _verify_digest(fields, digest.digest())
        progress = {
            "is_last": is_last,
            "bytes_so_far": bytes_read,
            "digest_so_far": digest.hexdigest(),
        }
        yield record | {"chunk_no": chunk_no, "chunk": chunk} | progress
        if is_last:
            return


def _verify_digest(fields: dict[str, str], digest: bytes) -> None:
    """Verify a declared SHA-256 digest, which may be hex or base32 encoded."""
    algorithm, _, declared = (
        fields.get("warc-payload-digest", "").lower().partition(":")
    )
    if algorithm != "sha256" or declared == digest.hex():
        return
    if declared.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip("="):
        raise WarcError(f"{fields.get('warc-record-id')} does not match its digest")
