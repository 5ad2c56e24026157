"""WARC utilities: write pages, make gzipped archives seekable, and read records by offset.

An archive compressed as a single gzip stream is not splittable: one task must read it sequentially.
:func:`normalise_archives` pays that cost once. It rewrites each record as a separate gzip member and stores the offsets
in a sidecar index, which allows random access to records and splitting an archive across tasks.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import posixpath
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.llm.batches import map_partition_rows
from groundstop.llm.task_files import open_file, publishing
from groundstop.llm.warc_records import (
    RECORD_END,
    digest,
    format_record,
    read_block,
    read_header,
)
from groundstop.operators.lookup import LookupTable
from groundstop.runtime import stage, choose_task_count
from groundstop.sources import files

ARCHIVE_BYTES = 1 << 30
GZIP_LEVEL = 6

_BYTES_PER_TASK = (1 << 20, 1 << 27)
_READ_BYTES = 1 << 18
_MEMBER_BUFFER_BYTES = 1 << 22
_HELD_BYTES = 1 << 24
_CORRUPTION_ERRORS = (ValueError, EOFError, zlib.error, gzip.BadGzipFile)
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The standard WARC profile URI for a revisit record with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_INDEXED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
}


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to single-stream gzip archives and return their ``path, size``.

    Payloads are deduplicated by html, treating null as empty. The page with the smallest id is a ``response``, and its
    duplicates are ``revisit`` records that refer to it and store no payload. Null ids sort last, and rows with the same
    id and html produce identical records. A null URL is written as ``about:blank``, and whitespace in URLs is
    percent-encoded. Other columns are ignored, and empty input produces no archives. Use the returned paths instead of
    listing the folder, which may contain duplicate archives left by failed task attempts.
    """
    folder = files.qualify_path(pages.sparkSession, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages_df = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    content_counts_df = pages_df.groupBy("content").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("pages")
    )
    pages_df = LookupTable(
        content_counts_df.where("pages > 1").drop("pages"), ["content"]
    ).attach(pages_df)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for first_row in rows:
            path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            compressor = zlib.compressobj(1, wbits=_GZIP_WBITS)
            with publishing(path) as archive:
                size = 0
                for page in chain([first_row], rows):
                    if (
                        size := size
                        + archive.write(
                            compressor.compress(_format_page_record(*page, warc_date))
                        )
                    ) >= archive_bytes:
                        break
                size += archive.write(compressor.flush())
            yield path, size

    pages_df = pages_df.select(
        "page_id", "url", "payload", F.coalesce("first_id", "page_id")
    )
    return stage(
        map_partition_rows(pages_df, write_partition, "path string, size bigint")
    )


def normalise_archives(
    archives: DataFrame, folder: str, level: int = GZIP_LEVEL
) -> DataFrame:
    """Rewrite the archives listed by ``path, size`` with one gzip member per record, and index them.

    Returns ``source, path, size, index_path, records, problem``. Each source is decompressed in one streaming pass, and
    record bytes are preserved. Uncompressed and multi-member sources are also supported. The index has one JSON line
    per record. A corrupt source is indexed up to the first error, which is reported in ``problem``. Source paths are
    deduplicated, and null paths are ignored. Output names derive from the source paths, so reruns are idempotent.
    """
    spark = archives.sparkSession
    sources_df = archives.where(F.col("path").isNotNull())
    folder = files.qualify_path(spark, folder)

    def normalise_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (source,) in rows:
            stem = posixpath.basename(source).removesuffix(".gz").removesuffix(".warc")
            path = f"{folder}/{stem}-{hashlib.sha1(source.encode()).hexdigest()[:12]}.warc.gz"
            with open_file(source) as file, publishing(
                f"{path}.idx"
            ) as index_file, publishing(path) as output_file:
                size, record_count, error = _recompress_records(
                    _open_decompressed(file), output_file, index_file, level
                )
            yield source, path, size, f"{path}.idx", record_count, error

    num_tasks = choose_task_count(
        spark, sources_df.agg(F.sum("size")).first()[0] or 0, _BYTES_PER_TASK
    )
    schema = "source string, path string, size bigint, index_path string, records bigint, problem string"
    return stage(
        map_partition_rows(
            sources_df.select("path").distinct().repartitionByRange(num_tasks, "path"),
            normalise_partition,
            schema,
        )
    )


def read_index(archives: DataFrame) -> DataFrame:
    """Read ``path, offset, length, record_type, record_id, url`` from the sidecar indexes of normalised archives."""

    def read_entries(rows: Iterator[tuple]) -> Iterator[tuple]:
        for path, index_path in rows:
            with open_file(index_path) as file:
                for entry in map(json.loads, io.BufferedReader(file, _READ_BYTES)):
                    yield path, *(
                        entry[name] for name in ("offset", "length", *_INDEXED_FIELDS)
                    )

    schema = "path string, offset bigint, length bigint, record_type string, record_id string, url string"
    return stage(
        map_partition_rows(archives.select("path", "index_path"), read_entries, schema)
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by a full or filtered index, keeping adjacent records in the same partition.

    Returns ``page_id, url, record_type, record_id, refers_to, payload_digest, payload``. The payload is the HTTP body,
    or the entire block if it has no HTTP header. The digest is computed from the bytes that were read.
    """

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for path, entries in groupby(rows, lambda row: row[0]):
            with io.BufferedReader(open_file(path), _READ_BYTES) as file:
                for _, offset, length in entries:
                    file.seek(offset)
                    yield _parse_record(zlib.decompress(file.read(length), _GZIP_WBITS))

    num_tasks = choose_task_count(
        index.sparkSession, index.agg(F.sum("length")).first()[0] or 0, _BYTES_PER_TASK
    )
    offset_bucket = F.floor(F.col("offset") / _MEMBER_BUFFER_BYTES)
    partitioned_df = index.select("path", "offset", "length").repartition(
        num_tasks, "path", offset_bucket
    )
    metadata_schema = "page_id bigint, url string, record_type string, record_id string, refers_to string, payload_digest string"
    return map_partition_rows(
        partitioned_df.sortWithinPartitions("path", "offset"),
        read_partition,
        f"{metadata_schema}, payload binary",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to`` for each response and revisit.

    A revisit takes the size, digest and page id of the response it refers to, or nulls if that response is missing.
    """
    pages_df = records.where(F.col("record_type").isin("response", "revisit"))
    metadata_df = stage(
        pages_df.withColumn("payload_bytes", F.length("payload").cast("bigint")).drop(
            "payload", "url"
        )
    )
    responses_df = metadata_df.where("record_type = 'response'")
    revisits_df = metadata_df.where("record_type = 'revisit'")
    referenced_df = responses_df.join(
        revisits_df.select(F.col("refers_to").alias("record_id")).distinct(),
        "record_id",
    )
    original = F.min(F.struct("page_id", "payload_bytes", "payload_digest")).alias("of")
    resolved_df = LookupTable(
        referenced_df.groupBy("record_id").agg(original), ["record_id"]
    ).attach(revisits_df, ["refers_to"])
    return responses_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.lit(None).cast("bigint").alias("refers_to"),
    ).union(
        resolved_df.select(
            "page_id",
            "of.payload_bytes",
            "of.payload_digest",
            "record_type",
            "of.page_id",
        )
    )


def _format_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    first_id: int | None,
    warc_date: str,
) -> bytes:
    checksum = digest(payload)
    is_revisit = page_id != first_id

    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{target_page_id}:{checksum}').urn}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{checksum}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(first_id) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _open_decompressed(file: BinaryIO) -> BinaryIO:
    stream = io.BufferedReader(file, _READ_BYTES)
    return (
        gzip.GzipFile(fileobj=stream, mode="rb")
        if stream.peek(2).startswith(b"\x1f\x8b")
        else stream
    )


def _recompress_records(
    source: BinaryIO, output_file: BinaryIO, index_file: BinaryIO, level: int
) -> tuple[int, int, str | None]:
    """Recompress and index each record. Return the bytes written, the record count and the error message, if any."""
    size = record_count = 0
    try:
        while header := read_header(source):
            offset = size
            for chunk in _compress_member(
                chain([header.raw], read_block(source, header), [RECORD_END]), level
            ):
                size += output_file.write(chunk)
            fields = {
                name: header.fields.get(field)
                for name, field in _INDEXED_FIELDS.items()
            }
            index_file.write(
                json.dumps(
                    {"offset": offset, "length": size - offset, **fields}
                ).encode()
                + b"\n"
            )
            record_count += 1
    except _CORRUPTION_ERRORS as error:
        return size, record_count, str(error)
    return size, record_count, None


def _compress_member(parts: Iterable[bytes], level: int) -> Iterator[bytearray]:
    """Compress one record as a gzip member, buffering it until complete so that a corrupt record emits nothing.

    A record too large to buffer is streamed. If it is corrupt, its member is finalised so the file remains valid gzip.
    """
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    buffer = bytearray()
    has_emitted = False
    try:
        for part in parts:
            buffer += compressor.compress(part)
            if len(buffer) >= _HELD_BYTES:
                yield buffer
                buffer, has_emitted = bytearray(), True
    except _CORRUPTION_ERRORS:
        if has_emitted:
            yield buffer + compressor.flush()
        raise
    yield buffer + compressor.flush()


def _parse_record(record: bytes) -> tuple:
    stream = io.BytesIO(record)
    header = read_header(stream)
    payload = stream.read(header.block_length)
    get_field = header.fields.get
    if get_field("content-type", "").startswith("application/http"):
        payload = payload.partition(RECORD_END)[2]
    page_id = (
        int(get_field("page-id"))
        if get_field("page-id", "").removeprefix("-").isdecimal()
        else None
    )
    field_names = "warc-target-uri", "warc-type", "warc-record-id", "warc-refers-to"
    return page_id, *map(get_field, field_names), digest(payload), payload
