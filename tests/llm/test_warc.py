"""Test WARC round trips and compatibility with external readers."""

import base64
import gzip
import hashlib
import io
import json
import random
from pathlib import Path

from pyspark.sql import functions as F

from groundstop.llm import jobs, warc
from groundstop.runtime import create_local_df
from tests.support import assert_same_rows, index_by_key

# Synthetic pages, some of which mimic WARC record framing.
PAGES = [
    (5, "https://example.com/a", "<p>same</p>"),
    (2, "https://example.com/b\r\nWARC-Type: forged", "<p>same</p>"),
    (9, None, "<p>same</p>"),
    (None, "https://example.com/é", "<p>same</p>"),
    (4, "", None),
    (3, "https://example.com/c", ""),
    (-6, "https://example.com/d", "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
    (7, "https://example.com/e", "long " * 600_000),
    (8, "https://example.com/f", "twice"),
    (8, "https://example.com/f", "twice"),
    (10, "https://example.com/g", "twice"),
]


def pages(spark, rows):
    df = create_local_df(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(2)
    return df.withColumns(
        {"payload": F.lit(1), "content": F.lit(2), "first_id": F.lit(3)}
    )


def make_warc_record(record_number, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:n:{record_number}>\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def local(path):
    return Path(path.removeprefix("file:"))


def test_round_trip_preserves_pages_and_stores_duplicates_as_revisits(
    spark, tmp_path, as_if_large
):
    archives = warc.write_archives(
        pages(spark, PAGES), tmp_path / "streams", archive_bytes=100
    )
    records = warc.read_records(
        warc.read_index(warc.normalise_archives(archives, tmp_path / "members"))
    )
    canonical_ids = {"<p>same</p>": 2, "": 3, "twice": 8}
    expected = [
        {
            "page_id": page_id,
            "payload_bytes": len((html or "").encode()),
            "payload_digest": base64.b32encode(
                hashlib.sha1((html or "").encode()).digest()
            ).decode(),
            "record_type": (
                "response"
                if canonical_ids.get(html or "", page_id) == page_id
                else "revisit"
            ),
            "refers_to": (
                None
                if canonical_ids.get(html or "", page_id) == page_id
                else canonical_ids[html or ""]
            ),
        }
        for page_id, _, html in PAGES
    ]
    assert_same_rows(warc.resolve_revisits(records), expected)
    payloads = {
        row.page_id: row.payload.decode()
        for row in records.where("record_type = 'response'").collect()
    }
    assert payloads == {
        page_id: html for page_id, _, html in PAGES if page_id in payloads
    }
    assert archives.count() > 2


def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, tmp_path):
    records = [
        make_warc_record(0, b""),
        make_warc_record(1, bytes(range(256)) * 9000),
        make_warc_record(2, b"\r\n\r\nWARC/1.0\r\n"),
    ]
    warc_bytes = b"".join(records)
    input_dir = tmp_path / "raw files+%41"
    input_dir.mkdir()
    # The last two archives are intentionally corrupt.
    sources = {
        "whole.warc.gz": (gzip.compress(warc_bytes), 3),
        "members.warc.gz": (
            gzip.compress(warc_bytes[:50]) + gzip.compress(warc_bytes[50:]),
            3,
        ),
        "plain.warc": (warc_bytes, 3),
        "hollow.warc.gz": (gzip.compress(b""), 0),
        "cut.warc.gz": (gzip.compress(warc_bytes)[:3000], 1),
        "garbled.warc.gz": (gzip.compress(records[0] + b"no record"), 1),
    }
    for name, (content, _) in sources.items():
        (input_dir / name).write_bytes(content)

    jobs.index_archives(spark, input_dir, tmp_path)
    archives_by_source = index_by_key(
        jobs.index_archives(spark, input_dir, tmp_path), "source"
    )
    assert (
        len(list((tmp_path / "archives").iterdir()))
        == 2 * len(archives_by_source)
        == 2 * len(sources)
    )
    for source, row in archives_by_source.items():
        name, content = local(source).name, local(row["path"]).read_bytes()
        index = [
            json.loads(line)
            for line in local(row["index_path"]).read_text().splitlines()
        ]
        members = [
            gzip.decompress(content[entry["offset"] :][: entry["length"]])
            for entry in index
        ]
        assert members == records[: sources[name][1]]
        assert gzip.decompress(content) == b"".join(members)
        assert [entry["record_id"] for entry in index] == [
            f"<urn:n:{i}>" for i in range(row["records"])
        ]
        assert (row["size"], row["problem"] is not None) == (
            len(content),
            name.startswith(("cut", "garbled")),
        )


def test_truncated_record_larger_than_buffer_leaves_valid_gzip(monkeypatch):
    monkeypatch.setattr(warc, "_HELD_BYTES", 1000)
    large_record = make_warc_record(0, random.Random(1).randbytes(3 << 20))
    members = io.BytesIO()
    index = io.BytesIO()
    # The second record is intentionally truncated.
    source = large_record + large_record[:-1000]
    assert warc._recompress_records(io.BytesIO(source), members, index, 1) == (
        members.tell(),
        1,
        "A record is cut short",
    )
    assert gzip.decompress(members.getvalue()) == source
    assert (
        gzip.decompress(members.getvalue()[: json.loads(index.getvalue())["length"]])
        == large_record
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    archives = warc.normalise_archives(
        warc.write_archives(pages(spark, []), tmp_path), tmp_path
    )
    assert warc.resolve_revisits(warc.read_records(warc.read_index(archives))).isEmpty()
