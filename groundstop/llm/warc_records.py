"""The WARC 1.1 (ISO 28500) record format: header fields followed by a block of ``Content-Length`` bytes."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"

_COPY_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 24


class WarcHeader(NamedTuple):
    """A record's raw header bytes and its parsed fields, keyed by lower-case name."""

    raw: bytes
    fields: dict[str, str]

    @property
    def block_length(self) -> int:
        """The length of the content block in bytes."""
        return int(self.fields["content-length"])


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete record, omitting fields whose value is ``None``."""
    header_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return (
        "\r\n".join(
            ["WARC/1.1", *header_lines, f"Content-Length: {len(block)}"]
        ).encode()
        + RECORD_END
        + block
        + RECORD_END
    )


def read_header(stream: BinaryIO) -> WarcHeader | None:
    """Parse the next header, skipping leading blank lines. Return ``None`` at the end of the stream."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"Expected a record, but found {line[:40]!r}")
    raw, fields, name = bytearray(line), {}, ""
    while (line := stream.readline(_MAX_HEADER_BYTES)) not in (b"\r\n", b"\n"):
        raw += line
        if not line or len(raw) > _MAX_HEADER_BYTES:
            raise ValueError("A record's header does not end")
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("A record does not state its length")
    return WarcHeader(bytes(raw + line), fields)


def read_block(stream: BinaryIO, header: WarcHeader) -> Iterator[bytes]:
    """Yield the content block that follows a header in chunks of bounded size."""
    remaining = header.block_length
    while remaining:
        chunk = stream.read(min(remaining, _COPY_BYTES))
        if not chunk:
            raise ValueError("A record is cut short")
        remaining -= len(chunk)
        yield chunk


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in upper-case base32, the encoding used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()
