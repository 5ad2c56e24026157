"""Compress numeric columns into a single binary payload (a parcel), so that they are shuffled as one row.

A Spark row costs tens of bytes and about a microsecond per shuffle. In a payload, an n-gram takes only a few bytes.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import zstandard

from groundstop.llm.batches import lengths_to_offsets, find_run_starts

# The header holds the row and column counts, and is followed by the byte width of each column.
_HEADER_FORMAT = "<qB"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
# Sentinel width for float64 columns. They are not split into byte planes, as repeated values compress best intact.
_FLOAT64_MARKER = 255
# Packing and unpacking a payload has a fixed overhead equivalent to about 700 rows, which this size amortizes.
_ROWS_PER_PAYLOAD = 6_000
_MOST_WAITING_BYTES = 64 << 20


class ShuffleBuffer:
    """Buffers a task's batches until they average one full payload per partition or reach the memory limit.

    Without buffering, the payload count would be batches times partitions, both of which grow with the corpus.
    """

    def __init__(self):
        self._batches = []
        self._rows = 0
        self._bytes = 0
        self._addresses = set()

    def add(
        self,
        partition_ids: np.ndarray,
        columns: Sequence[np.ndarray],
        rows: np.ndarray | None = None,
    ) -> Iterator[tuple[int, bytes]]:
        """Buffer all rows, or just ``rows``, which come in runs by partition id. Flush if the buffer is full."""
        partition_ids, *columns = (
            values if values.dtype.kind == "f" else downcast_integers(values)
            for values in (partition_ids, *columns)
        )
        if rows is not None:
            partition_ids, *columns = (
                values.take(rows) for values in (partition_ids, *columns)
            )
        starts = find_run_starts(partition_ids)
        self._batches.append(
            [
                partition_ids[starts],
                np.diff(starts, append=len(partition_ids)),
                *columns,
            ]
        )
        self._rows, self._bytes = self._rows + len(partition_ids), self._bytes + sum(
            values.nbytes for values in columns
        )
        self._addresses.update(partition_ids[starts].tolist())
        is_full = (
            self._rows >= _ROWS_PER_PAYLOAD * len(self._addresses)
            or self._bytes >= _MOST_WAITING_BYTES
        )
        return self.flush() if is_full else iter(())

    def flush(self) -> Iterator[tuple[int, bytes]]:
        """Empty the buffer and return one ``(partition_id, payload)`` pair per partition."""
        batches = self._batches
        runs_by_partition = defaultdict(list)
        self._batches, self._rows, self._bytes, self._addresses = [], 0, 0, set()
        for partition_ids, lengths, *columns in batches:
            offsets = lengths_to_offsets(lengths).tolist()
            for partition_id, start, stop in zip(
                partition_ids.tolist(), offsets, offsets[1:]
            ):
                runs_by_partition[partition_id].append(
                    [values[start:stop] for values in columns]
                )
        compressor = zstandard.ZstdCompressor(level=1)
        merged = (
            (partition_id, list(map(np.concatenate, zip(*runs))))
            for partition_id, runs in runs_by_partition.items()
        )
        return (
            (
                partition_id,
                _compress(
                    *_split_byte_planes(arrays), slice(0, len(arrays[0])), compressor
                ),
            )
            for partition_id, arrays in merged
        )


def pack_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length columns of doubles or non-negative integers into one payload."""
    return _compress(
        *_split_byte_planes(columns),
        slice(0, len(columns[0])),
        zstandard.ZstdCompressor(level=1),
    )


def deal(
    partition_ids: np.ndarray, columns: Sequence[np.ndarray]
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(partition_id, payload)`` for each run of consecutive rows with the same partition id."""
    (widths, planes), compressor = _split_byte_planes(
        columns
    ), zstandard.ZstdCompressor(level=1)
    offsets = [*find_run_starts(partition_ids).tolist(), len(partition_ids)]
    for start, stop in zip(offsets, offsets[1:]):
        yield int(partition_ids[start]), _compress(
            widths, planes, slice(start, stop), compressor
        )


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast integers to the smallest dtype that holds them. Random access is much faster when more rows fit in cache."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def row_count(parcel: bytes) -> int:
    """Return the number of rows in a payload."""
    return struct.unpack_from(_HEADER_FORMAT, parcel)[0]


def unpack_columns(payloads: Iterable[bytes]) -> list[np.ndarray]:
    """Decompress one or more payloads with the same schema and concatenate their columns."""
    payloads = list(payloads)
    decompressor = zstandard.ZstdDecompressor()
    start = 0
    body_start = _HEADER_BYTES + struct.unpack_from(_HEADER_FORMAT, payloads[0])[1]
    total_rows = sum(map(row_count, payloads))
    widths = payloads[0][_HEADER_BYTES:body_start]
    columns = [np.zeros((total_rows, 8), np.uint8) for _ in widths]
    for payload in payloads:
        count = row_count(payload)
        body = decompressor.decompressobj().decompress(payload[body_start:])
        buffer = np.frombuffer(body, np.uint8)
        for column, width in zip(columns, payload[_HEADER_BYTES:body_start]):
            if width == _FLOAT64_MARKER:
                column[start : start + count], buffer = (
                    buffer[: 8 * count].reshape(count, 8),
                    buffer[8 * count :],
                )
                continue
            for plane in range(width):
                column[start : start + count, plane], buffer = (
                    buffer[:count],
                    buffer[count:],
                )
        start += count
    return [
        column.view("<f8" if width == _FLOAT64_MARKER else "<i8").ravel()
        for column, width in zip(columns, widths)
    ]


def build_sort_keys(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return one integer key per row that preserves the columns' lexicographic order. Equal rows get equal keys."""
    keys, key_range = 0, 1
    for values in columns:
        radix = int(values.max(initial=0)) + 1
        if key_range * radix >= 2**63:
            distinct_keys, keys = np.unique(keys, return_inverse=True)
            key_range = len(distinct_keys)
        keys = keys * radix + values
        key_range = key_range * radix
    return keys


def sum_by_key(
    columns: Sequence[np.ndarray], values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group by ``columns`` and return one row index and the sum of ``values`` per group, in key order."""
    row_bits = len(values).bit_length()
    digits, row_indices, order = (
        _pack_key_bits(columns, 63 - row_bits),
        np.arange(len(values)),
        slice(None),
    )
    # Sorting plain integers is several times faster than argsort, so pack the row indices into the low bits.
    for digit in reversed(digits):
        keys = digit[order] << row_bits
        keys |= row_indices
        keys.sort()
        order = row_indices[order][keys & (2**row_bits - 1)]
    starts = find_run_starts(keys >> row_bits, *(digit[order] for digit in digits[1:]))
    return order[starts], np.add.reduceat(values[order], starts)


def approximate_argsort(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Argsort by the first column and as many further key bits as fit in one sort pass, to improve compression."""
    row_bits = len(columns[0]).bit_length()
    keys = _pack_key_bits(columns, 63 - row_bits)[0] << row_bits
    keys |= np.arange(len(keys))
    keys.sort()
    keys &= 2**row_bits - 1
    return keys


def _pack_key_bits(columns: Sequence[np.ndarray], digit_bits: int) -> list[np.ndarray]:
    """Concatenate the columns' significant bits and split them into ``digit_bits``-bit digits, most significant first."""
    digits = [np.zeros(len(columns[0]), np.int64)]
    free_bits = digit_bits
    for values in columns:
        width = int(values.max(initial=0)).bit_length()
        while width > free_bits:
            width -= free_bits
            digits[-1] = digits[-1] << free_bits | values >> width
            digits.append(np.zeros(len(values), np.int64))
            values = values & (2**width - 1)
            free_bits = digit_bits
        digits[-1] <<= width
        digits[-1] |= values
        free_bits -= width
    return digits


def _split_byte_planes(columns: Sequence[np.ndarray]) -> tuple[bytes, list[np.ndarray]]:
    """Split integer columns into byte planes, omitting unused ones. High bytes vary little, so they compress well."""
    widths, planes = [], []
    for values in columns:
        if values.dtype.kind == "f":
            widths.append(_FLOAT64_MARKER)
            planes.append(values.astype("<f8", copy=False))
        else:
            widths.append((int(values.max(initial=0)).bit_length() + 7) // 8)
            planes += [
                (values >> 8 * plane).astype(np.uint8) for plane in range(widths[-1])
            ]
    return bytes(widths), planes


def _compress(
    widths: bytes,
    planes: list[np.ndarray],
    rows: slice,
    compressor: zstandard.ZstdCompressor,
) -> bytes:
    parts = [struct.pack(_HEADER_FORMAT, rows.stop - rows.start, len(widths)), widths]
    stream = compressor.compressobj(size=sum(plane[rows].nbytes for plane in planes))
    for plane in planes:
        # Flush the block so that each plane is entropy-coded separately.
        parts += stream.compress(plane[rows].tobytes()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*parts, stream.flush()])
