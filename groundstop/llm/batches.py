"""Vectorized helpers for processing batches of text within a task, using NumPy views of the UTF-8 bytes."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WHITESPACE = b" \t\n\v\f\r"

_WORD_BYTE_MASK = bytes(byte not in WHITESPACE for byte in range(256))
_OUTPUT_BATCH_BYTES = 1 << 21
_OUTPUT_BATCH_ROWS = 4096


class WordSpans(NamedTuple):
    """Words delimited by ASCII whitespace, with their start and end byte offsets."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray


def iter_batch_slices(
    texts: pa.Array, target_bytes: int = 1 << 20, max_rows: int = 1 << 14
) -> Iterator[slice]:
    """Split a batch into row slices of similar byte size. Only a slice's last text can take it over ``target_bytes``."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        start_offset = end_offsets[start - 1] if start else 0
        remaining_bytes = int(end_offsets[-1] - start_offset) + 1
        slice_bytes = remaining_bytes / math.ceil(remaining_bytes / target_bytes)
        stop = min(
            int(np.searchsorted(end_offsets, start_offset + slice_bytes)) + 1,
            start + max_rows,
            len(texts),
        )
        yield slice(start, stop)
        start = stop


def concat_texts(texts: pa.Array, terminator: bytes) -> tuple[bytes, np.ndarray]:
    """Concatenate texts, each followed by ``terminator``, and return the buffer and offsets. Nulls count as empty."""
    binary_type = pa.large_binary()
    terminated = pc.binary_join_element_wise(
        texts.cast(binary_type).fill_null(b""),
        pa.scalar(b"", binary_type),
        pa.scalar(terminator, binary_type),
    )
    offsets = np.frombuffer(terminated.buffers()[1], np.int64, len(terminated) + 1)
    return terminated.buffers()[2].slice(0, offsets[-1]).to_pybytes(), offsets


def split_words(data: bytes) -> WordSpans:
    """Split a buffer on ASCII whitespace."""
    is_word_byte = np.frombuffer(data.translate(_WORD_BYTE_MASK), bool)
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    return WordSpans(
        split_buffer(
            np.frombuffer(data, np.uint8)[is_word_byte],
            lengths_to_offsets(ends - starts),
        ),
        starts,
        ends,
    )


def split_buffer(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a buffer at the given byte offsets into a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return each item's segment index, given the segment boundaries in ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the index of the first row in each run of consecutive identical rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def find(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search an ascending array. Return a mask of the queries found and their indices in the array."""
    if not len(sorted_values):
        return np.zeros(len(queries), bool), np.zeros(0, np.int64)
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    found = sorted_values[indices] == queries
    return found, indices[found]


def mixed(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row from 64-bit integer columns."""
    state = np.uint64(1)
    for values in columns:
        state = (values.view(np.uint64) + state) * np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> np.uint64(29)
    return state


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through a generator of tuples. Intended for rows that are expensive to process.

    Only one input row and a small batch of output rows are held as Python objects at a time.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(values) for values in zip(*rows)], schema=arrow_schema
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            tuple(value.as_py() for value in row)
            for batch in batches
            for row in zip(*batch.columns)
        )
        buffered_rows, buffered_size = [], 0
        for row in func(rows):
            buffered_rows.append(row)
            buffered_size += sum(
                len(value)
                for value in row
                if isinstance(value, (bytes, str, list, np.ndarray))
            )
            if (
                buffered_size >= _OUTPUT_BATCH_BYTES
                or len(buffered_rows) == _OUTPUT_BATCH_ROWS
            ):
                yield to_record_batch(buffered_rows)
                buffered_rows, buffered_size = [], 0
        if buffered_rows:
            yield to_record_batch(buffered_rows)

    return df.mapInArrow(process_partition, schema)
