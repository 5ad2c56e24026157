"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Chunks are placed longest first, each into the open sequence with the smallest remaining capacity that fits it. A
segment tree over the remaining capacities finds that sequence in logarithmic time. Chunks of equal length are
interchangeable, as are sequences with equal remaining capacity, so one search places a whole run of chunks. The plan
therefore needs only a histogram of chunk lengths, yet packs the corpus globally rather than shard by shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.llm import batches
from groundstop.llm.steps import stage_step
from groundstop.llm.tokenizing import CachingEncoder, read_tokenizer
from groundstop.operators.ordering import rank_rows
from groundstop.runtime import collect_bounded, create_local_df

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2

_TOKEN_DTYPE = np.dtype("<u4")
_TEXT_BATCH_BYTES = 4 << 20


class Placement(NamedTuple):
    """Assigns a rank range of equal-length chunks to consecutive sequences, ``per_sequence`` chunks to each."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class OpenSequences:
    """Ranges of sequence ids bucketed by remaining capacity, with a segment tree over the non-empty buckets."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.largest_room = [0] * (2 * self.leaves)
        self.runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, sequences: range) -> None:
        """Register a range of sequences that each have room for ``free_space`` more tokens."""
        if free_space and sequences:
            self.runs[free_space].append(sequences)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fitting range for ``length`` and return ``(free_space, sequences)``, or None if none fits."""
        if self.largest_room[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node if self.largest_room[2 * node] >= length else 2 * node + 1
        free_space = node - self.leaves
        sequences = self.runs[free_space].pop()
        self._refresh(free_space)
        return free_space, sequences

    def _refresh(self, free_space: int) -> None:
        node = self.leaves + free_space
        self.largest_room[node] = free_space if self.runs[free_space] else 0
        while node := node // 2:
            self.largest_room[node] = max(
                self.largest_room[2 * node], self.largest_room[2 * node + 1]
            )


def plan_best_fit(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield best-fit decreasing placements. Their number depends only on the capacity ``c``, roughly as ``c log c``."""
    open_sequences = OpenSequences(capacity)
    num_opened = 0
    for length, total in sorted(length_counts.items(), reverse=True):
        num_placed = 0
        while num_pending := total - num_placed:
            free_space, sequences = open_sequences.take_tightest(length) or (
                capacity,
                None,
            )
            # Adding a chunk makes a sequence an even tighter fit, so it stays the best fit until no more chunks fit.
            per_sequence = min(free_space // length, num_pending)
            if sequences is None:
                sequences = range(
                    num_opened, num_opened := num_opened + num_pending // per_sequence
                )
            used = sequences[: num_pending // per_sequence]
            open_sequences.add(free_space, sequences[len(used) :])
            open_sequences.add(free_space - per_sequence * length, used)
            yield Placement(
                length,
                num_placed,
                num_placed := num_placed + per_sequence * len(used),
                used.start,
                per_sequence,
                capacity - free_space,
            )


def chunk_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize and chunk documents into ``doc_id, piece, start, length, ids``, with ``ids`` as little-endian uint32.

    ``eos_token_id`` is appended to every document, so null or empty text yields only that token. Only documents longer
    than ``capacity`` are split, and only their first chunk may be shorter than that. Every row is processed, even if
    its id is duplicated or null. Other columns are ignored.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def chunk_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in record_batches:
            encoder = encoder or CachingEncoder(tokenizer_definition)
            for batch_slice in batches.iter_batch_slices(
                batch["text"], _TEXT_BATCH_BYTES
            ):
                yield _pieces(
                    batch["doc_id"][batch_slice],
                    *encoder.encode(batch["text"][batch_slice], eos_token_id),
                    capacity,
                )

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(
        chunk_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with a ``doc_id``, a ``piece`` and a ``length`` up to ``capacity``.

    Sequences are numbered from 0 and filled contiguously. Equal-length chunks are placed in id order, so the result
    does not depend on partitioning. Other columns are preserved but stay out of the sort. Empty input returns no rows.
    """
    payload = F.struct(
        *(chunks[f"`{name}`"] for name in chunks.drop("sequence_id", "offset").columns)
    ).alias("whole")
    staged = stage_step(
        chunks.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "piece",
            "length",
            payload,
        )
    )
    length_counts = dict(
        collect_bounded(staged.groupBy("length").count(), capacity, "lengths of pieces")
    )
    if not all(
        length is not None and 0 < length <= capacity for length in length_counts
    ):
        raise ValueError(f"Pieces must have from 1 to {capacity} tokens")
    schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan = create_local_df(
        chunks.sparkSession, plan_best_fit(length_counts, capacity), schema
    )

    ranked = rank_rows(
        staged.drop("whole"), ["length"], ["doc_id", "piece", "row"], "rank"
    )
    relative_rank = F.col("rank") - 1 - F.col("first_rank")
    matched = ranked.join(F.broadcast(plan), "length").where(
        (relative_rank >= 0) & (F.col("rank") <= F.col("end_rank"))
    )
    assignments = matched.select(
        "row",
        (
            F.col("first_sequence")
            + F.call_function("div", relative_rank, F.col("per_sequence"))
        ).alias("sequence_id"),
        (
            F.col("first_offset")
            + relative_rank % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )
    return staged.join(assignments, "row").select("whole.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``sequence_id, doc_ids, offsets, ids`` per sequence. Offsets mark the boundaries for attention masking."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    first_chunk = batches.lengths_to_offsets(-(-np.diff(doc_offsets) // capacity))
    doc_index = batches.offsets_to_segment_ids(first_chunk)
    chunk_index = np.arange(first_chunk[-1])
    chunk_offsets = np.concatenate(
        [
            [0],
            doc_offsets[doc_index + 1]
            - capacity * (first_chunk[doc_index + 1] - 1 - chunk_index),
        ]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": (chunk_index - first_chunk[doc_index]).astype(np.int32),
            "start": chunk_offsets[:-1] - doc_offsets[doc_index],
            "length": np.diff(chunk_offsets),
            "ids": batches.split_buffer(
                token_ids.astype(_TOKEN_DTYPE, copy=False),
                chunk_offsets * _TOKEN_DTYPE.itemsize,
            ).cast(pa.binary()),
        }
    )
