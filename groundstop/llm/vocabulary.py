"""Build a frequency-ranked vocabulary from a corpus and encode the corpus as word ids.

A text's tokens are its words, with A to Z lower-cased, followed by an EOS marker. The vocabulary is a DataFrame of
any size. Texts are processed in blocks, and each block counts and looks up a word only once, which avoids hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.llm import parcels
from groundstop.llm.batches import (
    concat_texts,
    offsets_to_segment_ids,
    iter_batch_slices,
    split_words,
)
from groundstop.llm.steps import stage_step
from groundstop.runtime import (
    collect_bounded,
    get_partition_count,
    release_staged,
    choose_task_count,
)

UNKNOWN = 0
BLOCK_BYTES = 8 << 20
# A document number is its block number followed by this many bits for its position within the block.
POSITION_BITS = 14

# This byte never occurs in valid UTF-8, so no word can collide with the EOS marker.
_EOS_MARKER = b"\xff"
_ROW_BITS = 33
_WORDS_PER_TASK = (10_000, 150_000)
_LISTED_WORDS = 1 << 16


class WordCounts(NamedTuple):
    """Run-length encoded counts by word id. Counts descend with the id, so N tokens give under sqrt(2 N) runs."""

    first_numbers: np.ndarray
    counts: np.ndarray
    words: np.ndarray

    @property
    def tokens(self) -> int:
        """The total token count."""
        return int(self.counts @ self.words)

    def of(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the count for each word id, or zero for ``UNKNOWN``."""
        run_indices = np.searchsorted(
            self.first_numbers, np.arange(_LISTED_WORDS), side="right"
        ).take(word_ids, mode="clip")
        rare_indices = np.flatnonzero(word_ids >= _LISTED_WORDS)
        run_indices[rare_indices] = np.searchsorted(
            self.first_numbers, word_ids[rare_indices], side="right"
        )
        return np.append(0, self.counts)[run_indices]


@dataclass(frozen=True)
class Vocabulary:
    """The ``word, number`` table of training words, with ids from 1 by descending count, and the EOS marker's id."""

    table: DataFrame
    counts: WordCounts
    end: int

    def encode(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Encode new documents in the block format of :func:`encode_corpus`. None are marked as training data."""
        local_blocks_df, block_no = _numbered(
            _encode_local_blocks(docs, F.lit(False), block_bytes)
        )
        return _remap_to_vocabulary(local_blocks_df, block_no, self)


def encode_corpus(
    docs: DataFrame, is_training: Column, block_bytes: int = BLOCK_BYTES
) -> tuple[Vocabulary, DataFrame]:
    """Build a vocabulary from the rows where ``is_training`` is true and encode all rows with it. Texts are read once.

    The rows are returned as staged blocks ``block_no, doc_ids, documents, tokens``. ``documents`` holds each
    document's length and training flag, and ``tokens`` holds the word ids, both packed with ``parcels.pack_columns``.
    """
    local_blocks_df, block_no = _numbered(
        _encode_local_blocks(docs, is_training, block_bytes)
    )
    block_counts_df = local_blocks_df.select(
        F.inline(F.arrays_zip("words", "counts"))
    ).where("counts > 0")
    word_counts_df = block_counts_df.groupBy(F.col("words").alias("word")).agg(
        F.sum("counts").alias("count")
    )
    ranked_df, rank = _numbered(word_counts_df.orderBy(F.desc("count"), "word"))
    vocab_df = ranked_df.select("word", "count", (rank + 1).alias("number"))

    total_tokens, eos_id = vocab_df.agg(
        F.sum("count"), F.max(F.when(F.col("word") == _EOS_MARKER, F.col("number")))
    ).first()
    runs_df = vocab_df.groupBy("count").agg(
        F.min("number").alias("first"), F.count("*").alias("words")
    )
    runs = collect_bounded(
        runs_df.select("first", "count", "words"),
        math.isqrt(2 * (total_tokens or 0)),
        "distinct counts",
    )
    counts = WordCounts(*np.array(sorted(runs), np.int64).reshape(-1, 3).T.copy())
    vocabulary = Vocabulary(vocab_df.drop("count"), counts, eos_id or UNKNOWN)
    return vocabulary, _remap_to_vocabulary(local_blocks_df, block_no, vocabulary)


def _numbered(df: DataFrame) -> tuple[DataFrame, Column]:
    """Stage a DataFrame and return it with a zero-based row number expression that needs no shuffle."""
    staged_df = stage_step(df.withColumn("position", F.monotonically_increasing_id()))
    partition_id = F.shiftright("position", _ROW_BITS).cast("int")
    partition_sizes = dict(staged_df.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [
            0,
            *(
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
        ]
    )
    partition_offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        partition_id
    ]
    return staged_df, partition_offset + F.col("position").bitwiseAND(2**_ROW_BITS - 1)


def _encode_local_blocks(
    docs: DataFrame, is_training: Column, block_bytes: int
) -> DataFrame:
    """Dictionary-encode each block against its own ``words`` list, with word ``counts`` from training documents."""

    def to_list_array(values: pa.Array | np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays([0, len(values)], values)

    def encode_block(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, text_offsets = concat_texts(batch["text"], b" " + _EOS_MARKER + b" ")
        words = split_words(data.lower())
        doc_offsets = np.searchsorted(words.starts, text_offsets)
        encoded = pc.dictionary_encode(words.values)
        tokens = encoded.indices.to_numpy()
        training_mask = batch["trains"].to_numpy(zero_copy_only=False)
        columns = {
            "doc_ids": to_list_array(batch["doc_id"]),
            "documents": [
                parcels.pack_columns(
                    [np.diff(doc_offsets), training_mask.astype(np.int64)]
                )
            ],
            "tokens": [parcels.pack_columns([tokens])],
            "words": to_list_array(encoded.dictionary.cast(pa.binary())),
            "counts": to_list_array(
                np.bincount(
                    tokens[training_mask[offsets_to_segment_ids(doc_offsets)]],
                    minlength=len(encoded.dictionary),
                )
            ),
        }
        return pa.record_batch(columns)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            encode_block(batch[row_slice])
            for batch in batches
            for row_slice in iter_batch_slices(
                batch["text"], block_bytes, 2**POSITION_BITS
            )
        )

    input_df = docs.select(
        F.col("doc_id").cast("bigint"),
        "text",
        F.coalesce(is_training, F.lit(False)).alias("trains"),
    )
    schema = "doc_ids array<bigint>, documents binary, tokens binary, words array<binary>, counts array<bigint>"
    return input_df.mapInArrow(encode_partition, schema)


def _remap_to_vocabulary(
    local_blocks_df: DataFrame, block_no: Column, vocabulary: Vocabulary
) -> DataFrame:
    """Remap block-local token ids to vocabulary ids, then stage the result and release the staged input."""

    def pack_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_nos, *columns = (
                values.to_numpy() for values in batch.sort_by("block_no").columns
            )
            yield pa.record_batch(
                list(map(list, zip(*parcels.deal(block_nos, columns)))),
                ["block_no", "parcel"],
            )

    def remap_block(block: pa.Table, mappings: pa.Table) -> pa.Table:
        (tokens,) = parcels.unpack_columns(block["tokens"].to_pylist())
        vocab_ids = np.full(tokens.max() + 1, UNKNOWN)
        if len(mappings):
            np.put(vocab_ids, *parcels.unpack_columns(mappings["parcel"].to_pylist()))
        return block.drop_columns("tokens").append_column(
            "tokens", pa.array([parcels.pack_columns([vocab_ids[tokens]])])
        )

    block_words_df = local_blocks_df.select(
        block_no.alias("block_no"), F.posexplode("words").alias("place", "word")
    )
    # Derive the partition count from the vocabulary size so each partition fits in a hash table, avoiding a sort.
    num_partitions = choose_task_count(
        local_blocks_df.sparkSession,
        int(vocabulary.counts.words.sum()),
        _WORDS_PER_TASK,
    )
    num_partitions = max(num_partitions, get_partition_count(local_blocks_df))
    vocab_df = vocabulary.table.repartition(num_partitions, "word").hint("shuffle_hash")
    mappings_df = (
        block_words_df.repartition(num_partitions, "word")
        .join(vocab_df, "word")
        .select("block_no", "place", "number")
    )
    mappings_df = mappings_df.mapInArrow(
        pack_by_block, "block_no bigint, parcel binary"
    )
    blocks_df = local_blocks_df.select(
        block_no.alias("block_no"), "doc_ids", "documents", "tokens"
    )
    cogrouped = blocks_df.groupBy("block_no").cogroup(mappings_df.groupBy("block_no"))
    staged_df = stage_step(cogrouped.applyInArrow(remap_block, blocks_df.schema))
    release_staged(local_blocks_df)
    return staged_df
