"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Both sides fingerprint each window of words by its k-gram with the smallest hash. Identical windows select the same
k-gram, so joining on fingerprints finds every shared window. Each match is then expanded to the windows around it and
their words are compared, which also keeps the result exact under hash collisions.

The benchmark side of each join has one row per join key, so a phrase shared by many items and many documents never
causes a many-to-many join explosion.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from groundstop.llm import spans
from groundstop.llm.batches import (
    mixed,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_starts,
    iter_batch_slices,
)
from groundstop.llm.selection import exclude_by_ids
from groundstop.operators.lookup import LookupTable
from groundstop.runtime import stage

WINDOW_WORDS = 10
GRAM_WORDS = 7

# Words are runs of ASCII digits, ASCII letters (lower-cased) and non-ASCII bytes.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
# The Bloom filter has 2 ** 16 to 2 ** 22 blocks of 64 bits, so it uses at most 32 MiB.
_FILTER_ADDRESS_BITS = (16, 22)
_FILTER_PROBE_SHIFTS = (40, 46, 52, 58)
_FINGERPRINT_JOIN_KEYS = ["fingerprint", "window_words"]
_WINNOWED_SCHEMA = """struct<n_words: bigint, seeds: array<struct<
    fingerprint: bigint, window_words: int, position: bigint, words: array<binary>
>>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Return ``doc_id, n_words, passages, item_ids`` for every document, given a benchmark of ``item_id, text``.

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter. ``passages`` holds
    the disjoint spans of word positions covered by matching windows, and ``item_ids`` the sorted ids of their items.
    Null and empty texts have no words and match nothing. Each row is evaluated independently, regardless of its id.
    Item ids are deduplicated, and an item with a null id contributes passages but is not listed. Other columns are
    ignored, and either table may be empty.

    Documents are scanned once. A bounded-size Bloom filter prunes fingerprints that cannot match before the join.
    """
    items_df = benchmark.select(
        "item_id", _winnow_text(window_words, gram_words).alias("text")
    )
    item_seeds_df = stage(items_df.select("item_id", F.inline("text.seeds")))
    fingerprints = LookupTable(
        item_seeds_df.select(
            *_FINGERPRINT_JOIN_KEYS, F.lit(True).alias("is_hit")
        ).distinct(),
        _FINGERPRINT_JOIN_KEYS,
    )
    (window_lengths,) = fingerprints.table.agg(F.collect_set("window_words")).first()
    winnowed = _winnow_text(
        window_words,
        gram_words,
        window_lengths,
        _build_bloom_filter(fingerprints.table, fingerprints.row_count),
    )
    winnowed_docs_df = stage(
        docs.select("doc_id", winnowed.alias("text")).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )

    hits_df = fingerprints.attach(
        winnowed_docs_df.select("row", F.inline("text.seeds"))
    ).where("is_hit")
    shared_windows_df = _shared_windows(
        _expand_seeds_to_windows(hits_df, "row"),
        _expand_seeds_to_windows(item_seeds_df, "item_id"),
    )
    matches_df = shared_windows_df.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("passages"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    matches_df = matches_df.withColumn("passages", spans.merge_spans(F.col("passages")))
    joined_df = LookupTable(matches_df, ["row"]).attach(
        winnowed_docs_df.select("doc_id", "row", "text.n_words")
    )
    return joined_df.select(
        "doc_id",
        "n_words",
        *(F.coalesce(name, F.array()).alias(name) for name in matches_df.columns[1:]),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents that contain no benchmark window, preserving all columns.

    Rows with the same id, including null, are all dropped if any of them is contaminated. The ids of the matching
    items are not needed here, so they are not collected.
    """
    null_id_benchmark_df = benchmark.select(
        F.lit(None).cast("bigint").alias("item_id"), "text"
    )
    return exclude_by_ids(
        docs,
        find_contamination(docs, null_id_benchmark_df, window_words).where(
            F.size("passages") > 0
        ),
    )


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes, taking the rightmost on ties."""
    num_windows = max(len(hashes) - width + 1, 0)
    min_hashes = hashes[:num_windows].copy()
    min_offsets = np.zeros(num_windows, np.int64)
    for offset in range(1, width):
        candidates = hashes[offset : offset + num_windows]
        min_offsets = np.where(candidates <= min_hashes, offset, min_offsets)
        np.minimum(min_hashes, candidates, out=min_hashes)
    return np.arange(num_windows) + min_offsets


def _expand_seeds_to_windows(seeds: DataFrame, id_col: str) -> DataFrame:
    """Explode each seed into every ``window`` that contains its k-gram, with its ``start`` and ``end`` positions."""
    length = F.col("window_words")
    exploded_df = seeds.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size("words") - length))
    )
    window = F.array_join(
        F.slice("words", F.col("shift") + 1, length).cast("array<string>"), " "
    )
    start = F.col("position") + F.col("shift")
    return exploded_df.select(
        id_col,
        window.alias("window"),
        start.alias("start"),
        (start + length).alias("end"),
    )


def _shared_windows(of_docs: DataFrame, of_items: DataFrame) -> DataFrame:
    """Return the document windows that also occur in benchmark items, with the matching ``item_ids``.

    Ids are only collected for windows found in documents, so no intermediate array is larger than one in the result.
    """
    distinct_windows_df = of_docs.select(
        "window", F.lit(True).alias("occurs")
    ).distinct()
    matched_items_df = (
        LookupTable(distinct_windows_df, ["window"])
        .attach(of_items.select("item_id", "window"))
        .where("occurs")
    )
    window_items_df = matched_items_df.groupBy("window").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return (
        LookupTable(window_items_df, ["window"])
        .attach(of_docs)
        .where(F.col("item_ids").isNotNull())
    )


def _winnow_text(
    window_words: int,
    gram_words: int,
    window_lengths: Sequence[int] | None = None,
    bloom_filter: np.ndarray | None = None,
) -> Column:
    """Compute the word count of ``text`` and its fingerprints, each with the words of all windows that contain it.

    An item is winnowed at its own window length. A document is winnowed at each of the benchmark's ``window_lengths``.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_WINNOWED_SCHEMA))

    def winnow_texts(texts: pa.Array) -> Iterator[dict]:
        tokenized = [
            (text or b"").translate(_NORMALIZATION_TABLE).split()
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        words = list(chain.from_iterable(tokenized))
        word_counts = np.array([len(tokens) for tokens in tokenized])
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        offsets = lengths_to_offsets(word_counts)
        text_window_lengths = np.minimum(word_counts, window_words)
        text_ids = offsets_to_segment_ids(offsets)
        seeds = [[] for _ in tokenized]

        for length in (
            set(text_window_lengths.tolist()) - {0}
            if window_lengths is None
            else window_lengths
        ):
            gram_size = min(gram_words, length)
            gram_hashes = mixed(
                hashes[shift : shift + max(len(words) - gram_size + 1, 0)]
                for shift in range(gram_size)
            )
            positions = winnow(gram_hashes, length - gram_size + 1)
            positions = positions[text_ids[: len(positions)] == text_ids[length - 1 :]]
            positions = positions[find_run_starts(positions)]
            keep_mask = (
                text_window_lengths[text_ids[positions]] == length
                if bloom_filter is None
                else _might_contain(bloom_filter, gram_hashes[positions])
            )
            for position, fingerprint in zip(
                positions[keep_mask].tolist(),
                gram_hashes[positions[keep_mask]].view(np.int64).tolist(),
            ):
                text_start = offsets[text_ids[position]]
                text_end = offsets[text_ids[position] + 1]
                start = max(position + gram_size - length, text_start)
                end = min(position + length, text_end)
                seeds[text_ids[position]].append(
                    (fingerprint, length, start - text_start, words[start:end])
                )
        return (
            {"n_words": count, "seeds": text_seeds}
            for count, text_seeds in zip(word_counts, seeds)
        )

    def winnow_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(list(winnow_texts(texts[batch_slice])), arrow_type)
                for batch_slice in iter_batch_slices(texts)
            ]
        )

    return F.arrow_udf(winnow_batch, _WINNOWED_SCHEMA)(F.col("text"))


def _build_bloom_filter(seeds: DataFrame, seed_count: int) -> np.ndarray:
    """Build a blocked Bloom filter of the fingerprints. Saturation only lets more rows through to the join."""
    blocks = np.zeros(
        2 ** int(np.clip(seed_count.bit_length() + 1, *_FILTER_ADDRESS_BITS)), np.int64
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
        for shift in _FILTER_PROBE_SHIFTS
    )
    block_index = F.col("fingerprint").bitwiseAND(len(blocks) - 1).alias("cell")
    block_masks = (
        seeds.groupBy(block_index)
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    blocks[block_masks["cell"].to_numpy()] = block_masks["bits"].to_numpy()
    return blocks.view(np.uint64)


def _might_contain(bloom_filter: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    blocks = bloom_filter[fingerprints.view(np.int64) & (len(bloom_filter) - 1)]
    all_bits_set = np.uint64(1)
    for shift in _FILTER_PROBE_SHIFTS:
        all_bits_set = all_bits_set & (
            blocks >> (fingerprints >> np.uint64(shift) & np.uint64(63))
        )
    return all_bits_set.astype(bool)
