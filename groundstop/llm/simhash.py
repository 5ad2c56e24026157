"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.llm.components import find_component_roots
from groundstop.llm.selection import filter_by_ids, exclude_by_ids
from groundstop.llm.trie_join import (
    FINGERPRINT_BITS,
    FINGERPRINTS_PER_TASK,
    find_near_duplicate_edges,
)
from groundstop.operators.lookup import LookupTable
from groundstop.runtime import release_staged, stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# The largest batch whose per-bit counts cannot overflow a 16-bit counter.
_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of a text as a bigint. A bit is set if it is set in the XXH64 of over half the shingles.

    ASCII letters are lowercased, and words are split on ASCII whitespace. Repeated shingles count each time. A text
    with fewer than ``shingle_words`` words is treated as one shingle. Null or blank text hashes to zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [
            _simhash(scalar.as_py() or b"", shingle_words)
            for scalar in texts.cast(pa.large_binary())
        ]
        return pa.array(values, pa.int64())

    return F.arrow_udf(compute_fingerprints, "bigint")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    fingerprints_per_task: int = FINGERPRINTS_PER_TASK,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row. Texts are read once and never shuffled.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and ``component_id`` is the smallest
    id in the connected component. Fingerprints are deduplicated before the join. Null and empty texts all hash to zero
    and so share a group. Duplicate rows are preserved. ``component_id`` is null only if every id in the group is null.
    Other columns are ignored, and empty input returns no rows.
    """
    doc_fingerprints = stage(
        docs.select(
            "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    distinct_fingerprints = stage(doc_fingerprints.select("fingerprint").distinct())
    root_lookup = LookupTable(
        find_component_roots(
            find_near_duplicate_edges(
                distinct_fingerprints, max_distance, fingerprints_per_task
            )
        ),
        ["node"],
    )
    release_staged(distinct_fingerprints)

    with_roots = root_lookup.attach(doc_fingerprints, ["fingerprint"]).withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    groups = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("members")
    )
    with_canonical_ids = LookupTable(
        groups.where("members > 1").drop("members"), ["root"]
    ).attach(with_roots)
    return with_canonical_ids.select(
        "doc_id", "fingerprint", F.coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows that share an id (including null) are kept or dropped together. Those kept are deduplicated by id and text.
    """
    is_canonical = F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias(
        "leads"
    )
    id_stats = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("doc_id")
        .agg(is_canonical, F.count("*").alias("n"))
    )
    flagged_ids = stage(id_stats.where("NOT leads OR n > 1"))
    unique_docs = exclude_by_ids(docs, flagged_ids)
    repeated_ids = flagged_ids.where("leads")
    return (
        unique_docs
        if repeated_ids.isEmpty()
        else unique_docs.union(
            filter_by_ids(docs, repeated_ids).dropDuplicates(["doc_id", "text"])
        )
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
