"""Exact Hamming-distance self-join of 64-bit fingerprints, using a pairwise traversal of a binary trie.

Pairs of nodes at the same depth are expanded together, and a pair is pruned as soon as the Hamming distance between
its prefixes exceeds the error budget. A single trie would have to allow the full budget at its root, where nothing
can be pruned yet. Instead, the bits are split into ``max_distance + 1`` blocks, with one trie per block rotation. By
the cycle lemma, two fingerprints within ``max_distance`` have a rotation in which their first j blocks differ in
fewer than j bits, for every j. Each trie can therefore start with a budget of zero and add one bit per block.

Spark expands the upper levels until each node pair is small enough for a single task to traverse the rest.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.functions.columns import union_all
from groundstop.llm.batches import lengths_to_offsets, find_run_starts
from groundstop.llm.components import union_pairs
from groundstop.operators.lookup import LookupTable
from groundstop.runtime import stage, choose_task_count

FINGERPRINT_BITS = 64
FINGERPRINTS_PER_TASK = 100_000

_LEVELS_PER_SHUFFLE = 4
_PAIR_BATCH_SIZE = 1 << 17
_NODE_PAIR_KEY = ["rotation", "depth", "left_node", "right_node"]


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    task_fingerprints: int = FINGERPRINTS_PER_TASK,
) -> DataFrame:
    """Return edges ``high, low`` with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` is a materialised table of distinct ``fingerprint`` values. Each task reduces its matches to at
    most one edge per fingerprint. A node pair with over ``task_fingerprints`` fingerprints is split, never truncated.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits, not {max_distance}"
        )
    num_blocks = max_distance + 1
    depth = FINGERPRINT_BITS // num_blocks
    rotations = F.array(
        *(
            _rotate_left(F.col("fingerprint"), FINGERPRINT_BITS * block // num_blocks)
            for block in range(num_blocks)
        )
    )
    keys_df = fingerprints.select(
        "fingerprint", F.posexplode(rotations).alias("rotation", "key")
    )
    keys_df = _assign_node_pairs(keys_df, depth, partner=_node_prefix(depth))

    ready_dfs, row_count = [], 0
    while True:
        row_count += keys_df.count()
        pair_sizes_df = keys_df.groupBy(*_NODE_PAIR_KEY).count()
        oversized_pairs = LookupTable(
            pair_sizes_df.where(F.col("count") > max(task_fingerprints, 2)),
            _NODE_PAIR_KEY,
        )
        if not oversized_pairs.row_count:
            break
        ready_dfs.append(oversized_pairs.not_matching(keys_df))
        levels = min(_LEVELS_PER_SHUFFLE, FINGERPRINT_BITS - depth)
        keys_df = stage(
            _expand_node_pairs(
                oversized_pairs.matching(keys_df), depth, levels, max_distance
            )
        )
        depth += levels

    num_tasks = choose_task_count(
        fingerprints.sparkSession,
        row_count,
        (max(task_fingerprints // 10, 1), task_fingerprints),
    )
    bucketed_df = union_all([*ready_dfs, keys_df]).withColumn(
        "task", F.pmod(F.xxhash64(*_NODE_PAIR_KEY), F.lit(num_tasks))
    )
    return bucketed_df.groupBy("task").applyInArrow(
        lambda table: _traverse_node_pairs(table, max_distance),
        "high bigint, low bigint",
    )


def error_budget(depth: int, max_distance: int) -> int:
    """Return the maximum Hamming distance allowed between the prefixes of two nodes at this depth."""
    return min((depth - 1) // (FINGERPRINT_BITS // (max_distance + 1)), max_distance)


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        F.shiftleft(value, bits).bitwiseOR(
            F.shiftrightunsigned(value, FINGERPRINT_BITS - bits)
        )
        if bits
        else value
    )


def _node_prefix(depth: int) -> Column:
    return F.shiftrightunsigned("key", FINGERPRINT_BITS - depth)


def _assign_node_pairs(keys_df: DataFrame, depth: int, partner: Column) -> DataFrame:
    """Assign each key to the pair formed by its own node and the ``partner`` node."""
    node_columns = F.least(_node_prefix(depth), partner).alias("left_node"), F.greatest(
        _node_prefix(depth), partner
    ).alias("right_node")
    return keys_df.select(
        "fingerprint", "key", "rotation", F.lit(depth).alias("depth"), *node_columns
    )


def _expand_node_pairs(
    keys_df: DataFrame, depth: int, levels: int, max_distance: int
) -> DataFrame:
    """Replace each node pair with the descendant pairs that are still within the error budget."""
    partner = (
        F.col("left_node")
        .bitwiseXOR(F.col("right_node"))
        .bitwiseXOR(_node_prefix(depth))
    )
    branches_df = keys_df.withColumn(
        "branch", F.explode(F.sequence(F.lit(0), F.lit(2**levels - 1)))
    )
    descendant = F.shiftleft(partner, levels).bitwiseOR(F.col("branch"))
    distance = F.bit_count(descendant.bitwiseXOR(_node_prefix(depth + levels)))
    return _assign_node_pairs(
        branches_df.where(distance <= error_budget(depth + levels, max_distance)),
        depth + levels,
        descendant,
    )


class _NodePairs(NamedTuple):
    """Pairs of trie nodes at the same depth. Each node is represented by its index range in the sorted keys."""

    left_start: np.ndarray
    left_end: np.ndarray
    right_start: np.ndarray
    right_end: np.ndarray
    errors: np.ndarray

    def where(self, selector: np.ndarray | slice) -> _NodePairs:
        return _NodePairs(*(values[selector] for values in self))

    def children(self, cumulative_ones: np.ndarray, budget: int) -> _NodePairs:
        """Return the child pairs that are within ``budget``.

        ``cumulative_ones`` is a prefix count of the keys whose next bit is set, which sort last within their node.
        """
        left_start, left_end, right_start, right_end, errors = self
        left_split = left_end - (
            cumulative_ones[left_end] - cumulative_ones[left_start]
        )
        right_split = right_end - (
            cumulative_ones[right_end] - cumulative_ones[right_start]
        )
        child_pairs = []
        for left_bit, left in enumerate(
            ((left_start, left_split), (left_split, left_end))
        ):
            for right_bit, right in enumerate(
                ((right_start, right_split), (right_split, right_end))
            ):
                pairs = _NodePairs(*left, *right, errors + (left_bit != right_bit))
                is_valid = (
                    (left[0] < left[1])
                    & (right[0] < right[1])
                    & (pairs.errors <= budget)
                )
                child_pairs.append(pairs.where(is_valid & (left[0] <= right[0])))
        return _NodePairs(*map(np.concatenate, zip(*child_pairs)))


def _traverse_node_pairs(table: pa.Table, max_distance: int) -> pa.Table:
    """Traverse the node pairs down to their leaves, depth-first and in batches to bound memory usage."""
    pair_columns = [table[name].to_numpy() for name in _NODE_PAIR_KEY]
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.lexsort([keys, *pair_columns])
    keys, depths = keys[order], table["depth"].to_numpy()[order]
    fingerprints, fingerprint_indices = np.unique(
        table["fingerprint"].to_numpy()[order], return_inverse=True
    )
    roots = np.arange(len(fingerprints))

    @cache
    def get_cumulative_ones(depth: int) -> np.ndarray:
        return lengths_to_offsets(
            keys >> np.uint64(FINGERPRINT_BITS - 1 - depth) & np.uint64(1)
        ).astype(np.int32)

    initial_pairs = _initial_node_pairs(
        keys >> (FINGERPRINT_BITS - depths).astype(np.uint64),
        find_run_starts(*(values[order] for values in pair_columns)),
    )
    stack = [
        (int(depth), initial_pairs.where(depths[initial_pairs.left_start] == depth))
        for depth in np.unique(depths)
    ]
    while stack:
        depth, pairs = stack.pop()
        # Nodes with a single key cannot branch further, so compare such pairs directly.
        is_leaf_pair = (pairs.left_end - pairs.left_start == 1) & (
            pairs.right_end - pairs.right_start == 1
        )
        left = pairs.left_start[is_leaf_pair]
        right = pairs.right_start[is_leaf_pair]
        is_match = np.bitwise_count(keys[left] ^ keys[right]) <= max_distance
        union_pairs(
            roots,
            fingerprint_indices[left[is_match]],
            fingerprint_indices[right[is_match]],
        )
        if not is_leaf_pair.all():
            child_pairs = pairs.where(~is_leaf_pair).children(
                get_cumulative_ones(depth), error_budget(depth + 1, max_distance)
            )
            for start in range(0, len(child_pairs.errors), _PAIR_BATCH_SIZE):
                stack.append(
                    (
                        depth + 1,
                        child_pairs.where(slice(start, start + _PAIR_BATCH_SIZE)),
                    )
                )

    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {"high": fingerprints[non_roots], "low": fingerprints[roots[non_roots]]}
    )


def _initial_node_pairs(nodes: np.ndarray, starts: np.ndarray) -> _NodePairs:
    """Build the node pairs that begin at ``starts``. If only one node of a pair has keys, it is paired with itself."""
    ends = np.append(starts[1:], len(nodes))
    node_offsets = np.append(find_run_starts(nodes), len(nodes))
    left_ends = np.minimum(
        node_offsets[np.searchsorted(node_offsets, starts, side="right")], ends
    )
    right_starts = np.where(left_ends < ends, left_ends, starts)
    return _NodePairs(
        starts,
        left_ends,
        right_starts,
        ends,
        np.bitwise_count(nodes[starts] ^ nodes[right_starts]),
    )
