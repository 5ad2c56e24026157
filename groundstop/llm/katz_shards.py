"""Katz model computations that run inside a task on a single shard of n-grams.

N-grams are stored as lists of word ID columns: the predicted word first, then the preceding words, nearest first.
The first ``order`` columns form the n-gram of that order, and all but the first of those form its context.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from groundstop.llm import parcels
from groundstop.llm.batches import (
    find,
    mixed,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_starts,
)

# Katz backoff treats counts above this threshold as reliable and does not discount them.
MAX_DISCOUNTED_COUNT = 5

Ngrams = Sequence[np.ndarray]
ShardPayloads = Iterator[tuple[int, bytes]]


class Discounts(NamedTuple):
    """Discount amounts indexed by n-gram count (0, 1, 2, ...). The last entry applies to all larger counts."""

    amounts: np.ndarray

    @classmethod
    def good_turing(cls, frequencies: Sequence[int]) -> Discounts:
        """Estimate discounts from ``frequencies[r]``, the number of n-grams seen r times.

        Counts whose discount ratio falls outside (0, 1] are not discounted.
        """
        num_ngrams = np.array(frequencies, float)
        count = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            cutoff_correction = (
                (MAX_DISCOUNTED_COUNT + 1)
                * num_ngrams[MAX_DISCOUNTED_COUNT + 1]
                / num_ngrams[1]
            )
            ratios = (
                (count + 1) * num_ngrams[count + 1] / (count * num_ngrams[count])
                - cutoff_correction
            ) / (1 - cutoff_correction)
        return cls(
            np.pad(
                np.where(
                    (ratios > 1e-9) & (ratios < 1 - 1e-9), (1 - ratios) * count, 0.0
                ),
                1,
            )
        )

    def taken(self, counts: np.ndarray) -> np.ndarray:
        """Return the discount subtracted from each count."""
        return self.amounts[np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]

    def probability(
        self, counts: np.ndarray, denominators: np.ndarray | int
    ) -> np.ndarray:
        """Return the discounted conditional probability of each seen n-gram."""
        return (counts - self.taken(counts)) / denominators


def count_of_counts(
    counts: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return the number of n-grams with each count used by Good-Turing discounting."""
    num_bins = MAX_DISCOUNTED_COUNT + 2
    return np.bincount(np.minimum(counts, num_bins), weights, num_bins)[
        :num_bins
    ].astype(np.int64)


def compute_backoff_weights(
    total: np.ndarray, discounted_mass: np.ndarray, lower_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the denominator and backoff weight that make each context's probabilities sum to exactly 1.

    ``lower_mass`` is the probability that the next lower order assigns to the words seen in the context. A context
    with no discounted mass would give unseen words zero probability, so it gets one pseudo-count reserved for them.
    """
    denominator = total + (discounted_mass == 0)
    leftover_prob = np.where(discounted_mass == 0, 1.0, discounted_mass) / denominator
    return denominator.astype(np.int64), leftover_prob / np.maximum(
        1 - lower_mass, np.finfo(float).eps
    )


@dataclass(frozen=True)
class ShardRouter:
    """Hash-partitions n-grams by context. Skewed contexts, identified by hash, are salted across several shards."""

    order: int
    shards: int
    spread_contexts: np.ndarray
    spread_widths: np.ndarray

    def shard_of(self, ngrams: Ngrams) -> np.ndarray:
        """Return the shard ID of each n-gram."""
        hashes = mixed(ngrams[1 : self.order])
        indices = pc.index_in(hashes.view(np.int64), pa.array(self.spread_contexts))
        salted_rows = np.flatnonzero(indices.is_valid())
        num_salts = self.spread_widths[indices.drop_null().to_numpy()]
        hashes[salted_rows] += mixed([ngrams[0][salted_rows]]) % num_salts.astype(
            np.uint64
        )
        return (
            hashes - hashes // np.uint64(self.shards) * np.uint64(self.shards)
        ).view(np.int64)

    def sorting(self, columns: Ngrams) -> Ngrams:
        """Return the columns in sort key order: context, predicted word, then any remaining columns."""
        return [*columns[1 : self.order], columns[0], *columns[self.order :]]

    def deal(
        self, buffer: parcels.ShuffleBuffer, columns: Ngrams, counts: np.ndarray
    ) -> ShardPayloads:
        """Sum ``counts`` per distinct row and buffer the results by shard. Return the payloads ready to emit."""
        shard_ids = self.shard_of(columns)
        distinct_rows, sums = parcels.sum_by_key(
            [shard_ids, *self.sorting(columns)], counts
        )
        shard_ids, *distinct_columns = (
            parcels.downcast_integers(values).take(distinct_rows)
            for values in (shard_ids, *columns)
        )
        return buffer.add(shard_ids, [*distinct_columns, sums])

    def send(
        self,
        buffer: parcels.ShuffleBuffer,
        columns: Ngrams,
        shard_ids: np.ndarray | None = None,
    ) -> ShardPayloads:
        """Buffer rows by shard without pre-aggregation, for mostly unique rows. ``shard_ids`` may be precomputed."""
        shard_ids = self.shard_of(columns) if shard_ids is None else shard_ids
        return buffer.add(
            shard_ids,
            columns,
            parcels.approximate_argsort([shard_ids, *columns[1 : self.order]]),
        )


def extract_block_ngrams(
    documents: bytes, tokens: bytes, order: int, end_token: int
) -> tuple[Ngrams, np.ndarray, np.ndarray]:
    """Return the n-gram ending at each token of a block, with its document index and training flag.

    The end token never appears in a context otherwise, so it doubles as padding before the start of a text.
    """
    (lengths, training_flags), (word_ids,) = parcels.unpack_columns(
        [documents]
    ), parcels.unpack_columns([tokens])
    offsets = lengths_to_offsets(lengths)
    ngrams = [word_ids]
    while len(ngrams) < order:
        ngrams.append(np.roll(ngrams[-1], 1))
        ngrams[-1][offsets[:-1]] = end_token
    doc_indices = offsets_to_segment_ids(offsets)
    return ngrams, doc_indices, training_flags.astype(bool)[doc_indices]


class ShardCounts:
    """A shard's distinct full-length n-grams, sorted for one order and with counts aggregated to that order."""

    def __init__(self, columns: Ngrams, order: int, model_order: int):
        self.longest, (self.occurrences, *self.lower) = (
            columns[:model_order],
            columns[model_order:],
        )
        self.first_rows = find_run_starts(*self.longest[:order])
        self.grams = [values[self.first_rows] for values in self.longest[:order]]
        self.counts = np.add.reduceat(self.occurrences, self.first_rows)
        self.first_grams = find_run_starts(*self.grams[1:])

    def context_hashes(self) -> np.ndarray:
        """Return the hash that identifies each context in a router."""
        return mixed(values[self.first_grams] for values in self.grams[1:]).view(
            np.int64
        )

    def per_context(self, values: np.ndarray) -> np.ndarray:
        """Sum per-n-gram values by context."""
        return np.add.reduceat(values, self.first_grams)

    def per_row(self, denominators: np.ndarray) -> Ngrams:
        """For each full-length n-gram, return the count and context denominator of its suffix of this order."""
        ngram_ids = offsets_to_segment_ids(
            np.append(self.first_rows, len(self.occurrences))
        )
        return [
            self.counts[ngram_ids],
            denominators[
                offsets_to_segment_ids(np.append(self.first_grams, len(self.counts)))[
                    ngram_ids
                ]
            ],
        ]


class ShardTable:
    """A stored shard of one order: sorted n-grams with counts, plus each context's denominator and backoff weight."""

    def __init__(self, ngrams: Ngrams, contexts: Ngrams, discounts: Discounts):
        (self.words, *history, counts), (denominators, self.weights) = ngrams, contexts
        starts = find_run_starts(*history)
        self.contexts, self.context = [
            values[starts] for values in history
        ], offsets_to_segment_ids(np.append(starts, len(self.words)))
        self.probabilities = discounts.probability(counts, denominators[self.context])

    @classmethod
    def empty(cls, order: int, discounts: Discounts) -> ShardTable:
        """Create the table for a shard that received no training n-grams."""
        empty_column = np.zeros(0, np.int64)
        return cls(
            [empty_column] * (order + 1), [empty_column, empty_column], discounts
        )

    def look_up(self, ngrams: Ngrams) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each n-gram was seen, and its probability factor.

        The factor is the n-gram's probability if seen, otherwise its context's backoff weight, or 1 if the context
        is not in this shard either.
        """
        is_seen = np.zeros(len(ngrams[0]), bool)
        factors = np.ones(len(ngrams[0]))
        matched_rows, context_ids = _matches(self.contexts, ngrams[1:])
        ngram_hits, ngram_ids = _matches(
            [self.context, self.words], [context_ids, ngrams[0][matched_rows]]
        )
        is_seen[matched_rows[ngram_hits]] = True
        factors[is_seen] = self.probabilities[ngram_ids]
        needs_backoff = ~is_seen[matched_rows]
        factors[matched_rows[needs_backoff]] = self.weights[context_ids[needs_backoff]]
        return is_seen, factors


def _matches(sorted_table: Ngrams, queries: Ngrams) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the query rows found in a sorted table, and their positions in that table."""
    keys = parcels.build_sort_keys(map(np.concatenate, zip(sorted_table, queries)))
    is_found, positions = find(
        keys[: len(sorted_table[0])], keys[len(sorted_table[0]) :]
    )
    return np.flatnonzero(is_found), positions
