"""An n-gram language model with Katz backoff (Katz, 1987), trained on all training text without pruning.

A seen n-gram gets its Good-Turing discounted relative frequency within its context. The discounted mass is
redistributed to the other words in proportion to the next lower order, using a backoff weight that normalises each
context to exactly 1. Unigrams back off to a single unknown word.

Each order is stored as a table sharded by context, so a task can normalise its contexts locally. Only skewed contexts
are salted across several shards, and their sums are aggregated in a separate step. Training propagates the distinct
n-grams from the lowest order to the highest. Scoring runs in reverse: each order scores the n-grams it has seen, and
applies its backoff weight to the rest before routing them to the next lower order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.functions.columns import union_all
from groundstop.llm import parcels
from groundstop.llm.batches import find, map_partition_rows, mixed, lengths_to_offsets
from groundstop.llm.katz_shards import (
    ShardCounts,
    Discounts,
    ShardRouter,
    ShardTable,
    extract_block_ngrams,
    count_of_counts,
    compute_backoff_weights,
)
from groundstop.llm.steps import stage_step
from groundstop.llm.vocabulary import (
    BLOCK_BYTES,
    POSITION_BITS,
    Vocabulary,
    WordCounts,
    encode_corpus,
)
from groundstop.operators.lookup import LookupTable
from groundstop.runtime import collect_bounded, release_staged, choose_task_count
from groundstop.sources import files
from groundstop.sources.outputs import OutputFolder

DEFAULT_ORDER = 3
SHARD_TOKENS = 1_000_000
# Maximum number of lookup rounds for the highest order, so that only a fraction of the tokens is shuffled at a time.
SCORING_ROUNDS = 2

_MIN_SHARDS_PER_ROUND = 32
_SUM_BUCKET_BITS = 16
# One shard's rows fill payloads for about this many target shards. With more shards, a task buffers several together.
_SHARDS_PER_MAP_TASK = 160
_MAX_SHARDS_PER_TASK = 8
_METADATA_FILE = "model.json"
_PAYLOAD_SCHEMA = "shard bigint, parcel binary"


class UnigramModel(NamedTuple):
    """The lowest order of the model. It needs no table because a word's count can be derived from its ID."""

    counts: WordCounts
    discounts: Discounts
    denominator: int
    unknown: float

    @classmethod
    def of(cls, counts: WordCounts) -> UnigramModel:
        """Discount the word counts and assign all the discounted mass to the unknown word."""
        discounts = Discounts.good_turing(count_of_counts(counts.counts, counts.words))
        discounted_mass = discounts.taken(counts.counts) @ counts.words
        denominator, unknown_prob = compute_backoff_weights(
            np.array(counts.tokens), np.array(discounted_mass), np.array(0.0)
        )
        return cls(counts, discounts, int(denominator), float(unknown_prob))

    def probability(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the unigram probability of each word ID."""
        counts = self.counts.of(word_ids)
        return np.where(
            counts > 0,
            self.discounts.probability(counts, self.denominator),
            self.unknown,
        )


class NgramLevel(NamedTuple):
    """One order above unigrams: its ``shard, occurrences, grams, contexts`` table and the metadata to query it.

    A salted context may be looked up in a shard that has none of its n-grams, so its weight is also stored here.
    """

    router: ShardRouter
    discounts: Discounts
    spread_weights: np.ndarray
    table: DataFrame


@dataclass(frozen=True)
class KatzModel:
    """A fitted model with its vocabulary and its levels from bigrams up. The tables are staged until it is saved."""

    vocabulary: Vocabulary
    unigrams: UnigramModel
    levels: tuple[NgramLevel, ...]
    shard_tokens: int

    @classmethod
    def fit(
        cls,
        vocabulary: Vocabulary,
        blocks: DataFrame,
        order: int = DEFAULT_ORDER,
        shard_tokens: int = SHARD_TOKENS,
    ) -> KatzModel:
        """Fit on the training documents of an encoded corpus, with about ``shard_tokens`` tokens per shard."""
        if order < 2:
            raise ValueError(
                f"A model that backs off has an order of at least 2, not {order}"
            )
        unigrams = UnigramModel.of(vocabulary.counts)
        end_token = vocabulary.end
        num_shards = choose_task_count(
            blocks.sparkSession,
            vocabulary.counts.tokens,
            (max(shard_tokens // 20, 1), shard_tokens),
        )
        router_factory = _SkewRouterFactory(
            num_shards, max(shard_tokens // 4, 1), vocabulary.counts, end_token
        )
        router = router_factory.for_bigrams()
        counts_df = _merge_shard_counts(
            _count_training_ngrams(blocks, router, order, end_token),
            router,
            order,
            router_factory.limit,
        )
        levels = []
        while True:
            estimator = _build_estimator(
                counts_df, router, order, levels[-1].discounts if levels else unigrams
            )
            _, salted_weights = compute_backoff_weights(*estimator.spread_sums)
            levels.append(
                NgramLevel(
                    router,
                    estimator.discounts,
                    salted_weights,
                    _build_level_table(counts_df, estimator),
                )
            )
            if router.order == order:
                release_staged(counts_df)
                return cls(vocabulary, unigrams, tuple(levels), shard_tokens)
            router = router_factory.above(counts_df, router.order)
            lower_counts_df = counts_df
            counts_df = _merge_shard_counts(
                _route_to_next_order(counts_df, estimator, router),
                router,
                order,
                router_factory.limit,
            )
            release_staged(lower_counts_df)

    @classmethod
    def load(cls, folder: OutputFolder) -> KatzModel:
        """Load a model written by :meth:`save`."""
        version = folder.published()
        metadata = files.read_json(folder.spark, version.path_of(_METADATA_FILE))
        counts = WordCounts(
            *(np.array(values, np.int64) for values in metadata["word_counts"])
        )

        def load_level(order: int, level_metadata: dict) -> NgramLevel:
            router = ShardRouter(
                order,
                level_metadata["shards"],
                *(
                    np.array(level_metadata[key], np.int64)
                    for key in ("spread", "widths")
                ),
            )
            table = version.read_table(f"order_{order}")
            return NgramLevel(
                router,
                Discounts(np.array(level_metadata["discounts"])),
                np.array(level_metadata["weights"]),
                table,
            )

        levels = tuple(
            load_level(order, level_metadata)
            for order, level_metadata in enumerate(metadata["levels"], start=2)
        )
        vocabulary = Vocabulary(
            version.read_table("vocabulary"), counts, metadata["end"]
        )
        return cls(
            vocabulary, UnigramModel.of(counts), levels, metadata["shard_tokens"]
        )

    def save(self, folder: OutputFolder) -> None:
        """Publish the vocabulary, one table per order and the model metadata as a new version of the folder."""
        levels = [
            {
                "shards": router.shards,
                "spread": router.spread_contexts.tolist(),
                "widths": router.spread_widths.tolist(),
                "weights": weights.tolist(),
                "discounts": discounts.amounts.tolist(),
            }
            for router, discounts, weights, _ in self.levels
        ]
        word_counts = [values.tolist() for values in self.vocabulary.counts]
        metadata = dict(
            levels=levels,
            word_counts=word_counts,
            end=self.vocabulary.end,
            shard_tokens=self.shard_tokens,
        )
        tables = {f"order_{level.router.order}": level.table for level in self.levels}
        with folder.publishing() as version:
            version.write_tables(vocabulary=self.vocabulary.table, **tables)
            files.publish_json(folder.spark, version.path, _METADATA_FILE, metadata)

    def score(self, blocks: DataFrame) -> DataFrame:
        """Return ``doc_id, trained_on, n_tokens, n_known, base_score, score`` for each document of an encoded corpus.

        ``score`` is the model's log10 probability of the whole text. ``base_score`` is the same measure under a
        unigram baseline with add-0.5 smoothing. ``n_known`` counts the tokens that occur in the training data.
        """
        router = self.levels[-1].router
        end_token = self.vocabulary.end
        num_rounds = max(min(SCORING_ROUNDS, router.shards // _MIN_SHARDS_PER_ROUND), 1)
        bucket_bits = _SUM_BUCKET_BITS + _shards_per_task(router).bit_length() - 1
        pending_dfs, partial_score_dfs = [
            _route_tokens_to_shards(blocks, router, end_token, round_index, num_rounds)
            for round_index in range(num_rounds)
        ], []
        for level, lower_level in zip(
            reversed(self.levels), [*reversed(self.levels[:-1]), None]
        ):
            backoff_target = lower_level.router if lower_level else self.unigrams
            results_df = union_all(
                [
                    _score_level(
                        pending_df,
                        level,
                        backoff_target,
                        self.shard_tokens,
                        bucket_bits,
                    )
                    for pending_df in pending_dfs
                ]
            )
            pending_dfs, partial_score_dfs = [results_df.where("backed_off")], [
                *partial_score_dfs,
                results_df.where("NOT backed_off"),
            ]
        scores_df = _sum_document_scores(union_all(partial_score_dfs), bucket_bits)
        return (
            _compute_document_stats(blocks, self.vocabulary.counts)
            .join(scores_df, "doc_no")
            .drop("doc_no")
        )


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = DEFAULT_ORDER,
    shard_tokens: int = SHARD_TOKENS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Fit on rows where ``is_training`` is true, and return :meth:`KatzModel.score` and ``train_tokens`` for all rows.

    A null or empty text consists of just the end token. Duplicate rows are each counted and returned, and null IDs
    are preserved. Other columns are ignored. Without training rows, every token is the unknown word with probability
    1, so all scores are 0. Empty input produces empty output.
    """
    vocabulary, blocks = encode_corpus(docs, is_training, block_bytes)
    model = KatzModel.fit(vocabulary, blocks, order, shard_tokens)
    scores_df = model.score(blocks)
    release_staged(*(level.table for level in model.levels))
    return scores_df.withColumn(
        "train_tokens", F.lit(vocabulary.counts.tokens).cast("bigint")
    )


class _SkewRouterFactory(NamedTuple):
    """Builds routers that salt contexts occurring more than ``limit`` times (at most N / limit for N tokens)."""

    shards: int
    limit: int
    counts: WordCounts
    end: int

    def for_bigrams(self) -> ShardRouter:
        frequent_word_ids = np.arange(
            1, self.counts.words[self.counts.counts > self.limit].sum() + 1
        )
        return self._router(
            2,
            zip(
                mixed([frequent_word_ids]).view(np.int64).tolist(),
                self.counts.of(frequent_word_ids).tolist(),
            ),
        )

    def above(self, counts_df: DataFrame, order: int) -> ShardRouter:
        frequent_df = counts_df.select(
            F.inline(F.arrays_zip("frequent", "frequent_counts"))
        )
        end_token = np.array([self.end])
        start_context = int(mixed([end_token] * order).view(np.int64)[0]), int(
            self.counts.of(end_token)[0]
        )
        frequent_ngrams = collect_bounded(
            frequent_df, self.counts.tokens // self.limit, "frequent n-grams"
        )
        return self._router(order + 1, [*frequent_ngrams, start_context])

    def _router(
        self, order: int, context_counts: Iterable[tuple[int, int]]
    ) -> ShardRouter:
        hashes, counts = (
            np.array(sorted(dict(context_counts).items()), np.int64)
            .reshape(-1, 2)
            .T.copy()
        )
        return ShardRouter(order, self.shards, hashes, counts // self.limit + 1)


class _BackoffEstimator(NamedTuple):
    """Computes denominators and backoff weights from the counts of one order."""

    router: ShardRouter
    model_order: int
    discounts: Discounts
    lower: Discounts | UnigramModel
    spread_sums: np.ndarray | None = None

    def read(self, payload: bytes) -> ShardCounts:
        return ShardCounts(
            parcels.unpack_columns([payload]), self.router.order, self.model_order
        )

    def sums(self, shard: ShardCounts) -> np.ndarray:
        """Return the shard-local total count, discounted mass and lower-order mass of each context."""
        lower_order_args = [values[shard.first_rows] for values in shard.lower] or [
            shard.grams[0]
        ]
        terms = (
            shard.counts,
            self.discounts.taken(shard.counts),
            self.lower.probability(*lower_order_args),
        )
        return np.stack([shard.per_context(values) for values in terms])

    def normalised(self, shard: ShardCounts) -> tuple[np.ndarray, np.ndarray]:
        sums = self.sums(shard)
        is_salted, indices = find(self.router.spread_contexts, shard.context_hashes())
        sums[:, is_salted] = self.spread_sums[:, indices]
        return compute_backoff_weights(*sums)


def _map_groups(
    df: DataFrame,
    keys: list[str],
    function: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each group through ``function(*key, value_rows)``. ``df`` must already be partitioned by ``keys``."""
    return map_partition_rows(
        df.sortWithinPartitions(*keys),
        partial(_apply_per_key, function, len(keys)),
        schema,
    )


def _apply_per_key(
    function: Callable[..., Iterable[tuple]], width: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for key, group in groupby(rows, lambda row: row[:width]):
        yield from function(*key, (row[width:] for row in group))


def _shards_per_task(router: ShardRouter) -> int:
    return min(math.ceil(router.shards / _SHARDS_PER_MAP_TASK), _MAX_SHARDS_PER_TASK)


def _repartition_by_shard(
    df: DataFrame, router: ShardRouter, *extra_keys: str
) -> DataFrame:
    """Repartition by ``shard``, co-locating enough adjacent shards to fill the payloads of the next shuffle."""
    return df.repartition(
        F.floor(F.col("shard") / _shards_per_task(router)), *extra_keys
    )


def _batch_payloads(payloads: Iterable[bytes], rows: int) -> Iterator[list[bytes]]:
    """Group consecutive payloads into batches of about ``rows`` rows."""
    batch, size = [], 0
    for payload in payloads:
        batch.append(payload)
        if (size := size + parcels.row_count(payload)) >= rows:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _count_training_ngrams(
    blocks: DataFrame, router: ShardRouter, model_order: int, end_token: int
) -> DataFrame:
    """Count the distinct highest-order training n-grams in each block and route them to their shards."""

    def count_ngrams(rows: Iterator[tuple]) -> Iterator[tuple]:
        buffer = parcels.ShuffleBuffer()
        for documents, tokens in rows:
            ngrams, _, is_training = extract_block_ngrams(
                documents, tokens, model_order, end_token
            )
            yield from router.deal(
                buffer,
                [values[is_training] for values in ngrams],
                np.ones(is_training.sum(), np.int64),
            )
        yield from buffer.flush()

    return map_partition_rows(
        blocks.select("documents", "tokens"), count_ngrams, _PAYLOAD_SCHEMA
    )


def _merge_shard_counts(
    partial_counts_df: DataFrame,
    router: ShardRouter,
    model_order: int,
    skew_threshold: int,
) -> DataFrame:
    """Merge each shard's partial counts and record the statistics needed for discounting and the next router."""

    def merge_counts(shard_id: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        columns = parcels.unpack_columns(payload for (payload,) in rows)
        distinct_rows, sums = parcels.sum_by_key(
            router.sorting(columns[:model_order]), columns[model_order]
        )
        columns = [
            sums if index == model_order else values[distinct_rows]
            for index, values in enumerate(columns)
        ]
        shard = ShardCounts(columns, router.order, model_order)
        is_frequent = shard.counts > skew_threshold
        frequent_ngrams = (
            mixed(values[is_frequent] for values in shard.grams).view(np.int64),
            shard.counts[is_frequent],
        )
        yield shard_id, int(sums.sum()), parcels.pack_columns(columns), count_of_counts(
            shard.counts
        ), *frequent_ngrams

    stats_schema = "frequencies array<bigint>, frequent array<bigint>, frequent_counts array<bigint>"
    schema = f"shard bigint, occurrences bigint, parcel binary, {stats_schema}"
    return stage_step(
        _map_groups(
            _repartition_by_shard(partial_counts_df, router),
            ["shard"],
            merge_counts,
            schema,
        )
    )


def _build_estimator(
    counts_df: DataFrame,
    router: ShardRouter,
    model_order: int,
    lower_model: Discounts | UnigramModel,
) -> _BackoffEstimator:
    """Build an estimator from the cross-shard statistics: the count of counts and the sums of salted contexts."""
    frequencies = count_of_counts(np.zeros(0, np.int64))
    for count, num_ngrams in (
        counts_df.select(F.posexplode("frequencies"))
        .groupBy("pos")
        .agg(F.sum("col"))
        .collect()
    ):
        frequencies[count] = num_ngrams
    estimator = _BackoffEstimator(
        router, model_order, Discounts.good_turing(frequencies), lower_model
    )

    def compute_partial_sums(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (payload,) in rows:
            shard = estimator.read(payload)
            is_salted, indices = find(router.spread_contexts, shard.context_hashes())
            if len(indices):
                yield from zip(
                    indices.tolist(), *estimator.sums(shard)[:, is_salted].tolist()
                )

    partial_sums_df = map_partition_rows(
        counts_df.select("parcel"),
        compute_partial_sums,
        "place bigint, total double, freed double, lower double",
    )
    sums = np.zeros((3, len(router.spread_contexts)))
    for index, *values in (
        partial_sums_df.groupBy("place").sum("total", "freed", "lower").collect()
    ):
        sums[:, index] = values
    return estimator._replace(spread_sums=sums)


def _build_level_table(counts_df: DataFrame, estimator: _BackoffEstimator) -> DataFrame:
    def finalise_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard_id, occurrences, payload in rows:
            shard = estimator.read(payload)
            ngrams = [*shard.grams, shard.counts]
            contexts = estimator.normalised(shard)
            yield shard_id, occurrences, parcels.pack_columns(
                ngrams
            ), parcels.pack_columns(contexts)

    schema = "shard bigint, occurrences bigint, grams binary, contexts binary"
    return stage_step(
        map_partition_rows(
            counts_df.select("shard", "occurrences", "parcel"), finalise_shards, schema
        )
    )


def _route_to_next_order(
    counts_df: DataFrame, estimator: _BackoffEstimator, router: ShardRouter
) -> DataFrame:
    """Route the full-length n-grams to the next order's shards, each with its count and denominator at this order."""

    def route_ngrams(rows: Iterator[tuple]) -> Iterator[tuple]:
        buffer = parcels.ShuffleBuffer()
        for (payload,) in rows:
            shard = estimator.read(payload)
            denominators, _ = estimator.normalised(shard)
            yield from router.send(
                buffer,
                [*shard.longest, shard.occurrences, *shard.per_row(denominators)],
            )
        yield from buffer.flush()

    return map_partition_rows(counts_df.select("parcel"), route_ngrams, _PAYLOAD_SCHEMA)


def _route_tokens_to_shards(
    blocks: DataFrame,
    router: ShardRouter,
    end_token: int,
    round_index: int,
    num_rounds: int,
) -> DataFrame:
    """Route each token's n-gram and document number to its shard, for the shards in the given round only."""

    def route_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
        buffer = parcels.ShuffleBuffer()
        for block_no, documents, tokens in rows:
            ngrams, doc_indices, _ = extract_block_ngrams(
                documents, tokens, router.order, end_token
            )
            shard_ids = router.shard_of(ngrams)
            round_rows = np.flatnonzero(
                shard_ids * num_rounds // router.shards == round_index
            )
            columns = [
                *(values[round_rows] for values in ngrams),
                doc_indices[round_rows] + (block_no << POSITION_BITS),
            ]
            yield from router.send(buffer, columns, shard_ids[round_rows])
        yield from buffer.flush()

    return map_partition_rows(
        blocks.select("block_no", "documents", "tokens"), route_tokens, _PAYLOAD_SCHEMA
    )


def _score_level(
    pending_df: DataFrame,
    level: NgramLevel,
    backoff_target: ShardRouter | UnigramModel,
    shard_tokens: int,
    bucket_bits: int,
) -> DataFrame:
    """Score tokens at one order, returning payloads of partial document scores and of tokens that ``backed_off``.

    A shard with a very frequent n-gram receives far more tokens than the others. To handle this skew, its table is
    replicated and its tokens are split across the replicas by a salt column, ``lane``.
    """
    router, discounts, salted_weights, _ = level

    def score_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        backoff_buffer = parcels.ShuffleBuffer()
        score_buffer = parcels.ShuffleBuffer()
        yield from _apply_per_key(
            lambda shard_id, salt, group: score_shard(
                group, backoff_buffer, score_buffer
            ),
            2,
            rows,
        )
        yield from ((True, *row) for row in backoff_buffer.flush())
        yield from ((False, *row) for row in score_buffer.flush())

    def score_shard(
        rows: Iterator[tuple],
        backoff_buffer: parcels.ShuffleBuffer,
        score_buffer: parcels.ShuffleBuffer,
    ) -> Iterator[tuple]:
        table = ShardTable.empty(router.order, discounts)
        for contexts, group in groupby(rows, lambda row: row[1]):
            if contexts is not None:
                table = ShardTable(
                    parcels.unpack_columns([next(group)[0]]),
                    parcels.unpack_columns([contexts]),
                    discounts,
                )
                continue
            for batch in _batch_payloads(
                (payload for payload, _ in group), max(shard_tokens // 2, 1)
            ):
                *ngrams, doc_no = parcels.unpack_columns(batch)
                is_seen, factors = table.look_up(ngrams)
                unseen_rows = np.flatnonzero(~is_seen)
                ngrams = [values[unseen_rows] for values in ngrams]
                is_salted, indices = find(
                    router.spread_contexts, mixed(ngrams[1:]).view(np.int64)
                )
                factors[unseen_rows[is_salted]] = salted_weights[indices]
                if isinstance(backoff_target, UnigramModel):
                    factors[unseen_rows] *= backoff_target.probability(ngrams[0])
                else:
                    yield from (
                        (True, *row)
                        for row in backoff_target.send(
                            backoff_buffer, [*ngrams[:-1], doc_no[unseen_rows]]
                        )
                    )
                first_rows, sums = parcels.sum_by_key([doc_no], np.log10(factors))
                yield from (
                    (False, *row)
                    for row in score_buffer.add(
                        doc_no[first_rows] >> bucket_bits, [doc_no[first_rows], sums]
                    )
                )

    shards_df = level.table.withColumn(
        "lanes", F.ceil(F.col("occurrences") / (2 * shard_tokens))
    )
    salt = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    replicas_df = shards_df.select(
        "shard", salt, F.col("grams").alias("parcel"), "contexts"
    )
    skewed_shards = LookupTable(
        shards_df.where("lanes > 1").select("shard", "lanes"), ["shard"]
    )
    salt = (
        F.when(F.col("lanes") > 1, F.pmod(F.xxhash64("parcel"), F.col("lanes")))
        .otherwise(0)
        .alias("lane")
    )
    combined_df = replicas_df.unionByName(
        skewed_shards.attach(pending_df).select("shard", salt, "parcel"),
        allowMissingColumns=True,
    )
    sorted_df = _repartition_by_shard(combined_df, router, "lane").sortWithinPartitions(
        "shard", "lane", F.isnull("contexts")
    )
    return stage_step(
        map_partition_rows(
            sorted_df, score_partition, f"backed_off boolean, {_PAYLOAD_SCHEMA}"
        )
    )


def _sum_document_scores(partial_scores_df: DataFrame, bucket_bits: int) -> DataFrame:
    """Sum partial scores into ``doc_no, score``. Each input bucket covers ``2 ** bucket_bits`` document numbers."""

    def sum_bucket(bucket_id: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        first_doc_no = bucket_id << bucket_bits
        bucket_size = 2**bucket_bits
        scores = np.zeros(bucket_size)
        is_present = np.zeros(bucket_size, bool)
        for batch in _batch_payloads((payload for (payload,) in rows), bucket_size):
            doc_no, sums = parcels.unpack_columns(batch)
            scores += np.bincount(doc_no - first_doc_no, sums, bucket_size)
            is_present[doc_no - first_doc_no] = True
        yield np.flatnonzero(is_present) + first_doc_no, scores[is_present]

    bucketed_df = partial_scores_df.select("shard", "parcel").repartition("shard")
    sums_df = _map_groups(
        bucketed_df, ["shard"], sum_bucket, "doc_no array<bigint>, score array<double>"
    )
    return sums_df.select(F.inline(F.arrays_zip("doc_no", "score")))


def _compute_document_stats(blocks: DataFrame, counts: WordCounts) -> DataFrame:
    """Compute each document's token counts and unigram baseline score, keyed by ``doc_no``."""
    log_total = math.log10(counts.tokens + 0.5 * (counts.words.sum() + 1))

    def compute_block_stats(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block_no, doc_ids, documents, tokens in rows:
            (lengths, training_flags), word_counts = parcels.unpack_columns(
                [documents]
            ), counts.of(*parcels.unpack_columns([tokens]))
            starts = lengths_to_offsets(lengths)[:-1]
            n_known = np.add.reduceat((word_counts > 0).astype(np.int64), starts)
            base_scores = np.add.reduceat(
                np.log10(word_counts + 0.5) - log_total, starts
            )
            yield np.arange(len(lengths)) + (
                block_no << POSITION_BITS
            ), doc_ids, training_flags > 0, lengths, n_known, base_scores

    schema = """doc_no array<bigint>, doc_id array<bigint>, trained_on array<boolean>,
        n_tokens array<bigint>, n_known array<bigint>, base_score array<double>"""
    block_stats_df = map_partition_rows(
        blocks.select("block_no", "doc_ids", "documents", "tokens"),
        compute_block_stats,
        schema,
    )
    return block_stats_df.select(F.inline(F.arrays_zip(*block_stats_df.columns)))
