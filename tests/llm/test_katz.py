"""Test the sharded Katz backoff model against a dictionary-based implementation of the textbook recursion."""

import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import starmap

import numpy as np
import pytest
from pyspark.sql import functions as F

from groundstop.llm import katz, parcels
from groundstop.llm.vocabulary import encode_corpus
from groundstop.sources.outputs import OutputFolder
from tests.llm.texts import documents, make_edge_case_rows, generate_prose
from tests.support import assert_same_rows, index_by_key

START, END, UNSEEN = " start", " end", " unseen"


def tokenize(text):
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        END,
    ]


def extract_ngrams(text, order):
    padded = [START] * (order - 1) + tokenize(text)
    return [
        (tuple(padded[i - order + 1 : i]), padded[i])
        for i in range(order - 1, len(padded))
    ]


def fit_reference_model(texts, order):
    """Fit a reference Katz model and return a function that computes P(word | context)."""
    ngram_counts = defaultdict(Counter)
    for text in texts:
        for context, word in extract_ngrams(text, order):
            for start in range(order):
                ngram_counts[context[start:]][word] += 1

    @cache
    def discount_ratio(context_length, count):
        n = Counter(
            frequency
            for context, words in ngram_counts.items()
            if len(context) == context_length
            for frequency in words.values()
        )
        if count > 5 or not n[1] or n[1] == 6 * n[6]:
            return 1
        ratio = ((count + 1) * n[count + 1] / (count * n[count]) - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return ratio if 0 < ratio < 1 else 1

    @cache
    def estimate_context(context):
        discounted = {
            word: count * discount_ratio(len(context), min(count, 6))
            for word, count in ngram_counts[context].items()
        }
        total = ngram_counts[context].total() + (discounted == ngram_counts[context])
        lower_order_mass = (
            sum(probability(context[1:], word) for word in discounted) if context else 0
        )
        return {word: count / total for word, count in discounted.items()}, (
            1 - sum(discounted.values()) / total
        ) / (1 - lower_order_mass)

    def probability(context, word):
        observed_probs, backoff_weight = estimate_context(context)
        return observed_probs.get(word) or backoff_weight * (
            probability(context[1:], word) if context else 1
        )

    return probability


def expected_scores(rows, is_training_doc, order):
    texts = [text for doc_id, text in rows if is_training_doc(doc_id)]
    probability = fit_reference_model(texts, order)
    counts = Counter(token for text in texts for token in tokenize(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        {
            "doc_id": doc_id,
            "trained_on": is_training_doc(doc_id),
            "n_tokens": len(tokenize(text)),
            "n_known": sum(token in counts for token in tokenize(text)),
            "train_tokens": counts.total(),
            "base_score": sum(
                math.log10((counts[token] + 0.5) / total) for token in tokenize(text)
            ),
            "score": sum(
                math.log10(probability(*ngram)) for ngram in extract_ngrams(text, order)
            ),
        }
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    ("order", "shard_tokens"), [(2, 1_000_000), (3, 600), (4, 8000)]
)
def test_scores_match_reference_model_across_shard_sizes(spark, order, shard_tokens):
    skewed_rows = [
        (doc_id, "so it goes " * 500 + generate_prose(doc_id, 30))
        for doc_id in range(100, 108)
    ]
    rows = [
        *make_edge_case_rows(),
        *skewed_rows,
        *((doc_id, generate_prose(doc_id, 150)) for doc_id in range(40)),
    ]
    scores_df = katz.score_documents(
        documents(spark, rows), F.col("doc_id") % 3 != 0, order, shard_tokens, 20_000
    )
    assert_same_rows(
        scores_df,
        expected_scores(
            rows, lambda doc_id: doc_id is not None and doc_id % 3 != 0, order
        ),
    )


def test_reference_probabilities_sum_to_one_in_every_context():
    texts = [generate_prose(seed, 300, vocabulary=60) for seed in range(8)] + [
        "always so"
    ] * 9
    probability = fit_reference_model(texts, 3)
    words = {UNSEEN, *(token for text in texts for token in tokenize(text))}
    contexts = {
        context
        for text in (texts[0], texts[-1], "never met")
        for context, _ in extract_ngrams(text, 3)
    }
    for context in contexts:
        assert sum(probability(context, word) for word in words) == pytest.approx(
            1, abs=1e-12
        )
        assert probability(context, UNSEEN) > 0


def test_reloaded_model_scores_learned_word_order_higher(spark, tmp_path):
    texts = [f"{generate_prose(seed, 20)} the cat sat on the mat" for seed in range(30)]
    vocabulary, blocks_df = encode_corpus(
        documents(spark, enumerate(texts)), F.lit(True)
    )
    test_df = documents(
        spark, enumerate(["the cat sat on the mat", "mat the on sat cat the"])
    )
    katz.KatzModel.fit(vocabulary, blocks_df, shard_tokens=100).save(
        OutputFolder(spark, tmp_path)
    )
    model = katz.KatzModel.load(OutputFolder(spark, tmp_path))
    probability = fit_reference_model(texts, 3)
    scores = index_by_key(model.score(model.vocabulary.encode(test_df)), "doc_id")
    for doc_id, text, *_ in test_df.collect():
        assert scores[doc_id]["score"] == pytest.approx(
            sum(map(math.log10, starmap(probability, extract_ngrams(text, 3))))
        )
    assert scores[0]["base_score"] == pytest.approx(scores[1]["base_score"])
    assert scores[0]["score"] > scores[0]["base_score"] > scores[1]["score"]


@pytest.mark.parametrize("rows", [[], [(1, "nothing was learned"), (2, None)]])
def test_scores_are_zero_without_training_data(spark, rows):
    scores_df = katz.score_documents(documents(spark, rows), F.lit(False))
    assert_same_rows(scores_df, expected_scores(rows, lambda _: False, 3))


def test_packed_columns_round_trip_and_sort_keys_do_not_overflow():
    rng = np.random.default_rng(1)
    columns = [
        rng.integers(0, 3, 500) << 40,
        rng.integers(0, 2**40, 500),
        np.zeros(500, np.int64),
        rng.random(500),
    ]
    payloads = [payload for _, payload in parcels.deal(np.arange(500) // 77, columns)]
    assert all(
        np.array_equal(*pair)
        for pair in zip(parcels.unpack_columns(payloads), columns, strict=True)
    )
    assert np.array_equal(
        np.argsort(parcels.build_sort_keys(columns[:3])), np.lexsort(columns[2::-1])
    )
    row_indices, sums = parcels.sum_by_key(
        [np.tile(values, 2) for values in columns[:3]], np.ones(1000)
    )
    assert np.array_equal(row_indices, np.lexsort(columns[2::-1])) and set(sums) == {2}


def test_task_emits_one_payload_per_shard_for_many_small_blocks(spark):
    docs_df = documents(
        spark, [(doc_id, generate_prose(doc_id, 150)) for doc_id in range(40)]
    )
    vocabulary, blocks_df = encode_corpus(docs_df, F.lit(True), block_bytes=1000)
    router = katz.ShardRouter(3, 50, np.zeros(0, np.int64), np.zeros(0, np.int64))
    lookup_requests = katz._route_tokens_to_shards(
        blocks_df.coalesce(1), router, vocabulary.end, 0, 1
    ).collect()
    assert blocks_df.count() > 10
    assert (
        len(lookup_requests)
        == katz._count_training_ngrams(
            blocks_df.coalesce(1), router, 3, vocabulary.end
        ).count()
        == 50
    )
    assert (
        sum(parcels.row_count(row.parcel) for row in lookup_requests)
        == vocabulary.counts.tokens
    )


def test_full_shuffle_buffer_flushes_early_without_losing_rows(monkeypatch):
    monkeypatch.setattr(parcels, "_MOST_WAITING_BYTES", 2000)
    buffer = parcels.ShuffleBuffer()
    numbers = np.arange(1000)
    batches = np.split(numbers, 10)
    flushed_early = [
        row
        for batch in batches
        for row in buffer.add(batch % 7, [batch, batch / 2], np.argsort(batch % 7))
    ]
    emitted = [*flushed_early, *buffer.flush()]
    assert flushed_early and len(emitted) < 70
    for shard_id in range(7):
        values, halves = parcels.unpack_columns(
            payload for destination, payload in emitted if destination == shard_id
        )
        assert sorted(values) == list(numbers[shard_id::7]) and np.array_equal(
            values / 2, halves
        )
