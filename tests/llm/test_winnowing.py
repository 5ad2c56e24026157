"""Test decontamination against a brute-force lookup of every word window."""

import random
import re

import numpy as np
import pytest

from groundstop.llm import winnowing
from groundstop.runtime import create_local_df
from tests.llm.texts import documents, make_edge_case_rows, generate_prose
from tests.support import assert_same_rows


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_contamination(rows, items, window_size):
    inverted_index = {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for i in range(max(len(words) - window_size + 1, bool(words))):
            inverted_index.setdefault(tuple(words[i : i + window_size]), set()).add(
                item_id
            )
    lengths = set(map(len, inverted_index))
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        spans = (
            (i, i + length)
            for length in lengths
            for i in range(len(words) - length + 1)
        )
        matches = {
            span: ids
            for span in spans
            if (ids := inverted_index.get(tuple(words[slice(*span)])))
        }
        covered = {i for span in matches for i in range(*span)}
        starts, ends = sorted(i for i in covered if i - 1 not in covered), sorted(
            i + 1 for i in covered if i + 1 not in covered
        )
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "passages": [
                {"start": start, "end": end} for start, end in zip(starts, ends)
            ],
            "item_ids": sorted(set().union(*matches.values()) - {None}),
        }


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize(("window", "gram"), [(10, 7), (10, 2), (6, 6)])
def test_contamination_matches_brute_force(spark, window, gram):
    rng = random.Random(window + gram)
    question = " ".join(f"w{i}" for i in range(30))

    def generate_ab_text(num_words):
        return " ".join(rng.choices("ab", k=num_words))

    items = [
        *((item_id, generate_ab_text(16)) for item_id in range(10, 14)),
        *[
            (1, question),
            (1, question),
            (2, question[:60]),
            (3, "Two, words!"),
            (4, "one"),
            (5, None),
            (6, "?!"),
        ],
        (None, "é😀 " * 12),
        (7, generate_prose(902, 40_000)[150_000:150_200]),
    ]
    words = question.split()
    contaminated = [
        f"x {'-'.join(words[i : i + size]).upper()} y"
        for i in range(0, 20, 3)
        for size in (5, 9, 10, 11)
    ]
    texts = [
        *contaminated,
        question,
        "two",
        "words",
        "É😀 " * 12,
        "é😀 " * 25,
        *(generate_ab_text(150) for _ in range(12)),
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts), (0, question)]
    actual = winnowing.find_contamination(
        documents(spark, rows, partitions=1), benchmark(spark, items), window, gram
    )
    assert_same_rows(actual, list(reference_contamination(rows, items, window)))


def test_drops_only_contaminated_documents_when_passage_is_frequent(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(winnowing, "_FILTER_ADDRESS_BITS", (0, 0))
    passage = generate_prose(1, 400)
    docs = documents(
        spark,
        [
            (seed, f"{generate_prose(seed, 60)} {passage[:99] * (seed % 4 > 0)}")
            for seed in range(2, 60)
        ],
    )
    clean_docs = winnowing.drop_contaminated(docs, benchmark(spark, [(1, passage)]))
    assert sorted(clean_docs.collect()) == sorted(
        docs.where("doc_id % 4 = 0").collect()
    )


@pytest.fixture
def joined_rows(monkeypatch):
    """Record the document-side input and output row counts of each window join."""
    counts = []
    original_join = winnowing._shared_windows

    def join_and_count(doc_windows, item_windows):
        shared_windows = original_join(doc_windows, item_windows)
        counts.extend([doc_windows.count(), shared_windows.count()])
        return shared_windows

    monkeypatch.setattr(winnowing, "_shared_windows", join_and_count)
    return counts


def test_common_phrase_does_not_cause_join_explosion(spark, as_if_large, joined_rows):
    phrase = "which of the following statements is most likely to be true of"
    items = [(item_id, f"{phrase} case {item_id}") for item_id in range(200)]
    rows = [
        (doc_id, f"{phrase} {'case' if doc_id % 2 else 'page'} {doc_id}")
        for doc_id in range(100)
    ]
    actual = winnowing.find_contamination(
        documents(spark, rows), benchmark(spark, items)
    )
    assert_same_rows(actual, list(reference_contamination(rows, items, 10)))
    assert max(joined_rows) < 15 * len(rows)


def test_repeated_windows_on_both_sides_do_not_cause_join_explosion(spark, joined_rows):
    rows = [(1, f"before {'tick tock ' * 10_000} after")]
    items = [(7, "tick tock " * 10_000)] * 3
    actual = winnowing.find_contamination(
        documents(spark, rows), benchmark(spark, items)
    )
    assert max(joined_rows) < 3 * 20_000
    assert_same_rows(actual, list(reference_contamination(rows, items, 10)))


def test_handles_empty_corpus_or_benchmark(spark):
    assert winnowing.find_contamination(
        documents(spark, []), benchmark(spark, [(1, "one")])
    ).isEmpty()
    actual = winnowing.find_contamination(
        documents(spark, [(1, "two words")]), benchmark(spark, [])
    )
    assert actual.collect() == [(1, 2, [], [])]


def test_winnow_selects_rightmost_minimum_hash_per_window():
    assert winnowing.winnow(np.array([7, 3, 5, 3, 9, 8, 8], np.uint64), 3).tolist() == [
        1,
        3,
        3,
        3,
        6,
    ]
