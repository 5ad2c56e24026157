"""Test quality metrics and the line CRF against brute force, and filtering decisions against held-out labels."""

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from groundstop.llm import quality
from groundstop.llm.line_crf import LineCrf
from groundstop.runtime import create_local_df
from groundstop.sources.tables import read_table_with_stored_schema
from tests.llm.texts import documents, make_edge_case_rows, generate_prose
from tests.support import assert_same_rows, index_by_key, get_physical_plan

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_measures(doc_id, text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    }


def make_navigation_text(seed, n_words):
    """Generate text that is deliberately corrupted to resemble navigation boilerplate."""
    return generate_prose(seed, n_words).replace(".", "").replace(" ", " | ")


def chain_score(model, features, labels):
    return np.dot(labels, features @ model.weights) + sum(
        model.transitions[transition] for transition in zip(labels, labels[1:])
    )


def test_quality_metrics_match_brute_force(spark):
    short_texts = [
        "a b",
        "c a b c",
        "a a a a",
        "a b c\na b c",
        "same\n \n \nsame\nsame \n",
        "<#> 5$ 100%",
        "a b",
        "c",
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [
                *short_texts,
                *(generate_prose(seed, 120, vocabulary=6) for seed in range(20)),
            ]
        ),
    ]
    quality_df = quality.assess_quality(
        documents(spark, rows, partitions=1), quality.DEFAULT_LINE_MODEL
    )
    expected = [reference_measures(*row) for row in rows]
    assert_same_rows(quality_df.select(*expected[0]), expected)
    assert quality_df.where("base_failed AND kept").isEmpty()


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(1)
    for length in (1, 2, 3, 7) * 10:
        model, features = LineCrf(
            rng.normal(size=3), rng.normal(size=(2, 2))
        ), rng.normal(size=(length, 3))
        label_sequences = list(product((0, 1), repeat=length))
        weights = np.exp(
            [chain_score(model, features, labels) for labels in label_sequences]
        )
        decoded = model.decode(
            np.vstack([features, features]), np.array([0, length, length, 2 * length])
        )
        assert tuple(decoded) == 2 * label_sequences[weights.argmax()]
        content_marginals, transition_counts = model.expectations(features[None])
        assert content_marginals[0] == pytest.approx(
            np.average(label_sequences, axis=0, weights=weights)
        )
        transitions_to_content = [
            list(zip(labels, labels[1:])).count((0, 1)) for labels in label_sequences
        ]
        assert transition_counts[0, 1] == pytest.approx(
            np.average(transitions_to_content, weights=weights)
        )


def test_filters_by_content_ratio_and_labels_ambiguous_lines_from_context(spark):
    content = generate_prose(1, 80).replace("\n", " ") + "."
    boilerplate = make_navigation_text(2, 30).replace("\n", " ")
    ambiguous = "Chapter 123"
    doc_lines = [
        [content, ambiguous, content[::-1], boilerplate],
        [
            boilerplate,
            ambiguous,
            boilerplate[::-1],
            boilerplate.upper(),
            content[:99] + ".",
        ],
    ]
    docs_df = documents(spark, enumerate(map("\n".join, doc_lines)))
    rows = index_by_key(
        quality.assess_quality(docs_df, quality.DEFAULT_LINE_MODEL), "doc_id"
    )
    assert (rows[0]["boilerplate_lines"], rows[0]["kept"]) == ([3], True)
    assert (rows[1]["boilerplate_lines"], rows[1]["kept"], rows[1]["base_failed"]) == (
        [0, 1, 2, 3],
        False,
        False,
    )
    assert (
        quality.drop_low_quality(docs_df, quality.DEFAULT_LINE_MODEL).collect()
        == docs_df.where("doc_id = 0").collect()
    )


def test_trained_model_matches_held_out_labels(spark, medium_dir):
    docs_df, labels_df = (
        read_table_with_stored_schema(spark, medium_dir, name)
        for name in ("documents", "labels")
    )
    quality_df = quality.assess_quality(
        docs_df, quality.fit_line_model(docs_df, labels_df.where("doc_id % 2 = 0"))
    )
    held_out = (
        quality_df.where("NOT base_failed AND doc_id % 2 = 1")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert {(row.quality, row.kept) for row in held_out} == {(1, True), (0, False)}
    assert "Exchange" not in get_physical_plan(quality_df)


def test_training_labels_can_override_prior(spark):
    docs_df = documents(
        spark,
        [
            (
                seed,
                (
                    generate_prose(seed, 200).upper()
                    if seed % 2
                    else generate_prose(seed, 200)
                ),
            )
            for seed in range(60)
        ],
    )
    model = quality.fit_line_model(
        docs_df,
        create_local_df(spark, [(seed, seed % 2) for seed in range(40)], LABELS_SCHEMA),
    )
    output_rows = quality.drop_low_quality(
        docs_df.where("doc_id >= 40"), model
    ).collect()
    assert sorted(row.doc_id for row in output_rows) == list(range(41, 60, 2))


def test_uninformative_labels_return_default_model_and_empty_input_returns_no_rows(
    spark,
):
    labels_df = create_local_df(
        spark,
        [(-5, 1), (-6, 0), (-6, 1), (-1, 0), (-8, None), (None, 0)],
        LABELS_SCHEMA,
    )
    assert (
        quality.fit_line_model(documents(spark, make_edge_case_rows()), labels_df)
        is quality.DEFAULT_LINE_MODEL
    )
    empty_df = documents(spark, [])
    assert quality.assess_quality(
        empty_df, quality.fit_line_model(empty_df, labels_df.limit(0))
    ).isEmpty()
