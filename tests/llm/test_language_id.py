"""Test the string kernel and kernel ridge regression against reference implementations, and check held-out accuracy."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from groundstop.llm import jobs, language_id
from groundstop.llm.language_id import Landmarks, LanguageIdModel, NgramSpectra
from groundstop.runtime import create_local_df
from groundstop.sources.tables import read_table_with_stored_schema
from tests.llm.texts import documents, make_edge_case_rows, generate_prose
from tests.support import index_by_key

SENTENCES = [
    ("en", "The weather was fine, and they walked through the town."),
    ("en", "Which of these things would you have chosen?"),
    ("de", "Das Wetter war schön, und sie gingen durch die Stadt."),
    ("de", "Welches dieser Dinge hättest du gewählt?"),
    ("el", "Ο καιρός ήταν καλός και περπάτησαν στην πόλη."),
    ("el", "Ποιο από αυτά θα διάλεγες;"),
]


def spectrum(text):
    data = (
        b"   "
        + re.sub(r"[^a-z\x80-\U0010ffff]", " ", (text or "").lower()).encode()
        + b"   "
    )
    return {
        data[end - length : end]
        for end in range(4, len(data) + 1)
        for length in (1, 2, 3, 4)
    }


def reference_kernel(rows, columns):
    rows, columns = list(map(spectrum, rows)), list(map(spectrum, columns))
    return np.array(
        [[len(a & b) / np.sqrt(len(a) * len(b)) for b in columns] for a in rows]
    )


def make_labelled_df(spark, pairs):
    return create_local_df(
        spark,
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
        "doc_id long, lang string, text string",
    )


def test_kernel_counts_shared_ngrams_over_full_texts(monkeypatch):
    monkeypatch.setattr(language_id, "_GRAMS_AT_ONCE", 50)
    monkeypatch.setattr(language_id, "_BYTES_AT_ONCE", 64)
    landmarks = [text for _, text in SENTENCES] * 2
    texts = [None, "", "A1 b", "SCHÖN\x00😀", generate_prose(1, 900) + " town"]
    kernel = Landmarks.of(NgramSpectra.of(pa.array(landmarks))).kernel(
        NgramSpectra.of(pa.array(texts))
    )
    assert kernel == pytest.approx(reference_kernel(texts, landmarks))


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    invalid_examples = [(None, "no language"), ("xx", None), ("xx", "12 + 3")]
    model = LanguageIdModel.fit(
        make_labelled_df(spark, SENTENCES + invalid_examples).repartition(3)
    )
    train_texts = [text for _, text in SENTENCES]
    test_texts = ["they would have", "die schöne Stadt", "η πόλη"]
    targets = np.array(
        [[label == language for language in model.languages] for label, _ in SENTENCES],
        float,
    )
    expected_scores = reference_kernel(test_texts, train_texts) @ np.linalg.solve(
        reference_kernel(train_texts, train_texts) + 0.01 * np.eye(6), targets
    )

    rows = model.predict(
        documents(
            spark, [*enumerate(test_texts), (3, "12 + 3"), *make_edge_case_rows()]
        )
    ).collect()
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in rows}
    assert [predictions[doc_id][0] for doc_id in range(3)] == ["en", "de", "el"]
    assert [predictions[doc_id][1] for doc_id in range(3)] == pytest.approx(
        expected_scores.max(axis=1), abs=1e-5
    )
    assert {
        doc_id
        for doc_id, prediction in predictions.items()
        if prediction == ("und", 0.0)
    } == {3, -1, -2, -3}
    assert len(rows) == 4 + len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )


def test_identifies_languages_of_held_out_documents(spark, medium_dir):
    labels = index_by_key(
        read_table_with_stored_schema(spark, medium_dir, "documents").select(
            "doc_id", "lang"
        ),
        "doc_id",
    )
    held_out = (
        jobs.identify_languages(spark, medium_dir, sample_per_language=80)
        .where("held_out")
        .collect()
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id]["lang"] for row in held_out])
        > 0.98
    )


def test_predicts_undetermined_without_training_data(spark):
    model = LanguageIdModel.fit(make_labelled_df(spark, []))
    assert model.predict(documents(spark, [(1, "words")])).collect() == [
        (1, "und", 0.0)
    ]


def test_fits_duplicate_rows_with_null_ids_and_predicts_on_empty_input(spark):
    model = LanguageIdModel.fit(
        make_labelled_df(spark, SENTENCES[:1] * 30).withColumn(
            "doc_id", F.lit(None).cast("long")
        ),
        5,
    )
    assert model.predict(documents(spark, [(1, "words")])).first().lang_pred == "en"
    assert model.predict(documents(spark, [])).isEmpty()
