"""Quality filter: keep a document if it passes two basic checks and most of its text is in content lines.

A conditional random field (CRF) labels each line as content or boilerplate. It combines a line's features with the
labels of its neighbours, so a short line within prose counts as content while a sentence within menus does not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_batch_slices,
)
from groundstop.llm.line_crf import LineCrf
from groundstop.llm.line_features import FEATURE_PRIORS, compute_line_metrics
from groundstop.llm.selection import sample_per_class
from groundstop.operators.lookup import LookupTable

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_RATIO = 0.5
SAMPLE_DOCUMENTS = 1000
SAMPLE_PASSAGES = 4000

DEFAULT_LINE_MODEL = LineCrf(
    np.array(list(FEATURE_PRIORS.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

_PASSAGE_LINES = 4
_CHAIN_LINES = 16
_ASSESSMENT_SCHEMA = """struct<
    n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint,
    base_failed: boolean, kept: boolean, content_share: double, boilerplate_lines: array<bigint>
>"""


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_passages: int = SAMPLE_PASSAGES,
) -> LineCrf:
    """Train the line model on documents with a ``quality`` of 1 or 0 in ``labels``.

    Lines inherit the label of their document. Short passages from good and bad documents are shuffled together so
    that the model also sees label transitions. Training uses at most ``sample_passages`` passages, drawn from at most
    ``sample_documents`` documents per label. Null and conflicting labels are ignored. Returns ``DEFAULT_LINE_MODEL``
    unless the sample contains lines of both labels.
    """
    mean_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    consistent_labels = mean_labels.where(F.col("label").isin(0, 1)).withColumn(
        "label", F.col("label").cast("bigint")
    )
    sampled_labels = sample_per_class(
        consistent_labels, "label", sample_documents
    ).select("doc_id", "label")
    sampled_docs = (
        LookupTable(sampled_labels, ["doc_id"])
        .attach(docs.select("doc_id", "text"))
        .where(F.col("label").isNotNull())
    )
    passages = sampled_docs.select(
        F.xxhash64("doc_id", "text").alias("source"), "label", "text"
    ).mapInArrow(
        _extract_passage_features,
        "source bigint, first_line bigint, label bigint, features array<double>",
    )
    training_rows = (
        passages.orderBy(F.xxhash64("source", "first_line"))
        .limit(sample_passages)
        .collect()
    )

    features = np.array(
        [value for row in training_rows for value in row.features]
    ).reshape(-1, len(FEATURE_PRIORS))
    line_labels = np.array(
        [
            row.label
            for row in training_rows
            for _ in range(len(row.features) // len(FEATURE_PRIORS))
        ]
    )
    if len(set(line_labels)) < 2:
        return DEFAULT_LINE_MODEL
    chain_length = min(_CHAIN_LINES, len(line_labels))
    chain_indices = np.arange(len(line_labels) // chain_length * chain_length).reshape(
        -1, chain_length
    )
    return DEFAULT_LINE_MODEL.fitted(
        features[chain_indices], line_labels[chain_indices]
    )


def assess_quality(
    docs: DataFrame, model: LineCrf, min_content_ratio: float = MIN_CONTENT_RATIO
) -> DataFrame:
    """Return the ``doc_id``, quality metrics and filter decision for every row, without a shuffle.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and the characters ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in word trigrams that occur more than once in the text.
    - ``base_failed``: the text has fewer than 50 words, or over half of them are repeated.
    - ``kept``: the basic checks pass and ``content_share`` is at least ``min_content_ratio``.
    - ``content_share``: fraction of ``word_chars`` in content lines.
    - ``boilerplate_lines``: zero-based line numbers of the remaining non-blank lines.

    Null or empty text scores zero on every metric and fails. Each row is evaluated independently, regardless of its
    id. Other columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id", _assessment_column(model, min_content_ratio).alias("it")
    ).select("doc_id", "it.*")


def drop_low_quality(
    docs: DataFrame, model: LineCrf, min_content_ratio: float = MIN_CONTENT_RATIO
) -> DataFrame:
    """Return the rows that :func:`assess_quality` marks as ``kept``, with all columns unchanged."""
    return docs.where(_assessment_column(model, min_content_ratio)["kept"])


def _assessment_column(model: LineCrf, min_content_ratio: float) -> Column:
    def assess(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _assess_batch(texts[batch_slice], model, min_content_ratio)
                for batch_slice in iter_batch_slices(texts)
            ]
        )

    return F.arrow_udf(assess, _ASSESSMENT_SCHEMA)(F.col("text").cast("string"))


def _assess_batch(
    texts: pa.Array, model: LineCrf, min_content_ratio: float
) -> pa.StructArray:
    lines = compute_line_metrics(texts)
    is_content = model.decode(lines.features, lines.bounds)
    word_counts, char_counts, repeat_counts = map(
        lines.per_text, (lines.words, lines.chars, lines.repeated_words)
    )
    base_failed = (word_counts < MIN_WORDS) | (
        100 * repeat_counts > MAX_REPEATED_PERCENT * word_counts
    )
    content_ratio = lines.per_text(lines.chars * is_content) / np.maximum(
        char_counts, 1
    )
    boilerplate_offsets = lengths_to_offsets(lines.per_text(~is_content)).astype(
        np.int32
    )
    metrics = {
        "n_words": word_counts,
        "word_chars": char_counts,
        "n_symbols": lines.per_text(lines.symbols),
        "n_dup_lines": lines.per_text(lines.duplicate),
        "n_repeat_words": repeat_counts,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_ratio >= min_content_ratio),
        "content_share": content_ratio,
        "boilerplate_lines": pa.ListArray.from_arrays(
            boilerplate_offsets, lines.number[~is_content]
        ),
    }
    return pa.record_batch(metrics).to_struct_array()


def _extract_passage_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split documents into passages of up to ``_PASSAGE_LINES`` lines, each with a flat array of line features."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            lines = compute_line_metrics(batch["text"][batch_slice])
            text_ids = offsets_to_segment_ids(lines.bounds)
            starts = np.flatnonzero(
                (np.arange(len(text_ids)) - lines.bounds[text_ids]) % _PASSAGE_LINES
                == 0
            )
            offsets = (np.append(starts, len(text_ids)) * len(FEATURE_PRIORS)).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "source": batch["source"][batch_slice].take(text_ids[starts]),
                    "first_line": lines.number[starts],
                    "label": batch["label"][batch_slice].take(text_ids[starts]),
                    "features": pa.ListArray.from_arrays(
                        offsets, lines.features.ravel()
                    ),
                }
            )
