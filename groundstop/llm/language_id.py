"""Language identification with a string kernel (Ionescu, Popescu and Cahill, 2014).

The blended spectrum presence kernel counts the byte n-grams, up to a maximum length, that two texts share. It is
normalised so that a text has similarity 1 with itself. Each language has a one-vs-rest kernel ridge regression.
The Nyström method restricts the solution to a few landmark texts, so training sums small matrices
across the cluster, and scoring is one matrix product per batch of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.llm.batches import (
    find,
    concat_texts,
    find_run_starts,
    iter_batch_slices,
)
from groundstop.llm.selection import sample_per_class
from groundstop.operators.ordering import top_rows_per_group
from groundstop.runtime import release_staged, stage

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NUM_LANDMARKS = 256
SAMPLES_PER_LANGUAGE = 1000
RIDGE_PENALTY = 0.01

# Maps every non-letter ASCII byte to a space.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
# Texts up to this size are preferred as landmarks.
_LANDMARK_BYTES = 4096
_TEXT_BITS = 16
_TEXT_BATCH_SIZE = 256
_BYTES_AT_ONCE = 1 << 18
_GRAMS_AT_ONCE = 1 << 13


@dataclass(frozen=True)
class NgramSpectra:
    """The distinct (n-gram, text) pairs of a small batch of texts, sorted by n-gram, and each text's norm."""

    grams: np.ndarray
    texts: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> NgramSpectra:
        """Extract n-grams, packing each one's bytes into an integer. No byte is zero, so longer n-grams sort later."""
        padding = b" " * (MAX_NGRAM_LENGTH - 1)
        data, offsets = concat_texts(pc.utf8_lower(texts), padding)
        byte_values = np.frombuffer(
            padding + data.translate(_LETTER_TRANSLATION_TABLE), np.uint8
        )
        byte_text_ids = np.repeat(
            np.arange(len(texts), dtype=np.uint16), np.diff(offsets)
        )

        max_length_chunks = []
        for start in range(0, len(byte_text_ids), 4 * _BYTES_AT_ONCE):
            pairs = byte_text_ids[start : start + 4 * _BYTES_AT_ONCE].astype(np.int64)
            for lag in range(MAX_NGRAM_LENGTH):
                pairs |= byte_values[start + len(padding) - lag :][: len(pairs)].astype(
                    np.int64
                ) << (_TEXT_BITS + 8 * lag)
            max_length_chunks.append(_deduplicate_sorted(pairs))
        pairs_by_length = [
            (
                max_length_chunks[0]
                if len(max_length_chunks) == 1
                else _deduplicate_sorted(np.concatenate(max_length_chunks))
            )
        ]
        for length in reversed(range(1, MAX_NGRAM_LENGTH)):
            pairs_by_length.insert(
                0,
                _deduplicate_sorted(
                    pairs_by_length[0] & (2 ** (_TEXT_BITS + 8 * length) - 1)
                ),
            )
        pairs = np.concatenate(pairs_by_length)
        text_ids = pairs & (2**_TEXT_BITS - 1)
        return cls(pairs >> _TEXT_BITS, text_ids, np.sqrt(np.bincount(text_ids)))

    def times(
        self, vocabulary: np.ndarray, get_rows: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Multiply the texts' unit presence vectors by a matrix with one row per vocabulary n-gram, in chunks."""
        offsets = np.append(find_run_starts(self.grams), len(self.grams))
        product = 0.0
        for start in range(0, len(offsets) - 1, _GRAMS_AT_ONCE):
            chunk_offsets = offsets[start : start + _GRAMS_AT_ONCE + 1]
            presence = np.zeros((len(chunk_offsets) - 1, len(self.norms)), bool)
            presence[
                np.repeat(np.arange(len(chunk_offsets) - 1), np.diff(chunk_offsets)),
                self.texts[chunk_offsets[0] : chunk_offsets[-1]],
            ] = True
            in_vocabulary, indices = find(vocabulary, self.grams[chunk_offsets[:-1]])
            rows = get_rows(indices)
            product = product + presence[in_vocabulary].astype(rows.dtype).T @ rows
        return product / self.norms[:, None]


@dataclass(frozen=True)
class Landmarks:
    """The n-gram vocabulary of the landmark texts, with a packed bitmap per n-gram of the landmarks containing it."""

    vocabulary: np.ndarray
    bits: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, spectra: NgramSpectra) -> Landmarks:
        """Build landmarks from the spectra of the given texts."""
        vocabulary, rows = np.unique(spectra.grams, return_inverse=True)
        bits = np.zeros((len(vocabulary), -(-len(spectra.norms) // 8)), np.uint8)
        np.bitwise_or.at(
            bits,
            (rows, spectra.texts // 8),
            (128 >> spectra.texts % 8).astype(np.uint8),
        )
        return cls(vocabulary, bits, spectra.norms)

    def kernel(self, spectra: NgramSpectra) -> np.ndarray:
        """Return the similarity of each text to each landmark."""
        return spectra.times(self.vocabulary, self._presence) / self.norms

    def weights_by_gram(self, landmark_weights: np.ndarray) -> np.ndarray:
        """Precompute per-n-gram weights, the part of ``kernel @ landmark_weights`` that is the same for all texts."""
        chunks = (
            slice(start, start + _GRAMS_AT_ONCE)
            for start in range(0, len(self.bits), _GRAMS_AT_ONCE)
        )
        return np.concatenate(
            [
                self._presence(chunk) @ (landmark_weights / self.norms[:, None])
                for chunk in chunks
            ]
        )

    def _presence(self, rows: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(self.bits[rows], axis=1, count=len(self.norms)).astype(
            np.float32
        )


@dataclass(frozen=True)
class LanguageIdModel:
    """A fitted classifier: its languages and the regression weight of each landmark n-gram for each language."""

    languages: tuple[str, ...]
    vocabulary: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        sample_per_language: int = SAMPLES_PER_LANGUAGE,
        num_landmarks: int = NUM_LANDMARKS,
        ridge_penalty: float = RIDGE_PENALTY,
    ) -> LanguageIdModel:
        """Fit on the ``text`` and ``lang`` of at most ``sample_per_language`` rows per language.

        ``doc_id`` only determines which rows are sampled. Rows with a null language or no letters are skipped.
        Landmarks are split evenly across languages, with at least one per language.
        """
        valid_df = labelled_df.select("doc_id", "lang", "text").where(
            F.col("lang").isNotNull() & _has_letter()
        )
        sample_df = stage(sample_per_class(valid_df, "lang", sample_per_language))
        languages = tuple(
            sorted(
                row.lang
                for row in sample_df.where("sort_rank = 1").select("lang").collect()
            )
        )
        if not languages:
            return cls((), np.zeros(0, np.int64), np.zeros((0, 0)))

        short_texts_first = [
            F.greatest(F.octet_length("text"), F.lit(_LANDMARK_BYTES)),
            "sort_rank",
        ]
        landmarks_df = top_rows_per_group(
            sample_df,
            ["lang"],
            short_texts_first,
            max(num_landmarks // len(languages), 1),
            "landmark_no",
        )
        spectra = NgramSpectra.of(
            pa.array(sorted(row.text for row in landmarks_df.select("text").collect()))
        )
        landmarks = Landmarks.of(spectra)
        gram_matrix, targets = np.hsplit(
            _build_normal_equations(sample_df, landmarks, languages),
            [len(landmarks.norms)],
        )
        release_staged(sample_df)
        # Duplicate landmarks make the system singular, so add a small diagonal jitter to get a unique solution.
        penalty = ridge_penalty * (
            landmarks.kernel(spectra) + 1e-6 * np.eye(len(gram_matrix))
        )
        return cls(
            languages,
            landmarks.vocabulary,
            landmarks.weights_by_gram(np.linalg.solve(gram_matrix + penalty, targets)),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, lang_pred, score`` for every row, based only on its full text. Requires no shuffle.

        The score is the highest regression output, clipped to [0, 1]. Ties go to the first language alphabetically.
        Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no languages.
        Duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
        """
        if not self.languages:
            return docs.select(
                "doc_id",
                F.lit(UNDETERMINED).alias("lang_pred"),
                F.lit(0.0).alias("score"),
            )
        languages = self.languages
        vocabulary = self.vocabulary
        weights = self.weights

        def classify(texts: pa.Array) -> pa.Array:
            chunks = iter_batch_slices(texts, _BYTES_AT_ONCE, _TEXT_BATCH_SIZE)
            scores = np.concatenate(
                [
                    NgramSpectra.of(texts[chunk]).times(vocabulary, weights.__getitem__)
                    for chunk in chunks
                ]
            )
            prediction = {
                "lang": pa.array(languages).take(scores.argmax(axis=1)),
                "score": scores.max(axis=1).clip(0, 1),
            }
            return pa.record_batch(prediction).to_struct_array()

        prediction = F.arrow_udf(classify, "struct<lang: string, score: double>")(
            F.col("text").cast("string")
        )
        return docs.select(
            "doc_id", _has_letter().alias("readable"), prediction.alias("best")
        ).select(
            "doc_id",
            F.when(F.col("readable"), F.col("best.lang"))
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            F.when(F.col("readable"), F.round("best.score", 6))
            .otherwise(0.0)
            .alias("score"),
        )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[find_run_starts(values)]


def _build_normal_equations(
    sample_df: DataFrame, landmarks: Landmarks, languages: tuple[str, ...]
) -> np.ndarray:
    """Return ``[K'K | K'Y]``, where K is the sample-to-landmark kernel matrix and Y the one-hot language labels."""
    shape = len(landmarks.norms), len(landmarks.norms) + len(languages)

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            language_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for chunk in iter_batch_slices(
                batch["text"], 4 * _BYTES_AT_ONCE, _TEXT_BATCH_SIZE
            ):
                kernel = landmarks.kernel(NgramSpectra.of(batch["text"][chunk]))
                total += kernel.T @ np.hstack(
                    [kernel, language_ids[chunk, None] == np.arange(len(languages))]
                )
        nonzero_cells = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_cells, "value": total.ravel()[nonzero_cells]}
        )

    partial_sums_df = sample_df.select("lang", "text").mapInArrow(
        accumulate, "cell bigint, value double"
    )
    cell_sums = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    return np.bincount(
        cell_sums["cell"].to_numpy(), cell_sums["value"].to_numpy(), shape[0] * shape[1]
    ).reshape(shape)
