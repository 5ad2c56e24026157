"""Per-line metrics and features for the quality filter, computed over a batch of texts."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from groundstop.llm.batches import (
    WHITESPACE,
    factorize,
    concat_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_buffer,
    split_words,
)

# Prior weight of each feature before training; positive weights favour the content label. Features are in [0, 1].
FEATURE_PRIORS = {
    "constant": 1.0,
    "length": 2.0,
    "ends_sentence": 1.5,
    "symbols": -8.0,
    "other_marks": -3.0,
    "capitals": -5.0,
    "digits": -5.0,
    "duplicate": -3.0,
    "repeated_words": -2.0,
    "stutter": -5.0,
}

SYMBOLS = b"#*$%&|<>"
_OTHER_PUNCTUATION = b"!+/=@[\\]^_`{}~"
_SENTENCE_TERMINATORS = b".?!\"')"
# Every UTF-8 code point has exactly one byte outside this range.
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# The symbol and other-punctuation features saturate at this ratio of a line's characters.
_MARK_RATIO_CAP = 0.125
_WORD_COUNT_CAP = 50


class LineMetrics(NamedTuple):
    """Metrics for each non-blank line. ``bounds`` holds the offsets that delimit the lines of each text."""

    bounds: np.ndarray
    number: np.ndarray
    words: np.ndarray
    chars: np.ndarray
    symbols: np.ndarray
    duplicate: np.ndarray
    repeated_words: np.ndarray
    features: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum a per-line metric over the lines of each text."""
        return _segment_sums(values, self.bounds)


def compute_line_metrics(texts: pa.Array) -> LineMetrics:
    """Compute metrics for every non-blank line. Lines are split on line feeds, and words on ASCII whitespace."""
    data, text_offsets = concat_texts(texts, b"\n")
    byte_values = np.frombuffer(data, np.uint8)
    line_offsets = np.concatenate([[0], np.flatnonzero(byte_values == ord("\n")) + 1])
    first_line = np.searchsorted(line_offsets, text_offsets)
    line_text_ids = offsets_to_segment_ids(first_line)

    words = split_words(data)
    first_word = np.searchsorted(words.starts, line_offsets)
    word_ids = factorize(words.values)
    word_text_ids = offsets_to_segment_ids(first_word[first_line])
    repeats_previous = np.zeros(len(word_ids) + 1, bool)
    repeats_previous[1:-1] = word_ids[1:] == word_ids[:-1]
    repeats_previous[first_word] = False

    line_ids = factorize(
        factorize(split_buffer(data, line_offsets)) * len(texts) + line_text_ids
    )
    is_duplicate = np.diff(np.maximum.accumulate(line_ids), prepend=-1) == 0
    non_blank = np.flatnonzero(np.diff(first_word))

    def count_bytes(byte_set: bytes) -> np.ndarray:
        matches = np.frombuffer(
            data.translate(bytes(byte in byte_set for byte in range(256))), bool
        )
        return np.diff(np.searchsorted(np.flatnonzero(matches), line_offsets))[
            non_blank
        ]

    word_counts = np.diff(first_word)[non_blank]
    symbol_counts = count_bytes(SYMBOLS)
    char_counts = np.diff(line_offsets)[non_blank] - count_bytes(
        WHITESPACE + _CONTINUATION_BYTES
    )
    repeat_counts = _segment_sums(
        _in_repeated_trigram(word_ids, word_text_ids), first_word
    )[non_blank]
    last_byte = byte_values[words.ends[first_word[non_blank + 1] - 1] - 1]
    features = {
        "constant": np.ones(len(non_blank)),
        "length": np.log1p(word_counts) / np.log1p(_WORD_COUNT_CAP),
        "ends_sentence": np.isin(last_byte, list(_SENTENCE_TERMINATORS)),
        "symbols": symbol_counts / char_counts / _MARK_RATIO_CAP,
        "other_marks": count_bytes(_OTHER_PUNCTUATION) / char_counts / _MARK_RATIO_CAP,
        "capitals": count_bytes(string.ascii_uppercase.encode()) / char_counts,
        "digits": count_bytes(string.digits.encode()) / char_counts,
        "duplicate": is_duplicate[non_blank],
        "repeated_words": repeat_counts / word_counts,
        "stutter": _segment_sums(repeats_previous, first_word)[non_blank] / word_counts,
    }
    matrix = np.minimum(
        np.column_stack([features[name] for name in FEATURE_PRIORS]), 1.0
    )
    line_numbers = non_blank - first_line[line_text_ids[non_blank]]
    offsets = np.searchsorted(non_blank, first_line)
    return LineMetrics(
        offsets,
        line_numbers,
        word_counts,
        char_counts,
        symbol_counts,
        is_duplicate[non_blank],
        repeat_counts,
        matrix,
    )


def _in_repeated_trigram(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a word trigram occurring more than once in the same text."""
    mask = np.zeros(len(word_ids), bool)
    if len(word_ids) >= 3:
        vocab_size = word_ids.max() + 1
        trigram_ids = factorize(
            factorize(
                (text_ids[:-2] * vocab_size + word_ids[:-2]) * vocab_size
                + word_ids[1:-1]
            )
            * vocab_size
            + word_ids[2:]
        )
        same_text = text_ids[:-2] == text_ids[2:]
        is_repeated = same_text & (
            np.bincount(trigram_ids[same_text], minlength=len(trigram_ids))[trigram_ids]
            > 1
        )
        for shift in range(3):
            mask[shift : shift + len(is_repeated)] |= is_repeated
    return mask


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])
