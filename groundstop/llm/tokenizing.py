"""Encode text to token ids with a ``tokenizers`` file, caching each task's words to avoid re-encoding them."""

from __future__ import annotations

import json
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from groundstop.llm.batches import concat_texts, lengths_to_offsets, split_buffer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PUNCTUATION_MARKS = ".,;:!?"
_OTHER, _SPACE, _LINE_FEED, _VISIBLE, _LETTER, _MARK = range(6)
_CHAR_CLASSES = {
    **dict.fromkeys(string.digits + string.punctuation, _VISIBLE),
    **dict.fromkeys(string.ascii_letters, _LETTER),
    **dict.fromkeys(_PUNCTUATION_MARKS, _MARK),
    " ": _SPACE,
    "\n": _LINE_FEED,
}
_BYTE_CLASS_TABLE = bytes(_CHAR_CLASSES.get(chr(byte), _OTHER) for byte in range(256))
_WORD_CACHE_SIZE = 600_000
_WORDS_PER_SEQUENCE = 256
_WORDS_PER_CALL = 64 * _WORDS_PER_SEQUENCE


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to the byte-level BPE in the ``TOKENIZER_DIR`` directory.

    The contents are shipped with the tasks, so executors do not need access to the file.
    """
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")


class CachingEncoder:
    """Encoder with a word cache, whose output matches the tokenizer's with ``add_special_tokens=False``.

    Byte-level BPE never merges across words, so texts are split at word boundaries and each word's ids are cached.
    Other tokenizer types encode whole texts. With ``literal_specials``, special token strings in the input are
    encoded as ordinary text.
    """

    def __init__(self, definition: str, literal_specials: bool = False):
        # Each task has one core, so a thread pool would only waste memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = literal_specials
        self.token_bytes = _bytes_per_token(json.loads(definition))
        self.words = pa.array([], pa.large_binary())
        self.word_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids, with ``end_id`` after each text, and the text offsets. Nulls encode as empty."""
        ids, offsets = (
            self._by_text(texts) if self.token_bytes is None else self._by_word(texts)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        id_lists = pa.array(
            [encoding.ids for encoding in encodings], self.word_ids.type
        )
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = concat_texts(texts, b"")
        split_points = _find_safe_split_points(data, text_offsets)

        # Put cached words first so they keep their dictionary indices and new words are appended.
        num_cached = len(self.words)
        dict_array = pc.dictionary_encode(
            pa.concat_arrays([self.words, split_buffer(data, split_points)])
        )
        batch_starts = range(num_cached, len(dict_array.dictionary), _WORDS_PER_CALL)
        new_ids = (
            self._encode_words(dict_array.dictionary[start : start + _WORDS_PER_CALL])
            for start in batch_starts
        )
        word_ids = pa.concat_arrays([self.word_ids, *new_ids])
        encoded = word_ids.take(dict_array.indices[num_cached:])

        # Frequent words tend to appear early, so evict the newest cache entries first.
        num_retained = (
            len(word_ids)
            if len(word_ids) <= _WORD_CACHE_SIZE
            else _WORD_CACHE_SIZE // 2
        )
        num_retained = min(
            num_retained,
            int(np.searchsorted(word_ids.offsets.to_numpy(), 8 * _WORD_CACHE_SIZE)) - 1,
        )
        self.words, self.word_ids = (
            dict_array.dictionary[:num_retained],
            word_ids[:num_retained],
        )
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(split_points, text_offsets)],
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        sequences = [
            strings[start : start + _WORDS_PER_SEQUENCE]
            for start in range(0, len(words), _WORDS_PER_SEQUENCE)
        ]
        encodings = self.tokenizer.encode_batch_fast(
            sequences, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.concatenate(
            [np.array(encoding.ids, np.uint32) for encoding in encodings]
        )
        # Tokens cover the input byte for byte, so word boundaries can be recovered from cumulative byte lengths.
        word_offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]),
            lengths_to_offsets(pc.binary_length(words).to_numpy()),
        )
        return pa.LargeListArray.from_arrays(word_offsets, ids)


def _find_safe_split_points(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries plus offsets where the byte-level pre-tokenizer splits regardless of context."""
    char_class = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    is_visible = char_class >= _VISIBLE
    is_split = np.zeros(len(data) + 1, bool)
    before = slice(None, -2)
    current = slice(1, -1)
    after = slice(2, None)
    is_line_break = (char_class[current] == _LINE_FEED) & is_visible[before]
    is_split[1:-2] = is_line_break | (char_class[current] == _SPACE) & (
        is_visible[before] | is_visible[after]
    )
    is_split[1:-2] |= (char_class[current] == _MARK) & (char_class[before] == _LETTER)
    is_split[2:-1] |= is_line_break & is_visible[after]
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def _bytes_per_token(definition: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or ``None`` if the tokenizer is not plain byte-level BPE."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type"), definition["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and not any(
            char in token["content"]
            for token in added_tokens
            for char in _PUNCTUATION_MARKS + " \n"
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
    if not is_plain_bpe:
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int64)
