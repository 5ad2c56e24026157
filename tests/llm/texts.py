"""Helpers for building small DataFrames of synthetic test documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from groundstop.runtime import create_local_df

# Names that collide with the operators' output or intermediate columns.
CLASHING_COLUMNS = (
    "fingerprint",
    "row",
    "block",
    "kept",
    "score",
    "secrets",
    "length",
    "count",
    "_key_0",
    "a.b",
)


def generate_prose(seed: int, num_words: int, vocabulary: int = 2000) -> str:
    """Generate multiline text made of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word_id = int(vocabulary ** rng.random())
        return "".join(
            "ba do fi gu ka le mo nu ri sé".split()[int(digit)]
            for digit in str(word_id)
        )

    separators = rng.choices([" ", ". ", ".\n"], [30, 3, 1], k=num_words)
    return (
        "".join(generate_word() + separator for separator in separators)
        .capitalize()
        .rstrip()
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty, blank and very long text, special characters and duplicates.

    Duplicates include entire rows, IDs and texts.
    """
    duplicate_row = (-5, generate_prose(901, 70))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\v\f\r\n"),
        (-4, "One"),
        duplicate_row,
        duplicate_row,
        (-6, duplicate_row[1]),
        (-7, "ÉCOLE École 😀 x y \x00 \x1c﻿ İ end\r\nend\r\n\n\nend\r"),
        (-8, generate_prose(902, 40_000)),
        (-9, "x" * 30_000),
        (2**62, "two Words"),
        (None, generate_prose(903, 60)),
    ]


def documents(spark, rows, partitions: int = 2):
    """Create a ``doc_id, text`` DataFrame with extra columns that operators must not modify."""
    df = create_local_df(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )
    return df.withColumns({name: F.lit("mine") for name in CLASHING_COLUMNS})
