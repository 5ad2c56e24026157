"""Test counting duplicate rows without shuffling unique rows."""

import math

import pytest
from pyspark.sql import functions as F

from groundstop.operators.lookup import BloomFilter
from groundstop.operators.summaries import summarize_duplicates
from groundstop.runtime import create_local_df


def test_only_candidate_duplicates_are_fully_compared(spark, monkeypatch):
    splits, original_split = [], BloomFilter.split
    monkeypatch.setattr(
        BloomFilter,
        "split",
        lambda *args: splits.append(original_split(*args)) or splits[-1],
    )
    df = spark.range(20_050).select(
        (F.col("id") % 20_000).alias("a"), F.lit("text").alias("b")
    )
    assert tuple(summarize_duplicates(df).first()) == (20_050, 20_000, 50, 50)
    assert 100 <= splits[0][0].count() < 200


@pytest.mark.parametrize("full_sieve", [False, True])
def test_hash_collisions_are_not_counted_as_duplicates(spark, request, full_sieve):
    if full_sieve:
        request.getfixturevalue("as_if_large")
    rows = [
        (1.0, None),
        (None, 1.0),
        (0.0, 2.0),
        (-0.0, 2.0),
        *[(None, None)] * 3,
        *[(math.nan, 3.0)] * 2,
    ]
    df = create_local_df(spark, rows, "a double, b double").withColumn(
        "c", F.create_map(F.lit(1), F.lit(2))
    )
    assert tuple(summarize_duplicates(df).first()) == (9, 5, 4, 3)
    assert tuple(summarize_duplicates(df.limit(0)).first()) == (0, 0, 0, 0)
