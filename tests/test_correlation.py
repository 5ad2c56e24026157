"""Test pairwise correlations aggregated across batches and tasks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from groundstop.functions.draws import random_fraction
from groundstop.operators.correlation import correlations
from tests.support import get_physical_plan


def test_correlations_aggregate_all_batches_without_exploding_rows(spark):
    row_id = F.col("id")
    noise = random_fraction(F.col("id"), "noise")
    df = spark.range(0, 70_000, 1, 3).select(
        "id",
        (1e9 + row_id / 1e4 + noise).alias("far"),
        F.when(row_id % 3 == 0, noise).alias("gappy"),
        F.when(row_id > 41_000, noise * row_id).alias("late"),
        F.when(row_id % 3 == 0, 0.1).otherwise(noise).alias("flat.where_gappy"),
        F.lit(None).cast("double").alias("empty"),
    )
    actual = correlations(df)
    pdf = df.toPandas().astype(float)
    assert "Generate" not in get_physical_plan(actual)
    assert len(rows := actual.collect()) == 36
    for a, b, pair_count, correlation in rows:
        x, y = (pdf[name][pdf[a].notna() & pdf[b].notna()] for name in (a, b))
        expected = (
            pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-7)
            if min(x.nunique(), y.nunique()) > 1
            else None
        )
        assert (pair_count, correlation) == (len(x), expected)


def test_returns_no_correlations_without_numeric_columns(spark):
    assert correlations(spark.range(3).select(F.lit("text"))).collect() == []
