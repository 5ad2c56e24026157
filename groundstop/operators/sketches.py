"""Profiling with fixed-size sketches, for tables whose frequency tables would be too expensive to shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.functions.columns import (
    NUMERIC,
    TEXT,
    column,
    get_columns_by_kind,
    select_columns,
)
from groundstop.operators.frequencies import value_frequencies
from groundstop.operators.summaries import aggregate_per_column

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return the exact ``value_count`` and a HyperLogLog ``distinct_estimate`` for each column."""
    # Hash the values first, because the sketch supports only a few types and ignores empty strings.
    hash_sql = "if({} IS NULL, NULL, xxhash64({}))"
    estimate_sql = f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {_REGISTER_BITS}))"
    return aggregate_per_column(
        df, df.columns, value_count="count({})", distinct_estimate=estimate_sql
    )


def estimate_percentiles(
    df: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75),
    rank_error: float = 0.00025,
) -> DataFrame:
    """Return approximate percentiles for each numeric column, with a relative rank error of at most ``rank_error``."""
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    estimates_sql = f"percentile_approx(double({{}}), array({quantiles_sql}), {round(1 / rank_error)})"
    return (
        aggregate_per_column(
            df,
            get_columns_by_kind(df, NUMERIC),
            value_count="count({})",
            estimates=estimates_sql,
        )
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percentile_no")
        )
        .select(
            "column_name",
            "percentile_no",
            "value_count",
            F.get("estimates", "index").alias("estimate"),
        )
    )


def find_frequent_values(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return ``column_name, text, frequency`` for strings with at least ``min_share`` of a column's non-null values.

    A Misra-Gries pass finds a bounded list of candidates with no false negatives. A second pass counts the
    candidates exactly and groups all other values into one bucket, which keeps the shuffle small.
    """
    text_columns = get_columns_by_kind(df, TEXT)
    if not text_columns:
        return value_frequencies(df, []).drop("number")
    renamed_df = select_columns(df, text_columns).toDF(
        *(f"text_{index}" for index in range(len(text_columns)))
    )
    candidates_by_column = renamed_df.freqItems(
        renamed_df.columns, min_share / 2
    ).collect()[0]

    def mask_non_candidates(name: str, candidates: list[str | None]) -> Column:
        candidate = F.when(column(name).isin(candidates), column(name))
        return F.when(
            column(name).isNotNull(), F.struct(candidate.alias("text"))
        ).alias(name)

    counts_df = (
        df.select(*map(mask_non_candidates, text_columns, candidates_by_column))
        .unpivot([], None, "column_name", "value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value.text")
        .agg(F.count("*").alias("frequency"))
    )
    share = F.expr("frequency / sum(frequency) OVER (PARTITION BY column_name)")
    is_frequent = F.col("text").isNotNull() & (F.col("share") >= min_share)
    return counts_df.withColumn("share", share).where(is_frequent).drop("share")
