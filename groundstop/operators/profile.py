"""Exact column-level profiling for any table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.functions.columns import NUMERIC, OTHER, TEXT, select_columns_by_kind
from groundstop.operators.distributions import STATISTICS, Distribution
from groundstop.operators.frequencies import top_values, value_frequencies
from groundstop.operators.summaries import (
    column_types,
    summarize_completeness,
    with_missing_stats,
)
from groundstop.runtime import checkpoint

TOP_VALUES = 5
LIST_ALL_VALUES_THRESHOLD = 20


class TableProfile:
    """Counts each column's values once and derives all statistics from that frequency table.

    Missing values must be represented as nulls, as returned by the readers in :mod:`groundstop.sources`.
    """

    def __init__(self, df: DataFrame):
        self.df = df
        self.frequencies = checkpoint(value_frequencies(df, df.columns))
        self.numbers = Distribution(self.frequencies)

    @cached_property
    def summary(self) -> DataFrame:
        """One row per column with its kind, missing and distinct counts, mode and numeric statistics.

        Ties for the mode resolve to the smallest value.
        """
        mode = F.min(F.struct((-F.col("frequency")).alias("rarity"), "number", "text"))
        value_stats_df = self.frequencies.groupBy("column_name").agg(
            F.sum("frequency").alias("value_count"),
            F.count("*").alias("unique_count"),
            mode["number"].alias("mode_number"),
            mode["text"].alias("mode_text"),
            F.max("frequency").alias("mode_count"),
        )
        return with_missing_stats(
            column_types(self.df)
            .join(value_stats_df, "column_name", "left")
            .join(self.numbers.statistics.drop("value_count"), "column_name", "left")
            .fillna(0, ["value_count", "unique_count"])
            .withColumn("row_count", self.df.agg(F.count("*")).scalar())
        )

    def text_shares(self) -> DataFrame:
        """Return relative frequencies per text column: all values if cardinality is low, otherwise the top five.

        An all-null column produces a single row with a null value.
        """
        text_frequencies_df = self.frequencies.where(F.col("text").isNotNull())
        return (
            column_types(select_columns_by_kind(self.df, TEXT))
            .join(
                top_values(text_frequencies_df, TOP_VALUES, LIST_ALL_VALUES_THRESHOLD),
                "column_name",
                "left",
            )
            .select(
                "column_name",
                F.coalesce("sort_rank", F.lit(1)).alias("sort_rank"),
                F.col("text").alias("value_text"),
                F.col("share").alias("value_share"),
                F.coalesce("unique_count", F.lit(0)).alias("unique_count"),
            )
        )


def describe(df: DataFrame) -> DataFrame:
    """Return moments and quartiles for numeric columns, and the distinct count and top value for text columns.

    Other columns, such as timestamps, get only their ``value_count``, so their values are never shuffled.
    """
    is_text = F.col("kind") == TEXT
    stats_df = TableProfile(select_columns_by_kind(df, NUMERIC, TEXT)).summary.select(
        "column_name",
        "value_count",
        F.when(is_text, F.col("unique_count")).alias("unique_count"),
        F.col("mode_text").alias("top_value"),
        F.when(is_text, F.col("mode_count")).alias("top_count"),
        *STATISTICS,
    )
    other_df = select_columns_by_kind(df, OTHER)
    if not other_df.columns:
        return stats_df
    return stats_df.unionByName(
        summarize_completeness(other_df).select("column_name", "value_count"),
        allowMissingColumns=True,
    )
