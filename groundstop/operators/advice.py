"""Recommend an imputation strategy for each column of a table and build an imputer from the recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from groundstop.functions.columns import NUMERIC, OTHER, TEXT, select_columns
from groundstop.operators.imputation import ImputationAction, Imputer, ImputationRule
from groundstop.operators.profile import TableProfile
from groundstop.operators.summaries import column_types, summarize_completeness
from groundstop.runtime import checkpoint

# Strategy labels as they appear in reports.
STRATEGY_COMPLETE = "no missing values"
DROP = "drop_column (all null)"
STRATEGY_CATEGORICAL = "most_frequent (categorical)"
STRATEGY_FREE_TEXT = "constant '' (free-text)"
STRATEGY_CHECK_TYPE = "check_dtype (non-numeric)"
STRATEGY_BINARY = "constant 0 (binary)"
STRATEGY_PERCENTAGE = "median (percentage-like)"
STRATEGY_LARGE_COUNTS = "median (large counts)"
STRATEGY_OUTLIERS = "median (robust to outliers)"
STRATEGY_NORMAL = "mean (normal distribution)"

MAX_CATEGORIES = 10
OUTLIER_RANGE_STDDEVS = 10


def fill_strategy() -> Column:
    """Return the fill strategy for a row of :attr:`TableProfile.summary`, using the first matching rule."""
    kind, unique_count, min_value, max_value = map(
        F.col, ("kind", "unique_count", "min_value", "max_value")
    )
    return (
        F.when(F.col("missing_count") == 0, STRATEGY_COMPLETE)
        .when(F.col("value_count") == 0, DROP)
        .when((kind == TEXT) & (unique_count <= MAX_CATEGORIES), STRATEGY_CATEGORICAL)
        .when(kind == TEXT, STRATEGY_FREE_TEXT)
        .when(kind != NUMERIC, STRATEGY_CHECK_TYPE)
        .when(
            min_value.isin(0, 1) & max_value.isin(0, 1) & (unique_count <= 2),
            STRATEGY_BINARY,
        )
        .when((min_value >= 0) & (max_value <= 100), STRATEGY_PERCENTAGE)
        .when(min_value >= 0, STRATEGY_LARGE_COUNTS)
        .when(
            max_value - min_value > OUTLIER_RANGE_STDDEVS * F.col("std_value"),
            STRATEGY_OUTLIERS,
        )
        .otherwise(STRATEGY_NORMAL)
    )


def profile_with_fill_strategies(df: DataFrame) -> DataFrame:
    """Return one row per column with its missing and distinct counts, range, median, mode and fill ``strategy``."""
    return TableProfile(df).summary.select(
        "column_name",
        "kind",
        "missing_count",
        "missing_pct",
        "unique_count",
        "min_value",
        F.col("p50").alias("median_value"),
        "max_value",
        "mode_number",
        "mode_text",
        fill_strategy().alias("strategy"),
    )


def recommend_fill_strategies(df: DataFrame) -> DataFrame:
    """Recommend a ``strategy`` for every column, profiling only those where the choice depends on the values."""
    is_partially_missing = (F.col("missing_count") > 0) & (F.col("value_count") > 0)
    completeness_df = checkpoint(
        column_types(df).join(summarize_completeness(df), "column_name")
    )
    cols_to_profile = [
        row.column_name
        for row in completeness_df.where(
            is_partially_missing & (F.col("kind") != OTHER)
        ).collect()
    ]
    stats_df = TableProfile(select_columns(df, cols_to_profile)).summary.drop(
        *completeness_df.drop("column_name").columns
    )
    return completeness_df.join(stats_df, "column_name", "left").withColumn(
        "strategy", fill_strategy()
    )


def build_recommended_imputer(df: DataFrame) -> Imputer:
    """Build an imputer that applies the recommended fill strategies for a table."""
    return Imputer(tuple(map(_build_rule, recommend_fill_strategies(df).collect())))


def _build_rule(advice: Row) -> ImputationRule:
    action, fill_value = {
        STRATEGY_COMPLETE: (ImputationAction.KEEP, None),
        STRATEGY_CHECK_TYPE: (ImputationAction.KEEP, None),
        DROP: (ImputationAction.DROP, None),
        STRATEGY_CATEGORICAL: (ImputationAction.CONSTANT, advice.mode_text),
        STRATEGY_FREE_TEXT: (ImputationAction.CONSTANT, ""),
        STRATEGY_BINARY: (ImputationAction.CONSTANT, 0),
        STRATEGY_PERCENTAGE: (ImputationAction.MEDIAN, advice.p50),
        STRATEGY_LARGE_COUNTS: (ImputationAction.MEDIAN, advice.p50),
        STRATEGY_OUTLIERS: (ImputationAction.MEDIAN, advice.p50),
        STRATEGY_NORMAL: (ImputationAction.MEAN, advice.mean_value),
    }[advice.strategy]
    return ImputationRule(advice.column_name, action, advice.strategy, fill_value)
