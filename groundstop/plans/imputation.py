"""Jobs that impute missing flight values using a fixed policy or strategies inferred from the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.catalog import job
from groundstop.flights.policies import FULL_POLICY, PRE_DEPARTURE_POLICY
from groundstop.functions.columns import (
    NUMERIC,
    column,
    get_columns_by_kind,
    select_columns_by_kind,
    union_all,
)
from groundstop.operators.advice import (
    recommend_fill_strategies,
    build_recommended_imputer,
)
from groundstop.operators.imputation import Imputer, ImputationRule
from groundstop.operators.summaries import summarize_completeness
from groundstop.plans.inputs import load_flight_history, read_raw_flight_values
from groundstop.runtime import spread
from groundstop.sources.outputs import OutputFolder
from groundstop.sources.schemas import MANDATORY_FIELDS, ROW_ID
from groundstop.sources.tables import read_table_with_stored_schema


@job
def impute_full(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute all missing values in the cleaned flights, keeping the delay and reason columns. Writes ``fills``."""
    return _impute(spark, data_dir, output_dir, FULL_POLICY)


@job
def impute_pre_departure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop columns known only after departure and impute the remaining missing values. Writes ``fills``."""
    return _impute(spark, data_dir, output_dir, PRE_DEPARTURE_POLICY)


@job
def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cleaned column's missing value count and its treatment under both imputation policies."""
    history = load_flight_history(spark, data_dir, carrier_names=True)
    full_imputer = history.fit_imputer(FULL_POLICY)
    imputers = {
        "impute_full": full_imputer,
        "impute_pre_departure": full_imputer.with_policy(PRE_DEPARTURE_POLICY),
    }
    audit = union_all(
        imputer.report(spark).withColumn("policy", F.lit(name))
        for name, imputer in imputers.items()
    )
    return audit.join(summarize_completeness(history.cleaned()), "column_name").select(
        "policy",
        "column_name",
        "treatment",
        "missing_count",
        "fill_number",
        "fill_text",
    )


@job
def fill_numeric_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the raw flights and fill missing values with zero."""
    numeric_df = select_columns_by_kind(
        read_table_with_stored_schema(spark, data_dir, "flights"), NUMERIC
    )
    return Imputer.zeros_for(numeric_df).transform(numeric_df)


@job
def imputation_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an imputation strategy for each raw flight column based on its type and values."""
    return recommend_fill_strategies(read_raw_flight_values(spark, data_dir)).select(
        "column_name", "missing_count", "strategy"
    )


@job
def apply_imputation_advice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute each raw flight column with its recommended strategy. Writes ``flights_filled`` and ``fills``.

    Columns with no values are dropped from the written table but kept in the returned DataFrame. Optional
    numeric columns are cast to double even if they need no imputation, so that the output schema is stable.
    """
    raw_flights = read_table_with_stored_schema(spark, data_dir, "flights")
    optional_columns = [
        name
        for name in get_columns_by_kind(raw_flights, NUMERIC)
        if name not in (ROW_ID, *MANDATORY_FIELDS)
    ]
    flights = raw_flights.withColumns(
        {name: column(name).cast("double") for name in optional_columns}
    )
    imputer = build_recommended_imputer(flights.drop(ROW_ID))
    OutputFolder(spark, output_dir).write_tables(
        flights_filled=imputer.transform(spread(flights, ROW_ID)),
        fills=imputer.report(spark),
    )
    return imputer.fill(flights)


def _impute(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    policy: Sequence[ImputationRule],
) -> DataFrame:
    history = load_flight_history(spark, data_dir)
    imputer = history.fit_imputer(policy)
    OutputFolder(spark, output_dir).write_table("fills", imputer.report(spark))
    return imputer.transform(history.cleaned())
