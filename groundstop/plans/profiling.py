"""Table profiling jobs. Columns and their kinds are always derived from the input schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.catalog import job
from groundstop.flights.layout import DERIVED_COLUMNS
from groundstop.functions.columns import (
    NUMERIC,
    TEXT,
    select_columns_by_kind,
    union_all,
)
from groundstop.operators import sketches, summaries
from groundstop.operators.advice import profile_with_fill_strategies
from groundstop.operators.correlation import correlations
from groundstop.operators.profile import TableProfile, describe
from groundstop.operators.reports import QualityReport
from groundstop.plans.inputs import (
    load_flights_and_cleaner,
    get_or_export_cleaned_csv,
    read_raw_flight_values,
    stage_cleaned_csv,
)
from groundstop.runtime import (
    checkpoint,
    run_concurrently,
    release_staged,
    spread,
    stage,
)
from groundstop.sources.outputs import OutputFolder
from groundstop.sources.schemas import CODE_SHEETS, LABEL, ROW_ID
from groundstop.sources.tables import read_table_with_stored_schema, read_table

RAW_INPUTS = ("flights", "airlines", "airports", *CODE_SHEETS)


@job
def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the five raw inputs: row counts, columns, data types and non-null counts."""

    def summarize_table(table_name: str) -> DataFrame:
        df = read_table_with_stored_schema(spark, data_dir, table_name)
        column_stats = summaries.column_types(df).join(
            summaries.summarize_completeness(df), "column_name"
        )
        return column_stats.select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "column_no",
            "data_type",
            "row_count",
            F.lit(len(df.columns)).alias("column_count"),
            "value_count",
        )

    return union_all(map(summarize_table, RAW_INPUTS))


@job
def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw flight columns that contain nulls, highest null count first."""
    return summaries.find_columns_with_nulls(
        read_table_with_stored_schema(spark, data_dir, "flights")
    )


@job
def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate flights, comparing all 16 columns of the flight record."""
    return summaries.summarize_duplicates(
        read_table(spark, data_dir, "flights").drop(ROW_ID)
    )


@job
def describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe every raw flight column: numeric moments and quartiles, text distinct counts and top values."""
    return describe(read_raw_flight_values(spark, data_dir))


@job
def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric flight columns, using rows where both values are non-null."""
    return correlations(
        spread(read_table_with_stored_schema(spark, data_dir, "flights"), ROW_ID).drop(
            ROW_ID
        )
    )


@job
def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-width histogram for every numeric flight column, choosing the bin count per column."""
    histograms = _profile_columns_of_kind(spark, data_dir, NUMERIC).numbers.histogram()
    return histograms.withColumnRenamed("frequency", "value_count")


@job
def numeric_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth density curve for every non-constant numeric flight column."""
    return _profile_columns_of_kind(spark, data_dir, NUMERIC).numbers.density()


@job
def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text column's cardinality and the relative frequencies of all its values or of the top five."""
    return _profile_columns_of_kind(spark, data_dir, TEXT).text_shares()


@job
def column_samples(
    spark: SparkSession, data_dir: str, sample_size: int = 5
) -> DataFrame:
    """Deterministically sample a few values from every flight column, including sparse ones."""
    return summaries.sample_values(
        read_table_with_stored_schema(spark, data_dir, "flights"), ROW_ID, sample_size
    )


@job
def profile_any_table(
    spark: SparkSession, data_dir: str, table: str = "events"
) -> DataFrame:
    """Profile any table in the data directory and recommend imputation strategies for its missing values."""
    return profile_with_fill_strategies(
        read_table_with_stored_schema(spark, data_dir, table)
    )


@job
def missing_value_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cleaned_csv: str | None = None,
    sample_size: int = 5,
) -> DataFrame:
    """Profile each cleaned CSV column with sample values and an imputation strategy, highest null count first."""
    cleaned_df = stage_cleaned_csv(
        spark,
        get_or_export_cleaned_csv(
            cleaned_csv, data_dir, OutputFolder(spark, output_dir)
        ),
    )
    profile, samples = run_concurrently(
        spark,
        lambda: profile_with_fill_strategies(cleaned_df.drop(ROW_ID)),
        lambda: summaries.sample_values(cleaned_df, ROW_ID, sample_size),
    )
    ordered_samples = F.sort_array(F.collect_list(F.struct("sample_no", "value_text")))[
        "value_text"
    ]
    samples_by_column = samples.groupBy("column_name").agg(
        ordered_samples.alias("sample_values")
    )
    ranked_df = summaries.rank_by_missing_count(
        profile.join(samples_by_column, "column_name"), len(cleaned_df.columns)
    )
    stat_columns = profile.drop("column_name", "strategy").columns
    return ranked_df.select(
        "column_name", "sort_rank", *stat_columns, "sample_values", "strategy"
    )


@job
def quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cleaned_csv: str | None = None,
) -> DataFrame:
    """Report data quality of the cleaned flights: size, nulls, duplicates, class balance, statistics, correlations.

    Reads ``cleaned_csv`` if provided, and otherwise cleans the raw tables directly. Also writes
    ``histograms`` and ``density_curves`` for the numeric columns.
    """
    if cleaned_csv:
        cleaned_df = stage_cleaned_csv(spark, cleaned_csv)
        derived_columns = ()
    else:
        flights, cleaner = load_flights_and_cleaner(spark, data_dir)
        cleaned_df = stage(cleaner.clean(spread(flights, ROW_ID)))
        derived_columns = DERIVED_COLUMNS
    report = QualityReport(cleaned_df.drop(ROW_ID), "flights", LABEL, derived_columns)
    output = OutputFolder(spark, output_dir)
    report_df, _ = run_concurrently(
        spark,
        lambda: checkpoint(report.lines()),
        lambda: output.write_tables(**report.charts()),
    )
    release_staged(cleaned_df)
    return report_df


@job
def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every flight column, in one scan."""
    return sketches.estimate_distinct(
        read_table_with_stored_schema(spark, data_dir, "flights")
    )


@job
def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every numeric flight column, in one scan."""
    return sketches.estimate_percentiles(
        spread(read_table_with_stored_schema(spark, data_dir, "flights"), ROW_ID).drop(
            ROW_ID
        )
    )


@job
def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values with a frequency of at least 1% in each text column, without counting rare values."""
    frequent_values = sketches.find_frequent_values(
        read_raw_flight_values(spark, data_dir)
    )
    return frequent_values.withColumnsRenamed(
        {"text": "value_text", "frequency": "count_estimate"}
    )


def _profile_columns_of_kind(
    spark: SparkSession, data_dir: str, kind: str
) -> TableProfile:
    return TableProfile(
        select_columns_by_kind(read_raw_flight_values(spark, data_dir), kind)
    )
