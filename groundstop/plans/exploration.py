"""Exploratory data analysis of flight cancellations by reason, airport and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.catalog import job
from groundstop.flights.insights import (
    count_cancellations_by_origin,
    log_delay_curves,
    rank_monthly_cancellation_rates,
    worst_origins,
)
from groundstop.functions.columns import union_all
from groundstop.operators.distributions import STATISTICS
from groundstop.operators.frequencies import (
    ranked_counts,
    rank_values_by_frequency,
    value_frequencies,
    value_shares,
)
from groundstop.operators.ordering import top_rows
from groundstop.operators.profile import TableProfile
from groundstop.operators.reports import NUMERIC_ITEMS, build_fixed_section
from groundstop.operators.summaries import column_types
from groundstop.plans.inputs import get_or_export_cleaned_csv, scan_cleaned_csv
from groundstop.runtime import checkpoint, run_concurrently, stage
from groundstop.sources.outputs import OutputFolder
from groundstop.sources.schemas import DELAY_COLUMNS, LABEL, ROW_ID
from groundstop.sources.tables import read_table

REASON_COLUMN = "cancellation_reason"


@job
def preview_rows(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first flights in source order."""
    flights = read_table(spark, data_dir, "flights")
    return top_rows(flights, [ROW_ID], rows).select("sort_rank", *flights.columns)


@job
def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of operated and cancelled flights."""
    return value_shares(read_table(spark, data_dir, "flights"), LABEL).toDF(
        LABEL, "flight_count", "flight_share"
    )


@job
def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cancellation reasons by flight count. Null reasons form their own group."""
    reasons = ranked_counts(read_table(spark, data_dir, "flights"), REASON_COLUMN)
    return reasons.select(
        F.col("sort_rank").cast("int"),
        REASON_COLUMN,
        F.col("count").alias("flight_count"),
    )


@job
def cancellation_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten origin airports with the most cancelled flights."""
    return worst_origins(
        count_cancellations_by_origin(read_table(spark, data_dir, "flights"))
    )


@job
def monthly_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank months by cancellation rate."""
    return rank_monthly_cancellation_rates(read_table(spark, data_dir, "flights"))


@job
def delay_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments and exact quartiles for the five delay causes."""
    delays = read_table(spark, data_dir, "flights").select(*DELAY_COLUMNS)
    return TableProfile(delays).summary.select(
        "column_name", "value_count", *STATISTICS
    )


@job
def log_delay_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth density curve for each delay cause on a log scale."""
    return log_delay_curves(
        TableProfile(
            read_table(spark, data_dir, "flights").select(*DELAY_COLUMNS)
        ).frequencies
    )


@job
def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all carriers, origins, destinations and aircraft by flight count."""
    columns = ["airline", "origin_airport", "destination_airport", "tail_number"]
    ranked = rank_values_by_frequency(
        value_frequencies(read_table(spark, data_dir, "flights"), columns)
    )
    return ranked.drop("number").toDF(
        "column_name", "value_text", "flight_count", "flight_share", "sort_rank"
    )


@job
def eda_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cleaned_csv: str | None = None,
) -> DataFrame:
    """Build an EDA report on the cleaned CSV: size, class balance, reasons, delays, hotspots and monthly rates.

    Also writes ``column_types`` and ``log_delay_curves``.
    """
    output = OutputFolder(spark, output_dir)
    return build_eda_report(
        scan_cleaned_csv(
            spark, get_or_export_cleaned_csv(cleaned_csv, data_dir, output)
        ).drop(ROW_ID),
        output,
    )


def build_eda_report(cleaned: DataFrame, output: OutputFolder) -> DataFrame:
    """Build the rows of :func:`eda_report`, skipping cancellation reasons if that column is absent.

    The input is scanned once, reading only the columns the report needs.
    """
    report_columns = (
        LABEL,
        REASON_COLUMN,
        "origin_airport",
        "flight_month",
        *DELAY_COLUMNS,
    )
    flights = stage(
        cleaned.select([name for name in cleaned.columns if name in report_columns])
    )
    count_sections, delay_sections, _ = run_concurrently(
        output.spark,
        lambda: checkpoint(_build_count_sections(flights, len(cleaned.columns))),
        lambda: _build_delay_sections(flights, output),
        lambda: output.write_table("column_types", column_types(cleaned)),
    )
    return count_sections.unionByName(delay_sections)


def _build_count_sections(flights: DataFrame, column_count: int) -> DataFrame:
    totals = {"rows": F.count("*"), "columns": F.lit(column_count)}
    hotspots = worst_origins(count_cancellations_by_origin(flights))
    sections = [
        build_fixed_section(
            "status",
            value_shares(flights, LABEL),
            F.col(LABEL),
            {"count": "count", "share": "share"},
        ),
        build_fixed_section(
            "hotspot",
            hotspots,
            F.col("origin_airport"),
            {"count": "cancelled", "rank": "sort_rank"},
        ),
        build_fixed_section(
            "month",
            rank_monthly_cancellation_rates(flights),
            F.col("month_name"),
            {"rate": "cancellation_rate"},
        ),
    ]
    if REASON_COLUMN in flights.columns:
        totals["no_reason"] = F.count_if(F.col(REASON_COLUMN).isNull())
        sections.append(
            build_fixed_section(
                "reason",
                value_shares(flights, REASON_COLUMN),
                F.col(REASON_COLUMN),
                {"count": "count"},
            )
        )
    overview = flights.agg(*(total.alias(item) for item, total in totals.items()))
    return union_all(
        [
            build_fixed_section(
                "overview", overview, F.lit("flights"), {item: item for item in totals}
            ),
            *sections,
        ]
    )


def _build_delay_sections(flights: DataFrame, output: OutputFolder) -> DataFrame:
    delay_profile = TableProfile(flights.select(*DELAY_COLUMNS))
    report_rows, _ = run_concurrently(
        output.spark,
        lambda: build_fixed_section(
            "delay", delay_profile.summary, F.col("column_name"), NUMERIC_ITEMS
        ),
        lambda: output.write_table(
            "log_delay_curves", log_delay_curves(delay_profile.frequencies)
        ),
    )
    return report_rows
