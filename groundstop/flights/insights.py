"""Cancellation statistics by origin and month, and delay distributions, for raw or cleaned flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.functions.dates import month_name
from groundstop.operators.distributions import Distribution
from groundstop.operators.ordering import top_rows
from groundstop.sources.schemas import LABEL

NUM_HOTSPOTS = 10
MONTHS = 12


def cancellation_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``flight_count``, ``cancelled`` and ``cancellation_rate``."""
    return [
        F.count("*").alias("flight_count"),
        F.sum(LABEL).alias("cancelled"),
        F.avg(LABEL).alias("cancellation_rate"),
    ]


def count_cancellations_by_origin(flights: DataFrame) -> DataFrame:
    """Count ``cancelled`` flights per origin code. Origins with no cancellations are omitted."""
    return (
        flights.where(F.col(LABEL) == 1)
        .groupBy("origin_airport")
        .agg(F.count("*").alias("cancelled"))
    )


def worst_origins(counts: DataFrame) -> DataFrame:
    """Return the top ten origins from :func:`count_cancellations_by_origin`, ranked by count rather than rate."""
    top_origins_df = top_rows(
        counts, [F.desc("cancelled"), "origin_airport"], NUM_HOTSPOTS
    )
    return top_origins_df.select("origin_airport", "sort_rank", "cancelled")


def rank_monthly_cancellation_rates(flights: DataFrame) -> DataFrame:
    """Rank the months that have flights by ascending cancellation rate."""
    month = F.col("flight_month")
    rates_df = (
        flights.where(month.between(1, MONTHS))
        .groupBy(month)
        .agg(*cancellation_aggregates())
    )
    with_month_name_df = rates_df.select(
        month,
        month_name(month).alias("month_name"),
        "flight_count",
        "cancellation_rate",
    )
    return top_rows(with_month_name_df, ["cancellation_rate", "month_name"], MONTHS)


def log_delay_curves(delay_frequencies: DataFrame) -> DataFrame:
    """Compute density curves of ``ln(1 + minutes)``. The log scale keeps the long tail of delays readable."""
    minutes = F.col("number")
    log_delays_df = delay_frequencies.where(minutes > -1).withColumn(
        "number", F.log1p(minutes)
    )
    return (
        Distribution(log_delays_df).density().withColumnRenamed("position", "log_delay")
    )
