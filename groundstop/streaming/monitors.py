"""Streaming metrics for cancellations, missing values and model quality.

Each stream keeps one state row per day, month or airport, so state size does not grow with the number of flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.catalog import job
from groundstop.flights.features import flight_date
from groundstop.flights.insights import (
    cancellation_aggregates,
    count_cancellations_by_origin,
    worst_origins,
)
from groundstop.functions.dates import year_month
from groundstop.operators import metrics
from groundstop.sources.schemas import FLIGHT_RECORD_SCHEMA, LABEL
from groundstop.streaming.feeds import Feed


@job
def stream_daily_cancellations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Upsert flight and cancellation counts per day and origin airport, including late-arriving records."""
    feed = Feed(spark, output_dir, "daily_cancellations")
    flights_df = feed.read(data_dir, "flights", inbox)
    keys = ["flight_date", "origin_airport"]
    dated_df = flights_df.withColumn("flight_date", flight_date(flights_df)).where(
        F.col("flight_date").isNotNull()
    )
    return feed.upsert(
        dated_df.groupBy(*keys).agg(*cancellation_aggregates()),
        keys,
        year_month(F.col("flight_date")),
    )


@job
def stream_hotspots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain the top ten origin airports by cancellation count."""
    feed = Feed(spark, output_dir, "hotspots")
    return feed.replace(
        count_cancellations_by_origin(feed.read(data_dir, "flights", inbox)),
        worst_origins,
    )


@job
def stream_missing_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Track the percentage of missing values per column and report date to detect a broken feed."""
    feed = Feed(spark, output_dir, "missing_monitor")
    flights_df = feed.read(data_dir, "flights", inbox, {"reported_at": "timestamp_ntz"})
    null_counts_df = (
        flights_df.where(F.col("reported_at").isNotNull())
        .groupBy(F.col("reported_at").cast("date").alias("report_date"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(F.col(name).isNull()).alias(name)
                for name in FLIGHT_RECORD_SCHEMA
            ),
        )
    )

    def unpivot_null_counts(daily_df: DataFrame) -> DataFrame:
        unpivoted_df = daily_df.unpivot(
            ["report_date", "row_count"],
            list(FLIGHT_RECORD_SCHEMA),
            "column_name",
            "missing_count",
        )
        missing_pct = (100.0 * F.col("missing_count") / F.col("row_count")).alias(
            "missing_pct"
        )
        return unpivoted_df.select(
            "report_date", "column_name", "row_count", "missing_count", missing_pct
        )

    return feed.upsert(
        null_counts_df,
        ["report_date", "column_name"],
        year_month(F.col("report_date")),
        unpivot_null_counts,
    )


@job
def stream_model_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update each model's monthly confusion matrix and calibration metrics as outcomes arrive."""
    feed = Feed(spark, output_dir, "model_monitor")
    keys = ["model_name", "month_start"]
    forecasts_df = feed.read(data_dir, "forecast_log", inbox)
    monthly_df = forecasts_df.withColumn(
        "month_start", F.trunc(F.col("scored_at").cast("date"), "month")
    ).dropna(subset=keys)
    counts_df = metrics.confusion_counts(
        metrics.to_outcomes(monthly_df, LABEL), keys
    ).select(
        *keys,
        *metrics.CONFUSION_CELLS,
        "mean_score",
        F.col("positive_rate").alias("cancellation_rate"),
    )
    return feed.upsert(counts_df, keys, year_month(F.col("month_start")))
