"""Jobs that compute individual feature groups for historical and planned flights."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.catalog import job
from groundstop.flights.cleaning import FlightCleaner
from groundstop.flights.features import (
    FeatureModel,
    fit_categorical_encoders,
    with_airline_history,
    with_calendar_features,
    with_traffic_tiers,
)
from groundstop.flights.history import FlightHistory
from groundstop.flights.layout import CATEGORICAL_FEATURES, ROUTE_CLUSTERS, ROUTE_TIERS
from groundstop.flights.policies import CONSTANT_IMPUTER
from groundstop.operators.group_rates import GroupRates, label_rates
from groundstop.plans.inputs import load_flight_history, load_saved_clusters
from groundstop.plans.preparation import FEATURE_STATE
from groundstop.runtime import run_concurrently
from groundstop.sources.outputs import OutputFolder
from groundstop.sources.schemas import LABEL, PLAN_ID, ROW_ID
from groundstop.sources.tables import read_table

RATE_GROUPINGS = {
    "origin": ["origin_airport"],
    "route": ["origin_airport", "destination_airport"],
    "tail": ["tail_number"],
}


@job
def date_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive each flight's date, weekday, season and weekend flag. Writes invalid dates to ``impossible_dates``."""
    flights = with_calendar_features(read_table(spark, data_dir, "flights"))
    invalid_dates = flights.where(F.col("flight_date").isNull()).select(
        ROW_ID, "flight_month", "flight_day"
    )
    OutputFolder(spark, output_dir).write_table("impossible_dates", invalid_dates)
    return flights.select(
        ROW_ID, "flight_year", "flight_date", "day_of_week", "season", "is_weekend"
    )


@job
def airline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's cancellation rate and flight count."""
    rates = label_rates(read_table(spark, data_dir, "flights"), ["airline"], LABEL)
    return rates.toDF("airline", "airline_cancellation_rate", "airline_flight_count")


@job
def airline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the carrier's historical cancellation rate and flight count to each planned flight."""
    rates = GroupRates.fit(read_table(spark, data_dir, "flights"), ["airline"], LABEL)
    return with_airline_history(
        read_table(spark, data_dir, "planned_flights").select(PLAN_ID, "airline"), rates
    )


@job
def group_rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add historical cancellation rates and flight counts by origin, route and aircraft to each planned flight."""
    flights = read_table(spark, data_dir, "flights")
    fitted_rates = run_concurrently(
        spark,
        *(
            partial(GroupRates.fit, flights, keys, LABEL)
            for keys in RATE_GROUPINGS.values()
        ),
    )
    planned_flights = read_table(spark, data_dir, "planned_flights")
    input_columns = planned_flights.drop(PLAN_ID).columns
    for name, rates in zip(RATE_GROUPINGS, fitted_rates):
        planned_flights = rates.attach(planned_flights, f"{name}_rate", f"{name}_count")
    return planned_flights.drop(*input_columns)


@job
def one_hot_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the ``levels`` of the categorical features, so that all tables are encoded consistently."""
    _, encoder = fit_categorical_encoders(load_flight_history(spark, data_dir))
    levels = OutputFolder(spark, output_dir).write_table(
        "levels", encoder.to_table(spark)
    )
    return levels.withColumnRenamed("row_count", "flight_count").drop("column_name")


@job
def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode planned flights using levels fitted on historical flights.

    Writes ``planned_encoded`` with one named column per indicator, and returns the indicators as arrays.
    """
    history = load_flight_history(spark, data_dir)
    tiers, encoder = fit_categorical_encoders(history)
    imputed = CONSTANT_IMPUTER.fill(
        history.cleaner.locate(read_table(spark, data_dir, "planned_flights"))
    )
    planned_flights = with_traffic_tiers(with_calendar_features(imputed), tiers).select(
        PLAN_ID, *CATEGORICAL_FEATURES
    )
    OutputFolder(spark, output_dir).write_table(
        "planned_encoded", encoder.transform(planned_flights)
    )
    return planned_flights.select(
        PLAN_ID, encoder.indicator_values().alias("indicator_values")
    )


@job
def planned_flight_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute features for planned flights from saved state only, so that each row is transformed independently.

    ``model_dir`` points to a saved model or feature state. If omitted, the state is first fitted on historical
    flights and saved as ``feature_state``.
    """
    cleaner = FlightCleaner.from_tables(spark, data_dir, carrier_names=False)
    if model_dir is None:
        history = FlightHistory.from_raw(
            read_table(spark, data_dir, "flights"), cleaner
        )
        state_folder = OutputFolder(spark, output_dir).subfolder(FEATURE_STATE)
        FeatureModel.fit(history, clusters=load_saved_clusters(spark, data_dir)).save(
            state_folder
        )
        model_dir = state_folder.path
    model = FeatureModel.load(OutputFolder(spark, model_dir))
    return model.transform(
        cleaner.locate(read_table(spark, data_dir, "planned_flights"))
    ).select(
        PLAN_ID,
        "day_of_week",
        "season",
        "is_weekend",
        "scheduled_time",
        "distance_km",
        "airline_cancellation_rate",
        "airline_flight_count",
        *ROUTE_CLUSTERS,
        *ROUTE_TIERS,
        "same_state",
    )
