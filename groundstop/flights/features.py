"""Flight feature engineering, including the state fitted on historical flights."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.flights.airports import TrafficTiers, get_airport_coordinates
from groundstop.flights.history import FlightHistory
from groundstop.flights.layout import (
    CATEGORICAL_FEATURES,
    DESTINATION,
    ENDPOINTS,
    FEATURED_SCHEMA,
    NUMERIC_FEATURES,
    ORIGIN,
    ROUTE_COORDINATES,
    ROUTE_TIERS,
)
from groundstop.flights.policies import CONSTANT_IMPUTER, PRE_DEPARTURE_POLICY
from groundstop.functions import dates
from groundstop.functions.columns import with_default_column
from groundstop.functions.draws import DEFAULT_SEED
from groundstop.functions.geodesy import geodesic_km
from groundstop.operators.clustering import ClusterModel
from groundstop.operators.encoding import OneHotEncoder, level_frequencies
from groundstop.operators.group_rates import GroupRates
from groundstop.operators.imputation import Imputer, ImputationRule
from groundstop.operators.lookup import LookupTable
from groundstop.runtime import checkpoint, run_concurrently, spread
from groundstop.sources.outputs import OutputFolder
from groundstop.sources.schemas import LABEL, YEAR

# Used for records without a year. It is a leap year so that February 29 is a valid date.
DEFAULT_YEAR = 2020
DEFAULT_NUM_CLUSTERS = 100


def flight_date(flights: DataFrame) -> Column:
    """Return the departure date, using ``flight_year`` if the column exists. Invalid dates are null."""
    year = F.col(YEAR) if YEAR in flights.columns else F.lit(DEFAULT_YEAR)
    return dates.date_from_parts(year, F.col("flight_month"), F.col("flight_day"))


def with_calendar_features(flights: DataFrame) -> DataFrame:
    """Add the date, day of week, season and weekend flag, plus a default year if that column is missing."""
    with_date_df = with_default_column(flights, YEAR, DEFAULT_YEAR).withColumn(
        "flight_date", flight_date(flights)
    )
    return with_date_df.withColumns(
        {
            "day_of_week": dates.day_of_week(F.col("flight_date")),
            "season": dates.season(F.col("flight_month")),
            "is_weekend": dates.is_weekend(F.col("flight_date")),
        }
    )


def with_traffic_tiers(flights: DataFrame, tiers: TrafficTiers) -> DataFrame:
    """Add the origin and destination traffic tiers."""
    return flights.withColumns(
        {
            endpoint.importance: tiers.tier_of(F.col(endpoint.name))
            for endpoint in ENDPOINTS
        }
    )


@cache
def route_length_km() -> Column:
    """Return the geodesic distance from origin to destination. Cached because the expression is large."""
    return geodesic_km(*map(F.col, ROUTE_COORDINATES))


def build_route_geometry_lookup(
    routes: DataFrame, clusters: ClusterModel
) -> LookupTable:
    """Build a lookup of ``distance_km`` and both endpoint clusters, computed once per distinct pair of locations."""
    coordinates_df = spread(
        checkpoint(routes.select(*ROUTE_COORDINATES).distinct()), *ROUTE_COORDINATES
    )
    cluster_columns = {
        endpoint.cluster: clusters.nearest_id(F.col(endpoint.lat), F.col(endpoint.lon))
        for endpoint in ENDPOINTS
    }
    geometry_df = coordinates_df.withColumns(
        {"distance_km": route_length_km(), **cluster_columns}
    )
    return LookupTable(geometry_df, ROUTE_COORDINATES, match_nulls=True)


def with_same_state_flag(flights: DataFrame) -> DataFrame:
    """Uppercase the origin and destination states and add ``same_state``."""
    normalized_df = flights.withColumns(
        {endpoint.state: F.upper(endpoint.state) for endpoint in ENDPOINTS}
    )
    return normalized_df.withColumn(
        "same_state",
        F.when(F.col(ORIGIN.state) == F.col(DESTINATION.state), 1).otherwise(0),
    )


def with_airline_history(flights: DataFrame, rates: GroupRates) -> DataFrame:
    """Add the carrier's historical cancellation rate and flight count."""
    return rates.attach(flights, "airline_cancellation_rate", "airline_flight_count")


def fit_traffic_tiers(history: FlightHistory) -> TrafficTiers:
    """Fit the traffic tiers. Airports with a null name count as one airport, as they do after imputation."""
    return TrafficTiers.fit(CONSTANT_IMPUTER.fill(history.routes))


def fit_categorical_encoders(
    history: FlightHistory,
) -> tuple[TrafficTiers, OneHotEncoder]:
    """Fit the traffic tiers and a one-hot encoder for all categorical features."""
    tiers = fit_traffic_tiers(history)
    route_frequencies = level_frequencies(
        with_traffic_tiers(CONSTANT_IMPUTER.fill(history.routes), tiers),
        ROUTE_TIERS,
        "flights",
    )
    flight_level_features = [
        name for name in CATEGORICAL_FEATURES if name not in ROUTE_TIERS
    ]
    flight_frequencies = level_frequencies(
        with_calendar_features(history.flights), flight_level_features
    )
    return tiers, OneHotEncoder.from_frequencies(
        route_frequencies.unionByName(flight_frequencies),
        CATEGORICAL_FEATURES,
        FEATURED_SCHEMA,
    )


@dataclass(frozen=True)
class FeatureModel:
    """All feature state fitted on historical flights. Once fitted, it transforms each row independently."""

    imputer: Imputer
    tiers: TrafficTiers
    clusters: ClusterModel
    airline_rates: GroupRates
    encoder: OneHotEncoder

    @classmethod
    def fit(
        cls,
        history: FlightHistory,
        policy: Sequence[ImputationRule] = PRE_DEPARTURE_POLICY,
        clusters: ClusterModel | int = DEFAULT_NUM_CLUSTERS,
        seed: int = DEFAULT_SEED,
    ) -> FeatureModel:
        """Fit on historical flights. ``clusters`` is the number of clusters to fit, or a fitted model to reuse."""

        def fit_imputer_and_clusters() -> tuple[Imputer, ClusterModel]:
            fitted_imputer = history.fit_imputer(policy)
            if isinstance(clusters, ClusterModel):
                return fitted_imputer, clusters
            return fitted_imputer, ClusterModel.fit(
                get_airport_coordinates(fitted_imputer.fill(history.routes)),
                clusters,
                seed,
            )

        (imputer, cluster_model), (tiers, encoder), airline_rates = run_concurrently(
            history.flights.sparkSession,
            fit_imputer_and_clusters,
            lambda: fit_categorical_encoders(history),
            lambda: GroupRates.fit(history.flights, ["airline"], LABEL),
        )
        return cls(imputer, tiers, cluster_model, airline_rates, encoder)

    @classmethod
    def load(cls, folder: OutputFolder) -> FeatureModel:
        """Load a model written by :meth:`save`."""
        folder = folder.published()
        components = run_concurrently(
            folder.spark,
            lambda: Imputer.from_report(folder.read_table("fills")),
            lambda: TrafficTiers.from_table(folder.read_table("traffic_tiers")),
            lambda: ClusterModel.from_table(folder.read_table("cluster_centers")),
            lambda: GroupRates(folder.read_table("airline_rates")),
            lambda: OneHotEncoder.from_table(
                folder.read_table("levels"), CATEGORICAL_FEATURES
            ),
        )
        return cls(*components)

    def save(self, folder: OutputFolder) -> None:
        """Publish the model as a new version of the folder. Readers see the previous version until the write completes."""
        with folder.publishing() as version_folder:
            self.write_tables(version_folder)

    def write_tables(self, folder: OutputFolder) -> None:
        """Write the model as five Parquet tables, which also serve as reports of the fitted values."""
        folder.write_tables(
            fills=self.imputer.report(folder.spark),
            traffic_tiers=self.tiers.to_table(folder.spark),
            cluster_centers=self.clusters.to_table(folder.spark),
            airline_rates=self.airline_rates.table,
            levels=self.encoder.to_table(folder.spark),
        )

    def transform(
        self, flights: DataFrame, routes: DataFrame | None = None
    ) -> DataFrame:
        """Impute missing values and add all features to historical or scheduled flights already joined to airports.

        Pass the flights' ``routes``, if available, to avoid the scan needed to derive them.
        """
        geometry_lookup = build_route_geometry_lookup(
            self.imputer.fill(flights if routes is None else routes), self.clusters
        )
        imputed_df = geometry_lookup.attach(self.imputer.fill(flights))
        features_df = with_same_state_flag(
            with_traffic_tiers(with_calendar_features(imputed_df), self.tiers)
        )
        return with_airline_history(features_df, self.airline_rates)

    def encode(
        self,
        features_df: DataFrame,
        passthrough_columns: Sequence[str],
        numeric_features: Sequence[str] = NUMERIC_FEATURES,
    ) -> DataFrame:
        """Return the passthrough columns, the numeric features and the one-hot encoded categorical features."""
        return self.encoder.transform(
            features_df.select(
                *passthrough_columns, *numeric_features, *CATEGORICAL_FEATURES
            )
        )
