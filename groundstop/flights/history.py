"""Historical flights and their route-level aggregate, which is sufficient for most fitting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.flights.cleaning import FlightCleaner
from groundstop.flights.layout import ROUTE_CODES, ROUTE_COORDINATES, ROUTE_NAMES
from groundstop.operators.frequencies import value_frequencies
from groundstop.operators.imputation import Imputer, ImputationRule, get_columns_to_fit
from groundstop.runtime import checkpoint, spread
from groundstop.sources.schemas import ROW_ID

_ROUTE_COLUMNS = (*ROUTE_NAMES, *ROUTE_COORDINATES)


@dataclass(frozen=True)
class FlightHistory:
    """The input data for fitting features.

    ``routes`` holds each route's endpoint names and coordinates, ``flights`` count and minimum ``row_id``. Its size
    scales with the number of airports rather than flights. Imputed coordinates, tiers, clusters and distances are
    all derived from it, so ``flights`` is rescanned only for a few flight-level columns.
    """

    flights: DataFrame
    routes: DataFrame
    cleaner: FlightCleaner | None = None

    @classmethod
    def from_raw(cls, flights: DataFrame, cleaner: FlightCleaner) -> FlightHistory:
        """Build from raw flights, pre-aggregating by airport codes so only the counts are joined to the lookup tables."""
        routes_df = cleaner.locate(_count_flights_by(flights, ROUTE_CODES))
        return cls(
            flights,
            checkpoint(routes_df.select(*_ROUTE_COLUMNS, "flights", ROW_ID)),
            cleaner,
        )

    @classmethod
    def from_cleaned(cls, cleaned_df: DataFrame) -> FlightHistory:
        """Build from flights that are already cleaned, aggregating them by route."""
        return cls(
            cleaned_df, checkpoint(_count_flights_by(cleaned_df, _ROUTE_COLUMNS))
        )

    def cleaned(self, for_writing: bool = False) -> DataFrame:
        """Return the cleaned flights. ``for_writing`` repartitions small inputs across all cores, as writes are costly per row."""
        flights = spread(self.flights, ROW_ID) if for_writing else self.flights
        return self.cleaner.clean(flights) if self.cleaner else flights

    def fit_imputer(self, policy: Sequence[ImputationRule]) -> Imputer:
        """Fit an imputer equivalent to ``Imputer.fit(self.cleaned(), policy)`` without cleaning the flights."""
        columns_to_fit = get_columns_to_fit(policy)
        route_frequencies = value_frequencies(
            self.routes,
            [name for name in columns_to_fit if name in _ROUTE_COLUMNS],
            weight="flights",
        )
        flight_frequencies = value_frequencies(
            self.flights,
            [name for name in columns_to_fit if name not in _ROUTE_COLUMNS],
        )
        return Imputer.from_frequencies(
            route_frequencies.unionByName(flight_frequencies), policy
        )


def _count_flights_by(flights: DataFrame, keys: Sequence[str]) -> DataFrame:
    return flights.groupBy(*keys).agg(
        F.count("*").alias("flights"), F.min(ROW_ID).alias(ROW_ID)
    )
