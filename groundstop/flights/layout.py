"""Schemas and column groups for the cleaned, featurized and encoded flight tables."""

from __future__ import annotations

from typing import NamedTuple

from groundstop.sources.schemas import (
    DELAY_COLUMNS,
    FLIGHT_RECORD_SCHEMA,
    LABEL,
    ROW_ID,
)


class EndpointColumns(NamedTuple):
    """Column names for one endpoint of a flight (origin or destination)."""

    role: str
    code: str
    code_copy: str
    name: str
    iata_code: str
    city: str
    state: str
    lat: str
    lon: str
    cluster: str
    importance: str
    match: str

    @classmethod
    def named(cls, role: str, short_prefix: str) -> EndpointColumns:
        """Build an endpoint's column names from its long prefix (``role``) and its short prefix."""
        return cls(
            role=role,
            code=f"{role}_airport",
            code_copy=f"{role}_airport_code",
            name=f"{role}_airport_normalized",
            iata_code=f"{short_prefix}_iata_code",
            city=f"{role}_city",
            state=f"{role}_state",
            lat=f"{short_prefix}_lat",
            lon=f"{short_prefix}_lon",
            cluster=f"{short_prefix}_cluster",
            importance=f"{short_prefix}_importance",
            match=f"{short_prefix}_match",
        )

    @property
    def geography(self) -> dict[str, str]:
        """The names and types of the columns joined from the airport table."""
        string_columns = dict.fromkeys(
            (self.iata_code, self.city, self.state), "string"
        )
        return {**string_columns, self.lat: "double", self.lon: "double"}


ORIGIN = EndpointColumns.named("origin", "origin")
DESTINATION = EndpointColumns.named("destination", "dest")
ENDPOINTS = (ORIGIN, DESTINATION)
ROUTE_CODES = (ORIGIN.code, DESTINATION.code)
ROUTE_NAMES = (ORIGIN.name, DESTINATION.name)
ROUTE_CLUSTERS = (ORIGIN.cluster, DESTINATION.cluster)
ROUTE_TIERS = (ORIGIN.importance, DESTINATION.importance)
ROUTE_COORDINATES = (ORIGIN.lat, ORIGIN.lon, DESTINATION.lat, DESTINATION.lon)

CLEANED_SCHEMA = {
    ROW_ID: "bigint",
    **FLIGHT_RECORD_SCHEMA,
    "airline_name": "string",
    **{endpoint.code_copy: "string" for endpoint in ENDPOINTS},
    **dict.fromkeys(ROUTE_NAMES, "string"),
    **ORIGIN.geography,
    **DESTINATION.geography,
}

# Excluded from forecasting because they duplicate a code column or are known only after departure (target leakage).
FORECAST_EXCLUDED_COLUMNS = (
    "airline_name",
    ORIGIN.iata_code,
    DESTINATION.iata_code,
    *DELAY_COLUMNS,
    "cancellation_reason",
)

FEATURED_SCHEMA = {
    **{
        name: type_name
        for name, type_name in CLEANED_SCHEMA.items()
        if name not in FORECAST_EXCLUDED_COLUMNS
    },
    "flight_year": "int",
    "flight_date": "date",
    "day_of_week": "int",
    "season": "int",
    "is_weekend": "int",
    **dict.fromkeys(ROUTE_CLUSTERS, "bigint"),
    **dict.fromkeys(ROUTE_TIERS, "string"),
    "distance_km": "double",
    "same_state": "int",
    "airline_cancellation_rate": "double",
    "airline_flight_count": "bigint",
}

# Columns added by cleaning and feature engineering. Identical raw records have identical values in these columns.
DERIVED_COLUMNS = frozenset(
    {*CLEANED_SCHEMA, *FEATURED_SCHEMA} - {ROW_ID, "flight_year", *FLIGHT_RECORD_SCHEMA}
)

# Classifier inputs: the numeric features, followed by the one-hot encoded categorical features.
NUMERIC_FEATURES_WITH_MILES = (
    "flight_month",
    "flight_day",
    "day_of_week",
    "is_weekend",
    "scheduled_time",
    "distance",
    "distance_km",
    "airline_cancellation_rate",
    "airline_flight_count",
    *ROUTE_CLUSTERS,
    "same_state",
)
NUMERIC_FEATURES = tuple(
    name for name in NUMERIC_FEATURES_WITH_MILES if name != "distance"
)
CATEGORICAL_FEATURES = ("airline", *ROUTE_TIERS, "season")

# Cleaned columns needed to build the encoded table.
ENCODING_INPUT_COLUMNS = (
    ROW_ID,
    LABEL,
    "flight_year",
    "flight_month",
    "flight_day",
    "airline",
    "scheduled_time",
    *ROUTE_NAMES,
    *ROUTE_COORDINATES,
    *(endpoint.state for endpoint in ENDPOINTS),
)
