"""Input table schemas, declared as mappings from column name to Spark type."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from groundstop.functions.columns import quote_identifier

ROW_ID = "row_id"
PLAN_ID = "plan_id"
LABEL = "flight_status"
YEAR = "flight_year"

DELAY_COLUMNS = (
    "air_system_delay",
    "security_delay",
    "airline_delay",
    "late_aircraft_delay",
    "weather_delay",
)

# The 16 flight record columns retained after cleaning.
FLIGHT_RECORD_SCHEMA = {
    "flight_month": "int",
    "flight_day": "int",
    "airline": "string",
    "flight_number": "int",
    "tail_number": "string",
    "origin_airport": "string",
    "destination_airport": "string",
    "scheduled_time": "double",
    LABEL: "int",
    "cancellation_reason": "string",
    **dict.fromkeys(DELAY_COLUMNS, "double"),
    "distance": "int",
}
MANDATORY_FIELDS = (
    "flight_month",
    "flight_day",
    "airline",
    "flight_number",
    "origin_airport",
    "destination_airport",
    LABEL,
    "distance",
)
OUTCOME_FIELDS = (LABEL, "cancellation_reason", *DELAY_COLUMNS)

# Lookup tables of alphabetic and numeric codes. Their headers are arbitrary, so they have no declared schema.
CODE_SHEETS = ("a_codes", "n_codes")

TABLE_SCHEMAS = {
    "flights": {ROW_ID: "bigint", **FLIGHT_RECORD_SCHEMA},
    "flight_updates": {
        "update_id": "bigint",
        ROW_ID: "bigint",
        **FLIGHT_RECORD_SCHEMA,
        "reported_at": "timestamp_ntz",
    },
    "flight_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    "planned_flights": {
        PLAN_ID: "bigint",
        **{
            name: type_name
            for name, type_name in FLIGHT_RECORD_SCHEMA.items()
            if name not in OUTCOME_FIELDS
        },
    },
    "forecast_log": {
        "forecast_id": "bigint",
        "model_name": "string",
        "airline": "string",
        "score": "double",
        LABEL: "int",
        "scored_at": "timestamp_ntz",
    },
    "split_lists": {ROW_ID: "bigint", "experiment": "string", "split_name": "string"},
    "airlines": {"iata_code": "string", "airline": "string"},
    "airports": {
        "iata_code": "string",
        "airport": "string",
        "city": "string",
        "state_code": "string",
        "latitude": "double",
        "longitude": "double",
    },
    "geo_centers": {"center_id": "bigint", "latitude": "double", "longitude": "double"},
}

# Optional columns that are passed through when present.
OPTIONAL_COLUMNS = {
    table: {YEAR: "int"} for table in ("flights", "flight_updates", "planned_flights")
}


def get_declared_columns(
    table: str, available_columns: Iterable[str]
) -> dict[str, str]:
    """Return a table's required columns, plus any of its optional columns found in ``available_columns``."""
    lowercase_names = set(map(str.lower, available_columns))
    optional = {
        name: type_name
        for name, type_name in OPTIONAL_COLUMNS.get(table, {}).items()
        if name in lowercase_names
    }
    return TABLE_SCHEMAS.get(table, {}) | optional


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(
        f"{quote_identifier(name)} {type_name}" for name, type_name in columns.items()
    )
