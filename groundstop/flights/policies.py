"""The two imputation policies for missing values in cleaned flights."""

from __future__ import annotations

from collections.abc import Sequence

from groundstop.flights.layout import (
    CLEANED_SCHEMA,
    ENDPOINTS,
    FORECAST_EXCLUDED_COLUMNS,
)
from groundstop.operators.imputation import (
    ImputationAction,
    Imputer,
    ImputationRule,
    build_rules,
)
from groundstop.sources.schemas import DELAY_COLUMNS, ROW_ID

# Placeholders for missing strings and for a missing cancellation reason.
UNKNOWN = "UNKNOWN"
NO_CANCELLATION_REASON = "N"

_AIRPORT_STRING_COLUMNS = [
    name
    for endpoint in ENDPOINTS
    for name in (endpoint.name, endpoint.iata_code, endpoint.city, endpoint.state)
]
_FILL_RULES = (
    *build_rules(DELAY_COLUMNS, ImputationAction.CONSTANT, "filled_0", 0.0),
    *build_rules(
        ["cancellation_reason"],
        ImputationAction.CONSTANT,
        "filled_N",
        NO_CANCELLATION_REASON,
    ),
    *build_rules(
        ["tail_number", *_AIRPORT_STRING_COLUMNS],
        ImputationAction.CONSTANT,
        "text_imputed",
        UNKNOWN,
    ),
    *build_rules(
        [endpoint.lat for endpoint in ENDPOINTS], ImputationAction.MEDIAN, "geo_imputed"
    ),
    *build_rules(
        [endpoint.lon for endpoint in ENDPOINTS], ImputationAction.MEAN, "geo_imputed"
    ),
    *build_rules(["scheduled_time"], ImputationAction.MEDIAN, "single_impute"),
)


def _build_policy(dropped: Sequence[str]) -> tuple[ImputationRule, ...]:
    """Build one rule per cleaned column. Drop rules override fill rules, which override keep rules."""
    keep_rules = build_rules(
        (name for name in CLEANED_SCHEMA if name != ROW_ID),
        ImputationAction.KEEP,
        "complete_columns",
    )
    rules_by_column = {
        rule.column: rule
        for rule in (
            *keep_rules,
            *_FILL_RULES,
            *build_rules(dropped, ImputationAction.DROP, "dropped"),
        )
    }
    return tuple(rules_by_column.values())


# For historical analysis: keeps delays and cancellation reasons.
FULL_POLICY = _build_policy(dropped=["airline_name"])
# For forecasting: keeps only columns known before departure.
PRE_DEPARTURE_POLICY = _build_policy(dropped=FORECAST_EXCLUDED_COLUMNS)
# Constant fills need no fitting. For jobs that use neither coordinates nor the scheduled time.
CONSTANT_IMPUTER = Imputer(
    tuple(rule for rule in _FILL_RULES if rule.action is ImputationAction.CONSTANT)
)
