"""Resolve airport codes that appear only in the code lookup tables by matching on airport name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.flights.cleaning import get_distinct_airport_names
from groundstop.flights.layout import ENDPOINTS
from groundstop.operators.lookup import LookupTable
from groundstop.runtime import checkpoint

_GEOGRAPHY_COLUMNS = ("listed_code", "city", "state_code", "latitude", "longitude")


def match_airport_codes(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per code with its match type and, if it resolves to exactly one airport, its geography.

    A code is ``direct`` if it is in the airport table. Otherwise it is ``by_name``, ``ambiguous`` or ``unknown``,
    depending on whether one, several or none of the codes in that table share an airport name with it.
    """
    airports = (
        sources["airports"]
        .withColumnRenamed("iata_code", "listed_code")
        .select(*_GEOGRAPHY_COLUMNS)
    )
    airport_lookup = LookupTable(airports, ["listed_code"])
    names = checkpoint(
        airport_lookup.attach(
            get_distinct_airport_names(sources),
            ["iata_code"],
            {"listed_code": "listed_code"},
        )
    )

    # Comparing the min and max candidate detects ambiguity without a join fan-out on names shared by many codes.
    min_max_aggs = F.min("listed_code").alias("lowest"), F.max("listed_code").alias(
        "highest"
    )
    candidates = LookupTable(
        names.where("airport_name <> ''").groupBy("airport_name").agg(*min_max_aggs),
        ["airport_name"],
    )
    direct_code = F.max("listed_code")
    min_code = F.min("lowest")
    max_code = F.max("highest")
    match_type = (
        F.when(direct_code.isNotNull(), "direct")
        .when(min_code == max_code, "by_name")
        .when(min_code < max_code, "ambiguous")
    )
    resolved_code = F.coalesce(direct_code, F.when(min_code == max_code, min_code))
    matches = (
        candidates.attach(names)
        .groupBy("iata_code")
        .agg(match_type.alias("match"), resolved_code.alias("airport"))
    )
    return airport_lookup.attach(
        matches, ["airport"], dict(zip(_GEOGRAPHY_COLUMNS, _GEOGRAPHY_COLUMNS))
    ).drop("airport")


def with_recovered_geography(
    flights: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the match type and matched geography for each flight endpoint. Missing geography is not imputed."""
    match_lookup = LookupTable(match_airport_codes(sources), ["iata_code"])
    for endpoint in ENDPOINTS:
        flights = match_lookup.attach(
            flights,
            [endpoint.code],
            {
                "match": endpoint.match,
                **dict(zip(_GEOGRAPHY_COLUMNS, endpoint.geography)),
            },
        )
    return flights.fillna("unknown", [endpoint.match for endpoint in ENDPOINTS])
