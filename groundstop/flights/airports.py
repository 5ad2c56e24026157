"""Airport traffic, tiers and coordinates derived from the routes of a :class:`FlightHistory`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.flights.layout import DESTINATION, ENDPOINTS, ORIGIN
from groundstop.functions.columns import explode_rows
from groundstop.operators.ordering import first_per_key, top_rows
from groundstop.runtime import collect_bounded, create_local_df
from groundstop.sources.schemas import ROW_ID

# Maximum traffic rank (inclusive) of each tier. All other airports are in the small tier.
TIER_MAX_RANKS = {"large": 20, "medium": 100}
LOWEST_TIER = "small"
TIERS = (*TIER_MAX_RANKS, LOWEST_TIER)

_MAX_TIERED_RANK = max(TIER_MAX_RANKS.values())


def compute_airport_traffic(routes: DataFrame) -> DataFrame:
    """Aggregate flight counts per airport into ``airport_name, departures, arrivals, traffic``."""

    def sum_flights_for_role(role: str) -> Column:
        return F.sum(F.when(F.col("taken_from") == role, F.col("flights")).otherwise(0))

    return (
        _explode_route_endpoints(routes)
        .groupBy("airport_name")
        .agg(
            sum_flights_for_role(ORIGIN.role).alias("departures"),
            sum_flights_for_role(DESTINATION.role).alias("arrivals"),
            F.sum("flights").alias("traffic"),
        )
    )


def get_airport_coordinates(routes: DataFrame) -> DataFrame:
    """Return coordinates for each airport name from its first departure, falling back to its first arrival."""
    deduplicated_df = first_per_key(
        _explode_route_endpoints(routes), ["airport_name"], ["end_no", ROW_ID]
    )
    return deduplicated_df.select(
        "airport_name", "latitude", "longitude", "taken_from", ROW_ID
    )


def traffic_rank_order() -> list[Column]:
    """Return the sort order for traffic ranks. Ties are broken by name so that a tier never exceeds its size."""
    return [F.desc("traffic"), F.asc("airport_name")]


def tier_for_rank(rank: Column) -> Column:
    """Map a traffic rank to its tier."""
    return F.coalesce(
        *(F.when(rank <= max_rank, tier) for tier, max_rank in TIER_MAX_RANKS.items()),
        F.lit(LOWEST_TIER),
    )


@dataclass(frozen=True)
class TrafficTiers:
    """Traffic tiers of the 100 busiest airports, keyed by name. Any other name defaults to the small tier."""

    tier_by_name: dict[str, str]

    @classmethod
    def fit(cls, routes: DataFrame) -> TrafficTiers:
        """Rank airports by traffic and assign tiers. Missing airport names must already be imputed."""
        top_airports_df = top_rows(
            compute_airport_traffic(routes), traffic_rank_order(), _MAX_TIERED_RANK
        )
        return cls.from_table(
            top_airports_df.withColumn("tier", tier_for_rank(F.col("sort_rank")))
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> TrafficTiers:
        """Load the tiers from a table produced by :meth:`to_table`."""
        return cls(
            dict(
                collect_bounded(
                    df.select("airport_name", "tier"),
                    _MAX_TIERED_RANK,
                    "ranked airports",
                )
            )
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per large or medium airport."""
        return create_local_df(
            spark, self.tier_by_name.items(), "airport_name string, tier string"
        )

    def tier_of(self, airport_name: Column) -> Column:
        """Map an airport name to its tier."""
        names_by_tier = {
            tier: [key for key, value in self.tier_by_name.items() if value == tier]
            for tier in TIER_MAX_RANKS
        }
        return F.coalesce(
            *(
                F.when(airport_name.isin(names), tier)
                for tier, names in names_by_tier.items()
            ),
            F.lit(LOWEST_TIER),
        )


def _explode_route_endpoints(routes: DataFrame) -> DataFrame:
    endpoint_rows = (
        {
            "end_no": endpoint_index,
            "taken_from": endpoint.role,
            "airport_name": F.col(endpoint.name),
            "latitude": F.col(endpoint.lat),
            "longitude": F.col(endpoint.lon),
        }
        for endpoint_index, endpoint in enumerate(ENDPOINTS)
    )
    return routes.select("flights", ROW_ID, explode_rows(*endpoint_rows))
