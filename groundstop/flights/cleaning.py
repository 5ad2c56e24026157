"""Enrich flights by joining their carrier and airport codes to the lookup tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.flights.layout import CLEANED_SCHEMA, ENDPOINTS
from groundstop.functions.columns import nan_to_null, require_columns, union_all
from groundstop.functions.text import normalize_name
from groundstop.operators.lookup import LookupTable
from groundstop.operators.ordering import last_per_key
from groundstop.runtime import run_concurrently
from groundstop.sources.schemas import CODE_SHEETS, TABLE_SCHEMAS, YEAR
from groundstop.sources.tables import read_code_sheet, read_table


def read_name_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the airport table and both code sheets, in the order used to resolve airport names."""
    # Codes are unique in the airport table, so its row order does not matter.
    airports_df = read_table(spark, data_dir, "airports").withColumn(
        "line_no", F.lit(0)
    )
    return {
        "airports": airports_df,
        **{name: read_code_sheet(spark, data_dir, name) for name in CODE_SHEETS},
    }


def get_distinct_airport_names(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per code and normalized ``airport_name``, with its earliest source and line in ``first_seen``."""
    all_names_df = union_all(
        source_df.select(
            "iata_code",
            normalize_name(F.col("airport")).alias("airport_name"),
            F.lit(source_index).alias("source_no"),
            "line_no",
            F.lit(source_name).alias("source"),
        )
        for source_index, (source_name, source_df) in enumerate(sources.items())
    )
    first_seen = F.min(F.struct("source_no", "line_no", "source")).alias("first_seen")
    return (
        all_names_df.where(F.col("iata_code").isNotNull())
        .groupBy("iata_code", "airport_name")
        .agg(first_seen)
    )


def build_airport_lookup(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per code, with the name that has the latest ``first_seen`` and any known location columns.

    ``listed_code`` is null for codes that appear only in the code sheets.
    """
    names_df = last_per_key(
        get_distinct_airport_names(sources), ["iata_code"], ["first_seen"]
    ).drop("first_seen")
    locations_df = sources["airports"].select(
        "iata_code",
        F.col("iata_code").alias("listed_code"),
        "city",
        "state_code",
        "latitude",
        "longitude",
    )
    return names_df.join(nan_to_null(locations_df), "iata_code", "left")


@dataclass(frozen=True)
class FlightCleaner:
    """Clean batch or streaming flights with one lookup join each for the origin, destination and carrier."""

    airports: LookupTable
    carriers: LookupTable | None = None

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, carrier_names: bool = True
    ) -> FlightCleaner:
        """Load the lookup tables. Jobs that drop ``airline_name`` can pass ``carrier_names=False`` to leave it null."""

        def load_airports() -> LookupTable:
            return LookupTable(
                build_airport_lookup(read_name_sources(spark, data_dir)), ["iata_code"]
            )

        def load_carriers() -> LookupTable | None:
            return (
                LookupTable(read_table(spark, data_dir, "airlines"), ["iata_code"])
                if carrier_names
                else None
            )

        return cls(*run_concurrently(spark, load_airports, load_carriers))

    def locate(self, flights: DataFrame) -> DataFrame:
        """Add origin and destination names and locations by exact match on the code. Unmatched codes yield nulls."""
        for endpoint in ENDPOINTS:
            column_mapping = {
                "airport_name": endpoint.name,
                "listed_code": endpoint.iata_code,
                "city": endpoint.city,
                "state_code": endpoint.state,
                "latitude": endpoint.lat,
                "longitude": endpoint.lon,
            }
            flights = self.airports.attach(flights, [endpoint.code], column_mapping)
        return flights.withColumns(
            {endpoint.code_copy: F.col(endpoint.code) for endpoint in ENDPOINTS}
        )

    def clean(self, flights: DataFrame, also_keep: Sequence[str] = ()) -> DataFrame:
        """Return one cleaned row per flight, with NaN as null. The year column, if any, follows the standard columns."""
        also_keep = [YEAR, *also_keep] if YEAR in flights.columns else also_keep
        required_columns = [*TABLE_SCHEMAS["flights"], *also_keep]
        require_columns(flights, required_columns, "The flights table")
        with_airports_df = self.locate(nan_to_null(flights.select(*required_columns)))
        if self.carriers:
            enriched_df = self.carriers.attach(
                with_airports_df, ["airline"], {"airline": "airline_name"}
            )
        else:
            enriched_df = with_airports_df.withColumn(
                "airline_name", F.lit(None).cast("string")
            )
        return enriched_df.select(*CLEANED_SCHEMA, *also_keep)
