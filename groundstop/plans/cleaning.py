"""Jobs that clean flights, enrich them from the lookup tables, and apply incremental updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.catalog import job
from groundstop.flights.cleaning import get_distinct_airport_names, read_name_sources
from groundstop.flights.corrections import CleanedFlightStore
from groundstop.flights.layout import ROUTE_CODES
from groundstop.flights.recovery import with_recovered_geography
from groundstop.operators.frequencies import value_frequencies
from groundstop.operators.ordering import with_running_totals
from groundstop.plans.inputs import export_cleaned, load_flights_and_cleaner
from groundstop.runtime import spread
from groundstop.sources.outputs import OutputFolder
from groundstop.sources.schemas import ROW_ID
from groundstop.sources.tables import read_table


@job
def clean_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich every flight with carrier names, airport names and geography, and write the table as CSV.

    The exploration and preparation jobs read the files written to ``flights_cleaned``.
    """
    flights_df, cleaner = load_flights_and_cleaner(spark, data_dir)
    export_cleaned(flights_df, cleaner, OutputFolder(spark, output_dir))
    return cleaner.clean(flights_df)


@job
def unify_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct names for each airport code across the three sources, and flag the one used for cleaning."""
    names_df = get_distinct_airport_names(
        read_name_sources(spark, data_dir)
    ).withColumn("names", F.lit(1))
    return with_running_totals(
        names_df, ["iata_code"], ["first_seen"], ["names"]
    ).select(
        "iata_code",
        F.col("running_names").cast("int").alias("name_no"),
        "airport_name",
        F.col("first_seen.source").alias("first_source"),
        (F.col("running_names") == F.col("total_names")).alias("chosen"),
    )


@job
def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the carrier and airport codes that the lookup tables cannot resolve, with affected flight counts."""
    flights_df, cleaner = load_flights_and_cleaner(spark, data_dir)
    code_counts_df = value_frequencies(flights_df, ["airline", *ROUTE_CODES])
    enriched_df = cleaner.carriers.attach(
        cleaner.airports.attach(code_counts_df, ["text"]),
        ["text"],
        {"iata_code": "carrier"},
    )

    is_carrier = F.col("column_name") == "airline"
    is_listed = F.col("listed_code").isNotNull()
    problems = F.array(
        F.when(is_carrier & F.col("carrier").isNull(), "no_carrier"),
        F.when(~is_carrier & F.col("airport_name").isNull(), "no_name"),
        F.when(~is_carrier & ~is_listed, "no_geography"),
        F.when(
            ~is_carrier & is_listed & (F.col("latitude") + F.col("longitude")).isNull(),
            "no_coordinates",
        ),
    )
    return enriched_df.select(
        "column_name",
        F.col("text").alias("code"),
        F.explode(F.array_compact(problems)).alias("problem"),
        F.col("frequency").alias("flight_count"),
    )


@job
def upsert_cleaned_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert corrected and late-arriving records into the cleaned flights table, and return the updated table.

    The first run performs the initial load into ``cleaned_store``. Later runs on that directory only merge updates.
    """
    flights_df, cleaner = load_flights_and_cleaner(spark, data_dir)
    store = CleanedFlightStore(
        spark, OutputFolder(spark, output_dir).path_of("cleaned_store"), cleaner
    )
    if store.table.version() is None:
        store.load(spread(flights_df, "flight_month"))
    store.merge(read_table(spark, data_dir, "flight_updates"))
    return store.read()


@job
def recover_airport_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add origin and destination geography to every flight, falling back to a name match for unmatched codes."""
    flights_df = read_table(spark, data_dir, "flights").select(ROW_ID, *ROUTE_CODES)
    return with_recovered_geography(
        flights_df, read_name_sources(spark, data_dir)
    ).drop(*ROUTE_CODES)
