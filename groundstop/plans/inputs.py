"""Input loaders shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from groundstop.flights.cleaning import FlightCleaner
from groundstop.flights.features import FeatureModel
from groundstop.flights.history import FlightHistory
from groundstop.flights.layout import CLEANED_SCHEMA
from groundstop.functions.columns import nan_to_null
from groundstop.operators.clustering import ClusterModel
from groundstop.runtime import run_concurrently, spread, stage
from groundstop.sources.csv_files import read_csv, read_csv_header
from groundstop.sources.outputs import OutputFolder
from groundstop.sources.schemas import ROW_ID, to_ddl
from groundstop.sources.tables import read_table_with_stored_schema, read_table

CLEANED_CSV = "flights_cleaned"


def read_raw_flight_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored flight columns except the row ID, for schema-driven jobs."""
    return read_table_with_stored_schema(spark, data_dir, "flights").drop(ROW_ID)


def load_flights_and_cleaner(
    spark: SparkSession, data_dir: str, carrier_names: bool = True
) -> tuple[DataFrame, FlightCleaner]:
    """Load the raw flights and build a cleaner from the lookup tables in ``data_dir``."""
    flights, cleaner = run_concurrently(
        spark,
        lambda: read_table(spark, data_dir, "flights"),
        lambda: FlightCleaner.from_tables(spark, data_dir, carrier_names),
    )
    return flights, cleaner


def load_flight_history(
    spark: SparkSession, data_dir: str, carrier_names: bool = False
) -> FlightHistory:
    """Load the historical flights. Carrier names are left null by default because no feature uses them."""
    return FlightHistory.from_raw(
        *load_flights_and_cleaner(spark, data_dir, carrier_names)
    )


def export_cleaned(
    flights: DataFrame, cleaner: FlightCleaner, output: OutputFolder
) -> str:
    """Write the cleaned flights as CSV and return the output path."""
    return output.write_csv(CLEANED_CSV, cleaner.clean(spread(flights, ROW_ID)))


def get_or_export_cleaned_csv(
    cleaned_csv: str | None, data_dir: str, output: OutputFolder
) -> str:
    """Return the cleaned CSV path, first cleaning and exporting the raw tables if no path is given."""
    return cleaned_csv or export_cleaned(
        *load_flights_and_cleaner(output.spark, data_dir), output
    )


def scan_cleaned_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the cleaned CSV with its declared schema, allowing an optional trailing ``flight_year`` column."""
    year_field = (
        {"flight_year": "int"} if "flight_year" in read_csv_header(spark, path) else {}
    )
    return nan_to_null(read_csv(spark, path, to_ddl({**CLEANED_SCHEMA, **year_field})))


def stage_cleaned_csv(
    spark: SparkSession, path: str, columns: Collection[str] | None = None
) -> DataFrame:
    """Stage the cleaned CSV, or only the given ``columns``, as Parquet so that multi-pass jobs parse it once."""
    cleaned = scan_cleaned_csv(spark, path)
    return stage(
        cleaned.select(
            [name for name in cleaned.columns if columns is None or name in columns]
        )
    )


def load_saved_clusters(spark: SparkSession, data_dir: str) -> ClusterModel:
    """Load the cluster model saved in ``data_dir``."""
    return ClusterModel.from_table(read_table(spark, data_dir, "geo_centers"))


def load_history_and_clusters(
    spark: SparkSession, data_dir: str
) -> tuple[FlightHistory, ClusterModel]:
    """Load the flight history and the saved cluster model concurrently."""
    history, clusters = run_concurrently(
        spark,
        lambda: load_flight_history(spark, data_dir),
        lambda: load_saved_clusters(spark, data_dir),
    )
    return history, clusters


def fit_with_saved_clusters(
    spark: SparkSession, data_dir: str
) -> tuple[FlightHistory, FeatureModel]:
    """Return the flight history and a feature model fitted on all of it using the saved clusters."""
    history, clusters = load_history_and_clusters(spark, data_dir)
    return history, FeatureModel.fit(history, clusters=clusters)
