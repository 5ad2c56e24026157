"""Jobs that ingest and export flight records as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.catalog import job
from groundstop.runtime import spread, stage
from groundstop.sources.csv_files import read_csv
from groundstop.sources.deliveries import (
    ACCEPTED,
    infer_column_types,
    parse_flight_lines,
)
from groundstop.sources.outputs import OutputFolder
from groundstop.sources.schemas import FLIGHT_RECORD_SCHEMA, ROW_ID
from groundstop.sources.tables import read_table_with_stored_schema, read_table


@job
def flights_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw CSV lines into typed flight records, and quarantine invalid lines.

    Writes ``accepted_flights`` and ``quarantine``, and returns the ``verdict`` and parsed values of each data line.
    """
    lines = spread(read_table(spark, data_dir, "flight_csv_lines"), "line_id")
    parsed = stage(parse_flight_lines(lines))
    is_accepted = F.col("verdict") == ACCEPTED
    OutputFolder(spark, output_dir).write_tables(
        accepted_flights=parsed.where(is_accepted).select(
            "line_id", *FLIGHT_RECORD_SCHEMA
        ),
        quarantine=parsed.where(~is_accepted).select(*lines.columns, "verdict"),
    )
    return parsed.select("line_id", "verdict", *FLIGHT_RECORD_SCHEMA)


@job
def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV delivery, and report type conflicts between deliveries."""
    return infer_column_types(
        spread(read_table(spark, data_dir, "flight_csv_lines"), "line_id")
    )


@job
def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all flight columns to ``flights`` as CSV, then read the files back and return the result."""
    flights = read_table_with_stored_schema(spark, data_dir, "flights")
    path = OutputFolder(spark, output_dir).write_csv("flights", spread(flights, ROW_ID))
    return read_csv(spark, path, flights.schema)
