"""Upsert corrected and late-arriving records into the cleaned flights table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.flights.cleaning import FlightCleaner
from groundstop.operators.lookup import LookupTable
from groundstop.operators.ordering import last_per_key
from groundstop.runtime import checkpoint
from groundstop.sources.amended import MergeOnReadTable
from groundstop.sources.schemas import ROW_ID, YEAR

# Record versions are ordered by these columns, nulls first. Both are null for an original record.
VERSION_COLUMNS = ("reported_at", "update_id")


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each flight, regardless of duplicate or out-of-order delivery."""
    return last_per_key(records, [ROW_ID], VERSION_COLUMNS)


def with_initial_version(flights: DataFrame) -> DataFrame:
    """Add null version columns, which mark the records as older than any update."""
    null_version_columns = {
        "reported_at": F.lit(None).cast("timestamp_ntz"),
        "update_id": F.lit(None).cast("bigint"),
    }
    return flights.withColumns(null_version_columns)


class CleanedFlightStore:
    """Merge-on-read table of cleaned flights, partitioned by month. Merges append changed rows and rewrite nothing.

    Each row stores its version, so duplicate and stale updates are no-ops.
    """

    def __init__(self, spark: SparkSession, path: str, cleaner: FlightCleaner):
        month = F.col("flight_month")
        self.flights = MergeOnReadTable(
            spark,
            path,
            ROW_ID,
            VERSION_COLUMNS,
            F.when(month.between(1, 12), month).otherwise(0),
        )
        self.table = self.flights.table
        self.cleaner = cleaner

    def read(self) -> DataFrame:
        """Return the current snapshot. ``change_kind`` marks each row as ``kept``, ``updated`` or ``inserted``."""
        return self.flights.read().drop(*VERSION_COLUMNS)

    def load(self, flights: DataFrame) -> None:
        """Clean the raw flights and overwrite the table with them."""
        self.table.commit(
            with_initial_version(
                self.cleaner.clean(flights).withColumn("change_kind", F.lit("kept"))
            )
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert updates that are newer than the stored rows. If they have no year column, the stored year is kept."""
        latest_updates = LookupTable(get_latest_records(updates), [ROW_ID])
        target_columns = self.table.read().columns
        inherited_columns = (
            [YEAR] if YEAR in target_columns and YEAR not in updates.columns else []
        )
        existing_df = self.flights.current(
            latest_updates, ["change_kind", *inherited_columns]
        )
        existing_df = existing_df.select(
            ROW_ID,
            *inherited_columns,
            F.struct("change_kind", _version_struct()).alias("stored"),
        )
        is_new = F.col("stored").isNull()
        was_inserted = is_new | (F.col("stored.change_kind") == "inserted")
        upserts_df = checkpoint(
            latest_updates.table.join(existing_df, ROW_ID, "left")
            .where(is_new | (_version_struct() > F.col("stored.version")))
            .withColumn(
                "change_kind", F.when(was_inserted, "inserted").otherwise("updated")
            )
        )
        if not upserts_df.isEmpty():
            cleaned_df = self.cleaner.clean(
                upserts_df, also_keep=["change_kind", *VERSION_COLUMNS]
            )
            self.flights.amend(cleaned_df.select(*target_columns), self.table.version())


def _version_struct() -> Column:
    return F.struct(*VERSION_COLUMNS).alias("version")
