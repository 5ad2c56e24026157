"""Incremental carrier statistics that apply corrections by retracting superseded records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.catalog import job
from groundstop.flights.corrections import (
    VERSION_COLUMNS,
    with_initial_version,
    get_latest_records,
)
from groundstop.functions.columns import explode_rows
from groundstop.operators.lookup import LookupTable
from groundstop.runtime import collect_bounded
from groundstop.sources import files
from groundstop.sources.amended import MergeOnReadTable
from groundstop.sources.schemas import LABEL, ROW_ID
from groundstop.sources.tables import read_table
from groundstop.sources.versioned import MOST_PARTITIONS_PER_COMMIT, VersionedTable
from groundstop.streaming.feeds import Feed

BUCKET_ROWS = 250_000

_RECORD_COLUMNS = (ROW_ID, "airline", LABEL)
_LAYOUT_FILE = "layout.json"


@job
def stream_airline_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update each carrier's flight count and cancellation rate from corrections and late-arriving records."""
    feed = Feed(spark, output_dir, "airline_stats")
    aggregator = IncrementalCarrierTotals(
        read_table(spark, data_dir, "flights"),
        feed.table_path,
        feed.folder.path_of("records"),
    )
    feed.for_each(feed.read(data_dir, "flight_updates", inbox), aggregator.apply)
    return aggregator.totals.read()


class IncrementalCarrierTotals:
    """Per-carrier totals, updated with each micro-batch's net changes instead of being recomputed.

    To find the record that an update supersedes, each flight's carrier and outcome are stored, bucketed by ``row_id``.
    A batch reads only the affected buckets and appends its own records as a delta. Version 0 of the totals covers
    the initial flights and batch n commits version n + 1, which is how a replayed batch is detected.
    """

    def __init__(self, flights: DataFrame, totals_path: str, records_path: str):
        spark = flights.sparkSession
        if _LAYOUT_FILE not in files.list_names(spark, records_path):
            num_buckets = min(
                flights.count() // BUCKET_ROWS + 1, MOST_PARTITIONS_PER_COMMIT
            )
            files.publish_json(
                spark, records_path, _LAYOUT_FILE, {"buckets": num_buckets}
            )
        self.buckets = files.read_json(spark, files.join(records_path, _LAYOUT_FILE))[
            "buckets"
        ]
        self.bucket = F.pmod(F.hash(ROW_ID), F.lit(self.buckets))
        self.records = MergeOnReadTable(
            spark, records_path, ROW_ID, VERSION_COLUMNS, self.bucket
        )
        self.totals = VersionedTable(spark, totals_path)
        if self.totals.version() is None:
            self.records.table.commit(
                with_initial_version(
                    flights.select(*_RECORD_COLUMNS).repartition(self.buckets, ROW_ID)
                )
            )
            count_columns = F.lit(1).alias("airline_flight_count"), F.col(LABEL).alias(
                "cancelled"
            )
            self.totals.commit(
                _sum_by_carrier(self.records.read().select("airline", *count_columns))
            )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of updates, skipping it if it has already been applied."""
        if self.totals.version() > batch_id:
            return
        updates = LookupTable(
            get_latest_records(batch_df.select(*_RECORD_COLUMNS, *VERSION_COLUMNS)),
            [ROW_ID],
        )
        self.records.amend(updates.table, batch_id)
        changes_df = _compute_net_changes(
            self.known_records(updates, batch_id), updates.table
        )
        self.totals.commit(
            _sum_by_carrier(
                self.totals.read()
                .drop("airline_cancellation_rate")
                .unionByName(changes_df)
            )
        )

    def known_records(self, flights: LookupTable, batch_id: int) -> DataFrame:
        """Return the stored records for these flights as they were before the given batch."""
        affected_buckets = collect_bounded(
            flights.table.select(self.bucket).distinct(), self.buckets, "buckets"
        )
        return self.records.current(
            flights,
            _RECORD_COLUMNS[1:],
            [bucket for (bucket,) in affected_buckets],
            batch_id,
        )


def _compute_net_changes(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Retract each flight's previous record and add its current one. The pair nets to zero if nothing changed."""
    versions_df = existing_df.withColumn("known", F.lit(True)).unionByName(
        updates_df.withColumn("known", F.lit(False))
    )
    record = F.struct(*VERSION_COLUMNS, "airline", LABEL)
    previous = F.max(F.when(F.col("known"), record))
    current = F.max(record)
    flights_df = versions_df.groupBy(ROW_ID).agg(
        previous.alias("was"), current.alias("now")
    )
    change_rows = (
        {
            "airline": F.col(record_col)["airline"],
            "airline_flight_count": sign,
            "cancelled": sign * F.col(record_col)[LABEL],
        }
        for record_col, sign in (("was", -1), ("now", 1))
    )
    return flights_df.select(explode_rows(*change_rows))


def _sum_by_carrier(counts_df: DataFrame) -> DataFrame:
    flight_count = F.col("airline_flight_count")
    cancelled_count = F.col("cancelled")
    return (
        counts_df.where(F.col("airline").isNotNull())
        .groupBy("airline")
        .agg(
            F.sum(flight_count).alias("airline_flight_count"),
            F.sum(cancelled_count).alias("cancelled"),
        )
        .where(flight_count > 0)
        .withColumn(
            "airline_cancellation_rate", F.try_divide(cancelled_count, flight_count)
        )
    )
