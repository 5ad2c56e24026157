"""Tests for table consistency when merges and streaming updates are interrupted, replayed or out of order."""

import os
import random
import time

import pytest
from pyspark.sql import functions as F
from groundstop.flights.cleaning import FlightCleaner
from groundstop.flights.corrections import CleanedFlightStore
from groundstop.operators.lookup import LookupTable
from groundstop.sources import amended, files
from groundstop.sources.tables import read_table
from groundstop.streaming import carriers
from tests.awkward_data import write_table
from tests.support import assert_same_rows, run_reference_sql


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def fail_on_publish(monkeypatch, *, after: bool):
    """Inject a failure just before or just after a streaming table's commit takes effect."""
    original_publish = files.publish_json

    def publish_with_failure(spark, folder, name, document):
        is_main_table = "/table/" in folder
        if after or not is_main_table:
            original_publish(spark, folder, name, document)
        if is_main_table:
            raise SimulatedCrash

    monkeypatch.setattr(files, "publish_json", publish_with_failure)


def write_to_inbox(inbox, table_name, rows, age_days=0):
    inbox.mkdir(exist_ok=True)
    name = f"delivery-{len(list(inbox.iterdir()))}"
    mtime = time.time() - age_days * 24 * 3600
    write_table(inbox, table_name, rows, file_name=name)
    os.utime(inbox / f"{name}.parquet", (mtime, mtime))


def test_finds_latest_sequence_number(spark, tmp_path):
    assert files.find_latest_sequence_number(spark, tmp_path / "absent") is None
    for sequence_number in range(18):
        files.publish_json(
            spark, tmp_path, files.sequence_file_name(sequence_number), {}
        )
        assert files.find_latest_sequence_number(spark, tmp_path) == sequence_number


def test_merges_are_atomic_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    store = CleanedFlightStore(
        spark, tmp_path / "table", FlightCleaner.from_tables(spark, awkward_dir)
    )
    store.load(read_table(spark, awkward_dir, "flights"))
    updates_df = read_table(spark, awkward_dir, "flight_updates")

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        fail_on_publish(patch, after=False)
        store.merge(updates_df)
    assert_same_rows(
        store.read().drop("change_kind"),
        run_reference_sql(awkward_dir, "clean_flights"),
    )

    store.merge(updates_df.where("update_id >= 0"))
    store.merge(updates_df.where("update_id < 10"))
    version = store.table.version()
    store.merge(updates_df)
    assert store.table.version() == version
    assert_same_rows(
        store.read(), run_reference_sql(awkward_dir, "upsert_cleaned_flights")
    )


def test_sparse_updates_do_not_rewrite_base_files(spark, awkward_dir, tmp_path):
    store = CleanedFlightStore(
        spark, tmp_path, FlightCleaner.from_tables(spark, awkward_dir)
    )
    store.load(read_table(spark, awkward_dir, "flights"))
    base_files = set(store.table.read().inputFiles())
    updates_df = read_table(spark, awkward_dir, "flight_updates")
    store.merge(updates_df)
    delta_files = set(store.table.read().inputFiles()) - base_files
    assert not store.table.unused_folders()
    assert (
        spark.read.parquet(*delta_files).count()
        == updates_df.select("row_id").distinct().count()
    )


@pytest.mark.parametrize(("fold_at_share", "deltas_left"), [(0, 1), (1, 2)])
def test_compaction_merges_deltas_together_or_into_base(
    spark, awkward_dir, tmp_path, monkeypatch, fold_at_share, deltas_left
):
    monkeypatch.setattr(amended, "MOST_DELTAS", 2)
    monkeypatch.setattr(amended, "FOLD_AT_SHARE", fold_at_share)
    flights_df, updates_df = (
        read_table(spark, awkward_dir, name) for name in ("flights", "flight_updates")
    )
    aggregator = carriers.IncrementalCarrierTotals(
        flights_df, tmp_path / "totals", tmp_path / "records"
    )
    store = CleanedFlightStore(
        spark, tmp_path / "cleaned", FlightCleaner.from_tables(spark, awkward_dir)
    )
    store.load(flights_df)
    for batch_id in range(3):
        store.merge(batch_df := updates_df.where(f"pmod(update_id, 3) = {batch_id}"))
        aggregator.apply(batch_df, batch_id)
    assert sum(partition < 0 for partition in store.table.partitions()) == deltas_left
    assert_same_rows(
        store.read(), run_reference_sql(awkward_dir, "upsert_cleaned_flights")
    )
    assert_same_rows(
        aggregator.totals.read(), run_reference_sql(awkward_dir, "stream_airline_stats")
    )


def test_batch_reads_only_matching_buckets(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(carriers, "BUCKET_ROWS", 20)
    flights_df = read_table(spark, awkward_dir, "flights")
    aggregator = carriers.IncrementalCarrierTotals(
        flights_df, tmp_path / "totals", tmp_path / "records"
    )
    min_max_ids_df = flights_df.select(
        F.explode(F.array(F.min("row_id"), F.max("row_id"))).alias("row_id")
    )
    existing_df = aggregator.known_records(LookupTable(min_max_ids_df, ["row_id"]), 0)
    assert len(existing_df.inputFiles()) <= existing_df.count() == 2
    assert len(aggregator.records.read().inputFiles()) == 21
