"""Tests for the utilities that handle large and skewed tables, and for the physical plans of jobs."""

import itertools
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from groundstop import runtime
from groundstop.catalog import get_all_jobs
from groundstop.operators import ordering
from groundstop.operators.lookup import LookupTable
from groundstop.plans import exploration, geography, inputs
from groundstop.runtime import create_local_df
from groundstop.sources.outputs import OutputFolder
from tests.support import get_physical_plan


@pytest.mark.parametrize("block_bits", [3, ordering.BLOCK_BITS])
def test_running_totals_match_reference_cumulative_sum(
    spark, as_if_large, monkeypatch, block_bits
):
    monkeypatch.setattr(ordering, "BLOCK_BITS", block_bits)
    rng = random.Random(3)
    keys = rng.sample(range(999), 500)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), key, rng.randrange(-5, 9))
        for key in keys
    ]
    df = create_local_df(spark, rows, "series string, key int, amount int")

    expected = set()
    for series in ("hot", "cold", None):
        series_rows = sorted(
            (row for row in rows if row[0] == series), key=lambda row: -row[1]
        )
        sums = list(itertools.accumulate(row[2] for row in series_rows))
        expected |= {
            (*row, running_total, sums[-1])
            for row, running_total in zip(series_rows, sums)
        }
    totals_df = ordering.with_running_totals(
        df, ["series"], [F.desc("key")], ["amount"]
    )
    assert (
        set(
            map(
                tuple,
                totals_df.select(
                    *df.columns, "running_amount", "total_amount"
                ).collect(),
            )
        )
        == expected
    )


def test_ranking_distributes_single_group_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(ordering, "BLOCK_BITS", 8)
    ranked_df = ordering.rank_rows(spark.range(30_000), [], [F.desc("id")], "rank")
    assert ranked_df.where(F.col("rank") != 30_000 - F.col("id")).isEmpty()
    assert (
        max(
            row[1]
            for row in ranked_df.groupBy(F.spark_partition_id())
            .agg(F.count("rank"))
            .collect()
        )
        < 7500
    )


def test_non_broadcast_lookup_avoids_skew_from_hot_and_null_keys(spark, as_if_large):
    join_key = (
        F.when(F.col("id") % 3 == 0, 7)
        .when(F.col("id") % 3 == 1, F.col("id"))
        .cast("int")
    )
    facts_df = spark.range(30_000).withColumn("key", join_key)
    lookup_df = spark.range(20_000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    joined_df = LookupTable(lookup_df, ["key"]).attach(facts_df)

    assert "Broadcast" not in get_physical_plan(joined_df)
    joined_pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(joined_pdf) == 30_000
    assert joined_pdf.found.equals(-joined_pdf.key.where(joined_pdf.key < 20_000))
    assert joined_pdf.task.value_counts().max() < 5000


def test_lookup_broadcast_threshold_uses_size_in_bytes(spark):
    spark.conf.set("spark.groundstop.broadcastLimitBytes", "10000")
    try:
        small_df, large_df = (
            spark.range(10).withColumn("text", F.lit("x" * length))
            for length in (10, 2000)
        )
        assert LookupTable(small_df, ["id"]).is_small
        assert not LookupTable(large_df, ["id"]).is_small
    finally:
        spark.conf.unset("spark.groundstop.broadcastLimitBytes")


def test_cleaning_and_feature_plans_avoid_shuffles_and_python_udfs(spark, small_dir):
    cleaned_df = inputs.load_flight_history(
        spark, small_dir, carrier_names=True
    ).cleaned()
    for df in (cleaned_df, geography.airport_features(spark, small_dir)):
        plan = get_physical_plan(df)
        assert "BroadcastHashJoin" in plan
        for node in (
            "Exchange hash",
            "Exchange range",
            "Python",
            "NestedLoop",
            "Cartesian",
        ):
            assert node not in plan


def test_filters_and_projections_are_pushed_down(spark, small_dir):
    plan = get_physical_plan(exploration.cancellation_hotspots(spark, small_dir))
    assert "EqualTo(flight_status,1)" in plan
    assert "ReadSchema: struct<origin_airport:string,flight_status:int>" in plan
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    assert "LessThanOrEqual(score,1.0)" in get_physical_plan(
        get_all_jobs()["confusion_matrix"](spark, small_dir)
    )


def test_staged_tables_are_written_to_configured_shared_folder(spark, tmp_path):
    configured_folder = spark.conf.get(runtime.SHARED_FOLDER_SETTING)
    assert configured_folder in runtime.get_shared_folder(spark)
    assert all(
        configured_folder in path for path in runtime.stage(spark.range(3)).inputFiles()
    )


def test_release_deletes_only_targeted_staged_tables(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    outer_df = runtime.stage(spark.range(3))
    released_df = runtime.stage(spark.range(3))
    runtime.release_staged(released_df)
    with runtime.releasing_staged(spark):
        scoped_df = runtime.stage(outer_df)
        output_df = OutputFolder(spark).write_table("kept", scoped_df)
    assert list(map(exists_on_disk, (outer_df, output_df, released_df, scoped_df))) == [
        True,
        True,
        False,
        False,
    ]
    assert (
        "/scratch/" in outer_df.inputFiles()[0]
        and "/scratch/" not in output_df.inputFiles()[0]
    )
    with pytest.raises(ValueError, match="stage"):
        runtime.release_staged(output_df)


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(session)


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    assert len(runtime.collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(ValueError, match="at most 4 things"):
        runtime.collect_bounded(spark.range(5), 4, "things")
