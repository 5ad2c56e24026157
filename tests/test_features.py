"""Test imputation, clustering, encoding and the two data preparation jobs."""

import csv
import random
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from groundstop.catalog import get_all_jobs
from groundstop.flights.airports import TrafficTiers
from groundstop.flights.features import with_calendar_features
from groundstop.flights.history import FlightHistory
from groundstop.flights.layout import ENDPOINTS, ROUTE_COORDINATES
from groundstop.flights.policies import PRE_DEPARTURE_POLICY
from groundstop.operators import clustering
from groundstop.operators.clustering import ClusterModel
from groundstop.operators.encoding import OneHotEncoder
from groundstop.operators.group_rates import GroupRates
from groundstop.operators.imputation import ImputationAction, Imputer, ImputationRule
from groundstop.plans import geography, imputation, inputs
from groundstop.runtime import create_local_df
from groundstop.sources.outputs import OutputFolder
from tests.support import (
    assert_same_rows,
    index_by_key,
    collect_rows,
    run_sql,
    run_reference_sql,
)

CLUSTER_COLUMNS = [endpoint.cluster for endpoint in ENDPOINTS]


def nearest_index(points, centers):
    return (
        np.square(np.asarray(points)[:, None] - np.asarray(centers)[None])
        .sum(axis=2)
        .argmin(axis=1)
    )


def assert_converged(points, centers):
    """Assert that every cluster is non-empty and its center is the mean of its assigned points."""
    assignments = nearest_index(points, centers)
    assert set(assignments) == set(range(len(centers)))
    for index, center in enumerate(centers):
        assert np.asarray(points)[assignments == index].mean(axis=0) == pytest.approx(
            center, abs=1e-9
        )


def test_imputer_round_trips_through_report_and_leaves_all_null_column_unfilled(spark):
    df = create_local_df(
        spark,
        [(n, None, None) for n in (1, 2, 3, 4, None)],
        "a int, b double, c string",
    )
    policy = [
        ImputationRule("a", ImputationAction.MEDIAN, "m"),
        ImputationRule("b", ImputationAction.MEAN, "m"),
        ImputationRule("c", ImputationAction.CONSTANT, "c", ""),
    ]
    imputer = Imputer.from_report(Imputer.fit(df, policy).report(spark))
    assert tuple(imputer.transform(df).collect()[-1]) == (2.5, None, "")


def test_imputer_raises_when_column_to_drop_is_missing(spark, awkward_dir):
    with pytest.raises(ValueError, match="weather_delay"):
        Imputer.fit(
            inputs.load_flight_history(spark, awkward_dir)
            .cleaned()
            .drop("weather_delay"),
            PRE_DEPARTURE_POLICY,
        )


def test_imputer_fit_on_routes_matches_fit_on_all_flights(spark, awkward_dir):
    history = inputs.load_flight_history(spark, awkward_dir)
    expected = Imputer.fit(history.cleaned(), PRE_DEPARTURE_POLICY)
    assert history.fit_imputer(PRE_DEPARTURE_POLICY) == expected
    assert (
        FlightHistory.from_cleaned(history.cleaned()).fit_imputer(PRE_DEPARTURE_POLICY)
        == expected
    )


def test_imputed_flights_are_written_without_all_null_columns(
    spark, awkward_dir, tmp_path
):
    imputed = imputation.apply_imputation_advice(spark, awkward_dir, tmp_path)
    output = OutputFolder(spark, tmp_path)
    assert_same_rows(
        output.read_table("flights_filled"),
        imputed.drop("spare_field", "weather_delay"),
    )
    assert (
        index_by_key(output.read_table("fills"), "column_name")["diverted"][
            "fill_number"
        ]
        == 0
    )


def test_unseen_group_falls_back_to_mean_of_group_rates(spark):
    history = create_local_df(
        spark,
        [("A", 1), ("A", 0), ("A", 0), ("A", 0), ("B", 1), (None, 0)],
        "key string, y int",
    )
    lookup_keys = create_local_df(spark, [("A",), ("Z",), (None,)], "key string")
    with_rates = GroupRates.fit(history, ["key"], "y").attach(lookup_keys, "r", "n")
    assert set(map(tuple, with_rates.collect())) == {
        ("A", 0.25, 4),
        ("Z", 0.625, 1),
        (None, 0.625, 1),
    }
    without_history = GroupRates.fit(history.limit(0), ["key"], "y").attach(
        lookup_keys, "r", "n"
    )
    assert {row[1:] for row in without_history.collect()} == {(None, 1)}


def test_ties_do_not_increase_tier_size(spark):
    airport_name = F.format_string("%03d", "id")
    routes = spark.range(101).withColumns(
        {
            "row_id": F.col("id"),
            "flights": F.lit(1),
            **{endpoint.name: airport_name for endpoint in ENDPOINTS},
        }
        | dict.fromkeys(ROUTE_COORDINATES, F.lit(0.0))
    )
    tiers = [
        row[0]
        for row in routes.select(
            TrafficTiers.fit(routes).tier_of(airport_name)
        ).collect()
    ]
    assert tiers == ["large"] * 20 + ["medium"] * 80 + ["small"]


def test_calendar_features_preserve_existing_year(spark):
    flight = create_local_df(
        spark, [(2021, 1, 1)], "flight_year int, flight_month int, flight_day int"
    )
    row = with_calendar_features(flight).first()
    assert (row.flight_year, row.flight_date, row.day_of_week) == (
        2021,
        date(2021, 1, 1),
        4,
    )


def test_one_hot_encoding_drops_first_level_and_is_case_sensitive(spark):
    fitted = OneHotEncoder.fit(
        create_local_df(spark, [("A",), ("B",), ("b",), (None,)], "k string"), ["k"]
    )
    encoder = OneHotEncoder.from_table(fitted.to_table(spark).repartition(3), ["k"])
    encoded = encoder.transform(
        create_local_df(spark, [("A",), ("B",), ("b",), ("new",), (None,)], "k string")
    )
    assert encoded.columns == ["k_B", "k_b_"]
    assert list(map(tuple, encoded.collect())) == [
        (0, 0),
        (1, 0),
        (0, 1),
        (0, 0),
        (0, 0),
    ]


@pytest.mark.parametrize("clusters", [1, 12, 500])
def test_clustering_converges_and_is_independent_of_partitioning(spark, clusters):
    rng = random.Random(5)
    points = [(rng.uniform(-9, 9), rng.uniform(-9, 9)) for _ in range(40)] + [
        (1.0, 1.0)
    ] * 20
    df = create_local_df(
        spark, [*points, (None, 2.0)], "latitude double, longitude double"
    )
    model = ClusterModel.fit(df, clusters)
    assert [center.center_id for center in model.centers] == list(
        range(min(clusters, 41))
    )
    assert_converged(points, [center.position for center in model.centers])
    assert ClusterModel.fit(df.repartition(7), clusters) == model


def test_empty_clusters_are_reseeded(spark, monkeypatch):
    points = [(float(i), float(i % 3)) for i in range(20)]
    monkeypatch.setattr(
        clustering,
        "_library_kmeans",
        lambda *_: [(0.0, 0.0), (0.0, 0.0), (80.0, 80.0), (9.0, 1.0)],
    )
    model = ClusterModel.fit(
        create_local_df(spark, points, "latitude double, longitude double"), 4
    )
    assert len(model.centers) == 4
    assert_converged(points, [center.position for center in model.centers])


def test_airport_clusters_converge_and_are_saved(spark, small_dir, tmp_path):
    rows = collect_rows(geography.airport_clusters(spark, small_dir, tmp_path))
    expected_names = {
        row["airport_name"] for row in run_reference_sql(small_dir, "airport_points")
    }
    assert {row["airport_name"] for row in rows} == expected_names
    points = [(row["latitude"], row["longitude"]) for row in rows]
    saved_model = ClusterModel.from_table(
        OutputFolder(spark, tmp_path).read_table("cluster_centers")
    )
    centers = [center.position for center in saved_model.centers]
    assert len(centers) == 100
    assert_converged(points, centers)
    assert [row["cluster_id"] for row in rows] == list(nearest_index(points, centers))
    assert all(
        (row["center_lat"], row["center_lon"]) == centers[row["cluster_id"]]
        for row in rows
    )


def test_refit_matches_reference_lloyd_iterations(spark, data_dir):
    points = np.array(
        [
            (row["latitude"], row["longitude"])
            for row in run_reference_sql(data_dir, "airport_points")
        ]
    )
    saved_centers = run_sql(data_dir, "SELECT * FROM geo_centers ORDER BY center_id")
    centers = np.array([(row["latitude"], row["longitude"]) for row in saved_centers])
    for _ in range(100):
        assignments = nearest_index(points, centers)
        for index in set(assignments):
            centers[index] = points[assignments == index].mean(axis=0)
    expected = [
        dict(
            row,
            latitude=float(latitude),
            longitude=float(longitude),
            airport_count=int((assignments == index).sum()),
        )
        for index, (row, (latitude, longitude)) in enumerate(
            zip(saved_centers, centers)
        )
    ]
    assert_same_rows(geography.airport_clusters_refit(spark, data_dir), expected)


def test_encoded_plans_are_written_with_exact_indicator_column_names(
    spark, awkward_dir, tmp_path
):
    plans_by_id = index_by_key(
        get_all_jobs()["one_hot_encode"](spark, awkward_dir, tmp_path), "plan_id"
    )
    written = pq.read_table(tmp_path / "planned_encoded")
    assert written.column_names[:5] == [
        "plan_id",
        "airline_AA",
        "airline_B.B",
        "airline_C `C",
        "airline_aa",
    ]
    assert all(
        list(row.values())[1:] == plans_by_id[row["plan_id"]]["indicator_values"]
        for row in written.to_pylist()
    )
