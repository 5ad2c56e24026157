"""Tests for splits, oversampling and nearest-neighbour search against expected counts and brute-force results."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from groundstop.flights.layout import CATEGORICAL_FEATURES, NUMERIC_FEATURES_WITH_MILES
from groundstop.plans import sampling
from groundstop.runtime import checkpoint
from groundstop.sources.outputs import OutputFolder
from tests.support import index_by_key, collect_rows, run_reference_sql


def make_labelled_df(spark, num_negatives, num_positives):
    return spark.range(num_negatives + num_positives).withColumn(
        "y", (F.col("id") < num_positives).cast("int")
    )


def brute_force_neighbours(points, k=5):
    neighbours = {}
    for i, point in enumerate(points):
        squared_distances = np.square(points - point).sum(axis=1)
        nearest = [
            j for j in np.argsort(squared_distances, kind="stable")[: k + 1] if j != i
        ][:k]
        neighbours |= {
            (i, rank): (j, np.sqrt(squared_distances[j]))
            for rank, j in enumerate(nearest, start=1)
        }
    return neighbours


def load_candidate_vectors(data_dir):
    indicators = [
        row
        for row in run_reference_sql(data_dir, "one_hot_levels")
        if row["indicator_no"]
    ]
    levels = sorted(
        (row["indicator_no"], row["feature"], row["level_text"]) for row in indicators
    )
    vectors = {
        flight["row_id"]: [
            *(flight[name] for name in NUMERIC_FEATURES_WITH_MILES),
            *(str(flight[name]) == level for _, name, level in levels),
        ]
        for flight in run_reference_sql(data_dir, "featured_flights")
        if flight["flight_status"] == 1
    }
    assert {name for _, name, _ in levels} <= set(CATEGORICAL_FEATURES)
    return {
        row_id: np.array(vector, dtype=float)
        for row_id, vector in vectors.items()
        if None not in vector
    }


def fifth_neighbour_distances(vectors):
    matrix = np.array(list(vectors.values()))
    return {
        row_id: np.sort(np.linalg.norm(matrix - vector, axis=1))[5]
        for row_id, vector in vectors.items()
    }


def test_stratified_split_is_proportional_by_carrier_and_month_and_writes_all_rows(
    spark, medium_dir, tmp_path
):
    assignments = index_by_key(
        sampling.stratified_split(spark, medium_dir, tmp_path), "row_id"
    )
    output = OutputFolder(spark, tmp_path / "sides")
    train, test = (
        collect_rows(output.read_table(f"split_name={name}"))
        for name in ("train", "test")
    )
    assert (len(train), len(test), len(test[0])) == (40_000, 10_000, 25)
    assert all(assignments[row["row_id"]]["split_name"] == "test" for row in test)
    for name in ("airline", "flight_month"):
        test_counts = Counter(row[name] for row in test)
        for value, size in Counter(row[name] for row in train + test).items():
            assert abs(test_counts[value] / size - 0.2) <= 2 / size**0.5


def test_oversampling_variance_matches_sampling_with_replacement(
    spark, medium_dir, tmp_path
):
    rows = collect_rows(sampling.random_oversample(spark, medium_dir, tmp_path))
    copies = np.array([row["copies"] for row in rows if row["flight_status"] == 1])
    assert copies.var() == pytest.approx(copies.mean() - 1, rel=0.35)
    oversampled_df = OutputFolder(spark, tmp_path).read_table("flights_oversampled")
    occurrences = Counter(
        row.row_id for row in oversampled_df.select("row_id").collect()
    )
    assert occurrences == {row["row_id"]: row["copies"] for row in rows}


def test_approx_minority_neighbours_have_exact_distances_and_high_recall(
    spark, small_dir
):
    vectors = load_candidate_vectors(small_dir)
    max_distances = fifth_neighbour_distances(vectors)
    rows = collect_rows(sampling.approx_minority_neighbours(spark, small_dir))
    assert (
        len({(row["row_id"], row["neighbour_row_id"]) for row in rows})
        == len(rows)
        == 5 * len(vectors)
    )
    for row in rows:
        diff = vectors[row["row_id"]] - vectors[row["neighbour_row_id"]]
        assert row["separation"] == pytest.approx(np.linalg.norm(diff))
    assert (
        np.mean(
            [row["separation"] <= max_distances[row["row_id"]] + 1e-6 for row in rows]
        )
        >= 0.9
    )


def test_smote_interpolates_between_nearest_neighbours(spark, data_dir, tmp_path):
    vectors = load_candidate_vectors(data_dir)
    max_distances = fifth_neighbour_distances(vectors)
    sizes = {
        row["flight_status"]: row["flight_count"]
        for row in run_reference_sql(data_dir, "class_balance")
    }
    rows = index_by_key(
        sampling.smote_oversample(spark, data_dir, tmp_path), "synthetic_no"
    )

    assert sorted(rows) == list(range(1, sizes[0] - sizes[1] + 1))
    for row in rows.values():
        base = vectors[row["base_row_id"]]
        neighbour = vectors[row["neighbour_row_id"]]
        assert (
            row["base_row_id"] != row["neighbour_row_id"] and row["flight_status"] == 1
        )
        assert (
            np.linalg.norm(neighbour - base) <= max_distances[row["base_row_id"]] + 1e-6
        )
        assert np.allclose(row["features"], base + row["gap"] * (neighbour - base))
    bin_fractions = np.histogram(
        [row["gap"] for row in rows.values()], bins=4, range=(0, 1)
    )[0] / len(rows)
    assert all(0.17 < fraction < 0.33 for fraction in bin_fractions)
    count_rows = OutputFolder(spark, tmp_path).read_table("class_counts").collect()
    counts = {(row.stage, row.flight_status): row["count"] for row in count_rows}
    assert counts == {
        ("before", 0): sizes[0],
        ("before", 1): sizes[1],
        ("after", 0): sizes[0],
        ("after", 1): sizes[0],
    }


def test_smote_writes_all_rows_without_dictionary_encoding(
    spark, awkward_dir, tmp_path
):
    synthetic_count = sampling.smote_oversample(spark, awkward_dir, tmp_path).count()
    footers = [
        pq.read_metadata(path)
        for path in (tmp_path / "flights_balanced").glob("part-*")
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    flight_count = sum(
        row["flight_count"] for row in run_reference_sql(awkward_dir, "class_balance")
    )
    assert (
        synthetic_count
        and sum(group.num_rows for group in row_groups)
        == flight_count + synthetic_count
    )
    assert not any(
        group.column(i).has_dictionary_page
        for group in row_groups
        for i in range(group.num_columns)
    )
