"""Tests for column expressions against hand-computed and published reference values."""

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from groundstop.functions import columns, dates, draws, text
from groundstop.functions.geodesy import EQUATORIAL_RADIUS_KM, FLATTENING, geodesic_km
from groundstop.runtime import create_local_df


def evaluate_function(spark, function, rows, *types):
    schema = ", ".join(f"c{index} {type_name}" for index, type_name in enumerate(types))
    df = create_local_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


def compute_distances(spark, pairs):
    return evaluate_function(spark, geodesic_km, pairs, *["double"] * 4)


def integrate_geodesic(latitude, bearing, arc):
    """Integrate the exact geodesic equations from longitude 0; return the end latitude, longitude and length in km."""
    reduced_lat = math.atan((1 - FLATTENING) * math.tan(math.radians(latitude)))
    sin_alpha0 = math.sin(bearing) * math.cos(reduced_lat)
    sigma1 = math.atan2(
        math.sin(reduced_lat), math.cos(bearing) * math.cos(reduced_lat)
    )
    nodes, weights = np.polynomial.legendre.leggauss(40)
    k_squared = (1 / (1 - FLATTENING) ** 2 - 1) * (1 - sin_alpha0**2)
    integrand = np.sqrt(1 + k_squared * np.sin(sigma1 + arc * (nodes + 1) / 2) ** 2)
    length_km = (
        EQUATORIAL_RADIUS_KM * (1 - FLATTENING) * arc / 2 * (weights @ integrand)
    )
    lon_offset = (
        FLATTENING
        * sin_alpha0
        * arc
        / 2
        * (weights @ ((2 - FLATTENING) / (1 + (1 - FLATTENING) * integrand)))
    )
    omega1, omega2 = (
        math.atan2(sin_alpha0 * math.sin(sigma), math.cos(sigma))
        for sigma in (sigma1, sigma1 + arc)
    )
    end_reduced_lat = math.asin(math.sqrt(1 - sin_alpha0**2) * math.sin(sigma1 + arc))
    return (
        math.degrees(math.atan(math.tan(end_reduced_lat) / (1 - FLATTENING))),
        math.degrees(omega2 - omega1 - lon_offset),
        length_km,
    )


def test_geodesic_matches_known_distances(spark):
    expected_km = {
        (0, 0, 0, 1): 111.319491,
        (0, 0, 1, 0): 110.574389,
        (0, 0, 90, 0): 10001.965729,
        (0, 179.5, 0, -179.5): 111.319491,
        (90, 0, -90, 0): 20003.931459,
        (0, 0, 0, 180): 20003.931459,
        (-30, 0, 29.9, 179.8): 19989.832828,
    }
    assert compute_distances(spark, list(expected_km)) == pytest.approx(
        list(expected_km.values()), abs=2e-5
    )


def test_geodesic_matches_numerical_integration_up_to_antipode(spark):
    rng = random.Random(1)
    arcs = [rng.uniform(0, 3.1) for _ in range(150)] + [
        math.pi - 10 ** rng.uniform(-7, -1) for _ in range(150)
    ]
    starts = [(rng.uniform(-89, 89), rng.uniform(0, math.pi), arc) for arc in arcs]
    ends = [integrate_geodesic(*start) for start in starts]
    actual = compute_distances(
        spark, [(start[0], 0.0, end[0], end[1]) for start, end in zip(starts, ends)]
    )
    assert actual == pytest.approx([end[2] for end in ends], abs=1e-5)


def test_geodesic_is_symmetric_and_handles_identical_and_invalid_points(spark):
    forward, reverse, *edge_cases = compute_distances(
        spark,
        [
            (10, 20, -33, 151),
            (-33, 151, 10, 20),
            (5, 5, 5, 5),
            (None, 0, 1, 1),
            (0, 0, 1, None),
            (91, 0, 1, 1),
        ],
    )
    assert forward == reverse
    assert edge_cases == [0.0, None, None, None]


def test_invalid_dates_are_null(spark):
    parts = [
        (2020, 2, 29),
        (2021, 2, 29),
        (2020, 4, 31),
        (2020, 13, 1),
        (2020, None, 1),
    ]
    assert evaluate_function(
        spark, dates.date_from_parts, parts, "int", "int", "int"
    ) == [date(2020, 2, 29), *[None] * 4]


def test_weekdays_seasons_and_month_names(spark):
    days = [
        date(2020, 1, 1),
        date(2020, 2, 29),
        date(2020, 3, 1),
        date(2020, 3, 2),
        None,
    ]
    assert evaluate_function(spark, dates.day_of_week, days, "date") == [
        2,
        5,
        6,
        0,
        None,
    ]
    assert evaluate_function(spark, dates.is_weekend, days, "date") == [
        0,
        1,
        1,
        0,
        None,
    ]
    assert evaluate_function(spark, dates.season, list(range(14)), "int") == [
        None,
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        3,
        4,
        4,
        4,
        1,
        None,
    ]
    assert evaluate_function(spark, dates.month_name, [1, 9, 13], "int") == [
        "January",
        "September",
        None,
    ]


def test_normalize_name_trims_and_lowercases(spark):
    names = [" \tÎle  Haute \n", " \n", None, "a" + " " * 50_000 + "B"]
    assert evaluate_function(spark, text.normalize_name, names, "string") == [
        "île  haute",
        "",
        None,
        "a" + " " * 50_000 + "b",
    ]


def test_csv_fields_unquotes_values_and_returns_null_for_malformed_quoting(spark):
    lines = ["a,,b,", '"a,""b""",\\', '"",""""', 'a"b', '"a"b', '"open']
    expected = [["a", "", "b", ""], ['a,"b"', "\\"], ["", '"'], None, None, None]
    assert evaluate_function(spark, text.csv_fields, lines, "string") == expected


def test_random_fraction_is_uniform_and_independent_across_salts(spark):
    pairs_df = spark.range(20_000).select(
        *(draws.random_fraction(F.col("id"), salt) for salt in "ab")
    )
    values = np.array(pairs_df.collect())
    assert 0 <= values.min() and values.max() < 1
    assert np.histogram(values[:, 0], bins=4, range=(0, 1))[0] == pytest.approx(
        [5000] * 4, rel=0.06
    )
    assert abs(np.corrcoef(values.T)[0, 1]) < 0.03


def test_drop_columns_raises_with_missing_column_name(spark):
    with pytest.raises(ValueError, match="nowhere"):
        columns.drop_columns(spark.range(1), ["id", "nowhere"])


def test_with_default_column_does_not_overwrite_existing_column(spark):
    df = columns.with_default_column(
        columns.with_default_column(spark.range(1), "year", 2020), "YEAR", 1999
    )
    assert df.collect()[0].asDict() == {"id": 0, "year": 2020}
