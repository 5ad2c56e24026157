"""Test job outputs against hand-calculated results for eight synthetic flights."""

from datetime import date

import pytest
from pytest import approx

from groundstop.catalog import get_all_jobs
from tests.awkward_data import NAN, write_table

COLUMNS = "row_id flight_month airline origin_airport destination_airport scheduled_time flight_status".split()
FLIGHTS = [
    (1, 1, "AA", "ONE", "TWO", 10.0, 0),
    (2, 1, "AA", "ONE", "TWO", 10.0, 0),
    (3, 1, "AA", "ONE", "TWO", 10.0, 0),
    (4, 2, "AA", "TWO", "ONE", 20.0, 1),
    (5, 3, "ZZ", "111", "GAP", 60.0, 0),
    (6, 3, "ZZ", "222", "XXX", NAN, 1),
    (7, 3, "ZZ", "222", "XXX", None, 1),
    (8, 9, "aa", "333", "ONE", 90.0, 0),
]
SPLITS = {
    "sound": ([1, 4], [6, 8]),
    "leaky": ([1, 1, 8, 4, 5, 99], [4, 6]),
    "one sided": ([6, 7], []),
}
TABLES = {
    "flights": [
        dict(
            zip(COLUMNS, row),
            flight_day=5,
            flight_number=1 + (row[0] < 6),
            distance=100 * row[1],
        )
        | {"cancellation_reason": "B" if row[-1] else None, "remark": f"note {row[0]}"}
        for row in FLIGHTS
    ],
    "airlines": [("AA", "Alpha")],
    "airports": [
        ("ONE", " First\t", "Town", "ca", 10.0, 20.0),
        ("TWO", "Second", "City", "NY", 30.0, 50.0),
        ("GAP", "Gap", None, None, NAN, 5.0),
    ],
    "a_codes": [
        (2, "TWO", "SECOND"),
        (1, "TWO", "Twin"),
        (3, "GAP", "twin"),
        (4, None, "Nowhere"),
    ],
    "n_codes": [(1, "111", "first"), (2, "222", "Twin"), (3, "333", None)],
    "split_lists": [
        (row_id, experiment, split_name)
        for experiment, splits in SPLITS.items()
        for split_name, row_ids in zip(("train", "test"), splits)
        for row_id in row_ids
    ],
    "forecast_log": [
        (forecast_id, model, "AA", score, label, None)
        for forecast_id, (model, score, label) in enumerate(
            [
                *(
                    ("m", *pair)
                    for pair in [
                        (0.1, 0),
                        (0.2, 1),
                        (0.4, 0),
                        (0.8, 1),
                        (0.8, 1),
                        (99.0, 1),
                        (NAN, 0),
                    ]
                ),
                *(("m", score, None) for score in (0.0, 0.6, 1.0)),
                ("untested", 0.5, None),
            ]
        )
    ],
    "flight_csv_lines": [
        (1, "a.csv", 1, "n,t"),
        (2, "a.csv", 2, "1,x"),
        (3, "a.csv", 3, "+2,3"),
        (4, "a.csv", 4, "cut"),
        (5, "b.csv", 1, '"n",u'),
        (6, "b.csv", 2, "NA,1e3"),
        (7, "b.csv", 3, "7,2"),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for table_name, rows in TABLES.items():
        write_table(data_dir, table_name, rows)
    return lambda job_name, condition="true": sorted(
        map(
            tuple,
            get_all_jobs()[job_name](spark, str(data_dir)).where(condition).collect(),
        )
    )


def test_airport_code_resolves_to_latest_distinct_name(run):
    assert run("unify_airport_codes") == [
        ("111", 1, "first", "n_codes", True),
        ("222", 1, "twin", "n_codes", True),
        ("333", 1, None, "n_codes", True),
        ("GAP", 1, "gap", "airports", False),
        ("GAP", 2, "twin", "a_codes", True),
        ("ONE", 1, "first", "airports", True),
        ("TWO", 1, "second", "airports", False),
        ("TWO", 2, "twin", "a_codes", True),
    ]


def test_unmatched_codes_are_reported_by_reason(run):
    assert run("unmatched_codes") == [
        ("airline", "ZZ", "no_carrier", 3),
        ("airline", "aa", "no_carrier", 1),
        ("destination_airport", "GAP", "no_coordinates", 1),
        ("destination_airport", "XXX", "no_geography", 2),
        ("destination_airport", "XXX", "no_name", 2),
        ("origin_airport", "111", "no_geography", 1),
        ("origin_airport", "222", "no_geography", 2),
        ("origin_airport", "333", "no_geography", 1),
        ("origin_airport", "333", "no_name", 1),
    ]


def test_geography_lookup_by_name_requires_unique_match(run):
    airport_one_geo = ("ONE", "Town", "ca", 10.0, 20.0)
    null_geo = (None,) * 5
    assert run("recover_airport_geography", "row_id IN (5, 6, 8)") == [
        (5, "by_name", *airport_one_geo, "direct", "GAP", None, None, None, 5.0),
        (6, "ambiguous", *null_geo, "unknown", *null_geo),
        (8, "unknown", *null_geo, "direct", *airport_one_geo),
    ]


def test_schema_inference_widens_integers_with_nulls_to_double_and_flags_type_conflict(
    run,
):
    assert run("csv_schema_inference") == [
        ("a.csv", 1, "n", "bigint", 2, 0, True),
        ("a.csv", 2, "t", "string", 2, 0, False),
        ("b.csv", 1, "n", "double", 1, 1, True),
        ("b.csv", 2, "u", "double", 2, 0, False),
    ]


def test_imputation_audit_reports_missing_counts_and_fill_values_for_both_policies(run):
    audit = {row[:2]: row[2:] for row in run("imputation_audit")}
    assert len(audit) == 62
    assert audit["impute_full", "scheduled_time"] == ("single_impute", 2, 15.0, None)
    assert audit["impute_full", "origin_lat"] == ("geo_imputed", 4, 10.0, None)
    assert audit["impute_full", "origin_lon"] == ("geo_imputed", 4, 27.5, None)
    assert audit["impute_full", "cancellation_reason"] == ("filled_N", 5, None, "N")
    assert audit["impute_full", "weather_delay"] == ("filled_0", 8, 0.0, None)
    assert audit["impute_pre_departure", "weather_delay"] == ("dropped", 8, None, None)
    assert audit["impute_pre_departure", "destination_city"] == (
        "text_imputed",
        3,
        None,
        "UNKNOWN",
    )
    assert audit["impute_pre_departure", "distance"] == (
        "complete_columns",
        0,
        None,
        None,
    )


def test_airport_points_use_coordinates_of_first_departure(run):
    assert run("airport_points") == [
        ("UNKNOWN", 10.0, 27.5, "origin", 8),
        ("first", 10.0, 20.0, "origin", 1),
        ("twin", 30.0, 50.0, "origin", 4),
    ]


def test_duplicate_detection_ignores_remarks_and_treats_nan_as_null(run):
    assert run("duplicate_rows") == [(8, 5, 3, 2)]


def test_correlations_use_pairwise_complete_rows(run):
    # For the six flights with a scheduled time, where x = flight_month and y = scheduled_time:
    # sum(x) = 17, sum(y) = 200, sum(x^2) = 97, sum(y^2) = 12,400 and sum(xy) = 1,060.
    expected_corr = (6 * 1060 - 17 * 200) / (
        (6 * 97 - 17**2) * (6 * 12_400 - 200**2)
    ) ** 0.5
    matrix = {row[:2]: row[2:] for row in run("correlation_matrix")}
    assert (
        matrix["flight_month", "scheduled_time"]
        == matrix["scheduled_time", "flight_month"]
        == (6, approx(expected_corr))
    )
    assert matrix["distance", "flight_month"] == (8, approx(1))
    assert matrix["flight_day", "flight_day"] == (8, None)
    assert matrix["taxi_out", "distance"] == (0, None)


def test_histograms_use_larger_of_two_bin_count_estimates(run):
    # flight_month has Q1 = 1 and Q3 = 3, so both binning rules give 4 bins.
    # scheduled_time uses Sturges' rule: ceil(log2(6) + 1) bins.
    assert run(
        "numeric_histograms",
        "column_name IN ('flight_day', 'flight_month', 'scheduled_time', 'taxi_out')",
    ) == [
        ("flight_day", 0, 1, 5, 5, 8),
        ("flight_month", 0, 4, 1, 3, 4),
        ("flight_month", 1, 4, 3, 5, 3),
        ("flight_month", 3, 4, 7, 9, 1),
        ("scheduled_time", 0, 4, 10, 30, 4),
        ("scheduled_time", 2, 4, 50, 70, 1),
        ("scheduled_time", 3, 4, 70, 90, 1),
    ]


def test_categorical_profile_ranks_values_by_relative_frequency(run):
    assert run(
        "categorical_profile",
        "column_name IN ('airline', 'cancellation_reason', 'spare_field')",
    ) == [
        ("airline", 1, "AA", 4 / 8, 3),
        ("airline", 2, "ZZ", 3 / 8, 3),
        ("airline", 3, "aa", 1 / 8, 3),
        ("cancellation_reason", 1, "B", 1.0, 1),
        ("spare_field", 1, None, None, 0),
    ]


def test_classification_report_with_one_false_negative(run):
    assert run("classification_report") == [
        ("m", "0", approx(2 / 3), 1.0, approx(0.8), 2),
        ("m", "1", 1.0, approx(2 / 3), approx(0.8), 3),
        ("m", "accuracy", 0.8, 0.8, 0.8, 5),
        ("m", "macro_avg", approx(5 / 6), approx(5 / 6), approx(0.8), 5),
        ("m", "weighted_avg", approx(13 / 15), approx(0.8), approx(0.8), 5),
    ]


def test_threshold_curve_groups_tied_scores_into_one_point(run):
    assert run("threshold_curve") == [
        ("m", 1, 0.8, 2, 0, 1.0, 2 / 3, 0.0),
        ("m", 2, 0.4, 2, 1, 2 / 3, 2 / 3, 0.5),
        ("m", 3, 0.2, 3, 1, 3 / 4, 1.0, 0.5),
        ("m", 4, 0.1, 3, 2, 3 / 5, 1.0, 1.0),
    ]


def test_recalibration_pools_adjacent_violators_and_interpolates_unlabeled_scores(run):
    calibrated = {row[0]: row[-1] for row in run("recalibrate_scores")}
    assert calibrated == {
        0: 0,
        1: 0.5,
        2: 0.5,
        3: 1,
        4: 1,
        7: 0,
        8: approx(0.75),
        9: 1,
        10: None,
    }


def test_split_is_balanced_only_when_train_and_test_positive_rates_match(run):
    assert run("split_balance") == [
        ("leaky", 4, 1, 0.25, 2, 2, 1.0, 0.75, False),
        ("one sided", 2, 2, 1.0, 0, 0, None, None, False),
        ("sound", 2, 1, 0.5, 2, 1, 0.5, 0.0, True),
    ]


def test_train_and_test_distributions_share_bin_edges(run):
    # Sturges' rule gives log2(4) + 1 bins for months 1, 2, 3 and 9.
    assert run("split_distribution", "experiment = 'sound'") == [
        ("sound", 0, 1, approx(11 / 3), 2, 1, 1.0, 0.5),
        ("sound", 2, approx(19 / 3), 9, 0, 1, 0.0, 0.5),
    ]


def test_each_leakage_check_flags_only_the_affected_split(run):
    assert run("leakage_checks") == [
        ("leaky", 1, date(2020, 9, 5), date(2020, 2, 5), True, []),
        ("one sided", 0, date(2020, 3, 5), None, False, ["flight_number"]),
        ("sound", 0, date(2020, 2, 5), date(2020, 3, 5), False, []),
    ]


def test_cancellation_reason_missingness_is_flagged_as_label_leakage(run):
    assert run(
        "label_leakage_scan",
        "column_name IN ('airline', 'cancellation_reason', 'scheduled_time')",
    ) == [
        ("airline", 3, 2, 3, 3, False),
        ("cancellation_reason", 2, 0, 0, 3, True),
        ("scheduled_time", 5, 0, 1, 3, True),
    ]
