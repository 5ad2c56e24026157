"""Tests for classifier metrics against hand-computed examples and reference implementations."""

import random

import numpy as np
import pytest

from groundstop.operators import metrics
from groundstop.plans import evaluation
from groundstop.runtime import create_local_df
from tests.awkward_data import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    index_by_key,
    pairwise_auc,
    collect_rows,
    run_reference_sql,
    reference_average_precision,
)


def make_outcomes(spark, rows):
    return metrics.to_outcomes(
        create_local_df(spark, rows, "model string, y int, score double"), "y"
    )


def test_metrics_match_hand_computed_example(spark):
    outcomes_df = make_outcomes(
        spark, [("m", 0, 0.1), ("m", 0, 0.4), ("m", 1, 0.35), ("m", 1, 0.8)]
    )
    row = metrics.evaluate(outcomes_df, []).first()
    assert (row.tn, row.fp, row.fn, row.tp) == (2, 0, 1, 1)
    assert (row.roc_auc, row.average_precision) == pytest.approx((0.75, 5 / 6))


def test_calibration_bins_are_right_closed(spark):
    outcomes_df = make_outcomes(
        spark, [("m", 0, score) for score in (0.0, 0.3, 0.5, 1.0, 0.1 + 0.2)]
    )
    assert sorted(
        row.bin_no for row in metrics.calibration(outcomes_df, ["model"]).collect()
    ) == [0, 2, 3, 4, 9]


def test_estimates_stay_within_error_bound_even_if_all_scores_fall_in_one_bin(spark):
    rng = random.Random(4)
    labels = [int(rng.random() < 0.1) for _ in range(1500)]
    signal = [(rng.random() + 0.4 * label) / 1.4 for label in labels]
    scores = {
        "spread": signal,
        "packed": [0.7 + 1e-9 * value for value in signal],
        "sure": [float(round(value)) for value in signal],
    }
    outcomes_df = make_outcomes(
        spark,
        [
            (name, *row)
            for name, values in scores.items()
            for row in zip(labels, values)
        ],
    )
    estimates = index_by_key(
        metrics.estimate_ranking_metrics(outcomes_df, ["model"]), "model"
    )
    for name, values in scores.items():
        assert estimates[name]["roc_auc"] == pytest.approx(
            pairwise_auc(labels, values), abs=0.002
        )
        assert estimates[name]["average_precision"] == pytest.approx(
            reference_average_precision(labels, values), abs=0.01
        )


def test_estimates_are_close_to_exact_metrics_on_forecast_log(spark, data_dir):
    estimates = index_by_key(
        evaluation.approx_ranking_metrics(spark, data_dir), "model_name"
    )
    exact = index_by_key(
        run_reference_sql(data_dir, "evaluate_classifier"), "model_name"
    )
    assert estimates.keys() == exact.keys()
    for name, row in exact.items():
        assert estimates[name]["positives"] == row["fn"] + row["tp"]
        assert estimates[name]["negatives"] == row["tn"] + row["fp"]
        assert estimates[name]["roc_auc_estimate"] == pytest.approx(
            row["roc_auc"], abs=0.002
        )
        assert estimates[name]["average_precision_estimate"] == pytest.approx(
            row["average_precision"], abs=0.01
        )


def test_recalibration_matches_isotonic_min_max_formula_and_can_be_reloaded(
    spark, awkward_dir, tmp_path, as_if_large
):
    rows = collect_rows(evaluation.recalibrate_scores(spark, awkward_dir, tmp_path))
    labels = {
        row[0]: row[4]
        for row in make_edge_case_tables()["forecast_log"]
        if row[4] in (0, 1)
    }
    for model in {row["model_name"] for row in rows}:
        model_rows = [row for row in rows if row["model_name"] == model]
        labelled = [
            (row["score"], labels[row["forecast_id"]])
            for row in model_rows
            if row["forecast_id"] in labels
        ]
        scores, inverse = np.unique(
            [score for score, _ in labelled], return_inverse=True
        )
        sums, counts = (
            np.cumsum([0, *np.bincount(inverse, weights)])
            for weights in ([label for _, label in labelled], None)
        )
        fitted = [
            max(
                (
                    (sums[i + 1 :] - sums[start]) / (counts[i + 1 :] - counts[start])
                ).min()
                for start in range(i + 1)
            )
            for i in range(len(scores))
        ]
        expected = np.interp([row["score"] for row in model_rows], scores, fitted)
        assert [row["calibrated_score"] for row in model_rows] == pytest.approx(
            expected
        )
    assert_same_rows(
        evaluation.recalibrate_scores(
            spark, awkward_dir, map_dir=tmp_path / "calibration_map"
        ),
        rows,
    )
    assert {
        row.stage for row in spark.read.parquet(str(tmp_path / "calibration")).collect()
    } == {"before", "after"}
