"""Tests for exact ranking metrics over multiple score sets split across many batches."""

import numpy as np
import pytest

from groundstop.operators import metrics
from tests.support import pairwise_auc, reference_average_precision


def assert_exact_ranking_metrics(spark, labels):
    rng = np.random.default_rng(1)
    noisy_scores = rng.random(len(labels)) + labels / 4
    score_sets = [noisy_scores, noisy_scores.round(1), np.zeros(len(labels))]
    batches = [
        (labels[start::11], [scores[start::11] for scores in score_sets])
        for start in range(11)
    ]
    results = metrics.compute_ranking_metrics(
        spark.sparkContext.parallelize(batches, 3), len(score_sets)
    )
    for actual, scores in zip(results, score_sets, strict=True):
        ref_args = labels.astype(int).tolist(), scores.tolist()
        assert actual == pytest.approx(
            (pairwise_auc(*ref_args), reference_average_precision(*ref_args)), rel=1e-12
        )


def test_each_task_emits_one_count_per_minority_class_score(spark, monkeypatch):
    shapes, original_summed = [], metrics.summed
    monkeypatch.setattr(
        metrics,
        "summed",
        lambda rdd, limit: shapes.append(rdd.first().shape)
        or original_summed(rdd, limit),
    )
    assert_exact_ranking_metrics(spark, np.arange(400) % 10 == 0)
    assert shapes == [(3, 40 + 2)]


def test_balanced_classes_are_ranked_by_score_range_without_exploding_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(metrics, "MOST_SCORES_TO_SHARE", 10)
    monkeypatch.setattr(metrics, "evaluate", None)
    monkeypatch.setattr(metrics, "_SCORES_AT_ONCE", 100)
    monkeypatch.setattr(metrics, "_LEAST_ROWS_AT_ONCE", 50)
    assert_exact_ranking_metrics(spark, np.arange(400) % 2 == 0)
