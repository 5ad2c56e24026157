"""Binary classification metrics for scored rows with a 0/1 label, computed for any number of groups at once.

The common input is an *outcomes* DataFrame with the group columns, ``score``, ``positives`` and ``negatives``.
Each row represents either one scored example or several examples with the same score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundstop.functions.columns import explode_rows
from groundstop.operators.lookup import LookupTable
from groundstop.operators.ordering import with_running_totals
from groundstop.runtime import summed

DECISION_THRESHOLD = 0.5
CALIBRATION_BINS = 10
CONFUSION_CELLS = ("tn", "fp", "fn", "tp")
RANKING_METRICS = ("roc_auc", "average_precision")
# Maximum number of positive-class scores to broadcast. Above this, all scores are range-partitioned and sorted instead.
MOST_SCORES_TO_SHARE = 2_000_000

# Maximum number of negative-class counts sent to a single node for aggregation.
_MAX_COUNTS_IN_MEMORY = 16_000_000
# Approximate number of scores that a task sorts per batch.
_SCORES_AT_ONCE = 1_000_000
_LEAST_ROWS_AT_ONCE = 200_000
_SAMPLED_SCORES_PER_RANGE = 100
# Estimates use equal-width bins in log-odds space: about 20,000 per group, finest near scores of 0 and 1.
_BINS_PER_LOGIT = 512
_MAX_LOGIT = 20


def predict_label(score: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 if the score is at or above the threshold, otherwise 0."""
    return (score >= threshold).cast("int")


def to_outcomes(scored_df: DataFrame, label: str) -> DataFrame:
    """Filter to rows with a ``score`` in [0, 1] and a 0/1 label, and convert them to outcomes."""
    valid_df = scored_df.where(F.col("score").between(0, 1) & F.col(label).isin(0, 1))
    return valid_df.withColumns(
        {"positives": F.col(label), "negatives": 1 - F.col(label)}
    )


def outcome_aggregates(threshold: float = DECISION_THRESHOLD) -> list[Column]:
    """Return aggregates for row and class counts, the confusion matrix, ``mean_score`` and ``positive_rate``."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    score = F.col("score")
    predicted = predict_label(score, threshold)
    row_count = F.sum(positives + negatives)
    return [
        row_count.alias("row_count"),
        F.sum(positives).alias("positives"),
        F.sum(negatives).alias("negatives"),
        F.sum(negatives * (1 - predicted)).alias("tn"),
        F.sum(negatives * predicted).alias("fp"),
        F.sum(positives * (1 - predicted)).alias("fn"),
        F.sum(positives * predicted).alias("tp"),
        F.try_divide(F.sum(score * (positives + negatives)), row_count).alias(
            "mean_score"
        ),
        F.try_divide(F.sum(positives), row_count).alias("positive_rate"),
    ]


def confusion_counts(
    outcomes: DataFrame, groups: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return one row of :func:`outcome_aggregates` per group."""
    return outcomes.groupBy(*groups).agg(*outcome_aggregates(threshold))


def unpivot_confusion_counts(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into four ``actual, predicted, row_count`` rows per group."""
    cells = (
        {"actual": index // 2, "predicted": index % 2, "row_count": F.col(cell)}
        for index, cell in enumerate(CONFUSION_CELLS)
    )
    return counts.select(*groups, explode_rows(*cells))


def class_metrics(label: int) -> dict[str, Column]:
    """Return precision, recall and F1 expressions for one class, based on confusion counts. 0/0 evaluates to 0."""
    tp, fp, fn = map(F.col, ("tp", "fp", "fn") if label else ("tn", "fn", "fp"))
    return {
        "precision_value": _ratio_or_zero(tp, tp + fp),
        "recall_value": _ratio_or_zero(tp, tp + fn),
        "f1_value": _ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def accuracy() -> Column:
    """Return the fraction of correct predictions, based on confusion counts."""
    return _ratio_or_zero(F.col("tn") + F.col("tp"), F.col("row_count"))


def class_report(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Build a classification report with five rows per group: both classes, accuracy, macro and weighted averages."""
    neg_metrics = class_metrics(0)
    pos_metrics = class_metrics(1)
    negatives = F.col("negatives")
    positives = F.col("positives")
    row_count = F.col("row_count")
    macro = {name: (neg_metrics[name] + pos_metrics[name]) / 2 for name in pos_metrics}
    weighted = {
        name: (neg_metrics[name] * negatives + pos_metrics[name] * positives)
        / row_count
        for name in pos_metrics
    }
    report_rows = explode_rows(
        {"report_line": "0", **neg_metrics, "support": negatives},
        {"report_line": "1", **pos_metrics, "support": positives},
        {
            "report_line": "accuracy",
            **dict.fromkeys(pos_metrics, accuracy()),
            "support": row_count,
        },
        {"report_line": "macro_avg", **macro, "support": row_count},
        {"report_line": "weighted_avg", **weighted, "support": row_count},
    )
    return counts.select(*groups, report_rows)


def calibration(
    outcomes: DataFrame, groups: Sequence[str], bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Return the mean score and positive rate per equal-width, right-closed score bin. Empty bins are omitted."""
    # Comparing against the bin edges is exact, whereas score * bins can round into the wrong bin.
    bin_no = sum(
        ((F.col("score") > edge / bins).cast("int") for edge in range(1, bins)),
        F.lit(0),
    )
    bin_counts_df = confusion_counts(
        outcomes.withColumn("bin_no", bin_no), [*groups, "bin_no"]
    )
    return bin_counts_df.select(
        *groups, "bin_no", "row_count", "mean_score", "positive_rate"
    )


def operating_points(outcomes: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return the full ROC and precision-recall curves: one point per distinct score, numbered by descending score."""
    tp = F.col("running_positives")
    fp = F.col("running_negatives")
    return _accumulate_by_score_desc(outcomes, groups, points=F.lit(1)).select(
        *groups,
        F.col("running_points").alias("point_no"),
        F.col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        (tp / (tp + fp)).alias("precision_value"),
        F.try_divide(tp, F.col("total_positives")).alias("recall_value"),
        F.try_divide(fp, F.col("total_negatives")).alias("false_positive_rate"),
    )


def evaluate(
    outcomes: DataFrame, groups: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute the :func:`outcome_aggregates` and the exact ``roc_auc`` and ``average_precision`` per group.

    Tied scores get half credit in ROC AUC and form a single threshold in average precision. A metric is null
    if a class it requires is absent.
    """
    return (
        _accumulate_by_score_desc(outcomes, groups)
        .groupBy(*groups)
        .agg(*outcome_aggregates(threshold), *_ranking_aggregates())
    )


def compute_ranking_metrics(
    scored_rdd: RDD, count: int
) -> list[tuple[float | None, float | None]]:
    """Compute the exact ROC AUC and average precision for each of ``count`` sets of scores.

    Each RDD element is a chunk of rows: a boolean label array and a list of ``count`` score arrays.
    """
    if not count:
        return []
    max_positives = MOST_SCORES_TO_SHARE // count
    positives_rdd = scored_rdd.map(
        lambda chunk: (
            len(chunk[0]),
            np.array([scores[chunk[0]] for scores in chunk[1]]),
        )
    ).cache()
    coalesced_rdd = _coalesce_chunks(
        scored_rdd, max(_SCORES_AT_ONCE // count, _LEAST_ROWS_AT_ONCE)
    )
    try:
        chunk_sizes = positives_rdd.map(
            lambda chunk: np.array([chunk[0], chunk[1].shape[1]])
        )
        row_count, positive_count = chunk_sizes.fold(
            np.zeros(2, np.int64), np.add
        ).tolist()
        if not positive_count:
            return [(None, None)] * count
        if positive_count <= max_positives:
            return _rank_by_positive_scores(
                coalesced_rdd, np.concatenate(positives_rdd.values().collect(), axis=1)
            )
    finally:
        positives_rdd.unpersist()
    return _rank_by_range_partition(coalesced_rdd, count, row_count)


def estimate_ranking_metrics(
    outcomes: DataFrame,
    groups: Sequence[str],
    roc_auc_error: float = 0.002,
    precision_error: float = 0.01,
) -> DataFrame:
    """Return ``positives``, ``negatives`` and both ranking metrics per group, each within its error tolerance.

    A single scan counts the scores in fixed bins, which also bounds the error from ignoring the order within
    a bin. Only groups whose scores are too tightly clustered to meet the tolerance fall back to exact evaluation.
    """
    estimates = LookupTable(
        _estimate_binned_metrics(outcomes, groups), groups, match_nulls=True
    )
    exceeds_tolerance = (F.col("roc_auc_doubt") > roc_auc_error) | (
        F.col("precision_doubt") > precision_error
    )
    columns = [*groups, "positives", "negatives", *RANKING_METRICS]
    accepted_df = estimates.table.where(~exceeds_tolerance).select(*columns)
    if estimates.table.where(exceeds_tolerance).isEmpty():
        return accepted_df
    error_bound_columns = {name: name for name in ("roc_auc_doubt", "precision_doubt")}
    exact_df = evaluate(
        estimates.attach(outcomes, columns=error_bound_columns).where(
            exceeds_tolerance
        ),
        groups,
    )
    return accepted_df.unionByName(exact_df.select(*columns))


def _coalesce_chunks(scored_rdd: RDD, min_rows: int) -> RDD:
    """Concatenate each partition's chunks until they reach ``min_rows`` rows. The last chunk may be smaller."""

    def concat_chunks(chunks: list[tuple]) -> tuple:
        labels, score_arrays = zip(*chunks)
        return np.concatenate(labels), [
            np.concatenate(parts) for parts in zip(*score_arrays)
        ]

    def coalesce_partition(chunks: Iterator[tuple]) -> Iterator[tuple]:
        buffer = []
        for chunk in chunks:
            buffer.append(chunk)
            if sum(len(labels) for labels, _ in buffer) >= min_rows:
                merged, buffer = concat_chunks(buffer), []
                yield merged
        if buffer:
            yield concat_chunks(buffer)

    return scored_rdd.mapPartitions(coalesce_partition)


def _rank_by_positive_scores(
    scored_rdd: RDD, positive_scores: np.ndarray
) -> list[tuple[float | None, float]]:
    """Compute both ranking metrics by broadcasting the distinct positive-class scores as thresholds.

    Only the number of negatives at or above each threshold and the number of tied pairs are needed, since neither
    metric depends on the order of negatives between thresholds. With a rare positive class, there are few such counts.
    """
    thresholds, positive_counts = zip(
        *(np.unique(scores, return_counts=True) for scores in positive_scores)
    )
    downcast_counts = [
        freqs.astype(np.min_scalar_type(freqs.max())) for freqs in positive_counts
    ]
    shape = (len(thresholds), max(map(len, thresholds)) + 2)
    broadcast = scored_rdd.context.broadcast((thresholds, downcast_counts))

    def count_negatives(chunks: Iterator[tuple]) -> Iterator[np.ndarray]:
        counts = np.zeros(shape, np.int64)
        for labels, score_arrays in chunks:
            for model_counts, model_thresholds, freqs, scores in zip(
                counts, *broadcast.value, score_arrays
            ):
                negative_scores = np.sort(scores[~labels])
                num_below = negative_scores.searchsorted(model_thresholds)
                model_counts[: len(model_thresholds)] += (
                    len(negative_scores) - num_below
                )
                model_counts[-2:] += len(negative_scores), freqs @ (
                    negative_scores.searchsorted(model_thresholds, "right") - num_below
                )
        yield counts

    try:
        total_counts = summed(
            scored_rdd.mapPartitions(count_negatives),
            max(_MAX_COUNTS_IN_MEMORY // (shape[0] * shape[1]), 2),
        )
    finally:
        broadcast.destroy()
    metrics = []
    for positives, model_counts in zip(positive_counts, total_counts):
        tp, fp, (negatives, tied_pairs) = (
            positives[::-1].cumsum()[::-1],
            model_counts[: len(positives)],
            model_counts[-2:].tolist(),
        )
        concordant_pairs = (
            float((positives * (float(negatives) - fp)).sum()) + tied_pairs / 2
        )
        roc_auc = concordant_pairs / (int(tp[0]) * negatives) if negatives else None
        metrics.append((roc_auc, float((positives * (tp / (tp + fp))).sum() / tp[0])))
    return metrics


def _rank_by_range_partition(
    scored_rdd: RDD, count: int, rows: int
) -> list[tuple[float | None, float]]:
    """Compute both ranking metrics for any number of positives, using one shuffle that range-partitions the scores.

    Sampling only determines the partition boundaries. Equal scores are pre-aggregated before the shuffle to avoid skew.
    """
    num_ranges = math.ceil(rows / _SCORES_AT_ONCE)
    sample_step = max(_SCORES_AT_ONCE // _SAMPLED_SCORES_PER_RANGE, 1)
    sample = np.concatenate(
        scored_rdd.map(
            lambda chunk: np.sort(chunk[1])[:, ::sample_step].copy()
        ).collect(),
        axis=1,
    )
    bounds = np.sort(sample)[
        :, np.arange(1, num_ranges) * sample.shape[1] // num_ranges
    ]

    def count_scores_by_range(chunk: tuple) -> Iterator[tuple]:
        for index, scores in enumerate(chunk[1]):
            for label in (0, 1):
                distinct_scores, freqs = np.unique(
                    scores[chunk[0] == label], return_counts=True
                )
                split_indices = distinct_scores.searchsorted(bounds[index])
                parts = zip(
                    np.split(distinct_scores, split_indices),
                    np.split(freqs.astype(np.uint32), split_indices),
                )
                yield from (
                    (key, (label, *part))
                    for key, part in enumerate(parts, index * num_ranges)
                    if len(part[0])
                )

    partitioned_rdd = scored_rdd.flatMap(count_scores_by_range).partitionBy(
        count * num_ranges, int
    )
    class_counts = np.zeros((count * num_ranges, 2), np.int64)
    part_sizes_rdd = partitioned_rdd.map(
        lambda part: ((part[0], part[1][0]), int(part[1][2].sum()))
    )
    for partition_and_label, size in part_sizes_rdd.reduceByKeyLocally(np.add).items():
        class_counts[partition_and_label] = size
    cumulative_counts = class_counts.reshape(count, num_ranges, 2)[:, ::-1].cumsum(
        axis=1
    )[:, ::-1]
    offsets = cumulative_counts.reshape(-1, 2) - class_counts

    def compute_partial_sums(
        partition_id: int, parts: Iterator[tuple]
    ) -> Iterator[tuple[float, float]]:
        parts = [part for _, part in parts]
        distinct_scores = np.unique(
            np.concatenate([[], *(scores for _, scores, _ in parts)])
        )
        counts = np.zeros((2, len(distinct_scores)))
        for label, scores, freqs in parts:
            counts[label, distinct_scores.searchsorted(scores)] += freqs
        (negatives, positives), (fp, tp) = (
            counts[:, ::-1],
            counts[:, ::-1].cumsum(axis=1) + offsets[partition_id, :, None],
        )
        yield (negatives * (tp - positives / 2)).sum(), (
            positives * (tp / (tp + fp))
        ).sum()

    sums = np.reshape(
        partitioned_rdd.mapPartitionsWithIndex(compute_partial_sums).collect(),
        (count, num_ranges, 2),
    ).sum(axis=1)
    return [
        (
            concordant_pairs / (positives * negatives) if negatives else None,
            precision_sum / positives,
        )
        for (concordant_pairs, precision_sum), (negatives, positives) in zip(
            sums.tolist(), cumulative_counts[:, 0].tolist()
        )
    ]


def _accumulate_by_score_desc(
    outcomes: DataFrame, groups: Sequence[str], **extra_aggregates: Column
) -> DataFrame:
    aggregates = {
        "positives": F.sum("positives"),
        "negatives": F.sum("negatives"),
        **extra_aggregates,
    }
    score_counts_df = outcomes.groupBy(*groups, "score").agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    return with_running_totals(
        score_counts_df, groups, [F.desc("score")], list(aggregates)
    )


def _ranking_aggregates() -> list[Column]:
    """Return ROC AUC and average precision aggregates over class counts with running totals by descending score."""
    positives = F.col("positives").cast("double")
    negatives = F.col("negatives").cast("double")
    tp = F.col("running_positives")
    fp = F.col("running_negatives")
    concordant_pairs = F.sum(negatives * (tp - positives / 2))
    return [
        F.try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias(
            "roc_auc"
        ),
        F.try_divide(F.sum(positives * (tp / (tp + fp))), F.sum(positives)).alias(
            "average_precision"
        ),
    ]


def _estimate_binned_metrics(outcomes: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Estimate both ranking metrics by treating the scores in each bin as tied, and compute their error bounds."""
    score = F.col("score")
    logit = F.coalesce(F.log(score) - F.log1p(-score), (2 * score - 1) * _MAX_LOGIT)
    clamped_logit = F.greatest(F.least(logit, F.lit(_MAX_LOGIT)), F.lit(-_MAX_LOGIT))
    bins_df = outcomes.groupBy(
        *groups, F.floor(clamped_logit * _BINS_PER_LOGIT).alias("bin")
    ).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        (F.min(score) < F.max(score)).cast("double").alias("mixed"),
    )
    # The number of bins per group is bounded, so a regular window is safe here.
    running_window = Window.partitionBy(*groups).orderBy(F.desc("bin"))
    running_df = bins_df.withColumns(
        {
            f"running_{name}": F.sum(name).over(running_window)
            for name in ("positives", "negatives")
        }
    )

    positives = F.col("positives")
    negatives = F.col("negatives")
    has_mixed_scores = F.col("mixed")
    tp = F.col("running_positives")
    fp = F.col("running_negatives")
    best_precision = F.try_divide(tp, tp + fp - negatives)
    worst_precision = (tp - positives + 1) / (tp - positives + 1 + fp)
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return running_df.groupBy(*groups).agg(
        F.sum(positives).alias("positives"),
        F.sum(negatives).alias("negatives"),
        *_ranking_aggregates(),
        _ratio_or_zero(
            F.sum(has_mixed_scores * positives * negatives) / 2, total_pairs
        ).alias("roc_auc_doubt"),
        _ratio_or_zero(
            F.sum(has_mixed_scores * positives * (best_precision - worst_precision)),
            F.sum(positives),
        ).alias("precision_doubt"),
    )


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
