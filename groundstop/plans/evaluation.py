"""Jobs that evaluate the models in the forecast log against actual flight outcomes.

Metrics only include rows with a model name, a score between 0 and 1 and a known outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.catalog import job
from groundstop.functions.columns import explode_rows
from groundstop.operators import metrics
from groundstop.operators.isotonic import calibrate, fit_isotonic
from groundstop.operators.metrics import CONFUSION_CELLS, RANKING_METRICS
from groundstop.sources.outputs import OutputFolder
from groundstop.sources.schemas import LABEL
from groundstop.sources.tables import read_table

_MODEL_KEYS = ["model_name"]


@job
def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per model with confusion counts, accuracy, precision, recall, F1 and ranking metrics."""
    return metrics.evaluate(_read_outcomes(spark, data_dir), _MODEL_KEYS).select(
        *_MODEL_KEYS,
        "row_count",
        *CONFUSION_CELLS,
        metrics.accuracy().alias("accuracy"),
        *(metric.alias(name) for name, metric in metrics.class_metrics(1).items()),
        *RANKING_METRICS,
    )


@job
def confusion_matrix(
    spark: SparkSession, data_dir: str, threshold: float = metrics.DECISION_THRESHOLD
) -> DataFrame:
    """Count each model's flights by actual and predicted class."""
    return metrics.unpivot_confusion_counts(
        metrics.confusion_counts(
            _read_outcomes(spark, data_dir), _MODEL_KEYS, threshold
        ),
        _MODEL_KEYS,
    )


@job
def classification_report(
    spark: SparkSession, data_dir: str, threshold: float = metrics.DECISION_THRESHOLD
) -> DataFrame:
    """Report each model's precision, recall, F1 and support per class, with accuracy and averages."""
    return metrics.class_report(
        metrics.confusion_counts(
            _read_outcomes(spark, data_dir), _MODEL_KEYS, threshold
        ),
        _MODEL_KEYS,
    )


@job
def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return metrics.evaluate(_read_outcomes(spark, data_dir), _MODEL_KEYS).select(
        *_MODEL_KEYS, "positives", "negatives", "roc_auc"
    )


@job
def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact average precision, a ranking metric suited to imbalanced classes."""
    model_metrics = metrics.evaluate(_read_outcomes(spark, data_dir), _MODEL_KEYS)
    return model_metrics.select(
        *_MODEL_KEYS, "row_count", "positives", "average_precision"
    )


@job
def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.002 and its average precision to within 0.01, without a sort."""
    estimates = metrics.estimate_ranking_metrics(
        _read_outcomes(spark, data_dir), _MODEL_KEYS
    )
    return estimates.withColumnsRenamed(
        {name: f"{name}_estimate" for name in RANKING_METRICS}
    )


@job
def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's scores with the observed cancellation rates in ten score bins."""
    bins = metrics.calibration(_read_outcomes(spark, data_dir), _MODEL_KEYS)
    return bins.withColumnRenamed("positive_rate", "cancellation_rate")


@job
def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves for threshold selection."""
    return metrics.operating_points(_read_outcomes(spark, data_dir), _MODEL_KEYS)


@job
def metrics_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model per carrier to find where ranking or calibration is poor."""
    group_keys = [*_MODEL_KEYS, "airline"]
    airline_metrics = metrics.evaluate(
        _read_outcomes(spark, data_dir).where(F.col("airline").isNotNull()), group_keys
    )
    rate = F.col("positive_rate").alias("cancellation_rate")
    return airline_metrics.select(
        *group_keys, "row_count", rate, "mean_score", *RANKING_METRICS
    )


@job
def recalibrate_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    map_dir: str | None = None,
) -> DataFrame:
    """Calibrate each model's scores with isotonic regression, preserving their order.

    Forecasts with an unknown outcome are also calibrated. Saves the ``calibration_map`` unless ``map_dir`` points
    to an existing one, and writes the ten-bin ``calibration`` table for the original and calibrated scores.
    """
    output = OutputFolder(spark, output_dir)
    forecasts = _read_forecasts(spark, data_dir)
    if map_dir:
        knots = spark.read.parquet(str(map_dir))
    else:
        knots = output.write_table(
            "calibration_map",
            fit_isotonic(metrics.to_outcomes(forecasts, LABEL), *_MODEL_KEYS),
        )
    calibrated = calibrate(forecasts, knots, *_MODEL_KEYS)
    raw_score = F.col("score")
    calibrated_score = F.col("calibrated_score")
    scores_by_stage = explode_rows(
        {"stage": "before", "score": raw_score},
        {"stage": "after", "score": calibrated_score},
    )
    outcomes = metrics.to_outcomes(
        calibrated.select(*_MODEL_KEYS, LABEL, scores_by_stage), LABEL
    )
    output.write_table(
        "calibration", metrics.calibration(outcomes, [*_MODEL_KEYS, "stage"])
    )
    return calibrated.select("forecast_id", *_MODEL_KEYS, "score", "calibrated_score")


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    is_valid = F.col("model_name").isNotNull() & F.col("score").between(0, 1)
    return read_table(spark, data_dir, "forecast_log", where=is_valid)


def _read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.to_outcomes(_read_forecasts(spark, data_dir), LABEL)
