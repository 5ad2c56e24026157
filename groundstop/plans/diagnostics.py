"""Pre-training diagnostics: feature checks, split checks and label leakage detection."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.catalog import job
from groundstop.flights.airports import TIERS
from groundstop.flights.checks import ENGINEERED_FEATURES, FeatureAudit
from groundstop.flights.experiment import (
    SPLIT_COLUMN,
    DEFAULT_EXPERIMENT_CONFIG,
    ExperimentConfig,
)
from groundstop.flights.features import flight_date
from groundstop.flights.layout import (
    DERIVED_COLUMNS,
    FEATURED_SCHEMA,
    NUMERIC_FEATURES,
    ROUTE_CLUSTERS,
    ROUTE_TIERS,
)
from groundstop.functions.columns import (
    NUMERIC,
    column,
    get_columns_by_kind,
    nan_to_null,
    explode_rows,
    union_all,
)
from groundstop.operators.leakage import (
    SPLIT_NAMES,
    SplitAudit,
    measure_label_leakage,
    find_non_constant_columns,
)
from groundstop.operators.profile import describe
from groundstop.operators.reports import QualityReport
from groundstop.plans import preparation
from groundstop.plans.inputs import fit_with_saved_clusters, read_raw_flight_values
from groundstop.runtime import (
    checkpoint,
    run_concurrently,
    release_staged,
    create_local_df,
    stage,
)
from groundstop.sources.csv_files import read_csv, read_csv_header
from groundstop.sources.outputs import OutputFolder
from groundstop.sources.schemas import LABEL, ROW_ID, to_ddl
from groundstop.sources.tables import (
    has_table,
    read_table_with_stored_schema,
    read_table,
)

FIRST_FEATURE = NUMERIC_FEATURES[0]

_PREPARED_METRIC_TYPES = {
    **dict.fromkeys(("row_count", "duplicate_count", "missing_cells"), "bigint"),
    "features_present": "int",
    **dict.fromkeys(
        ("origin_clusters", "dest_clusters", "origin_tiers", "dest_tiers"), "bigint"
    ),
    **dict.fromkeys(
        ("train_rows", "train_cancelled", "test_rows", "test_cancelled"), "bigint"
    ),
    "rate_gap": "double",
    "overlap_count": "bigint",
    "temporal_leak": "boolean",
    "suspect_columns": "array<string>",
    "warnings": "array<string>",
}


@job
def feature_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check whether the cleaned and feature tables contain all engineered features, clusters and tiers.

    For each stage that has every feature, writes the most frequent feature values to ``<stage>_top_values``.
    """
    history, model = fit_with_saved_clusters(spark, data_dir)
    cleaned = history.cleaned()
    audits = {
        "cleaned": FeatureAudit(cleaned),
        "featured": FeatureAudit(model.transform(cleaned, history.routes)),
    }
    top_values = {
        f"{name}_top_values": audit.top_values()
        for name, audit in audits.items()
        if audit.is_complete
    }
    OutputFolder(spark, output_dir).write_tables(**top_values)
    return union_all(
        audit.verdicts().select(F.lit(name).alias("stage"), "*")
        for name, audit in audits.items()
    )


@job
def feature_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most frequent values of each engineered feature, to detect dominant imputed values."""
    history, model = fit_with_saved_clusters(spark, data_dir)
    return FeatureAudit(model.transform(history.cleaned(), history.routes)).top_values()


@job
def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every column of the feature table, as a final check before training."""
    return describe(_stage_feature_table(spark, data_dir).drop(ROW_ID))


@job
def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the train and test sets of each split have nearly the same cancellation rate."""
    findings = _audit_splits(
        spark, data_dir, read_table(spark, data_dir, "flights").select(ROW_ID, LABEL)
    ).findings()
    return findings.select(
        "experiment",
        "train_rows",
        F.col("train_positives").alias("train_cancelled"),
        "train_rate",
        "test_rows",
        F.col("test_positives").alias("test_cancelled"),
        "test_rate",
        "rate_gap",
        F.col("balanced").alias("passed"),
    )


@job
def split_distribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature: str = FIRST_FEATURE,
) -> DataFrame:
    """Compare a feature's train and test histograms for each split. Writes ``split_densities``."""
    comparison = _audit_splits(
        spark, data_dir, read_table_with_stored_schema(spark, data_dir, "flights")
    ).compare(feature)
    output = OutputFolder(spark, output_dir)
    histograms, _ = run_concurrently(
        spark,
        comparison.histograms,
        lambda: output.write_table("split_densities", comparison.densities()),
    )
    return histograms


@job
def leakage_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each split for train/test overlap, temporal leakage and constant columns equal to the label."""
    flights = read_table_with_stored_schema(spark, data_dir, "flights")
    findings = _audit_splits(spark, data_dir, flights).findings(flight_date(flights))
    return findings.select(
        "experiment",
        "overlap_count",
        "last_train_date",
        "first_test_date",
        "temporal_leak",
        "suspect_columns",
    )


@job
def label_leakage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw columns that leak the cancellation label through their values or their missingness."""
    return measure_label_leakage(read_raw_flight_values(spark, data_dir), LABEL)


@job
def full_diagnostic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Run the quality, feature, split and leakage checks on the feature table and return the results.

    If ``prepared_dir`` points to the output of ``prepare_features``, checks the table and split saved there.
    Otherwise builds the features and checks the ``split_lists`` table in the data directory, if it exists.
    """
    output = OutputFolder(spark, output_dir)
    if prepared_dir:
        featured, encoded_splits = _read_prepared(OutputFolder(spark, prepared_dir))
        return run_diagnostics(
            featured, output, encoded_splits and _to_split_list(encoded_splits)
        )
    split_lists = (
        read_table(spark, data_dir, "split_lists")
        if has_table(spark, data_dir, "split_lists")
        else None
    )
    return run_diagnostics(
        _stage_feature_table(spark, data_dir), output, split_lists, DERIVED_COLUMNS
    )


@job
def diagnose_prepared(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
    setup: ExperimentConfig = DEFAULT_EXPERIMENT_CONFIG,
) -> DataFrame:
    """Return one row of metrics and ``warnings`` for the feature table and splits saved by ``prepare_features``.

    Fitting and splitting only run if ``prepared_dir`` is not given. The split and leakage metrics are null if the
    encoded splits are missing. Writes the same supporting tables as ``full_diagnostic``.
    """
    output = OutputFolder(spark, output_dir)
    if not prepared_dir:
        release_staged(
            preparation.prepare_features(spark, data_dir, output.path, setup=setup)
        )
    featured, encoded_splits = _read_prepared(
        OutputFolder(spark, prepared_dir or output.path)
    )
    table_metrics, split_metrics = run_concurrently(
        spark,
        lambda: _compute_table_metrics(featured.drop(ROW_ID), output),
        lambda: (
            _compute_split_metrics(featured, encoded_splits, output)
            if encoded_splits
            else {}
        ),
    )
    release_staged(featured)

    metrics = dict.fromkeys(_PREPARED_METRIC_TYPES) | table_metrics | split_metrics
    warnings = {
        "features": metrics["features_present"] < len(ENGINEERED_FEATURES),
        "clusters": {metrics["origin_clusters"], metrics["dest_clusters"]}
        != {setup.clusters},
        "tiers": {metrics["origin_tiers"], metrics["dest_tiers"]} != {len(TIERS)},
        "balance": split_metrics and not split_metrics["balanced"],
        "overlap": metrics["overlap_count"],
        "temporal": metrics["temporal_leak"],
        "constant": metrics["suspect_columns"],
    }
    metrics["warnings"] = [name for name, triggered in warnings.items() if triggered]
    return create_local_df(
        spark,
        [[metrics[name] for name in _PREPARED_METRIC_TYPES]],
        to_ddl(_PREPARED_METRIC_TYPES),
    )


def run_diagnostics(
    featured: DataFrame,
    output: OutputFolder,
    split_lists: DataFrame | None = None,
    derived_columns: Collection[str] = (),
) -> DataFrame:
    """Check a materialized feature table and return rows of ``check_name, subject, observed, passed``.

    Writes the supporting tables ``quality_report``, ``histograms``, ``density_curves``, ``top_values`` and, if
    ``split_lists`` is given, ``split_histograms``. ``derived_columns`` is passed to :class:`QualityReport`.
    """
    checks = [lambda: _run_table_checks(featured.drop(ROW_ID), derived_columns, output)]
    if split_lists is not None:
        checks.append(lambda: _run_split_checks(featured, split_lists, output))
    return union_all(run_concurrently(output.spark, *checks))


def _audit_table(
    df: DataFrame, derived_columns: Collection[str], output: OutputFolder
) -> tuple[QualityReport, FeatureAudit]:
    quality_report = QualityReport(df, "flights", LABEL, derived_columns)
    feature_audit = FeatureAudit(df, quality_report.profile.frequencies)
    run_concurrently(
        output.spark,
        lambda: output.write_tables(
            quality_report=quality_report.lines(), top_values=feature_audit.top_values()
        ),
        lambda: output.write_tables(**quality_report.charts()),
    )
    return quality_report, feature_audit


def _read_prepared(prepared_folder: OutputFolder) -> tuple[DataFrame, DataFrame | None]:
    """Return the saved feature table, staged with the columns in its header, and the encoded splits if present."""
    spark = prepared_folder.spark
    path = prepared_folder.path_of(preparation.FEATURES_CSV)
    schema = {
        name: FEATURED_SCHEMA.get(name, "string")
        for name in read_csv_header(spark, path)
    }
    splits_folder = prepared_folder.subfolder(preparation.ENCODED_SIDES)
    has_splits = any(
        splits_folder.has(f"{SPLIT_COLUMN}={split}") for split in SPLIT_NAMES
    )
    encoded_splits = (
        prepared_folder.read_table(preparation.ENCODED_SIDES) if has_splits else None
    )
    return stage(nan_to_null(read_csv(spark, path, to_ddl(schema)))), encoded_splits


def _to_split_list(encoded_splits: DataFrame) -> DataFrame:
    return encoded_splits.select(
        ROW_ID, F.lit("prepared").alias("experiment"), SPLIT_COLUMN
    )


def _compute_table_metrics(df: DataFrame, output: OutputFolder) -> dict:
    quality_report, _ = _audit_table(df, (), output)
    column_stats = quality_report.columns.select(
        "column_name", "unique_count", "missing_count"
    ).collect()
    distinct_counts = {row.column_name: row.unique_count for row in column_stats}
    cluster_and_tier_counts = [
        distinct_counts.get(name, 0) for name in (*ROUTE_CLUSTERS, *ROUTE_TIERS)
    ]
    return {
        **quality_report.duplicates.first().asDict(),
        "missing_cells": sum(row.missing_count for row in column_stats),
        "features_present": sum(
            name in distinct_counts for name in ENGINEERED_FEATURES
        ),
        **dict(
            zip(
                ("origin_clusters", "dest_clusters", "origin_tiers", "dest_tiers"),
                cluster_and_tier_counts,
            )
        ),
    }


def _compute_split_metrics(
    featured: DataFrame, encoded_splits: DataFrame, output: OutputFolder
) -> dict:
    """Compute metrics for the encoded splits. Dates come from the feature table, as only it has the flight year."""
    # Features that vary in the train set cannot fail the constant-column check, so prune them before the joins.
    pruned_columns = set(
        find_non_constant_columns(encoded_splits.where(F.col(SPLIT_COLUMN) == "train"))
    ) - {ROW_ID, LABEL, FIRST_FEATURE}
    audit_columns = [
        name
        for name in encoded_splits.columns
        if name != SPLIT_COLUMN and name not in pruned_columns
    ]
    train, test = (
        encoded_splits.where(F.col(SPLIT_COLUMN) == split).select(
            *map(column, audit_columns)
        )
        for split in SPLIT_NAMES
    )
    dates = featured.select(ROW_ID, flight_date(featured).alias("date"))
    flights = train.unionByName(
        test.join(train.select(ROW_ID), ROW_ID, "left_anti")
    ).join(dates, ROW_ID, "left")
    findings = _compute_split_findings(
        flights, _to_split_list(encoded_splits), F.col("date"), output
    )
    return (
        findings.withColumnsRenamed(
            {f"{split}_positives": f"{split}_cancelled" for split in SPLIT_NAMES}
        )
        .first()
        .asDict()
    )


def _compute_split_findings(
    flights: DataFrame, split_lists: DataFrame, date: Column, output: OutputFolder
) -> DataFrame:
    """Write ``split_histograms`` and return the checkpointed findings, reusing one join for both."""
    audit_df = flights.select(
        *map(column, get_columns_by_kind(flights, NUMERIC)), date.alias("date")
    )
    audit = SplitAudit(audit_df, split_lists, ROW_ID, LABEL, shared=True)
    findings, _ = run_concurrently(
        output.spark,
        lambda: checkpoint(audit.findings(F.col("date"))),
        lambda: output.write_table(
            "split_histograms", audit.compare(FIRST_FEATURE).histograms()
        ),
    )
    release_staged(audit.rows)
    return findings


def _run_table_checks(
    df: DataFrame, derived_columns: Collection[str], output: OutputFolder
) -> DataFrame:
    quality_report, feature_audit = _audit_table(df, derived_columns, output)
    return union_all(
        [
            quality_report.columns.select(
                explode_rows(
                    _build_check_result(
                        "missing_values", F.col("column_name"), F.col("missing_count")
                    )
                )
            ),
            quality_report.duplicates.select(
                explode_rows(
                    _build_check_result(
                        "duplicates", F.lit("flights"), F.col("duplicate_count")
                    )
                )
            ),
            feature_audit.verdicts().drop("expected"),
        ]
    )


def _run_split_checks(
    featured: DataFrame, split_lists: DataFrame, output: OutputFolder
) -> DataFrame:
    experiment = F.col("experiment")
    check_results = explode_rows(
        {
            **_build_check_result("split_gap", experiment, F.col("rate_gap")),
            "passed": F.col("balanced"),
        },
        _build_check_result("split_overlap", experiment, F.col("overlap_count")),
        _build_check_result("temporal_leak", experiment, F.col("temporal_leak")),
        _build_check_result(
            "constant_label", experiment, F.array_size("suspect_columns")
        ),
    )
    return _compute_split_findings(
        featured, split_lists, flight_date(featured), output
    ).select(check_results)


def _build_check_result(check_name: str, subject: Column, observed: Column) -> dict:
    """Build the result fields for a check that passes when ``observed`` is zero."""
    observed_value = observed.cast("double")
    return {
        "check_name": check_name,
        "subject": subject,
        "observed": observed_value,
        "passed": observed_value == 0,
    }


def _stage_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    history, model = fit_with_saved_clusters(spark, data_dir)
    return stage(
        model.transform(history.cleaned(for_writing=True), history.routes).select(
            *FEATURED_SCHEMA
        )
    )


def _audit_splits(spark: SparkSession, data_dir: str, flights: DataFrame) -> SplitAudit:
    return SplitAudit(
        flights, read_table(spark, data_dir, "split_lists"), ROW_ID, LABEL
    )
