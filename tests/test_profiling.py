"""Tests for column profiling, imputation recommendations, value sampling and sketches."""

from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from groundstop.operators import advice, sketches, summaries
from groundstop.operators.profile import TableProfile
from groundstop.operators.reports import QualityReport
from groundstop.plans import diagnostics, exploration, profiling
from groundstop.runtime import create_local_df
from groundstop.sources.outputs import OutputFolder
from groundstop.sources.tables import read_table_with_stored_schema, read_table
from tests.support import (
    assert_same_rows,
    index_by_key,
    collect_rows,
    run_reference_sql,
)


def collect_non_null_values(spark, data_dir):
    flights = collect_rows(read_table_with_stored_schema(spark, data_dir, "flights"))
    return {
        name: [row[name] for row in flights if row[name] is not None]
        for name in flights[0]
    }


def test_quartiles_are_interpolated_and_mode_ties_resolve_to_smallest_value(spark):
    rows = [(4, 7.0, None), (1, None, None), (3, None, None), (2, None, None)]
    df = create_local_df(spark, rows, "a int, b double, c int")
    summary = index_by_key(TableProfile(df).summary, "column_name")
    assert [summary["a"][name] for name in ("p25", "p50", "p75", "mode_number")] == [
        1.75,
        2.5,
        3.25,
        1.0,
    ]
    assert (summary["b"]["p50"], summary["b"]["std_value"]) == (7.0, None)
    assert (
        summary["c"]["value_count"],
        summary["c"]["unique_count"],
        summary["c"]["p50"],
    ) == (0, 0, None)


def test_imputation_rules_select_expected_strategy_and_fill_value(spark):
    def pad_column(*values):
        return [*values, *[values[-1]] * (199 - len(values)), None]

    cases = {
        "whole int": ([1] * 200, advice.STRATEGY_COMPLETE, 1),
        "void string": ([None] * 200, advice.DROP, "absent"),
        "ten string": (pad_column(*"abcdefghij"), advice.STRATEGY_CATEGORICAL, "j"),
        "eleven string": (pad_column(*"abcdefghijk"), advice.STRATEGY_FREE_TEXT, ""),
        "day date": (pad_column(date(2020, 1, 1)), advice.STRATEGY_CHECK_TYPE, None),
        "flag int": (pad_column(0, 1), advice.STRATEGY_BINARY, 0),
        "part double": (pad_column(0.0, 1.0, 0.5), advice.STRATEGY_PERCENTAGE, 0.5),
        "large int": (pad_column(101, 3), advice.STRATEGY_LARGE_COUNTS, 3.0),
        "spiky int": (pad_column(-1000, 2), advice.STRATEGY_OUTLIERS, 2.0),
        "even int": ([-1, 2] * 99 + [None, None], advice.STRATEGY_NORMAL, 0.5),
    }
    df = create_local_df(
        spark, zip(*(case[0] for case in cases.values())), ", ".join(cases)
    )
    imputer = advice.build_recommended_imputer(df)
    strategies = {rule.column: rule.treatment for rule in imputer.rules}
    last_row = collect_rows(imputer.transform(df))[-1]
    for name, (_, strategy, fill_value) in zip(df.columns, cases.values()):
        assert (strategies[name], last_row.get(name, "absent")) == (
            strategy,
            fill_value,
        )


def test_missing_value_analysis_profiles_the_cleaned_csv(spark, data_dir):
    rows = collect_rows(profiling.missing_value_analysis(spark, data_dir))
    assert_same_rows(
        rows,
        run_reference_sql(data_dir, "cleaned_column_profile"),
        ignoring=["sample_values"],
    )
    cleaned_flights = run_reference_sql(data_dir, "clean_flights")
    for row in rows:
        values = {flight[row["column_name"]] for flight in cleaned_flights} - {None}
        if values:
            assert len(row["sample_values"]) == 5
            assert (
                set(
                    map(
                        float if row["kind"] == "numeric" else str, row["sample_values"]
                    )
                )
                <= values
            )
        else:
            assert row["sample_values"] == ["ALL_NULL"]


def test_samples_match_source_span_table_and_are_independent_of_partitioning(
    spark, data_dir
):
    flights_df = read_table_with_stored_schema(spark, data_dir, "flights")
    samples = collect_rows(profiling.column_samples(spark, data_dir))
    assert_same_rows(
        summaries.sample_values(flights_df.repartition(5, "airline"), "row_id"), samples
    )

    rows_by_id = index_by_key(
        flights_df.select(
            "row_id", *(F.col(name).cast("string") for name in flights_df.columns[1:])
        ),
        "row_id",
    )
    non_null_samples = [row for row in samples if row["row_id"] is not None]
    assert all(
        rows_by_id[row["row_id"]][row["column_name"]] == row["value_text"]
        for row in non_null_samples
    )
    assert set(Counter(row["column_name"] for row in non_null_samples).values()) == {5}
    median_id = sorted(rows_by_id)[len(rows_by_id) // 2]
    assert (
        0.25
        < sum(row["row_id"] < median_id for row in non_null_samples)
        / len(non_null_samples)
        < 0.75
    )
    assert {
        "column_name": "spare_field",
        "sample_no": 1,
        "row_id": None,
        "value_text": "ALL_NULL",
    } in samples


def test_sampling_very_sparse_column_returns_all_non_null_values(spark):
    df = spark.range(50_000).withColumn(
        "rare", F.when(F.col("id").isin(17, 40_000), F.col("id"))
    )
    assert {row.value_text for row in summaries.sample_values(df, "id").collect()} == {
        "17",
        "40000",
    }


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    estimates = index_by_key(
        profiling.approx_distinct_counts(spark, data_dir), "column_name"
    )
    for name, values in collect_non_null_values(spark, data_dir).items():
        assert estimates[name]["value_count"] == len(values)
        assert estimates[name]["distinct_estimate"] == pytest.approx(
            len(set(values)), rel=0.05
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    values_by_column = collect_non_null_values(spark, data_dir)
    estimates = collect_rows(profiling.approx_quantiles(spark, data_dir))
    assert len(estimates) == 16 * 3
    for row in estimates:
        values, quantile = (
            values_by_column[row["column_name"]],
            row["percentile_no"] / 100,
        )
        assert row["value_count"] == len(values)
        assert (row["estimate"] is None) == (not values)
        assert (
            sum(value < row["estimate"] for value in values)
            <= (quantile + 0.001) * len(values) + 1
        )
        assert (
            sum(value <= row["estimate"] for value in values)
            >= (quantile - 0.001) * len(values) - 1
        )


def test_approx_frequent_values_match_exact_counts(spark, data_dir):
    expected = [
        {"column_name": name, "value_text": value, "count_estimate": count}
        for name, values in collect_non_null_values(spark, data_dir).items()
        for value, count in Counter(values).items()
        if isinstance(value, str) and 100 * count >= len(values)
    ]
    assert_same_rows(profiling.approx_frequent_values(spark, data_dir), expected)


def test_finds_frequent_value_in_sparse_high_cardinality_column(spark):
    value_col = F.when(F.col("id") % 1000 == 0, "often").when(
        F.col("id") % 10 == 0, F.col("id").cast("string")
    )
    rows = sketches.find_frequent_values(
        spark.range(200_000, numPartitions=7).select(value_col.alias("a.b"))
    ).collect()
    assert list(map(tuple, rows)) == [("a.b", "often", 200)]


def test_quality_report_builds_charts_and_skips_missing_label_column(spark):
    report = QualityReport(
        spark.range(500).select((F.col("id") % 50).alias("x"), F.lit(3).alias("flat")),
        "t",
        "label",
    )
    assert {row.report_section for row in report.lines().collect()} == {
        "basic",
        "numeric",
        "correlation",
    }
    charts = {name: collect_rows(df) for name, df in report.charts().items()}
    counts = defaultdict(int)
    for row in charts["histograms"]:
        counts[row["column_name"]] += row["frequency"]
    assert counts == {"x": 500, "flat": 500}
    curve = sorted(
        (row["position"], row["density"]) for row in charts["density_curves"]
    )
    assert len(curve) == 200
    assert sum(density for _, density in curve) * (
        curve[1][0] - curve[0][0]
    ) == pytest.approx(1, abs=0.001)


def test_eda_report_writes_curves_and_skips_missing_cancellation_reason(
    spark, small_dir, tmp_path
):
    output = OutputFolder(spark, tmp_path)
    lines = exploration.build_eda_report(
        read_table(spark, small_dir, "flights").drop("cancellation_reason"), output
    ).collect()
    assert {line.report_section for line in lines} == {
        "overview",
        "status",
        "delay",
        "hotspot",
        "month",
    }
    assert "no_reason" not in {line.item for line in lines}
    assert output.read_table("column_types").count() == 16
    assert_same_rows(
        output.read_table("log_delay_curves"),
        run_reference_sql(small_dir, "log_delay_density"),
    )


def test_diagnostics_skip_split_checks_without_splits(spark, small_dir, tmp_path):
    results = diagnostics.run_diagnostics(
        read_table(spark, small_dir, "flights"), OutputFolder(spark, tmp_path)
    ).collect()
    assert {row.check_name for row in results} == {
        "missing_values",
        "duplicates",
        "feature_present",
    }
    assert not any(row.passed for row in results if row.check_name == "feature_present")
    output_names = {path.name for path in tmp_path.iterdir()}
    assert output_names == {
        "quality_report",
        "histograms",
        "density_curves",
        "top_values",
    }
