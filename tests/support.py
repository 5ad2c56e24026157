"""Helpers for comparing results with expected rows and reference SQL queries."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

from groundstop import plain_sql


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(rows, key: str) -> dict:
    """Index rows by the ``key`` column, asserting that its values are unique."""
    rows = rows if isinstance(rows, list) else collect_rows(rows)
    indexed = {row[key]: row for row in rows}
    assert len(indexed) == len(rows), f"{key} is not unique"
    return indexed


def run_sql(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table().to_pylist()


def run_reference_sql(data_dir: str, name: str) -> list[dict]:
    return run_sql(data_dir, plain_sql.build_statement(name))


def assert_same_rows(actual, expected, ignoring=()) -> None:
    """Assert that columns and rows match, ignoring order and floating-point rounding differences."""
    actual, expected = (
        [
            {name: value for name, value in row.items() if name not in ignoring}
            for row in rows
        ]
        for rows in (
            table if isinstance(table, list) else collect_rows(table)
            for table in (actual, expected)
        )
    )
    assert len(actual) == len(expected)
    columns = sorted(expected[0]) if expected else []
    float_columns = {
        name
        for name in columns
        if any(isinstance(row[name], float) for row in expected)
    }
    columns.sort(key=float_columns.__contains__)

    def sort_key(row):
        return [
            (
                f"{row[name] + 0.0:.6g}"
                if isinstance(row[name], float)
                else repr(row[name])
            )
            for name in columns
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in columns
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def pairwise_auc(labels, scores) -> float:
    positives = [score for label, score in zip(labels, scores) if label]
    negatives = [score for label, score in zip(labels, scores) if not label]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def reference_average_precision(labels, scores) -> float:
    def precision_at(threshold):
        selected_labels = [
            label for label, score in zip(labels, scores) if score >= threshold
        ]
        return sum(selected_labels) / len(selected_labels)

    return sum(
        precision_at(score) for label, score in zip(labels, scores) if label
    ) / sum(labels)


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected
