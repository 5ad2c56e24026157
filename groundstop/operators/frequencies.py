"""Frequency tables. Counts are partially aggregated before the shuffle, so skewed values add no extra cost."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.functions.columns import (
    NUMERIC,
    TEXT,
    array_from_template,
    column,
    get_type_kind,
    union_all,
)
from groundstop.operators.ordering import (
    rank_rows,
    with_running_totals,
    top_rows_per_group,
)
from groundstop.runtime import create_local_df

FREQUENCIES_SCHEMA = "column_name string, number double, text string, frequency bigint"

# These types cast to double losslessly, so they can all be counted in one scan.
_DOUBLE_SAFE_TYPES = ("tinyint", "smallint", "int", "float", "double")


def aggregate_by_value(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Sequence[Column],
    with_nulls: bool = False,
) -> Iterator[DataFrame]:
    """Group by each of ``columns`` separately, producing ``column_name, value`` and the aggregates.

    Yields one DataFrame per value type, so that a lossy cast cannot merge distinct values.
    """
    names_by_type = defaultdict(list)
    for name in columns:
        type_name = df.schema[name].dataType.simpleString()
        names_by_type[
            "double" if type_name in _DOUBLE_SAFE_TYPES else type_name
        ].append(name)

    for type_name, names in names_by_type.items():
        values = array_from_template(
            names, "double({})" if type_name == "double" else "{}"
        )
        exploded_df = df.select(
            "*", F.posexplode_outer(values).alias("_column_no", "_value")
        )
        if not with_nulls:
            exploded_df = exploded_df.where(F.isnotnull("_value"))
        yield (
            exploded_df.groupBy("_column_no", "_value")
            .agg(*aggregates)
            .withColumn("_column_no", F.get(F.lit(names), "_column_no"))
            .withColumnsRenamed({"_column_no": "column_name", "_value": "value"})
        )


def value_frequencies(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return one row per column and distinct non-null value, with its ``frequency``.

    Numeric values go in ``number`` and text values in ``text``; both are null for other types. For
    pre-aggregated input, ``weight`` names the column that holds the row counts.
    """

    def to_frequencies_schema(counts_df: DataFrame) -> DataFrame:
        kind = get_type_kind(counts_df.schema["value"].dataType)
        number, text = (
            "value" if kind == target_kind else "NULL"
            for target_kind in (NUMERIC, TEXT)
        )
        return counts_df.selectExpr(
            "column_name",
            f"double({number}) AS number",
            f"string({text}) AS text",
            "frequency",
        )

    if not columns:
        return create_local_df(df.sparkSession, [], FREQUENCIES_SCHEMA)
    frequency = (F.sum(weight) if weight else F.count("*")).alias("frequency")
    return union_all(
        map(to_frequencies_schema, aggregate_by_value(df, columns, [frequency]))
    )


def rank_values_by_frequency(frequencies: DataFrame) -> DataFrame:
    """Add each value's ``share`` and ``sort_rank`` within its column, ranked by descending frequency."""
    counts_df = frequencies.withColumn("values", F.lit(1))
    return with_running_totals(
        counts_df, ["column_name"], _frequency_sort_order(), ["values", "frequency"]
    ).select(
        *frequencies.columns,
        (F.col("frequency") / F.col("total_frequency")).alias("share"),
        F.col("running_values").alias("sort_rank"),
    )


def top_values(
    frequencies: DataFrame, limit: int, list_all_below: int = 0
) -> DataFrame:
    """Return the ``limit`` most frequent values per column, with ``sort_rank``, ``share`` and ``unique_count``.

    Columns with fewer than ``list_all_below`` distinct values are returned in full.
    """
    totals_df = frequencies.groupBy("column_name").agg(
        F.count("*").alias("unique_count"), F.sum("frequency").alias("value_count")
    )
    max_rank = max(limit, list_all_below - 1)
    return (
        top_rows_per_group(
            frequencies, ["column_name"], _frequency_sort_order(), max_rank
        )
        .join(totals_df, "column_name")
        .where((F.col("sort_rank") <= limit) | (F.col("unique_count") < list_all_below))
        .withColumn("share", F.col("frequency") / F.col("value_count"))
        .drop("value_count")
    )


def ranked_counts(df: DataFrame, key: str) -> DataFrame:
    """Return ``key, count, sort_rank``, ranked by descending count. Null keys form their own group."""
    return rank_rows(
        df.groupBy(key).count(),
        [],
        [F.desc("count"), F.asc_nulls_last(key)],
        "sort_rank",
    )


def value_shares(df: DataFrame, key: str) -> DataFrame:
    """Return ``key, count, share`` for the non-null values of one column."""
    counts_df = df.where(column(key).isNotNull()).groupBy(column(key)).count()
    return counts_df.withColumn(
        "share", F.col("count") / counts_df.agg(F.sum("count")).scalar()
    )


def _frequency_sort_order() -> list[Column]:
    return [F.desc("frequency"), F.asc("number"), F.asc("text")]
