"""Table summaries that need no frequency table: schema, missing values, duplicates and sample values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

from groundstop.functions.columns import array_from_template, column, get_type_kind
from groundstop.functions.draws import DEFAULT_SEED, random_fraction
from groundstop.operators.lookup import BloomFilter, hashes_alike
from groundstop.operators.ordering import top_rows, top_rows_per_group
from groundstop.runtime import create_local_df

# Placeholder sample value for an all-null column.
NO_SAMPLE = "ALL_NULL"


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return one row per column with ``column_name`` and the given aggregates, computed in a single scan.

    Each aggregate is a SQL template with ``{}`` as the column placeholder, such as ``"count({})"``.
    """
    aggregate_arrays = [
        array_from_template(columns, template).alias(name)
        for name, template in aggregates.items()
    ]
    column_names = F.lit(list(columns)).cast("array<string>").alias("column_name")
    return df.agg(column_names, *aggregate_arrays).select(
        F.inline(F.arrays_zip("column_name", *aggregates))
    )


def column_types(df: DataFrame) -> DataFrame:
    """Return the schema as rows of ``column_name, column_no, data_type, kind``."""
    rows = [
        (
            field.name,
            column_no,
            _type_name(field.dataType),
            get_type_kind(field.dataType),
        )
        for column_no, field in enumerate(df.schema, start=1)
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "column_name string, column_no int, data_type string, kind string",
    )


def summarize_completeness(df: DataFrame) -> DataFrame:
    """Return ``row_count``, ``value_count``, ``missing_count`` and ``missing_pct`` for each column."""
    return with_missing_stats(
        aggregate_per_column(
            df, df.columns, row_count="count(*)", value_count="count({})"
        )
    )


def with_missing_stats(counts_df: DataFrame) -> DataFrame:
    """Add ``missing_count`` and ``missing_pct`` to a table that has ``row_count`` and ``value_count``."""
    missing = F.col("row_count") - F.col("value_count")
    return counts_df.withColumns(
        {
            "missing_count": missing,
            "missing_pct": F.try_divide(100.0 * missing, "row_count"),
        }
    )


def find_columns_with_nulls(df: DataFrame) -> DataFrame:
    """Return the columns that contain nulls, ranked by descending null count."""
    missing_df = summarize_completeness(df).where(F.col("missing_count") > 0)
    return rank_by_missing_count(
        missing_df.select("column_name", "missing_count", "missing_pct"),
        len(df.columns),
    )


def rank_by_missing_count(report_df: DataFrame, column_count: int) -> DataFrame:
    """Rank a report with one row per column by descending ``missing_count``."""
    return top_rows(report_df, [F.desc("missing_count"), "column_name"], column_count)


def summarize_duplicates(df: DataFrame) -> DataFrame:
    """Return a one-row summary of exact duplicate rows. Nulls compare as equal.

    A row with a unique hash cannot have a duplicate, so hashes are counted first. Only rows whose hash may be
    repeated are shuffled and compared in full.
    """
    row_hash = F.xxhash64(
        F.lit(0),
        *(column(field.name) for field in df.schema if hashes_alike(field.dataType)),
    )
    repeated_hashes_df = df.groupBy(row_hash.alias("hash")).count().where("count > 1")
    candidates_df, _ = BloomFilter(repeated_hashes_df.select("hash")).split(
        df, row_hash
    )
    counts_df = candidates_df.groupBy(*map(column, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    row_count = F.lit(df.count()).cast("bigint")
    duplicate_count = F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0))
    return counts_df.agg(
        row_count.alias("row_count"),
        (row_count - duplicate_count).alias("distinct_count"),
        duplicate_count.alias("duplicate_count"),
        F.count_if(F.col("_copies") > 1).alias("repeated_groups"),
    )


def sample_values(
    df: DataFrame, id_column: str, size: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly sample up to ``size`` non-null values from each column except ``id_column``.

    Each column keeps the values with the lowest random keys. A filter before the shuffle oversamples by a factor
    of 20, so the probability of retaining too few candidates is below 1e-30.
    """
    column_names = [name for name in df.columns if name != id_column]
    value_counts = df.agg(array_from_template(column_names, "count({})")).first()[0]
    sample_fractions = F.lit(
        [20 * max(size, 5) / max(count, 1) for count in value_counts]
    )

    candidates_df = (
        df.select(
            "*",
            F.posexplode_outer(
                array_from_template(column_names, "{} IS NOT NULL")
            ).alias("_column_no", "_has_value"),
        )
        .withColumn(
            "_draw",
            random_fraction(F.xxhash64(id_column, "_column_no"), "sample", seed),
        )
        .where(
            F.col("_has_value")
            & (F.col("_draw") < F.get(sample_fractions, "_column_no"))
        )
    )
    sampled_df = top_rows_per_group(
        candidates_df, ["_column_no"], ["_draw", id_column], size, "_sample_no"
    ).select(
        F.get(F.lit(column_names), "_column_no").alias("column_name"),
        F.col("_sample_no").alias("sample_no"),
        id_column,
        F.get(array_from_template(column_names, "string({})"), "_column_no").alias(
            "value_text"
        ),
    )
    placeholders = [
        (name, 1, None, NO_SAMPLE)
        for name, count in zip(column_names, value_counts)
        if not count
    ]
    return sampled_df.unionByName(
        create_local_df(df.sparkSession, placeholders, sampled_df.schema.toNullable())
    )


def _type_name(data_type: DataType) -> str:
    return (
        "timestamp"
        if isinstance(data_type, TimestampNTZType)
        else data_type.simpleString()
    )
