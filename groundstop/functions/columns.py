"""Schema-based helpers for selecting, validating and referencing columns."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

NUMERIC, TEXT, OTHER = "numeric", "text", "other"


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier. Safe for names that contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return F.expr(quote_identifier(name))


def array_from_template(names: Iterable[str], template: str = "{}") -> Column:
    """Build an array with one element per column by substituting the column for ``{}`` in the SQL ``template``.

    On wide tables, parsing a single SQL expression is much faster than building it through the Column API.
    """
    return F.expr(
        f"array({', '.join(template.replace('{}', quote_identifier(name)) for name in names)})"
    )


def get_type_kind(data_type: DataType) -> str:
    """Classify a data type as ``numeric``, ``text`` or ``other``."""
    if isinstance(data_type, NumericType):
        return NUMERIC
    return TEXT if isinstance(data_type, StringType) else OTHER


def get_columns_by_kind(df: DataFrame, *kinds: str) -> list[str]:
    """Return the names of the columns of the given kinds, in schema order."""
    return [field.name for field in df.schema if get_type_kind(field.dataType) in kinds]


def require_columns(
    df: DataFrame, names: Iterable[str], table_label: str = "The table"
) -> None:
    """Raise ``ValueError`` listing any missing columns. Matching is case-insensitive, as in Spark."""
    existing = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in existing]
    if missing:
        raise ValueError(f"{table_label} lacks the column(s) {', '.join(missing)}")


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return df.select(*map(column, names))


def select_columns_by_kind(df: DataFrame, *kinds: str) -> DataFrame:
    """Select the columns of the given kinds."""
    return select_columns(df, get_columns_by_kind(df, *kinds))


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, this raises if a column does not exist."""
    require_columns(df, names)
    return df.drop(*names) if names else df


def with_default_column(df: DataFrame, name: str, value: Any) -> DataFrame:
    """Add a literal column unless a column with that name already exists."""
    return (
        df
        if name.lower() in map(str.lower, df.columns)
        else df.withColumn(name, F.lit(value))
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, since Spark aggregates do not treat NaN as missing."""
    replacements = {
        field.name: F.expr(f"nanvl({quote_identifier(field.name)}, NULL)")
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    }
    return df.withColumns(replacements) if replacements else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def explode_rows(*rows: dict[str, Any]) -> Column:
    """Build a generator that explodes each input row into the given rows, whose values are columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))
