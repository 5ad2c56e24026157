"""Readers for input tables, stored as Parquet files or directories named ``<table>.parquet`` in a data directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.functions.columns import column, nan_to_null, require_columns
from groundstop.sources import files
from groundstop.sources.schemas import get_declared_columns, to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return files.join(data_dir, f"{name}.parquet")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data directory."""
    return f"{name}.parquet" in files.list_names(spark, data_dir)


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    extra_columns: Mapping[str, str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Read a table with its declared schema, converting NaN to null.

    Declared columns are validated first, because Spark would fill any missing from the files with nulls. Predicates
    on double columns are pushed down only when passed as ``where``, which is applied before NaN is converted.
    """
    path = table_path(data_dir, name)
    stored_df = spark.read.parquet(path)
    declared_columns = {
        **get_declared_columns(name, stored_df.columns),
        **(extra_columns or {}),
    }
    require_columns(stored_df, declared_columns, f"The {name} table")
    df = spark.read.schema(to_ddl(declared_columns)).parquet(path)
    return nan_to_null(df if where is None else df.where(where))


def read_table_with_stored_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema stored in its Parquet files, converting NaN to null."""
    return nan_to_null(spark.read.parquet(table_path(data_dir, name)))


def read_code_sheet(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a sheet of airport codes as ``line_no, iata_code, airport``.

    Column names vary between sheets, so the two columns other than ``line_no`` are selected by position.
    """
    sheet_df = spark.read.parquet(table_path(data_dir, name))
    require_columns(sheet_df, ["line_no"], f"The {name} sheet")
    data_columns = sheet_df.drop("line_no").columns
    if len(data_columns) != 2:
        raise ValueError(
            f"The {name} sheet must have two columns, a code and a name, but has {data_columns}"
        )
    code, airport = (column(column_name).cast("string") for column_name in data_columns)
    return sheet_df.select(
        F.col("line_no").cast("bigint"),
        code.alias("iata_code"),
        airport.alias("airport"),
    )
