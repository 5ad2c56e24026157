"""Ingestion of raw CSV exports into the Parquet input tables used by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.functions.columns import column, require_columns
from groundstop.functions.text import normalize_null_tokens
from groundstop.operators.lookup import LookupTable
from groundstop.operators.ordering import with_running_totals
from groundstop.runtime import stage
from groundstop.sources.outputs import OutputFolder
from groundstop.sources.schemas import (
    CODE_SHEETS,
    PLAN_ID,
    ROW_ID,
    YEAR,
    get_declared_columns,
)

# CSV headers that differ from their target column names by more than case.
HEADER_RENAMES = {
    "year": YEAR,
    "month": "flight_month",
    "day": "flight_day",
    "state": "state_code",
}
# The column that stores the source row number, for tables whose exports have no ID column.
POSITION_COLUMNS = {
    "flights": ROW_ID,
    "planned_flights": PLAN_ID,
    **dict.fromkeys(CODE_SHEETS, "line_no"),
}
LOOKUP_TABLES = ("airlines", "airports", *CODE_SHEETS)

_FILE_SPLIT_KEYS = ["_file", "_split_start"]


def import_table(
    spark: SparkSession,
    table: str,
    source: str,
    data_dir: str,
    multi_line: bool = False,
) -> DataFrame:
    """Import CSV files as an input table, replacing any previous import, and return the table.

    ``multi_line`` allows line breaks within quoted fields, but makes the files non-splittable (one task per file).
    It is always enabled for lookup tables, since they are small.
    """
    if table == "flight_csv_lines":
        df = read_lines(spark, source)
    else:
        df = read_csv_export(spark, source, table, multi_line or table in LOOKUP_TABLES)
    return OutputFolder(spark, data_dir).write_table(f"{table}.parquet", df)


def read_csv_export(
    spark: SparkSession, path: str, table: str, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with a header, applying the schema of the named table.

    Declared columns are cast to their types, and invalid values raise an error. Codes remain strings. The
    types of extra columns are inferred. Rows are numbered in source order if the export has no ID column.
    """
    reader = spark.read.options(
        header=True,
        escape='"',
        mode="FAILFAST",
        enforceSchema=False,
        multiLine=multi_line,
    )
    raw_df = reader.csv(str(path))
    column_mapping = {
        header: HEADER_RENAMES.get(header.lower(), header.lower())
        for header in raw_df.columns
    }
    string_types = dict.fromkeys(column_mapping.values(), "string")
    declared_types = (
        string_types
        if table in CODE_SHEETS
        else get_declared_columns(table, column_mapping.values())
    )
    inferred_types = {}
    if not set(column_mapping.values()) <= set(declared_types):
        inferred_types = dict(
            reader.options(inferSchema=True, nullValue="NA").csv(str(path)).dtypes
        )

    select_exprs = [
        _cast_or_raise(
            normalize_null_tokens(column(header)),
            name,
            declared_types.get(name) or inferred_types[header],
        )
        for header, name in column_mapping.items()
    ]
    position_column = POSITION_COLUMNS.get(table)
    if position_column and position_column not in column_mapping.values():
        raw_df, select_exprs = _numbered(raw_df), [
            F.col("_row_no").alias(position_column),
            *select_exprs,
        ]
    typed_df = raw_df.select(*select_exprs)
    require_columns(typed_df, declared_types, f"The {table} export")
    return typed_df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as unparsed lines, with the columns ``line_id, file_name, line_no, line_text``."""
    return _numbered(spark.read.text(str(path))).select(
        F.col("_row_no").alias("line_id"),
        F.col("_file").alias("file_name"),
        F.col("_row_no_in_file").cast("int").alias("line_no"),
        F.col("value").alias("line_text"),
    )


def _cast_or_raise(raw_value: Column, name: str, type_name: str) -> Column:
    cast_value = raw_value.try_cast(type_name)
    error_message = F.concat(
        F.lit(f"Column {name} should hold {type_name} values but has: "), raw_value
    )
    return (
        F.when(
            raw_value.isNotNull() & cast_value.isNull(), F.raise_error(error_message)
        )
        .otherwise(cast_value)
        .alias(name)
    )


def _numbered(scan_df: DataFrame) -> DataFrame:
    """Add 1-based global and per-file row numbers to a file scan, without shuffling its rows.

    One pass counts the rows in each file split. A row's number is then the row count of all preceding splits
    plus its position within its own split.
    """
    indexed_df = stage(
        scan_df.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_split_start"),
            F.monotonically_increasing_id().alias("_place"),
        )
    )
    splits = indexed_df.groupBy(*_FILE_SPLIT_KEYS).agg(
        F.count("*").alias("rows"), F.max("_place").alias("last_place")
    )
    splits = with_running_totals(
        splits.withColumn("file_rows", F.col("rows")), [], _FILE_SPLIT_KEYS, ["rows"]
    )
    splits = with_running_totals(splits, ["_file"], ["_split_start"], ["file_rows"])
    last_index = F.col("last_place")
    offsets = splits.select(
        *_FILE_SPLIT_KEYS,
        (F.col("running_rows") - last_index).alias("_shift"),
        (F.col("running_file_rows") - last_index).alias("_file_shift"),
    )
    row_numbers = {
        "_row_no": F.col("_place") + F.col("_shift"),
        "_row_no_in_file": F.col("_place") + F.col("_file_shift"),
    }
    return (
        LookupTable(offsets, _FILE_SPLIT_KEYS)
        .attach(indexed_df)
        .withColumns(row_numbers)
    )
