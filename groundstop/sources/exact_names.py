"""Support for column names that differ only in case, such as indicator columns for the carriers ``AA`` and ``aa``.

Spark resolves such names to the same column by default. Jobs therefore use disambiguated working names, and the exact
names appear only in the files, which are read and written through a case-sensitive session.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from groundstop.runtime import stage

_EXACT_NAME_KEY = "exact_name"


def disambiguate_names(names: Iterable[str]) -> list[str]:
    """Return working names, appending underscores to each until it is case-insensitively unique."""
    names_by_lowercase = {}
    for name in names:
        while name.lower() in names_by_lowercase:
            name += "_"
        names_by_lowercase[name.lower()] = name
    return list(names_by_lowercase.values())


def named(col: Column, working_name: str, exact_name: str) -> Column:
    """Alias a column to its working name, storing its exact name in metadata for use on write if the two differ."""
    return col.alias(
        working_name,
        metadata={} if working_name == exact_name else {_EXACT_NAME_KEY: exact_name},
    )


def restore_exact_names(df: DataFrame) -> DataFrame:
    """Rename columns to their exact names. If any name changes, the result should only be used for writing."""
    names = [field.metadata.get(_EXACT_NAME_KEY, field.name) for field in df.schema]
    return (
        df
        if names == df.columns
        else _moved(df, _case_sensitive_session(df.sparkSession)).toDF(*names)
    )


def read_with_working_names(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call ``read_fn`` with a case-sensitive session and stage the result with working names."""
    source_df = read_fn(_case_sensitive_session(spark))
    return _moved(stage(source_df.toDF(*disambiguate_names(source_df.columns))), spark)


def _case_sensitive_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in (spark.conf.getAll | {"spark.sql.caseSensitive": "true"}).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def _moved(df: DataFrame, target_session: SparkSession) -> DataFrame:
    view_name = f"moved_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return target_session.table(
            f"{target_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        target_session.catalog.dropGlobalTempView(view_name)
