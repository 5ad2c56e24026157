"""Writer for Parquet tables partitioned by a column."""

from __future__ import annotations

from pyspark.sql import DataFrame

MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
DEFAULT_MAX_OPEN_FILES = 16


def write_partitioned(df: DataFrame, partition_column: str, path: str) -> None:
    """Write a partitioned Parquet table using concurrent file writers.

    Each task keeps one file open per partition value, up to ``DEFAULT_MAX_OPEN_FILES`` unless the session sets its
    own limit. By default Spark sorts each task's rows by the partition column instead, which spills the whole table
    when tasks are large. The session setting is restored afterwards and never affects which rows are written.
    """
    conf = df.sparkSession.conf
    uses_sort_based_writer = int(conf.get(MAX_OPEN_FILES_SETTING)) == 0
    if uses_sort_based_writer:
        conf.set(MAX_OPEN_FILES_SETTING, DEFAULT_MAX_OPEN_FILES)
    try:
        df.write.partitionBy(partition_column).parquet(path)
    finally:
        if uses_sort_based_writer:
            conf.unset(MAX_OPEN_FILES_SETTING)
