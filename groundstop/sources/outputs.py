"""The output folder for a job's tables, reports and models."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from groundstop.runtime import run_concurrently, default_output_path
from groundstop.sources import exact_names, files
from groundstop.sources.csv_files import write_csv
from groundstop.sources.partitioned import write_partitioned

logger = logging.getLogger(__name__)

_BACKUP_DIR = "_earlier"
_PUBLISHED = "published"


class OutputFolder:
    """Named outputs stored under ``path``, which defaults to a new location in the shared folder.

    Nothing is ever deleted. When an output replaces an existing or partially written one of the same name, the old
    one is moved to ``_earlier`` as a backup.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path) if path else default_output_path(spark)

    def path_of(self, name: str) -> str:
        """Return the path of the named output."""
        return files.join(self.path, name)

    def subfolder(self, name: str) -> OutputFolder:
        """Return a subfolder for grouping related outputs."""
        return OutputFolder(self.spark, self.path_of(name))

    @contextmanager
    def writing(self, name: str) -> Iterator[str]:
        """Yield an unused path for the named output. An existing output is replaced only after the write succeeds."""
        target_path = self.path_of(name)
        write_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        if files.exists(self.spark, target_path):
            temp_path = self.path_of(f"_draft-{write_id}")
            yield temp_path
            files.move(
                self.spark,
                target_path,
                files.join(self.path, _BACKUP_DIR, name, write_id),
            )
            files.move(self.spark, temp_path, target_path)
        else:
            yield target_path
        logger.info("Wrote %s", target_path)

    def write_table(
        self, name: str, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Write a Parquet table with optional writer ``options`` and return a DataFrame over the written files."""
        output_df = exact_names.restore_exact_names(df)
        with self.writing(name) as path:
            output_df.write.options(**(options or {})).parquet(path)
        return (
            self.spark.read.schema(df.schema).parquet(self.path_of(name))
            if output_df is df
            else self.read_table(name)
        )

    def write_parts(self, name: str, df: DataFrame, partition_column: str) -> None:
        """Write a Parquet table partitioned by ``partition_column``, in one pass."""
        with self.writing(name) as path:
            write_partitioned(
                exact_names.restore_exact_names(df), partition_column, path
            )

    def write_tables(self, **tables: DataFrame) -> list[DataFrame]:
        """Write several independent Parquet tables concurrently."""
        return run_concurrently(
            self.spark,
            *(partial(self.write_table, name, df) for name, df in tables.items()),
        )

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Write a DataFrame as CSV files and return the output path."""
        with self.writing(name) as path:
            write_csv(exact_names.restore_exact_names(df), path)
        return self.path_of(name)

    def has(self, name: str) -> bool:
        """Return whether the named output exists."""
        return name in files.list_names(self.spark, self.path)

    def read_table(self, name: str) -> DataFrame:
        """Read a previously written Parquet table."""
        try:
            return self.spark.read.parquet(self.path_of(name))
        except AnalysisException as error:
            if error.getCondition() != "COLUMN_ALREADY_EXISTS":
                raise
            return exact_names.read_with_working_names(
                self.spark, lambda spark: spark.read.parquet(self.path_of(name))
            )

    @contextmanager
    def publishing(self) -> Iterator[OutputFolder]:
        """Yield a folder for a new version of related outputs, committed atomically if the block succeeds."""
        version_path = f"versions/{uuid.uuid4().hex}"
        commit_log_dir = self.path_of(_PUBLISHED)
        yield self.subfolder(version_path)
        latest = files.find_latest_sequence_number(self.spark, commit_log_dir)
        files.publish_json(
            self.spark,
            commit_log_dir,
            files.sequence_file_name(0 if latest is None else latest + 1),
            version_path,
        )

    def published(self) -> OutputFolder:
        """Return the latest committed version, or this folder if it has none (e.g. it is itself a version)."""
        commit_log_dir = self.path_of(_PUBLISHED)
        if (
            latest := files.find_latest_sequence_number(self.spark, commit_log_dir)
        ) is None:
            return self
        return self.subfolder(
            files.read_json(
                self.spark, files.join(commit_log_dir, files.sequence_file_name(latest))
            )
        )
