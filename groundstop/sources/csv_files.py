"""Lossless CSV reading and writing for passing tables between jobs.

Files are standard RFC 4180 in UTF-8. Null is an empty field and an empty string is ``""``. Large tables are
gzipped, because uncompressed CSV is over ten times the size of its Parquet source.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groundstop.runtime import get_partition_count
from groundstop.sources.exact_names import disambiguate_names, read_with_working_names

# Gzipped files and files with multiline fields are not splittable, so cap the file size to keep read tasks short.
ROWS_PER_FILE = 1_000_000

# Twice as fast as the default compression level, with files about 5% larger.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder of CSV files with headers, gzipped if it exceeds ``ROWS_PER_FILE`` rows."""
    compression_options = _GZIP_OPTIONS if df.count() > ROWS_PER_FILE else {}
    df.write.options(
        **_CSV_OPTIONS, **compression_options, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by :func:`write_csv`, failing on any header or value that does not match the schema.

    Large files are split across tasks unless a field contains a line break.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    # Single-column tables need multiLine mode, because line-by-line parsing would skip blank values.
    split_files = len(struct_type) > 1 and _should_split_files(spark, path)
    options = dict(
        mode="FAILFAST",
        enforceSchema=False,
        columnPruning=False,
        multiLine=not split_files,
    )

    def read(session: SparkSession) -> DataFrame:
        return (
            _build_csv_reader(session).schema(struct_type).options(**options).csv(path)
        )

    return (
        read(spark)
        if disambiguate_names(struct_type.names) == struct_type.names
        else read_with_working_names(spark, read)
    )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the exact column names from the header, for CSV files with a data-dependent schema."""
    return list(_build_csv_reader(spark).option("header", False).csv(path).first())


def _should_split_files(spark: SparkSession, path: str) -> bool:
    """Return whether the files are large enough to span several partitions each and have no quoted line breaks."""
    lines = spark.read.text(path, lineSep=_CSV_OPTIONS["lineSep"])
    if get_partition_count(lines) <= 2 * len(lines.inputFiles()):
        return False
    return lines.where(F.regexp_count("value", F.lit('"')) % 2 == 1).count() == 0


def _build_csv_reader(spark: SparkSession) -> DataFrameReader:
    # Spark always reads an empty field as null, as well as any string equal to ``nullValue``.
    # A random sentinel that appears in no file preserves empty strings and the literal NA.
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
