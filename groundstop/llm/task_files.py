"""Read and write whole files from Spark tasks, on any filesystem that PyArrow can resolve from a URI."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BUFFER_BYTES = 1 << 20


def list_files(spark: SparkSession, directory: str, pattern: str = "*") -> DataFrame:
    """Return ``path, size`` for the files in a directory that match a glob pattern, without reading their contents."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(str(directory))
    )
    return files.select("path", F.col("length").alias("size"))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads. The path must include a URI scheme."""
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


@contextmanager
def publishing(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a failed task leaves no partial file at ``path``."""
    file_system, fs_path = _resolve_filesystem(path)
    directory = posixpath.dirname(fs_path)
    temp_path = posixpath.join(directory, f"_draft-{uuid.uuid4().hex}")
    file_system.create_dir(directory)
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe="/:@"))
