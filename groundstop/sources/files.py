"""Helpers for small metadata files and folder listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


def join(folder: str, *segments: str) -> str:
    """Join path segments onto ``folder``, which may be a local path or a URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = locate(spark, source), locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def publish_json(spark: SparkSession, folder: str, name: str, document: Any) -> None:
    """Atomically create a JSON file. An existing file is never overwritten."""
    fs, target_path = locate(spark, join(folder, name))
    _, temp_path = locate(spark, join(folder, f"_draft-{uuid.uuid4().hex}"))
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(document).encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{join(folder, name)} has already been published")


def sequence_file_name(number: int) -> str:
    """Return the zero-padded JSON file name for a sequence number."""
    return f"{number:010d}.json"


def find_latest_sequence_number(spark: SparkSession, folder: str) -> int | None:
    """Return the highest sequence number among JSON files numbered contiguously from 0, or None if there are none.

    Uses exponential and binary search to avoid listing a large folder.
    """

    def is_missing(number: int) -> bool:
        return not exists(spark, join(folder, sequence_file_name(number)))

    upper_bound = 0
    while not is_missing(upper_bound):
        upper_bound = 2 * upper_bound + 1
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
        if upper_bound
        else None
    )


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
