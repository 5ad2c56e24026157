"""Execution utilities: checkpointing and staging, task sizing, concurrent actions and bounded collects."""

from __future__ import annotations

import math
import operator
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from groundstop.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maximum number of task results collected directly by the driver. Above this, executors aggregate them first.
_MAX_PARTIAL_SUMS = 128

_scratch_lock = threading.Lock()
# Staging paths created by this process. Cleanup never deletes any other path.
_staged_paths: set[str] = set()
_staged_path_by_dataset: WeakKeyDictionary[DataFrame | RDD, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``. On one machine the warehouse can stand in."""
    if configured_path := spark.conf.get(SHARED_FOLDER_SETTING, None):
        return files.qualify_path(spark, configured_path)
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return files.qualify_path(
        spark, files.join(spark.conf.get("spark.sql.warehouse.dir"), "groundstop")
    )


def get_scratch_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint and staging folder, under ``scratch`` in the shared folder."""
    sc = spark.sparkContext
    scratch_root = files.join(get_shared_folder(spark), "scratch")
    with _scratch_lock:
        if not (sc.getCheckpointDir() or "").startswith(scratch_root):
            sc.setCheckpointDir(scratch_root)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch folder and register it as a staging path."""
    path = files.join(get_scratch_folder(spark), f"{prefix}-{uuid.uuid4().hex}")
    _staged_paths.add(path)
    return path


def default_output_path(spark: SparkSession) -> str:
    """Return a unique path under ``outputs`` in the shared folder, unaffected by retention policies on ``scratch``."""
    return files.join(get_shared_folder(spark), "outputs", uuid.uuid4().hex)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. The checkpoint survives executor loss."""
    get_scratch_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    # AQE coalesces a small result to one partition, but the planner loses that partitioning at a checkpoint.
    # coalesce(1) restores it without moving data, so downstream aggregations and windows avoid a shuffle.
    return (
        checkpointed_df.coalesce(1)
        if get_partition_count(checkpointed_df) == 1
        else checkpointed_df
    )


def stage(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but materialize as Parquet so that reads of wide tables can prune columns."""
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    staged_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _staged_path_by_dataset[staged_df] = path
    return staged_df


def release_staged(*staged_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`stage`. They must not be read afterwards."""
    for df in staged_dfs:
        if df not in _staged_path_by_dataset:
            raise ValueError(
                "Only a table that stage() returned can be released, and only once"
            )
        _remove_staged(df.sparkSession, _staged_path_by_dataset.pop(df))


def cache_rdd(rdd: RDD) -> RDD:
    """Cache an RDD deserialized. PySpark's usual storage levels compress it, adding decompression to every pass."""
    return rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def stage_rdd(spark: SparkSession, rdd: RDD) -> RDD:
    """Cache and checkpoint an RDD for repeated passes, truncating its lineage. The data survives executor loss."""
    get_scratch_folder(spark)
    cache_rdd(rdd).checkpoint()
    rdd.count()
    _staged_path_by_dataset[rdd] = rdd.getCheckpointFile()
    return rdd


def release_rdd(spark: SparkSession, staged_rdd: RDD) -> None:
    """Unpersist an RDD from :func:`stage_rdd` and delete its checkpoint. It must not be read afterwards."""
    _remove_staged(spark, _staged_path_by_dataset.pop(staged_rdd.unpersist()))


def summed(parts: RDD, most_at_once: int = _MAX_PARTIAL_SUMS) -> Any:
    """Sum an RDD of numbers or arrays (0 if empty), limiting the fan-in per node to about ``most_at_once``."""
    depth = math.ceil(math.log(max(parts.getNumPartitions(), 2), most_at_once))
    return (
        sum(parts.collect())
        if depth == 1
        else parts.treeAggregate(0, operator.add, operator.add, depth)
    )


class PrepickledFunction:
    """A wrapper that pickles a function once for reuse across jobs. Tasks unpickle it as the original function."""

    def __init__(self, function: Callable):
        self.function = function
        self.pickled = cloudpickle.dumps(function)

    def __call__(self, *arguments: Any, **kwargs: Any) -> Any:
        return self.function(*arguments, **kwargs)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self.pickled,)


@contextmanager
def releasing_staged(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every table that any thread staged while the context was active."""
    existing_paths = set(_staged_paths)
    try:
        yield
    finally:
        for path in _staged_paths - existing_paths:
            _remove_staged(spark, path)


def _remove_staged(spark: SparkSession, path: str) -> None:
    _staged_paths.discard(path)
    fs, hadoop_path = files.locate(spark, path)
    fs.delete(hadoop_path, True)


def get_partition_count(df: DataFrame) -> int:
    """Return the number of partitions of a file scan or checkpoint, without triggering a Spark job."""
    return df.rdd.getNumPartitions()


def spread(scan_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a file scan across all cores, skipping the shuffle if it already has enough partitions."""
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df
        if get_partition_count(scan_df) >= parallelism
        else scan_df.repartition(parallelism, *keys)
    )


def choose_task_count(
    spark: SparkSession, row_count: int, rows_per_task: tuple[int, int]
) -> int:
    """Choose one task per core, adjusted to keep each task's row count within the ``rows_per_task`` range.

    Intended for steps with a high per-row cost, which Spark misses because it sizes tasks by input bytes.
    """
    min_rows, max_rows = rows_per_task
    return max(
        min(spark.sparkContext.defaultParallelism, row_count // min_rows),
        math.ceil(row_count / max_rows),
        1,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that short stages do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect small fitted state to the driver. Raise an error rather than truncate if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so that reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)
