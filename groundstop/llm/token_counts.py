"""Find document boundaries in flat token files, which contain only token ids with a separator after each document.

Files of any size are scanned in blocks, and each block reports its separator positions. A prefix scan over one
summary row per block then gives each block the number of preceding documents and the start of its first document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundstop.llm.batches import map_partition_rows
from groundstop.llm.task_files import open_file
from groundstop.runtime import stage, choose_task_count

BLOCK_TOKENS = 1 << 22

_BLOCKS_PER_TASK = (1, 32)


def compute_document_lengths(
    token_files: DataFrame,
    separator: int,
    id_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``path, doc_no, start, n_tokens, terminated`` for each document in the files listed by ``path, size``.

    ``id_type`` is the NumPy dtype of the ids. ``doc_no`` is zero-based within each file, and ``start`` is a token
    offset. ``n_tokens`` excludes the separator, so consecutive separators produce an empty document. Ids after a
    file's last separator form a document with ``terminated`` set to false. An empty file has no documents, and a file
    truncated mid-id raises an error. The file list is deduplicated; rows with nulls and extra columns are ignored.
    """
    id_bytes = np.dtype(id_type).itemsize
    files_df = token_files.select("path", "size").dropna().where("size > 0").distinct()
    block_offsets = F.sequence(
        F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(block_tokens * id_bytes)
    )
    blocks_df = stage(
        files_df.select("path", "size", F.explode(block_offsets).alias("offset"))
    )

    def scan_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for path, size, offset in rows:
            read_size = min(block_tokens * id_bytes, size - offset)
            with open_file(path) as file:
                data = file.read_at(read_size, offset)
            if size % id_bytes or len(data) < read_size:
                raise ValueError(
                    f"{path} does not hold {size} bytes of whole {id_bytes}-byte ids"
                )
            ids = np.frombuffer(data, id_type)
            doc_ends = np.flatnonzero(ids == separator) + offset // id_bytes
            if offset + read_size == size and ids[-1] != separator:
                doc_ends = np.append(doc_ends, size // id_bytes)
            if len(doc_ends):
                yield path, offset, size // id_bytes, len(doc_ends), int(
                    doc_ends[-1]
                ), doc_ends

    num_tasks = choose_task_count(
        token_files.sparkSession, blocks_df.count(), _BLOCKS_PER_TASK
    )
    schema = "path string, offset bigint, file_tokens bigint, documents bigint, last_end bigint, ends array<bigint>"
    scanned_df = stage(
        map_partition_rows(
            blocks_df.repartitionByRange(num_tasks, "path", "offset"),
            scan_blocks,
            schema,
        )
    )

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_df = scanned_df.select(
        "path",
        "offset",
        F.coalesce(F.sum("documents").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    joined_df = scanned_df.join(prefix_df, ["path", "offset"]).withColumn(
        "previous", F.slice(F.concat(F.array("end_before"), "ends"), 1, F.size("ends"))
    )
    doc_bounds = F.posexplode(F.arrays_zip("previous", "ends")).alias("place", "edge")
    return joined_df.select(
        "path", "file_tokens", "documents_before", doc_bounds
    ).select(
        "path",
        (F.col("documents_before") + F.col("place")).alias("doc_no"),
        (F.col("edge.previous") + 1).alias("start"),
        (F.col("edge.ends") - F.col("edge.previous") - 1).alias("n_tokens"),
        (F.col("edge.ends") < F.col("file_tokens")).alias("terminated"),
    )
