"""Sample documents or filter them by a table of ids. Texts are not shuffled as long as that table is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.functions.draws import random_fraction
from groundstop.operators.lookup import LookupTable
from groundstop.operators.ordering import top_rows_per_group
from groundstop.runtime import collect_bounded

MAX_CLASSES = 2000


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids`` (a null-safe semi join)."""
    return _lookup(ids).matching(wrap_in_struct(docs)).select("row.*")


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids`` (a null-safe anti join)."""
    return _lookup(ids).not_matching(wrap_in_struct(docs)).select("row.*")


def sample_per_class(docs: DataFrame, label_col: str, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` rows per class, deterministically by id, and number them in ``sort_rank``.

    Rows are prefiltered by a per-class threshold during the scan, so a large class is not shuffled into a single task.
    """
    sample_key = random_fraction(F.col("doc_id"), "sample")
    class_stats = collect_bounded(
        docs.groupBy(label_col).agg(F.count("*"), F.min(sample_key)),
        MAX_CLASSES,
        f"values of {label_col}",
    )
    thresholds = (
        value
        for label, count, min_key in class_stats
        for value in (label, max((2 * sample_size + 50) / count, min_key))
    )
    candidates = (
        docs.where(
            sample_key <= F.create_map(*map(F.lit, thresholds))[F.col(label_col)]
        )
        if class_stats
        else docs
    )
    return top_rows_per_group(
        candidates, [label_col], [sample_key, F.xxhash64(*docs.columns)], sample_size
    )


def wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, row``, nesting all columns in ``row`` to avoid name collisions with temporary columns."""
    return docs.select("doc_id", F.struct("*").alias("row"))


def _lookup(ids: DataFrame) -> LookupTable:
    return LookupTable(ids.select("doc_id"), ["doc_id"], match_nulls=True)
