"""Exact isotonic regression per group: a non-decreasing mapping from scores to observed positive rates.

The pool adjacent violators algorithm (PAVA) gives the same fit regardless of merge order. Scores are therefore sorted
globally and pooled within each partition, and only a group's few remaining pools are merged in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundstop.operators.lookup import LookupTable

# Number of score buckets. Each row is joined only to the linear segments that overlap its bucket.
_NUM_CELLS = 1024


def fit_isotonic(outcomes: DataFrame, group: str) -> DataFrame:
    """Fit a least-squares isotonic regression and return its knots as ``<group>, score, calibrated_score``."""

    def pool_violators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pools = []
        for batch in batches:
            for group_key, low, high, positives, count in zip(
                *(values.to_pylist() for values in batch.columns)
            ):
                while (
                    pools
                    and pools[-1][0] == group_key
                    and pools[-1][3] * count >= positives * pools[-1][4]
                ):
                    _, low, _, prev_positives, prev_count = pools.pop()
                    positives = positives + prev_positives
                    count = count + prev_count
                pools.append((group_key, low, high, positives, count))
        if pools:
            yield pa.record_batch(
                [list(values) for values in zip(*pools)], schema=batch.schema
            )

    aggregates = F.sum("positives").alias("positives"), F.sum(
        F.col("positives") + F.col("negatives")
    ).alias("rows")
    counts_df = outcomes.groupBy(group, "score").agg(*aggregates)
    initial_df = counts_df.select(
        group,
        F.col("score").alias("low"),
        F.col("score").alias("high"),
        "positives",
        "rows",
    )
    partial_df = initial_df.orderBy(group, "low").mapInArrow(
        pool_violators, initial_df.schema
    )
    pools_df = (
        partial_df.repartition(group)
        .sortWithinPartitions(group, "low")
        .mapInArrow(pool_violators, initial_df.schema)
    )
    endpoints = F.explode(F.array_distinct(F.array("low", "high"))).alias("score")
    return pools_df.select(
        group, endpoints, (F.col("positives") / F.col("rows")).alias("calibrated_score")
    )


def calibrate(scored_df: DataFrame, knots: DataFrame, group: str) -> DataFrame:
    """Add ``calibrated_score`` for scores in [0, 1] by interpolating linearly between knots.

    Scores outside the knot range are clamped to the nearest knot. Groups without knots get null.
    """
    score = F.col("score")
    value = F.col("calibrated_score")
    window = Window.partitionBy(group).orderBy("score")
    segments_df = knots.select(
        group,
        F.when(F.lag(score).over(window).isNull(), 0.0)
        .otherwise(score)
        .alias("applies_from"),
        score.alias("left"),
        F.lead(score).over(window).alias("right"),
        value.alias("value"),
        (F.lead(value).over(window) - value).alias("rise"),
    )
    buckets = F.explode(
        F.sequence(_cell(F.col("applies_from")), _cell(F.coalesce("right", F.lit(1.0))))
    )
    segment_list = F.sort_array(
        F.collect_list(F.struct(*segments_df.columns[1:])), asc=False
    ).alias("_pieces")
    lookup = LookupTable(
        segments_df.withColumn("_cell", buckets)
        .groupBy(group, "_cell")
        .agg(segment_list),
        [group, "_cell"],
    )

    joined_df = lookup.attach(scored_df.withColumn("_cell", _cell(score)))
    joined_df = joined_df.withColumn(
        "_piece",
        F.get(F.filter("_pieces", lambda segment: segment["applies_from"] <= score), 0),
    )
    left, right, start, rise = (
        F.col("_piece")[name] for name in ("left", "right", "value", "rise")
    )
    increment = F.coalesce(
        rise * (F.greatest(score - left, F.lit(0.0)) / (right - left)), F.lit(0.0)
    )
    return joined_df.withColumn("calibrated_score", start + increment).drop(
        "_cell", "_pieces", "_piece"
    )


def _cell(score: Column) -> Column:
    return F.floor(score * _NUM_CELLS)
