"""Pairwise Pearson correlations between all numeric columns of a table, computed in a single scan."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundstop.functions.columns import NUMERIC, column, get_columns_by_kind
from groundstop.runtime import create_local_df

_MOMENTS = (
    "n",
    "mean_x",
    "mean_y",
    "sxx",
    "syy",
    "sxy",
    "min_x",
    "min_y",
    "max_x",
    "max_y",
)


def correlations(df: DataFrame) -> DataFrame:
    """Return ``column_a, column_b, pair_count, correlation`` for each ordered pair, using rows where both are non-null.

    The coefficient is null if either column is constant on those rows. ``pyspark.ml.stat.Correlation`` is
    unsuitable because it requires rows with no missing values.
    """
    numeric_cols = get_columns_by_kind(df, NUMERIC)
    pairs_df = create_local_df(
        df.sparkSession,
        [
            (left, right, min(a, b), max(a, b))
            for a, left in enumerate(numeric_cols)
            for b, right in enumerate(numeric_cols)
        ],
        "column_a string, column_b string, a int, b int",
    )
    numeric_df = df.select(
        *(
            column(name).cast("double").alias(f"number_{index}")
            for index, name in enumerate(numeric_cols)
        )
    )
    r = F.col("r")
    is_diagonal_or_out_of_range = (F.col("a") == F.col("b")) | (F.abs(r) > 1)
    return pairs_df.join(
        _compute_upper_triangle(numeric_df), ["a", "b"], "left"
    ).select(
        "column_a",
        "column_b",
        F.coalesce("pair_count", F.lit(0)).alias("pair_count"),
        F.when(is_diagonal_or_out_of_range, F.signum(r))
        .otherwise(r)
        .alias("correlation"),
    )


def _compute_upper_triangle(numeric_df: DataFrame) -> DataFrame:
    """Compute ``pair_count`` and ``r`` for column indices ``a <= b`` by merging the per-partition moments."""
    n = F.col("n")
    pair_window = Window.partitionBy("a", "b")
    moments_df = _compute_partition_moments(numeric_df)
    for axis in "xy":
        mean = F.col(f"mean_{axis}")
        moments_df = moments_df.withColumn(
            f"off_{axis}",
            mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window),
        )
    sxx, syy, sxy = (
        F.expr(f"sum(s{u}{v} + n * off_{u} * off_{v})") for u, v in ("xx", "yy", "xy")
    )
    # Rounding can give a constant column a tiny non-zero variance, so compare its min and max instead.
    both_vary = (F.min("min_x") < F.max("max_x")) & (F.min("min_y") < F.max("max_y"))
    denominator = F.when(both_vary, F.sqrt(sxx) * F.sqrt(syy))
    pair_count = F.sum(n.cast("bigint")).alias("pair_count")
    return moments_df.groupBy("a", "b").agg(
        pair_count, F.try_divide(sxy, denominator).alias("r")
    )


def _compute_partition_moments(numeric_df: DataFrame) -> DataFrame:
    """Return ``a, b`` and the mean-centred ``_MOMENTS`` per column pair and partition, using pairwise-complete rows.

    Columns with the same null mask in a batch are multiplied as one matrix, so rows are never exploded into pairs. In
    every matrix, entry ``[a, b]`` describes column a over the rows where column b is also non-null.
    """
    num_cols = len(numeric_df.columns)
    output_cols = ["a", "b", *_MOMENTS]
    schema = ", ".join(
        f"{name} {'double' if name in _MOMENTS else 'bigint'}" for name in output_cols
    )

    def compute_batch_moments(batch: pa.RecordBatch) -> np.ndarray:
        values = np.array(
            [array.to_numpy(zero_copy_only=False) for array in batch.columns]
        )
        cols_by_mask = {}
        valid_masks = [
            array.is_valid().to_numpy(zero_copy_only=False) for array in batch.columns
        ]
        for col_index, mask in enumerate(valid_masks):
            cols_by_mask.setdefault(mask.tobytes(), []).append(col_index)
        n, mean, sum_squares, sum_products, mins, maxs = moments = np.zeros(
            (6, num_cols, num_cols)
        )
        mins[:], maxs[:] = np.nan, -np.inf
        for left, right in combinations_with_replacement(cols_by_mask.values(), 2):
            if not len(
                valid_rows := np.flatnonzero(
                    valid_masks[left[0]] & valid_masks[right[0]]
                )
            ):
                continue
            centred = []
            for cols, other_cols in [(left, right), (right, left)][
                : 1 + (left != right)
            ]:
                index = np.ix_(cols, other_cols)
                block = values[cols].take(valid_rows, axis=1)
                n[index], mins[index], maxs[index] = (
                    len(valid_rows),
                    block.min(1, keepdims=True),
                    block.max(1, keepdims=True),
                )
                mean[index] = block_mean = block.mean(1, keepdims=True)
                centred.append(block - block_mean)
                sum_squares[index] = np.square(centred[-1]).sum(1, keepdims=True)
            cross_products = np.einsum("ar,br->ab", centred[0], centred[-1])
            sum_products[np.ix_(left, right)], sum_products[np.ix_(right, left)] = (
                cross_products,
                cross_products.T,
            )
        return moments

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n, mean, sum_squares, sum_products = np.zeros((4, num_cols, num_cols))
        mins = np.full((num_cols, num_cols), np.nan)
        maxs = np.full((num_cols, num_cols), -np.inf)
        with np.errstate(invalid="ignore", over="ignore"):
            for (
                batch_n,
                batch_mean,
                batch_squares,
                batch_products,
                batch_mins,
                batch_maxs,
            ) in map(compute_batch_moments, batches):
                delta, weight = batch_mean - mean, batch_n / np.maximum(n + batch_n, 1)
                sum_squares += batch_squares + n * weight * delta * delta
                sum_products += batch_products + n * weight * delta * delta.T
                n, mean = n + batch_n, mean + weight * delta
                mins, maxs = np.fmin(mins, batch_mins), np.maximum(maxs, batch_maxs)
        a, b = np.nonzero(np.triu(n))
        matrices = (
            n,
            mean,
            mean.T,
            sum_squares,
            sum_squares.T,
            sum_products,
            mins,
            mins.T,
            maxs,
            maxs.T,
        )
        yield pa.record_batch(
            [a, b, *(matrix[a, b] for matrix in matrices)], output_cols
        )

    return (
        numeric_df.mapInArrow(aggregate_partition, schema)
        if num_cols
        else create_local_df(numeric_df.sparkSession, [], schema)
    )
