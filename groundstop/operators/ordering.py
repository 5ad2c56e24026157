"""Ranks and running totals that scale to groups of any size.

A window function shuffles an entire group to one task. To avoid that, rows are sorted globally and split into
blocks of bounded size. Each block is summed independently and offset by the total of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundstop.runtime import checkpoint

# A block holds at most 2 ** BLOCK_BITS rows.
BLOCK_BITS = 17

SortOrder = Sequence[Column | str]


def with_running_totals(
    df: DataFrame, groups: Sequence[str], order: SortOrder, sum_columns: Sequence[str]
) -> DataFrame:
    """Add an inclusive ``running_<column>`` sum and the group's ``total_<column>`` for each of ``sum_columns``.

    Ties in ``order`` are broken arbitrarily. Aggregate tied rows first if there can be many.
    """
    # The sort samples its range boundaries, so checkpoint the positions to keep them stable across both reads.
    sorted_df = checkpoint(
        df.orderBy(*groups, *order).withColumn(
            "_position", F.monotonically_increasing_id()
        )
    )
    sorted_df = sorted_df.withColumn("_block", F.shiftright("_position", BLOCK_BITS))

    block_window = Window.partitionBy(*groups).orderBy("_block")
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets_df = (
        sorted_df.groupBy(*groups, "_block")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .select(
            *groups,
            "_block",
            *(F.sum(name).over(preceding_blocks).alias(name) for name in sum_columns),
            *(
                F.sum(name).over(all_blocks).alias(f"total_{name}")
                for name in sum_columns
            ),
        )
    )

    # Each offset row has a null position, so it sorts first in its block. This avoids a join.
    running_window = (
        Window.partitionBy(*groups, "_block")
        .orderBy(F.asc_nulls_first("_position"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": F.sum(name).over(running_window) for name in sum_columns
    }
    group_totals = {
        f"total_{name}": F.first(f"total_{name}").over(running_window)
        for name in sum_columns
    }
    return (
        sorted_df.unionByName(block_offsets_df, allowMissingColumns=True)
        .withColumns({**running_totals, **group_totals})
        .where(F.col("_position").isNotNull())
        .drop("_position", "_block")
    )


def rank_rows(
    df: DataFrame, groups: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Add a 1-based row number within each group, as a bigint column."""
    numbered_df = with_running_totals(
        df.withColumn("rows", F.lit(1)), groups, order, ["rows"]
    )
    return numbered_df.withColumnRenamed("running_rows", name).drop(
        "rows", "total_rows"
    )


def top_rows(
    df: DataFrame, order: SortOrder, limit: int, name: str = "sort_rank"
) -> DataFrame:
    """Return the top ``limit`` rows with their rank. Each task emits at most ``limit`` rows."""
    top_df = df.orderBy(*order).limit(limit)
    return top_df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_rows_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: SortOrder,
    limit: int,
    name: str = "sort_rank",
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their rank.

    Spark also applies a small rank limit before the shuffle, so a large group is never sent to one task in full.
    """
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn(name, rank).where(F.col(name) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order`` values. Nulls sort lowest."""
    return _deduplicate_by_key(df, keys, order, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order`` values. Nulls sort lowest."""
    return _deduplicate_by_key(df, keys, order, F.max_by)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func
) -> DataFrame:
    non_key_columns = [name for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*non_key_columns), F.struct(*order)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*").select(*df.columns)
