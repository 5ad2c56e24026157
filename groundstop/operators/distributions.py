"""Exact statistics, histograms and density curves for numeric values, computed from a frequency table.

Spark's exact ``percentile`` collects every distinct value of a column in one task. Working from the
frequency table keeps each step distributed regardless of the column's cardinality.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.operators.lookup import LookupTable
from groundstop.operators.ordering import with_running_totals

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
STATISTICS = ("mean_value", "std_value", "min_value", *QUARTILES, "max_value")

GRID_POINTS = 200
GRID_MARGIN_BANDWIDTHS = 3
MIN_DENSITY = 1e-12
# Beyond this many bandwidths a Gaussian is below 1e-31 of its peak, which is negligible in a double-precision sum.
_KERNEL_CUTOFF_BANDWIDTHS = 12


class Distribution:
    """The distribution of a numeric value within each group.

    ``frequencies`` contains the group columns, ``number`` and ``frequency``. A value may appear in several
    rows. Histograms and density curves scan the table twice, so materialise it first when using them.
    """

    def __init__(
        self, frequencies: DataFrame, groups: Sequence[str] = ("column_name",)
    ):
        self.frequencies = frequencies.where(F.col("number").isNotNull())
        self.groups = list(groups)

    @cached_property
    def statistics(self) -> DataFrame:
        """Per-group ``value_count``, mean, sample standard deviation, min, max and interpolated quartiles."""
        number = F.col("number")
        frequency = F.col("frequency")
        weighted_df = self.frequencies.select(
            *self.groups, number, frequency, (number * frequency).alias("mass")
        )
        cumulative_df = with_running_totals(
            weighted_df, self.groups, ["number"], ["frequency", "mass"]
        )

        count = F.sum(frequency)
        is_constant = F.min(number) == F.max(number)
        deviation = number - F.col("total_mass") / F.col("total_frequency")
        sum_squares = F.when(is_constant, 0.0).otherwise(
            F.sum(frequency * deviation * deviation)
        )
        return cumulative_df.groupBy(*self.groups).agg(
            count.alias("value_count"),
            F.when(is_constant, F.min(number))
            .otherwise(deterministic_sum(F.col("mass")) / count)
            .alias("mean_value"),
            F.sqrt(F.try_divide(sum_squares, count - 1)).alias("std_value"),
            F.min(number).alias("min_value"),
            *(
                _quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max(number).alias("max_value"),
        )

    def histogram(self, counts: Sequence[str] = ("frequency",)) -> DataFrame:
        """Sum the ``counts`` columns in equal-width bins described by ``bin_no, bin_total, lower_edge, upper_edge``.

        The number of bins is the larger of Sturges' rule and the Freedman-Diaconis rule. The last bin
        includes its upper edge, and empty bins are omitted.
        """
        min_value = F.col("min_value")
        count = F.col("value_count")
        value_range = F.col("max_value") - min_value
        iqr = F.col("p75") - F.col("p25")
        # The bit length of n - 1 equals ceil(log2(n)) and avoids floating-point error at powers of two.
        sturges = F.length(F.bin(count - 1)) + 1
        freedman_diaconis = F.ceil(F.try_divide(value_range * F.cbrt(count), 2 * iqr))
        bin_no = F.col("bin_no")
        bin_total = F.col("bin_total")
        unclamped_bin = F.floor(
            F.try_divide((F.col("number") - min_value) * bin_total, value_range)
        )
        return (
            self._stored_statistics.attach(self.frequencies)
            .withColumn(
                "bin_total",
                F.when(
                    value_range > 0, F.greatest(sturges, freedman_diaconis)
                ).otherwise(1),
            )
            .withColumn("bin_no", F.least(unclamped_bin, bin_total - 1))
            .groupBy(
                *self.groups,
                bin_no,
                bin_total,
                (min_value + bin_no * value_range / bin_total).alias("lower_edge"),
                (min_value + (bin_no + 1) * value_range / bin_total).alias(
                    "upper_edge"
                ),
            )
            .agg(*(F.sum(name).alias(name) for name in counts))
        )

    def density(self) -> DataFrame:
        """Return a Gaussian kernel density estimate with Scott's bandwidth as ``point_no, position, density``.

        Groups with zero variance are omitted.
        """
        last_index = GRID_POINTS - 1
        bandwidth, start, step, point_no = map(
            F.col, ("bandwidth", "start", "step", "point_no")
        )
        position = start + point_no * step

        def with_grid_params(df: DataFrame) -> DataFrame:
            margin = GRID_MARGIN_BANDWIDTHS * bandwidth
            return (
                df.where(F.col("std_value") > 0)
                .withColumn(
                    "bandwidth", F.col("std_value") * F.pow("value_count", -1 / 5)
                )
                .withColumn("start", F.col("min_value") - margin)
                .withColumn("step", (F.col("max_value") + margin - start) / last_index)
            )

        def explode_grid_indices(lower: Column, upper: Column) -> Column:
            clamped = F.greatest(lower, F.lit(0)).cast("int"), F.least(
                upper, F.lit(last_index)
            ).cast("int")
            return F.explode(F.sequence(*clamped))

        offset = F.col("number") - start
        kernel_radius = _KERNEL_CUTOFF_BANDWIDTHS * bandwidth
        scaled_distance = (position - F.col("number")) / bandwidth
        peak = F.col("frequency") / (
            F.col("value_count") * bandwidth * math.sqrt(2 * math.pi)
        )
        contributions_df = (
            with_grid_params(self._stored_statistics.attach(self.frequencies))
            .withColumn(
                "point_no",
                explode_grid_indices(
                    F.floor((offset - kernel_radius) / step),
                    F.ceil((offset + kernel_radius) / step),
                ),
            )
            .withColumn(
                "height", peak * F.exp(-0.5 * scaled_distance * scaled_distance)
            )
        )
        zero_grid_df = (
            with_grid_params(self._stored_statistics.table)
            .withColumn("point_no", explode_grid_indices(F.lit(0), F.lit(last_index)))
            .withColumn("height", F.lit(0.0))
        )
        total_density = F.sum("height")
        return (
            contributions_df.unionByName(zero_grid_df, allowMissingColumns=True)
            .groupBy(*self.groups, point_no)
            .agg(
                F.first(position).alias("position"),
                F.when(total_density >= MIN_DENSITY, total_density)
                .otherwise(0.0)
                .alias("density"),
            )
        )

    @cached_property
    def _stored_statistics(self) -> LookupTable:
        return LookupTable(self.statistics, self.groups)


def deterministic_sum(value: Column) -> Column:
    """Return a sum aggregate that does not depend on task completion order.

    The sum is exact to 18 decimal places. Values too large or too small for that are summed as doubles.
    """
    fits_decimal = F.sum(F.abs(value)).between(1e-3, 1e19)
    return F.when(
        fits_decimal, F.try_sum(value.try_cast("decimal(38, 18)")).cast("double")
    ).otherwise(F.sum(value))


def _quantile(probability: float) -> Column:
    """Return an aggregate that linearly interpolates between the values around position ``probability * (n - 1)``."""
    position = probability * (F.col("total_frequency") - 1)
    lower, upper = (
        F.min(F.when(F.col("running_frequency") > round_fn(position), F.col("number")))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + F.first(position % 1) * (upper - lower)
