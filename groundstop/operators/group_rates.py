"""Target encoding: use the historical label rate of each row's group as a feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.operators.distributions import deterministic_sum
from groundstop.operators.lookup import LookupTable

UNSEEN_GROUP_COUNT = 1


def label_rates(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Compute the label's mean (``rate``) and ``count`` per group, excluding rows with a null key."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.avg(label).alias("rate"), F.count(label).alias("count"))
    )


class GroupRates:
    """Target encoder that keeps its :func:`label_rates` in a DataFrame, so it scales to any number of groups."""

    def __init__(self, rates: DataFrame):
        self._lookup = LookupTable(rates, rates.drop("rate", "count").columns)
        self.table = self._lookup.table
        mean_rate = F.try_divide(deterministic_sum(F.col("rate")), F.count("rate"))
        self.unseen_rate = self.table.agg(mean_rate).collect()[0][0]

    @classmethod
    def fit(cls, df: DataFrame, keys: Sequence[str], label: str) -> GroupRates:
        """Fit the label rate of each group in ``df``."""
        return cls(label_rates(df, keys, label))

    def attach(self, df: DataFrame, rate_column: str, count_column: str) -> DataFrame:
        """Add each row's group rate and count.

        Unseen and null keys default to a count of 1 and the mean of the group rates. The mean is
        unweighted because a new group is more likely to resemble a typical group than the largest one.
        """
        joined_df = self._lookup.attach(
            df, columns={"rate": rate_column, "count": count_column}
        )
        return joined_df.withColumns(
            {
                rate_column: F.coalesce(rate_column, F.lit(self.unseen_rate)),
                count_column: F.coalesce(count_column, F.lit(UNSEEN_GROUP_COUNT)),
            }
        )
