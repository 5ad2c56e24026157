"""Data quality checks for feature engineering output. Failed checks are reported as rows instead of raising."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.flights.airports import TIERS
from groundstop.flights.features import DEFAULT_NUM_CLUSTERS
from groundstop.flights.layout import ENDPOINTS
from groundstop.functions.columns import explode_rows
from groundstop.operators.frequencies import top_values, value_frequencies
from groundstop.operators.profile import TOP_VALUES
from groundstop.runtime import checkpoint, create_local_df

ENGINEERED_FEATURES = (
    *(endpoint.cluster for endpoint in ENDPOINTS),
    *(endpoint.importance for endpoint in ENDPOINTS),
    "distance_km",
    "airline_cancellation_rate",
    "day_of_week",
    "season",
    "is_weekend",
)


class FeatureAudit:
    """Check that a table has all engineered features and, if so, that clusters and tiers have the expected cardinality.

    Pass the frequencies from a :class:`TableProfile` of the same table to avoid an extra scan.
    """

    def __init__(self, df: DataFrame, frequencies: DataFrame | None = None):
        self.df = df
        self.is_complete = set(ENGINEERED_FEATURES) <= set(df.columns)
        if frequencies is None:
            frequencies = checkpoint(
                value_frequencies(df, ENGINEERED_FEATURES if self.is_complete else [])
            )
        self._frequencies = frequencies.where(
            F.col("column_name").isin(*ENGINEERED_FEATURES)
        )

    def verdicts(self) -> DataFrame:
        """Return one row per check: ``check_name, subject, observed, expected, passed``."""
        checks_df = create_local_df(
            self.df.sparkSession,
            [
                ("feature_present", name, int(name in self.df.columns), 1)
                for name in ENGINEERED_FEATURES
            ],
            "check_name string, subject string, observed bigint, expected bigint",
        )
        if self.is_complete:
            checks_df = checks_df.unionByName(self._range_checks())
        return checks_df.withColumn("passed", F.col("observed") == F.col("expected"))

    def top_values(self) -> DataFrame:
        """Return the five most frequent values of each feature, with their relative frequencies."""
        top_values_df = top_values(self._frequencies, TOP_VALUES)
        return top_values_df.select(
            F.col("column_name").alias("feature"),
            "sort_rank",
            F.col("number").alias("value_number"),
            F.col("text").alias("value_text"),
            F.col("share").alias("value_share"),
        )

    def _range_checks(self) -> DataFrame:
        expectations = [
            *(
                ("cluster_count", endpoint.cluster, DEFAULT_NUM_CLUSTERS)
                for endpoint in ENDPOINTS
            ),
            *(
                ("tier_count", endpoint.importance, len(TIERS))
                for endpoint in ENDPOINTS
            ),
        ]
        valid_values_df = self._frequencies.where(
            F.col("text").isNull() | F.col("text").isin(*TIERS)
        )
        counts_df = valid_values_df.agg(
            *(
                F.count_if(F.col("column_name") == name).alias(name)
                for _, name, _ in expectations
            )
        )
        check_rows = (
            {
                "check_name": check_name,
                "subject": name,
                "observed": F.col(name),
                "expected": expected,
            }
            for check_name, name, expected in expectations
        )
        return counts_df.select(explode_rows(*check_rows))
