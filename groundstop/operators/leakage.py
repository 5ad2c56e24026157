"""Train/test split audits and label leakage detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.functions.columns import (
    NUMERIC,
    array_from_template,
    column,
    get_columns_by_kind,
    quote_identifier,
    explode_rows,
    union_all,
)
from groundstop.operators.distributions import Distribution
from groundstop.operators.frequencies import aggregate_by_value
from groundstop.runtime import checkpoint, stage

SPLIT_NAMES = ("train", "test")
MAX_RATE_GAP = 0.01


class SplitAudit:
    """Audits each experiment's split assignments (``<id>, experiment, split_name``) against a labelled DataFrame.

    Assignments are deduplicated, ids missing from ``df`` are ignored, and a row may belong to both splits. Set
    ``shared`` when several outputs use the audit, to materialize the join instead of recomputing it for each.
    """

    def __init__(
        self,
        df: DataFrame,
        split_lists: DataFrame,
        id_column: str,
        label: str,
        shared: bool = False,
    ):
        self.id_column, self.label = id_column, label
        self.numeric_features = sorted(
            set(get_columns_by_kind(df, NUMERIC)) - {id_column, label}
        )
        # Grouping by id alone leaves the assignments already partitioned on the join key.
        split = (
            F.when(F.col("split_name").isin(*SPLIT_NAMES), F.col("split_name"))
            .otherwise("")
            .alias("side")
        )
        assignments_df = split_lists.groupBy(id_column).agg(
            F.collect_set(F.struct("experiment", split)).alias("_entries")
        )
        # Use a left join to keep experiments that have no matching ids.
        joined_df = assignments_df.join(
            df.withColumn("_found", F.lit(True)), id_column, "left"
        )
        exploded_df = joined_df.withColumn(
            "experiment", F.explode(F.array_distinct("_entries.experiment"))
        )
        for name in SPLIT_NAMES:
            is_assigned = F.array_contains(
                "_entries", F.struct("experiment", F.lit(name).alias("side"))
            )
            exploded_df = exploded_df.withColumn(
                f"_in_{name}", is_assigned & F.col("_found").isNotNull()
            )
        self.rows = stage(exploded_df.drop("_entries")) if shared else exploded_df

    def findings(self, date: Column | None = None) -> DataFrame:
        """Return one row per experiment with label balance, split overlap, temporal leakage and suspect columns.

        All checks share a single aggregation, so Spark prunes any that are not selected.
        """
        date = F.lit(None).cast("date") if date is None else date
        is_positive = F.col(self.label) == 1
        stats_df = self.rows.groupBy("experiment").agg(
            *(
                F.count_if(_split_count_column(split)).alias(f"{split}_rows")
                for split in SPLIT_NAMES
            ),
            *(
                F.count_if(_split_count_column(split) & is_positive).alias(
                    f"{split}_positives"
                )
                for split in SPLIT_NAMES
            ),
            F.count_if(
                _split_count_column("train") & _split_count_column("test")
            ).alias("overlap_count"),
            F.max(F.when(_split_count_column("train"), date)).alias("last_train_date"),
            F.min(F.when(_split_count_column("test"), date)).alias("first_test_date"),
            self._constants_equal_to_label().alias("suspect_columns"),
        )
        rates = {
            f"{split}_rate": F.try_divide(
                F.col(f"{split}_positives"), F.col(f"{split}_rows")
            )
            for split in SPLIT_NAMES
        }
        rate_gap = F.abs(rates["train_rate"] - rates["test_rate"])
        return stats_df.withColumns(
            {
                **rates,
                "rate_gap": rate_gap,
                "balanced": F.coalesce(rate_gap <= MAX_RATE_GAP, F.lit(False)),
                "temporal_leak": F.coalesce(
                    F.col("last_train_date") > F.col("first_test_date"), F.lit(False)
                ),
            }
        )

    def compare(self, feature: str) -> TrainTestFrequencies:
        """Return the train and test distributions of a numeric column for each experiment."""
        return TrainTestFrequencies(
            self.rows.where(_split_count_column("train") | _split_count_column("test"))
            .groupBy("experiment", column(feature).cast("double").alias("number"))
            .agg(
                *(
                    F.count_if(_split_count_column(split)).alias(f"{split}_count")
                    for split in SPLIT_NAMES
                )
            )
        )

    def _constants_equal_to_label(self) -> Column:
        """Aggregate the names of numeric columns that are constant in the train split and equal its first row's label."""
        is_constant = "min(if(_in_train, {}, NULL)) = max(if(_in_train, {}, NULL))"
        first_equals_label = f"min_by({{}} = {quote_identifier(self.label)}, if(_in_train, {quote_identifier(self.id_column)}, NULL))"
        suspect_flags = array_from_template(
            self.numeric_features, f"{is_constant} AND {first_equals_label}"
        ).cast("array<boolean>")
        names = F.lit(self.numeric_features).cast("array<string>")
        return F.array_compact(
            F.zip_with(
                suspect_flags, names, lambda is_suspect, name: F.when(is_suspect, name)
            )
        )


class TrainTestFrequencies:
    """Value counts of one column in the train and test splits of each experiment."""

    def __init__(self, counts: DataFrame):
        self._counts = checkpoint(counts)

    def histograms(self) -> DataFrame:
        """Return each split's counts and shares, using the same bins for both splits."""
        count_columns = [f"{split}_count" for split in SPLIT_NAMES]
        combined_df = self._counts.withColumn(
            "frequency", F.col("train_count") + F.col("test_count")
        )
        totals_df = self._counts.groupBy("experiment").agg(
            *(F.sum(f"{split}_count").alias(split) for split in SPLIT_NAMES)
        )
        shares = (
            F.try_divide(F.col(f"{split}_count"), F.col(split)).alias(f"{split}_share")
            for split in SPLIT_NAMES
        )
        bins_df = Distribution(combined_df, ["experiment"]).histogram(count_columns)
        return bins_df.join(totals_df, "experiment").select(
            *bins_df.drop("bin_total").columns, *shares
        )

    def densities(self) -> DataFrame:
        """Return a density curve for each split whose values are not constant."""
        split_rows = explode_rows(
            *(
                {"split_name": split, "frequency": F.col(f"{split}_count")}
                for split in SPLIT_NAMES
            )
        )
        frequencies = self._counts.select("experiment", "number", split_rows).where(
            F.col("frequency") > 0
        )
        return Distribution(frequencies, ["experiment", "split_name"]).density()


def find_non_constant_columns(df: DataFrame) -> list[str]:
    """Return the numeric columns with more than one distinct non-null value, using a single scan."""
    names = get_columns_by_kind(df, NUMERIC)
    non_constant_flags = df.agg(
        array_from_template(names, "min({}) <> max({})")
    ).first()[0]
    return [
        name
        for name, is_non_constant in zip(names, non_constant_flags)
        if is_non_constant
    ]


def measure_label_leakage(df: DataFrame, label: str) -> DataFrame:
    """For each non-label column, count the errors of a majority-class predictor that uses only that column.

    Errors are reported for three predictors: one using the column's value, one using only whether it is null,
    and a baseline that ignores the column.
    """
    names = [name for name in df.columns if name != label]
    class_counts = [
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
    ]
    groups_df = union_all(
        counts_df.withColumn("missing", F.isnull("value")).drop("value")
        for counts_df in aggregate_by_value(df, names, class_counts, with_nulls=True)
    )

    def count_errors(condition: Column) -> Column:
        return F.least(
            *(
                F.sum(F.when(condition, F.col(name)).otherwise(0))
                for name in ("positives", "negatives")
            )
        )

    errors_df = groups_df.groupBy("column_name").agg(
        F.count("*").alias("group_count"),
        F.sum(F.least("positives", "negatives")).alias("value_errors"),
        (count_errors(F.col("missing")) + count_errors(~F.col("missing"))).alias(
            "missing_errors"
        ),
        count_errors(F.lit(True)).alias("baseline_errors"),
    )
    return errors_df.withColumn(
        "perfect_predictor",
        (F.col("value_errors") == 0) & (F.col("baseline_errors") > 0),
    )


def _split_count_column(split: str) -> Column:
    return F.col(f"_in_{split}")
