"""Long-format reports (``report_section, subject, item, figure``) and a data quality report for any table."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.functions.columns import NUMERIC, TEXT, union_all
from groundstop.operators.correlation import correlations
from groundstop.operators.profile import TableProfile
from groundstop.operators.summaries import summarize_duplicates
from groundstop.runtime import checkpoint, run_concurrently

# Maps each report item for a numeric column to its source column in the profile.
NUMERIC_ITEMS = {
    "count": "value_count",
    "mean": "mean_value",
    "std": "std_value",
    "min": "min_value",
    "p25": "p25",
    "p50": "p50",
    "p75": "p75",
    "max": "max_value",
}


def build_fixed_section(
    name: str, df: DataFrame, subject: Column, items: Mapping[str, str | Column]
) -> DataFrame:
    """Build a section with fixed items by unpivoting each row of ``df`` into one report row per mapped column."""
    item_values = F.array(*items.values()).cast("array<double>")
    unpivoted_df = df.select(
        subject.alias("subject"),
        F.explode(F.map_from_arrays(F.lit(list(items)), item_values)),
    )
    return build_dynamic_section(
        name, unpivoted_df, F.col("subject"), F.col("key"), F.col("value")
    )


def build_dynamic_section(
    name: str, df: DataFrame, subject: Column, item: Column, value: Column
) -> DataFrame:
    """Build a section whose items come from the data, with one report row per row of ``df``."""
    return df.select(
        F.lit(name).alias("report_section"),
        subject.cast("string").alias("subject"),
        item.cast("string").alias("item"),
        value.cast("double").alias("figure"),
    )


class QualityReport:
    """Reports a table's size, missing values, duplicates, label distribution, summary statistics and correlations.

    Each column is read up to four times, so pass a materialized table rather than an expensive query plan. The label
    must be numeric or text. ``derived_columns`` lists columns computed from the others. They cannot distinguish two
    rows, so duplicate detection drops them before the shuffle.
    """

    def __init__(
        self,
        df: DataFrame,
        table_name: str,
        label: str | None = None,
        derived_columns: Collection[str] = (),
    ):
        self.df, self.table_name = df, table_name
        self.label = label if label in df.columns else None

        def build_profile() -> tuple[TableProfile, DataFrame]:
            profile = TableProfile(df)
            return profile, checkpoint(profile.summary)

        (self.profile, self.columns), self.duplicates, self.correlations = (
            run_concurrently(
                df.sparkSession,
                build_profile,
                lambda: checkpoint(summarize_duplicates(df.drop(*derived_columns))),
                lambda: checkpoint(correlations(df)),
            )
        )

    def lines(self) -> DataFrame:
        """Return all report sections. The ``target`` section is omitted if the table has no label column."""
        name, kind = F.col("column_name"), F.col("kind")
        basic_items = {
            "rows": "row_count",
            "columns": F.lit(len(self.df.columns)),
            "duplicates": "duplicate_count",
        }
        missing_df = self.columns.where(F.col("missing_count") > 0)
        shares_df = self.profile.text_shares().where(F.col("value_text").isNotNull())
        sections = [
            build_fixed_section(
                "basic", self.duplicates, F.lit(self.table_name), basic_items
            ),
            build_fixed_section(
                "missing",
                missing_df,
                name,
                {"count": "missing_count", "pct": "missing_pct"},
            ),
            build_fixed_section(
                "numeric", self.columns.where(kind == NUMERIC), name, NUMERIC_ITEMS
            ),
            build_fixed_section(
                "distinct",
                self.columns.where(kind == TEXT),
                name,
                {"count": "unique_count"},
            ),
            build_dynamic_section(
                "share", shares_df, name, F.col("value_text"), F.col("value_share")
            ),
            build_dynamic_section(
                "correlation",
                self.correlations,
                F.col("column_a"),
                F.col("column_b"),
                F.col("correlation"),
            ),
        ]
        if self.label:
            sections.append(self._label_shares())
        return union_all(sections)

    def charts(self) -> dict[str, DataFrame]:
        """Return histogram and density curve data for each numeric column."""
        return {
            "histograms": self.profile.numbers.histogram(),
            "density_curves": self.profile.numbers.density(),
        }

    def _label_shares(self) -> DataFrame:
        is_label = F.col("column_name") == self.label
        value = F.coalesce(
            "text",
            F.col("number").cast(self.df.schema[self.label].dataType).cast("string"),
        )
        share = (
            F.col("frequency")
            / self.columns.where(is_label).agg(F.max("value_count")).scalar()
        )
        return build_dynamic_section(
            "target",
            self.profile.frequencies.where(is_label),
            F.lit(self.label),
            value,
            share,
        )
