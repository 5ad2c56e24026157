"""Policy-based null imputation: fitted once, then applied to any DataFrame as a simple projection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from groundstop.functions.columns import (
    NUMERIC,
    column,
    get_columns_by_kind,
    drop_columns,
    require_columns,
)
from groundstop.operators.distributions import Distribution
from groundstop.operators.frequencies import value_frequencies
from groundstop.runtime import create_local_df

REPORT_SCHEMA = "column_name string, action string, treatment string, fill_number double, fill_text string"


class ImputationAction(Enum):
    """The action a rule applies to its column."""

    KEEP = "keep"
    DROP = "drop"
    CONSTANT = "constant"
    MEDIAN = "median"
    MEAN = "mean"


# Maps each action that requires fitting to the :class:`Distribution` statistic used as its fill value.
LEARNED_FILL_STATISTICS = {
    ImputationAction.MEDIAN: "p50",
    ImputationAction.MEAN: "mean_value",
}


@dataclass(frozen=True)
class ImputationRule:
    """The imputation rule for one column. ``treatment`` is the rule's display name in reports."""

    column: str
    action: ImputationAction
    treatment: str
    fill: float | str | None = None


def build_rules(
    columns: Iterable[str],
    action: ImputationAction,
    treatment: str,
    fill: float | str | None = None,
) -> tuple[ImputationRule, ...]:
    """Build one rule per column, all with the same action, treatment and fill value."""
    return tuple(ImputationRule(name, action, treatment, fill) for name in columns)


def get_columns_to_fit(policy: Sequence[ImputationRule]) -> list[str]:
    """Return the columns whose fill value must be computed from the data."""
    return [rule.column for rule in policy if rule.action in LEARNED_FILL_STATISTICS]


@dataclass(frozen=True)
class Imputer:
    """A fitted imputation policy, with its fill values resolved."""

    rules: tuple[ImputationRule, ...]

    @classmethod
    def fit(cls, df: DataFrame, policy: Sequence[ImputationRule]) -> Imputer:
        """Compute the exact medians and means required by the policy, in one scan.

        An all-null column has no median or mean, so it stays null.
        """
        require_columns(df, [rule.column for rule in policy])
        return cls.from_frequencies(
            value_frequencies(df, get_columns_to_fit(policy)), policy
        )

    @classmethod
    def from_frequencies(
        cls, frequencies: DataFrame, policy: Sequence[ImputationRule]
    ) -> Imputer:
        """Fit from a precomputed frequency table of the columns returned by :func:`get_columns_to_fit`."""
        statistics = {
            row.column_name: row
            for row in Distribution(frequencies).statistics.collect()
        }

        def fit_rule(rule: ImputationRule) -> ImputationRule:
            if rule.column not in statistics:
                return rule
            return replace(
                rule, fill=statistics[rule.column][LEARNED_FILL_STATISTICS[rule.action]]
            )

        return cls(tuple(map(fit_rule, policy)))

    @classmethod
    def zeros_for(cls, df: DataFrame) -> Imputer:
        """Create an imputer that fills nulls in every numeric column of ``df`` with zero, preserving types."""
        return cls(
            build_rules(
                get_columns_by_kind(df, NUMERIC),
                ImputationAction.CONSTANT,
                "filled_0",
                0,
            )
        )

    @classmethod
    def from_report(cls, report: DataFrame) -> Imputer:
        """Load an imputer from the saved output of :meth:`report`."""

        def row_to_rule(row: Row) -> ImputationRule:
            fill = row.fill_number if row.fill_text is None else row.fill_text
            return ImputationRule(
                row.column_name, ImputationAction(row.action), row.treatment, fill
            )

        return cls(tuple(map(row_to_rule, report.collect())))

    def with_policy(self, policy: Sequence[ImputationRule]) -> Imputer:
        """Return an imputer for a different policy on the same data, reusing the fitted medians and means."""
        fills = {(rule.column, rule.action): rule.fill for rule in self.rules}
        return Imputer(
            tuple(
                (
                    replace(rule, fill=fills[rule.column, rule.action])
                    if rule.action in LEARNED_FILL_STATISTICS
                    else rule
                )
                for rule in policy
            )
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Drop columns and fill nulls according to the policy. Raises if a column to drop is missing."""
        return self.fill(
            drop_columns(
                df,
                [
                    rule.column
                    for rule in self.rules
                    if rule.action is ImputationAction.DROP
                ],
            )
        )

    def fill(self, df: DataFrame) -> DataFrame:
        """Fill nulls in the policy columns present in ``df``, without dropping any columns.

        A constant preserves the column's type. A median or mean may be fractional, so the column becomes a double.
        """
        fill_exprs = {}
        for rule in self.rules:
            if rule.fill is not None and rule.column in df.columns:
                fill_type = (
                    df.schema[rule.column].dataType
                    if rule.action is ImputationAction.CONSTANT
                    else "double"
                )
                fill_exprs[rule.column] = F.coalesce(
                    column(rule.column), F.lit(rule.fill).cast(fill_type)
                )
        return df.withColumns(fill_exprs) if fill_exprs else df

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per rule, with its column, action, treatment and fill value."""

        def rule_to_row(rule: ImputationRule) -> tuple:
            number, text = (
                (None, rule.fill) if isinstance(rule.fill, str) else (rule.fill, None)
            )
            return rule.column, rule.action.value, rule.treatment, number, text

        return create_local_df(spark, map(rule_to_row, self.rules), REPORT_SCHEMA)
