"""One-hot encoding into named 0/1 columns, using a fixed set of levels learned at fit time."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.functions.columns import column
from groundstop.operators.frequencies import value_frequencies
from groundstop.runtime import collect_bounded, create_local_df
from groundstop.sources.exact_names import disambiguate_names, named

# One-hot encoding adds a column per level, so higher-cardinality features need a different encoding.
MAX_LEVELS = 10_000

LEVELS_SCHEMA = "feature string, level_text string, row_count bigint, indicator_name string, indicator_no int, column_name string"


def level_frequencies(
    df: DataFrame, features: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the frequency table of the features, with their values cast to strings."""
    return value_frequencies(
        df.withColumns({name: column(name).cast("string") for name in features}),
        features,
        weight,
    )


class Level(NamedTuple):
    """One category of a feature. The first is the reference level: it has no indicator and is encoded as all zeros.

    ``column_name`` is the indicator's header in files. It equals ``indicator_name`` unless another column
    already has exactly that name.
    """

    feature: str
    level_text: str
    row_count: int
    indicator_name: str | None = None
    indicator_no: int | None = None
    column_name: str | None = None

    def applies(self) -> Column:
        """Return a boolean column that is true where the feature equals this level."""
        return column(self.feature).cast("string").eqNullSafe(self.level_text)


@dataclass(frozen=True)
class OneHotEncoder:
    """Applies the same encoding to any DataFrame. Nulls and levels unseen at fit time are encoded as all zeros."""

    features: tuple[str, ...]
    levels: tuple[Level, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> OneHotEncoder:
        """Fit on each feature's distinct values, cast to strings and sorted by code point."""
        return cls.from_frequencies(
            level_frequencies(df, features), features, df.columns
        )

    @classmethod
    def from_frequencies(
        cls,
        frequencies: DataFrame,
        features: Sequence[str],
        other_columns: Collection[str] = (),
    ) -> OneHotEncoder:
        """Fit from precomputed :func:`level_frequencies`, avoiding name collisions with ``other_columns``."""
        rows = collect_bounded(frequencies, MAX_LEVELS, "levels to one-hot encode")
        levels = []
        indicator_no = 0
        used_names = set(other_columns)
        for row in sorted(
            rows, key=lambda row: (features.index(row.column_name), row.text)
        ):
            level = Level(row.column_name, row.text, row.frequency)
            if levels and levels[-1].feature == level.feature:
                indicator_no += 1
                name = unique_name = f"{level.feature}_{row.text}"
                while unique_name in used_names:
                    unique_name += "_"
                used_names.add(unique_name)
                level = level._replace(
                    indicator_name=name,
                    indicator_no=indicator_no,
                    column_name=unique_name,
                )
            levels.append(level)
        return cls(tuple(features), tuple(levels))

    @classmethod
    def from_table(cls, table: DataFrame, features: Sequence[str]) -> OneHotEncoder:
        """Load an encoder from the saved output of :meth:`to_table`."""
        if "column_name" not in table.columns:
            table = table.withColumn("column_name", F.col("indicator_name"))
        rows = collect_bounded(
            table.select(*Level._fields), MAX_LEVELS, "levels to one-hot encode"
        )
        return cls(tuple(features), tuple(Level(*row) for row in rows))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the encoder to a DataFrame with one row per level."""
        return create_local_df(spark, self.levels, LEVELS_SCHEMA)

    @property
    def indicators(self) -> list[Level]:
        """The levels that have an indicator column, in column order."""
        return sorted(
            (level for level in self.levels if level.indicator_no),
            key=lambda level: level.indicator_no,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the features with their indicator columns, aliasing names that differ only in case."""
        passthrough = [name for name in df.columns if name not in self.features]
        indicators = self.indicators
        names = disambiguate_names(
            [*passthrough, *(level.column_name for level in indicators)]
        )[len(passthrough) :]
        encoded = (
            named(level.applies().cast("int"), name, level.column_name)
            for level, name in zip(indicators, names)
        )
        return df.select(*map(column, passthrough), *encoded)

    def indicator_values(self) -> Column:
        """Return an array column of each row's 0/1 indicator values."""
        return F.array(*(level.applies() for level in self.indicators)).cast(
            "array<int>"
        )

    def active_indicators(self) -> Column:
        """Return an array column with the names of the indicators set to 1 in each row."""
        names = (
            F.when(level.applies(), level.indicator_name) for level in self.indicators
        )
        return F.array_compact(F.array(*names).cast("array<string>"))
