"""Jobs for splitting flights into train and test sets and handling the class imbalance of cancellations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.catalog import job
from groundstop.flights.experiment import SPLIT_COLUMN
from groundstop.flights.layout import NUMERIC_FEATURES_WITH_MILES
from groundstop.functions.draws import DEFAULT_SEED
from groundstop.operators import rebalancing
from groundstop.operators.imputation import ImputationAction, Imputer, build_rules
from groundstop.operators.neighbours import as_point, nearest_neighbours
from groundstop.operators.splitting import TEST_SHARE, train_test_split
from groundstop.plans.inputs import fit_with_saved_clusters
from groundstop.runtime import spread
from groundstop.sources.outputs import OutputFolder
from groundstop.sources.schemas import LABEL, MANDATORY_FIELDS, ROW_ID
from groundstop.sources.tables import read_table_with_stored_schema, read_table

SCHEDULE_FEATURES = ("flight_month", "flight_day", "scheduled_time", "distance")
_FLIGHT_ID_COLUMNS = {
    "id": ROW_ID,
    "base_id": "base_row_id",
    "neighbour_id": "neighbour_row_id",
}
# Interpolated values rarely repeat, so dictionary encoding is wasted on them. A stronger codec compresses the
# repeated values in the other columns more cheaply.
_NO_DICTIONARY_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


@job
def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = float(TEST_SHARE),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split flights into ``train`` and ``test`` partitions of ``sides``, with exact class proportions."""
    flights = read_table_with_stored_schema(spark, data_dir, "flights")
    split = train_test_split(flights, ROW_ID, LABEL, test_share, seed)
    OutputFolder(spark, output_dir).write_parts(
        "sides", spread(flights, ROW_ID).withColumn(SPLIT_COLUMN, split), SPLIT_COLUMN
    )
    return flights.select(ROW_ID, LABEL, split.alias(SPLIT_COLUMN))


@job
def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every flight training weights that compensate for class imbalance."""
    return rebalancing.with_class_weights(
        read_table(spark, data_dir, "flights").select(ROW_ID, LABEL), LABEL
    )


@job
def random_oversample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Balance the classes by randomly oversampling the minority class. Writes ``flights_oversampled``."""
    copy_counts = rebalancing.with_copies(
        spread(read_table_with_stored_schema(spark, data_dir, "flights"), ROW_ID),
        ROW_ID,
        LABEL,
    )
    OutputFolder(spark, output_dir).write_table(
        "flights_oversampled", rebalancing.repeat_rows(copy_counts)
    )
    return copy_counts.select(ROW_ID, LABEL, "copies")


@job
def smote_oversample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Balance the classes with SMOTE, interpolating synthetic flights between minority-class neighbours.

    Writes ``flights_balanced`` (all rows) and ``class_counts``, and returns the synthetic rows.
    """
    encoded_df, features = _encode_flights(spark, data_dir)
    synthetic_df = rebalancing.synthetic_rows(encoded_df, ROW_ID, LABEL, features)
    output = OutputFolder(spark, output_dir)
    combined_df = rebalancing.with_synthetic_rows(encoded_df, synthetic_df)
    balanced_df = output.write_table(
        "flights_balanced", combined_df, _NO_DICTIONARY_WRITE_OPTIONS
    )
    is_original = F.isnull("synthetic_no")
    counts = rebalancing.class_counts(
        LABEL, before=balanced_df.where(is_original), after=balanced_df
    )
    output.write_table("class_counts", counts)
    added_df = balanced_df.where(~is_original).select(
        *rebalancing.PROVENANCE, as_point(features).alias("features"), LABEL
    )
    return added_df.withColumnsRenamed(_FLIGHT_ID_COLUMNS)


@job
def minority_neighbours(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = SCHEDULE_FEATURES,
    neighbours: int = 5,
) -> DataFrame:
    """Find the exact nearest neighbours of each cancelled flight among the cancelled flights.

    Missing feature values are imputed with the median over all flights, or with 0 if there is no median.
    """
    flights = read_table_with_stored_schema(spark, data_dir, "flights").select(
        ROW_ID, LABEL, *features
    )
    nullable_features = [name for name in features if name not in MANDATORY_FIELDS]
    imputed_df = (
        Imputer.fit(
            flights, build_rules(nullable_features, ImputationAction.MEDIAN, "median")
        )
        .fill(flights)
        .fillna(0)
    )
    cancelled_df = imputed_df.where(F.col(LABEL) == 1)
    return nearest_neighbours(
        cancelled_df, ROW_ID, features, neighbours
    ).withColumnsRenamed(_FLIGHT_ID_COLUMNS)


@job
def approx_minority_neighbours(
    spark: SparkSession, data_dir: str, slack: float = 1.0
) -> DataFrame:
    """Find five approximate nearest neighbours of each minority-class flight, using all encoded features.

    Each neighbour's distance is at most ``1 + slack`` times that of the exact neighbour of the same rank.
    """
    encoded_df, features = _encode_flights(spark, data_dir)
    minority_df = rebalancing.complete_rows_of(
        encoded_df,
        LABEL,
        rebalancing.ClassSizes.of(encoded_df, LABEL).minority,
        features,
    )
    return nearest_neighbours(
        minority_df, ROW_ID, features, slack=slack
    ).withColumnsRenamed(_FLIGHT_ID_COLUMNS)


def _encode_flights(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    history, model = fit_with_saved_clusters(spark, data_dir)
    features_df = model.transform(history.cleaned(), history.routes)
    encoded_df = model.encode(features_df, [ROW_ID, LABEL], NUMERIC_FEATURES_WITH_MILES)
    return encoded_df, encoded_df.drop(ROW_ID, LABEL).columns
