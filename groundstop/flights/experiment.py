"""Train classifiers on encoded flights with a fixed dataset split."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.flights.cleaning import FlightCleaner
from groundstop.flights.features import DEFAULT_NUM_CLUSTERS, FeatureModel
from groundstop.flights.history import FlightHistory
from groundstop.flights.policies import FULL_POLICY
from groundstop.functions.draws import DEFAULT_SEED
from groundstop.operators import rebalancing
from groundstop.operators.boosting import BoostingSettings, Training, train_classifier
from groundstop.operators.imputation import ImputationRule
from groundstop.operators.splitting import TEST_SHARE, train_test_split
from groundstop.runtime import stage
from groundstop.sources.schemas import LABEL, ROW_ID

SPLIT_COLUMN = "split_name"
# Supported strategies for handling class imbalance.
STRATEGIES = ("none", "balanced", "combined", "random", "smote")

_WEIGHT_COLUMN = "weight"


@dataclass(frozen=True)
class ExperimentConfig:
    """The test set fraction, the seed for all random operations and the number of airport clusters."""

    test_share: float = float(TEST_SHARE)
    seed: int = DEFAULT_SEED
    clusters: int = DEFAULT_NUM_CLUSTERS

    def split(self, flights: DataFrame) -> Column:
        """Return a column that assigns each flight to ``train`` or ``test``."""
        return train_test_split(flights, ROW_ID, LABEL, self.test_share, self.seed)

    def fit_features(
        self, history: FlightHistory, policy: Sequence[ImputationRule] = FULL_POLICY
    ) -> FeatureModel:
        """Fit the feature model on historical flights."""
        return FeatureModel.fit(history, policy, self.clusters, self.seed)


DEFAULT_EXPERIMENT_CONFIG = ExperimentConfig()


@dataclass(frozen=True)
class Experiment:
    """A materialized dataset of ``row_id``, the label, ``split_name`` and numeric features."""

    rows: DataFrame
    seed: int = DEFAULT_SEED

    @classmethod
    def of(
        cls,
        encoded_df: DataFrame,
        split: Column | None = None,
        config: ExperimentConfig = DEFAULT_EXPERIMENT_CONFIG,
    ) -> Experiment:
        """Materialize encoded flights and apply the given split, or a new train/test split by default."""
        staged_df = stage(encoded_df)
        return cls(
            staged_df.withColumn(
                SPLIT_COLUMN, config.split(staged_df) if split is None else split
            ),
            config.seed,
        )

    @classmethod
    def of_history(
        cls,
        history: FlightHistory,
        feature_model: FeatureModel,
        split: Column,
        config: ExperimentConfig,
    ) -> Experiment:
        """Encode and materialize historical flights, then apply the given split."""
        features_df = feature_model.transform(
            history.cleaned(for_writing=True), history.routes
        )
        return cls.of(feature_model.encode(features_df, [ROW_ID, LABEL]), split, config)

    @property
    def features(self) -> list[str]:
        """The names of the classifier's input columns."""
        return [
            name
            for name in self.rows.columns
            if name not in (ROW_ID, LABEL, SPLIT_COLUMN)
        ]

    def side(self, split_name: str) -> DataFrame:
        """Return the rows in the named split."""
        return self.rows.where(F.col(SPLIT_COLUMN) == split_name)

    def rebalanced(self, strategy: str) -> DataFrame:
        """Rebalance the training set with one of the :data:`STRATEGIES`. Other splits are never weighted or sampled."""
        train_df = self.side("train")
        if strategy == "none":
            return train_df
        if strategy in ("balanced", "combined"):
            return rebalancing.with_class_weights(train_df, LABEL).withColumnRenamed(
                f"{strategy}_weight", _WEIGHT_COLUMN
            )
        if strategy == "random":
            return rebalancing.repeat_rows(
                rebalancing.with_copies(train_df, ROW_ID, LABEL, self.seed)
            )
        if strategy == "smote":
            synthetic_df = rebalancing.synthetic_rows(
                train_df, ROW_ID, LABEL, self.features, seed=self.seed
            )
            return rebalancing.with_synthetic_rows(train_df, stage(synthetic_df))
        raise ValueError(
            f"Unknown strategy {strategy!r}: choose from {', '.join(STRATEGIES)}"
        )

    def train(
        self,
        train_df: DataFrame,
        max_rounds: int,
        stop_on: str = "test",
        full_curve: bool = False,
    ) -> Training:
        """Train on the output of :meth:`rebalanced`, with early stopping on the ``stop_on`` split."""
        settings = BoostingSettings(round_limit=max_rounds, seed=self.seed)
        weight_col = _WEIGHT_COLUMN if _WEIGHT_COLUMN in train_df.columns else None
        return train_classifier(
            train_df,
            self.features,
            LABEL,
            settings,
            self.side(stop_on),
            weight_col,
            full_curve,
        )


def fit_on_train_split(
    flights: DataFrame,
    cleaner: FlightCleaner,
    split: Column,
    max_rounds: int,
    config: ExperimentConfig,
) -> tuple[FeatureModel, Experiment, Training]:
    """Fit the features and classifier on ``train`` only, with balanced class weights and early stopping on ``valid``."""
    feature_model = config.fit_features(
        FlightHistory.from_raw(flights.where(split == "train"), cleaner)
    )
    experiment = Experiment.of_history(
        FlightHistory.from_raw(flights, cleaner), feature_model, split, config
    )
    return (
        feature_model,
        experiment,
        experiment.train(
            experiment.rebalanced("balanced"), max_rounds, stop_on="valid"
        ),
    )
