"""K-means clustering on ``latitude`` and ``longitude``, using Euclidean distance on raw degrees."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.functions.draws import DEFAULT_SEED
from groundstop.runtime import checkpoint, collect_bounded, create_local_df

COORDINATES = ("latitude", "longitude")
# The centres are serialised with every task, so their number is capped.
MAX_CENTERS = 100_000
POINTS_PER_TASK = 1_000_000
_MAX_FIT_ITERATIONS = 1000
# Convergence threshold: smaller shifts come from floating-point rounding in the sum, not from reassigned points.
_ROUNDING_TOLERANCE_DEGREES = 1e-11


class Center(NamedTuple):
    """A cluster centre and the number of points assigned to it in the last fit."""

    center_id: int
    latitude: float
    longitude: float
    point_count: int = 0

    @property
    def position(self) -> tuple[float, float]:
        """The ``(latitude, longitude)`` pair."""
        return self.latitude, self.longitude


@dataclass(frozen=True)
class ClusterModel:
    """A k-means model with its cluster centres in ascending id order."""

    centers: tuple[Center, ...]

    @classmethod
    def fit(
        cls, points: DataFrame, clusters: int, seed: int = DEFAULT_SEED
    ) -> ClusterModel:
        """Fit non-empty clusters, or one per distinct position if there are too few positions.

        Ids start at 0 and increase from south to north. Points with a null coordinate are dropped.
        """
        points, distinct_count = _partition_deterministically(points)
        if distinct_count <= clusters:
            center_rows = points.groupBy(*COORDINATES).count().collect()
        else:
            model = cls._numbered(_library_kmeans(points, clusters, seed))._settled(
                points, _MAX_FIT_ITERATIONS
            )
            while not all(center.point_count for center in model.centers):
                model = model._reseeded(points)._settled(points, _MAX_FIT_ITERATIONS)
            center_rows = [
                (*center.position, center.point_count) for center in model.centers
            ]
        return cls._numbered(center_rows)

    @classmethod
    def from_table(cls, table: DataFrame) -> ClusterModel:
        """Load a model from a table of ``center_id, latitude, longitude``."""
        rows = collect_bounded(
            table.select("center_id", *COORDINATES), MAX_CENTERS, "cluster centres"
        )
        return cls(tuple(sorted(Center(*row) for row in rows)))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per centre."""
        schema = (
            "center_id bigint, latitude double, longitude double, point_count bigint"
        )
        return create_local_df(spark, self.centers, schema)

    def refit(self, points: DataFrame, round_limit: int = 100) -> ClusterModel:
        """Refit on new points, warm-starting from these centres and keeping their ids. Empty clusters do not move."""
        return self._settled(_partition_deterministically(points)[0], round_limit)

    def nearest_id(self, latitude: Column, longitude: Column) -> Column:
        """Return the id of the nearest centre, or null if a coordinate is null. Ties resolve to the lowest id."""
        return self._nearest(latitude, longitude)["center_id"]

    def _nearest(self, latitude: Column, longitude: Column) -> Column:
        def to_distance_struct(center: Column) -> Column:
            delta_lat = latitude - center["latitude"]
            delta_lon = longitude - center["longitude"]
            squared_distance = delta_lat * delta_lat + delta_lon * delta_lon
            return F.struct(
                squared_distance.alias("squared_distance"),
                center["center_id"].alias("center_id"),
            )

        # Build a single SQL literal, because a Column per coordinate would need hundreds of JVM calls.
        centers_sql = ", ".join(
            f"({center.center_id}L, {center.latitude!r}D, {center.longitude!r}D)"
            for center in self.centers
        )
        centers = F.expr(f"array({centers_sql})").cast(
            "array<struct<center_id bigint, latitude double, longitude double>>"
        )
        return F.when(
            (latitude + longitude).isNotNull(),
            F.array_min(F.transform(centers, to_distance_struct)),
        )

    @classmethod
    def _numbered(cls, positions: Iterable[tuple]) -> ClusterModel:
        return cls(
            tuple(
                Center(center_id, *position)
                for center_id, position in enumerate(sorted(positions))
            )
        )

    def _settled(self, points: DataFrame, round_limit: int) -> ClusterModel:
        """Run Lloyd's algorithm from the current centres, since ``pyspark.ml`` does not accept initial centres."""
        model = self
        for _ in range(round_limit):
            previous, model = model, model._moved(points)
            shifts = (
                math.dist(old.position, new.position)
                for old, new in zip(previous.centers, model.centers)
            )
            if max(shifts, default=0) < _ROUNDING_TOLERANCE_DEGREES:
                break
        return model

    def _moved(self, points: DataFrame) -> ClusterModel:
        center_id = self.nearest_id(*map(F.col, COORDINATES))
        means = (
            points.groupBy(center_id.alias("center_id"))
            .agg(*map(F.avg, COORDINATES), F.count("*"))
            .collect()
        )
        updated_centers = {row.center_id: Center(*row) for row in means}
        return ClusterModel(
            tuple(
                updated_centers.get(old.center_id, old._replace(point_count=0))
                for old in self.centers
            )
        )

    def _reseeded(self, points: DataFrame) -> ClusterModel:
        """Reinitialise empty clusters at the points farthest from their nearest centre."""
        non_empty_centers = [
            center.position for center in self.centers if center.point_count
        ]
        squared_distance = self._nearest(*map(F.col, COORDINATES))["squared_distance"]
        farthest_points = (
            points.distinct()
            .orderBy(squared_distance.desc(), *COORDINATES)
            .take(len(self.centers) - len(non_empty_centers))
        )
        return self._numbered([*non_empty_centers, *map(tuple, farthest_points)])


def _partition_deterministically(points: DataFrame) -> tuple[DataFrame, int]:
    """Return the non-null points, deterministically partitioned and sorted, and the number of distinct positions.

    Initialisation and floating-point sums depend on partitioning and row order, so this makes the centres reproducible.
    """
    non_null_df = checkpoint(points.select(*COORDINATES).dropna())
    row_count, distinct_count = non_null_df.agg(
        F.count("*"), F.count_distinct(*COORDINATES)
    ).first()
    num_partitions = row_count // POINTS_PER_TASK + 1
    return (
        checkpoint(
            non_null_df.repartition(num_partitions, *COORDINATES).sortWithinPartitions(
                *COORDINATES
            )
        ),
        distinct_count,
    )


def _library_kmeans(
    points: DataFrame, clusters: int, seed: int
) -> list[tuple[float, ...]]:
    if clusters == 1:
        return [tuple(points.first())]
    model = KMeans(k=clusters, seed=seed, tol=0.0, maxIter=_MAX_FIT_ITERATIONS).fit(
        points.select(array_to_vector(F.array(*COORDINATES)).alias("features"))
    )
    centers = [tuple(map(float, center)) for center in model.clusterCenters()]
    # Initialisation may return fewer than k centres. Pad with duplicates, which get no points and are reseeded later.
    return centers + centers[:1] * (clusters - len(centers))
