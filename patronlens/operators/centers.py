"""Cluster centers: nearest-center assignment and iterative k-means refinement."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, col, lit, nanvl, sqrt

from patronlens.functions.values import all_not_null
from patronlens.functions.vectors import argmin, squared_distances
from patronlens.operators.batch_sums import sum_over_batches
from patronlens.runtime.small_tables import collect_bounded, create_local_dataframe


@dataclass(frozen=True)
class Centers:
    """Cluster centers in feature space, keyed by segment ID in ascending order."""

    features: Sequence[str]
    points: Mapping[int, np.ndarray]

    @classmethod
    def from_rows(
        cls, df: DataFrame, id_col: str, features: Sequence[str]
    ) -> "Centers":
        """Load centers from a small DataFrame with one row per segment and one column per feature."""
        rows = sorted(collect_bounded(df.select(id_col, *features), "segment centers"))
        if not rows:
            raise ValueError("There are no segment centers")
        return cls(
            features,
            {segment: np.array(point, dtype=float) for segment, *point in rows},
        )

    def assign(
        self, df: DataFrame, id_col: str, distance_col: str | None = None
    ) -> DataFrame:
        """Add the ID of the nearest center and, optionally, the Euclidean distance to it.

        Ties resolve to the lowest ID. Both columns are null for a row with a null feature.
        """
        distances = col("_distances")
        distances_df = df.withColumn(
            "_distances", squared_distances(self.features, list(self.points.values()))
        )
        assigned_df = distances_df.withColumn(id_col, argmin(distances, self.points))
        if distance_col:
            assigned_df = assigned_df.withColumn(
                distance_col, nanvl(sqrt(array_min(distances)), lit(None))
            )
        return assigned_df.drop("_distances")

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``cluster``, the ID of the nearest center."""
        return self.assign(df, "cluster").withColumn(
            "cluster", col("cluster").cast("int")
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``cluster`` and ``feature``, with the coordinate in ``center``."""
        rows = [
            (segment, name, float(coordinate))
            for segment, point in self.points.items()
            for name, coordinate in zip(self.features, point, strict=True)
        ]
        return create_local_dataframe(
            spark, rows, "cluster int, feature string, center double"
        )


def sum_by_nearest_center(
    df: DataFrame, centers: Centers, weight_col: str | None = None
) -> dict[int, tuple[float, np.ndarray]]:
    """Return the total weight and weighted feature sums of the rows nearest to each center.

    Weights default to 1 unless ``weight_col`` is given. Rows with a null feature are ignored. The centers
    change on every iteration, so they are kept out of the query plan to avoid recompiling it each time.
    """
    points = np.array(list(centers.points.values()))
    n_centers, n_features = points.shape

    def aggregate_batch(batch: np.ndarray) -> np.ndarray:
        rows = batch[:, :n_features]
        weights = batch[:, -1] if weight_col else 1.0
        nearest = np.argmin(
            [np.square(rows - point).sum(axis=1) for point in points], axis=0
        )
        assignment_weights = (nearest == np.arange(n_centers)[:, None]) * weights
        return np.column_stack(
            [assignment_weights.sum(axis=1), assignment_weights @ rows]
        )

    cols = [*centers.features, weight_col] if weight_col else centers.features
    sums = sum_over_batches(
        df.filter(all_not_null(centers.features)),
        cols,
        aggregate_batch,
        (n_centers, 1 + n_features),
    )
    return {
        segment: (totals[0], totals[1:])
        for segment, totals in zip(centers.points, sums, strict=True)
    }


def refine_centers(
    df: DataFrame, initial: Centers, max_iterations: int = 20
) -> tuple[Centers, dict[int, int]]:
    """Run k-means from the ``initial`` centers until convergence or ``max_iterations``.

    MLlib's estimator does not accept initial centers. Empty clusters keep their center. Also returns the
    row count per center from the last iteration. Every iteration scans ``df``, so it should be cached.
    """
    centers, totals = initial, {}
    for _ in range(max_iterations):
        totals = sum_by_nearest_center(df, centers)
        means = {
            segment: feature_sums / count
            for segment, (count, feature_sums) in totals.items()
            if count
        }
        if all(
            np.array_equal(mean, centers.points[segment])
            for segment, mean in means.items()
        ):
            break
        centers = Centers(initial.features, {**centers.points, **means})
    return centers, {segment: int(count) for segment, (count, _) in totals.items()}
