"""Fit and evaluate k-means, bisecting k-means and Gaussian mixture models.

Every fitted model has ``transform(df)``, which adds ``cluster`` and keeps all other columns, and
``describe(spark)``, which returns its parameters as a DataFrame. Clusters are numbered from 0 by the sum
of their center's coordinates, so that cluster IDs do not depend on initialization. Fitting and scoring
scan the input several times; see ``runtime.execution.cached_for_iteration``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnan, lit, when

from patronlens.functions.vectors import squared_distances
from patronlens.operators.batch_sums import packed
from patronlens.operators.centers import Centers
from patronlens.operators.features import (
    feature_columns,
    feature_vector,
    require_numeric,
)
from patronlens.operators.mixture import Mixture, gaussian_mixture
from patronlens.operators.moments import GroupStats, compute_group_stats
from patronlens.operators.silhouette import silhouette
from patronlens.operators.splits import ROOT, build_bisecting_tree
from patronlens.runtime.workspace import materialize


@dataclass(frozen=True)
class BisectingModel:
    """A fitted bisecting k-means model. Rows are assigned by tree traversal, not always to the nearest center."""

    node_centers: Mapping[int, np.ndarray]
    cluster_of_leaf: Mapping[int, int]
    centers: Centers

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``cluster``, the cluster ID of the leaf each row reaches; null for a row with a null feature."""
        node_distances = {
            node: col("_distances")[i] for i, node in enumerate(self.node_centers)
        }

        def traverse(node: int) -> Column:
            if node in self.cluster_of_leaf:
                return lit(self.cluster_of_leaf[node])
            left, right = 2 * node, 2 * node + 1
            return when(
                node_distances[right] < node_distances[left], traverse(right)
            ).otherwise(traverse(left))

        distances = squared_distances(
            self.centers.features, list(self.node_centers.values())
        )
        cluster = when(~isnan(node_distances[ROOT]), traverse(ROOT))
        return (
            df.withColumn("_distances", distances)
            .withColumn("cluster", cluster)
            .drop("_distances")
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the centers of the leaf clusters."""
        return self.centers.describe(spark)


ClusterModel = Centers | BisectingModel | Mixture


@dataclass(frozen=True)
class ClusteringResult:
    """A fitted model, its ``cluster`` assignments, statistics per non-empty cluster and the silhouette score."""

    model: ClusterModel
    assigned: DataFrame
    shapes: Mapping[int, GroupStats]
    silhouette: float | None


def kmeans(
    df: DataFrame, features: Sequence[str], k: int = 3, seed: int = 123
) -> Centers:
    """Fit k-means in at most 20 iterations. Returns fewer than ``k`` centers given too few distinct rows."""
    # The block solver, which MLlib may select automatically, fails with fewer than k distinct rows.
    model = KMeans(k=k, seed=seed, solver="row").fit(
        df.select(feature_vector(features))
    )
    return _numbered(features, model.clusterCenters())[0]


def bisecting_kmeans(
    df: DataFrame, features: Sequence[str], k: int = 2, seed: int = 1
) -> BisectingModel:
    """Fit bisecting k-means, splitting larger clusters first until there are ``k`` or none is divisible."""
    with packed(df, features) as packed_rows:
        node_centers = build_bisecting_tree(packed_rows, k, seed)
    leaves = sorted(
        (node for node in node_centers if 2 * node not in node_centers), key=bin
    )
    centers, cluster_ids = _numbered(features, [node_centers[leaf] for leaf in leaves])
    return BisectingModel(
        node_centers, dict(zip(leaves, cluster_ids, strict=True)), centers
    )


ALGORITHMS = {
    "kmeans": kmeans,
    "bisecting": bisecting_kmeans,
    "mixture": gaussian_mixture,
}


def validate_settings(model: str, settings: Mapping[str, int]) -> None:
    """Raise ``ValueError`` if the model is unknown or a seed is given for the deterministic mixture model."""
    if model not in ALGORITHMS:
        raise ValueError(f"Unknown model {model!r}; use one of {', '.join(ALGORITHMS)}")
    if model == "mixture" and "seed" in settings:
        raise ValueError("A mixture takes no seed, as its start is not random")


def assign_clusters(
    model: ClusterModel, df: DataFrame, features: Sequence[str]
) -> ClusteringResult:
    """Assign rows to clusters and compute the cluster statistics and silhouette score."""
    assigned_df = model.transform(df)
    if isinstance(model, Mixture):
        # Mixture memberships are computed in Python; materialize them to avoid recomputing on each later pass.
        assigned_df = materialize(assigned_df)
    stats = compute_group_stats(assigned_df, features, "cluster")
    return ClusteringResult(
        model, assigned_df, stats, silhouette(assigned_df, features, "cluster", stats)
    )


def run_clustering(
    df: DataFrame, key: str, model: str, **settings: int
) -> ClusteringResult:
    """Validate the input, then fit, assign and score clusters using all non-key columns as unscaled features.

    ``model`` is ``kmeans``, ``bisecting`` or ``mixture``; ``settings`` may contain ``k`` and, for the first
    two, ``seed``.
    """
    validate_settings(model, settings)
    features = feature_columns(df, [key])
    require_numeric(df, features)
    if df.isEmpty():
        raise ValueError("There are no rows to cluster")
    return assign_clusters(ALGORITHMS[model](df, features, **settings), df, features)


def kmeans_report(
    df: DataFrame, features: Sequence[str], k: int, seed: int = 123
) -> tuple[DataFrame, float | None]:
    """Fit k-means and return its centers with each cluster's ``n_rows``, the ``cost`` and the ``silhouette``.

    The cost is the within-cluster sum of squared distances. The silhouette score is also
    returned separately for model selection.
    """
    centers = kmeans(df, features, k, seed)
    result = assign_clusters(centers, df, features)
    cost = sum(
        stats.size
        * (stats.spread + np.square(stats.mean - centers.points[cluster]).sum())
        for cluster, stats in result.shapes.items()
    )
    sizes = [
        result.shapes[cluster].size if cluster in result.shapes else 0
        for cluster in centers.points
    ]
    report_df = centers.describe(df.sparkSession).withColumns(
        {
            "n_rows": lit(sizes)[col("cluster")].cast("bigint"),
            "cost": lit(float(cost)),
            "silhouette": lit(result.silhouette).cast("double"),
        }
    )
    return report_df, result.silhouette


def _numbered(
    features: Sequence[str], points: Sequence[np.ndarray]
) -> tuple[Centers, list[int]]:
    """Return the points as centers numbered by coordinate sum, and each point's cluster ID in input order."""
    order = np.argsort(np.sum(points, axis=1), kind="stable")
    centers = Centers(features, {cluster: points[i] for cluster, i in enumerate(order)})
    return centers, np.argsort(order).tolist()
