"""Silhouette scores, which measure how much closer a row is to its own group than to the nearest other group.

A row scores ``(b - a) / max(a, b)``, where ``a`` is its mean distance to the other rows in its group and
``b`` is its smallest mean distance to another group's rows. The score is 0 for singleton groups or when both
distances are 0, and undefined with fewer than two groups. No function here requires a self-join.
"""

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from patronlens.functions.draws import HASH_RANGE, salted_hash
from patronlens.functions.sql_text import INFINITY, number_array
from patronlens.functions.values import number_at
from patronlens.functions.vectors import argmin, squared_distances
from patronlens.operators.batch_sums import sum_over_batches
from patronlens.operators.moments import GroupStats, compute_group_stats
from patronlens.runtime.small_tables import collect_bounded, create_local_dataframe

Shapes = Mapping[int, GroupStats]
# Points sampled from a group and their weights (the number of rows each point represents).
Landmarks = tuple[np.ndarray, np.ndarray]

_LANDMARKS_PER_GROUP = 800
_DISTANCES_PER_BLOCK = 2**16


def row_silhouettes(
    df: DataFrame,
    features: Sequence[str],
    group_col: str,
    group_stats: Shapes | None = None,
) -> DataFrame:
    """Add each row's exact ``silhouette`` (squared Euclidean distance) and ``neighbor``, the nearest other group.

    The mean squared distance to a group's rows equals the squared distance to its centroid plus its spread.
    """
    group_stats = group_stats or compute_group_stats(df, features, group_col)
    if len(group_stats) < 2:
        return df.selectExpr(
            "*", "bigint(NULL) AS neighbor", "double(NULL) AS silhouette"
        )

    distances = squared_distances(
        features,
        [s.mean for s in group_stats.values()],
        [s.spread for s in group_stats.values()],
    )
    masked_distances_sql = f"concat(slice(_to_groups, 1, _own), array({INFINITY}), slice(_to_groups, _own + 2, {len(group_stats)}))"
    distances_df = _with_group_index(df, group_col, group_stats).withColumn(
        "_to_groups", distances
    )
    masked_df = distances_df.withColumn("_to_rivals", expr(masked_distances_sql))

    # Exclude the row's zero distance to itself from the intra-group mean.
    a = try_divide(
        expr("_to_groups[_own]"),
        number_at("_own", (1 - 1 / s.size for s in group_stats.values())),
    )
    b = array_min("_to_rivals")
    score = coalesce(try_divide(b - a, greatest(a, b)), lit(0.0))
    scored_df = masked_df.withColumns(
        {"neighbor": argmin(col("_to_rivals"), group_stats), "silhouette": score}
    )
    return scored_df.drop("_own", "_to_groups", "_to_rivals")


def silhouette(
    df: DataFrame,
    features: Sequence[str],
    cluster_col: str,
    group_stats: Shapes | None = None,
) -> float | None:
    """Compute the exact mean silhouette (squared Euclidean distance). Passing ``group_stats`` saves one of two scans."""
    return (
        row_silhouettes(df, features, cluster_col, group_stats)
        .agg(avg("silhouette"))
        .first()[0]
    )


def estimate_euclidean_silhouettes(
    df: DataFrame,
    features: Sequence[str],
    group_col: str,
    key: str,
    n_landmarks: int = _LANDMARKS_PER_GROUP,
) -> DataFrame:
    """Return each group's ``n_rows`` and estimated mean ``silhouette`` using Euclidean distance.

    Unsquared distances cannot be derived from centroids. Instead, every row is scored against about
    ``n_landmarks`` weighted sample points per group, so the cost is linear in the row count.
    Groups with at most ``n_landmarks`` rows are used in full, without approximation. Scans ``df`` four times.
    """
    group_stats = compute_group_stats(df, features, group_col)
    mean_scores = [None] * len(group_stats)
    if len(group_stats) > 1:
        indexed_df = _with_group_index(df, group_col, group_stats)
        stats_list = list(group_stats.values())
        score_sums = _sum_silhouette_scores(
            indexed_df,
            features,
            stats_list,
            _sample_landmarks(indexed_df, features, key, stats_list, n_landmarks),
        )
        mean_scores = [
            total / stats.size
            for total, stats in zip(score_sums, stats_list, strict=True)
        ]
    report_rows = [
        (group_id, group_stats[group_id].size, score)
        for group_id, score in zip(group_stats, mean_scores, strict=True)
    ]
    schema = "group bigint, n_rows bigint, silhouette double"
    return create_local_dataframe(
        df.sparkSession, report_rows, schema
    ).withColumnRenamed("group", group_col)


def _with_group_index(
    df: DataFrame, group_col: str, group_ids: Iterable[int]
) -> DataFrame:
    """Add ``_own``, the 0-based index of the row's group in ``group_ids``."""
    return df.withColumn(
        "_own",
        array_position(expr(number_array(group_ids)), col(group_col)).cast("int") - 1,
    )


def _sample_landmarks(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    group_stats: Sequence[GroupStats],
    n_landmarks: int,
) -> list[Landmarks]:
    """Sample weighted landmark points from each group.

    Half of the sampling probability is proportional to the distance from the group's centroid, so the
    sample captures the few outliers that dominate the mean distance.
    """
    radii_df = df.withColumn(
        "_radius",
        sqrt(squared_distances(features, [s.mean for s in group_stats])[col("_own")]),
    )
    radius_sums = [
        total for _, total in sorted(radii_df.groupBy("_own").sum("_radius").collect())
    ]

    group_size = number_at("_own", (stats.size for stats in group_stats))
    sampling_prob = (
        coalesce(try_divide("_radius", number_at("_own", radius_sums)), 1 / group_size)
        + 1 / group_size
    ) / 2
    inclusion_prob = when(
        group_size > n_landmarks, least(n_landmarks * sampling_prob, lit(1.0))
    ).otherwise(1.0)
    sampled_df = radii_df.withColumn("_chance", inclusion_prob).filter(
        salted_hash(key, "landmark") < col("_chance") * HASH_RANGE
    )
    landmarks_df = sampled_df.select("_own", "_chance", "_radius", *features)
    sample = np.array(
        collect_bounded(landmarks_df, "landmarks", 4 * n_landmarks * len(group_stats)),
        dtype=float,
    )
    return [
        _calibrate_weights(sample[sample[:, 0] == i, 1:], stats, radius_sums[i])
        for i, stats in enumerate(group_stats)
    ]


def _calibrate_weights(
    sample: np.ndarray, stats: GroupStats, radius_sum: float
) -> Landmarks:
    """Calibrate sample weights to match the group's size, centroid and mean radius.

    Each row of ``sample`` holds the inclusion probability, radius and features.
    Uses the calibration estimator of Deville and Sarndal (1992).
    """
    weights = 1 / sample[:, 0]
    radii = sample[:, 1]
    points = sample[:, 2:]
    auxiliary_vars = np.column_stack([np.ones(len(sample)), radii, points - stats.mean])
    residuals = (
        np.array([stats.size, radius_sum, *np.zeros_like(stats.mean)])
        - weights @ auxiliary_vars
    )
    # A row with inclusion probability 1 represents only itself, so its weight is not adjusted.
    adjustment_scale = np.sqrt(weights - 1)
    return (
        points,
        weights
        + adjustment_scale
        * np.linalg.lstsq(auxiliary_vars.T * adjustment_scale, residuals)[0],
    )


def _sum_silhouette_scores(
    df: DataFrame,
    features: Sequence[str],
    group_stats: Sequence[GroupStats],
    landmarks: Sequence[Landmarks],
) -> np.ndarray:
    sizes = np.array([stats.size for stats in group_stats])
    centroids = [stats.mean for stats in group_stats]

    def sum_distances(
        rows: np.ndarray, points: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        # Compute |x|^2 - 2xy + |y|^2 as a single matrix product, in blocks that fit in the CPU cache.
        left = np.column_stack([rows, (rows**2).sum(axis=1), np.ones(len(rows))])
        right = np.vstack(
            [-2 * points.T, np.ones(len(points)), (points**2).sum(axis=1)]
        )
        blocks = np.array_split(
            left, 1 + len(rows) * len(points) // _DISTANCES_PER_BLOCK
        )
        return np.concatenate(
            [np.sqrt(np.abs(block @ right)) @ weights for block in blocks]
        )

    def aggregate_batch(batch: np.ndarray) -> np.ndarray:
        group_idx = batch[:, 0].astype(int)
        rows = batch[:, 1:]
        row_idx = np.arange(len(batch))
        distance_sums = np.array(
            [
                sum_distances(rows - c, p - c, w)
                for c, (p, w) in zip(centroids, landmarks, strict=True)
            ]
        )
        a = distance_sums[group_idx, row_idx] / np.maximum(sizes[group_idx] - 1, 1)
        distance_sums[group_idx, row_idx] = np.inf
        b = (distance_sums / sizes[:, None]).min(axis=0)
        denominator = np.maximum(a, b)
        scores = np.divide(
            b - a,
            denominator,
            out=np.zeros(len(batch)),
            where=(denominator > 0) & (sizes[group_idx] > 1),
        )
        return np.bincount(group_idx, scores, minlength=len(sizes))

    return sum_over_batches(
        df, ["_own", *features], aggregate_batch, (len(group_stats),)
    )
