"""Divisive (top-down) hierarchical clustering that bisects every group with k-means."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from patronlens.functions.vectors import dot_product
from patronlens.operators.clustering import bisecting_kmeans
from patronlens.operators.moments import compute_group_stats
from patronlens.runtime.execution import get_fit_parallelism, map_concurrently
from patronlens.runtime.small_tables import create_local_dataframe


def build_cluster_hierarchy(
    df: DataFrame, features: Sequence[str], depth: int = 3, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with ``level_1`` to ``level_<depth>`` added, and each group's size and center per level.

    The children of group g are 2g and 2g + 1. A group of identical rows has only the child 2g. A single fit
    with ``2 ** depth`` clusters is not equivalent: it splits other branches deeper when a group is indivisible.
    """
    assigned_df = df.withColumn("level_0", lit(0))
    summary_rows = []
    group_stats = compute_group_stats(assigned_df, features, "level_0")
    for level in range(1, depth + 1):
        divisible_groups = [
            group for group, stats in group_stats.items() if stats.spread > 0
        ]
        assigned_df = _split_groups(
            assigned_df, features, level, divisible_groups, seed
        )
        group_stats = compute_group_stats(assigned_df, features, f"level_{level}")
        summary_rows += [
            (level, group, stats.size, name, coordinate)
            for group, stats in group_stats.items()
            for name, coordinate in zip(features, stats.mean, strict=True)
        ]
    schema = "level int, group int, n_rows bigint, feature string, center double"
    return assigned_df.drop("level_0"), create_local_dataframe(
        df.sparkSession, summary_rows, schema
    )


def _split_groups(
    df: DataFrame, features: Sequence[str], level: int, groups: Sequence[int], seed: int
) -> DataFrame:
    """Add the ``level_<level>`` column by bisecting the given groups of the parent level."""
    parent_col = f"level_{level - 1}"
    n_parents = 2 ** (level - 1)

    def bisect_group(group: int) -> list[np.ndarray]:
        return list(
            bisecting_kmeans(
                df.filter(col(parent_col) == group), features, 2, seed
            ).centers.points.values()
        )

    child_ids = [lit(2 * group) for group in range(n_parents)]
    child_centers = map_concurrently(
        df.sparkSession, bisect_group, groups, get_fit_parallelism(df)
    )
    for group, (left, right) in zip(groups, child_centers, strict=True):
        # Projecting onto the line between the two centers finds the nearer one with a single dot product.
        threshold = float((right - left) @ (right + left) / 2)
        child_ids[group] += (dot_product(features, right - left) > threshold).cast(
            "int"
        )
    return df.withColumn(f"level_{level}", array(*child_ids)[col(parent_col)])
