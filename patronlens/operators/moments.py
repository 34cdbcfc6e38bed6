"""Per-group means and covariance matrices. Group keys must be integers and features must be non-null."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, var_pop

from patronlens.operators.batch_sums import Rows, sum_over_batches
from patronlens.operators.rows import unpivot_columns
from patronlens.runtime.small_tables import MAX_MODEL_ROWS, collect_bounded

# Maps a batch of rows to a weight matrix (groups x rows) and a scalar to sum across batches.
WeightFunction = Callable[[np.ndarray], tuple[np.ndarray, float]]


@dataclass(frozen=True)
class GroupStats:
    """A group's row count, its mean, and its rows' mean squared distance from that mean."""

    size: int
    mean: np.ndarray
    spread: float


@dataclass(frozen=True)
class Moments:
    """Each group's total weight, weighted mean, and covariance normalized by the total weight."""

    sizes: np.ndarray
    means: np.ndarray
    covariances: np.ndarray


def compute_group_stats(
    df: DataFrame, features: Sequence[str], group_col: str
) -> dict[int, GroupStats]:
    """Compute ``GroupStats`` for every group in one pass, in ascending key order."""
    feature_stats = (
        unpivot_columns(df, features, [group_col])
        .groupBy(group_col, "slot")
        .agg(
            count("*").alias("size"),
            # Floating-point error could make the mean of a constant feature differ from its value.
            expr(
                "if(var_pop(value) = 0, double(min(value)), avg(double(value)))"
            ).alias("mean"),
            var_pop("value").alias("variance"),
        )
    )
    rows = sorted(
        collect_bounded(
            feature_stats,
            f"means of groups in {group_col}",
            MAX_MODEL_ROWS * len(features),
        )
    )
    group_stats = {}
    for key, group_rows in groupby(rows, key=lambda row: row[0]):
        _, _, sizes, means, variances = zip(*group_rows, strict=True)
        group_stats[key] = GroupStats(sizes[0], np.array(means), sum(variances))
    return group_stats


def weighted_moments(
    df: Rows, cols: Sequence[str], centers: np.ndarray, weight_fn: WeightFunction
) -> tuple[Moments, float]:
    """Return each group's weighted moments and the sum of the scalars returned by ``weight_fn``.

    The leading ``cols`` are the features; any others are only used by ``weight_fn``. Rows are centered
    on ``centers``, one point near each group's mean, to avoid catastrophic cancellation.
    """
    n_groups, n_features = centers.shape
    block_shape = (n_groups, n_features + 1, n_features + 1)

    def aggregate_batch(batch: np.ndarray) -> np.ndarray:
        weights, scalar = weight_fn(batch)
        blocks = np.empty(block_shape)
        for group, center in enumerate(centers):
            # With a leading row of ones, one product gives the total weight and the first and second moments.
            augmented = np.vstack(
                [np.ones(len(batch)), (batch[:, :n_features] - center).T]
            )
            blocks[group] = (augmented * weights[group]) @ augmented.T
        return np.append(blocks, scalar)

    sums = sum_over_batches(df, cols, aggregate_batch, (int(np.prod(block_shape)) + 1,))
    blocks = sums[:-1].reshape(block_shape)
    sizes = blocks[:, 0, 0]
    averages = blocks / np.where(sizes > 0, sizes, 1)[:, None, None]
    shifts = averages[:, 0, 1:]
    products = averages[:, 1:, 1:]
    covariances = (products + products.swapaxes(1, 2)) / 2 - shifts[
        :, :, None
    ] * shifts[:, None, :]
    return Moments(sizes, centers + shifts, covariances), float(sums[-1])


def group_moments(
    df: DataFrame, features: Sequence[str], group_col: str
) -> tuple[list[int], Moments]:
    """Return the distinct values of ``group_col`` in ascending order, and the moments of each group."""
    group_stats = compute_group_stats(df, features, group_col)
    keys = np.array(list(group_stats), dtype=float)
    centers = np.array([stats.mean for stats in group_stats.values()]).reshape(
        len(group_stats), len(features)
    )
    moments, _ = weighted_moments(
        df,
        [*features, group_col],
        centers,
        lambda batch: (batch[:, -1] == keys[:, None], 0),
    )
    return list(group_stats), moments
