"""Bisecting k-means tree construction using distributed sums.

The root is node 1, and the children of node n are 2n and 2n + 1. MLlib's estimator is avoided because it
caches several objects per row, keeps iterating after convergence, and perturbs a centroid in proportion
to its norm, which has no effect on standardized data centered at the origin.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

from patronlens.operators.batch_sums import PackedRows, sum_over_batches

ROOT = 1

_MAX_ROUNDS = 20

# A point and a normal vector. Rows on the positive side of the hyperplane go to the right child.
_Hyperplane = tuple[np.ndarray, np.ndarray]


class _Node(NamedTuple):
    size: int
    mean: np.ndarray


def build_bisecting_tree(rows: PackedRows, k: int, seed: int) -> dict[int, np.ndarray]:
    """Build a tree with ``k`` leaves (fewer if no more can be split) and return the centroid of every node.

    Nodes on the same level share scans. If splitting all of them would exceed ``k`` leaves, only the largest are split.
    Each split starts as a random hyperplane through the node's centroid and is refined for up to 20 iterations.
    """
    if k < 2:
        raise ValueError(f"Bisecting needs a k of at least 2, not {k}")
    planes, frontier = {}, [ROOT]
    node_stats = _compute_node_stats(rows, planes)
    if not node_stats or not np.isfinite(node_stats[ROOT].mean).all():
        raise ValueError("Bisecting needs rows, and finite features in all of them")
    centroids = {ROOT: node_stats[ROOT].mean}

    while frontier and len(planes) < k - 1:
        nodes_to_split = sorted(
            sorted(frontier, key=lambda node: -node_stats[node].size)[
                : k - 1 - len(planes)
            ]
        )
        random_values = np.fromiter(
            _java_random_doubles(seed),
            float,
            (len(planes) + len(nodes_to_split)) * len(rows.cols),
        )
        normals = random_values.reshape(-1, len(rows.cols))[len(planes) :]
        new_planes = {
            node: (centroids[node], normal)
            for node, normal in zip(nodes_to_split, normals, strict=True)
        }
        for _ in range(_MAX_ROUNDS):
            new_stats = _compute_node_stats(rows, planes | new_planes)
            if unsplittable := [
                node
                for node in nodes_to_split
                if not new_stats.keys() >= {2 * node, 2 * node + 1}
            ]:
                break
            prev_planes, new_planes = new_planes, {
                node: _bisecting_hyperplane(
                    new_stats[2 * node], new_stats[2 * node + 1]
                )
                for node in nodes_to_split
            }
            if all(
                np.array_equal(prev_planes[node], new_planes[node])
                for node in nodes_to_split
            ):
                break
        if unsplittable:
            frontier = [node for node in frontier if node not in unsplittable]
        else:
            planes, node_stats, frontier = (
                planes | new_planes,
                new_stats,
                [2 * node + side for node in nodes_to_split for side in (0, 1)],
            )
            centroids |= {node: node_stats[node].mean for node in frontier}
    return centroids


def _compute_node_stats(
    rows: PackedRows, planes: Mapping[int, _Hyperplane]
) -> dict[int, _Node]:
    """Compute the size and mean of each non-empty node in one pass. ``planes`` must list parents first."""
    nodes = [ROOT, *(2 * node + side for node in planes for side in (0, 1))]

    def aggregate_batch(batch: np.ndarray) -> np.ndarray:
        masks = {ROOT: np.ones(len(batch), bool)}
        for node, (point, normal) in planes.items():
            is_right = (batch - point) @ normal > 0
            masks[2 * node], masks[2 * node + 1] = (
                masks[node] & ~is_right,
                masks[node] & is_right,
            )
        membership = np.array([masks[node] for node in nodes], float)
        return np.column_stack([membership.sum(axis=1), membership @ batch])

    sums = sum_over_batches(
        rows, rows.cols, aggregate_batch, (len(nodes), 1 + len(rows.cols))
    )
    return {
        node: _Node(int(row[0]), row[1:] / row[0])
        for node, row in zip(nodes, sums, strict=True)
        if row[0]
    }


def _bisecting_hyperplane(left: _Node, right: _Node) -> _Hyperplane:
    return (left.mean + right.mean) / 2, right.mean - left.mean


def _java_random_doubles(seed: int) -> Iterator[float]:
    """Yield the same doubles as ``java.util.Random``, so a seed initializes a split as it does in MLlib."""
    multiplier = 0x5DEECE66D
    state = seed ^ multiplier
    while True:
        high = (state * multiplier + 11) % 2**48
        state = (high * multiplier + 11) % 2**48
        yield ((high >> 22 << 27) + (state >> 21)) / 2**53
