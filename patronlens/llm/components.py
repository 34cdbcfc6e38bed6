"""Distributed connected components for graphs that are too large for one machine."""

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from patronlens.llm.frames import salted_join, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map every non-root ``node`` in the edge list to its ``root``, the smallest node in its component.

    ``links`` is an edge list with integer columns ``high`` > ``low``. Large-star and small-star steps
    alternate until neither changes an edge (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014). This takes O(log^2 n) steps and never increases the edge count. No step collects a
    node's neighbors, so high-degree nodes cannot overload a task. Each step's result is materialized.
    """
    steps = cycle((_small_star, _large_star))
    n_unchanged_steps = 0
    while n_unchanged_steps < 2:
        updated_edges = next(steps)(links.select("high", "low"))
        links = materialize(
            updated_edges.groupBy("high", "low").agg(F.max("moved").alias("moved")),
            "links",
        )
        n_unchanged_steps = (
            n_unchanged_steps + 1 if links.filter("moved").isEmpty() else 0
        )
    return links.select(col("high").alias("node"), col("low").alias("root"))


def local_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one per non-root node, pointing to the smallest node in its local component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _min_neighbors(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood, including itself."""
    joined = salted_join(
        links, _min_neighbors(links).withColumnRenamed("high", "low"), ["low"], "left"
    )
    return joined.select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its smallest neighbor."""
    moved = col("low") != col("lowest")
    high = when(moved, col("low")).otherwise(col("high"))
    joined = salted_join(links, _min_neighbors(links), ["high"])
    return joined.select(
        high.alias("high"), col("lowest").alias("low"), moved.alias("moved")
    )
