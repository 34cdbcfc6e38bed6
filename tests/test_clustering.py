"""Tests for clustering and silhouette scores on synthetic clusters and degenerate data."""

from itertools import product

import numpy as np
import pytest
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.evaluation import ClusteringEvaluator

from patronlens.operators.centers import Centers, refine_centers
from patronlens.operators.clustering import ALGORITHMS, bisecting_kmeans, run_clustering
from patronlens.operators.features import assemble_features
from patronlens.operators.hierarchy import build_cluster_hierarchy
from patronlens.operators.mixture import Mixture, gaussian_mixture
from patronlens.operators.silhouette import (
    estimate_euclidean_silhouettes,
    row_silhouettes,
    silhouette,
)
from tests import brute_force
from tests.helpers import collect_sorted_rows, collect_column


@pytest.fixture
def two_blobs(table):
    corners = [
        (center + dx, center + dy)
        for center, dx, dy in product((0, 10), (-1, 1), (-1, 1))
    ]
    return table(
        "key int, x int, y int", [(key, *corner) for key, corner in enumerate(corners)]
    )


@pytest.mark.parametrize("algorithm", ALGORITHMS)
def test_clustering_recovers_two_blobs(two_blobs, algorithm):
    result = run_clustering(two_blobs, "key", algorithm, k=2)
    assert collect_sorted_rows(result.assigned, "key", "cluster") == [
        (key, key // 4) for key in range(8)
    ]
    assert [list(shape.mean) for shape in result.shapes.values()] == [[0, 0], [10, 10]]
    assert result.silhouette == pytest.approx(0.9733335424000336)


@pytest.mark.parametrize("algorithm", ALGORITHMS)
@pytest.mark.parametrize("point", [(3, 4), (0, 0)])
def test_identical_rows_form_one_cluster_with_no_silhouette(table, algorithm, point):
    result = run_clustering(
        table("key int, x int, y int", [(key, *point) for key in range(6)]),
        "key",
        algorithm,
    )
    assert (
        set(collect_column(result.assigned, "cluster")) == {0}
        and result.silhouette is None
    )


def test_clustering_rejects_empty_table(table):
    with pytest.raises(ValueError, match="no rows"):
        run_clustering(table("key int, x int", []), "key", "kmeans")


def test_mixture_recovers_non_collinear_blobs(table):
    rng = np.random.default_rng(7)
    centers = np.array([[0, 0], [0, 20], [30, 0], [40, 40]])
    points = rng.normal(np.repeat(centers, 100, axis=0), 1)
    mixture = gaussian_mixture(
        table("x double, y double", points.tolist()), ["x", "y"], k=4
    )
    assert mixture.means == pytest.approx(centers, abs=0.5)


def test_mixture_separates_high_dimensional_data_with_large_values(table):
    rng = np.random.default_rng(8)
    names = [f"x{i}" for i in range(12)]
    points = np.vstack(
        [rng.normal(0, 1000, (300, 12)), rng.normal(6000, 3000, (100, 12))]
    )
    mixture = gaussian_mixture(
        table(", ".join(f"{name} double" for name in names), points.tolist()), names
    )
    assert mixture.weights == pytest.approx([0.75, 0.25], abs=0.01)
    assert mixture.covariances[1] == pytest.approx(
        np.cov(points[300:].T, bias=True), abs=1e4
    )


def test_silhouette_matches_worked_example_with_singleton_cluster(table):
    df = table("x int, cluster int", [(0, 0), (1, 0), (4, 1), (6, 1), (20, 2)])
    scores = collect_sorted_rows(
        row_silhouettes(df, ["x"], "cluster"), "x", "neighbor", "silhouette"
    )
    assert scores[0] == (0, 1, pytest.approx(25 / 26)) and scores[-1] == (20, 1, 0)
    assert silhouette(df, ["x"], "cluster") == pytest.approx(0.690313478228618)


@pytest.mark.parametrize("n_groups", [3, 150])
def test_silhouette_matches_mllib_for_few_and_many_clusters(table, n_groups):
    rng = np.random.default_rng(9)
    points = [(*rng.normal(i % n_groups, 1, 2), i % n_groups) for i in range(600)]
    df = table("x double, y double, prediction int", points)
    expected = ClusteringEvaluator().evaluate(
        assemble_features(df, exclude=["prediction"])
    )
    assert silhouette(df, ["x", "y"], "prediction") == pytest.approx(expected)


def test_silhouette_is_numerically_stable_with_large_offset(table):
    df = table(
        "x bigint, cluster int", [(10**12 + x, x // 4) for x in (0, 1, 4, 6, 20)]
    )
    assert silhouette(df, ["x"], "cluster") == pytest.approx(0.690313478228618)


def test_silhouette_is_zero_when_all_points_are_identical(table):
    assert (
        silhouette(
            table("x double, cluster int", [(0.1, i % 2) for i in range(7)]),
            ["x"],
            "cluster",
        )
        == 0
    )


def test_euclidean_silhouette_estimates_are_accurate_on_heavy_tailed_data(table):
    rng = np.random.default_rng(10)
    labels = np.arange(6000) % 3
    points = rng.lognormal(labels[:, None], 1.2, (6000, 2))
    df = table(
        "key int, cluster int, x double, y double",
        zip(range(6000), labels, *points.T, strict=True),
    )
    exact = brute_force.silhouettes(points, labels, squared=False)
    estimates = collect_column(
        estimate_euclidean_silhouettes(df, ["x", "y"], "cluster", "key"), "silhouette"
    )
    assert estimates == pytest.approx(
        [exact[labels == label].mean() for label in range(3)], abs=0.02
    )


def test_ties_resolve_to_lowest_id_and_empty_cluster_keeps_its_center(table):
    initial_centers = Centers.from_rows(
        table("id int, x int", [(9, 0), (4, 2), (5, 100)]), "id", ["x"]
    )
    assert collect_sorted_rows(
        initial_centers.assign(table("x int", [(1,), (None,)]), "id", "distance")
    ) == [(None, None, None), (1, 4, 1)]
    centers, sizes = refine_centers(
        table("x int", [(0,), (1,), (8,), (9,)]), initial_centers
    )
    assert {segment: x for segment, [x] in centers.points.items()} == {
        4: 8.5,
        5: 100,
        9: 0.5,
    }
    assert sizes == {4: 2, 5: 0, 9: 2}


def test_hierarchy_splits_zero_centered_cluster_and_stops_at_identical_rows(table):
    assigned_df, groups_df = build_cluster_hierarchy(
        table("x int", [(-1,), (1,), (50,), (50,)]), ["x"], depth=2
    )
    assert collect_sorted_rows(assigned_df) == [
        (-1, 0, 0),
        (1, 0, 1),
        (50, 1, 2),
        (50, 1, 2),
    ]
    assert collect_sorted_rows(
        groups_df.filter("level = 1"), "group", "n_rows", "center"
    ) == [(0, 2, 0), (1, 2, 50)]


def test_mixture_applies_max_iterations_per_stage_and_warns_on_non_convergence(
    two_blobs, monkeypatch
):
    component_counts = []

    def never_converge(mixture, _):
        component_counts.append(len(mixture.ids))
        return mixture, len(component_counts)

    monkeypatch.setattr(Mixture, "update", never_converge)
    with pytest.warns(RuntimeWarning, match="did not converge in 6"):
        gaussian_mixture(two_blobs, ["x", "y"], k=4, max_iterations=6)
    assert component_counts == [2] * 6 + [3] * 6 + [4] * 6


def test_bisecting_kmeans_splits_zero_centered_data(two_blobs):
    result = run_clustering(
        two_blobs.selectExpr("key", "x - 5 AS x", "y - 5 AS y"), "key", "bisecting"
    )
    assert collect_sorted_rows(result.assigned, "key", "cluster") == [
        (key, key // 4) for key in range(8)
    ]
    assert [list(point) for point in result.model.centers.points.values()] == [
        [-5, -5],
        [5, 5],
    ]


@pytest.mark.parametrize(("k", "seed"), [(2, 1), (3, 123), (4, -7)])
def test_bisecting_kmeans_matches_mllib(table, k, seed):
    points = np.random.default_rng(11).normal(5, 1, (500, 3))
    df = assemble_features(
        table("x double, y double, z double", points.tolist()).coalesce(2)
    )
    model = bisecting_kmeans(df, ["x", "y", "z"], k, seed)
    mllib_model = BisectingKMeans(k=k, seed=seed).fit(df)
    expected = np.array(sorted(mllib_model.clusterCenters(), key=sum))
    assert np.array(list(model.centers.points.values())) == pytest.approx(expected)
    assert (
        len(
            set(
                collect_sorted_rows(
                    mllib_model.transform(model.transform(df)), "cluster", "prediction"
                )
            )
        )
        == k
    )


def test_bisecting_kmeans_splits_smaller_cluster_when_larger_has_only_identical_rows(
    table,
):
    df = table("x double", [(0.1,)] * 7 + [(50.0,), (52.0,)])
    assert collect_sorted_rows(
        bisecting_kmeans(df, ["x"], k=3).transform(df).distinct()
    ) == [(0.1, 0), (50, 1), (52, 2)]


@pytest.mark.parametrize("algorithm", ["bisecting", "mixture"])
def test_iterative_fit_scans_input_only_once(spark, two_blobs, algorithm):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    centered_df = two_blobs.selectExpr("x - 5 AS x", "y - 5 AS y").coalesce(1)
    ALGORITHMS[algorithm](
        centered_df.union(centered_df.mapInArrow(count_rows, "x int, y int")),
        ["x", "y"],
        k=2,
    )
    assert rows_read.value == 8
