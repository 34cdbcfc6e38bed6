"""Invariant tests for fitted segmentation models. Minimum quality thresholds apply only to the sample tables."""

import numpy as np
import pytest

from patronlens.plans import feature_studies, personas, segmentation
from patronlens.plans.cleaning_sql import SIGNUP_DATES
from patronlens.schema import (
    BUYING_MEASURES,
    CAMPAIGN_FLAGS,
    CLASSIFICATION_FEATURES,
    CLUSTERING_FEATURES,
    MEASURES,
    NUMERIC_ATTRIBUTES,
)
from tests import brute_force
from tests.helpers import to_indexed_pandas, run_sql_to_pandas

FEATURES = list(CLUSTERING_FEATURES)


@pytest.fixture
def rows(data_dir):
    return run_sql_to_pandas("FROM clustering_rows", data_dir, "row_id").astype(float)


@pytest.fixture
def is_sample(data_dir, sample_dir):
    return data_dir == sample_dir


def standardize(df):
    return ((df - df.mean()) / df.std()).fillna(0)


def load_cleaned_attributes(data_dir):
    raw = run_sql_to_pandas("FROM campaign_customers", data_dir, "id")[
        list(NUMERIC_ATTRIBUTES)
    ].astype(float)
    finite = raw.where(np.isfinite(raw))
    imputed = finite.fillna(finite.mean())
    q1 = imputed.quantile(0.25)
    q3 = imputed.quantile(0.75)
    is_outlier = ((imputed < q1 - 3 * (q3 - q1)) | (imputed > q3 + 3 * (q3 - q1))) & (
        q1 < q3
    )
    return imputed[~is_outlier.any(axis=1)]


def verify_silhouette(assignments, features):
    """Assert that the reported silhouette score matches a brute-force computation over all rows, and return it."""
    assert assignments.index.equals(features.index)
    [silhouette] = assignments.silhouette.unique()
    assert silhouette == pytest.approx(
        brute_force.silhouettes(features.values, assignments.cluster.values).mean()
    )
    return silhouette


def verify_centers(report, features):
    """Validate the reported centers, cluster sizes and silhouette, and return squared row-to-center distances."""
    centers = report.center.unstack("feature")
    assert sorted(centers.columns) == sorted(features.columns)
    distances = brute_force.squared_distances(
        features.values, centers[features.columns].values
    )
    labels = distances.argmin(axis=1)
    assert (
        list(report.n_rows.groupby("cluster").max()) == list(np.bincount(labels))
        and report.n_rows.min() > 0
    )
    assert np.allclose(
        report.silhouette, brute_force.silhouettes(features.values, labels).mean()
    )
    assert brute_force.share_at_nearest_mean(features.values, labels) >= 0.95
    return distances


def log_likelihood_gain(features, components):
    baseline = brute_force.estimate_gaussian_components(
        features.values, np.ones((len(features), 1))
    )
    return (
        brute_force.mixture_responsibilities(features.values, components)[1]
        - brute_force.mixture_responsibilities(features.values, baseline)[1]
    )


@pytest.mark.parametrize(
    ("query", "k", "settled_share", "floor"),
    [
        (segmentation.kmeans_segments_job, 3, 0.97, 0.6),
        (segmentation.bisecting_two_segments_job, 2, 0.95, 0.45),
    ],
)
def test_rows_are_assigned_to_nearest_centroid(
    result, rows, is_sample, k, settled_share, floor
):
    assignments = to_indexed_pandas(result, "row_id")
    assert set(assignments.cluster) == set(range(k))
    assert (
        brute_force.share_at_nearest_mean(rows.values, assignments.cluster.values)
        >= settled_share
    )
    assert verify_silhouette(assignments, rows) >= (floor if is_sample else 0)


@pytest.mark.parametrize("query", [segmentation.bisecting_three_segments_job])
def test_bisecting_kmeans_splits_larger_cluster(result, rows, is_sample):
    assignments = to_indexed_pandas(result, "row_id")
    labels = assignments.cluster.values

    def is_unsplit_candidate(cluster):
        in_other_clusters = labels != cluster
        first_split = (rows.values, in_other_clusters)
        second_split = (rows.values[in_other_clusters], labels[in_other_clusters])
        return in_other_clusters.mean() >= 0.5 and all(
            brute_force.share_at_nearest_mean(*split) >= 0.9
            for split in (first_split, second_split)
        )

    assert set(labels) == {0, 1, 2} and any(map(is_unsplit_candidate, range(3)))
    assert verify_silhouette(assignments, rows) >= (0.3 if is_sample else 0)


@pytest.mark.parametrize("query", [segmentation.gaussian_mixture_segments_job])
def test_mixture_responsibilities_are_em_fixed_point(result, rows):
    assignments = to_indexed_pandas(result, "row_id")
    responsibilities = assignments[["probability_0", "probability_1"]].values
    components = brute_force.estimate_gaussian_components(rows.values, responsibilities)
    assert responsibilities.min() >= 0 and np.allclose(responsibilities.sum(axis=1), 1)
    assert (assignments.cluster == responsibilities.argmax(axis=1)).all()
    assert (
        abs(
            brute_force.mixture_responsibilities(rows.values, components)[0]
            - responsibilities
        ).mean()
        <= 0.02
    )
    assert log_likelihood_gain(rows, components) >= 1
    assert -1 <= verify_silhouette(assignments, rows) <= 1


@pytest.mark.parametrize("query", [segmentation.mixture_components])
def test_mixture_components_match_data_mean_and_variance(result, rows):
    report = to_indexed_pandas(result, "component", "feature_a", "feature_b")
    components = []
    for component_df in (report.loc[0], report.loc[1]):
        covariance = component_df.covariance.unstack().loc[FEATURES, FEATURES].values
        assert (covariance == covariance.T).all() and np.linalg.eigvalsh(
            covariance
        ).min() > 0
        components.append(
            (
                component_df.weight.max(),
                component_df.mean_a.groupby("feature_a").max()[FEATURES].values,
                covariance,
            )
        )

    weights, means, covariances = map(np.array, zip(*components, strict=True))
    variances = (
        weights @ (np.diagonal(covariances, axis1=1, axis2=2) + means**2)
        - (weights @ means) ** 2
    )
    assert weights.min() > 0 and weights.sum() == pytest.approx(1)
    assert weights @ means == pytest.approx(rows.mean().values)
    assert variances == pytest.approx(rows.var(ddof=0).values + 1e-6)
    assert log_likelihood_gain(rows, components) >= 1


@pytest.mark.parametrize("query", [segmentation.mixture_from_income_bands])
def test_mixture_from_income_bands_matches_reference_em(result, rows):
    measures = rows[sorted(MEASURES)].values
    components = brute_force.estimate_gaussian_components(
        measures, (rows.income.values[:, None] == np.unique(rows.income)).astype(float)
    )
    for _ in range(10):
        components = brute_force.estimate_gaussian_components(
            measures, brute_force.mixture_responsibilities(measures, components)[0]
        )

    report = to_indexed_pandas(result, "component", "measure")
    for income, (weight, mean, covariance) in zip(
        np.unique(rows.income), components, strict=True
    ):
        assert report.loc[income].weight.values == pytest.approx(weight)
        assert report.loc[income]["mean"].values == pytest.approx(mean)
        assert report.loc[income].variance.values == pytest.approx(np.diag(covariance))
    assert report.log_likelihood.values == pytest.approx(
        brute_force.mixture_responsibilities(measures, components)[1]
    )


@pytest.mark.parametrize("query", [personas.kmeans_from_personas])
def test_kmeans_from_personas_matches_reference_kmeans(result, rows, data_dir):
    initial_centers = run_sql_to_pandas("FROM personas", data_dir, "persona_id")[
        sorted(MEASURES)
    ]
    centers, sizes = brute_force.lloyd_kmeans(
        rows[initial_centers.columns].values,
        initial_centers.to_numpy(float),
        iterations=20,
    )
    report = to_indexed_pandas(result, "persona_id", "measure")
    assert report.center.unstack().values == pytest.approx(centers)
    assert report.n_rows.groupby("persona_id").max().to_dict() == dict(
        zip(initial_centers.index, sizes, strict=True)
    )


@pytest.mark.parametrize("query", [segmentation.raw_to_segments])
def test_raw_customers_are_imputed_filtered_scaled_and_clustered(
    result, data_dir, is_sample
):
    scaled = standardize(load_cleaned_attributes(data_dir))
    assignments = to_indexed_pandas(result, "id")
    assert verify_silhouette(assignments, scaled) >= (0.2 if is_sample else 0)
    assert set(assignments.cluster) == {0, 1, 2}
    assert (
        brute_force.share_at_nearest_mean(scaled.values, assignments.cluster.values)
        >= 0.95
    )


@pytest.mark.parametrize("query", [segmentation.compare_clusterings])
def test_clusterings_are_ranked_by_silhouette(result, rows, is_sample):
    ranking = to_indexed_pandas(result, "algorithm")
    assert ranking.k.to_dict() == {"bisecting": 2, "kmeans": 3, "mixture": 2}
    assert (ranking.n_rows == len(rows)).all() and ranking.smallest_cluster.between(
        1, len(rows) / ranking.k
    ).all()
    assert list(ranking.place) == list(
        ranking.silhouette.rank(ascending=False, method="first")
    )
    if is_sample:
        assert ranking.silhouette.between([0.45, 0.6, 0.15], 0.8).all()


@pytest.mark.parametrize("query", [segmentation.segment_buying_report])
def test_buying_report_counts_every_customer_once_per_measure(result, rows, is_sample):
    counts = to_indexed_pandas(
        result, "measure", "cluster", "income", "value"
    ).n_customers
    by_income = counts[BUYING_MEASURES[0]].groupby(["cluster", "income"]).sum()
    for measure in BUYING_MEASURES:
        expected = rows.groupby(["income", measure]).size()
        assert (
            counts[measure].groupby(["income", "value"]).sum().to_dict()
            == expected.to_dict()
        )
        assert counts[measure].groupby(["cluster", "income"]).sum().equals(by_income)
    if is_sample:
        sizes = by_income.unstack(fill_value=0)
        assert sizes.sum(axis=1).min() >= 0.1 * len(rows)
        assert (
            np.ptp(sizes.values @ sizes.columns.values / sizes.values.sum(axis=1))
            >= 1.3
        )


@pytest.mark.parametrize("query", [segmentation.segment_hierarchy])
def test_hierarchy_bisects_every_cluster(result, rows, is_sample):
    levels = to_indexed_pandas(result, "row_id").assign(level_0=0)
    assert levels.index.equals(rows.index)
    for level in (1, 2, 3):
        parents = levels[f"level_{level - 1}"]
        children = levels[f"level_{level}"]
        assert (children // 2 == parents).all()
        for _, members in rows.groupby(parents):
            child_labels = children[members.index].values
            assert len(set(child_labels)) == min(len(members.drop_duplicates()), 2)
            assert (
                len(members) < 100
                or brute_force.share_at_nearest_mean(members.values, child_labels)
                >= 0.9
            )
    if is_sample:
        within_cluster_sse = (
            (rows - rows.groupby(levels.level_3).transform("mean")) ** 2
        ).values.sum()
        assert within_cluster_sse <= 0.23 * ((rows - rows.mean()) ** 2).values.sum()


@pytest.mark.parametrize("query", [segmentation.choose_segment_count])
def test_selects_segment_count_with_highest_silhouette(result, rows, is_sample):
    report = to_indexed_pandas(result, "k", "cluster", "feature")
    for k in range(2, 7):
        distances = verify_centers(report.loc[k], rows)
        assert distances.shape[1] == k and np.allclose(
            report.loc[k].cost, distances.min(axis=1).sum()
        )
    silhouettes = report.silhouette.groupby("k").max()
    assert (
        report.is_best == (report.index.get_level_values("k") == silhouettes.idxmax())
    ).all()
    assert silhouettes.max() >= (0.6 if is_sample else 0)


@pytest.mark.parametrize("query", [feature_studies.ablate_campaign_flags])
def test_segments_are_fitted_with_and_without_campaign_flags(
    result, data_dir, is_sample
):
    scaled = standardize(
        run_sql_to_pandas("FROM classification_rows", data_dir)[
            list(CLASSIFICATION_FEATURES)
        ].astype(float)
    )
    report = to_indexed_pandas(result, "variant", "cluster", "feature")
    verify_centers(report.loc["with_flags"], scaled)
    verify_centers(
        report.loc["without_flags"], scaled.drop(columns=list(CAMPAIGN_FLAGS))
    )
    assert report.silhouette.min() >= (0.12 if is_sample else 0)


@pytest.mark.parametrize("query", [feature_studies.ablate_signup_date_in_segments])
def test_segments_are_fitted_with_and_without_signup_date(result, data_dir):
    days = run_sql_to_pandas(
        f"SELECT id, signup_date - DATE '1970-01-01' AS day FROM ({SIGNUP_DATES})",
        data_dir,
        "id",
    ).day
    scaled = standardize(
        load_cleaned_attributes(data_dir).assign(signup_day=days.fillna(days.mean()))
    )
    report = to_indexed_pandas(result, "variant", "cluster", "feature")
    verify_centers(report.loc["with_date"], scaled)
    verify_centers(report.loc["without_date"], scaled.drop(columns="signup_day"))


@pytest.mark.parametrize(
    "query", [feature_studies.ablate_dropped_columns_in_clusterings]
)
def test_two_cluster_models_are_fitted_with_and_without_dropped_columns(
    result, data_dir, is_sample
):
    days = run_sql_to_pandas(
        f"SELECT id, signup_date - DATE '1970-01-01' AS day FROM ({SIGNUP_DATES})",
        data_dir,
        "id",
    )
    raw = run_sql_to_pandas("FROM campaign_customers", data_dir, "id")[
        [*MEASURES, *CAMPAIGN_FLAGS]
    ].join(days)
    scaled = standardize(raw.astype(float).dropna())
    report = to_indexed_pandas(result, "algorithm", "variant", "id")
    for variant, extra_columns in {
        "base": [],
        "with_flags": CAMPAIGN_FLAGS,
        "with_date": ["day"],
    }.items():
        features = scaled[[*MEASURES, *extra_columns]]
        bisecting_df = report.loc["bisecting", variant]
        mixture_df = report.loc["mixture", variant]
        assert set(bisecting_df.cluster) == set(mixture_df.cluster) == {0, 1}
        assert (
            verify_silhouette(bisecting_df, features) >= (0.2 if is_sample else 0)
            and verify_silhouette(mixture_df, features) > -1
        )
        assert (
            brute_force.share_at_nearest_mean(
                features.values, bisecting_df.cluster.values
            )
            >= 0.95
        )
        components = brute_force.estimate_gaussian_components(
            features.values, np.eye(2)[mixture_df.cluster]
        )
        assert (
            brute_force.mixture_responsibilities(features.values, components)[0].argmax(
                axis=1
            )
            == mixture_df.cluster
        ).mean() >= 0.95


@pytest.mark.parametrize("query", [segmentation.segment_centers])
def test_reported_centers_meet_explained_variance_threshold(result, rows):
    report = to_indexed_pandas(result, "algorithm", "k", "cluster", "feature").center
    for algorithm, k, _ in segmentation.CLUSTERING_CONFIGS:
        centers = report[algorithm][k].unstack()[FEATURES]
        assert (
            list(centers.index) == list(range(k))
            and centers.sum(axis=1).is_monotonic_increasing
        )
        assert (
            brute_force.squared_distances(rows.values, centers.values)
            .min(axis=1)
            .mean()
            < 0.8 * rows.var().sum()
        )
