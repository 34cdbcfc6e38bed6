"""Tests that approximate queries match the exact results within their error bounds."""

import numpy as np
import pyarrow.compute as pc
import pytest

from patronlens.plans import balancing, cleaning, evaluation, exploration, personas
from patronlens.plans.evaluation_sql import ROC_AREAS, ROC_POINTS
from patronlens.plans.exploration_sql import CUSTOMER_PROFILE
from patronlens.plans.shared_sql import LABELED_ROWS, nearest_persona
from patronlens.schema import MEASURES, NUMERIC_ATTRIBUTES
from tests import brute_force
from tests.helpers import (
    assert_tables_equal,
    to_indexed_pandas,
    run_sql_to_pandas,
    run_sql,
)

RANK_TOLERANCE = 0.005


def load_finite_attributes(data_dir):
    attributes = run_sql_to_pandas("FROM campaign_customers", data_dir, "id")[
        list(NUMERIC_ATTRIBUTES)
    ].astype(float)
    return attributes.where(np.isfinite(attributes))


def is_near_quantile(estimate, values, probability):
    return (
        values.quantile(probability - RANK_TOLERANCE)
        <= estimate
        <= values.quantile(probability + RANK_TOLERANCE)
    )


@pytest.mark.parametrize("query", [exploration.approx_customer_profile])
def test_profile_estimates_distinct_counts_and_quartiles(data_dir, result):
    profile = to_indexed_pandas(result, "column_name")
    exact = run_sql_to_pandas(CUSTOMER_PROFILE, data_dir, "column_name")
    assert profile.n_present.equals(exact.n_present)
    assert (
        abs(profile.n_distinct - exact.n_distinct)
        <= np.maximum(0.05 * exact.n_distinct, 2)
    ).all()
    assert set(profile.dropna().index) == set(NUMERIC_ATTRIBUTES)
    for name, values in load_finite_attributes(data_dir).items():
        for column, probability in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert is_near_quantile(profile.loc[name, column], values, probability)


@pytest.mark.parametrize("query", [cleaning.approx_income_bands])
def test_income_bands_are_consistent_with_approximate_cut_points(data_dir, result):
    bands = to_indexed_pandas(result, "id")
    incomes = load_finite_attributes(data_dir).income
    [low_cut], [high_cut] = bands.low_cut.unique(), bands.high_cut.unique()
    assert is_near_quantile(low_cut, incomes, 1 / 3) and is_near_quantile(
        high_cut, incomes, 2 / 3
    )
    expected = sum(incomes > cut for cut in {low_cut, high_cut}).where(incomes.notna())
    assert bands.income_band.equals(expected)


def test_outlier_removal_is_consistent_with_approximate_quartiles(
    spark, data_dir, tmp_path
):
    inliers_df = cleaning.separate_outliers(
        spark, f"{data_dir}/campaign_customers.parquet", str(tmp_path)
    )
    quartiles = to_indexed_pandas(
        spark.read.parquet(f"{tmp_path}/quartiles").toArrow(), "column_name"
    )
    outlier_ids = set()
    for name, values in load_finite_attributes(data_dir).items():
        q1, q3 = quartiles.loc[name]
        assert is_near_quantile(q1, values, 0.25) and is_near_quantile(q3, values, 0.75)
        if q1 < q3:
            outlier_ids.update(
                values.index[
                    (values < q1 - 3 * (q3 - q1)) | (values > q3 + 3 * (q3 - q1))
                ]
            )

    customers = run_sql("FROM campaign_customers", data_dir)
    is_outlier = pc.field("id").isin(outlier_ids)
    assert outlier_ids
    assert_tables_equal(inliers_df.toArrow(), customers.filter(~is_outlier))
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/removed").toArrow(),
        customers.filter(is_outlier),
    )


@pytest.mark.parametrize("query", [balancing.approx_class_balance])
def test_undersampling_approximately_balances_classes_without_selection_bias(
    data_dir, result
):
    sampled = to_indexed_pandas(result, "row_id").income
    labels = run_sql_to_pandas(LABELED_ROWS, data_dir, "row_id").income
    class_sizes = labels.value_counts()
    assert sampled.equals(labels[sampled.index])
    assert (sampled == class_sizes.idxmin()).sum() == class_sizes.min()
    for label in class_sizes.index:
        ids = sampled.index[sampled == label]
        assert abs(len(ids) - class_sizes.min()) <= 5 * np.sqrt(class_sizes.min())
        assert abs(
            (ids <= np.median(labels.index[labels == label])).mean() - 0.5
        ) <= 3 / np.sqrt(class_sizes.min())


@pytest.mark.parametrize("query", [evaluation.approx_roc_curve])
def test_approximate_roc_curves_match_exact_curves_within_tolerance(data_dir, result):
    approx_curves = to_indexed_pandas(result, "model_name", "band", "fpr_percent")
    exact_aucs = to_indexed_pandas(
        run_sql(ROC_AREAS, data_dir), "model_name", "band"
    ).auc.dropna()
    exact_points = to_indexed_pandas(
        run_sql(ROC_POINTS, data_dir), "model_name", "band", "threshold"
    )
    assert len(approx_curves) == 99 * len(exact_aucs)
    for key, auc in exact_aucs.items():
        curve, exact = approx_curves.loc[key], exact_points.loc[key][::-1]
        lower, upper = (
            np.interp(curve.index / 100 + dx, [0, *exact.fpr], [0, *exact.tpr])
            for dx in (-0.005, 0.005)
        )
        assert list(curve.index) == list(range(1, 100))
        assert curve.tpr.between(lower - 0.005, upper + 0.005).all()
        assert curve.tpr.between(0, 1).all() and curve.tpr.is_monotonic_increasing
        assert list(curve.auc.unique()) == [pytest.approx(auc, abs=0.005)]


@pytest.mark.parametrize("query", [personas.approx_euclidean_silhouette])
def test_euclidean_silhouettes_match_brute_force_within_tolerance(data_dir, result):
    df = run_sql_to_pandas(nearest_persona("clustering_rows", "row_id"), data_dir)
    df["score"] = brute_force.silhouettes(
        df[list(MEASURES)].to_numpy(float), df.persona_id.values, squared=False
    )
    exact = df.groupby("persona_id").score
    estimates = to_indexed_pandas(result, "persona_id")
    assert estimates.n_rows.to_dict() == exact.size().to_dict()
    assert estimates.silhouette.to_dict() == pytest.approx(
        exact.mean().to_dict(), abs=0.02
    )
