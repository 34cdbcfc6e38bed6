"""Tests for classification metrics and ROC curves against known values and MLlib's evaluators."""

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from patronlens.operators import metrics, roc
from tests.helpers import collect_sorted_rows


@pytest.fixture
def cells_of(table):
    """Provide a function that builds confusion counts from (label, prediction) pairs."""
    return lambda *pairs: metrics.confusion_counts(
        table("label double, prediction double", pairs)
    )


@pytest.fixture
def curve_of(table):
    """Provide a function that builds the ROC curve for class 1 from (score, label) pairs."""

    def build_roc_curve(*pairs):
        scored_df = table(
            "probability array<double>, label int",
            [([None, score], label) for score, label in pairs],
        )
        return roc.roc_curve(roc.class_scores(scored_df, [1]))

    return build_roc_curve


# Confusion matrices with their accuracy and their weighted precision, F1 and false positive rate.
@pytest.mark.parametrize(
    ("matrix", "accuracy", "precision", "f1", "fpr"),
    [
        (
            [[105, 1, 0], [3, 85, 3], [0, 0, 115]],
            0.977564102564,
            0.977800279510,
            0.977369021913,
            0.011880522634,
        ),
        (
            [[101, 5, 0], [33, 41, 17], [0, 12, 103]],
            0.785256410256,
            0.778626416437,
            0.769569596852,
            0.108668078180,
        ),
        (
            [[96, 10, 0], [18, 61, 12], [0, 14, 101]],
            0.826923076923,
            0.824861060472,
            0.825239106654,
            0.083812708351,
        ),
    ],
)
def test_overall_metrics_for_known_confusion_matrices(
    cells_of, matrix, accuracy, precision, f1, fpr
):
    counts_df = cells_of(
        *(pair for pair, count in np.ndenumerate(matrix) for _ in range(count))
    )
    expected = (312, accuracy, precision, accuracy, f1, fpr)
    assert tuple(metrics.overall_metrics(counts_df).first()) == pytest.approx(
        expected, abs=1e-12
    )


def test_class_metrics_match_mllib(table):
    scored_df = table(
        "label double, prediction double",
        np.random.default_rng(3).integers(0, 3, (200, 2)).tolist(),
    )
    [metrics_row] = (
        metrics.class_metrics(metrics.confusion_counts(scored_df))
        .filter("label = 1")
        .collect()
    )
    mllib_names = {"precision": "precision", "recall": "recall", "f1": "fMeasure"}
    for column, mllib_name in (
        mllib_names | {"tpr": "truePositiveRate", "fpr": "falsePositiveRate"}
    ).items():
        evaluator = MulticlassClassificationEvaluator(
            metricName=f"{mllib_name}ByLabel", metricLabel=1
        )
        assert metrics_row[column] == pytest.approx(evaluator.evaluate(scored_df))


def test_never_predicted_class_has_zero_precision(cells_of):
    metrics_df = metrics.class_metrics(cells_of((0, 0), (1, 0)))
    assert collect_sorted_rows(metrics_df, "label", "precision", "recall", "fpr") == [
        (0, 0.5, 1, 1),
        (1, 0, 0, 0),
    ]


def test_confusion_matrix_includes_column_for_prediction_only_class(cells_of):
    counts_df = cells_of((0, 0), (0, 2), (1, 0), (1, 1), (None, 1), (1, None))
    matrix_df = metrics.confusion_matrix(counts_df)
    assert collect_sorted_rows(matrix_df) == [
        (0, 0, 1),
        (0, 1, 0),
        (0, 2, 1),
        (1, 0, 1),
        (1, 1, 1),
        (1, 2, 0),
    ]
    assert collect_sorted_rows(metrics.class_metrics(counts_df), "label") == [
        (0,),
        (1,),
    ]


def test_false_positive_rate_is_null_with_single_true_class(cells_of):
    assert collect_sorted_rows(
        metrics.overall_metrics(cells_of((1, 1), (1, 0))), "accuracy", "weighted_fpr"
    ) == [(0.5, None)]


def test_tied_scores_share_one_roc_point_and_get_half_credit_in_auc(curve_of):
    roc_df = curve_of((0.9, 1), (0.8, 1), (0.8, 0), (0.3, 1), (0.1, 0))
    counts = collect_sorted_rows(
        roc_df, "threshold", "n_true_positive", "n_false_positive"
    )
    assert counts == [(0.1, 3, 2), (0.3, 3, 1), (0.8, 2, 1), (0.9, 1, 0)]
    assert roc.roc_auc(roc_df).first().auc == 0.75


def test_best_f1_breaks_ties_by_highest_threshold(curve_of):
    best_f1_df = roc.best_f1_points(curve_of((0.9, 1), (0.7, 0), (0.5, 0), (0.3, 1)))
    assert collect_sorted_rows(best_f1_df, "threshold", "f1") == [(0.9, 2 / 3)]


def test_roc_auc_matches_mllib(table, curve_of):
    rng = np.random.default_rng(4)
    pairs = [
        (round(rng.random() + label / 3, 2), int(label))
        for label in rng.integers(0, 2, 500)
    ]
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    expected = evaluator.evaluate(table("score double, label double", pairs))
    assert roc.roc_auc(curve_of(*pairs)).first().auc == pytest.approx(expected)
