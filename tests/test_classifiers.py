"""Tests for classifier training, tuning, scoring and persistence."""

import numpy as np
import pytest
from patronlens.operators import bayes
from patronlens.runtime.small_tables import create_local_dataframe
from tests.helpers import collect_column

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def noisy(spark):
    """Return a three-class DataFrame with overlapping Poisson count features."""
    rng = np.random.default_rng(5)
    rows = [
        (key, key % 3, *rng.poisson(3 + 3 * (np.arange(3) == key % 3)).tolist())
        for key in range(450)
    ]
    return create_local_dataframe(
        spark, rows, "key bigint, label int, a int, b int, c int"
    )


def test_bayes_smooths_priors_and_weights(table):
    df = table("x int, y int, label int", [(2, 0, 0), (1, 1, 0), (0, 3, 1)])
    model = bayes.count_classes(df, "label", ["x", "y"]).fit(smoothing=0.1)
    assert np.exp([model.log_priors[0], model.log_weights[0, 0]]) == pytest.approx(
        [2.1 / 3.2, 3.1 / 4.2]
    )


def test_bayes_handles_non_contiguous_labels_and_predicts_null_for_invalid_rows(table):
    model = bayes.count_classes(
        table("x int, y int, label int", [(9, 0, 0), (0, 9, 2)]), "label", ["x", "y"]
    ).fit()
    scored_df = model.transform(
        table("x int, y int", [(0, 2_000_000_000), (1, 1), (None, 1), (-1, 1)])
    )
    assert collect_column(scored_df, "prediction") == [2, 0, None, None]
    assert collect_column(scored_df, "probability") == [
        [0, 0, 1],
        [0.5, 0, 0.5],
        None,
        None,
    ]


def test_bayes_predicts_null_when_training_set_is_empty(noisy):
    model = bayes.count_classes(noisy.filter("false"), "label", FEATURES).fit()
    assert set(collect_column(model.transform(noisy), "prediction")) == {None}
    assert bayes.count_correct(noisy, "label", [model]) == (450, [0])
