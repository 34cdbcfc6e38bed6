"""Tests for the repetition rules and the quality classifier."""

import os
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from patronlens.llm import queries
from patronlens.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from patronlens.llm.repetition import lcp_array, suffix_array
from patronlens.sources.tables import load_table
from tests.helpers import collect_sorted_rows


@settings(max_examples=500)
@given(st.lists(st.integers(1, 3), max_size=25), st.integers(1, 3))
def test_suffix_and_lcp_arrays_match_naive_sort(pattern, n_repeats):
    symbols = [*pattern * n_repeats, 0]
    suffix_order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    lcp_lengths = [
        len(os.path.commonprefix([symbols[i:], symbols[j:]]))
        for i, j in zip(suffix_order, suffix_order[1:])
    ]
    assert suffix_array(np.array(symbols)).tolist() == suffix_order
    assert lcp_array(np.array(symbols), np.array(suffix_order)).tolist() == [
        0,
        *lcp_lengths,
    ]


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.array(0.3), rng.normal(size=9), rng.normal(size=(4, 9))
    )
    rows = SparseRows(
        np.array([8, 0, 3, 5, 7]), rng.normal(size=5), np.array([0, 1, 5])
    )
    for log_odds, row_slice in zip(
        model.forward(rows)[0], (slice(0, 1), slice(1, 5)), strict=True
    ):
        vectors = model.factors.T[rows.slots[row_slice]] * rows.values[row_slice, None]
        pairwise_sum = sum(left @ right for left, right in combinations(vectors, 2))
        assert log_odds == pytest.approx(
            0.3
            + model.weights[rows.slots[row_slice]] @ rows.values[row_slice]
            + pairwise_sum
        )


def test_factorization_machine_learns_nonlinear_interaction():
    rows = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.arange(0, 9, 2)
    )
    labels = np.array([1, 0, 0, 1])
    model = fit_factorization_machine(
        rows, labels, n_slots=4, rank=2, steps=300, seed=0
    )
    assert model.probabilities(rows) == pytest.approx(labels, abs=0.15)


def test_held_out_predictions_are_accurate_without_label_language_or_source_leakage(
    spark, sample_dir, tmp_path
):
    scores = queries.quality_scores(spark, sample_dir)
    labels = load_table(spark, sample_dir, "labels")
    test_set = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert (test_set.predicted == test_set.quality).groupby(
        test_set.quality
    ).mean().min() >= 0.9

    flipped_label = when(
        col("doc_id").isin(test_set.doc_id.tolist()), 1 - col("quality")
    ).otherwise(col("quality"))
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    queries.documents(spark, sample_dir).drop("lang", "source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scores)
