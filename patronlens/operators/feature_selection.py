"""Feature selection using correlation, information gain, ablation and backward elimination."""

from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log2

from patronlens.functions.bands import bin_index
from patronlens.functions.values import number_at
from patronlens.operators.bayes import count_classes, count_correct
from patronlens.operators.classifiers import fit_classifier, predict
from patronlens.operators.moments import group_moments
from patronlens.operators.profiling import column_ranges
from patronlens.operators.rows import map_slots_to_names, unpivot_columns
from patronlens.operators.sampling import train_test_split
from patronlens.runtime.execution import (
    cached_for_iteration,
    get_fit_parallelism,
    map_concurrently,
)
from patronlens.runtime.small_tables import create_local_dataframe

# Gains that are equal when rounded to this many decimals get the same rank.
_GAIN_DECIMALS = 9


def correlations_by_class(
    df: DataFrame, label: str, features: Sequence[str]
) -> DataFrame:
    """Compute the Pearson ``correlation`` of each feature pair per class; null if either is constant in the class."""
    names = sorted(features)
    classes, moments = group_moments(df, names, label)
    rows = []
    for class_label, size, covariance in zip(
        classes, moments.sizes, moments.covariances, strict=True
    ):
        stddevs = np.sqrt(np.diag(covariance))
        for a, b in combinations(range(len(names)), 2):
            scale = stddevs[a] * stddevs[b]
            correlation = (
                float(np.clip(covariance[a, b] / scale, -1, 1)) if scale else None
            )
            rows.append((class_label, names[a], names[b], int(size), correlation))
    schema = "label int, feature_a string, feature_b string, n_rows bigint, correlation double"
    return create_local_dataframe(df.sparkSession, rows, schema)


def information_gain(
    df: DataFrame, label: str, features: Sequence[str], bins: int = 3
) -> DataFrame:
    """Rank features by ``gain_bits``, the reduction in label entropy given each feature's equal-width bins."""
    ranges = column_ranges(df, features)
    low, high = (
        number_at("slot", (bounds[i] for bounds in ranges.values())) for i in (0, 1)
    )
    bin_id = bin_index(col("value"), low, high, bins).alias("band")
    counts_df = (
        unpivot_columns(df, ranges, [label]).groupBy("slot", bin_id, label).count()
    )

    def marginal_count(*cols: str) -> Column:
        return F.sum("count").over(Window.partitionBy("slot", *cols)).cast("double")

    pointwise_mi = log2(
        col("count")
        * marginal_count()
        / (marginal_count("band") * marginal_count(label))
    )
    terms_df = counts_df.select(
        "slot", (col("count") / marginal_count() * pointwise_mi).alias("bits")
    )
    gains_df = map_slots_to_names(
        terms_df.groupBy("slot").agg(greatest(F.sum("bits"), lit(0.0))), ranges
    )
    gains = dict.fromkeys(features, 0.0) | dict(gains_df.collect())

    sorted_gains = sorted(
        (round(gain, _GAIN_DECIMALS) for gain in gains.values()), reverse=True
    )
    rows = [
        (name, gain, 1 + sorted_gains.index(round(gain, _GAIN_DECIMALS)))
        for name, gain in gains.items()
    ]
    return create_local_dataframe(
        df.sparkSession, rows, "feature string, gain_bits double, place int"
    )


def feature_ablation(
    df: DataFrame,
    label: str,
    key: str,
    variants: Mapping[str, Sequence[str]],
    estimator: Estimator | None = None,
) -> DataFrame:
    """Compute test ``accuracy`` for each named feature set, using the same key-based train/test split.

    The default model is naive Bayes, for which all variants share one training pass and one
    scoring pass. A custom ``estimator`` is fitted once per variant.
    """
    features = list(
        dict.fromkeys(name for variant in variants.values() for name in variant)
    )
    train_df, test_df = train_test_split(df.select(key, label, *features), key=key)
    if estimator is None:
        counts = count_classes(train_df, label, features)
        n_test, n_correct = count_correct(
            test_df, label, [counts.fit(features=v) for v in variants.values()]
        )
    else:
        with cached_for_iteration(train_df, key) as cached_df:
            n_test, n_correct = test_df.count(), _count_correct_by_refitting(
                cached_df, test_df, estimator, variants
            )
    rows = [
        (
            name,
            len(variants[name]),
            n_test,
            correct,
            correct / n_test if n_test else None,
        )
        for name, correct in zip(variants, n_correct, strict=True)
    ]
    schema = "variant string, n_features int, n_test bigint, n_correct bigint, accuracy double"
    return create_local_dataframe(df.sparkSession, rows, schema)


def eliminate_backward(
    df: DataFrame, label: str, key: str, features: Sequence[str], n_to_keep: int = 2
) -> DataFrame:
    """Repeatedly drop the feature whose removal gives the highest naive Bayes test accuracy.

    Ties drop the earliest feature. Training takes a single pass, and each round takes one pass
    over the test set to score all of its candidates together.
    """
    train_df, test_df = train_test_split(df.select(key, label, *features), key=key)
    counts = count_classes(train_df, label, features)
    remaining, removals = list(features), []
    with cached_for_iteration(test_df, key) as cached_df:
        while len(remaining) > n_to_keep:
            models = [
                counts.fit(features=[f for f in remaining if f != name])
                for name in remaining
            ]
            n_test, n_correct = count_correct(cached_df, label, models)
            removed = remaining.pop(n_correct.index(max(n_correct)))
            removals.append(
                (len(removals) + 1, removed, len(remaining), max(n_correct), n_test)
            )
    schema = "round_no int, removed_feature string, n_features int, n_correct bigint, n_test bigint"
    return create_local_dataframe(df.sparkSession, removals, schema)


def _count_correct_by_refitting(
    train_df: DataFrame,
    test_df: DataFrame,
    estimator: Estimator,
    variants: Mapping[str, Sequence[str]],
) -> list[int]:
    def fit_and_score(features: Sequence[str]) -> int:
        scored_df = predict(fit_classifier(train_df, estimator, features), test_df)
        return scored_df.filter(
            col("prediction") == col(estimator.getLabelCol())
        ).count()

    return map_concurrently(
        train_df.sparkSession,
        fit_and_score,
        variants.values(),
        get_fit_parallelism(train_df),
    )
