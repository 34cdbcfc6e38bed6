"""Multinomial naive Bayes trained from sufficient statistics.

The model depends only on each class's row count and feature sums. A single aggregation is therefore enough
to train every fold, smoothing value and feature subset, to train one model per group, or to update a model
from a stream. The parameters match those of ``pyspark.ml.classification.NaiveBayes``, but predictions are
the original labels, even when those are not contiguous. Features must not be null or negative.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    lit,
    log,
    posexplode,
    when,
)

from patronlens.functions.sql_text import INFINITY, array_sql, identifier
from patronlens.functions.vectors import argmax, dot_product
from patronlens.operators.batch_sums import Predictor, sum_over_batches
from patronlens.operators.lookups import join_lookup
from patronlens.operators.rows import map_slots_to_names
from patronlens.runtime.small_tables import collect_bounded, create_local_dataframe


@dataclass(frozen=True)
class BayesModel:
    """Log priors per class and log weights per class and feature, with classes in ascending order.

    Ties resolve to the lowest class. A model trained on empty input has no classes and predicts null.
    """

    features: Sequence[str]
    classes: Sequence[int]
    log_priors: np.ndarray
    log_weights: np.ndarray

    @classmethod
    def from_table(cls, params_df: DataFrame) -> "BayesModel":
        """Load a model from the parameter DataFrame produced by ``table``."""
        params = {
            (row.label, row.feature): row
            for row in collect_bounded(params_df, "model parameters")
        }
        classes, features = (sorted({key[axis] for key in params}) for axis in (0, 1))
        log_priors = np.array(
            [params[label, features[0]].log_prior for label in classes]
        )
        log_weights = np.array(
            [[params[label, name].log_weight for name in features] for label in classes]
        )
        return cls(features, classes, log_priors, log_weights)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``label`` and ``feature``, with ``log_prior`` and ``log_weight``."""
        rows = [
            (label, name, self.log_priors[i], self.log_weights[i, j])
            for i, label in enumerate(self.classes)
            for j, name in enumerate(self.features)
        ]
        return create_local_dataframe(
            spark,
            rows,
            "label int, feature string, log_prior double, log_weight double",
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``probability``, an array of posteriors indexed by class label.

        Both are null for a row with a null or negative feature.
        """
        if not self.classes:
            return df.selectExpr(
                "*",
                "int(NULL) AS prediction",
                "CAST(NULL AS array<double>) AS probability",
            )

        score_cols = {label: f"_score_{i}" for i, label in enumerate(self.classes)}
        scores = {
            score_cols[label]: dot_product(self.features, weights) + float(prior)
            for label, prior, weights in zip(
                self.classes, self.log_priors, self.log_weights, strict=True
            )
        }

        def posterior_sql(label: int) -> str:
            odds = (
                f"exp({other_col} - {score_cols[label]})"
                for other_col in score_cols.values()
            )
            return f"1 / ({' + '.join(odds)})" if label in score_cols else "0D"

        all_non_negative = expr(
            f"least(0, {', '.join(map(identifier, self.features))}) = 0"
        )
        posteriors = expr(array_sql(map(posterior_sql, range(max(self.classes) + 1))))
        return (
            df.withColumns(scores)
            .withColumn(
                "prediction",
                when(
                    all_non_negative, argmax(array(*scores), self.classes).cast("int")
                ),
            )
            .withColumn("probability", when(col("prediction").isNotNull(), posteriors))
            .drop(*scores)
        )

    def predictor(self, columns: Sequence[str]) -> Predictor:
        """Return a function that classifies a NumPy batch whose ``columns`` include the model's features."""
        if not self.classes:
            return lambda batch: np.full(len(batch), np.nan)
        classes = np.array(self.classes)
        priors = self.log_priors
        weights = np.zeros((len(columns), len(self.classes)))
        weights[[columns.index(name) for name in self.features]] = self.log_weights.T
        return lambda batch: classes[(batch @ weights + priors).argmax(axis=1)]


@dataclass(frozen=True)
class BayesCounts:
    """Sufficient statistics for training: the row count and feature sums of each non-empty class."""

    features: Sequence[str]
    classes: Sequence[int]
    sizes: np.ndarray
    sums: np.ndarray

    @classmethod
    def from_totals(
        cls, features: Sequence[str], totals: Iterable[Row]
    ) -> "BayesCounts":
        """Sum ``class_totals`` rows by class; a class may appear in multiple rows."""
        totals_by_class = {}
        for row in totals:
            totals_by_class[row.label] = totals_by_class.get(row.label, 0) + np.array(
                [row.n_rows, *row.sums], dtype=float
            )
        classes = sorted(totals_by_class)
        stats = np.array([totals_by_class[label] for label in classes]).reshape(
            len(classes), 1 + len(features)
        )
        return cls(list(features), classes, stats[:, 0], stats[:, 1:])

    def fit(
        self, smoothing: float = 1.0, features: Sequence[str] | None = None
    ) -> BayesModel:
        """Fit a model on all features or a subset, adding ``smoothing`` to each class count and feature sum."""
        features = list(self.features if features is None else features)
        sizes = self.sizes + smoothing
        sums = (
            self.sums[:, [self.features.index(name) for name in features]] + smoothing
        )
        log_weights = np.log(sums / sums.sum(axis=1, keepdims=True))
        return BayesModel(
            features, self.classes, np.log(sizes / sizes.sum()), log_weights
        )


def class_totals(
    df: DataFrame, label: str, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` and the array of feature ``sums`` per group and ``label``. Supports streaming input."""
    sums = expr(array_sql(f"sum({identifier(name)})" for name in features))
    grouped = df.groupBy(*by, col(label).cast("int").alias("label"))
    return grouped.agg(count("*").alias("n_rows"), sums.alias("sums"))


def count_classes(df: DataFrame, label: str, features: Sequence[str]) -> BayesCounts:
    """Collect per-class row counts and feature sums in a single pass over the training data."""
    return BayesCounts.from_totals(
        features, collect_bounded(class_totals(df, label, features), "classes")
    )


def merge_class_totals(totals_df: DataFrame, features: Sequence[str]) -> BayesCounts:
    """Merge per-group ``class_totals`` into overall counts without rescanning the source data."""
    sums = expr(array_sql(f"sum(sums[{i}])" for i in range(len(features))))
    merged_df = totals_df.groupBy("label").agg(
        F.sum("n_rows").alias("n_rows"), sums.alias("sums")
    )
    return BayesCounts.from_totals(features, collect_bounded(merged_df, "classes"))


def parameter_table(
    totals_df: DataFrame, features: Sequence[str], smoothing: float = 1.0
) -> DataFrame:
    """Explode ``class_totals`` to one row per class and feature, with totals, ``log_prior`` and ``log_weight``."""
    long_df = _with_parameters(totals_df, smoothing).select(
        "*", posexplode("sums").alias("slot", "feature_sum")
    )
    params_df = long_df.selectExpr(
        "label",
        "slot",
        "n_rows",
        "feature_sum",
        "log_prior",
        "log_weights[slot] AS log_weight",
    )
    return map_slots_to_names(params_df, features, "feature")


def count_correct(
    df: DataFrame, label: str, models: Sequence[BayesModel]
) -> tuple[int, list[int]]:
    """Return the row count and each model's number of correct predictions, computed in a single pass."""
    features = sorted({name for model in models for name in model.features})
    predictors = [model.predictor(features) for model in models]

    def score_batch(batch: np.ndarray) -> np.ndarray:
        return np.array(
            [
                len(batch),
                *(
                    (predictor(batch[:, 1:]) == batch[:, 0]).sum()
                    for predictor in predictors
                ),
            ]
        )

    n_rows, *n_correct = map(
        int, sum_over_batches(df, [label, *features], score_batch, (1 + len(models),))
    )
    return n_rows, n_correct


def predict_per_group(
    df: DataFrame,
    totals_df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    classes: Sequence[int],
    smoothing: float = 1.0,
) -> DataFrame:
    """Add ``group_prediction`` from each group's own model, and ``n_train``, that model's training row count.

    ``totals_df`` holds the ``class_totals`` grouped by ``group_cols``. The models stay in a distributed
    DataFrame, so the number of groups is not limited. Rows whose group has no model are dropped.
    """
    models_df = (
        _with_parameters(totals_df, smoothing, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("n_rows").alias("n_train"),
            *(
                expr(
                    f"max(struct(log_prior, log_weights)) FILTER (WHERE label = {c}) AS class_{c}"
                )
                for c in classes
            ),
        )
    )
    # A class missing from a group gets a log prior of -infinity, so it is never predicted.
    weights = {c: [f"_weight_{c}_{i}" for i in range(len(features))] for c in classes}
    params_df = models_df.selectExpr(
        *group_cols,
        "n_train",
        *(f"coalesce(class_{c}.log_prior, -{INFINITY}) AS _prior_{c}" for c in classes),
        *(
            f"coalesce(get(class_{c}.log_weights, {i}), 0) AS {w}"
            for c in classes
            for i, w in enumerate(weights[c])
        ),
    )
    scores = array(
        *(dot_product(features, weights[c]) + col(f"_prior_{c}") for c in classes)
    )
    scored_df = join_lookup(df, params_df, group_cols).select(
        *df.columns, "n_train", scores.alias("_scores")
    )
    return scored_df.withColumn(
        "group_prediction", argmax(col("_scores"), classes).cast("int")
    ).drop("_scores")


def _with_parameters(
    totals_df: DataFrame, smoothing: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``log_prior`` and the ``log_weights`` array; the distributed equivalent of ``BayesCounts.fit``."""
    smoothed_count = col("n_rows") + smoothing
    smoothed_total = aggregate("sums", lit(0.0), lambda acc, x: acc + (x + smoothing))
    return totals_df.withColumn("_mass", smoothed_total).withColumns(
        {
            "log_prior": log(
                smoothed_count / F.sum(smoothed_count).over(Window.partitionBy(*by))
            ),
            "log_weights": F.transform(
                "sums", lambda x: log((x + smoothing) / col("_mass"))
            ),
        }
    )
