"""Multiclass classification metrics.

``confusion_counts`` is the only pass over scored rows. All metrics are derived from its counts, so
one pass serves a whole report. Throughout, ``by`` lists grouping columns, such as a model or a store,
and each group is evaluated separately. Any integer is a valid class label.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)


def prediction_pairs(
    df: DataFrame,
    label_col: str = "label",
    prediction_col: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Select ``label`` and ``prediction`` as integers, dropping rows where either is missing."""
    pair_cols = (
        col(label_col).cast("int").alias("label"),
        col(prediction_col).cast("int").alias("prediction"),
    )
    return df.dropna(subset=[label_col, prediction_col]).select(*by, *pair_cols)


def confusion_counts(
    df: DataFrame,
    label_col: str = "label",
    prediction_col: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_rows`` for each observed pair of ``label`` and ``prediction``."""
    pairs = prediction_pairs(df, label_col, prediction_col, by)
    return pairs.groupBy(*pairs.columns).agg(count("*").alias("n_rows"))


def confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Zero-fill the confusion counts to cover every true class against every true or predicted class.

    A class that only appears as a prediction keeps its column, so the counts still sum to the row count.
    """
    class_sets = counts.groupBy(*by).agg(
        collect_set("label").alias("labels"),
        array_union(collect_set("label"), collect_set("prediction")).alias(
            "predictions"
        ),
    )
    zeros = class_sets.withColumn("label", explode("labels")).select(
        *by, "label", explode("predictions").alias("prediction"), lit(0).alias("n_rows")
    )
    return (
        counts.unionByName(zeros)
        .groupBy(*by, "label", "prediction")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def per_class_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate confusion counts into ``support``, ``n_predicted`` and ``n_correct`` per true class.

    This is a single aggregation, so it also runs on a stream of confusion counts.
    """
    n_rows = col("n_rows").cast("bigint")
    zero = lit(0).cast("bigint")
    n_correct = when(col("label") == col("prediction"), n_rows).otherwise(zero)
    count_cols = ("support", "n_predicted", "n_correct")

    def build_struct(class_col: str, *values: Column) -> Column:
        fields = (
            value.alias(name) for value, name in zip(values, count_cols, strict=True)
        )
        return struct(col(class_col).alias("label"), *fields)

    increments = array(
        build_struct("label", n_rows, zero, n_correct),
        build_struct("prediction", zero, n_rows, zero),
    )
    grouped = counts.select(*by, inline(increments)).groupBy(*by, "label")
    return grouped.agg(*(F.sum(name).alias(name) for name in count_cols)).filter(
        col("support") > 0
    )


def with_class_rates(class_counts: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and ``f1``. Precision is 0 for a class that is never predicted."""
    return class_counts.withColumns(
        {
            "precision": coalesce(try_divide("n_correct", "n_predicted"), lit(0.0)),
            "recall": col("n_correct") / col("support"),
            "f1": 2 * col("n_correct") / (col("n_predicted") + col("support")),
        }
    )


def class_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute one-vs-rest counts, ``precision``, ``recall``, ``f1``, ``tpr`` and ``fpr`` per true class.

    The false positive rate is null where there is no other true class.
    """
    n_negative = F.sum("support").over(Window.partitionBy(*by)) - col("support")
    false_positive_rate = try_divide(col("n_predicted") - col("n_correct"), n_negative)
    metrics = with_class_rates(per_class_counts(counts, by))
    return metrics.withColumns({"tpr": col("recall"), "fpr": false_positive_rate})


def overall_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``accuracy``, and support-weighted precision, recall, F1 and false positive rate."""
    n_rows = F.sum("support")
    weighted_metrics = (
        (F.sum(col("support") * col(metric)) / n_rows).alias(f"weighted_{metric}")
        for metric in ("precision", "recall", "f1", "fpr")
    )
    accuracy = (F.sum("n_correct") / n_rows).alias("accuracy")
    return (
        class_metrics(counts, by)
        .groupBy(*by)
        .agg(n_rows.alias("n_rows"), accuracy, *weighted_metrics)
    )


def class_report(
    counts: DataFrame, classes: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Join ``class_metrics`` with the confusion matrix, pivoted into ``predicted_<class>`` columns."""
    predicted_cols = (
        F.sum(when(col("prediction") == value, col("n_rows")).otherwise(0)).alias(
            f"predicted_{value}"
        )
        for value in classes
    )
    return class_metrics(counts, by).join(
        counts.groupBy(*by, "label").agg(*predicted_cols), [*by, "label"]
    )


def paired_outcomes(
    outcomes: DataFrame, case_col: str, model: str, is_correct_col: str
) -> DataFrame:
    """Compare models pairwise on their shared cases, given one row per case and model.

    Cases are first grouped by their pattern of correct and incorrect models. Only the distinct patterns
    are exploded into pairs, and there are few of them regardless of the number of cases. ``mcnemar`` is
    the chi-squared statistic of McNemar's test, without continuity correction.
    """
    outcome = struct(col(model).alias("model"), col(is_correct_col).alias("is_right"))
    patterns = outcomes.groupBy(case_col).agg(
        sort_array(collect_list(outcome)).alias("pattern")
    )
    later_models = F.slice("pattern", col("position") + 2, size("pattern"))
    pairs = (
        patterns.groupBy("pattern")
        .count()
        .select("*", posexplode("pattern").alias("position", "a"))
        .select("count", "a", explode(later_models).alias("b"))
    )
    a, b = col("a.is_right"), col("b.is_right")
    conditions = {
        "both_right": a & b,
        "only_a_right": a & ~b,
        "only_b_right": ~a & b,
        "both_wrong": ~a & ~b,
    }
    contingency_table = pairs.groupBy(
        col("a.model").alias("model_a"), col("b.model").alias("model_b")
    ).agg(
        F.sum("count").alias("n_cases"),
        *(
            F.sum(when(cond, col("count")).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        ),
    )
    only_a = col("only_a_right")
    only_b = col("only_b_right")
    return contingency_table.withColumn(
        "mcnemar", try_divide(F.pow(only_a - only_b, 2), only_a + only_b)
    )
