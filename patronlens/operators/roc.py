"""One-vs-rest ROC curves, AUC and optimal thresholds.

``class_scores`` produces one row per scored row and class, ``roc_curve`` aggregates those into curve
points, and ``roc_auc`` and ``best_f1_points`` consume the points. Each curve is keyed by the ``by``
columns and ``band``, the class.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    sequence,
    struct,
    try_divide,
)

from patronlens.functions.sql_text import number_array
from patronlens.functions.values import finite_or_null
from patronlens.operators.ranking import running_totals

_SKETCH_POINTS = 1000
_SKETCH_ACCURACY = 2000


def class_scores(
    df: DataFrame,
    classes: Sequence[int],
    label: str = "label",
    probability: str = "probability",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``band``, ``score`` and ``is_positive`` for each labeled row and class with a finite score.

    ``probability`` names an array column with the score of class ``c`` at 0-based index ``c``.
    """
    score_structs = [
        struct(lit(c).alias("band"), get(probability, c).alias("score"))
        for c in classes
    ]
    return (
        df.filter(col(label).isNotNull())
        .select(*by, label, inline(array(*score_structs)))
        .filter(finite_or_null("score").isNotNull())
        .select(*by, "band", "score", (col(label) == col("band")).alias("is_positive"))
    )


def roc_curve(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute one ROC point per curve and distinct score (``threshold``), without rounding or binning.

    ``n_true_positive`` and ``n_false_positive`` count rows scoring at or above the threshold;
    ``tied_positive`` and ``tied_negative`` count rows scoring exactly the threshold; ``n_positive`` and
    ``n_negative`` are curve totals. ``tpr`` is null without positives and ``fpr`` is null without negatives.
    """
    curve_keys = [*by, "band"]
    counts_df = scores_df.groupBy(*curve_keys, col("score").alias("threshold")).agg(
        count_if("is_positive").alias("tied_positive"),
        count_if(~col("is_positive")).alias("tied_negative"),
    )
    points_df = running_totals(
        counts_df, curve_keys, [desc("threshold")], ["tied_positive", "tied_negative"]
    )
    return points_df.withColumnsRenamed(
        {
            "running_tied_positive": "n_true_positive",
            "running_tied_negative": "n_false_positive",
            "total_tied_positive": "n_positive",
            "total_tied_negative": "n_negative",
        }
    ).withColumns(
        {
            "tpr": try_divide("n_true_positive", "n_positive"),
            "fpr": try_divide("n_false_positive", "n_negative"),
        }
    )


def roc_auc(points_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each curve's exact AUC: the probability that a positive outscores a negative (ties count as 0.5)."""
    concordant_pairs = col("tied_negative") * (
        col("n_true_positive") - col("tied_positive") / 2
    )
    n_pairs = col("n_positive").cast("double") * col("n_negative")
    grouped_points = points_df.groupBy(*by, "band", "n_positive", "n_negative")
    return grouped_points.agg(try_divide(F.sum(concordant_pairs), n_pairs).alias("auc"))


def best_f1_points(points_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find the threshold that maximizes F1 on each curve with positives, breaking ties by highest threshold."""
    true_positives = col("n_true_positive")
    n_selected = true_positives + col("n_false_positive")
    candidate = struct(
        (2 * true_positives / (n_selected + col("n_positive"))).alias("f1"),
        "threshold",
        n_selected.alias("n_selected"),
        (true_positives / n_selected).alias("precision"),
        col("tpr").alias("recall"),
    )
    # Skip thresholds that only add false positives, since they cannot improve F1.
    best_df = (
        points_df.filter(col("tied_positive") > 0)
        .groupBy(*by, "band")
        .agg(F.max(candidate).alias("best"))
    )
    fields = ("threshold", "n_selected", "precision", "recall", "f1")
    return best_df.select(*by, "band", *(f"best.{name}" for name in fields))


def approximate_roc(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate ``auc`` and the ``tpr`` at each ``fpr_percent`` (1 to 99) for curves with positives and negatives.

    Positive and negative scores are each summarized by a sketch of 1,000 quantiles, so only the
    sketches are shuffled. Every point is within 0.002 of the exact curve on both axes.
    """
    curve_keys = [*by, "band"]
    midpoints = expr(
        number_array((i + 0.5) / _SKETCH_POINTS for i in range(_SKETCH_POINTS))
    )
    sketches_df = scores_df.groupBy(*curve_keys, "is_positive").agg(
        percentile_approx("score", midpoints, _SKETCH_ACCURACY).alias("quantiles")
    )
    counts_df = (
        sketches_df.select(
            *curve_keys, "is_positive", explode("quantiles").alias("score")
        )
        .repartition(*curve_keys)
        .groupBy(*curve_keys, "score")
        .agg(
            count_if("is_positive").alias("rise"),
            count_if(~col("is_positive")).alias("run"),
        )
    )

    # Each distinct score defines a line segment of the curve ending at (x, y), in thousandths.
    curve_window = Window.partitionBy(*curve_keys)
    running_window = curve_window.orderBy(desc("score"))
    rise, run, x, y = (col(name) for name in ("rise", "run", "x", "y"))
    segments_df = (
        counts_df.withColumns(
            {
                "x": F.sum(run).over(running_window),
                "y": F.sum(rise).over(running_window),
            }
        )
        .withColumn(
            "auc", F.sum(run * (y - rise / 2)).over(curve_window) / _SKETCH_POINTS**2
        )
        .withColumn("has_positives", F.sum(rise).over(curve_window) > 0)
        .filter(col("has_positives") & (run > 0))
    )

    def percent_to_x(percent: Column) -> Column:
        return percent * (_SKETCH_POINTS // 100)

    fpr_percents = F.filter(
        sequence(lit(1), lit(99)),
        lambda p: (x - run <= percent_to_x(p)) & (percent_to_x(p) < x),
    )
    tpr = (y - rise * (x - percent_to_x(col("fpr_percent"))) / run) / _SKETCH_POINTS
    return segments_df.withColumn("fpr_percent", explode(fpr_percents)).select(
        *curve_keys, "fpr_percent", tpr.alias("tpr"), "auc"
    )
