"""Evaluation metrics for income classifiers, computed from the prediction log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, desc, rank

from patronlens.functions.values import all_not_null
from patronlens.operators import metrics, roc
from patronlens.operators.rows import latest_per_key
from patronlens.schema import INCOME_BANDS
from patronlens.sources.tables import load_table

_BY_MODEL = ["model_name"]


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by true and predicted band, including zero-count cells."""
    return metrics.confusion_matrix(
        _load_confusion_cells(spark, data_dir, _BY_MODEL), _BY_MODEL
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, TPR, FPR and F1 for each model and true band."""
    metrics_df = metrics.class_metrics(
        _load_confusion_cells(spark, data_dir, _BY_MODEL), _BY_MODEL
    )
    return metrics_df.select(
        "model_name", "label", "support", "precision", "recall", "tpr", "fpr", "f1"
    )


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and its support-weighted precision, recall, F1 and FPR."""
    return metrics.overall_metrics(
        _load_confusion_cells(spark, data_dir, _BY_MODEL), _BY_MODEL
    )


def store_model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted F1 per store and model, ranking models by accuracy within each store."""
    group_cols = ["store_id", "model_name"]
    scorecard_df = metrics.overall_metrics(
        _load_confusion_cells(spark, data_dir, group_cols), group_cols
    )
    accuracy_rank = rank().over(
        Window.partitionBy("store_id").orderBy(desc("accuracy"))
    )
    return scorecard_df.select(
        *group_cols, "n_rows", "accuracy", "weighted_f1", accuracy_rank.alias("place")
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models with McNemar's statistic, using their latest predictions on shared cases."""
    key_cols = ["case_id", "model_name"]
    order_cols = ["scored_at", "prediction_id"]
    labeled_df = load_table(spark, data_dir, "prediction_log").filter(
        all_not_null(["label", "prediction"])
    )
    is_correct = (col("prediction") == col("label")).alias("is_right")
    latest_df = latest_per_key(
        labeled_df.select(*key_cols, *order_cols, is_correct), key_cols, order_cols
    )
    return metrics.paired_outcomes(latest_df, "case_id", "model_name", "is_right")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on the one-vs-rest ROC curve for each model and band."""
    points_df = roc.roc_curve(_scores(spark, data_dir), _BY_MODEL)
    return points_df.select(
        "model_name",
        "band",
        "threshold",
        "n_true_positive",
        "n_false_positive",
        "tpr",
        "fpr",
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of each ROC curve and the macro-averaged AUC per model."""
    auc_df = roc.roc_auc(roc.roc_curve(_scores(spark, data_dir), _BY_MODEL), _BY_MODEL)
    return auc_df.withColumn(
        "macro_auc", avg("auc").over(Window.partitionBy("model_name"))
    )


def best_f1_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score threshold that maximizes F1 for each model and band."""
    return roc.best_f1_points(
        roc.roc_curve(_scores(spark, data_dir), _BY_MODEL), _BY_MODEL
    )


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each ROC curve at 99 false positive rates for plotting, and estimate its AUC."""
    return roc.approximate_roc(_scores(spark, data_dir), _BY_MODEL)


def _load_predictions(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    """Load predictions with no nulls in ``cols``, deduplicated because the log contains redelivered rows."""
    log_df = load_table(spark, data_dir, "prediction_log").select(
        "prediction_id", *cols
    )
    return log_df.filter(all_not_null(cols)).distinct()


def _load_confusion_cells(
    spark: SparkSession, data_dir: str, by: list[str]
) -> DataFrame:
    return metrics.confusion_counts(
        _load_predictions(spark, data_dir, [*by, "label", "prediction"]), by=by
    )


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions_df = _load_predictions(
        spark, data_dir, [*_BY_MODEL, "label", "probability"]
    )
    return roc.class_scores(predictions_df, INCOME_BANDS, by=_BY_MODEL)
