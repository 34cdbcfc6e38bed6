"""Streaming monitors for model quality, data drift and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, to_date, try_divide

from patronlens.functions.values import all_not_null
from patronlens.operators import metrics, outliers
from patronlens.operators.profiling import numeric_summary
from patronlens.plans.inputs import run_on_tables
from patronlens.schema import (
    CUSTOMER_UPDATE_SCHEMA,
    NUMERIC_ATTRIBUTES,
    PREDICTION_SCHEMA,
)
from patronlens.sources.commits import load_or_compute
from patronlens.sources.tables import read_table
from patronlens.streaming.feeds import (
    AVAILABLE_NOW,
    Pace,
    append_stream,
    read_feed,
    upsert_stream,
    deduplicate_stream,
)


def monitor_models(
    spark: SparkSession, input_path: str, output_path: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain ``daily_metrics`` per model and income band; a late prediction updates the day it was scored."""
    group_cols = ["day", "model_name"]
    labeled_predictions = (
        read_feed(spark, input_path, PREDICTION_SCHEMA, pace)
        .filter(all_not_null(["label", "prediction"]))
        .withColumn("day", to_date("scored_at"))
        .select("prediction_id", *group_cols, "label", "prediction")
    )
    confusion_counts = deduplicate_stream(
        labeled_predictions, ["prediction_id"]
    ).withColumn("n_rows", lit(1))
    daily_metrics = metrics.with_class_rates(
        metrics.per_class_counts(confusion_counts, group_cols)
    )
    return upsert_stream(
        daily_metrics, [*group_cols, "label"], output_path, "daily_metrics", pace
    )


def monitor_drift(
    spark: SparkSession,
    input_path: str,
    customers_path: str,
    output_path: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a ``daily_profile`` of incoming records, including their drift from existing customers.

    ``drift`` is the daily mean minus the baseline mean, in baseline standard deviations.
    The first run computes the ``baseline`` from the existing customers and saves it.
    """
    baseline = load_or_compute(
        spark,
        f"{output_path}/baseline",
        lambda: numeric_summary(read_table(spark, customers_path), NUMERIC_ATTRIBUTES),
    ).select(
        "column_name",
        col("mean").alias("usual_mean"),
        col("stddev").alias("usual_stddev"),
    )
    updates = read_feed(spark, input_path, CUSTOMER_UPDATE_SCHEMA, pace)
    dated_updates = updates.select(
        "update_id", to_date("updated_at").alias("day"), *NUMERIC_ATTRIBUTES
    )
    unique_updates = deduplicate_stream(dated_updates, ["update_id"])
    daily_stats = numeric_summary(unique_updates, NUMERIC_ATTRIBUTES, by=["day"]).drop(
        "stddev"
    )
    drift = try_divide(col("mean") - col("usual_mean"), col("usual_stddev"))
    # The baseline has one row per attribute, so it is small enough to broadcast.
    profile = daily_stats.join(broadcast(baseline), "column_name", "left").select(
        *daily_stats.columns, drift.alias("drift")
    )
    return upsert_stream(
        profile, ["day", "column_name"], output_path, "daily_profile", pace
    )


def alert_on_outliers(
    spark: SparkSession,
    input_path: str,
    customers_path: str,
    output_path: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append incoming values outside the existing customers' IQR bounds to ``alerts``.

    The first run saves the customers' ``quartiles``, so incoming data cannot shift the bounds.
    """

    def compute_quartiles() -> DataFrame:
        customers = read_table(spark, customers_path)
        return outliers.quartiles_to_table(
            spark, outliers.learn_quartiles(customers, NUMERIC_ATTRIBUTES)
        )

    quartiles = outliers.quartiles_from_table(
        load_or_compute(spark, f"{output_path}/quartiles", compute_quartiles)
    )
    updates = read_feed(spark, input_path, CUSTOMER_UPDATE_SCHEMA, pace)
    # Deduplicate last, so that state is only kept for alerts, which are rare.
    outlier_values = outliers.find_outlier_values(
        updates, quartiles, keep=["update_id", "id"]
    )
    key_cols = ["update_id", "column_name"]
    alerts = deduplicate_stream(outlier_values, key_cols).select(
        *key_cols, "id", "value", "severity"
    )
    return append_stream(alerts, output_path, "alerts", pace)


def stream_daily_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and F1 per model, income band and scoring date."""
    return run_on_tables(monitor_models, spark, data_dir, "prediction_log")


def stream_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily missing count, range, mean and drift of each numeric attribute in the update feed."""
    return run_on_tables(
        monitor_drift, spark, data_dir, "customer_updates", "campaign_customers"
    )


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the update feed's outliers and extreme values relative to the existing customers."""
    return run_on_tables(
        alert_on_outliers, spark, data_dir, "customer_updates", "campaign_customers"
    )
