"""Naive Bayes income band classifiers. Training has a closed-form solution, so results are exact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, get

from patronlens.functions.values import all_non_negative, finite_or_null, all_not_null
from patronlens.operators import bayes, metrics
from patronlens.operators.banding import derive_label, learn_cuts
from patronlens.operators.classification import DEFAULT_GRIDS
from patronlens.operators.imputation import column_means, fill_missing
from patronlens.operators.preparation import Recipe
from patronlens.operators.sampling import balanced_sample_predicate, train_test_split
from patronlens.operators.tuning import cross_validate_bayes
from patronlens.plans.inputs import (
    classification_rows,
    load_customers,
    filter_valid_for_bayes,
    run_on_tables,
)
from patronlens.runtime.execution import cached
from patronlens.runtime.workspace import materialize
from patronlens.schema import CLASSIFICATION_FEATURES, INCOME_BANDS, MEASURES
from patronlens.sources.tables import read_input, write_table


def with_known_income_band(raw_df: DataFrame) -> DataFrame:
    """Filter to customers with a finite income and valid measures, and replace income with its tertile."""
    valid_df = raw_df.filter(
        all_non_negative(MEASURES) & finite_or_null("income").isNotNull()
    )
    return derive_label(valid_df, "income", method="frequency")


def report_income_predictability(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Report how well shopping behavior predicts the income band, given a raw Parquet or CSV table.

    Imputes and bins income, balances the classes, splits the data and trains naive Bayes on the measures.
    Writes the test set ``predictions`` and their ``confusion_matrix``.
    """
    valid_df = (
        read_input(spark, input_path)
        .select("id", "income", *MEASURES)
        .filter(all_non_negative(MEASURES))
    )
    with cached(valid_df.select("id", "income")) as incomes_df:
        fill_values = column_means(incomes_df, ["income"])
        label_recipe = Recipe(
            fill_values,
            learn_cuts(
                fill_missing(incomes_df, fill_values), ["income"], method="frequency"
            ),
        )
        sample_predicate = balanced_sample_predicate(
            label_recipe.transform(incomes_df), "income", "id"
        )
    train_df, test_df = train_test_split(
        label_recipe.transform(valid_df).filter(sample_predicate), key="id"
    )
    scored_df = (
        bayes.count_classes(train_df, "income", MEASURES).fit().transform(test_df)
    )

    output_df = scored_df.select(
        "id", col("income").alias("label"), "prediction", "probability"
    )
    predictions_df = write_table(output_df, f"{output_path}/predictions")
    confusion_df = metrics.confusion_matrix(metrics.confusion_counts(predictions_df))
    report_df = metrics.class_metrics(
        write_table(confusion_df, f"{output_path}/confusion_matrix")
    )
    return report_df.select("label", "support", "precision", "recall", "f1", "fpr")


def raw_to_income_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and false positive rate per income band from the raw table."""
    return run_on_tables(
        report_income_predictability, spark, data_dir, "campaign_customers"
    )


def naive_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log priors and log weights of a naive Bayes model trained on all labeled rows."""
    valid_df = filter_valid_for_bayes(classification_rows(spark, data_dir))
    totals_df = bayes.class_totals(valid_df, "income", CLASSIFICATION_FEATURES)
    return bayes.parameter_table(totals_df, CLASSIFICATION_FEATURES).drop("feature_sum")


def naive_bayes_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accuracy of each smoothing value on each of five folds and identify the best value."""
    valid_df = filter_valid_for_bayes(classification_rows(spark, data_dir))
    smoothing_grid = DEFAULT_GRIDS["bayes"]["smoothing"]
    cv_result, _ = cross_validate_bayes(
        valid_df, "income", smoothing_grid, CLASSIFICATION_FEATURES, "row_id"
    )
    return cv_result.table(spark)


def predict_missing_income_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely income band, with its probability, for each customer with missing income."""
    raw_df = load_customers(spark, data_dir)
    model = bayes.count_classes(
        with_known_income_band(raw_df), "income", MEASURES
    ).fit()
    scored_df = model.transform(raw_df.filter(finite_or_null("income").isNull()))
    return scored_df.select(
        "id", "prediction", get("probability", "prediction").alias("probability")
    )


def store_income_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count correct test set predictions per store for the store-level model and the global model."""
    customers_df = (
        load_customers(spark, data_dir)
        .select("id", "store_id", "income", *MEASURES)
        .filter(all_not_null(["store_id"]))
    )
    train_df, test_df = train_test_split(with_known_income_band(customers_df), key="id")
    store_totals_df = materialize(
        bayes.class_totals(train_df, "income", MEASURES, by=["store_id"])
    )
    global_model = bayes.merge_class_totals(store_totals_df, MEASURES).fit()

    scored_df = global_model.transform(
        bayes.predict_per_group(
            test_df, store_totals_df, ["store_id"], MEASURES, INCOME_BANDS
        )
    )
    return scored_df.groupBy("store_id", "n_train").agg(
        count("*").alias("n_test"),
        count_if(col("group_prediction") == col("income")).alias("n_correct_local"),
        count_if(col("prediction") == col("income")).alias("n_correct_global"),
    )
