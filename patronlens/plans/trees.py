"""Decision tree and random forest jobs: batch scoring, model explanation and measuring data leakage."""

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, avg, col, concat, lit, when

from patronlens.operators import classifiers
from patronlens.operators.classification import set_up_experiment
from patronlens.operators.classifiers import (
    decision_tree,
    fit_classifier,
    model_features,
    predict,
    random_forest,
)
from patronlens.operators.features import feature_columns, require_numeric
from patronlens.operators.sampling import train_test_split
from patronlens.operators.tree_nodes import TreeNodes
from patronlens.plans.inputs import classification_rows, filter_labeled, run_on_tables
from patronlens.runtime.execution import (
    cached_for_iteration,
    get_fit_parallelism,
    map_concurrently,
)
from patronlens.runtime.workspace import new_run_folder
from patronlens.schema import INCOME_BANDS
from patronlens.sources.files import require_empty_folder
from patronlens.sources.models import load_classifier, save_classifier
from patronlens.sources.tables import read_input, table_path, write_table


def train_forest(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    key: str = "row_id",
    num_trees: int = 10,
    max_depth: int = 5,
) -> DataFrame:
    """Fit a random forest on all labeled rows.

    Saves the forest and its feature list to ``model`` and writes the feature importances to ``importance``.
    """
    require_empty_folder(spark, output_path)
    model = _fit_on_labeled_rows(
        read_input(spark, input_path, key),
        random_forest("income", num_trees, max_depth),
        key,
    )
    save_classifier(spark, model, f"{output_path}/model")
    return write_table(
        classifiers.feature_importances(spark, model), f"{output_path}/importance"
    )


def score_customers(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    key: str = "row_id",
) -> DataFrame:
    """Score every row with a saved model and write the predicted income band and probabilities to ``scored``.

    ``label`` holds the actual income band if the input has a valid one, and is null otherwise.
    """
    df = read_input(spark, input_path, key)
    model = load_classifier(spark, model_path)
    require_numeric(df, model_features(model))
    income = col("income") if "income" in map(str.lower, df.columns) else lit(None)
    # Pad with zeros: the model outputs no probability for bands above the highest one seen in training.
    padded_probabilities = concat(
        "probability", array_repeat(lit(0.0), len(INCOME_BANDS))
    )
    scored = predict(model, df).select(
        key,
        when(income.isin(*INCOME_BANDS), income).cast("int").alias("label"),
        "prediction",
        *(
            padded_probabilities[band].alias(f"probability_{band}")
            for band in INCOME_BANDS
        ),
    )
    return write_table(scored, f"{output_path}/scored")


def measure_optimism(
    spark: SparkSession, input_path: str, output_path: str, key: str = "row_id"
) -> DataFrame:
    """Score the same test set with two random forests, one trained without the test rows and one with them.

    Writes both sets of predictions to ``predictions``, and both accuracies and their difference to ``optimism``.
    """
    require_empty_folder(spark, output_path)
    experiment = set_up_experiment(
        read_input(spark, input_path, key), "income", key, INCOME_BANDS
    )

    def fit_forest(df: DataFrame) -> PipelineModel:
        return fit_classifier(
            df, random_forest("income", num_trees=20, max_depth=10), experiment.features
        )

    with cached_for_iteration(experiment.balanced, key) as balanced:
        training_sets = {
            "unseen": train_test_split(balanced, key=key)[0],
            "seen": balanced,
        }
        models = map_concurrently(
            spark, fit_forest, training_sets.values(), get_fit_parallelism(balanced)
        )
    scored = experiment.test
    for name, model in zip(training_sets, models, strict=True):
        scored = (
            predict(model, scored)
            .drop("probability")
            .withColumnRenamed("prediction", f"prediction_{name}")
        )
    predictions = write_table(
        scored.select(
            key, col("income").alias("label"), "prediction_unseen", "prediction_seen"
        ),
        f"{output_path}/predictions",
    )

    unseen_acc, seen_acc = (
        avg((col(f"prediction_{name}") == col("label")).cast("int"))
        for name in training_sets
    )
    optimism = predictions.agg(
        unseen_acc.alias("accuracy_unseen"),
        seen_acc.alias("accuracy_seen"),
        (seen_acc - unseen_acc).alias("optimism"),
    )
    write_table(optimism, f"{output_path}/optimism")
    return predictions


def decision_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a depth-5 decision tree as readable rules, with customer counts per income band at each node."""
    model = _fit_on_labeled_rows(
        classification_rows(spark, data_dir), decision_tree("income"), "row_id"
    )
    return TreeNodes.of(spark, model.stages[-1]).rules(
        spark, model_features(model), INCOME_BANDS
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer attributes by feature importance in a random forest that predicts the income band."""
    model = _fit_on_labeled_rows(
        classification_rows(spark, data_dir), random_forest("income"), "row_id"
    )
    return classifiers.feature_importances(spark, model)


def forest_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, then predict income bands and probabilities for all rows, labeled or not."""
    input_path = table_path(data_dir, "classification_rows")
    folder = new_run_folder(spark, "score_customers")
    train_forest(spark, input_path, folder)
    return score_customers(spark, input_path, f"{folder}/model", folder)


def in_sample_optimism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-sample and in-sample random forest predictions for each test row."""
    return run_on_tables(measure_optimism, spark, data_dir, "classification_rows")


def _fit_on_labeled_rows(
    df: DataFrame, estimator: Estimator, key: str
) -> PipelineModel:
    """Fit on all rows that have an income band, using every column except the key and label as a feature."""
    features = feature_columns(df, [key, "income"])
    require_numeric(filter_labeled(df), features)
    with cached_for_iteration(filter_labeled(df), key) as train_df:
        return fit_classifier(train_df, estimator, features)
