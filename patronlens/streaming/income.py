"""Streaming naive Bayes jobs for income scoring and incremental training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from patronlens.functions.values import all_non_negative
from patronlens.operators.bayes import (
    BayesModel,
    class_totals,
    count_classes,
    parameter_table,
)
from patronlens.plans.inputs import (
    filter_valid_for_bayes,
    filter_labeled,
    run_on_tables,
)
from patronlens.schema import (
    CLASSIFICATION_FEATURES,
    CLASSIFICATION_ROW_SCHEMA,
    CUSTOMER_UPDATE_SCHEMA,
    MEASURES,
)
from patronlens.sources.commits import VersionedTable, load_or_compute
from patronlens.sources.tables import read_table
from patronlens.streaming.feeds import (
    AVAILABLE_NOW,
    Pace,
    append_stream,
    read_feed,
    run_stream,
    deduplicate_stream,
)


def score_income_feed(
    spark: SparkSession,
    input_path: str,
    training_path: str,
    output_path: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Predict each incoming record's income band from its measures and append the result to ``scores``.

    The first run trains the ``model`` on the labeled rows at ``training_path``; restarts reuse it.
    """

    def train() -> DataFrame:
        training_df = filter_labeled(read_table(spark, training_path)).filter(
            all_non_negative(MEASURES)
        )
        return count_classes(training_df, "income", MEASURES).fit().table(spark)

    model = BayesModel.from_table(load_or_compute(spark, f"{output_path}/model", train))
    scored = model.transform(read_feed(spark, input_path, CUSTOMER_UPDATE_SCHEMA, pace))
    probability = get("probability", "prediction").alias("probability")
    scores = scored.select("update_id", "id", "prediction", probability)
    return append_stream(
        deduplicate_stream(scores, ["update_id"]), output_path, "scores", pace
    )


def train_on_feed(
    spark: SparkSession, input_path: str, output_path: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """After each micro-batch, publish a naive Bayes ``model`` trained on all labeled rows received so far.

    The streaming state holds one row of sums per class, so earlier rows are never reread.
    """
    training_df = filter_valid_for_bayes(
        read_feed(spark, input_path, CLASSIFICATION_ROW_SCHEMA, pace)
    )
    totals = class_totals(training_df, "income", CLASSIFICATION_FEATURES)
    model_table = VersionedTable(spark, f"{output_path}/model")

    def publish_model(cumulative_totals: DataFrame, batch_id: int) -> None:
        model_table.replace(
            parameter_table(cumulative_totals, CLASSIFICATION_FEATURES), batch_id
        )

    run_stream(
        spark,
        totals.writeStream.outputMode("complete").foreachBatch(publish_model),
        output_path,
        pace,
    )
    return model_table.read(
        if_empty=parameter_table(totals, CLASSIFICATION_FEATURES).schema
    )


def stream_income_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted income band and its probability for each record in the update feed."""
    return run_on_tables(
        score_income_feed, spark, data_dir, "customer_updates", "classification_rows"
    )


def stream_naive_bayes_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's sums, log priors and log weights after training on all labeled rows."""
    return run_on_tables(train_on_feed, spark, data_dir, "classification_rows")
