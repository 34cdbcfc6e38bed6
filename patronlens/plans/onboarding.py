"""Predict income bands and segments for new customers using models trained on existing customers."""

from dataclasses import dataclass
from operator import call

from pyspark.sql import DataFrame, SparkSession

from patronlens.functions.values import finite_or_null, all_not_null
from patronlens.operators.centers import Centers
from patronlens.operators.classifiers import (
    Classifier,
    fit_classifier,
    predict,
    random_forest,
)
from patronlens.operators.clustering import kmeans
from patronlens.operators.outliers import all_within_fences, learn_quartiles
from patronlens.operators.preparation import Recipe
from patronlens.operators.rows import latest_per_key
from patronlens.plans.inputs import run_on_tables
from patronlens.runtime.execution import (
    cached_for_iteration,
    get_fit_parallelism,
    map_concurrently,
)
from patronlens.schema import MEASURES, UPDATE_ORDER
from patronlens.sources.commits import (
    VersionedTable,
    get_current_folder,
    publish,
    run_once,
)
from patronlens.sources.models import load_classifier, save_classifier
from patronlens.sources.tables import read_input, read_table, write_table, write_tables


def learn_customer_models(
    spark: SparkSession, input_path: str, output_path: str, overwrite: bool = False
) -> DataFrame:
    """Fit imputation means, income cut points, a random forest and cluster centers on raw customers.

    Saves them together as ``model`` and returns the centers. Fails if a model already exists, unless
    ``overwrite`` is set.
    """

    def fit_and_save(folder: str) -> None:
        CustomerModels.learn(read_input(spark, input_path)).save(spark, folder)

    return read_table(
        spark,
        f"{publish(spark, f'{output_path}/model', fit_and_save, overwrite)}/centers",
    )


def score_raw_customers(
    spark: SparkSession, input_path: str, model_path: str, output_path: str
) -> DataFrame:
    """Write each raw record's income band and segment to ``scored``, using a saved model without refitting."""
    if not (folder := get_current_folder(spark, model_path)):
        raise FileNotFoundError(f"There is no model at {model_path}")
    scored_df = CustomerModels.load(spark, folder).score(
        read_input(spark, input_path), "id"
    )
    return write_table(scored_df, f"{output_path}/scored")


def score_new_customers(
    spark: SparkSession, input_path: str, customers_path: str, output_path: str
) -> DataFrame:
    """Publish the income band and segment of each customer found only in the update feed to ``scored``.

    Each customer is scored on their latest update. The first run trains the ``model`` on the existing
    customers; later runs reuse the saved model. Updates are never used for training.
    """
    customers_df = read_input(spark, customers_path)
    updates_df = read_input(spark, input_path)
    model_folder = run_once(
        spark,
        f"{output_path}/model",
        lambda folder: CustomerModels.learn(customers_df).save(spark, folder),
    )
    valid_updates_df = updates_df.filter(all_not_null(["id"])).select(
        "id", *UPDATE_ORDER, "income", *MEASURES
    )
    new_customers_df = latest_per_key(valid_updates_df, ["id"], UPDATE_ORDER).join(
        customers_df, "id", "left_anti"
    )
    scored_table = VersionedTable(spark, f"{output_path}/scored")
    scored_table.replace(
        CustomerModels.load(spark, model_folder).score(
            new_customers_df, "id", "update_id"
        )
    )
    return scored_table.read()


def score_new_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new customer's reported income band, predicted income band and segment."""
    return run_on_tables(
        score_new_customers, spark, data_dir, "customer_updates", "campaign_customers"
    )


@dataclass(frozen=True)
class CustomerModels:
    """Artifacts for scoring raw records: imputation means, income cut points, a random forest and cluster centers."""

    recipe: Recipe
    forest: Classifier
    centers: Centers

    @classmethod
    def learn(cls, customers: DataFrame) -> "CustomerModels":
        """Fit on the unscaled measures of customers with a finite income and no null or outlier measures."""
        is_complete = finite_or_null("income").isNotNull() & all_not_null(MEASURES)
        complete_df = customers.select("id", "income", *MEASURES).filter(is_complete)
        with cached_for_iteration(
            complete_df.filter(
                all_within_fences(learn_quartiles(complete_df, MEASURES))
            ),
            "id",
        ) as train_df:
            recipe = Recipe.learn(train_df, filled=MEASURES, banded=["income"])
            fit_tasks = (
                lambda: fit_classifier(
                    recipe.transform(train_df), random_forest("income"), MEASURES
                ),
                lambda: kmeans(train_df, MEASURES),
            )
            return cls(
                recipe,
                *map_concurrently(
                    train_df.sparkSession,
                    call,
                    fit_tasks,
                    get_fit_parallelism(train_df),
                ),
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CustomerModels":
        """Load the models written by ``save``."""
        pivoted_centers = (
            read_table(spark, f"{folder}/centers")
            .groupBy("cluster")
            .pivot("feature", list(MEASURES))
        )
        return cls(
            Recipe.from_table(read_table(spark, f"{folder}/recipe")),
            load_classifier(spark, f"{folder}/forest"),
            Centers.from_rows(pivoted_centers.max("center"), "cluster", MEASURES),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the ``recipe``, ``forest`` and ``centers`` to ``folder``."""
        write_tables(
            folder,
            {
                "recipe": self.recipe.table(spark),
                "centers": self.centers.describe(spark),
            },
        )
        save_classifier(spark, self.forest, f"{folder}/forest")

    def score(self, df: DataFrame, *kept: str) -> DataFrame:
        """Return the ``kept`` columns, ``label`` (the band of a finite income), ``prediction`` and ``cluster``."""
        prepared_df = self.recipe.transform(df.select(*kept, "income", *MEASURES))
        scored_df = self.centers.transform(predict(self.forest, prepared_df))
        return scored_df.withColumnRenamed("income", "label").select(
            *kept, "label", "prediction", "cluster"
        )
