"""Transform raw customer records into numeric feature tables for classification and clustering."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from patronlens.operators.encoding import (
    apply_levels,
    load_declared_levels,
    learn_levels,
)
from patronlens.operators.preparation import PreparationSpec, Recipe, prepare_features
from patronlens.operators.rows import drop_columns
from patronlens.plans.inputs import run_on_tables
from patronlens.schema import (
    CAMPAIGN_FLAGS,
    CATEGORICAL_COLUMNS,
    MEASURES,
    NUMERIC_ATTRIBUTES,
)
from patronlens.sources.commits import VersionedTable, load_or_compute
from patronlens.sources.tables import read_input, read_table, write_csv

# Intentionally excluded: the store and sign-up date (uninformative), the remarks, the two constant
# bookkeeping columns, and the complaint flag (near-constant).
CUSTOMER_SPEC = PreparationSpec(
    key="id",
    label="income",
    banded=("year_birth",),
    categories=CATEGORICAL_COLUMNS,
    measures=MEASURES,
    flags=CAMPAIGN_FLAGS,
)


def prepare_customers(
    spark: SparkSession,
    input_path: str,
    levels_path: str,
    output_path: str,
    task: str = "classification",
    band_method: str = "width",
) -> DataFrame:
    """Prepare a raw Parquet or CSV table for ``classification`` or ``clustering`` and write it to ``prepared`` as CSV.

    ``levels_path`` holds the category levels allowed by the sign-up form, with their codes.
    """
    levels = load_declared_levels(read_table(spark, levels_path), CATEGORICAL_COLUMNS)
    spec = replace(CUSTOMER_SPEC, band_method=band_method)
    prepared_df = prepare_features(read_input(spark, input_path), spec, task, levels)
    write_csv(prepared_df, f"{output_path}/prepared")
    return prepared_df


def prepare_any_table(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    task: str = "classification",
    key: str = "id",
    label: str = "income",
    banded: Sequence[str] = (),
    ignored: Sequence[str] = (),
) -> DataFrame:
    """Prepare a table with any schema as ``prepare_customers`` does, inferring column roles from data types.

    Strings are encoded in alphabetical order. Constant and near-constant columns are dropped, as are dates
    and the ``ignored`` columns, which should include free text and any identifiers other than the key.
    """
    df = drop_columns(read_input(spark, input_path, key), ignored)
    spec = PreparationSpec.infer(df, key, label, banded, task)
    prepared_df = prepare_features(df, spec, task, learn_levels(df, spec.categories))
    return write_csv(prepared_df, f"{output_path}/prepared")


def prepare_arrivals(
    spark: SparkSession,
    input_path: str,
    customers_path: str,
    levels_path: str,
    output_path: str,
) -> DataFrame:
    """Prepare incoming records for scoring, using imputation means and band cut points from existing customers.

    The first run fits these and saves them as ``recipe``. Later runs reuse them, so a record is transformed
    the same way regardless of when it arrives. Each run deduplicates its records and upserts them into ``prepared``.
    """

    def fit_recipe() -> DataFrame:
        customers_df = read_input(spark, customers_path)
        return Recipe.learn(
            customers_df, NUMERIC_ATTRIBUTES, banded=("year_birth", "income")
        ).table(spark)

    recipe = Recipe.from_table(
        load_or_compute(spark, f"{output_path}/recipe", fit_recipe)
    )
    levels = load_declared_levels(read_table(spark, levels_path), CATEGORICAL_COLUMNS)
    updates_df = read_input(spark, input_path).select(
        "update_id", "id", "year_birth", *CATEGORICAL_COLUMNS, "income", *MEASURES
    )
    prepared_table = VersionedTable(spark, f"{output_path}/prepared")
    prepared_table.upsert(
        recipe.transform(apply_levels(updates_df, levels).distinct()), ["update_id"]
    )
    return prepared_table.read()


def prepare_classification_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numeric customer features with nulls imputed, outliers removed and income binned as a three-class label."""
    table_names = ("campaign_customers", "category_levels")
    return run_on_tables(
        prepare_customers, spark, data_dir, *table_names, task="classification"
    )


def prepare_clustering_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared customers without campaign flags, downsampled to income bands of equal size."""
    table_names = ("campaign_customers", "category_levels")
    return run_on_tables(
        prepare_customers, spark, data_dir, *table_names, task="clustering"
    )


def prepare_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare each record in the update feed using the recipe fitted on existing customers."""
    table_names = ("customer_updates", "campaign_customers", "category_levels")
    return run_on_tables(prepare_arrivals, spark, data_dir, *table_names)
