"""Loaders and filters for the customer tables, shared by several jobs."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from patronlens.functions.values import all_non_negative
from patronlens.operators.centers import Centers
from patronlens.operators.sampling import filter_class
from patronlens.runtime.workspace import new_run_folder
from patronlens.schema import CLASSIFICATION_FEATURES, INCOME_BANDS, MEASURES
from patronlens.sources.tables import load_table, table_path


def run_on_tables(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    *table_names: str,
    **options: Any
) -> DataFrame:
    """Run a job on the named tables in ``data_dir``, writing its output to a new run folder."""
    input_paths = (table_path(data_dir, name) for name in table_names)
    return job(spark, *input_paths, new_run_folder(spark, job.__name__), **options)


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw customer table."""
    return load_table(spark, data_dir, "campaign_customers")


def clustering_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the numeric feature table for clustering."""
    return load_table(spark, data_dir, "clustering_rows")


def classification_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the numeric feature table for classification, including rows without a valid income band."""
    return load_table(spark, data_dir, "classification_rows")


def filter_labeled(df: DataFrame) -> DataFrame:
    """Keep the classification rows that have a valid income band."""
    return filter_class(df, "income", *INCOME_BANDS)


def filter_valid_for_bayes(df: DataFrame) -> DataFrame:
    """Keep labeled rows with no negative features (such as refunds), since Naive Bayes treats features as counts."""
    return filter_labeled(df).filter(all_non_negative(CLASSIFICATION_FEATURES))


def persona_centers(personas_df: DataFrame) -> Centers:
    """Convert the manually defined personas to cluster centers over the shopping measures."""
    return Centers.from_rows(personas_df, "persona_id", MEASURES)
