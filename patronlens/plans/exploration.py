"""Exploratory profiling of the raw customer table, before any cleaning."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.operators import profiling
from patronlens.operators.outliers import fence_report, find_group_outliers
from patronlens.operators.rows import drop_columns, preview
from patronlens.plans.inputs import load_customers, run_on_tables
from patronlens.schema import CAMPAIGN_FLAGS, CATEGORICAL_COLUMNS, NUMERIC_ATTRIBUTES
from patronlens.sources.tables import read_input, write_table

# Numeric ID columns, for which statistics such as the mean are meaningless.
IDENTIFIERS = ("id", "store_id")
CHARTED_ATTRIBUTES = (
    "store_id",
    *CATEGORICAL_COLUMNS,
    "children",
    "complain",
    *CAMPAIGN_FLAGS,
)


def write_profile(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write the ``profile`` of a Parquet or CSV table: per-column counts, range, mean and standard deviation."""
    profile_df = profiling.profile_table(
        read_input(spark, input_path), identifiers=IDENTIFIERS
    )
    return write_table(profile_df, f"{output_path}/profile")


def profile_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each raw column, with exact distinct counts."""
    return run_on_tables(write_profile, spark, data_dir, "campaign_customers")


def approx_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and quartiles per raw column, as a cheaper alternative to the exact profile."""
    return profiling.approximate_profile(
        load_customers(spark, data_dir), NUMERIC_ATTRIBUTES
    )


def preview_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records of the 20 customers with the lowest IDs."""
    return preview(load_customers(spark, data_dir), order_by="id")


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, non-finite numbers and blank strings per raw column to show what needs imputation."""
    return profiling.missing_report(load_customers(spark, data_dir))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frequency tables for bar charts of the categorical attributes."""
    return profiling.value_distribution(
        load_customers(spark, data_dir), *CHARTED_ATTRIBUTES
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 16 equal-width bins for each numeric attribute."""
    return profiling.value_distribution(
        load_customers(spark, data_dir), *NUMERIC_ATTRIBUTES, bins=16
    )


def column_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of each raw column except ``id``."""
    return profiling.column_entropy(
        drop_columns(load_customers(spark, data_dir), ["id"])
    )


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quartiles and the outlier and extreme-value counts for each numeric attribute."""
    return fence_report(load_customers(spark, data_dir), NUMERIC_ATTRIBUTES)


def store_income_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose income is an outlier within their home store."""
    return find_group_outliers(
        load_customers(spark, data_dir).select("id", "store_id", "income"),
        ["store_id"],
        "income",
    )
