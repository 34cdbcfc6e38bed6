"""Individual cleaning steps for the raw customer table. See ``preparation`` for multi-step pipelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from patronlens.functions.bands import band_index
from patronlens.functions.values import finite_or_null
from patronlens.operators import outliers
from patronlens.operators.banding import discretize, learn_cuts
from patronlens.operators.encoding import (
    apply_categories,
    learn_categories,
    normalize_dates,
)
from patronlens.operators.imputation import impute_missing
from patronlens.operators.preparation import MIN_ENTROPY_BITS
from patronlens.operators.pruning import (
    classify_columns_by_entropy,
    drop_rejected_columns,
)
from patronlens.operators.rows import (
    drop_columns,
    exclude_rows_with_values,
    select_columns,
)
from patronlens.plans.inputs import load_customers, run_on_tables
from patronlens.runtime.small_tables import create_local_dataframe
from patronlens.schema import (
    CATEGORICAL_COLUMNS,
    MEASURES,
    NUMERIC_ATTRIBUTES,
    SIGNUP_DATE_FORMATS,
)
from patronlens.sources.tables import read_input, write_table, write_tables


def screen_outliers(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write per-customer outlier and extreme-value flags to ``flags``, and unflagged customers to ``kept``."""
    customers_df = read_input(spark, input_path)
    quartiles = outliers.learn_quartiles(customers_df, NUMERIC_ATTRIBUTES)
    tables = {
        "flags": outliers.mark_outliers(customers_df, quartiles).select(
            "id", "is_outlier", "is_extreme"
        ),
        "kept": customers_df.filter(
            ~outliers.any_beyond_fences(customers_df, quartiles)
        ),
    }
    return write_tables(output_path, tables)["flags"]


def separate_outliers(
    spark: SparkSession, input_path: str, output_path: str, exact: bool = False
) -> DataFrame:
    """Split customers by IQR fences and write the ``kept``, ``removed`` and ``quartiles`` tables."""
    customers_df = read_input(spark, input_path)
    quartiles = outliers.learn_quartiles(customers_df, NUMERIC_ATTRIBUTES, exact)
    is_outlier = outliers.any_beyond_fences(customers_df, quartiles)
    tables = {
        "kept": customers_df.filter(~is_outlier),
        "removed": customers_df.filter(is_outlier),
        "quartiles": outliers.quartiles_to_table(spark, quartiles),
    }
    return write_tables(output_path, tables)["kept"]


def code_categories(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Label-encode education and marital status, writing the ``categories`` lookup and per-customer ``codes``."""
    customers_df = read_input(spark, input_path).select("id", *CATEGORICAL_COLUMNS)
    categories_df = write_table(
        learn_categories(customers_df, CATEGORICAL_COLUMNS), f"{output_path}/categories"
    )
    encoded_df = apply_categories(
        customers_df, categories_df, CATEGORICAL_COLUMNS
    ).toDF("id", *(f"{name}_code" for name in CATEGORICAL_COLUMNS))
    return write_table(encoded_df, f"{output_path}/codes")


def prune_columns(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Drop constant and near-constant columns and write the ``classification`` and ``clustering`` tables."""
    customers_df = read_input(spark, input_path)
    statuses = classify_columns_by_entropy(
        customers_df, drop_columns(customers_df, ["id"]).columns, MIN_ENTROPY_BITS
    )
    write_tables(
        output_path,
        {
            task: drop_rejected_columns(customers_df, statuses[task])
            for task in statuses
        },
    )
    report_rows = [
        (task, name, status)
        for task in statuses
        for name, status in statuses[task].items()
    ]
    return create_local_dataframe(
        spark, report_rows, "task string, column_name string, verdict string"
    )


def normalize_signup_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each customer's sign-up date and return it with the matched format."""
    parsed_df = normalize_dates(
        load_customers(spark, data_dir),
        "dt_customer",
        SIGNUP_DATE_FORMATS,
        "matched_format",
    )
    return parsed_df.select(
        "id", col("dt_customer").alias("signup_date"), "matched_format"
    )


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing attributes with the mean or mode, and count the imputed values per customer."""
    attributes = ["year_birth", *CATEGORICAL_COLUMNS, "income", *MEASURES]
    return impute_missing(
        select_columns(load_customers(spark, data_dir), ["id", *attributes]),
        attributes,
        "n_filled",
    )


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier and extreme-value flags for each customer."""
    return run_on_tables(screen_outliers, spark, data_dir, "campaign_customers")


def approx_outlier_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers within the IQR fences computed from approximate quartiles."""
    return run_on_tables(
        separate_outliers, spark, data_dir, "campaign_customers", exact=False
    )


def equal_width_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and value ranges for each pair of equal-width birth-year and income bands.

    Outliers are removed first, since a single extreme value would widen every band.
    """
    customers_df = outliers.flag_outliers(
        load_customers(spark, data_dir), ["year_birth", "income"]
    )
    for flag in ("is_outlier", "is_extreme"):
        customers_df = exclude_rows_with_values(customers_df, flag, [True])
    return (
        discretize(discretize(customers_df, "year_birth"), "income")
        .groupBy("year_birth_band", "income_band")
        .agg(
            count("*").alias("n_customers"),
            F.min("year_birth").alias("first_year"),
            F.max("year_birth").alias("last_year"),
            F.min(finite_or_null("income")).alias("min_income"),
            F.max(finite_or_null("income")).alias("max_income"),
        )
    )


def income_frequency_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of three equal-frequency income bands."""
    return discretize(
        load_customers(spark, data_dir), "income", method="frequency"
    ).select("id", "income_band")


def approx_income_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's approximate income tertile and the two estimated cut points."""
    customers_df = load_customers(spark, data_dir)
    cuts = learn_cuts(customers_df, ["income"], method="frequency", exact=False)[
        "income"
    ]
    low_cut, high_cut = (lit(cut).cast("double") for cut in cuts or (None, None))
    band = band_index(col("income"), cuts)
    return customers_df.select(
        "id",
        band.alias("income_band"),
        low_cut.alias("low_cut"),
        high_cut.alias("high_cut"),
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode education and marital status in alphabetical order, including nonstandard values."""
    return run_on_tables(code_categories, spark, data_dir, "campaign_customers")


def prune_uninformative_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw column's pruning status (constant, low entropy or kept) for classification and clustering."""
    return run_on_tables(prune_columns, spark, data_dir, "campaign_customers")
