"""Income class balancing and customer train/test splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronlens.operators import sampling
from patronlens.plans.inputs import classification_rows, run_on_tables
from patronlens.schema import INCOME_BANDS
from patronlens.sources.commits import publish
from patronlens.sources.tables import read_csv, read_input, write_csv, write_tables

PILOT_CLASS_SIZE = 80


def export_balanced(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    overwrite: bool = False,
    class_size: int | None = None,
) -> DataFrame:
    """Downsample the three income classes to equal size by lowest ``row_id`` and export them as the ``balanced`` CSV.

    The target is the minority class size, or ``class_size`` if given, which every class must reach. Raises if an
    export exists unless ``overwrite`` is set, in which case it remains current until the new one is complete.
    """
    input_df = read_input(spark, input_path, "row_id")
    if class_size is None:
        balanced_df = sampling.balance_classes(
            input_df, "income", "row_id", INCOME_BANDS
        )
    else:
        balanced_df = sampling.downsample_to_size(
            input_df, "income", "row_id", class_size, INCOME_BANDS
        )
    export_path = publish(
        spark,
        f"{output_path}/balanced",
        lambda path: write_csv(balanced_df, path),
        overwrite,
    )
    return read_csv(spark, export_path, balanced_df.schema)


def split_customers(
    spark: SparkSession, input_path: str, output_path: str, key: str = "id"
) -> DataFrame:
    """Write about 70% of the rows to ``train``, each assigned to one of five folds, and the rest to ``test``."""
    assigned_df = sampling.assign_subsets(read_input(spark, input_path, key), key)
    train_df = assigned_df.filter(col("subset") == "train").drop("subset")
    test_df = assigned_df.filter(col("subset") == "test").drop("subset", "fold")
    write_tables(output_path, {"train": train_df, "test": test_df})
    return assigned_df.select(key, "subset", "fold")


def class_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each income class and the number of rows that balancing would drop."""
    return sampling.balance_report(
        classification_rows(spark, data_dir), "income", INCOME_BANDS
    )


def export_balanced_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the classification rows to three equal classes, export them to CSV and read them back."""
    return run_on_tables(export_balanced, spark, data_dir, "classification_rows")


def sized_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a balanced pilot sample of the first 80 rows per income class. Raise if a class has fewer."""
    return run_on_tables(
        export_balanced,
        spark,
        data_dir,
        "classification_rows",
        class_size=PILOT_CLASS_SIZE,
    )


def seeded_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance classes exactly using a seeded random sample, which avoids bias toward early rows."""
    labels_df = classification_rows(spark, data_dir).select("row_id", "income")
    return sampling.draw_balanced(labels_df, "income", "row_id", INCOME_BANDS)


def approx_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance classes approximately using seeded Bernoulli sampling, which requires no ranking."""
    labels_df = classification_rows(spark, data_dir).select("row_id", "income")
    return sampling.thin_classes(labels_df, "income", "row_id", INCOME_BANDS)


def split_and_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's subset and fold, both determined solely by the customer ID."""
    return run_on_tables(split_customers, spark, data_dir, "campaign_customers")
