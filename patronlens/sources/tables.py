"""Read and write Parquet and CSV tables."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from patronlens.operators.lookups import join_lookup
from patronlens.operators.ranking import running_totals
from patronlens.runtime.execution import map_concurrently
from patronlens.runtime.workspace import new_run_folder
from patronlens.sources.commits import VersionedTable, get_current_folder
from patronlens.sources.files import iter_child_names

# RFC 4180 with a header: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# NaN and infinity as written by Python tools. Java's spellings are also accepted.
_NON_FINITE_OPTIONS = {"nanValue": "nan", "positiveInf": "inf", "negativeInf": "-inf"}
_CSV_FILENAME_PATTERN = re.compile(
    r"\.csv(\.(gz|bz2|zst|lz4|snappy|deflate))?$", re.IGNORECASE
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named Parquet table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether ``path``, or the first data file under it, has a CSV extension."""
    if _CSV_FILENAME_PATTERN.search(path):
        return True
    data_files = (
        name
        for name in iter_child_names(spark, path)
        if not name.startswith(("_", "."))
    )
    return bool(_CSV_FILENAME_PATTERN.search(next(data_files, "")))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, or CSV with a header and inferred schema. For a committed output, read the current version."""
    if folder := get_current_folder(spark, path):
        return (
            read_csv(spark, folder)
            if is_csv(spark, folder)
            else VersionedTable(spark, path).read()
        )
    return read_csv(spark, path) if is_csv(spark, path) else spark.read.parquet(path)


def read_input(spark: SparkSession, path: str, key: str | None = None) -> DataFrame:
    """Like ``read_table``, for a job that makes several passes over a few columns at a time.

    CSV is staged as Parquet in the shared folder to avoid parsing it on every pass. If the ``key``
    column is missing, it is generated by numbering the rows in file order.
    """
    df = read_table(spark, path)
    if key and key.lower() not in map(str.lower, df.columns):
        df = add_file_order_row_numbers(df, key)
    elif not is_csv(spark, get_current_folder(spark, path) or path):
        return df
    return write_table(df, new_run_folder(spark, "input"))


def add_file_order_row_numbers(
    scan_df: DataFrame, output_column: str, per_file: bool = False
) -> DataFrame:
    """Add 1-based row numbers to a file scan, ordered by file and position, either globally or per file.

    Files may be split across any number of tasks. A first pass counts the rows in each split, and only those
    counts are accumulated and joined back. If Spark splits the files differently on the second pass, which can
    happen for small inputs when the cluster is resized, the job fails rather than assigning wrong row numbers.
    """
    split_keys = ["_file", "_block"]
    split_metadata = col("_metadata.file_path").alias("_file"), col(
        "_metadata.file_block_start"
    ).alias("_block")
    indexed_df = scan_df.select(
        "*", *split_metadata, monotonically_increasing_id().alias("_position")
    )
    split_sizes = indexed_df.groupBy(split_keys).agg(
        F.min("_position").alias("_first"), count("*").alias("_rows")
    )
    split_sizes = write_table(
        split_sizes, new_run_folder(scan_df.sparkSession, "splits")
    )
    offsets = running_totals(
        split_sizes,
        ["_file"] if per_file else [],
        ["_block"],
        ["_rows"],
        slice_by=col("_file"),
    )

    row_in_split = col("_position") - col("_first") + 1
    split_error = raise_error(
        "The input was split anew between two readings; set spark.sql.files.minPartitionNum"
    )
    row_number = when(
        row_in_split.between(1, col("_rows")),
        col("running__rows") - col("_rows") + row_in_split,
    ).otherwise(split_error)
    return join_lookup(indexed_df, offsets, split_keys, "left").select(
        row_number.alias(output_column), *scan_df.columns
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV with a header. If no schema is given it is inferred, which costs an extra pass.

    Multiline records are not supported, so that large files can be split across tasks.
    """
    return spark.read.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        **_CSV_OPTIONS,
        **_NON_FINITE_OPTIONS,
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder of CSV files with headers and read it back with the same schema."""
    df.write.csv(path, **_CSV_OPTIONS)
    return read_csv(df.sparkSession, path, df.schema)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(folder: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write new Parquet tables concurrently, each to ``folder/<name>``, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    written_tables = map_concurrently(
        spark, lambda name: write_table(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, written_tables, strict=True))
