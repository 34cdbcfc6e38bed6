"""Read CSV exports as numbered text lines, validate the lines and infer column types.

Lines have the columns ``file_name``, ``line_no`` (1-based; line 1 is the header) and ``line``.
For lines read from CSV files, ``file_name`` is the full path, since files in different folders may share a name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    format_string,
    lit,
    min_by,
    nullif,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from patronlens.functions.csv_text import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    is_valid_for_type,
    matches_record_pattern,
    split_fields,
)
from patronlens.functions.sql_text import identifier
from patronlens.runtime.small_tables import create_local_dataframe
from patronlens.sources.tables import is_csv, add_file_order_row_numbers

LINE_KEY = ["file_name", "line_no"]
SKIPPED, BAD_SHAPE, BAD_VALUE, GOOD = STATUSES = (
    "skipped",
    "bad_shape",
    "bad_value",
    "good",
)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a folder of CSV files, or deduplicated lines from a Parquet table."""
    if not is_csv(spark, path):
        return spark.read.parquet(path).select(*LINE_KEY, "line").distinct()
    return read_file_lines(spark, path)


def read_file_lines(
    spark: SparkSession, path: str, file_names: Sequence[str] | None = None
) -> DataFrame:
    """Read the lines at ``path`` without shuffling the text. If ``file_names`` is given, open only those files."""
    text_df = spark.read.text(path)
    file_name = col("_metadata.file_path")
    if file_names is not None:
        text_df = text_df.filter(file_name.isin(*file_names))
    lines = text_df.select(file_name.alias("file_name"), col("value").alias("line"))
    return add_file_order_row_numbers(lines, "line_no", per_file=True).select(
        *LINE_KEY, "line"
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``file_name``, ``n_bytes`` and ``modified_at`` for each non-empty file at ``path`` without opening it."""
    files = spark.read.format("binaryFile").load(path).filter(col("length") > 0)
    return files.select("_metadata.file_path", "length", "modificationTime").toDF(
        "file_name", "n_bytes", "modified_at"
    )


def file_digests(lines: DataFrame) -> DataFrame:
    """Compute a ``digest`` of the lines and line numbers for each ``file_name``."""
    return lines.groupBy("file_name").agg(
        bit_xor(xxhash64("line_no", "line")).alias("digest")
    )


def validate_lines(lines: DataFrame, schema: StructType, key: str) -> DataFrame:
    """Validate lines against ``schema``, adding a ``status`` and, if invalid, a ``reason``. Supports streaming.

    Headers and empty lines are ``skipped``. A line is ``bad_shape`` unless it has one field per column,
    and ``bad_value`` if its ``key`` is empty or a number is invalid for its column type. Cache the
    result before filtering on it, or predicate pushdown duplicates the checks in the filter.
    """
    line, fields = col("line"), col("_fields")
    is_skipped = (col("line_no") == 1) | line.isNull() | (line == "")
    fast_path_status = when(is_skipped, SKIPPED).when(
        matches_record_pattern(line, schema, key), GOOD
    )
    needs_field_checks = col("status").isNull()

    def describe_type_error(text: Column, index: Column) -> Column:
        type_name = lit([column.dataType.simpleString() for column in schema])[index]
        return when(
            ~is_valid_for_type(text, type_name),
            concat_ws(" is no ", lit(schema.names)[index], type_name),
        )

    reason = (
        when(fields.isNull(), "broken quoting")
        .when(
            size(fields) != len(schema),
            format_string(f"%d fields instead of {len(schema)}", size(fields)),
        )
        .when(fields[schema.names.index(key)] == "", f"{key} is empty")
        .otherwise(
            nullif(array_join(transform(fields, describe_type_error), "; "), lit(""))
        )
    )
    field_check_status = (
        when(col("reason").isNull(), GOOD)
        .when(size(fields) == len(schema), BAD_VALUE)
        .otherwise(BAD_SHAPE)
    )
    return (
        lines.withColumn("status", fast_path_status)
        .withColumn("_fields", when(needs_field_checks, split_fields(line)))
        .withColumn("reason", when(needs_field_checks, reason))
        .withColumn("status", coalesce("status", field_check_status))
        .drop("_fields")
    )


def parse_valid_records(validated_lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse valid lines into typed records with their file name and line number. Empty fields become null."""
    valid_df = validated_lines.filter(col("status") == GOOD).select(
        *LINE_KEY, split_fields(col("line")).alias("fields")
    )
    cast_exprs = (
        f"try_cast(nullif(get(fields, {i}), '') AS {column.dataType.simpleString()}) AS {identifier(column.name)}"
        for i, column in enumerate(schema)
    )
    return valid_df.selectExpr(*LINE_KEY, *cast_exprs)


def get_quarantined_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their file name, line number, text, status and reason."""
    return validated_lines.filter(col("status").isin(BAD_SHAPE, BAD_VALUE)).select(
        *LINE_KEY, "line", "status", "reason"
    )


def count_lines_by_status(validated_lines: DataFrame) -> DataFrame:
    """Count the lines in each file, both in total (``n_lines``) and by status."""
    counts = (
        count_if(col("status") == status).alias(f"n_{status}") for status in STATUSES
    )
    return validated_lines.groupBy("file_name").agg(
        count("*").alias("n_lines"), *counts
    )


def infer_field_types(lines: DataFrame, width: int) -> DataFrame:
    """Infer each field's name and type, with supporting counts, from the lines that have ``width`` fields.

    The name is the most frequent header value, with ties broken by code point order. The type is
    the narrowest of int, bigint, double and string that can hold every value.
    """
    tokenized = lines.select(
        (col("line_no") == 1).alias("is_header"),
        split_fields(col("line")).alias("fields"),
    )
    well_formed_fields = when(size("fields") == width, col("fields"))
    cells = tokenized.select(
        "is_header", posexplode(well_formed_fields).alias("slot", "text")
    )

    text = col("text")
    integer_kind = (
        when(text.try_cast("int").isNotNull(), "int")
        .when(text.try_cast("bigint").isNotNull(), "bigint")
        .otherwise("huge")
    )
    kind = (
        when(col("is_header"), "header")
        .when(text == "", "empty")
        .when(text.rlike(INTEGER_PATTERN), integer_kind)
        .when(text.rlike(NUMBER_PATTERN), "decimal")
        .otherwise("other")
    )
    kind_counts = cells.groupBy(
        "slot", kind.alias("kind"), when(col("is_header"), text).alias("name")
    ).count()
    field_positions = create_local_dataframe(
        lines.sparkSession, [(position,) for position in range(width)], "slot int"
    )

    def count_values(*kinds: str) -> Column:
        return F.sum(when(col("kind").isin(*kinds), col("count")).otherwise(0))

    inferred_type = (
        when(count_values("other") > 0, "string")
        .when(count_values("decimal", "huge") > 0, "double")
        .when(count_values("bigint") > 0, "bigint")
        .when(count_values("int") > 0, "int")
        .otherwise("string")
    )
    header_sort_key = when(col("kind") == "header", struct(-col("count"), "name"))
    return (
        kind_counts.unionByName(field_positions, allowMissingColumns=True)
        .groupBy((col("slot") + 1).alias("field_no"))
        .agg(
            min_by("name", header_sort_key).alias("column_name"),
            inferred_type.alias("inferred_type"),
            count_values("empty").alias("n_empty"),
            count_values("int", "bigint", "huge").alias("n_integer"),
            count_values("decimal").alias("n_decimal"),
            count_values("other").alias("n_other"),
        )
    )
