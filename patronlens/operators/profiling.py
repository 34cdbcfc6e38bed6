"""Column-level data profiling.

A value is *present* unless it is null, NaN or infinite. Strings are compared without normalization.
Every DataFrame broadcast here has one row per column.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    log2,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StringType, StructField

from patronlens.functions.bands import bin_edge, bin_index
from patronlens.functions.sql_text import (
    array_sql,
    identifier,
    is_floating,
    valid_value_sql,
)
from patronlens.functions.values import number_at
from patronlens.operators.quantiles import (
    column_quantiles,
    equal_frequency_probabilities,
)
from patronlens.operators.rows import (
    get_fields,
    map_slots_to_names,
    select_finite_values,
    unpivot_columns,
    union_all,
)
from patronlens.runtime.small_tables import create_local_dataframe

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def numeric_summary(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows``, ``n_missing``, range, mean and sample ``stddev`` per group and column.

    The range, mean and standard deviation exclude missing values.
    """
    values = unpivot_columns(select_finite_values(df, cols, keep=by), cols, by)
    summary = values.groupBy(*by, "slot").agg(
        count("*").alias("n_rows"),
        (count("*") - count("value")).alias("n_missing"),
        F.min("value").cast("double").alias("min_value"),
        F.max("value").cast("double").alias("max_value"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("stddev"),
    )
    return map_slots_to_names(summary, cols)


def column_ranges(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Return the minimum and maximum finite value of each column, omitting columns that have none."""
    min_max_exprs = (
        f"array(min({name}), max({name}))" for name in map(identifier, cols)
    )
    ranges = select_finite_values(df, cols).selectExpr(*min_max_exprs).first()
    return {
        name: (low, high)
        for name, (low, high) in zip(cols, ranges, strict=True)
        if low is not None
    }


def profile_table(
    df: DataFrame, cols: Sequence[str] | None = None, identifiers: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows``, ``n_present`` and the exact ``n_distinct`` for each column.

    Numeric columns other than ``identifiers`` also get ``min_value``, ``max_value``, ``mean`` and
    ``stddev``. These are derived from the value counts, so they need no extra scan.
    """
    fields = get_fields(df, cols)
    numeric_cols = [
        f.name
        for f in fields
        if isinstance(f.dataType, NumericType) and f.name not in identifiers
    ]
    numeric_value = when(
        col("column_name").isin(numeric_cols), col("value").cast("double")
    )
    # Values with the same frequency have equal weight, so Spark's numerically stable variance works per group.
    frequency_stats = (
        _value_counts(df, fields)
        .groupBy("column_name", "n_present")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_present").alias("weight"),
            count("n_present").alias("n_distinct"),
            F.min(numeric_value).alias("low"),
            F.max(numeric_value).alias("high"),
            avg(numeric_value).alias("own_mean"),
            var_pop(numeric_value).alias("own_variance"),
        )
    )
    weight = col("weight")
    column_window = Window.partitionBy("column_name")
    with_share = frequency_stats.withColumn(
        "share", weight / F.sum(weight).over(column_window)
    )
    with_mean = with_share.withColumn(
        "mean", F.sum(col("share") * col("own_mean")).over(column_window)
    )
    squared_deviations = weight * (
        col("own_variance") + (col("own_mean") - col("mean")) ** 2
    )
    profile = with_mean.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(weight).alias("n_present"),
        F.sum("n_distinct").alias("n_distinct"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
        F.max("mean").alias("mean"),
        sqrt(try_divide(F.sum(squared_deviations), F.sum(weight) - 1)).alias("stddev"),
    )
    return _add_missing_column_rows(profile, fields).fillna(
        0, ["n_rows", "n_present", "n_distinct"]
    )


def approximate_profile(df: DataFrame, quantile_cols: Sequence[str]) -> DataFrame:
    """Return the exact ``n_present`` and approximate ``n_distinct`` per column; only sketches are shuffled.

    ``quantile_cols`` also get estimates of ``q1``, ``median`` and ``q3``.
    """

    def build_hash_sql(field: StructField) -> str:
        return f"nvl2({valid_value_sql(field)}, xxhash64({identifier(field.name)}), NULL) AS {identifier(field.name)}"

    def build_counts_sql(field: StructField) -> str:
        name = identifier(field.name)
        estimate = f"hll_sketch_estimate(hll_sketch_agg({name}, {_SKETCH_BITS}))"
        return f"count({name}) AS n_present, least({estimate}, count({name})) AS n_distinct"

    report = _aggregate_by_column(
        df.selectExpr(*map(build_hash_sql, df.schema)),
        df.schema.fields,
        build_counts_sql,
    )
    quartiles = column_quantiles(
        df, quantile_cols, equal_frequency_probabilities(4), exact=False
    )
    rows = [(name, *values) for name, values in quartiles.items()]
    quartiles_df = create_local_dataframe(
        df.sparkSession, rows, "column_name string, q1 double, median double, q3 double"
    )
    return report.join(broadcast(quartiles_df), "column_name", "left")


def missing_report(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count nulls, non-finite numbers and blank strings per column, with their total and its fraction of rows."""

    def build_missing_counts_sql(field: StructField) -> str:
        name = identifier(field.name)
        n_blank = (
            f"count_if(trim({name}) = '')"
            if isinstance(field.dataType, StringType)
            else "0L"
        )
        return f"""count(*) AS n_rows, count(*) - count({name}) AS n_null,
            count({name}) - count({valid_value_sql(field)}) AS n_not_finite, {n_blank} AS n_blank"""

    return (
        _aggregate_by_column(df, get_fields(df, cols), build_missing_counts_sql)
        .withColumn("n_missing", col("n_null") + col("n_not_finite") + col("n_blank"))
        .withColumn("missing_share", try_divide("n_missing", "n_rows"))
        .drop("n_rows")
    )


def column_entropy(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Return ``n_distinct``, Shannon ``entropy_bits`` and ``top_share`` (the mode's relative frequency) per column."""
    fields = get_fields(df, cols)
    n_distinct = count("n_present")
    n_values = F.sum("n_present")
    entropy = log2(n_values) - F.sum(col("n_present") * log2("n_present")) / n_values
    entropies = (
        _value_counts(df, fields)
        .groupBy("column_name")
        .agg(
            n_distinct.alias("n_distinct"),
            greatest(least(entropy, log2(n_distinct)), lit(0.0)).alias("entropy_bits"),
            (F.max("n_present") / n_values).alias("top_share"),
        )
    )
    return _add_missing_column_rows(entropies, fields).fillna(
        0, ["n_distinct", "entropy_bits"]
    )


def value_frequencies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return each present ``value`` as a string, with its ``n_rows`` and ``share`` of the column's present values."""
    counts = _value_counts(df, get_fields(df, cols)).filter(
        col("n_present").isNotNull()
    )
    totals = counts.groupBy("column_name").agg(F.sum("n_rows").alias("n_values"))
    return counts.join(broadcast(totals), "column_name").select(
        "column_name",
        "value",
        "n_rows",
        (col("n_rows") / col("n_values")).alias("share"),
    )


def histograms(df: DataFrame, cols: Sequence[str], bins: int = 16) -> DataFrame:
    """Return ``bins`` equal-width, right-closed bins per column with finite values, including empty bins."""
    ranges = column_ranges(df, cols)
    low = number_at("slot", (low for low, _ in ranges.values()))
    high = number_at("slot", (high for _, high in ranges.values()))

    binned = (
        unpivot_columns(select_finite_values(df, cols), ranges)
        .filter(col("value").isNotNull())
        .select(
            "slot",
            bin_index(col("value"), low, high, bins).alias("bin"),
            lit(1).alias("n_rows"),
        )
    )
    all_bins = [
        (slot, index, 0) for slot in range(len(ranges)) for index in range(bins)
    ]
    zero_counts = create_local_dataframe(
        df.sparkSession, all_bins, "slot int, bin int, n_rows int"
    )
    counts = (
        binned.unionByName(zero_counts)
        .groupBy("slot", "bin")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    lower_edge = bin_edge(col("bin"), low, high, bins).alias("lower_edge")
    upper_edge = bin_edge(col("bin") + 1, low, high, bins).alias("upper_edge")
    return map_slots_to_names(
        counts.select("slot", "bin", lower_edge, upper_edge, "n_rows"), ranges
    )


def value_distribution(df: DataFrame, *cols: str, bins: int | None = None) -> DataFrame:
    """Return plot data for ``cols``: histograms if ``bins`` is given, otherwise frequency tables."""
    return histograms(df, cols, bins) if bins else value_frequencies(df, cols)


def _aggregate_by_column(
    df: DataFrame,
    fields: Sequence[StructField],
    agg_sql_fn: Callable[[StructField], str],
) -> DataFrame:
    """Compute each column's aliased SQL aggregates in a single pass, returning one row per ``column_name``."""
    reports_sql = array_sql(
        f"struct({slot} AS slot, {agg_sql_fn(field)})"
        for slot, field in enumerate(fields)
    )
    stats_by_slot = df.selectExpr(f"{reports_sql} AS reports").select(inline("reports"))
    return map_slots_to_names(stats_by_slot, (field.name for field in fields))


def _value_counts(df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Count the values of every column, returning ``column_name``, ``value`` as a string and ``n_rows``.

    ``n_present`` equals ``n_rows``, except that it is null in the row that counts missing values.
    Columns are grouped by type and counted in that type, so only distinct numbers are cast to string.
    """
    names_by_type = defaultdict(list)
    for field in fields:
        is_integer = isinstance(field.dataType, IntegralType)
        names_by_type[
            "bigint" if is_integer else "double" if is_floating(field) else "string"
        ].append(field.name)

    def count_values(data_type: str, names: list[str]) -> DataFrame:
        counts = (
            unpivot_columns(select_finite_values(df, names, data_type), names)
            .groupBy("slot", "value")
            .count()
        )
        return map_slots_to_names(counts, names).selectExpr(
            "column_name",
            "string(value) AS value",
            "count AS n_rows",
            "nvl2(value, count, NULL) AS n_present",
        )

    return union_all(
        count_values(data_type, names) for data_type, names in names_by_type.items()
    )


def _add_missing_column_rows(
    report: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    """Pad a report of at most one row per column to cover every column, even when the input table is empty."""
    names_df = create_local_dataframe(
        report.sparkSession, [(field.name,) for field in fields], "column_name string"
    )
    return names_df.join(broadcast(report), "column_name", "left")
