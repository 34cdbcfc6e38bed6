"""Outlier detection using interquartile range (IQR) fences.

A value is *extreme* if it lies more than ``extreme_factor`` IQRs below Q1 or above Q3, and an *outlier*
if it lies more than ``outlier_factor`` IQRs out and is not extreme. Null and non-finite values are
neither. Nothing is flagged when the IQR is zero; otherwise every 1 in a sparse binary column would be.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_if, expr, when

from patronlens.functions.sql_text import identifier, number, valid_value_sql
from patronlens.functions.values import finite_or_null, all_not_null, number_at
from patronlens.operators.lookups import join_lookup
from patronlens.operators.quantiles import (
    QUARTILES,
    Quantiles,
    column_quantiles,
    grouped_quantiles,
)
from patronlens.operators.rows import (
    get_fields,
    map_slots_to_names,
    select_finite_values,
    unpivot_columns,
)
from patronlens.runtime.small_tables import collect_bounded, create_local_dataframe

OUTLIER, EXTREME = "outlier", "extreme"
OUTLIER_FACTOR = 3.0
EXTREME_FACTOR = 6.0


def learn_quartiles(
    df: DataFrame, cols: Sequence[str], exact: bool = True
) -> Quantiles:
    """Compute the first and third quartile of each column that has finite values."""
    return column_quantiles(df, cols, QUARTILES, exact)


def quartiles_to_table(spark: SparkSession, quartiles: Quantiles) -> DataFrame:
    """Convert quartiles to a DataFrame with one row per column: ``column_name``, ``q1`` and ``q3``."""
    rows = [(name, q1, q3) for name, (q1, q3) in quartiles.items()]
    return create_local_dataframe(
        spark, rows, "column_name string, q1 double, q3 double"
    )


def quartiles_from_table(df: DataFrame) -> Quantiles:
    """Load quartiles from a DataFrame produced by ``quartiles_to_table``."""
    return {row.column_name: (row.q1, row.q3) for row in collect_bounded(df, "columns")}


def any_beyond_fences(
    df: DataFrame, quartiles: Quantiles, factor: float = OUTLIER_FACTOR
) -> Column:
    """Return a non-null predicate for rows with any value more than ``factor`` IQRs below Q1 or above Q3."""
    return _any_true(_beyond_fences_sql(df, quartiles, factor))


def all_within_fences(quartiles: Quantiles, factor: float = OUTLIER_FACTOR) -> Column:
    """Return the negation of ``any_beyond_fences`` as plain range predicates. Columns must already be imputed."""
    predicates = (
        f"{identifier(name)} >= {number(low)} AND {identifier(name)} <= {number(high)}"
        for name, (low, high) in _compute_fences(quartiles, factor).items()
    )
    return expr(" AND ".join(["true", *predicates]))


def flag_outliers(
    df: DataFrame,
    cols: Sequence[str],
    outlier_factor: float = OUTLIER_FACTOR,
    extreme_factor: float = EXTREME_FACTOR,
    exact: bool = True,
) -> DataFrame:
    """Add ``is_outlier`` and ``is_extreme`` using quartiles computed from ``df``."""
    return mark_outliers(
        df, learn_quartiles(df, cols, exact), outlier_factor, extreme_factor
    )


def mark_outliers(
    df: DataFrame,
    quartiles: Quantiles,
    outlier_factor: float = OUTLIER_FACTOR,
    extreme_factor: float = EXTREME_FACTOR,
) -> DataFrame:
    """Add ``is_outlier`` and ``is_extreme``, each true if any value in the row qualifies under ``quartiles``."""
    beyond_inner, beyond_outer = (
        _beyond_fences_sql(df, quartiles, k) for k in (outlier_factor, extreme_factor)
    )
    between_fences = (
        f"{inner} AND NOT {outer}"
        for inner, outer in zip(beyond_inner, beyond_outer, strict=True)
    )
    return df.withColumns(
        {"is_outlier": _any_true(between_fences), "is_extreme": _any_true(beyond_outer)}
    )


def find_outlier_values(
    df: DataFrame, quartiles: Quantiles, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns, ``column_name``, ``value`` and ``severity`` for each value outside the fences."""
    cols = list(_compute_fences(quartiles, OUTLIER_FACTOR))

    def exceeds_fences(factor: float) -> Column:
        fences = _compute_fences(quartiles, factor).values()
        low = number_at("slot", (low for low, _ in fences))
        high = number_at("slot", (high for _, high in fences))
        return (F.col("value") < low) | (F.col("value") > high)

    outliers = unpivot_columns(
        select_finite_values(df, cols, keep=keep), cols, keep
    ).filter(exceeds_fences(OUTLIER_FACTOR))
    severity = when(exceeds_fences(EXTREME_FACTOR), EXTREME).otherwise(OUTLIER)
    return map_slots_to_names(
        outliers.withColumns(
            {"value": F.col("value").cast("double"), "severity": severity}
        ),
        cols,
    )


def fence_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the exact ``q1`` and ``q3``, ``n_outliers`` and ``n_extreme`` for each column."""
    quartiles = learn_quartiles(df, cols)
    counts = (
        find_outlier_values(df, quartiles)
        .groupBy("column_name")
        .agg(
            count_if(F.col("severity") == OUTLIER).alias("n_outliers"),
            count_if(F.col("severity") == EXTREME).alias("n_extreme"),
        )
    )
    quartiles_df = quartiles_to_table(
        df.sparkSession, dict.fromkeys(cols, (None, None)) | quartiles
    )
    return quartiles_df.join(broadcast(counts), "column_name", "left").fillna(
        0, ["n_outliers", "n_extreme"]
    )


def find_group_outliers(
    df: DataFrame, group_cols: Sequence[str], col: str
) -> DataFrame:
    """Return the rows whose ``col`` is outside their group's fences, with ``q1``, ``q3`` and ``severity``."""
    valid_rows = df.filter(all_not_null(group_cols))
    quartiles = grouped_quantiles(
        valid_rows, group_cols, col, dict(zip(("q1", "q3"), QUARTILES, strict=True))
    )
    return (
        join_lookup(valid_rows, quartiles, group_cols)
        .select(*df.columns, "q1", "q3", _outlier_severity(col).alias("severity"))
        .filter(F.col("severity").isNotNull())
    )


def _compute_fences(
    quartiles: Quantiles, factor: float
) -> dict[str, tuple[float, float]]:
    return {
        name: (q1 - factor * (q3 - q1), q3 + factor * (q3 - q1))
        for name, (q1, q3) in quartiles.items()
        if q1 < q3
    }


def _beyond_fences_sql(df: DataFrame, quartiles: Quantiles, factor: float) -> list[str]:
    """Build a SQL predicate per column with fences, matching finite values strictly outside them."""
    fences = _compute_fences(quartiles, factor)
    return [
        f"({valid_value_sql(field)} < {number(low)} OR {valid_value_sql(field)} > {number(high)})"
        for field, (low, high) in zip(
            get_fields(df, fences), fences.values(), strict=True
        )
    ]


def _any_true(conditions: Iterable[str]) -> Column:
    return expr(f"({' OR '.join(['false', *conditions])}) IS TRUE")


def _outlier_severity(col: str) -> Column:
    """Classify ``col`` as ``extreme``, ``outlier`` or null, using the row's ``q1`` and ``q3`` columns."""
    value = finite_or_null(col)
    q1 = F.col("q1")
    q3 = F.col("q3")

    def exceeds_fences(factor: float) -> Column:
        margin = factor * (q3 - q1)
        return (q1 < q3) & ((value < q1 - margin) | (value > q3 + margin))

    return when(exceeds_fences(EXTREME_FACTOR), EXTREME).when(
        exceeds_fences(OUTLIER_FACTOR), OUTLIER
    )
