"""Helpers for selecting, filtering, combining and reshaping DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructField

from patronlens.functions.sql_text import array_sql, identifier, valid_value_sql


def preview(df: DataFrame, n: int = 20, order_by: str | None = None) -> DataFrame:
    """Return the first ``n`` rows. The result is deterministic given a unique ``order_by`` column.

    That column is scanned first to find an upper bound, so the full scan can skip nearly all data.
    """
    if order_by is None:
        return df.limit(n)
    sort_col = F.col(order_by)
    first_rows = df.select(sort_col).orderBy(sort_col).take(n)
    upper_bound = first_rows[-1][0] if first_rows else None
    return (
        df.filter(sort_col.isNull() | (sort_col <= upper_bound))
        .orderBy(sort_col)
        .limit(n)
    )


def select_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Select columns by literal name, so a dot in a CSV header is not parsed as struct field access."""
    return df.selectExpr(*map(identifier, cols))


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop the given columns. Unknown names raise, so a typo cannot leak the label into the features."""
    return df.drop(*select_columns(df, cols).columns)


def get_fields(df: DataFrame, cols: Iterable[str] | None = None) -> list[StructField]:
    """Return the schema fields of the given columns, or of all columns by default."""
    return (df if cols is None else select_columns(df, cols)).schema.fields


def select_finite_values(
    df: DataFrame,
    cols: Iterable[str],
    as_type: str = "double",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns, plus ``cols`` cast to ``as_type`` with NaN and infinities replaced by null."""
    cast_exprs = (
        f"CAST({valid_value_sql(field)} AS {as_type}) AS {identifier(field.name)}"
        for field in get_fields(df, cols)
    )
    return df.selectExpr(*map(identifier, keep), *cast_exprs)


def exclude_rows_with_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Filter out rows where ``col`` is in ``values``, keeping rows where it is null."""
    return df.filter(F.col(col).isNull() | ~F.col(col).isin(*values))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` values. Nulls sort lowest.

    Partial aggregation emits one row per key from each task, so hot keys do not skew the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    )
    return select_columns(latest_df.select(*keys, "_latest.*"), df.columns)


def unpivot_columns(
    df: DataFrame, cols: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``cols`` to long format: the ``keep`` columns, ``slot`` (the index in ``cols``) and ``value``.

    Unlike with ``DataFrame.unpivot``, a few aggregates over this output compile to a single tight loop.
    Aggregate by ``slot`` first, then call ``map_slots_to_names`` on the result.
    """
    values_sql = array_sql(map(identifier, cols))
    return df.selectExpr(
        *map(identifier, keep), f"posexplode({values_sql}) AS (slot, value)"
    )


def map_slots_to_names(
    df: DataFrame, names: Iterable[str], alias: str = "column_name"
) -> DataFrame:
    """Replace the ``slot`` index from ``unpivot_columns`` with the corresponding name."""
    name_expr = lit(list(names)).cast("array<string>")[F.col("slot")]
    return df.withColumn("slot", name_expr).withColumnRenamed("slot", alias)
