"""Mean and mode imputation. Nulls, non-finite numbers and blank strings count as missing values.

Computing and applying fill values are separate steps, so values fitted on one DataFrame can impute another.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct
from pyspark.sql.types import NumericType, StringType, StructField

from patronlens.functions.sql_text import identifier, is_floating, valid_value_sql
from patronlens.operators.rows import get_fields, unpivot_columns

_MAX_COUNTED_CODES = 16


def column_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    """Return the mean of each column's finite values. Raises if a column has none or is not numeric."""
    return column_means_and_modes(df, cols, {})


def column_means_and_modes(
    df: DataFrame, cols: Sequence[str], codes: Mapping[str, Iterable[int]]
) -> dict[str, float | int]:
    """Return the means of ``cols`` and the modes of encoded columns, which contain only the given ``codes``.

    Modes of low-cardinality columns are computed in the same pass as the means.
    """
    low_cardinality = {
        name: code_set
        for name in codes
        if len(code_set := set(codes[name])) <= _MAX_COUNTED_CODES
    }

    def mode_sql(name: str) -> str:
        counts = (
            f"struct(-count_if({identifier(name)} = {c}) AS rarity, {c} AS code)"
            for c in low_cardinality[name]
        )
        return f"array_min(array({', '.join(['struct(0L AS rarity, int(NULL) AS code)', *counts])})).code"

    def mean_sql(field: StructField) -> str:
        value = f"try_cast({valid_value_sql(field)} AS double)"
        # Clamp to [min, max] so floating-point error cannot make a constant column's mean differ from its value.
        return (
            f"least(greatest(avg({value}), min({value})), max({value}))"
            if is_floating(field)
            else f"avg({value})"
        )

    fields = get_fields(df, cols)
    agg_exprs = [*map(mean_sql, fields), *map(mode_sql, low_cardinality)]
    fill_values = (
        _require_fill_values(
            [*cols, *low_cardinality], df.selectExpr(*agg_exprs).first()
        )
        if agg_exprs
        else {}
    )
    # Check types last, because an all-null CSV column is also inferred as string.
    if non_numeric_cols := [
        field.name for field in fields if not isinstance(field.dataType, NumericType)
    ]:
        raise ValueError(
            f"Cannot take the mean of columns that are not numeric: {', '.join(non_numeric_cols)}"
        )
    return fill_values | column_modes(
        df, [name for name in codes if name not in low_cardinality]
    )


def column_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, Any]:
    """Return the modes of same-typed columns, taking the smallest on ties. Raises if a column is entirely missing."""
    if not cols:
        return {}
    counts_df = unpivot_columns(df, cols).groupBy("slot", "value").count()
    valid_df = counts_df.filter(
        f"{_missing_to_null_sql(counts_df.schema['value'])} IS NOT NULL"
    )
    modes = dict(
        valid_df.groupBy("slot")
        .agg(min_by("value", struct(-col("count"), "value")))
        .collect()
    )
    return _require_fill_values(cols, [modes.get(i) for i in range(len(cols))])


def fill_missing(
    df: DataFrame, fill_values: Mapping[str, Any], count_col: str | None = None
) -> DataFrame:
    """Replace missing values with each column's fill value. A column filled with a float becomes double.

    If ``count_col`` is given, add a column with that name counting the imputed values in each row.
    """
    value_exprs = dict(
        zip(
            fill_values,
            map(_missing_to_null_sql, get_fields(df, fill_values)),
            strict=True,
        )
    )
    columns = {
        name: coalesce(F.expr(value_exprs[name]), lit(value))
        for name, value in fill_values.items()
    }
    if count_col:
        columns[count_col] = F.expr(
            " + ".join(
                ["0", *(f"int({expr} IS NULL)" for expr in value_exprs.values())]
            )
        )
    return df.withColumns(columns)


def impute_missing(
    df: DataFrame, cols: Sequence[str], count_col: str | None = None
) -> DataFrame:
    """Impute numeric columns with their unrounded mean and string columns with their mode."""
    numeric_cols = [
        field.name
        for field in get_fields(df, cols)
        if isinstance(field.dataType, NumericType)
    ]
    categorical_cols = [name for name in cols if name not in numeric_cols]
    return fill_missing(
        df,
        column_means(df, numeric_cols) | column_modes(df, categorical_cols),
        count_col,
    )


def _missing_to_null_sql(field: StructField) -> str:
    """Return a SQL expression that converts the column's missing values to null."""
    name = identifier(field.name)
    return (
        f"if(trim({name}) != '', {name}, NULL)"
        if isinstance(field.dataType, StringType)
        else valid_value_sql(field)
    )


def _require_fill_values(cols: Sequence[str], values: Sequence[Any]) -> dict[str, Any]:
    fill_values = dict(zip(cols, values, strict=True))
    if empty_cols := [name for name, value in fill_values.items() if value is None]:
        raise ValueError(
            f"Cannot fill columns that have no value at all: {', '.join(empty_cols)}"
        )
    return fill_values
