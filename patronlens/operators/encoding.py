"""Categorical encoding and date parsing for string columns, ignoring case and leading or trailing spaces."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    map_from_arrays,
    raise_error,
    trim,
    try_element_at,
    when,
)

from patronlens.functions.dates import parse_date_with_formats, detect_date_format
from patronlens.functions.values import normalize_text
from patronlens.operators.lookups import join_lookup
from patronlens.operators.ranking import rank_within_groups
from patronlens.operators.rows import map_slots_to_names, unpivot_columns
from patronlens.runtime.small_tables import collect_bounded

Levels = Mapping[str, Mapping[str, int]]


def load_declared_levels(levels_df: DataFrame, cols: Sequence[str]) -> Levels:
    """Load each column's level-to-code mapping from rows of ``attribute``, ``level_name`` and ``level_no``."""
    rows = collect_bounded(
        levels_df.filter(F.col("attribute").isin(*cols)), "category levels"
    )
    return {
        name: {row.level_name: row.level_no for row in rows if row.attribute == name}
        for name in cols
    }


def learn_levels(df: DataFrame, cols: Sequence[str]) -> Levels:
    """Collect the codes from ``learn_categories`` as level mappings. Intended for low-cardinality columns."""
    return (
        load_declared_levels(
            learn_categories(df, cols).toDF("attribute", "level_name", "level_no"), cols
        )
        if cols
        else {}
    )


def apply_levels(df: DataFrame, levels: Levels) -> DataFrame:
    """Replace categorical values with their declared codes. Null and unknown values become null."""
    return df.withColumns(
        {name: _lookup_level_code(name, codes) for name, codes in levels.items()}
    )


def learn_categories(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Index each column's categories from 0 in code point order, as ``column_name``, ``category`` and ``code``.

    Free text can have as many categories as rows, so the result stays a distributed DataFrame.
    """
    values_df = map_slots_to_names(unpivot_columns(df, cols).distinct(), cols)
    categories_df = (
        values_df.select("column_name", normalize_text("value").alias("category"))
        .dropna()
        .distinct()
    )
    ranked_df = rank_within_groups(
        categories_df, ["column_name"], ["category"], "place"
    )
    return ranked_df.select(
        "column_name", "category", (F.col("place") - 1).cast("int").alias("code")
    )


def apply_categories(
    df: DataFrame, categories_df: DataFrame, cols: Sequence[str]
) -> DataFrame:
    """Replace strings with their codes from ``learn_categories``. Blank and unseen values become null."""
    encoded_df = df
    for name in cols:
        codes_df = categories_df.filter(F.col("column_name") == name).select(
            F.col("category").alias(name), F.col("code").alias("_code")
        )
        joined_df = join_lookup(
            encoded_df.withColumn(name, normalize_text(name)), codes_df, [name], "left"
        )
        encoded_df = joined_df.withColumn(name, F.col("_code")).select(*df.columns)
    return encoded_df


def ordinal_encode(
    df: DataFrame, col: str, order: Sequence[str] | None = None
) -> DataFrame:
    """Replace each category with its index in ``order``, which defaults to code point order.

    Null and blank strings become null. If ``order`` is given, a category missing from it fails the query.
    """
    if order is None:
        return apply_categories(df, learn_categories(df, [col]), [col])
    code = _lookup_level_code(
        col, {level.strip(" ").lower(): i for i, level in enumerate(order)}
    )
    unseen_error = raise_error(concat(lit(f"Unseen category in {col}: "), F.col(col)))
    return df.withColumn(
        col, when(normalize_text(col).isNotNull(), coalesce(code, unseen_error))
    )


def normalize_dates(
    df: DataFrame, col: str, formats: Sequence[str], format_col: str | None = None
) -> DataFrame:
    """Parse a string column as dates using the first matching format. Unparseable values become null.

    If ``format_col`` is given, add a column with that name containing the matched format.
    """
    trimmed = trim(col)
    extra_cols = (
        {format_col: detect_date_format(trimmed, formats)} if format_col else {}
    )
    return df.withColumns(
        {col: parse_date_with_formats(trimmed, formats), **extra_cols}
    )


def _lookup_level_code(col: str, codes: Mapping[str, int]) -> Column:
    code_map = map_from_arrays(lit(list(codes)), lit(list(codes.values()))).cast(
        "map<string, int>"
    )
    return try_element_at(code_map, lower(trim(col)))
