"""Predicates, normalization and lookups for scalar values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, lower, nullif, trim

from patronlens.functions.sql_text import identifier, finite_or_null_sql, number_array


def finite_or_null(column: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    return expr(finite_or_null_sql(f"double({identifier(column)})"))


def normalize_text(column: str) -> Column:
    """Trim and lowercase a text column, returning null if the result is empty."""
    return lower(nullif(trim(column), lit("")))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where no column is null. Unlike ``dropna``, this supports predicate pushdown."""
    return expr(" AND ".join(f"{identifier(column)} IS NOT NULL" for column in columns))


def all_non_negative(columns: Iterable[str]) -> Column:
    """Return true where every column is at least 0. As a filter, it also drops nulls and can be pushed down."""
    return expr(" AND ".join(f"{identifier(column)} >= 0" for column in columns))


def number_at(index_col: str, numbers: Iterable[float]) -> Column:
    """Look up a value in ``numbers`` by the zero-based index in ``index_col``."""
    return expr(f"double({number_array(numbers)}[{identifier(index_col)}])")
