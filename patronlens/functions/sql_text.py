"""Helpers that render identifiers, literals and small expressions as Spark SQL strings.

Expressions with one term per column are built as SQL strings: a string reaches the JVM in a single call,
whereas every ``Column`` operator takes several.
"""

import math
from collections.abc import Iterable
from numbers import Integral

from pyspark.sql.types import DoubleType, FloatType, StructField

INFINITY = "double('inf')"


def identifier(name: str) -> str:
    """Quote a column name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float) -> str:
    """Return a bigint or double literal that represents ``value`` exactly."""
    if isinstance(value, Integral):
        return f"{int(value)}L"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{float(value)}')"


def array_sql(exprs: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(exprs)})"


def number_array(values: Iterable[float]) -> str:
    """Build a SQL array of numeric literals."""
    return array_sql(map(number, values))


def is_floating(field: StructField) -> bool:
    """Return whether the field has a floating-point type, and so can hold NaN or infinity."""
    return isinstance(field.dataType, FloatType | DoubleType)


def finite_or_null_sql(expr: str) -> str:
    """Wrap a numeric SQL expression so that NaN and infinite values become null."""
    return f"if(abs({expr}) < {INFINITY}, {expr}, NULL)"


def valid_value_sql(field: StructField) -> str:
    """Return SQL for a column of any type, replacing NaN and infinite values with null."""
    return (
        finite_or_null_sql(identifier(field.name))
        if is_floating(field)
        else identifier(field.name)
    )
