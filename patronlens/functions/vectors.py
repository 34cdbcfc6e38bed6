"""Distances and linear scores over feature columns, written as plain arithmetic for Spark codegen.

Null features are treated as NaN, which propagates to the result. This avoids a null check per term and,
combined with using arrays instead of structs, makes the generated code several times smaller and faster.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    expr,
    lit,
    nanvl,
    try_element_at,
)

from patronlens.functions.sql_text import array_sql, identifier, number, number_array

# Above this many terms, unrolled distances are too large for the JVM to compile, so a loop is used instead.
_MAX_UNROLLED_TERMS = 200


def squared_distances(
    features: Sequence[str],
    points: Sequence[Sequence[float]],
    offsets: Sequence[float] | None = None,
) -> Column:
    """Return an array of squared Euclidean distances to fixed points, adding each point's offset if given."""
    rows = [
        [*map(float, point), float(offsets[i]) if offsets else 0.0]
        for i, point in enumerate(points)
    ]

    def distance_sql(*constants: str) -> str:
        *point, offset = constants
        squares = (
            f"pow({_value(name)} - {coordinate}, 2D)"
            for name, coordinate in zip(features, point, strict=True)
        )
        return " + ".join([*squares, offset])

    if len(rows) * len(features) <= _MAX_UNROLLED_TERMS:
        # The slice prevents the optimizer from inlining the array into every expression that uses it.
        return F.slice(
            expr(array_sql(distance_sql(*map(number, row)) for row in rows)),
            1,
            len(rows),
        )
    loop_body = distance_sql(*(f"_point[{i}]" for i in range(len(features) + 1)))
    return expr(
        f"transform({array_sql(map(number_array, rows))}, _point -> {loop_body})"
    )


def dot_product(features: Sequence[str], weights: Iterable[float | str]) -> Column:
    """Return the weighted sum of the features. Each weight is a number or a column name."""
    factors = (
        identifier(weight) if isinstance(weight, str) else number(float(weight))
        for weight in weights
    )
    return expr(
        " + ".join(
            f"{_value(name)} * {factor}"
            for name, factor in zip(features, factors, strict=True)
        )
    )


def argmin(values: Column, ids: Iterable[int]) -> Column:
    """Return the id at the position of the array's first minimum, or null if the values are NaN."""
    return _lookup_id(array_min(values), values, ids)


def argmax(values: Column, ids: Iterable[int]) -> Column:
    """Return the id at the position of the array's first maximum, or null if the values are NaN."""
    return _lookup_id(array_max(values), values, ids)


def _lookup_id(value: Column, values: Column, ids: Iterable[int]) -> Column:
    position = array_position(values, nanvl(value, lit(None)))
    return try_element_at(expr(number_array(ids)), position.cast("int"))


def _value(name: str) -> str:
    return f"coalesce(double({identifier(name)}), double('nan'))"
