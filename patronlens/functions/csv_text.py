"""Strict CSV parsing and validation.

``from_csv`` pads short lines, tolerates stray quotes and accepts numbers such as ``+1``, ``1e3`` and
``NaN``. Ingestion jobs that must detect malformed records need the stricter rules in this module.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

INTEGER_PATTERN = r"\A-?[0-9]++\z"
NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

# An RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
# Digit counts are limited so that a matching number cannot overflow its type.
_SAFE_NUMBER_PATTERNS = {
    "int": "-?[0-9]{1,9}+",
    "bigint": "-?[0-9]{1,18}+",
    "double": r"-?[0-9]{1,300}+(?:\.[0-9]++)?+",
}


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if the quoting is malformed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), transform(raw_fields, _unquote)
    )


def matches_record_pattern(line: Column, schema: StructType, key: str) -> Column:
    """Check a line with one regex that matches nearly all valid lines and no invalid ones. Misses need a full check."""

    def field_pattern(column: StructField) -> str:
        number_pattern = _SAFE_NUMBER_PATTERNS.get(column.dataType.simpleString())
        field = (
            f'(?>{number_pattern}|"(?:{number_pattern})?"|)'
            if number_pattern
            else _FIELD
        )
        return rf'(?!(?:"")?(?:,|\z)){field}' if column.name == key else field

    return line.rlike(rf"\A{','.join(map(field_pattern, schema))}\z")


def is_valid_for_type(text: Column, type_name: Column) -> Column:
    """Check that an int, bigint or double field is empty or a plain in-range number. Other types always pass."""
    return (
        when(text == "", True)
        .when(
            type_name == "int",
            text.rlike(INTEGER_PATTERN) & text.try_cast("int").isNotNull(),
        )
        .when(
            type_name == "bigint",
            text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(),
        )
        .when(
            type_name == "double",
            text.rlike(NUMBER_PATTERN)
            & (F.abs(text.try_cast("double")) < float("inf")),
        )
        .otherwise(True)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
