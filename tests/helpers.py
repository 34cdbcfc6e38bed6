"""Test helpers for reading tables locally and comparing results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.read_parquet(str(path)).create(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_sql_to_pandas(
    statement: str, data_dir: str, key: str | None = None
) -> pd.DataFrame:
    """Return the result of ``run_sql`` as a pandas DataFrame, optionally indexed and sorted by ``key``."""
    table = run_sql(statement, data_dir)
    return to_indexed_pandas(table, key) if key else table.to_pandas()


def to_indexed_pandas(table: pa.Table, *key: str) -> pd.DataFrame:
    """Convert an Arrow table to pandas, indexed and sorted by ``key``, which must be unique."""
    indexed = table.to_pandas().set_index(list(key)).sort_index()
    assert indexed.index.is_unique
    return indexed


def collect_sorted_rows(df: DataFrame, *cols: str) -> list[tuple]:
    """Collect a DataFrame, or the given columns, as sorted tuples with nulls first."""
    return _sort_rows(map(tuple, (df.select(*cols) if cols else df).collect()))


def collect_column(df: DataFrame, col: str) -> list:
    """Collect a column's values, preserving row order."""
    return [row[col] for row in df.collect()]


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_cols = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    tables = (
        _sort_rows(zip(*t.select(sort_cols).to_pydict().values(), strict=True))
        for t in (actual, expected)
    )
    for actual_row, expected_row in zip(*tables, strict=True):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{sort_cols}: {actual_row} is not {expected_row}"


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
