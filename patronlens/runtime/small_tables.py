"""Helpers for moving small data, such as model parameters, between the Python driver and Spark."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Classes, segments and category levels are model parameters. A column with higher cardinality than this
# is an identifier or a continuous measure that was passed by mistake.
MAX_MODEL_ROWS = 10_000


def collect_bounded(
    df: DataFrame, description: str, max_rows: int = MAX_MODEL_ROWS
) -> list[Row]:
    """Collect all rows to the driver. Raises ``ValueError`` rather than truncating if ``max_rows`` is exceeded."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
