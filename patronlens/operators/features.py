"""Validate, scale and assemble feature columns."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from patronlens.functions.sql_text import array_sql, identifier, number, valid_value_sql
from patronlens.operators.profiling import numeric_summary
from patronlens.operators.rows import drop_columns, get_fields

FEATURE_VECTOR = "features"


def feature_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the column names in schema order, omitting ``exclude`` (typically the key and label)."""
    return drop_columns(df, exclude).columns


def require_numeric(df: DataFrame, features: Sequence[str]) -> None:
    """Raise ``ValueError`` unless every feature is a finite number in every row.

    The missing-value filter is pushed down to the scan, so integer columns are checked from Parquet null counts alone.
    """
    fields = get_fields(df, features)
    if non_numeric_cols := [
        field.name for field in fields if not isinstance(field.dataType, NumericType)
    ]:
        raise ValueError(f"Features are not numeric: {', '.join(non_numeric_cols)}")
    missing_exprs = [f"{valid_value_sql(field)} IS NULL" for field in fields]
    if (
        invalid_row := df.filter(" OR ".join(missing_exprs))
        .selectExpr(*missing_exprs)
        .first()
    ):
        invalid_cols = (
            name
            for name, is_missing in zip(features, invalid_row, strict=True)
            if is_missing
        )
        raise ValueError(
            f"Features hold null or non-finite values: {', '.join(invalid_cols)}"
        )


def feature_vector(features: Sequence[str], offset: float = 0.0) -> Column:
    """Build an unscaled MLlib feature vector. Takes a third of the time of ``VectorAssembler``."""
    offset_sql = f" + {number(offset)}" if offset else ""
    values = expr(
        array_sql(f"double({identifier(name)}){offset_sql}" for name in features)
    )
    return array_to_vector(values).alias(
        FEATURE_VECTOR, metadata={"ml_attr": {"num_attrs": len(features)}}
    )


def assemble_features(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Add a ``features`` vector assembled from all columns not in ``exclude``, in schema order."""
    return df.select("*", feature_vector(feature_columns(df, exclude)))


@dataclass(frozen=True)
class Scaling:
    """Standardization parameters: a mean and a scale (``units``) for each feature."""

    features: Sequence[str]
    means: np.ndarray
    units: np.ndarray

    def transform(self, df: DataFrame) -> DataFrame:
        """Standardize each feature by subtracting its mean and dividing by its scale."""
        return df.withColumns(
            {
                name: expr(
                    f"({identifier(name)} - {number(mean)}) * {number(1 / scale)}"
                )
                for name, mean, scale in zip(
                    self.features, self.means, self.units, strict=True
                )
            }
        )

    def restore(self, points: np.ndarray) -> np.ndarray:
        """Inverse-transform standardized points to the original feature scale."""
        return points * self.units + self.means


def standard_scaling(df: DataFrame, features: Sequence[str]) -> Scaling:
    """Fit a scaler to mean 0 and sample standard deviation 1. Constant features are scaled to 0."""
    params = {
        row.column_name: (
            (row.mean, row.stddev) if row.stddev else (row.min_value or 0.0, 1.0)
        )
        for row in numeric_summary(df, features).collect()
    }
    return Scaling(
        tuple(features),
        *np.array([params.get(name, (0.0, 1.0)) for name in features]).T,
    )
