"""Feature selection that drops constant and low-entropy columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from patronlens.operators.profiling import column_entropy
from patronlens.operators.rows import drop_columns

CONSTANT = "constant"
LOW_ENTROPY = "low_entropy"
KEPT = "kept"


def classify_columns_by_entropy(
    df: DataFrame, cols: Sequence[str], min_bits: Mapping[str, float]
) -> dict[str, dict[str, str]]:
    """Classify each column as ``constant``, ``low_entropy`` or ``kept`` for each named entropy threshold.

    Entropy is computed once, regardless of the number of thresholds.
    """
    entropies = {row.column_name: row for row in column_entropy(df, cols).collect()}

    def classify(name: str, threshold: float) -> str:
        if entropies[name].n_distinct <= 1:
            return CONSTANT
        return LOW_ENTROPY if entropies[name].entropy_bits < threshold else KEPT

    return {
        key: {name: classify(name, threshold) for name in cols}
        for key, threshold in min_bits.items()
    }


def drop_rejected_columns(df: DataFrame, statuses: Mapping[str, str]) -> DataFrame:
    """Drop the columns whose status is not ``kept``."""
    return drop_columns(
        df, [name for name, status in statuses.items() if status != KEPT]
    )


def drop_low_entropy(df: DataFrame, cols: Sequence[str], min_bits: float) -> DataFrame:
    """Drop the columns in ``cols`` that are constant or have a Shannon entropy below ``min_bits``."""
    return drop_rejected_columns(
        df, classify_columns_by_entropy(df, cols, {"limit": min_bits})["limit"]
    )


def drop_constant(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop columns with at most one distinct non-missing value."""
    return drop_low_entropy(df, df.columns if cols is None else cols, min_bits=0)
