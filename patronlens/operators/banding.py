"""Discretize numeric columns into ordered, zero-indexed bands. A value equal to a cut point falls in the lower band."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from patronlens.functions.bands import band_index
from patronlens.operators.profiling import column_ranges
from patronlens.operators.quantiles import (
    column_quantiles,
    equal_frequency_probabilities,
)
from patronlens.runtime.execution import cached

Cuts = Mapping[str, Sequence[float]]


def learn_cuts(
    df: DataFrame,
    cols: Sequence[str],
    bins: int = 3,
    method: str = "width",
    exact: bool = True,
) -> Cuts:
    """Compute ``bins - 1`` cut points per column, or none for a column without finite values.

    ``width`` gives equal-width bands. ``frequency`` uses quantiles, which are approximate if ``exact=False``.
    """
    if bins < 2:
        raise ValueError(f"There must be at least 2 bands, not {bins}")
    if method == "width":
        cuts = {
            name: tuple(low + step * (high - low) / bins for step in range(1, bins))
            for name, (low, high) in column_ranges(df, cols).items()
        }
    elif method == "frequency":
        cuts = column_quantiles(df, cols, equal_frequency_probabilities(bins), exact)
    else:
        raise ValueError(
            f"Unknown banding method {method!r}; use 'width' or 'frequency'"
        )
    return {name: cuts.get(name, ()) for name in cols}


def apply_cuts(df: DataFrame, cuts: Cuts) -> DataFrame:
    """Replace each column in ``cuts`` with its band index. Null and non-finite values map to null."""
    return df.withColumns({name: band_index(df[name], cuts[name]) for name in cuts})


def discretize(
    df: DataFrame, col: str, bins: int = 3, method: str = "width"
) -> DataFrame:
    """Add a ``<col>_band`` column using cut points learned from ``df``."""
    return df.withColumn(
        f"{col}_band", band_index(df[col], learn_cuts(df, [col], bins, method)[col])
    )


def derive_label(
    df: DataFrame, col: str, n_classes: int = 3, method: str = "width"
) -> DataFrame:
    """Replace a numeric column with its class label, so the raw value cannot leak into the features."""
    with cached(df.select(col)) as values:
        return apply_cuts(df, learn_cuts(values, [col], n_classes, method))
