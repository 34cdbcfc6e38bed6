"""Column-level and grouped quantiles.

Spark's exact ``percentile`` is avoided because it holds all distinct values of a group in one buffer.
Probabilities are ``Fraction`` objects, so a position such as ``(n - 1) / 3`` is exact and floating-point
rounding cannot shift a cut point that falls on a data value.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, when

from patronlens.functions.values import finite_or_null
from patronlens.operators.order_statistics import OrderStatistics
from patronlens.operators.ranking import running_totals
from patronlens.operators.rows import select_finite_values

Quantiles = dict[str, tuple[float, ...]]

QUARTILES = (Fraction(1, 4), Fraction(3, 4))

# Maximum rank error of an approximate quantile, as a fraction of the value count.
RANK_ERROR = 0.002


def equal_frequency_probabilities(n_bins: int) -> tuple[Fraction, ...]:
    """Return the probabilities that split a distribution into ``n_bins`` equal-frequency bins."""
    return tuple(Fraction(i, n_bins) for i in range(1, n_bins))


def column_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probabilities: Sequence[Fraction],
    exact: bool = True,
) -> Quantiles:
    """Compute linearly interpolated quantiles of each column's finite values, omitting columns with none.

    With ``exact=False``, results are approximate within ``RANK_ERROR`` and require fewer scans.
    """
    statistics = OrderStatistics(select_finite_values(df, cols))
    positions = {
        name: [(count - 1) * probability for probability in probabilities]
        for name, count in statistics.counts.items()
        if count
    }
    ranks = [
        (name, round_fn(p))
        for name in positions
        for p in positions[name]
        for round_fn in (math.floor, math.ceil)
    ]
    values = statistics.select(ranks, 0.0 if exact else RANK_ERROR)

    def interpolate(name: str, position: Fraction) -> float:
        lower = values[name, math.floor(position)]
        upper = values[name, math.ceil(position)]
        return float(
            Fraction(lower) + (Fraction(upper) - Fraction(lower)) * (position % 1)
        )

    return {
        name: tuple(interpolate(name, position) for position in positions[name])
        for name in positions
    }


def grouped_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of ``col`` per group, one column per named probability.

    Handles high-cardinality and heavily skewed grouping keys.
    """
    values_df = df.select(*group_cols, finite_or_null(col).alias("_value")).filter(
        F.col("_value").isNotNull()
    )
    ranked_df = running_totals(
        values_df.groupBy(*group_cols, "_value").count(),
        group_cols,
        ["_value"],
        ["count"],
    )

    def build_quantile_expr(probability: Fraction) -> Column:
        scaled_position = f"(total_count - 1) * {probability.numerator}"
        rank = expr(f"{scaled_position} DIV {probability.denominator}")
        remainder = F.max(expr(f"{scaled_position} % {probability.denominator}"))
        lower = F.min(when(F.col("running_count") > rank, F.col("_value")))
        upper = F.min(when(F.col("running_count") > rank + 1, F.col("_value")))
        return (
            lower
            + (coalesce(upper, lower) - lower) * remainder / probability.denominator
        )

    return ranked_df.groupBy(*group_cols).agg(
        *(build_quantile_expr(p).alias(name) for name, p in probabilities.items())
    )
