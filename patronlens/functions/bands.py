"""Column expressions for binning numeric values."""

import math
import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, rint, try_divide, when


def band_index(value: Column, cut_points: Iterable[float]) -> Column:
    """Count the distinct cut points strictly below the value (right-closed bands); null if it is not finite."""
    band = when(value == -math.inf, lit(None).cast("int"))
    for index, upper_bound in enumerate(sorted({*cut_points, sys.float_info.max})):
        band = band.when(value <= upper_bound, index)
    return band


def bin_edge(index: Column, low: Column, high: Column, n_bins: int) -> Column:
    """Return the lower edge of bin ``index`` among ``n_bins`` equal-width bins from ``low`` to ``high``."""
    return low + index * (high - low) / n_bins


def bin_index(value: Column, low: Column, high: Column, n_bins: int) -> Column:
    """Assign a value to a right-closed, equal-width bin between ``low`` and ``high``. Bin 0 includes ``low``.

    Division is only used to find the closest edge. The value is then compared with that edge exactly as
    ``bin_edge`` computes it, so rounding errors cannot put it in the wrong bin.
    """
    closest_edge = rint(try_divide(value - low, high - low) * n_bins).cast("int")
    is_at_or_below_edge = value <= bin_edge(closest_edge, low, high, n_bins)
    return least(
        greatest(closest_edge - is_at_or_below_edge.cast("int"), lit(0)),
        lit(n_bins - 1),
    )
