"""K-th smallest values of large columns, without sorting or shuffling rows.

One scan builds a histogram of every column. Each further scan filters to the buckets that contain a
target rank and splits them 4,096 ways, until the value is known. Two or three scans give exact results on
typical data, and one usually gives a close estimate. Tasks only output histograms, whose size is bounded
regardless of the number of rows.
"""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from patronlens.functions.sql_text import identifier, number, number_array
from patronlens.operators.rows import unpivot_columns

_SMALL_VALUE_LIMIT = 1024
# Every small integer has its own bucket. Larger magnitudes use log-scale buckets, each 0.4% wider than
# the last, so the column's range does not need to be known in advance.
_INITIAL_BUCKET_SQL = f"""CASE WHEN abs(double(value)) < {_SMALL_VALUE_LIMIT} THEN floor(value) + ceil(value)
    ELSE signum(value) * (2 * {_SMALL_VALUE_LIMIT} + floor(256 * ln(abs(double(value)) / {_SMALL_VALUE_LIMIT}))) END"""
_FAN_OUT = 4096


@dataclass(frozen=True)
class _Bucket:
    """A histogram bucket of one column's values from ``low`` to ``high``, with ranks starting at ``first_rank``."""

    column: str
    first_rank: int
    size: int
    low: float
    high: float

    @property
    def condition(self) -> str:
        """SQL predicate matching the rows whose value is in this bucket."""
        name = identifier(self.column)
        return f"({name} >= {number(self.low)} AND {name} <= {number(self.high)})"

    def value_near(self, rank: int, tolerance: int) -> float | None:
        """Return a bucket bound known to be within ``tolerance`` ranks of a ``rank`` in this bucket, or None."""
        if rank - self.first_rank <= tolerance or self.low == self.high:
            return self.low
        return (
            self.high if self.first_rank + self.size - 1 - rank <= tolerance else None
        )


class OrderStatistics:
    """Finds values by rank in all columns of a DataFrame at once.

    The columns must be either all integers or all finite doubles. Nulls are ignored. ``counts`` holds
    the non-null count of each column.
    """

    def __init__(self, df: DataFrame):
        self._df = df
        histograms = _compute_histograms(
            df, _INITIAL_BUCKET_SQL, [(column, 0) for column in df.columns]
        )
        self._first_buckets = dict(zip(df.columns, histograms, strict=True))
        self.counts = {
            column: sum(b.size for b in buckets)
            for column, buckets in self._first_buckets.items()
        }

    def select(
        self, ranks: Iterable[tuple[str, int]], rank_error: float = 0.0
    ) -> dict[tuple[str, int], float]:
        """Return the value for each ``(column, rank)`` pair, where rank 0 is the smallest.

        A value's true rank may be off by up to ``rank_error`` times the column's non-null count.
        """
        pending = {}
        for column, rank in ranks:
            if not 0 <= rank < self.counts[column]:
                raise IndexError(
                    f"{column} has {self.counts[column]} values, so none of rank {rank}"
                )
            pending[column, rank] = _find_bucket_by_rank(
                self._first_buckets[column], rank
            )

        resolved = {}
        while True:
            for (column, rank), bucket in pending.items():
                if (
                    value := bucket.value_near(
                        rank, int(rank_error * self.counts[column])
                    )
                ) is not None:
                    resolved[column, rank] = value
            pending = {
                target: bucket
                for target, bucket in pending.items()
                if target not in resolved
            }
            if not pending:
                return resolved
            children = self._split(list(dict.fromkeys(pending.values())))
            pending = {
                target: _find_bucket_by_rank(children[bucket], target[1])
                for target, bucket in pending.items()
            }

    def _split(self, buckets: Sequence[_Bucket]) -> dict[_Bucket, list[_Bucket]]:
        bucket_values = self._df.filter(
            " OR ".join(b.condition for b in buckets)
        ).selectExpr(
            *(
                f"if({b.condition}, {identifier(b.column)}, NULL) AS bucket_{slot}"
                for slot, b in enumerate(buckets)
            )
        )
        lows = number_array(b.low for b in buckets)
        widths = number_array(b.high - b.low for b in buckets)
        bucket_sql = f"floor((value - {lows}[slot]) / {widths}[slot] * {_FAN_OUT})"
        histograms = _compute_histograms(
            bucket_values, bucket_sql, [(b.column, b.first_rank) for b in buckets]
        )
        return dict(zip(buckets, histograms, strict=True))


def _compute_histograms(
    df: DataFrame, bucket_sql: str, sources: Sequence[tuple[str, int]]
) -> list[list[_Bucket]]:
    """Bucket every column of ``df`` in one scan. ``sources`` gives each one's source column and first rank."""
    bucket_rows = (
        unpivot_columns(df, df.columns)
        .filter("value IS NOT NULL")
        .groupBy("slot", expr(f"int({bucket_sql})"))
        .agg(count("*"), F.min("value"), F.max("value"))
        .collect()
    )
    histograms = [[] for _ in sources]
    next_ranks = [first_rank for _, first_rank in sources]
    for slot, _, size, low, high in sorted(bucket_rows):
        histograms[slot].append(
            _Bucket(sources[slot][0], next_ranks[slot], size, low, high)
        )
        next_ranks[slot] += size
    return histograms


def _find_bucket_by_rank(buckets: Sequence[_Bucket], rank: int) -> _Bucket:
    return buckets[
        bisect_right(buckets, rank, key=lambda bucket: bucket.first_rank) - 1
    ]
