"""Bounded, deterministic sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod

_HASH_RANGE = 2**62


def bounded_sample(df: DataFrame, max_rows: int, row_hash: Column) -> DataFrame:
    """Return up to ``max_rows`` distinct rows with the lowest hashes, in hash order, regardless of partitioning.

    A prefilter reduces the input to a small multiple of ``max_rows``. Without it, every partition would
    emit its own top ``max_rows`` rows.
    """
    sample_key = pmod(row_hash, lit(_HASH_RANGE))
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    prefiltered = df.withColumn("_draw", sample_key).filter(
        col("_draw") <= fraction * _HASH_RANGE
    )
    return prefiltered.distinct().orderBy("_draw").limit(max_rows).drop("_draw")
