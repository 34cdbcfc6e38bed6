"""Broadcast and salted joins between a large table and a derived lookup table of unknown size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from patronlens.functions.values import all_not_null
from patronlens.runtime.workspace import materialize

MAX_BROADCAST_BYTES = 64 * 2**20

_HASH_ENTRY_BYTES = 32


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Scan ``df`` to estimate its size and return whether it is small enough to broadcast."""
    row_bytes = octet_length(to_json(struct("*"))) + _HASH_ENTRY_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner- or left-join a possibly skewed ``df`` to a lookup table with one row per join key.

    The lookup is broadcast if its estimated size is small enough. Otherwise both sides are shuffled,
    and skewed and null keys are salted to spread their rows across multiple tasks.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df, max_broadcast_bytes):
        return df.join(broadcast(lookup_df), list(join_keys), how)

    skewed_keys_df = broadcast(_find_skewed_keys(df, join_keys))
    n_salts = coalesce("_n_salts", lit(1))
    # Include the partition ID in the hash, since nothing else distinguishes duplicate rows.
    row_hash = xxhash64(spark_partition_id(), *df.columns)
    salt = when(all_not_null(join_keys), pmod(row_hash, n_salts)).otherwise(row_hash)
    salted_df = df.join(skewed_keys_df, list(join_keys), "left").select(
        *df.columns, salt.alias("_salt")
    )
    salted_lookup_df = lookup_df.join(skewed_keys_df, list(join_keys), "left").select(
        *lookup_df.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], how).drop("_salt")


def _find_skewed_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return keys with more rows than an average shuffle partition. There are fewer such keys than partitions."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_partition = max(math.ceil(df.count() / n_partitions), 1)
    counts_df = df.groupBy(*join_keys).count().filter(col("count") > rows_per_partition)
    return materialize(
        counts_df.select(
            *join_keys, ceil(col("count") / rows_per_partition).alias("_n_salts")
        )
    )
