"""Upsert full-record updates into a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct

from patronlens.functions.values import all_not_null
from patronlens.operators.lookups import MAX_BROADCAST_BYTES, fits_broadcast
from patronlens.operators.rows import latest_per_key
from patronlens.runtime.workspace import materialize


def merge_updates(
    current_df: DataFrame,
    updates_df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Upsert ``updates_df`` into ``current_df``, keeping the latest record per key by ``order_cols``.

    Records without those columns are treated as older than any update. The result retains the columns, so
    merges are idempotent and batches can arrive in any order. Full records of ``current_df`` are read only
    once, and are not shuffled if the set of updated keys is small enough to broadcast.
    """
    upserts_df = latest_per_key(updates_df, [key], order_cols)
    if set(order_cols) <= set(current_df.columns):
        versions_df = current_df.filter(all_not_null(order_cols)).select(
            key, struct(*order_cols).alias("_held")
        )
        is_newer = col("_held").isNull() | (struct(*order_cols) > col("_held"))
        upserts_df = (
            upserts_df.join(versions_df, key, "left").filter(is_newer).drop("_held")
        )
    upserts_df = materialize(upserts_df)

    updated_keys_df = upserts_df.select(key)
    if fits_broadcast(updated_keys_df, max_broadcast_bytes):
        updated_keys_df = broadcast(updated_keys_df)
    return current_df.join(updated_keys_df, key, "left_anti").unionByName(
        upserts_df, allowMissingColumns=True
    )
