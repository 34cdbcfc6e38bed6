"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from patronlens.llm.arrays import chunk_slices
from patronlens.llm.memory import release_freed_memory
from patronlens.runtime.session import default_settings
from patronlens.runtime.workspace import new_run_folder
from patronlens.sources.tables import write_table

ChunkFunction = Callable[..., pa.Array | Iterator[pa.Array]]

CHUNK_SIZE = 2**20

# Per-row memory overhead in a task, excluding the text.
_ROW_BYTES = 64
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def doc_text() -> Column:
    """Return the document text. Nulls become empty strings, and invalid UTF-8 becomes replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def estimate_num_partitions(docs: DataFrame, partition_bytes: int) -> int:
    """Estimate how many partitions keep the average partition size at or below ``partition_bytes``."""
    row_size = coalesce(octet_length("text"), lit(0)).cast("bigint") + _ROW_BYTES
    return (docs.agg(F.sum(row_size)).first()[0] or 0) // partition_bytes + 1


def map_in_chunks(
    func: ChunkFunction, result_type: str, *columns: Column, slab_size: int = CHUNK_SIZE
) -> Column:
    """Return a column computed by applying ``func`` to Arrow arrays of ``columns``, with one result per row.

    ``func`` receives chunks of whole rows totaling about ``slab_size`` bytes or items in the first column,
    and may yield its results in several arrays. This bounds task memory no matter how many long documents
    an Arrow batch contains.
    """

    @arrow_udf(result_type)
    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in chunk_slices(arrays[0], slab_size):
                results = func(*(array[row_slice] for array in arrays))
                yield from [results] if isinstance(results, pa.Array) else results
        release_freed_memory()

    return process_chunks(F.struct(*columns))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.withColumns({name: struct[name] for name in field_names})


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder, so it is computed once and survives executor loss.

    Spark is configured to clean up its shuffle files immediately instead of waiting for garbage collection.
    """
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return write_table(df, new_run_folder(df.sparkSession, name))


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` with one row per key. Join keys must be non-null.

    Salting spreads each key across the shuffle partitions, and its lookup row is replicated only for the salts
    in use. No statistics or broadcast are needed. ``df`` is read twice, so it should be materialized.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", pmod(xxhash64(*df.columns), lit(n_salts)))
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")
