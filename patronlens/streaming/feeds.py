"""Helpers for reading file streams, deduplicating them and writing them to tables."""

import re
import threading
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from patronlens.runtime.session import default_settings
from patronlens.sources.commits import VersionedTable
from patronlens.sources.files import is_file

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A query copies the session config at startup, so only one query at a time may temporarily override it.
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming job.

    ``files_per_batch`` limits the size of a micro-batch. With an ``interval``, such as ``"1 minute"``, the job
    polls for new files until it is stopped; without one it stops after processing all available files.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def read_feed(
    spark: SparkSession, path: str, schema: StructType, trigger_config: Pace
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream with an explicit schema."""
    if is_file(spark, path):
        # The file source only accepts directories and globs, so turn the file name into a glob.
        path = re.sub("[^/]+$", r"{\g<0>}", path)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", trigger_config.files_per_batch)
        .parquet(path)
    )


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key. Keys stay in on-disk state indefinitely, so no row is dropped as late."""
    return deduplicate_within_batches(df, keys).dropDuplicates(list(keys))


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle or state.

    Streaming ``dropDuplicates`` does no map-side deduplication, so without this step all duplicates
    of a frequently redelivered row would be shuffled to one task.
    """
    key_cols = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                {
                    **{name: batch[name] for name in key_cols},
                    "_place": np.arange(len(batch)),
                }
            )
            yield batch.take(
                indexed.group_by(key_cols)
                .aggregate([("_place", "min")])["_place_min"]
                .to_numpy()
            )

    return df.mapInArrow(deduplicate_batches, df.schema)


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_path: str,
    trigger_config: Pace,
) -> None:
    """Run a streaming query with the given trigger, checkpointing under ``output_path``, until it terminates.

    Uses the RocksDB state store unless the session configures another provider.
    """
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    with _STREAM_START_LOCK, default_settings(spark, _STATE_STORE_DEFAULTS):
        query = (
            writer.option("checkpointLocation", f"{output_path}/checkpoint")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(
    df: DataFrame, output_path: str, table_name: str, trigger_config: Pace
) -> DataFrame:
    """Append a stream's rows to a Parquet table, exactly once, and return the table."""
    spark = df.sparkSession
    path = f"{output_path}/{table_name}"
    run_stream(
        spark,
        df.writeStream.format("parquet").option("path", path),
        output_path,
        trigger_config,
    )
    return spark.read.schema(df.schema).parquet(path)


def upsert_stream(
    aggregates: DataFrame,
    keys: Sequence[str],
    output_path: str,
    table_name: str,
    trigger_config: Pace,
) -> DataFrame:
    """Upsert each micro-batch's updated aggregates into a table and return the table."""
    spark = aggregates.sparkSession
    table = VersionedTable(spark, f"{output_path}/{table_name}")
    writer = aggregates.writeStream.outputMode("update")
    run_stream(
        spark,
        writer.foreachBatch(
            lambda batch_df, batch_id: table.upsert(batch_df, keys, batch_id)
        ),
        output_path,
        trigger_config,
    )
    return table.read(if_empty=aggregates.schema)
