"""Streaming ingestion of CSV export lines."""

from operator import call

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_or_agg,
    conv,
    getbit,
    shiftright,
    substring,
)

from patronlens.operators.lookups import join_lookup
from patronlens.plans.inputs import run_on_tables
from patronlens.runtime.execution import cached, map_concurrently
from patronlens.schema import CUSTOMER_SCHEMA, EXPORT_LINE_SCHEMA
from patronlens.sources import exports
from patronlens.sources.commits import VersionedTable
from patronlens.streaming.feeds import AVAILABLE_NOW, Pace, read_feed, run_stream

_BLOCK_KEY = ["file_name", "block"]


def load_export_feed(
    spark: SparkSession, input_path: str, output_path: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append valid lines to ``customers`` and invalid ones to ``quarantine``, and update per-file counts in ``tally``.

    Redelivered lines are skipped no matter how late they arrive. To detect them, ``seen`` stores one bitmap
    per 32,768-line block of a file rather than one key per line.
    """
    customers_table, quarantine_table, counts_table, seen_table = (
        VersionedTable(spark, f"{output_path}/{name}")
        for name in ("customers", "quarantine", "tally", "seen")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = batch_df.withColumn("block", bitmap_bucket_number("line_no"))
        bitmaps = _build_line_bitmaps(lines)
        previous_bitmaps = seen_table.read(
            if_empty=bitmaps.schema, before=batch_id
        ).join(bitmaps, _BLOCK_KEY, "left_semi")
        new_lines = (
            join_lookup(lines, previous_bitmaps, _BLOCK_KEY, "left")
            .filter(~_is_line_in_bitmap())
            .select(*batch_df.columns)
            .distinct()
        )
        with cached(
            exports.validate_lines(new_lines, CUSTOMER_SCHEMA, "id")
        ) as validated_lines:
            merged_bitmaps = (
                bitmaps.unionByName(previous_bitmaps)
                .groupBy(_BLOCK_KEY)
                .agg(bitmap_or_agg("marks").alias("marks"))
            )
            writes = (
                lambda: customers_table.append(
                    exports.parse_valid_records(validated_lines, CUSTOMER_SCHEMA),
                    batch_id,
                ),
                lambda: quarantine_table.append(
                    exports.get_quarantined_lines(validated_lines), batch_id
                ),
                lambda: _update_line_counts(
                    counts_table,
                    exports.count_lines_by_status(validated_lines),
                    batch_id,
                ),
                lambda: seen_table.upsert(merged_bitmaps, _BLOCK_KEY, batch_id),
            )
            map_concurrently(spark, call, writes)

    feed = read_feed(spark, input_path, EXPORT_LINE_SCHEMA, pace)
    run_stream(spark, feed.writeStream.foreachBatch(process_batch), output_path, pace)
    return counts_table.read(
        if_empty=exports.count_lines_by_status(
            exports.validate_lines(feed, CUSTOMER_SCHEMA, "id")
        ).schema
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of skipped, malformed, unparseable and valid lines in each export file."""
    return run_on_tables(load_export_feed, spark, data_dir, "export_lines")


def _build_line_bitmaps(lines: DataFrame) -> DataFrame:
    return lines.groupBy(_BLOCK_KEY).agg(
        bitmap_construct_agg(bitmap_bit_position("line_no")).alias("marks")
    )


def _is_line_in_bitmap() -> Column:
    position = bitmap_bit_position("line_no").cast("int")
    byte = conv(F.hex(substring("marks", shiftright(position, 3) + 1, 1)), 16, 10).cast(
        "int"
    )
    return getbit(byte, position % 8).eqNullSafe(1)


def _update_line_counts(
    counts_table: VersionedTable, counts: DataFrame, batch_id: int
) -> None:
    """Add a batch's counts to the per-file totals from before that batch, so replays are idempotent."""
    previous_counts = counts_table.read(if_empty=counts.schema, before=batch_id).join(
        counts, "file_name", "left_semi"
    )
    sums = (F.sum(name).alias(name) for name in counts.drop("file_name").columns)
    counts_table.upsert(
        counts.unionByName(previous_counts).groupBy("file_name").agg(*sums),
        ["file_name"],
        batch_id,
    )
