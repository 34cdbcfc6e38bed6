"""Exact deduplication as a stateful streaming query, using only DataFrame operations.

The streaming state is stored in RocksDB and never expires. It maps each digest to its *anchor*: the first document
seen with that digest, as a stable ``doc_id`` and a *locator* (file path and row index). The state stores no text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    format_string,
    lit,
    pmod,
    raise_error,
    sha2,
    shiftright,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.types import LongType, StringType, StructType

from patronlens.llm.frames import salted_join, materialize
from patronlens.runtime.session import default_settings
from patronlens.runtime.workspace import new_run_folder
from patronlens.sources.commits import VersionedTable
from patronlens.sources.tables import write_table
from patronlens.streaming.feeds import Pace, read_feed, run_stream

UNLIMITED_RATE = Pace(files_per_batch=2**31 - 1)

_DOCUMENT_SCHEMA = StructType().add("doc_id", LongType()).add("text", StringType())
_LEDGER_SCHEMA = "doc_id bigint, locator struct<file: string, row: bigint>, digest binary, variant binary, anchor_id bigint"
# Maximum number of 64-bit words in the bitmap that prefilters rows for a fetch. Bounds the broadcast size.
_SCREEN_WORDS = 2**20
# Keep only active state partitions on an executor's disk, rather than every partition it has ever loaded.
_UNLOAD_STATE_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def sha256(content: Column) -> Column:
    """Return the binary SHA-256 digest, which is the default state key."""
    return unhex(sha2(content, 256))


class CopyIndex:
    """Incremental index of documents with byte-identical text in an append-only folder of Parquet files.

    ``state_path`` holds the streaming checkpoint and a ledger with one row per document. Files at ``input_path``
    must not change, because later duplicates are verified against them; a missing anchor raises an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        state_path: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._input_path = input_path
        self._state_path = state_path
        self._digest = digest
        self._ledger = VersionedTable(spark, f"{state_path}/ledger")

    def update(self, trigger: Pace = UNLIMITED_RATE) -> "CopyIndex":
        """Ingest the files added since the last call. Each is processed exactly once, even after an interruption.

        Duplicates are pre-aggregated in each task before the shuffle, so a frequent text cannot skew the state.
        Each micro-batch rereads the files containing its duplicates' anchors, so prefer one batch for a backlog.
        """
        stream = read_feed(self._spark, self._input_path, _DOCUMENT_SCHEMA, trigger)
        new_docs = stream.select(
            self._digest(_content_column()).alias("digest"),
            "doc_id",
            _locator_column(stream),
        )
        candidate = struct(current_timestamp().alias("batch_time"), "doc_id", "locator")
        anchors = (
            new_docs.withColumn("anchor", candidate)
            .groupBy("digest")
            .agg(F.min("anchor").alias("anchor"))
        )
        writer = new_docs.unionByName(
            anchors, allowMissingColumns=True
        ).writeStream.outputMode("update")
        with default_settings(
            self._spark, {} if trigger.interval else _UNLOAD_STATE_CONF
        ):
            run_stream(
                self._spark,
                writer.foreachBatch(self._record),
                self._state_path,
                trigger,
            )
        return self

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator`` per ingested row.

        Among identical texts, the row with the largest id is kept regardless of arrival order. ``anchor_id`` is a
        stable identifier for their digest. Null text is treated as empty, and a null id sorts lowest.
        Tied rows, such as repeated ones, all count toward ``group_size``, but only the last in file order is kept.
        """
        ledger = self._ledger.read(if_empty=_LEDGER_SCHEMA)
        dedup_keys = ["digest", "variant"]
        survivor = F.max(struct("doc_id", "locator")).alias("keeper")
        return salted_join(
            ledger,
            ledger.groupBy(dedup_keys).agg(survivor, count("*").alias("group_size")),
            dedup_keys,
        ).select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("locator") == col("keeper.locator")).alias("kept"),
            "digest",
            "anchor_id",
            "locator",
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's documents to the ledger. The batch also contains the anchor row for each digest."""
        # Stage the batch so the state is updated only once. Read it with the caller's session; the stream's has no AQE.
        staging_path = new_run_folder(self._spark, "arrivals")
        batch_df.write.parquet(staging_path)
        staged = self._spark.read.schema(batch_df.schema).parquet(staging_path)
        new_docs = staged.filter(col("anchor").isNull()).drop("anchor")
        anchors = staged.filter(col("anchor").isNotNull()).select(
            "digest",
            col("anchor.doc_id").alias("anchor_id"),
            col("anchor.locator").alias("anchor_locator"),
        )
        matched = materialize(
            salted_join(new_docs, anchors, ["digest"]), "matched-arrivals"
        )
        collisions = self._collisions(
            matched.filter(col("locator") != col("anchor_locator"))
        )
        entries = matched.join(collisions, "locator", "left").withColumn(
            "variant", coalesce("variant", lit(b""))
        )
        self._ledger.append(
            entries.select("doc_id", "locator", "digest", "variant", "anchor_id"),
            batch_id,
        )

    def _collisions(self, candidates: DataFrame) -> DataFrame:
        """Find hash collisions: rows whose bytes differ from their anchor's. ``variant`` holds them for grouping."""
        anchor_locators = candidates.select(
            col("anchor_locator").alias("locator"), "anchor_locator"
        ).distinct()
        contents = self._fetch(
            candidates.select("locator", "anchor_locator").union(anchor_locators)
        )
        is_anchor = col("locator") == col("anchor_locator")
        anchors = contents.filter(is_anchor).select(
            "anchor_locator", col("content").alias("anchor_content")
        )
        pairs = salted_join(contents.filter(~is_anchor), anchors, ["anchor_locator"])
        mismatches = pairs.filter(col("content") != col("anchor_content"))
        return mismatches.select(
            "locator", concat(lit(b"="), "content").alias("variant")
        )

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Add the ``content`` for each locator, reading only the referenced files and prefiltering with a bitmap."""
        files = [
            row.file for row in locators.select("locator.file").distinct().collect()
        ]
        scan = self._spark.read.schema(_DOCUMENT_SCHEMA).parquet(self._input_path)
        rows = scan.filter(col("_metadata.file_path").isin(files)).select(
            _locator_column(scan), _content_column()
        )
        locator_hash = xxhash64("locator")
        word_index = pmod(shiftright(locator_hash, 6), lit(_SCREEN_WORDS)).alias("word")
        bit_mask = call_function(
            "shiftleft", lit(1).cast("bigint"), pmod(locator_hash, lit(64)).cast("int")
        )
        bitmap = broadcast(
            locators.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
        )
        prefiltered = (
            rows.select("*", word_index)
            .join(bitmap, "word")
            .filter(col("bits").bitwiseAND(bit_mask) != 0)
        )
        missing_error = raise_error(
            format_string("A document is gone from %s", "locator.file")
        )
        fetched = locators.join(
            prefiltered.select("locator", "content"), "locator", "left"
        )
        return materialize(
            fetched.withColumn("content", coalesce("content", missing_error)),
            "contents",
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``CopyIndex.verdicts`` marks as kept, with their original columns.

    Locators refer to files, so the rows are first written to the shared folder. To avoid that copy for a corpus
    already stored as Parquet, use ``CopyIndex`` and ``apply_dedup_decisions`` directly.
    """
    folder = new_run_folder(docs.sparkSession, "exact-copies")
    staged = write_table(docs, f"{folder}/documents")
    return apply_dedup_decisions(
        staged,
        CopyIndex(docs.sparkSession, f"{folder}/documents", f"{folder}/index")
        .update()
        .verdicts(),
    )


def apply_dedup_decisions(scan: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the rows that ``decisions`` marks as duplicates. ``scan`` must be a direct scan of the indexed files."""
    duplicates = decisions.filter(~col("kept")).select("locator")
    return scan.join(
        duplicates, _locator_column(scan) == duplicates["locator"], "left_anti"
    )


def _content_column() -> Column:
    return coalesce(col("text").cast("binary"), lit(b"")).alias("content")


def _locator_column(scan: DataFrame) -> Column:
    metadata = scan.metadataColumn("_metadata")
    return struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    ).alias("locator")
