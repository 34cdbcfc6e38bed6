"""Maintain corpus token totals incrementally from signed deltas, avoiding a full recount."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from patronlens.llm.frames import doc_id, doc_text, map_in_chunks
from patronlens.llm.tokenizing import BYTE_BPE, TextEncoder
from patronlens.operators.lookups import join_lookup
from patronlens.runtime.small_tables import create_local_dataframe
from patronlens.sources.commits import VersionedTable

DIMENSIONS = ["source", "lang", "tokenizer_version"]
MEASURES = ["n_docs", "n_tokens"]

_TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_docs bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
_CHUNK_BYTES = 32 * 2**20


class TokenLedger:
    """Document and token totals by source, language and tokenizer version, stored under ``path``.

    A journal records signed deltas per document: an insert adds its count, a delete retracts its current count,
    and an update does both. Totals are sums of these deltas, so each batch only tokenizes and aggregates its own
    documents. Partial aggregation within tasks prevents a large source from causing skew.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._journal = VersionedTable(spark, f"{path}/journal")
        self._totals = VersionedTable(spark, f"{path}/totals")

    def commit(
        self,
        batch_id: int,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
        tokenizer: str = BYTE_BPE,
    ) -> bool:
        """Apply a batch of changes idempotently. Return False without reading any data if it is already committed.

        ``upserts`` holds new or updated documents; changing a document's source, language or tokenizer moves its
        count to the new group. ``deletes`` only needs ``doc_id``. Batch ids must increase. A partially committed
        batch is not visible to readers and must be retried before the next one.

        Deletes apply first, so a document in both inputs is replaced. Deleting an unknown id is a no-op. A null
        or empty text counts as a document with 0 tokens. Rows are deduplicated by id, keeping the one with the
        most tokens; ties go to the row that sorts last by source and language. Rows with a null id are all
        counted and can never be updated or deleted.
        """
        committed = self._totals.versions()
        journaled = self._journal.versions()
        if batch_id in committed:
            return False
        if (
            journaled
            and journaled[-1] != batch_id
            and (journaled[-1] > batch_id or journaled[-1] not in committed)
        ):
            raise ValueError(
                f"Batch {batch_id} cannot follow batch {journaled[-1]}, which is later or unfinished"
            )
        if batch_id not in journaled:
            empty_df = create_local_dataframe(self._spark, [], _DOCUMENT_SCHEMA)
            upserts, deletes = (
                empty_df if df is None else df for df in (upserts, deletes)
            )
            entries = _build_upsert_entries(upserts, tokenizer)
            if journaled:
                changed_ids = upserts.select(doc_id()).union(deletes.select(doc_id()))
                entries = _net_totals(
                    entries.unionByName(self._retractions(changed_ids)),
                    ["doc_id", *DIMENSIONS],
                )
            self._journal.append(
                entries.withColumn("batch", lit(batch_id).cast("bigint")), batch_id
            )
        deltas = (
            self._journal.read()
            .filter(col("batch") == batch_id)
            .select(*DIMENSIONS, *MEASURES)
        )
        self._totals.replace(
            _net_totals(self.totals().unionByName(deltas), DIMENSIONS), batch_id
        )
        return True

    def totals(self, after: int | None = None) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` for each non-empty group as of batch ``after`` (default: the latest).

        A null source or language forms its own group.
        """
        return self._totals.read(
            if_empty=_TOTALS_SCHEMA, before=None if after is None else after + 1
        )

    def _retractions(self, changed_ids: DataFrame) -> DataFrame:
        """Return the negated journal entries for these ids. Small batches do not shuffle the journal."""
        existing_entries = join_lookup(
            self._journal.read().drop("batch"), changed_ids.distinct(), ["doc_id"]
        )
        return existing_entries.withColumns({name: -col(name) for name in MEASURES})


def count_tokens(docs: DataFrame, tokenizer: str = BYTE_BPE) -> DataFrame:
    """Add ``n_tokens`` and ``tokenizer_version`` columns. No special tokens are added around the text."""
    encoder = TextEncoder.from_file(tokenizer)
    n_tokens = map_in_chunks(
        partial(_count_chunk_tokens, encoder),
        "bigint",
        doc_text(),
        slab_size=_CHUNK_BYTES,
    )
    return docs.withColumns(
        {"n_tokens": n_tokens, "tokenizer_version": lit(encoder.version)}
    )


def _build_upsert_entries(upserts: DataFrame, tokenizer: str) -> DataFrame:
    """Build one journal entry per id. Rows with a null id get one entry per distinct token count and dimensions."""
    dimensions = (col(name).cast("string") for name in DIMENSIONS)
    token_counts = count_tokens(upserts, tokenizer).select(
        doc_id(), "n_tokens", *dimensions
    )
    entry = struct("n_tokens", *DIMENSIONS)
    has_null_id = col("doc_id").isNull()
    return (
        token_counts.groupBy("doc_id", when(has_null_id, entry))
        .agg(F.max(entry).alias("entry"), count("*").alias("n_rows"))
        .select(
            "doc_id",
            "entry.*",
            when(has_null_id, col("n_rows")).otherwise(1).alias("n_docs"),
        )
        .withColumn("n_tokens", col("n_tokens") * col("n_docs"))
    )


def _count_chunk_tokens(encoder: TextEncoder, texts: pa.Array) -> pa.Array:
    return pa.array(
        np.concatenate([chunk.lengths() for chunk in encoder.encode([texts])])
    )


def _net_totals(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Sum the measures by ``keys``, dropping groups whose measures all net to zero."""
    sums = entries.groupBy(keys).agg(*(F.sum(name).alias(name) for name in MEASURES))
    return sums.filter((col("n_docs") != 0) | (col("n_tokens") != 0))
