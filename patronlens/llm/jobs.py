"""Path-based job entry points for the corpus operators. Inputs are Parquet tables with ``doc_id`` and ``text``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from patronlens.llm import model_tables
from patronlens.llm.bpe import encode_texts
from patronlens.llm.exact_dedup import CopyIndex
from patronlens.llm.packing import SequenceShape, assemble_sequences, pack_documents
from patronlens.llm.pii import redact_pii, train_tagger
from patronlens.llm.pii_examples import generate_synthetic_examples
from patronlens.llm.quality_model import (
    MAX_TRAINING_ROWS,
    score_quality,
    train_quality_model,
)
from patronlens.llm.repetition import drop_repetitive
from patronlens.llm.secret_scan import FALSE_DISCOVERY_RATE, detect_secrets
from patronlens.llm.simhash import SimHashConfig, drop_near_duplicates
from patronlens.llm.substring_dedup import WINDOW_WORDS, remove_repeated_passages
from patronlens.llm.token_counts import TokenLedger
from patronlens.llm.tokenizing import BYTE_BPE, WORD_BPE
from patronlens.sources.commits import VersionedTable, load_or_compute
from patronlens.sources.files import require_empty_folder
from patronlens.sources.tables import read_table, write_table
from patronlens.streaming.feeds import AVAILABLE_NOW, Pace


def filter_repetitive(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write the ``documents`` that are neither too short nor too repetitive."""
    return write_table(
        drop_repetitive(_start_job(spark, input_path, output_path)),
        f"{output_path}/documents",
    )


def track_copies(
    spark: SparkSession, input_path: str, output_path: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Index a folder's new files and publish exact deduplication decisions to the ``verdicts`` table."""
    decisions = VersionedTable(spark, f"{output_path}/verdicts")
    decisions.replace(CopyIndex(spark, input_path, output_path).update(pace).verdicts())
    return decisions.read()


def filter_near_copies(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Write ``documents``, keeping one from each cluster of SimHash near-duplicates."""
    deduped = drop_near_duplicates(
        _start_job(spark, input_path, output_path),
        SimHashConfig(shingle_words, max_distance),
    )
    return write_table(deduped, f"{output_path}/documents")


def cut_passages(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Write all ``documents`` with previously seen passages removed, along with the removed intervals."""
    deduped = remove_repeated_passages(
        _start_job(spark, input_path, output_path), window_words
    )
    return write_table(
        deduped.withColumnRenamed("kept_text", "text"), f"{output_path}/documents"
    )


def redact(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    spans_path: str = "",
) -> DataFrame:
    """Write the ``documents`` with emails, IP addresses, card numbers and phone numbers redacted.

    If no tagger exists at ``model_path``, one is trained and saved there first. Training uses the labeled ``text``
    and ``spans`` at ``spans_path`` if given, or else synthetic values injected into excerpts of the input.
    """
    docs = _start_job(spark, input_path, output_path)

    def train() -> DataFrame:
        labeled = (
            read_table(spark, spans_path)
            if spans_path
            else generate_synthetic_examples(docs)
        )
        return model_tables.tagger_to_table(spark, train_tagger(labeled))

    tagger = model_tables.tagger_from_table(load_or_compute(spark, model_path, train))
    return write_table(redact_pii(docs, tagger), f"{output_path}/documents")


def scan_secrets(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Write the ``findings``: the document, kind and position of each detected credential, but not its value."""
    findings = detect_secrets(
        _start_job(spark, input_path, output_path), false_discovery_rate
    )
    return write_table(
        findings.select("doc_id", inline("spans")), f"{output_path}/findings"
    )


def rate_quality(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    labels_path: str = "",
    metadata: Sequence[str] = (),
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Write the quality ``scores`` of all documents.

    If no model exists at ``model_path``, one is first trained on the ``doc_id`` and ``quality`` labels at
    ``labels_path`` and saved. Its features come from the text and the ``metadata`` columns.
    """
    docs = _start_job(spark, input_path, output_path)

    def train() -> DataFrame:
        if not labels_path:
            raise ValueError(
                f"There is no model at {model_path}, and there are no labels to train one on"
            )
        model = train_quality_model(
            docs, read_table(spark, labels_path), metadata, max_training_rows
        )
        return model_tables.quality_model_to_table(spark, model)

    scored = score_quality(
        docs,
        model_tables.quality_model_from_table(
            load_or_compute(spark, model_path, train)
        ),
    )
    return write_table(
        scored.select("doc_id", "score", "predicted"), f"{output_path}/scores"
    )


def encode(
    spark: SparkSession, input_path: str, output_path: str, tokenizer: str = WORD_BPE
) -> DataFrame:
    """Write the ``tokens`` of every document, using byte-pair encoding with end-of-word markers."""
    encoded = encode_texts(_start_job(spark, input_path, output_path), tokenizer)
    return write_table(encoded.select("doc_id", "ids"), f"{output_path}/tokens")


def pack(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    tokenizer: str = BYTE_BPE,
    capacity: int = 1024,
    end_id: int = 0,
    model_width: int = 768,
) -> DataFrame:
    """Write packed training ``sequences`` of similar compute cost, and the document ``pieces`` they contain."""
    docs = _start_job(spark, input_path, output_path)
    shape = SequenceShape(capacity, end_id, model_width)
    pieces = write_table(
        pack_documents(docs, tokenizer, shape), f"{output_path}/pieces"
    )
    return write_table(assemble_sequences(pieces, shape), f"{output_path}/sequences")


def update_token_totals(
    spark: SparkSession,
    output_path: str,
    batch: int,
    upserts_path: str = "",
    deletes_path: str = "",
    tokenizer: str = BYTE_BPE,
) -> DataFrame:
    """Apply a numbered batch of document upserts and deletes to the token ``totals``, at most once."""
    ledger = TokenLedger(spark, output_path)
    upserts, deletes = (
        read_table(spark, path) if path else None
        for path in (upserts_path, deletes_path)
    )
    ledger.commit(batch, upserts, deletes, tokenizer)
    return ledger.totals()


JOBS = (
    *(filter_repetitive, rate_quality),
    *(track_copies, filter_near_copies, cut_passages),
    *(redact, scan_secrets),
    *(encode, pack, update_token_totals),
)


def _start_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    require_empty_folder(spark, output_path)
    return read_table(spark, input_path)
