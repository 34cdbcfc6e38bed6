"""Queries that run each corpus operator on the ``documents`` table, reporting text and token ids as digests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    crc32,
    lower,
    lpad,
    sha2,
    size,
)

from patronlens.llm import pii_rules, secret_scan
from patronlens.llm.bpe import encode_and_decode
from patronlens.llm.exact_dedup import CopyIndex
from patronlens.llm.packing import pack_documents
from patronlens.llm.pii import detect_pii, train_tagger
from patronlens.llm.pii_examples import generate_synthetic_examples
from patronlens.llm.quality_model import score_quality, train_quality_model
from patronlens.llm.repetition import evaluate_repetition
from patronlens.llm.simhash import near_duplicate_groups
from patronlens.llm.spans import Rule, format_spans
from patronlens.llm.substring_dedup import remove_repeated_passages
from patronlens.runtime.workspace import new_run_folder
from patronlens.sources.tables import load_table, table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return load_table(spark, data_dir, "documents")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into cost-balanced 1,024-token sequences."""
    return with_checksums(pack_documents(documents(spark, data_dir))).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 of each packed piece's token ids so that a data loader can verify what it reads."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word windows; return each document's removal counts and remaining text digest."""
    deduplicated = remove_repeated_passages(documents(spark, data_dir))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest, size("removals").alias("n_intervals")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, detected by rules and by a tagger trained for this corpus."""
    docs = documents(spark, data_dir)
    return _span_report(
        detect_pii(docs, train_tagger(generate_synthetic_examples(docs))),
        pii_rules.RULES,
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id of the document to keep."""
    index = CopyIndex(
        spark, table_path(data_dir, "documents"), new_run_folder(spark, "copy-index")
    )
    digest = lower(F.hex("digest")).alias("text_sha256")
    return (
        index.update()
        .verdicts()
        .select("doc_id", "keep_id", "group_size", "kept", digest)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, detected by rules and by randomness tests."""
    return _span_report(
        secret_scan.detect_secrets(documents(spark, data_dir)), secret_scan.RULES
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = evaluate_repetition(documents(spark, data_dir))
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "n_covered_words",
        "longest_repeat",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return encode_and_decode(documents(spark, data_dir)).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the labels of the ``held_out`` third."""
    docs = documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = train_quality_model(
        docs,
        load_table(spark, data_dir, "labels").filter(~is_held_out),
        metadata=["n_chars"],
    )
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def _span_report(detections: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return per-rule span counts, a digest of the rule-based spans and a formatted list of all spans."""
    rule_spans = F.filter("spans", lambda span: span.by_rule)
    kinds = rule_spans["kind"]
    count_cols = (
        (size(kinds) - size(array_remove(kinds, rule.kind)))
        .cast("bigint")
        .alias(f"n_{rule.kind}")
        for rule in rules
    )
    digest = sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *count_cols, digest, format_spans(col("spans")).alias("spans")
    )
