"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Each result is
materialized as Parquet, so no stage is recomputed and losing an executor costs at most part of one stage.
All stages except the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from patronlens.llm.exact_dedup import drop_exact_duplicates
from patronlens.llm.frames import materialize
from patronlens.llm.packing import pack_documents
from patronlens.llm.pii import redact_pii, train_tagger
from patronlens.llm.pii_examples import generate_synthetic_examples
from patronlens.llm.queries import documents, with_checksums
from patronlens.llm.repetition import drop_repetitive
from patronlens.llm.simhash import drop_near_duplicates


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents, including null and empty ones. Duplicate rows get the same outcome."""
    return drop_repetitive(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Null text counts as empty; null ids rank last."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per SimHash group. Texts without words all match; null ids rank last."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and update ``n_chars`` if present. No rows are dropped, and null text stays null."""
    redacted = redact_pii(docs, train_tagger(generate_synthetic_examples(docs)))
    return (
        redacted.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences and return the pieces with their ids. Null text counts as empty."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("pii", redact),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
