"""Document quality classifier: a factorization machine over hashed words, text statistics and metadata."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    log1p,
    pmod,
    rint,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType

from patronlens.llm.arrays import (
    Words,
    strings_to_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    to_struct_array,
)
from patronlens.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from patronlens.llm.frames import doc_id, doc_text, map_in_chunks
from patronlens.llm.samples import bounded_sample

MAX_TRAINING_ROWS = 10_000
HASHED_SLOTS = 2**16

# Byte classes whose relative frequencies are included in the text statistics.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&<>=@^~_\\{}",
    "|\t",
    "\n",
)
_N_STATISTICS = len(_BYTE_CLASSES) + 6
# Clip statistics at this many standard deviations so that an outlier cannot dominate a score.
_MAX_Z_SCORE = 5.0

_FEATURES_SCHEMA = "struct<slots: array<int>, values: array<float>>"


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorization machine, its ``metadata`` columns and the scaling parameters for its statistics."""

    machine: FactorizationMachine
    metadata: tuple[str, ...]
    means: np.ndarray
    deviations: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_rows: int = MAX_TRAINING_ROWS,
    rank: int = 8,
    steps: int = 400,
    seed: int = 0,
) -> QualityModel:
    """Train a model on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_rows`` labeled documents are sampled by id hash. Features are extracted in Spark, so no text
    is collected to the driver. Each ``metadata`` column adds one feature: numeric columns are bucketed by order
    of magnitude, other columns are categorical, and null is a separate category.

    Other labels and null ids are ignored. A document with both labels gets a target of 0.5, and documents are
    deduplicated by id. If no document is labeled, every score is 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select(doc_id(), "quality").dropna()
    )
    sampled_labels = bounded_sample(
        valid_labels, max_rows, xxhash64(lit(seed), "doc_id")
    )
    sampled_labels = sampled_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    inputs = docs.select(doc_id(), "text", _metadata_slots(docs, metadata)).join(
        broadcast(sampled_labels), "doc_id"
    )
    features = map_in_chunks(
        _extract_features_arrow, _FEATURES_SCHEMA, doc_text(), col("metadata")
    ).alias("features")
    by_document = inputs.select("doc_id", "label", features).groupBy("doc_id", "label")
    sample = (
        by_document.agg(F.min("features").alias("features")).toArrow().sort_by("doc_id")
    )

    slots, values = sample["features"].combine_chunks().flatten()
    rows = SparseRows(
        slots.flatten().to_numpy(),
        values.flatten().to_numpy(),
        lengths_to_offsets(slots.value_lengths()),
    )
    statistics = (
        rows.values[_statistic_indices(rows)]
        if len(sample)
        else np.zeros((1, _N_STATISTICS))
    )
    means = statistics.mean(axis=0)
    stddevs = np.maximum(statistics.std(axis=0), 0.01)
    rows = _standardize(rows, means, stddevs)
    n_slots = _N_STATISTICS + HASHED_SLOTS
    machine = fit_factorization_machine(
        rows, sample["label"].to_numpy(), n_slots, rank, steps, seed
    )
    return QualityModel(machine, tuple(metadata), means, stddevs)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a document is high quality, and ``predicted``, 1 if ``score >= 0.5``.

    Requires no shuffle. A score depends only on the full text and the model's metadata columns, so duplicate
    rows get the same score. Null or empty text is scored normally, with no words and all statistics set to 0.
    """

    def score_batch(texts: pa.Array, metadata: pa.ListArray) -> pa.Array:
        rows = _standardize(
            _extract_features(texts, metadata), model.means, model.deviations
        )
        return pa.array(model.machine.probabilities(rows))

    scored = docs.withColumn(
        "score",
        map_in_chunks(
            score_batch, "double", doc_text(), _metadata_slots(docs, model.metadata)
        ),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _metadata_slots(docs: DataFrame, column_names: Sequence[str]) -> Column:
    def to_category(name: str) -> Column:
        is_numeric = isinstance(docs.schema[name].dataType, NumericType)
        return (
            signum(name) * rint(log1p(F.abs(col(name).cast("double"))))
            if is_numeric
            else col(name)
        )

    slots = (
        pmod(xxhash64(lit(name), to_category(name)), lit(HASHED_SLOTS))
        for name in column_names
    )
    return array(*slots).cast("array<bigint>").alias("metadata")


def _extract_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build one sparse row per text: statistics, then metadata, then the square roots of hashed term frequencies."""
    n_texts = len(texts)
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()[0]
    text_ids = offsets_to_segment_ids(words.text_offsets)
    keys, counts = np.unique(
        text_ids * HASHED_SLOTS + (hashes % HASHED_SLOTS).astype(np.int64),
        return_counts=True,
    )
    word_rows, word_slots = np.divmod(keys, HASHED_SLOTS)
    term_freqs = counts / words.counts[word_rows]

    data, byte_offsets = strings_to_bytes(texts)
    n_bytes = np.maximum(np.diff(byte_offsets), 1)
    n_words = np.maximum(words.counts, 1)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES, 1):
        byte_to_class[list(chars.encode())] = class_id
    classes = byte_to_class[data]
    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    statistics = [
        np.log1p(words.counts),
        np.log1p(np.diff(byte_offsets) / n_words),
        np.bincount(word_rows, minlength=n_texts) / n_words,
        np.bincount(word_rows, counts == 1, n_texts) / n_words,
        np.sqrt(np.bincount(word_rows, term_freqs**2, n_texts)),
        np.bincount(text_ids[1:], is_adjacent_repeat, n_texts) / n_words,
        *(
            segment_sums(classes == class_id + 1, byte_offsets) / n_bytes
            for class_id in range(len(_BYTE_CLASSES))
        ),
    ]

    metadata_slots = metadata.flatten().to_numpy()
    rows = [
        np.repeat(np.arange(n_texts), _N_STATISTICS),
        offsets_to_segment_ids(metadata.offsets.to_numpy()),
        word_rows,
    ]
    slots = [
        np.tile(np.arange(_N_STATISTICS), n_texts),
        _N_STATISTICS + metadata_slots,
        _N_STATISTICS + word_slots,
    ]
    values = [
        np.column_stack(statistics).ravel(),
        np.ones(len(metadata_slots)),
        np.sqrt(term_freqs),
    ]
    order = np.argsort(rows := np.concatenate(rows), kind="stable")
    slots = np.concatenate(slots).astype(np.int32)
    values = np.concatenate(values).astype(np.float32)
    return SparseRows(
        slots[order], values[order], lengths_to_offsets(np.bincount(rows))
    )


def _extract_features_arrow(texts: pa.Array, metadata: pa.ListArray) -> pa.StructArray:
    rows = _extract_features(texts, metadata)
    return to_struct_array(
        slots=to_list_array(rows.slots, rows.offsets),
        values=to_list_array(rows.values, rows.offsets),
    )


def _statistic_indices(rows: SparseRows) -> np.ndarray:
    return rows.offsets[:-1, None] + np.arange(_N_STATISTICS)


def _standardize(
    rows: SparseRows, means: np.ndarray, stddevs: np.ndarray
) -> SparseRows:
    values = rows.values.astype(np.float64)
    indices = _statistic_indices(rows)
    values[indices] = ((values[indices] - means) / stddevs).clip(
        -_MAX_Z_SCORE, _MAX_Z_SCORE
    )
    return rows._replace(values=values)
