"""Deduplicate passages across a corpus using Rabin-Karp hashes of sliding word windows."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from patronlens.llm import varints
from patronlens.llm.arrays import (
    Words,
    strings_to_bytes,
    to_list_array,
    offsets_to_segment_ids,
    segment_sums,
    chunk_slices,
    is_run_start,
    bytes_to_strings,
    to_struct_array,
)
from patronlens.llm.frames import (
    doc_id,
    doc_text,
    map_in_chunks,
    estimate_num_partitions,
    materialize,
    with_struct_fields,
)

WINDOW_WORDS = 20
BUCKET_BYTES = 8 * 2**20

# Odd multipliers for the two rolling hashes, from the fractional parts of the golden ratio and sqrt(3).
_HASH_BASES = (0x9E3779B97F4A7C15, 0xBB67AE8584CAA73B)
_CHUNK_BYTES = 4 * 2**20
_WINDOWS_PER_COMPACTION = 2**21

_BLOCKS_SCHEMA = "bucket bigint, hashes binary, id_steps binary, starts binary"
_REMOVALS_SCHEMA = "doc_id bigint, removals array<struct<start: int, end: int>>"
_REMOVAL_RESULT_SCHEMA = "struct<n_words: bigint, n_removed: bigint, kept_text: string>"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove the duplicate passages found by ``removal_intervals`` from each document.

    Returns ``doc_id``, ``removals``, ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words joined by
    single spaces) for every row. Null or empty texts have no words; texts shorter than a window lose no words.

    The shuffle hash join shuffles the texts once and streams them against each partition's intervals. This avoids
    sorting the texts, which would spill them to disk again, and broadcasting the intervals, which grow with the corpus.
    """
    intervals = materialize(
        removal_intervals(docs, window_words, bucket_bytes), "removals"
    )
    joined = docs.select(doc_id(), "text").join(
        intervals.hint("shuffle_hash"), "doc_id", "left"
    )
    joined = joined.withColumn("removals", coalesce("removals", array()))
    return with_struct_fields(
        joined,
        map_in_chunks(
            _apply_removals, _REMOVAL_RESULT_SCHEMA, doc_text(), col("removals")
        ),
    ).drop("text")


def removal_intervals(
    docs: DataFrame, window_words: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``removals``, the maximal word intervals covered by duplicate windows, for each affected ``doc_id``.

    A window is a duplicate if the same words occur in a document with a smaller id or earlier in the same document.

    Each window gets two independent 64-bit hashes. One assigns it to a bucket (one per ``bucket_bytes`` of text),
    and the other detects duplicates within that bucket. This keeps the per-window collision probability near
    1e-13 regardless of corpus size. No text is shuffled. Each chunk of documents sends only its first occurrence
    of a window to the hash buckets, so a passage shared by all documents does not cause skew. A second shuffle
    partitions the duplicate windows by document into the same number of buckets for merging.

    Rows with the same id are treated as one document: they have no relative order and share their removals.
    Rows with a null id cannot be ordered, so they neither lose words nor cause removals in other rows.
    """
    n_buckets = estimate_num_partitions(docs, bucket_bytes)

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_slices(batch["text"], _CHUNK_BYTES):
                yield from _partition_windows(
                    batch[rows].sort_by("doc_id"), window_words, n_buckets
                )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_bucket_duplicates(batches, n_buckets)

    def merge_intervals(blocks: pa.Table) -> pa.Table:
        return _merge_windows(
            _Windows.concatenate(map(_from_blocks, blocks.to_batches())), window_words
        )

    blocks = (
        docs.select(doc_id(), doc_text())
        .dropna(subset="doc_id")
        .mapInArrow(hash_windows, _BLOCKS_SCHEMA)
    )
    duplicates = blocks.groupBy("bucket").applyInArrow(find_duplicates, _BLOCKS_SCHEMA)
    return duplicates.groupBy("bucket").applyInArrow(merge_intervals, _REMOVALS_SCHEMA)


def rolling_hashes(values: np.ndarray, width: int, base: int) -> np.ndarray:
    """Compute the polynomial hash, modulo 2**64, of each window of ``width`` values in constant time per window."""
    powers = np.cumprod(np.full(len(values), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(values), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.append(np.uint64(0), np.cumsum(values * inverse_powers))
    return (prefix_sums[width:] - prefix_sums[:-width]) * powers[width - 1 :]


class _Windows(NamedTuple):
    """Window occurrences stored as parallel arrays."""

    hashes: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray

    @classmethod
    def concatenate(cls, parts: Iterable["_Windows"]) -> "_Windows":
        return cls._make(map(np.concatenate, zip(*parts)))

    def take(self, selection: np.ndarray) -> "_Windows":
        return self._make(column[selection] for column in self)

    def earliest_and_repeated(self) -> tuple[np.ndarray, np.ndarray]:
        """Return masks for the first and later occurrences of each hash. Extra copies of an occurrence are in neither."""
        hash_order = np.argsort(self.hashes)
        counts = np.diff(
            np.flatnonzero(is_run_start(self.hashes[hash_order])),
            append=len(hash_order),
        )
        non_unique = hash_order[np.repeat(counts > 1, counts)]
        non_unique = non_unique[np.lexsort(self.take(non_unique)[::-1])]
        is_first = np.ones(len(hash_order), bool)
        is_duplicate = np.zeros(len(hash_order), bool)
        is_first[non_unique] = is_run_start(self.hashes[non_unique])
        is_duplicate[non_unique] = (
            is_run_start(*self.take(non_unique)) & ~is_first[non_unique]
        )
        return is_first, is_duplicate


def _partition_windows(
    docs: pa.RecordBatch, width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield this chunk's first occurrences bucketed by hash, then its duplicates bucketed by document without hashes."""
    words = Words.of(docs["text"])
    row_indices = offsets_to_segment_ids(words.text_offsets)
    starts = np.flatnonzero(
        np.arange(len(words)) + width <= words.text_offsets[1:][row_indices]
    )
    row_indices = row_indices[starts]
    hashes, bucket_hashes = (
        rolling_hashes(row, width, base)[starts]
        for row, base in zip(words.hashes(), _HASH_BASES)
    )
    windows = _Windows(
        hashes,
        docs["doc_id"].to_numpy()[row_indices],
        starts - words.text_offsets[row_indices],
    )
    is_first, is_duplicate = windows.earliest_and_repeated()
    yield _to_blocks(
        windows.take(is_first), bucket_hashes[is_first] % n_buckets, with_hashes=True
    )
    yield _partition_by_document(windows.take(is_duplicate), n_buckets)


def _partition_by_document(duplicates: _Windows, n_buckets: int) -> pa.RecordBatch:
    hashed_ids = duplicates.doc_ids.view(np.uint64) * _HASH_BASES[0] >> 32
    return _to_blocks(duplicates, hashed_ids % n_buckets, with_hashes=False)


def _to_blocks(
    windows: _Windows, buckets: np.ndarray, with_hashes: bool
) -> pa.RecordBatch:
    """Pack windows into one row per bucket. Each window takes about 11 bytes, versus 36 as a separate row."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    windows = windows.take(order)
    buckets = buckets[order]
    is_bucket_start = is_run_start(buckets)
    offsets = np.append(np.flatnonzero(is_bucket_start), len(order))
    hashes = bytes_to_strings(windows.hashes, 8 * offsets).cast(pa.binary())
    return pa.record_batch(
        {
            "bucket": buckets[is_bucket_start].astype(np.int64),
            "hashes": hashes if with_hashes else pa.nulls(len(hashes), hashes.type),
            "id_steps": varints.pack(
                np.where(
                    is_bucket_start,
                    windows.doc_ids,
                    np.diff(windows.doc_ids, prepend=0),
                ),
                offsets,
            ),
            "starts": varints.pack(windows.starts, offsets),
        }
    )


def _from_blocks(blocks: pa.RecordBatch) -> _Windows:
    id_deltas, offsets = varints.unpack(blocks["id_steps"])
    prefix_sums = np.append(0, np.cumsum(id_deltas))
    doc_ids = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    starts = varints.unpack(blocks["starts"])[0].astype(np.int32)
    return _Windows(
        strings_to_bytes(blocks["hashes"])[0].view(np.uint64), doc_ids, starts
    )


def _find_bucket_duplicates(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate windows, periodically compacting the buffer to the earliest occurrence of each hash."""
    buffer = []
    compaction_threshold = _WINDOWS_PER_COMPACTION

    def compact() -> pa.RecordBatch:
        windows = _Windows.concatenate(buffer)
        buffer.clear()
        is_first, is_duplicate = windows.earliest_and_repeated()
        buffer.append(windows.take(is_first))
        return _partition_by_document(windows.take(is_duplicate), n_buckets)

    for batch in batches:
        for rows in chunk_slices(batch["starts"], _WINDOWS_PER_COMPACTION // 4):
            blocks = batch[rows]
            yield blocks.filter(blocks["hashes"].is_null())
            buffer.append(_from_blocks(blocks.drop_null()))
            if sum(len(windows.starts) for windows in buffer) > compaction_threshold:
                yield compact()
                compaction_threshold = max(
                    compaction_threshold, 2 * len(buffer[0].starts)
                )
    yield compact()


def _merge_windows(duplicates: _Windows, width: int) -> pa.Table:
    """Merge each document's overlapping or adjacent windows into intervals."""
    order = np.lexsort([duplicates.starts, duplicates.doc_ids])
    doc_ids = duplicates.doc_ids[order]
    starts = duplicates.starts[order]
    is_interval_start = is_run_start(doc_ids) | (np.diff(starts, prepend=0) > width)
    intervals = to_struct_array(
        start=starts[is_interval_start],
        end=starts[np.roll(is_interval_start, -1)] + width,
    )
    doc_offsets = np.flatnonzero(is_run_start(doc_ids[is_interval_start]))
    removals = to_list_array(intervals, np.append(doc_offsets, len(intervals)))
    return pa.table(
        {"doc_id": doc_ids[is_interval_start][doc_offsets], "removals": removals}
    )


def _apply_removals(texts: pa.Array, removals: pa.ListArray) -> pa.StructArray:
    words = Words.of(texts)
    row_indices = offsets_to_segment_ids(removals.offsets.to_numpy())
    start_counts, end_counts = (
        np.bincount(
            words.text_offsets[row_indices]
            + np.minimum(bound, words.counts[row_indices]),
            minlength=len(words) + 1,
        )
        for bound in removals.flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    n_removed = segment_sums(is_removed, words.text_offsets)
    return to_struct_array(
        n_words=words.counts, n_removed=n_removed, kept_text=words.joined(~is_removed)
    )
