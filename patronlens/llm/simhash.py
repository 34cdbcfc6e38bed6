"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    struct,
    xxhash64,
)

from patronlens.llm.arrays import (
    Words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    chunk_slices,
)
from patronlens.llm.components import connected_components, local_star_edges
from patronlens.llm.frames import (
    doc_id,
    doc_text,
    map_in_chunks,
    salted_join,
    materialize,
)
from patronlens.runtime.small_tables import collect_bounded, create_local_dataframe

BITS = 64
HASH_SEED = 42

_MEMBERS_PER_CHUNK = 2**14


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for near-duplicate detection.

    Documents are near duplicates if the fingerprints of their ``shingle_words``-grams are within Hamming distance
    ``max_distance``. ``max_bucket`` caps the bucket size for pairwise comparison and does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    max_bucket: int = 256

    def __post_init__(self) -> None:
        if self.max_bucket < 2**self.max_distance:
            raise ValueError("max_bucket must be at least 2 ** max_distance")


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are deduplicated first, so exact duplicates add no comparisons, and no text is shuffled. Text
    without words has fingerprint 0 and is grouped normally. Duplicate rows are preserved. A null id is grouped
    normally and becomes the ``component_id`` only if the group has no non-null id.
    """
    fingerprints = materialize(
        docs.select(doc_id(), fingerprint(config.shingle_words)), "fingerprints"
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
        "distinct-fingerprints",
    )
    components = materialize(
        _with_roots(distinct_fingerprints, config), "rooted-fingerprints"
    )
    labeled = salted_join(
        components,
        components.groupBy("root").agg(F.min("first").alias("component_id")),
        ["root"],
    )
    groups = salted_join(
        fingerprints, labeled.select("fingerprint", "component_id"), ["fingerprint"]
    )
    return groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row with the smallest id from each of the ``near_duplicate_groups``, preserving the schema.

    Rows are first deduplicated within each task. The texts are then shuffled once, on a join key of flat
    columns: a struct key would be cast for the join, and the cast would trigger a second shuffle.
    """
    row_key = (
        doc_id().isNull().alias("unnamed"),
        coalesce(doc_id(), lit(0)).alias("number"),
        xxhash64("text").alias("text_hash"),
    )
    fingerprints = docs.select(
        struct(*row_key).alias("key"), fingerprint(config.shingle_words)
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key")),
        "distinct-fingerprints",
    )
    canonical_keys = (
        _with_roots(distinct_fingerprints, config)
        .groupBy("root")
        .agg(F.min("key").alias("key"))
        .select("key.*")
    )
    deduplicated = docs.select(*row_key, struct("*").alias("row")).dropDuplicates(
        canonical_keys.columns
    )
    return deduplicated.join(
        canonical_keys, canonical_keys.columns, "left_semi"
    ).select("row.*")


def fingerprint(shingle_words: int) -> Column:
    """Compute a document's SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Shingles are word n-grams joined by a single space and ASCII-lowercased, including duplicates. A text with
    fewer than ``shingle_words`` words forms one shingle. The 64 bits are stored as a signed integer.
    """
    return map_in_chunks(
        partial(_compute_fingerprints, width=shingle_words), "bigint", doc_text()
    ).alias("fingerprint")


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return masks that all include ``fixed_bits``, such that any ``radius`` other bits are all excluded by some mask.

    Each free bit is assigned a non-zero vector of ``radius + 1`` bits, and a vector's mask contains the bits
    whose vectors have an odd dot product with it. Any ``radius`` vectors are orthogonal to some non-zero vector
    (Pagh, "Locality-sensitive Hashing without False Negatives", 2016). Unit vectors are assigned first, so every
    mask gains at least one bit as long as more than ``radius`` bits are free.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [
        bit for bit in (np.int64(1) << np.arange(BITS)).tolist() if not fixed_bits & bit
    ]
    return [
        fixed_bits
        | sum(
            bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Build edges (``high``, ``low``) with the same connected components as the full near-duplicate graph.

    Fingerprints that are equal under a covering mask share a bucket, so every near-duplicate pair shares one.
    Buckets larger than ``max_bucket`` are never collected. They are split by covering masks over the remaining
    free bits, again without false negatives. Each split more than halves the free bits, so all buckets are
    within the limit after a few iterations.
    """
    spark = distinct_fingerprints.sparkSession
    radius = config.max_distance
    bucket_key = ["mask", "masked"]
    pending, masks, edge_dfs = (
        distinct_fingerprints.select("fingerprint", lit(0).alias("coarser")),
        [0],
        [],
    )
    while masks:
        # At most (2 ** (radius + 1) - 1) ** splits rows, regardless of the number of fingerprints.
        mask_pairs = [
            (mask, child_mask)
            for mask in masks
            for child_mask in covering_masks(radius, mask)
        ]
        child_masks = broadcast(
            create_local_dataframe(spark, mask_pairs, "coarser bigint, mask bigint")
        )
        members = pending.join(child_masks, "coarser").selectExpr(
            "fingerprint", "mask", "fingerprint & mask AS masked"
        )
        # Deduplicate because different parent masks can produce the same child mask.
        members = members.distinct() if edge_dfs else members
        bucket_sizes = members.groupBy(bucket_key).count().filter(col("count") > 1)
        candidates = materialize(
            salted_join(members, bucket_sizes, bucket_key), "buckets"
        )

        within_limit = col("count") <= config.max_bucket
        buckets = (
            candidates.filter(within_limit)
            .groupBy(bucket_key)
            .agg(collect_list("fingerprint").alias("members"))
        )
        edge_dfs.append(
            buckets.select("members").mapInArrow(
                partial(_build_bucket_edges, radius=radius), "high bigint, low bigint"
            )
        )
        pending = candidates.filter(~within_limit).select(
            "fingerprint", col("mask").alias("coarser")
        )
        masks = [
            row.coarser
            for row in collect_bounded(
                pending.select("coarser").distinct(), "masks", len(mask_pairs)
            )
        ]
    return materialize(reduce(DataFrame.union, edge_dfs), "links")


def _with_roots(distinct_fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Add ``root``, the representative fingerprint of each row's connected component."""
    roots = connected_components(
        build_fingerprint_edges(distinct_fingerprints, config)
    ).withColumnRenamed("node", "fingerprint")
    return distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    words = Words.of(texts)
    positions = np.arange(len(words))
    text_ids = offsets_to_segment_ids(words.text_offsets)
    ends = np.minimum(positions + width, words.text_offsets[1:][text_ids])
    is_shingle = (ends == positions + width) | (
        positions == words.text_offsets[text_ids]
    )
    bounds = zip(
        memoryview(words.offsets[:-1][is_shingle]),
        memoryview(words.offsets[ends[is_shingle]] - 1),
    )
    data = words.data.tobytes().lower()
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hash_fn(data[start:end], HASH_SEED) for start, end in bounds), np.uint64
    ).view(np.int64)

    n_shingles = segment_sums(is_shingle, words.text_offsets)
    offsets = lengths_to_offsets(n_shingles)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(BITS):
        fingerprints |= (
            2 * segment_sums(hashes >> bit & 1, offsets) > n_shingles
        ).astype(np.int64) << bit
    return pa.array(fingerprints)


def _build_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compute Hamming distances within each bucket and yield only the edges needed to connect near duplicates."""
    for batch in batches:
        for chunk in chunk_slices(batch["members"], _MEMBERS_PER_CHUNK):
            buckets = batch["members"][chunk]
            members = buckets.flatten().to_numpy()
            bucket_ids = np.append(
                offsets_to_segment_ids(buckets.offsets.to_numpy()), -1
            )
            left = np.arange(len(members))
            offset = 0
            matched_pairs = []
            while len(left):
                offset += 1
                left = left[bucket_ids[left] == bucket_ids[left + offset]]
                pairs = np.stack([members[left], members[left + offset]])
                matched_pairs.append(
                    pairs[
                        :,
                        np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
                        <= radius,
                    ]
                )
            yield pa.record_batch(
                list(local_star_edges(*np.concatenate(matched_pairs, axis=1))),
                ["high", "low"],
            )
