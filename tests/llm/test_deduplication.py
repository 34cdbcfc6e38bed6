"""Stress and edge-case tests for exact, near-duplicate and substring deduplication."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from patronlens.llm import substring_dedup, varints
from patronlens.llm.arrays import lengths_to_offsets
from patronlens.llm.components import connected_components
from patronlens.llm.frames import salted_join
from patronlens.llm.simhash import (
    SimHashConfig,
    covering_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
)
from patronlens.runtime.session import default_settings
from tests.helpers import collect_sorted_rows
from tests.llm import brute_force


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_some_mask_excludes_any_bit_flips_within_radius_before_and_after_split(radius):
    masks = covering_masks(radius)
    refined_masks = covering_masks(radius, masks[0])
    for bits in combinations(range(64), radius):
        flipped = sum(1 << bit for bit in bits)
        assert any(not mask & flipped for mask in masks)
        assert masks[0] & flipped or any(not mask & flipped for mask in refined_masks)


@pytest.mark.parametrize(
    "nearness",
    [SimHashConfig(max_bucket=4), SimHashConfig(max_distance=3, max_bucket=64)],
)
def test_oversized_buckets_preserve_connected_components(table, nearness):
    rng = random.Random(1)
    flips = (
        rng.sample(range(rng.choice([12, 64])), rng.randint(2, 5)) for _ in range(900)
    )
    unsigned = {0xF0F1F2F3F4F5F6F7 ^ sum(1 << bit for bit in bits) for bits in flips}
    fingerprints = np.array(list(unsigned), np.uint64).view(np.int64).tolist()

    def is_within_hamming_distance(left, right):
        return ((left ^ right) % 2**64).bit_count() <= nearness.max_distance

    edges = build_fingerprint_edges(
        table("fingerprint bigint", zip(fingerprints)), nearness
    )
    expected = brute_force.find_connected_components(
        fingerprints, is_within_hamming_distance
    )
    assert collect_sorted_rows(connected_components(edges)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_path_and_star_graphs_each_form_one_component(table):
    edges = [
        *((node + 1, node) for node in range(20)),
        *((900, node) for node in range(100, 400)),
        (900, 100),
    ]
    expected = [
        *((node, 0) for node in range(1, 21)),
        *((node, 100) for node in (*range(101, 400), 900)),
    ]
    assert (
        collect_sorted_rows(
            connected_components(table("high bigint, low bigint", edges))
        )
        == expected
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(4000).selectExpr("id", "if(id % 10 = 0, id, 0) AS key")
    lookup_df = spark.range(2000).selectExpr("id AS key", "-id AS found")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, shuffle_join_conf):
        joined = (
            salted_join(skewed_df, lookup_df, ["key"], "left")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert sorted(row[:3] for row in joined) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert max(Counter(row.task for row in joined).values()) < 2000


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_removes_repeated_passages_without_sort_or_broadcast(
    spark, table, capsys, broadcast_limit
):
    docs = table(
        "doc_id bigint, text string",
        [(1, "a b c"), (2, "x a b y"), (3, None), (None, "a b")],
    )
    with default_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        deduplicated = substring_dedup.remove_repeated_passages(docs, window_words=2)
        deduplicated.explain()
        assert collect_sorted_rows(deduplicated, "doc_id", "kept_text") == [
            (None, "a b"),
            (1, "a b c"),
            (2, "x y"),
            (3, ""),
        ]
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan and "Broadcast" not in plan


@given(st.lists(st.integers(0, 2**64 - 1), max_size=12), st.integers(1, 5))
def test_rolling_hash_matches_polynomial_hash_of_each_window(values, width):
    windows = brute_force.word_ngrams(values, width)
    expected = [
        sum(value * 31**power for power, value in enumerate(window[::-1])) % 2**64
        for window in windows
    ]
    assert (
        substring_dedup.rolling_hashes(np.array(values, np.uint64), width, 31).tolist()
        == expected
    )


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1), max_size=5), max_size=5))
def test_varint_pack_unpack_round_trip(sequences):
    values = np.array(sum(sequences, []), np.int64)
    offsets = lengths_to_offsets(list(map(len, sequences)))
    assert [list(part) for part in varints.unpack(varints.pack(values, offsets))] == [
        list(values),
        list(offsets),
    ]


def test_drop_near_duplicates_preaggregates_duplicate_rows_and_shuffles_text_once(
    spark, table, capsys
):
    docs = table(
        "doc_id bigint, text string",
        [(1, "a b c")] * 50 + [(0, "d e f"), (None, "d e f"), (2, "A  b c")],
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated = drop_near_duplicates(docs)
        deduplicated.explain()
        assert collect_sorted_rows(deduplicated) == [(0, "d e f"), (1, "a b c")]
    plan_above_scan = capsys.readouterr().out.split("Scan")[0]
    assert plan_above_scan.count("Exchange") == 1
    assert "partial_first(row" in plan_above_scan.split("Exchange")[1]
