"""Tests for operators that must handle data skew: order statistics, quantiles, ranking and lookup joins."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, expr, floor, spark_partition_id

from patronlens.operators.lookups import fits_broadcast, join_lookup
from patronlens.operators.merging import merge_updates
from patronlens.operators.order_statistics import OrderStatistics
from patronlens.operators.quantiles import (
    QUARTILES,
    RANK_ERROR,
    column_quantiles,
    equal_frequency_probabilities,
    grouped_quantiles,
)
from patronlens.operators.ranking import rank_within_groups, running_totals
from patronlens.operators.rows import latest_per_key
from patronlens.runtime.small_tables import create_local_dataframe
from tests.helpers import collect_sorted_rows


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs shuffle like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    ("kind", "numbers"),
    [
        ("double", st.floats(allow_nan=False, allow_infinity=False)),
        ("bigint", st.integers(-(2**63), 2**63 - 1)),
    ],
)
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(data=st.data())
def test_order_statistics_match_sorted_values(spark, kind, numbers, data):
    values = data.draw(st.lists(numbers, min_size=5, max_size=60))
    statistics = OrderStatistics(
        create_local_dataframe(
            spark, [(value,) for value in [*values, None]], f"x {kind}"
        )
    )
    values_by_rank = statistics.select(("x", rank) for rank in range(len(values)))
    assert [values_by_rank["x", rank] for rank in range(len(values))] == sorted(values)


def test_order_statistics_are_exact_beyond_double_precision(spark):
    statistics = OrderStatistics(spark.range(2**62, 2**62 + 50_000))
    assert statistics.select([("id", 31_337)]) == {("id", 31_337): 2**62 + 31_337}
    with pytest.raises(IndexError):
        statistics.select([("id", 50_000)])


def test_quantiles_interpolate_and_ignore_non_finite_values(table):
    values = [1, 2, 3, 4, 5, 6, 20, 40, None, math.nan, math.inf]
    df = table("x double, empty int", [(value, None) for value in values])
    assert column_quantiles(df, ["x", "empty"], QUARTILES) == {"x": (2.75, 9.5)}


def test_quantile_at_integer_rank_returns_exact_value(table):
    df = table("x double", [(0.1 * step,) for step in range(50)])
    assert column_quantiles(df, ["x"], [Fraction(1, 49)]) == {"x": (0.1,)}


def test_approximate_quantiles_stay_within_rank_error_for_closely_spaced_values(spark):
    df = spark.range(100_000).select((1e9 + col("id") / 1000).alias("x"))
    estimates = column_quantiles(
        df, ["x"], equal_frequency_probabilities(4), exact=False
    )["x"]
    assert (np.array(estimates) - 1e9) / 100 == pytest.approx(
        [0.25, 0.5, 0.75], abs=RANK_ERROR
    )


def test_grouped_quantiles_handle_group_spanning_multiple_partitions(
    table, many_partitions
):
    values = {
        "hot": np.random.default_rng(1).integers(0, 400, 999).tolist(),
        "pair": [1, 9],
        "single": [7],
    }
    df = table(
        "name string, x int",
        [(name, x) for name in values for x in [*values[name], None]],
    )
    quartiles_df = grouped_quantiles(
        df, ["name"], "x", {"q1": QUARTILES[0], "q3": QUARTILES[1]}
    )
    assert collect_sorted_rows(quartiles_df) == [
        (name, *np.quantile(values[name], [0.25, 0.75])) for name in values
    ]


def test_running_totals_accumulate_across_slices(table, many_partitions):
    weights = {"hot": [step % 7 for step in range(500)], "cold": [3, 4], None: [5]}
    rows = [(name, *pair) for name in weights for pair in enumerate(weights[name])]
    totals = running_totals(
        table("name string, step int, w int", rows), ["name"], [desc("step")], ["w"]
    ).collect()
    assert len(totals) == 503
    assert all(
        (r.running_w, r.total_w)
        == (sum(weights[r.name][r.step :]), sum(weights[r.name]))
        for r in totals
    )


def test_ranks_are_deterministic_after_shuffle_output_loss(spark, many_partitions):
    ranked_df = rank_within_groups(
        spark.range(20_000).withColumn("parity", col("id") % 2),
        ["parity"],
        ["id"],
        "place",
    )
    initial_rows = collect_sorted_rows(ranked_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert (
        collect_sorted_rows(ranked_df)
        == initial_rows
        == [(row_id, row_id % 2, row_id // 2 + 1) for row_id in range(20_000)]
    )


def test_ranking_supports_custom_slice_expression(spark):
    df = spark.range(300).withColumn("parity", col("id") % 2)
    ranked_df = rank_within_groups(
        df, ["parity"], ["id"], "place", slice_by=floor(col("id") / 7)
    )
    assert collect_sorted_rows(ranked_df) == [
        (row_id, row_id % 2, row_id // 2 + 1) for row_id in range(300)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_non_broadcast_lookup_join_avoids_skew_from_hot_and_null_keys(
    spark, many_partitions, how
):
    skewed_df = spark.range(3000).withColumn(
        "key", expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    )
    lookup_df = spark.range(2000).selectExpr("id AS key", "-id AS found")
    joined_df = join_lookup(
        skewed_df, lookup_df, ["key"], how, max_broadcast_bytes=1000
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert max(partition_sizes) < 1000


def test_lookup_join_distributes_duplicate_hot_key_rows_across_partitions(
    spark, many_partitions
):
    skewed_df = spark.range(0, 3200, numPartitions=32).selectExpr("id * 0 AS key")
    lookup_df = spark.range(9).toDF("key")
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], max_broadcast_bytes=0)
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3200 and max(partition_sizes) <= 1600


@pytest.mark.parametrize(
    ("max_broadcast_bytes", "join"),
    [(0, "SortMergeJoin"), (10**6, "BroadcastHashJoin")],
)
def test_upsert_result_is_independent_of_join_strategy(
    table, many_partitions, capsys, max_broadcast_bytes, join
):
    current_df = table("id int, note string", [(1, "kept"), (2, "old")])
    updates_df = table(
        "id int, note string, time int", [(2, "newer", 1), (2, None, 2), (3, "new", 1)]
    )
    merged_df = merge_updates(
        current_df, updates_df, "id", ["time"], max_broadcast_bytes
    )
    merged_df.explain()
    assert join in capsys.readouterr().out
    assert collect_sorted_rows(merged_df) == [
        (1, "kept", None),
        (2, None, 2),
        (3, "new", 1),
    ]


def test_broadcast_size_is_measured_in_bytes(table):
    assert fits_broadcast(table("text string", [("x",)] * 10), max_bytes=1000)
    assert not fits_broadcast(table("text string", [("x" * 1000,)]), max_bytes=1000)


def test_latest_per_key_preserves_null_values_and_prefers_non_null_timestamps(table):
    df = table(
        "id int, time int, note string",
        [(1, None, "old"), (1, 1, "first"), (1, 2, None), (2, None, "only")],
    )
    assert collect_sorted_rows(latest_per_key(df, ["id"], ["time"])) == [
        (1, 2, None),
        (2, None, "only"),
    ]
