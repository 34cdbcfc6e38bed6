"""Tests for class counts, class balancing and train/test splits."""

import pytest
from pyspark.sql.functions import col, desc

from patronlens.functions.draws import salted_hash
from patronlens.operators import sampling
from tests.helpers import collect_sorted_rows, collect_column


@pytest.fixture
def rows(table):
    return table(
        "id bigint, label int", list(enumerate([0, 0, 1, None, 0, 2, 1, 7, 2, 1, 0]))
    )


def test_counts_rows_per_class(rows):
    assert collect_sorted_rows(sampling.class_counts(rows, "label")) == [
        (0, 4),
        (1, 3),
        (2, 2),
        (7, 1),
    ]
    assert collect_sorted_rows(sampling.class_counts(rows, "label", [2, 3])) == [
        (2, 2),
        (3, 0),
    ]
    assert sampling.minority_size(rows, "label", [0, 1, 2]) == 2


def test_union_classes_preserves_duplicates(rows):
    class_2_df = sampling.filter_class(rows, "label", 2)
    assert collect_column(sampling.union_classes(class_2_df, class_2_df), "id") == [
        5,
        8,
        5,
        8,
    ]


def test_downsamples_to_target_size_and_rejects_smaller_classes(rows):
    assert collect_sorted_rows(
        sampling.downsample_to_size(rows, "label", "id", 2, [0, 2])
    ) == [(0, 0), (1, 0), (5, 2), (8, 2)]
    with pytest.raises(ValueError, match="needs 3 rows, but 2 has 2"):
        sampling.downsample_to_size(rows, "label", "id", 3, [0, 1, 2])


def test_limit_per_class_respects_sort_order(rows):
    assert collect_sorted_rows(
        sampling.limit_per_class(rows, "label", 1, [desc("id")])
    ) == [(7, 7), (8, 2), (9, 1), (10, 0)]


@pytest.mark.parametrize("key_type", ["bigint", "double"])
def test_balancing_keeps_lowest_keys_and_is_idempotent(rows, key_type):
    balanced_df = sampling.balance_classes(
        rows.withColumn("id", col("id").cast(key_type)), "label", "id", [0, 1, 2]
    )
    assert collect_sorted_rows(balanced_df) == [
        (0, 0),
        (1, 0),
        (2, 1),
        (5, 2),
        (6, 1),
        (8, 2),
    ]
    assert collect_sorted_rows(
        sampling.balance_classes(balanced_df, "label", "id")
    ) == collect_sorted_rows(balanced_df)


@pytest.mark.parametrize("label_type", ["string", "double", "bigint"])
def test_balancing_supports_string_and_numeric_labels(rows, label_type):
    balanced_df = sampling.balance_classes(
        rows.withColumn("label", col("label").cast(label_type)), "label", "id"
    )
    assert collect_sorted_rows(balanced_df, "id") == [(0,), (2,), (5,), (7,)]


@pytest.mark.parametrize(
    "balance", [sampling.balance_classes, sampling.draw_balanced, sampling.thin_classes]
)
def test_balancing_rejects_missing_class(rows, balance):
    with pytest.raises(ValueError, match="No rows of class 3"):
        balance(rows, "label", "id", [0, 3])


def test_balancing_returns_empty_result_when_all_labels_are_null(rows):
    assert sampling.balance_classes(
        rows.filter("label IS NULL"), "label", "id"
    ).isEmpty()


def test_salted_hash_is_deterministic(spark):
    hashes_df = spark.range(3).select(salted_hash("id", "split").alias("draw"))
    assert collect_column(hashes_df, "draw") == [1353872909, 1994615643, 2156992823]


@pytest.mark.parametrize(
    "choose",
    [
        lambda df: sampling.balance_classes(df, "label", "id", seed=5),
        lambda df: sampling.thin_classes(df, "label", "id"),
        lambda df: sampling.train_test_split(df, key="id")[1],
    ],
    ids=["draw", "thin", "split"],
)
def test_sampling_is_independent_of_partitioning(spark, choose):
    labeled_df = spark.range(600).withColumn("label", (col("id") % 4 == 0).cast("int"))
    sampled_rows = collect_sorted_rows(choose(labeled_df))
    assert 150 < len(sampled_rows) < 350 and sampled_rows == collect_sorted_rows(
        choose(labeled_df.repartition(5))
    )


@pytest.mark.parametrize("key", ["id", None])
def test_split_is_disjoint_complete_and_approximates_weights(spark, key):
    train_ids, test_ids = (
        collect_column(split_df, "id")
        for split_df in sampling.train_test_split(spark.range(2000), (4, 1), key=key)
    )
    assert (
        sorted(train_ids + test_ids) == list(range(2000)) and 330 < len(test_ids) < 470
    )
