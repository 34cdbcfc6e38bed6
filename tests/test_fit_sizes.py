"""Tests that partition sizes during model fitting stay bounded as the input grows."""

import pytest
from pyspark.ml import Estimator
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from patronlens.operators import clustering, mixture
from patronlens.plans import feature_studies, onboarding, segmentation, trees
from patronlens.runtime import execution
from patronlens.runtime.execution import cached_for_iteration
from tests.helpers import collect_sorted_rows, collect_column

FITTING_QUERIES = [
    onboarding.score_new_customers_job,
    feature_studies.ablate_signup_date_in_segments,
    segmentation.raw_to_segments,
    trees.forest_batch_scoring,
    trees.forest_feature_importance,
    feature_studies.ablate_campaign_flags,
    trees.in_sample_optimism,
    feature_studies.ablate_feature_groups_in_forest,
    segmentation.bisecting_three_segments_job,
    segmentation.choose_segment_count,
    segmentation.compare_clusterings,
    segmentation.kmeans_segments_job,
    segmentation.segment_buying_report,
    segmentation.segment_centers,
]


class FitReached(Exception):
    """Raised to abort a query at its first fit. ``args`` holds the partition sizes of the training data."""


def get_partition_sizes(df):
    return collect_column(df.groupBy(spark_partition_id()).count(), "count")


@pytest.mark.parametrize(
    ("n_rows", "n_partitions"), [(0, 2), (500_000, 2), (500_001, 4), (1_400_000, 6)]
)
def test_partition_count_scales_with_input_and_partition_size_stays_bounded(
    spark, n_rows, n_partitions
):
    with cached_for_iteration(spark.range(n_rows), "id") as df:
        sizes = get_partition_sizes(df)
        assert df.rdd.getNumPartitions() == n_partitions
    assert sum(sizes) == n_rows and max(sizes, default=0) < 255_000


def test_large_table_layout_is_independent_of_input_partitioning(spark):
    def collect_layout(n_input_partitions):
        with cached_for_iteration(
            spark.range(0, 600_000, 1, n_input_partitions), "id"
        ) as df:
            return collect_sorted_rows(
                df.withColumn("place", monotonically_increasing_id()).filter(
                    "id % 1000 = 0"
                )
            )

    assert collect_layout(1) == collect_layout(13)


@pytest.mark.parametrize("query", FITTING_QUERIES)
def test_queries_fit_on_partitions_of_bounded_size(
    spark, sample_dir, monkeypatch, query
):
    def abort_fit(df, *_):
        raise FitReached(*get_partition_sizes(df))

    monkeypatch.setattr(execution, "ROWS_PER_FIT_PARTITION", 100, raising=False)
    monkeypatch.setattr(Estimator, "fit", lambda _, df: abort_fit(df))
    for module in (clustering, mixture):
        monkeypatch.setattr(module, "packed", abort_fit, raising=False)
    with pytest.raises(FitReached) as exc_info:
        query(spark, sample_dir)
    assert max(exc_info.value.args) < 160
