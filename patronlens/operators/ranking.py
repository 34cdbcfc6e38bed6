"""Skew-tolerant running totals and ranks within groups.

A window partitioned only by the grouping key processes each group in a single task. This module splits
each group into contiguous slices, sums them independently and offsets each by the total of the
preceding slices, so no task has to sort more than a slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, first, lit, spark_partition_id

from patronlens.runtime.workspace import materialize


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    value_cols: Sequence[str],
    slice_by: Column | None = None,
) -> DataFrame:
    """Add ``running_<col>`` (inclusive cumulative sum) and ``total_<col>`` (group sum) for each value column.

    ``order_by`` must be unique within a group. ``slice_by`` must be deterministic, non-decreasing in
    that order and well distributed. If it is omitted, slices come from range partitioning, which is
    checkpointed because Spark resamples the partition bounds on every evaluation.
    """
    if slice_by is None:
        sliced_df = materialize(
            df.repartitionByRange(*group_cols, *order_by).withColumn(
                "_slice", spark_partition_id()
            )
        )
    else:
        sliced_df = df.withColumn("_slice", slice_by)

    # Prepend an offset row to each slice, holding the sum of all preceding slices in its group.
    slice_window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        sliced_df.groupBy(*group_cols, "_slice")
        .agg(*(F.sum(col).alias(col) for col in value_cols))
        .select(
            *group_cols,
            "_slice",
            lit(True).alias("_is_opening"),
            *(
                F.sum(col).over(group_window).alias(f"total_{col}")
                for col in value_cols
            ),
            *(F.sum(col).over(preceding_window).alias(col) for col in value_cols),
        )
    )

    running_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(desc_nulls_last("_is_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals_df = sliced_df.unionByName(offsets_df, allowMissingColumns=True).select(
        *df.columns,
        "_is_opening",
        *(
            F.sum(col).over(running_window).alias(f"running_{col}")
            for col in value_cols
        ),
        *(
            first(f"total_{col}").over(running_window).alias(f"total_{col}")
            for col in value_cols
        ),
    )
    return totals_df.filter(F.col("_is_opening").isNull()).drop("_is_opening")


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    rank_col: str,
    slice_by: Column | None = None,
) -> DataFrame:
    """Add ``rank_col``, the 1-based row number within each group, as a bigint."""
    ranked_df = running_totals(
        df.withColumn("_one", lit(1)), group_cols, order_by, ["_one"], slice_by
    )
    return ranked_df.select(*df.columns, F.col("running__one").alias(rank_col))
