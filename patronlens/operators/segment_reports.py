"""Segment reports on purchasing behavior, campaign response and transitions between segments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from patronlens.operators.rows import map_slots_to_names, unpivot_columns


def segment_profile(
    df: DataFrame, cluster_col: str, band_col: str, measures: Sequence[str]
) -> DataFrame:
    """Compute each measure's full distribution per segment and band, since a mean can hide bimodality.

    Returns one row per ``measure`` and ``value`` in each segment and band, with ``n_customers``, their ``share``
    of that group and the group's ``mean_value``. Measures should be small counts, such as purchases or visits.
    """
    long_df = unpivot_columns(df, measures, [cluster_col, band_col])
    counts_df = map_slots_to_names(
        long_df.groupBy(*long_df.columns).agg(count("*").alias("n_customers")),
        measures,
        "measure",
    )
    group_window = Window.partitionBy(cluster_col, band_col, "measure")
    total_customers = F.sum("n_customers").over(group_window)
    total_value = F.sum(col("value").cast("double") * col("n_customers")).over(
        group_window
    )
    return counts_df.withColumns(
        {
            "share": col("n_customers") / total_customers,
            "mean_value": total_value / total_customers,
        }
    )


def campaign_response(
    df: DataFrame, segment_col: str, flag_cols: Sequence[str]
) -> DataFrame:
    """Compute the acceptance ``rate`` and its ``lift`` over the overall rate, per segment and ``campaign``.

    Campaigns are numbered from 1. Each includes only customers whose flag for it is 0 or 1.
    """
    responses_df = unpivot_columns(df, flag_cols, [segment_col])
    counts_df = (
        responses_df.filter(col("value").isin(0, 1))
        .groupBy(segment_col, (col("slot") + 1).alias("campaign"))
        .agg(count("*").alias("n_customers"), F.sum("value").alias("n_accepted"))
    )
    campaign_window = Window.partitionBy("campaign")
    rate = col("n_accepted") / col("n_customers")
    overall_rate = F.sum("n_accepted").over(campaign_window) / F.sum(
        "n_customers"
    ).over(campaign_window)
    return counts_df.withColumns({"rate": rate, "lift": try_divide(rate, overall_rate)})


def transitions(df: DataFrame, from_col: str, to_col: str) -> DataFrame:
    """Return ``n_customers`` and their ``share`` of the source segment per transition, including self-transitions."""
    counts_df = df.groupBy(from_col, to_col).agg(count("*").alias("n_customers"))
    return counts_df.withColumn(
        "share",
        col("n_customers") / F.sum("n_customers").over(Window.partitionBy(from_col)),
    )
