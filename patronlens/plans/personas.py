"""Customer segments based on personas, the typical customer profiles defined by the marketing team.

Each customer is assigned to the nearest persona by Euclidean distance over the unscaled shopping measures.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from patronlens.functions.values import all_not_null
from patronlens.operators import segment_reports
from patronlens.operators.centers import Centers, refine_centers
from patronlens.operators.rows import latest_per_key
from patronlens.operators.silhouette import (
    estimate_euclidean_silhouettes,
    row_silhouettes,
)
from patronlens.plans.inputs import clustering_rows, load_customers, persona_centers
from patronlens.runtime.execution import cached_for_iteration
from patronlens.runtime.small_tables import collect_bounded, create_local_dataframe
from patronlens.schema import BUYING_MEASURES, CAMPAIGN_FLAGS, MEASURES, UPDATE_ORDER
from patronlens.sources.tables import load_table


def assign_nearest_persona(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw customer's nearest persona and the distance to it, or nulls if any measure is missing."""
    personas_df = load_table(spark, data_dir, "personas")
    names_by_id = dict(
        collect_bounded(personas_df.select("persona_id", "persona_name"), "personas")
    )
    name_lookup = map_from_arrays(
        lit(list(names_by_id)).cast("array<bigint>"), lit(list(names_by_id.values()))
    )
    assigned_df = persona_centers(personas_df).assign(
        load_customers(spark, data_dir), "persona_id", "distance"
    )
    return assigned_df.select(
        "id",
        "persona_id",
        name_lookup[col("persona_id")].alias("persona_name"),
        "distance",
    )


def customer_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's persona, nearest neighboring segment and silhouette score."""
    silhouettes_df = row_silhouettes(
        _load_rows_with_persona(spark, data_dir), MEASURES, "persona_id"
    )
    return silhouettes_df.select(
        "row_id",
        "persona_id",
        col("neighbor").alias("neighbor_persona_id"),
        "silhouette",
    )


def approx_euclidean_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette score of each persona segment using Euclidean (not squared) distance."""
    assigned_df = _load_rows_with_persona(spark, data_dir).select(
        "row_id", "persona_id", *MEASURES
    )
    with cached_for_iteration(assigned_df, "row_id") as cached_df:
        return estimate_euclidean_silhouettes(
            cached_df, MEASURES, "persona_id", "row_id"
        )


def persona_income_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distributions of purchases by channel and of web visits, per persona and income band."""
    assigned_df = _load_rows_with_persona(spark, data_dir)
    return segment_reports.segment_profile(
        assigned_df, "persona_id", "income", BUYING_MEASURES
    )


def segment_campaign_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's acceptance rate per persona segment, and its lift over the overall rate."""
    assigned_df = _load_persona_centers(spark, data_dir).assign(
        load_customers(spark, data_dir).filter(all_not_null(MEASURES)), "persona_id"
    )
    return segment_reports.campaign_response(assigned_df, "persona_id", CAMPAIGN_FLAGS)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between personas from each customer's original record to their latest update."""
    centers = _load_persona_centers(spark, data_dir)
    before_df = centers.assign(
        load_customers(spark, data_dir).filter(all_not_null(MEASURES)),
        "from_persona_id",
    )
    updates_df = centers.assign(
        load_table(spark, data_dir, "customer_updates"), "to_persona_id"
    )
    after_df = latest_per_key(
        updates_df.select("id", *UPDATE_ORDER, "to_persona_id"), ["id"], UPDATE_ORDER
    )
    transitions_df = before_df.select("id", "from_persona_id").join(
        after_df.filter(all_not_null(["to_persona_id"])), "id"
    )
    return segment_reports.transitions(
        transitions_df, "from_persona_id", "to_persona_id"
    )


def kmeans_from_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means with the personas as initial centers, and return the fitted centers and cluster sizes."""
    with cached_for_iteration(
        clustering_rows(spark, data_dir).select("row_id", *MEASURES), "row_id"
    ) as measures_df:
        centers, sizes = refine_centers(
            measures_df, _load_persona_centers(spark, data_dir)
        )
    rows = [
        (persona_id, measure, coordinate, sizes[persona_id])
        for persona_id, point in centers.points.items()
        for measure, coordinate in zip(MEASURES, point, strict=True)
    ]
    return create_local_dataframe(
        spark, rows, "persona_id bigint, measure string, center double, n_rows bigint"
    )


def _load_persona_centers(spark: SparkSession, data_dir: str) -> Centers:
    return persona_centers(load_table(spark, data_dir, "personas"))


def _load_rows_with_persona(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_persona_centers(spark, data_dir).assign(
        clustering_rows(spark, data_dir), "persona_id"
    )
