"""Customer segmentation by clustering."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from patronlens.operators import clustering
from patronlens.operators.centers import Centers
from patronlens.operators.features import (
    feature_columns,
    require_numeric,
    standard_scaling,
)
from patronlens.operators.hierarchy import build_cluster_hierarchy
from patronlens.operators.imputation import column_means
from patronlens.operators.mixture import gaussian_mixture, fit_mixture_from_groups
from patronlens.operators.moments import compute_group_stats
from patronlens.operators.preparation import impute_and_remove_outliers
from patronlens.operators.rows import union_all
from patronlens.operators.segment_reports import segment_profile
from patronlens.operators.silhouette import silhouette
from patronlens.plans.inputs import clustering_rows, run_on_tables
from patronlens.runtime.execution import (
    cached_for_iteration,
    get_fit_parallelism,
    map_concurrently,
)
from patronlens.runtime.small_tables import create_local_dataframe
from patronlens.schema import (
    BUYING_MEASURES,
    CATEGORICAL_COLUMNS,
    CLUSTERING_FEATURES,
    MEASURES,
    NUMERIC_ATTRIBUTES,
)
from patronlens.sources.files import require_empty_folder
from patronlens.sources.tables import read_input, write_table, write_tables

SEGMENT_COUNTS = range(2, 7)
# (algorithm, k, seed) for each centroid-based segmentation.
CLUSTERING_CONFIGS = (("kmeans", 3, 123), ("bisecting", 2, 1), ("bisecting", 3, 123))
BASELINE_GROUPINGS = ("income", "year_birth", *CATEGORICAL_COLUMNS)

_SUMMARY_SCHEMA = (
    "algorithm string, k int, n_rows bigint, smallest_cluster bigint, silhouette double"
)


def segment_customers(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model: str = "kmeans",
    k: int | None = None,
    seed: int | None = None,
    key: str = "row_id",
) -> DataFrame:
    """Cluster a numeric Parquet or CSV table with ``kmeans``, ``bisecting`` or ``mixture``, without scaling.

    All columns except the key are features. ``k`` defaults to 3 for k-means and 2 otherwise. A mixture
    does not accept a ``seed``. Writes the ``assignments``, a ``summary`` and the ``centers`` or, for a mixture,
    the ``components``.
    """
    require_empty_folder(spark, output_path)
    settings = {
        name: value
        for name, value in {"k": k, "seed": seed}.items()
        if value is not None
    }
    clustering.validate_settings(model, settings)
    with cached_for_iteration(read_input(spark, input_path, key), key) as df:
        return _run_segmentation(df, key, model, output_path, **settings)


def segment_raw_customers(
    spark: SparkSession, input_path: str, output_path: str, k: int = 3
) -> DataFrame:
    """Segment a raw Parquet or CSV table: impute missing values, remove outliers, standardize and run k-means.

    Standardizing gives every feature the equal variance that k-means assumes. Writes the
    ``assignments``, a ``summary`` and the ``centers`` in the features' original units.
    """
    require_empty_folder(spark, output_path)
    features = NUMERIC_ATTRIBUTES
    raw_df = read_input(spark, input_path).select("id", *features)
    with cached_for_iteration(
        impute_and_remove_outliers(raw_df, column_means(raw_df, features), features),
        "id",
    ) as inliers_df:
        scaler = standard_scaling(inliers_df, features)
        scaled_df = scaler.transform(inliers_df)
        centers = clustering.kmeans(scaled_df, features, k)
        result = clustering.assign_clusters(centers, scaled_df, features)
        unscaled_centers = Centers(
            features,
            {
                cluster: scaler.restore(point)
                for cluster, point in centers.points.items()
            },
        )
        return _write_segments(
            result, unscaled_centers.describe(spark), "kmeans", features, output_path
        )


def compare_segmentations(
    spark: SparkSession, input_path: str, output_path: str, key: str = "row_id"
) -> DataFrame:
    """Run each algorithm as in ``segment_customers``, writing one subfolder per algorithm and a ``comparison``."""
    require_empty_folder(spark, output_path)
    folders = {model: f"{output_path}/{model}" for model in clustering.ALGORITHMS}
    with cached_for_iteration(read_input(spark, input_path, key), key) as df:
        map_concurrently(
            spark,
            lambda model: _run_segmentation(df, key, model, folders[model]),
            folders,
            get_fit_parallelism(df),
        )
    return write_table(
        rank_segmentations(spark, list(folders.values())), f"{output_path}/comparison"
    )


def rank_segmentations(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Return one summary row per completed segmentation, with its rank by descending silhouette score as ``place``."""
    summaries_df = spark.read.schema(_SUMMARY_SCHEMA).parquet(
        *(f"{folder}/summary" for folder in folders)
    )
    sorted_rows = summaries_df.orderBy(desc("silhouette"), "algorithm").take(
        len(folders)
    )
    return create_local_dataframe(
        spark,
        [(*row, rank) for rank, row in enumerate(sorted_rows, 1)],
        f"{_SUMMARY_SCHEMA}, place int",
    )


def report_segment_buying(
    spark: SparkSession, input_path: str, output_path: str, key: str = "row_id"
) -> DataFrame:
    """Segment with k-means, then profile purchases by channel and web visits per segment and income band.

    Writes the ``assignments`` and the tables produced by ``write_buying_report``.
    """
    require_empty_folder(spark, output_path)
    with _cached_validated_input(spark, input_path, key) as (df, features):
        assigned_df = clustering.kmeans(df, features).transform(df)
        write_table(assigned_df.select(key, "cluster"), f"{output_path}/assignments")
        return write_buying_report(assigned_df, output_path)


def write_buying_report(assigned_df: DataFrame, output_path: str) -> DataFrame:
    """Write each buying measure's ``distribution`` and ``means`` by cluster and income band."""
    profile_df = segment_profile(assigned_df, "cluster", "income", BUYING_MEASURES)
    distribution_df = write_table(profile_df, f"{output_path}/distribution")
    write_table(
        distribution_df.select("cluster", "income", "measure", "mean_value").distinct(),
        f"{output_path}/means",
    )
    return distribution_df


def build_segment_hierarchy(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    depth: int = 3,
    key: str = "row_id",
) -> DataFrame:
    """Recursively bisect the customers; write the ``assignments`` and the size and center of all ``groups``."""
    require_empty_folder(spark, output_path)
    with _cached_validated_input(spark, input_path, key) as (df, features):
        assigned_df, groups_df = build_cluster_hierarchy(df, features, depth)
        return write_tables(
            output_path,
            {"assignments": assigned_df.drop(*features), "groups": groups_df},
        )["assignments"]


def kmeans_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's k-means segment (k=3), with the overall silhouette score."""
    return run_on_tables(
        segment_customers,
        spark,
        data_dir,
        "clustering_rows",
        model="kmeans",
        k=3,
        seed=123,
    )


def bisecting_two_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's bisecting k-means segment (k=2), with the overall silhouette score."""
    return run_on_tables(
        segment_customers,
        spark,
        data_dir,
        "clustering_rows",
        model="bisecting",
        k=2,
        seed=1,
    )


def bisecting_three_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's bisecting k-means segment (k=3), with the overall silhouette score."""
    return run_on_tables(
        segment_customers,
        spark,
        data_dir,
        "clustering_rows",
        model="bisecting",
        k=3,
        seed=123,
    )


def gaussian_mixture_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's membership probabilities (k=2) and most likely segment, with the silhouette score."""
    return run_on_tables(
        segment_customers, spark, data_dir, "clustering_rows", model="mixture", k=2
    )


def raw_to_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the raw customers on standardized features, excluding outliers."""
    return run_on_tables(segment_raw_customers, spark, data_dir, "campaign_customers")


def compare_clusterings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank k-means, bisecting k-means and the Gaussian mixture by silhouette score."""
    return run_on_tables(compare_segmentations, spark, data_dir, "clustering_rows")


def segment_buying_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by number of purchases and web visits, per segment and income band."""
    return run_on_tables(
        report_segment_buying, spark, data_dir, "clustering_rows"
    ).drop("share", "mean_value")


def segment_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to two, four and eight nested segments, for targeting at different granularities."""
    return run_on_tables(build_segment_hierarchy, spark, data_dir, "clustering_rows")


def choose_segment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-means centers for k from 2 to 6, flagging the k with the highest silhouette score."""
    with cached_for_iteration(clustering_rows(spark, data_dir), "row_id") as df:
        fit_kmeans = partial(clustering.kmeans_report, df, CLUSTERING_FEATURES)
        results = map_concurrently(
            spark, fit_kmeans, SEGMENT_COUNTS, get_fit_parallelism(df)
        )
    scores = {
        k: score
        for k, (_, score) in zip(SEGMENT_COUNTS, results, strict=True)
        if score is not None
    }
    best_k = max(scores, key=scores.get, default=SEGMENT_COUNTS[0])
    return union_all(
        report_df.select(lit(k).alias("k"), "*", lit(k == best_k).alias("is_best"))
        for k, (report_df, _) in zip(SEGMENT_COUNTS, results, strict=True)
    )


def segment_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster centers from k-means (k=3) and bisecting k-means (k=2 and k=3) in one table."""
    with cached_for_iteration(clustering_rows(spark, data_dir), "row_id") as df:

        def fit_centers(config: tuple[str, int, int]) -> DataFrame:
            algorithm, k, seed = config
            model = clustering.ALGORITHMS[algorithm](df, CLUSTERING_FEATURES, k, seed)
            return model.describe(spark).select(
                lit(algorithm).alias("algorithm"), lit(k).alias("k"), "*"
            )

        return union_all(
            map_concurrently(
                spark, fit_centers, CLUSTERING_CONFIGS, get_fit_parallelism(df)
            )
        )


def mixture_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights, means and covariances of a two-component Gaussian mixture."""
    with cached_for_iteration(clustering_rows(spark, data_dir), "row_id") as df:
        return gaussian_mixture(df, CLUSTERING_FEATURES, k=2).describe(spark)


def mixture_from_income_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Gaussian mixture on the shopping measures, initialized from the income bands so no seed is needed."""
    with cached_for_iteration(
        clustering_rows(spark, data_dir).select("row_id", "income", *MEASURES), "row_id"
    ) as df:
        mixture, log_likelihood = fit_mixture_from_groups(df, MEASURES, "income")
    variances_df = mixture.describe(spark).filter(col("feature_a") == col("feature_b"))
    return variances_df.select(
        "component",
        col("feature_a").alias("measure"),
        "weight",
        col("mean_a").alias("mean"),
        col("covariance").alias("variance"),
        lit(log_likelihood).cast("double").alias("log_likelihood"),
    )


def silhouette_by_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score income and demographic groupings by silhouette on the shopping measures, as a baseline for clustering."""
    df = clustering_rows(spark, data_dir)

    def score_grouping(group_col: str) -> tuple:
        group_stats = compute_group_stats(df, MEASURES, group_col)
        n_rows = sum(stats.size for stats in group_stats.values())
        return (
            group_col,
            len(group_stats),
            n_rows,
            silhouette(df, MEASURES, group_col, group_stats),
        )

    scores = map_concurrently(spark, score_grouping, BASELINE_GROUPINGS)
    return create_local_dataframe(
        spark,
        scores,
        "grouped_by string, n_groups bigint, n_rows bigint, silhouette double",
    )


@contextmanager
def _cached_validated_input(
    spark: SparkSession, input_path: str, key: str
) -> Iterator[tuple[DataFrame, list[str]]]:
    """Yield the input, cached for fitting, and its features (all non-key columns), which must be numeric."""
    input_df = read_input(spark, input_path, key)
    features = feature_columns(input_df, [key])
    require_numeric(input_df, features)
    with cached_for_iteration(input_df, key) as cached_df:
        yield cached_df, features


def _run_segmentation(
    df: DataFrame, key: str, model: str, output_path: str, **settings: int
) -> DataFrame:
    result = clustering.run_clustering(df, key, model, **settings)
    model_params_df = result.model.describe(df.sparkSession)
    return _write_segments(
        result, model_params_df, model, feature_columns(df, [key]), output_path
    )


def _write_segments(
    result: clustering.ClusteringResult,
    model_params_df: DataFrame,
    algorithm: str,
    features: list[str],
    output_path: str,
) -> DataFrame:
    """Write a segmentation's tables and return its assignments with the overall silhouette score on every row."""
    sizes = [stats.size for stats in result.shapes.values()]
    summary = [(algorithm, len(sizes), sum(sizes), min(sizes), result.silhouette)]
    tables = {
        "assignments": result.assigned.drop(*features),
        "components" if algorithm == "mixture" else "centers": model_params_df,
        "summary": create_local_dataframe(
            model_params_df.sparkSession, summary, _SUMMARY_SCHEMA
        ),
    }
    assignments_df = write_tables(output_path, tables)["assignments"]
    return assignments_df.withColumn(
        "silhouette", lit(result.silhouette).cast("double")
    )
