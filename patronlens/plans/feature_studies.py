"""Feature selection and ablation studies on customer attributes."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_date

from patronlens.functions.values import all_not_null
from patronlens.operators import feature_selection
from patronlens.operators.classifiers import random_forest
from patronlens.operators.clustering import kmeans_report, run_clustering
from patronlens.operators.encoding import normalize_dates
from patronlens.operators.features import feature_columns, standard_scaling
from patronlens.operators.imputation import column_means
from patronlens.operators.preparation import impute_and_remove_outliers
from patronlens.operators.rows import union_all
from patronlens.plans.bayes_models import with_known_income_band
from patronlens.plans.inputs import (
    classification_rows,
    load_customers,
    filter_valid_for_bayes,
    filter_labeled,
    run_on_tables,
)
from patronlens.runtime.execution import (
    cached,
    cached_for_iteration,
    get_fit_parallelism,
    map_concurrently,
)
from patronlens.runtime.small_tables import create_local_dataframe
from patronlens.schema import (
    CAMPAIGN_FLAGS,
    CATEGORICAL_COLUMNS,
    CHANNEL_COLUMNS,
    CLASSIFICATION_FEATURES,
    MEASURES,
    NUMERIC_ATTRIBUTES,
    SIGNUP_DATE_FORMATS,
    SPEND_COLUMNS,
)
from patronlens.sources.files import require_empty_folder
from patronlens.sources.tables import read_input, write_tables

FEATURE_GROUPS = {
    "none": (),
    "demographics": ("year_birth", *CATEGORICAL_COLUMNS, "children"),
    "recency": ("recency_days",),
    "spend": SPEND_COLUMNS,
    "channels": CHANNEL_COLUMNS,
    "campaigns": CAMPAIGN_FLAGS,
}


def weigh_dropped_columns(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Test whether dropping the campaign flags and sign-up date improves cluster separation.

    Standardizes the raw customers with non-null measures, flags and date, then fits ``bisecting`` and ``mixture``
    with k=2 on three feature sets: ``base`` (measures only), ``with_flags`` and ``with_date``. Writes the
    ``assignments`` of all six runs, and ``silhouettes`` with one row per algorithm and one column per variant.
    """
    require_empty_folder(spark, output_path)
    algorithms = ("bisecting", "mixture")
    features = (*MEASURES, *CAMPAIGN_FLAGS, "signup_day")
    variants = {
        "base": MEASURES,
        "with_flags": (*MEASURES, *CAMPAIGN_FLAGS),
        "with_date": (*MEASURES, "signup_day"),
    }
    parsed_df = normalize_dates(
        read_input(spark, input_path), "dt_customer", SIGNUP_DATE_FORMATS
    )
    features_df = parsed_df.withColumn("signup_day", unix_date("dt_customer")).select(
        "id", *features
    )

    with cached_for_iteration(
        features_df.filter(all_not_null(features)), "id"
    ) as valid_df:
        scaled_df = standard_scaling(valid_df, features).transform(valid_df)
        configs = list(product(algorithms, variants))

        def fit_two_clusters(config: tuple[str, str]) -> tuple[DataFrame, float | None]:
            algorithm, variant = config
            result = run_clustering(
                scaled_df.select("id", *variants[variant]), "id", algorithm, k=2
            )
            columns = (
                lit(algorithm),
                lit(variant),
                "id",
                "cluster",
                lit(result.silhouette).cast("double"),
            )
            assigned_df = result.assigned.select(*columns).toDF(
                "algorithm", "variant", "id", "cluster", "silhouette"
            )
            return assigned_df, result.silhouette

        assignments, scores = zip(
            *map_concurrently(
                spark, fit_two_clusters, configs, get_fit_parallelism(valid_df)
            ),
            strict=True,
        )
        score_by_config = dict(zip(configs, scores, strict=True))
        score_rows = [
            (name, *(score_by_config[name, variant] for variant in variants))
            for name in algorithms
        ]
        schema = ", ".join(
            ["algorithm string", *(f"{variant} double" for variant in variants)]
        )
        tables = {
            "assignments": union_all(assignments),
            "silhouettes": create_local_dataframe(spark, score_rows, schema),
        }
        return write_tables(output_path, tables)["assignments"]


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations per income band to check the naive Bayes independence assumption."""
    labeled_df = filter_labeled(classification_rows(spark, data_dir))
    return feature_selection.correlations_by_class(
        labeled_df, "income", CLASSIFICATION_FEATURES
    )


def information_gain_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by information gain on the income band, after discretizing each into three bands."""
    labeled_df = filter_labeled(classification_rows(spark, data_dir))
    return feature_selection.information_gain(
        labeled_df, "income", CLASSIFICATION_FEATURES
    )


def ablate_feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out naive Bayes accuracy with each feature group removed; ``none`` is the baseline."""
    return _ablate_groups(filter_valid_for_bayes(classification_rows(spark, data_dir)))


def ablate_feature_groups_in_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out random forest accuracy with each feature group removed; other features may compensate."""
    return _ablate_groups(
        filter_labeled(classification_rows(spark, data_dir)), random_forest("income")
    )


def backward_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run backward elimination down to two features, returning the removal order and each step's held-out score."""
    valid_df = filter_valid_for_bayes(classification_rows(spark, data_dir))
    return feature_selection.eliminate_backward(
        valid_df, "income", "row_id", CLASSIFICATION_FEATURES
    )


def ablate_signup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare held-out naive Bayes accuracy on the measures with and without the sign-up date."""
    raw_df = load_customers(spark, data_dir).select(
        "id", "income", "dt_customer", *MEASURES
    )
    with cached(
        normalize_dates(raw_df, "dt_customer", SIGNUP_DATE_FORMATS)
    ) as parsed_df:
        labeled_df = with_known_income_band(parsed_df.dropna(subset=["dt_customer"]))
        epoch_day = unix_date("dt_customer")
        labeled_df = labeled_df.withColumn(
            "signup_day", epoch_day - lit(labeled_df.agg(F.min(epoch_day)).first()[0])
        )
        variants = {"without_date": MEASURES, "with_date": (*MEASURES, "signup_day")}
        return feature_selection.feature_ablation(
            labeled_df, "income", "id", variants
        ).drop("n_features")


def ablate_signup_date_in_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=3) on the cleaned, standardized attributes with and without the sign-up date."""
    parsed_df = normalize_dates(
        load_customers(spark, data_dir), "dt_customer", SIGNUP_DATE_FORMATS
    )
    variants = {
        "without_date": NUMERIC_ATTRIBUTES,
        "with_date": (*NUMERIC_ATTRIBUTES, "signup_day"),
    }
    raw_df = parsed_df.select(
        "id", *NUMERIC_ATTRIBUTES, unix_date("dt_customer").alias("signup_day")
    )
    inliers_df = impute_and_remove_outliers(
        raw_df, column_means(raw_df, variants["with_date"]), NUMERIC_ATTRIBUTES
    )
    return _segment_variants(inliers_df, "id", variants)


def ablate_campaign_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=3) on the standardized features with and without the campaign flags."""
    variants = {
        "with_flags": CLASSIFICATION_FEATURES,
        "without_flags": _features_without("campaigns"),
    }
    return _segment_variants(
        classification_rows(spark, data_dir).drop("income"), "row_id", variants
    )


def ablate_dropped_columns_in_clusterings(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return bisecting and mixture cluster assignments (k=2) for the measures alone, with flags and with date."""
    return run_on_tables(weigh_dropped_columns, spark, data_dir, "campaign_customers")


def _ablate_groups(df: DataFrame, estimator: Estimator | None = None) -> DataFrame:
    variants = {group: _features_without(group) for group in FEATURE_GROUPS}
    ablation_df = feature_selection.feature_ablation(
        df, "income", "row_id", variants, estimator
    )
    return ablation_df.withColumnRenamed("variant", "removed_group")


def _segment_variants(
    df: DataFrame, key: str, variants: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Run k-means (k=3) on each variant's standardized features and report cluster centers, sizes and silhouette."""
    with cached_for_iteration(df, key) as cached_df:
        scaled_df = standard_scaling(
            cached_df, feature_columns(cached_df, [key])
        ).transform(cached_df)

        def cluster_variant(variant: str) -> DataFrame:
            report_df, _ = kmeans_report(scaled_df, variants[variant], k=3)
            return report_df.drop("cost").select(lit(variant).alias("variant"), "*")

        return union_all(
            map_concurrently(
                df.sparkSession,
                cluster_variant,
                variants,
                get_fit_parallelism(cached_df),
            )
        )


def _features_without(group: str) -> list[str]:
    return [
        name for name in CLASSIFICATION_FEATURES if name not in FEATURE_GROUPS[group]
    ]
