"""End-to-end study pipeline: from CSV exports to tuned classifiers, segmentations and their reports."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit

from patronlens.operators import profiling
from patronlens.operators.classification import DEFAULT_GRIDS
from patronlens.operators.clustering import ALGORITHMS
from patronlens.operators.encoding import load_declared_levels
from patronlens.operators.preparation import TASKS, prepare_features
from patronlens.operators.rows import latest_per_key, union_all
from patronlens.plans.classification import classify_income, write_classifier_comparison
from patronlens.plans.exploration import IDENTIFIERS
from patronlens.plans.ingestion import load_exports
from patronlens.plans.inputs import run_on_tables
from patronlens.plans.preparation import CUSTOMER_SPEC
from patronlens.plans.segmentation import (
    rank_segmentations,
    segment_customers,
    write_buying_report,
)
from patronlens.runtime.execution import (
    MAX_CONCURRENT_ACTIONS,
    get_fit_parallelism,
    map_concurrently,
)
from patronlens.runtime.small_tables import create_local_dataframe
from patronlens.schema import CATEGORICAL_COLUMNS
from patronlens.sources.commits import run_once, load_or_compute
from patronlens.sources.exports import LINE_KEY
from patronlens.sources.tables import read_table, write_table, write_tables

# A stage writes its tables to the given output folder.
Stage = Callable[[str], object]


def run_study(
    spark: SparkSession, input_path: str, levels_path: str, output_path: str
) -> DataFrame:
    """Load, profile and prepare CSV exports, tune three classifiers, fit three clustering models and write reports.

    Each stage commits its own folder under ``output_path``. A rerun with the same output path skips
    completed stages, so an interrupted study resumes where it left off. Returns the ``findings``
    table: one row per ``stage``, ``subject`` and ``metric``.
    """

    def run_stages(
        stages: dict[str, Stage], parallelism: int = MAX_CONCURRENT_ACTIONS
    ) -> dict[str, str]:
        """Run independent stages concurrently and return their output folders by stage name."""

        def run_stage(name: str) -> str:
            return run_once(spark, f"{output_path}/{name}", stages[name])

        return dict(
            zip(
                stages,
                map_concurrently(spark, run_stage, stages, parallelism),
                strict=True,
            )
        )

    stage_folders = run_stages({"load": partial(_ingest_exports, spark, input_path)})
    raw = read_table(spark, f"{stage_folders['load']}/current")

    prepare_stages = {
        f"prepare_{task}": partial(_write_prepared_table, raw, levels_path, task)
        for task in TASKS
    }
    stage_folders |= run_stages(
        {"profile": partial(_write_profile_reports, raw), **prepare_stages}
    )

    classify = partial(
        classify_income,
        spark,
        stage_folders["prepare_classification"],
        key="id",
        non_negative=True,
    )
    segment = partial(
        segment_customers, spark, stage_folders["prepare_clustering"], key="id"
    )
    fit_stages = {
        f"classify_{model}": partial(classify, model=model) for model in DEFAULT_GRIDS
    }
    fit_stages |= {
        f"segment_{model}": partial(segment, model=model) for model in ALGORITHMS
    }
    stage_folders |= run_stages(fit_stages, get_fit_parallelism(raw))

    reports = {
        "compare_classifiers": _compare_classifiers,
        "report_buying": _report_buying,
    }
    stage_folders |= run_stages(
        {
            name: partial(report, spark, stage_folders)
            for name, report in reports.items()
        }
    )
    return load_or_compute(
        spark,
        f"{output_path}/findings",
        partial(_build_study_metrics, spark, stage_folders),
    )


def full_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study on the CSV exports and return row counts, classifier metrics and silhouette scores."""
    return run_on_tables(run_study, spark, data_dir, "export_lines", "category_levels")


def _ingest_exports(spark: SparkSession, input_path: str, folder: str) -> None:
    """Load the exports and write ``current``, deduplicated to the last line for each customer."""
    records = load_exports(spark, input_path, folder)
    write_table(
        latest_per_key(records, ["id"], LINE_KEY).drop(*LINE_KEY), f"{folder}/current"
    )


def _write_profile_reports(raw: DataFrame, folder: str) -> None:
    reports = {
        "profile": profiling.profile_table(raw, identifiers=IDENTIFIERS),
        "missing_values": profiling.missing_report(raw),
        "entropy": profiling.column_entropy(raw.drop("id")),
    }
    write_tables(folder, reports)


def _write_prepared_table(
    raw: DataFrame, levels_path: str, task: str, folder: str
) -> None:
    levels = load_declared_levels(
        read_table(raw.sparkSession, levels_path), CATEGORICAL_COLUMNS
    )
    write_table(prepare_features(raw, CUSTOMER_SPEC, task, levels), folder)


def _compare_classifiers(
    spark: SparkSession, done: dict[str, str], folder: str
) -> None:
    predictions = (
        read_table(spark, f"{done[f'classify_{model}']}/predictions")
        for model in DEFAULT_GRIDS
    )
    shared_columns = ("model_name", "label", "prediction", "probability")
    write_classifier_comparison(
        union_all(df.select(*shared_columns) for df in predictions), folder
    )


def _report_buying(spark: SparkSession, done: dict[str, str], folder: str) -> None:
    assignments = read_table(spark, f"{done['segment_kmeans']}/assignments")
    write_buying_report(
        read_table(spark, done["prepare_clustering"]).join(assignments, "id"), folder
    )


def _build_study_metrics(spark: SparkSession, done: dict[str, str]) -> DataFrame:
    paths_to_count = {
        ("load", "good_lines"): f"{done['load']}/customers",
        ("load", "quarantined_lines"): f"{done['load']}/quarantine",
        ("load", "customers"): f"{done['load']}/current",
        **{("prepare", task): done[f"prepare_{task}"] for task in TASKS},
        # All three classifiers exclude rows with a negative feature so that they share the same test set.
        ("classify", "left_out"): f"{done['classify_bayes']}/left_out",
    }
    counts = map_concurrently(
        spark, lambda path: read_table(spark, path).count(), paths_to_count.values()
    )
    count_metrics = [
        (*key, "n_rows", float(count))
        for key, count in zip(paths_to_count, counts, strict=True)
    ]

    missing_values = read_table(spark, f"{done['profile']}/missing_values")
    overall_metrics = read_table(
        spark, f"{done['compare_classifiers']}/overall_metrics"
    )
    class_metrics = read_table(spark, f"{done['compare_classifiers']}/comparison")
    macro_auc = class_metrics.groupBy("model_name").agg(avg("auc").alias("macro_auc"))
    segmentations = rank_segmentations(
        spark, [done[f"segment_{model}"] for model in ALGORITHMS]
    )
    return union_all(
        [
            create_local_dataframe(
                spark,
                count_metrics,
                "stage string, subject string, metric string, value double",
            ),
            _unpivot_metrics(
                missing_values, "profile", "column_name", ["missing_share"]
            ),
            _unpivot_metrics(
                overall_metrics,
                "classify",
                "model_name",
                overall_metrics.drop("model_name").columns,
            ),
            _unpivot_metrics(macro_auc, "classify", "model_name", ["macro_auc"]),
            _unpivot_metrics(
                segmentations,
                "segment",
                "algorithm",
                segmentations.drop("algorithm").columns,
            ),
        ]
    )


def _unpivot_metrics(
    df: DataFrame, stage: str, subject_column: str, metric_columns: Sequence[str]
) -> DataFrame:
    unpivoted = df.unpivot(subject_column, list(metric_columns), "metric", "value")
    return unpivoted.select(lit(stage), "*").toDF("stage", "subject", "metric", "value")
