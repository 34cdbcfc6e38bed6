"""End-to-end tests for the batch jobs, covering CSV input, reruns and failure recovery."""

import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit, substring_index

from patronlens import cli
from patronlens.plans import (
    balancing,
    cleaning,
    exploration,
    feature_studies,
    ingestion,
    onboarding,
    preparation,
    segmentation,
    study,
    trees,
)
from patronlens.plans.balancing_sql import BALANCED_ROWS
from patronlens.plans.bayes_models_sql import INCOME_PREDICTABILITY
from patronlens.plans.classification_sql import TUNED_BAYES_REPORT
from patronlens.plans.exploration_sql import CUSTOMER_PROFILE, MISSING_VALUES
from patronlens.plans.ingestion_sql import (
    LINES_WITH_STATUS,
    MERGED_CUSTOMERS,
    TYPED_EXPORT_RECORDS,
)
from patronlens.plans.preparation_sql import CLASSIFICATION_TABLE, PREPARED_UPDATES
from patronlens.plans.shared_sql import NON_NEGATIVE_ROWS, LABELED_ROWS
from patronlens.schema import CATEGORICAL_COLUMNS, CUSTOMER_SCHEMA
from patronlens.sources.commits import VersionedTable
from patronlens.sources.tables import read_table, write_csv
from tests import brute_force
from tests.helpers import (
    assert_tables_equal,
    to_indexed_pandas,
    run_sql_to_pandas,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def path_of(odd_dir):
    return lambda name: f"{odd_dir}/{name}.parquet"


@pytest.fixture
def csv_of(spark, path_of, tmp_path):
    """Provide a function that exports a table as CSV, after an optional transform, and returns the path."""

    def export_csv(name, transform=lambda df: df):
        write_csv(transform(spark.read.parquet(path_of(name))), f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    return export_csv


@pytest.fixture
def out(tmp_path):
    return f"{tmp_path}/out"


@pytest.fixture
def written(spark, out):
    return lambda name: read_table(spark, f"{out}/{name}")


def split_parquet_in_half(path, output_dir):
    table = pq.read_table(path)
    for name, part in {
        "first": table.slice(0, len(table) // 2),
        "second": table.slice(len(table) // 2),
    }.items():
        pq.write_table(part, output_dir / f"{name}.parquet")
    return f"{output_dir}/first.parquet", f"{output_dir}/second.parquet"


def write_export(path, ids):
    """Write a synthetic CSV export with one valid line per ID and one deliberately truncated line."""
    path.parent.mkdir(exist_ok=True)
    lines = [
        ",".join(CUSTOMER_SCHEMA.names),
        *(f"{customer_id}{',' * (len(CUSTOMER_SCHEMA) - 1)}" for customer_id in ids),
        "cut,off",
    ]
    path.write_text("\n".join(lines))


def test_csv_files_are_loaded_incrementally_exactly_once(
    spark, odd_dir, tmp_path, out, written
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, lines in run_sql_to_pandas(
        "SELECT DISTINCT * FROM export_lines ORDER BY line_no", odd_dir
    ).groupby("file_name"):
        (input_dir / name).write_text(
            "".join(f"{line}\r\n" for line in lines.line.fillna("")), encoding="utf-8"
        )
        loaded_df = ingestion.load_exports(spark, str(input_dir), out)

    bad_lines_sql = f"SELECT file_name, line_no, line, status FROM ({LINES_WITH_STATUS}) WHERE status LIKE 'bad%'"
    base_name = {"file_name": substring_index("file_name", f"{input_dir}/", -1)}
    assert_tables_equal(
        loaded_df.withColumns(base_name).toArrow(),
        run_sql(TYPED_EXPORT_RECORDS, odd_dir),
    )
    quarantined_df = (
        written("quarantine").withColumns(base_name).dropna().drop("reason")
    )
    assert_tables_equal(quarantined_df.toArrow(), run_sql(bad_lines_sql, odd_dir))


def test_same_named_files_in_different_directories_are_each_loaded_once(
    spark, tmp_path, out, written
):
    write_export(tmp_path / "jan/export 100%.csv", [1, 2, 3])
    write_export(tmp_path / "feb/export 100%.csv", range(101, 106))
    for month in ("jan", "feb", "jan"):
        loaded_df = ingestion.load_exports(spark, f"{tmp_path}/{month}", out)
    assert collect_sorted_rows(loaded_df, "id") == [
        (customer_id,) for customer_id in (1, 2, 3, 101, 102, 103, 104, 105)
    ]
    assert written("quarantine").count() == 2


def test_loaded_file_is_reread_only_on_metadata_change_and_rejected_on_content_change(
    spark, tmp_path, out, written
):
    first_file = tmp_path / "inbox/first.csv"
    input_dir = f"{tmp_path}/inbox"
    for modified_at in (1000, 2000):
        write_export(first_file, [1])
        os.utime(first_file, (modified_at, modified_at))
        assert collect_sorted_rows(
            ingestion.load_exports(spark, input_dir, out), "id"
        ) == [(1,)]

    # Change the content but keep the size and mtime. This goes undetected only if the file is not reread.
    write_export(first_file, [7])
    os.utime(first_file, (2000, 2000))
    write_export(tmp_path / "inbox/second.csv", [2])
    assert collect_sorted_rows(ingestion.load_exports(spark, input_dir, out), "id") == [
        (1,),
        (2,),
    ]

    write_export(first_file, [7])
    with pytest.raises(ValueError, match="first.csv was loaded before with other text"):
        ingestion.load_exports(spark, input_dir, out)
    assert (written("customers").count(), written("quarantine").count()) == (2, 2)


def test_load_recovers_from_failure_between_table_commits(
    spark, tmp_path, out, written, monkeypatch
):
    def append_then_fail(*args, original_append=VersionedTable.append):
        original_append(*args)
        raise OSError("stopped")

    write_export(tmp_path / "inbox/export.csv", [1, 2])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "append", append_then_fail)
        ingestion.load_exports(spark, f"{tmp_path}/inbox", out)
    assert (
        ingestion.load_exports(spark, f"{tmp_path}/inbox", out).count(),
        written("quarantine").count(),
    ) == (2, 1)


def test_upserts_are_order_independent_and_idempotent(
    spark, odd_dir, path_of, tmp_path, out, written
):
    first_batch, second_batch = split_parquet_in_half(
        path_of("customer_updates"), tmp_path
    )
    for batch in (second_batch, first_batch, second_batch):
        merged_df = ingestion.apply_updates(
            spark, path_of("campaign_customers"), batch, out
        )

    null_id_updates = run_sql(
        "SELECT DISTINCT * FROM customer_updates WHERE id IS NULL", odd_dir
    )
    assert_tables_equal(
        merged_df.drop("updated_at").toArrow(), run_sql(MERGED_CUSTOMERS, odd_dir)
    )
    assert_tables_equal(written("quarantine").toArrow(), null_id_updates)


def test_failed_merge_preserves_previous_table_version(
    spark, path_of, tmp_path, out, written, monkeypatch
):
    first_batch, second_batch = split_parquet_in_half(
        path_of("customer_updates"), tmp_path
    )
    snapshot = ingestion.apply_updates(
        spark, path_of("campaign_customers"), first_batch, out
    ).toArrow()
    monkeypatch.setattr(
        ingestion,
        "merge_updates",
        lambda current_df, *_: current_df.where("assert_true(id < 0) IS NULL"),
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingestion.apply_updates(spark, path_of("campaign_customers"), second_batch, out)
    assert_tables_equal(written("customers").toArrow(), snapshot)


def test_raw_csv_profile_matches_reference_with_empty_strings_as_nulls(
    spark, odd_dir, csv_of, tmp_path, out
):
    nullif_exprs = ", ".join(
        f"nullif({name}, '') AS {name}"
        for name in (*CATEGORICAL_COLUMNS, "dt_customer", "remarks")
    )
    normalized_table = run_sql(
        f"SELECT * REPLACE ({nullif_exprs}) FROM campaign_customers", odd_dir
    )
    pq.write_table(normalized_table, tmp_path / "campaign_customers.parquet")
    profile_df = exploration.write_profile(spark, csv_of("campaign_customers"), out)
    assert_tables_equal(profile_df.toArrow(), run_sql(CUSTOMER_PROFILE, str(tmp_path)))


def test_raw_csv_preparation_output_matches_reference(
    spark, odd_dir, path_of, csv_of, out, written
):
    preparation.prepare_customers(
        spark, csv_of("campaign_customers"), path_of("category_levels"), out
    )
    assert_tables_equal(
        written("prepared").toArrow(), run_sql(CLASSIFICATION_TABLE, odd_dir)
    )


@pytest.mark.parametrize(
    ("task", "flags"), [("classification", ["Offer"]), ("clustering", [])]
)
def test_csv_with_arbitrary_schema_is_prepared_by_column_type(
    tmp_path, out, written, task, flags
):
    lines = [
        f"{n},{1950 + n % 30},{['PhD', 'Basic', ''][n % 3]},{n if n else 10**6},2020-01-{1 + n % 28:02d},{n % 7},"
        f"{int(n % 20 == 1)},{int(n == 1)},3,note {n}"
        for n in range(91)
    ]
    header = "ID,Born,Degree,Income,Joined,Web Visits,Offer,Complaint,Cost,Note"
    (tmp_path / "other.csv").write_text("\n".join([header, *lines]))
    path_args = ["--input", f"{tmp_path}/other.csv", "--output", out]
    cli.main(
        [
            "prepare-any-table",
            *path_args,
            "--task",
            task,
            "--banded",
            "Born",
            "--ignored",
            "Note",
        ]
    )

    prepared_df = written("prepared")
    assert prepared_df.columns == [
        "id",
        "Born",
        "Degree",
        "income",
        "Web Visits",
        *flags,
    ]
    expected = [
        (n, n % 30 // 10, int(n % 3 != 1), (n - 1) // 30, n % 7) for n in range(1, 91)
    ]
    assert collect_sorted_rows(prepared_df.drop(*flags)) == expected


@pytest.mark.parametrize("column", ["income", "education"])
def test_preparation_rejects_all_null_column(spark, path_of, csv_of, out, column):
    csv_path = csv_of(
        "campaign_customers", lambda df: df.withColumn(column, lit(None).cast("string"))
    )
    with pytest.raises(ValueError, match=f"no value at all: {column}"):
        preparation.prepare_customers(spark, csv_path, path_of("category_levels"), out)


def test_later_batches_reuse_saved_preprocessing(
    spark, odd_dir, path_of, tmp_path, out
):
    first_batch, second_batch = split_parquet_in_half(
        path_of("customer_updates"), tmp_path
    )
    preparation.prepare_arrivals(
        spark,
        first_batch,
        path_of("campaign_customers"),
        path_of("category_levels"),
        out,
    )
    prepared_df = preparation.prepare_arrivals(
        spark, second_batch, f"{tmp_path}/gone", path_of("category_levels"), out
    )
    assert_tables_equal(prepared_df.toArrow(), run_sql(PREPARED_UPDATES, odd_dir))


def test_outlier_screening_keeps_exactly_the_unflagged_customers(
    spark, path_of, out, written
):
    flags_df = cleaning.screen_outliers(spark, path_of("campaign_customers"), out)
    outliers_df = flags_df.where("is_outlier OR is_extreme")
    expected_df = spark.read.parquet(path_of("campaign_customers")).join(
        outliers_df, "id", "left_anti"
    )
    assert_tables_equal(written("kept").toArrow(), expected_df.toArrow())


def test_category_codes_are_contiguous_and_in_code_point_order(
    spark, path_of, out, written
):
    cleaning.code_categories(spark, path_of("campaign_customers"), out)
    category_codes = collect_sorted_rows(
        written("categories").where("column_name = 'marital_status'"),
        "code",
        "category",
    )
    assert category_codes == list(
        enumerate(["married", "school", "single", "séparé", "ω", "ｚ", "𝒳"])
    )


def test_column_pruning_preserves_all_rows_and_selected_columns(
    spark, path_of, out, written
):
    selected_columns = collect_sorted_rows(
        cleaning.prune_columns(spark, path_of("campaign_customers"), out).where(
            "verdict = 'kept'"
        )
    )
    raw_df = spark.read.parquet(path_of("campaign_customers"))
    for task in ("classification", "clustering"):
        assert written(task).columns == [
            "id",
            *(
                name
                for name in raw_df.columns
                if (task, name, "kept") in selected_columns
            ),
        ]
        assert written(task).count() == raw_df.count()


def test_replacing_existing_export_requires_overwrite(
    spark, odd_dir, path_of, csv_of, out, written
):
    balancing.export_balanced(
        spark, csv_of("classification_rows", lambda df: df.limit(50)), out
    )
    with pytest.raises(FileExistsError):
        balancing.export_balanced(spark, path_of("classification_rows"), out)
    assert written("balanced").count() < 50
    balancing.export_balanced(
        spark, path_of("classification_rows"), out, overwrite=True
    )
    assert_tables_equal(written("balanced").toArrow(), run_sql(BALANCED_ROWS, odd_dir))


def test_train_and_test_sets_are_written_separately(spark, path_of, out, written):
    assignments_df = balancing.split_customers(
        spark, path_of("campaign_customers"), out
    )
    assert collect_sorted_rows(written("train"), "id", "fold") == collect_sorted_rows(
        assignments_df.where("subset = 'train'"), "id", "fold"
    )
    assert collect_sorted_rows(written("test"), "id") == collect_sorted_rows(
        assignments_df.where("subset = 'test'"), "id"
    )


def test_csv_classification_writes_all_reports_and_reusable_model(
    odd_dir, path_of, csv_of, out, written
):
    cli_args = [
        "classify-income",
        "--input",
        csv_of("classification_rows"),
        "--output",
        out,
        "--model",
        "bayes",
    ]
    cli.main([*cli_args, "--save-model"])
    expected_pdf = run_sql_to_pandas(TUNED_BAYES_REPORT, odd_dir, "label")
    confusion_matrix = expected_pdf.filter(like="predicted_").values
    assert [
        count for *_, count in collect_sorted_rows(written("confusion_matrix"))
    ] == list(confusion_matrix.ravel())
    assert collect_sorted_rows(written("class_metrics"), "label", "tpr", "fpr") == list(
        expected_pdf[["recall", "fpr"]].itertuples()
    )
    assert (
        written("overall_metrics").first().accuracy
        == confusion_matrix.trace() / confusion_matrix.sum()
    )
    assert_tables_equal(
        written("left_out").toArrow(),
        run_sql(f"{LABELED_ROWS} EXCEPT {NON_NEGATIVE_ROWS}", odd_dir),
    )
    assert [
        written(name).count()
        for name in ("input_preview", "scored_preview", "cross_validation")
    ] == [20, 20, 10]
    with pytest.raises(FileExistsError):
        cli.main(cli_args)

    cli.main(
        [
            "score-customers",
            "--input",
            path_of("classification_rows"),
            "--model",
            f"{out}/model",
            "--output",
            out,
        ]
    )
    all_predictions, test_predictions = (
        set(collect_sorted_rows(written(name), "row_id", "prediction"))
        for name in ("scored", "predictions")
    )
    assert test_predictions < all_predictions


@pytest.mark.parametrize(
    ("label", "n_classes", "n_others"),
    [("accepted_cmp1", 2, 0), ("children", 4, 0), ("education", 3, 1)],
)
def test_classification_supports_custom_label_and_classes(
    csv_of, out, written, label, n_classes, n_others
):
    csv_path = csv_of("classification_rows", lambda df: df.drop("income"))
    classes = list(range(n_classes))
    options = ["--model", "bayes", "--label", label, "--classes", *map(str, classes)]
    cli.main(["classify-income", "--input", csv_path, "--output", out, *options])
    assert collect_sorted_rows(written("class_metrics"), "label") == [
        (value,) for value in classes
    ]
    assert collect_sorted_rows(written("class_balance"), "label", "n_unlabeled") == [
        (value, n_others) for value in classes
    ]


def test_fitted_models_are_independent_of_input_partitioning(spark, path_of, tmp_path):
    spark.read.parquet(path_of("clustering_rows")).repartition(13).write.parquet(
        f"{tmp_path}/many"
    )

    def fit_and_predict(input_path, output_dir):
        trees.train_forest(spark, input_path, f"{output_dir}/forest", num_trees=3)
        scored_df = trees.score_customers(
            spark, input_path, f"{output_dir}/forest/model", f"{output_dir}/forest"
        )
        assignments_df = segmentation.segment_customers(
            spark, input_path, f"{output_dir}/segments", k=6
        )
        return collect_sorted_rows(scored_df), collect_sorted_rows(
            assignments_df, "row_id", "cluster"
        )

    assert fit_and_predict(
        path_of("clustering_rows"), f"{tmp_path}/a"
    ) == fit_and_predict(f"{tmp_path}/many", f"{tmp_path}/b")


def test_saved_models_score_raw_records_without_refitting(
    spark, path_of, out, tmp_path, written, monkeypatch
):
    customers_path = path_of("campaign_customers")
    updates_path = path_of("customer_updates")
    cli.main(["learn-customer-models", "--input", customers_path, "--output", out])
    monkeypatch.delattr(onboarding.CustomerModels, "learn")
    cli.main(
        [
            "score-new-customers",
            "--input",
            updates_path,
            "--customers",
            customers_path,
            "--output",
            out,
        ]
    )
    all_scored_df = onboarding.score_raw_customers(
        spark, updates_path, f"{out}/model", f"{tmp_path}/all"
    )
    assert (
        set()
        < set(collect_sorted_rows(written("scored").drop("update_id")))
        < set(collect_sorted_rows(all_scored_df))
    )


def test_income_report_runs_end_to_end_from_raw_csv(
    odd_dir, csv_of, out, written, capsys
):
    cli.main(
        [
            "report-income-predictability",
            "--input",
            csv_of("campaign_customers"),
            "--output",
            out,
        ]
    )
    n_test_rows = run_sql_to_pandas(INCOME_PREDICTABILITY, odd_dir).support.sum()
    assert (
        written("predictions").count()
        == written("confusion_matrix").agg(F.sum("n_rows")).first()[0]
        == n_test_rows
    )
    assert "precision" in capsys.readouterr().out


def test_csv_segmentation_writes_assignments_and_centers(csv_of, out, written):
    cli.main(
        [
            "segment-customers",
            "--input",
            csv_of("clustering_rows"),
            "--output",
            out,
            "--k",
            "4",
            "--seed",
            "2",
        ]
    )
    cluster_sizes = dict(
        collect_sorted_rows(written("assignments").groupBy("cluster").count())
    )
    assert collect_sorted_rows(written("summary").drop("silhouette")) == [
        ("kmeans", 4, 600, min(cluster_sizes.values()))
    ]
    assert written("centers").select("cluster", "feature").distinct().count() == 4 * 17


def test_mixture_model_on_csv_writes_components(spark, csv_of, out, written):
    assignments_df = segmentation.segment_customers(
        spark, csv_of("clustering_rows"), out, model="mixture"
    )
    weights = dict(
        collect_sorted_rows(
            written("components").select("component", "weight").distinct()
        )
    )
    assert weights[1] == pytest.approx(
        assignments_df.agg(avg("probability_1")).first()[0], abs=0.01
    )
    assert written("components").count() == 2 * 17 * 17


def test_mixture_model_rejects_seed_before_reading_input(out):
    with pytest.raises(ValueError, match="takes no seed"):
        cli.main(
            [
                "segment-customers",
                "--input",
                "nowhere",
                "--output",
                out,
                "--model",
                "mixture",
                "--seed",
                "1",
            ]
        )


def test_segmentation_comparison_metrics_match_written_assignments(
    spark, odd_dir, path_of, out, written
):
    features_pdf = run_sql_to_pandas("FROM clustering_rows", odd_dir, "row_id").astype(
        float
    )
    for summary in segmentation.compare_segmentations(
        spark, path_of("clustering_rows"), out
    ).collect():
        clusters = to_indexed_pandas(
            written(f"{summary.algorithm}/assignments").toArrow(), "row_id"
        ).cluster
        assert (
            clusters.index.equals(features_pdf.index)
            and summary.smallest_cluster == clusters.value_counts().min()
        )
        assert summary.silhouette == pytest.approx(
            brute_force.silhouettes(features_pdf.values, clusters.values).mean()
        )


def test_segment_centers_query_matches_job_output(
    spark, odd_dir, path_of, out, written
):
    all_centers_df = segmentation.segment_centers(spark, odd_dir)
    for algorithm, k, seed in segmentation.CLUSTERING_CONFIGS:
        segmentation.segment_customers(
            spark,
            path_of("clustering_rows"),
            f"{out}/{algorithm}{k}",
            algorithm,
            k,
            seed,
        )
        centers_df = all_centers_df.where(
            f"algorithm = '{algorithm}' AND k = {k}"
        ).drop("algorithm", "k")
        assert_tables_equal(
            centers_df.toArrow(), written(f"{algorithm}{k}/centers").toArrow()
        )


def test_hierarchy_group_sizes_and_centers_match_member_rows(
    spark, odd_dir, path_of, out, written
):
    levels_pdf = to_indexed_pandas(
        segmentation.build_segment_hierarchy(
            spark, path_of("clustering_rows"), out, 2
        ).toArrow(),
        "row_id",
    )
    features_pdf = run_sql_to_pandas(
        "FROM clustering_rows", odd_dir, "row_id"
    ).sort_index(axis=1)
    groups_pdf = to_indexed_pandas(
        written("groups").toArrow(), "level", "group", "feature"
    )
    for level in (1, 2):
        grouped_features = features_pdf.groupby(levels_pdf[f"level_{level}"])
        assert groups_pdf.center[level].unstack().values == pytest.approx(
            grouped_features.mean().values
        )
        assert (
            groups_pdf.n_rows[level].groupby("group").max().to_dict()
            == grouped_features.size().to_dict()
        )


def test_silhouette_scores_are_pivoted_by_variant(spark, path_of, out, written):
    assignments_df = feature_studies.weigh_dropped_columns(
        spark, path_of("campaign_customers"), out
    )
    unpivoted_df = written("silhouettes").unpivot(
        "algorithm", None, "variant", "silhouette"
    )
    assert collect_sorted_rows(unpivoted_df) == collect_sorted_rows(
        assignments_df.drop("id", "cluster").distinct()
    )


def test_segment_buying_means_match_written_assignments(spark, path_of, out, written):
    segmentation.report_segment_buying(spark, path_of("clustering_rows"), out)
    clustered_df = spark.read.parquet(path_of("clustering_rows")).join(
        written("assignments"), "row_id"
    )
    expected_df = clustered_df.groupBy("cluster", "income").agg(
        avg("num_web_visits").alias("mean_value")
    )
    means_df = written("means").where("measure = 'num_web_visits'").drop("measure")
    assert_tables_equal(means_df.toArrow(), expected_df.toArrow())


def test_optimism_equals_in_sample_minus_holdout_accuracy(spark, path_of, out, written):
    scored_pdf = trees.measure_optimism(
        spark, path_of("classification_rows"), out
    ).toPandas()
    holdout_accuracy, in_sample_accuracy = (
        (scored_pdf[f"prediction_{name}"] == scored_pdf.label).mean()
        for name in ("unseen", "seen")
    )
    assert tuple(written("optimism").first()) == pytest.approx(
        (holdout_accuracy, in_sample_accuracy, in_sample_accuracy - holdout_accuracy)
    )


def test_segmentation_rejects_null_feature_values(spark, csv_of, out):
    csv_path = csv_of(
        "clustering_rows",
        lambda df: df.withColumn("children", expr("nullif(children, 3)")),
    )
    with pytest.raises(ValueError, match="children"):
        segmentation.segment_customers(spark, csv_path, out, model="mixture")


def test_raw_customer_centers_are_in_original_units(
    spark, path_of, csv_of, out, written
):
    assignments_df = segmentation.segment_raw_customers(
        spark, csv_of("campaign_customers"), out
    )
    raw_df = spark.read.parquet(path_of("campaign_customers"))
    means_df = assignments_df.join(raw_df, "id").groupBy("cluster").avg("spend_drinks")
    centers = collect_sorted_rows(
        written("centers").where("feature = 'spend_drinks'"), "cluster", "center"
    )
    assert dict(centers) == pytest.approx(dict(collect_sorted_rows(means_df)), rel=0.05)


def test_failed_study_resumes_without_rerunning_completed_stages(
    spark, sample_dir, tmp_path, out, monkeypatch
):
    exports_path = f"{sample_dir}/export_lines.parquet"
    levels_path = f"{sample_dir}/category_levels.parquet"

    def fail_stage(*_args, **_kwargs):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(study, "segment_customers", fail_stage)
        study.run_study(spark, exports_path, levels_path, out)
    monkeypatch.setattr(study, "classify_income", fail_stage)
    results_pdf = study.run_study(
        spark, f"{tmp_path}/gone", levels_path, out
    ).toPandas()

    metric_values = results_pdf.set_index(
        ["stage", "metric", "subject"]
    ).value.sort_index()
    assert metric_values["load", "n_rows", "good_lines"] == len(
        run_sql_to_pandas(TYPED_EXPORT_RECORDS, sample_dir)
    )
    assert list(metric_values["classify", "accuracy"].index) == [
        "bayes",
        "forest",
        "tree",
    ]
    assert list(metric_values["segment", "silhouette"].index) == [
        "bisecting",
        "kmeans",
        "mixture",
    ]
    assert (
        metric_values["classify", "accuracy"].min() > 0.5
        and metric_values["segment", "silhouette"].max() > 0.4
    )


def test_write_report_selects_query_by_name(odd_dir, out):
    cli_args = [
        "write-report",
        "--data-dir",
        odd_dir,
        "--output",
        out,
        "--csv",
        "--query",
    ]
    cli.main(
        [
            *cli_args,
            "missing_value_report",
            "--show",
            "0",
            "--conf",
            "spark.sql.shuffle.partitions=8",
        ]
    )
    [part_file] = Path(out).glob("missing_value_report/*.csv")
    assert_tables_equal(
        duckdb.read_csv(part_file).to_arrow_table(), run_sql(MISSING_VALUES, odd_dir)
    )
    with pytest.raises(ValueError, match="roc_auc"):
        cli.main([*cli_args, "customers"])


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert "--output" in capsys.readouterr().out
