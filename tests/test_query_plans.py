"""Tests for physical plan properties that affect scalability but are not visible in query results."""

import re

import numpy as np
import pytest

from patronlens.operators.centers import Centers
from patronlens.operators.encoding import load_declared_levels
from patronlens.operators.outliers import flag_outliers
from patronlens.operators.preparation import TASKS, prepare_features
from patronlens.operators.sampling import balance_classes
from patronlens.plans import (
    balancing,
    bayes_models,
    cleaning,
    evaluation,
    exploration,
    inputs,
    personas,
)
from patronlens.plans.preparation import CUSTOMER_SPEC
from patronlens.schema import (
    CATEGORICAL_COLUMNS,
    CLUSTERING_FEATURES,
    INCOME_BANDS,
    NUMERIC_ATTRIBUTES,
)
from patronlens.sources.exports import read_export_lines
from patronlens.sources.tables import load_table

MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def longest_method(spark, plan_of):
    """Provide a function returning a DataFrame's largest codegen method size in bytes. AQE is disabled to expose the code."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield lambda df: max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen")))
    )
    spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.mark.parametrize(
    "query",
    [
        exploration.value_frequencies,
        exploration.column_entropy,
        exploration.store_income_outliers,
        cleaning.impute_missing_values,
        balancing.seeded_class_balance,
        bayes_models.store_income_models,
        evaluation.store_model_scorecard,
        evaluation.paired_model_comparison,
        evaluation.roc_auc,
        personas.customer_silhouettes,
        personas.segment_migration,
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition_shuffles(
    spark, sample_dir, plan_of, query
):
    assert not re.findall(
        "EvalPython|Cartesian|NestedLoop|SinglePartition",
        plan_of(query(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "query", [balancing.seeded_class_balance, evaluation.roc_curve]
)
def test_row_level_window_is_partitioned_by_slice(spark, sample_dir, plan_of, query):
    outermost_shuffle = re.search(
        r"Exchange hashpartitioning\(.*?\)", plan_of(query(spark, sample_dir))
    )[0]
    assert "_slice" in outermost_shuffle


def test_balancing_uses_predicate_pushdown_without_shuffle(spark, sample_dir, plan_of):
    balanced_df = balance_classes(
        inputs.classification_rows(spark, sample_dir), "income", "row_id", INCOME_BANDS
    )
    plan = plan_of(balanced_df, "formatted")
    assert "Exchange" not in plan and re.search(
        r"PushedFilters: .*LessThanOrEqual\(row_id", plan
    )


def test_csv_line_numbering_does_not_shuffle_line_text(spark, tmp_path, plan_of):
    (tmp_path / "export.csv").write_text("id\n1\n")
    plan_sections = plan_of(read_export_lines(spark, str(tmp_path)), "formatted").split(
        "\n\n"
    )
    exchanges = [
        section
        for section in plan_sections
        if re.match(r"\s*\(\d+\) \w*Exchange", section)
    ]
    assert exchanges and not any(
        re.search(r"\b(line|value)#", section) for section in exchanges
    )
    assert "Scan text" in plan_sections[0]


@pytest.mark.parametrize("task", TASKS)
def test_preparation_prunes_columns_avoids_shuffle_and_stays_under_jit_limit(
    spark, sample_dir, plan_of, longest_method, task
):
    levels = load_declared_levels(
        load_table(spark, sample_dir, "category_levels"), CATEGORICAL_COLUMNS
    )
    prepared_df = prepare_features(
        inputs.load_customers(spark, sample_dir), CUSTOMER_SPEC, task, levels
    )
    assert not re.findall(
        "Exchange|remarks|dt_customer", plan_of(prepared_df, "formatted")
    )
    assert longest_method(prepared_df) < MAX_COMPILED_METHOD_BYTES


def test_wide_expression_codegen_stays_under_jit_limit(
    spark, sample_dir, longest_method
):
    centroids = np.random.default_rng(2).random((6, len(CLUSTERING_FEATURES)))
    centers = Centers(CLUSTERING_FEATURES, dict(enumerate(centroids)))
    dfs_by_name = {
        "flags": flag_outliers(
            inputs.load_customers(spark, sample_dir), NUMERIC_ATTRIBUTES
        ).select("is_outlier"),
        "clusters": centers.transform(inputs.clustering_rows(spark, sample_dir)),
        "silhouettes": personas.customer_silhouettes(spark, sample_dir),
        "stores": bayes_models.store_income_models(spark, sample_dir),
    }
    assert [
        name
        for name, df in dfs_by_name.items()
        if longest_method(df) >= MAX_COMPILED_METHOD_BYTES
    ] == []
