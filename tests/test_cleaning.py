"""Tests for profiling and cleaning operators on small handwritten DataFrames."""

import math
from datetime import date

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from patronlens.operators import banding, encoding, outliers, profiling, pruning
from patronlens.operators.features import (
    assemble_features,
    require_numeric,
    standard_scaling,
)
from patronlens.operators.imputation import column_means, impute_missing
from patronlens.operators.preparation import PreparationSpec, Recipe, prepare_features
from patronlens.operators.rows import (
    drop_columns,
    preview,
    exclude_rows_with_values,
    select_columns,
)
from tests.helpers import collect_sorted_rows, collect_column


@pytest.fixture
def column(table):
    """Return a factory for DataFrames with a single column ``x``."""
    return lambda dtype, *values: table(f"x {dtype}", [(value,) for value in values])


def test_imputes_integer_column_with_unrounded_mean(column):
    assert collect_column(impute_missing(column("int", 1, 2, None), ["x"]), "x") == [
        1,
        2,
        1.5,
    ]


def test_constant_column_stays_constant_after_imputation(column):
    assert set(
        collect_column(
            impute_missing(column("double", 0.1, 0.1, 0.1, math.nan), ["x"]), "x"
        )
    ) == {0.1}


def test_imputes_string_column_with_smallest_mode(column):
    imputed_df = impute_missing(
        column("string", "b", "a", "b", "a", " ", " ", " ", None), ["x"], "n_filled"
    )
    assert (
        collect_sorted_rows(imputed_df)
        == [("a", 0)] * 2 + [("a", 1)] * 4 + [("b", 0)] * 2
    )


@pytest.mark.parametrize(("kind", "gap"), [("double", math.inf), ("string", "  ")])
def test_imputation_raises_when_all_values_are_missing(column, kind, gap):
    with pytest.raises(ValueError, match="no value at all: x"):
        impute_missing(column(kind, None, gap), ["x"])


def test_column_means_rejects_string_columns(column):
    with pytest.raises(ValueError, match="not numeric: x"):
        column_means(column("string", "1", "two"), ["x"])


def test_outlier_and_extreme_flags_are_mutually_exclusive(column):
    flagged_df = outliers.flag_outliers(
        column("double", 1, 2, 3, 4, 5, 6, 20, 40, math.inf, None), ["x"], 1.5, 3
    )
    assert collect_column(flagged_df.filter("is_outlier"), "x") == [20]
    assert collect_column(flagged_df.filter("is_extreme"), "x") == [40]
    assert flagged_df.filter("NOT is_outlier AND NOT is_extreme").count() == 8


def test_iqr_fences_are_inclusive(column):
    outliers_df = outliers.find_outlier_values(
        column("int", -7, -6, 8, 9, 14, 15), {"x": (0.0, 2.0)}
    )
    assert collect_sorted_rows(outliers_df, "value", "severity") == [
        (-7, "outlier"),
        (9, "outlier"),
        (14, "outlier"),
        (15, "extreme"),
    ]


def test_rare_flag_and_all_null_columns_have_no_outliers(table):
    df = table("flag int, empty double", [(0, None)] * 9 + [(1, None)])
    assert collect_sorted_rows(outliers.fence_report(df, df.columns)) == [
        ("empty", None, None, 0, 0),
        ("flag", 0, 0, 0, 0),
    ]
    assert (
        outliers.flag_outliers(df, df.columns)
        .filter("is_outlier OR is_extreme")
        .isEmpty()
    )


def test_discretize_assigns_boundary_values_to_lower_band(column):
    banded_df = banding.discretize(
        column("double", 0, 1, 2, 3, None, math.nan, math.inf, -math.inf), "x"
    )
    assert collect_column(banded_df, "x_band") == [0, 0, 1, 2, None, None, None, None]


def test_duplicate_cut_points_are_merged(column):
    labeled_df = banding.derive_label(
        column("int", 1, 5, 5, 5, 5, 5, 9), "x", method="frequency"
    )
    assert collect_column(labeled_df, "x") == [0, 0, 0, 0, 0, 0, 1]


@pytest.mark.parametrize("options", [{"bins": 1}, {"method": "entropy"}])
def test_discretize_rejects_invalid_options(column, options):
    with pytest.raises(ValueError):
        banding.discretize(column("int", 1), "x", **options)


def test_ordinal_encode_uses_given_order_or_defaults_to_alphabetical(column):
    df = column("string", "Low ", "high", "MID", "", None)
    assert collect_column(
        encoding.ordinal_encode(df, "x", ["low", "Mid", "high"]), "x"
    ) == [0, 2, 1, None, None]
    assert collect_column(encoding.ordinal_encode(df, "x"), "x") == [
        1,
        0,
        2,
        None,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="Unseen category in x: MID"):
        encoding.ordinal_encode(df, "x", ["low", "high"]).collect()


def test_normalize_dates_uses_first_format_that_yields_valid_date(column):
    df = column("string", " 03/04/2020", "04/23/2020", "31/04/2020", "3/4/2020")
    parsed_df = encoding.normalize_dates(df, "x", ["dd/MM/yyyy", "MM/dd/yyyy"])
    assert collect_column(parsed_df, "x") == [
        date(2020, 4, 3),
        date(2020, 4, 23),
        None,
        None,
    ]
    with pytest.raises(ValueError, match="yyyy, MM and dd"):
        encoding.normalize_dates(df, "x", ["MM/yyyy"])


def test_constant_and_near_constant_columns_are_dropped(table):
    schema = "same double, empty string, rare int, even int"
    df = table(
        schema, [(1 if i else math.nan, None, int(i == 0), i % 2) for i in range(100)]
    )
    assert pruning.drop_constant(df).columns == ["rare", "even"]
    assert pruning.drop_low_entropy(df, ["rare", "even"], min_bits=0.15).columns == [
        "same",
        "empty",
        "even",
    ]


def test_profiling_empty_table_returns_one_row_per_column(table):
    empty_df = table("x int, text string", [])
    assert collect_sorted_rows(profiling.profile_table(empty_df)) == [
        (name, 0, 0, 0, *[None] * 4) for name in ("text", "x")
    ]
    assert collect_sorted_rows(profiling.approximate_profile(empty_df, ["x"])) == [
        (name, 0, 0, *[None] * 3) for name in ("text", "x")
    ]
    assert collect_sorted_rows(profiling.missing_report(empty_df, ["x"])) == [
        ("x", 0, 0, 0, 0, None)
    ]
    assert collect_sorted_rows(profiling.column_entropy(empty_df, ["x"])) == [
        ("x", 0, 0, None)
    ]
    assert profiling.histograms(empty_df, ["x"]).isEmpty()


def test_profiling_supports_arbitrary_column_names_and_types(table):
    df = table(
        "`a.b c` string, value date, count boolean",
        [("x", date(2020, 1, 1), True), ("x", None, False)],
    )
    profile = collect_sorted_rows(
        profiling.profile_table(df), "column_name", "n_present", "n_distinct", "mean"
    )
    assert profile == [
        ("a.b c", 2, 1, None),
        ("count", 2, 2, None),
        ("value", 1, 1, None),
    ]


def test_value_distribution_returns_frequency_table_or_histogram(column):
    df = column("int", 0, 0, 2, 4)
    assert collect_sorted_rows(
        profiling.value_distribution(df, "x"), "value", "share"
    ) == [("0", 0.5), ("2", 0.25), ("4", 0.25)]
    assert collect_sorted_rows(
        profiling.value_distribution(df, "x", bins=2), "upper_edge", "n_rows"
    ) == [(2, 3), (4, 1)]
    assert collect_sorted_rows(
        profiling.value_distribution(column("int", 5, 5), "x", bins=2), "bin", "n_rows"
    ) == [(0, 2), (1, 0)]


def test_row_filtering_and_column_selection(table):
    df = table("id int, `a.b` int", [(3, 1), (None, 2), (1, 3), (2, 4)])
    assert collect_column(exclude_rows_with_values(df, "id", [1, 2]), "id") == [3, None]
    assert collect_column(preview(df, 2, order_by="id"), "id") == [None, 1]
    assert (
        select_columns(df, ["a.b"]).columns
        == drop_columns(df, ["id"]).columns
        == ["a.b"]
    )
    with pytest.raises(AnalysisException):
        drop_columns(df, ["di"])


def test_features_are_assembled_in_schema_order(table):
    assembled_df = assemble_features(
        table("b int, label int, a double", [(2, 1, 0.5)]), exclude=["label"]
    )
    assert list(assembled_df.first().features) == [2, 0.5]


@pytest.mark.parametrize(
    ("kind", "value", "complaint"),
    [
        ("string", "1", "not numeric"),
        ("int", None, "null"),
        ("float", math.nan, "null"),
    ],
)
def test_require_numeric_names_invalid_column_in_error(column, kind, value, complaint):
    with pytest.raises(ValueError, match=f"{complaint}.*: x"):
        require_numeric(column(kind, value), ["x"])


def test_standard_scaling_maps_constant_column_to_zero_and_is_invertible(table):
    df = table("x int, same double", [(1, 0.1), (3, 0.1), (5, 0.1)])
    scaler = standard_scaling(df, df.columns)
    assert collect_sorted_rows(scaler.transform(df)) == [(-1, 0), (0, 0), (1, 0)]
    assert list(scaler.restore([1, 0])) == [5, 0.1]


def test_prepare_features_supports_custom_schema_via_spec(table):
    raw_df = table(
        "k int, pay double, size string, visits int, flag int, unused string",
        [
            (1, 0, "S", 2, 0, ""),
            (2, 10, "l", None, 1, ""),
            (3, 20, "?", 4, None, ""),
            (4, 40, "l", 6, 1, ""),
        ]
        + [(5, 9000, "s", 4, 0, "")],
    )
    spec = PreparationSpec(
        "k", "pay", categories=["size"], measures=["visits"], flags=["flag"], bands=2
    )
    levels = {"size": {"s": 0, "l": 1}}
    expected = [(1, 0, 0, 2, 0), (2, 1, 0, 4, 1), (3, 0, 0, 4, 0.5), (4, 1, 1, 6, 1)]
    assert (
        collect_sorted_rows(prepare_features(raw_df, spec, "classification", levels))
        == expected
    )
    assert collect_sorted_rows(
        prepare_features(raw_df, spec, "clustering", levels)
    ) == [(1, 0, 0, 2), (4, 1, 1, 6)]


def test_recipe_round_trips_and_transforms_new_data(spark, column):
    recipe = Recipe.learn(column("int", 0, 3, 6, 9), filled=["x"], banded=["x"])
    assert Recipe.from_table(recipe.table(spark)) == recipe
    assert collect_column(recipe.transform(column("int", -50, None, 50)), "x") == [
        0,
        1,
        2,
    ]
