"""Preprocessing of raw customer records into a numeric feature table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType

from patronlens.operators.banding import Cuts, apply_cuts, learn_cuts
from patronlens.operators.encoding import Levels, apply_levels
from patronlens.operators.imputation import (
    column_means,
    fill_missing,
    column_means_and_modes,
)
from patronlens.operators.outliers import (
    OUTLIER_FACTOR,
    all_within_fences,
    learn_quartiles,
)
from patronlens.operators.pruning import drop_low_entropy
from patronlens.operators.rows import drop_columns, select_columns
from patronlens.operators.sampling import balanced_sample_predicate
from patronlens.runtime.execution import cached
from patronlens.runtime.small_tables import collect_bounded, create_local_dataframe

# Minimum column entropy, in bits, for each task. Clustering is stricter, because a classifier can
# ignore a rare flag but a distance metric cannot.
MIN_ENTROPY_BITS = {"classification": 0.15, "clustering": 0.5}
TASKS = tuple(MIN_ENTROPY_BITS)


@dataclass(frozen=True)
class PreparationSpec:
    """The role of each raw column. The key must be a unique integer. Unlisted columns are dropped."""

    key: str
    label: str
    banded: Sequence[str] = ()
    categories: Sequence[str] = ()
    measures: Sequence[str] = ()
    flags: Sequence[str] = ()
    bands: int = 3
    band_method: str = "width"
    outlier_factor: float = OUTLIER_FACTOR

    @classmethod
    def infer(
        cls, df: DataFrame, key: str, label: str, banded: Sequence[str], task: str
    ) -> "PreparationSpec":
        """Infer numeric measures and string categories from remaining columns with enough entropy for the task."""
        _validate_task(task)
        candidates = drop_columns(df, [key, label, *banded])
        pruned_schema = drop_low_entropy(
            candidates, candidates.columns, MIN_ENTROPY_BITS[task]
        ).schema
        categories = [
            field.name
            for field in pruned_schema
            if isinstance(field.dataType, StringType)
        ]
        measures = [
            field.name
            for field in pruned_schema
            if isinstance(field.dataType, NumericType)
        ]
        return cls(key, label, banded, categories, measures)


def prepare_features(
    df: DataFrame, spec: PreparationSpec, task: str, levels: Levels
) -> DataFrame:
    """Encode categories, impute missing values, remove outliers, and bin the label and ``banded`` columns.

    For ``clustering``, unlike ``classification``, the flags are excluded, since rare flags distort
    distances, and the label's bins are downsampled to equal size. All statistics are computed eagerly,
    so the result is only a projection and a filter of ``df``: customer rows are never shuffled.
    """
    _validate_task(task)
    flags = spec.flags if task == "classification" else ()
    bin_cols = [*spec.banded, spec.label]

    raw = select_columns(
        df,
        [spec.key, *spec.banded, *spec.categories, spec.label, *spec.measures, *flags],
    )
    encoded = apply_levels(raw, {name: levels[name] for name in spec.categories})
    category_codes = {name: levels[name].values() for name in spec.categories}
    fill_values = column_means_and_modes(
        encoded, [*bin_cols, *spec.measures, *flags], category_codes
    )
    inliers = impute_and_remove_outliers(
        encoded, fill_values, [*bin_cols, *spec.measures], spec.outlier_factor
    )
    if task == "classification":
        return apply_cuts(
            inliers, learn_cuts(inliers, bin_cols, spec.bands, spec.band_method)
        )

    # The outlier filter reads nearly all columns, so cache the few that binning and balancing need.
    with cached(inliers.select(spec.key, *bin_cols)) as projected:
        cuts = learn_cuts(projected, bin_cols, spec.bands, spec.band_method)
        return apply_cuts(inliers, cuts).filter(
            balanced_sample_predicate(apply_cuts(projected, cuts), spec.label, spec.key)
        )


def impute_and_remove_outliers(
    df: DataFrame,
    fill_values: Mapping[str, Any],
    cols: Sequence[str],
    factor: float = OUTLIER_FACTOR,
) -> DataFrame:
    """Impute missing values, then keep the rows whose imputed ``cols`` are all within their IQR fences."""
    imputed = fill_missing(df, fill_values)
    return imputed.filter(all_within_fences(learn_quartiles(imputed, cols), factor))


@dataclass(frozen=True)
class Recipe:
    """Imputation means and bin cut points fitted on one DataFrame, for preprocessing new records."""

    means: Mapping[str, float]
    cuts: Cuts

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        filled: Sequence[str],
        banded: Sequence[str],
        n_bins: int = 3,
    ) -> "Recipe":
        """Compute means for the ``filled`` columns and equal-frequency cut points for the ``banded`` ones."""
        return cls(
            column_means(df, filled), learn_cuts(df, banded, n_bins, "frequency")
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "Recipe":
        """Load a recipe from a DataFrame produced by ``Recipe.table``."""
        rows = collect_bounded(df, "columns")
        cuts = {
            row.column_name: tuple(row.cuts) for row in rows if row.cuts is not None
        }
        return cls(
            {row.column_name: row.mean for row in rows if row.mean is not None}, cuts
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per column, with its ``mean`` if it is imputed and its ``cuts`` if it is binned."""
        rows = [
            (name, self.means.get(name), self.cuts.get(name))
            for name in {**self.means, **self.cuts}
        ]
        return create_local_dataframe(
            spark, rows, "column_name string, mean double, cuts array<double>"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values, then bin. The transform is stateless, so it also runs on a stream."""
        return apply_cuts(fill_missing(df, self.means), self.cuts)


def _validate_task(task: str) -> None:
    if task not in TASKS:
        raise ValueError(f"Unknown task {task!r}; use one of {', '.join(TASKS)}")
