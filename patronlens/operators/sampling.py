"""Class counts, class balancing and train/test splits for labeled data.

If ``classes`` is given, rows with any other label are ignored; otherwise every non-null label is a
class. ``key`` must name a unique, non-null column.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    map_from_arrays,
    try_divide,
    try_element_at,
    when,
)
from pyspark.sql.types import IntegralType

from patronlens.functions.draws import (
    HASH_RANGE,
    NUM_FOLDS,
    SEED,
    assign_fold,
    is_test_row,
    salted_hash,
)
from patronlens.operators.order_statistics import OrderStatistics
from patronlens.operators.ranking import rank_within_groups
from patronlens.operators.rows import get_fields
from patronlens.runtime.execution import cached
from patronlens.runtime.small_tables import collect_bounded, create_local_dataframe

_SLICES_PER_PARTITION = 4


def filter_class(df: DataFrame, label: str, *values: int) -> DataFrame:
    """Return the rows of the given classes. Null labels never match."""
    return df.filter(col(label).isin(*values))


def union_classes(*dfs: DataFrame) -> DataFrame:
    """Union subsets of the same table by column position, keeping duplicates."""
    return reduce(DataFrame.union, dfs)


def class_counts(
    df: DataFrame, label: str, classes: Sequence[int] | None = None
) -> DataFrame:
    """Return ``label`` and ``n_rows`` for each class, including requested classes with no rows."""
    labels_df = df.select(col(label).alias("label"), lit(1).alias("n_rows"))
    if classes is None:
        labels_df = labels_df.dropna()
    else:
        zero_counts_df = create_local_dataframe(
            df.sparkSession, [(value, 0) for value in classes], "label int, n_rows int"
        )
        labels_df = filter_class(labels_df, "label", *classes).unionByName(
            zero_counts_df
        )
    return labels_df.groupBy("label").agg(F.sum("n_rows").alias("n_rows"))


def class_sizes(
    df: DataFrame, label: str, classes: Sequence[int] | None = None
) -> dict[int, int]:
    """Collect row counts per class. Raise if a requested class is empty, as balancing would drop every row."""
    return _require_nonempty_classes(
        dict(sorted(collect_bounded(class_counts(df, label, classes), "classes"))),
        label,
    )


def minority_size(
    df: DataFrame, label: str, classes: Sequence[int] | None = None
) -> int:
    """Return the row count of the smallest class."""
    return class_counts(df, label, classes).agg(F.min("n_rows")).first()[0] or 0


def balance_report(df: DataFrame, label: str, classes: Sequence[int]) -> DataFrame:
    """Report each class's size, share and the surplus that balancing would drop, plus the unlabeled count."""
    count_exprs = [count_if(col(label) == value) for value in classes]
    totals_df = df.agg(
        map_from_arrays(lit(list(classes)), array(*count_exprs)).alias("sizes"),
        array_min(array(*count_exprs)).alias("minority_size"),
        sum(count_exprs).alias("n_labeled"),
        count("*").alias("n_all"),
    )
    return totals_df.select("*", explode("sizes").alias("label", "n_rows")).select(
        "label",
        "n_rows",
        try_divide("n_rows", "n_labeled").alias("share"),
        "minority_size",
        (col("n_rows") - col("minority_size")).alias("n_surplus"),
        (col("n_all") - col("n_labeled")).alias("n_unlabeled"),
    )


def limit_per_class(
    df: DataFrame, label: str, n: int, order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first ``n`` rows per class by a unique ordering. Scales to any number and size of classes."""
    ranked_df = rank_within_groups(
        df.dropna(subset=[label]), [label], order_by, "_place"
    )
    return ranked_df.filter(col("_place") <= n).drop("_place")


def balance_classes(
    df: DataFrame,
    label: str,
    key: str,
    classes: Sequence[int] | None = None,
    seed: int | None = None,
) -> DataFrame:
    """Downsample every class to the minority size, keeping the lowest keys or, given a seed, a random sample."""
    if seed is not None:
        return draw_balanced(df, label, key, classes, seed).drop("draw_rank")
    if isinstance(get_fields(df, [key])[0].dataType, IntegralType):
        with cached(df.select(label, key)) as keys_df:
            return df.filter(balanced_sample_predicate(keys_df, label, key, classes))
    return downsample_to_size(
        df, label, key, minority_size(df, label, classes), classes
    )


def downsample_to_size(
    df: DataFrame, label: str, key: str, size: int, classes: Sequence[int] | None = None
) -> DataFrame:
    """Keep the ``size`` rows with the lowest keys in each class. Raise if any class has fewer rows.

    Only larger classes are ranked; classes already at the target size pass through unchanged.
    """
    sizes = class_sizes(df, label, classes)
    if undersized := [
        f"{value} has {n_rows}" for value, n_rows in sizes.items() if n_rows < size
    ]:
        raise ValueError(
            f"Every class of {label} needs {size} rows, but {', '.join(undersized)}"
        )
    exact_size_df = filter_class(
        df, label, *(value for value in sizes if sizes[value] == size)
    )
    oversized_df = filter_class(
        df, label, *(value for value in sizes if sizes[value] > size)
    )
    return union_classes(
        exact_size_df, limit_per_class(oversized_df, label, size, [key])
    )


def balanced_sample_predicate(
    df: DataFrame, label: str, key: str, classes: Sequence[int] | None = None
) -> Column:
    """Build a predicate that selects the lowest integer keys of each class, up to the minority class size.

    Precomputing each class's cutoff key reduces balancing to a filter, which avoids shuffling rows
    and lets the scan skip data beyond the cutoffs.
    """
    class_values = list(classes or class_sizes(df, label))
    if not class_values:
        return lit(False)
    key_stats = OrderStatistics(
        df.select(
            *(when(col(label) == v, col(key)).alias(str(v)) for v in class_values)
        )
    )
    cutoff_rank = min(_require_nonempty_classes(key_stats.counts, label).values()) - 1
    keys_at_rank = key_stats.select((name, cutoff_rank) for name in key_stats.counts)
    cutoff_keys = [keys_at_rank[str(value), cutoff_rank] for value in class_values]
    cutoff_by_class = map_from_arrays(lit(class_values), lit(cutoff_keys))
    return (col(key) <= max(cutoff_keys)) & (
        col(key) <= try_element_at(cutoff_by_class, label)
    )


def draw_balanced(
    df: DataFrame,
    label: str,
    key: str,
    classes: Sequence[int] | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Randomly downsample every class to the minority size, adding the per-class sample order as ``draw_rank``."""
    sizes = class_sizes(df, label, classes)
    hashed_df = filter_class(df, label, *sizes).withColumn(
        "_draw", salted_hash(key, "balance", seed)
    )
    # Hashes are uniformly distributed, so equal-width ranges give evenly sized slices.
    n_slices = _SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    slice_by = floor(col("_draw") * (n_slices / HASH_RANGE))
    ranked_df = rank_within_groups(
        hashed_df, [label], ["_draw", key], "draw_rank", slice_by
    )
    return ranked_df.filter(col("draw_rank") <= min(sizes.values(), default=0)).drop(
        "_draw"
    )


def thin_classes(
    df: DataFrame,
    label: str,
    key: str,
    classes: Sequence[int] | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Approximately balance classes by keeping each row with probability minority size / class size."""
    sizes = class_sizes(df, label, classes)
    thresholds = [HASH_RANGE * min(sizes.values()) / size for size in sizes.values()]
    threshold = map_from_arrays(lit(list(sizes)), lit(thresholds))[col(label)]
    return filter_class(df, label, *sizes).filter(
        salted_hash(key, "thin", seed) < threshold
    )


def train_test_split(
    df: DataFrame,
    weights: tuple[float, float] = (0.7, 0.3),
    seed: int = SEED,
    key: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split into disjoint train and test sets in approximately the given proportions, without stratifying.

    With a ``key``, a row's assignment depends only on its key; otherwise it also depends on partitioning.
    """
    if key is None:
        train_df, test_df = df.randomSplit([float(weight) for weight in weights], seed)
        return train_df, test_df
    is_test = is_test_row(key, weights[0] / sum(weights), seed)
    return df.filter(~is_test), df.filter(is_test)


def assign_subsets(
    df: DataFrame, key: str, n_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``subset`` (``train`` or ``test``) and the cross-validation ``fold`` of each training row."""
    split_df = df.withColumn(
        "subset", when(is_test_row(key, seed=seed), "test").otherwise("train")
    )
    return split_df.withColumn(
        "fold", when(col("subset") == "train", assign_fold(key, n_folds, seed))
    )


def _require_nonempty_classes(sizes: dict, label: str) -> dict:
    if empty_classes := [str(value) for value, size in sizes.items() if not size]:
        raise ValueError(f"No rows of class {', '.join(empty_classes)} in {label}")
    return sizes
