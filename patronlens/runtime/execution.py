"""Caching, partition sizing and concurrent actions for jobs that make many passes over their input."""

import math
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 10

FIT_PARTITIONS_SETTING = "spark.patronlens.fitPartitions"
DEFAULT_FIT_PARTITIONS = 8
# MLlib stores each partition as a single block of objects, at a few hundred bytes per row.
ROWS_PER_FIT_PARTITION = 250_000

# Number of active ``cached`` contexts per query plan. Spark shares one cache entry among equivalent plans.
_cache_ref_counts: Counter[int] = Counter()
_cache_lock = threading.Lock()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` in memory and on disk within the context. Lost partitions are recomputed from lineage.

    The cache is reference-counted per query plan and released when the last context exits.
    A DataFrame that the caller already cached stays cached.
    """
    plan_hash = df.semanticHash()
    with _cache_lock:
        is_managed = (
            plan_hash in _cache_ref_counts or df.storageLevel == StorageLevel.NONE
        )
        if is_managed:
            if plan_hash not in _cache_ref_counts:
                df.persist()
            _cache_ref_counts[plan_hash] += 1
    try:
        yield df
    finally:
        if is_managed:
            with _cache_lock:
                _cache_ref_counts[plan_hash] -= 1
                if not _cache_ref_counts[plan_hash]:
                    del _cache_ref_counts[plan_hash]
                    df.unpersist()


def cached_for_iteration(df: DataFrame, key: str) -> AbstractContextManager[DataFrame]:
    """Like ``cached``, but apply ``repartition_by_key`` first."""
    return cached(repartition_by_key(df, key))


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` by its unique ``key`` and sort each partition by that key.

    MLlib draws bootstrap samples, split candidates and initial centers per partition. This layout avoids
    skew when many rows have the same values, and is independent of the file layout and core count. Seeded
    fits are therefore reproducible, even if a lost partition is recomputed. Triggers a count for
    ``get_num_fit_partitions``.
    """
    return df.repartition(
        get_num_fit_partitions(df.sparkSession, df.count()), key
    ).sortWithinPartitions(key)


def get_num_fit_partitions(spark: SparkSession, n_rows: int = 0) -> int:
    """Return the smallest multiple of the base partition count that averages at most ``ROWS_PER_FIT_PARTITION`` rows.

    The base is ``spark.patronlens.fitPartitions``, falling back to ``spark.sql.shuffle.partitions`` if set, then 8.
    """
    configured = spark.conf.get(FIT_PARTITIONS_SETTING, None) or spark.conf.get(
        "spark.sql.shuffle.partitions", None
    )
    base_partitions = int(configured or DEFAULT_FIT_PARTITIONS)
    return base_partitions * max(
        math.ceil(n_rows / (base_partitions * ROWS_PER_FIT_PARTITION)), 1
    )


def get_fit_parallelism(df: DataFrame) -> int:
    """Return the number of concurrent fits on ``df``: just enough to use all cores, as each caches its own copy."""
    return _compute_parallelism(df.sparkSession, df.rdd.getNumPartitions())


def get_tuning_parallelism(df: DataFrame) -> int:
    """Like ``get_fit_parallelism``, for jobs that each repartition ``df`` for fitting. Triggers a count."""
    return _compute_parallelism(
        df.sparkSession, get_num_fit_partitions(df.sparkSession, df.count())
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run an independent Spark action per item in the caller's job group and return the results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def _compute_parallelism(spark: SparkSession, tasks_each: int) -> int:
    return min(
        math.ceil(3 * spark.sparkContext.defaultParallelism / max(tasks_each, 1)),
        MAX_CONCURRENT_ACTIONS,
    )
