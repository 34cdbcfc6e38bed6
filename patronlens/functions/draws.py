"""Deterministic sampling based on a hash of each row's key.

Unlike ``rand`` and ``randomSplit``, results are stable across repartitioning, task retries and the
addition or removal of other rows. Different salts give independent samples.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, conv, lit, md5, substring

HASH_RANGE = 2**32
SEED = 1234
TRAIN_FRACTION = 0.7
NUM_FOLDS = 5


def salted_hash(key: str, salt: str, seed: int = SEED) -> Column:
    """Return a uniform integer in ``[0, HASH_RANGE)``: the first 8 hex digits of the MD5 of ``salt:seed:key``."""
    digest = md5(concat(lit(f"{salt}:{seed}:"), col(key).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def is_test_row(
    key: str, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Return whether the row belongs to the test set."""
    return salted_hash(key, "split", seed) >= train_fraction * HASH_RANGE


def assign_fold(key: str, n_folds: int = NUM_FOLDS, seed: int = SEED) -> Column:
    """Return the row's zero-based cross-validation fold."""
    return (salted_hash(key, "fold", seed) % n_folds).cast("int")
