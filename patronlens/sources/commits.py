"""Atomic, idempotent writes based on commit markers.

Every attempt writes to a new folder and then creates a marker of the same name under ``_commits``.
Readers only see committed folders, so an interrupted write is harmless. No folder is ever renamed or
deleted, so the protocol also works on object stores. Each path must have only one writer at a time.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from patronlens.operators.rows import latest_per_key
from patronlens.runtime.small_tables import create_local_dataframe
from patronlens.sources.files import iter_child_names, create_marker

_COMMITS_FOLDER = "_commits"
_VERSION_COLUMN = "_version"
# Fully rewrite a table after this many upserts to bound read amplification.
_MAX_UPSERTS = 50
# Number of appended folders at one level that are compacted into one folder at the next. After n appends,
# a read opens at most 15 log16(n) folders, and no row has been rewritten more than log16(n) times.
_MERGED_AT_ONCE = 16
# Markers are bucketed into subfolders of this many versions so that a read lists only the buckets it needs.
_VERSIONS_PER_SHELF = 256


class _Commit(NamedTuple):
    """A committed folder holding the changes from versions ``since`` to ``version``, compacted ``level`` times."""

    version: int
    since: int
    level: int
    folder: str


def run_once(spark: SparkSession, path: str, write: Callable[[str], object]) -> str:
    """Call ``write`` with a new folder under ``path`` unless a commit already exists; return the committed folder."""
    return get_current_folder(spark, path) or _write_commit(spark, path, write, 0)


def publish(
    spark: SparkSession,
    path: str,
    write: Callable[[str], object],
    overwrite: bool = False,
) -> str:
    """Call ``write`` with a new folder under ``path``, commit it as the current version and return the folder.

    Raises ``FileExistsError`` if a commit already exists, unless ``overwrite`` is set.
    """
    version = VersionedTable(spark, path).next_version()
    if version and not overwrite:
        raise FileExistsError(
            f"There already is an output at {path}; ask to overwrite it"
        )
    return _write_commit(spark, path, write, version)


def get_current_folder(spark: SparkSession, path: str) -> str | None:
    """Return the folder of the latest commit under ``path``, or ``None`` if there are no commits."""
    return next((commit.folder for commit in _iter_active_commits(spark, path)), None)


def load_or_compute(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the table at ``path``, computing and saving it on the first run only, so a model survives restarts."""
    return spark.read.parquet(
        run_once(spark, path, lambda folder: compute().write.parquet(folder))
    )


class VersionedTable:
    """A Parquet table updated through versioned commits, such as streaming micro-batches.

    Only one commit per version takes effect, so replaying a batch is idempotent.
    Versions must be non-negative and increasing. A commit defaults to the next version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def versions(self) -> list[int]:
        """Return all committed versions in ascending order."""
        buckets = _list_commit_buckets(self._spark, self._path)
        return sorted(
            {
                commit.version
                for bucket in buckets
                for commit in _list_commits_in_bucket(self._spark, self._path, bucket)
            }
        )

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if the table has no commits."""
        return next(
            (
                commit.version + 1
                for commit in _iter_active_commits(self._spark, self._path)
            ),
            0,
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table's current contents."""
        _write_commit(
            self._spark, self._path, df.write.parquet, self._numbered(version)
        )

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append rows, periodically compacting them with recent small commits to limit the number of folders."""
        version = since = self._numbered(version)
        prior_commits, level = (
            list(_iter_active_commits(self._spark, self._path, before=version)),
            0,
        )
        while (
            len(
                to_compact := [
                    commit for commit in prior_commits if commit.level == level
                ]
            )
            >= _MERGED_AT_ONCE - 1
        ):
            df = df.unionByName(
                self._spark.read.parquet(*(commit.folder for commit in to_compact))
            )
            since, level = to_compact[-1].since, level + 1
        _write_commit(self._spark, self._path, df.write.parquet, version, since, level)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], version: int | None = None
    ) -> None:
        """Upsert rows by ``keys``. Usually only the new rows are written, and they are merged on read."""
        version = self._numbered(version)
        changes = _with_version_metadata(df, keys, version)
        if len(self._folders(before=version)) < _MAX_UPSERTS:
            _write_commit(
                self._spark, self._path, changes.write.parquet, version, since=version
            )
        else:
            existing = _with_version_metadata(
                self.read(before=version), keys, version - 1
            )
            merged = latest_per_key(
                changes.unionByName(existing), keys, [_VERSION_COLUMN]
            )
            self.replace(
                _with_version_metadata(merged.drop(_VERSION_COLUMN), keys, version),
                version,
            )

    def read(
        self, if_empty: StructType | str | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding version ``before``.

        If there are no commits, returns an empty DataFrame with the ``if_empty`` schema, or raises
        ``FileNotFoundError`` if no schema is given.
        """
        folders = self._folders(before)
        if not folders:
            if if_empty is None:
                raise FileNotFoundError(f"Nothing has been committed to {self._path}")
            return create_local_dataframe(self._spark, [], if_empty)
        df = self._spark.read.parquet(*folders)
        if _VERSION_COLUMN in df.columns and len(folders) > 1:
            df = latest_per_key(
                df, df.schema[_VERSION_COLUMN].metadata["keys"], [_VERSION_COLUMN]
            )
        return df.drop(_VERSION_COLUMN)

    def _folders(self, before: int | None) -> list[str]:
        return [
            commit.folder
            for commit in _iter_active_commits(self._spark, self._path, before)
        ]

    def _numbered(self, version: int | None) -> int:
        return self.next_version() if version is None else version


def _with_version_metadata(
    df: DataFrame, keys: Sequence[str], version: int
) -> DataFrame:
    """Add a version column whose metadata holds the keys used to merge on read."""
    return df.select(
        "*",
        lit(version)
        .cast("bigint")
        .alias(_VERSION_COLUMN, metadata={"keys": list(keys)}),
    )


def _write_commit(
    spark: SparkSession,
    path: str,
    write: Callable[[str], object],
    version: int,
    since: int = 0,
    level: int = 0,
) -> str:
    if version < 0:
        raise ValueError(f"A version cannot be negative: {version}")
    name = f"{version:010d}-{since}-{level}-{uuid.uuid4().hex[:12]}"
    write(f"{path}/{name}")
    create_marker(
        spark,
        f"{path}/{_COMMITS_FOLDER}/{version - version % _VERSIONS_PER_SHELF}/{name}",
    )
    return f"{path}/{name}"


def _iter_active_commits(
    spark: SparkSession, path: str, before: int | None = None
) -> Iterator[_Commit]:
    """Yield the commits in the snapshot preceding version ``before``, newest first, skipping superseded ones."""
    upper_bound = math.inf if before is None else before
    for bucket in _list_commit_buckets(spark, path):
        for commit in (
            _list_commits_in_bucket(spark, path, bucket) if bucket < upper_bound else ()
        ):
            if commit.version < upper_bound:
                upper_bound = commit.since
                yield commit


def _list_commit_buckets(spark: SparkSession, path: str) -> list[int]:
    """Return the starting version of each marker bucket, newest first."""
    return sorted(
        map(int, _list_visible_names(spark, f"{path}/{_COMMITS_FOLDER}")), reverse=True
    )


def _list_commits_in_bucket(
    spark: SparkSession, path: str, shelf: int
) -> list[_Commit]:
    names = _list_visible_names(spark, f"{path}/{_COMMITS_FOLDER}/{shelf}")
    return sorted(
        (_Commit(*map(int, name.split("-")[:3]), f"{path}/{name}") for name in names),
        reverse=True,
    )


def _list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    return [
        name for name in iter_child_names(spark, folder) if not name.startswith(".")
    ]
