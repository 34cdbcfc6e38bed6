"""Tests for table I/O, output commits and the shared folder."""

import gzip
import math
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException

from patronlens.runtime.execution import cached, map_concurrently
from patronlens.runtime.session import default_settings
from patronlens.runtime.small_tables import collect_bounded
from patronlens.runtime.workspace import materialize, new_run_folder, get_shared_folder
from patronlens.schema import CUSTOMER_SCHEMA, EXPORT_LINE_SCHEMA
from patronlens.sources import commits
from patronlens.sources.commits import VersionedTable, run_once
from patronlens.sources.exports import (
    validate_lines,
    infer_field_types,
    read_file_lines,
)
from patronlens.sources.tables import read_input, read_table, write_csv
from tests.helpers import assert_tables_equal, collect_sorted_rows, collect_column


def test_csv_round_trips_special_characters_and_rejects_overwrite(table, tmp_path):
    texts = [" padded ", 'a "b", c', "ends with \\", "é", None]
    df = table(
        "id bigint, text string, x double",
        [(2**40 + i, text, math.pi * i) for i, text in enumerate(texts)],
    )
    assert_tables_equal(write_csv(df, f"{tmp_path}/out").toArrow(), df.toArrow())
    assert_tables_equal(
        read_table(df.sparkSession, f"{tmp_path}/out").toArrow(), df.toArrow()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(df, f"{tmp_path}/out")


def test_csv_parses_nan_and_infinity_variants(spark, tmp_path):
    (tmp_path / "numbers.csv").write_text("x\n1.5\nnan\nNaN\ninf\n-inf\n-Infinity\n")
    numbers = collect_column(read_table(spark, f"{tmp_path}/numbers.csv"), "x")
    assert numbers == pytest.approx(
        [1.5, math.nan, math.nan, math.inf, -math.inf, -math.inf], nan_ok=True
    )


def test_generated_row_ids_follow_file_order_across_splits(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x\n" + "".join(f"{x}\n" for x in range(900)))
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"x\n900\n901\n"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        rows_with_ids = collect_sorted_rows(read_input(spark, str(tmp_path), "row_id"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows_with_ids == [(x + 1, x) for x in range(902)]


def test_line_numbering_is_per_file_and_raises_if_splits_change(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 401))
        )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = read_file_lines(spark, str(tmp_path))
        assert collect_sorted_rows(lines_df, "line_no", "line") == [
            (line_no, str(line_no)) for line_no in range(1, 401) for _ in "ab"
        ]
    with pytest.raises(PySparkException, match="split anew"):
        collect_sorted_rows(lines_df, "line_no")


def test_validate_lines_reports_status_and_reason(table):
    # These lines are synthetic, and most are intentionally malformed.
    expected = {
        "id,store_id,year_birth,education": ("skipped", None),
        '1,"2",,"a,""b"""': ("good", None),
        "1,2,2147483647,": ("good", None),
        "1,2,3": ("bad_shape", "3 fields instead of 4"),
        '1,2,3,"open': ("bad_shape", "broken quoting"),
        '"",2,3,a': ("bad_value", "id is empty"),
        "1,two,2147483648,a": (
            "bad_value",
            "store_id is no bigint; year_birth is no int",
        ),
        "": ("skipped", None),
    }
    lines_df = table(
        EXPORT_LINE_SCHEMA,
        [("file", line_no, line) for line_no, line in enumerate(expected, start=1)],
    )
    validated_df = validate_lines(lines_df, CUSTOMER_SCHEMA[:4], "id")
    assert {
        row.line: (row.status, row.reason) for row in validated_df.collect()
    } == expected


def test_infers_narrowest_type_for_each_field(table):
    lines_df = table(
        EXPORT_LINE_SCHEMA,
        [("file", 2, "1,1,1,1,1,"), ("file", 3, f",{2**31},{2**63},0.5, 1,")],
    )
    inferred_df = infer_field_types(lines_df, width=6).orderBy("field_no")
    assert collect_column(inferred_df, "inferred_type") == [
        "int",
        "bigint",
        "double",
        "double",
        "string",
        "string",
    ]
    assert set(collect_column(inferred_df, "column_name")) == {None}


def test_commits_are_idempotent_and_earlier_versions_stay_readable(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versioned_table.read()
    for version in (0, 1, 1):
        versioned_table.append(spark.range(version, version + 1), version)
    versioned_table.replace(versioned_table.read().selectExpr("id + 10 AS id"))
    assert collect_sorted_rows(versioned_table.read(before=2)) == [(0,), (1,)]
    assert collect_sorted_rows(read_table(spark, str(tmp_path))) == [(10,), (11,)]


def test_compaction_preserves_rows_when_appends_are_replayed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "_MERGED_AT_ONCE", 3)
    monkeypatch.setattr(commits, "_VERSIONS_PER_SHELF", 4)
    versioned_table = VersionedTable(spark, str(tmp_path))
    for version in (0, 1, 2, 2, 3, 4, 5, 6, 7, 8, 8, 9):
        versioned_table.append(
            spark.range(version, version + 1, numPartitions=1), version
        )
    assert versioned_table.versions() == list(range(10))
    for before in (3, 8, 10):
        assert collect_sorted_rows(versioned_table.read(before=before)) == [
            (version,) for version in range(before)
        ]


def test_compaction_limits_directories_read_after_200_appends(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    single_row_df = spark.range(0, 1, numPartitions=1)
    for version in range(200):
        versioned_table.append(single_row_df, version)
    assert versioned_table.read().count() == 200
    assert (
        len({Path(name).parent for name in versioned_table.read().inputFiles()})
        == 200 // 16 + 200 % 16
    )


def test_upserts_replace_rows_by_key_before_and_after_compaction(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "_MAX_UPSERTS", 2)
    versioned_table = VersionedTable(spark, str(tmp_path))
    expected = {}
    for step, key in enumerate("abab"):
        versioned_table.upsert(table("key string, step int", [(key, step)]), ["key"])
        expected[key] = step
        assert collect_sorted_rows(versioned_table.read()) == sorted(expected.items())


def test_run_once_reruns_after_failure_and_skips_after_success(spark, tmp_path):
    def write_then_fail(output_dir):
        spark.range(1).write.parquet(output_dir)
        raise OSError("stopped")

    with pytest.raises(OSError):
        run_once(spark, str(tmp_path), write_then_fail)
    committed_path = run_once(spark, str(tmp_path), spark.range(2).write.parquet)
    assert run_once(spark, str(tmp_path), write_then_fail) == committed_path
    assert read_table(spark, str(tmp_path)).count() == 2


def test_runs_and_checkpoints_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_run_folder(spark, "job").startswith(f"{checkpoint_dir}/runs/job-")
    assert (
        materialize(spark.range(3)).count() == 3
        and checkpoint_dir in spark.sparkContext.getCheckpointDir()
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(yarn_session)


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 3 classes"):
        collect_bounded(spark.range(4), "classes", max_rows=3)


def test_cached_unpersists_on_last_exit_unless_persisted_by_caller(spark):
    with ExitStack() as stack:
        with cached(spark.range(77)):
            df = stack.enter_context(cached(spark.range(77)))
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory

    with cached(df.persist()):
        pass
    assert df.storageLevel.useMemory
    df.unpersist()


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [5, 1, 3]
    ) == [5, 1, 3]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
