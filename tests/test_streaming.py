"""Tests that streaming jobs produce the same results regardless of micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from patronlens.operators.centers import Centers
from patronlens.plans.bayes_models_sql import BAYES_SUMS_AND_PARAMETERS
from patronlens.plans.ingestion_sql import TYPED_EXPORT_RECORDS
from patronlens.schema import CUSTOMER_UPDATE_SCHEMA, MEASURES
from patronlens.sources.commits import VersionedTable
from patronlens.sources.tables import read_table
from patronlens.streaming import income, ingestion, monitoring, results_sql, segments
from patronlens.streaming.feeds import Pace, deduplicate_within_batches
from tests import brute_force
from tests.helpers import assert_tables_equal, collect_sorted_rows, run_sql

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


def remove_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    last_batch_id = max(
        int(path.name) for path in output_dir.glob("checkpoint/commits/[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (output_dir / "checkpoint" / "commits" / name).unlink(missing_ok=True)


def run_with_crash(spark, job, source_path, feed, *side_inputs):
    """Stream a table's rows in reverse order as three files, simulating a crash after the first.

    Side inputs are unavailable when the job restarts.
    """
    source_table = pq.read_table(source_path)
    output_dir = feed.parent / "out"
    first_split, *remaining_splits = np.array_split(
        np.arange(len(source_table))[::-1], 3
    )
    pq.write_table(source_table.take(first_split), feed / "first.parquet")
    job(spark, str(feed), *side_inputs, str(output_dir), pace=ONE_FILE_PER_BATCH)
    remove_last_commit(output_dir)
    for i, split in enumerate(remaining_splits):
        pq.write_table(source_table.take(split), feed / f"later-{i}.parquet")
    return job(
        spark,
        str(feed),
        *(f"{path}.gone" for path in side_inputs),
        str(output_dir),
        pace=ONE_FILE_PER_BATCH,
    )


def write_update_file(feed: Path, *updates: tuple[int, int, int]) -> None:
    """Write a Parquet file to the feed from (update ID, day in January, value for all measures) tuples."""
    rows = [
        {"update_id": update_id, "id": 1, **dict.fromkeys(MEASURES, value)}
        | dict.fromkeys(["updated_at", "received_at"], datetime(2024, 1, day))
        for update_id, day, value in updates
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(CUSTOMER_UPDATE_SCHEMA)),
        feed / "_unfinished",
    )
    (feed / "_unfinished").rename(feed / f"{len(list(feed.iterdir()))}.parquet")


@pytest.mark.parametrize(
    ("job", "tables", "statement"),
    [
        (
            income.score_income_feed,
            ["customer_updates", "classification_rows"],
            results_sql.UPDATE_INCOME_SCORES,
        ),
        (
            monitoring.monitor_models,
            ["prediction_log"],
            results_sql.DAILY_MODEL_METRICS,
        ),
        (
            monitoring.monitor_drift,
            ["customer_updates", "campaign_customers"],
            results_sql.DAILY_PROFILE,
        ),
        (
            monitoring.alert_on_outliers,
            ["customer_updates", "campaign_customers"],
            results_sql.OUTLIER_ALERTS,
        ),
        (
            segments.track_membership,
            ["customer_updates", "personas"],
            results_sql.SEGMENT_MEMBERSHIP,
        ),
    ],
    ids=["scores", "metrics", "drift", "alerts", "membership"],
)
def test_results_are_unaffected_by_row_order_batching_and_crash_recovery(
    spark, odd_dir, feed, job, tables, statement
):
    source_path, *side_inputs = (f"{odd_dir}/{name}.parquet" for name in tables)
    assert_tables_equal(
        run_with_crash(spark, job, source_path, feed, *side_inputs).toArrow(),
        run_sql(statement, odd_dir),
    )


def test_streamed_exports_are_loaded_and_quarantined_exactly_once(
    spark, odd_dir, feed, tmp_path
):
    counts_df = run_with_crash(
        spark, ingestion.load_export_feed, f"{odd_dir}/export_lines.parquet", feed
    )
    customers_df, quarantine_df = (
        read_table(spark, f"{tmp_path}/out/{name}")
        for name in ("customers", "quarantine")
    )
    assert_tables_equal(
        counts_df.toArrow(), run_sql(results_sql.EXPORT_LINE_COUNTS, odd_dir)
    )
    assert_tables_equal(customers_df.toArrow(), run_sql(TYPED_EXPORT_RECORDS, odd_dir))
    assert (
        quarantine_df.count()
        == counts_df.selectExpr("sum(n_bad_shape + n_bad_value)").first()[0]
    )


def test_model_is_published_after_every_batch(spark, odd_dir, feed, tmp_path):
    model_df = run_with_crash(
        spark, income.train_on_feed, f"{odd_dir}/classification_rows.parquet", feed
    )
    assert_tables_equal(model_df.toArrow(), run_sql(BAYES_SUMS_AND_PARAMETERS, odd_dir))
    assert VersionedTable(spark, f"{tmp_path}/out/model").versions() == [0, 1, 2]


def test_centers_are_updated_with_time_decay(spark, odd_dir, feed, tmp_path):
    personas_path = f"{odd_dir}/personas.parquet"

    def run_and_get_center_and_weight():
        centers_df = segments.track_centers(
            spark, str(feed), personas_path, f"{tmp_path}/out", half_life_days=2
        )
        return tuple(
            centers_df.where("persona_id = 12 AND measure = 'spend_meat'")
            .select("center", "weight")
            .first()
        )

    assert run_and_get_center_and_weight() == (260, 10)
    write_update_file(feed, (1, 3, 370), (1, 3, 370))
    assert run_and_get_center_and_weight() == pytest.approx((270, 11))
    remove_last_commit(tmp_path / "out")
    write_update_file(feed, (2, 5, 400), (3, 1, 1000), (4, 5, None))
    assert run_and_get_center_and_weight() == pytest.approx(
        ((270 * 5.5 + 400 + 1000 / 4) / 6.75, 6.75)
    )


def test_center_updates_converge_or_warn_at_iteration_limit(table, monkeypatch):
    points = np.arange(200.0)[:, None]
    initial_centers = np.array([[0.0], [1.0]])
    batch_df = table(
        "x double, day date", [(x, datetime(2024, 1, 1).date()) for x in points.ravel()]
    )
    state = segments.FadingCenters(
        Centers(["x"], dict(enumerate(initial_centers))), {0: 0.0, 1: 0.0}
    )
    converged_centers = brute_force.lloyd_kmeans(
        points, initial_centers, iterations=50
    )[0]
    assert not np.allclose(
        brute_force.lloyd_kmeans(points, initial_centers, iterations=5)[0],
        converged_centers,
    )
    assert np.allclose(
        list(state.absorb(batch_df, half_life_days=1).centers.points.values()),
        converged_centers,
    )
    monkeypatch.setattr(segments, "MAX_PASSES_PER_BATCH", 2)
    with pytest.warns(RuntimeWarning, match="did not settle"):
        state.absorb(batch_df, half_life_days=1)


def test_late_rows_are_counted_and_duplicates_are_dropped(
    spark, odd_dir, feed, tmp_path
):
    def run_membership_job():
        return collect_sorted_rows(
            segments.track_membership(
                spark, str(feed), f"{odd_dir}/personas.parquet", f"{tmp_path}/out"
            )
        )

    write_update_file(feed, (1, 2, 120), (2, 31, 120))
    assert run_membership_job() == [(1, 2, -3, 2)]
    write_update_file(feed, (1, 2, 120), (2, 31, 120), (3, 1, 300))
    assert run_membership_job() == [(1, 2, -3, 3)]


def test_deduplication_state_uses_one_row_per_file_block(spark, feed, tmp_path):
    for name, line_numbers in {
        "odd": range(-3, 70_000, 2),
        "thirds": range(-3, 70_000, 3),
    }.items():
        lines = {
            "file_name": ["a.csv"] * len(line_numbers),
            "line_no": list(line_numbers),
            "line": [""] * len(line_numbers),
        }
        pq.write_table(pa.table(lines), feed / f"{name}.parquet")
    counts_df = ingestion.load_export_feed(
        spark, str(feed), f"{tmp_path}/out", ONE_FILE_PER_BATCH
    )
    assert counts_df.first().n_lines == len(
        {*range(-3, 70_000, 2), *range(-3, 70_000, 3)}
    )
    assert read_table(spark, f"{tmp_path}/out/seen").count() == 4
    assert not (tmp_path / "out/checkpoint/state").exists()


def test_interval_trigger_processes_new_files_until_stopped(
    spark, odd_dir, feed, tmp_path
):
    paths = (str(feed), f"{odd_dir}/personas.parquet", f"{tmp_path}/out")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            segments.track_membership, spark, *paths, Pace(interval="100 milliseconds")
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                for update_id in (1, 2):
                    write_update_file(feed, (update_id, 1, 120))
                    query.processAllAvailable()
            finally:
                query.stop()
    assert collect_sorted_rows(future.result()) == [(1, 2, -3, 2)]
    assert "RocksDB" in (tmp_path / "out/checkpoint/offsets/0").read_text()


def test_hot_key_is_deduplicated_locally_before_shuffle(spark):
    df = spark.range(0, 9000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    deduplicated_df = deduplicate_within_batches(df, ["key"])
    assert (deduplicated_df.where("key = 0").count(), deduplicated_df.count()) == (
        3,
        6003,
    )


def test_empty_feed_returns_empty_tables_and_preserves_session_config(
    spark, odd_dir, feed, tmp_path
):
    original_conf = spark.conf.getAll
    training_path = f"{odd_dir}/classification_rows.parquet"
    assert monitoring.monitor_models(spark, str(feed), f"{tmp_path}/metrics").isEmpty()
    assert ingestion.load_export_feed(spark, str(feed), f"{tmp_path}/exports").isEmpty()
    assert income.score_income_feed(
        spark, str(feed), training_path, f"{tmp_path}/scores"
    ).isEmpty()
    assert spark.conf.getAll == original_conf
