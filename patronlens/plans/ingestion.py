"""Customer data ingestion: load CSV exports and merge the update feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronlens.operators.merging import merge_updates
from patronlens.plans.inputs import run_on_tables
from patronlens.runtime.execution import cached
from patronlens.runtime.workspace import materialize
from patronlens.schema import CUSTOMER_SCHEMA, UPDATE_ORDER
from patronlens.sources import exports
from patronlens.sources.commits import VersionedTable
from patronlens.sources.tables import is_csv, read_table, table_path

_MANIFEST_SCHEMA = (
    "file_name string, n_bytes bigint, modified_at timestamp, digest bigint"
)


def load_exports(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Load customer CSV exports into a typed table and quarantine invalid lines.

    The input is a directory of CSV files with headers, or a table of their lines. Writes ``customers``
    and ``quarantine``. The load is idempotent: previously loaded data is skipped, so the job can be rerun
    after a failure or when new data arrives.

    Files are identified by full path and are not reread while their size and modification time match the
    ``manifest``. If a known file's content has changed, the run fails before loading anything, so
    deliver corrected exports under a new name.
    """
    if is_csv(spark, input_path):
        _load_new_files(spark, input_path, output_path)
    else:
        with cached(
            exports.validate_lines(
                exports.read_export_lines(spark, input_path), CUSTOMER_SCHEMA, "id"
            )
        ) as validated_df:
            _append_lines(validated_df, output_path, may_be_known=True)
    return read_table(spark, f"{output_path}/customers")


def apply_updates(
    spark: SparkSession, input_path: str, updates_path: str, output_path: str
) -> DataFrame:
    """Upsert new and changed records into the customer table, keeping the latest update per customer.

    The first run starts from ``input_path`` and later runs from ``customers`` under ``output_path``.
    Each run commits a new table version, so the previous version stays readable if the run fails.
    Updates with a null ``id`` are written to ``quarantine``.
    """
    updates_df = read_table(spark, updates_path)
    missing_id_df = updates_df.filter(col("id").isNull()).distinct()
    VersionedTable(spark, f"{output_path}/quarantine").upsert(
        missing_id_df, ["update_id"]
    )

    customers_table = VersionedTable(spark, f"{output_path}/customers")
    current_df = (
        customers_table.read()
        if customers_table.next_version()
        else read_table(spark, input_path)
    )
    valid_updates_df = updates_df.filter(col("id").isNotNull()).drop("received_at")
    customers_table.replace(
        merge_updates(current_df, valid_updates_df, "id", UPDATE_ORDER)
    )
    return customers_table.read()


def ingest_customer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed record for each valid export line, with its source file and line number."""
    return run_on_tables(load_exports, spark, data_dir, "export_lines")


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the name and type of each export field, with the value counts that determine the type."""
    lines_df = exports.read_export_lines(spark, table_path(data_dir, "export_lines"))
    return exports.infer_field_types(lines_df, len(CUSTOMER_SCHEMA))


def merge_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current record with its source ``update_id``, if any."""
    merged_df = run_on_tables(
        apply_updates, spark, data_dir, "campaign_customers", "customer_updates"
    )
    return merged_df.select(*CUSTOMER_SCHEMA.names, "update_id")


def _load_new_files(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Load new files, recording their digests in the manifest before the load and their size and mtime after."""
    manifest = VersionedTable(spark, f"{output_path}/manifest")
    manifest_df = manifest.read(if_empty=_MANIFEST_SCHEMA)
    files_df = exports.list_files(spark, input_path)
    pending_df = materialize(files_df.join(manifest_df, files_df.columns, "left_anti"))
    if not (
        file_names := [
            row.file_name for row in pending_df.select("file_name").collect()
        ]
    ):
        return
    with cached(
        exports.validate_lines(
            exports.read_file_lines(spark, input_path, file_names),
            CUSTOMER_SCHEMA,
            "id",
        )
    ) as validated_df:
        entries_df = materialize(
            pending_df.join(exports.file_digests(validated_df), "file_name")
        )
        known_files_df = entries_df.join(
            manifest_df.select("file_name", col("digest").alias("earlier")), "file_name"
        )
        if changed_file := known_files_df.filter(
            col("digest") != col("earlier")
        ).first():
            raise ValueError(
                f"{changed_file.file_name} was loaded before with other text; deliver it under a new name"
            )
        in_progress_df = entries_df.select("file_name", "digest").unionByName(
            entries_df.limit(0), allowMissingColumns=True
        )
        manifest.upsert(in_progress_df, ["file_name"])
        _append_lines(
            validated_df, output_path, may_be_known=not known_files_df.isEmpty()
        )
        manifest.upsert(entries_df, ["file_name"])


def _append_lines(
    validated_df: DataFrame, output_path: str, may_be_known: bool
) -> None:
    """Append validated lines to their tables, deduplicating against existing keys only if ``may_be_known``."""
    tables = {
        "quarantine": exports.get_quarantined_lines(validated_df),
        "customers": exports.parse_valid_records(validated_df, CUSTOMER_SCHEMA),
    }
    for name, df in tables.items():
        table = VersionedTable(validated_df.sparkSession, f"{output_path}/{name}")
        needs_dedup = may_be_known and table.next_version() > 0
        table.append(
            df.join(table.read(), exports.LINE_KEY, "left_anti") if needs_dedup else df
        )
