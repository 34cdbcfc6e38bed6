"""The shared folder that holds checkpoints and the outputs of ad hoc runs."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="patronlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path in the shared folder for a run with no explicit output path."""
    return f"{get_shared_folder(spark)}/runs/{job_name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that its rows and partitioning survive executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
