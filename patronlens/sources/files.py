"""File system operations that PySpark does not expose, implemented with the Hadoop FileSystem API."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def iter_child_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the entry names in a folder. Yields nothing if the folder does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        children = file_system.listStatusIterator(hadoop_path)
        while children.hasNext():
            yield children.next().getPath().getName()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def require_empty_folder(spark: SparkSession, folder: str) -> None:
    """Fail fast if the output folder is not empty, rather than at a long-running job's first write."""
    if any(iter_child_names(spark, folder)):
        raise FileExistsError(f"The output folder is not empty: {folder}")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
