"""Utilities for the cluster's shared file system and for materializing intermediate results.

Intermediate results are written as Parquet under `spark.checkpoint.dir`, so they survive
executor loss and give downstream query plans accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from lotledger.session import configured, is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# By default Parquet checks buffer sizes at most once per 100 rows, which is too rare when rows hold whole files.
PARQUET_SIZE_CHECK_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
# Upstream shuffle files are no longer needed once a result is materialized.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """List the names in a directory, excluding marker and checksum files. Return [] if it does not exist."""
    return list(_list_file_statuses(spark, path))


def get_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Map each name from `list_dir` to its size in bytes. The directory should contain only files."""
    return {
        name: status.getLen()
        for name, status in _list_file_statuses(spark, path).items()
    }


def _list_file_statuses(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    status_by_name = {status.getPath().getName(): status for status in statuses}
    return {
        name: status_by_name[name]
        for name in sorted(status_by_name)
        if not name.startswith(("_", "."))
    }


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory without overwriting `target`. Retrying a completed move is a no-op."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    source_path = _resolve_hadoop_path(spark, source)[1]
    fs.mkdirs(target_path.getParent())
    if (
        fs.exists(target_path) or not fs.rename(source_path, target_path)
    ) and fs.exists(source_path):
        raise OSError(f"Cannot move {source} to {target}")


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return f"file:{tempfile.gettempdir()}"


def create_temp_dir(spark: SparkSession, parent: str | None = None) -> str:
    """Create a directory in `parent` (default: the shared directory) that is deleted on application exit."""
    path = (
        f"{(parent or shared_folder(spark)).rstrip('/')}/lotledger-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a new directory in `parent` (default: the shared directory) and delete it when the context exits."""
    path = create_temp_dir(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def get_bounded_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that keeps Parquet page and row group sizes bounded, even when rows hold whole files."""
    return (
        rows.write.options(**PARQUET_SIZE_CHECK_OPTIONS)
        if "binary" in dict(rows.dtypes).values()
        else rows.write
    )


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back to truncate its lineage.

    The files are stored in `folder`, or by default in a temporary directory deleted on application exit.
    """
    spark = rows.sparkSession
    path = f"{folder or create_temp_dir(spark)}/{uuid.uuid4().hex}"
    with configured(spark, SHUFFLE_CLEANUP_CONF):
        get_bounded_writer(rows).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def successive_results(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` function that deletes each result once the next is written or the context exits."""
    with ExitStack() as exit_stack:

        def materialize_step(rows: DataFrame) -> DataFrame:
            with exit_stack.pop_all():
                return materialize(
                    rows, exit_stack.enter_context(scratch_folder(spark))
                )

        yield materialize_step
