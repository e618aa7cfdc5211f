"""Listing, small-file I/O and cleanup helpers built on the session's Hadoop file systems."""

from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wattlake.sources.task_files import TaskFiles


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so it resolves identically on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the `_SUCCESS` marker written by `write_with_marker`."""
    return exists(spark, f"{folder}/_SUCCESS")


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small metadata file, overwriting any existing one."""
    fs, hadoop_path = _locate(spark, path)
    if fs.getUri().getScheme() == "file":
        # Hadoop would spawn two processes for every local file, just to set its permissions.
        TaskFiles().put(pa.BufferReader(text.encode()), qualify_path(spark, path))
        return
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file unless the target already exists, for example after an interrupted move."""
    (fs, source_path), (_, target_path) = _locate(spark, source), _locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if not (fs.exists(target_path) or fs.rename(source_path, target_path)):
        raise OSError(f"Could not move {source} to {target}.")


def write_with_marker(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> None:
    """Overwrite the entire folder with Parquet files, followed by a `_SUCCESS` marker."""
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    static_writer = writer.option("partitionOverwriteMode", "static")
    static_writer.parquet(folder, mode="overwrite", partitionBy=partition_by)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(child.getPath().getName() for child in fs.listStatus(hadoop_path))


def make_session_folder(spark: SparkSession, folder: str) -> Callable[[], None]:
    """Create a folder that is deleted on application exit. Return a callback to delete it early."""
    fs, hadoop_path = _make_new_folder(spark, folder)
    fs.deleteOnExit(hadoop_path)

    def delete_folder() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return delete_folder


@contextmanager
def new_folder(spark: SparkSession, folder: str) -> Iterator[None]:
    """Create a new folder and delete it if the block raises an exception."""
    fs, hadoop_path = _make_new_folder(spark, folder)
    try:
        yield
    except Exception:
        fs.delete(hadoop_path, True)
        raise


@contextmanager
def draft(rows: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Write rows to a folder, yield the persisted DataFrame, and delete the folder on success.

    On failure the draft is kept for inspection until the next attempt overwrites it.
    """
    spark = rows.sparkSession
    write_with_marker(rows, folder)
    yield spark.read.schema(rows.schema).parquet(folder)
    fs, hadoop_path = _locate(spark, folder)
    fs.delete(hadoop_path, True)


def _make_new_folder(spark: SparkSession, folder: str):
    fs, hadoop_path = _locate(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
