"""Folder operations on any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrameWriter, SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and its parents unless they exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def create_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = create_folder(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def children(spark: SparkSession, path: str) -> list[str]:
    """List a folder's entries, except those hidden from Spark. Return ``[]`` if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename atomically, so that readers of ``target`` never see partial output."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def publish(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    should_commit: Callable[[], bool] = lambda: True,
) -> bool:
    """Write the folder ``path`` atomically and at most once. Return whether the write ran.

    Rows are written to a hidden staging folder that is renamed on completion. If ``path`` exists,
    they were already published and nothing is computed, making micro-batch retries idempotent.
    ``should_commit`` is called after the write; if it returns False, the staging folder is deleted.
    """
    if exists(spark, path):
        return False
    staging_path = f"{path.rpartition('/')[0]}/_staging-{uuid.uuid4().hex}"
    writer.save(staging_path)
    if should_commit():
        move(spark, staging_path, path)
    else:
        fs, hadoop_path = _get_filesystem_and_path(spark, staging_path)
        fs.delete(hadoop_path, True)
    return True


class Publisher:
    """Publishes subfolders of ``folder`` and can delete only those this instance wrote."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._written: set[str] = set()

    def publish(self, writer: DataFrameWriter, name: str) -> bool:
        """Call :func:`publish` and track the subfolder if this call wrote it."""
        written = publish(self._spark, writer, f"{self._folder}/{name}")
        if written:
            self._written.add(name)
        return written

    def withdraw_before(self, name: str) -> None:
        """Delete the subfolders written by this instance whose names sort before ``name``."""
        for subfolder in [subfolder for subfolder in self._written if subfolder < name]:
            fs, hadoop_path = _get_filesystem_and_path(
                self._spark, f"{self._folder}/{subfolder}"
            )
            fs.delete(hadoop_path, True)
            self._written.remove(subfolder)
