"""Folders on whatever file system the session reaches, local or remote."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def finished_folders(spark: SparkSession, parent: str) -> list[str]:
    """Names of the folders in ``parent`` that a Spark job finished writing; none if ``parent`` isn't there."""
    files, path = _open(spark, parent)
    if not files.exists(path):
        return []
    names = [entry.getPath().getName() for entry in files.listStatus(path) if entry.isDirectory()]
    return [name for name in names if files.exists(_open(spark, f"{parent}/{name}/_SUCCESS")[1])]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself wrote earlier in the same run."""
    files, hadoop_path = _open(spark, path)
    files.delete(hadoop_path, True)
