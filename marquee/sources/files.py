"""Small file operations of the driver, on whatever file system a path belongs to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def file_status(spark: SparkSession, path: str):
    """The Hadoop file status of ``path``, or None if nothing is there."""
    fs, hpath = _located(spark, path)
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in ``folder``, in order; none if it doesn't exist."""
    fs, hpath = _located(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, with the folders above it."""
    fs, hpath = _located(spark, path)
    fs.create(hpath, False).close()
