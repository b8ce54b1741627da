"""Readers for the input tables of a folder.

A data folder holds one Parquet table per input, named ``<table>.parquet``
(a file or a directory of part files). Every table is read with its declared
schema from :mod:`marquee.sources.schemas`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.files import file_status
from marquee.sources.schemas import INPUT_SCHEMAS

#: Files that one micro-batch of a stream takes at most; the others follow in later batches.
MAX_FILES_PER_TRIGGER = 1000


class MissingInputError(FileNotFoundError):
    """Raised when a required input table is absent."""


def table_path(data_dir: str, name: str) -> str:
    """Path of input table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` of ``data_dir`` with its declared schema."""
    path = table_path(data_dir, name)
    if file_status(spark, path) is None:
        raise MissingInputError(f"input table {name!r} not found at {path}")
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)


def stream_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A path for ``readStream`` that matches exactly the table's file(s).

    The file stream source needs a directory or a glob, so a single-file table
    is addressed through a one-character class that matches only its own name.
    """
    path = table_path(data_dir, name)
    status = file_status(spark, path)
    if status is None:
        raise MissingInputError(f"input table {name!r} not found at {path}")
    if status.isDirectory():
        return path
    head, tail = path.rsplit("/", 1)
    return f"{head}/[{tail[0]}]{tail[1:]}"


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Open input table ``name`` as a stream of new files, with its declared schema.

    A backlog is worked off in batches of ``max_files_per_trigger`` files.
    """
    return (spark.readStream.schema(INPUT_SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(stream_path(spark, data_dir, name)))
