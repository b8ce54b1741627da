"""Shared storage locations for the tables a job writes.

Jobs keep their stored tables (clean ratings, id index, saved models, stream
sinks and checkpoints) under the shared folder the cluster names in
``spark.checkpoint.dir``. Nothing is written to a machine-local folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources import registry
from marquee.sources.files import file_status


# Version of the stored-table layout; stores written under another layout are left alone.
STORAGE_LAYOUT = "layout8"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``; the session's SparkContext is pointed at
    it too, so ``DataFrame.checkpoint`` and MLlib checkpoints land there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for one job's stored tables, keyed by the job and its input paths."""
    key = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/marquee/{STORAGE_LAYOUT}/{job}/{key}"


def input_files(spark: SparkSession, path: str) -> DataFrame:
    """Name, size and modification time of every file of a table, listed without opening any."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select("path", "length", "modificationTime"))


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A key for results stored from the files at ``path``; it changes when any of them does."""
    status = file_status(spark, path)
    if status is None:
        return "missing"
    if status.isFile():
        return f"{status.getLen()}-{status.getModificationTime()}"
    row = input_files(spark, path).agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h")).first()
    return f"{row.n}-{row.h}"


def stream_folder(spark: SparkSession, job: str, path: str, *lookups: str) -> str:
    """The folder for the state of a streaming job over the table at ``path``, answered from the tables at ``lookups``.

    Files that were added continue the state. If a file behind the state has
    changed or gone, the table was replaced, and the job starts afresh in a new
    folder. So it does whenever one of the ``lookups`` has changed.
    """
    base = job_folder(spark, job, path, *(f"{p} {input_fingerprint(spark, p)}" for p in lookups))
    files = input_files(spark, path)
    location = registry.latest(spark, base)
    if location is not None:
        known = spark.read.schema(files.schema).parquet(f"{location}/_inputs")
        if known.join(files, files.columns, "left_anti").isEmpty():
            added = materialize(files.join(known, files.columns, "left_anti"))
            if not added.isEmpty():
                added.write.mode("append").parquet(f"{location}/_inputs")
            return location
    location = registry.new_location(base)
    files.write.parquet(f"{location}/_inputs")
    registry.register(spark, base, location)
    return location


def fresh_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A new, never-used folder for one run of ``job``.

    Runs never overwrite or delete each other's files; readers pick the run
    they want (usually the latest).
    """
    import time
    import uuid

    return f"{job_folder(spark, job, *inputs)}/run-{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint but computes the rows only
    once (an RDD checkpoint of an unpersisted plan computes it twice), and the
    written table survives the loss of any executor.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, "materialized")
    df.write.parquet(path)
    return spark.read.parquet(path)
