"""Folders written exactly once, so a rerun after a stop never repeats rows.

A *unit* (one table, one report, one micro-batch) is a folder.  Each
write goes to a fresh ``attempt-<id>`` folder inside it, and the unit
counts as written once an attempt holds Spark's ``_SUCCESS`` marker, which
the file committer adds only after every task's output is in place.  A
stopped run leaves at most an unmarked attempt, which readers ignore and
the rerun leaves alone; nothing is deleted.

The file system calls go through Hadoop's ``FileSystem`` of the session,
so the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def committed_attempt(spark: SparkSession, unit: str) -> str | None:
    """The folder of the unit's first committed attempt, or None."""
    for name in list_dirs(spark, unit):
        if name.startswith("attempt-") and exists(spark, f"{unit}/{name}/_SUCCESS"):
            return f"{unit}/{name}"
    return None


def is_committed(spark: SparkSession, unit: str) -> bool:
    return committed_attempt(spark, unit) is not None


def write_once(df: DataFrame, unit: str, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as the unit's content unless it is already committed.

    Returns True when this call wrote the unit.
    """
    spark = df.sparkSession
    if is_committed(spark, unit):
        return False
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{unit.rstrip('/')}/attempt-{uuid.uuid4().hex}")
    return True


def read_unit(spark: SparkSession, unit: str) -> DataFrame:
    """The committed content of a unit."""
    attempt = committed_attempt(spark, unit)
    if attempt is None:
        raise FileNotFoundError(f"no committed write in {unit}")
    return spark.read.parquet(attempt)


def committed_units(spark: SparkSession, parent: str, prefix: str = "") -> list[str]:
    """Sub-folders of ``parent`` (with ``prefix``) that hold a committed attempt, in name order."""
    return [
        f"{parent}/{name}"
        for name in list_dirs(spark, parent)
        if name.startswith(prefix) and is_committed(spark, f"{parent}/{name}")
    ]
