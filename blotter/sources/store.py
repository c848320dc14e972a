"""Intermediate tables written once to the shared folder and reused.

The cleaned, typed complaint table is what every count report reads. It is
written once per version of the raw input, under the session's shared
checkpoint folder, and later reports read that Parquet table: a few typed
columns instead of re-parsing ten text columns of the raw extract, and a
lineage that starts at the written table, so a lost executor recomputes
from it rather than from the raw scan.
"""

from __future__ import annotations

import hashlib
import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import checkpoint_root


def has_file_system_access(spark: SparkSession) -> bool:
    """Whether the session reaches Hadoop's file system API (classic sessions do; Spark
    Connect sessions do not, and then intermediate tables are simply not stored)."""
    try:
        return spark.sparkContext._jvm is not None
    except Exception:
        return False


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the path, length and modification time of every file under ``paths``.

    Only file-system metadata is read, never data.
    """
    digest = hashlib.sha256()
    for path in paths:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        # Sums don't depend on the order of the files; two kinds of hash make a chance match hopeless.
        one = files.agg(
            F.count("*").alias("n"), F.sum(F.hash("path", "length", "modificationTime").cast("decimal(38,0)")).alias("a"),
            F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("b")).first()
        digest.update(f"{path}|{one['n']}|{one['a']}|{one['b']}\n".encode())
    return digest.hexdigest()[:24]


def _complete(spark: SparkSession, path: str) -> bool:
    fs, _ = _fs(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return fs.exists(marker)


def stored(spark: SparkSession, name: str, sources: list[str], version: str,
           build: Callable[[], DataFrame]) -> DataFrame:
    """Read table ``name`` for this version of ``sources``, writing it first if needed.

    The table is written to a fresh folder and renamed into place, so a
    reader never sees a half-written table; a folder without Spark's
    ``_SUCCESS`` marker is never read. Without file-system access the table
    is computed in place instead of stored.
    """
    if not has_file_system_access(spark):
        return build()
    key = fingerprint(spark, sources) + "-" + version
    target = f"{checkpoint_root(spark)}/{name}-{key}"
    if not _complete(spark, target):
        staging = f"{target}.staging-{uuid.uuid4().hex}"
        build().write.mode("errorifexists").parquet(staging)
        fs, _ = _fs(spark, staging)
        jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        # Renaming onto an existing folder would move this copy inside it, so a
        # table another run finished first is kept and this run's copy dropped.
        if fs.exists(jpath(target)) or not fs.rename(jpath(staging), jpath(target)):
            fs.delete(jpath(staging), True)
    return spark.read.parquet(target)
