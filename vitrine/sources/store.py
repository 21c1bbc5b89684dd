"""Append-only table storage in a shared folder.

Jobs never delete or overwrite earlier output. A published table is a folder
of immutable versions; readers take the newest complete one (the one with the
greatest version name that has a ``_SUCCESS`` marker). Append-only tables
(manifests, ledgers, landed payloads) grow by adding new Parquet files, which
Spark's commit protocol makes visible only when a write job succeeds.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import path_exists, run_folder, table_exists

VERSION_PREFIX = "version="


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    if not path_exists(spark, path):
        return []
    fs, jpath = _fs_and_path(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def new_version_name() -> str:
    """Sortable, unique version name: UTC time in microseconds plus a random tag."""
    return f"{VERSION_PREFIX}{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Path of the newest complete version under ``base``, or None."""
    versions = [n for n in list_children(spark, base) if n.startswith(VERSION_PREFIX)]
    for name in reversed(versions):
        candidate = f"{base.rstrip('/')}/{name}"
        if table_exists(spark, candidate):
            return candidate
    return None


def read_latest(spark: SparkSession, base: str) -> DataFrame | None:
    path = latest_version(spark, base)
    return spark.read.parquet(path) if path else None


def publish(df: DataFrame, base: str) -> str:
    """Write ``df`` as a new version under ``base`` and return its path."""
    path = f"{base.rstrip('/')}/{new_version_name()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def append(df: DataFrame, path: str) -> None:
    """Add the rows of ``df`` to an append-only Parquet table."""
    df.write.mode("append").parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """An append-only table, or an empty frame of ``schema`` before its first write."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, for rows that must be the same at every use."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
