"""Reading landed raw listing files straight from a folder.

Each file is read whole (one row per file, never split into lines) with its
name and modification time from the file metadata, giving the same columns
as the ``raw_listings`` table so the catalog load can start from either.
A file in the legacy form holds the printed form of a list of script texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def is_printed_list(raw) -> F.Column:
    """Legacy files are printed lists of strings: ``['...']``, ``["..."]`` or ``[]``."""
    return raw.startswith("['") | raw.startswith('["') | (F.trim(raw) == "[]")


def scan_raw_files(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """file_name, raw, legacy, landed_at for every file of ``folder`` matching ``pattern``.

    Empty files and names starting with ``_`` or ``.`` give no row, as for any
    Spark file source.
    """
    files = spark.read.option("pathGlobFilter", pattern).text(folder, wholetext=True)
    raw = F.col("value")
    return files.select(
        F.col("_metadata.file_name").alias("file_name"),
        raw.alias("raw"),
        is_printed_list(raw).alias("legacy"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )
