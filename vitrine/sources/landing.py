"""Landing raw listing files into an append-only store.

A store holds one payload per file name and never overwrites one. Landing
attempts are applied in landing order: an attempt whose name is already
stored is skipped, and among attempts of a new name the earliest (then the
smallest text) is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.payloads import first_landings
from vitrine.sources import store
from vitrine.sources.tables import RAW_LISTINGS


def land(spark: SparkSession, attempts: DataFrame, store_path: str) -> DataFrame:
    """Append the first attempt of every new file name; return what was stored now."""
    stored = store.read_or_empty(spark, store_path, RAW_LISTINGS)
    new = first_landings(attempts).join(stored.select("file_name"), "file_name", "left_anti")
    run_path = f"{store_path.rstrip('/')}_runs/{store.new_version_name()}"
    new.select("file_name", "raw", "legacy", "landed_at").write.mode("errorifexists").parquet(run_path)
    landed = spark.read.parquet(run_path)
    store.append(landed, store_path)
    return landed


def landing_report(spark: SparkSession, attempts: DataFrame, store_path: str) -> DataFrame:
    """Stored rows with the number of other attempts made for each name."""
    stored = spark.read.schema(RAW_LISTINGS).parquet(store_path)
    tries = attempts.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
    return stored.join(tries, "file_name", "left").select(
        "file_name", "raw", "legacy", "landed_at",
        (F.coalesce("_n", F.lit(1)) - 1).cast("bigint").alias("skipped_attempts"))
