"""Published tables cut into parts by a hash of their key.

A change writes anew only the parts whose rows it touches. Each state of the
table is a snapshot: a small table that names the folder of every part. Readers
take the newest complete snapshot, so they see either all of a change or
nothing of it, and nothing is ever overwritten.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.sources import store

SNAPSHOT = "part int, folder string, parts int"


class PartedTable:
    """A table under ``path`` with one row per ``key``; the number of parts is fixed by its first write."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: StructType, parts: int = 64):
        self.spark, self.path, self.key, self.schema = spark, path.rstrip("/"), key, schema
        snapshot = store.read_latest(spark, f"{self.path}/snapshots")
        self.exists = snapshot is not None
        rows = snapshot.collect() if self.exists else []
        # One row for each part.
        self.folders = {r["part"]: r["folder"] for r in rows if r["folder"]}
        self.parts = rows[0]["parts"] if rows else parts

    def part(self) -> Column:
        """The part that a row belongs to; NULL keys share one."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """All rows, or those of the given parts."""
        folders = [f"{self.path}/{folder}" for part, folder in sorted(self.folders.items()) if parts is None or part in parts]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def touched_by(self, rows: DataFrame) -> set[int]:
        return {r["part"] for r in rows.select(self.part().alias("part")).distinct().collect()}

    def replace(self, rows: DataFrame, parts: Collection[int] | None = None) -> None:
        """Make ``rows`` the whole content of the given parts, or of the table; other parts keep their files."""
        version = f"rows/{store.new_version_name()}"
        columns = [F.col(f"`{c}`") for c in self.schema.names]
        # Rows of a part are brought together, so that a change writes few files; Spark splits parts that are too large for a task.
        placed = rows.select(*columns, self.part().alias("_part")).hint("rebalance", "_part")
        placed.write.partitionBy("_part").mode("errorifexists").parquet(f"{self.path}/{version}")
        written = [n for n in store.list_children(self.spark, f"{self.path}/{version}") if n.startswith("_part=")]
        kept = {part: folder for part, folder in self.folders.items() if parts is not None and part not in parts}
        self.folders = kept | {int(n.split("=")[1]): f"{version}/{n}" for n in written}
        listed = [(part, folder, self.parts) for part, folder in self.folders.items()] or [(0, None, self.parts)]
        store.publish(self.spark.createDataFrame(listed, SNAPSHOT).coalesce(1), f"{self.path}/snapshots")
        self.exists = True

    def update(self, rows: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> set[int]:
        """Replace the parts that ``rows`` touch by ``merge`` of their current content; return their numbers."""
        parts = self.touched_by(rows)
        if parts:
            self.replace(merge(self.read(parts)), parts)
        return parts


__all__ = ["PartedTable"]
