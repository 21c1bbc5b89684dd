"""Append-only keyed change logs with compacted snapshots.

A streaming job's result table is kept as a log: every micro-batch appends
only the rows it produced, partitioned by batch id, so a micro-batch costs
what it writes, not the size of the table. Reading resolves the log to one
row per key -- the newest batch's row, or the row first by a given order --
with a grouped aggregate that combines map-side, so a hot key never gathers
its rows in one task. Every ``compact_every`` batches the resolved table is
written as a snapshot (a new versioned folder that records the last batch it
covers); readers start from the newest snapshot and add only later batches.

A replayed micro-batch appends rows identical to the first attempt's, which
resolution absorbs, so the sink is effectively exactly-once. Nothing is ever
deleted or overwritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.relational import first_by, last_by
from vitrine.session import table_exists
from vitrine.sources import store

BATCH = "_batch"
UPTO = "-upto-"


class ChangeLog:
    """Keyed result table of a stream, kept as an append-only log.

    ``order`` set: the row first by ``order`` wins per key (e.g. first hit by
    file and position); otherwise the row of the newest batch wins.
    """

    def __init__(self, spark: SparkSession, base: str, keys: list[str],
                 order: list[Column] | None = None, compact_every: int = 50):
        self.spark, self.base, self.keys = spark, base.rstrip("/"), list(keys)
        self.order, self.compact_every = order, compact_every
        self.changes, self.snapshots = f"{self.base}/changes", f"{self.base}/snapshots"

    def _resolve(self, rows: DataFrame) -> DataFrame:
        if self.order is not None:
            return first_by(rows, self.keys, self.order)
        return last_by(rows, self.keys, [F.col(BATCH)])

    def _snapshot(self) -> tuple[DataFrame | None, int]:
        path = store.latest_version(self.spark, self.snapshots)
        if path is None:
            return None, -1
        return self.spark.read.parquet(path), int(path.rsplit(UPTO, 1)[1])

    def _rows(self) -> DataFrame | None:
        snap, upto = self._snapshot()
        parts = [] if snap is None else [snap]
        if table_exists(self.spark, self.changes):
            parts.append(self.spark.read.parquet(self.changes).where(F.col(BATCH) > upto))
        if not parts:
            return None
        rows = parts[0]
        for extra in parts[1:]:
            rows = rows.unionByName(extra)
        return rows

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Append one micro-batch's rows; compact every ``compact_every`` batches."""
        batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append") \
            .partitionBy(BATCH).parquet(self.changes)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def compact(self, upto: int) -> None:
        """Write the resolved table up to batch ``upto`` as a new snapshot."""
        rows = self._rows()
        if rows is None:
            return
        resolved = self._resolve(rows.where(F.col(BATCH) <= upto))
        path = f"{self.snapshots}/{store.new_version_name()}{UPTO}{upto}"
        resolved.write.mode("errorifexists").parquet(path)

    def current(self) -> DataFrame | None:
        """The resolved table (one row per key), or None before the first batch."""
        rows = self._rows()
        return None if rows is None else self._resolve(rows).drop(BATCH)
