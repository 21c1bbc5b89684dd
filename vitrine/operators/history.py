"""Value-change intervals over ordered rows, without one task per key.

``change_intervals`` keeps, per key, the rows whose value differs from the
previous row's (and each key's first row), with the previous value and the
start of the next kept row. A ``lag`` window partitioned by key would send
every row of a key to one task, so a product captured on a third of all pages
would be processed serially. Instead:

1. Rows are range-partitioned on (key, order...) and sorted within each
   partition, so a large key spans several tasks.
2. Each task walks its sorted rows with pandas (carrying the last row across
   Arrow batches) and emits the locally kept rows plus one summary row: its
   first and last rows and the first later change of its first key.
3. The summaries -- one per partition, so their number is bounded by the
   partition count, not the data -- are combined on the driver into a fix for
   each partition's first row (its real previous value) and last kept row
   (the next change in a later partition), applied with a broadcast join.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import checkpoint_root

ROW, SUMMARY = "row", "summary"


def _walk(key: str, value: str):
    """Per-partition pass over sorted rows: local changes and a boundary summary."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyspark

        part = pyspark.TaskContext.get().partitionId()
        columns = ["_part", "_kind", key, "_us", value, "prev", "head", "next_us", "tail",
                   "last_key", "last_value", "head_next_us"]

        def kept_rows(rows: pd.DataFrame, tail: bool = False) -> pd.DataFrame:
            return rows.assign(_part=part, _kind=ROW, tail=tail, last_key=None, last_value=np.nan,
                               head_next_us=np.nan)[columns]

        last_key = last_val = None
        first = None
        head_next = None
        pending = None
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[key].to_numpy(dtype=object)
            vals = pdf[value].to_numpy(dtype="float64")
            starts = pdf["_us"].to_numpy(dtype="int64")
            prev_keys = np.empty(len(keys), dtype=object)
            prev_vals = np.empty(len(keys), dtype="float64")
            prev_keys[1:], prev_vals[1:] = keys[:-1], vals[:-1]
            prev_keys[0], prev_vals[0] = last_key, (np.nan if last_val is None else last_val)
            same = prev_keys == keys
            kept = ~same | (vals != prev_vals)
            head = np.zeros(len(keys), dtype=bool)
            if first is None:
                first = (keys[0], vals[0], starts[0])
                head[0] = True
                kept[0] = True
                same[0] = False
            idx = np.nonzero(kept)[0]
            rows = pd.DataFrame({
                key: keys[idx], "_us": starts[idx], value: vals[idx],
                "prev": np.where(same[idx], prev_vals[idx], np.nan), "head": head[idx],
            })
            if head_next is None:
                later = rows[(rows[key] == first[0]) & ~rows["head"]]
                if len(later):
                    head_next = int(later["_us"].iloc[0])
            if pending is not None:
                rows = pd.concat([pending, rows], ignore_index=True)
            nxt_key = rows[key].shift(-1)
            rows["next_us"] = np.where(nxt_key == rows[key], rows["_us"].shift(-1), np.nan)
            pending = rows.iloc[-1:].copy()
            yield kept_rows(rows.iloc[:-1])
            last_key, last_val = keys[-1], vals[-1]
        if first is None:
            return
        yield kept_rows(pending, tail=True)
        yield pd.DataFrame({
            "_part": [part], "_kind": [SUMMARY], key: [first[0]], "_us": [first[2]], value: [first[1]],
            "prev": [np.nan], "head": [False], "next_us": [np.nan], "tail": [False],
            "last_key": [last_key], "last_value": [last_val],
            "head_next_us": [np.nan if head_next is None else float(head_next)],
        })[columns]

    return run


def _boundary_fixes(summaries: list) -> list[tuple]:
    """Per partition: the first row's previous value, whether it is a change, and the
    start of the next change after the partition's last kept row."""
    parts = sorted(summaries, key=lambda r: r["_part"])
    fixes = []
    for i, p in enumerate(parts):
        before = parts[i - 1] if i > 0 else None
        head_prev = before["last_value"] if before is not None and before["last_key"] == p["k"] else None
        head_kept = head_prev is None or p["v"] != head_prev
        fixes.append([p["_part"], head_prev, head_kept, None])
    for i, p in enumerate(parts):
        k, nxt = p["last_key"], None
        for j in range(i + 1, len(parts)):
            q = parts[j]
            if q["k"] != k:
                break
            if fixes[j][2]:
                nxt = q["_us"]
                break
            if q["head_next_us"] is not None and not np.isnan(q["head_next_us"]):
                nxt = int(q["head_next_us"])
                break
            if q["last_key"] != k:
                break
        fixes[i][3] = nxt
    return [tuple(f) for f in fixes]


def change_intervals(df: DataFrame, key: str, order: list[str], value: str, start: str,
                     partitions: int | None = None) -> DataFrame:
    """Rows where ``value`` changes within ``key`` in ``order`` (first row included).

    Output: key, ``start`` as valid_from, valid_to (start of the key's next
    kept row, NULL for the last), ``value`` and prev_value. ``order`` must
    begin with ``start``; NULL values are not allowed.
    """
    spark = df.sparkSession
    rows = df.select(key, *order, value, F.unix_micros(F.col(start)).alias("_us"))
    # Without a fixed count, adaptive execution may merge adjacent small
    # ranges; merged ranges are still contiguous and are sorted again below.
    ranged = (rows.repartitionByRange(partitions, key, *order) if partitions
              else rows.repartitionByRange(key, *order))
    ordered = ranged.sortWithinPartitions(key, *order)
    schema = (f"_part int, _kind string, {key} string, _us bigint, {value} double, prev double, "
              "head boolean, next_us double, tail boolean, last_key string, last_value double, "
              "head_next_us double")
    walked = ordered.select(key, "_us", value).mapInPandas(_walk(key, value), schema)
    checkpoint_root(spark)
    walked = walked.checkpoint(eager=True)
    summaries = [
        {"_part": r["_part"], "k": r[key], "v": r[value], "_us": r["_us"],
         "last_key": r["last_key"], "last_value": r["last_value"], "head_next_us": r["head_next_us"]}
        for r in walked.where(F.col("_kind") == SUMMARY).collect()
    ]
    fixes = spark.createDataFrame(_boundary_fixes(summaries),
                                  "_part int, head_prev double, head_kept boolean, tail_next bigint")
    kept = walked.where(F.col("_kind") == ROW).join(F.broadcast(fixes), "_part")
    kept = kept.where(~F.col("head") | F.col("head_kept"))
    prev = F.when(F.col("head"), F.col("head_prev")).otherwise(F.col("prev"))
    next_us = F.when(F.col("tail"), F.col("tail_next")).otherwise(F.col("next_us").cast("bigint"))
    return kept.select(
        key,
        F.timestamp_micros("_us").alias("valid_from"),
        F.timestamp_micros(next_us).alias("valid_to"),
        F.col(value),
        F.when(~F.isnan(prev), prev).alias("prev_value"),
    )


def known_before(rows: DataFrame, key: str, at: str, columns: list[str], label: str) -> DataFrame:
    """What was known of each row's values before its time ``at``: earlier rows with the same value and their mean label.

    Adds ``COLUMN_count`` and ``COLUMN_label_average`` for each of ``columns`` to ``key`` (unique) and
    ``at``; both are 0 for NULL and for values not seen earlier, and NaN labels are skipped. Rows are
    first summed per value and time, so a value on a third of the rows is a short history.
    """
    known = F.col(label).isNotNull() & ~F.isnan(label)
    values = rows.select(key, at, F.when(known, F.col(label).cast("double")).alias("label"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in columns])).alias("of")).select(key, at, "label", "of.*")
    moments = values.where("value IS NOT NULL").groupBy("feature", "value", at).agg(
        F.count(F.lit(1)).alias("n"), F.count("label").alias("n_labels"), F.sum("label").alias("labels"))
    earlier = Window.partitionBy("feature", "value").orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    history = moments.select("feature", "value", at, so_far("n").alias("n"), F.coalesce(F.try_divide(so_far("labels"), so_far("n_labels")), F.lit(0.0)).alias("average"))
    found = values.join(history, ["feature", "value", at], "left")
    of = lambda c, figure, nothing: F.coalesce(F.max(F.when(F.col("feature") == c, F.col(figure))), F.lit(nothing))
    return found.groupBy(key, at).agg(*[figure for c in columns for figure in (
        of(c, "n", 0).cast("bigint").alias(f"{c}_count"), of(c, "average", 0.0).alias(f"{c}_label_average"))])
