"""Schema operators: integer downcasting, categorical detection, type casts.

Statistics are gathered for all columns in one aggregate job; only that one
row of per-column figures reaches the driver, which then plans a single
``select`` of casts or metadata tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

# Candidate types of the unsigned-first labelling, in the order they are
# tried, with their inclusive ranges.
LABEL_RANGES = [
    ("uint8", 0, 2**8 - 1),
    ("int8", -(2**7), 2**7 - 1),
    ("uint16", 0, 2**16 - 1),
    ("int16", -(2**15), 2**15 - 1),
    ("uint32", 0, 2**32 - 1),
    ("int32", -(2**31), 2**31 - 1),
    ("uint64", 0, 2**64 - 1),
    ("int64", -(2**63), 2**63 - 1),
]
# Signed Spark types, narrowest first.
SIGNED_RANGES = [
    ("tinyint", -(2**7), 2**7 - 1),
    ("smallint", -(2**15), 2**15 - 1),
    ("int", -(2**31), 2**31 - 1),
    ("bigint", -(2**63), 2**63 - 1),
]
INTEGER_TYPES = (ByteType, ShortType, IntegerType, LongType)
CATEGORICAL_KEY = "categorical"


def _first_fit(ranges, vmin, vmax):
    for name, lo, hi in ranges:
        if lo <= vmin and vmax <= hi:
            return name
    return None


def integer_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, INTEGER_TYPES)]


def downcast_plan(df: DataFrame) -> list[dict]:
    """Per integer column: min, max, unsigned-first label and narrowest signed type."""
    cols = integer_columns(df)
    if not cols:
        return []
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(F.col(f"`{c}`")).alias(f"mn{i}"), F.max(F.col(f"`{c}`")).alias(f"mx{i}")]
    row = df.agg(*aggs).first()
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    plan = []
    for i, c in enumerate(cols):
        vmin, vmax = row[f"mn{i}"], row[f"mx{i}"]
        if vmin is None:
            plan.append({"column_name": c, "vmin": None, "vmax": None, "ref_label": None,
                         "cast_type": types[c]})
        else:
            plan.append({"column_name": c, "vmin": int(vmin), "vmax": int(vmax),
                         "ref_label": _first_fit(LABEL_RANGES, vmin, vmax),
                         "cast_type": _first_fit(SIGNED_RANGES, vmin, vmax)})
    return plan


def apply_downcast(df: DataFrame, plan: list[dict]) -> DataFrame:
    """Cast integer columns to their planned type; values are unchanged."""
    target = {p["column_name"]: p["cast_type"] for p in plan}
    return df.select(*[
        F.col(f"`{c}`").cast(target[c]).alias(c) if c in target else F.col(f"`{c}`") for c in df.columns
    ])


DOWNCAST_SCHEMA = ("table_name string, column_name string, vmin bigint, vmax bigint, "
                   "ref_label string, cast_type string")


def downcast_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    rows = [
        (name, p["column_name"], p["vmin"], p["vmax"], p["ref_label"], p["cast_type"])
        for name, df in tables.items()
        for p in downcast_plan(df)
    ]
    return spark.createDataFrame(rows, DOWNCAST_SCHEMA)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def categorical_stats(df: DataFrame, threshold: float = 0.5) -> list[dict]:
    """Per text column: rows, exact distinct non-NULL values and the categorical rule.

    One job: the values of all text columns are unpivoted into a (column,
    value) frequency table, combined map-side. Per column, the frequencies
    sum to the row count (NULL values included) and the non-NULL values give
    the distinct count, so the job count does not grow with the column count.
    """
    cols = string_columns(df)
    if not cols:
        return []
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(f"`{c}`").alias("v")) for c in cols
    ])).alias("p")).select("p.c", "p.v")
    freq = pairs.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
    stats = {r["c"]: r for r in freq.groupBy("c").agg(
        F.sum("n").alias("n_rows"), F.count("v").alias("n_distinct")).collect()}
    out = []
    for c in cols:
        n_rows = int(stats[c]["n_rows"]) if c in stats else 0
        n_distinct = int(stats[c]["n_distinct"]) if c in stats else 0
        out.append({"column_name": c, "n_rows": n_rows, "n_distinct": n_distinct,
                    "categorical": n_distinct < threshold * n_rows})
    return out


CATEGORICAL_SCHEMA = ("table_name string, column_name string, n_rows bigint, n_distinct bigint, "
                      "categorical boolean")


def categorical_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    rows = [
        (name, s["column_name"], s["n_rows"], s["n_distinct"], s["categorical"])
        for name, df in tables.items()
        for s in categorical_stats(df)
    ]
    return spark.createDataFrame(rows, CATEGORICAL_SCHEMA)


def tag_categoricals(df: DataFrame, stats: list[dict] | None = None) -> DataFrame:
    """Mark low-cardinality text columns as categorical in column metadata."""
    stats = categorical_stats(df) if stats is None else stats
    flagged = {s["column_name"] for s in stats if s["categorical"]}
    return df.select(*[
        F.col(f"`{c}`").alias(c, metadata={CATEGORICAL_KEY: True}) if c in flagged else F.col(f"`{c}`")
        for c in df.columns
    ])


def is_categorical(df: DataFrame, column: str) -> bool:
    return bool(df.schema[column].metadata.get(CATEGORICAL_KEY, False))


def convert_types(df: DataFrame, from_type: str = "bigint", to_type: str = "double") -> DataFrame:
    """Cast every column whose SQL type is ``from_type`` to ``to_type``.

    ``from_type`` ``"category"`` selects columns tagged categorical.
    """
    def matches(f) -> bool:
        if from_type == CATEGORICAL_KEY or from_type == "category":
            return bool(f.metadata.get(CATEGORICAL_KEY, False))
        return f.dataType.simpleString() == from_type

    return df.select(*[
        F.col(f"`{f.name}`").cast(to_type).alias(f.name) if matches(f) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])
