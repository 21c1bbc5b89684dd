"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import run_folder

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs no recomputation and values such as row numbers stay as they are.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    words = F.size(F.split(trimmed, r"[ \t-\r]+"))
    return F.when(trimmed == "", 0).otherwise(words).cast("long")


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """The input row as one struct ``row`` beside the named columns, so that no input name can clash."""
    return df.select(F.struct("*").alias("row"), *[c.alias(name) for name, c in columns.items()])


def unpacked(df: DataFrame, *results: str) -> DataFrame:
    """Undo :func:`packed`, adding the named result columns; they replace input columns of the same name."""
    names = [n for n in df.schema["row"].dataType.names if n.lower() not in {r.lower() for r in results}]
    return df.select(*[F.col("row").getField(n).alias(n) for n in names], *results)


def literal_array(values: list[int]) -> Column:
    """An array<bigint> literal, planned as one constant however many values it has."""
    if not values:
        return F.array().cast("array<bigint>")
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
