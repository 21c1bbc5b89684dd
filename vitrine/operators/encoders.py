"""Feature stages with the ``pyspark.ml`` fit/transform interface.

* ``CategoryCounter``  -- encodes a categorical column by how many fit rows
  carry each value (unseen and NULL values get 0).
* ``CategoryAverager`` -- encodes it by the mean of another feature column
  over the fit rows with each value (unseen, NULL and all-missing get 0.0).
* ``ColumnsRenamer``   -- turns column names into safe, unique ASCII names.
* ``ColumnsTypeConverter`` -- casts every column of one type to another.

Fitted encoders hold their lookup as a DataFrame (one row per distinct value)
and apply it with a left equi-join, so fitting and applying stay distributed;
adaptive execution broadcasts the lookup when it is small. All stages chain
in a ``pyspark.ml.Pipeline`` and save and load with it.
"""

from __future__ import annotations

import unicodedata
from itertools import chain, count

import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vitrine.functions.text import nan_to_null
from vitrine.operators.schema import convert_types
from vitrine.session import checkpoint_root


def _materialize(lookup: DataFrame) -> DataFrame:
    """Compute a fitted lookup once and cut its lineage to the fit data."""
    checkpoint_root(lookup.sparkSession)
    return lookup.checkpoint(eager=True)


class _HasColumns(Params):
    inputCol = Param(Params._dummy(), "inputCol", "categorical column to encode",
                     typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "encoded column (derived when unset)",
                      typeConverter=TypeConverters.toString)

    def getInputCol(self) -> str:
        return self.getOrDefault(self.inputCol)


class _HasAverageCol(Params):
    averageCol = Param(Params._dummy(), "averageCol", "numeric column averaged per value",
                       typeConverter=TypeConverters.toString)

    def getAverageCol(self) -> str:
        return self.getOrDefault(self.averageCol)


# ------------------------------------------------------------ persistence

class _LookupWriter(MLWriter):
    def __init__(self, instance):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        self.instance.lookup.write.mode("errorifexists").parquet(f"{path}/lookup")


class _LookupReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str):
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        instance = self.cls()
        DefaultParamsReader.getAndSetParams(instance, metadata)
        instance.lookup = self.sparkSession.read.parquet(f"{path}/lookup")
        return instance


class _LookupModel(Model, MLWritable, MLReadable):
    """A fitted encoder: a lookup table joined onto the rows it encodes."""

    lookup: DataFrame | None = None
    fill = 0

    def write(self) -> MLWriter:
        return _LookupWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _LookupReader(cls)

    def _output(self) -> str:
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col, out = self.getOrDefault("inputCol"), self._output()
        table = self.lookup.select(F.col(col).alias("_key"), F.col(out).alias("_value"))
        joined = dataset.join(table, dataset[col] == table["_key"], "left")
        return joined.select(*[dataset[c] for c in dataset.columns],
                             F.coalesce(F.col("_value"), F.lit(self.fill)).alias(out))


# ------------------------------------------------------------------ count

class CategoryCountModel(_LookupModel, _HasColumns):
    fill = 0

    def __init__(self, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        if inputCol is not None:
            self._set(inputCol=inputCol)
        if outputCol is not None:
            self._set(outputCol=outputCol)

    def _output(self) -> str:
        return self.getOrDefault("outputCol") if self.isDefined("outputCol") \
            else f"{self.getInputCol()}_count"


class CategoryCounter(Estimator, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Counts fit rows per non-NULL value; output column ``{inputCol}_count``."""

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> CategoryCountModel:
        col = self.getInputCol()
        model = CategoryCountModel(col, self.getOrDefault("outputCol")
                                   if self.isDefined("outputCol") else None)
        model.lookup = _materialize(dataset.where(F.col(col).isNotNull()).groupBy(col)
                                    .agg(F.count(F.lit(1)).alias(model._output())))
        return model


# ---------------------------------------------------------------- average

class CategoryAverageModel(_LookupModel, _HasColumns, _HasAverageCol):
    fill = 0.0

    def __init__(self, inputCol: str | None = None, averageCol: str | None = None,
                 outputCol: str | None = None):
        super().__init__()
        if inputCol is not None:
            self._set(inputCol=inputCol)
        if averageCol is not None:
            self._set(averageCol=averageCol)
        if outputCol is not None:
            self._set(outputCol=outputCol)

    def _output(self) -> str:
        if self.isDefined("outputCol"):
            return self.getOrDefault("outputCol")
        return f"{self.getInputCol()}_{self.getAverageCol()}_average"


class CategoryAverager(Estimator, _HasColumns, _HasAverageCol, DefaultParamsReadable,
                       DefaultParamsWritable):
    """Mean of ``averageCol`` (NULL and NaN skipped) per non-NULL value of ``inputCol``."""

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, averageCol: str | None = None,
                 outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> CategoryAverageModel:
        col, avg_col = self.getInputCol(), self.getAverageCol()
        model = CategoryAverageModel(col, avg_col, self.getOrDefault("outputCol")
                                     if self.isDefined("outputCol") else None)
        mean = F.avg(nan_to_null(F.col(avg_col).cast("double")))
        model.lookup = _materialize(dataset.where(F.col(col).isNotNull()).groupBy(col)
                                    .agg(mean.alias(model._output())))
        return model


# ------------------------------------------------------------ renaming

# Letters and symbols that do not decompose into ASCII, with their
# transliteration.
TRANSLITERATIONS = {
    "œ": "oe", "Œ": "OE", "æ": "ae", "Æ": "AE", "ß": "ss", "ø": "o", "Ø": "O",
    "đ": "d", "Đ": "D", "ð": "d", "Ð": "D", "þ": "th", "Þ": "Th", "ł": "l", "Ł": "L",
    "ı": "i", "€": "EUR", "£": "GBP", "°": "deg", "…": "...",
}


def sanitize_name(name: str) -> str:
    """ASCII column name: transliterate, spaces to '_', strip, other symbols to '_'."""
    out = []
    for ch in name:
        if ch in TRANSLITERATIONS:
            out.append(TRANSLITERATIONS[ch])
            continue
        decomposed = unicodedata.normalize("NFKD", ch)
        ascii_part = "".join(c for c in decomposed if not unicodedata.combining(c))
        out.append(ascii_part)
    text = "".join(out).replace(" ", "_").strip()
    return "".join(c if (c.isascii() and c.isalnum()) else "_" for c in text)


def unique_names(names: list[str]) -> list[str]:
    """Sanitised names made unique ignoring case: a later name takes the first free of _2, _3, ..."""
    return free_names([sanitize_name(name) for name in names])


def free_names(bases: list[str]) -> list[str]:
    taken: set[str] = set()
    out = []
    for base in bases:
        options = chain([base], (f"{base}_{k}" for k in count(2)))
        out.append(next(name for name in options if name.lower() not in taken))
        taken.add(out[-1].lower())
    return out


@F.pandas_udf(StringType())
def sanitized(labels: pd.Series) -> pd.Series:
    return labels.map(lambda s: None if s is None else sanitize_name(s))


def sanitize_labels(labels: DataFrame, col: str = "label") -> DataFrame:
    """(label, name) for distinct labels, unique ignoring case; of colliding labels the first in binary order keeps its name.

    Names can only collide if they agree without their number suffixes, so each
    such group is named by itself.
    """
    def named(group: pd.DataFrame) -> pd.DataFrame:
        ordered = group.iloc[sorted(range(len(group)), key=lambda k: group[col].iloc[k].encode())]
        return ordered[[col]].assign(name=free_names(ordered["base"].tolist()))

    bases = labels.select(col).where(F.col(col).isNotNull()).distinct().withColumn("base", sanitized(F.col(col)))
    root = F.regexp_replace(F.lower("base"), r"(_[0-9]+)+$", "")
    return bases.groupBy(root.alias("root")).applyInPandas(named, f"`{col}` string, name string")


class ColumnsRenamer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Rename every column to a safe ASCII name, unique ignoring case."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names = unique_names(dataset.columns)
        return dataset.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(dataset.columns, names)])


class ColumnsTypeConverter(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Cast every column whose SQL type is ``fromType`` to ``toType``."""

    fromType = Param(Params._dummy(), "fromType", "SQL type name to convert from",
                     typeConverter=TypeConverters.toString)
    toType = Param(Params._dummy(), "toType", "SQL type name to convert to",
                   typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, fromType: str = "bigint", toType: str = "double"):
        super().__init__()
        self._setDefault(fromType="bigint", toType="double")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return convert_types(dataset, self.getOrDefault("fromType"), self.getOrDefault("toType"))
