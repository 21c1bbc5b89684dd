"""Cross-validated gradient-boosted regression on Spark.

``BoostedRegressor.fit`` picks the number of boosting rounds by k-fold cross
validation with patience-based early stopping; the model learns from all rows:

* Rows get a fold from a hash of their id (disjoint, not stratified).
* Each fold has an ensemble that learns from the other folds. All of them grow
  in the same passes over the rows (see ``vitrine.operators.trees``), which also
  give every round's validation MSE; its mean over folds is the CV curve.
* The model for all rows is one more ensemble in those passes, cut to the best round.
* Growth ends at the first round after which ``patience`` rounds brought no new
  minimum, or at ``max_rounds``. Trees are kept in runs: the first of
  ``first_budget`` rounds, each further one as long as all before it.

Categorical features are names without order, however many there are. Each
level (NULL is one) is described by the mean label of its rows, drawn towards
the overall mean while it has few, and by its share of rows. A row never sees
its own fold's labels, so the description does not give its label away. Levels
stay in a table that is joined to the rows; unseen ones get the overall mean.
Missing numbers (NULL or NaN) have a bin of their own below all others.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import run_folder
from vitrine.operators.trees import Boosting, Tree, TreeRun, bin_edges, binned, blocks, predicted
from vitrine.sources.store import list_children

# Hyper-parameters of the trees.
PARAM_NAMES = ["learning_rate", "max_depth", "max_bin", "bagging_fraction", "min_data_in_leaf", "feature_fraction", "seed"]
TREE_COLUMNS = "round int, features array<array<int>>, cuts array<array<int>>, values array<double>"
# What a saved regressor needs besides its trees and levels.
SETTINGS = ["categorical", "numeric", "label", "params", "folds", "max_rounds", "patience", "id_col", "smoothing", "overall", "edges"]
DEFAULT_PARAMS = {"learning_rate": 0.1, "max_depth": 5, "max_bin": 64, "seed": 7}


def stopping_round(curve: list[float], patience: int) -> tuple[int, bool]:
    """(best round, stopped) for a per-round loss curve with patience.

    The best round is the first with the minimum loss so far; training stops
    once ``patience`` further rounds bring no new minimum. ``stopped`` is
    false when the curve ends before that.
    """
    best, best_loss = 0, math.inf
    for i, loss in enumerate(curve, start=1):
        if loss < best_loss:
            best, best_loss = i, loss
        elif i - best >= patience:
            return best, True
    return best, False


@dataclass
class CVResult:
    best_round: int
    cv_mse: float
    curve_mean: list[float]
    curve_std: list[float]
    #: Rounds of each model up to the best round.
    stages: list[int]
    fold_curves: list[list[float]] = field(default_factory=list)


class BoostedRegressor:
    """Gradient-boosted trees with cross-validated round selection."""

    def __init__(self, categorical: list[str], numeric: list[str], label: str = "label",
                 params: dict | None = None, folds: int = 5, max_rounds: int = 5000,
                 patience: int = 50, first_budget: int = 64, id_col: str = "row_id",
                 smoothing: float = 10.0):
        unknown = set(params or {}) - set(PARAM_NAMES)
        if unknown:
            raise ValueError(f"unknown boosting parameters: {sorted(unknown)}")
        self.categorical, self.numeric, self.label = list(categorical), list(numeric), label
        self.params = {**DEFAULT_PARAMS, **(params or {})}
        self.folds, self.max_rounds, self.patience = folds, max_rounds, patience
        self.first_budget, self.id_col = first_budget, id_col
        self.smoothing = smoothing
        if not 3 <= self.params["max_bin"] <= 256:
            raise ValueError("max_bin must lie between 3 and 256")
        self.models: list[TreeRun] = []
        self.edges: list[list[float]] = []
        self.levels: DataFrame | None = None
        self.overall: list[tuple[int, float]] = []
        self.cv: CVResult | None = None

    # ---------------------------------------------------------- features
    def _fold(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.id_col), F.lit(self.params["seed"])), F.lit(self.folds)).cast("int")

    def _level(self, feature: str) -> Column:
        return F.coalesce(F.col(feature).cast("string"), F.lit("\u0000null"))

    def _learn_levels(self, df: DataFrame) -> None:
        """Rows and label sum of every categorical level, and of all rows, by fold."""
        label = F.col(self.label).cast("double")
        rows = df.select(self._fold().alias("fold"), label.alias("label"), F.explode(F.array(
            F.struct(F.lit("").alias("feature"), F.lit("").alias("level")),
            *[F.struct(F.lit(c).alias("feature"), self._level(c).alias("level")) for c in self.categorical])).alias("of"))
        in_fold = [F.col("fold") == k for k in range(self.folds)]
        levels = rows.groupBy("of.feature", "of.level").agg(
            F.array(*[F.count_if(here) for here in in_fold]).alias("rows"),
            F.array(*[F.coalesce(F.sum(F.when(here, F.col("label"))), F.lit(0.0)) for here in in_fold]).alias("labels"))
        # A written table has a known size, so a small one is sent to the rows instead of shuffling them.
        path = run_folder(df.sparkSession, "levels")
        levels.write.parquet(path)
        self.levels = df.sparkSession.read.schema(levels.schema).parquet(path)
        total = self.levels.where("feature = ''").first()
        self.overall = list(zip(total.rows, total.labels)) if total else []

    def _described(self, df: DataFrame) -> DataFrame:
        """Rows with the level statistics of their categorical features."""
        for c in self.categorical:
            found = self.levels.where(F.col("feature") == c).select(
                F.col("level").alias(f"_level_{c}"), F.concat(F.col("rows").cast("array<double>"), "labels").alias(f"_seen_{c}"))
            df = df.join(found, self._level(c) == F.col(f"_level_{c}"), "left").drop(f"_level_{c}")
        return df

    def _numbers(self) -> list[Column]:
        """The numeric features, NaN when missing."""
        return [F.coalesce(F.col(c).cast("double"), F.lit(math.nan)) for c in self.numeric]

    def _seen(self) -> list[Column]:
        """Rows by fold, then label sums by fold, of each categorical feature's level.

        They stay one array a feature: with a column for each number, the code that
        Spark generates is too long for the JVM to compile.
        """
        none = F.array_repeat(F.lit(0.0), 2 * self.folds)
        return [F.coalesce(F.col(f"_seen_{c}"), none) for c in self.categorical]

    def _features(self, left_out: list[int | None]) -> Callable[[list[pa.Array], np.ndarray], np.ndarray]:
        """Function of the columns of ``_numbers`` and ``_seen`` and each row's own fold that gives the features.

        These are the numbers and, for every fold left out, descriptions of the categories
        that use no label of that fold nor of the row's own.
        """
        n_numbers, n_categories, folds, smoothing = len(self.numeric), len(self.categorical), self.folds, self.smoothing
        overall = np.array(self.overall or [(0, 0.0)] * folds, float).T

        def features(columns: list[pa.Array], own: np.ndarray) -> np.ndarray:
            arrays = [c.flatten().to_numpy(zero_copy_only=False).reshape(len(own), 2 * folds).T for c in columns[n_numbers:]]
            seen = np.array(arrays).reshape(n_categories, 2, folds, len(own))
            values = [c.to_numpy(zero_copy_only=False) for c in columns[:n_numbers]]
            others = own != np.arange(folds)[:, None]
            for k in left_out:
                use = (others if k is None else others & (np.arange(folds) != k)[:, None]).astype(float)
                n_all, label_all = overall @ use
                mean = label_all / np.maximum(n_all, 1)
                for n, labels in np.einsum("cwfr,fr->cwr", seen, use):
                    values += [(labels + smoothing * mean) / (n + smoothing), n / np.maximum(n_all, 1)]
            return np.array(values)

        return features

    def _gbt(self, rounds: int) -> TreeRun:
        return TreeRun(rounds, **self.params)

    def _boosting(self, df: DataFrame, left_out: list[int | None]) -> tuple[Boosting, list[list[float]]]:
        """Ensembles without trees on the rows of ``df``, one per fold to leave out, and the bin edges of all features."""
        label = F.col(self.label)
        checked = F.when(label.isNull() | F.isnan(label), F.raise_error(F.lit("labels must not be missing"))).otherwise(label)
        inputs = [c.alias(f"_{i}") for i, c in enumerate(self._numbers() + self._seen())]
        rows = self._training_rows(df).select(*inputs, checked.alias("_label"), "_fold")
        features = self._features(left_out)

        def of_batch(batch: pa.RecordBatch) -> np.ndarray:
            return features(batch.columns[:-2], batch.columns[-1].to_numpy(zero_copy_only=False))

        n_numbers, width = len(self.numeric), 2 * len(self.categorical)
        edges = bin_edges(rows, of_batch, n_numbers + width * len(left_out), self.params["max_bin"] - 1)
        columns = [[*range(n_numbers), *range(n_numbers + k * width, n_numbers + (k + 1) * width)] for k in range(len(left_out))]
        return Boosting(blocks(rows, of_batch, edges, len(left_out)), columns, left_out, [len(e) + 2 for e in edges]), edges

    # ------------------------------------------------------------ folds
    def fold_assignment(self, df: DataFrame) -> DataFrame:
        """(id, fold): a hash fold per row id; disjoint and covering."""
        return df.select(self.id_col, self._fold().alias("fold"))

    def _training_rows(self, df: DataFrame) -> DataFrame:
        rows = df.select(*self.categorical, *self.numeric, F.col(self.label).cast("double").alias(self.label), self._fold().alias("_fold"))
        # Spread before the joins: the rows are still narrow, and every task gets an equal share of the work.
        return self._described(rows.repartition(df.sparkSession.sparkContext.defaultParallelism))

    def cross_validate(self, df: DataFrame) -> CVResult:
        return self._cross_validate(df)[0]

    def _cross_validate(self, df: DataFrame, refit: bool = False) -> tuple[CVResult, list[Tree]]:
        """Cross-validate; with ``refit``, also grow the trees that learn from all rows."""
        self._spark = df.sparkSession
        self._learn_levels(df)
        boosting, edges = self._boosting(df, [*range(self.folds), *([None] if refit else [])])
        columns, whole = boosting.columns[-1], []
        if refit:
            self.edges = [edges[c] for c in columns]
        budgets, curves, stopped = [], [], False
        with closing(boosting):
            while not stopped and len(curves) < self.max_rounds:
                budgets.append(min(len(curves) or self.first_budget, self.max_rounds - len(curves)))
                runs = [self._gbt(budgets[-1]) for _ in range(self.folds)]
                for _ in range(budgets[-1]):
                    trees = boosting.grow(runs[0])
                    whole += [Tree([np.searchsorted(columns, f) for f in t.features], t.cuts, t.values) for t in trees[self.folds:]]
                    curves.append(boosting.losses(runs[0])[:self.folds])
                    mean = [sum(losses) / self.folds for losses in curves]
                    best, stopped = stopping_round(mean, self.patience)
                    if stopped:
                        break
        n, curves = len(curves), [list(curve) for curve in zip(*curves)]
        last = min(best + self.patience, n)
        std = [math.sqrt(sum((c[i] - mean[i]) ** 2 for c in curves) / len(curves)) for i in range(last)]
        starts = [sum(budgets[:k]) for k in range(len(budgets))]
        stages = [min(rounds, best - start) for start, rounds in zip(starts, budgets) if start < best]
        return CVResult(best, mean[best - 1], mean[:last], std, stages, [c[:last] for c in curves]), whole

    # -------------------------------------------------------- fit/predict
    def fit(self, df: DataFrame) -> "BoostedRegressor":
        self.cv, whole = self._cross_validate(df, refit=True)
        self.models, start = [], 0
        for rounds in self.cv.stages:
            run = self._gbt(rounds)
            run.trees = whole[start:start + rounds]
            self.models.append(run)
            start += rounds
        return self

    def predict(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        if not self.models:
            raise ValueError("model is not fitted")
        trees, edges, features = [tree for run in self.models for tree in run.trees], self.edges, self._features([None])

        @F.arrow_udf("double")
        def prediction(*columns: pa.Array) -> pa.Array:
            values = features(list(columns), np.full(len(columns[0]), -1))
            return pa.array(predicted(np.stack([binned(x, e) for x, e in zip(values, edges)]), trees))

        return self._described(df).select(*(keep or []), prediction(*self._numbers(), *self._seen()).alias("prediction"))

    def save(self, path: str) -> None:
        """Save the refitted trees, the level table, the settings and the CV metadata."""
        if not self.models or self.cv is None:
            raise ValueError("model is not fitted")
        for k, run in enumerate(self.models):
            trees = [(i, [f.tolist() for f in tree.features], [c.tolist() for c in tree.cuts], tree.values.tolist())
                     for i, tree in enumerate(run.trees)]
            self._spark.createDataFrame(trees, TREE_COLUMNS).coalesce(1).write.parquet(f"{path}/models/{k}")
        self.levels.write.mode("errorifexists").parquet(f"{path}/levels")
        self.cv_frame().write.mode("errorifexists").json(f"{path}/cv")
        settings = {name: getattr(self, name) for name in SETTINGS}
        self._spark.createDataFrame([(json.dumps(settings),)], "settings string").write.mode("errorifexists").text(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedRegressor":
        """A saved regressor, ready to predict."""
        settings = json.loads(spark.read.text(f"{path}/settings").first()[0])
        overall, edges = settings.pop("overall"), settings.pop("edges")
        loaded = cls(**settings)
        loaded.overall = [tuple(fold) for fold in overall]
        loaded.edges = edges
        for k in range(len(list_children(spark, f"{path}/models"))):
            rows = spark.read.schema(TREE_COLUMNS).parquet(f"{path}/models/{k}").orderBy("round").collect()
            trees = [Tree([np.array(f) for f in row.features], [np.array(c) for c in row.cuts], np.array(row["values"])) for row in rows]
            run = loaded._gbt(len(trees))
            run.trees = trees
            loaded.models.append(run)
        loaded.levels = spark.read.parquet(f"{path}/levels")
        return loaded

    def cv_frame(self) -> DataFrame:
        """One row of CV metadata: best round, CV MSE, folds and patience."""
        if self.cv is None:
            raise ValueError("model is not cross-validated")
        return self._spark.createDataFrame(
            [(self.cv.best_round, float(self.cv.cv_mse), self.folds, self.patience)],
            "best_round int, cv_mse double, folds int, patience int",
        )
