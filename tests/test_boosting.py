"""Boosted regression: held-out accuracy, fold layout and the fitted-model check."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.operators import boosting, trees
from vitrine.operators.boosting import BoostedRegressor
from vitrine.operators.trees import Boosting, JointSums, Tree, leaves
from vitrine.plans import training


def test_held_out_error_beats_half_the_variance(spark, small_dir):
    out = training.boost_predict(spark, small_dir)
    stats = out.agg(F.avg((F.col("prediction") - F.col("label")) ** 2).alias("mse"),
                    F.var_pop("label").alias("var"),
                    F.count(F.when(F.col("prediction").isNull(), 1)).alias("nulls")).first()
    assert stats["nulls"] == 0
    assert stats["mse"] <= 0.5 * stats["var"]
    assert out.count() == training.training_rows(spark, small_dir).where(training.is_holdout()).count()


def test_cross_validation_meets_the_bound_and_folds_cover_rows(spark, small_dir):
    rows = training.training_rows(spark, small_dir)
    reg = training._regressor()
    cv = reg.cross_validate(rows)
    var = rows.agg(F.var_pop("label")).first()[0]
    assert cv.cv_mse <= 0.5 * var
    assert cv.curve_mean[cv.best_round - 1] == min(cv.curve_mean)
    assert all(m >= cv.cv_mse for m in cv.curve_mean[cv.best_round:])
    folds = reg.fold_assignment(rows)
    assert folds.count() == rows.count() == folds.select("row_id").distinct().count()
    assert {r["fold"] for r in folds.select("fold").distinct().collect()} == set(range(5))


def test_predict_without_a_model_fails(spark, tiny_dir):
    reg = BoostedRegressor(["seller_name"], ["price"])
    with pytest.raises(ValueError):
        reg.predict(training.training_rows(spark, tiny_dir))
    with pytest.raises(ValueError):
        BoostedRegressor(["seller_name"], ["price"], params={"num_leaves": 31})


def test_saved_regressor_scores_wide_and_unseen_categories(spark, tmp_path):
    # 300 sellers made up for the test: the label depends on the seller alone, not on its name's order.
    level = F.pmod(F.xxhash64("seller_name"), F.lit(7)).cast("double")
    rows = spark.range(6000).select(F.col("id").alias("row_id"), F.concat(F.lit("s"), F.col("id") % 300).alias("seller_name"),
                                    F.when(F.col("id") % 9 > 0, F.col("id") % 4).alias("size")).withColumn("label", level)
    reg = BoostedRegressor(["seller_name"], ["size"], first_budget=8, max_rounds=8).fit(rows)
    assert reg.cv.cv_mse < 0.2 * rows.agg(F.var_pop("label")).first()[0]
    reg.save(str(tmp_path / "model"))
    loaded = BoostedRegressor.load(spark, str(tmp_path / "model"))
    new = spark.createDataFrame([(1, "s1", 2.0), (2, "s1", 2.0), (3, "nobody", float("nan")), (4, None, None)],
                                "row_id long, seller_name string, size double")
    scores = lambda model: {r["row_id"]: r["prediction"] for r in model.predict(new, keep=["row_id"]).collect()}
    assert scores(loaded) == scores(reg)
    assert scores(loaded)[1] == scores(loaded)[2]
    assert all(0 <= score <= 6 for score in scores(loaded).values())


def test_a_larger_budget_goes_on_from_the_fitted_trees(spark, tmp_path, monkeypatch):
    level = F.pmod(F.xxhash64("id"), F.lit(9)).cast("double")
    rows = spark.range(2000).select(F.col("id").alias("row_id"), level.alias("x"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5)).alias("y"))
    rows = rows.withColumn("label", F.col("x") * F.col("y") + F.pmod(F.xxhash64("row_id", F.lit(2)), F.lit(3)))
    fitted = []
    plain = BoostedRegressor._gbt
    monkeypatch.setattr(BoostedRegressor, "_gbt", lambda self, rounds: fitted.append(rounds) or plain(self, rounds))
    make = lambda budget: BoostedRegressor([], ["x", "y"], params={"max_depth": 2}, folds=2, first_budget=budget, max_rounds=24, patience=24)
    staged = make(6).fit(rows)
    assert fitted[:6] == [6, 6, 6, 6, 12, 12] and sum(staged.cv.stages) == staged.cv.best_round == sum(fitted[6:])
    assert staged.cv.cv_mse < 1.15 * make(24).cross_validate(rows).cv_mse
    staged.save(str(tmp_path / "model"))
    scores = lambda model: [r["prediction"] for r in model.predict(rows, keep=["row_id"]).orderBy("row_id").collect()]
    assert scores(BoostedRegressor.load(spark, str(tmp_path / "model"))) == scores(staged)
    assert len(staged.models) > 1


def test_all_ensembles_grow_in_the_same_passes(spark, monkeypatch):
    rows = spark.range(3000).select(F.col("id").alias("row_id"), (F.col("id") % 11).alias("x"), F.pmod(F.xxhash64("id"), F.lit(7)).alias("y"))
    rows = rows.withColumn("label", (F.col("x") * F.col("y")).cast("double"))
    passes = []
    plain = Boosting._sums
    monkeypatch.setattr(Boosting, "_sums", lambda self, *of: passes.append(len(self.columns)) or plain(self, *of))
    reg = BoostedRegressor([], ["x", "y"], params={"max_depth": 3}, max_rounds=10).fit(rows)
    # One pass per level and round, and one for the last losses: five folds and the whole table share them.
    assert passes == [6] * (10 * 3 + 1)
    assert len(reg.cv.curve_mean) == 10 and reg.cv.curve_mean[-1] < reg.cv.curve_mean[0]


def test_blocks_are_written_anew_every_few_rounds_only(spark, monkeypatch):
    rows = spark.range(3000).select(F.col("id").alias("row_id"), (F.col("id") % 11).alias("x"), F.pmod(F.xxhash64("id"), F.lit(7)).alias("y"))
    rows = rows.withColumn("label", (F.col("x") * F.col("y")).cast("double"))
    kept = []
    plain = Boosting._keep
    monkeypatch.setattr(Boosting, "_keep", lambda self, blocks: kept.append(self.rounds) or plain(self, blocks))
    curve = lambda: BoostedRegressor([], ["x", "y"], params={"max_depth": 3}, max_rounds=7).fit(rows).cv.curve_mean
    seldom = curve()
    assert kept == [0, 3, 6]
    # What is left of the labels is the same as when every round writes it.
    monkeypatch.setattr(trees, "KEPT_ROUNDS", 1)
    assert np.allclose(seldom, curve(), rtol=1e-12)


def test_a_tree_cuts_where_the_error_falls_most(spark):
    rows = spark.range(400).select(F.col("id").alias("row_id"), F.when(F.col("id") % 4 > 0, F.col("id") % 4).alias("x"))
    rows = rows.withColumn("label", F.when(F.col("x").isNull(), 9.0).when(F.col("x") > 2, 5.0).otherwise(1.0))
    reg = BoostedRegressor([], ["x"], params={"max_depth": 2}, max_rounds=1).fit(rows)
    wrong = reg.predict(rows, keep=["label"]).where(F.abs(F.col("prediction") - F.col("label")) > 1e-9)
    assert wrong.count() == 0 and reg.cv.cv_mse < 1e-9


def test_later_rows_do_not_influence_the_model(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(training, "_regressor", lambda: BoostedRegressor(
        training.CATEGORICAL_FEATURES, training.NUMERIC_FEATURES, first_budget=6, max_rounds=6))
    rows, captures = training.training_rows(spark, small_dir), training.training_captures(spark, small_dir)
    report = training.out_of_time_report(rows, captures, training.OUT_OF_TIME_CUT, str(tmp_path / "a")).collect()
    times = captures.groupBy("row_id").agg(F.max("captured_at").alias("at"))
    later = rows.join(times.where(F.col("at") >= F.lit(training.OUT_OF_TIME_CUT)), "row_id")
    assert sum(r["n_rows"] for r in report) == later.count()
    shifted = later.select(*[F.col(c) if c != "label" else (F.col(c) + 100).alias(c) for c in rows.columns])
    moved = rows.join(later.select("row_id"), "row_id", "left_anti").unionByName(shifted)
    again = training.out_of_time_report(moved, captures.union(captures), training.OUT_OF_TIME_CUT, str(tmp_path / "b")).collect()
    assert {r["day"]: round(r["bias"] - 100, 6) for r in report} == {r["day"]: round(r["bias"], 6) for r in again}


def test_demand_ranks_have_no_gaps_and_break_ties_by_id(spark):
    scored = spark.createDataFrame([("b", "x", 1.0), ("a", "x", 1.0), ("c", "x", 2.0), ("d", None, 0.5), ("e", None, -1.0)],
                                   "objectID string, categories_l0 string, prediction double")
    rows = {(r["categories_l0"], r["rank"]): (r["objectID"], r["prediction"]) for r in training.demand_ranks(scored).collect()}
    assert rows == {("x", 1): ("c", 2.0), ("x", 2): ("a", 1.0), ("x", 3): ("b", 1.0), (None, 1): ("d", 0.5), (None, 2): ("e", -1.0)}


def test_rows_stay_narrow_however_many_models_learn(spark, small_dir, monkeypatch):
    widths = []
    plain = boosting.blocks
    monkeypatch.setattr(boosting, "blocks", lambda rows, *of: widths.append(len(rows.columns)) or plain(rows, *of))
    reg = BoostedRegressor(training.CATEGORICAL_FEATURES, training.NUMERIC_FEATURES, max_rounds=2).fit(training.training_rows(spark, small_dir))
    # The features, the label and the fold; what each model knows of a category is worked out from them.
    assert widths == [len(training.CATEGORICAL_FEATURES) + len(training.NUMERIC_FEATURES) + 2]
    assert len(reg.edges) == 2 * len(training.CATEGORICAL_FEATURES) + len(training.NUMERIC_FEATURES)


def test_joint_sums_equal_sums_by_feature():
    rng = np.random.default_rng(3)
    sizes, n = [5, 64, 3, 40, 2, 17], 4000
    bins = np.stack([rng.integers(0, size, n) for size in sizes]).astype(np.uint8)
    rest, slot, use = rng.normal(size=n), rng.integers(0, 2, n), np.flatnonzero(rng.random(n) < 0.7)
    columns = [1, 0, 3, 5, 2]
    sums = JointSums(columns, sizes, 2, 1000)
    assert len(sums.groups) < len(columns)
    sums.add(bins, use, slot[use], rest[use])
    found = sums.by_feature(64)
    for f, c in enumerate(columns):
        at = slot[use] * 64 + bins[c][use]
        assert np.array_equal(found[0, f].ravel(), np.bincount(at, minlength=128))
        assert np.allclose(found[1, f].ravel(), np.bincount(at, rest[use], minlength=128))


def test_rows_reach_the_same_leaves_in_shallow_and_deep_trees():
    rng = np.random.default_rng(5)
    bins = rng.integers(0, 9, (4, 500)).astype(np.uint8)
    tree = Tree([rng.integers(0, 4, 2 ** d) for d in range(7)], [rng.integers(0, 9, 2 ** d) for d in range(7)])
    for row, leaf in zip(bins.T, leaves(bins, tree)):
        node = 0
        for feature, cut in zip(tree.features, tree.cuts):
            node = 2 * node + int(row[feature[node]] > cut[node])
        assert node == leaf
