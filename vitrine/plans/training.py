"""Feature encoding and boosted-regression jobs over ``training_rows``.

The fit set is every row whose ``row_id`` is not a multiple of 5; the
remaining fifth is held out for scoring.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.text import utc_day
from vitrine.operators.boosting import BoostedRegressor
from vitrine.operators.encoders import (
    CategoryAverager,
    CategoryCounter,
    ColumnsRenamer,
    sanitize_labels,
)
from vitrine.operators.history import known_before
from vitrine.operators.hits import facet_entries
from vitrine.operators.relational import dense_ordinal
from vitrine.operators.reports import catalog_from_hits
from vitrine.session import run_folder
from vitrine.sources.tables import listing_hits, training_captures, training_rows

CATEGORICAL_FEATURES = ["seller_name", "brand_name", "categories_l0", "categories_l1", "unit_type"]
NUMERIC_FEATURES = ["price", "discount", "rating", "rating_count", "n_thumbnails", "n_attributes",
                    "n_topsales", "has_free_delivery", "on_sale"]
BOOST_PARAMS = {"learning_rate": 0.2, "max_depth": 4, "max_bin": 64, "min_data_in_leaf": 20, "seed": 7}
#: Columns whose values have a history of their own.
HISTORY_COLUMNS = ["seller_name", "brand_name", "categories_l1"]

OUT_OF_TIME_CUT = datetime(2026, 3, 23, tzinfo=timezone.utc)


def is_holdout():
    """Held-out rows: ``row_id`` a multiple of 5."""
    return (F.col("row_id") % 5) == 0


def fit_rows(df: DataFrame) -> DataFrame:
    return df.where(~is_holdout())


def category_count(spark: SparkSession, tables_dir: str, column: str = "seller_name") -> DataFrame:
    """Each training row's value of ``column`` encoded by its count in the fit set."""
    rows = training_rows(spark, tables_dir)
    model = CategoryCounter(inputCol=column).fit(fit_rows(rows))
    return model.transform(rows.select("row_id", column))


def category_average(spark: SparkSession, tables_dir: str, column: str = "brand_name",
                     average_column: str = "price") -> DataFrame:
    """Each training row's value of ``column`` encoded by the fit-set mean of ``average_column``."""
    rows = training_rows(spark, tables_dir)
    model = CategoryAverager(inputCol=column, averageCol=average_column).fit(fit_rows(rows))
    return model.transform(rows.select("row_id", column, average_column)).select(
        "row_id", column, f"{column}_{average_column}_average")


def encoding_pipeline() -> Pipeline:
    """Count and mean encoders followed by name sanitising, as one reusable pipeline."""
    return Pipeline(stages=[
        CategoryCounter(inputCol="seller_name"),
        CategoryCounter(inputCol="brand_name"),
        CategoryAverager(inputCol="categories_l0", averageCol="price"),
        CategoryAverager(inputCol="seller_name", averageCol="rating"),
        ColumnsRenamer(),
    ])


def feature_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoding pipeline fitted on the fit set, saved, reloaded and applied to all rows."""
    rows = training_rows(spark, tables_dir)
    fitted = encoding_pipeline().fit(fit_rows(rows))
    path = f"{run_folder(spark, 'encoders')}/pipeline"
    fitted.write().save(path)
    reloaded = PipelineModel.load(path)
    return reloaded.transform(rows).select(
        "row_id", "seller_name_count", "brand_name_count", "categories_l0_price_average",
        "seller_name_rating_average")


def training_features_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller, brand and category history of each captured training row, as known before its capture."""
    times = training_captures(spark, tables_dir).groupBy("row_id").agg(F.max("captured_at").alias("captured_at"))
    rows = training_rows(spark, tables_dir).select("row_id", "label", *HISTORY_COLUMNS).join(times, "row_id")
    return known_before(rows, "row_id", "captured_at", HISTORY_COLUMNS, "label")


def sanitize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute facet labels turned into safe, unique ASCII column names."""
    return sanitize_labels(facet_entries(listing_hits(spark, tables_dir)))


def _regressor() -> BoostedRegressor:
    return BoostedRegressor(CATEGORICAL_FEATURES, NUMERIC_FEATURES, label="label",
                            params=BOOST_PARAMS, first_budget=128)


def boost_cv_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validate the round count, refit on all rows and save the model."""
    rows = training_rows(spark, tables_dir)
    base = run_folder(spark, "boosting")
    reg = _regressor()
    reg.fold_assignment(rows).write.parquet(f"{base}/folds")
    reg.fit(rows)
    reg.save(f"{base}/model")
    n_rows = rows.count()
    return reg.cv_frame().select("best_round", "cv_mse", F.lit(n_rows).cast("bigint").alias("n_rows"))


def boost_cv_early_stopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-round mean and spread of the cross-validated loss, with the best round marked."""
    reg = _regressor()
    cv = reg.cross_validate(training_rows(spark, tables_dir))
    rows = [(i + 1, float(m), float(s), i + 1 == cv.best_round)
            for i, (m, s) in enumerate(zip(cv.curve_mean, cv.curve_std))]
    return spark.createDataFrame(rows, "round int, mean_mse double, std_mse double, is_best boolean")


def boost_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions for held-out rows from a model trained on the fit set."""
    rows = training_rows(spark, tables_dir)
    reg = _regressor().fit(fit_rows(rows))
    held = rows.where(is_holdout())
    return reg.predict(held, keep=["row_id", "label"]).select("row_id", "prediction", "label")


def saved_regressor(rows: DataFrame, path: str) -> BoostedRegressor:
    """Train on ``rows``, save to ``path`` and return the regressor loaded from there."""
    _regressor().fit(rows).save(path)
    return BoostedRegressor.load(rows.sparkSession, path)


def out_of_time_report(rows: DataFrame, captures: DataFrame, cut: datetime, model_path: str) -> DataFrame:
    """Errors per UTC day on rows last captured at or after ``cut``, of a model trained on the earlier ones."""
    times = captures.groupBy("row_id").agg(F.max("captured_at").alias("captured_at"))
    timed = rows.join(times, "row_id")
    model = saved_regressor(timed.where(F.col("captured_at") < F.lit(cut)), model_path)
    later = timed.where(F.col("captured_at") >= F.lit(cut)).withColumn("day", utc_day("captured_at"))
    error = F.col("prediction") - F.col("label")
    return model.predict(later, keep=["day", "label"]).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("label").alias("label_mean"),
        F.avg(error * error).alias("mse"), F.avg(error).alias("bias"))


def boost_out_of_time_report(spark: SparkSession, tables_dir: str, cut: datetime = OUT_OF_TIME_CUT) -> DataFrame:
    """Whether the demand regressor holds up on captures later than those it was trained on."""
    return out_of_time_report(training_rows(spark, tables_dir), training_captures(spark, tables_dir), cut,
                              f"{run_folder(spark, 'out-of-time')}/model")


def demand_ranks(scored: DataFrame) -> DataFrame:
    """Place of each product within its top-level category, highest prediction first, then by objectID.

    All products are ranked at once over range partitions, so a category that
    holds most of them is spread over many tasks.
    """
    place = F.struct("categories_l0", (-F.col("prediction")).alias("low"), "objectID")
    ordered = dense_ordinal(scored.select(place.alias("place")), "place")
    firsts = ordered.groupBy(F.col("place.categories_l0").alias("category")).agg(F.min("ordinal").alias("first"))
    return ordered.join(firsts, F.col("place.categories_l0").eqNullSafe(F.col("category"))).select(
        "place.objectID", "place.categories_l0", (-F.col("place.low")).alias("prediction"),
        (F.col("ordinal") - F.col("first") + 1).alias("rank"))


def catalog_demand_scores(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Predicted demand of every catalog product and its rank within its top-level category.

    ``model_path`` names a saved regressor; without it one is trained on all training rows and saved.
    """
    base = run_folder(spark, "demand")
    model = BoostedRegressor.load(spark, model_path) if model_path else saved_regressor(
        training_rows(spark, tables_dir), f"{base}/model")
    catalog = catalog_from_hits(listing_hits(spark, tables_dir), ["objectID", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES])
    products = catalog.withColumn("rating_count", F.coalesce("rating_count", F.lit(0)))
    scored = model.predict(products, keep=["objectID", "categories_l0"])
    scored.write.parquet(f"{base}/scores")
    return demand_ranks(spark.read.schema(scored.schema).parquet(f"{base}/scores"))


# Reference SQL (DuckDB) for the encoders, used as tests of the jobs above.
SELLER_COUNT_ENCODING_SQL = """
WITH fit AS (SELECT seller_name, count(*) AS n FROM training_rows
             WHERE row_id % 5 <> 0 AND seller_name IS NOT NULL GROUP BY 1)
SELECT t.row_id, t.seller_name, coalesce(f.n, 0) AS seller_name_count
FROM training_rows t LEFT JOIN fit f ON t.seller_name = f.seller_name
"""

BRAND_PRICE_ENCODING_SQL = """
WITH fit AS (SELECT brand_name, avg(CASE WHEN isnan(price)
                             OR lower(CAST(price AS VARCHAR)) LIKE '%nan%'
                             THEN NULL ELSE price END) AS m
             FROM training_rows WHERE row_id % 5 <> 0 AND brand_name IS NOT NULL GROUP BY 1)
SELECT t.row_id, t.brand_name, coalesce(f.m, 0.0) AS brand_name_price_average
FROM training_rows t LEFT JOIN fit f ON t.brand_name = f.brand_name
"""

ENCODED_FEATURES_SQL = """
WITH fit AS (SELECT * FROM training_rows WHERE row_id % 5 <> 0),
s AS (SELECT seller_name, count(*) AS n FROM fit WHERE seller_name IS NOT NULL GROUP BY 1),
b AS (SELECT brand_name, count(*) AS n FROM fit WHERE brand_name IS NOT NULL GROUP BY 1),
c AS (SELECT categories_l0, avg(CASE WHEN isnan(price)
                             OR lower(CAST(price AS VARCHAR)) LIKE '%nan%'
                             THEN NULL ELSE price END) AS m
      FROM fit WHERE categories_l0 IS NOT NULL GROUP BY 1),
r AS (SELECT seller_name, avg(CASE WHEN isnan(rating)
                             OR lower(CAST(rating AS VARCHAR)) LIKE '%nan%'
                             THEN NULL ELSE rating END) AS m
      FROM fit WHERE seller_name IS NOT NULL GROUP BY 1)
SELECT t.row_id, coalesce(s.n, 0) AS seller_name_count, coalesce(b.n, 0) AS brand_name_count,
       coalesce(c.m, 0.0) AS categories_l0_price_average,
       coalesce(r.m, 0.0) AS seller_name_rating_average
FROM training_rows t
LEFT JOIN s ON t.seller_name = s.seller_name LEFT JOIN b ON t.brand_name = b.brand_name
LEFT JOIN c ON t.categories_l0 = c.categories_l0 LEFT JOIN r ON t.seller_name = r.seller_name
"""

_AS_OF_SQL = """(SELECT count(*) FROM timed e WHERE e.{0} = t.{0} AND e.captured_at < t.captured_at) AS {0}_count,
       coalesce((SELECT avg(e.label) FROM timed e
                 WHERE e.{0} = t.{0} AND e.captured_at < t.captured_at AND NOT isnan(e.label)), 0) AS {0}_label_average"""
FEATURES_AS_OF_SQL = f"""
WITH times AS (SELECT row_id, max(captured_at) AS captured_at FROM training_captures GROUP BY row_id),
timed AS (SELECT * FROM training_rows JOIN times USING (row_id))
SELECT row_id, captured_at,
       {(","+chr(10)+"       ").join(_AS_OF_SQL.format(c) for c in HISTORY_COLUMNS)}
FROM timed t
"""
