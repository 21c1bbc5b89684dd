"""Catalog and capture reports over listing hits.

Every report is a grouped aggregate whose partial (map-side) phase shrinks a
hot key -- such as the house seller -- before the shuffle. Per-group rankings
use ``row_number() <= k``, which Spark executes as a group limit on both sides
of the exchange.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.text import nan_to_null, strip_ws, utc_day
from vitrine.operators.history import change_intervals
from vitrine.operators.hits import distinct_hits, product_rows, source_fields
from vitrine.operators.relational import dedup_first, exact_medians

DEFAULT_CUT = datetime(2026, 3, 16, tzinfo=timezone.utc)


def seller_of(c: str = "seller_name") -> Column:
    return strip_ws(c)


def catalog_from_hits(hits: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One product row per non-NULL objectID: the first hit by file then position.

    With ``columns``, only those product columns are derived, and only the
    hit fields they need are carried through the dedup, so the scan reads
    just those fields.
    """
    if columns is not None:
        fields = {"objectID", "file_name", "hit_pos"}
        for c in columns:
            fields.update(source_fields(c))
        hits = hits.select(*[c for c in hits.columns if c in fields])
    first = dedup_first(hits.where(F.col("objectID").isNotNull()))
    return product_rows(first, only=columns)


def seller_hit_stats(hits: DataFrame) -> DataFrame:
    price = nan_to_null("price")
    return (
        distinct_hits(hits, ["objectID", "price", "seller_name"])
        .groupBy(seller_of().alias("seller"))
        .agg(
            F.count(F.lit(1)).alias("n_hits"),
            F.count_distinct("objectID").alias("n_products"),
            F.avg(price).alias("avg_price"),
            F.max(price).alias("max_price"),
        )
    )


def duplicate_listings_report(hits: DataFrame) -> DataFrame:
    price = nan_to_null("price")
    return (
        distinct_hits(hits.where(F.col("objectID").isNotNull()), ["objectID", "price", "seller_name"])
        .groupBy("objectID")
        .agg(
            F.count_distinct("file_name").alias("n_files"),
            F.count(F.lit(1)).alias("n_hits"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            F.count_distinct(seller_of()).alias("n_sellers"),
        )
        .where(F.col("n_files") >= 2)
    )


def category_hierarchy_counts(catalog: DataFrame) -> DataFrame:
    """Products per (l0, l1), per l0 and in total, as one rollup."""
    gid = F.grouping_id("categories_l0", "categories_l1")
    return (
        catalog.rollup("categories_l0", "categories_l1")
        .agg(F.count(F.lit(1)).alias("n_products"), F.avg("price").alias("avg_price"), gid.alias("gid"))
        .select(
            F.when(F.col("gid") == 0, "l0_l1").when(F.col("gid") == 1, "l0").otherwise("all")
            .alias("grouping"),
            "categories_l0",
            "categories_l1",
            "n_products",
            "avg_price",
        )
    )


def brand_share_by_category(catalog: DataFrame, k: int = 5) -> DataFrame:
    """Top-k brands (case-insensitive) per top-level category by product share."""
    rows = catalog.where(F.col("categories_l0").isNotNull()).select(
        "categories_l0", F.lower(strip_ws("brand_name")).alias("brand")
    )
    per_brand = rows.groupBy("categories_l0", "brand").agg(F.count(F.lit(1)).alias("n_products"))
    totals = rows.groupBy("categories_l0").agg(F.count(F.lit(1)).alias("total"))
    ranking = Window.partitionBy("categories_l0").orderBy(F.col("n_products").desc(),
                                                          F.col("brand").asc())
    return (
        per_brand.where(F.col("brand").isNotNull())
        .withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= k)
        .join(totals, "categories_l0")
        .select(
            "categories_l0",
            F.col("rank").cast("int").alias("rank"),
            "brand",
            "n_products",
            (F.col("n_products") / F.col("total")).alias("share"),
        )
    )


def price_outliers_by_category(catalog: DataFrame, factor: float = 10.0) -> DataFrame:
    """Products priced above ``factor`` times the exact median of their leaf category."""
    priced = catalog.where(F.col("categories_last").isNotNull() & F.col("price").isNotNull())
    medians = exact_medians(priced, "categories_last", "price")
    return (
        priced.select("objectID", "categories_last", "price")
        .join(medians, "categories_last")
        .where(F.col("price") > F.lit(factor) * F.col("median"))
        .select("objectID", "categories_last", "price", "median",
                (F.col("price") / F.col("median")).alias("ratio"))
    )


def seller_category_matrix(catalog: DataFrame) -> DataFrame:
    pairs = catalog.groupBy(seller_of().alias("seller"), "categories_l0").agg(
        F.count(F.lit(1)).alias("n_products")
    )
    seller_total = F.sum("n_products").over(Window.partitionBy("seller"))
    return pairs.select("seller", "categories_l0", "n_products",
                        (F.col("n_products") / seller_total).alias("share"))


def catalog_snapshot_diff(hits: DataFrame, cut: datetime = DEFAULT_CUT) -> DataFrame:
    """Latest price per product before and after ``cut``, with a change status."""
    in_a = F.col("captured_at") < F.lit(cut)
    latest = F.struct("captured_at", "file_name", "hit_pos", nan_to_null("price").alias("price"))
    snap = (
        hits.where(F.col("objectID").isNotNull())
        .groupBy("objectID")
        .agg(
            F.max(F.when(in_a, latest)).alias("a"),
            F.max(F.when(~in_a, latest)).alias("b"),
        )
    )
    a_price, b_price = F.col("a.price"), F.col("b.price")
    status = (
        F.when(F.col("a").isNull(), "new")
        .when(F.col("b").isNull(), "gone")
        .when(~a_price.eqNullSafe(b_price), "changed")
        .otherwise("same")
    )
    return snap.select("objectID", status.alias("status"),
                       a_price.alias("price_a"), b_price.alias("price_b"))


def price_change_history(hits: DataFrame) -> DataFrame:
    """Price validity intervals per product, placed by capture time.

    Runs as a distributed ordered scan (``change_intervals``), so a product
    captured on a large share of all pages is spread over many tasks.
    """
    priced = distinct_hits(
        hits.where(F.col("objectID").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price")),
        ["objectID", "captured_at", "price"],
    )
    changes = change_intervals(priced, "objectID", ["captured_at", "file_name", "hit_pos"],
                               "price", "captured_at")
    return changes.select("objectID", "valid_from", "valid_to", "price",
                          F.col("prev_value").alias("prev_price"))


def facet_label_stats(entries: DataFrame) -> DataFrame:
    """Per facet label: hits carrying it, NULL values, distinct values, top value."""
    per_value = entries.groupBy("label", "value").agg(F.count(F.lit(1)).alias("n"))
    has_value = F.col("value").isNotNull()
    return per_value.groupBy("label").agg(
        F.sum("n").alias("n_hits"),
        F.coalesce(F.sum(F.when(~has_value, F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.count("value").alias("n_distinct"),
        F.min_by(F.col("value"), F.when(has_value, F.struct((-F.col("n")).alias("m"), "value")))
        .alias("top_value"),
    )


def daily_capture_stats(hits: DataFrame) -> DataFrame:
    """Per UTC day: hits, distinct products and sellers, and the top seller's share."""
    rows = distinct_hits(hits, ["captured_at", "objectID", "seller_name"]).select(
        utc_day("captured_at").alias("day"), "objectID", seller_of().alias("seller")
    )
    per_seller = rows.groupBy("day", "seller").agg(F.count(F.lit(1)).alias("n"))
    by_seller = per_seller.groupBy("day").agg(
        F.sum("n").alias("n_hits"),
        F.count("seller").alias("n_sellers"),
        F.max(F.when(F.col("seller").isNotNull(), F.col("n"))).alias("top_n"),
    )
    products = rows.groupBy("day").agg(F.count_distinct("objectID").alias("n_products"))
    return by_seller.join(products, "day").select(
        "day", "n_hits", "n_products", "n_sellers",
        (F.col("top_n") / F.col("n_hits")).alias("top_seller_share"),
    )


def seller_approx_products(hits: DataFrame, log_registers: int = 14) -> DataFrame:
    """Per seller: exact hit count and a HyperLogLog estimate of its distinct products, exact for small sellers."""
    return hits.groupBy(seller_of().alias("seller")).agg(
        F.count(F.lit(1)).alias("n_hits"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("objectID", log_registers)), F.lit(0)).alias("approx_products"),
    )


def brand_variants(hits: DataFrame) -> DataFrame:
    """Brand spellings that differ only by case or surrounding white space.

    Per normalised brand (stripped, lower-cased) with two or more distinct raw
    spellings among distinct hits: the spellings in binary order and the hit
    count. Spellings are counted per (brand, spelling) first, so only the
    distinct spellings of a brand -- never its hits -- are gathered.
    """
    rows = distinct_hits(hits, ["brand_name"]).where(F.col("brand_name").isNotNull())
    spellings = rows.groupBy(F.lower(strip_ws("brand_name")).alias("brand"), "brand_name").agg(
        F.count(F.lit(1)).alias("n"))
    return (spellings.groupBy("brand")
            .agg(F.count(F.lit(1)).alias("n_variants"),
                 F.array_sort(F.collect_list("brand_name")).alias("variants"),
                 F.sum("n").alias("n_hits"))
            .where(F.col("n_variants") >= 2))


def _seller_prices(hits: DataFrame, *others: str) -> DataFrame:
    """Distinct hits with a product, a seller and a finite price above 0, and any ``others`` of their fields."""
    price = F.col("price")
    usable = price.isNotNull() & ~F.isnan(price) & (price > 0) & (price < float("inf"))
    rows = hits.where(F.col("objectID").isNotNull() & F.col("seller_name").isNotNull() & usable)
    return distinct_hits(rows, ["objectID", "seller_name", "price", "captured_at", *others]).withColumn("seller", seller_of())


def seller_price_competition(hits: DataFrame) -> DataFrame:
    """How each seller's current prices compare with other sellers' prices of the same products.

    Hits are first reduced to one offer per seller and product, so a product's
    window holds at most one row per seller.
    """
    offers = _seller_prices(hits).groupBy("objectID", "seller").agg(
        F.max_by("price", F.struct("captured_at", "file_name", "hit_pos")).alias("price"))
    by_price = Window.partitionBy("objectID").orderBy("price", "seller")
    # The cheapest offer competes with the next one, all others with the cheapest.
    other = F.when(F.row_number().over(by_price) == 1, F.lead("price").over(by_price)).otherwise(
        F.first("price").over(by_price))
    compared = offers.select("seller", "price", other.alias("other"))
    contested = F.count("other")
    cheapest = F.count_if(F.col("price") <= F.col("other"))
    return compared.groupBy("seller").agg(
        F.count(F.lit(1)).alias("n_offers"),
        contested.alias("n_contested"),
        cheapest.alias("n_cheapest"),
        F.try_divide(cheapest, contested).alias("cheapest_share"),
        F.avg(F.col("price") / F.col("other")).alias("mean_price_ratio"),
    )


def seller_price_index(hits: DataFrame) -> DataFrame:
    """Daily chained price index per seller over the products it lists on consecutive days."""
    daily = _seller_prices(hits).groupBy("seller", "objectID", utc_day("captured_at").alias("day")).agg(
        F.avg("price").alias("price"))
    by_day = Window.partitionBy("seller", "objectID").orderBy("day")
    follows = F.lag("day").over(by_day) == F.date_sub("day", 1)
    change = F.when(follows, F.log("price") - F.log(F.lag("price").over(by_day)))
    links = daily.select("seller", "day", change.alias("change")).groupBy("seller", "day").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count("change").alias("n_matched"),
        F.avg("change").alias("log_link"),
    )
    so_far = F.sum(F.coalesce("log_link", F.lit(0.0))).over(Window.partitionBy("seller").orderBy("day"))
    return links.select("seller", "day", "n_products", "n_matched", F.exp("log_link").alias("link"),
                        (100 * F.exp(so_far)).alias("price_index"))


#: How far back an earlier price counts for an announced discount.
PRIOR_DAYS = 30


def promotion_price_check(hits: DataFrame) -> DataFrame:
    """Every promotion with the seller's own lowest price of the 30 days before it and the discount that this leaves.

    A promotion is an unbroken run of a seller's offers of one product with a discount above 0.
    """
    offers = _seller_prices(hits, "discount").withColumn("at", F.unix_micros("captured_at"))
    of_seller = Window.partitionBy("objectID", "seller")
    in_order = of_seller.orderBy("captured_at", "file_name", "hit_pos")
    promoted = F.coalesce(nan_to_null(F.col("discount")) > 0, F.lit(False))
    before = of_seller.orderBy("at").rangeBetween(-PRIOR_DAYS * 86_400_000_000, -1)
    marked = offers.select("*", promoted.alias("promoted"), F.min("price").over(before).alias("prior_price"))
    # Offers without a discount in between number the runs.
    runs = marked.withColumn("run", F.count_if(~F.col("promoted")).over(in_order)).where("promoted")
    first = F.struct("captured_at", "file_name", "hit_pos", "discount", "price", "prior_price")
    return runs.groupBy("objectID", "seller", "run").agg(
        F.min(first).alias("first"), F.max("captured_at").alias("ended_at"), F.count(F.lit(1)).alias("n_offers"),
    ).select(
        "first.file_name", "first.hit_pos", "objectID", "seller", F.col("first.captured_at").alias("started_at"), "ended_at", "n_offers",
        "first.discount", "first.price", "first.prior_price", (100 * (1 - F.col("first.price") / F.col("first.prior_price"))).alias("real_discount"))
