"""Landed listing payloads: scan, quarantine, hit explosion and projection.

A raw listing file carries the site's search-results state as JSON inside a
script text. The load path is: pick one landing per file name, cut the JSON
between the two markers, repair legacy escapes, parse strictly into a VARIANT,
classify failures, explode the first result set's hits and project each hit
onto typed product columns. Everything on the good-row path is a built-in
expression; Python runs only on rejected files, to locate the parse error.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vitrine.functions import jsontext
from vitrine.functions import jsonx as J
from vitrine.functions.payload import payload_slice, repaired_payload
from vitrine.functions.text import distinct_size, first_stripped, matching_size, non_empty, strip_ws
from vitrine.operators.hits import CATEGORY_LEVELS, COPIED_FIELDS, COUNTED_LEVELS, PRODUCT_COLUMNS
from vitrine.operators.relational import dense_ordinal, first_by

MISSING_MARKER = "missing_marker"
INVALID_JSON = "invalid_json"
BAD_SHAPE = "bad_shape"


def first_landings(raw: DataFrame) -> DataFrame:
    """One landing per file name: the earliest, then the smallest raw text."""
    return first_by(raw, ["file_name"], [F.col("landed_at"), F.col("raw")])


def raw_scan(raw: DataFrame) -> DataFrame:
    """Files once each, with their 1-based rank in binary file-name order."""
    files = first_landings(raw)
    ordinals = dense_ordinal(files.select("file_name"), "file_name")
    return files.join(ordinals, "file_name").select(
        "ordinal", "file_name", "raw", "legacy", "landed_at"
    )


def payload_slices(raw: DataFrame) -> DataFrame:
    return raw.select("file_name", "landed_at", "legacy", payload_slice("raw").alias("payload"))


def parse_payloads(files: DataFrame, keep_text: bool = False) -> DataFrame:
    """Classify each file's payload and expose its hits.

    Output columns: file_name, landed_at, reason (NULL when parseable), hits
    (array<variant> of the first result set) and, with ``keep_text``, the
    repaired text of files that failed to parse.
    """
    text = files.select("file_name", "landed_at",
                        repaired_payload("raw", "legacy").alias("_text"))
    first_try = text.withColumn("_doc1", J.strict_parse(F.col("_text")))
    docs = first_try.select("file_name", "landed_at", "_text", J.parse_again(F.col("_text"), F.col("_doc1")).alias("_doc"))
    hits = F.try_variant_get(F.col("_doc"), "$[0].hits", "array<variant>")
    staged = docs.select(
        "file_name", "landed_at", "_text", "_doc", hits.alias("hits"),
    )
    reason = (
        F.when(F.col("_text").isNull(), F.lit(MISSING_MARKER))
        .when(F.col("_doc").isNull(), F.lit(INVALID_JSON))
        .when(F.col("hits").isNull(), F.lit(BAD_SHAPE))
    )
    cols = ["file_name", "landed_at", reason.alias("reason"), "hits"]
    if keep_text:
        cols.append(F.when(reason == INVALID_JSON, F.col("_text")).alias("text"))
    return staged.select(*cols)


def json_quarantine(parsed: DataFrame) -> DataFrame:
    ok = F.col("reason").isNull()
    return parsed.select(
        "file_name", ok.alias("ok"), "reason",
        F.when(ok, F.size("hits")).cast("int").alias("n_hits"),
    )


def explode_parsed(parsed: DataFrame) -> DataFrame:
    """One row per hit of each parseable file: file_name, landed_at, hit_pos, hit."""
    return parsed.select(
        "file_name", "landed_at",
        F.posexplode(F.when(F.col("reason").isNull(), F.col("hits"))).alias("hit_pos", "hit"),
    )


def explode_hits(parsed: DataFrame) -> DataFrame:
    hit = F.col("hit")
    return explode_parsed(parsed).select(
        "file_name",
        F.col("hit_pos").cast("int").alias("hit_pos"),
        J.as_key_text(J.field(hit, "objectID")).alias("objectID"),
        J.as_string(J.field(hit, "title")).alias("title"),
        J.as_double(J.field(hit, "price")).alias("price"),
    )


_NOT_NUMBER = re.compile(r"(?<![\w\"])-?(?:NaN|Infinity)")


def _error_context(text: str | None, width: int = 40) -> str | None:
    """Text around the position where strict JSON parsing fails."""
    if text is None:
        return None

    def reject_constant(token):
        raise ValueError(token)

    try:
        json.loads(text, parse_constant=reject_constant)
        return None
    except json.JSONDecodeError as err:
        pos = err.pos
    except ValueError:
        found = _NOT_NUMBER.search(text)
        pos = found.start() if found else 0
    return text[max(0, pos - width): pos + width]


error_context = F.udf(_error_context, StringType(), useArrow=False)


def payload_rejects(parsed: DataFrame) -> DataFrame:
    """Rejected files with their reason and the text around the parse error."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "landed_at", "reason",
        F.when(F.col("reason") == INVALID_JSON, error_context(F.col("text"))).alias("context"),
    )


# Source field of every product column read from a raw hit. Category and
# banner arrays may sit under a literal dotted key or a nested object.
def _array_field(hit: Column, parent: str, child: str) -> Column:
    # A JSON null reads as an absent value, so it leaves the choice to the nested path.
    present = lambda v: F.when(J.json_type(v) != "VOID", v)
    return J.as_string_array(F.coalesce(present(J.field(hit, f"{parent}.{child}")), J.field(hit, parent, child)))


def _product_expressions() -> tuple[list[Column], list[Column]]:
    """The two projections of ``hit_product_columns`` as Column lists."""
    hit = F.col("hit")
    typed = dict(COPIED_FIELDS)
    typed["title"] = "string"
    typed["brand_image_path"] = "string"
    stage = {f"v_{name}": J.field(hit, name) for name in typed}
    stage["v_fee"] = J.field(hit, "delivery_offers", "min_fee", "as_float")
    stage["v_facet"] = J.field(hit, "catalog_attribute_facet")
    for lvl in CATEGORY_LEVELS:
        stage[f"a_cat_{lvl}"] = _array_field(hit, "categories", lvl)
    stage["a_banner"] = _array_field(hit, "banner", "categories")
    stage["a_thumbs"] = J.as_string_array(J.field(hit, "thumbnails"))
    first = [J.as_key_text(J.field(hit, "objectID")).alias("objectID"),
             *[c.alias(n) for n, c in stage.items()]]

    readers = {"string": J.as_string, "double": J.as_double, "bigint": J.as_long,
               "boolean": J.as_boolean}
    out: dict[str, Column] = {"objectID": F.col("objectID")}
    for name, dtype in typed.items():
        out[name] = readers[dtype](F.col(f"v_{name}"))
    out["title"] = strip_ws(out["title"])
    out["delivery_offers_min_fee"] = J.as_double(F.col("v_fee"))
    for lvl in CATEGORY_LEVELS:
        out[f"categories_{lvl}"] = first_stripped(F.col(f"a_cat_{lvl}"))
    for lvl in COUNTED_LEVELS:
        out[f"n_categories_{lvl}"] = distinct_size(F.col(f"a_cat_{lvl}"))
    out["n_thumbnails"] = F.coalesce(F.size("a_thumbs"), F.lit(0))
    facet = F.try_variant_get(F.col("v_facet"), "$", "map<string,variant>")
    out["n_attributes"] = F.coalesce(F.size(facet), F.lit(0))
    out["n_topsales"] = matching_size(F.col("a_banner"), "topSales")
    out["has_brand_image"] = non_empty(out.pop("brand_image_path"))
    second = [out[n].cast(t).alias(n) for n, t in PRODUCT_COLUMNS]
    return first, second


def hit_product_columns(exploded: DataFrame) -> DataFrame:
    """Project exploded raw hits (column ``hit``) onto the 35 product columns.

    Field values are extracted in a first projection and typed in a second so
    that each JSON value is located once.
    """
    first, second = _product_expressions()
    keep = [c for c in exploded.columns if c != "hit"]
    return exploded.select(*keep, *first).select(*keep, *second)


# Hit fields that feed product columns, as (column, source keys) pairs; a
# column whose sources are all absent from every hit is reported by strict
# projection.
PRODUCT_SOURCES = {
    **{name: [(name,)] for name, _ in COPIED_FIELDS},
    "objectID": [("objectID",)],
    "title": [("title",)],
    "delivery_offers_min_fee": [("delivery_offers", "min_fee", "as_float")],
    **{f"categories_{lvl}": [(f"categories.{lvl}",), ("categories", lvl)] for lvl in CATEGORY_LEVELS},
    **{f"n_categories_{lvl}": [(f"categories.{lvl}",), ("categories", lvl)]
       for lvl in COUNTED_LEVELS},
    "n_thumbnails": [("thumbnails",)],
    "n_attributes": [("catalog_attribute_facet",)],
    "n_topsales": [("banner.categories",), ("banner", "categories")],
    "has_brand_image": [("brand_image_path",)],
}


def absent_sources(exploded: DataFrame) -> list[str]:
    """Product columns whose source field appears in no hit (one aggregate job)."""
    hit = F.col("hit")
    checks = []
    for name, paths in PRODUCT_SOURCES.items():
        present = F.lit(False)
        for keys in paths:
            present = present | J.field(hit, *keys).isNotNull()
        checks.append(F.max(present.cast("int")).alias(name))
    row = exploded.agg(*checks).first()
    return [name for name in PRODUCT_SOURCES if not row[name]]


def project_catalog(exploded: DataFrame, strict: bool = False) -> DataFrame:
    """Every raw hit projected onto the typed product columns, before dedup.

    With ``strict`` the job fails when a column's source field is absent from
    every hit instead of filling typed NULLs.
    """
    if strict:
        missing = absent_sources(exploded)
        if missing:
            raise ValueError(f"source fields absent from every hit: {', '.join(missing)}")
    return hit_product_columns(exploded)


# Top-level hit fields the catalog never uses, plus the roots of the promoted
# nested paths (delivery_offers, prices).
DROPPED_FIELDS = [
    "detail_price", "is_seller_b2b", "is_mmf", "has_3x_payment", "market", "model_markets",
    "is_sample", "has_sample", "image_fullpath", "brand_image_fullpath", "url", "default_title",
    "legacy_unit", "attribute_facet", "top_attributes", "catalog_attribute", "reranking_positions",
    "reranking_positions.alternate", "categories.l3", "categories.l3.id", "categories.last_id",
    "category_slug", "banner.alternate", "experiences", "score", "me_id", "energy_efficiency",
    "seller_id", "brand_id", "categories.l0.id", "categories.l1.id", "categories.l2.id",
    "categories.last.id",
]
PROMOTED_ROOTS = ["delivery_offers", "prices"]


def drop_fields(exploded: DataFrame) -> DataFrame:
    """Sorted top-level keys of each hit that survive the field removal."""
    keys = F.map_keys(F.try_variant_get(F.col("hit"), "$", "map<string,variant>"))
    removed = F.array(*[F.lit(k) for k in PROMOTED_ROOTS + DROPPED_FIELDS])
    kept = F.array_sort(F.array_except(F.coalesce(keys, F.array().cast("array<string>")), removed))
    return exploded.select("file_name", F.col("hit_pos").cast("int").alias("hit_pos"),
                           kept.alias("kept"))


# Nested price and delivery paths of a raw hit that can be lifted to
# top-level columns: (column, keys). The per-item unit is text; the rest are
# numbers.
NESTED_PATHS = [
    ("delivery_offers_min_fee", ("delivery_offers", "min_fee", "as_float")),
    ("delivery_offers_min_time_fee", ("delivery_offers", "min_time_fee", "as_float")),
    ("prices_main_price", ("prices", "main_price")),
    ("prices_secondary_price", ("prices", "secondary_price")),
    ("prices_per_item_actual_price_with_vat",
     ("prices", "per_item", "actual_price", "with_vat", "as_float")),
    ("prices_per_item_actual_price_without_vat",
     ("prices", "per_item", "actual_price", "without_vat", "as_float")),
    ("prices_per_item_retail_price_with_vat",
     ("prices", "per_item", "retail_price", "with_vat", "as_float")),
    ("prices_per_item_retail_price_without_vat",
     ("prices", "per_item", "retail_price", "without_vat", "as_float")),
]
UNIT_PATH = ("prices_per_item_unit", ("prices", "per_item", "unit"))


def raw_hit_paths(exploded: DataFrame) -> DataFrame:
    hit = F.col("hit")
    cols = [J.as_double(J.field(hit, *keys)).alias(name) for name, keys in NESTED_PATHS]
    name, keys = UNIT_PATH
    cols.append(J.as_string(J.field(hit, *keys)).alias(name))
    return exploded.select("file_name", F.col("hit_pos").cast("int").alias("hit_pos"), *cols)


def _first_hits(payload: object) -> list:
    """The hits of a parsed payload's first result set."""
    first = payload[0] if isinstance(payload, list) and payload and not isinstance(payload, jsontext.Members) else None
    hits = dict(first).get("hits") if isinstance(first, jsontext.Members) else None
    return hits if isinstance(hits, list) and not isinstance(hits, jsontext.Members) else []


def flatten_records(files: DataFrame) -> DataFrame:
    """One row per leaf path of each hit: dotted column name and JSON value text.

    Objects are walked to any depth; lists and scalars are leaves with their
    text as written, numbers included. Empty objects give no row. If a literal
    dotted name and a nested path agree, the later one in the text counts.
    Spark's JSON functions rewrite numbers and lose member order, so the
    payload texts are walked in Python, few at a time because they are long.
    """
    @F.udf(returnType="array<struct<hit_pos: int, column: string, value: string>>", useArrow=False)
    def walked(text: str | None) -> list[tuple]:
        return [(pos, column, value) for pos, hit in enumerate(_first_hits(jsontext.parse(text)))
                if isinstance(hit, jsontext.Members) for column, value in jsontext.leaves(hit).items()]

    return files.select("file_name", F.explode(walked(repaired_payload("raw", "legacy"))).alias("leaf")).select("file_name", "leaf.*")


def _json_type(value: str) -> str | None:
    """The JSON type that the text of a leaf shows; None for null."""
    return {"[": "array", '"': "string", "t": "boolean", "f": "boolean", "n": None}.get(value[0], "number")


def field_types(files: DataFrame, cut: datetime) -> DataFrame:
    """Hits per landing period, leaf field and JSON type; a null field counts the period's hits.

    ``files`` holds one landing per name; ``late`` marks those landed at or
    after ``cut``. Each payload is counted before the shuffle.
    """
    @F.udf(returnType="array<struct<field: string, type: string, n: bigint>>", useArrow=False)
    def counted(text: str | None) -> list[tuple]:
        hits = _first_hits(jsontext.parse(text))
        counts = Counter({(None, None): len(hits)})
        for hit in hits:
            if isinstance(hit, jsontext.Members):
                counts.update((field, _json_type(value)) for field, value in jsontext.leaves(hit).items())
        return [(*key, n) for key, n in counts.items()]

    late = (F.col("landed_at") >= F.lit(cut)).alias("late")
    parts = files.select(late, F.explode(counted(repaired_payload("raw", "legacy"))).alias("count")).select("late", "count.*")
    return parts.where("field IS NULL OR type IS NOT NULL").groupBy("late", "field", "type").agg(F.sum("n").alias("n"))


def field_drift(counts: DataFrame) -> DataFrame:
    """Fields that are new, gone or of other types after the cut, from the result of :func:`field_types`."""
    totals = {r.late: r.n for r in counts.where("field IS NULL").collect()}
    periods = {"a": ~F.col("late"), "b": F.col("late")}
    fields = counts.where("field IS NOT NULL").groupBy("field").agg(
        *[F.coalesce(F.sum(F.when(within, F.col("n"))), F.lit(0)).alias(f"n_{p}") for p, within in periods.items()],
        *[F.array_sort(F.collect_set(F.when(within, F.col("type")))).alias(f"types_{p}") for p, within in periods.items()])
    status = (F.when(F.col("n_a") == 0, "new").when(F.col("n_b") == 0, "gone")
              .when(F.col("types_a") != F.col("types_b"), "retyped").otherwise("same"))
    share = lambda p, late: (F.col(f"n_{p}") / F.lit(totals.get(late) or 1)).alias(f"share_{p}")
    return fields.select("field", status.alias("status"), "n_a", "n_b", share("a", False), share("b", True), "types_a", "types_b")
