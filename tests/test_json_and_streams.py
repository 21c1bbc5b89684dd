"""Strict JSON, number text and member order, odd page numbers, and streams over tables of several files."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from vitrine.functions import jsonx
from vitrine.functions.text import json_object_size
from vitrine.operators import encoders, hits, payloads, reports
from vitrine.plans import streams
from vitrine.sources.tables import LISTING_HITS

TEXTS = {
    '{"a":1}': 1, ' {"a" : 1, "b":{}} ': 2, "{}": 0, '{"a":1,"a":2}': 1,
    '{"a":1} junk': 0, '{"a":1}]]garbage': 0, '{"a":1}],7,[1': 0, "{'a':1}": 0, '{"a":NaN}': 0, "[1]": 0, "": 0, None: 0,
}


def test_only_strict_objects_have_members(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "t string").select("t", json_object_size("t").alias("n")).collect()
    assert {r.t: r.n for r in rows} == TEXTS


def test_trailing_text_is_rejected(spark):
    texts = ['[{"hits":[]}]', '[{"hits":[]}]]garbage', "[1] 2", "[1],3", "[1],4]", "1", '"é"']
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(jsonx.strict_parse(F.col("t")).isNotNull().alias("ok")).collect()
    assert [r.ok for r in found] == [True, False, False, False, False, True, True]


def raw_file(spark, hits_text):
    raw = '{"rawResults":[{"hits":' + hits_text + '}],"state":{}}'
    return spark.createDataFrame([("f", raw, False, None)], "file_name string, raw string, legacy boolean, landed_at timestamp")


def test_flattened_values_are_as_written(spark):
    deep = '{"k":' * 14 + "20.0" + "}" * 14
    text = '[{"p": 9.50, "q": 1e2, "a.b": 1, "a": {"b": -0.0, "c": {}}, "l": [ {"z": 1.10, "y": null} ], "t": "é\\u00e9\\n"}, ' + deep + ', {"a": {"b": 1}, "a.b": 2}, 5]'
    found = {(r.hit_pos, r.column): r.value for r in payloads.flatten_records(raw_file(spark, text)).collect()}
    assert found == {
        (0, "p"): "9.50", (0, "q"): "1e2", (0, "a.b"): "-0.0", (0, "l"): '[{"z":1.10,"y":null}]', (0, "t"): '"éé\\n"',
        (1, ".".join("k" * 14)): "20.0", (2, "a.b"): "2"}


def test_a_dotted_value_of_the_wrong_type_gives_null(spark):
    text = '[{"categories.l0":"x","categories":{"l0":["Nested"]}},{"categories.l0":null,"categories":{"l0":["Nested"]}}]'
    parsed = payloads.explode_parsed(payloads.parse_payloads(raw_file(spark, text)))
    assert [r.categories_l0 for r in payloads.project_catalog(parsed).orderBy("hit_pos").collect()] == [None, "Nested"]


def test_facet_numbers_keep_their_text(spark):
    texts = ['{"a": 2.50, "b": 1e2, "c": true, "d": null, "a": 3.0}', '{"a":1} junk', "{'a':1}"]
    rows = spark.createDataFrame([(json.dumps({"file_name": "f", "hit_pos": k, "catalog_attribute_facet": t}),) for k, t in enumerate(texts)], "v string")
    table = rows.select(F.from_json("v", LISTING_HITS).alias("r")).select("r.*")
    assert [(r.hit_pos, r.pos, r.label, r.value) for r in hits.facet_entries(table).orderBy("pos").collect()] == [
        (0, 1, "a", "3.0"), (0, 2, "b", "1e2"), (0, 3, "c", "true"), (0, 4, "d", None)]


def test_names_stay_unique():
    names = encoders.unique_names(["a", "A", "a 2", "A 2", "a_2"])
    assert len({n.lower() for n in names}) == 5 and names[0] == "a"


def test_label_names_stay_unique(spark):
    labels = spark.createDataFrame([(t,) for t in ("a", "A", "a 2", "A 2", "a_2", "b", None)], "label string")
    named = {r.label: r.name for r in encoders.sanitize_labels(labels).collect()}
    assert len({n.lower() for n in named.values()}) == 6 and (named["A"], named["b"]) == ("A", "b")


def test_small_sellers_are_estimated_within_five_percent(spark):
    table = spark.range(45_000).selectExpr("concat('s', id % 3000) AS seller_name", "concat('p', id) AS objectID")
    assert reports.seller_approx_products(table).where("abs(approx_products - 15) > 0.75").isEmpty()


def test_streams_read_tables_of_one_file_and_of_many(spark, tiny_dir, tmp_path):
    for name in ("listing_hits", "crawl_pages", "raw_listings"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (streams.hits_stream_seller_counts, streams.hits_stream_current_state, streams.pages_stream_fetch_state, streams.raw_listings_stream_catalog):
        one, many = (job(spark, str(d)) for d in (tiny_dir, tmp_path))
        assert one.count() == many.count() > 0 and one.exceptAll(many).isEmpty()
