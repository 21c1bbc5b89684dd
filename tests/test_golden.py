"""Golden cases for the column helpers and operators, on rows built here."""

from __future__ import annotations

import math

import pytest

from vitrine.functions.payload import escape_repair, payload_slice, quote_repair
from vitrine.functions.text import (
    distinct_size,
    first_stripped,
    matching_size,
    non_empty,
    safe_size,
    strip_ws,
)
from vitrine.operators import payloads as P
from vitrine.operators.boosting import stopping_round
from vitrine.operators.encoders import CategoryAverager, CategoryCounter, sanitize_name, unique_names
from vitrine.operators.relational import dedup_first, dense_ordinal, exact_medians, union_by_name
from vitrine.operators.schema import categorical_stats, downcast_plan


def one(spark, value, dtype):
    return spark.createDataFrame([(value,)], f"v {dtype}")


def col_values(df, name="r"):
    return [r[name] for r in df.collect()]


# ---------------------------------------------------------------- payloads

def test_payload_slice_rules(spark):
    rows = [
        ('x{"rawResults":[1],"state":{}', "[1]"),
        ("[]", None),
        ('{"rawResults":[1],"state":{"a":1},"state":{"b":2}', '[1],"state":{"a":1}'),
        (',"state":{"a":1}{"rawResults":[1]', None),
        ('{"rawResults":,"state":{', ""),
    ]
    df = spark.createDataFrame(rows, "raw string, want string")
    got = df.select(payload_slice("raw").alias("r"), "want").collect()
    assert [r["r"] for r in got] == [r["want"] for r in got]


def test_quote_and_escape_repair(spark):
    df = spark.createDataFrame([("a12\\\\\\\" b", "c\\x9cur\\xa0x", "\\x86 \\X82 \\x80\\U0001fa91")],
                               "q string, e string, k string")
    r = df.select(quote_repair("q").alias("q"), escape_repair("e").alias("e"),
                  escape_repair("k").alias("k")).first()
    assert r["q"] == "a12 b"
    assert r["e"] == "coeur x"
    assert r["k"] == "\\x86 \\X82 _"


def test_every_kind_of_escape_text(spark):
    text = (r"\x82 \x83 \x85 \x87 \x88 \x8a|\x8b\x8c|\x92\U001000b6|\x9c \x9d|\x9e|a\xa0b|\U0001fa91\U0010fc00\U0010fc14"
            r"|\x80\x81\x84\x89\x8d|\x86\x9a\x9b")
    got = spark.createDataFrame([(text,)], "t string").select(escape_repair("t")).first()[0]
    assert got == r"é â à ç à è|__|''|oe oe|u|a b|___||\x86\x9a\x9b"


def test_legacy_file_gives_one_hit(spark):
    raw = ("['window.s={\"rawResults\":[{\"hits\":[{\"objectID\":\"1\",\"title\":\" L\\'\\x82tau 12\\\\\" \","
           "\"price\":9.5}]},{\"hits\":[{\"objectID\":\"9\"}]}],\"state\":{\"page\":0}}']")
    files = spark.createDataFrame([("a-page-1.json", raw, True, None)],
                                  "file_name string, raw string, legacy boolean, landed_at timestamp")
    parsed = P.parse_payloads(files)
    rows = P.hit_product_columns(P.explode_parsed(parsed)).collect()
    assert len(rows) == 1
    assert (rows[0]["objectID"], rows[0]["title"], rows[0]["price"]) == ("1", "L'étau 12", 9.5)


def test_quarantine_reasons(spark):
    rows = [
        ("a", "[]", False),                                            # no marker
        ("b", '{"rawResults":[{"hits":[{"x":NaN}]}],"state":{}', False),  # NaN is not JSON
        ("c", '{"rawResults":[{"hits":[]}] x,"state":{}', False),        # trailing text
        ("d", '{"rawResults":[{"nohits":[]}],"state":{}', False),        # no hits array
        ("e", '{"rawResults":[{"hits":[]}],"state":{}', False),          # empty hits are fine
        ("f", '{"rawResults":[{"hits":[{"t":"\\x86"}]}],"state":{}', True),  # unlisted escape
    ]
    files = spark.createDataFrame([(f, r, lg, None) for f, r, lg in rows],
                                  "file_name string, raw string, legacy boolean, landed_at timestamp")
    got = {r["file_name"]: (r["reason"], r["n_hits"])
           for r in P.json_quarantine(P.parse_payloads(files)).collect()}
    assert got == {"a": ("missing_marker", None), "b": ("invalid_json", None),
                   "c": ("invalid_json", None), "d": ("bad_shape", None), "e": (None, 0),
                   "f": ("invalid_json", None)}


def test_wrong_json_types_read_as_null(spark):
    raw = ('{"rawResults":[{"hits":[{"objectID":12,"title":5,"price":"3.5","model_id":2.0,'
           '"rating":4,"on_sale":"true","categories":{"l0":[" A","A","A"]},'
           '"categories.l1":["x"],"catalog_attribute_facet":{"a":1,"b":null}}]}],"state":{}')
    files = spark.createDataFrame([("a", raw, False, None)],
                                  "file_name string, raw string, legacy boolean, landed_at timestamp")
    r = P.hit_product_columns(P.explode_parsed(P.parse_payloads(files))).first()
    assert (r["objectID"], r["title"], r["price"], r["model_id"]) == ("12", None, None, None)
    assert (r["rating"], r["on_sale"]) == (4.0, None)
    assert (r["categories_l0"], r["n_categories_l0"], r["categories_l1"]) == ("A", 2, "x")
    assert r["n_attributes"] == 2 and r["n_thumbnails"] == 0 and r["has_brand_image"] is False


# -------------------------------------------------------------- text/arrays

def test_strip_text(spark):
    df = spark.createDataFrame([("\t A  b \n",), ("   ",), (None,), (" x\u001c",)], "t string")
    assert col_values(df.select(strip_ws("t").alias("r"))) == ["A  b", "", None, "x"]


def test_array_counts_and_flags(spark):
    df = spark.createDataFrame(
        [(["a", "b"], [" A", "A", "A"], ["topSales_1", "x", "topsales"], "x.png"),
         ([], [], ["topSales", None], ""),
         (None, None, None, None)],
        "t array<string>, c array<string>, b array<string>, img string")
    got = df.select(safe_size("t").alias("n"), distinct_size("c").alias("d"),
                    first_stripped("c").alias("p"), matching_size("b", "topSales").alias("s"),
                    non_empty("img").alias("f")).collect()
    assert [tuple(r) for r in got] == [(2, 2, "A", 1, True), (0, 0, None, 0, False),
                                       (0, 0, None, 0, False)]


def test_null_element_counts_once(spark):
    df = spark.createDataFrame([(["a", None, None, "a"],)], "c array<string>")
    assert df.select(distinct_size("c").alias("r")).first()["r"] == 2


# ---------------------------------------------------------------- relational

def test_dedup_first_prefers_binary_file_order_and_is_idempotent(spark):
    rows = [("p1", "a-page-2.json", 0, "two"), ("p1", "a-page-10.json", 5, "ten"),
            (None, "b-page-1.json", 3, "n1"), (None, "a-page-3.json", 1, "n2")]
    df = spark.createDataFrame(rows, "objectID string, file_name string, hit_pos int, title string")
    once = dedup_first(df)
    got = {r["objectID"]: r["title"] for r in once.collect()}
    assert got == {"p1": "ten", None: "n2"}
    assert sorted(map(tuple, dedup_first(once).collect()), key=str) == \
        sorted(map(tuple, once.collect()), key=str)
    assert {r["title"] for r in dedup_first(df.repartition(7)).collect()} == {"ten", "n2"}


def test_dense_ordinal_matches_sorting(spark):
    names = [f"f-page-{i}.json" for i in range(1, 300)] * 2
    df = spark.createDataFrame([(n,) for n in names], "file_name string").repartition(5)
    got = {r["file_name"]: r["ordinal"] for r in dense_ordinal(df, "file_name", partitions=6).collect()}
    expected = {n: i + 1 for i, n in enumerate(sorted(set(names), key=lambda s: s.encode()))}
    assert got == expected


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ordinals_and_medians_equal_a_plain_sort_whatever_spark_reuses(spark, reuse):
    n = 400_000
    values = spark.range(n).selectExpr("concat('file-', cast(xxhash64(id) AS string)) AS name", "id % 3 AS g", "pmod(xxhash64(id, 1), 1000003) / 8 AS v")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        ranks = {r["name"]: r["ordinal"] for r in dense_ordinal(values, "name", partitions=40).toPandas().to_dict("records")}
        medians = {r["g"]: r["median"] for r in exact_medians(values, "g", "v", partitions=40).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    plain = values.toPandas()
    assert ranks == {name: k + 1 for k, name in enumerate(sorted(plain["name"]))}
    assert medians == plain.groupby("g")["v"].median().to_dict()


def test_exact_medians_with_a_hot_group(spark):
    rows = [("hot", float(i % 97)) for i in range(3000)] + [("cold", 1.0), ("cold", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(4)
    got = {r["g"]: r["median"] for r in exact_medians(df, "g", "v").collect()}
    hot = sorted(v for g, v in rows if g == "hot")
    assert got["cold"] == 2.5
    assert got["hot"] == (hot[1499] + hot[1500]) / 2


def test_union_by_name_widens_and_fills(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([(2, 5.0)], "n bigint, d double")
    out = union_by_name([a, b])
    assert out.columns == ["n", "s", "d"] and out.schema["n"].dataType.simpleString() == "bigint"
    assert sorted(map(tuple, out.collect()), key=str) == [(1, "x", None), (2, None, 5.0)]


# --------------------------------------------------------------- schema ops

def test_downcast_labels(spark):
    df = spark.createDataFrame([(0, -1, 0, -1, None), (255, 127, 256, 128, None)],
                               "a bigint, b bigint, c bigint, d bigint, e int")
    plan = {p["column_name"]: (p["ref_label"], p["cast_type"]) for p in downcast_plan(df)}
    assert plan == {"a": ("uint8", "smallint"), "b": ("int8", "tinyint"),
                    "c": ("uint16", "smallint"), "d": ("int16", "smallint"), "e": (None, "int")}


def test_categorical_rule_counts_nulls_in_rows(spark):
    four = spark.createDataFrame([("a",), ("a",), ("b",), ("b",)], "c string")
    five = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), (None,)], "c string")
    assert categorical_stats(four)[0]["categorical"] is False
    assert categorical_stats(five)[0]["categorical"] is True


def test_sanitize_names():
    assert sanitize_name("Prix unité (€)") == "Prix_unite__EUR_"
    assert sanitize_name("categories.l0") == "categories_l0"
    assert sanitize_name("Cœur de gamme") == "Coeur_de_gamme"
    assert unique_names(["Poids", "poids", "POIDS"]) == ["Poids", "poids_2", "POIDS_3"]


# ------------------------------------------------------------------ profile


# ----------------------------------------------------------------- encoders

def test_count_encoder(spark):
    fit = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    apply = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None)], "id int, k string")
    out = CategoryCounter(inputCol="k").fit(fit).transform(apply)
    assert [r["k_count"] for r in out.orderBy("id").collect()] == [2, 1, 0, 0]


def test_mean_encoder(spark):
    fit = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None), ("b", float("nan"))],
                                "k string, x double")
    apply = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, k string")
    out = CategoryAverager(inputCol="k", averageCol="x").fit(fit).transform(apply)
    assert [r["k_x_average"] for r in out.orderBy("id").collect()] == [2.0, 0.0, 0.0]


def test_stopping_rule():
    assert stopping_round([5, 3, 4, 4, 1], 2) == (2, True)
    assert stopping_round([5, 4, 3], 2) == (3, False)


@pytest.mark.parametrize("values", [[1.0, 2.0, 3.0, 4.0]])
def test_median_even_count(spark, values):
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    assert exact_medians(df, "g", "v").first()["median"] == 2.5
    assert math.isclose(sum(values) / len(values), 2.5)


def test_facet_entries_with_repeated_names(spark):
    from vitrine.operators.hits import facet_entries

    # Facet texts made up for the test, one with a repeated name.
    rows = [("f", 0, '{"Couleur": "Noir", "Poids": 2.5, "Couleur": "Vert", "Neuf": true}'),
            ("f", 1, '{"a": null}'), ("f", 2, "{}"), ("f", 3, None), ("f", 4, "[1]")]
    hits = spark.createDataFrame(rows, "file_name string, hit_pos int, catalog_attribute_facet string")
    got = sorted(tuple(r) for r in facet_entries(hits).collect())
    assert got == [("f", 0, 1, "Couleur", "Vert"), ("f", 0, 2, "Poids", "2.5"),
                   ("f", 0, 3, "Neuf", "true"), ("f", 1, 1, "a", None)]


def test_scan_raw_files_reads_each_file_whole(spark, tmp_path):
    from vitrine.operators.payloads import raw_scan
    from vitrine.sources.raw_files import scan_raw_files

    # Listing files made up for the test: one legacy printed list, one plain.
    (tmp_path / "a-page-2.json").write_text(
        "window.s={\"rawResults\":[{\"hits\":[]}],\n\"state\":{}}", encoding="utf-8")
    (tmp_path / "a-page-10.json").write_text("['x\\'y']", encoding="utf-8")
    (tmp_path / "_skipped.json").write_text("[]", encoding="utf-8")
    got = {r["file_name"]: (r["raw"], r["legacy"]) for r in scan_raw_files(spark, str(tmp_path)).collect()}
    assert got == {"a-page-2.json": ("window.s={\"rawResults\":[{\"hits\":[]}],\n\"state\":{}}", False),
                   "a-page-10.json": ("['x\\'y']", True)}
    ordinals = {r["file_name"]: r["ordinal"] for r in raw_scan(scan_raw_files(spark, str(tmp_path))).collect()}
    assert ordinals == {"a-page-10.json": 1, "a-page-2.json": 2}


def test_repeated_names_in_a_payload_keep_the_last_value(spark):
    # A payload made up for the test: the hit repeats "price".
    raw = '{"rawResults":[{"hits":[{"objectID":"1","price":1.0,"price":2.5}]}],"state":{}'
    files = spark.createDataFrame([("a-page-1.json", raw, False, None), ("b-page-1.json", "[]", False, None)],
                                  "file_name string, raw string, legacy boolean, landed_at timestamp")
    parsed = P.parse_payloads(files)
    got = {r["file_name"]: r["reason"] for r in P.json_quarantine(parsed).collect()}
    assert got == {"a-page-1.json": None, "b-page-1.json": "missing_marker"}
    rows = P.explode_hits(parsed).collect()
    assert [(r["objectID"], r["price"]) for r in rows] == [("1", 2.5)]
