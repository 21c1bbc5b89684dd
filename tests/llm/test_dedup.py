"""Exact copies and SimHash groups against plain Python over all pairs."""

import hashlib
import string

import numpy as np
import pytest
import xxhash
from corpora import SCHEMA, odd_texts, random_texts, rows_of

from vitrine.llm import exact_dedup, simhash

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture(scope="module")
def docs(spark):
    rows = rows_of(odd_texts() + random_texts(250))
    return spark.createDataFrame([*rows, rows[20], (None, "one", None, None, None, None, None)], SCHEMA)


def plain(text):
    return (text or "").translate(LOWER)


def test_copies_equal_brute_force(docs):
    groups = {}
    for r in docs.collect():
        groups.setdefault(plain(r.text), []).append(r.doc_id)
    found = exact_dedup.mark_copies(docs).collect()
    assert len(found) == docs.count()
    kept = {}
    for r in found:
        ids = groups[plain(r.text)]
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
        assert r.group_size == len(ids) and r.text_sha256 == hashlib.sha256(plain(r.text).encode()).hexdigest()
        kept[plain(r.text)] = kept.get(plain(r.text), 0) + r.kept
        assert not r.kept or r.doc_id == r.keep_id
    assert set(kept.values()) == {1}


def test_withdrawn_texts_leave_the_index(spark, docs):
    gone = spark.createDataFrame([("ONE",), ("never seen",)], "text string")
    for r in exact_dedup.mark_copies(docs, withdrawn=gone).collect():
        if plain(r.text) == "one":
            assert (r.keep_id, r.group_size, r.kept) == (None, 0, False)
        else:
            assert r.group_size > 0


def test_cuckoo_index_grows_finds_and_forgets():
    digests = np.random.default_rng(5).integers(0, 2**63, (5000, 4)).astype(np.uint64)
    digests[:, :2] %= 700  # made up so that many digests share tag and buckets
    index = exact_dedup.CuckooIndex(buckets=4)
    for part in np.array_split(digests, 7):
        index.insert(part)
    assert (index.find(digests) == np.arange(5000)).all() and len(index.tags) >= 2048
    index.delete(np.arange(0, 5000, 2))
    assert (index.find(digests) == np.where(np.arange(5000) % 2, np.arange(5000), -1)).all()


def brute_print(text, n=3):
    words = plain(text).encode().split()
    grams = [b" ".join(words[k:k + n]) for k in range(max(1, len(words) - n + 1))] if words else []
    ones = [sum(xxhash.xxh64_intdigest(g, 42) >> b & 1 for g in grams) for b in range(64)]
    return sum(1 << b for b in range(64) if 2 * ones[b] > len(grams))


def brute_groups(prints, bits=3):
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for p in prints:
            least = min(label[q] for q in prints if (p ^ q).bit_count() <= bits)
            changed, label[p] = changed or least < label[p], least
    return label


def test_near_duplicates_equal_brute_force(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    prints = [brute_print(t) for _, t in rows]
    label = brute_groups(set(prints))
    least = {}
    for (i, _), p in zip(rows, prints):
        if i is not None:
            least[label[p]] = min(i, least.get(label[p], i))
    expected = sorted((i if i is not None else -1, f"{p:016x}", least[label[p]]) for (i, _), p in zip(rows, prints))
    found = simhash.near_duplicate_groups(docs).collect()
    assert sorted((i if i is not None else -1, p, c) for i, p, c in found) == expected
    stay = simhash.one_per_group(docs)
    assert stay.columns == docs.columns
    assert sorted(r.doc_id for r in stay.collect()) == sorted(set(least.values()))


def test_rows_without_id_or_repeated_stay_once(spark):
    rows = [(None, "only this text has no id at all"), (None, "only this text has no id at all"), (7, None), (7, None), (None, ""), (9, "one more text of its own")]
    stay = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, stay.collect()), key=str) == sorted([rows[0], rows[2], rows[5]], key=str)


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE", 16)
    rng = np.random.default_rng(3)
    base = int(rng.integers(1 << 62))
    prints = {base ^ sum(1 << int(b) for b in rng.choice(40, k, replace=False)) for k in (1, 2, 4, 6, 9) for _ in range(60)}
    label = brute_groups(prints)
    from vitrine.llm.components import connected_components

    roots = dict(connected_components(simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))).collect())
    pairs = {(roots.get(p, p), label[p]) for p in prints}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.mark_copies(none).count() == simhash.near_duplicate_groups(none).count() == simhash.one_per_group(none).count() == 0
