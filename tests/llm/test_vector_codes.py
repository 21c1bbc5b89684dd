"""Vector codes against a plain rebuild that evaluates every distance."""

import math
import random

import numpy as np
import pytest
from vitrine.llm.vector_codes import compress_vectors, nearest_entries, spread_pivots, squares

SCHEMA = "vec_id long, embedding array<float>, label int, code int, row string, vector string"


def plain(vectors, parts, entries, rounds):
    """Codes, errors and codebooks from whole distance tables."""
    width = len(vectors[0]) // parts
    whole = [[[math.floor(1024 * x) for x in v[p * width:(p + 1) * width]] for p in range(parts)] for v in vectors]
    books = [[w[p] for w in whole[:entries]] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for last in [False] * rounds + [True]:
        codes = [[min(range(len(books[p])), key=lambda e: (apart(w[p], books[p][e]), e)) for p in range(parts)] for w in whole]
        if last:
            return codes, [sum(apart(w[p], books[p][c[p]]) for p in range(parts)) for w, c in zip(whole, codes)], books
        for p in range(parts):
            for e in range(len(books[p])):
                own = [w[p] for w, c in zip(whole, codes) if c[p] == e]
                if own:
                    books[p][e] = [sum(x) // len(own) for x in zip(*own)]


def test_codes_equal_a_plain_rebuild(spark):
    rng = random.Random(3)
    vectors = [[float(np.float32(rng.gauss(0, 0.2))) for _ in range(12)] for _ in range(150)]
    vectors += [vectors[7]] * 60 + [[0.0] * 12] * 3
    rows = [(k, v, k % 3 or None, 5, "x", "y") for k, v in enumerate(vectors)]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), parts=3, entries=40, rounds=3, pivots=4)
    codes, errors, wanted = plain(vectors, 3, 40, 3)
    found = {r.vec_id: r for r in coded.collect()}
    assert books.tolist() == wanted
    assert [found[k].code for k in range(len(rows))] == [bytes(c).hex() for c in codes]
    assert [found[k].error for k in range(len(rows))] == errors
    assert set(coded.columns) == {"vec_id", "embedding", "label", "row", "vector", "code", "error"}


def test_pruned_search_finds_the_nearest_entry_and_the_lower_index():
    rng = np.random.default_rng(1)
    for spread in (3, 500, 1 << 26):
        book, values = rng.integers(-spread, spread, (256, 4)), rng.integers(-spread, spread, (3000, 4))
        pivots = spread_pivots(book, 6)
        entry, distance = nearest_entries(values, np.sqrt(squares(values[:, None], pivots)).astype(np.float32), book, pivots)
        every = squares(values[:, None], book[None])
        assert (entry == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_odd_vectors(spark):
    good = [0.5, -0.5, 0.25, 0.1]
    rows = [(1, good), (1, good), (2, None), (3, []), (4, [0.1, None, 0.1, 0.1]), (5, [math.nan] * 4), (6, [math.inf, 0.0, 0.0, 0.0]),
            (7, [0.1] * 8), (8, [0.1] * 3), (None, [1e30, 0.0, 0.0, -1e30]), (9, [0.0] * 4)]
    table = spark.createDataFrame([(k, v, None, 1, "x", "y") for k, v in rows], SCHEMA)
    coded, books = compress_vectors(table, parts=2, rounds=2)
    assert sorted((r.vec_id or 0, r.error) for r in coded.collect()) == [(0, 0), (1, 0), (1, 0), (9, 0)]
    assert books.shape == (2, 4, 2)
    assert compress_vectors(table.limit(0))[0].count() == 0
    with pytest.raises(ValueError):
        compress_vectors(table, entries=300)
