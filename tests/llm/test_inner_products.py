"""The greatest inner products against all products."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from snapwright.llm import inner_products
from snapwright.llm.inner_products import build_index, greatest_inner_products, whole_vectors


def search(spark, vectors, queries, k):
    index = build_index(spark.createDataFrame([(i, v, "extra") for i, v in vectors], "vec_id bigint, vector array<bigint>, score string"))
    asked = spark.createDataFrame(queries, "query_id bigint, vector array<bigint>")
    rows = greatest_inner_products(asked, index, k).orderBy("query_id", "rank").collect()
    return [(r.query_id, r["rank"], r.vec_id, r.score) for r in rows]


def expected(vectors, queries, k):
    out = []
    for query, asked in sorted((q for q in queries if q[1] is not None), key=lambda q: q[0]):
        scores = sorted((-sum(a * b for a, b in zip(asked, v)), i) for i, v in vectors if v is not None and i != query)
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return out


@pytest.mark.parametrize("spread", [3, 40, 10**6])
def test_same_as_all_products(spark, monkeypatch, spread):
    monkeypatch.setattr(inner_products, "BLOCK", 300)
    rng = np.random.default_rng(spread)
    rows = np.rint(rng.standard_normal((900, 16)) * spread / 3).astype(int)
    rows[100:400] = rows[7]  # copies of one vector
    vectors = list(enumerate(rows.tolist()))
    queries = vectors[::30]
    assert search(spark, vectors, queries, 5) == expected(vectors, queries, 5)


def test_small_impacts_are_left_out_only_on_proof():
    rng = np.random.default_rng(5)
    vectors = np.rint(rng.standard_normal((2000, 32)) * 8).astype(int)
    rows = inner_products._index_block(pd.DataFrame({"vec_id": range(2000), "vector": list(vectors), "block": 0}))
    segments = [np.frombuffer(rows[c][0], t) for c, t in (("postings", np.int32), ("places", np.int32), ("impacts", np.int64), ("ends", np.int64))]
    scores, exact = inner_products._score(vectors, vectors[:50], segments, 5)
    products = vectors[:50] @ vectors.T
    assert not exact.all()
    assert (scores[exact] == products[exact]).all()
    assert (np.where(exact, -(10**9), products).max(axis=1) < np.sort(products, axis=1)[:, -5]).all()


def test_odd_vectors(spark):
    vectors = [(1, [1, 2]), (2, None), (3, []), (4, [5]), (5, [0, 0]), (6, [1, 2, 9])]
    queries = [(1, [1, 2]), (7, None), (8, [0]), (3, [])]
    assert search(spark, vectors, queries, 10) == expected(vectors, queries, 10)
    assert search(spark, [], queries, 10) == [] == search(spark, vectors, [], 10)


def test_whole_vectors(spark):
    rows = [([0.99, -0.01, 2.0],), (None,), ([1.0, None],), ([float("nan")],), ([float("inf")],), ([],)]
    out = spark.createDataFrame(rows, "e array<float>").select(whole_vectors("e", 64)).collect()
    assert [r[0] for r in out] == [[63, -1, 128], None, None, None, None, []]
