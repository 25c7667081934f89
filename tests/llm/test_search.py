"""Top-k search against all inner products."""

import math
import random

from storepulse.llm import search


def test_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_ROWS", 100)
    pick = random.Random(6)
    rows = [(i, [pick.gauss(0, 0.2) for _ in range(40)]) for i in range(350)]
    rows += [(1000 + i, rows[3][1]) for i in range(30)]  # ties
    rows += [(2000, None), (2001, []), (2002, [None] * 40), (2003, [math.nan] * 40), (2004, [math.inf] * 40), (None, rows[0][1]), (0, rows[0][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "'clash' AS vector")
    vectors = search.whole_vectors(table)
    whole = {r.vec_id: r.vector for r in vectors.collect()}
    assert len(whole) == 380
    got = {}
    for r in search.top_k(vectors, vectors.filter("vec_id % 10 = 0")).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(got) == {i for i in whole if i % 10 == 0}
    for q, found in got.items():
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        assert [found[n] for n in range(1, 11)] == [(i, -s) for s, i in scores]


def test_few_and_no_candidates(spark):
    vectors = spark.createDataFrame([(1, [1, 2]), (2, [3, 4]), (3, [1])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, search.top_k(vectors, vectors).collect())) == [(1, 1, 2, 11), (2, 1, 1, 11)]
    assert search.top_k(vectors.limit(0), vectors.limit(0)).collect() == []
