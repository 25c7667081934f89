"""Ranked search against scores of all documents."""

import math
import random
import re

from storepulse.llm import ranking

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def all_scores(docs, queries, k):
    terms = {i: TERM.findall((text or "").translate(LOWER)) for i, text in docs if i is not None}
    terms = {i: found for i, found in terms.items() if found}
    total = sum(map(len, terms.values()))
    out = {}
    for item, text in queries:
        best = []
        for i, found in terms.items():
            score = 0
            for term in TERM.findall((text or "").translate(LOWER)):
                if term in found:
                    df = sum(term in other for other in terms.values())
                    w = math.floor(1000 * math.log((2 * len(terms) + 2) / (2 * df + 1)))
                    tf, m = found.count(term), 25 + 75 * len(found) * len(terms) // total
                    score += w * (1000000000 * tf // (1000 * tf + 8 * m))
            if score > 0:
                best.append((-score, i))
        for rank, (score, i) in enumerate(sorted(best)[:k], 1):
            out[item, rank] = (i, -score)
    return out


def test_equals_all_scores(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SEGMENT_DOCS", 60)
    monkeypatch.setattr(ranking, "SPLITS", 4)
    pick = random.Random(3)
    words = [f"w{int(pick.paretovariate(0.6)) % 200}" for _ in range(3000)] + ["Été", "ÉTÉ", "été", "ZEBRA", "a_b", "x-1"]
    docs = [(i, pick.choice([" ", "\n", "; "]).join(pick.choices(words, k=pick.randrange(1, 60)))) for i in range(300)]
    docs += [(1000 + i, docs[5][1]) for i in range(40)]  # ties
    docs += [(2000, None), (2001, ""), (2002, " .,; "), (2003, "w1 " * 20000), (None, "w1 w2")]
    queries = [(i, " ".join(pick.choices(words, k=12))) for i in range(12)]
    queries += [(20, docs[5][1]), (21, None), (22, ""), (23, "nowhere"), (24, "w1 w1 w1 zebra")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'clash' AS n", "1 AS terms")
    asked = spark.createDataFrame(queries + queries[:1], "item_id long, text string")
    got = ranking.rank_documents(table, asked)
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got.collect()} == all_scores(docs, queries, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "two")], "item_id long, text string")
    assert ranking.rank_documents(docs.limit(0), asked).count() == 0
    assert ranking.rank_documents(docs, asked.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in ranking.rank_documents(docs, asked).collect()] == [(1, 1, 1)]
