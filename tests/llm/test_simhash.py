"""Fingerprints: votes counted by hand, likeness of edited texts, and search against all pairs."""

import random

from pyspark.sql import functions as F

from storepulse.llm.simhash import fingerprints, within_radius


def test_votes(spark):
    rows = [(1, "The cat\tsat the CAT"), (2, None), (3, ""), (4, " \n"), (5, "word"), (6, " the cat sat the cat "), (5, "word"), (7, "w " * 70000 + "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("bits", F.lit("clash"))
    got = {r.doc_id: r.bits for r in fingerprints(docs).collect()}
    assert len(got) == 7 and got[2] == got[3] == got[4] == 0 and got[1] == got[6]
    pairs = [("the", "cat"), ("cat", "sat"), ("sat", "the"), ("the", "cat")]
    pairs.append(("cat", None))
    hashes = spark.createDataFrame(pairs, "a string, b string").select(F.xxhash64("a", "b")).collect()
    want = sum(1 << i for i in range(64) if 2 * sum((h[0] >> i) & 1 for h in hashes) > len(pairs))
    assert got[1] & (2**64 - 1) == want and got[5] != 0
    assert fingerprints(docs.limit(0)).collect() == []


def test_search_finds_all_within_the_radius(spark):
    pick = random.Random(2)
    near = []
    for _ in range(40):
        base = pick.getrandbits(64)
        near += [base, *(base ^ sum(1 << b for b in pick.sample(range(64), k)) for k in (1, 2, 3, 4, 5))]
    signed = sorted({x - (1 << 64) if x >> 63 else x for x in near})
    got = within_radius(spark.createDataFrame([(x,) for x in [*signed, signed[0]]] + [(None,)], "bits long"), 3).collect()
    distance = lambda a, b: bin((a ^ b) & (2**64 - 1)).count("1")
    want = {(a, b, distance(a, b)) for a in signed for b in signed if a < b and distance(a, b) <= 3}
    assert len(got) == len(want) and {tuple(r) for r in got} == want
