"""Near duplicates against a comparison of all pairs."""

import random
import re

import pytest

from storepulse.llm.near_duplicates import near_duplicates


def plain(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        found = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[doc_id] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    top = {d: d for d in sets}

    def root(d):
        return d if top[d] == d else root(top[d])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                top[high] = low
    return {(d, len(sets[d]), root(d), root(d) == d) for d in sets}


@pytest.mark.parametrize("words", [2, 5])
def test_equals_all_pairs(spark, words):
    pick = random.Random(words)
    vocabulary = [f"w{i}" for i in range(300)] + ["the", "of"] * 40
    rows = []
    for _ in range(40):
        text = [pick.choice(vocabulary) for _ in range(pick.choice([3, 9, 30, 150]))]
        for _ in range(pick.choice([1, 1, 3, 12])):
            rows.append((len(rows), " ".join(text)))
            text = list(text)
            for _ in range(pick.randrange(1 + len(text) // 25)):
                text[pick.randrange(len(text))] = pick.choice(vocabulary)
    rows += [(1000, None), (1001, ""), (1002, " \n"), (1003, "One"), (1004, "one\t"), (1005, "one two"), (1006, "x " * 50000)]
    pick.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'clash' AS rep", "1 AS kept")
    assert {tuple(r) for r in near_duplicates(docs, words).collect()} == plain(rows, words, 80)


def test_odd_rows(spark):
    rows = [(2, "a b c"), (2, "a b c"), (None, "a b c"), (5, "A B c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in near_duplicates(docs, 2).collect()), key=str)
    assert got == sorted([(2, 2, 2, True), (2, 2, 2, True), (None, 2, None, True), (5, 2, 2, False)], key=str)
    assert near_duplicates(docs.limit(0)).collect() == []
