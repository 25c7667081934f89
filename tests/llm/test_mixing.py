"""Mixing: targets against a plain refill loop, and words taken against the targets."""

import random

import pytest

from storepulse.llm.mixing import mix_sources, source_targets


def refill(sizes, weights, most):
    """Share the total by weight; cap and share the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), float(sum(sizes.values()))
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if most * sizes[s] < weight[s] * level}
        for s in full or open_:
            target[s] = most * sizes[s] if full else weight[s] * level
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    pick = random.Random(seed)
    sizes = {s: pick.choice([0, 3, 50, 900, 20000]) for s in [None, "", "Zeta", "alpha", "émile", "b", "c"][: 3 + seed]}
    totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(totals, (1, 2, 3)).collect()}
    assert got == pytest.approx(refill(sizes, (1, 2, 3), 3))


def test_words_taken(spark):
    pick = random.Random(1)
    rows = [(i, pick.choice(["a", "b", None, "tiny"] if i % 50 == 0 else ["a", "b", None]), "w " * pick.randrange(1, 40), 7) for i in range(3000)]
    rows += [(9001, "a", None, 7), (9002, "a", " \t\n", 7), (9003, "only blanks", "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    got = mix_sources(docs, slice_rows=100).collect()
    assert len(got) == len(rows)
    by = {}
    for r in got:
        assert r.size == len((r.text or "").split()) and r.taken == r.copies * r.size <= 3 * r.size
        by.setdefault(r.source, [r.target, 0, r.source_size])[1] += r.taken
    for target, taken, size in by.values():
        assert abs(target - taken) <= 40 and target <= 3 * size + 1e-6
    again = mix_sources(docs.repartition(5), slice_rows=100).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in got}


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "x y"), (1, "a", "x y")], "doc_id long, source string, text string")
    assert [r.taken for r in mix_sources(docs).collect()] == [2, 2]
    assert mix_sources(docs.limit(0)).collect() == []
