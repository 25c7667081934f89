"""Near-duplicate vectors against all cosines."""

import numpy as np

from storepulse.llm import lattice

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_lattice_points():
    steps = lattice.shortest_vectors()
    assert len(np.unique(steps, axis=0)) == 240 and np.allclose(np.square(steps).sum(axis=1), 2)
    near = np.random.default_rng(1).normal(size=(500, 8)) * 2
    point = lattice.lattice_point(near)
    distance = np.square(near - point).sum(axis=1)
    assert (distance <= 1 + 1e-9).all()
    assert all((np.square(near - point - step).sum(axis=1) >= distance - 1e-9).all() for step in steps)


def expected(rows, threshold):
    usable = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    group, links = {r[0]: r[0] for r in rows}, {r[0]: 0 for r in rows}
    for i, (a, x, label) in enumerate(usable):
        for b, y, other in usable[i + 1 :]:
            if label == other and len(x) == len(y) and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= threshold:
                links[a] += 1
                links[b] += 1
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return {k: (links[k], group[k], k == group[k]) for k in group}


def test_equals_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(lattice, "BLOCK_ROWS", 16)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 32))
    rows = []
    for i in range(320):
        centre = centres[0] if i % 3 == 0 else centres[draw.integers(12)]  # a third lies around one centre
        vector = (centre + draw.normal(size=32) * draw.choice([0.02, 0.1, 2])).astype(np.float32)
        rows.append((i + 10, vector.tolist(), int(draw.integers(2)) if i % 3 else 0))
    rows += [(1000 + i, rows[1][1], rows[1][2]) for i in range(30)]  # copies
    rows += [(1, None, 0), (2, [], 0), (3, [0.0] * 32, 0), (4, [float("nan")] * 32, 0), (5, [float("inf")] * 32, 0)]
    rows += [(6, [None] * 32, 0), (7, rows[1][1], None), (8, rows[1][1][:16], rows[1][2]), (9, [2 * x for x in rows[1][1]], rows[1][2])]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'clash' AS rep", "1 AS cells")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in lattice.near_vectors(table).collect()}
    assert got == expected(rows, 0.93)


def test_recall_at_the_threshold(spark):
    draw = np.random.default_rng(5)
    first = draw.normal(size=(1000, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    away = draw.normal(size=(1000, 64))
    away -= (away * first).sum(axis=1, keepdims=True) * first
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    second = 0.932 * first + np.sqrt(1 - 0.932**2) * away
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([first, second]))]
    got = lattice.near_vectors(spark.createDataFrame(rows, SCHEMA))
    assert got.filter("n_links > 0").count() >= 0.95 * 2000


def test_empty_table(spark):
    assert lattice.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
