"""Near-duplicate vectors: hashing to cells of the E8 lattice, confirmed by cosine.

Each of ``TABLES`` tables projects the unit vectors to ``2 * 8`` random
directions and rounds each eight of them to the nearest point of the E8
lattice.  A vector is posted in the cell of its two lattice points and in the
neighbouring cells that it lies nearest to.  Vectors that meet in any cell are
compared.  Of vectors with a cosine of 0.93, more than 97 in 100 pairs meet.

Only cell numbers are shuffled at first; vectors follow to cells where others
are.  A crowded cell is compared in blocks, and a block hands on counts of
links and one link for each vector that joins a group, never all pairs.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.graph import components
from storepulse.llm.hashing import mixed
from storepulse.llm.shared import settle

TABLES = 5
NEIGHBOURS = 4
#: Width of a lattice cell beside projections whose standard deviation is 1.
WIDTH = 1.75
#: Vectors of a cell that one task compares with each other or with as many others.
BLOCK_ROWS = 2048


def shortest_vectors() -> np.ndarray:
    """The 240 steps from a point of E8 to its nearest neighbours."""
    pairs = [np.bincount([i, j], [a, b], 8) for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    halves = [np.array(signs) / 2 for signs in product((1, -1), repeat=8) if np.prod(signs) > 0]
    return np.array(pairs + halves)


def even_point(x: np.ndarray) -> np.ndarray:
    """Nearest point with whole coordinates of even sum, for each row of ``x``."""
    point = np.round(x)
    off = x - point
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    point[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return point


def lattice_point(x: np.ndarray) -> np.ndarray:
    """Nearest point of E8: of the even points or of those moved by one half."""
    whole, half = even_point(x), even_point(x - 0.5) + 0.5
    nearer = np.square(x - whole).sum(axis=1) <= np.square(x - half).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def cells(unit: np.ndarray) -> np.ndarray:
    """Numbers of the cells that each row of ``unit`` is posted in, of all tables."""
    draw, steps, found = np.random.default_rng(8), shortest_vectors(), []
    for table in range(TABLES):
        at = unit @ draw.normal(size=(unit.shape[1], 16)) / WIDTH
        points = np.concatenate([lattice_point(at[:, :8]), lattice_point(at[:, 8:])], axis=1)
        rest = at - points
        # A step is the better the more of the distance to the lattice point it takes back.
        gain = np.concatenate([rest[:, :8] @ steps.T, rest[:, 8:] @ steps.T], axis=1)
        best = np.argpartition(-gain, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
        moves = np.zeros((2 * len(steps), 16))
        moves[: len(steps), :8], moves[len(steps) :, 8:] = steps, steps
        for cell in (points, *(points + moves[best[:, n]] for n in range(NEIGHBOURS))):
            number = np.full(len(cell), table + TABLES * unit.shape[1], np.uint64)
            for whole in (2 * cell).astype(np.int64).T:
                number = mixed(number ^ whole.view(np.uint64))
            found.append(number)
    return np.stack(found, axis=1).view(np.int64)


def with_cells(vectors: DataFrame) -> DataFrame:
    """``rep``, ``label``, ``vector`` and its ``cells``, numbered apart for vectors of another length."""

    def run(batches):
        for batch in batches:
            rows = batch.column("vector")
            flat, sizes = rows.flatten().to_numpy(zero_copy_only=False).astype(float), rows.value_lengths().to_numpy()
            ends, numbers = np.cumsum(sizes), [None] * len(sizes)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                block = flat[(ends[at] - size)[:, None] + np.arange(size)]
                found = cells(block / np.linalg.norm(block, axis=1, keepdims=True))
                for row, value in zip(at, found):
                    numbers[row] = value
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.list_(pa.int64()))], [*batch.schema.names, "cells"])

    return vectors.mapInArrow(run, vectors.select("*", F.array(F.lit(0).cast("long")).alias("cells")).schema)


def met_before(cell: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether each row of ``first`` shares a cell of a smaller number with each row of ``second``."""
    numbers = np.intersect1d(first, second)
    numbers = numbers[numbers < cell]

    def table(rows):
        place = np.searchsorted(numbers, rows)
        known = place < len(numbers)
        known[known] = numbers[place[known]] == rows[known]
        held = np.zeros((len(rows), len(numbers)), np.float32)
        held[np.nonzero(known)[0], place[known]] = 1
        return held

    return table(first) @ table(second).T > 0


def links_of_block(rows: pa.Table, threshold: float) -> pa.Table:
    """Links that the comparison of blocks ``x`` and ``y`` of a cell is the first to find.

    Returns ``rep`` with ``n`` linked vectors, copies counted, and ``root``,
    the smallest vector that it hangs together with inside the two blocks.
    """
    rows = rows.combine_chunks()
    rep, copies, block, cell, x, y = (rows[name].to_numpy() for name in ("rep", "copies", "block", "cell", "x", "y"))
    matrix = lambda name: rows[name].chunk(0).flatten().to_numpy().reshape(len(rep), -1)
    unit = matrix("vector").astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    left, right = np.flatnonzero(block == x[0]), np.flatnonzero(block == y[0])
    linked = (unit[left] @ unit[right].T >= threshold) & (rep[left][:, None] != rep[right])
    some, others = linked.any(axis=1), linked.any(axis=0)
    linked, left, right = linked[some][:, others], left[some], right[others]
    if not linked.size:
        return pa.table({name: pa.array([], pa.int64()) for name in ("rep", "n", "root")})
    held = matrix("cells")
    linked &= ~met_before(cell[0], held[left], held[right])
    ids = np.union1d(rep[left], rep[right])
    at, to = np.searchsorted(ids, rep[left]), np.searchsorted(ids, rep[right])
    counts, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    counts[at] += linked @ copies[right]
    if x[0] != y[0]:
        counts[to] += copies[left] @ linked
    while True:
        least = root.copy()
        np.minimum.at(least, at, np.where(linked, root[to], len(ids)).min(axis=1))
        np.minimum.at(least, to, np.where(linked, root[at][:, None], len(ids)).min(axis=0))
        if (least == root).all():
            break
        root = least
    found = counts > 0
    return pa.table({"rep": ids[found], "n": counts[found], "root": ids[root[found]]})


def meetings(sets: DataFrame) -> DataFrame:
    """Members of each cell with at least two vectors, dealt to the pairs of blocks ``x`` and ``y`` to compare.

    A cell of at most ``BLOCK_ROWS`` vectors is one block, compared with
    itself; a row of a larger one goes to every pair that its block is in.
    """
    posted = sets.select("rep", "label", F.explode("cells").alias("cell"))
    full = posted.groupBy("label", "cell").count().filter("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK_ROWS).cast("int")
    met = posted.join(full, ["label", "cell"]).withColumn("block", F.pmod(F.xxhash64("rep"), blocks).cast("int"))
    other = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    return met.select("rep", "label", "cell", "block", other).select(
        "rep", "label", "cell", "block", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")
    )


def near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id``, ``embedding`` and ``label``.

    Vectors of equal, non-null labels are linked when their cosine reaches
    ``threshold``.  A component is all that links connect; its smallest id
    names it and is the one kept.  Vectors that are null, empty, zero or hold
    null or non-finite components, rows without label and vectors of different
    lengths have no link.  Equal vectors count as linked but are compared only
    once.  An empty table gives an empty result.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("vector"))
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("label").isNotNull() & F.forall("vector", number) & F.exists("vector", lambda x: x != 0)
    key = F.when(usable, F.sha2(F.to_json("vector"), 256))
    rows = settle(rows.select("vec_id", "label", "vector", key.alias("content")), "vectors")
    once = rows.filter("content IS NOT NULL").groupBy("label", "content").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    )
    once = settle(once, "distinct-vectors")
    sets = settle(with_cells(once.select("rep", "label", "copies", "vector")), "vector-cells")

    members = meetings(sets).join(sets.drop("label"), "rep")
    compare = lambda part: links_of_block(part, threshold)
    found = members.groupBy("label", "cell", "x", "y").applyInArrow(compare, "rep long, n long, root long")
    found = settle(found, "vector-links")
    groups = components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("rep").agg(F.sum("n").alias("n"))
    grouped = once.select("rep", "label", "content", "copies").join(links, "rep", "left").join(
        groups.withColumnRenamed("node", "rep"), "rep", "left"
    )
    return rows.select("vec_id", "label", "content").join(grouped, ["label", "content"], "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("n", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component", "rep", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
