"""Exact top-k search by inner product: columnar branch and bound.

Candidates lie in blocks stored dimension by dimension.  A query adds up its
scores over one block of dimensions after another.  What the remaining
dimensions can still add is bounded by the lengths of the remaining parts, so
after each step only candidates that can still reach the k best are kept and
the columns are compacted to them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.shared import settle

#: Rows of a block of queries or candidates: what one task compares at once.
BLOCK_ROWS = 4096
DIMENSIONS_AT_ONCE = 16


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector`` with each component as ``floor(scale * x)``.

    Vectors that are null, empty or hold null, NaN or infinite components are
    left out, as are rows without ``vec_id``.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", finite)
    return vectors.filter(usable).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def best_of_block(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, block: np.ndarray, k: int):
    """Row of the query, id and score of its ``k`` best candidates in one block, without the query itself.

    ``ids`` ascend, so that the first of equal scores has the smallest id.
    """
    columns = np.ascontiguousarray(block.T, np.float64)  # products and sums of whole numbers below 2**53 are exact
    steps = range(0, len(columns), DIMENSIONS_AT_ONCE)
    rest = lambda x: np.sqrt([np.square(x[at:]).sum(axis=0) for at in (*steps, len(x))]) * (1 + 1e-9)
    left, mine = rest(columns), rest(queries.T.astype(np.float64))
    for row, query in enumerate(queries.astype(np.float64)):
        alive = np.flatnonzero(ids != own[row])
        score, part = np.zeros(len(alive)), columns[:, alive]
        for step, at in enumerate(steps, 1):
            score = score + query[at : at + DIMENSIONS_AT_ONCE] @ part[at : at + DIMENSIONS_AT_ONCE]
            if len(alive) > k:
                reach = left[step, alive] * mine[step, row]
                floor = np.partition(score - reach, len(alive) - k)[len(alive) - k]
                able = score + reach >= floor
                if able.mean() < 0.7:
                    alive, score, part = alive[able], score[able], part[:, able]
        best = np.lexsort((ids[alive], -score))[:k]
        yield row, ids[alive[best]], score[best].astype(np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and a ``vector`` of whole numbers.  A query
    is not compared with the row of its own id; ties go to the smaller
    ``vec_id``.  Vectors of another length than the query's take no part.
    Repeated rows count once.  If there are fewer candidates, all are
    returned; an empty table gives an empty result.
    """
    keep = lambda df, name: settle(df.select("vec_id", "vector").dropDuplicates(["vec_id"]).withColumn("size", F.size("vector")), name)
    vectors, queries = keep(vectors, "vectors"), keep(queries, "queries")
    parts, sets = (max(1, -(-df.count() // BLOCK_ROWS)) for df in (vectors, queries))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    # Every block of queries meets every block of candidates in a task of its own.
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("*", place(sets).alias("set")).select("*", every(parts).alias("part"))
    right = vectors.select("*", place(parts).alias("part")).select("*", every(sets).alias("set"))

    def compare(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(asked) and len(block):
            block = block.sort_values("vec_id")
            ids, own = block.vec_id.to_numpy(), asked.vec_id.to_numpy()
            for row, best, scores in best_of_block(np.stack(asked.vector), own, ids, np.stack(block.vector), k):
                found["query_id"] += [own[row]] * len(best)
                found["vec_id"] += best.tolist()
                found["score"] += scores.tolist()
        return pd.DataFrame(found).astype("int64")

    key = ["size", "set", "part"]
    near = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(compare, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
