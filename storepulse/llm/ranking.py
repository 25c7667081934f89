"""Ranked lexical search: best-first search over intervals of documents.

Documents are dealt to segments.  Each segment has a posting list for every
term that is asked for, with its documents in order and the term's impact on
each, and a sparse table over the list that answers range-maximum queries.  A
query starts with the whole segment as one interval.  The answers of its terms
add up to a bound of what any document of an interval can score.  The most
promising intervals are split at the document of greatest impact, which is
scored, until no interval can hold a better document than the best found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.hashing import LOWER, SpanHashes, blocks, mixed
from storepulse.llm.shared import settle

#: Documents of a segment, and queries that search it in one task.
SEGMENT_DOCS = 8192
QUERIES_AT_ONCE = 1024
#: Intervals that a query splits at a time.
SPLITS = 64
#: Places of the table that tells which terms are not asked for, whatever the number of queries.
FILTER_PLACES = 1 << 20

#: Bytes of terms: digits, letters and all bytes of non-ASCII characters.
TERM = np.zeros(256, bool)
TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def term_hashes(column: pa.Array):
    """For blocks of texts: the first row, the number of rows, and row and hash of each term."""
    for row, offsets, data in blocks(column):
        edge = np.concatenate([[False], TERM[data], [False]])
        breaks = np.zeros(len(data) + 1, bool)
        breaks[offsets] = True
        starts = np.flatnonzero(edge[1:-1] & (breaks[:-1] | ~edge[:-2]))
        ends = np.flatnonzero(edge[1:-1] & (breaks[1:] | ~edge[2:])) + 1
        hashes = mixed(SpanHashes(LOWER[data])(starts, ends)) if len(data) else np.zeros(0, np.uint64)
        yield row, len(offsets) - 1, np.searchsorted(offsets, starts, "right") - 1, hashes


def term_counts(texts: DataFrame, asked: np.ndarray | None = None) -> DataFrame:
    """``id`` and ``n`` terms of each text, with its different ``terms``, as hashes, and their ``counts``.

    With ``asked``, terms whose place in that table is empty only count in ``n``.
    """

    def run(batches):
        for batch in batches:
            for first, rows, at, found in term_hashes(batch.column("text")):
                lengths = np.bincount(at, minlength=rows)
                if asked is not None:
                    wanted = asked[found % np.uint64(len(asked))]
                    at, found = at[wanted], found[wanted]
                order = np.lexsort((found, at))
                at, found = at[order], found[order]
                new = np.append(True, (at[1:] != at[:-1]) | (found[1:] != found[:-1]))[: len(at)]
                begin = np.flatnonzero(new)
                ends = np.concatenate([[0], np.cumsum(np.bincount(at[begin], minlength=rows))]).astype(np.int32)
                lists = lambda values: pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(first, rows), pa.array(lengths),
                        lists(found[begin].view(np.int64)), lists(np.diff(np.append(begin, len(at))).astype(np.int32)),
                    ],
                    ["id", "n", "terms", "counts"],
                )

    schema = "id long, n long, terms array<long>, counts array<int>"
    return texts.select("id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


class Postings:
    """Posting lists of one segment, with a sparse table of range maxima for each."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((docs, terms))
        self.n_docs, self.docs, self.keys = n_docs, docs[order], terms[order] * n_docs + docs[order]
        self.begin = np.searchsorted(self.keys, np.arange(n_terms + 1) * n_docs)
        # An entry is an impact and, in its lower half, the place it has in the lists.
        levels = max(1, int(np.diff(self.begin).max()).bit_length())
        self.top = np.zeros((levels, len(order)), np.int64)
        self.top[0] = impacts[order] << 32 | np.arange(len(order))
        for level in range(1, levels):
            step, below = 1 << (level - 1), self.top[level - 1]
            np.maximum(below[:-step], below[step:], out=self.top[level, :-step])

    def greatest(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Greatest entry of each range of places; 0 for an empty one."""
        size = end - begin
        level = np.frexp(np.maximum(size, 1))[1] - 1
        last = np.maximum(end - (1 << level), 0)
        some = np.minimum(begin, self.top.shape[1] - 1)
        return np.where(size > 0, np.maximum(self.top[level, some], self.top[level, last]), 0)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents of the highest scores above 0, and these; ties go to the first document."""
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        low, begin, end = np.zeros(1, np.int64), self.begin[terms][None], self.begin[terms + 1][None]
        top = self.greatest(begin, end)
        bound = (top >> 32) @ weights
        while True:
            able = bound > 0
            if len(found) == k:
                able &= (bound > scores[-1]) | ((bound == scores[-1]) & (low < found[-1]))
            if not able.any():
                return found, scores
            low, begin, end, top, bound = low[able], begin[able], end[able], top[able], bound[able]
            now = np.argsort(-bound, kind="stable")[:SPLITS]
            strongest = ((top[now] >> 32) * weights).argmax(axis=1)
            split = self.docs[top[now, strongest] & 0xFFFFFFFF]
            wanted = terms * self.n_docs + split[:, None]
            place = np.searchsorted(self.keys, wanted)
            there = self.keys[np.minimum(place, len(self.keys) - 1)] == wanted
            score = np.where(there, self.top[0][np.minimum(place, len(self.keys) - 1)] >> 32, 0) @ weights
            found, scores = np.append(found, split), np.append(scores, score)
            order = np.lexsort((found, -scores))[:k]
            found, scores = found[order], scores[order]
            parts = (np.concatenate([begin[now], place + there]), np.concatenate([place, end[now]]))
            new = self.greatest(*parts)
            rest = np.delete(np.arange(len(low)), now)
            low = np.concatenate([low[rest], low[now], split + 1])
            begin, end = np.concatenate([begin[rest], parts[0]]), np.concatenate([end[rest], parts[1]])
            top, bound = np.concatenate([top[rest], new]), np.concatenate([bound[rest], (new >> 32) @ weights])


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, b: int = 75) -> DataFrame:
    """The ``k`` best documents for each query: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``.  A term is a run of ASCII letters, digits and non-ASCII
    characters; only A-Z match a-z.  Scores are whole numbers after BM25: rare
    terms weigh more, repeats in a document count less and less, and ``b``
    percent of a document's length against the average count against it.

    Repeated terms of a query count as often as they occur.  Equal scores go to
    the smaller ``doc_id``.  Texts that are null, empty or without a term match
    nothing, and scores of 0 are left out.  Rows without id take no part; equal
    query rows count once, different texts of one ``item_id`` are one query, and
    repeated documents are ranked each.  Empty tables give an empty result.
    """
    queries = queries.select(F.col("item_id").alias("id"), "text").filter("id IS NOT NULL").distinct()
    term = F.explode(F.arrays_zip("terms", "counts")).alias("term")
    asked = settle(term_counts(queries).select("id", term).select("id", "term.*"), "query-terms")
    # At most FILTER_PLACES numbers reach this process and the tasks.
    places = np.zeros(FILTER_PLACES, bool)
    place = F.pmod("terms", F.lit(FILTER_PLACES)).alias("place")
    places[[r.place for r in asked.select(place).distinct().collect()]] = True

    docs = docs.select(F.col("doc_id").alias("id"), "text").filter("id IS NOT NULL")
    counted = term_counts(docs, places).filter("n > 0")
    counted = settle(counted, "document-terms")
    n_docs, n_terms = counted.agg(F.count("*"), F.sum("n")).first()
    held = counted.select(F.explode("terms").alias("terms")).groupBy("terms").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * (n_docs or 0) + 2) / (2.0 * F.col("df") + 1)))
    weighted = asked.join(held, "terms").select("id", "terms", (F.col("counts") * weight).alias("weight")).filter("weight > 0")

    segments = max(1, -(-n_docs // SEGMENT_DOCS))
    sets = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = weighted.select("*", dealt(sets).alias("set")).select("*", every(segments).alias("segment"))
    right = counted.select("*", dealt(segments).alias("segment")).select("*", every(sets).alias("set"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = {"item_id": [], "doc_id": [], "score": []}
        if len(asked) and len(held):
            held = held.sort_by("id").combine_chunks()
            flat = lambda name: held[name].chunk(0).flatten().to_numpy()
            terms, counts = flat("terms"), flat("counts").astype(np.int64)
            at = np.repeat(np.arange(len(held)), held["terms"].chunk(0).value_lengths().to_numpy())
            vocabulary, number = np.unique(asked["terms"].to_numpy(), return_inverse=True)
            place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
            known = vocabulary[place] == terms
            length = 100 - b + b * held["n"].to_numpy() * n_docs // n_terms
            impacts = 1_000_000_000 * counts // (1000 * counts + 8 * length[at])
            postings = Postings(place[known], at[known], impacts[known], len(vocabulary), len(held))
            items, weights = asked["id"].to_numpy(), asked["weight"].to_numpy()
            for item in np.unique(items):
                own = items == item
                best, scores = postings.best(number[own], weights[own], k)
                out["item_id"] += [item] * len(best)
                out["doc_id"] += held["id"].to_numpy()[best].tolist()
                out["score"] += scores.tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    key = ["set", "segment"]
    near = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(search, "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
