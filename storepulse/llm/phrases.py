"""Phrases whose words belong together, from a weighted de Bruijn graph.

A text is cut into pieces at punctuation and line breaks.  The edges of the
graph are phrases of three words, from the node of the first two words to the
node of the last two, weighted by their number of occurrences.  Only edges are
counted in the texts.  Every place of a piece starts one edge, or near the end
of a piece a shorter rest, so that what leaves a node and what ends there add
up to the count of its two words, and in the same way to that of each word.

Where all occurrences of a node come from one edge and go on to one edge, both
edges belong to one path.  Paths are put together by pointer jumping: they lie
inside a single piece, so that a few rounds are enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.hashing import LOWER, blocks
from storepulse.llm.shared import settle

#: Bytes that end a piece, and bytes between the words of a piece.
ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
BLANKS = np.isin(np.arange(256), [0x20, 0x09])
#: Bytes of text whose edges are counted before they are shuffled: the more, the fewer rows there are.
COUNTED_AT_ONCE = 1 << 23


def starting_edges(docs: DataFrame) -> DataFrame:
    """``lang``, ``head``, ``last`` and ``n``: up to three words from each place of a piece, counted.

    ``head`` has the first two words, ``last`` is the third; at the end of a
    piece the words that are missing are left out.  An empty ``head`` counts all
    words.  Each block of texts is counted by itself, so a phrase can have a row
    for each block.
    """

    def run(batches):
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            lang_codes = langs.indices.to_numpy()
            for row, offsets, data in blocks(batch.column("text"), COUNTED_AT_ONCE):
                if not len(data):
                    continue
                inside = ~(ENDS[data] | BLANKS[data])
                breaks = np.zeros(len(data) + 1, bool)
                breaks[offsets] = True
                starts = np.flatnonzero(inside & (breaks[:-1] | np.append(True, ~inside[:-1])))
                stops = np.flatnonzero(inside & (breaks[1:] | np.append(~inside[1:], True))) + 1
                if not len(starts):
                    continue
                places = np.concatenate([[0], np.cumsum(stops - starts)]).astype(np.int32)
                text = pa.py_buffer(LOWER[data][inside])
                words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), text).dictionary_encode()
                # Codes in the order of the words bring out similar rows side by side, which compress well.
                order = pc.array_sort_indices(words.dictionary)
                known, code = words.dictionary.take(order), np.empty(len(order), np.int64)
                code[order.to_numpy()] = np.arange(1, len(order) + 1)
                doc = np.searchsorted(offsets, starts, "right") - 1
                piece = np.cumsum(ENDS[data], dtype=np.int32)[starts]
                new = np.append((doc[1:] != doc[:-1]) | (piece[1:] != piece[:-1]), True)
                # Codes of the word and the next two, 0 where the piece has ended.
                first = code[words.indices.to_numpy()]
                second = np.where(new, 0, np.append(first[1:], 0))
                third = np.where(new, 0, np.append(second[1:], 0))
                many = len(known) + 1
                heads, head = np.unique((lang_codes[row + doc] * many + first) * many + second, return_inverse=True)
                edges, counts = np.unique(head * many + third, return_counts=True)
                head, third = heads[edges // many], edges % many
                word = lambda codes: known.take(pa.array(codes - 1, mask=codes == 0))
                names = ["lang", "head", "last", "n"]
                heads = pc.binary_join_element_wise(word(head // many % many), word(head % many), " ", null_handling="skip")
                lang = langs.dictionary.take(pa.array(head // many // many))
                yield pa.RecordBatch.from_arrays([lang, heads, word(third), pa.array(counts)], names)
                lang, counts = np.unique(lang_codes[row + doc], return_counts=True)
                empty = pa.array([""] * len(lang)), pa.nulls(len(lang), pa.string())
                yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang)), *empty, pa.array(counts)], names)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "lang string, head string, last string, n long")


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``words``, ``head``, ``last`` and ``n`` of words and phrases found ``least`` times.

    ``words`` is the length, 1 to 3, or 0 for the count of all words of a
    language.  Counts of shorter phrases come from the edges that start with them.
    """
    edges = starting_edges(docs).repartition("lang", "head").groupBy("lang", "head", "last").agg(F.sum("n").alias("n"))
    # All edges of a node lie in one partition, so that adding them up moves no rows.
    node = Window.partitionBy("lang", "head").orderBy("last")
    flow = F.sum("n").over(node.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    edges = edges.withColumns({"flow": flow, "once": F.row_number().over(node) == 1})
    none = F.lit(None).cast("string")
    row = lambda when, words, head, last, n: F.when(
        when, F.struct(words.alias("words"), head.alias("head"), last.alias("last"), n.alias("n"))
    )
    head, last, n, flow, once = (F.col(name) for name in ("head", "last", "n", "flow", "once"))
    found = F.array(
        row(last.isNotNull() & (n >= least), F.lit(3), head, last, n),
        row(once & (flow >= least) & head.contains(" "), F.lit(2), head, none, flow),
        row(once, F.when(head == "", 0).otherwise(1), F.substring_index(head, " ", 1), none, flow),
    )
    rows = edges.select("lang", F.inline(F.array_compact(found)))
    return rows.groupBy("lang", "words", "head", "last").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("words") == 0))


def paths(counts: DataFrame) -> DataFrame:
    """Unbranched paths of the graph: ``lang``, their ``words``, count ``n``, and counts ``n_first`` and ``n_last`` of their outer nodes."""
    node = lambda end: counts.filter("words = 2").select("lang", F.col("head").alias(end), F.col("n").alias(f"n_{end}"))
    tail = F.concat_ws(" ", F.substring_index("head", " ", -1), "last")
    edges = counts.filter("words = 3").select("lang", "head", "last", tail.alias("tail"), "n", F.concat_ws(" ", "head", "last").alias("edge"))
    edges = settle(edges.join(node("head"), ["lang", "head"]).join(node("tail"), ["lang", "tail"]), "phrase-edges")

    into = edges.filter("n = n_tail").select("lang", F.col("tail").alias("head"), F.col("edge").alias("before"))
    steps = edges.filter("n = n_head").join(into, ["lang", "head"]).select("lang", "edge", "before", F.lit(1).alias("steps"))
    while True:
        steps = settle(steps, "phrase-steps")
        further = steps.select("lang", F.col("edge").alias("before"), F.col("before").alias("start"), F.col("steps").alias("more"))
        jumped = steps.join(further, ["lang", "before"])
        if jumped.isEmpty():
            break
        steps = steps.join(further, ["lang", "before"], "left").select(
            "lang", "edge", F.coalesce("start", "before").alias("before"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")
        )
    placed = edges.join(steps, ["lang", "edge"], "left").withColumn("path", F.coalesce("before", "edge"))
    # A path is never longer than the piece that it lies in.
    members = F.sort_array(F.collect_list(F.struct(F.coalesce("steps", F.lit(0)).alias("steps"), "head", "last", "n_head", "n_tail")))
    joined = placed.groupBy("lang", "path").agg(F.first("n").alias("n"), members.alias("edges"))
    return joined.select(
        "lang", F.concat(F.split(F.col("edges")[0]["head"], " "), F.col("edges.last")).alias("words"), "n",
        F.col("edges")[0]["n_head"].alias("n_first"), F.element_at("edges", -1)["n_tail"].alias("n_last"),
    )


def collocations(docs: DataFrame, least: int = 10, covered: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of two or three words in each language of ``docs`` (``lang``, ``text``).

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l``
    and ``r`` of its parts, the number ``n`` of words in the language and the
    ``score`` floor(1000000 * a * a / (l * r)) at the cut where it is lowest.
    Phrases are found at least ``least`` times.  Two words are left out if a
    longer phrase with them is found at least ``covered`` percent as often.

    Only A-Z match a-z.  A null ``lang`` is ``und``; texts that are null or
    without words add nothing.  Equal scores are ordered by ``a``, then by the
    bytes of the phrase.  An empty table gives an empty result.
    """
    counts = settle(phrase_counts(docs, least), "phrase-counts")
    graph = settle(paths(counts), "phrase-paths")

    place = F.explode(F.sequence(F.lit(1), F.size("words") - 2)).alias("at")
    part = lambda at, size: F.array_join(F.slice("words", at, size), " ")
    triples = graph.select("*", place).select(
        "lang", part(F.col("at"), 3).alias("phrase"), F.col("n").alias("a"),
        F.when(F.col("at") == 1, F.col("n_first")).otherwise(F.col("n")).alias("front"),
        F.when(F.col("at") == F.size("words") - 2, F.col("n_last")).otherwise(F.col("n")).alias("back"),
    )
    node = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("at")
    longer = graph.select("*", node).groupBy("lang", part(F.col("at"), 2).alias("phrase")).agg(F.max("n").alias("longer"))
    none = F.lit(None).cast("long")
    pairs = counts.filter("words = 2").select("lang", F.col("head").alias("phrase"), F.col("n").alias("a")).join(longer, ["lang", "phrase"], "left")
    pairs = pairs.filter(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    candidates = triples.union(pairs.select("lang", "phrase", "a", none, none))

    single = counts.filter("words = 1")
    word = lambda end, name: single.select("lang", F.col("head").alias(end), F.col("n").alias(name))
    scored = candidates.withColumns({"first": F.substring_index("phrase", " ", 1), "last": F.substring_index("phrase", " ", -1)})
    scored = scored.join(word("first", "n_first"), ["lang", "first"]).join(word("last", "n_last"), ["lang", "last"])

    exact = lambda x: x.cast("decimal(15,0)")  # products have up to 36 digits
    def cut(k, left, right):
        ratio = F.call_function("div", exact(F.col("a")) * exact(F.col("a")) * F.lit(1000000).cast("decimal(7,0)"), exact(left) * exact(right))
        return F.struct(ratio.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))

    first, last, front, back = F.col("n_first"), F.col("n_last"), F.col("front"), F.col("back")
    cuts = F.when(front.isNull(), F.array(cut(1, first, last))).otherwise(F.array(cut(1, first, back), cut(2, front, last)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.select("lang", "phrase", "a", F.array_min(cuts).alias("cut")).select("lang", "phrase", "a", "cut.*")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    sizes = counts.filter("words = 0").select("lang", "n")
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
