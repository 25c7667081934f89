"""Near-duplicate documents: an inverted join of MinHash signature coordinates.

Each distinct shingle set has a signature of ``COORDINATES`` minima.  The set
is posted under its coordinate-value pairs, the rarest first: two sets with at
least ``MATCHES`` equal coordinates must meet in one of the first
``COORDINATES - MATCHES + 1`` postings, so the frequent rest is left out.
Sets at the wanted similarity of 0.8 miss that many equal coordinates about
once in a million pairs.  Every candidate pair is confirmed on the full sets.

Groups of near copies can hold much of a corpus, so their pairs are not
written out.  First all members of a posting are compared with two hubs of it.
Sets that share enough postings with other groups after that are compared with
each other where they meet in a small posting.  Those that meet in a large one
often have but a frequent passage in common, and are not similar enough.  They
are posted again, under their rarest shingles, where only sets meet that can
have enough in common.  There, members outside the largest group are compared
with more hubs of it, and those that are still outside with all members.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.graph import components
from storepulse.llm.hashing import mixed, shingle_sets
from storepulse.llm.shared import in_small_batches, settle

COORDINATES = 24
MATCHES = 9
#: Coordinate-value pairs in more sets than this count as frequent and are posted last.
#: Of larger postings, the members are not compared with each other.
FREQUENT = 16
#: Shingles that a task gathers before it hands them on.
SHINGLES_AT_ONCE = 1 << 18


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit digest ``set1``, ``set2`` of the shingle set, and its ``signature``."""

    def run(batches):
        seeds = mixed(np.arange(2 * COORDINATES, dtype=np.uint64))
        orders = list(zip(seeds[::2] | np.uint64(1), seeds[1::2]))
        for batch in batches:
            sizes, ones, twos, minima = [], [], [], []
            for found in shingle_sets(batch.column("text"), words):
                sizes.append(len(found))
                ones.append(mixed(found, 1).sum(dtype=np.uint64))
                twos.append(mixed(found, 2).sum(dtype=np.uint64))
                if len(found):
                    minima.append([int(((found * a + b) >> np.uint64(33)).min()) for a, b in orders])
                else:
                    minima.append([])
            digest = lambda x: pa.array(np.array(x, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), digest(ones), digest(twos), pa.array(minima, pa.list_(pa.int32()))],
                ["doc_id", "n_shingles", "set1", "set2", "signature"],
            )

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_shingles long, set1 long, set2 long, signature array<int>")


def coordinate_pairs(sets: DataFrame) -> DataFrame:
    """``rep`` and ``pair``, a number for coordinate and value, for each coordinate of each signature."""
    value = F.posexplode("signature").alias("coordinate", "value")
    return sets.select("rep", value).select(
        "rep", (F.shiftleft(F.col("coordinate").cast("long"), 32) + F.col("value")).alias("pair")
    )


def postings(sets: DataFrame) -> DataFrame:
    """``rep``, ``central`` and ``pair`` for the rarest coordinate-value pairs of each set.

    ``central`` tells how common the set's pairs are altogether: in a group
    of near copies it is highest for the text they were all made from.
    """
    pairs = coordinate_pairs(sets)
    frequent = settle(pairs.groupBy("pair").count().filter(F.col("count") > FREQUENT), "frequent-pairs")
    rarest = Window.partitionBy("rep").orderBy(F.coalesce("count", F.lit(0)), "pair")
    placed = pairs.join(frequent, "pair", "left").withColumns({
        "place": F.row_number().over(rarest),
        "central": F.coalesce(F.sum("count").over(Window.partitionBy("rep")), F.lit(0)),
    })
    return placed.filter(F.col("place") <= COORDINATES - MATCHES + 1).select("rep", "central", "pair")


def likely(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` (a, b) of sets with enough equal coordinates and similar sizes."""
    side = lambda name: sets.select(F.col("rep").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("signature").alias(f"s_{name}"))
    equal = F.aggregate(F.zip_with("s_a", "s_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return (
        pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        .join(side("a"), "a").join(side("b"), "b")
        .filter(F.least("n_a", "n_b") >= threshold * F.greatest("n_a", "n_b"))
        .filter(equal >= MATCHES).select("a", "b")
    )


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` whose full shingle sets have at least ``percent`` of their union in common."""
    pairs = settle(pairs, "candidate-pairs")
    needed = settle(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "candidate-ids")

    def shingles(batches):
        for batch in batches:
            found = [x.tobytes() for x in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["id", "shingles"])

    texts = docs.join(needed, F.col("doc_id") == F.col("id"), "left_semi")
    sets = settle(
        texts.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(shingles, "id long, shingles binary").dropDuplicates(["id"]),
        "candidate-sets",
    )

    def compare(batches):
        for batch in batches:
            near = []
            for left, right in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
                left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                common = len(np.intersect1d(left, right, assume_unique=True))
                near.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    both = (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
    )
    return settle(both.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long"), "near-links")


def grouped(links: DataFrame) -> DataFrame:
    """``rep`` and ``component`` of all linked sets."""
    return settle(components(links), "near-groups").select(F.col("node").alias("rep"), "component")


def size_bands(percent: int):
    """Two neighbouring bands of sizes for each set; sets of similar size have one in common."""
    band = F.floor(F.log("n_shingles") / math.log(101 / percent))
    return F.explode(F.array(band, band + 1)).alias("band")


def open_sets(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """``rep``, ``n_shingles`` of the sets that could still be linked to another group.

    A link needs ``MATCHES`` equal coordinates, so at least as many of the
    set's coordinate-value pairs must also occur in other groups, in sets of
    the same or the next band of sizes.
    """
    placed = sets.select("rep", size_bands(percent)).join(groups, "rep", "left")
    pairs = coordinate_pairs(sets).join(placed, "rep").select("rep", "pair", "band", F.coalesce("component", "rep").alias("group"))
    spread = pairs.groupBy("pair", "band").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    reached = pairs.join(spread, ["pair", "band"]).groupBy("rep").agg(F.countDistinct("pair").alias("open")).filter(F.col("open") >= MATCHES)
    return settle(sets.select("rep", "n_shingles").join(reached, "rep", "left_semi"), "open-sets")


def open_postings(posted: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The postings where the open ``sets`` of several groups meet, one for each band of sizes.

    Returns ``pair``, ``band``, ``rep``, ``n_shingles``, ``group``, and the
    number of ``members`` of the posting.
    """
    member = posted.join(sets, "rep").join(groups, "rep", "left").select(
        "pair", size_bands(percent), "rep", "n_shingles", F.coalesce("component", "rep").alias("group")
    )
    crossed = member.groupBy("pair", "band").agg(
        F.count("*").alias("members"), F.min("group").alias("low"), F.max("group").alias("high")
    ).filter("low < high").drop("low", "high")
    return settle(member.join(crossed, ["pair", "band"]), "open-postings")


def met_in_small(postings: DataFrame) -> DataFrame:
    """Pairs (a, b) of different groups in the small ones of the open ``postings``."""
    small = postings.filter(F.col("members") <= FREQUENT)
    left = small.select("pair", "band", F.col("rep").alias("a"), F.col("group").alias("of"))
    return left.join(small.select("pair", "band", F.col("rep").alias("b"), "group"), ["pair", "band"]).filter("a < b AND group != of").select("a", "b")


def rare_shingles(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Posts the ``sets`` under their rarest shingles: ``rep``, ``n_shingles``, ``pair`` (the shingle) and ``rest``.

    All sets are ordered from rare to frequent shingles.  ``rest`` counts the
    shingles from this one on that any other set has too.  Two similar sets
    have their first common shingle early, while ``rest`` is still as large
    as what they must have in common.
    """

    def run(batches):
        for batch in batches:
            ids, found, held = [], [], 0
            for doc_id, one in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"), words)):
                ids.append(np.full(len(one), doc_id, np.int64))
                found.append(one.view(np.int64))
                held += len(one)
                if held > SHINGLES_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(found))], ["rep", "pair"])
                    ids, found, held = [], [], 0
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(found))], ["rep", "pair"])

    texts = docs.join(sets, F.col("doc_id") == F.col("rep"), "left_semi").dropDuplicates(["doc_id"])
    flat = settle(texts.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, "rep long, pair long"), "open-shingles")
    shared = flat.join(flat.groupBy("pair").count().filter("count > 1"), "pair")
    whole = Window.partitionBy("rep")
    rest = F.count("*").over(whole) - F.row_number().over(whole.orderBy("count", "pair")) + 1
    placed = shared.select("rep", "pair", rest.alias("rest")).join(sets, "rep")
    return settle(placed.filter(F.col("rest") * 100 >= F.col("n_shingles") * percent), "rare-shingles")


def unconnected(posted: DataFrame, groups: DataFrame, percent: int, hubs_each: int | None) -> DataFrame:
    """Pairs (a, b) that share a posting but no group, and can have enough shingles in common.

    ``a`` is outside the posting's largest group.  With ``hubs_each``, it is
    paired with so many members of the largest group only.  That connects
    nearly all that can be connected, so that few are left to be paired with
    every member.
    """
    member = posted.join(groups, "rep", "left").withColumn("group", F.coalesce("component", "rep")).drop("component")
    parts = member.groupBy("pair", "group").count()
    largest = parts.groupBy("pair").agg(F.max_by("group", F.struct("count", "group")).alias("largest"), F.count("*").alias("parts"))
    open_ = settle(member.join(largest.filter("parts > 1").drop("parts"), "pair"), "rare-postings")
    outside = open_.filter("group != largest").select("pair", F.col("rep").alias("a"), F.col("group").alias("of"), F.col("rest").alias("rest_a"), F.col("n_shingles").alias("n_a"))
    if hubs_each:
        place = F.row_number().over(Window.partitionBy("pair").orderBy(F.desc(F.col("rest") / F.col("n_shingles")), "rep"))
        open_ = open_.filter("group = largest").withColumn("place", place).filter(F.col("place") <= hubs_each)
    enough = F.least("rest_a", "rest") * (100 + percent) >= (F.col("n_a") + F.col("n_shingles")) * percent
    return outside.join(open_, "pair").filter("group != of").filter(enough).select("a", F.col("rep").alias("b"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id``
    (smallest ``doc_id`` reachable over links) and ``kept`` (whether it is
    the document itself).  Two documents are linked if their distinct
    shingles of ``words`` words have at least ``percent`` of the union in
    common.  Words are compared without regard to the case of A-Z; a text
    with fewer words is one shingle.

    A text without words (null, empty or blank) is linked with nothing.
    Rows without ``doc_id`` are their own group, with a null
    ``component_id``, and kept.  Repeated rows are returned each.  An empty
    table gives an empty result.  Other columns are ignored.
    """
    docs = in_small_batches(docs).select("doc_id", "text")
    known = docs.filter("doc_id IS NOT NULL")
    signed = settle(signatures(docs, words), "signatures")
    identity = ["set1", "set2", "n_shingles"]
    classes = signed.filter("doc_id IS NOT NULL AND n_shingles > 0").groupBy(*identity).agg(
        F.min("doc_id").alias("rep"), F.first("signature").alias("signature")
    )
    classes = settle(classes, "shingle-sets")
    # Different sets that are smaller than this cannot be similar enough.
    smallest = math.ceil(percent / (100 - percent)) if percent < 100 else math.inf
    sets = classes.filter(F.col("n_shingles") >= F.lit(float(smallest))).select("rep", "n_shingles", "signature")
    posted = settle(postings(sets), "postings")

    hubs = posted.groupBy("pair").agg(
        F.max_by("rep", F.struct("central", "rep")).alias("middle"), F.min("rep").alias("low"), F.max("rep").alias("high")
    ).filter("low < high")
    starred = posted.select("pair", F.col("rep").alias("a")).join(hubs, "pair").select("a", F.explode(F.array_distinct(F.array("middle", "low"))).alias("b"))
    links = confirmed(likely(starred.filter("a != b"), sets, percent / 100), known, words, percent)

    groups = grouped(links)
    meeting = open_postings(posted, open_sets(sets, groups, percent), groups, percent)
    crowded = settle(meeting.filter(F.col("members") > FREQUENT).select("rep", "n_shingles").distinct(), "crowded-sets")
    rare = rare_shingles(known, crowded, words, percent)
    pairs = met_in_small(meeting).union(unconnected(rare, groups, percent, hubs_each=8))
    links = links.union(confirmed(likely(pairs, sets, percent / 100), known, words, percent))
    groups = grouped(links)
    pairs = unconnected(rare, groups, percent, hubs_each=None)
    links = links.union(confirmed(likely(pairs, sets, percent / 100), known, words, percent))
    groups = grouped(links)
    labels = classes.join(groups, "rep", "left").select(*(F.col(c).alias(f"__{c}") for c in identity), F.coalesce("component", "rep").alias("found"))
    same = [F.col(c) == F.col(f"__{c}") for c in identity]
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id"))
    return signed.join(labels, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
