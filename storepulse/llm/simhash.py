"""Document fingerprints: SimHash over word pairs, and search within a Hamming radius.

Every word pair of a text votes with the 64 bits of its hash, as often as it
occurs; a fingerprint bit is set where the ones have the majority.  Texts
that share most of their pairs get fingerprints that differ in few bits.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.shared import BLANKS, SPACE

#: One counter of 32 bits in each half of a long, so that a sum counts two fingerprint bits.
PAIR_OF_BITS = 0x0000000100000001
LOW_HALF = 0xFFFFFFFF


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``content`` (a hash of the text) and ``bits``, the 64-bit fingerprint of each text.

    Words are compared in lower case.  Each votes together with the word
    after it, the last one alone.  A text without words (null, empty or
    blank) has the fingerprint 0.  Repeated rows give one row; rows that
    share only the ``doc_id`` give one each.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    plain = F.btrim(F.lower(text), F.lit(BLANKS))
    split = docs.select(
        "doc_id", F.xxhash64(text).alias("content"), F.when(plain != "", F.split(plain, f"[{SPACE}]+")).alias("words")
    )
    pairs = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1)))
    votes = split.select("doc_id", "content", F.explode_outer(pairs).alias("hash"))
    ones = [F.sum(F.shiftright("hash", i).bitwiseAND(F.lit(PAIR_OF_BITS))).alias(f"ones{i}") for i in range(32)]
    counted = votes.groupBy("doc_id", "content").agg(F.count("hash").alias("votes"), *ones)
    bits = F.lit(0).cast("long")
    for i in range(32):
        low, high = F.col(f"ones{i}").bitwiseAND(F.lit(LOW_HALF)), F.shiftrightunsigned(f"ones{i}", 32)
        for ones_here, place in ((low, i), (high, i + 32)):
            majority = F.coalesce(ones_here * 2 > F.col("votes"), F.lit(False)).cast("long")
            bits = bits.bitwiseOR(F.shiftleft(majority, place))
    return counted.select("doc_id", "content", bits.alias("bits"))


def likeness(left, right):
    """Share of the 64 fingerprint bits in which two fingerprints agree."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / 64


def within_radius(bits: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs of different fingerprints (``a`` < ``b``) at most ``radius`` bits apart, with their ``distance``.

    The bits are cut into ``blocks``.  Two fingerprints within the radius
    agree in at least ``blocks - radius`` of them, so they meet in the table
    that is keyed by those blocks; there is one table for each choice of
    blocks.  More blocks make longer keys and more tables.  Copies count
    once: join the pairs back to the documents by fingerprint.
    """
    if not 0 <= radius < blocks:
        raise ValueError("radius must be at least 0 and below the number of blocks")
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (end - start)) - 1) << start for start, end in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = F.array(*(F.col("bits").bitwiseAND(F.lit(signed(sum(chosen)))) for chosen in combinations(masks, blocks - radius)))
    tables = bits.filter("bits IS NOT NULL").select("bits").distinct().select("bits", F.posexplode(keys).alias("table", "key"))
    other = tables.withColumnRenamed("bits", "b")
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return (
        tables.withColumnRenamed("bits", "a").join(other, ["table", "key"]).filter("a < b")
        .select("a", "b", distance.alias("distance")).filter(F.col("distance") <= radius).distinct()
    )
