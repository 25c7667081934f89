"""Mix sources to target weights by entropy balancing.

Each source should contribute a target number of words.  Among all document
rates that meet the targets, entropy balancing takes those closest to one
copy of everything: exponentially tilted rates ``exp(tilt)``.  The tilts
solve the convex dual ``sum(words * exp(tilt)) - sum(target * tilt)``.  A
document belongs to one source, so the dual has one tilt per source, and its
Newton steps run for all sources at once over a table of source totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.shared import WORD, settle

#: No document is repeated more often, so no source can give more than this many times its words.
MOST_COPIES = 3


def source_targets(totals: DataFrame, weights: tuple[int, ...], most: float = MOST_COPIES) -> DataFrame:
    """Add ``target``: the share of all words that each source should contribute.

    ``totals`` has one row per ``source`` with its ``source_size``.  Sources
    in code-point order, null last, take the ``weights`` in turn.  A target
    stops at ``most`` times the source's size; what is above is shared again
    by weight until no target is above.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    capped = totals.withColumn("weight", weight.cast("double")).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # Fill sources from the one that reaches its cap first.  The level at which the open ones stand rises
    # with each source that is capped and falls after the last one that should be, so the highest is right.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = capped.withColumn("level", left / F.sum("weight").over(after))
    highest = F.max("level").over(Window.partitionBy())
    return level.select("source", "source_size", F.least(F.col("cap"), F.col("weight") * highest).alias("target"))


def tilts(targets: DataFrame, steps: int = 64) -> DataFrame:
    """Add ``rate``, the copies per document that meet each source's target.

    Newton's method on the dual, started at one copy.  A step changes a tilt
    by less than one when it comes from above, so ``steps`` reaches rates
    down to ``exp(-steps)``; it stops changing once the constraint holds.
    """
    wanted = F.col("target") / F.col("source_size")
    step = lambda tilt, _: tilt - 1 + wanted * F.exp(-tilt)
    tilt = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.lit(0.0), step)
    return targets.withColumn("rate", F.when((F.col("source_size") > 0) & (F.col("target") > 0), F.exp(tilt)).otherwise(0.0))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = MOST_COPIES, slice_rows: int = 4096
) -> DataFrame:
    """Copies of each document in a mix whose sources have the given weights.

    Adds ``size`` (words of the text), ``source_size``, ``target``,
    ``copies`` and ``taken`` (words taken, repeats counted) to the columns
    of ``docs``, replacing columns of these names.

    A rate of 1.3 means one copy of all and a second copy of some documents:
    those that come first by a hash of ``doc_id`` until the source has its
    words, so a source ends within half a document of its target and reruns
    agree.  To find them, sources are cut into slices of about ``slice_rows``
    documents and only slice totals are summed in order.

    A null or blank text has no words and is taken 0 times; null sources are
    one source.  An empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies", "taken")]
    sized = docs.select(*kept, F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"))
    slim = settle(sized.select("doc_id", "source", "size"), "mix-sizes")
    totals = slim.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    rates = tilts(source_targets(totals, weights, most)).join(
        totals.select(F.col("source").alias("s"), "n_docs"), F.col("source").eqNullSafe(F.col("s"))
    ).drop("s")
    # The fixed point is exact only up to rounding: 2.9999999999 copies are 3.
    whole = F.floor(F.col("rate") + 1e-9)
    rates = settle(
        rates.select(
            F.col("source").alias("of"), "source_size", "target", whole.alias("whole"),
            (F.greatest(F.col("rate") - whole, F.lit(0.0)) * F.col("source_size")).alias("more"),
            F.ceil(F.col("n_docs") / slice_rows).alias("slices"),
        ),
        "mix-rates",
    )
    placed = slim.join(rates, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "of", "source_size", "target", "whole", "more",
        F.xxhash64(F.lit("mix"), "doc_id").alias("place"),
        F.pmod(F.xxhash64(F.lit("slice"), "doc_id"), "slices").alias("slice"),
    )
    sums = placed.groupBy("of", "slice").agg(F.sum("size").alias("slice_size"))
    ahead = Window.partitionBy("of").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        F.col("of").alias("o"), F.col("slice").alias("sl"), F.coalesce(F.sum("slice_size").over(ahead), F.lit(0)).alias("ahead")
    )
    within = Window.partitionBy("of", "slice").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("ahead") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2
    copies = F.when(F.col("size") == 0, 0).otherwise(F.col("whole") + (middle < F.col("more")).cast("int")).cast("int")
    decided = (
        placed.join(sums, F.col("of").eqNullSafe(F.col("o")) & (F.col("slice") == F.col("sl")))
        .withColumn("copies", copies)
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )
    if set(kept) <= {"doc_id"}:
        return decided
    # Repeated rows share an id, so their decisions meet in one row before they are joined back.
    decided = decided.groupBy(F.col("doc_id").alias("__id")).agg(
        *(F.max(c).alias(c) for c in ("size", "source_size", "target", "copies", "taken"))
    )
    return docs.select(*kept).join(decided.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("__id"))).drop("__id")
