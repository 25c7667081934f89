"""Drop lines that an earlier document already has, with sorted runs of line hashes.

Documents are taken in batches by ascending ``doc_id``.  The keys seen so far
lie in sorted runs on shared storage.  Each batch is merge-joined with the
runs: keys found there belong to an earlier document, the others are new and
become a run of their own.  When a level holds ``fan_in`` runs they are
merged into one run of the next level, so a batch meets few runs however many
came before.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.shared import BLANKS, ascii_lower, settle

KEY = ["k1", "k2"]


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id``, ``line`` (from 0) and a 128-bit key of each line long enough to count."""
    lines = docs.filter("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "raw"))
    key = ascii_lower(F.btrim("raw", F.lit(BLANKS)))
    return (
        lines.select("doc_id", "line", key.alias("key"))
        .filter(F.char_length("key") >= min_chars)
        .select("doc_id", "line", F.xxhash64("key").alias("k1"), F.xxhash64(F.lit("line"), "key").alias("k2"))
    )


def _sorted_run(keys: DataFrame) -> DataFrame:
    return settle(keys.repartition(*KEY).sortWithinPartitions(*KEY), "line-run")


def repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4, fan_in: int = 2) -> DataFrame:
    """``doc_id`` and ``dropped``: the sorted positions of lines that an earlier document holds."""
    cuts = docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    batch = reduce(lambda n, cut: n + (F.col("doc_id") > cut).cast("int"), sorted(set(cuts)), F.lit(0))
    keys = settle(line_keys(docs, min_chars).withColumn("batch", batch), "line-keys")

    levels: list[list[DataFrame]] = [[]]
    dropped = []
    for n in range(len(set(cuts)) + 1):
        lines = keys.filter(F.col("batch") == n).select("doc_id", "line", *KEY)
        firsts = lines.groupBy(*KEY).agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
        runs = [run for level in levels for run in level]
        if runs:
            known = reduce(DataFrame.union, runs).select(*KEY, F.lit(True).alias("known"))
            firsts = firsts.join(known.hint("merge"), KEY, "left")
        else:
            firsts = firsts.withColumn("known", F.lit(None).cast("boolean"))
        firsts = settle(firsts, "line-firsts")
        # Most keys occur once; only the others can drop a line.
        repeated = firsts.filter("known OR last > owner").select(*KEY, "known", "owner")
        dropped.append(lines.join(repeated, KEY).filter("known OR doc_id > owner").select("doc_id", "line"))

        levels[0].append(_sorted_run(firsts.filter("known IS NULL").select(*KEY)))
        for depth, level in enumerate(levels):
            if len(level) >= fan_in:
                if depth + 1 == len(levels):
                    levels.append([])
                levels[depth + 1].append(_sorted_run(reduce(DataFrame.union, level)))
                level.clear()
    return reduce(DataFrame.union, dropped).groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4) -> DataFrame:
    """``docs`` with every repeated line removed from ``text``, except in the smallest ``doc_id`` holding it.

    Lines are compared without the white space at their ends and without
    regard to the case of A-Z; shorter lines than ``min_chars`` code points
    always stay, as do the copies within the first document.  Adds
    ``n_lines`` (before dropping) and ``n_dropped``; columns of these names
    are replaced, all others kept.

    A null text is one empty line.  Rows without ``doc_id`` are returned as
    they are and take no part.  Rows that share a ``doc_id`` are one
    document.  An empty table gives an empty result.
    """
    texts = docs.withColumn("text", F.coalesce("text", F.lit("")))
    found = repeated_lines(texts, min_chars, batches).withColumnRenamed("doc_id", "__id")
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(F.col("__lines"), i)), "\n")
    )
    return (
        texts.drop("n_lines", "n_dropped")
        .join(found.hint("shuffle_hash"), F.col("doc_id") == F.col("__id"), "left")
        .withColumn("__lines", lines)
        .withColumns({"n_lines": F.size("__lines").cast("long"), "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long"), "text": text})
        .drop("__id", "__lines", "dropped")
    )
