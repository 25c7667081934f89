"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.shared import settle


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for all nodes in links ``a``, ``b``.

    Each round hangs all neighbours of a node on the smallest of them, first
    the larger ones, then the others.  Links only ever get fewer and shorter,
    and the rounds end when every component is a star around its smallest
    node, after about as many rounds as its diameter has binary digits.
    """
    links = settle(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    mark = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("top"))
        links = both.join(least, "a").filter("b > a AND b > top").select(F.col("b").alias("a"), F.col("top").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("top"))
        hung = links.join(least, "a")
        links = settle(
            hung.select("a", F.col("top").alias("b")).union(hung.filter("b > top").select(F.col("b").alias("a"), F.col("top").alias("b"))).distinct(),
            "links",
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    tops = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops)
