"""Ordered computations that stay distributed.

A running value over a whole stream ordered by time would put the stream in
one task if written as a plain window.  Here the order is cut into time
buckets: a small per-bucket table carries the prefix across buckets, and a
window inside each bucket finishes the job, so each task holds one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default bucket for prefix computations: one minute of enqueue time.  A
# bucket is what one task holds in the inner window, so it must stay small
# even for the busiest stream and hour; the table of per-bucket maxima (one
# row per stream and minute) stays small too.
MINUTE_MICROS = 60_000_000


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def prior_max(
    df: DataFrame,
    partition: list[str],
    order_micros: str,
    value: str,
    out: str = "prior_max",
    bucket_micros: int = MINUTE_MICROS,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same partition
    whose ``order_micros`` is strictly smaller; null when there is none.
    """
    b = "_prior_bucket"
    with_b = df.withColumn(b, F.floor(F.col(order_micros) / F.lit(bucket_micros)))
    per_bucket = with_b.groupBy(*partition, b).agg(F.max(value).alias("_bucket_max"))
    across = Window.partitionBy(*partition).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(*partition, b, F.max("_bucket_max").over(across).alias("_before"))
    inside = Window.partitionBy(*partition, b).orderBy(order_micros).rangeBetween(Window.unboundedPreceding, -1)
    local = with_b.withColumn("_inside", F.max(value).over(inside))
    joined = local.join(before, [*partition, b], "left")
    return joined.withColumn(out, F.greatest("_before", "_inside")).drop(b, "_before", "_inside")
