"""Transfers of spare stock between the stores of a region."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stock_transfers(stock: DataFrame, stores: DataFrame, as_of: dt.date) -> DataFrame:
    """Which store sends how many units of a product to which other store of its region.

    ``stock`` has the current stock per store and product.  A store at or under
    its reorder level needs enough to reach twice that level, and one above twice
    its level can spare what is beyond.  Stores furthest below their level are
    served first.  Stores that are closed on ``as_of`` or have no region, and
    products without a level of at least 0, take no part.

    The needs of a product in a region are laid end to end on one line, and the
    spare units on another.  Wherever a store's stretch ends on either line, a
    transfer ends; so nothing has to compare all stores with each other.
    """
    day = F.lit(as_of).cast("date")
    taking_part = stores.filter(
        F.col("region").isNotNull() & (F.col("opened_on") <= day) & (F.col("closed_on").isNull() | (F.col("closed_on") >= day))
    ).select("store_id", "region")
    on_hand, level = F.col("stock_on_hand").cast("bigint"), F.col("reorder_level").cast("bigint")
    rows = (
        stock.filter(F.col("product_id").isNotNull() & on_hand.isNotNull() & (level >= 0))
        .join(taking_part, "store_id")
        .select(
            "region", "product_id", "store_id", (level - on_hand).alias("below"), (on_hand <= level).alias("needs"),
            F.when(on_hand <= level, 2 * level - on_hand).otherwise(on_hand - 2 * level).alias("units"),
        )
        .filter(F.col("units") > 0)
    )
    line = Window.partitionBy("region", "product_id", "needs").orderBy(F.desc("below"), "store_id").rowsBetween(Window.unboundedPreceding, 0)
    ends = (
        rows.withColumn("end", F.sum("units").over(line))
        .groupBy("region", "product_id", "end")
        .agg(F.max(F.when(F.col("needs"), F.col("store_id"))).alias("to"), F.max(F.when(~F.col("needs"), F.col("store_id"))).alias("from"))
    )
    along = Window.partitionBy("region", "product_id").orderBy("end")
    ahead = along.rowsBetween(0, Window.unboundedFollowing)
    return (
        ends.select(
            "region",
            "product_id",
            F.first("from", ignorenulls=True).over(ahead).alias("from_store"),
            F.first("to", ignorenulls=True).over(ahead).alias("to_store"),
            (F.col("end") - F.coalesce(F.lag("end").over(along), F.lit(0))).alias("units"),
        )
        .filter(F.col("from_store").isNotNull() & F.col("to_store").isNotNull())
    )
