"""Which products explain a store's revenue drop, and whether they were out of stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.money import EXACT, cents

PRIOR_DAYS = 7


def stock_days(risk: DataFrame) -> DataFrame:
    """Per store, product and day: was it ever out of stock, and was it at the day's last snapshot."""
    out = F.coalesce(F.col("inventory_status") == "OUT_OF_STOCK", F.lit(False))
    last = F.max(F.struct("event_timestamp", "event_id", out.alias("out"))).getField("out")
    return (
        risk.filter(F.col("event_timestamp").isNotNull())
        .groupBy("store_id", "product_id", "event_date")
        .agg(F.struct(F.bool_or(out).alias("ever_out"), last.alias("last_out")).alias("stock"))
    )


def revenue_drop_causes(drops: DataFrame, pair_daily: DataFrame, risk: DataFrame) -> DataFrame:
    """One row per dropped store-day and product sold there on that day or the 7 days before.

    ``drops`` has one row per ``store_id`` and ``event_date`` to explain,
    ``pair_daily`` the exact revenue ``_rev`` per store, product and day, and
    ``risk`` the classified stock snapshots.  ``shortfall`` is the product's mean
    revenue of the 7 days before less that of the day: negative for products that
    gained, so that a store-day's shortfalls add up to its own.  Sales without a
    product id are a product of their own.

    Only dropped store-days are spread over the days that they look back on.  The
    last stock level before a day is carried along the days of its store and
    product, never found by comparing all days with each other.
    """
    day = F.col("event_date")
    looked_at = drops.select(
        "store_id", day.alias("_drop"), F.explode(F.sequence(F.date_sub(day, PRIOR_DAYS), day)).alias("event_date")
    )
    revenue = F.coalesce(F.col("_rev").cast(EXACT), F.lit(0).cast(EXACT))
    nothing = F.lit(0).cast(EXACT)
    products = (
        pair_daily.join(looked_at, ["store_id", "event_date"])
        .groupBy("store_id", "product_id", F.col("_drop").alias("event_date"))
        .agg(
            F.struct(
                F.sum(F.when(day == F.col("_drop"), revenue).otherwise(nothing)).cast(EXACT).alias("now"),
                F.sum(F.when(day < F.col("_drop"), revenue).otherwise(nothing)).cast(EXACT).alias("before"),
            ).alias("sold")
        )
    )
    stock = stock_days(risk)
    both = (
        products.withColumn("stock", F.lit(None).cast(stock.schema["stock"].dataType))
        .unionByName(stock, allowMissingColumns=True)
        .groupBy("store_id", "product_id", "event_date")
        .agg(F.max("sold").alias("sold"), F.max("stock").alias("stock"))
    )
    earlier = Window.partitionBy("store_id", "product_id").orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.withColumn("_carried", F.last("stock", ignorenulls=True).over(earlier)).filter(F.col("sold").isNotNull())
    mean = F.col("sold.before") / F.lit(PRIOR_DAYS)
    return carried.select(
        "store_id",
        "event_date",
        "product_id",
        cents(F.col("sold.now")).alias("revenue"),
        cents(mean).alias("prior_mean"),
        cents(mean - F.col("sold.now")).alias("shortfall"),
        (F.coalesce("stock.ever_out", F.lit(False)) | F.coalesce("_carried.last_out", F.lit(False))).alias("out_of_stock"),
    )
