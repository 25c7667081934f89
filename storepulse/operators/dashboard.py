"""Star schema for dashboards: daily facts per store and product, and their dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.money import cents, exact
from storepulse.operators.quality import clean_ref

UNKNOWN = "unknown"
KEYS = ["event_date", "store_id", "product_id"]
COUNTS = ["sales_count", "units_sold", "returns_count", "units_returned"]
MONEY = ["gross", "refunds"]


def matched_to_master(df: DataFrame, column: str, masters: DataFrame) -> DataFrame:
    """Replace ids by the master id they equal, as sent or cleaned, else by ``unknown``.

    ``masters`` has the master ids in a column of the same name.
    """
    ids = masters.select(column).filter(F.col(column).isNotNull()).distinct()
    sent, cleaned = ids.withColumnRenamed(column, "_sent"), ids.withColumnRenamed(column, "_cleaned")
    return (
        df.join(sent, F.col(column) == F.col("_sent"), "left")
        .join(cleaned, clean_ref(F.col(column)) == F.col("_cleaned"), "left")
        .withColumn(column, F.coalesce("_sent", "_cleaned", F.lit(UNKNOWN)))
        .drop("_sent", "_cleaned")
    )


def daily_facts(sales: DataFrame, returns: DataFrame, risk: DataFrame, stores: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sales, returns and closing stock side by side for each day, store and product found in any of them.

    Every sale and return counts in exactly one row; those without a date have
    rows of their own.  The closing stock is that of the latest snapshot up to the
    end of the day, carried over days without one.

    Each input is summed by its ids as sent before these are matched to the
    masters, so that a busy store sends few rows to the joins.
    """
    status = F.struct("event_timestamp", "event_id", "stock_on_hand", "inventory_status")
    sold = sales.groupBy(*KEYS).agg(
        F.count("*").alias("sales_count"), F.sum("quantity").alias("units_sold"), F.sum(exact(F.col("total_amount"))).alias("gross")
    )
    returned = returns.groupBy(*KEYS).agg(
        F.count("*").alias("returns_count"), F.sum("quantity").alias("units_returned"), F.sum(exact(F.col("refund_amount"))).alias("refunds")
    )
    counted = risk.groupBy(*KEYS).agg(F.max(F.when(F.col("event_timestamp").isNotNull(), status)).alias("stock"))
    rows = sold.unionByName(returned, allowMissingColumns=True).unionByName(counted, allowMissingColumns=True)
    rows = matched_to_master(matched_to_master(rows, "store_id", stores), "product_id", catalog)
    facts = rows.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in COUNTS + MONEY], F.max("stock").alias("stock"))
    so_far = Window.partitionBy("store_id", "product_id").orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    has_stock = F.col("event_date").isNotNull() & (F.col("store_id") != UNKNOWN) & (F.col("product_id") != UNKNOWN)
    facts = facts.withColumn("stock", F.when(has_stock, F.last("stock", ignorenulls=True).over(so_far)))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    money = lambda c: F.coalesce(cents(F.col(c)), F.lit(0.0)).alias(c)
    return facts.select(
        *KEYS, count("sales_count"), count("units_sold"), money("gross"), count("returns_count"), count("units_returned"),
        money("refunds"), F.col("stock.stock_on_hand").alias("closing_stock"), F.col("stock.inventory_status").alias("inventory_status"),
    )


def with_unknown(masters: DataFrame, key: str, name: str) -> DataFrame:
    """A dimension of all masters and one row for ids that none of them has."""
    unknown: list[Column] = [
        F.lit(UNKNOWN if f.name in (key, name) else None).cast(f.dataType).alias(f.name) for f in masters.schema
    ]
    return masters.filter(F.col(key).isNotNull()).unionByName(masters.sparkSession.range(1).select(*unknown))


def calendar(facts: DataFrame) -> DataFrame:
    """Every day from the first to the last of the facts, and one row for facts without a date."""
    span = facts.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("event_date"))
    day = F.col("event_date")
    return days.unionByName(days.sparkSession.range(1).select(F.lit(None).cast("date").alias("event_date"))).select(
        "event_date", F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month"),
        F.weekofyear(day).alias("iso_week"), (F.weekday(day) + 1).alias("iso_weekday"),
    )


def unmatched_keys(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` in the facts that do not have exactly one row in the dimension."""
    found = dimension.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_rows"))
    used = facts.select(key).distinct()
    return used.join(found, F.col(key).eqNullSafe(F.col("_key")), "left").filter(F.coalesce("_rows", F.lit(0)) != 1).select(key)
