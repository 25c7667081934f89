"""Returns and the purchases that they most likely reverse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.money import exact
from storepulse.operators.silver import SILVER_RETURNS_SQL, SILVER_SALES_SQL

MATCH_COLUMNS = ["event_id", "sale_event_id", "sale_timestamp", "sale_unit_price", "days_since_sale", "over_refunded"]


def named(text: Column) -> Column:
    """The text without outer spaces; null if nothing is left."""
    return F.nullif(F.trim(text), F.lit(""))


def match_returns_to_sales(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """Each return with the latest sale of the product to the customer up to then.

    Sales at the return's own time count, and of several at one time that with
    the greatest ``event_id``.  Guests and rows without customer, product or
    time match nothing.  ``over_refunded`` tells whether more was paid back than
    the sale's price for the returned units.

    A customer's events are ordered within days, and one purchase for each day
    is carried on to the next ones, so that no task holds all events of a busy
    customer.
    """
    customer = F.when(F.upper(F.trim("customer_id")) != "GUEST", named(F.col("customer_id")))
    key = ["customer", "product", "day"]
    keys = [customer.alias("customer"), named(F.col("product_id")).alias("product"), F.to_date("event_timestamp").alias("day")]
    known = F.col("customer").isNotNull() & F.col("product").isNotNull() & F.col("day").isNotNull()

    purchase = F.struct(
        F.col("event_timestamp").alias("sale_timestamp"), F.col("event_id").alias("sale_event_id"),
        F.col("event_date").alias("sale_date"), F.col("unit_price").alias("sale_unit_price"),
    )
    refund = F.struct("event_id", "event_date", "quantity", "refund_amount")
    bought = sales.select(*keys, "event_timestamp", purchase.alias("purchase")).filter(known)
    returned = returns.select(*keys, "event_timestamp", refund.alias("refund"))
    events = bought.unionByName(returned.filter(known), allowMissingColumns=True)

    earlier = Window.partitionBy("customer", "product").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = events.groupBy(*key).agg(F.max("purchase").alias("latest")).select(*key, F.max("latest").over(earlier).alias("before"))
    so_far = Window.partitionBy(*key).orderBy("event_timestamp", F.col("refund").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    today = events.withColumn("today", F.max("purchase").over(so_far)).filter("refund IS NOT NULL")
    matched = today.join(before, key).select("refund.*", F.coalesce("today", "before").alias("purchase"))
    rest = returned.filter(~known).select("refund.*").withColumn("purchase", F.lit(None).cast(matched.schema["purchase"].dataType))

    paid = F.col("quantity") * exact(F.col("sale_unit_price"))
    return matched.union(rest).select("*", "purchase.*").select(
        "event_id", "sale_event_id", "sale_timestamp", "sale_unit_price",
        F.date_diff("event_date", "sale_date").alias("days_since_sale"),
        F.coalesce(exact(F.col("refund_amount")) - paid > F.lit("0.005").cast("decimal(4,3)"), F.lit(False)).alias("over_refunded"),
    )


# Every return beside all sales that it can reverse, of which the latest is kept.
MATCH_RETURNS_TO_SALES_SQL = f"""
WITH r AS ({SILVER_RETURNS_SQL}), s AS ({SILVER_SALES_SQL}),
m AS (
    SELECT r.event_id, s.event_id AS sale_event_id, s.event_timestamp AS sale_timestamp, s.unit_price AS sale_unit_price,
           date_diff('day', s.event_date, r.event_date) AS days_since_sale,
           coalesce(CAST(r.refund_amount AS DECIMAL(28,6)) - r.quantity * CAST(s.unit_price AS DECIMAL(18,6)) > 0.005, false) AS over_refunded,
           row_number() OVER (PARTITION BY r.event_id ORDER BY s.event_timestamp DESC NULLS LAST, s.event_id DESC) AS rn
    FROM r LEFT JOIN s ON trim(r.customer_id) = trim(s.customer_id) AND trim(r.product_id) = trim(s.product_id)
        AND trim(r.customer_id) <> '' AND trim(r.product_id) <> '' AND upper(trim(r.customer_id)) <> 'GUEST'
        AND s.event_timestamp <= r.event_timestamp
)
SELECT event_id, sale_event_id, sale_timestamp, sale_unit_price, days_since_sale, over_refunded FROM m WHERE rn = 1
"""
