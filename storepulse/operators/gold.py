"""Gold: daily business tables built from Silver.

Group keys keep text exactly as sent and treat null as a value of its own,
so a renamed product or a padded id forms its own group; cleaning is left to
the quality jobs, which report such rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.money import money_sum
from storepulse.operators.silver import LINEAGE, MERGE_KEYS

SALES_KEYS = ["event_date", "store_id", "product_id", "product_name", "category"]
RETURN_KEYS = SALES_KEYS + ["return_reason"]

SALES_SUMMARY_COLUMNS = SALES_KEYS + [
    "sales_event_count",
    "total_units_sold",
    "total_sales_amount",
    "unique_customers",
]
RETURN_ANALYSIS_COLUMNS = RETURN_KEYS + [
    "return_event_count",
    "total_units_returned",
    "total_refund_amount",
]
INVENTORY_RISK_COLUMNS = [
    "event_id",
    "event_date",
    "store_id",
    "product_id",
    "product_name",
    "category",
    "stock_on_hand",
    "reorder_level",
    "stock_status",
    "inventory_status",
    "units_above_reorder_level",
]

RISK_STATES = ("OUT_OF_STOCK", "LOW_STOCK", "HEALTHY")


def sales_summary(sales: DataFrame) -> DataFrame:
    """Daily events, units, revenue and exact distinct customers per product.

    The sales of a product in a store on a day are gathered first.  Customers and
    totals are then both counted where the sales lie, so these move once.
    """
    return sales.repartition("event_date", "store_id", "product_id").groupBy(*SALES_KEYS).agg(
        F.count(F.lit(1)).alias("sales_event_count"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        money_sum(F.col("total_amount")).alias("total_sales_amount"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def return_analysis(returns: DataFrame) -> DataFrame:
    """Daily return events, units and refunds per product and reason."""
    return returns.groupBy(*RETURN_KEYS).agg(
        F.count(F.lit(1)).alias("return_event_count"),
        F.sum("quantity").cast("bigint").alias("total_units_returned"),
        money_sum(F.col("refund_amount")).alias("total_refund_amount"),
    )


def risk_status(stock: Column, reorder: Column) -> Column:
    """First rule that holds: out of stock, low, else healthy.

    A comparison with null never holds, so null stock is healthy.
    """
    return (
        F.when(stock <= 0, F.lit("OUT_OF_STOCK"))
        .when(stock <= reorder, F.lit("LOW_STOCK"))
        .otherwise(F.lit("HEALTHY"))
    )


def inventory_risk(inventory: DataFrame) -> DataFrame:
    """Every snapshot with its risk status and distance to the reorder level.

    A narrow projection: no shuffle, streams unchanged.
    """
    return inventory.withColumns(
        {
            "inventory_status": risk_status(F.col("stock_on_hand"), F.col("reorder_level")),
            "units_above_reorder_level": (F.col("stock_on_hand").cast("long") - F.col("reorder_level")).try_cast("int"),
        }
    )


# Their rows lie by date as the stored Silver rows do, so writing them needs no shuffle.
ROW_BY_ROW = (inventory_risk,)


def with_gold_stamp(df: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Gold rows with their processing time; raw texts and lineage stay in Silver."""
    return df.drop(*LINEAGE, *MERGE_KEYS).withColumn("_gold_processed_ts", run_ts if run_ts is not None else F.current_timestamp())


def _over_silver(silver_sql: str, select: str) -> str:
    return f"SELECT {select} FROM ({silver_sql}) AS s"


# DuckDB statements of the Gold tables over the raw inputs, used by the tests.
def _sales_summary_sql() -> str:
    from storepulse.operators.silver import SILVER_SALES_SQL

    return _over_silver(
        SILVER_SALES_SQL,
        "event_date, store_id, product_id, product_name, category, count(*) AS sales_event_count, "
        "CAST(sum(quantity) AS BIGINT) AS total_units_sold, "
        "CAST(round(sum(CAST(total_amount AS DECIMAL(28,6))), 2) AS DOUBLE) AS total_sales_amount, "
        "count(DISTINCT customer_id) AS unique_customers",
    ) + " GROUP BY ALL"


def _return_analysis_sql() -> str:
    from storepulse.operators.silver import SILVER_RETURNS_SQL

    return _over_silver(
        SILVER_RETURNS_SQL,
        "event_date, store_id, product_id, product_name, category, return_reason, count(*) AS return_event_count, "
        "CAST(sum(quantity) AS BIGINT) AS total_units_returned, "
        "CAST(round(sum(CAST(refund_amount AS DECIMAL(28,6))), 2) AS DOUBLE) AS total_refund_amount",
    ) + " GROUP BY ALL"


def _inventory_risk_sql() -> str:
    from storepulse.operators.silver import SILVER_INVENTORY_SQL

    return _over_silver(
        SILVER_INVENTORY_SQL,
        "event_id, event_date, store_id, product_id, product_name, category, stock_on_hand, reorder_level, "
        "stock_status, CASE WHEN stock_on_hand <= 0 THEN 'OUT_OF_STOCK' WHEN stock_on_hand <= reorder_level "
        "THEN 'LOW_STOCK' ELSE 'HEALTHY' END AS inventory_status, "
        "stock_on_hand - reorder_level AS units_above_reorder_level",
    )


SALES_SUMMARY_SQL = _sales_summary_sql()
RETURN_ANALYSIS_SQL = _return_analysis_sql()
INVENTORY_RISK_SQL = _inventory_risk_sql()
