"""The three Gold reports: top sales, at-risk inventory and top refunds.

Top-k reports rank with a full, stated tie order so results are repeatable;
Spark plans ``orderBy().limit(k)`` as a per-partition top-k followed by a
merge of k rows per partition, so no global sort of the input happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.operators.gold import RETURN_ANALYSIS_COLUMNS, RETURN_KEYS, SALES_KEYS, SALES_SUMMARY_COLUMNS

AT_RISK_COLUMNS = [
    "position",
    "event_id",
    "event_date",
    "store_id",
    "product_id",
    "stock_on_hand",
    "reorder_level",
    "inventory_status",
    "units_above_reorder_level",
]


def top_k(df: DataFrame, measure: str, keys: list[str], k: int) -> DataFrame:
    """The k rows with the largest measure, ties to the smaller keys."""
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in keys]
    top = df.orderBy(*order).limit(k)
    # k rows at most: numbering them in one partition is bounded by k.
    w = Window.orderBy(*order)
    return top.withColumn("position", F.row_number().over(w).cast("int"))


def top_sales(summary: DataFrame, k: int = 10) -> DataFrame:
    return top_k(summary, "total_sales_amount", SALES_KEYS, k).select("position", *SALES_SUMMARY_COLUMNS)


def top_refunds(analysis: DataFrame, k: int = 10) -> DataFrame:
    return top_k(analysis, "total_refund_amount", RETURN_KEYS, k).select("position", *RETURN_ANALYSIS_COLUMNS)


def at_risk_inventory(risk: DataFrame) -> DataFrame:
    """Every low or out-of-stock snapshot, worst shortfall first, numbered.

    The whole list is the report, so it is numbered with a range-partitioned
    sort and per-partition offsets (``zipWithIndex`` style) instead of a
    single-partition window.
    """
    at_risk = risk.filter(F.col("inventory_status").isin("LOW_STOCK", "OUT_OF_STOCK"))
    order = [F.col("units_above_reorder_level").asc_nulls_last(), F.col("event_id").asc()]
    return number_rows(at_risk, order).select(*AT_RISK_COLUMNS)


def number_rows(df: DataFrame, order) -> DataFrame:
    """Number rows 1..n in a total order without pulling them into one task.

    Rows are range-partitioned and sorted; each partition's offset is the sum
    of the sizes of the partitions before it, a tiny table of one row per
    partition that is broadcast back.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Within a partition monotonically_increasing_id counts up from
    # partition_id << 33 in row order, which is the sorted order here.
    local = sorted_df.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33) + 1
    )
    # Range bounds come from a sample, so the split is fixed once by a
    # checkpoint in the shared checkpoint folder before it is used twice.
    local = local.checkpoint()
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.withColumn("position", (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_part", "_local", "_offset"
    )
