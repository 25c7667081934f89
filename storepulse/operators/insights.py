"""Business insights over Silver: stock position, risk, performance, trends.

Conventions: ``as_of`` is a date (by default the latest sales date, never
the clock); "this week" is the 7 days ending on ``as_of`` and "last week"
the 7 days before.  Money is summed exactly as decimals.  Threshold tests
compare exact decimals, so a value exactly on a threshold is classified as
the definition says.  Zero-filled daily series are generated per key with
``sequence``/``explode`` (one row per key and day), never with a join of
all keys against all days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.money import cents, exact, exact_sum

CURRENT_STOCK_COLUMNS = [
    "store_id",
    "product_id",
    "event_id",
    "event_timestamp",
    "stock_on_hand",
    "reorder_level",
    "inventory_status",
]


def date_lit(d) -> Column:
    return F.lit(d).cast("date")


def week_bounds(as_of: dt.date) -> tuple[dt.date, dt.date, dt.date]:
    """(start of last week, start of this week, as_of)."""
    return as_of - dt.timedelta(days=13), as_of - dt.timedelta(days=6), as_of


# --- stock --------------------------------------------------------------------


def current_stock(risk: DataFrame, as_of: dt.date) -> DataFrame:
    """Latest snapshot per store and product up to ``as_of``, with its status."""
    rows = risk.filter(F.col("event_timestamp").isNotNull() & (F.col("event_date") <= date_lit(as_of)))
    latest = rows.groupBy("store_id", "product_id").agg(
        F.max(
            F.struct("event_timestamp", "event_id", "stock_on_hand", "reorder_level", "inventory_status")
        ).alias("w")
    )
    return latest.select("store_id", "product_id", "w.event_id", "w.event_timestamp", "w.stock_on_hand",
                         "w.reorder_level", "w.inventory_status")


def product_stockout_risk(stock: DataFrame, sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Days of stock cover at this week's sales rate, bucketed into risk levels."""
    _, this_start, end = week_bounds(as_of)
    week = (
        sales.filter(F.col("event_date").between(date_lit(this_start), date_lit(end)))
        .groupBy("store_id", "product_id")
        .agg(F.sum("quantity").cast("bigint").alias("_units"))
    )
    out = stock.join(week, ["store_id", "product_id"], "left")
    units = F.coalesce(F.col("_units"), F.lit(0)).cast("bigint")
    stock_col = F.col("stock_on_hand")
    demand = units / F.lit(7.0)
    cover = F.when(stock_col.isNotNull() & (units != 0), stock_col * F.lit(7.0) / units)
    # days_of_cover <= d  <=>  7 * stock <= d * units, for positive units.
    risk = (
        F.when(stock_col <= 0, F.lit("OUT"))
        .when((units > 0) & (stock_col * 7 <= units * 3), F.lit("HIGH"))
        .when((units > 0) & (stock_col * 7 <= units * 7), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )
    return out.select(
        "store_id",
        "product_id",
        "stock_on_hand",
        units.alias("week_units"),
        demand.alias("daily_demand"),
        cover.alias("days_of_cover"),
        risk.alias("risk_level"),
    )


def replenishment_needs(stock: DataFrame) -> DataFrame:
    """Products at or under their reorder level per store, and units to order."""
    rows = stock.filter(
        F.col("stock_on_hand").isNotNull()
        & F.col("reorder_level").isNotNull()
        & (F.col("stock_on_hand") <= F.col("reorder_level"))
    )
    return rows.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("products_to_reorder"),
        F.count_if(F.col("stock_on_hand") <= 0).alias("out_of_stock_products"),
        F.sum(F.col("reorder_level").cast("bigint") * 2 - F.col("stock_on_hand")).cast("bigint").alias("units_needed"),
    )


def daily_stock_position(risk: DataFrame, as_of: dt.date) -> DataFrame:
    """End-of-day stock per store and product, carrying the last snapshot forward.

    The last snapshot of each day is found by aggregation; days without one
    take the previous day's row through a forward fill over the pair's own
    day series (bounded by the number of days, not by the data volume).
    """
    rows = risk.filter(F.col("event_timestamp").isNotNull() & (F.col("event_date") <= date_lit(as_of)))
    day_last = rows.groupBy("store_id", "product_id", F.col("event_date").alias("day")).agg(
        F.max(F.struct("event_timestamp", "event_id", "stock_on_hand", "reorder_level", "inventory_status",
                       "event_date")).alias("s")
    )
    first = day_last.groupBy("store_id", "product_id").agg(F.min("day").alias("_first"))
    grid = first.select(
        "store_id", "product_id", F.explode(F.sequence(F.col("_first"), date_lit(as_of))).alias("day")
    )
    # Null store or product ids are values of their own: join null-safely.
    snaps = day_last.select(
        F.col("store_id").alias("_store"), F.col("product_id").alias("_product"), F.col("day").alias("_day"), "s"
    )
    joined = grid.join(
        snaps,
        grid.store_id.eqNullSafe(snaps._store) & grid.product_id.eqNullSafe(snaps._product) & (grid.day == snaps._day),
        "left",
    ).select("store_id", "product_id", "day", "s")
    w = Window.partitionBy("store_id", "product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    filled = joined.withColumn("s", F.last("s", ignorenulls=True).over(w))
    return filled.select(
        "store_id",
        "product_id",
        "day",
        F.col("s.stock_on_hand").alias("stock_on_hand"),
        F.col("s.reorder_level").alias("reorder_level"),
        F.col("s.inventory_status").alias("inventory_status"),
        F.col("s.event_date").alias("snapshot_date"),
        F.datediff("day", F.col("s.event_date")).cast("int").alias("carried_days"),
    )


def stockout_revenue_impact(risk: DataFrame, pair_daily: DataFrame, first_date: dt.date, as_of: dt.date) -> DataFrame:
    """Outage hours per store and product times the pair's mean hourly revenue.

    ``pair_daily`` is :func:`daily_pair_revenue`.
    """
    start = F.lit(dt.datetime.combine(first_date, dt.time(), dt.timezone.utc)).cast("timestamp")
    end_dt = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    end = F.lit(end_dt).cast("timestamp")
    period_hours = (as_of + dt.timedelta(days=1) - first_date).days * 24.0
    snaps = risk.filter(
        F.col("event_timestamp").isNotNull() & (F.col("event_timestamp") >= start) & (F.col("event_timestamp") < end)
    )
    w = Window.partitionBy("store_id", "product_id").orderBy("event_timestamp", "event_id")
    outages = (
        snaps.withColumn("_next", F.lead("event_timestamp").over(w))
        .filter(F.col("inventory_status") == "OUT_OF_STOCK")
        .withColumn(
            "_hours",
            (F.unix_micros(F.coalesce(F.col("_next"), end)) - F.unix_micros(F.col("event_timestamp"))) / F.lit(3.6e9),
        )
        .groupBy("store_id", "product_id")
        .agg(F.count(F.lit(1)).alias("outages"), F.sum("_hours").alias("outage_hours"))
    )
    revenue = (
        pair_daily.filter(F.col("event_date").between(date_lit(first_date), date_lit(as_of)))
        .groupBy("store_id", "product_id")
        .agg(F.sum("_rev").alias("_revenue"))
    )
    out = outages.join(revenue, ["store_id", "product_id"], "left")
    hourly = F.coalesce(F.col("_revenue").cast("double"), F.lit(0.0)) / F.lit(period_hours)
    return out.select(
        "store_id",
        "product_id",
        "outages",
        "outage_hours",
        hourly.alias("hourly_revenue"),
        (F.col("outage_hours") * hourly).alias("estimated_loss"),
    )


# --- stores and products ------------------------------------------------------


def store_performance(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Daily sales, refunds, net revenue and rank by net per store."""
    keys = ["store_id", "event_date"]
    s = (
        sales.filter(F.col("event_date").isNotNull() & F.col("store_id").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("sales_count"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.count_distinct("customer_id").alias("customers"),
            exact_sum(F.col("total_amount")).alias("_gross"),
        )
    )
    r = (
        returns.filter(F.col("event_date").isNotNull() & F.col("store_id").isNotNull())
        .groupBy(*keys)
        .agg(exact_sum(F.col("refund_amount")).alias("_refunds"))
    )
    out = s.join(r, keys, "full")
    gross = F.round(F.coalesce(F.col("_gross"), F.lit(0).cast("decimal(38,6)")), 2)
    refunds = F.round(F.coalesce(F.col("_refunds"), F.lit(0).cast("decimal(38,6)")), 2)
    count = F.coalesce(F.col("sales_count"), F.lit(0)).cast("bigint")
    out = out.select(
        *keys,
        count.alias("sales_count"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        gross.alias("_g"),
        refunds.alias("_r"),
    ).withColumn("_net", F.col("_g") - F.col("_r"))
    # One day holds one row per store, so ranking within the day is bounded.
    w = Window.partitionBy("event_date").orderBy(F.col("_net").desc())
    return out.select(
        *keys,
        "sales_count",
        "units",
        "customers",
        F.col("_g").cast("double").alias("gross"),
        F.col("_r").cast("double").alias("refunds"),
        F.col("_net").cast("double").alias("net"),
        F.when(F.col("sales_count") > 0, F.col("_g").cast("double") / F.col("sales_count")).alias("average_sale"),
        F.rank().over(w).cast("int").alias("net_rank"),
    )


def revenue_summary(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Gross, refunds and net by day and category, with day and grand totals.

    One ``rollup`` over sales and returns together, so every level sums the
    same rows exactly.  The grand total is there even without any rows: an
    empty row takes part, and only its own day is left out.
    """
    rows = (
        sales.select("event_date", "category", exact(F.col("total_amount")).alias("g"), F.lit(None).cast("decimal(28,6)").alias("r"))
        .unionByName(
            returns.select("event_date", "category", F.lit(None).cast("decimal(28,6)").alias("g"), exact(F.col("refund_amount")).alias("r"))
        )
        .filter(F.col("event_date").isNotNull())
    )
    empty = sales.sparkSession.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema))
    agg = rows.unionByName(empty).rollup("event_date", "category").agg(
        F.sum("g").alias("_g"), F.sum("r").alias("_r"), F.grouping_id().alias("_level")
    ).filter((F.col("_level") == 3) | F.col("event_date").isNotNull())
    zero = F.lit(0).cast("decimal(38,6)")
    g = F.round(F.coalesce(F.col("_g"), zero), 2)
    r = F.round(F.coalesce(F.col("_r"), zero), 2)
    level = F.when(F.col("_level") == 0, F.lit("category")).when(F.col("_level") == 1, F.lit("day")).otherwise(F.lit("total"))
    return agg.select(
        level.alias("level"),
        "event_date",
        "category",
        g.cast("double").alias("gross"),
        r.cast("double").alias("refunds"),
        (g - r).cast("double").alias("net"),
    )


def product_revenue(sales: DataFrame) -> DataFrame:
    """Exact revenue and units per non-null product (one row per product)."""
    return (
        sales.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(exact_sum(F.col("total_amount")).alias("_revenue"), F.sum("quantity").cast("bigint").alias("units"))
    )


def top_products(per_product: DataFrame, total_revenue, k: int = 10) -> DataFrame:
    """The k products with the highest revenue and their share of the total.

    ``total_revenue`` is the exact revenue of all products, a scalar.
    """
    revenue = F.round(F.coalesce(F.col("_revenue"), F.lit(0).cast("decimal(38,6)")), 2)
    ranked = per_product.withColumn("revenue", revenue.cast("double"))
    order = [F.col("revenue").desc(), F.col("product_id").asc()]
    top = ranked.orderBy(*order).limit(k)
    share = F.lit(None).cast("double")
    if total_revenue:
        share = F.col("_revenue").cast("double") / F.lit(float(total_revenue))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "product_id",
        "revenue",
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        share.alias("share"),
    )


def store_day_revenue(daily: DataFrame, day: dt.date) -> DataFrame:
    """Revenue of every store that ever sold, on ``day`` (0 without sales).

    ``daily`` is :func:`daily_store_revenue`.
    """
    return (
        daily.filter(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.coalesce(F.sum(F.when(F.col("event_date") == date_lit(day), F.col("_rev"))),
                        F.lit(0).cast("decimal(38,6)")).alias("_revenue"))
    )


def underperforming_stores(per_store: DataFrame, total, stores: int, threshold: float = 0.8) -> DataFrame:
    """Stores under ``threshold`` of the mean store revenue on the day.

    ``total`` and ``stores`` are the scalar revenue sum and store count.
    """
    mean = (float(total) / stores) if stores else None
    mean_col = F.lit(mean).cast("double")
    # revenue < threshold * total / stores, compared exactly.
    under = F.col("_revenue") * F.lit(stores) < F.lit(threshold).cast("decimal(10,6)") * F.lit(total).cast("decimal(38,6)")
    return per_store.select(
        "store_id",
        F.col("_revenue").cast("double").alias("revenue"),
        mean_col.alias("mean_revenue"),
        F.when(mean_col != 0, F.col("_revenue").cast("double") / mean_col).alias("ratio"),
        F.coalesce(under, F.lit(False)).alias("underperforming"),
    )


def daily_store_revenue(sales: DataFrame) -> DataFrame:
    """Exact revenue per store and day over all sales rows (null keys kept).

    One small row per store and day: the series jobs read this instead of
    Silver, and its dates give the first and latest sales days.
    """
    return sales.groupBy("store_id", "event_date").agg(exact_sum(F.col("total_amount")).alias("_rev"))


def daily_product_units(sales: DataFrame) -> DataFrame:
    """Units per product and day over all sales rows (null keys kept)."""
    return sales.groupBy("product_id", "event_date").agg(F.sum("quantity").cast("bigint").alias("_units"))


def daily_pair_revenue(sales: DataFrame) -> DataFrame:
    """Exact revenue per store, product and day over all sales rows."""
    return sales.groupBy("store_id", "product_id", "event_date").agg(exact_sum(F.col("total_amount")).alias("_rev"))


def date_range(daily: DataFrame):
    """(first, last) non-null day of a daily table, as Python dates."""
    row = daily.agg(F.min("event_date"), F.max("event_date")).first()
    return row[0], row[1]


def _daily_series(values: DataFrame, key: str, keys_df: DataFrame, first: dt.date, as_of: dt.date) -> DataFrame:
    grid = keys_df.select(key, F.explode(F.sequence(date_lit(first), date_lit(as_of))).alias("event_date"))
    return grid.join(values, [key, "event_date"], "left")


def _prior_window(key: str):
    return Window.partitionBy(key).orderBy("event_date")


def revenue_drops(daily: DataFrame, first: dt.date, as_of: dt.date, threshold: float = 0.7) -> DataFrame:
    """Store-days at or under ``threshold`` of the store's prior 7-day mean.

    ``daily`` is :func:`daily_store_revenue`; every store found there on any
    day gets a zero-filled series from ``first`` to ``as_of``.
    """
    keyed = daily.filter(F.col("store_id").isNotNull())
    stores = keyed.select("store_id").distinct()
    values = keyed.filter(F.col("event_date").between(date_lit(first), date_lit(as_of))).select(
        "store_id", "event_date", "_rev"
    )
    series = _daily_series(values, "store_id", stores, first, as_of).withColumn(
        "_rev", F.coalesce(F.col("_rev"), F.lit(0).cast("decimal(38,6)"))
    )
    w = _prior_window("store_id")
    series = series.withColumn("_n", F.row_number().over(w)).withColumn(
        "_prior", F.sum("_rev").over(w.rowsBetween(-7, -1))
    )
    rows = series.filter(F.col("_n") > 7)
    prior_mean = F.col("_prior").cast("double") / F.lit(7.0)
    is_drop = (F.col("_prior") > 0) & (
        F.col("_rev") * F.lit(7) <= F.lit(threshold).cast("decimal(10,6)") * F.col("_prior")
    )
    return rows.select(
        "store_id",
        "event_date",
        F.col("_rev").cast("double").alias("revenue"),
        prior_mean.alias("prior_mean"),
        F.when(F.col("_prior") != 0, F.col("_rev").cast("double") / prior_mean).alias("ratio"),
        F.coalesce(is_drop, F.lit(False)).alias("is_drop"),
    )


def demand_spikes(daily: DataFrame, first: dt.date, as_of: dt.date, factor: float = 2.0) -> DataFrame:
    """Product-days with units at least ``factor`` times the prior 7-day mean.

    ``daily`` is :func:`daily_product_units`.
    """
    keyed = daily.filter(F.col("product_id").isNotNull())
    products = keyed.select("product_id").distinct()
    values = keyed.filter(F.col("event_date").between(date_lit(first), date_lit(as_of))).select(
        "product_id", "event_date", "_units"
    )
    series = _daily_series(values, "product_id", products, first, as_of).withColumn(
        "_units", F.coalesce(F.col("_units"), F.lit(0)).cast("bigint")
    )
    w = _prior_window("product_id")
    series = series.withColumn("_n", F.row_number().over(w)).withColumn(
        "_prior", F.sum("_units").over(w.rowsBetween(-7, -1))
    )
    rows = series.filter(F.col("_n") > 7)
    prior_mean = F.col("_prior") / F.lit(7.0)
    # units >= factor * prior / 7  <=>  7 * units >= factor * prior.
    spike = (F.col("_prior") > 0) & (F.col("_units") * F.lit(7.0) >= F.lit(factor) * F.col("_prior"))
    return rows.select(
        "product_id",
        "event_date",
        F.col("_units").alias("units"),
        prior_mean.alias("prior_mean"),
        F.when(F.col("_prior") != 0, F.col("_units") / prior_mean).alias("ratio"),
        F.coalesce(spike, F.lit(False)).alias("is_spike"),
    )


def trending_products(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Products whose units rose week on week overall and in 2+ stores."""
    last_start, this_start, end = week_bounds(as_of)
    rows = sales.filter(F.col("event_date").between(date_lit(last_start), date_lit(end)) & F.col("product_id").isNotNull())
    this = F.col("event_date") >= date_lit(this_start)
    per_store = rows.groupBy("product_id", "store_id").agg(
        F.coalesce(F.sum(F.when(this, F.col("quantity"))), F.lit(0)).cast("bigint").alias("_this"),
        F.coalesce(F.sum(F.when(~this, F.col("quantity"))), F.lit(0)).cast("bigint").alias("_last"),
    )
    per_product = per_store.groupBy("product_id").agg(
        F.sum("_this").cast("bigint").alias("this_week"),
        F.sum("_last").cast("bigint").alias("last_week"),
        F.count_if(F.col("_this") > F.col("_last")).alias("stores_rising"),
    )
    return per_product.withColumn(
        "trending", (F.col("this_week") > F.col("last_week")) & (F.col("stores_rising") >= 2)
    )


def regional_sales_drivers(sales: DataFrame, stores: DataFrame, as_of: dt.date) -> DataFrame:
    """Week-on-week revenue change per region split by store and category."""
    last_start, this_start, end = week_bounds(as_of)
    rows = sales.filter(F.col("event_date").between(date_lit(last_start), date_lit(end)))
    this = F.col("event_date") >= date_lit(this_start)
    per = rows.groupBy("store_id", "category").agg(
        F.sum(F.when(this, exact(F.col("total_amount")))).alias("_this"),
        F.sum(F.when(~this, exact(F.col("total_amount")))).alias("_last"),
    )
    regions = stores.select("store_id", "region")
    joined = per.join(regions, "store_id", "left")
    zero = F.lit(0).cast("decimal(38,6)")
    joined = joined.withColumn("_this", F.coalesce("_this", zero)).withColumn("_last", F.coalesce("_last", zero))
    joined = joined.withColumn("_change", F.col("_this") - F.col("_last"))
    # A region holds one row per store and category: bounded by the masters.
    region_change = F.sum("_change").over(Window.partitionBy("region"))
    out = joined.withColumn("_region_change", region_change)
    return out.select(
        "region",
        "store_id",
        "category",
        F.col("_this").cast("double").alias("this_week"),
        F.col("_last").cast("double").alias("last_week"),
        F.col("_change").cast("double").alias("change"),
        F.col("_region_change").cast("double").alias("region_change"),
        F.when(F.col("_region_change") != 0, F.col("_change").cast("double") / F.col("_region_change").cast("double")).alias(
            "share_of_change"
        ),
    )


def store_attention(
    daily: DataFrame, stock: DataFrame, underperforming: DataFrame, drops: DataFrame, as_of: dt.date
) -> DataFrame:
    """Per-store attention score from stock, underperformance and drops.

    ``daily`` is :func:`daily_store_revenue` (it lists every store that sold).
    """
    store_ids = (
        daily.select("store_id").unionByName(stock.select("store_id")).filter(F.col("store_id").isNotNull()).distinct()
    )
    stock_counts = stock.groupBy("store_id").agg(
        F.count_if(F.col("inventory_status") == "OUT_OF_STOCK").alias("out_of_stock_products"),
        F.count_if(F.col("inventory_status") == "LOW_STOCK").alias("low_stock_products"),
    )
    under = underperforming.select("store_id", F.col("underperforming").alias("_u"))
    drop = drops.filter(F.col("event_date") == date_lit(as_of)).select("store_id", F.col("is_drop").alias("_d"))
    out = store_ids.join(stock_counts, "store_id", "left").join(under, "store_id", "left").join(drop, "store_id", "left")
    oos = F.coalesce(F.col("out_of_stock_products"), F.lit(0)).cast("bigint")
    low = F.coalesce(F.col("low_stock_products"), F.lit(0)).cast("bigint")
    u = F.coalesce(F.col("_u"), F.lit(False))
    d = F.coalesce(F.col("_d"), F.lit(False))
    score = oos * 3 + low + F.when(u, 5).otherwise(0) + F.when(d, 5).otherwise(0)
    return out.select(
        "store_id",
        oos.alias("out_of_stock_products"),
        low.alias("low_stock_products"),
        u.alias("underperforming"),
        d.alias("revenue_drop"),
        score.cast("bigint").alias("score"),
    )


def return_rates(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Units returned against units sold per product, with gross and refunds."""
    s = (
        sales.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("_sold"), exact_sum(F.col("total_amount")).alias("_gross"))
    )
    r = (
        returns.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("_returned"), exact_sum(F.col("refund_amount")).alias("_refunds"))
    )
    out = s.join(r, "product_id", "full")
    sold = F.coalesce(F.col("_sold"), F.lit(0)).cast("bigint")
    returned = F.coalesce(F.col("_returned"), F.lit(0)).cast("bigint")
    zero = F.lit(0).cast("decimal(38,6)")
    return out.select(
        "product_id",
        sold.alias("units_sold"),
        returned.alias("units_returned"),
        cents(F.coalesce(F.col("_gross"), zero)).alias("gross"),
        cents(F.coalesce(F.col("_refunds"), zero)).alias("refunds"),
        F.when(sold != 0, returned / sold).alias("return_rate"),
    )


def channel_sales_mix(sales: DataFrame) -> DataFrame:
    """Daily sales by channel and payment method with each one's share of the day."""
    per = (
        sales.filter(F.col("event_date").isNotNull())
        .groupBy("event_date", "channel", "payment_method")
        .agg(
            F.count(F.lit(1)).alias("sales_count"),
            F.sum("quantity").cast("bigint").alias("units"),
            exact_sum(F.col("total_amount")).alias("_gross"),
        )
    )
    # One day holds one row per channel and method: a bounded window.
    day = F.sum("_gross").over(Window.partitionBy("event_date"))
    gross = F.round(F.col("_gross"), 2).cast("double")
    return per.select(
        "event_date",
        "channel",
        "payment_method",
        "sales_count",
        "units",
        gross.alias("gross"),
        F.when(day != 0, gross / F.round(day, 2).cast("double")).alias("day_share"),
    )


def approx_unique_customers(sales: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Distinct customers per store and day from a mergeable HLL sketch.

    The DataSketches HLL keeps an exact list of hashed ids while a group is
    small and switches to 2^k registers when it grows (relative error about
    1.04 / 2^(k/2), 0.4% at k=16), so memory per group is bounded and small
    groups are counted exactly.  Sketches merge across partitions and
    micro-batches.  Every id is prefixed before hashing because the sketch
    skips empty strings, and an empty id is a customer here.
    """
    ids = F.concat(F.lit("#"), F.col("customer_id"))
    return (
        sales.filter(F.col("event_date").isNotNull())
        .groupBy("event_date", "store_id")
        .agg(
            F.count(F.lit(1)).alias("sales_event_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg(ids, lg_config_k)).cast("double").alias("unique_customers_estimate"),
        )
    )


def top_selling_units(sales: DataFrame, k: int = 10) -> DataFrame:
    """Best-selling products by units.

    Per-product totals are combined map-side, so each task keeps one counter
    per product it has seen; the totals are exact, which meets any error
    bound an approximate sketch would promise.
    """
    per = (
        sales.filter(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("double").alias("units_estimate"))
    )
    order = [F.col("units_estimate").desc(), F.col("product_id").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "product_id", "units_estimate"
    )


def region_daily_revenue(sales: DataFrame, returns: DataFrame, stores: DataFrame) -> DataFrame:
    """Daily gross, refunds, net and active stores per region."""
    regions = stores.select("store_id", "region")
    rows = (
        sales.select("event_date", "store_id", exact(F.col("total_amount")).alias("g"), F.lit(None).cast("decimal(28,6)").alias("r"),
                     F.lit(True).alias("is_sale"))
        .unionByName(
            returns.select("event_date", "store_id", F.lit(None).cast("decimal(28,6)").alias("g"), exact(F.col("refund_amount")).alias("r"),
                           F.lit(False).alias("is_sale"))
        )
        .filter(F.col("event_date").isNotNull())
    )
    # Aggregate to store and day before attaching regions: the join then
    # sees one row per store and day.
    per_store = rows.groupBy("event_date", "store_id").agg(
        F.sum("g").alias("g"), F.sum("r").alias("r"), F.max("is_sale").alias("has_sale")
    )
    joined = per_store.join(regions, "store_id", "left")
    zero = F.lit(0).cast("decimal(38,6)")
    agg = joined.groupBy("event_date", "region").agg(
        F.count_distinct(F.when(F.col("has_sale") & F.col("store_id").isNotNull(), F.col("store_id"))).alias("active_stores"),
        F.round(F.coalesce(F.sum("g"), zero), 2).alias("_g"),
        F.round(F.coalesce(F.sum("r"), zero), 2).alias("_r"),
    )
    return agg.select(
        "event_date",
        "region",
        "active_stores",
        F.col("_g").cast("double").alias("gross"),
        F.col("_r").cast("double").alias("refunds"),
        (F.col("_g") - F.col("_r")).cast("double").alias("net"),
    )
