"""Job entry points: each takes a Spark session and the folder of input tables.

Every job reads the raw inputs (``hub_messages``, ``landed_files`` and the
two masters) from the folder it is given, runs on Spark, and returns a
DataFrame.  Jobs that publish tables write them under the session's lake
folder (see :mod:`storepulse.session`) and return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions import payload as P
from storepulse.operators import bronze as B
from storepulse.operators import gold as G
from storepulse.operators import insights as I
from storepulse.operators import quality as Q
from storepulse.operators import reports
from storepulse.operators import silver as S
from storepulse.operators import dashboard
from storepulse.operators.drop_causes import revenue_drop_causes as causes_of_drops
from storepulse.operators.forecast import demand_forecast as forecast_demand
from storepulse.operators.purchases import match_returns_to_sales as match_purchases
from storepulse.operators.recovery import recover
from storepulse.operators.transfers import stock_transfers as plan_transfers
from storepulse.plans.context import Lake
from storepulse.session import lasting_folder
from storepulse.sources.tables import read_table, register_table, write_table

GOLD_DATABASE = "retail_gold"
LOG = logging.getLogger(__name__)


# --- Silver ---------------------------------------------------------------


def _publish_silver(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    df = lake.silver(kind, lineage=True)
    path = lake.path("silver", kind)
    rows = write_table(df, path, "event_date", lake.fmt)
    LOG.info("silver %s: %d rows written to %s", kind, rows, path)
    return read_table(spark, path, lake.fmt, schema=S.stored_schema(S.KINDS[kind])).select(
        *S.silver_columns(S.KINDS[kind])
    )


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the Silver sales table from both Bronze sources; return it."""
    return _publish_silver(spark, data_dir, "sales")


def silver_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the Silver inventory snapshot table; return it."""
    return _publish_silver(spark, data_dir, "inventory")


def silver_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the Silver returns table; return it."""
    return _publish_silver(spark, data_dir, "returns")


# --- Gold -----------------------------------------------------------------


def _publish_gold(lake: Lake, name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    path = lake.path("gold", name)
    stamped = G.with_gold_stamp(df, lake.run_ts)
    write_table(stamped, path, "event_date", lake.fmt)
    register_table(lake.spark, GOLD_DATABASE, name, path, lake.fmt, stamped.schema)
    return read_table(lake.spark, path, lake.fmt, schema=stamped.schema).select(*columns)


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold daily sales per store and product, written, registered, returned."""
    lake = Lake(spark, data_dir)
    return _publish_gold(lake, "sales_summary", G.sales_summary(lake.silver("sales")), G.SALES_SUMMARY_COLUMNS)


def return_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold daily returns per store, product and reason."""
    lake = Lake(spark, data_dir)
    return _publish_gold(
        lake, "return_analysis", G.return_analysis(lake.silver("returns")), G.RETURN_ANALYSIS_COLUMNS
    )


def inventory_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inventory snapshot classified out of stock, low or healthy."""
    lake = Lake(spark, data_dir)
    return _publish_gold(
        lake, "inventory_risk", G.inventory_risk(lake.silver("inventory")), G.INVENTORY_RISK_COLUMNS
    )


# --- Reports --------------------------------------------------------------


def top_sales(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    lake = Lake(spark, data_dir)
    return reports.top_sales(G.sales_summary(lake.silver("sales")), k)


def top_refunds(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    lake = Lake(spark, data_dir)
    return reports.top_refunds(G.return_analysis(lake.silver("returns")), k)


def at_risk_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return reports.at_risk_inventory(G.inventory_risk(lake.silver("inventory")))


# --- Bronze and monitoring --------------------------------------------------


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical header fields of every distinct delivery."""
    return B.decode_events(Lake(spark, data_dir).hub())


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each delivery belongs on, and whether it arrived elsewhere."""
    return B.route_events(Lake(spark, data_dir).hub())


def ingest_audit(spark: SparkSession, data_dir: str, started_at=B.DEFAULT_STARTED_AT) -> DataFrame:
    """Audit rows per delivery, added to the lake's audit table.

    Each start has a part of its own there, which another run with the same start
    replaces: no delivery is in it twice, and late repeats are counted.
    """
    lake = Lake(spark, data_dir)
    audit = B.ingest_audit(lake.hub(), started_at)
    start = spark.range(1).select(F.unix_micros(B.ts_literal(started_at))).first()[0]
    path = f"{lasting_folder(spark, 'ingest_audit')}/start={start}"
    write_table(audit, path, None, lake.fmt)
    return read_table(spark, path, lake.fmt, schema=audit.schema)


def latest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.latest_delivery(Lake(spark, data_dir).hub())


def bronze_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.bronze_manifest(Lake(spark, data_dir).files())


def legacy_file_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files as event records; unparseable files are quarantined."""
    lake = Lake(spark, data_dir)
    imported = B.legacy_file_import(lake.files())
    path = lake.path("bronze", "legacy_import")
    write_table(imported, path, "stream", lake.fmt)
    table = read_table(spark, path, lake.fmt, schema=imported.schema)
    quarantine = table.filter(~F.col("parsed")).select("path")
    write_table(quarantine, lake.path("quarantine", "legacy_files"), None, lake.fmt)
    return table.select(*imported.columns)


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.schema_profile(Lake(spark, data_dir).records(distinct=False))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.duplicate_report(Lake(spark, data_dir).hub())


def stream_throughput(spark: SparkSession, data_dir: str, started_at=B.DEFAULT_STARTED_AT) -> DataFrame:
    return B.stream_throughput(Lake(spark, data_dir).hub(), started_at)


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.delay_percentiles(Lake(spark, data_dir).hub())


def late_event_drops(spark: SparkSession, data_dir: str, delay_seconds: float = 3600.0) -> DataFrame:
    return B.late_event_drops(Lake(spark, data_dir).hub(), delay_seconds)


# --- Quality ----------------------------------------------------------------


def standardize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.standardize_events(Lake(spark, data_dir).hub())


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all Bronze records; write the valid ones as Silver and quarantine the others with raw text and reasons."""
    lake = Lake(spark, data_dir)
    # Repeated deliveries are dropped later, so that no texts are shuffled for the checks.
    checked = Q.validate_events(lake.records(distinct=False))
    path = lake.path("quality", "validated")
    write_table(checked, path, None, lake.fmt)
    table = read_table(spark, path, lake.fmt, schema=checked.schema)
    quarantine = Q.quarantined(table).select("source", "record_ref", "stream", "reasons", "raw", "arrival")
    write_table(quarantine, lake.path("quality", "quarantine"), "stream", lake.fmt)
    parsed = table.withColumn("payload", P.parse_payload(F.col("raw")))
    for kind in S.KINDS.values():
        write_table(Q.valid_silver(parsed, kind), lake.path("silver", kind.name), "event_date", lake.fmt)
    return table.select("source", "record_ref", "stream", "valid", "reasons").dropDuplicates(["stream", "record_ref"])


def recover_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined records; write those that are valid then as Silver rows, and quarantine the rest again."""
    lake = Lake(spark, data_dir)
    failed = Q.quarantined(Q.validate_events(lake.records(distinct=False)))
    quarantine = lake.path("quality", "quarantine")
    write_table(failed, quarantine, "stream", lake.fmt)
    recovered = recover(read_table(spark, quarantine, lake.fmt, schema=failed.schema))
    path = lake.path("quality", "recovery")
    write_table(recovered, path, "stream", lake.fmt)
    table = read_table(spark, path, lake.fmt, schema=recovered.schema)
    for kind in S.KINDS.values():
        write_table(Q.valid_silver(table, kind), lake.path("recovered", kind.name), "event_date", lake.fmt)
    remaining = table.filter(~F.col("valid")).select("source", "record_ref", "stream", "reasons", "raw", "arrival")
    write_table(remaining, lake.path("quality", "quarantine_remaining"), "stream", lake.fmt)
    return table.select(
        "record_ref", F.col("sent_stream").alias("stream"), F.col("stream").alias("target_stream"), "event_timestamp",
        F.col("valid").alias("recovered"), F.col("reasons").alias("remaining_reasons"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.quality_report(Lake(spark, data_dir).records(distinct=False))


def handle_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver sales with blanks, labels and totals filled predictably.

    Inventory (descriptive fields) and returns (return reason too) get the
    same treatment and are written beside it; the sales rows are returned.
    """
    lake = Lake(spark, data_dir)
    for kind in ("inventory", "returns"):
        write_table(Q.handle_nulls(lake.silver(kind)), lake.path("silver", f"{kind}_filled"), "event_date", lake.fmt)
    out = Q.handle_nulls(lake.silver("sales"))
    return out.select(
        "event_id", "store_id", "product_id", "product_name", "category", "customer_id", "quantity",
        "unit_price", "total_amount", "payment_method", "channel", "event_date", "total_filled",
    )


def sale_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.sale_totals(Lake(spark, data_dir).silver("sales"))


def stock_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.stock_flag(Lake(spark, data_dir).silver("inventory"))


def unknown_references(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    tables = [lake.silver(k) for k in ("sales", "inventory", "returns")]
    return Q.unknown_references(tables, lake.stores(), lake.catalog())


def product_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    tables = [lake.silver(k) for k in ("sales", "inventory", "returns")]
    return Q.product_attribute_drift(tables, lake.catalog())


def closed_store_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return Q.closed_store_activity(lake.silver("sales"), lake.silver("inventory"), lake.silver("returns"), lake.stores())


def enrich_products(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return Q.enrich_products(lake.silver("sales"), lake.silver("returns"), lake.catalog())


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each return with the purchase that it most likely reverses."""
    lake = Lake(spark, data_dir)
    return match_purchases(lake.silver("returns"), lake.silver("sales"))


def price_deviation(spark: SparkSession, data_dir: str, band: float = 0.15) -> DataFrame:
    lake = Lake(spark, data_dir)
    return Q.price_deviation(lake.silver("sales"), lake.catalog(), band)


# --- Insights -----------------------------------------------------------------


def _risk(lake: Lake) -> DataFrame:
    """Classified snapshots computed in-plan, for jobs that read them once."""
    return G.inventory_risk(lake.silver("inventory"))


def current_stock(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    lake = Lake(spark, data_dir)
    return I.current_stock(_risk(lake), lake.as_of(as_of))


def product_stockout_risk(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    lake = Lake(spark, data_dir)
    day = lake.as_of(as_of)
    return I.product_stockout_risk(I.current_stock(_risk(lake), day), lake.silver("sales"), day)


def replenishment_needs(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    lake = Lake(spark, data_dir)
    return I.replenishment_needs(I.current_stock(_risk(lake), lake.as_of(as_of)))


def stock_transfers(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Spare stock that stores should send to others in their region."""
    lake = Lake(spark, data_dir)
    day = lake.as_of(as_of)
    return plan_transfers(I.current_stock(_risk(lake), day), lake.stores(), day)


def daily_stock_position(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """End-of-day stock per pair and day, written as a Gold table by day."""
    lake = Lake(spark, data_dir)
    df = I.daily_stock_position(_risk(lake), lake.as_of(as_of))
    path = lake.path("gold", "daily_stock_position")
    write_table(df, path, "day", lake.fmt)
    return read_table(spark, path, lake.fmt, schema=df.schema).select(*df.columns)


def stockout_revenue_impact(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    lake = Lake(spark, data_dir)
    pair_daily = I.daily_pair_revenue(lake.silver("sales")).checkpoint()
    first, last = I.date_range(pair_daily)
    return I.stockout_revenue_impact(_risk(lake), pair_daily, first, as_of or last)


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return I.store_performance(lake.silver("sales"), lake.silver("returns"))


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return I.revenue_summary(lake.silver("sales"), lake.silver("returns"))


def top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    lake = Lake(spark, data_dir)
    per_product = I.product_revenue(lake.silver("sales")).checkpoint()
    total = per_product.agg(F.sum("_revenue")).first()[0]
    return I.top_products(per_product, total, k)


def _store_daily(lake: Lake) -> DataFrame:
    """Revenue per store and day, checkpointed: read several times, small."""
    return I.daily_store_revenue(lake.silver("sales")).checkpoint()


def _underperforming(daily: DataFrame, day) -> DataFrame:
    per_store = I.store_day_revenue(daily, day)
    row = per_store.agg(F.sum("_revenue"), F.count(F.lit(1))).first()
    return I.underperforming_stores(per_store, row[0] or 0, row[1])


def underperforming_stores(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    lake = Lake(spark, data_dir)
    daily = _store_daily(lake)
    return _underperforming(daily, as_of or I.date_range(daily)[1])


def revenue_drops(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    lake = Lake(spark, data_dir)
    daily = _store_daily(lake)
    first, last = I.date_range(daily)
    return I.revenue_drops(daily, first, as_of or last)


def revenue_drop_causes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every store's revenue drops by product, with products that were out of stock."""
    lake = Lake(spark, data_dir)
    pairs = I.daily_pair_revenue(lake.silver("sales")).checkpoint()
    daily = pairs.groupBy("store_id", "event_date").agg(F.sum("_rev").cast("decimal(38,6)").alias("_rev"))
    first, last = I.date_range(pairs)
    drops = I.revenue_drops(daily, first, as_of or last).filter("is_drop")
    return causes_of_drops(drops, pairs, _risk(lake))


def demand_spikes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    lake = Lake(spark, data_dir)
    daily = I.daily_product_units(lake.silver("sales")).checkpoint()
    first, last = I.date_range(daily)
    return I.demand_spikes(daily, first, as_of or last)


def demand_forecast(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Units that each product will sell in the week after ``cutoff``."""
    return forecast_demand(Lake(spark, data_dir).silver_table("sales"), cutoff)


def trending_products(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    lake = Lake(spark, data_dir)
    return I.trending_products(lake.silver("sales"), lake.as_of(as_of))


def regional_sales_drivers(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    lake = Lake(spark, data_dir)
    return I.regional_sales_drivers(lake.silver("sales"), lake.stores(), lake.as_of(as_of))


def store_attention(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    lake = Lake(spark, data_dir)
    daily = _store_daily(lake)
    first, last = I.date_range(daily)
    day = as_of or last
    stock = I.current_stock(_risk(lake), day)
    drops = I.revenue_drops(daily, first, day)
    return I.store_attention(daily, stock, _underperforming(daily, day), drops, day)


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return I.return_rates(lake.silver("sales"), lake.silver("returns"))


def channel_sales_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.channel_sales_mix(Lake(spark, data_dir).silver("sales"))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.approx_unique_customers(Lake(spark, data_dir).silver("sales"))


def live_top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return I.top_selling_units(Lake(spark, data_dir).silver("sales"), k)


def region_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per region, written as a Gold table by event_date."""
    lake = Lake(spark, data_dir)
    df = I.region_daily_revenue(lake.silver("sales"), lake.silver("returns"), lake.stores())
    path = lake.path("gold", "region_daily_revenue")
    write_table(df, path, "event_date", lake.fmt)
    return read_table(spark, path, lake.fmt, schema=df.schema).select(*df.columns)


def dashboard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily facts per store and product, written with store, product and calendar dimensions.

    Stops if a key of the facts does not have exactly one row in its dimension.
    """
    lake = Lake(spark, data_dir)
    stores, catalog = lake.stores(), lake.catalog()
    facts = dashboard.daily_facts(lake.silver("sales"), lake.silver("returns"), _risk(lake), stores, catalog)
    path = lake.path("dashboard", "daily_facts")
    write_table(facts, path, "event_date", lake.fmt)
    table = read_table(spark, path, lake.fmt, schema=facts.schema).select(*facts.columns)
    dimensions = {
        "store_id": dashboard.with_unknown(stores, "store_id", "store_name"),
        "product_id": dashboard.with_unknown(catalog, "product_id", "product_name"),
        "event_date": dashboard.calendar(table),
    }
    for key, name in (("store_id", "stores"), ("product_id", "products"), ("event_date", "calendar")):
        write_table(dimensions[key], lake.path("dashboard", name), None, lake.fmt)
        written = read_table(spark, lake.path("dashboard", name), lake.fmt, schema=dimensions[key].schema)
        wrong = dashboard.unmatched_keys(table, written, key).take(5)
        if wrong:
            raise ValueError(f"facts without exactly one row in dimension {name}: {[row[0] for row in wrong]}")
    return table


def payment_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of older senders by payment status and day."""
    lake = Lake(spark, data_dir)
    return Q.payment_status_summary(lake.hub(), lake.files())
