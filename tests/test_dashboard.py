"""Dashboard facts and dimensions, on events made up for the test."""

from __future__ import annotations

import datetime as dt

from storepulse import jobs
from storepulse.operators import dashboard

DAY = dt.date(2026, 4, 10)
SALES = "event_date date, store_id string, product_id string, quantity int, total_amount double"
RETURNS = "event_date date, store_id string, product_id string, quantity int, refund_amount double"
STOCK = "event_date date, store_id string, product_id string, event_timestamp timestamp, event_id string, stock_on_hand int, inventory_status string"


def later(days):
    return DAY + dt.timedelta(days=days)


def at(days, hour):
    return dt.datetime.combine(later(days), dt.time(hour), dt.timezone.utc)


def test_facts_put_every_event_in_one_row(spark):
    stores = spark.createDataFrame([("store_1",), ("Store-2",)], "store_id string")
    catalog = spark.createDataFrame([("p_1",)], "product_id string")
    sales = spark.createDataFrame([
        (DAY, "store_1", "p_1", 2, 1.005), (DAY, " STORE-1 ", "P-1", None, 1.0), (DAY, "Store-2", "p_1", 1, None),
        (None, "store_1", "p_1", 5, 2.0), (DAY, None, "p_1", 1, 3.0), (DAY, "elsewhere", "p_1", 1, 4.0),
    ], SALES)
    returns = spark.createDataFrame([(later(2), "store_1", "p_1", 1, 0.5)], RETURNS)
    risk = spark.createDataFrame([
        (DAY, "store_1", "p_1", at(0, 9), "b", 7, "HEALTHY"), (DAY, "STORE_1", "p_1", at(0, 9), "c", 0, "OUT_OF_STOCK"),
        (later(3), "store_1", "p_1", at(3, 1), "d", 4, "LOW_STOCK"), (None, "store_1", "p_1", None, "e", 99, "HEALTHY"),
        (DAY, "nowhere", "p_1", at(0, 9), "f", 5, "HEALTHY"),
    ], STOCK)
    facts = dashboard.daily_facts(sales, returns, risk, stores, catalog)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in facts.collect()} == {
        (DAY, "store_1", "p_1"): (2, 2, 2.01, 0, 0, 0.0, 0, "OUT_OF_STOCK"),
        (DAY, "Store-2", "p_1"): (1, 1, 0.0, 0, 0, 0.0, None, None),
        (None, "store_1", "p_1"): (1, 5, 2.0, 0, 0, 0.0, None, None),
        (DAY, "unknown", "p_1"): (2, 2, 7.0, 0, 0, 0.0, None, None),
        (later(2), "store_1", "p_1"): (0, 0, 0.0, 1, 1, 0.5, 0, "OUT_OF_STOCK"),
        (later(3), "store_1", "p_1"): (0, 0, 0.0, 0, 0, 0.0, 4, "LOW_STOCK"),
    }
    assert dashboard.unmatched_keys(facts, dashboard.calendar(facts), "event_date").count() == 0
    assert [r.store_id for r in dashboard.unmatched_keys(facts, stores, "store_id").collect()] == ["unknown"]


def test_model_counts_every_sale_and_return(spark, odd_dir):
    facts = jobs.dashboard_model(spark, odd_dir)
    assert facts.count() == facts.select("event_date", "store_id", "product_id").distinct().count()
    total = facts.groupBy().sum("sales_count", "returns_count").first()
    assert tuple(total) == (jobs.silver_sales(spark, odd_dir).count(), jobs.silver_returns(spark, odd_dir).count())
