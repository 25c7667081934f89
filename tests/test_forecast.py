"""The demand forecast against what was sold, and matched purchases in rare cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from storepulse import jobs
from storepulse.operators.forecast import demand_forecast
from storepulse.operators.purchases import MATCH_COLUMNS, match_returns_to_sales

T0 = dt.datetime(2026, 4, 10, 12, 0)
SALES = "event_id string, customer_id string, product_id string, event_timestamp timestamp, event_date date, unit_price double"
RETURNS = "event_id string, customer_id string, product_id string, event_timestamp timestamp, event_date date, quantity int, refund_amount double"


def test_forecast_beats_last_week(spark, mid_dir):
    sales = jobs.silver_sales(spark, mid_dir)
    last = sales.agg(F.max("event_date")).first()[0]
    cutoff = last - dt.timedelta(days=8)
    week = sales.filter((F.col("event_date") > cutoff) & (F.col("event_date") <= cutoff + dt.timedelta(days=7)))
    true = {r.product_id: r.units or 0 for r in week.groupBy("product_id").agg(F.sum("quantity").alias("units")).collect()}
    rows = demand_forecast(sales).collect()
    off = [(abs(r.forecast_units - true.get(r.product_id, 0)), abs(r.last_week_units - true.get(r.product_id, 0))) for r in rows]
    assert sum(a < b for a, b in off) > 1.2 * sum(a > b for a, b in off)
    assert all(r.forecast_units >= 0 for r in rows)
    past = demand_forecast(sales.filter(F.col("event_date") <= cutoff), cutoff).collect()
    assert sorted(past) == sorted(rows)


def test_forecast_of_few_days_and_of_nothing(spark):
    rows = [("a", dt.date(2026, 5, 1), 3), ("a", dt.date(2026, 5, 2), None), ("b", dt.date(2026, 5, 2), -4), (None, dt.date(2026, 5, 2), 9), ("c", None, 1)]
    sales = spark.createDataFrame(rows, "product_id string, event_date date, quantity int")
    assert sorted(map(tuple, demand_forecast(sales, dt.date(2026, 5, 2)).collect())) == [("a", 3, 3.0), ("b", -4, 0.0)]
    assert demand_forecast(sales.limit(0)).count() == 0


def test_latest_purchase_is_matched(spark):
    at = lambda hours: (T0 + dt.timedelta(hours=hours), (T0 + dt.timedelta(hours=hours)).date())
    sales = spark.createDataFrame([
        ("s1", "c1", "p", *at(0), 10.0), ("s2", " c1", "p ", *at(0), 20.0), ("s3", "c1", "p", *at(30), 30.0),
        ("s4", "guest", "p", *at(0), 1.0), ("s5", "", "p", *at(0), 1.0), ("s6", "c2", "p", None, None, 1.0), ("s7", "c3", "p", *at(0), None),
    ], SALES)
    returns = spark.createDataFrame([
        ("at", "c1", "p", *at(0), 2, 40.0), ("next day", "c1 ", "p", *at(29), 2, 40.01), ("later", "c1", "p", *at(300), 1, 30.0),
        ("before", "c1", "p", *at(-1), 1, 1.0), ("guest", " Guest", "p", *at(9), 1, 5.0), ("blank", " ", "p", *at(9), 1, 5.0),
        ("none", None, "p", *at(9), 1, 5.0), ("no time", "c1", "p", None, None, 1, 5.0), ("timeless sale", "c2", "p", *at(9), 1, 5.0),
        ("no price", "c3", "p", *at(9), 1, 5.0),
    ], RETURNS)
    found = match_returns_to_sales(returns, sales)
    assert found.columns == MATCH_COLUMNS
    got = {r.event_id: (r.sale_event_id, r.days_since_sale, r.over_refunded) for r in found.collect()}
    assert got == {
        "at": ("s2", 0, False), "next day": ("s2", 1, True), "later": ("s3", 12, False), "no price": ("s7", 0, False),
        **dict.fromkeys(["before", "guest", "blank", "none", "no time", "timeless sale"], (None, None, False)),
    }
