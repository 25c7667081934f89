"""Hand-computed cases for the Silver, Gold and quality rules.

Bodies below are made up for the tests, including deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from storepulse.functions import payload as P
from storepulse.functions.money import money_sum
from storepulse.operators import gold as G
from storepulse.operators import quality as Q
from storepulse.operators import records as R
from storepulse.operators import silver as S
from storepulse.operators.insights import revenue_summary
from storepulse.sources.inputs import ENVELOPE_SCHEMA, LANDED_FILE_SCHEMA
from storepulse.streaming.bronze import read_bronze, stream_landing

T0 = dt.datetime(2026, 4, 10, 12, 0, tzinfo=dt.timezone.utc)


def hub(spark, rows):
    """rows: (stream, partition, seq, minutes after T0, body dict or text)."""
    data = []
    for stream, part, seq, minutes, body in rows:
        text = body if isinstance(body, str) else json.dumps(body)
        data.append((stream, part, seq, T0 + dt.timedelta(minutes=minutes), None, text))
    return spark.createDataFrame(data, ENVELOPE_SCHEMA)


def no_files(spark):
    return spark.createDataFrame([], LANDED_FILE_SCHEMA)


def sale(eid, customer, qty, total, when="2026-04-10T10:00:00+00:00", **extra):
    body = {"event_id": eid, "event_type": "SALE", "event_time": when, "store_id": "store_101",
            "product_id": "prod_0001", "product_name": "Kettle", "category": "Kitchen",
            "customer_id": customer, "quantity": qty, "unit_price": 10.05, "total_amount": total}
    body.update(extra)
    return body


def test_sales_summary_hand_case(spark):
    rows = [
        ("sales", "0", 1, 0, sale("s1", "c1", 2, 20.10)),
        ("sales", "0", 1, 0, sale("s1", "c1", 2, 20.10)),  # verbatim repeat of a delivery
        ("sales", "0", 2, 1, sale("s2", "c1", "1", "10.05")),  # numbers sent as strings
        ("sales", "1", 3, 2, sale("s3", None, 3, 30.15)),
        ("sales", "1", 4, 3, "{\"event_id\": \"s4\", \"event_ty"),  # truncated body
    ]
    silver = S.silver_from_sources(hub(spark, rows), no_files(spark), S.SALES)
    out = G.sales_summary(silver).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.sales_event_count, r.total_units_sold, r.total_sales_amount, r.unique_customers) == (3, 6, 60.30, 1)


def test_return_analysis_hand_case(spark):
    def ret(eid, reason, qty, refund):
        return {"event_id": eid, "event_type": "RETURN", "event_time": "2026-04-10T10:00:00Z", "store_id": "store_101",
                "product_id": "prod_0001", "product_name": "Kettle", "category": "Kitchen", "customer_id": "c9",
                "quantity": qty, "return_reason": reason, "refund_amount": refund}

    rows = [("returns", "0", 1, 0, ret("r1", "damaged", 1, 10.0)), ("returns", "0", 2, 0, ret("r2", "damaged", 2, 20.0)),
            ("returns", "0", 3, 0, ret("r3", "wrong_size", 1, 10.0))]
    silver = S.silver_from_sources(hub(spark, rows), no_files(spark), S.RETURNS)
    got = {r.return_reason: (r.return_event_count, r.total_units_returned, r.total_refund_amount)
           for r in G.return_analysis(silver).collect()}
    assert got == {"damaged": (2, 3, 30.0), "wrong_size": (1, 1, 10.0)}


@pytest.mark.parametrize(
    "stock,reorder,status,above,flag",
    [(-1, 10, "OUT_OF_STOCK", -11, "LOW_STOCK"), (0, 10, "OUT_OF_STOCK", -10, "LOW_STOCK"),
     (1, 10, "LOW_STOCK", -9, "LOW_STOCK"), (10, 10, "LOW_STOCK", 0, "LOW_STOCK"),
     (11, 10, "HEALTHY", 1, "NORMAL"), (None, 10, "HEALTHY", None, None), (5, None, "HEALTHY", None, None),
     (0, None, "OUT_OF_STOCK", None, None)],
)
def test_inventory_boundaries(spark, stock, reorder, status, above, flag):
    df = spark.createDataFrame([("e1", stock, reorder, "NORMAL")], "event_id string, stock_on_hand int, reorder_level int, stock_status string")
    r = G.inventory_risk(df).collect()[0]
    assert (r.inventory_status, r.units_above_reorder_level) == (status, above)
    checked = Q.stock_flag(df).collect()
    assert (checked[0].expected_flag if checked else None) == flag


@pytest.mark.parametrize(
    "text,expected",
    [("2026-06-30T10:00:00Z", dt.datetime(2026, 6, 30, 10)), ("2026-06-30T10:00:00+00:00", dt.datetime(2026, 6, 30, 10)),
     ("2026-06-30T10:00:00", dt.datetime(2026, 6, 30, 10)), ("2026-06-30T23:30:00-05:00", dt.datetime(2026, 7, 1, 4, 30)),
     ("2026/06/30 10:00:00", None), ("20260630T100000", None), ("30-06-2026 10:00", None), ("", None), (None, None),
     ("2026-02-30T10:00:00", None)],
)
def test_event_time_parsing(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(P.parse_event_time(F.col("t")).alias("ts")).collect()[0]
    got = row.ts
    if got is not None:
        got = got.replace(tzinfo=None) if got.tzinfo is None else got.astimezone(dt.timezone.utc).replace(tzinfo=None)
    assert got == expected


@pytest.mark.parametrize(
    "raw,as_int,as_double",
    [("2", 2, 2.0), ("-1", -1, -1.0), ("2.7", None, 2.7), ("NaN", None, None), ("abc", None, None),
     ("1e2", None, 100.0), (" 2", None, None), (None, None, None)],
)
def test_number_conversion(spark, raw, as_int, as_double):
    r = spark.createDataFrame([(raw,)], "v string").select(P.as_int(F.col("v")).alias("i"), P.as_double(F.col("v")).alias("d")).collect()[0]
    assert (r.i, r.d) == (as_int, as_double)


def test_survivor_order_and_stand_in_ids(spark):
    rows = [
        ("sales", "0", 1, 0, sale("dup", "c1", 1, 10.05, when="2026-04-10T10:00:00Z")),
        # a correction an hour later in event time wins over the earlier version
        ("sales", "0", 2, 5, sale("dup", "c1", 2, 20.10, when="2026-04-10T11:00:00Z")),
        # a resend of the first version arrives last but has the older event time
        ("sales", "0", 3, 9, sale("dup", "c1", 1, 10.05, when="2026-04-10T10:00:00Z")),
        ("sales", "0", 4, 1, {k: v for k, v in sale("x", "c2", 1, 10.05).items() if k != "event_id"}),
        ("sales", "0", 5, 2, {k: v for k, v in sale("x", "c3", 1, 10.05).items() if k != "event_id"}),
        ("sales", "0", 6, 3, dict(sale("x", "c4", 1, 10.05), event_id=None)),
    ]
    silver = S.silver_from_sources(hub(spark, rows), no_files(spark), S.SALES).collect()
    by_id = {r.event_id: r for r in silver}
    assert by_id["dup"].quantity == 2
    generated = [r for r in silver if r.event_id.startswith("generated:")]
    assert len(generated) == 3 and len({r.event_id for r in generated}) == 3


def test_documented_shape_maps_to_canonical(spark):
    body = {"event_type": "inventory_event", "inventory_event_id": "INV1", "product_id": "prod_0002",
            "store_id": "store_102", "inventory_remaining": 4, "inventory_status": "LOW", "unit_price": 3.5,
            "event_timestamp": "2026-04-10T09:00:00+00:00"}
    silver = S.silver_from_sources(hub(spark, [("inventory", "2", 7, 0, body)]), no_files(spark), S.INVENTORY).collect()
    r = silver[0]
    assert (r.event_id, r.event_type, r.stock_on_hand, r.stock_status, r.category) == ("INV1", "INVENTORY", 4, "LOW_STOCK", None)
    assert r.event_date == dt.date(2026, 4, 10)


def test_validation_reasons_and_partition(spark):
    rows = [
        ("sales", "0", 1, 0, sale("ok", "c1", 1, 10.05)),
        ("sales", "0", 2, 0, "ping"),
        ("sales", "0", 3, 0, sale("bad", " ", 0, -1.0, when="20260410T100000", store_id="  ", event_type="RETURN")),
        ("sales", "0", 4, 0, sale("nan", "c1", "2.5", "NaN")),
    ]
    records = R.bronze_records(hub(spark, rows), no_files(spark))
    got = {r.record_ref: (r.valid, list(r.reasons)) for r in Q.validate_events(records).collect()}
    assert got["sales:0:1"] == (True, [])
    assert got["sales:0:2"] == (False, ["bad_json"])
    assert got["sales:0:3"] == (False, ["bad_money", "bad_quantity", "bad_time", "missing_store", "wrong_type"])
    assert got["sales:0:4"] == (False, ["bad_number"])


def test_handle_nulls_rebuilds_totals_only(spark):
    df = spark.createDataFrame(
        [("e1", "s", "p", " ", None, None, 3, 10.005, None, "card", "", dt.date(2026, 4, 1)),
         ("e2", "s", "p", "n", "c", "GUEST", None, 1.0, None, None, None, dt.date(2026, 4, 1))],
        "event_id string, store_id string, product_id string, product_name string, category string, "
        "customer_id string, quantity int, unit_price double, total_amount double, payment_method string, "
        "channel string, event_date date",
    )
    out = {r.event_id: r for r in Q.handle_nulls(df).collect()}
    assert out["e1"].total_amount == 30.02 and out["e1"].total_filled
    assert out["e1"].product_name == "unknown" and out["e1"].channel == "unknown" and out["e1"].customer_id is None
    assert out["e2"].total_amount is None and not out["e2"].total_filled


def test_empty_input_keeps_schema(spark):
    silver = S.silver_from_sources(hub(spark, []), no_files(spark), S.SALES)
    summary = G.sales_summary(silver)
    assert summary.count() == 0
    assert summary.columns == G.SALES_SUMMARY_COLUMNS


def test_only_one_whole_json_object_is_a_payload(spark):
    # Made-up bodies: each but the first two holds more, or other, than one JSON object.
    bodies = ['{"a":1}', ' {"a":{"b":[1]}}\n', '{"a":1}xyz', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "{'a':1}", '{"a":NaN}', "[1]", "", "x", '{"a":', None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = {r.i: r.p for r in rows.select("i", P.parse_payload(F.col("body")).alias("p")).collect()}
    assert got[0] == {"a": "1"} and got[1] == {"a": '{"b":[1]}'}
    assert [got[i] for i in range(2, len(bodies))] == [None] * (len(bodies) - 2)


def test_amounts_too_large_for_money_are_left_out_of_sums(spark):
    rows = spark.createDataFrame([(1.005,), (2.0,), (1e25,)], "x double")
    assert rows.agg(money_sum(F.col("x"))).first()[0] == 3.01


def test_late_and_added_files_are_landed(spark, tmp_path):
    columns = "stream string, partition_id string, sequence_number long, enqueued_time timestamp, partition_key string, body string"
    table, bronze, progress = str(tmp_path / "hub_messages.parquet"), str(tmp_path / "bronze"), str(tmp_path / "progress")
    at = lambda day: dt.datetime(2026, 4, day)
    for day in (20, 2, 11):
        spark.createDataFrame([("sales", "0", day, at(day), None, "{}")] * 2, columns).coalesce(1).write.mode("append").parquet(table)
    stream_landing(spark, str(tmp_path), bronze, progress)
    assert sorted(r.sequence_number for r in read_bronze(spark, bronze).collect()) == [2, 11, 20]
    spark.createDataFrame([("sales", "0", 1, at(1), None, "{}")], columns).write.mode("append").parquet(table)
    stream_landing(spark, str(tmp_path), bronze, progress)
    assert sorted(r.sequence_number for r in read_bronze(spark, bronze).collect()) == [1, 2, 11, 20]


def test_revenue_summary_of_nothing_has_a_total(spark):
    sales = spark.createDataFrame([], "event_date date, category string, total_amount double")
    returns = spark.createDataFrame([], "event_date date, category string, refund_amount double")
    assert [tuple(r) for r in revenue_summary(sales, returns).collect()] == [("total", None, None, 0.0, 0.0, 0.0)]


@pytest.mark.parametrize("text", ['{"a":1}]xyz', '{"a":1}],[{"b":2}', '{"a":1},{"b":2}', '{"a":1} x', "[1]", '[{"a":1}]', "", "null", "1", '{"a":'])
def test_only_a_whole_object_is_a_payload(spark, text):
    """The texts are deliberately broken."""
    assert spark.range(1).select(P.parse_payload(F.lit(text)).alias("p")).first().p is None


def test_an_object_with_space_around_it_is_a_payload(spark):
    assert spark.range(1).select(P.parse_payload(F.lit(' {"a": 1, "b": {"c": [2]}}\n ')).alias("p")).first().p == {"a": "1", "b": '{"c":[2]}'}
