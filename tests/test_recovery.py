"""Repair of quarantined records, on bodies made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from storepulse import jobs
from storepulse.operators import quality as Q
from storepulse.operators import records as R
from storepulse.operators import recovery
from storepulse.operators import silver as S
from storepulse.sources.inputs import ENVELOPE_SCHEMA, LANDED_FILE_SCHEMA

ARRIVAL = dt.datetime(2026, 4, 12, 8, 30, 0, 250, tzinfo=dt.timezone.utc)
SENT = dt.datetime(2026, 4, 19, 18, 51, 32, tzinfo=dt.timezone.utc)


def sale(**fields):
    return {"event_id": "e", "event_type": "SALE", "store_id": "s", "product_id": "p", "quantity": 1, **fields}


def test_repairs_and_remaining_reasons(spark):
    cases = {  # body, stream it came on: target stream, time, remaining reasons
        "compact": (sale(event_time="20260419T185132"), "sales", "sales", SENT, []),
        "slashes": (sale(event_time="2026/04/19 18:51:32"), "sales", "sales", SENT, []),
        "day first": (sale(event_time="19-04-2026 18:51"), "sales", "sales", SENT.replace(second=0), []),
        "no such day": (sale(event_time="31-02-2026 18:51"), "sales", "sales", None, ["bad_time"]),
        "text after": (sale(event_time="20260419T185132\n"), "sales", "sales", None, ["bad_time"]),
        "null time": (sale(event_time=None), "sales", "sales", ARRIVAL, []),
        "empty time": (sale(event_time=""), "sales", "sales", ARRIVAL, []),
        "no time": (sale(quantity=0), "sales", "sales", ARRIVAL, ["bad_quantity"]),
        "wrong stream": (sale(event_time="2026-04-19T18:51:32Z"), "inventory", "sales", SENT, []),
        "unknown type": (sale(event_type="GIFT", event_time="20260419T185132"), "returns", "returns", SENT, ["wrong_type"]),
        "now checked": (sale(event_time="2026-04-19T18:51:32Z", quantity=-1), "inventory", "sales", SENT, ["bad_quantity"]),
        "cut off": ('{"event_id": "e"', "sales", "sales", None, ["bad_json"]),
    }
    rows = [("messages", name, c[1], False, ["?"], c[0] if isinstance(c[0], str) else json.dumps(c[0]), ARRIVAL) for name, c in cases.items()]
    quarantine = spark.createDataFrame(
        rows, "source string, record_ref string, stream string, valid boolean, reasons array<string>, raw string, arrival timestamp"
    )
    recovered = recovery.recover(quarantine)
    micros = lambda when: when and round(when.timestamp() * 1_000_000)
    got = {r[0]: tuple(r)[1:] for r in recovered.selectExpr("record_ref", "sent_stream", "stream", "unix_micros(event_timestamp)", "reasons", "valid").collect()}
    assert got == {name: (c[1], c[2], micros(c[3]), c[4], not c[4]) for name, c in cases.items()}
    silver = Q.valid_silver(recovered, S.SALES).collect()
    assert [(r.event_id, r.quantity, r.event_date) for r in silver] == [("e", 1, SENT.date())]


def test_every_quarantined_record_is_tried(spark, odd_dir):
    failed = jobs.validate_events(spark, odd_dir).filter("not valid")
    tried = jobs.recover_quarantined(spark, odd_dir)
    assert tried.count() == failed.count() == failed.join(tried, "record_ref").count()


def test_quarantine_parses_each_text_once(spark, monkeypatch):
    bad = ("sales", "1", 1, ARRIVAL, None, json.dumps(sale(quantity=0, event_time="2026-04-19T18:51:32Z")))
    good = ("sales", "1", 2, ARRIVAL, None, json.dumps(sale(event_time="2026-04-19T18:51:32Z")))
    hub = spark.createDataFrame([bad, bad, good], ENVELOPE_SCHEMA)
    failed = Q.quarantined(Q.validate_events(R.message_records(hub, distinct=False)))
    assert [(r.record_ref, r.reasons, r.raw) for r in failed.collect()] == [("sales:1:1", ["bad_quantity"], bad[-1])]

    plans = []
    real = jobs.write_table
    monkeypatch.setattr(jobs, "write_table", lambda df, *args: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or real(df, *args))
    folder = tempfile.mkdtemp(prefix="quarantine-")
    hub.write.parquet(f"{folder}/hub_messages.parquet")
    spark.createDataFrame([], LANDED_FILE_SCHEMA).write.parquet(f"{folder}/landed_files.parquet")
    assert jobs.recover_quarantined(spark, folder).count() == 1
    checks = [line for line in plans[0].splitlines() if "from_json" in line]
    assert checks and all(line.count("from_json") == 1 for line in checks)
