"""File sources and sinks round-trip."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions import payload as P
from storepulse.sources.files import publish_events, scan_json_documents


def test_scan_json_documents_keeps_bad_files(spark):
    root = tempfile.mkdtemp(prefix="docs-")
    day = os.path.join(root, "bronze", "sales", "year=2026", "month=04", "day=01")
    os.makedirs(day)
    # Made-up landed files: two indented documents and one cut-off upload.
    docs = {"a.json": {"event_id": "a", "quantity": 2}, "b.json": {"event_id": "b", "quantity": "3"}}
    for name, doc in docs.items():
        with open(os.path.join(day, name), "w") as fh:
            fh.write(json.dumps(doc, indent=2))
    with open(os.path.join(day, "c.json"), "w") as fh:
        fh.write('{\n  "event_id": "c",\n  "quan')
    schema = T.StructType([T.StructField("event_id", T.StringType()), T.StructField("quantity", T.StringType())])
    rows = {os.path.basename(r._source_file): r for r in scan_json_documents(spark, root, schema).collect()}
    assert rows["a.json"].event_id == "a" and rows["a.json"]._corrupt_record is None
    assert rows["b.json"].quantity == "3"
    assert rows["c.json"].event_id is None and rows["c.json"]._corrupt_record.startswith("{")


def test_publish_events_routes_by_type(spark):
    events = spark.createDataFrame(
        [("e1", "SALE", 2), ("e2", "inventory", None), ("e3", " return ", 1), ("e4", "refund", 1)],
        "event_id string, event_type string, quantity int",
    )
    out = os.path.join(tempfile.mkdtemp(prefix="routed-"), "events")
    publish_events(events, out, ["event_id", "event_type", "quantity"])
    back = spark.read.text(out).withColumn("p", P.parse_payload(F.col("value")))
    got = {r.p["event_id"]: r.stream for r in back.collect()}
    assert got == {"e1": "sales", "e2": "inventory", "e3": "returns", "e4": "unrouted"}
