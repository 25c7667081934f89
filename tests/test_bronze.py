"""Landing, its audit, and line-delimited Bronze, on deliveries made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from storepulse import jobs
from storepulse.operators import silver as S
from storepulse.plans import batch
from storepulse.session import LAKE_CONF
from storepulse.sources.inputs import LANDED_FILE_SCHEMA
from storepulse.sources.tables import read_table
from storepulse.streaming import ingest
from storepulse.streaming import jobs as streams
from tests.compare import rows
from tests.test_streams import T0, add_file, delivery


@pytest.fixture()
def lake(spark):
    """A session with a lake of its own that stays for later calls."""
    session = spark.newSession()
    session.conf.set(LAKE_CONF, tempfile.mkdtemp(prefix="lake-"))
    return session


def test_each_body_is_one_line(spark):
    bodies = [
        '{"event_id": "a",\n  "store_id": "s\\n1"}', '{"event_id":\r"b"}', "", "%41", "100 %", "%zz\n", "cut\noff + 1\r\n", '{"event_id": "raw\nbreak"}',
        '"text"', "plain \\n text", "é %\n",
    ]
    folder = tempfile.mkdtemp(prefix="bodies-")
    add_file(spark, folder, [("sales", "0", n, T0, None, body) for n, body in enumerate(bodies)] * 2)
    got = batch.scan_json_lines(spark, folder).collect()
    assert sorted((r.event_id, r.store_id) for r in got if r.event_id) == [("a", "s\n1"), ("b", None)]
    assert sorted(r.corrupt_record for r in got if r.corrupt_record is not None) == sorted(bodies[2:])


def test_landing_goes_on_and_counts_repeats(lake):
    folder = tempfile.mkdtemp(prefix="landing-")
    add_file(lake, folder, [delivery("sales", n, n, f"e{n}", n) for n in range(3)])
    assert streams.stream_to_bronze(lake, folder).count() == 3
    add_file(lake, folder, [delivery("sales", n, n, f"e{n}", n) for n in (2, 3)])
    assert streams.stream_to_bronze(lake, folder).count() == 4
    side = read_table(lake, f"{lake.conf.get(LAKE_CONF)}/landing/bronze/ingest_audit")
    for _ in range(2):
        audit = jobs.ingest_audit(lake, folder)
        assert {r.sequence_number: r.deliveries for r in audit.collect()} == {0: 1, 1: 1, 2: 2, 3: 1}
    assert side.columns == audit.columns
    assert rows(side.toPandas(), side.columns) == rows(audit.toPandas(), side.columns)


def test_replay_repairs_the_days_in_range(lake):
    folder, day = tempfile.mkdtemp(prefix="replayed-"), 1440
    add_file(lake, folder, [delivery("sales", n, n * day, f"e{n}", n * day, total_amount=1.0) for n in range(4)] * 2)
    lake.createDataFrame([], LANDED_FILE_SCHEMA).write.parquet(f"{folder}/landed_files.parquet")
    batch.incremental_ingest(lake, folder)
    root = f"{lake.conf.get(LAKE_CONF)}/incremental"
    tables = lambda: [rows(t.toPandas(), t.columns[:9]) for t in (ingest.silver(lake, root, "sales"), ingest.gold(lake, root, "sales").drop("_gold_processed_ts"))]
    whole = tables()
    # Two days are lost from Silver; the replay covers one of them and the day after it.
    silver = ingest.silver(lake, root, "sales").filter("event_id IN ('e0', 'e3')").checkpoint()
    days = [(T0 + dt.timedelta(days=n)).date() for n in range(4)]
    silver.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("event_date").parquet(f"{root}/silver/sales")
    replayed = batch.replay_range(lake, folder, days[2], days[3])
    assert sorted(tuple(r) for r in replayed.collect()) == [("sales", days[2], 1), ("sales", days[3], 1)]
    assert {r.event_id for r in ingest.silver(lake, root, "sales").collect()} == {"e0", "e2", "e3"}
    batch.replay_range(lake, folder, days[0], days[3])
    assert tables() == whole


def test_valid_records_reach_silver(lake, monkeypatch):
    folder = tempfile.mkdtemp(prefix="checked-")
    good = delivery("sales", 1, 0, "a", 0, event_type="SALE")
    add_file(lake, folder, [good, delivery("sales", 2, 0, "b", 0, quantity=0, event_type="SALE"), delivery("returns", 3, 0, "c", 0)])
    lake.createDataFrame([], LANDED_FILE_SCHEMA).write.parquet(f"{folder}/landed_files.parquet")
    written = {}
    real = jobs.write_table

    def noted(df, path, *args, **options):
        written["/".join(path.split("/")[-2:])] = path
        return real(df, path, *args, **options)

    monkeypatch.setattr(jobs, "write_table", noted)
    assert jobs.validate_events(lake, folder).filter("valid").count() == 1
    silver = {k: read_table(lake, written[f"silver/{k}"], schema=S.stored_schema(kind)).collect() for k, kind in S.KINDS.items()}
    assert {k: [r.event_id for r in found] for k, found in silver.items()} == {"sales": ["a"], "inventory": [], "returns": []}
    left = read_table(lake, written["quality/quarantine"]).collect()
    assert {tuple(r.reasons) for r in left} == {("bad_quantity",), ("wrong_type",)} and all(r.raw for r in left)


def test_checks_shuffle_no_texts(lake, monkeypatch):
    folder = tempfile.mkdtemp(prefix="repeated-")
    bad = delivery("sales", 1, 0, "a", 0, quantity=0, event_type="SALE")
    add_file(lake, folder, [bad, bad, delivery("sales", 2, 0, "b", 0, event_type="SALE")])
    lake.createDataFrame([], LANDED_FILE_SCHEMA).write.parquet(f"{folder}/landed_files.parquet")
    written = {}
    real = jobs.write_table

    def noted(df, path, partition_by="event_date", *args, **options):
        written["/".join(path.split("/")[-2:])] = path, partition_by, df._jdf.queryExecution().executedPlan().toString()
        return real(df, path, partition_by, *args, **options)

    monkeypatch.setattr(jobs, "write_table", noted)
    assert sorted(r.valid for r in jobs.validate_events(lake, folder).collect()) == [False, True]
    # Writing by a column would gather the rows, and with them their texts.
    assert written["quality/validated"][1] is None and "Exchange" not in written["quality/validated"][2]
    assert read_table(lake, written["quality/quarantine"][0]).count() == 1
