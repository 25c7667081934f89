"""Streams over several micro-batches, on deliveries made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile

import pytest

from storepulse import jobs
from storepulse.operators import gold as G
from storepulse.operators import silver as S
from storepulse.plans import batch
from storepulse.sources.inputs import ENVELOPE_SCHEMA, LANDED_FILE_SCHEMA
from storepulse.streaming import jobs as streams
from storepulse.streaming import ingest, returns_stream, silver_stream
from tests.compare import rows

T0 = dt.datetime(2026, 4, 10, 12, 0, tzinfo=dt.timezone.utc)


def delivery(stream, number, minutes, event_id, event_minutes, quantity=1, **extra):
    when = (T0 + dt.timedelta(minutes=event_minutes)).isoformat()
    body = {"event_id": event_id, "event_time": when, "store_id": "store_101", "product_id": "prod_0001", "quantity": quantity, **extra}
    return (stream, str(number % 3), number, T0 + dt.timedelta(minutes=minutes), None, json.dumps(body))


def add_file(spark, folder, deliveries):
    spark.createDataFrame(deliveries, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/hub_messages.parquet")


def test_return_analysis_is_right_after_every_batch(spark):
    pick = random.Random(8)
    deliveries = []
    for n in range(60):
        event = n % 25  # later deliveries resend or correct earlier returns, some onto another day
        moved = pick.choice([0, 0, 60, 1440])
        deliveries.append(delivery("returns", n, 40 * n, f"r{event}" if event else None, 70 * event + moved, n % 4,
                                   return_reason=pick.choice(["damaged", "DAMAGED", None]), refund_amount=pick.choice([1.005, "2.5", None])))
    pick.shuffle(deliveries)
    folder, root = tempfile.mkdtemp(prefix="returns-"), tempfile.mkdtemp(prefix="returns-out-")
    files = spark.createDataFrame([], LANDED_FILE_SCHEMA)
    for start in range(0, 60, 15):
        add_file(spark, folder, deliveries[start : start + 15])
        add_file(spark, folder, deliveries[start : start + 3])  # repeated deliveries
        got = returns_stream.run(spark, folder, root, files_per_trigger=1)
        hub = spark.createDataFrame(deliveries[: start + 15], ENVELOPE_SCHEMA)
        expected = G.return_analysis(S.silver_from_sources(hub, files, S.RETURNS))
        assert rows(got.toPandas(), got.columns) == rows(expected.toPandas(), got.columns)


def test_return_analysis_repairs_a_batch_that_was_stopped(spark, monkeypatch):
    folder, root = tempfile.mkdtemp(prefix="returns-"), tempfile.mkdtemp(prefix="returns-out-")
    add_file(spark, folder, [delivery("returns", 1, 0, "a", 0, refund_amount=2.0)])
    returns_stream.run(spark, folder, root)
    add_file(spark, folder, [delivery("returns", 2, 9, "a", 1440, refund_amount=3.0)])  # the next day instead

    def stopped(*args, **options):
        raise RuntimeError("stopped between merge and refresh")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped between"):
        patch.setattr(returns_stream, "refresh_gold", stopped)
        returns_stream.run(spark, folder, root)
    got = returns_stream.run(spark, folder, root).collect()
    assert [(r.event_date, r.total_refund_amount) for r in got] == [(dt.date(2026, 4, 11), 3.0)]


def test_silver_stream_goes_on_after_a_batch_without_new_rows(spark):
    folder, root = tempfile.mkdtemp(prefix="sales-"), tempfile.mkdtemp(prefix="sales-out-")
    args = (spark, folder, "sales", f"{root}/out", f"{root}/state", f"{root}/checkpoint")
    found = lambda: {r.event_id: r.quantity for r in silver_stream.read_output(spark, f"{root}/out").collect()}
    add_file(spark, folder, [delivery("sales", 1, 0, "a", 0), delivery("sales", 2, 5, "b", 4)])
    silver_stream.run(*args)
    add_file(spark, folder, [delivery("sales", 3, 6, "a", 0)])  # resent
    silver_stream.run(*args)
    assert found() == {"a": 1, "b": 1}
    add_file(spark, folder, [delivery("sales", 4, 7, "c", 6, quantity=3)])
    silver_stream.run(*args)
    assert found() == {"a": 1, "b": 1, "c": 3}


def test_silver_stream_takes_waiting_files_in_enqueue_order(spark):
    folder, root = tempfile.mkdtemp(prefix="sales-"), tempfile.mkdtemp(prefix="sales-out-")
    made = [delivery("sales", n, 120 * n, f"e{n}", 120 * n) for n in range(110)]
    random.Random(1).shuffle(made)
    for one in made:
        add_file(spark, folder, [one])
    silver_stream.run(spark, folder, "sales", f"{root}/out", f"{root}/state", f"{root}/checkpoint")
    assert {r.event_id for r in silver_stream.read_output(spark, f"{root}/out").collect()} == {f"e{n}" for n in range(110)}


def test_jobs_without_returns_or_closed_days(spark):
    folder = tempfile.mkdtemp(prefix="few-")
    add_file(spark, folder, [delivery("sales", 1, 0, "a", 0, total_amount=5.0)])
    spark.createDataFrame([], LANDED_FILE_SCHEMA).write.parquet(f"{folder}/landed_files.parquet")
    assert jobs.return_analysis(spark, folder).count() == 0
    assert streams.stream_return_analysis(spark, folder).count() == 0
    assert streams.stream_gold(spark, folder).count() == 0
    counts = {r.table_name: r.row_count for r in batch.register_tables(spark, folder).collect()}
    assert counts == {"sales_summary": 1, "inventory_risk": 0, "return_analysis": 0}
    assert {r.table_name: r.row_count for r in batch.full_refresh(spark, folder).collect()}["silver_sales"] == 1


def test_runs_go_on_where_the_last_one_was_stopped(spark, small_dir, monkeypatch):
    """Real deliveries in random part files, with a stop at a different step of each of several runs."""
    folder, root = tempfile.mkdtemp(prefix="arriving-"), tempfile.mkdtemp(prefix="lake-")
    hub = spark.read.parquet(f"{small_dir}/hub_messages.parquet")
    files = spark.read.parquet(f"{small_dir}/landed_files.parquet")
    parts = hub.randomSplit([0.4, 0.3, 0.3], 5)  # not in the order of arrival
    landed = files.randomSplit([0.5, 0.5], 5)

    def add(name, rows):
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")

    def stop(*args, **options):
        raise RuntimeError("stopped here")

    add("landed_files", landed[0])
    for part, step in zip(parts, ("merge_silver", "refresh_gold", None)):
        add("hub_messages", part)
        if step:
            calls = []
            real = getattr(ingest, step)
            late = lambda *args, **options: calls.append(1) or (stop() if len(calls) == 2 else real(*args, **options))
            with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped here"):
                patch.setattr(ingest, step, late)
                ingest.run(spark, folder, root)
    add("landed_files", landed[1])
    add("hub_messages", parts[0].limit(20))  # delivered again
    spark = spark.newSession()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    done = {r.stream: (r.records_processed, r.silver_rows) for r in batch.incremental_ingest(spark, folder, root).collect()}
    assert done == {r.stream: (r.bronze_records, r.silver_rows) for r in batch.layer_reconciliation(spark, small_dir).collect()}
    for kind, full in (("sales", jobs.sales_summary), ("inventory", jobs.inventory_risk), ("returns", jobs.return_analysis)):
        expected = full(spark, small_dir)
        assert rows(ingest.gold(spark, root, kind).toPandas(), expected.columns) == rows(expected.toPandas(), expected.columns)
    assert {r.stream: (r.records_processed, r.silver_rows) for r in batch.incremental_ingest(spark, folder, root).collect()} == done
