"""Invariants of the multi-step plans and brute-force checks of ordered jobs."""

from __future__ import annotations

import math
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from storepulse import jobs
from storepulse.plans import batch
from storepulse.plans.context import Lake
from storepulse.streaming import jobs as streams
from tests.compare import rows


def same(a, b, columns):
    assert rows(a.toPandas(), columns) == rows(b.toPandas(), columns)


def test_upsert_equals_full_silver(spark, small_dir):
    cols = ["event_id", "event_timestamp", "event_date", "store_id", "product_id", "customer_id", "quantity",
            "unit_price", "total_amount"]
    same(batch.upsert_events(spark, small_dir, batches=3), jobs.silver_sales(spark, small_dir), cols)


def test_refresh_gold_equals_full_summary(spark, small_dir):
    same(batch.refresh_gold(spark, small_dir, batches=2), jobs.sales_summary(spark, small_dir),
         jobs.G.SALES_SUMMARY_COLUMNS)


def test_incremental_runs_cover_all_input(spark, small_dir):
    got = {r.stream: (r.records_processed, r.silver_rows) for r in batch.incremental_ingest(spark, small_dir).collect()}
    recon = {r.stream: (r.bronze_records, r.silver_rows) for r in batch.layer_reconciliation(spark, small_dir).collect()}
    assert got == recon


def test_full_refresh_reports_layer_counts(spark, small_dir):
    cols = ["layer", "table_name", "row_count"]
    same(batch.full_refresh(spark, small_dir), batch.layer_counts(spark, small_dir), cols)


def test_layer_reconciliation_balances(spark, odd_dir):
    assert all(r.balanced for r in batch.layer_reconciliation(spark, odd_dir).collect())


def test_register_tables_counts_match(spark, small_dir):
    counts = {r.table_name: r.row_count for r in batch.register_tables(spark, small_dir).collect()}
    assert counts["sales_summary"] == jobs.sales_summary(spark, small_dir).count()
    assert counts["return_analysis"] == jobs.return_analysis(spark, small_dir).count()


def test_stream_silver_rows_are_silver_events(spark, small_dir):
    streamed = streams.stream_silver(spark, small_dir)
    ids = [r.event_id for r in streamed.select("event_id").collect()]
    assert len(ids) == len(set(ids))
    silver_ids = {r.event_id for r in jobs.silver_sales(spark, small_dir).select("event_id").collect()}
    assert set(ids) <= silver_ids


def _deliveries(spark, data_dir):
    d = jobs.decode_events(spark, data_dir).filter(F.col("parsed") & F.col("event_timestamp").isNotNull())
    hub = spark.read.parquet(f"{data_dir}/hub_messages.parquet").select(
        "stream", "partition_id", "sequence_number", "enqueued_time").dropDuplicates(["stream", "partition_id", "sequence_number"])
    return d.join(hub, ["stream", "partition_id", "sequence_number"]).select(
        "stream", "enqueued_time", "event_timestamp").toPandas()


def test_late_event_drops_brute_force(spark, small_dir):
    pdf = _deliveries(spark, small_dir)
    expected = {}
    for stream, g in pdf.groupby("stream"):
        for _, r in g.iterrows():
            earlier = g[g.enqueued_time < r.enqueued_time].event_timestamp
            prior = earlier.max() if len(earlier) else None
            late = prior is not None and r.event_timestamp < prior - pd.Timedelta(hours=1)
            key = (stream, r.event_timestamp.date())
            n, k = expected.get(key, (0, 0))
            expected[key] = (n + 1, k + int(late))
    got = {(r.stream, r.event_date): (r.records, r.late_records) for r in jobs.late_event_drops(spark, small_dir).collect()}
    assert got == expected


def test_delay_percentiles_within_rank_bound(spark, small_dir):
    pdf = _deliveries(spark, small_dir)
    pdf["delay"] = (pdf.enqueued_time - pdf.event_timestamp).dt.total_seconds()
    pdf["day"] = pdf.enqueued_time.dt.date
    got = {(r.stream, r.enqueue_date): r for r in jobs.delay_percentiles(spark, small_dir).collect()}
    for (stream, day), g in pdf.groupby(["stream", "day"]):
        values = sorted(g.delay)
        r = got[(stream, day)]
        assert r.deliveries == len(values) and math.isclose(r.max_delay_s, values[-1], abs_tol=1e-6)
        for q, v in ((0.5, r.p50_delay_s), (0.95, r.p95_delay_s), (0.99, r.p99_delay_s)):
            exact_rank = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, abs_tol=1e-6)]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * len(values))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_every_query_runs(spark, request, which):
    data_dir = request.getfixturevalue(which)
    for job in (jobs.current_stock, jobs.product_stockout_risk, jobs.revenue_drops, jobs.demand_spikes,
                jobs.trending_products, jobs.store_attention, jobs.quality_report, jobs.validate_events):
        assert job(spark, data_dir).count() >= 0


def test_stream_alerts_equal_batch_alerts_over_the_stream(spark, small_dir):
    from storepulse.operators import gold as G
    from storepulse.operators import silver as S
    from storepulse.sources import inputs
    from storepulse.streaming.alerts import stockout_alerts

    streamed = streams.stockout_alerts_stream(spark, small_dir)
    hub = inputs.hub_messages(spark, small_dir)
    batch_alerts = stockout_alerts(G.inventory_risk(S.silver_from_sources(hub, inputs.landed_files(spark, small_dir).limit(0), S.INVENTORY)))
    cols = ["event_id", "store_id", "product_id", "stock_on_hand", "reorder_level", "inventory_status", "previous_status"]
    same(streamed, batch_alerts, cols)


def test_approx_unique_customers_within_five_percent(spark, mid_dir):
    estimates = {(r.event_date, r.store_id): r for r in jobs.approx_unique_customers(spark, mid_dir).collect()}
    exact = (
        jobs.silver_sales(spark, mid_dir)
        .filter(F.col("event_date").isNotNull())
        .groupBy("event_date", "store_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("d"))
        .collect()
    )
    assert len(exact) == len(estimates)
    for r in exact:
        e = estimates[(r.event_date, r.store_id)]
        assert e.sales_event_count == r.n
        assert (e.unique_customers_estimate == 0) if r.d == 0 else abs(e.unique_customers_estimate - r.d) <= 0.05 * r.d


def test_silver_stream_restart_neither_repeats_nor_loses(spark, small_dir):
    import tempfile

    from storepulse.streaming import silver_stream

    root = tempfile.mkdtemp(prefix="restart-")
    args = (spark, small_dir, "sales", f"{root}/out", f"{root}/state", f"{root}/checkpoint")
    silver_stream.run(*args)
    first = silver_stream.read_output(spark, f"{root}/out").select(*silver_stream.STREAM_SILVER_COLUMNS)
    first_rows = rows(first.toPandas(), silver_stream.STREAM_SILVER_COLUMNS)
    silver_stream.run(*args)  # a restart finds no new input and emits nothing
    again = silver_stream.read_output(spark, f"{root}/out").select(*silver_stream.STREAM_SILVER_COLUMNS)
    assert rows(again.toPandas(), silver_stream.STREAM_SILVER_COLUMNS) == first_rows
    assert first.count() == first.select("event_id").distinct().count() > 0


def test_merge_is_idempotent_and_drops_emptied_dates(spark):
    import datetime as dt
    import json
    import os
    import tempfile

    from storepulse.operators import records as R
    from storepulse.operators import silver as S
    from storepulse.plans.merge import merge_silver
    from storepulse.sources.inputs import ENVELOPE_SCHEMA, LANDED_FILE_SCHEMA
    from storepulse.sources.tables import read_table, write_table

    def sale(eid, when, qty):
        return json.dumps({"event_id": eid, "event_type": "SALE", "event_time": when, "store_id": "store_101",
                           "product_id": "prod_0001", "quantity": qty, "unit_price": 1.0, "total_amount": float(qty)})

    t0 = dt.datetime(2026, 4, 10, tzinfo=dt.timezone.utc)
    # Made-up deliveries: the first day holds only s1, which a correction moves to the next day.
    base = spark.createDataFrame(
        [("sales", "0", 1, t0, None, sale("s1", "2026-04-09T23:30:00Z", 1)),
         ("sales", "0", 2, t0, None, sale("s2", "2026-04-10T10:00:00Z", 2))], ENVELOPE_SCHEMA)
    change = spark.createDataFrame(
        [("sales", "1", 3, t0 + dt.timedelta(hours=2), None, sale("s1", "2026-04-10T00:30:00Z", 2))], ENVELOPE_SCHEMA)
    no_files = spark.createDataFrame([], LANDED_FILE_SCHEMA)
    root = tempfile.mkdtemp(prefix="merge-")
    table = f"{root}/silver"
    write_table(S.build_silver(R.bronze_records(base, no_files, distinct=False), S.SALES), table, "event_date")
    typed = S.typed_events(R.bronze_records(change, no_files, distinct=False), S.SALES)
    for attempt in range(2):
        touched = merge_silver(spark, table, typed, S.SALES, f"{root}/staging-{attempt}")
        # The first merge moves s1 off 2026-04-09; applying it again touches only its new day.
        assert touched == ([dt.date(2026, 4, 9), dt.date(2026, 4, 10)] if attempt == 0 else [dt.date(2026, 4, 10)])
        got = {r.event_id: (r.event_date, r.quantity) for r in read_table(spark, table, schema=S.stored_schema(S.SALES)).collect()}
        assert got == {"s1": (dt.date(2026, 4, 10), 2), "s2": (dt.date(2026, 4, 10), 2)}
    assert not os.path.exists(f"{table}/event_date=2026-04-09")


def test_merge_moves_records_once(spark, monkeypatch):
    """Made-up sales: versions of one event on three dates in a batch, and dates that several tasks write."""
    import datetime as dt
    import json
    import pathlib
    import tempfile

    from storepulse.operators import records as R
    from storepulse.operators import silver as S
    from storepulse.plans import merge
    from storepulse.sources.inputs import ENVELOPE_SCHEMA, LANDED_FILE_SCHEMA
    from storepulse.sources.tables import read_table, write_table

    monkeypatch.setattr(merge, "ROWS_PER_TASK", 50, raising=False)
    start = dt.datetime(2026, 4, 10, tzinfo=dt.timezone.utc)
    root = tempfile.mkdtemp(prefix="merge-")
    write_table(spark.createDataFrame([], S.stored_schema(S.SALES)), f"{root}/silver")
    made = []
    for n in range(900):
        when = None if n % 50 == 0 else (start + dt.timedelta(days=n // 300, minutes=n % 7)).isoformat()
        body = {"event_id": f"e{n % 400}", "event_type": "SALE", "event_time": when, "quantity": n, "note": f"{hash((n, 'text'))}" * 20}
        made.append(("sales", "0", n, start + dt.timedelta(seconds=n), None, json.dumps(body)))
    files = spark.createDataFrame([], LANDED_FILE_SCHEMA)
    for number, batch_ in enumerate((made[:500], made[400:])):
        records = R.bronze_records(spark.createDataFrame(batch_, ENVELOPE_SCHEMA), files, distinct=False)
        merge.merge_silver(spark, f"{root}/silver", S.typed_events(records, S.SALES), S.SALES, f"{root}/staging/{number}")
    columns = S.silver_columns(S.SALES)
    same(read_table(spark, f"{root}/silver", schema=S.stored_schema(S.SALES)), S.silver_from_sources(spark.createDataFrame(made, ENVELOPE_SCHEMA), files, S.SALES), columns)
    staged = [path for path in pathlib.Path(root, "staging").rglob("*.parquet")]
    assert staged and not any("_raw" in spark.read.parquet(str(path)).columns for path in staged)


def test_merged_rows_are_sorted_once_in_small_tasks(spark, monkeypatch):
    """Made-up versions of events on three dates: no task gets all of a large date, and dates come in order."""
    from storepulse.operators import silver as S
    from storepulse.plans import merge

    monkeypatch.setattr(merge, "ROWS_PER_TASK", 100)
    made = spark.range(3000).selectExpr(
        "concat('e', id) AS event_id", "TIMESTAMP'2026-04-10 00:00:00Z' + make_interval(0, 0, 0, int(id % 3)) AS event_timestamp",
        "to_json(named_struct('event_id', concat('e', id), 'event_time', date_format(event_timestamp, \"yyyy-MM-dd'T'HH:mm:ss'Z'\"))) AS raw",
        "event_timestamp AS arrival", "concat('sales:0:', id) AS record_ref", "to_date(event_timestamp) AS event_date", "true AS _parsed",
    )
    empty = spark.createDataFrame([], S.stored_schema(S.SALES))
    leaving, found = merge.merge_dates(empty, made, f"{tempfile.mkdtemp(prefix='merge-')}/dates")
    got = merge.merged(empty, made, leaving, found, S.SALES).select("event_date", "_raw", F.spark_partition_id().alias("task")).toPandas()
    assert len(got) == 3000 and got.groupby("task").size().max() <= 800
    assert all(dates.is_monotonic_increasing for _, dates in got.groupby("task").event_date)


def test_stored_gold_has_no_raw_texts(spark, small_dir):
    lake = Lake(spark, small_dir)
    batch.build_all(lake, lake.records(distinct=False))
    stored = spark.read.parquet(lake.path("gold", "inventory_risk"))
    assert stored.count() == jobs.inventory_risk(spark, small_dir).count()
    assert not {"_raw", "_source_file"} & set(stored.columns)


def test_sales_summary_moves_sales_once(spark):
    """Totals and distinct customers are counted after one shuffle; null keys are a group of their own."""
    from storepulse.operators import gold as G
    from storepulse.operators import silver as S

    made = spark.range(60).selectExpr(
        "DATE'2026-04-10' AS event_date", "IF(id % 3 = 0, null, concat('store_', id % 3)) AS store_id", "'p' AS product_id",
        "concat('customer_', id % 4) AS customer_id", "1 AS quantity", "0.5D AS total_amount",
    )
    sales = spark.createDataFrame([], S.stored_schema(S.SALES)).unionByName(made, allowMissingColumns=True)
    summary = G.sales_summary(sales)
    assert summary._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    got = {r.store_id: (r.sales_event_count, r.total_units_sold, r.total_sales_amount, r.unique_customers) for r in summary.collect()}
    assert got == {store: (20, 20, 10.0, 4) for store in (None, "store_1", "store_2")}


def test_landed_deliveries_are_stored_compactly(spark, small_dir, tmp_path):
    from storepulse.streaming.bronze import stream_landing

    stream_landing(spark, small_dir, str(tmp_path / "landed"), str(tmp_path / "progress"))
    names = [path.name for path in (tmp_path / "landed").rglob("*.parquet")]
    assert names and all(name.endswith(".zstd.parquet") for name in names)
