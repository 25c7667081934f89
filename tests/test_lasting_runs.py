"""Consumer runs, table versions and running product counts that go on over several runs.

All deliveries are made up for the tests, but for the tables of ``small_dir``.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter

import pytest

from storepulse.operators import gold as G
from storepulse.operators import silver as S
from storepulse.plans import batch, versions
from storepulse.sources import inputs
from storepulse.streaming import consumer, top_products
from storepulse.streaming import jobs as streams
from tests.compare import rows
from tests.test_streams import T0, add_file, delivery


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def landed(spark, root):
    return {r.sequence_number: (round((r.started_at.timestamp() - T0.timestamp()) / 60), r.event_status) for r in consumer.audit(spark, root).collect()}


@pytest.mark.parametrize("start", ["latest", "earliest"])
def test_consumer_runs_land_each_delivery_once(spark, start, monkeypatch):
    folder, root = tempfile.mkdtemp(prefix="consumer-"), tempfile.mkdtemp(prefix="consumer-out-")
    add_file(spark, folder, [delivery("sales", n, 10 * n, f"e{n}", 10 * n) for n in range(12)] + [delivery("sales", 3, 30, "e3", 30)])
    consumer.consume(spark, folder, root, at(20), at(50), start)

    def stop(*args, **options):
        raise RuntimeError("stopped here")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped here"):
        patch.setattr(consumer, "ingest_audit", stop)
        consumer.consume(spark, folder, root, at(70), at(90), start)
    later = spark.newSession()
    later.conf.set("spark.sql.session.timeZone", "UTC")
    add_file(spark, folder, [delivery("sales", 12, 120, "e12", 120)])
    consumer.consume(later, folder, root, at(100), None, start)
    consumer.consume(later, folder, root, at(100), None, start)  # the same run, not another one
    expected = {n: (20, "LIVE") for n in (2, 3, 4)} | {n: (70, "OLD_REPLAY") for n in (5, 6)} | {n: (70, "LIVE") for n in (7, 8)}
    expected |= {9: (100, "OLD_REPLAY")} | {n: (100, "LIVE") for n in (10, 11, 12)}
    if start == "earliest":
        expected |= {n: (20, "OLD_REPLAY") for n in (0, 1)}
    assert landed(spark, root) == expected
    assert spark.read.parquet(f"{root}/bronze").count() == len(expected)
    add_file(spark, folder, [delivery("sales", 13, 130, "e13", 130)])
    consumer.consume(later, folder, root, at(140), None, start)
    assert landed(spark, root) == expected | {13: (140, "OLD_REPLAY")}


def test_consumer_report_covers_the_input(spark, small_dir):
    report = streams.consumer_runs(spark, small_dir, "earliest")
    hub = inputs.hub_messages(spark, small_dir).dropDuplicates(["stream", "partition_id", "sequence_number"])
    assert report.groupBy().sum("deliveries").first()[0] == hub.count()


def test_versions_equal_tables_over_what_had_arrived(spark, small_dir, monkeypatch):
    root = tempfile.mkdtemp(prefix="versions-")
    hub, files = inputs.hub_messages(spark, small_dir), inputs.landed_files(spark, small_dir)
    cutoffs = (*batch.VERSION_CUTOFFS[1:], None)  # twice without one: the second changes nothing
    for number, cutoff in enumerate(cutoffs, 1):
        if number == 2:
            with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
                patch.setitem(versions.GOLD, "return_analysis", ("returns", lambda silver: 1 / 0))
                versions.publish(spark, hub, files, root, cutoff)
            assert versions.latest_version(spark, root) == 1
        assert versions.publish(spark, hub, files, root, cutoff) == number
    later = spark.newSession()
    later.conf.set("spark.sql.session.timeZone", "UTC")
    totals = {}
    for number, cutoff in enumerate(cutoffs, 1):
        before = lambda df, column: df if cutoff is None else df.filter(df[column] < cutoff)
        silver = {k: S.silver_from_sources(before(hub, "enqueued_time"), before(files, "modified_at"), kind) for k, kind in S.KINDS.items()}
        for name in (*S.KINDS, *versions.GOLD):
            expected = silver[name].select(*S.silver_columns(S.KINDS[name])) if name in S.KINDS else versions.GOLD[name][1](silver[versions.GOLD[name][0]].select(*S.silver_columns(S.KINDS[versions.GOLD[name][0]])))
            got = versions.read_version(later, root, name, number)
            assert rows(got.toPandas(), expected.columns) == rows(expected.toPandas(), expected.columns)
        for r in G.sales_summary(silver["sales"]).groupBy("event_date").sum("sales_event_count").collect():
            totals[number, r[0]] = r[1]
    history = versions.revenue_history(later, root).collect()
    assert {(r.version, r.event_date): r.sales_count for r in history if r.sales_count} == totals
    for r in history:
        assert r.count_change == r.sales_count - totals.get((r.version - 1, r.event_date), 0)
        if r.version == len(cutoffs):
            assert (r.count_change, r.revenue_change) == (0, 0.0)
    with pytest.raises(ValueError, match="no version 9"):
        versions.read_version(spark, root, "sales", 9)


def test_summaries_stay_small_and_within_their_bound():
    pick = random.Random(4)
    counts, lost, sold = {}, 0, Counter()
    for _ in range(50):
        part = Counter({f"p{min(pick.randrange(1, 400), pick.randrange(1, 400))}": pick.randrange(1, 9) for _ in range(80)})
        sold += part
        counts, lost = top_products.add_units(counts, lost, part, most=20)
        assert len(counts) <= 20 and lost * 21 <= sum(sold.values())
        assert all(counts.get(p, 0) <= units <= counts.get(p, 0) + lost for p, units in sold.items())


def test_top_products_go_on_over_batches(spark):
    silver, root = tempfile.mkdtemp(prefix="silver-"), tempfile.mkdtemp(prefix="top-")
    sold = Counter()
    for number in range(3):
        made = [(f"e{number}-{n}", None if n % 9 == 0 else f"p{n % 7}", n % 5 - 1) for n in range(200)]
        for _, product, units in made:
            sold[product] += max(units, 0)
        table = spark.createDataFrame(made, "event_id string, product_id string, quantity int").selectExpr("*", "DATE'2026-04-10' AS event_date")
        table.coalesce(2).write.partitionBy("event_date").parquet(f"{silver}/batch={number}")
        top_products.run(spark, silver, root, files_per_trigger=1)
        del sold[None]
        expected = sorted(((-units, product) for product, units in sold.items()))[:4]
        got = top_products.ranking(spark, root, 4).orderBy("position").collect()
        assert [(r.position, -r.units_estimate, r.product_id) for r in got] == [(i, *e) for i, e in enumerate(expected, 1)]
