"""Streaming jobs: landing, Silver with bounded dedup, daily Gold, alerts.

Streams read the delivery table with a declared schema and run with an
available-now trigger, so a job processes what has arrived and stops; the
same queries run continuously with a processing-time trigger.  Every query
keeps its progress in a checkpoint under the run's lake folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import gold as G
from storepulse.operators.bronze import DEFAULT_STARTED_AT
from storepulse.plans.context import Lake
from storepulse.session import lasting_folder, prepare
from storepulse.sources.tables import read_table, write_table
from storepulse.streaming import bronze as landing
from storepulse.streaming import consumer, returns_stream, silver_stream, top_products
from storepulse.streaming.alerts import stockout_alerts as alerts_of

# When the consumer was started and stopped (None: with the end of the input).
CONSUMER_RUNS = (
    (datetime(2026, 4, 22, tzinfo=timezone.utc), datetime(2026, 5, 6, tzinfo=timezone.utc)),
    (datetime(2026, 5, 8, tzinfo=timezone.utc), datetime(2026, 5, 20, tzinfo=timezone.utc)),
    (datetime(2026, 5, 21, tzinfo=timezone.utc), None),
)


def stream_to_bronze(spark: SparkSession, data_dir: str, started_at=DEFAULT_STARTED_AT) -> DataFrame:
    """Land every delivery that has not landed yet in Bronze by stream and day; write the audit table."""
    lake = Lake(spark, data_dir, lasting_folder(prepare(spark), "landing"))
    bronze_path = lake.path("bronze", "landed")
    landing.stream_landing(
        spark, data_dir, bronze_path, lake.path("checkpoints", "bronze"), started_at,
        audit_path=lake.path("bronze", "ingest_audit"),
    )
    return landing.read_bronze(spark, bronze_path, lake.fmt).select(*landing.BRONZE_COLUMNS)


def consumer_runs(spark: SparkSession, data_dir: str, start: str = "latest", runs=CONSUMER_RUNS) -> DataFrame:
    """Run the consumer for each start and stop that it has not run for; report what every run landed."""
    root = lasting_folder(prepare(spark), "consumer")
    for started_at, stopped_at in runs:
        consumer.consume(spark, data_dir, root, started_at, stopped_at, start)
    return consumer.run_report(consumer.audit(spark, root))


def live_top_products_stream(spark: SparkSession, data_dir: str, k: int = 10, delay_seconds: int = 3600) -> DataFrame:
    """Best-selling products by units, counted from the Silver sales stream in state of a fixed size."""
    lake = Lake(spark, data_dir)
    silver = lake.path("silver", "sales_stream")
    silver_stream.run(spark, data_dir, "sales", silver, lake.path("state", "sales_dedup"),
                      lake.path("checkpoints", "silver_sales"), delay_seconds)
    top_products.run(spark, silver, lake.path("gold", "top_products_stream"))
    return top_products.ranking(spark, lake.path("gold", "top_products_stream"), k)


def stream_silver(spark: SparkSession, data_dir: str, delay_seconds: int = 3600) -> DataFrame:
    """Continuous Silver from the delivery stream, one query per event kind.

    Returns the sales rows; inventory and returns land in their own tables.
    """
    lake = Lake(spark, data_dir)
    for kind in ("sales", "inventory", "returns"):
        silver_stream.run(spark, data_dir, kind, lake.path("silver", f"{kind}_stream"),
                          lake.path("state", f"{kind}_dedup"), lake.path("checkpoints", f"silver_{kind}"), delay_seconds)
    out = lake.path("silver", "sales_stream")
    return silver_stream.read_output(spark, out).select(*silver_stream.STREAM_SILVER_COLUMNS)


def stream_gold(spark: SparkSession, data_dir: str, delay_seconds: int = 3600) -> DataFrame:
    """Daily Gold sales emitted once the watermark closes each day."""
    lake = Lake(spark, data_dir)
    silver_out = lake.path("silver", "sales_stream")
    silver_stream.run(spark, data_dir, "sales", silver_out, lake.path("state", "sales_dedup"),
                      lake.path("checkpoints", "silver_sales"), delay_seconds)
    gold_path = lake.path("gold", "sales_summary_stream")
    silver_stream.run_daily_gold(spark, silver_out, gold_path, lake.path("checkpoints", "gold_sales"), delay_seconds)
    silver_stream.run_risk_stream(spark, data_dir, lake.path("gold", "inventory_risk_stream"),
                                  lake.path("checkpoints", "gold_inventory_risk"))
    return read_table(spark, gold_path, lake.fmt, schema=silver_stream.GOLD_STREAM_SCHEMA).select(*G.SALES_SUMMARY_COLUMNS)


def stream_return_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold return analysis of the returns stream, right after every batch, today included."""
    lake = Lake(spark, data_dir)
    return returns_stream.run(spark, data_dir, lake.path("returns", "stream"))


def stockout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts when a store's product turns low or out of stock; appended to a table."""
    lake = Lake(spark, data_dir)
    alerts = alerts_of(G.inventory_risk(lake.silver("inventory")))
    path = lake.path("gold", "stockout_alerts")
    write_table(alerts, path, None, lake.fmt, mode="append")
    return read_table(spark, path, lake.fmt, schema=alerts.schema)


def stockout_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-out alerts from the inventory stream, keeping each pair's last status.

    The pair state lives in the query checkpoint, so a restart continues
    from the last accepted snapshot of every store and product.
    """
    from storepulse.operators import records as R
    from storepulse.operators import silver as S
    from storepulse.streaming.alerts import alert_stream

    lake = Lake(spark, data_dir)
    envelopes = landing.envelope_stream(spark, data_dir).filter(F.col("stream") == "inventory")
    typed = S.typed_events(R.message_records(envelopes, distinct=False), S.INVENTORY)
    snapshots = G.inventory_risk(typed.filter(F.col("_parsed")))
    path = lake.path("gold", "stockout_alerts_stream")
    query = (
        alert_stream(snapshots).writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", lake.path("checkpoints", "stockout_alerts"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    from storepulse.streaming.alerts import ALERT_SCHEMA

    return read_table(spark, path, lake.fmt, schema=ALERT_SCHEMA)
