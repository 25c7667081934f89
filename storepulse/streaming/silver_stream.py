"""Continuous Silver with bounded deduplication, and daily Gold windows.

Silver on a stream keeps the first on-time arrival of each event id.  A
record is on time when its event time is no more than ``delay`` behind the
greatest event time of records enqueued before it.  Each micro-batch is
handled with batch operators inside ``foreachBatch``:

* the greatest earlier event time comes from the previous batches' state
  and, inside the batch, from a bucketed prefix maximum;
* the first on-time arrival per id is an aggregation;
* ids emitted before are remembered in a small state table that keeps only
  ids whose event time can still collide with an on-time record (within
  twice the delay of the greatest event time), so state stays bounded.

Output and state of batch ``n`` are written to folders named for ``n`` with
overwrite, so a batch that is replayed after a failure rewrites the same
files: restarts neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions import payload as P
from storepulse.functions.money import exact
from storepulse.operators import records as R
from storepulse.operators import silver as S
from storepulse.operators.windows import micros, prior_max
from storepulse.streaming.bronze import envelope_stream

def output_columns(kind: S.Kind) -> list[str]:
    """Columns a Silver stream of ``kind`` appends."""
    return ["event_id", "event_timestamp", "event_date"] + kind.columns


def output_schema(kind: S.Kind) -> T.StructType:
    """Schema of a Silver stream's output folder, partition columns included."""
    stored = {f.name: f for f in S.stored_schema(kind).fields}
    fields = [stored[c] for c in output_columns(kind) if c != "event_date"]
    return T.StructType(fields + [T.StructField("batch", T.IntegerType()), T.StructField("event_date", T.DateType())])


STREAM_SILVER_COLUMNS = [
    "event_id",
    "event_timestamp",
    "event_date",
    "store_id",
    "product_id",
    "product_name",
    "category",
    "customer_id",
    "quantity",
    "total_amount",
]


def _typed_arrivals(batch: DataFrame, kind: S.Kind) -> DataFrame:
    """Parseable records of the batch that carry an event time.

    Records without an id still move the greatest event time seen; only
    records with an id can be emitted (``_has_id``).
    """
    envelopes = batch.filter(F.col("stream") == kind.stream)
    records = R.message_records(envelopes, distinct=False)
    has_id = P.event_id_of(F.col("payload")).isNotNull()
    typed = S.typed_events(records.withColumn("_has_id", has_id), kind, keep=["partition_id", "sequence_number", "_has_id"])
    return typed.filter(F.col("_parsed") & F.col("event_timestamp").isNotNull()).drop("_parsed")


def _latest_version(spark: SparkSession, root: str, before: int):
    try:
        versions = spark.read.parquet(root).select("batch").distinct().filter(F.col("batch") < before)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    return versions.agg(F.max("batch")).first()[0]


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, kind: S.Kind, out_root: str,
                  state_root: str, delay_us: int) -> None:
    """Emit the first on-time arrival of each new id in one micro-batch."""
    ledger_root, progress_root = f"{state_root}/ledger", f"{state_root}/progress"
    prev = _latest_version(spark, progress_root, batch_id)
    if prev is None:
        seen_max, ledger = None, None
    else:
        seen_max = spark.read.parquet(progress_root).filter(F.col("batch") == prev).first()["max_ts_us"]
        ledger = spark.read.parquet(ledger_root).filter(F.col("batch") == prev).select("event_id", "ts_us")
    typed = _typed_arrivals(batch, kind).withColumn("enqueued_time", F.col("arrival")).withColumn(
        "_ts_us", micros(F.col("event_timestamp"))
    ).withColumn("_enq_us", micros(F.col("enqueued_time"))).withColumn("_stream", F.lit(kind.stream))
    # Only what is emitted moves between tasks, not the texts it was read from.
    position = ["enqueued_time", "partition_id", "sequence_number"]
    wanted = typed.select(*position, *output_columns(kind), "_has_id", "_stream", "_enq_us", "_ts_us")
    ranked = prior_max(wanted, ["_stream"], "_enq_us", "_ts_us", out="_prior_us")
    prior = F.greatest(F.col("_prior_us"), F.lit(seen_max).cast("bigint"))
    on_time = ranked.filter(F.col("_has_id") & (prior.isNull() | (F.col("_ts_us") >= prior - F.lit(delay_us))))
    first = on_time.groupBy("event_id").agg(
        F.min(F.struct(*position, *output_columns(kind)[1:])).alias("f")
    ).select("event_id", "f.*")
    if ledger is not None:
        first = first.join(ledger, "event_id", "left_anti")
    emitted_path = f"{out_root}/batch={batch_id}"
    first.select(*output_columns(kind)).write.mode("overwrite").partitionBy("event_date").parquet(emitted_path)
    # A batch can emit nothing, which leaves no file to read a schema from.
    emitted = spark.read.schema(output_schema(kind)).parquet(emitted_path).select("event_id", micros(F.col("event_timestamp")).alias("ts_us"))
    batch_max = typed.agg(F.max("_ts_us")).first()[0]
    new_max = max([v for v in (seen_max, batch_max) if v is not None], default=None)
    state = emitted if ledger is None else ledger.unionByName(emitted)
    if new_max is not None:
        state = state.filter(F.col("ts_us") >= F.lit(new_max - 2 * delay_us))
    state.write.mode("overwrite").parquet(f"{ledger_root}/batch={batch_id}")
    spark.createDataFrame([(new_max,)], "max_ts_us bigint").write.mode("overwrite").parquet(
        f"{progress_root}/batch={batch_id}"
    )


def run(spark: SparkSession, data_dir: str, kind_name: str, out_root: str, state_root: str, checkpoint: str,
        delay_seconds: int = 3600) -> None:
    """Run the Silver stream of one kind until the available input is done."""
    kind = S.KINDS[kind_name]
    delay_us = int(delay_seconds * 1_000_000)
    # Files that wait together are one batch, put in enqueue order whatever order they are listed in.
    source = envelope_stream(spark, data_dir, files_per_trigger=None).filter(F.col("stream") == kind.stream)
    query = (
        source.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(spark, df, batch_id, kind, out_root, state_root, delay_us)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_output(spark: SparkSession, out_root: str, kind_name: str = "sales") -> DataFrame:
    return spark.read.schema(output_schema(S.KINDS[kind_name])).parquet(out_root)


GOLD_STREAM_SCHEMA = (
    "store_id string, product_id string, product_name string, category string, sales_event_count bigint, "
    "total_units_sold bigint, total_sales_amount double, unique_customers bigint, _gold_processed_ts timestamp, event_date date"
)


def run_daily_gold(spark: SparkSession, silver_root: str, gold_path: str, checkpoint: str,
                   delay_seconds: int = 3600) -> None:
    """Daily sales summary over the emitted Silver rows, one emission per day.

    A day is emitted once the watermark (greatest event time minus delay)
    passes its end; exact distinct customers are the size of a per-group
    set, which streaming aggregation supports.
    """
    rows = spark.readStream.schema(output_schema(S.SALES)).parquet(silver_root)
    daily = (
        rows.withWatermark("event_timestamp", f"{int(delay_seconds)} seconds")
        .groupBy(
            F.window("event_timestamp", "1 day").alias("w"), "store_id", "product_id", "product_name", "category"
        )
        .agg(
            F.count(F.lit(1)).alias("sales_event_count"),
            F.sum("quantity").cast("bigint").alias("total_units_sold"),
            F.sum(exact(F.col("total_amount"))).alias("_amount"),
            F.size(F.collect_set("customer_id")).cast("bigint").alias("unique_customers"),
        )
        .select(
            F.to_date(F.col("w.start")).alias("event_date"),
            "store_id",
            "product_id",
            "product_name",
            "category",
            "sales_event_count",
            "total_units_sold",
            F.round(F.col("_amount"), 2).cast("double").alias("total_sales_amount"),
            "unique_customers",
            F.current_timestamp().alias("_gold_processed_ts"),
        )
    )
    query = (
        daily.writeStream.format("parquet")
        .option("path", gold_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("event_date")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_risk_stream(spark: SparkSession, data_dir: str, out_path: str, checkpoint: str) -> None:
    """Classified inventory snapshots appended as they arrive; no state."""
    from storepulse.operators.gold import inventory_risk, with_gold_stamp

    envelopes = envelope_stream(spark, data_dir).filter(F.col("stream") == "inventory")
    typed = S.typed_events(R.message_records(envelopes, distinct=False), S.INVENTORY)
    rows = with_gold_stamp(inventory_risk(typed.filter(F.col("_parsed")).select(*S.silver_columns(S.INVENTORY))))
    query = (
        rows.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("event_date")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
