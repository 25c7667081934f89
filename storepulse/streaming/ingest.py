"""Incremental runs over a lake that stays in one place.

A run takes the part files of both raw inputs that no earlier run has taken,
keeps their records in Bronze, merges them into the three Silver tables and
refreshes the Gold dates that the merges touched.  Which files are done is
remembered by the stream's checkpoint beside the tables, so that it does not
matter when a record was sent or how late its file came.

A run that was stopped is taken up by the next one, in any session.  Its batch
has the same number and the same files, its Bronze folder is replaced, merging a
record again changes nothing, and the dates that the first attempt touched are
remembered (see :func:`storepulse.plans.merge.merge_silver`).
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions import payload as P
from storepulse.operators import gold as G
from storepulse.operators import records as R
from storepulse.operators import silver as S
from storepulse.plans.merge import merge_silver, refresh_gold
from storepulse.sources.inputs import LANDED_FILE_SCHEMA, table_path
from storepulse.sources.tables import read_table, write_table
from storepulse.streaming.bronze import envelope_stream

GOLD = {
    "sales": ("sales_summary", G.sales_summary),
    "inventory": ("inventory_risk", G.inventory_risk),
    "returns": ("return_analysis", G.return_analysis),
}
BRONZE_SCHEMA = "record_ref string, raw string, arrival timestamp, batch bigint, stream string, landing_date date"
BRONZE_PARTITIONS = ["batch", "stream", "landing_date"]


def bronze(spark: SparkSession, root: str, wanted: Column | None = None) -> DataFrame:
    """The records that runs have taken, each once; all, or those in the ``wanted`` folders."""
    records = read_table(spark, f"{root}/bronze", schema=BRONZE_SCHEMA)
    return (records if wanted is None else records.filter(wanted)).dropDuplicates(["stream", "record_ref"])


def silver(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return read_table(spark, f"{root}/silver/{kind}", schema=S.stored_schema(S.KINDS[kind]))


def gold(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The Gold table built from the Silver table of ``kind``."""
    name, build = GOLD[kind]
    empty = spark.createDataFrame([], S.stored_schema(S.KINDS[kind]))
    return read_table(spark, f"{root}/gold/{name}", schema=G.with_gold_stamp(build(empty)).schema)


def make_tables(spark: SparkSession, root: str) -> None:
    """Create the folders of missing tables; nothing is added to those that exist."""
    for kind, (name, build) in GOLD.items():
        empty = spark.createDataFrame([], S.stored_schema(S.KINDS[kind]))
        write_table(empty, f"{root}/silver/{kind}", "event_date", mode="append")
        write_table(G.with_gold_stamp(build(empty)), f"{root}/gold/{name}", "event_date", mode="append")
    write_table(spark.createDataFrame([], BRONZE_SCHEMA), f"{root}/bronze", BRONZE_PARTITIONS, mode="append")


def waiting_records(spark: SparkSession, data_dir: str, files_per_trigger: int | None) -> DataFrame:
    """Records of both inputs as a stream of their part files."""
    columns = ["record_ref", "raw", "arrival", "stream", "landing_date"]
    messages = R.message_records(envelope_stream(spark, data_dir, files_per_trigger), distinct=False).select(*columns)
    reader = spark.readStream.schema(LANDED_FILE_SCHEMA)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = R.file_records(reader.parquet(re.sub("t$", "[t]", table_path(data_dir, "landed_files")))).select(*columns)
    return messages.unionByName(files).filter(F.col("stream").isin(list(GOLD)))


def apply_batch(spark: SparkSession, records: DataFrame, batch_id: int, root: str) -> None:
    """Keep one batch of records in Bronze and bring Silver and Gold up to date with it."""
    write_table(records, f"{root}/bronze/batch={batch_id}", BRONZE_PARTITIONS[1:])
    kept = read_table(spark, f"{root}/bronze", schema=BRONZE_SCHEMA).filter(F.col("batch") == batch_id)
    merge_records(spark, kept, root, f"batch={batch_id}")


def merge_records(spark: SparkSession, records: DataFrame, root: str, name_of_step: str) -> None:
    """Merge Bronze records into the Silver tables and refresh the Gold dates that this touches.

    A step that was stopped is repeated under the same name: its notes on what it
    had touched are kept there.
    """
    for kind, (name, build) in GOLD.items():
        new = records.filter(F.col("stream") == kind).withColumn("payload", P.parse_payload(F.col("raw")))
        touched = merge_silver(spark, f"{root}/silver/{kind}", S.typed_events(new, S.KINDS[kind]), S.KINDS[kind], f"{root}/staging/{name_of_step}/{kind}")
        refresh_gold(spark, f"{root}/silver/{kind}", f"{root}/gold/{name}", touched, build,
                     silver_schema=S.stored_schema(S.KINDS[kind]))


def run(spark: SparkSession, data_dir: str, root: str, files_per_trigger: int | None = None) -> None:
    """Take all part files of ``data_dir`` that no run over the lake at ``root`` has taken.

    They are one batch unless ``files_per_trigger`` is set, because each merge
    rewrites the dates it touches: many batches would rewrite the same dates again.
    Part files must not be changed once they are there.  A run that finds
    nothing new changes nothing.
    """
    make_tables(spark, root)
    query = (
        waiting_records(spark, data_dir, files_per_trigger)
        .writeStream.foreachBatch(lambda records, batch_id: apply_batch(spark, records, batch_id, root))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def replay(spark: SparkSession, root: str, start: date, end: date) -> DataFrame:
    """Merge the records landed from ``start`` to ``end`` again; return how many there are per stream and day.

    Only the Bronze folders of these days are read.
    """
    in_range = bronze(spark, root, F.col("landing_date").between(F.lit(start), F.lit(end)))
    merge_records(spark, in_range, root, f"replay={start}_{end}")
    return in_range.groupBy("stream", "landing_date").agg(F.count("*").alias("records_replayed"))


def progress(spark: SparkSession, root: str) -> DataFrame:
    """``stream``, ``records_processed`` over all runs, and ``silver_rows``."""
    taken = bronze(spark, root).groupBy("stream").agg(F.count("*").alias("taken"))
    kinds = None
    for kind in GOLD:
        rows = silver(spark, root, kind).agg(F.count("*").alias("silver_rows")).select(F.lit(kind).alias("stream"), "silver_rows")
        kinds = rows if kinds is None else kinds.union(rows)
    return kinds.join(taken, "stream", "left").select(
        "stream", F.coalesce("taken", F.lit(0)).alias("records_processed"), "silver_rows"
    )
