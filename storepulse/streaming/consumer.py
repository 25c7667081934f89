"""Consumer runs over one lasting Bronze.

Each run lands what was enqueued since the run before it stopped, so nothing is
lost between runs.  Only the first has a choice: from its own start (``latest``)
or from the beginning (``earliest``).

``runs`` holds the bounds of every run, written before it lands anything, and
``finished`` the place where the next one goes on, written when all is landed.
A run that was stopped is finished by the next one first, with its own bounds.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import records as R
from storepulse.operators.bronze import ingest_audit
from storepulse.sources.tables import read_table, write_table
from storepulse.streaming.bronze import BRONZE_PARTITIONS, envelope_stream, with_bronze_columns

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
# Times are microseconds since 1970, as they are used in filters again.
RUNS = "started_us bigint, stopped_us bigint, from_us bigint, run int"
FINISHED = "next_us bigint, run int"
AUDIT = (
    "stream string, partition_id string, sequence_number bigint, enqueued_time timestamp, started_at timestamp, "
    "event_status string, landing_folder string, deliveries bigint, run int"
)


def _table(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """A table below ``root`` with one partition for each run; it is made if missing."""
    write_table(spark.createDataFrame([], schema), f"{root}/{name}", "run", mode="append")
    return read_table(spark, f"{root}/{name}", schema=schema)


def audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit rows of all runs: one for each delivery landed."""
    return _table(spark, root, "audit", AUDIT).dropDuplicates(["run", *R.POSITION])


def _micros(when: datetime | None) -> int | None:
    return None if when is None else (when - EPOCH) // timedelta(microseconds=1)


def _land(spark: SparkSession, source: DataFrame, root: str, run) -> None:
    """Land the deliveries of one run, write its audit, and note where the next run goes on."""
    enqueued = F.unix_micros("enqueued_time")
    # Compared as times, so that the filters reach the scan.
    if run.from_us is not None:
        source = source.filter(F.col("enqueued_time") >= F.timestamp_micros(F.lit(run.from_us)))
    if run.stopped_us is not None:
        source = source.filter(F.col("enqueued_time") < F.timestamp_micros(F.lit(run.stopped_us)))

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = with_bronze_columns(R.distinct_deliveries(batch), F.timestamp_micros(F.lit(run.started_us)))
        # A batch that is repeated after a stop replaces its own files.
        write_table(rows, f"{root}/bronze/run={run.run}/batch={batch_id}", BRONZE_PARTITIONS, partitionOverwriteMode="static")
        found = ingest_audit(batch, F.timestamp_micros(F.lit(run.started_us)))
        write_table(found, f"{root}/audit/run={run.run}/batch={batch_id}", None)

    source.writeStream.foreachBatch(land).option("checkpointLocation", f"{root}/checkpoints/run={run.run}").trigger(
        availableNow=True
    ).start().awaitTermination()
    last = audit(spark, root).filter(F.col("run") == run.run).agg(F.max(enqueued)).first()[0]
    known = [t for t in (run.from_us, run.stopped_us, None if last is None else last + 1) if t is not None]
    done = spark.createDataFrame([(max(known, default=None),)], "next_us bigint")
    write_table(done, f"{root}/finished/run={run.run}", None)


def consume(spark: SparkSession, data_dir: str, root: str, started_at: datetime, stopped_at: datetime | None = None,
            start: str = "latest") -> None:
    """Land in the Bronze at ``root`` what no earlier run has landed and was enqueued before ``stopped_at``.

    Both times need a time zone.  Without ``stopped_at``, the run ends with the
    input.  A run that starts at the same time as an earlier one is that one, and
    is not repeated.  All that waits is one batch, in which copies of a delivery
    are found; copies have one enqueue time, so they never fall into two runs.
    """
    if start not in ("latest", "earliest"):
        raise ValueError(f"start must be latest or earliest, not {start!r}")
    source = envelope_stream(spark, data_dir, files_per_trigger=None)
    runs = _table(spark, root, "runs", RUNS)
    for run in runs.join(_table(spark, root, "finished", FINISHED), "run", "left_anti").collect():
        _land(spark, source, root, run)
    begun = _micros(started_at)
    if runs.filter(F.col("started_us") == begun).count():
        return
    last = _table(spark, root, "finished", FINISHED).orderBy(F.desc("run")).first()
    number = last.run + 1 if last else 1
    went_to = last.next_us if last else begun if start == "latest" else None
    bounds = spark.createDataFrame([(begun, _micros(stopped_at), went_to)], "started_us bigint, stopped_us bigint, from_us bigint")
    write_table(bounds, f"{root}/runs/run={number}", None)
    _land(spark, source, root, _table(spark, root, "runs", RUNS).filter(F.col("run") == number).first())


def run_report(audited: DataFrame) -> DataFrame:
    """What each run landed, per stream and replay status."""
    return audited.groupBy("started_at", "stream", "event_status").agg(
        F.count("*").alias("deliveries"), F.min("enqueued_time").alias("first_enqueued"), F.max("enqueued_time").alias("last_enqueued")
    )
