"""Merging changes into date-partitioned Silver tables and refreshing Gold.

Parquet has no MERGE, so a merge rewrites only the ``event_date``
partitions it touches: the old dates of replaced rows and the dates of the
winners.  Ids and event times alone decide which dates these are, and on which
date each event stays.  Then the records move once: to the tasks of their date,
where the survivor of each id is typed and written.  Dynamic partition overwrite
swaps the new contents in when all of them are written, and replaying a batch
gives the same rows.  A date left without rows is removed, so no stale partition
survives a correction that moved an event to another day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.functions import payload as P
from storepulse.operators import silver as S
from storepulse.operators.gold import ROW_BY_ROW, with_gold_stamp
from storepulse.sources.tables import read_table, write_table

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Day number of rows without a date.
NO_DAY = -(2**31)
DATES_SCHEMA = "day int, leaves string, touched boolean, stays boolean, versions bigint"
# What decides between the versions of an event, in this order, after its id.
VERSION = ["event_id", "event_timestamp", "arrival", "raw", "record_ref", *S.LINEAGE[1:]]
# A date with more records than this is written by several tasks, so that each sorts its records in memory.
ROWS_PER_TASK = 100_000


def date_filter(column: str, dates: list) -> F.Column:
    """Rows whose ``column`` is one of ``dates``; None in the list means null."""
    known = [d for d in dates if d is not None]
    cond = F.col(column).isin(known) if known else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col(column).isNull()
    return cond


def partition_dir(table_path: str, column: str, value) -> str:
    text = NULL_PARTITION if value is None else (value.isoformat() if isinstance(value, dt.date) else str(value))
    return f"{table_path.rstrip('/')}/{column}={text}"


def remove_dir(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def remove_emptied(spark: SparkSession, table_path: str, touched: list, present: set) -> None:
    """Remove the partitions of ``touched`` dates that have no rows any more."""
    for value in touched:
        if value not in present:
            remove_dir(spark, partition_dir(table_path, "event_date", value))


def day_number(event_date: F.Column) -> F.Column:
    """Dates as numbers, so that rows without a date can be grouped and compared like others."""
    return F.coalesce(F.unix_date(event_date), F.lit(NO_DAY))


def dates_of_versions(target: DataFrame, changes: DataFrame) -> DataFrame:
    """What a merge does to each date: one row per ``day``, and one per id that leaves it (``leaves``).

    ``touched`` tells whether rows of the date are inserted or replaced, ``stays``
    whether any remain, and ``versions`` how many records compete there.
    """
    old = target.select("event_id", "event_timestamp", "event_date", F.lit(True).alias("_parsed"), F.lit(True).alias("stored"))
    new = changes.select("event_id", "event_timestamp", "event_date", "_parsed", F.lit(False).alias("stored"))
    same_id = Window.partitionBy("event_id")
    # The survivor has the latest event time, so its date is known without the records.
    ranked = old.unionByName(new).select(
        "event_id", "_parsed", "stored", day_number(F.col("event_date")).alias("day"),
        day_number(F.to_date(F.max("event_timestamp").over(same_id))).alias("last_day"),
        F.max(~F.col("stored")).over(same_id).alias("changed"),
    ).filter("_parsed")
    stays = F.col("day") == F.col("last_day")
    return ranked.groupBy("day", F.when(~stays, F.col("event_id")).alias("leaves")).agg(
        F.max(F.col("changed") & (F.col("stored") | stays)).alias("touched"), F.max(stays).alias("stays"), F.count("*").alias("versions"),
    )


def date_of(day: F.Column) -> F.Column:
    """The date that :func:`day_number` gave a number."""
    return F.when(day != NO_DAY, F.date_from_unix_date(day))


def survivors_by_date(versions: DataFrame, leaving: DataFrame, kind: S.Kind, tasks_per_date: int, tasks: int) -> DataFrame:
    """Stored Silver rows of the latest version of each id, gathered by date.

    ``leaving`` has the ids that have a later version on another ``day``.  The rows
    of a task come in the order of their dates, as a partitioned write needs them,
    so they are sorted once.
    """
    rows = versions.select(*VERSION, "_parsed", F.col("event_date").alias("date"), F.lit(False).alias("left"))
    gone = leaving.select(F.col("leaves").alias("event_id"), date_of(F.col("day")).alias("date"), F.lit(True).alias("left"))
    share = F.pmod(F.hash("event_id"), F.lit(tasks_per_date)).alias("share")
    latest = (
        rows.unionByName(gone, allowMissingColumns=True)
        .select("*", share)
        .repartition(tasks, "date", "share")
        .groupBy("date", "share", "event_id")
        .agg(F.max(F.struct(*VERSION[1:])).alias("last"), F.max("left").alias("left"), F.max("_parsed").alias("_parsed"))
        .filter(F.col("_parsed") & ~F.col("left"))
        .select("date", "last.*")
    )
    typed = S.typed_events(latest.withColumn("payload", P.parse_payload(F.col("raw"))), kind, keep=[*S.LINEAGE[1:], "date"])
    return S.to_stored(typed.withColumns({"_source_file": F.col("record_ref"), "event_date": F.col("date")}), kind)


def merge_dates(target: DataFrame, changes: DataFrame, path: str, fmt: str = "parquet") -> tuple[DataFrame, list]:
    """:func:`dates_of_versions`, kept at ``path``, and its totals by ``date``."""
    write_table(dates_of_versions(target, changes), path, None, fmt)
    dates = read_table(target.sparkSession, path, fmt, schema=DATES_SCHEMA)
    found = dates.groupBy(date_of(F.col("day")).alias("date")).agg(
        F.max("touched").alias("touched"), F.max("stays").alias("stays"), F.sum("versions").alias("versions")
    ).collect()
    return dates.filter("leaves IS NOT NULL"), found


def merged(target: DataFrame, changes: DataFrame, leaving: DataFrame, found: list, kind: S.Kind, run_ts=None) -> DataFrame:
    """Stored Silver rows of ``target`` after typed ``changes``, gathered by date."""
    columns = [*VERSION, "event_date", "_parsed"]
    stored = S.from_stored(target).withColumn("_parsed", F.lit(True)).select(*columns)
    versions = stored.unionByName(S.with_lineage(changes, run_ts).select(*columns))
    counts = [r.versions for r in found]
    # Twice as many tasks as their rows fill, as some get several dates.
    return survivors_by_date(versions, leaving, kind, 1 + max(counts, default=0) // ROWS_PER_TASK, 1 + 2 * sum(counts) // ROWS_PER_TASK)


def merge_silver(
    spark: SparkSession,
    table_path: str,
    changes: DataFrame,
    kind: S.Kind,
    staging_root: str,
    run_ts=None,
    fmt: str = "parquet",
    may_remove: bool = True,
) -> list:
    """Upsert typed change records into a stored Silver table.

    ``changes`` are records typed by :func:`silver.typed_events`.  Known ids
    keep whichever version the Silver survivor order prefers; new ids are
    inserted.  Returns the touched dates (old and new).

    The touched dates are written below ``staging_root`` before the table is
    changed.  A merge that was stopped is repeated with the same folder: the
    dates that rows had before the first attempt are then still known, so
    that tables built from Silver can be refreshed for them.
    """
    target = read_table(spark, table_path, fmt, schema=S.stored_schema(kind))
    leaving, found = merge_dates(target, changes, f"{staging_root}/dates", fmt)
    journal = f"{staging_root}/touched"
    write_table(spark.createDataFrame([(r.date,) for r in found if r.touched], "event_date date"), journal, None, fmt, mode="append")
    journaled = {r[0] for r in read_table(spark, journal, fmt, schema="event_date date").distinct().collect()}
    touched = sorted(journaled, key=lambda d: (d is None, d))
    if not touched:
        return []
    rows = merged(target.filter(date_filter("event_date", touched)), changes, leaving, found, kind, run_ts)
    write_table(rows, table_path, "event_date", fmt, gather=False, partitionOverwriteMode="dynamic")
    if may_remove:
        remove_emptied(spark, table_path, touched, {r.date for r in found if r.stays})
    return touched


def refresh_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    touched: list,
    build,
    run_ts=None,
    fmt: str = "parquet",
    may_remove: bool = True,
    silver_schema=None,
) -> None:
    """Recompute a Gold table for the touched dates only.

    Reading Silver with a date filter prunes it to the touched partitions.
    """
    if not touched:
        return
    silver = read_table(spark, silver_path, fmt, schema=silver_schema).filter(date_filter("event_date", touched))
    write_table(with_gold_stamp(build(silver), run_ts), gold_path, "event_date", fmt, gather=build not in ROW_BY_ROW,
                partitionOverwriteMode="dynamic")
    if may_remove:
        # Every Silver row counts in Gold, so both have the same dates.
        remove_emptied(spark, gold_path, touched, {r[0] for r in silver.select("event_date").distinct().collect()})
