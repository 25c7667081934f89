"""Versions of the Silver and Gold tables that stay readable for later sessions.

The tables of version ``n`` lie in the partition ``version=n`` of six folders
below one root.  A version is in force once its row is in ``published``, which
is written after all six tables: readers go by that row, so they see either all
tables of a version or none.  A run that stops midway leaves no row; the next
run writes the same version again.

A version's Silver is the Silver of the version before it, merged with the
records that have arrived since.  Dates that these do not touch are copied as they are.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.money import EXACT, exact
from storepulse.operators import gold as G
from storepulse.operators import records as R
from storepulse.operators import silver as S
from storepulse.plans.merge import date_filter, merge_dates, merged
from storepulse.sources.tables import read_table, write_table

GOLD = {
    "sales_summary": ("sales", G.sales_summary),
    "inventory_risk": ("inventory", G.inventory_risk),
    "return_analysis": ("returns", G.return_analysis),
}
PUBLISHED = "cutoff timestamp, version int"


def published(spark: SparkSession, root: str) -> DataFrame:
    """One row per version in force, with the time that its records arrived before (null: all there were)."""
    # Adding nothing makes the folder where no version was published yet.
    write_table(spark.createDataFrame([], PUBLISHED), f"{root}/published", "version", mode="append")
    return read_table(spark, f"{root}/published", schema=PUBLISHED)


def latest_version(spark: SparkSession, root: str) -> int:
    return published(spark, root).agg(F.max("version")).first()[0] or 0


def table_schema(spark: SparkSession, name: str):
    if name in S.KINDS:
        return S.stored_schema(S.KINDS[name])
    kind, build = GOLD[name]
    return G.with_gold_stamp(build(spark.createDataFrame([], S.stored_schema(S.KINDS[kind])))).schema


def read_version(spark: SparkSession, root: str, name: str, version: int | None = None) -> DataFrame:
    """A Silver table (``sales``, ``inventory``, ``returns``) or Gold table as one version has it.

    Without ``version``, that is the latest one in force.
    """
    last = latest_version(spark, root)
    wanted = last if version is None else version
    if not 1 <= wanted <= last:
        raise ValueError(f"no version {wanted} of {name} is published; the latest is {last}")
    return _read(spark, root, name, wanted)


def _read(spark: SparkSession, root: str, name: str, version: int) -> DataFrame:
    return read_table(spark, f"{root}/{name}/version={version}", schema=table_schema(spark, name))


def publish(spark: SparkSession, hub: DataFrame, files: DataFrame, root: str, cutoff: datetime | None = None) -> int:
    """Publish the next version, over the records that arrived before ``cutoff``; return its number.

    Cutoffs must not go back in time.  After a version without one, all records
    are merged again, as it is not known how far that version had come.
    """
    last = latest_version(spark, root)
    version = last + 1
    since = None
    if last:
        since = published(spark, root).filter(F.col("version") == last).select(F.date_format("cutoff", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")).first()[0]
    for column in ("enqueued_time", "modified_at"):
        arrived = F.lit(True)
        if since is not None:
            arrived &= F.col(column) >= F.lit(since).cast("timestamp")
        if cutoff is not None:
            arrived &= F.col(column) < F.lit(cutoff).cast("timestamp")
        if column == "enqueued_time":
            hub = hub.filter(arrived)
        else:
            files = files.filter(arrived)

    def write(name: str, rows: DataFrame, touched: list, gather: bool = True) -> None:
        """Write the new ``rows`` of touched dates, and copy the other dates as the version before has them."""
        path = f"{root}/{name}/version={version}"
        # Static: dates left by an attempt that was stopped must not stay.
        write_table(rows, path, "event_date", gather=gather, partitionOverwriteMode="static")
        if last:
            same = _read(spark, root, name, last).filter(~F.coalesce(date_filter("event_date", touched), F.lit(False)))
            write_table(same, path, "event_date", mode="append", gather=False)

    touched = {}
    for kind in S.KINDS.values():
        changes = S.typed_events(R.bronze_records(hub, files, streams=[kind.stream], distinct=False), kind)
        before = _read(spark, root, kind.name, last) if last else spark.createDataFrame([], S.stored_schema(kind))
        leaving, found = merge_dates(before, changes, f"{root}/staging/version={version}/{kind.name}")
        dates = touched[kind.name] = [r.date for r in found if r.touched]
        write(kind.name, merged(before.filter(date_filter("event_date", dates)), changes, leaving, found, kind), dates, gather=False)
    for name, (kind, build) in GOLD.items():
        silver = _read(spark, root, kind, version).filter(date_filter("event_date", touched[kind]))
        write(name, G.with_gold_stamp(build(silver)), touched[kind], gather=build not in G.ROW_BY_ROW)
    mark = spark.range(1).select(F.lit(cutoff).cast("timestamp").alias("cutoff"))
    write_table(mark, f"{root}/published/version={version}", None)
    return version


def revenue_history(spark: SparkSession, root: str) -> DataFrame:
    """Sales and revenue of each day in every version, and the change from the version before.

    A day that a version no longer has is listed there with 0, so that a day's
    changes add up to its latest values.
    """
    schema = table_schema(spark, "sales_summary").add("version", "integer")
    in_force = latest_version(spark, root)
    days = (
        read_table(spark, f"{root}/sales_summary", schema=schema)
        .filter(F.col("version") <= in_force)
        .groupBy("version", "event_date")
        .agg(F.sum("sales_event_count").alias("count"), F.coalesce(F.sum(exact(F.col("total_sales_amount"))), F.lit(0)).cast(EXACT).alias("revenue"))
    )
    now = days.select("version", "event_date", "count", "revenue", F.col("count").alias("more"), F.col("revenue").alias("added"))
    before = days.filter(F.col("version") < in_force).select(
        (F.col("version") + 1).alias("version"), "event_date", F.lit(0).cast("bigint").alias("count"), F.lit(0).cast(EXACT).alias("revenue"),
        (-F.col("count")).alias("more"), (-F.col("revenue")).alias("added"),
    )
    return now.unionByName(before).groupBy("version", "event_date").agg(
        F.sum("count").alias("sales_count"), F.sum("revenue").cast("double").alias("revenue"),
        F.sum("more").alias("count_change"), F.sum("added").cast("double").alias("revenue_change"),
    )
