"""Multi-step batch plans: full refresh, merges, replays and scheduled runs.

Each plan is a job of (spark, data_dir): it writes its tables under a fresh
run folder of the session's lake and returns a small DataFrame describing
the result.  Steps hand data to each other through written tables, which
cuts lineage and lets a rerun of a failed step start from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions import payload as P
from storepulse.functions.money import cents, exact_sum
from storepulse.operators import gold as G
from storepulse.operators import records as R
from storepulse.operators import reports
from storepulse.operators import silver as S
from storepulse.plans import versions
from storepulse.plans.context import Lake
from storepulse.plans.merge import merge_dates, merge_silver, merged, refresh_gold as refresh_partitions
from storepulse.sources.tables import read_table, register_table, write_table
from storepulse.session import lasting_folder, prepare
from storepulse.streaming import bronze as landing
from storepulse.streaming import ingest

GOLD_DATABASE = "retail_gold"
KINDS = ("sales", "inventory", "returns")
GOLD_OF = {"sales": "sales_summary", "inventory": "inventory_risk", "returns": "return_analysis"}
GOLD_BUILD = {
    "sales_summary": G.sales_summary,
    "inventory_risk": G.inventory_risk,
    "return_analysis": G.return_analysis,
}
GOLD_COLUMNS = {
    "sales_summary": G.SALES_SUMMARY_COLUMNS,
    "inventory_risk": G.INVENTORY_RISK_COLUMNS,
    "return_analysis": G.RETURN_ANALYSIS_COLUMNS,
}

# What the table versions hold records up to (None: all there are).
VERSION_CUTOFFS = (
    dt.datetime(2026, 4, 20, tzinfo=dt.timezone.utc),
    dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc),
    dt.datetime(2026, 5, 18, tzinfo=dt.timezone.utc),
    None,
)


# --- shared steps -----------------------------------------------------------------


def gold_schema(lake: Lake, name: str):
    """Schema of a stored Gold table, from its plan; nothing is run."""
    kind = next(k for k, table in GOLD_OF.items() if table == name)
    empty = lake.spark.createDataFrame([], S.stored_schema(S.KINDS[kind]))
    return G.with_gold_stamp(GOLD_BUILD[name](empty), lake.run_ts).schema


def read_gold(lake: Lake, name: str) -> DataFrame:
    return read_table(lake.spark, lake.path("gold", name), lake.fmt, schema=gold_schema(lake, name))


def write_gold(lake: Lake, silver: dict[str, DataFrame], by_date: bool = False) -> dict[str, DataFrame]:
    """Write the three Gold tables from Silver frames; return them read back.

    ``by_date`` tells that the Silver rows lie by date, as in stored tables.
    """
    out = {}
    for kind, name in GOLD_OF.items():
        df = G.with_gold_stamp(GOLD_BUILD[name](silver[kind]), lake.run_ts)
        path = lake.path("gold", name)
        write_table(df, path, "event_date", lake.fmt, gather=not (by_date and GOLD_BUILD[name] in G.ROW_BY_ROW))
        out[name] = read_table(lake.spark, path, lake.fmt, schema=df.schema)
    return out


def register_gold(lake: Lake, database: str = GOLD_DATABASE) -> DataFrame:
    """Register the Gold tables and count each through the SQL catalog."""
    for name in GOLD_OF.values():
        register_table(lake.spark, database, name, lake.path("gold", name), lake.fmt, gold_schema(lake, name))
    counts = [
        lake.spark.sql(f"SELECT '{database}' AS database, '{name}' AS table_name, count(*) AS row_count "
                       f"FROM `{database}`.`{name}`")
        for name in GOLD_OF.values()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def write_reports(lake: Lake, gold: dict[str, DataFrame]) -> None:
    outputs = {
        "top_sales": reports.top_sales(gold["sales_summary"]),
        "at_risk_inventory": reports.at_risk_inventory(gold["inventory_risk"]),
        "top_refunds": reports.top_refunds(gold["return_analysis"]),
    }
    for name, df in outputs.items():
        write_table(df, lake.path("reports", name), None, lake.fmt)


def bronze_counts(records: DataFrame) -> DataFrame:
    """Records per stream, as in validation (distinct deliveries and files)."""
    return records.filter(F.col("stream").isin(*KINDS)).groupBy("stream").agg(F.count(F.lit(1)).alias("row_count"))


def layer_count_rows(records: DataFrame, silver: dict[str, DataFrame], gold: dict[str, DataFrame]) -> DataFrame:
    """(layer, table_name, row_count) for every Bronze, Silver and Gold table."""
    spark = records.sparkSession
    bronze = bronze_counts(records).select(
        F.lit("bronze").alias("layer"), F.concat(F.lit("bronze_"), F.col("stream")).alias("table_name"), "row_count"
    )
    names = spark.createDataFrame([(f"bronze_{k}",) for k in KINDS], "table_name string")
    bronze = names.join(bronze, "table_name", "left").select(
        F.lit("bronze").alias("layer"), "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )
    parts = [bronze]
    for kind in KINDS:
        parts.append(silver[kind].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("silver").alias("layer"), F.lit(f"silver_{kind}").alias("table_name"), "row_count"))
    for name in GOLD_OF.values():
        parts.append(gold[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("gold").alias("layer"), F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- registration, counts and reconciliation --------------------------------------


def register_tables(spark: SparkSession, data_dir: str, database: str = GOLD_DATABASE) -> DataFrame:
    """Write the three Gold tables, register them, and count them through SQL."""
    lake = Lake(spark, data_dir)
    write_gold(lake, {k: lake.silver(k) for k in KINDS})
    register_gold(lake, database)
    # Registering again must neither fail nor change the counts.
    return register_gold(lake, database)


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every Bronze, Silver and Gold table of a full build."""
    lake = Lake(spark, data_dir)
    silver = {k: lake.silver_table(k) for k in KINDS}
    gold = write_gold(lake, silver)
    return layer_count_rows(lake.records(), silver, gold)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Bronze record accounted for in Silver: kept, merged or unparseable."""
    lake = Lake(spark, data_dir)
    records = lake.records().filter(F.col("stream").isin(*KINDS))
    bronze = records.groupBy("stream").agg(
        F.count(F.lit(1)).alias("bronze_records"),
        F.count_if(F.col("payload").isNull()).alias("unparseable"),
    )
    silver = None
    for kind in KINDS:
        part = lake.silver(kind).agg(F.count(F.lit(1)).alias("silver_rows")).select(
            F.lit(kind).alias("stream"), "silver_rows"
        )
        silver = part if silver is None else silver.unionByName(part)
    streams = spark.createDataFrame([(k,) for k in KINDS], "stream string")
    out = streams.join(bronze, "stream", "left").join(silver, "stream", "left")
    b = F.coalesce("bronze_records", F.lit(0)).cast("bigint")
    u = F.coalesce("unparseable", F.lit(0)).cast("bigint")
    s = F.coalesce("silver_rows", F.lit(0)).cast("bigint")
    merged = b - u - s
    return out.select(
        "stream",
        b.alias("bronze_records"),
        u.alias("unparseable"),
        s.alias("silver_rows"),
        merged.alias("merged"),
        ((merged >= 0) & (u + s + merged == b)).alias("balanced"),
    )


def reconcile_sales(silver: DataFrame, summary: DataFrame) -> DataFrame:
    """Per date, Silver sales totals against the Gold summary's."""
    s = silver.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.sum("quantity").cast("bigint").alias("silver_units"),
        cents(exact_sum(F.col("total_amount"))).alias("silver_amount"),
    )
    g = summary.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("gold_groups"),
        F.sum("sales_event_count").cast("bigint").alias("gold_rows"),
        F.sum("total_units_sold").cast("bigint").alias("gold_units"),
        F.sum("total_sales_amount").alias("gold_amount"),
    )
    out = s.join(g, s.event_date.eqNullSafe(g.event_date), "left").drop(g.event_date)
    consistent = (
        F.col("silver_rows").eqNullSafe(F.col("gold_rows"))
        & F.col("silver_units").eqNullSafe(F.col("gold_units"))
        & F.coalesce(
            F.abs(F.coalesce("silver_amount", F.lit(0.0)) - F.coalesce("gold_amount", F.lit(0.0)))
            <= F.lit(0.005) * F.col("gold_groups") + F.lit(1e-9),
            F.lit(False),
        )
    )
    return out.select(
        "event_date", "silver_rows", "silver_units", "silver_amount", "gold_groups", "gold_rows", "gold_units",
        "gold_amount", consistent.alias("consistent"),
    )


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    silver = lake.silver_table("sales")
    gold = write_gold(lake, {"sales": silver, "inventory": lake.silver("inventory"), "returns": lake.silver("returns")})
    return reconcile_sales(silver, gold["sales_summary"])


# --- line-delimited Bronze -------------------------------------------------------


def scan_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Bronze as JSON lines per stream and day, then read it back."""
    lake = Lake(spark, data_dir)
    bronze = landing.bronze_rows(lake.hub())
    root = lake.path("bronze", "lines")
    landing.write_json_lines(bronze, root, KINDS)
    return landing.read_json_lines(spark, root, KINDS)


def compact_legacy_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the one-event-per-file landing as JSON lines per stream and day."""
    lake = Lake(spark, data_dir)
    return landing.compact_files(lake.files(), lake.path("bronze", "compacted"), lake.path("quarantine", "rejected_files"))


# --- merges -----------------------------------------------------------------------


def _silver(lake: Lake, kind: str, name: str | None = None) -> DataFrame:
    """A stored Silver table of this run, read with its declared schema."""
    return read_table(lake.spark, lake.path("silver", name or kind), lake.fmt, schema=S.stored_schema(S.KINDS[kind]))


def _typed(records: DataFrame, kind: str) -> DataFrame:
    return S.typed_events(records, S.KINDS[kind])


def _build_silver_table(lake: Lake, kind: str, records: DataFrame, name: str | None = None) -> str:
    """Write Silver as a merge into an empty table does, which moves each record once."""
    path = lake.path("silver", name or kind)
    empty = lake.spark.createDataFrame([], S.stored_schema(S.KINDS[kind]))
    changes = _typed(records, kind)
    leaving, found = merge_dates(empty, changes, lake.path("staging", f"build-{name or kind}"), lake.fmt)
    write_table(merged(empty, changes, leaving, found, S.KINDS[kind], lake.run_ts), path, "event_date", lake.fmt, gather=False)
    return path


def _enqueue_batches(hub: DataFrame, batches: int) -> list:
    """Enqueue-time cut points that split deliveries into ``batches`` runs."""
    if batches <= 1:
        return []
    probs = [i / batches for i in range(1, batches)]
    cuts = hub.select(F.unix_micros("enqueued_time").cast("double").alias("t")).approxQuantile("t", probs, 0.001)
    return sorted({int(c) for c in cuts})


def _batch_filters(cuts: list) -> list:
    t = F.unix_micros(F.col("arrival"))
    bounds = [None] + cuts + [None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t > F.lit(lo))
        if hi is not None:
            cond = cond & (t <= F.lit(hi))
        out.append(cond)
    return out


def upsert_events(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Merge the stream's sales, in enqueue order, into Silver built from files."""
    lake = Lake(spark, data_dir)
    files_only = R.bronze_records(lake.hub().limit(0), lake.files(), streams=["sales"], distinct=False)
    path = _build_silver_table(lake, "sales", files_only)
    changes = R.bronze_records(lake.hub(), lake.files().limit(0), streams=["sales"], distinct=False)
    for i, cond in enumerate(_batch_filters(_enqueue_batches(lake.hub(), batches))):
        merge_silver(spark, path, _typed(changes.filter(cond), "sales"), S.SALES, lake.path("staging", f"upsert-{i}"),
                     lake.run_ts, lake.fmt)
    out = _silver(lake, "sales")
    return out.select("event_id", "event_timestamp", "event_date", "store_id", "product_id", "customer_id",
                      "quantity", "unit_price", "total_amount")


def refresh_gold(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Gold refreshed only on the dates each merge touched, for all three tables; returns the sales."""
    lake = Lake(spark, data_dir)
    build_all(lake, R.bronze_records(lake.hub().limit(0), lake.files(), streams=KINDS, distinct=False))
    changes = R.bronze_records(lake.hub(), lake.files().limit(0), streams=KINDS, distinct=False)
    for i, cond in enumerate(_batch_filters(_enqueue_batches(lake.hub(), batches))):
        apply_records(lake, changes.filter(cond), f"merge-{i}")
    return read_gold(lake, "sales_summary").select(*G.SALES_SUMMARY_COLUMNS)


def apply_records(lake: Lake, records: DataFrame, tag: str) -> dict[str, list]:
    """Merge Bronze records into the three Silver tables and refresh Gold."""
    touched_by_kind = {}
    for kind in KINDS:
        silver_path = lake.path("silver", kind)
        part = records.filter(F.col("stream") == kind)
        touched = merge_silver(lake.spark, silver_path, _typed(part, kind), S.KINDS[kind],
                               lake.path("staging", f"{tag}-{kind}"), lake.run_ts, lake.fmt)
        name = GOLD_OF[kind]
        refresh_partitions(lake.spark, silver_path, lake.path("gold", name), touched, GOLD_BUILD[name],
                           lake.run_ts, lake.fmt, silver_schema=S.stored_schema(S.KINDS[kind]))
        touched_by_kind[kind] = touched
    return touched_by_kind


def build_all(lake: Lake, records: DataFrame) -> dict[str, DataFrame]:
    """Full build of Silver and Gold from Bronze records; returns Silver."""
    silver = {}
    for kind in KINDS:
        _build_silver_table(lake, kind, records.filter(F.col("stream") == kind))
        silver[kind] = _silver(lake, kind)
    write_gold(lake, silver, by_date=True)
    return silver


def replay_range(
    spark: SparkSession, data_dir: str, start_date=dt.date(2026, 4, 15), end_date=dt.date(2026, 4, 21)
) -> DataFrame:
    """Reprocess Bronze landing dates in [start, end] through merge and refresh.

    The lake is that of ``incremental_ingest``: what no run has taken yet is taken
    first, and nothing is rebuilt.
    """
    root = lasting_folder(prepare(spark), "incremental")
    ingest.run(spark, data_dir, root)
    return ingest.replay(spark, root, start_date, end_date)


# --- incremental and scheduled runs ---------------------------------------------------


def incremental_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Take what no earlier run over the lake has taken; return all that is done so far."""
    root = root or lasting_folder(prepare(spark), "incremental")
    ingest.run(spark, data_dir, root)
    return ingest.progress(spark, root)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Bronze, Silver, Gold, catalog and reports; return layer counts."""
    lake = Lake(spark, data_dir)
    bronze_path = lake.path("bronze", "landed")
    landing.stream_landing(spark, lake.data_dir, bronze_path, lake.path("checkpoints", "bronze"))
    # Silver keeps one row per event, so only the counts need each delivery once.
    silver = build_all(lake, landing.bronze_records_from_landing(spark, bronze_path, lake.files(), lake.fmt, distinct=False))
    records = landing.bronze_records_from_landing(spark, bronze_path, lake.files(), lake.fmt)
    gold = {name: read_gold(lake, name) for name in GOLD_OF.values()}
    register_gold(lake).collect()
    write_reports(lake, gold)
    counts = layer_count_rows(records, silver, gold)
    write_table(counts, lake.path("reports", "layer_counts"), None, lake.fmt)
    return read_table(spark, lake.path("reports", "layer_counts"), lake.fmt)


def scheduled_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One scheduled run: take new records, register the Gold tables, rewrite the reports.

    Returns the row counts of all layers, which are also kept for each run.
    """
    lake = Lake(spark, data_dir, root or lasting_folder(prepare(spark), "scheduled"))
    ingest.run(spark, data_dir, lake.root)
    register_gold(lake).collect()
    gold = {name: read_gold(lake, name) for name in GOLD_OF.values()}
    write_reports(lake, gold)
    counts = layer_count_rows(ingest.bronze(spark, lake.root), {k: _silver(lake, k) for k in KINDS}, gold)
    path = lake.path("reports", "layer_counts_by_run")
    write_table(counts.withColumn("run_time", lake.run_ts), path, None, lake.fmt, mode="append")
    return read_table(spark, path, lake.fmt).filter(F.col("run_time") == lake.run_ts).drop("run_time")


def table_versions(spark: SparkSession, data_dir: str, cutoffs=VERSION_CUTOFFS) -> DataFrame:
    """Publish a version of all tables for each cutoff that has none; return how they changed each day's revenue."""
    lake = Lake(spark, data_dir)
    root = lasting_folder(spark, "versions")
    for cutoff in cutoffs[versions.latest_version(spark, root):]:
        versions.publish(spark, lake.hub(), lake.files(), root, cutoff)
    return versions.revenue_history(spark, root)
