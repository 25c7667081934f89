"""Bronze: decoding, routing, auditing and inventories of raw deliveries.

All of these read the raw envelopes or landed files and parse each payload
once; none collapses data into one task.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import payload as P
from storepulse.operators import records as R
from storepulse.operators.silver import stand_in_id
from storepulse.operators.windows import micros, prior_max

# Replays are deliveries enqueued before the consumer started; this is the
# default start of the live consumer.
DEFAULT_STARTED_AT = datetime(2026, 4, 22, tzinfo=timezone.utc)


def ts_literal(value) -> Column:
    """A timestamp literal from a datetime, an ISO-8601 string or a constant column."""
    return F.lit(value).cast("timestamp")


def event_status(enqueued_time: Column, started_at: Column) -> Column:
    """OLD_REPLAY when enqueued strictly before the start, else LIVE."""
    return F.when(enqueued_time < started_at, F.lit("OLD_REPLAY")).otherwise(F.lit("LIVE"))


def landing_folder(stream: Column, landing_date: Column) -> Column:
    return F.concat(
        F.lit("bronze/"),
        stream,
        F.lit("/year="),
        F.date_format(landing_date, "yyyy"),
        F.lit("/month="),
        F.date_format(landing_date, "MM"),
        F.lit("/day="),
        F.date_format(landing_date, "dd"),
    )


def parsed_then_distinct(hub: DataFrame, columns) -> DataFrame:
    """Project each delivery to ``columns`` (computed from ``payload`` and
    the envelope), then keep one row per position.

    Repeats of a delivery are identical, so parsing before the shuffle gives
    the same rows while the shuffle carries only the small projected columns
    instead of whole bodies.
    """
    recs = R.message_records(hub, distinct=False)
    return recs.select(*columns).dropDuplicates(R.POSITION)


def decode_events(hub: DataFrame) -> DataFrame:
    """One row per distinct delivery with the canonical header fields."""
    p = F.col("payload")
    parsed = p.isNotNull()
    sent_id = P.event_id_of(p)
    event_time = P.event_time_text(p)
    return parsed_then_distinct(hub, [
        "stream",
        "partition_id",
        "sequence_number",
        parsed.alias("parsed"),
        F.coalesce(sent_id, stand_in_id(F.col("record_ref"))).alias("event_id"),
        sent_id.isNull().alias("id_generated"),
        P.normalize_event_type(P.field(p, "event_type")).alias("event_type"),
        event_time.alias("event_time"),
        P.parse_event_time(event_time).alias("event_timestamp"),
        P.field(p, "store_id").alias("store_id"),
        P.field(p, "product_id").alias("product_id"),
    ])


def route_events(hub: DataFrame) -> DataFrame:
    """Target stream of each parseable delivery and whether it was misrouted."""
    raw_type = P.field(F.col("payload"), "event_type")
    target = P.target_stream(raw_type)
    rows = parsed_then_distinct(hub, [
        "stream",
        "partition_id",
        "sequence_number",
        F.col("payload").isNotNull().alias("_parsed"),
        raw_type.alias("event_type"),
        target.alias("target_stream"),
        F.coalesce(target.isNotNull() & (target != F.col("stream")), F.lit(False)).alias("misrouted"),
    ])
    return rows.filter(F.col("_parsed")).drop("_parsed")


def ingest_audit(hub: DataFrame, started_at=DEFAULT_STARTED_AT) -> DataFrame:
    """One audit row per distinct delivery: status, folder and copy count.

    The landing day is computed per row from the two time fields, so the
    aggregation that counts copies shuffles no bodies.
    """
    start = ts_literal(started_at)
    times = F.from_json(F.col("body"), "event_time string, event_timestamp string")
    ts = P.parse_event_time(F.coalesce(times["event_time"], times["event_timestamp"]))
    per_row = hub.select(*R.POSITION, "enqueued_time", F.to_date(F.coalesce(ts, F.col("enqueued_time"))).alias("_landing"))
    per_position = per_row.groupBy(*R.POSITION).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.any_value("enqueued_time").alias("enqueued_time"),
        F.any_value("_landing").alias("_landing"),
    )
    return per_position.select(
        "stream",
        "partition_id",
        "sequence_number",
        "enqueued_time",
        start.alias("started_at"),
        event_status(F.col("enqueued_time"), start).alias("event_status"),
        landing_folder(F.col("stream"), F.col("_landing")).alias("landing_folder"),
        "deliveries",
    )


def latest_delivery(hub: DataFrame) -> DataFrame:
    """Last delivery per stream, landing day and id: the idempotent Bronze view."""
    recs = R.message_records(hub)
    ided = recs.filter(F.col("payload").isNotNull()).withColumn("event_id", P.event_id_of(F.col("payload")))
    ided = ided.filter(F.col("event_id").isNotNull()).withColumn("enqueued_time", F.col("arrival"))
    order = F.struct("enqueued_time", "partition_id", "sequence_number", "raw")
    out = ided.groupBy("stream", "landing_date", "event_id").agg(
        F.max(order).alias("w"), F.count(F.lit(1)).alias("deliveries")
    )
    return out.select(
        "stream",
        "landing_date",
        "event_id",
        F.col("w.raw").alias("body"),
        F.col("w.enqueued_time").alias("last_enqueued_time"),
        "deliveries",
    )


def bronze_manifest(files: DataFrame) -> DataFrame:
    """Files and bytes landed per stream and folder date."""
    path = F.col("path")
    return (
        files.select(
            R.path_part(path, 1).alias("stream"),
            R.folder_date(path).alias("folder_date"),
            R.is_json_file(path).alias("is_json"),
            "size_bytes",
            "modified_at",
        )
        .groupBy("stream", "folder_date")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if("is_json").alias("json_files"),
            F.count_if(~F.col("is_json")).alias("other_files"),
            F.sum("size_bytes").cast("bigint").alias("total_bytes"),
            F.min("modified_at").alias("first_modified"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def legacy_file_import(files: DataFrame) -> DataFrame:
    """Each landed ``*.json`` file read as one multi-line JSON document."""
    path = F.col("path")
    p = P.parse_payload(F.col("content"))
    parsed = p.isNotNull()
    return files.filter(R.is_json_file(path)).select(
        "path",
        R.path_part(path, 1).alias("stream"),
        R.folder_date(path).alias("folder_date"),
        F.regexp_extract(path, r"([^/]*)\.json$", 1).alias("file_name"),
        parsed.alias("parsed"),
        P.event_id_of(p).alias("event_id"),
        P.field(p, "event_type").alias("event_type"),
        P.event_time_text(p).alias("event_time"),
        P.field(p, "store_id").alias("store_id"),
        P.field(p, "product_id").alias("product_id"),
        P.field(p, "customer_id").alias("customer_id"),
    )


def schema_profile(records: DataFrame) -> DataFrame:
    """How often each top-level field appears per source and stream; a repeated delivery counts once.

    Repeats are dropped after parsing, so that the shuffle carries field names and
    no bodies.  An entry without a name stands for the object itself.
    """
    sent = F.transform(F.map_entries("payload"), lambda e: F.struct(e["key"].alias("field"), e["value"].isNull().alias("empty")))
    itself = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(False).alias("empty")))
    objects = records.select("source", "stream", "record_ref", F.concat(itself, sent).alias("fields"))
    entries = objects.dropDuplicates(["source", "stream", "record_ref"]).select("source", "stream", F.inline("fields"))
    counts = entries.groupBy("source", "stream", "field").agg(F.count("*").alias("records"), F.count_if("empty").alias("present_null"))
    total = F.max(F.when(F.col("field").isNull(), F.col("records"))).over(Window.partitionBy("source", "stream"))
    return counts.withColumn("share", F.col("records") / total).filter(F.col("field").isNotNull())


def duplicate_report(hub: DataFrame) -> DataFrame:
    """Repeated deliveries, resends and corrections per stream.

    One scan; bodies are compared by their SHA-256, so none is shuffled.
    """
    recs = R.message_records(hub, distinct=False).select(
        *R.POSITION, P.event_id_of(F.col("payload")).alias("event_id"), F.sha2("raw", 256).alias("body")
    )
    per_position = recs.groupBy(*R.POSITION).agg(
        F.count("*").alias("copies"), F.any_value("event_id").alias("event_id"), F.any_value("body").alias("body")
    )
    per_id = per_position.groupBy("stream", "event_id").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("positions"), (F.min("body") != F.max("body")).alias("changed")
    )
    known = F.col("event_id").isNotNull()
    return per_id.groupBy("stream").agg(
        F.sum("copies").alias("rows"),
        F.sum("positions").alias("positions"),
        F.sum(F.col("copies") - F.col("positions")).alias("repeated_rows"),
        F.sum(F.when(known, F.col("positions")).otherwise(0)).alias("identified_positions"),
        F.count("event_id").alias("distinct_ids"),
        F.count_if(known & (F.col("positions") >= 2)).alias("resent_ids"),
        F.count_if(known & F.col("changed")).alias("changed_ids"),
    )


def stream_throughput(hub: DataFrame, started_at=DEFAULT_STARTED_AT) -> DataFrame:
    """Hourly arrivals per stream: rows, deliveries, bytes, replays, junk.

    Size and parse status are computed per row before copies are counted,
    so the shuffle carries a few numbers per delivery, not its body.
    """
    start = ts_literal(started_at)
    per_row = hub.select(
        *R.POSITION,
        "enqueued_time",
        F.octet_length("body").alias("_bytes"),
        P.parse_payload(F.col("body")).isNull().alias("_junk"),
    )
    per_position = per_row.groupBy(*R.POSITION).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.any_value("enqueued_time").alias("enqueued_time"),
        F.any_value("_bytes").alias("_bytes"),
        F.any_value("_junk").alias("_junk"),
    )
    return (
        per_position.select(
            "stream",
            F.date_trunc("hour", "enqueued_time").alias("hour"),
            "_copies",
            "_bytes",
            (F.col("enqueued_time") < start).alias("_replay"),
            "_junk",
        )
        .groupBy("stream", "hour")
        .agg(
            F.sum("_copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("deliveries"),
            F.sum("_bytes").cast("bigint").alias("body_bytes"),
            F.count_if("_replay").alias("replays"),
            F.count_if("_junk").alias("unparseable"),
        )
    )


def timed_deliveries(hub: DataFrame) -> DataFrame:
    """Distinct parseable deliveries whose event time parses."""
    time = P.parse_event_time(P.event_time_text(F.col("payload")))
    rows = parsed_then_distinct(hub, [*R.POSITION, F.col("arrival").alias("enqueued_time"), time.alias("event_timestamp")])
    return rows.filter(F.col("event_timestamp").isNotNull())


def delay_percentiles(hub: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate delivery-delay percentiles per stream and enqueue day.

    ``percentile_approx`` keeps a bounded sketch per group, so a hot day or
    stream costs no more memory than a quiet one.
    """
    d = timed_deliveries(hub).withColumn(
        "delay_s", (micros(F.col("enqueued_time")) - micros(F.col("event_timestamp"))) / F.lit(1e6)
    )
    out = d.groupBy("stream", F.to_date("enqueued_time").alias("enqueue_date")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.percentile_approx("delay_s", [0.5, 0.95, 0.99], accuracy).alias("p"),
        F.max("delay_s").alias("max_delay_s"),
    )
    return out.select(
        "stream",
        "enqueue_date",
        "deliveries",
        F.col("p")[0].alias("p50_delay_s"),
        F.col("p")[1].alias("p95_delay_s"),
        F.col("p")[2].alias("p99_delay_s"),
        "max_delay_s",
    )


def with_lateness(df: DataFrame, delay_seconds: float, partition: list[str]) -> DataFrame:
    """Flag records behind the greatest event time of earlier arrivals.

    Adds ``prior_max`` (greatest event time among records of the partition
    enqueued strictly earlier), ``late`` and ``lateness_s``.
    """
    d = df.withColumn("_enq_us", micros(F.col("enqueued_time"))).withColumn(
        "_ts_us", micros(F.col("event_timestamp"))
    )
    d = prior_max(d, partition, "_enq_us", "_ts_us", out="_prior_us")
    late = F.col("_ts_us") < F.col("_prior_us") - F.lit(int(delay_seconds * 1_000_000))
    return d.withColumn("late", F.coalesce(late, F.lit(False))).withColumn(
        "lateness_s", F.when(F.col("late"), (F.col("_prior_us") - F.col("_ts_us")) / F.lit(1e6))
    ).drop("_enq_us", "_ts_us")


def late_event_drops(hub: DataFrame, delay_seconds: float = 3600.0) -> DataFrame:
    """Per stream and event day, records a watermark of ``delay`` would drop."""
    d = with_lateness(timed_deliveries(hub), delay_seconds, ["stream"])
    return d.groupBy("stream", F.to_date("event_timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("late").alias("late_records"),
        F.max("lateness_s").alias("max_lateness_s"),
    )
