"""Landing deliveries in Bronze, as a stream or a batch, and Bronze layouts.

The landing stream reads envelopes with a declared schema, drops verbatim
repeats of a delivery, files each body verbatim under stream and landing
day, and tags it replay or live.  Progress lives in the checkpoint, and the
file sink commits each micro-batch once, so a stop and restart neither
loses nor repeats deliveries.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions import payload as P
from storepulse.operators import records as R
from storepulse.operators.bronze import DEFAULT_STARTED_AT, event_status, landing_folder, ts_literal
from storepulse.sources.inputs import ENVELOPE_SCHEMA, table_path
from storepulse.sources.tables import read_table, write_table

BRONZE_COLUMNS = [
    "stream",
    "partition_id",
    "sequence_number",
    "enqueued_time",
    "event_id",
    "year",
    "month",
    "day",
    "event_status",
    "body",
]
BRONZE_PARTITIONS = ["stream", "year", "month", "day"]
BRONZE_SCHEMA = (
    "stream string, partition_id string, sequence_number bigint, enqueued_time timestamp, event_id string, "
    "event_status string, body string, year string, month string, day string"
)


def with_bronze_columns(envelopes: DataFrame, started_at=DEFAULT_STARTED_AT) -> DataFrame:
    """Id, landing day parts and replay status for distinct deliveries."""
    payload = P.parse_payload(F.col("body"))
    landing = R.message_landing_date(payload, F.col("enqueued_time"))
    return envelopes.select(
        "stream",
        "partition_id",
        "sequence_number",
        "enqueued_time",
        P.event_id_of(payload).alias("event_id"),
        F.date_format(landing, "yyyy").alias("year"),
        F.date_format(landing, "MM").alias("month"),
        F.date_format(landing, "dd").alias("day"),
        event_status(F.col("enqueued_time"), ts_literal(started_at)).alias("event_status"),
        "body",
    )


def bronze_rows(hub: DataFrame, started_at=DEFAULT_STARTED_AT) -> DataFrame:
    return with_bronze_columns(R.distinct_deliveries(hub), started_at)


def envelope_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = 100) -> DataFrame:
    """The delivery table read as a stream with the declared envelope schema.

    Files are taken in arrival order, at most ``files_per_trigger`` per
    micro-batch, so one batch stays a bounded amount of work.  None takes all
    that wait, for queries whose result depends on the order of deliveries.
    """
    # As a pattern, the path can name one file as well as a folder of part files.
    table = re.sub("t$", "[t]", table_path(data_dir, "hub_messages"))
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(table)


def stream_landing(
    spark: SparkSession,
    data_dir: str,
    bronze_path: str,
    checkpoint: str,
    started_at=DEFAULT_STARTED_AT,
    audit_path: str | None = None,
) -> None:
    """Land every delivery not landed before, then stop (available-now).

    Every row is appended as it comes, however late, so no state is kept.
    Repeats of a delivery collapse when Bronze is read.  The audit table is made
    from what has landed, without reading the bodies again.
    """
    rows = with_bronze_columns(envelope_stream(spark, data_dir), started_at)
    query = (
        rows.writeStream.format("parquet")
        .option("path", bronze_path)
        .option("compression", "zstd")
        .option("checkpointLocation", checkpoint)
        .partitionBy(*BRONZE_PARTITIONS)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if audit_path is not None:
        write_table(landing_audit(read_table(spark, bronze_path, schema=BRONZE_SCHEMA), started_at), audit_path, None)


def landing_audit(landed: DataFrame, started_at=DEFAULT_STARTED_AT) -> DataFrame:
    """One audit row per delivery in Bronze, with the number of times that it came."""
    day = F.make_date(*[F.any_value(part).cast("int") for part in ("year", "month", "day")])
    return landed.groupBy(*R.POSITION).agg(
        F.any_value("enqueued_time").alias("enqueued_time"), F.any_value("event_status").alias("event_status"),
        day.alias("_day"), F.count("*").alias("deliveries"),
    ).select(
        *R.POSITION, "enqueued_time", ts_literal(started_at).alias("started_at"), "event_status",
        landing_folder(F.col("stream"), F.col("_day")).alias("landing_folder"), "deliveries",
    )


def read_bronze(spark: SparkSession, bronze_path: str, fmt: str = "parquet") -> DataFrame:
    """Landed deliveries, each once."""
    return read_table(spark, bronze_path, fmt, schema=BRONZE_SCHEMA).dropDuplicates(R.POSITION)


def bronze_records_from_landing(
    spark: SparkSession, bronze_path: str, files: DataFrame, fmt: str = "parquet", distinct: bool = True
) -> DataFrame:
    """Bronze records from the landed deliveries (each once if ``distinct``) plus the legacy files."""
    landed = read_bronze(spark, bronze_path, fmt) if distinct else read_table(spark, bronze_path, fmt, schema=BRONZE_SCHEMA)
    envelopes = landed.select("stream", "partition_id", "sequence_number", "enqueued_time", "body")
    messages = R.message_records(envelopes, distinct=False).select(*R.RECORD_COLUMNS)
    return messages.unionByName(R.file_records(files).select(*R.RECORD_COLUMNS))


# --- JSON-lines Bronze ----------------------------------------------------------

LINE_FIELDS = ("event_type", "event_time", "store_id", "product_id")


# First character of lines that hold a body in URL encoding; no JSON text starts with it.
ENCODED = "%"


def body_line(body: Column) -> Column:
    """A body as exactly one line.

    JSON objects lose only the line breaks between their fields.  Other bodies
    stay as they are, unless they have line breaks, or start like an encoded line:
    these are URL-encoded.
    """
    encoded = F.concat(F.lit(ENCODED), F.url_encode(body))
    return F.when(P.parse_payload(body).isNotNull(), F.regexp_replace(body, r"[\r\n]\s*", "")).otherwise(
        F.when(body.rlike(r"[\r\n]") | body.startswith(ENCODED), encoded).otherwise(body)
    )


def line_body(line: Column) -> Column:
    """The body that :func:`body_line` wrote; lines of other writers stay as they are."""
    decoded = F.try_url_decode(F.substring(line, 2, 2**31 - 1))
    return F.when(line.startswith(ENCODED), F.coalesce(decoded, line)).otherwise(line)


def write_json_lines(bronze: DataFrame, root: str, streams) -> None:
    """One body per line under ``root/<stream>/year=/month=/day=``."""
    for stream in streams:
        part = bronze.filter(F.col("stream") == stream).select(body_line(F.col("body")).alias("value"), "year", "month", "day")
        write_table(part, os.path.join(root, stream), ["year", "month", "day"], "text")


def read_json_lines(spark: SparkSession, root: str, streams) -> DataFrame:
    """Read line-delimited Bronze back with a declared schema, one row per line.

    Lines that are not JSON objects are kept whole in ``corrupt_record``.  Stream
    and day come from the path of each file, so that a stream without files is no
    special case.
    """
    lines = spark.read.schema("value string").option("recursiveFileLookup", True).text([os.path.join(root, stream) for stream in streams])
    folder = lambda group: F.regexp_extract("_metadata.file_path", r"([^/]+)/year=(\d+)/month=(\d+)/day=(\d+)/[^/]+$", group)
    p = P.parse_payload(F.col("value"))
    return lines.select(
        *[folder(i).alias(name) for i, name in enumerate(("stream", "year", "month", "day"), 1)],
        P.event_id_of(p).alias("event_id"),
        *[P.field(p, f).alias(f) for f in LINE_FIELDS],
        F.when(p.isNull(), line_body(F.col("value"))).alias("corrupt_record"),
    )


# --- compaction of the legacy landing --------------------------------------------


def single_line(content: Column) -> Column:
    """An indented JSON document on one line.

    JSON strings cannot hold raw line breaks, so removing line breaks and
    the indentation after them keeps every field and value.
    """
    return F.regexp_replace(content, r"\r?\n\s*", "")


def with_source(line: Column, path: Column) -> Column:
    """Prefix a one-line JSON object with its source path field."""
    src = F.to_json(F.struct(path.alias("_source_file")))
    head = F.regexp_replace(src, r"\}$", "")
    body = F.regexp_replace(line, r"^\s*\{\s*", "")
    return F.when(body.startswith("}"), src).otherwise(F.concat(head, F.lit(","), body))


def compact_files(files: DataFrame, out_path: str, rejected_path: str) -> DataFrame:
    """Write parseable landed files as JSON lines per stream and folder date."""
    path = F.col("path")
    landed = files.filter(R.is_json_file(path)).select(
        "path",
        "size_bytes",
        "content",
        R.path_part(path, 1).alias("stream"),
        R.folder_date(path).alias("folder_date"),
        P.parse_payload(F.col("content")).isNotNull().alias("parsed"),
    )
    good = landed.filter("parsed").select(
        with_source(single_line(F.col("content")), path).alias("value"), "stream", "folder_date"
    )
    write_table(good, out_path, ["stream", "folder_date"], "text")
    write_table(landed.filter(~F.col("parsed")).select("path", "stream", "folder_date"), rejected_path, None)
    return landed.groupBy("stream", "folder_date").agg(
        F.count(F.lit(1)).alias("files_read"),
        F.sum("size_bytes").cast("bigint").alias("bytes_read"),
        F.count_if("parsed").alias("records_written"),
        F.count_if(~F.col("parsed")).alias("files_rejected"),
    )
