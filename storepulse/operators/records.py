"""Bronze records: stream deliveries and landed files in one shape.

Both Bronze sources become rows with the same columns, so Silver, quality
and monitoring jobs treat them alike:

``source``        ``messages`` or ``files``
``record_ref``    ``stream:partition_id:sequence_number`` or the file path
``stream``        ``sales``, ``inventory`` or ``returns`` (as delivered or filed)
``raw``           the body or file content, verbatim
``arrival``       enqueue time, or the file's modification time
``landing_date``  the Bronze folder day
``payload``       the parsed field map, null when ``raw`` is not a JSON object
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import payload as P

POSITION = ["stream", "partition_id", "sequence_number"]

# Layout of the older landing area: bronze/<stream>/year=/month=/day=/<name>.
LANDED_PATH = r"^bronze/([^/]+)/year=(\d{4})/month=(\d{2})/day=(\d{2})/([^/]+)$"

RECORD_COLUMNS = [
    "source",
    "record_ref",
    "stream",
    "raw",
    "arrival",
    "landing_date",
    "partition_id",
    "sequence_number",
    "payload",
]


def distinct_deliveries(hub: DataFrame) -> DataFrame:
    """One row per stream position; verbatim repeats of a delivery collapse.

    Rows that share a position are identical copies, so any survivor is the
    same and Spark can drop them with a partial (map-side) aggregation.
    """
    return hub.dropDuplicates(POSITION)


def position_ref(stream: Column, partition_id: Column, sequence_number: Column) -> Column:
    return F.concat_ws(":", stream, partition_id, sequence_number.cast("string"))


def message_landing_date(body_payload: Column, enqueued_time: Column) -> Column:
    """Bronze day of a delivery: UTC date of its event time, else enqueue day."""
    ts = P.parse_event_time(P.event_time_text(body_payload))
    return F.to_date(F.coalesce(ts, enqueued_time))


def message_records(hub: DataFrame, distinct: bool = True) -> DataFrame:
    """Stream deliveries as Bronze records.

    ``distinct=False`` skips the position shuffle for callers that collapse
    copies later anyway (Silver deduplicates by event id, and copies share id,
    time, arrival and text).
    """
    src = distinct_deliveries(hub) if distinct else hub
    payload = P.parse_payload(F.col("body"))
    return src.select(
        F.lit("messages").alias("source"),
        position_ref(F.col("stream"), F.col("partition_id"), F.col("sequence_number")).alias("record_ref"),
        F.col("stream"),
        F.col("body").alias("raw"),
        F.col("enqueued_time").alias("arrival"),
        F.col("partition_id"),
        F.col("sequence_number"),
        payload.alias("payload"),
    ).withColumn("landing_date", message_landing_date(F.col("payload"), F.col("arrival")))


def path_part(path: Column, group: int) -> Column:
    """A regex group of the landing path; null when the path has another form."""
    return F.when(path.rlike(LANDED_PATH), F.regexp_extract(path, LANDED_PATH, group))


def folder_date(path: Column) -> Column:
    text = F.concat_ws("-", path_part(path, 2), path_part(path, 3), path_part(path, 4))
    return F.when(path.rlike(LANDED_PATH), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))


def file_stream(path: Column) -> Column:
    """Stream a landed file belongs to: the second segment of its path."""
    return F.when(path.startswith("bronze/"), F.nullif(F.split(path, "/").getItem(1), F.lit("")))


def is_json_file(path: Column) -> Column:
    return path.endswith(".json")


def file_records(files: DataFrame) -> DataFrame:
    """Landed ``*.json`` files as Bronze records; partial uploads are skipped."""
    payload = P.parse_payload(F.col("content"))
    return files.filter(is_json_file(F.col("path"))).select(
        F.lit("files").alias("source"),
        F.col("path").alias("record_ref"),
        file_stream(F.col("path")).alias("stream"),
        F.col("content").alias("raw"),
        F.col("modified_at").alias("arrival"),
        folder_date(F.col("path")).alias("landing_date"),
        F.lit(None).cast("string").alias("partition_id"),
        F.lit(None).cast("bigint").alias("sequence_number"),
        payload.alias("payload"),
    )


def bronze_records(hub: DataFrame, files: DataFrame, streams=None, distinct: bool = True) -> DataFrame:
    """Both Bronze sources as one record set, optionally for some streams.

    The stream filter is applied to the inputs so it reaches the Parquet scan.
    """
    if streams is not None:
        streams = list(streams)
        hub = hub.filter(F.col("stream").isin(streams))
        prefixes = [F.col("path").startswith(f"bronze/{s}/") for s in streams]
        cond = prefixes[0]
        for p in prefixes[1:]:
            cond = cond | p
        files = files.filter(cond)
    return message_records(hub, distinct).select(*RECORD_COLUMNS).unionByName(
        file_records(files).select(*RECORD_COLUMNS)
    )
