"""Second try for quarantined records: what can be repaired is, and the rest keeps its reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import payload as P
from storepulse.operators import quality as Q

# Time layouts of some senders that are read as UTC: the form of the text, and its pattern.
OTHER_LAYOUTS = (
    (r"^\d{8}T\d{6}$", "yyyyMMdd'T'HHmmss"),
    (r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}$", "yyyy/MM/dd HH:mm:ss"),
    (r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}$", "dd-MM-yyyy HH:mm"),
)


def repaired_time(text: Column, arrival: Column) -> Column:
    """Event time of any known layout; the arrival if none was sent; null for other texts."""
    time = P.parse_event_time(text)
    for form, layout in OTHER_LAYOUTS:
        # \z and not $, which would let a line break follow.
        time = F.coalesce(time, F.when(text.rlike(form.replace("$", r"\z")), F.try_to_timestamp(text, F.lit(layout))))
    return F.when(text.isNull() | (text == ""), arrival).otherwise(time)


def repaired_records(quarantine: DataFrame) -> DataFrame:
    """Quarantined records with a readable event time, on the stream that their type belongs to.

    ``quarantine`` has the columns of :func:`quality.validate_events`.  Texts that
    are no JSON object stay as they are.
    """
    payload = F.col("payload")
    sent_time = P.event_time_text(payload)
    records = quarantine.withColumn("payload", P.parse_payload(F.col("raw"))).withColumn(
        "_time", F.when(payload.isNotNull(), repaired_time(sent_time, F.col("arrival")))
    )
    iso = F.date_format("_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    others = F.map_filter(payload, lambda name, value: name != "event_time")
    mended = F.when(P.parse_event_time(sent_time).isNull() & F.col("_time").isNotNull(), F.map_concat(others, F.create_map(F.lit("event_time"), iso)))
    return records.select(
        "source",
        "record_ref",
        F.col("stream").alias("sent_stream"),
        F.coalesce(P.target_stream(P.field(payload, "event_type")), F.col("stream")).alias("stream"),
        "raw",
        "arrival",
        F.lit(None).cast("date").alias("landing_date"),
        F.coalesce(mended, payload).alias("payload"),
        F.col("_time").alias("event_timestamp"),
    )


def recover(quarantine: DataFrame) -> DataFrame:
    """Repaired records, each with what is still wrong with it (``reasons``) and whether it is ``valid`` now."""
    return repaired_records(quarantine).withColumn("reasons", Q.failure_reasons()).withColumn("valid", F.size("reasons") == 0)
