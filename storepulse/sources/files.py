"""File-based Bronze sources and sinks.

``scan_json_documents`` reads a tree of files that each hold one (possibly
indented) JSON document, the layout older consumers landed.
``publish_events`` is the producer side: it serialises canonical events as
compact JSON and files each under the stream its type belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions import payload as P
from storepulse.sources.tables import write_table

CORRUPT = "_corrupt_record"


def scan_json_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One row per file; a file that is not one JSON document keeps its text
    in ``_corrupt_record``.  ``_source_file`` is the file's path.

    The schema is declared, so no inference pass reads the files twice.
    """
    fields = list(schema.fields)
    if CORRUPT not in schema.fieldNames():
        fields.append(T.StructField(CORRUPT, T.StringType()))
    return (
        spark.read.schema(T.StructType(fields))
        .option("multiLine", True)
        .option("recursiveFileLookup", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .json(path)
        .withColumn("_source_file", F.col("_metadata.file_path"))
    )


def publish_events(events: DataFrame, path: str, fields: list[str]) -> None:
    """Write events as compact JSON lines under ``path/stream=<stream>``.

    The stream comes from each event's type; events of unknown type go to
    the ``unrouted`` folder rather than being dropped.
    """
    body = F.to_json(F.struct(*[F.col(c) for c in fields]))
    stream = F.coalesce(P.target_stream(F.col("event_type")), F.lit("unrouted"))
    out = events.select(body.alias("value"), stream.alias("stream"))
    write_table(out, path, "stream", "text")
