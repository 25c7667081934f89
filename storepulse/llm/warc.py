"""Write pages to WARC archives and read archives back without trusting their payloads.

A record tells where the next one starts, but a payload can hold text that
looks like a record.  Tasks therefore take every place with the format's
magic as a candidate and emit where its successor would start.  Records are
the candidates that the chain of successors from the start of the file
reaches; pointer jumping follows all chains at once.
"""

from __future__ import annotations

import base64
import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.shared import settle

LINE, GAP = "\r\n", "\r\n\r\n"
MAGIC = "WARC/1."
#: What archives are cut at.  Its first character occurs in it only once: after a partial match at
#: the end of its buffer, Spark's reader would miss a separator that begins inside that match.  No header holds it.
BETWEEN = "\n" + MAGIC
BASE32, RADIX32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def base32_sha1(text):
    """SHA-1 of a string column as upper-case base32, the digest form of WARC headers."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(text), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), RADIX32, BASE32)


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0, pages_per_file: int = 20000) -> None:
    """Write one record for each row of ``page_id``, ``url`` and ``html`` to archives in ``folder``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, that
    with the smallest ``page_id`` is a response; the others are revisits that
    refer to it and carry only their HTTP header.  A null payload is empty, a
    null url is left out.  Rows without ``page_id`` are not written.
    """
    pages = pages.filter("page_id IS NOT NULL").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    size = F.octet_length("html")
    digests = pages.select("page_id", base32_sha1(F.col("html")).alias("digest"), size.alias("size")).filter(F.col("size") >= revisit_bytes)
    first = Window.partitionBy("digest", "size")
    again = digests.withColumn("first", F.min("page_id").over(first)).filter("page_id > first").select(F.col("page_id").alias("again"), "first").distinct()
    again = settle(again, "revisits")  # usually few, which Spark then sees and sends to the pages instead of moving the pages

    revisit = F.col("first").isNotNull()
    field = lambda name, value: F.concat(F.lit(f"{LINE}{name}: "), value)
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), size.cast("string"))
    # A revisit has no payload; its HTTP header still tells the payload's length.
    block = F.concat(http, F.lit(GAP), F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit(MAGIC + "1"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.format_string("<urn:page:%d>", "page_id")),
        F.coalesce(field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "")), F.lit("")),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("html")))),
        F.when(revisit, field("WARC-Refers-To", F.format_string("<urn:page:%d>", "first"))).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit(GAP), block,
    )
    pages.join(again, F.col("page_id") == F.col("again"), "left").select(record.alias("value")).write.option(
        "lineSep", GAP
    ).option("maxRecordsPerFile", pages_per_file).text(folder)


CANDIDATE = (
    "file string, block long, at long, size long, next long, type string, record_id string, refers_to string, uri string, "
    "digest string, payload_bytes long, payload_digest string, missing long, payload binary"
)

KINDS = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
SCHEMA = pa.schema([(name, KINDS[kind]) for name, kind in (x.split() for x in CANDIDATE.split(", "))])


def _fields(header: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in header.split(b"\r\n")[1:])
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def _candidate(whole: bytes, payloads: bool) -> dict | None:
    """What the record starting at ``whole`` would be, or None if it has no usable header.

    ``whole`` holds at least the record unless ``missing`` says how many of its bytes lie beyond.
    """
    header, gap, body = whole.partition(b"\r\n\r\n")
    fields = _fields(header)
    if not gap or not fields.get("content-length", "").isdigit():
        return None
    length = int(fields["content-length"])
    block = body[:length]
    http = fields.get("content-type", "").startswith("application/http")
    head, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
    revisit = fields.get("warc-type") == "revisit"
    sent = _fields(head).get("content-length", "")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "next": len(header) + 4 + length + 4, "type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"), "uri": fields.get("warc-target-uri"),
        "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload_bytes": int(sent) if revisit and sent.isdigit() else len(payload),
        "payload_digest": None if revisit else digest, "missing": max(0, length - len(body)), "payload": payload if payloads else None,
    }


def candidates(spark: SparkSession, folder: str, payloads: bool) -> DataFrame:
    """Every place in the archives that looks like a record, with the offset of its successor.

    Spark cuts the archives at each line that starts with the magic.  Places
    are counted within a split (``block``) first.  A record whose payload holds
    that text is put together from the pieces behind it.
    """

    def run(batches):
        split, at, open_ = None, 0, []
        for batch in batches:
            out = []
            for file, block, value in zip(*(column.to_pylist() for column in batch.columns)):
                if (file, block) != split:
                    out += [x[1] for x in open_]
                    split, at, open_ = (file, block), 0, []
                first = block == 0 and at == 0
                whole = value if first else MAGIC.encode() + value
                for x in open_:  # records that reach into this piece
                    x[0] += b"\n" + whole
                    if len(x[0]) >= x[1]["next"] - len(GAP):
                        x[1] |= _candidate(bytes(x[0]), payloads)
                out += [x[1] for x in open_ if not x[1]["missing"]]
                open_ = [x for x in open_ if x[1]["missing"]]
                place = {"file": file, "block": block, "at": at, "size": len(whole) + 1}
                found = _candidate(whole, payloads)
                if found and found["missing"]:
                    open_.append([bytearray(whole), place | found])
                else:
                    out.append(place | (found or {"next": None}))
                at += len(whole) + 1
            yield pa.RecordBatch.from_pylist([{k: x.get(k) for k in schema.names} for x in out], schema)
        if open_:
            yield pa.RecordBatch.from_pylist([{k: x[1].get(k) for k in schema.names} for x in open_], schema)

    schema = SCHEMA
    return pieces(spark, folder).mapInArrow(run, CANDIDATE)


def pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The archives cut at ``BETWEEN``, in order within each split (``file``, ``block``)."""
    return spark.read.option("lineSep", BETWEEN).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("value")
    )


def torn_records(spark: SparkSession, folder: str, places: DataFrame, torn: DataFrame, payloads: bool) -> DataFrame:
    """Records that reach into a later split, put together from all pieces between them and their successor."""

    def place(batches):
        split, at = None, 0
        for batch in batches:
            rows = []
            for file, block, value in zip(*(column.to_pylist() for column in batch.columns)):
                if (file, block) != split:
                    split, at = (file, block), 0
                whole = value if block == 0 and at == 0 else MAGIC.encode() + value
                rows.append({"file": file, "block": block, "at": at, "whole": whole})
                at += len(whole) + 1
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("file", pa.string()), ("block", pa.int64()), ("at", pa.int64()), ("whole", pa.binary())]))

    def join(batches):
        for batch in batches:
            rows = [_candidate(b"\n".join(x["whole"] for x in parts), payloads) for parts in batch.column("parts").to_pylist()]
            yield pa.RecordBatch.from_pylist([{k: x.get(k) for k in schema.names} for x in rows], schema)

    schema = SCHEMA
    start = torn.select(F.col("file").alias("of"), F.col("offset").alias("start"), F.col("next").alias("end"))
    inside = places.join(start, (F.col("file") == F.col("of")) & (F.col("offset") >= F.col("start")) & (F.col("offset") < F.col("end")))
    raw = pieces(spark, folder).mapInArrow(place, "file string, block long, at long, whole binary")
    parts = raw.join(inside.select("file", "block", "at", "offset", "start"), ["file", "block", "at"]).groupBy("file", "start").agg(
        F.array_sort(F.collect_list(F.struct("offset", "whole"))).alias("parts")
    )
    return parts.select("parts").mapInArrow(join, CANDIDATE)


def reachable(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The places of all pieces, and of the candidates that the chain from the start of their file reaches."""
    ends = found.groupBy("file", "block").agg(F.max(F.col("at") + F.col("size")).alias("bytes"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    base = ends.select("file", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base"))
    order = Window.partitionBy("file").orderBy("offset")
    placed = found.select("file", "block", "at", "next").join(base, ["file", "block"]).select(
        "file", "block", "at", (F.col("base") + F.col("at")).alias("offset"), (F.col("base") + F.col("at") + F.col("next")).alias("next")
    )
    # Where each candidate is followed by its successor, a whole run of them is one pointer.
    broken = (F.lag("next").over(order).isNull() | (F.lag("next").over(order) != F.col("offset"))).cast("int")
    placed = settle(placed.withColumn("broken", broken).withColumn("run", F.sum("broken").over(order)), "warc-candidates")
    exits = placed.groupBy("file", "run").agg(F.max_by("next", "offset").alias("next"))
    entry = placed.select("file", F.col("offset").alias("next"), F.col("run").alias("to"), F.col("offset").alias("entry"))
    jumps = settle(exits.join(entry, ["file", "next"]).select("file", "run", "to", "entry"), "warc-jumps")
    reached = placed.filter("offset = 0").select("file", "run", F.col("offset").alias("entry"))
    while not jumps.isEmpty():
        step = reached.join(jumps.withColumnRenamed("entry", "lands"), ["file", "run"]).select("file", F.col("to").alias("run"), F.col("lands").alias("entry"))
        reached = settle(reached.union(step).distinct(), "warc-reached")
        second = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("further"), F.col("entry").alias("lands"))
        jumps = settle(jumps.join(second, ["file", "to"]).select("file", "run", F.col("further").alias("to"), F.col("lands").alias("entry")), "warc-jumps")
    start = reached.groupBy("file", "run").agg(F.min("entry").alias("entry"))
    return placed, placed.join(start, ["file", "run"]).filter("offset >= entry").select("file", "block", "at", "offset", "next")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in ``folder``.

    Returns ``type``, ``record_id``, ``refers_to``, ``uri``, ``digest`` (as
    the header says), ``payload_bytes``, ``payload_digest`` (computed; null
    for revisits) and, if wanted, ``payload``.
    """
    found = candidates(spark, folder, payloads)
    if not payloads:
        found = settle(found, "warc-index")
    places, records = reachable(found)
    records = settle(records, "warc-records")
    here = ["file", "block", "at"]
    torn = settle(found.filter("missing > 0").select(*here).join(records, here), "warc-torn")
    found = found.filter("missing = 0").join(records, here, "left_semi")
    if not torn.isEmpty():
        found = found.union(torn_records(spark, folder, places, torn, payloads))
    return found.drop("file", "block", "at", "size", "next", "missing")
