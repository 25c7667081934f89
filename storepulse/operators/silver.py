"""Silver: typed, deduplicated event tables, one per event kind.

One small specification per kind lists its fields and how each is read from
the payload; the same code builds sales, inventory and returns, in batch or
on a stream.  Deduplication keeps one row per ``event_id``: the latest
``event_timestamp`` (nulls last), then the latest arrival, then the greatest
raw text.  Records without any id get a stand-in id from their position or
file, so they are never merged with each other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions import payload as P
from storepulse.operators import records as R


@dataclass(frozen=True)
class Kind:
    name: str
    stream: str
    event_type: str
    # (column, reader) where reader is "text", "int" or "double", and the
    # payload names it is read from, first match wins.
    fields: tuple

    @property
    def columns(self) -> list[str]:
        return [c for c, _, _ in self.fields]


_COMMON = (
    ("store_id", "text", ("store_id",)),
    ("product_id", "text", ("product_id",)),
    ("product_name", "text", ("product_name",)),
    ("category", "text", ("category",)),
)

SALES = Kind(
    "sales",
    "sales",
    "SALE",
    _COMMON
    + (
        ("customer_id", "text", ("customer_id",)),
        ("quantity", "int", ("quantity",)),
        ("unit_price", "double", ("unit_price",)),
        ("total_amount", "double", ("total_amount",)),
        ("payment_method", "text", ("payment_method",)),
        ("channel", "text", ("channel",)),
    ),
)

INVENTORY = Kind(
    "inventory",
    "inventory",
    "INVENTORY",
    _COMMON
    + (
        ("stock_on_hand", "int", ("stock_on_hand", "inventory_remaining")),
        ("reorder_level", "int", ("reorder_level",)),
        ("stock_status", "status", ("stock_status", "inventory_status")),
    ),
)

RETURNS = Kind(
    "returns",
    "returns",
    "RETURN",
    _COMMON
    + (
        ("customer_id", "text", ("customer_id",)),
        ("quantity", "int", ("quantity",)),
        ("return_reason", "text", ("return_reason",)),
        ("refund_amount", "double", ("refund_amount",)),
    ),
)

KINDS = {k.name: k for k in (SALES, INVENTORY, RETURNS)}

HEAD = ["event_id", "event_type", "event_time"]
TAIL = ["event_timestamp", "event_date"]
LINEAGE = ["_source_file", "_bronze_read_ts", "_silver_processed_ts"]
# Stored with every Silver row so a later merge can re-decide the survivor.
MERGE_KEYS = ["_arrival", "_raw"]


def silver_columns(kind: Kind) -> list[str]:
    return HEAD + kind.columns + TAIL


_READER_TYPES = {"text": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType(), "status": T.StringType()}


def stored_schema(kind: Kind) -> T.StructType:
    """Schema of a stored Silver table of ``kind`` (published columns, lineage, merge keys)."""
    fields = [T.StructField(c, T.StringType()) for c in HEAD]
    fields += [T.StructField(c, _READER_TYPES[reader]) for c, reader, _ in kind.fields]
    fields += [T.StructField("event_timestamp", T.TimestampType()), T.StructField("event_date", T.DateType())]
    fields += [
        T.StructField("_source_file", T.StringType()),
        T.StructField("_bronze_read_ts", T.TimestampType()),
        T.StructField("_silver_processed_ts", T.TimestampType()),
        T.StructField("_arrival", T.TimestampType()),
        T.StructField("_raw", T.StringType()),
    ]
    return T.StructType(fields)


def read_field(payload: Column, reader: str, names: tuple) -> Column:
    if reader == "text":
        return P.first_field(payload, *names)
    if reader == "int":
        return P.as_int(P.first_field(payload, *names))
    if reader == "double":
        return P.as_double(P.first_field(payload, *names))
    if reader == "status":
        return P.normalize_stock_status(P.field(payload, names[0]), P.field(payload, names[1]))
    raise ValueError(reader)


def stand_in_id(record_ref: Column) -> Column:
    """Id for a record that carries none: stable per position or file."""
    return F.concat(F.lit("generated:"), record_ref)


def typed_events(records: DataFrame, kind: Kind, keep: list[str] | None = None) -> DataFrame:
    """Type the records of one kind; one row per record.

    Keeps ``arrival``, ``raw`` and ``record_ref`` for deduplication and
    lineage, plus any ``keep`` columns of the records.  ``_parsed`` tells
    whether the record is a JSON object; callers drop the others after
    deduplication, because a filter on the payload placed earlier would be
    pushed below the parse and make Spark parse every body twice.
    """
    p = F.col("payload")
    event_time = P.event_time_text(p)
    ts = P.parse_event_time(event_time)
    cols = [
        F.coalesce(P.event_id_of(p), stand_in_id(F.col("record_ref"))).alias("event_id"),
        P.normalize_event_type(P.field(p, "event_type")).alias("event_type"),
        event_time.alias("event_time"),
    ]
    cols += [read_field(p, reader, names).alias(c) for c, reader, names in kind.fields]
    cols += [ts.alias("event_timestamp"), F.to_date(ts).alias("event_date")]
    return records.select(
        *cols, F.col("arrival"), F.col("raw"), F.col("record_ref"), p.isNotNull().alias("_parsed"),
        *[F.col(c) for c in keep or []],
    )


def latest_parsed(typed: DataFrame) -> DataFrame:
    """Survivor per id among parseable records."""
    return keep_latest(typed).filter(F.col("_parsed")).drop("_parsed")


def keep_latest(typed: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per ``key``: latest event time (nulls last), arrival, raw text.

    A single aggregation on the key: Spark combines on the map side, then
    shuffles one candidate per key and partition.
    """
    order = ["event_timestamp", "arrival", "raw"]
    rest = [c for c in typed.columns if c not in order and c != key]
    winner = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("w")
    out = typed.groupBy(key).agg(winner)
    return out.select(key, *[F.col(f"w.{c}").alias(c) for c in order + rest])


def with_lineage(df: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Source position or file, and read and processing times."""
    stamp = run_ts if run_ts is not None else F.current_timestamp()
    return df.withColumns(
        {
            "_source_file": F.col("record_ref"),
            "_bronze_read_ts": stamp,
            "_silver_processed_ts": stamp,
        }
    )


def build_silver(records: DataFrame, kind: Kind, run_ts: Column | None = None) -> DataFrame:
    """Silver rows of one kind, with lineage columns, from Bronze records."""
    latest = latest_parsed(typed_events(records, kind))
    return to_stored(with_lineage(latest, run_ts), kind)


def to_stored(df: DataFrame, kind: Kind) -> DataFrame:
    """Stored Silver layout: published columns, lineage, arrival and raw text."""
    return df.select(
        *silver_columns(kind), *LINEAGE, F.col("arrival").alias("_arrival"), F.col("raw").alias("_raw")
    )


def from_stored(df: DataFrame) -> DataFrame:
    """Stored Silver rows in the shape ``keep_latest`` ranks."""
    return df.withColumnRenamed("_arrival", "arrival").withColumnRenamed("_raw", "raw").withColumnRenamed(
        "_source_file", "record_ref"
    )


def silver_from_sources(hub: DataFrame, files: DataFrame, kind: Kind, run_ts: Column | None = None) -> DataFrame:
    records = R.bronze_records(hub, files, streams=[kind.stream], distinct=False)
    return build_silver(records, kind, run_ts)


# DuckDB statement of the Silver rules over the raw input tables, used by the
# tests as an independent check.  ``{stream}`` is the stream name.
SILVER_RECORDS_SQL = r"""
WITH recs AS (
    SELECT DISTINCT concat_ws(':', stream, partition_id, CAST(sequence_number AS VARCHAR)) AS record_ref,
           body AS raw, enqueued_time AS arrival
    FROM hub_messages WHERE stream = '{stream}'
    UNION ALL
    SELECT path, content, modified_at FROM landed_files
    WHERE {files} AND starts_with(path, 'bronze/{stream}/') AND ends_with(path, '.json')
), objs AS (
    SELECT record_ref, raw, arrival FROM recs
    WHERE json_valid(raw) AND json_type(raw) = 'OBJECT'
), f AS (
    SELECT record_ref, raw, arrival,
        coalesce(json_extract_string(raw, '$.event_id'), json_extract_string(raw, '$.transaction_id'),
                 json_extract_string(raw, '$.inventory_event_id')) AS sent_id,
        upper(trim(json_extract_string(raw, '$.event_type'))) AS t,
        coalesce(json_extract_string(raw, '$.event_time'), json_extract_string(raw, '$.event_timestamp')) AS et
    FROM objs
), typed AS (
    SELECT *,
        coalesce(sent_id, 'generated:' || record_ref) AS event_id,
        CASE t WHEN 'SALES_EVENT' THEN 'SALE' WHEN 'INVENTORY_EVENT' THEN 'INVENTORY' ELSE t END AS event_type,
        et AS event_time,
        CASE WHEN regexp_full_match(et, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})?')
             THEN TRY_CAST(CASE WHEN regexp_matches(et, '(Z|[+-]\d{{2}}:\d{{2}})$') THEN et ELSE et || 'Z' END AS TIMESTAMPTZ)
        END AS event_timestamp
    FROM f
)
"""


def _duck_text(name: str) -> str:
    return f"json_extract_string(raw, '$.{name}')"


def _duck_int(*names: str) -> str:
    text = "coalesce(" + ", ".join(_duck_text(n) for n in names) + ")" if len(names) > 1 else _duck_text(names[0])
    return f"CASE WHEN regexp_full_match({text}, '-?\\d+') THEN TRY_CAST({text} AS INTEGER) END"


def _duck_double(name: str) -> str:
    text = _duck_text(name)
    kind = f"json_type(raw, '$.{name}')"
    value = (
        f"CASE WHEN {kind} IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') "
        f"OR ({kind} = 'VARCHAR' AND regexp_full_match({text}, '-?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')) "
        f"THEN TRY_CAST({text} AS DOUBLE) END"
    )
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def silver_duckdb_sql(kind: Kind, with_files: bool = True) -> str:
    """DuckDB query returning the Silver rows of ``kind`` (published columns).

    ``with_files=False`` leaves the landed files out (the stream alone).
    """
    cols = []
    for c, reader, names in kind.fields:
        if reader == "text":
            cols.append(f"{_duck_text(names[0])} AS {c}")
        elif reader == "int":
            cols.append(f"{_duck_int(*names)} AS {c}")
        elif reader == "double":
            cols.append(f"{_duck_double(names[0])} AS {c}")
        else:
            cols.append(
                f"coalesce({_duck_text(names[0])}, CASE {_duck_text(names[1])} WHEN 'LOW' THEN 'LOW_STOCK' "
                f"WHEN 'OK' THEN 'NORMAL' ELSE {_duck_text(names[1])} END) AS {c}"
            )
    body = SILVER_RECORDS_SQL.format(stream=kind.stream, files="true" if with_files else "false")
    select = ", ".join(["event_id", "event_type", "event_time"] + cols)
    out = ", ".join(silver_columns(kind))
    return (
        body
        + f""", ranked AS (
    SELECT {select}, event_timestamp, CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date,
        row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp DESC NULLS LAST,
                           arrival DESC, raw DESC) AS rn
    FROM typed
)
SELECT {out} FROM ranked WHERE rn = 1"""
    )


SILVER_SALES_SQL = silver_duckdb_sql(SALES)
SILVER_INVENTORY_SQL = silver_duckdb_sql(INVENTORY)
SILVER_RETURNS_SQL = silver_duckdb_sql(RETURNS)
