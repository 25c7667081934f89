"""Column expressions that read event payloads.

A payload is parsed once into ``map<string,string>``: keys are the top-level
JSON field names, values the field text (strings as sent, numbers and nested
objects as JSON text, JSON null as null).  A body that is not a JSON object
parses to null.  Every other rule in the library reads fields from that map,
so one JSON parse serves field presence, typing and drift reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYLOAD_TYPE = T.MapType(T.StringType(), T.StringType())

# Names under which a payload may carry its id: the canonical one first,
# then the sales and inventory ids of the older documented shape.
ID_FIELDS = ("event_id", "transaction_id", "inventory_event_id")

# ISO-8601 date and time with optional fraction and optional Z or +-HH:MM.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
ISO_ZONE = r"(Z|[+-]\d{2}:\d{2})$"
INTEGER_TEXT = r"^-?\d+$"
NUMBER_TEXT = r"^-?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Event types of the documented shape and their canonical names.
TYPE_ALIASES = {"SALES_EVENT": "SALE", "INVENTORY_EVENT": "INVENTORY"}
CANONICAL_TYPES = ("SALE", "INVENTORY", "RETURN")

# Stream that carries each canonical event type.
STREAM_OF_TYPE = {"SALE": "sales", "INVENTORY": "inventory", "RETURN": "returns"}
TYPE_OF_STREAM = {v: k for k, v in STREAM_OF_TYPE.items()}

# Inventory status words of the documented shape and their canonical values.
STATUS_ALIASES = {"LOW": "LOW_STOCK", "OK": "NORMAL"}


def parse_payload(text: Column) -> Column:
    """Parse JSON text to a field map; null unless the text is exactly one JSON object.

    A parser that reads one object ignores what follows it.  The text is read
    as the first of two items of a list instead, with a mark as the second: the
    mark is only found there if the text is one whole item.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    marked = F.concat(F.lit("["), text, F.lit(', {"\\u0000end": ""}]'))
    items = F.from_json(marked, T.ArrayType(PAYLOAD_TYPE), strict)
    whole = lambda found: (F.size(found) == 2) & F.map_contains_key(F.get(found, 1), F.lit("\0end"))
    # The list is a lambda's argument so that the text is parsed once for both uses.
    return F.get(F.transform(F.array(items), lambda found: F.when(whole(found), F.get(found, 0))), 0)


def field(payload: Column, name: str) -> Column:
    return payload.getItem(name)


def has_field(payload: Column, name: str) -> Column:
    return F.map_contains_key(payload, name)


def first_field(payload: Column, *names: str) -> Column:
    return F.coalesce(*[field(payload, n) for n in names])


def event_id_of(payload: Column) -> Column:
    """The payload's id: event_id, else transaction_id or inventory_event_id."""
    return first_field(payload, *ID_FIELDS)


def event_time_text(payload: Column) -> Column:
    """The sent event time: event_time, else the documented event_timestamp."""
    return first_field(payload, "event_time", "event_timestamp")


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text to a UTC timestamp; other layouts, empty or null give null.

    Text without a zone is read as UTC whatever the session zone is.
    """
    zoned = F.when(text.rlike(ISO_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TIME), F.try_to_timestamp(zoned))


def normalize_event_type(raw: Column) -> Column:
    """Trim and upper-case; map documented-shape names to canonical ones."""
    t = F.upper(F.trim(raw))
    expr = t
    for alias, canonical in TYPE_ALIASES.items():
        expr = F.when(t == alias, F.lit(canonical)).otherwise(expr)
    return expr


def target_stream(raw_type: Column) -> Column:
    """Stream an event belongs on, from its type; null for unknown types."""
    t = normalize_event_type(raw_type)
    expr = F.lit(None).cast("string")
    for typ, stream in STREAM_OF_TYPE.items():
        expr = F.when(t == typ, F.lit(stream)).otherwise(expr)
    return expr


def normalize_stock_status(stock_status: Column, documented_status: Column) -> Column:
    """Canonical stock flag, taking the documented LOW/OK word when needed."""
    mapped = documented_status
    for alias, canonical in STATUS_ALIASES.items():
        mapped = F.when(documented_status == alias, F.lit(canonical)).otherwise(mapped)
    return F.coalesce(stock_status, mapped)


def as_int(text: Column) -> Column:
    """A JSON integer or a string holding one; anything else gives null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def as_double(text: Column) -> Column:
    """A finite JSON number or numeric string; anything else gives null."""
    value = F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def bad_number(text: Column, converted: Column) -> Column:
    """True when a present, non-null value could not be converted."""
    return text.isNotNull() & converted.isNull()
