"""Data quality: standardisation, validation, null handling and checks.

Rules read the same parsed payload map as Silver, so a record judged valid
here is exactly one Silver can type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import payload as P
from storepulse.functions.money import exact, line_total
from storepulse.operators import records as R
from storepulse.operators import silver as S
from storepulse.operators.silver import stand_in_id

# Numeric payload fields and the Silver reader that converts each.
INT_FIELDS = ("quantity", "stock_on_hand", "inventory_remaining", "reorder_level")
MONEY_FIELDS = ("unit_price", "total_amount", "refund_amount")

# Rules of the quality report, and the streams each applies to.
COMMON_RULES = ("bad_json", "bad_time", "missing_store", "missing_product", "wrong_type", "bad_number", "duplicate_id")
STREAM_RULES = {
    "sales": COMMON_RULES + ("bad_quantity", "bad_money", "total_mismatch"),
    "inventory": COMMON_RULES + ("null_stock", "null_reorder_level", "flag_mismatch"),
    "returns": COMMON_RULES + ("bad_quantity", "bad_money"),
}
STREAMS = ("sales", "inventory", "returns")

DESCRIPTIVE = ("product_name", "category", "payment_method", "channel", "return_reason")


def trim_ws(text: Column) -> Column:
    """Remove leading and trailing white space (not only spaces)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def blank_to_null(text: Column) -> Column:
    return F.when(trim_ws(text) != "", text)


def is_blank(text: Column) -> Column:
    return text.isNull() | (trim_ws(text) == "")


# --- standardisation ------------------------------------------------------


def standardize_events(hub: DataFrame) -> DataFrame:
    """Both payload shapes mapped onto canonical fields, text trimmed."""
    from storepulse.operators.bronze import parsed_then_distinct

    p = F.col("payload")
    raw_type = trim_ws(P.field(p, "event_type"))
    documented = F.lower(raw_type).isin("sales_event", "inventory_event")

    def text(*names: str) -> Column:
        return trim_ws(P.first_field(p, *names))

    status = P.normalize_stock_status(text("stock_status"), text("inventory_status"))
    rows = parsed_then_distinct(hub, [
        "stream",
        "partition_id",
        "sequence_number",
        F.when(documented, F.lit("documented")).otherwise(F.lit("canonical")).alias("shape"),
        text(*P.ID_FIELDS).alias("event_id"),
        P.normalize_event_type(raw_type).alias("event_type"),
        text("event_time", "event_timestamp").alias("event_time"),
        text("store_id").alias("store_id"),
        text("product_id").alias("product_id"),
        text("product_name").alias("product_name"),
        text("category").alias("category"),
        text("customer_id").alias("customer_id"),
        text("stock_on_hand", "inventory_remaining").alias("stock_on_hand"),
        status.alias("stock_status"),
        p.isNotNull().alias("_parsed"),
    ])
    return rows.filter(F.col("_parsed")).drop("_parsed")


# --- validation -----------------------------------------------------------


def _converted(p: Column) -> dict[str, Column]:
    out = {f: P.as_int(P.field(p, f)) for f in INT_FIELDS}
    out.update({f: P.as_double(P.field(p, f)) for f in MONEY_FIELDS})
    return out


def record_rules() -> dict[str, Column]:
    """Every rule as a boolean column over a Bronze record's ``stream`` and ``payload``: true if it fails."""
    p = F.col("payload")
    parsed = p.isNotNull()
    conv = _converted(p)
    stream = F.col("stream")
    ts = P.parse_event_time(P.event_time_text(p))
    expected_type = F.lit(None).cast("string")
    for typ, s in P.STREAM_OF_TYPE.items():
        expected_type = F.when(stream == s, F.lit(typ)).otherwise(expected_type)
    etype = P.normalize_event_type(P.field(p, "event_type"))
    bad_number = F.lit(False)
    for f in INT_FIELDS + MONEY_FIELDS:
        bad_number = bad_number | P.bad_number(P.field(p, f), conv[f])
    qty = conv["quantity"]
    money_negative = (conv["unit_price"] < 0) | (conv["total_amount"] < 0) | (conv["refund_amount"] < 0)
    sale_or_return = stream.isin("sales", "returns")
    expected_total = line_total(qty, conv["unit_price"])
    stock = F.coalesce(conv["stock_on_hand"], conv["inventory_remaining"])
    reorder = conv["reorder_level"]
    flag = P.normalize_stock_status(P.field(p, "stock_status"), P.field(p, "inventory_status"))
    expected_flag = F.when(stock <= reorder, F.lit("LOW_STOCK")).otherwise(F.lit("NORMAL"))

    def when_parsed(cond: Column) -> Column:
        return parsed & F.coalesce(cond, F.lit(False))

    return {
        "bad_json": ~parsed,
        "bad_time": when_parsed(ts.isNull()),
        "missing_store": when_parsed(is_blank(P.field(p, "store_id"))),
        "missing_product": when_parsed(is_blank(P.field(p, "product_id"))),
        "wrong_type": when_parsed(expected_type.isNull() | etype.isNull() | (etype != expected_type)),
        "bad_number": when_parsed(bad_number),
        "bad_quantity": when_parsed(sale_or_return & (qty <= 0)),
        "bad_money": when_parsed(money_negative),
        "total_mismatch": when_parsed(
            (stream == "sales")
            & qty.isNotNull()
            & conv["unit_price"].isNotNull()
            & conv["total_amount"].isNotNull()
            & (F.abs(exact(conv["total_amount"]) - exact(expected_total)) > F.lit(0.005))
        ),
        "null_stock": when_parsed((stream == "inventory") & stock.isNull()),
        "null_reorder_level": when_parsed((stream == "inventory") & reorder.isNull()),
        "flag_mismatch": when_parsed(
            (stream == "inventory")
            & stock.isNotNull()
            & reorder.isNotNull()
            & (flag.isNull() | (F.upper(trim_ws(flag)) != expected_flag))
        ),
    }


def record_checks(records: DataFrame) -> DataFrame:
    """Bronze records with their Silver id and a flag ``rule_<name>`` for every rule."""
    payload = F.col("payload")
    silver_id = F.when(payload.isNotNull(), F.coalesce(P.event_id_of(payload), stand_in_id(F.col("record_ref"))))
    return records.select(
        "source", "record_ref", "stream", "raw", "arrival", "landing_date", silver_id.alias("silver_id"),
        *[failed.alias(f"rule_{name}") for name, failed in record_rules().items()],
    )


VALIDATION_REASONS = (
    "bad_json",
    "bad_time",
    "missing_store",
    "missing_product",
    "wrong_type",
    "bad_number",
    "bad_quantity",
    "bad_money",
)


def failure_reasons() -> Column:
    """Sorted names of the validation rules that a Bronze record fails."""
    rules = record_rules()
    return F.array_compact(F.array(*[F.when(rules[r], F.lit(r)) for r in sorted(VALIDATION_REASONS)]))


def validate_events(records: DataFrame) -> DataFrame:
    """Each Bronze record with its sorted failure reasons and a valid flag."""
    checked = records.withColumn("reasons", failure_reasons())
    return checked.select(
        "source", "record_ref", "stream", (F.size("reasons") == 0).alias("valid"), "reasons", "raw", "arrival"
    )


def quarantined(checked: DataFrame) -> DataFrame:
    """The invalid ones among checked records, each once.

    Texts of valid records are not shuffled.  The invalid ones are picked after
    the repeats are dropped: Spark would move an earlier filter below the checks,
    where every rule parses the text again.
    """
    texts = checked.withColumn("raw", F.when(~F.col("valid"), F.col("raw")))
    return texts.dropDuplicates(["stream", "record_ref"]).filter(~F.col("valid"))


def valid_silver(checked: DataFrame, kind: S.Kind) -> DataFrame:
    """Silver rows of one kind from the valid ones among checked records that have their ``payload``."""
    valid = checked.filter(F.col("valid") & (F.col("stream") == kind.stream))
    return S.build_silver(valid, kind)


def quality_report(records: DataFrame) -> DataFrame:
    """Checked and failed records per stream and rule; a repeated delivery counts once.

    Repeats are dropped after the checks, so that no bodies are shuffled.
    """
    checks = record_checks(records).filter(F.col("stream").isin(*STREAMS)).drop("source", "raw", "arrival", "landing_date")
    checks = checks.dropDuplicates(["stream", "record_ref"])
    all_rules = sorted({r for rules in STREAM_RULES.values() for r in rules if r != "duplicate_id"})
    # Records per (stream, id) are combined map-side; every record beyond
    # the first of an id is a duplicate.  This avoids a distinct count,
    # which would expand every record once more.
    per_id = (
        checks.filter(F.col("silver_id").isNotNull())
        .groupBy("stream", "silver_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("stream")
        .agg(F.sum(F.col("_n") - 1).cast("bigint").alias("duplicate_id"))
    )
    per_stream = checks.groupBy("stream").agg(
        F.count(F.lit(1)).alias("checked"),
        *[F.count_if(F.col(f"rule_{r}")).alias(r) for r in all_rules],
    ).join(per_id, "stream", "left").withColumn("duplicate_id", F.coalesce(F.col("duplicate_id"), F.lit(0)).cast("bigint"))
    applies = F.create_map(
        *[x for s, rules in STREAM_RULES.items() for x in (F.lit(s), F.array(*[F.lit(r) for r in rules]))]
    )
    stacked = per_stream.select(
        "stream",
        "checked",
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("failed")) for r in all_rules + ["duplicate_id"]])
        ).alias("r"),
    ).filter(F.array_contains(applies[F.col("stream")], F.col("r.rule")))
    return stacked.select(
        "stream",
        F.col("r.rule").alias("rule"),
        "checked",
        F.col("r.failed").alias("failed"),
        (F.col("r.failed") / F.col("checked")).alias("fail_rate"),
    )


# --- Silver-level checks ---------------------------------------------------


def handle_nulls(silver: DataFrame, text_columns=None) -> DataFrame:
    """Blanks to null, unknown labels, totals rebuilt from quantity x price.

    Customer ids, quantities, prices and stock levels are never invented.
    """
    text_columns = text_columns or [
        c for c in ("store_id", "product_id", "product_name", "category", "customer_id", "payment_method",
                    "channel", "return_reason", "stock_status") if c in silver.columns
    ]
    out = silver.withColumns({c: blank_to_null(F.col(c)) for c in text_columns})
    out = out.withColumns(
        {c: F.coalesce(F.col(c), F.lit("unknown")) for c in DESCRIPTIVE if c in out.columns}
    )
    if {"total_amount", "quantity", "unit_price"} <= set(out.columns):
        fill = F.col("total_amount").isNull() & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
        out = out.withColumn("total_filled", fill).withColumn(
            "total_amount",
            F.when(fill, line_total(F.col("quantity"), F.col("unit_price"))).otherwise(F.col("total_amount")),
        )
    return out


def sale_totals(sales: DataFrame) -> DataFrame:
    """Recomputed line totals and whether the sent total agrees."""
    rows = sales.filter(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
    expected = line_total(F.col("quantity"), F.col("unit_price"))
    return rows.select(
        "event_id",
        "quantity",
        "unit_price",
        "total_amount",
        expected.alias("expected_total"),
        F.coalesce(F.abs(exact(F.col("total_amount")) - exact(expected)) <= F.lit(0.005), F.lit(False)).alias(
            "matches"
        ),
    )


def stock_flag(inventory: DataFrame) -> DataFrame:
    """The sender's low-stock flag recomputed, and whether the sent one agrees."""
    rows = inventory.filter(F.col("stock_on_hand").isNotNull() & F.col("reorder_level").isNotNull())
    expected = F.when(F.col("stock_on_hand") <= F.col("reorder_level"), F.lit("LOW_STOCK")).otherwise(F.lit("NORMAL"))
    return rows.select(
        "event_id",
        "stock_on_hand",
        "reorder_level",
        "stock_status",
        expected.alias("expected_flag"),
        F.coalesce(F.upper(trim_ws(F.col("stock_status"))) == expected, F.lit(False)).alias("matches"),
    )


# --- references to the masters ---------------------------------------------


def clean_ref(value: Column) -> Column:
    return F.regexp_replace(F.lower(trim_ws(value)), "-", "_")


def unknown_references(silver_tables: list[DataFrame], stores: DataFrame, catalog: DataFrame) -> DataFrame:
    """Store and product ids that the masters do not know."""
    refs = None
    for df in silver_tables:
        part = df.select(
            F.explode(
                F.array(
                    F.struct(F.lit("store").alias("ref_type"), F.col("store_id").alias("value")),
                    F.struct(F.lit("product").alias("ref_type"), F.col("product_id").alias("value")),
                )
            ).alias("r")
        ).select("r.*")
        refs = part if refs is None else refs.unionByName(part)
    counted = refs.filter(F.col("value").isNotNull()).groupBy("ref_type", "value").agg(
        F.count(F.lit(1)).alias("records")
    )
    masters = stores.select(F.lit("store").alias("ref_type"), F.col("store_id").alias("master_id")).unionByName(
        catalog.select(F.lit("product").alias("ref_type"), F.col("product_id").alias("master_id"))
    ).filter(F.col("master_id").isNotNull()).distinct()
    unknown = counted.join(
        masters.withColumnRenamed("master_id", "value"), ["ref_type", "value"], "left_anti"
    ).withColumn("cleaned", clean_ref(F.col("value")))
    matched = masters.withColumnRenamed("master_id", "cleaned").withColumn("_hit", F.lit(True))
    out = unknown.join(matched, ["ref_type", "cleaned"], "left")
    return out.select(
        "ref_type",
        "value",
        "records",
        "cleaned",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("matches_after_cleanup"),
    )


def product_attribute_drift(silver_tables: list[DataFrame], catalog: DataFrame) -> DataFrame:
    """Products whose events carry several names or categories."""
    rows = None
    for df in silver_tables:
        part = df.select("product_id", trim_ws(F.col("product_name")).alias("n"), trim_ws(F.col("category")).alias("c"))
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.filter(F.col("product_id").isNotNull())
    # Distinct values first, so a product with many events sends one row per
    # distinct name or category to the collecting step.
    names = rows.select("product_id", F.col("n").alias("v"), F.lit("n").alias("k"))
    cats = rows.select("product_id", F.col("c").alias("v"), F.lit("c").alias("k"))
    values = names.unionByName(cats).distinct()
    grouped = values.groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.when((F.col("k") == "n"), F.col("v")))).alias("names"),
        F.array_sort(F.collect_list(F.when((F.col("k") == "c"), F.col("v")))).alias("categories"),
    )
    cat = catalog.select(
        "product_id",
        trim_ws(F.col("product_name")).alias("catalog_name"),
        F.col("category").alias("catalog_category"),
    )
    out = grouped.join(cat, "product_id", "left")
    return out.select(
        "product_id",
        "names",
        "categories",
        "catalog_name",
        "catalog_category",
        ((F.size("names") > 1) | (F.size("categories") > 1)).alias("drifted"),
    )


def closed_store_activity(sales: DataFrame, inventory: DataFrame, returns: DataFrame, stores: DataFrame) -> DataFrame:
    """Events dated outside their store's opening period, per store and day."""
    tagged = (
        sales.select("store_id", "event_date", F.lit("sales").alias("kind"))
        .unionByName(inventory.select("store_id", "event_date", F.lit("snapshots").alias("kind")))
        .unionByName(returns.select("store_id", "event_date", F.lit("returns").alias("kind")))
        .filter(F.col("event_date").isNotNull())
    )
    per_day = tagged.groupBy("store_id", "event_date").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("sales", "snapshots", "returns")]
    )
    joined = per_day.join(stores.select("store_id", "opened_on", "closed_on"), "store_id")
    outside = (F.col("event_date") < F.col("opened_on")) | (
        F.col("closed_on").isNotNull() & (F.col("event_date") > F.col("closed_on"))
    )
    return joined.filter(outside).select("store_id", "event_date", "sales", "snapshots", "returns")


def enrich_products(sales: DataFrame, returns: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sales and returns with catalog name, category and list price."""
    rows = sales.select(F.lit("SALE").alias("kind"), "event_id", "product_id", "quantity", "product_name").unionByName(
        returns.select(F.lit("RETURN").alias("kind"), "event_id", "product_id", "quantity", "product_name")
    )
    cat = catalog.select(
        "product_id",
        F.col("product_name").alias("catalog_name"),
        F.col("category").alias("catalog_category"),
        "base_price",
    )
    out = rows.join(cat, "product_id", "left")
    refund = F.when(F.col("kind") == "RETURN", line_total(F.col("quantity"), F.col("base_price")))
    differs = (
        F.col("product_name").isNotNull()
        & F.col("catalog_name").isNotNull()
        & (trim_ws(F.col("product_name")) != trim_ws(F.col("catalog_name")))
    )
    return out.select(
        "kind",
        "event_id",
        "product_id",
        "quantity",
        "product_name",
        "catalog_name",
        "catalog_category",
        "base_price",
        refund.alias("catalog_refund"),
        F.coalesce(differs, F.lit(False)).alias("name_differs"),
    )


def price_deviation(sales: DataFrame, catalog: DataFrame, band: float = 0.15) -> DataFrame:
    """Each sale's price against the list price; flags prices outside the band.

    The band test is done on exact decimals, so 115% of list is inside.
    """
    rows = sales.filter(F.col("unit_price").isNotNull()).select("event_id", "product_id", "event_date", "unit_price")
    out = rows.join(catalog.select("product_id", "base_price"), "product_id")
    price, base = exact(F.col("unit_price")), exact(F.col("base_price"))
    outside = F.abs(price - base) > F.lit(band).cast("decimal(10,6)") * F.abs(base)
    return out.select(
        "event_id",
        "product_id",
        "event_date",
        "unit_price",
        "base_price",
        (F.try_divide("unit_price", "base_price") - F.lit(1.0)).alias("deviation"),
        F.coalesce(outside, F.lit(False)).alias("outside_band"),
    )


def payment_status_summary(hub: DataFrame, files: DataFrame) -> DataFrame:
    """Daily count and value of sales by the older senders' payment status.

    Sales records are deduplicated exactly as Silver does; only survivors
    that carry a ``payment_status`` field are counted.
    """
    from storepulse.operators import silver as S

    records = R.bronze_records(hub, files, streams=["sales"], distinct=False)
    p = F.col("payload")
    records = records.withColumn("_has_status", P.has_field(p, "payment_status")).withColumn(
        "_status", P.field(p, "payment_status")
    )
    typed = S.typed_events(records, S.SALES, keep=["_has_status", "_status"])
    survivors = S.latest_parsed(typed).filter(F.col("_has_status"))
    return survivors.groupBy("event_date", F.upper(trim_ws(F.col("_status"))).alias("payment_status")).agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.round(F.sum(exact(F.col("total_amount"))), 2).cast("double").alias("gross"),
    )
