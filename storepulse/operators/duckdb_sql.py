"""DuckDB statements of what some jobs return, over the raw input tables.

Each statement is an independent restatement of a job's rules in another
engine; the tests compare the Spark job with it.  Views named after the raw
tables (``hub_messages``, ``landed_files``, ...) must exist.
"""

from __future__ import annotations

from storepulse.operators.gold import INVENTORY_RISK_SQL, RETURN_ANALYSIS_SQL, SALES_SUMMARY_SQL
from storepulse.operators.purchases import MATCH_RETURNS_TO_SALES_SQL
from storepulse.operators.silver import RETURNS, SILVER_INVENTORY_SQL, SILVER_RETURNS_SQL, SILVER_SALES_SQL, silver_duckdb_sql

# Files and bytes per stream and folder date of the legacy landing.
BRONZE_MANIFEST_SQL = r"""
WITH f AS (
    SELECT regexp_full_match(path, 'bronze/([^/]+)/year=(\d{4})/month=(\d{2})/day=(\d{2})/([^/]+)') AS ok,
           path, size_bytes, modified_at
    FROM landed_files
)
SELECT CASE WHEN ok THEN regexp_extract(path, '^bronze/([^/]+)/', 1) END AS stream,
       CASE WHEN ok THEN TRY_CAST(regexp_extract(path, 'year=(\d{4})', 1) || '-' ||
                                  regexp_extract(path, 'month=(\d{2})', 1) || '-' ||
                                  regexp_extract(path, 'day=(\d{2})', 1) AS DATE) END AS folder_date,
       count(*) AS files,
       count(*) FILTER (WHERE ends_with(path, '.json')) AS json_files,
       count(*) FILTER (WHERE NOT ends_with(path, '.json')) AS other_files,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       min(modified_at) AS first_modified,
       max(modified_at) AS last_modified
FROM f GROUP BY ALL
"""

# Repeated deliveries, resends and corrections per stream.
DUPLICATE_REPORT_SQL = r"""
WITH d AS (
    SELECT DISTINCT stream, partition_id, sequence_number, body FROM hub_messages
), ids AS (
    SELECT stream, body,
        CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN
            coalesce(json_extract_string(body, '$.event_id'), json_extract_string(body, '$.transaction_id'),
                     json_extract_string(body, '$.inventory_event_id')) END AS event_id
    FROM d
), per_id AS (
    SELECT stream, event_id, count(*) AS n, count(DISTINCT body) AS b FROM ids WHERE event_id IS NOT NULL GROUP BY ALL
), r AS (SELECT stream, count(*) AS rows FROM hub_messages GROUP BY ALL),
p AS (SELECT stream, count(*) AS positions, count(event_id) AS identified_positions FROM ids GROUP BY ALL),
i AS (SELECT stream, count(*) AS distinct_ids, count(*) FILTER (WHERE n >= 2) AS resent_ids,
             count(*) FILTER (WHERE b >= 2) AS changed_ids FROM per_id GROUP BY ALL)
SELECT r.stream, r.rows, p.positions, r.rows - p.positions AS repeated_rows, p.identified_positions,
       coalesce(i.distinct_ids, 0) AS distinct_ids, coalesce(i.resent_ids, 0) AS resent_ids,
       coalesce(i.changed_ids, 0) AS changed_ids
FROM r JOIN p USING (stream) LEFT JOIN i USING (stream)
"""

DUCKDB_SQL = {
    "silver_sales": SILVER_SALES_SQL,
    "silver_inventory": SILVER_INVENTORY_SQL,
    "silver_returns": SILVER_RETURNS_SQL,
    "sales_summary": SALES_SUMMARY_SQL,
    "return_analysis": RETURN_ANALYSIS_SQL,
    "inventory_risk": INVENTORY_RISK_SQL,
    "bronze_manifest": BRONZE_MANIFEST_SQL,
    "duplicate_report": DUPLICATE_REPORT_SQL,
}


def _silver(kind: str) -> str:
    from storepulse.operators import silver as S

    return f"({S.silver_duckdb_sql(S.KINDS[kind])})"


# Distinct deliveries with a JSON-object flag.
_DELIVERIES = r"""
    SELECT DISTINCT stream, partition_id, sequence_number, enqueued_time, body,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS parsed
    FROM hub_messages
"""

# ISO time text of a JSON object body (event_time, else event_timestamp) to
# a UTC timestamp, null for other layouts.
def _iso_ts(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})?') "
        f"THEN TRY_CAST(CASE WHEN regexp_matches({text}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {text} ELSE {text} || 'Z' END AS TIMESTAMPTZ) END"
    )


_ID = ("coalesce(json_extract_string(body, '$.event_id'), json_extract_string(body, '$.transaction_id'), "
       "json_extract_string(body, '$.inventory_event_id'))")
_TIME = "coalesce(json_extract_string(body, '$.event_time'), json_extract_string(body, '$.event_timestamp'))"

DECODE_EVENTS_SQL = f"""
WITH d AS ({_DELIVERIES}),
o AS (
    SELECT stream, partition_id, sequence_number, {_ID} AS sent_id,
           upper(trim(json_extract_string(body, '$.event_type'))) AS t, {_TIME} AS et,
           json_extract_string(body, '$.store_id') AS store_id, json_extract_string(body, '$.product_id') AS product_id
    FROM d WHERE parsed
)
SELECT stream, partition_id, sequence_number, true AS parsed,
       coalesce(sent_id, 'generated:' || stream || ':' || partition_id || ':' || CAST(sequence_number AS VARCHAR)) AS event_id,
       sent_id IS NULL AS id_generated,
       CASE t WHEN 'SALES_EVENT' THEN 'SALE' WHEN 'INVENTORY_EVENT' THEN 'INVENTORY' ELSE t END AS event_type,
       et AS event_time, {_iso_ts('et')} AS event_timestamp, store_id, product_id
FROM o
UNION ALL
SELECT stream, partition_id, sequence_number, false, 'generated:' || stream || ':' || partition_id || ':' ||
       CAST(sequence_number AS VARCHAR), true, NULL, NULL, NULL, NULL, NULL
FROM d WHERE NOT parsed
"""

ROUTE_EVENTS_SQL = f"""
WITH d AS ({_DELIVERIES}),
o AS (SELECT stream, partition_id, sequence_number, json_extract_string(body, '$.event_type') AS event_type FROM d WHERE parsed),
r AS (
    SELECT *, CASE upper(trim(event_type)) WHEN 'SALE' THEN 'sales' WHEN 'SALES_EVENT' THEN 'sales'
              WHEN 'INVENTORY' THEN 'inventory' WHEN 'INVENTORY_EVENT' THEN 'inventory' WHEN 'RETURN' THEN 'returns' END AS target_stream
    FROM o
)
SELECT stream, partition_id, sequence_number, event_type, target_stream,
       coalesce(target_stream IS NOT NULL AND target_stream <> stream, false) AS misrouted
FROM r
"""

INGEST_AUDIT_SQL = f"""
WITH p AS (
    SELECT stream, partition_id, sequence_number, count(*) AS deliveries, any_value(enqueued_time) AS enqueued_time,
           any_value(body) AS body
    FROM hub_messages GROUP BY ALL
), o AS (
    SELECT p.*, CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN {_TIME} END AS et FROM p
), l AS (
    SELECT *, CAST(timezone('UTC', coalesce({_iso_ts('et')}, enqueued_time)) AS DATE) AS landing FROM o
)
SELECT stream, partition_id, sequence_number, enqueued_time, TIMESTAMPTZ '2026-04-22 00:00:00+00' AS started_at,
       CASE WHEN enqueued_time < TIMESTAMPTZ '2026-04-22 00:00:00+00' THEN 'OLD_REPLAY' ELSE 'LIVE' END AS event_status,
       'bronze/' || stream || '/year=' || strftime(landing, '%Y') || '/month=' || strftime(landing, '%m') ||
       '/day=' || strftime(landing, '%d') AS landing_folder,
       deliveries
FROM l
"""

LATEST_DELIVERY_SQL = f"""
WITH d AS ({_DELIVERIES}),
o AS (
    SELECT stream, partition_id, sequence_number, enqueued_time, body, {_ID} AS event_id, {_TIME} AS et
    FROM d WHERE parsed
), l AS (
    SELECT *, CAST(timezone('UTC', coalesce({_iso_ts('et')}, enqueued_time)) AS DATE) AS landing_date
    FROM o WHERE event_id IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY stream, landing_date, event_id
                                 ORDER BY enqueued_time DESC, partition_id DESC, sequence_number DESC, body DESC) AS rn,
           count(*) OVER (PARTITION BY stream, landing_date, event_id) AS deliveries
    FROM l
)
SELECT stream, landing_date, event_id, body, enqueued_time AS last_enqueued_time, deliveries FROM r WHERE rn = 1
"""

STREAM_THROUGHPUT_SQL = """
WITH p AS (
    SELECT stream, partition_id, sequence_number, count(*) AS copies, any_value(enqueued_time) AS enqueued_time,
           any_value(body) AS body
    FROM hub_messages GROUP BY ALL
)
SELECT stream, date_trunc('hour', enqueued_time) AS hour, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS deliveries,
       CAST(sum(octet_length(encode(body))) AS BIGINT) AS body_bytes,
       count(*) FILTER (WHERE enqueued_time < TIMESTAMPTZ '2026-04-22 00:00:00+00') AS replays,
       count(*) FILTER (WHERE NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) AS unparseable
FROM p GROUP BY ALL
"""

LEGACY_FILE_IMPORT_SQL = r"""
WITH f AS (
    SELECT path, content, CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' ELSE false END AS parsed,
           regexp_full_match(path, 'bronze/([^/]+)/year=(\d{4})/month=(\d{2})/day=(\d{2})/([^/]+)') AS ok
    FROM landed_files WHERE ends_with(path, '.json')
), o AS (
    SELECT path,
        coalesce(json_extract_string(content, '$.event_id'), json_extract_string(content, '$.transaction_id'),
                 json_extract_string(content, '$.inventory_event_id')) AS event_id,
        json_extract_string(content, '$.event_type') AS event_type,
        coalesce(json_extract_string(content, '$.event_time'), json_extract_string(content, '$.event_timestamp')) AS event_time,
        json_extract_string(content, '$.store_id') AS store_id, json_extract_string(content, '$.product_id') AS product_id,
        json_extract_string(content, '$.customer_id') AS customer_id
    FROM f WHERE parsed
)
SELECT f.path, CASE WHEN ok THEN regexp_extract(f.path, '^bronze/([^/]+)/', 1) END AS stream,
       CASE WHEN ok THEN TRY_CAST(regexp_extract(f.path, 'year=(\d{4})', 1) || '-' || regexp_extract(f.path, 'month=(\d{2})', 1)
                                  || '-' || regexp_extract(f.path, 'day=(\d{2})', 1) AS DATE) END AS folder_date,
       regexp_extract(f.path, '([^/]*)\.json$', 1) AS file_name, parsed,
       o.event_id, o.event_type, o.event_time, o.store_id, o.product_id, o.customer_id
FROM f LEFT JOIN o USING (path)
"""

CHANNEL_SALES_MIX_SQL = f"""
WITH g AS (
    SELECT event_date, channel, payment_method, count(*) AS sales_count, CAST(sum(quantity) AS BIGINT) AS units,
           sum(CAST(total_amount AS DECIMAL(28,6))) AS g
    FROM {_silver('sales')} s WHERE event_date IS NOT NULL GROUP BY ALL
)
SELECT event_date, channel, payment_method, sales_count, units, CAST(round(g, 2) AS DOUBLE) AS gross,
       CASE WHEN sum(g) OVER (PARTITION BY event_date) <> 0
            THEN CAST(round(g, 2) AS DOUBLE) / CAST(round(sum(g) OVER (PARTITION BY event_date), 2) AS DOUBLE) END AS day_share
FROM g
"""

RETURN_RATES_SQL = f"""
WITH s AS (SELECT product_id, sum(quantity) AS sold, sum(CAST(total_amount AS DECIMAL(28,6))) AS gross
           FROM {_silver('sales')} x WHERE product_id IS NOT NULL GROUP BY ALL),
r AS (SELECT product_id, sum(quantity) AS returned, sum(CAST(refund_amount AS DECIMAL(28,6))) AS refunds
      FROM {_silver('returns')} y WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT product_id, CAST(coalesce(sold, 0) AS BIGINT) AS units_sold, CAST(coalesce(returned, 0) AS BIGINT) AS units_returned,
       CAST(round(coalesce(gross, 0), 2) AS DOUBLE) AS gross, CAST(round(coalesce(refunds, 0), 2) AS DOUBLE) AS refunds,
       CASE WHEN coalesce(sold, 0) <> 0 THEN coalesce(returned, 0) / sold END AS return_rate
FROM s FULL OUTER JOIN r USING (product_id)
"""

STORE_PERFORMANCE_SQL = f"""
WITH s AS (
    SELECT store_id, event_date, count(*) AS sales_count, sum(quantity) AS units, count(DISTINCT customer_id) AS customers,
           sum(CAST(total_amount AS DECIMAL(28,6))) AS g
    FROM {_silver('sales')} x WHERE event_date IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL
), r AS (
    SELECT store_id, event_date, sum(CAST(refund_amount AS DECIMAL(28,6))) AS rf
    FROM {_silver('returns')} y WHERE event_date IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL
), j AS (
    SELECT store_id, event_date, coalesce(sales_count, 0) AS sales_count, CAST(coalesce(units, 0) AS BIGINT) AS units,
           coalesce(customers, 0) AS customers, round(coalesce(g, 0), 2) AS g2, round(coalesce(rf, 0), 2) AS r2
    FROM s FULL OUTER JOIN r USING (store_id, event_date)
)
SELECT store_id, event_date, sales_count, units, customers, CAST(g2 AS DOUBLE) AS gross, CAST(r2 AS DOUBLE) AS refunds,
       CAST(g2 - r2 AS DOUBLE) AS net, CASE WHEN sales_count > 0 THEN CAST(g2 AS DOUBLE) / sales_count END AS average_sale,
       CAST(rank() OVER (PARTITION BY event_date ORDER BY g2 - r2 DESC) AS INTEGER) AS net_rank
FROM j
"""

REVENUE_SUMMARY_SQL = f"""
WITH rows AS (
    SELECT event_date, category, CAST(total_amount AS DECIMAL(28,6)) AS g, CAST(NULL AS DECIMAL(28,6)) AS r
    FROM {_silver('sales')} x WHERE event_date IS NOT NULL
    UNION ALL
    SELECT event_date, category, NULL, CAST(refund_amount AS DECIMAL(28,6)) FROM {_silver('returns')} y WHERE event_date IS NOT NULL
), a AS (
    SELECT CASE grouping(event_date, category) WHEN 0 THEN 'category' WHEN 1 THEN 'day' ELSE 'total' END AS level,
           event_date, category, round(coalesce(sum(g), 0), 2) AS g2, round(coalesce(sum(r), 0), 2) AS r2
    FROM rows GROUP BY ROLLUP (event_date, category)
)
SELECT level, event_date, category, CAST(g2 AS DOUBLE) AS gross, CAST(r2 AS DOUBLE) AS refunds, CAST(g2 - r2 AS DOUBLE) AS net FROM a
"""

TOP_PRODUCTS_SQL = f"""
WITH p AS (
    SELECT product_id, sum(CAST(total_amount AS DECIMAL(28,6))) AS rev, sum(quantity) AS units
    FROM {_silver('sales')} x WHERE product_id IS NOT NULL GROUP BY ALL
), t AS (SELECT sum(rev) AS total FROM p)
SELECT CAST(row_number() OVER (ORDER BY round(coalesce(rev, 0), 2) DESC, product_id) AS INTEGER) AS position, product_id,
       CAST(round(coalesce(rev, 0), 2) AS DOUBLE) AS revenue, CAST(coalesce(units, 0) AS BIGINT) AS units,
       CASE WHEN total <> 0 THEN CAST(rev AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM p, t ORDER BY position LIMIT 10
"""

_AS_OF = f"(SELECT max(event_date) FROM {_silver('sales')} z)"

_RISK = f"""
    SELECT *, CASE WHEN stock_on_hand <= 0 THEN 'OUT_OF_STOCK' WHEN stock_on_hand <= reorder_level THEN 'LOW_STOCK'
                   ELSE 'HEALTHY' END AS inventory_status
    FROM {_silver('inventory')} i
"""

_CURRENT = f"""
    SELECT store_id, product_id, event_id, event_timestamp, stock_on_hand, reorder_level, inventory_status FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY event_timestamp DESC, event_id DESC) AS rn
        FROM ({_RISK}) k WHERE event_timestamp IS NOT NULL AND event_date <= {_AS_OF}
    ) WHERE rn = 1
"""

CURRENT_STOCK_SQL = _CURRENT

REPLENISHMENT_NEEDS_SQL = f"""
SELECT store_id, count(*) AS products_to_reorder, count(*) FILTER (WHERE stock_on_hand <= 0) AS out_of_stock_products,
       CAST(sum(2 * reorder_level - stock_on_hand) AS BIGINT) AS units_needed
FROM ({_CURRENT}) c
WHERE stock_on_hand IS NOT NULL AND reorder_level IS NOT NULL AND stock_on_hand <= reorder_level
GROUP BY ALL
"""

PRODUCT_STOCKOUT_RISK_SQL = f"""
WITH w AS (
    SELECT store_id, product_id, sum(quantity) AS u FROM {_silver('sales')} x
    WHERE event_date BETWEEN {_AS_OF} - 6 AND {_AS_OF} GROUP BY ALL
), j AS (
    SELECT c.store_id, c.product_id, c.stock_on_hand, CAST(coalesce(w.u, 0) AS BIGINT) AS week_units
    FROM ({_CURRENT}) c LEFT JOIN w ON c.store_id = w.store_id AND c.product_id = w.product_id
)
SELECT store_id, product_id, stock_on_hand, week_units, week_units / 7.0 AS daily_demand,
       CASE WHEN stock_on_hand IS NOT NULL AND week_units <> 0 THEN stock_on_hand * 7.0 / week_units END AS days_of_cover,
       CASE WHEN stock_on_hand <= 0 THEN 'OUT' WHEN week_units > 0 AND stock_on_hand * 7 <= week_units * 3 THEN 'HIGH'
            WHEN week_units > 0 AND stock_on_hand <= week_units THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM j
"""

TRENDING_PRODUCTS_SQL = f"""
WITH r AS (SELECT * FROM {_silver('sales')} x WHERE product_id IS NOT NULL AND event_date BETWEEN {_AS_OF} - 13 AND {_AS_OF}),
ps AS (
    SELECT product_id, store_id,
           coalesce(sum(quantity) FILTER (WHERE event_date >= {_AS_OF} - 6), 0) AS t,
           coalesce(sum(quantity) FILTER (WHERE event_date < {_AS_OF} - 6), 0) AS l
    FROM r GROUP BY ALL
)
SELECT product_id, CAST(sum(t) AS BIGINT) AS this_week, CAST(sum(l) AS BIGINT) AS last_week,
       count(*) FILTER (WHERE t > l) AS stores_rising, sum(t) > sum(l) AND count(*) FILTER (WHERE t > l) >= 2 AS trending
FROM ps GROUP BY ALL
"""

UNDERPERFORMING_STORES_SQL = f"""
WITH s AS (
    SELECT store_id, coalesce(sum(CAST(total_amount AS DECIMAL(28,6))) FILTER (WHERE event_date = {_AS_OF}), 0) AS rev
    FROM {_silver('sales')} x WHERE store_id IS NOT NULL GROUP BY ALL
), m AS (SELECT sum(rev) AS total, count(*) AS n FROM s)
SELECT store_id, CAST(rev AS DOUBLE) AS revenue, CAST(total AS DOUBLE) / n AS mean_revenue,
       CASE WHEN total <> 0 THEN CAST(rev AS DOUBLE) / (CAST(total AS DOUBLE) / n) END AS ratio,
       rev * n < 0.8 * total AS underperforming
FROM s, m
"""

PRICE_DEVIATION_SQL = f"""
SELECT s.event_id, s.product_id, s.event_date, s.unit_price, c.base_price, s.unit_price / c.base_price - 1 AS deviation,
       abs(CAST(s.unit_price AS DECIMAL(28,6)) - CAST(c.base_price AS DECIMAL(28,6))) > 0.15 * abs(CAST(c.base_price AS DECIMAL(28,6))) AS outside_band
FROM {_silver('sales')} s JOIN product_catalog c ON s.product_id = c.product_id
WHERE s.unit_price IS NOT NULL
"""

ENRICH_PRODUCTS_SQL = f"""
WITH r AS (
    SELECT 'SALE' AS kind, event_id, product_id, quantity, product_name FROM {_silver('sales')} x
    UNION ALL
    SELECT 'RETURN', event_id, product_id, quantity, product_name FROM {_silver('returns')} y
)
SELECT r.kind, r.event_id, r.product_id, r.quantity, r.product_name, c.product_name AS catalog_name,
       c.category AS catalog_category, c.base_price,
       CASE WHEN r.kind = 'RETURN' THEN CAST(round(CAST(r.quantity AS DECIMAL(12,0)) * CAST(c.base_price AS DECIMAL(28,6)), 2) AS DOUBLE) END AS catalog_refund,
       coalesce(r.product_name IS NOT NULL AND c.product_name IS NOT NULL AND trim(r.product_name) <> trim(c.product_name), false) AS name_differs
FROM r LEFT JOIN product_catalog c ON r.product_id = c.product_id
"""

SALE_TOTALS_SQL = f"""
WITH s AS (
    SELECT event_id, quantity, unit_price, total_amount,
           round(CAST(quantity AS DECIMAL(12,0)) * CAST(unit_price AS DECIMAL(28,6)), 2) AS e
    FROM {_silver('sales')} x WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
)
SELECT event_id, quantity, unit_price, total_amount, CAST(e AS DOUBLE) AS expected_total,
       coalesce(abs(CAST(total_amount AS DECIMAL(28,6)) - e) <= 0.005, false) AS matches
FROM s
"""

STOCK_FLAG_SQL = f"""
SELECT event_id, stock_on_hand, reorder_level, stock_status,
       CASE WHEN stock_on_hand <= reorder_level THEN 'LOW_STOCK' ELSE 'NORMAL' END AS expected_flag,
       coalesce(upper(trim(stock_status)) = CASE WHEN stock_on_hand <= reorder_level THEN 'LOW_STOCK' ELSE 'NORMAL' END, false) AS matches
FROM {_silver('inventory')} i WHERE stock_on_hand IS NOT NULL AND reorder_level IS NOT NULL
"""

CLOSED_STORE_ACTIVITY_SQL = f"""
WITH t AS (
    SELECT store_id, event_date, 'sales' AS kind FROM {_silver('sales')} a
    UNION ALL SELECT store_id, event_date, 'snapshots' FROM {_silver('inventory')} b
    UNION ALL SELECT store_id, event_date, 'returns' FROM {_silver('returns')} c
)
SELECT t.store_id, t.event_date, count(*) FILTER (WHERE kind = 'sales') AS sales,
       count(*) FILTER (WHERE kind = 'snapshots') AS snapshots, count(*) FILTER (WHERE kind = 'returns') AS returns
FROM t JOIN store_directory d ON t.store_id = d.store_id
WHERE t.event_date IS NOT NULL AND (t.event_date < d.opened_on OR (d.closed_on IS NOT NULL AND t.event_date > d.closed_on))
GROUP BY ALL
"""

UNKNOWN_REFERENCES_SQL = f"""
WITH rows AS (
    SELECT store_id, product_id FROM {_silver('sales')} a
    UNION ALL SELECT store_id, product_id FROM {_silver('inventory')} b
    UNION ALL SELECT store_id, product_id FROM {_silver('returns')} c
), refs AS (
    SELECT 'store' AS ref_type, store_id AS value FROM rows WHERE store_id IS NOT NULL
    UNION ALL SELECT 'product', product_id FROM rows WHERE product_id IS NOT NULL
), masters AS (
    SELECT 'store' AS ref_type, store_id AS id FROM store_directory UNION SELECT 'product', product_id FROM product_catalog
), counted AS (SELECT ref_type, value, count(*) AS records FROM refs GROUP BY ALL)
SELECT c.ref_type, c.value, c.records, replace(lower(trim(c.value)), '-', '_') AS cleaned,
       EXISTS (SELECT 1 FROM masters m WHERE m.ref_type = c.ref_type AND m.id = replace(lower(trim(c.value)), '-', '_')) AS matches_after_cleanup
FROM counted c
WHERE NOT EXISTS (SELECT 1 FROM masters m WHERE m.ref_type = c.ref_type AND m.id = c.value)
"""

REGION_DAILY_REVENUE_SQL = f"""
WITH rows AS (
    SELECT event_date, store_id, CAST(total_amount AS DECIMAL(28,6)) AS g, CAST(NULL AS DECIMAL(28,6)) AS r, true AS is_sale
    FROM {_silver('sales')} a WHERE event_date IS NOT NULL
    UNION ALL
    SELECT event_date, store_id, NULL, CAST(refund_amount AS DECIMAL(28,6)), false FROM {_silver('returns')} b WHERE event_date IS NOT NULL
), a AS (
    SELECT r.event_date, d.region, count(DISTINCT r.store_id) FILTER (WHERE is_sale) AS active_stores,
           round(coalesce(sum(g), 0), 2) AS g2, round(coalesce(sum(r), 0), 2) AS r2
    FROM rows r LEFT JOIN store_directory d ON r.store_id = d.store_id GROUP BY ALL
)
SELECT event_date, region, active_stores, CAST(g2 AS DOUBLE) AS gross, CAST(r2 AS DOUBLE) AS refunds,
       CAST(g2 - r2 AS DOUBLE) AS net FROM a
"""

DUCKDB_SQL.update(
    {
        "decode_events": DECODE_EVENTS_SQL,
        "route_events": ROUTE_EVENTS_SQL,
        "ingest_audit": INGEST_AUDIT_SQL,
        "latest_delivery": LATEST_DELIVERY_SQL,
        "stream_throughput": STREAM_THROUGHPUT_SQL,
        "legacy_file_import": LEGACY_FILE_IMPORT_SQL,
        "channel_sales_mix": CHANNEL_SALES_MIX_SQL,
        "return_rates": RETURN_RATES_SQL,
        "store_performance": STORE_PERFORMANCE_SQL,
        "revenue_summary": REVENUE_SUMMARY_SQL,
        "top_products": TOP_PRODUCTS_SQL,
        "current_stock": CURRENT_STOCK_SQL,
        "replenishment_needs": REPLENISHMENT_NEEDS_SQL,
        "product_stockout_risk": PRODUCT_STOCKOUT_RISK_SQL,
        "trending_products": TRENDING_PRODUCTS_SQL,
        "underperforming_stores": UNDERPERFORMING_STORES_SQL,
        "price_deviation": PRICE_DEVIATION_SQL,
        "enrich_products": ENRICH_PRODUCTS_SQL,
        "sale_totals": SALE_TOTALS_SQL,
        "stock_flag": STOCK_FLAG_SQL,
        "closed_store_activity": CLOSED_STORE_ACTIVITY_SQL,
        "unknown_references": UNKNOWN_REFERENCES_SQL,
        "region_daily_revenue": REGION_DAILY_REVENUE_SQL,
    }
)


_SUMMARY = f"({SALES_SUMMARY_SQL})"
_ANALYSIS = f"({RETURN_ANALYSIS_SQL})"

TOP_SALES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_sales_amount DESC NULLS LAST, event_date ASC NULLS FIRST,
       store_id ASC NULLS FIRST, product_id ASC NULLS FIRST, product_name ASC NULLS FIRST, category ASC NULLS FIRST)
       AS INTEGER) AS position, *
FROM {_SUMMARY} s ORDER BY position LIMIT 10
"""

TOP_REFUNDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_refund_amount DESC NULLS LAST, event_date ASC NULLS FIRST,
       store_id ASC NULLS FIRST, product_id ASC NULLS FIRST, product_name ASC NULLS FIRST, category ASC NULLS FIRST,
       return_reason ASC NULLS FIRST) AS INTEGER) AS position, *
FROM {_ANALYSIS} s ORDER BY position LIMIT 10
"""

AT_RISK_INVENTORY_SQL = f"""
SELECT row_number() OVER (ORDER BY units_above_reorder_level ASC NULLS LAST, event_id) AS position, event_id, event_date,
       store_id, product_id, stock_on_hand, reorder_level, inventory_status, units_above_reorder_level
FROM ({INVENTORY_RISK_SQL}) r WHERE inventory_status IN ('LOW_STOCK', 'OUT_OF_STOCK')
"""

_FIRST = f"(SELECT min(event_date) FROM {_silver('sales')} z1)"

REVENUE_DROPS_SQL = f"""
WITH stores AS (SELECT DISTINCT store_id FROM {_silver('sales')} a WHERE store_id IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS event_date FROM range({_FIRST}, {_AS_OF} + 1, INTERVAL 1 DAY) t(d)),
daily AS (SELECT store_id, event_date, sum(CAST(total_amount AS DECIMAL(28,6))) AS rev FROM {_silver('sales')} b
          WHERE store_id IS NOT NULL GROUP BY ALL),
s AS (
    SELECT st.store_id, d.event_date, coalesce(daily.rev, 0) AS rev,
           row_number() OVER w AS n, sum(coalesce(daily.rev, 0)) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS prior
    FROM stores st CROSS JOIN days d LEFT JOIN daily ON daily.store_id = st.store_id AND daily.event_date = d.event_date
    WINDOW w AS (PARTITION BY st.store_id ORDER BY d.event_date)
)
SELECT store_id, event_date, CAST(rev AS DOUBLE) AS revenue, CAST(prior AS DOUBLE) / 7 AS prior_mean,
       CASE WHEN prior <> 0 THEN CAST(rev AS DOUBLE) / (CAST(prior AS DOUBLE) / 7) END AS ratio,
       coalesce(prior > 0 AND rev * 7 <= 0.7 * prior, false) AS is_drop
FROM s WHERE n > 7
"""

DEMAND_SPIKES_SQL = f"""
WITH products AS (SELECT DISTINCT product_id FROM {_silver('sales')} a WHERE product_id IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS event_date FROM range({_FIRST}, {_AS_OF} + 1, INTERVAL 1 DAY) t(d)),
daily AS (SELECT product_id, event_date, sum(quantity) AS u FROM {_silver('sales')} b WHERE product_id IS NOT NULL GROUP BY ALL),
s AS (
    SELECT p.product_id, d.event_date, CAST(coalesce(daily.u, 0) AS BIGINT) AS units,
           row_number() OVER w AS n, sum(coalesce(daily.u, 0)) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS prior
    FROM products p CROSS JOIN days d LEFT JOIN daily ON daily.product_id = p.product_id AND daily.event_date = d.event_date
    WINDOW w AS (PARTITION BY p.product_id ORDER BY d.event_date)
)
SELECT product_id, event_date, units, prior / 7.0 AS prior_mean,
       CASE WHEN prior <> 0 THEN units / (prior / 7.0) END AS ratio,
       coalesce(prior > 0 AND units * 7.0 >= 2 * prior, false) AS is_spike
FROM s WHERE n > 7
"""

STOCKOUT_REVENUE_IMPACT_SQL = f"""
WITH bounds AS (
    SELECT CAST({_FIRST} AS TIMESTAMPTZ) AS t0, CAST({_AS_OF} + 1 AS TIMESTAMPTZ) AS t1,
           ({_AS_OF} + 1 - {_FIRST}) * 24.0 AS hours
), snaps AS (
    SELECT r.*, lead(event_timestamp) OVER (PARTITION BY store_id, product_id ORDER BY event_timestamp, event_id) AS nxt
    FROM ({_RISK}) r, bounds WHERE event_timestamp IS NOT NULL AND event_timestamp >= t0 AND event_timestamp < t1
), o AS (
    SELECT store_id, product_id, count(*) AS outages,
           sum(epoch_us(coalesce(nxt, (SELECT t1 FROM bounds))) - epoch_us(event_timestamp)) / 3.6e9 AS outage_hours
    FROM snaps WHERE inventory_status = 'OUT_OF_STOCK' GROUP BY ALL
), rev AS (
    SELECT store_id, product_id, sum(CAST(total_amount AS DECIMAL(28,6))) AS r FROM {_silver('sales')} s
    WHERE event_date BETWEEN {_FIRST} AND {_AS_OF} GROUP BY ALL
)
SELECT o.store_id, o.product_id, outages, outage_hours, coalesce(CAST(r AS DOUBLE), 0) / hours AS hourly_revenue,
       outage_hours * (coalesce(CAST(r AS DOUBLE), 0) / hours) AS estimated_loss
FROM o LEFT JOIN rev ON o.store_id = rev.store_id AND o.product_id = rev.product_id, bounds
"""

REGIONAL_SALES_DRIVERS_SQL = f"""
WITH r AS (SELECT * FROM {_silver('sales')} x WHERE event_date BETWEEN {_AS_OF} - 13 AND {_AS_OF}),
per AS (
    SELECT store_id, category,
           coalesce(sum(CAST(total_amount AS DECIMAL(28,6))) FILTER (WHERE event_date >= {_AS_OF} - 6), 0) AS t,
           coalesce(sum(CAST(total_amount AS DECIMAL(28,6))) FILTER (WHERE event_date < {_AS_OF} - 6), 0) AS l
    FROM r GROUP BY ALL
), j AS (SELECT d.region, per.*, t - l AS ch FROM per LEFT JOIN store_directory d ON per.store_id = d.store_id),
w AS (SELECT *, sum(ch) OVER (PARTITION BY region) AS rc FROM j)
SELECT region, store_id, category, CAST(t AS DOUBLE) AS this_week, CAST(l AS DOUBLE) AS last_week, CAST(ch AS DOUBLE) AS change,
       CAST(rc AS DOUBLE) AS region_change, CASE WHEN rc <> 0 THEN CAST(ch AS DOUBLE) / CAST(rc AS DOUBLE) END AS share_of_change
FROM w
"""

DAILY_STOCK_POSITION_SQL = f"""
WITH r AS (SELECT * FROM ({_RISK}) k WHERE event_timestamp IS NOT NULL AND event_date <= {_AS_OF}),
pairs AS (SELECT store_id, product_id, min(event_date) AS first FROM r GROUP BY ALL),
grid AS (SELECT store_id, product_id, CAST(d AS DATE) AS day FROM pairs, range(first, {_AS_OF} + 1, INTERVAL 1 DAY) t(d)),
pick AS (
    SELECT g.store_id, g.product_id, g.day, r.stock_on_hand, r.reorder_level, r.inventory_status, r.event_date,
           row_number() OVER (PARTITION BY g.store_id, g.product_id, g.day ORDER BY r.event_timestamp DESC, r.event_id DESC) AS rn
    FROM grid g JOIN r ON g.store_id IS NOT DISTINCT FROM r.store_id AND g.product_id IS NOT DISTINCT FROM r.product_id
                      AND r.event_date <= g.day
)
SELECT store_id, product_id, day, stock_on_hand, reorder_level, inventory_status, event_date AS snapshot_date,
       CAST(day - event_date AS INTEGER) AS carried_days
FROM pick WHERE rn = 1
"""

STOCKOUT_ALERTS_SQL = f"""
WITH r AS (
    SELECT *, lag(inventory_status) OVER w AS previous_status, row_number() OVER w AS n
    FROM ({_RISK}) k WHERE event_timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY store_id, product_id ORDER BY event_timestamp, event_id)
)
SELECT event_id, store_id, product_id, event_timestamp, stock_on_hand, reorder_level, inventory_status, previous_status
FROM r WHERE inventory_status IN ('LOW_STOCK', 'OUT_OF_STOCK')
  AND (n = 1 OR previous_status IS NULL OR previous_status <> inventory_status)
"""

LATE_EVENT_DROPS_SQL = f"""
WITH d AS ({_DELIVERIES}),
o AS (SELECT stream, enqueued_time, {_TIME} AS et FROM d WHERE parsed),
t AS (SELECT stream, enqueued_time, {_iso_ts('et')} AS ts FROM o),
p AS (
    SELECT stream, ts, max(ts) OVER (PARTITION BY stream ORDER BY enqueued_time
                                     RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prior
    FROM t WHERE ts IS NOT NULL
)
SELECT stream, CAST(timezone('UTC', ts) AS DATE) AS event_date, count(*) AS records,
       count(*) FILTER (WHERE ts < prior - INTERVAL 1 HOUR) AS late_records,
       max((epoch_us(prior) - epoch_us(ts)) / 1e6) FILTER (WHERE ts < prior - INTERVAL 1 HOUR) AS max_lateness_s
FROM p GROUP BY ALL
"""

STANDARDIZE_EVENTS_SQL = f"""
WITH d AS ({_DELIVERIES}),
o AS (
    SELECT stream, partition_id, sequence_number, body,
           regexp_replace(json_extract_string(body, '$.event_type'), '^\\s+|\\s+$', '', 'g') AS t
    FROM d WHERE parsed
)
SELECT stream, partition_id, sequence_number,
       CASE WHEN lower(t) IN ('sales_event', 'inventory_event') THEN 'documented' ELSE 'canonical' END AS shape,
       regexp_replace({_ID}, '^\\s+|\\s+$', '', 'g') AS event_id,
       CASE upper(t) WHEN 'SALES_EVENT' THEN 'SALE' WHEN 'INVENTORY_EVENT' THEN 'INVENTORY' ELSE upper(t) END AS event_type,
       regexp_replace({_TIME}, '^\\s+|\\s+$', '', 'g') AS event_time,
       regexp_replace(json_extract_string(body, '$.store_id'), '^\\s+|\\s+$', '', 'g') AS store_id,
       regexp_replace(json_extract_string(body, '$.product_id'), '^\\s+|\\s+$', '', 'g') AS product_id,
       regexp_replace(json_extract_string(body, '$.product_name'), '^\\s+|\\s+$', '', 'g') AS product_name,
       regexp_replace(json_extract_string(body, '$.category'), '^\\s+|\\s+$', '', 'g') AS category,
       regexp_replace(json_extract_string(body, '$.customer_id'), '^\\s+|\\s+$', '', 'g') AS customer_id,
       regexp_replace(coalesce(json_extract_string(body, '$.stock_on_hand'), json_extract_string(body, '$.inventory_remaining')),
                      '^\\s+|\\s+$', '', 'g') AS stock_on_hand,
       coalesce(regexp_replace(json_extract_string(body, '$.stock_status'), '^\\s+|\\s+$', '', 'g'),
                CASE regexp_replace(json_extract_string(body, '$.inventory_status'), '^\\s+|\\s+$', '', 'g')
                     WHEN 'LOW' THEN 'LOW_STOCK' WHEN 'OK' THEN 'NORMAL'
                     ELSE regexp_replace(json_extract_string(body, '$.inventory_status'), '^\\s+|\\s+$', '', 'g') END) AS stock_status
FROM o
"""

GOLD_RECONCILIATION_SQL = f"""
WITH s AS (
    SELECT event_date, count(*) AS silver_rows, CAST(sum(quantity) AS BIGINT) AS silver_units,
           CAST(round(sum(CAST(total_amount AS DECIMAL(28,6))), 2) AS DOUBLE) AS silver_amount
    FROM {_silver('sales')} x GROUP BY ALL
), g AS (
    SELECT event_date, count(*) AS gold_groups, CAST(sum(sales_event_count) AS BIGINT) AS gold_rows,
           CAST(sum(total_units_sold) AS BIGINT) AS gold_units, sum(total_sales_amount) AS gold_amount
    FROM {_SUMMARY} y GROUP BY ALL
)
SELECT s.event_date, silver_rows, silver_units, silver_amount, gold_groups, gold_rows, gold_units, gold_amount,
       coalesce(silver_rows IS NOT DISTINCT FROM gold_rows AND silver_units IS NOT DISTINCT FROM gold_units
                AND abs(coalesce(silver_amount, 0) - coalesce(gold_amount, 0)) <= 0.005 * gold_groups + 1e-9, false) AS consistent
FROM s LEFT JOIN g ON s.event_date IS NOT DISTINCT FROM g.event_date
"""

DUCKDB_SQL.update(
    {
        "top_sales": TOP_SALES_SQL,
        "top_refunds": TOP_REFUNDS_SQL,
        "at_risk_inventory": AT_RISK_INVENTORY_SQL,
        "revenue_drops": REVENUE_DROPS_SQL,
        "demand_spikes": DEMAND_SPIKES_SQL,
        "stockout_revenue_impact": STOCKOUT_REVENUE_IMPACT_SQL,
        "regional_sales_drivers": REGIONAL_SALES_DRIVERS_SQL,
        "daily_stock_position": DAILY_STOCK_POSITION_SQL,
        "stockout_alerts": STOCKOUT_ALERTS_SQL,
        "late_event_drops": LATE_EVENT_DROPS_SQL,
        "standardize_events": STANDARDIZE_EVENTS_SQL,
        "gold_reconciliation": GOLD_RECONCILIATION_SQL,
    }
)


def _obj(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN json_type({text}) = 'OBJECT' ELSE false END"


# Bronze records of both sources: distinct deliveries and *.json files.
_RECORDS = f"""
    SELECT 'messages' AS source, stream || ':' || partition_id || ':' || CAST(sequence_number AS VARCHAR) AS record_ref,
           stream, body AS raw, {_obj('body')} AS parsed
    FROM (SELECT DISTINCT stream, partition_id, sequence_number, body FROM hub_messages)
    UNION ALL
    SELECT 'files', path, CASE WHEN starts_with(path, 'bronze/') THEN nullif(split_part(path, '/', 2), '') END,
           content, {_obj('content')}
    FROM landed_files WHERE ends_with(path, '.json')
"""


def _txt(name: str) -> str:
    return f"json_extract_string(raw, '$.{name}')"


def _present(name: str) -> str:
    return f"(json_type(raw, '$.{name}') IS NOT NULL AND json_type(raw, '$.{name}') <> 'NULL')"


def _int_of(name: str) -> str:
    return f"CASE WHEN regexp_full_match({_txt(name)}, '-?\\d+') THEN TRY_CAST({_txt(name)} AS INTEGER) END"


def _dbl_of(name: str) -> str:
    t = f"json_type(raw, '$.{name}')"
    v = (f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') OR ({t} = 'VARCHAR' AND "
         f"regexp_full_match({_txt(name)}, '-?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')) THEN TRY_CAST({_txt(name)} AS DOUBLE) END")
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def _blank(name: str) -> str:
    return f"({_txt(name)} IS NULL OR regexp_replace({_txt(name)}, '^\\s+|\\s+$', '', 'g') = '')"


_INTS = ("quantity", "stock_on_hand", "inventory_remaining", "reorder_level")
_DBLS = ("unit_price", "total_amount", "refund_amount")

_CHECKS = f"""
    SELECT source, record_ref, stream, raw, parsed,
        coalesce({_ID.replace('body', 'raw')}, 'generated:' || record_ref) AS silver_id,
        false AS bad_json,
        ({_iso_ts(_TIME.replace('body', 'raw'))}) IS NULL AS bad_time,
        {_blank('store_id')} AS missing_store,
        {_blank('product_id')} AS missing_product,
        coalesce(CASE upper(trim({_txt('event_type')})) WHEN 'SALES_EVENT' THEN 'SALE'
                                 WHEN 'INVENTORY_EVENT' THEN 'INVENTORY' ELSE upper(trim({_txt('event_type')})) END
                            IS DISTINCT FROM CASE stream WHEN 'sales' THEN 'SALE' WHEN 'inventory' THEN 'INVENTORY'
                                                         WHEN 'returns' THEN 'RETURN' END
                            OR stream NOT IN ('sales', 'inventory', 'returns') OR stream IS NULL, true) AS wrong_type,
        ({' OR '.join([f"({_present(f)} AND ({_int_of(f)}) IS NULL)" for f in _INTS] + [f"({_present(f)} AND ({_dbl_of(f)}) IS NULL)" for f in _DBLS])}) AS bad_number,
        stream IN ('sales', 'returns') AND coalesce(({_int_of('quantity')}) <= 0, false) AS bad_quantity,
        coalesce(({_dbl_of('unit_price')}) < 0 OR ({_dbl_of('total_amount')}) < 0 OR ({_dbl_of('refund_amount')}) < 0, false) AS bad_money,
        stream = 'sales' AND coalesce(abs(CAST(({_dbl_of('total_amount')}) AS DECIMAL(28,6)) -
              round(CAST(({_int_of('quantity')}) AS DECIMAL(12,0)) * CAST(({_dbl_of('unit_price')}) AS DECIMAL(28,6)), 2)) > 0.005, false)
              AS total_mismatch,
        stream = 'inventory' AND coalesce({_int_of('stock_on_hand')}, {_int_of('inventory_remaining')}) IS NULL AS null_stock,
        stream = 'inventory' AND ({_int_of('reorder_level')}) IS NULL AS null_reorder_level,
        stream = 'inventory' AND coalesce(
            coalesce({_int_of('stock_on_hand')}, {_int_of('inventory_remaining')}) IS NOT NULL AND ({_int_of('reorder_level')}) IS NOT NULL
            AND (coalesce({_txt('stock_status')}, CASE {_txt('inventory_status')} WHEN 'LOW' THEN 'LOW_STOCK' WHEN 'OK' THEN 'NORMAL'
                          ELSE {_txt('inventory_status')} END) IS NULL
                 OR upper(regexp_replace(coalesce({_txt('stock_status')}, CASE {_txt('inventory_status')} WHEN 'LOW' THEN 'LOW_STOCK'
                          WHEN 'OK' THEN 'NORMAL' ELSE {_txt('inventory_status')} END), '^\\s+|\\s+$', '', 'g'))
                    <> CASE WHEN coalesce({_int_of('stock_on_hand')}, {_int_of('inventory_remaining')}) <= ({_int_of('reorder_level')})
                            THEN 'LOW_STOCK' ELSE 'NORMAL' END), false) AS flag_mismatch
    FROM ({_RECORDS}) r WHERE parsed
    UNION ALL
    SELECT source, record_ref, stream, raw, parsed, NULL, true, false, false, false, false, false, false, false, false,
           false, false, false
    FROM ({_RECORDS}) r WHERE NOT parsed
"""

_REASONS = ("bad_json", "bad_money", "bad_number", "bad_quantity", "bad_time", "missing_product", "missing_store",
            "wrong_type")

VALIDATE_EVENTS_SQL = f"""
WITH c AS ({_CHECKS}),
l AS (SELECT source, record_ref, stream,
             list_filter([{', '.join(f"CASE WHEN {r} THEN '{r}' END" for r in _REASONS)}], lambda x: x IS NOT NULL) AS reasons
      FROM c)
SELECT source, record_ref, stream, len(reasons) = 0 AS valid, reasons FROM l
"""

_RULES = {
    "sales": ("bad_json", "bad_time", "missing_store", "missing_product", "wrong_type", "bad_number", "duplicate_id",
              "bad_quantity", "bad_money", "total_mismatch"),
    "inventory": ("bad_json", "bad_time", "missing_store", "missing_product", "wrong_type", "bad_number", "duplicate_id",
                  "null_stock", "null_reorder_level", "flag_mismatch"),
    "returns": ("bad_json", "bad_time", "missing_store", "missing_product", "wrong_type", "bad_number", "duplicate_id",
                "bad_quantity", "bad_money"),
}

QUALITY_REPORT_SQL = f"""
WITH c AS ({_CHECKS}),
s AS (
    SELECT stream, count(*) AS checked, count(silver_id) - count(DISTINCT silver_id) AS duplicate_id,
           {', '.join(f"count(*) FILTER (WHERE {r}) AS {r}" for r in sorted({r for v in _RULES.values() for r in v} - {'duplicate_id'}))}
    FROM c WHERE stream IN ('sales', 'inventory', 'returns') GROUP BY ALL
)
{' UNION ALL '.join(f"SELECT stream, '{r}' AS rule, checked, CAST({r} AS BIGINT) AS failed, {r} / checked AS fail_rate FROM s WHERE stream = '{k}'" for k, rules in _RULES.items() for r in rules)}
"""

LAYER_RECONCILIATION_SQL = f"""
WITH b AS (
    SELECT stream, count(*) AS bronze_records, count(*) FILTER (WHERE NOT parsed) AS unparseable
    FROM ({_RECORDS}) r WHERE stream IN ('sales', 'inventory', 'returns') GROUP BY ALL
), s AS (
    SELECT 'sales' AS stream, count(*) AS silver_rows FROM {_silver('sales')} a
    UNION ALL SELECT 'inventory', count(*) FROM {_silver('inventory')} b
    UNION ALL SELECT 'returns', count(*) FROM {_silver('returns')} c
)
SELECT s.stream, coalesce(bronze_records, 0) AS bronze_records, coalesce(unparseable, 0) AS unparseable, silver_rows,
       coalesce(bronze_records, 0) - coalesce(unparseable, 0) - silver_rows AS merged,
       coalesce(bronze_records, 0) - coalesce(unparseable, 0) - silver_rows >= 0 AS balanced
FROM s LEFT JOIN b USING (stream)
"""

LAYER_COUNTS_SQL = f"""
WITH b AS (SELECT stream, count(*) AS n FROM ({_RECORDS}) r GROUP BY ALL)
SELECT 'bronze' AS layer, 'bronze_' || k AS table_name, coalesce(n, 0) AS row_count
FROM (VALUES ('sales'), ('inventory'), ('returns')) v(k) LEFT JOIN b ON b.stream = v.k
UNION ALL SELECT 'silver', 'silver_sales', count(*) FROM {_silver('sales')} a
UNION ALL SELECT 'silver', 'silver_inventory', count(*) FROM {_silver('inventory')} b
UNION ALL SELECT 'silver', 'silver_returns', count(*) FROM {_silver('returns')} c
UNION ALL SELECT 'gold', 'sales_summary', count(*) FROM {_SUMMARY} d
UNION ALL SELECT 'gold', 'inventory_risk', count(*) FROM ({INVENTORY_RISK_SQL}) e
UNION ALL SELECT 'gold', 'return_analysis', count(*) FROM {_ANALYSIS} f
"""

SCHEMA_PROFILE_SQL = f"""
WITH r AS (SELECT source, stream, raw FROM ({_RECORDS}) x WHERE parsed),
t AS (SELECT source, stream, count(*) AS objects FROM r GROUP BY ALL),
k AS (SELECT source, stream, raw, unnest(json_keys(raw)) AS field FROM r)
SELECT k.source, k.stream, field, count(*) AS records,
       count(*) FILTER (WHERE json_type(raw, '$."' || field || '"') = 'NULL') AS present_null,
       count(*) / any_value(objects) AS share
FROM k JOIN t ON k.source = t.source AND k.stream IS NOT DISTINCT FROM t.stream GROUP BY ALL
"""

HANDLE_NULLS_SQL = f"""
WITH s AS (
    SELECT event_id,
           CASE WHEN regexp_replace(store_id, '^\\s+|\\s+$', '', 'g') <> '' THEN store_id END AS store_id,
           CASE WHEN regexp_replace(product_id, '^\\s+|\\s+$', '', 'g') <> '' THEN product_id END AS product_id,
           CASE WHEN regexp_replace(product_name, '^\\s+|\\s+$', '', 'g') <> '' THEN product_name END AS product_name,
           CASE WHEN regexp_replace(category, '^\\s+|\\s+$', '', 'g') <> '' THEN category END AS category,
           CASE WHEN regexp_replace(customer_id, '^\\s+|\\s+$', '', 'g') <> '' THEN customer_id END AS customer_id,
           quantity, unit_price, total_amount,
           CASE WHEN regexp_replace(payment_method, '^\\s+|\\s+$', '', 'g') <> '' THEN payment_method END AS payment_method,
           CASE WHEN regexp_replace(channel, '^\\s+|\\s+$', '', 'g') <> '' THEN channel END AS channel, event_date
    FROM {_silver('sales')} x
)
SELECT event_id, store_id, product_id, coalesce(product_name, 'unknown') AS product_name,
       coalesce(category, 'unknown') AS category, customer_id, quantity, unit_price,
       CASE WHEN total_amount IS NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
            THEN CAST(round(CAST(quantity AS DECIMAL(12,0)) * CAST(unit_price AS DECIMAL(28,6)), 2) AS DOUBLE)
            ELSE total_amount END AS total_amount,
       coalesce(payment_method, 'unknown') AS payment_method, coalesce(channel, 'unknown') AS channel, event_date,
       total_amount IS NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AS total_filled
FROM s
"""

PRODUCT_ATTRIBUTE_DRIFT_SQL = f"""
WITH rows AS (
    SELECT product_id, product_name, category FROM {_silver('sales')} a
    UNION ALL SELECT product_id, product_name, category FROM {_silver('inventory')} b
    UNION ALL SELECT product_id, product_name, category FROM {_silver('returns')} c
), g AS (
    SELECT product_id,
           list_sort(list(DISTINCT regexp_replace(product_name, '^\\s+|\\s+$', '', 'g')) FILTER (WHERE product_name IS NOT NULL)) AS names,
           list_sort(list(DISTINCT regexp_replace(category, '^\\s+|\\s+$', '', 'g')) FILTER (WHERE category IS NOT NULL)) AS categories
    FROM rows WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT g.product_id, coalesce(names, []) AS names, coalesce(categories, []) AS categories,
       regexp_replace(c.product_name, '^\\s+|\\s+$', '', 'g') AS catalog_name, c.category AS catalog_category,
       len(coalesce(names, [])) > 1 OR len(coalesce(categories, [])) > 1 AS drifted
FROM g LEFT JOIN product_catalog c ON g.product_id = c.product_id
"""

LIVE_TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sum(quantity) DESC, product_id) AS INTEGER) AS position, product_id,
       CAST(sum(quantity) AS DOUBLE) AS units_estimate
FROM {_silver('sales')} x WHERE product_id IS NOT NULL AND quantity IS NOT NULL GROUP BY product_id
ORDER BY position LIMIT 10
"""

DUCKDB_SQL.update(
    {
        "validate_events": VALIDATE_EVENTS_SQL,
        "quality_report": QUALITY_REPORT_SQL,
        "layer_reconciliation": LAYER_RECONCILIATION_SQL,
        "layer_counts": LAYER_COUNTS_SQL,
        "full_refresh": LAYER_COUNTS_SQL,
        "schema_profile": SCHEMA_PROFILE_SQL,
        "handle_nulls": HANDLE_NULLS_SQL,
        "product_attribute_drift": PRODUCT_ATTRIBUTE_DRIFT_SQL,
        "live_top_products": LIVE_TOP_PRODUCTS_SQL,
    }
)


def _landing(time_text: str) -> str:
    return f"CAST(timezone('UTC', coalesce({_iso_ts(time_text)}, enqueued_time)) AS DATE)"


STREAM_TO_BRONZE_SQL = f"""
WITH d AS ({_DELIVERIES}),
o AS (SELECT d.*, CASE WHEN parsed THEN {_ID} END AS event_id, CASE WHEN parsed THEN {_TIME} END AS et FROM d),
l AS (SELECT *, {_landing('et')} AS landing FROM o)
SELECT stream, partition_id, sequence_number, enqueued_time, event_id, strftime(landing, '%Y') AS year,
       strftime(landing, '%m') AS month, strftime(landing, '%d') AS day,
       CASE WHEN enqueued_time < TIMESTAMPTZ '2026-04-22 00:00:00+00' THEN 'OLD_REPLAY' ELSE 'LIVE' END AS event_status, body
FROM l
"""

SCAN_JSON_LINES_SQL = f"""
WITH d AS ({_DELIVERIES}),
o AS (SELECT d.*, CASE WHEN parsed THEN {_TIME} END AS et FROM d),
l AS (SELECT *, {_landing('et')} AS landing FROM o)
SELECT stream, strftime(landing, '%Y') AS year, strftime(landing, '%m') AS month, strftime(landing, '%d') AS day,
       CASE WHEN parsed THEN {_ID} END AS event_id,
       CASE WHEN parsed THEN json_extract_string(body, '$.event_type') END AS event_type,
       CASE WHEN parsed THEN json_extract_string(body, '$.event_time') END AS event_time,
       CASE WHEN parsed THEN json_extract_string(body, '$.store_id') END AS store_id,
       CASE WHEN parsed THEN json_extract_string(body, '$.product_id') END AS product_id,
       CASE WHEN NOT parsed THEN body END AS corrupt_record
FROM l WHERE stream IN ('sales', 'inventory', 'returns')
"""

COMPACT_LEGACY_BRONZE_SQL = f"""
WITH f AS (
    SELECT path, size_bytes, {_obj('content')} AS parsed,
           regexp_full_match(path, 'bronze/([^/]+)/year=(\\d{{4}})/month=(\\d{{2}})/day=(\\d{{2}})/([^/]+)') AS ok
    FROM landed_files WHERE ends_with(path, '.json')
)
SELECT CASE WHEN ok THEN regexp_extract(path, '^bronze/([^/]+)/', 1) END AS stream,
       CASE WHEN ok THEN TRY_CAST(regexp_extract(path, 'year=(\\d{{4}})', 1) || '-' || regexp_extract(path, 'month=(\\d{{2}})', 1)
                                  || '-' || regexp_extract(path, 'day=(\\d{{2}})', 1) AS DATE) END AS folder_date,
       count(*) AS files_read, CAST(sum(size_bytes) AS BIGINT) AS bytes_read,
       count(*) FILTER (WHERE parsed) AS records_written, count(*) FILTER (WHERE NOT parsed) AS files_rejected
FROM f GROUP BY ALL
"""

REPLAY_RANGE_SQL = f"""
WITH d AS ({_DELIVERIES}),
m AS (SELECT stream, {_landing(f"CASE WHEN parsed THEN {_TIME} END")} AS landing_date FROM d),
f AS (
    SELECT CASE WHEN starts_with(path, 'bronze/') THEN nullif(split_part(path, '/', 2), '') END AS stream,
           CASE WHEN regexp_full_match(path, 'bronze/([^/]+)/year=(\\d{{4}})/month=(\\d{{2}})/day=(\\d{{2}})/([^/]+)')
                THEN TRY_CAST(regexp_extract(path, 'year=(\\d{{4}})', 1) || '-' || regexp_extract(path, 'month=(\\d{{2}})', 1)
                              || '-' || regexp_extract(path, 'day=(\\d{{2}})', 1) AS DATE) END AS landing_date
    FROM landed_files WHERE ends_with(path, '.json')
), r AS (SELECT * FROM m UNION ALL SELECT * FROM f)
SELECT stream, landing_date, count(*) AS records_replayed FROM r
WHERE stream IN ('sales', 'inventory', 'returns') AND landing_date BETWEEN DATE '2026-04-15' AND DATE '2026-04-21'
GROUP BY ALL
"""

UPSERT_EVENTS_SQL = f"""
SELECT event_id, event_timestamp, event_date, store_id, product_id, customer_id, quantity, unit_price, total_amount
FROM {_silver('sales')} s
"""

INCREMENTAL_INGEST_SQL = f"""
SELECT stream, bronze_records AS records_processed, silver_rows FROM ({LAYER_RECONCILIATION_SQL}) r
"""

REGISTER_TABLES_SQL = f"""
SELECT 'retail_gold' AS database, 'sales_summary' AS table_name, count(*) AS row_count FROM {_SUMMARY} a
UNION ALL SELECT 'retail_gold', 'inventory_risk', count(*) FROM ({INVENTORY_RISK_SQL}) b
UNION ALL SELECT 'retail_gold', 'return_analysis', count(*) FROM {_ANALYSIS} c
"""


def _payment_status_sql() -> str:
    from storepulse.operators import silver as S

    body = S.SILVER_RECORDS_SQL.format(stream="sales", files="true")
    return body + f""", ranked AS (
    SELECT event_timestamp, CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date,
           json_exists(raw, '$.payment_status') AS has_status, json_extract_string(raw, '$.payment_status') AS status,
           {_dbl_of('total_amount')} AS total_amount,
           row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp DESC NULLS LAST, arrival DESC, raw DESC) AS rn
    FROM typed
)
SELECT event_date, upper(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS payment_status, count(*) AS sales_count,
       CAST(round(sum(CAST(total_amount AS DECIMAL(28,6))), 2) AS DOUBLE) AS gross
FROM ranked WHERE rn = 1 AND has_status GROUP BY ALL"""


PAYMENT_STATUS_SUMMARY_SQL = _payment_status_sql()

STORE_ATTENTION_SQL = f"""
WITH cur AS ({_CURRENT}),
stores AS (
    SELECT store_id FROM {_silver('sales')} a WHERE store_id IS NOT NULL
    UNION SELECT store_id FROM cur WHERE store_id IS NOT NULL
), sc AS (
    SELECT store_id, count(*) FILTER (WHERE inventory_status = 'OUT_OF_STOCK') AS oos,
           count(*) FILTER (WHERE inventory_status = 'LOW_STOCK') AS low
    FROM cur GROUP BY ALL
), u AS (SELECT store_id, underperforming FROM ({UNDERPERFORMING_STORES_SQL}) x),
d AS (SELECT store_id, is_drop FROM ({REVENUE_DROPS_SQL}) y WHERE event_date = {_AS_OF})
SELECT s.store_id, coalesce(oos, 0) AS out_of_stock_products, coalesce(low, 0) AS low_stock_products,
       coalesce(underperforming, false) AS underperforming, coalesce(is_drop, false) AS revenue_drop,
       3 * coalesce(oos, 0) + coalesce(low, 0) + CASE WHEN coalesce(underperforming, false) THEN 5 ELSE 0 END
       + CASE WHEN coalesce(is_drop, false) THEN 5 ELSE 0 END AS score
FROM stores s LEFT JOIN sc USING (store_id) LEFT JOIN u USING (store_id) LEFT JOIN d USING (store_id)
"""

DUCKDB_SQL.update(
    {
        "stream_to_bronze": STREAM_TO_BRONZE_SQL,
        "scan_json_lines": SCAN_JSON_LINES_SQL,
        "compact_legacy_bronze": COMPACT_LEGACY_BRONZE_SQL,
        "replay_range": REPLAY_RANGE_SQL,
        "upsert_events": UPSERT_EVENTS_SQL,
        "refresh_gold": SALES_SUMMARY_SQL,
        "incremental_ingest": INCREMENTAL_INGEST_SQL,
        "register_tables": REGISTER_TABLES_SQL,
        "payment_status_summary": PAYMENT_STATUS_SUMMARY_SQL,
        "store_attention": STORE_ATTENTION_SQL,
    }
)


SCHEDULED_RUN_SQL = LAYER_COUNTS_SQL

# First on-time arrival per id of the sales stream with a one-hour delay.
STREAM_SILVER_SQL = f"""
WITH d AS ({_DELIVERIES}),
t AS (
    SELECT stream, partition_id, sequence_number, enqueued_time, body AS raw, {_ID} AS sent_id, {_iso_ts(_TIME)} AS ts
    FROM d WHERE parsed AND stream = 'sales'
), p AS (
    SELECT *, max(ts) OVER (ORDER BY enqueued_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prior
    FROM t WHERE ts IS NOT NULL
), o AS (
    SELECT *, row_number() OVER (PARTITION BY sent_id ORDER BY enqueued_time, partition_id, sequence_number) AS rn
    FROM p WHERE sent_id IS NOT NULL AND (prior IS NULL OR ts >= prior - INTERVAL 1 HOUR)
)
SELECT sent_id AS event_id, ts AS event_timestamp, CAST(timezone('UTC', ts) AS DATE) AS event_date,
       {_txt('store_id')} AS store_id, {_txt('product_id')} AS product_id, {_txt('product_name')} AS product_name,
       {_txt('category')} AS category, {_txt('customer_id')} AS customer_id, {_int_of('quantity')} AS quantity,
       {_dbl_of('total_amount')} AS total_amount
FROM o WHERE rn = 1
"""

# Days closed by the watermark (greatest emitted event time minus one hour).
STREAM_GOLD_SQL = f"""
WITH s AS ({STREAM_SILVER_SQL}),
m AS (SELECT max(event_timestamp) - INTERVAL 1 HOUR AS wm FROM s)
SELECT event_date, store_id, product_id, product_name, category, count(*) AS sales_event_count,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       CAST(round(sum(CAST(total_amount AS DECIMAL(28,6))), 2) AS DOUBLE) AS total_sales_amount,
       count(DISTINCT customer_id) AS unique_customers
FROM s, m WHERE CAST(event_date + 1 AS TIMESTAMPTZ) <= wm
GROUP BY ALL
"""

DUCKDB_SQL.update({"scheduled_run": SCHEDULED_RUN_SQL, "stream_silver": STREAM_SILVER_SQL, "stream_gold": STREAM_GOLD_SQL})


def _stream_alerts_sql() -> str:
    from storepulse.operators import silver as S

    risk = f"""
        SELECT *, CASE WHEN stock_on_hand <= 0 THEN 'OUT_OF_STOCK' WHEN stock_on_hand <= reorder_level THEN 'LOW_STOCK'
                       ELSE 'HEALTHY' END AS inventory_status
        FROM ({S.silver_duckdb_sql(S.INVENTORY, with_files=False)}) i
    """
    return STOCKOUT_ALERTS_SQL.replace(f"({_RISK})", f"({risk})")


# Alerts over the inventory delivery stream alone (no landed files).
STOCKOUT_ALERTS_STREAM_SQL = _stream_alerts_sql()

DUCKDB_SQL["stockout_alerts_stream"] = STOCKOUT_ALERTS_STREAM_SQL

# The return analysis over the delivery stream alone (no landed files).
STREAM_RETURN_ANALYSIS_SQL = RETURN_ANALYSIS_SQL.replace(SILVER_RETURNS_SQL, silver_duckdb_sql(RETURNS, with_files=False))

DUCKDB_SQL.update({"match_returns_to_sales": MATCH_RETURNS_TO_SALES_SQL, "stream_return_analysis": STREAM_RETURN_ANALYSIS_SQL})
