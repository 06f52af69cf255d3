"""Reference SQL: what each query returns, restated in plain SQL over the source tables.

The statements run in DuckDB with each source table registered as a view under
its own name.  They are written independently of the Spark jobs (windows over
whole keys, range joins, scalar subqueries) and serve as the tests' second
opinion.  Shared steps are SQL fragments combined into one ``WITH`` clause.
Queries whose output carries the run time are kept in ``RUN_STAMPED``; their
run-time columns are left out of comparisons.
"""

# ---------------------------------------------------------------- shared fragments

TYPED = r"""
typed AS (
  SELECT event_id, event_type, event_timestamp, node_id, device_id, product_id,
    CASE WHEN regexp_full_match(regexp_replace(trim(upper(units_sold)), '\s*UNITS\s*$', ''), '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(trim(regexp_replace(trim(upper(units_sold)), '\s*UNITS\s*$', '')) AS BIGINT) END AS units_sold,
    TRY_CAST(units_rto AS INTEGER) AS units_rto,
    TRY_CAST(units_transferred AS INTEGER) AS units_transferred,
    source_node, destination_node,
    TRY_CAST(stock_on_hand AS INTEGER) AS stock_on_hand,
    rto_reason,
    TRY_CAST(replace(processing_lag_hours, ',', '.') AS DOUBLE) AS processing_lag_hours,
    session_id,
    units_sold AS units_sold_raw,
    processing_lag_hours AS processing_lag_hours_raw
  FROM scan_events)"""

TAGGED = TYPED + r""",
tagged AS (
  SELECT *,
    CASE WHEN event_id IS NULL AND node_id IS NULL AND event_timestamp IS NULL THEN 'invalid_event_type'
         WHEN NOT (node_id LIKE 'DS_%' OR node_id LIKE 'RH_%' OR node_id LIKE 'MH_%') THEN 'invalid_node_id' END AS rejection_reason
  FROM typed),
kept AS (SELECT * EXCLUDE (rejection_reason) FROM tagged WHERE rejection_reason IS NULL)"""

COHORTS = r"""
dev AS (
  SELECT device_id, COUNT(*)::INTEGER AS scanner_rows,
    COALESCE(bool_or(battery_backed_rtc = false), false) AS dead_clock,
    COALESCE(bool_or(firmware_version = 'v1.1.0'), false) AS old_firmware,
    COALESCE(bool_or(avg_sync_latency_ms > 500), false) AS slow,
    COALESCE(bool_or(is_degraded = true), false) AS degraded,
    COALESCE(bool_or(failure_count_30d > 5), false) AS high_failure,
    COALESCE(bool_or(scanner_zone = 'inbound'), false) AS zone_inbound,
    COALESCE(bool_or(scanner_zone = 'outbound'), false) AS zone_outbound,
    COALESCE(bool_or(scanner_zone = 'returns'), false) AS zone_returns,
    COALESCE(bool_or(scanner_zone = 'stock_count'), false) AS zone_stock_count
  FROM dim_scanner WHERE device_id IS NOT NULL GROUP BY device_id),
sup AS (SELECT supplier_id, min(edi_format) AS edi_format FROM dim_supplier GROUP BY supplier_id),
prod AS (
  SELECT p.product_id, p.supplier_id, s.edi_format,
    COALESCE(lower(s.edi_format) = 'email_manual', false) AS email_manual,
    COALESCE(lower(s.edi_format) = 'sftp_xml', false) AS sftp_xml,
    COALESCE(lower(s.edi_format) = 'sftp_csv', false) AS sftp_csv
  FROM dim_product p LEFT JOIN sup s ON p.supplier_id = s.supplier_id),
prodc AS (
  SELECT product_id, bool_or(email_manual) AS email_manual, bool_or(sftp_xml) AS sftp_xml, bool_or(sftp_csv) AS sftp_csv
  FROM prod GROUP BY product_id)"""

COH = TAGGED + "," + COHORTS + r""",
coh AS (
  SELECT k.*,
    COALESCE(d.dead_clock, false) AS dev_dead_clock, COALESCE(d.old_firmware, false) AS dev_old_firmware,
    COALESCE(d.slow, false) AS dev_slow, COALESCE(d.degraded, false) AS dev_degraded,
    COALESCE(pc.email_manual, false) AS prod_email_manual, COALESCE(pc.sftp_xml, false) AS prod_sftp_xml
  FROM kept k LEFT JOIN dev d ON k.device_id = d.device_id LEFT JOIN prodc pc ON k.product_id = pc.product_id)"""

FLAG_NAMES = [
    "flag_utc_drift", "flag_future_timestamp", "flag_batch_heartbeat", "flag_midnight_rollover",
    "flag_lag_smear", "flag_extreme_lag", "flag_schema_poison_units", "flag_decimal_separator",
    "flag_null_rto_reason", "flag_uom_mismatch", "flag_ghost_inventory", "flag_exact_duplicate",
    "flag_near_duplicate", "flag_reverse_logistics_void", "flag_lateral_orphan", "flag_negative_stock",
    "flag_gst_drift", "flag_sku_migration", "flag_fat_finger", "flag_late_arriving", "flag_out_of_order",
]
TYPED_COLS = (
    "event_id, event_type, event_timestamp, node_id, device_id, product_id, units_sold, units_rto, "
    "units_transferred, source_node, destination_node, stock_on_hand, rto_reason, processing_lag_hours, "
    "session_id, units_sold_raw, processing_lag_hours_raw"
)

FLAGGED = COH + r""",
med AS (
  SELECT node_id, product_id, quantile_cont(units_sold, 0.5) AS med
  FROM coh WHERE event_type = 'customer_fulfillment' AND units_sold IS NOT NULL GROUP BY node_id, product_id),
flagged AS (
  SELECT c.*, m.med AS median_sales,
    COALESCE(c.dev_dead_clock AND c.event_timestamp < TIMESTAMP '2025-12-01 00:00:00', false) AS flag_utc_drift,
    COALESCE(c.event_timestamp > TIMESTAMP '2026-06-30 23:59:59', false) AS flag_future_timestamp,
    COALESCE(c.dev_slow AND hour(c.event_timestamp) = 23 AND minute(c.event_timestamp) = 59 AND second(c.event_timestamp) = 59, false) AS flag_batch_heartbeat,
    COALESCE(c.dev_old_firmware AND hour(c.event_timestamp) = 0 AND minute(c.event_timestamp) = 0 AND second(c.event_timestamp) = 0, false) AS flag_midnight_rollover,
    COALESCE(c.processing_lag_hours = 155.5, false) AS flag_lag_smear,
    COALESCE(c.processing_lag_hours > 24, false) AS flag_extreme_lag,
    COALESCE(upper(c.units_sold_raw) LIKE '%UNITS%', false) AS flag_schema_poison_units,
    COALESCE(c.processing_lag_hours_raw LIKE '%,%', false) AS flag_decimal_separator,
    COALESCE(c.event_type = 'rto_return' AND c.units_rto > 0 AND c.rto_reason IS NULL, false) AS flag_null_rto_reason,
    COALESCE(c.event_type = 'inbound_transfer' AND c.prod_email_manual AND c.units_transferred < 10, false) AS flag_uom_mismatch,
    COALESCE(c.event_type = 'customer_fulfillment' AND COALESCE(c.units_sold, 0) > COALESCE(c.stock_on_hand, 0) + 500, false) AS flag_ghost_inventory,
    COUNT(*) OVER (PARTITION BY c.node_id, c.product_id, c.event_type, c.event_timestamp, c.units_sold) > 1 AS flag_exact_duplicate,
    COALESCE(epoch_us(c.event_timestamp) - epoch_us(LAG(c.event_timestamp) OVER near_w) < 1000000, false) AS flag_near_duplicate,
    COALESCE(c.event_type = 'rto_return' AND c.units_rto >= 100 AND c.stock_on_hand <= 5, false) AS flag_reverse_logistics_void,
    COALESCE(c.event_type = 'lateral_transfer' AND c.source_node = 'MISSING_SOURCE', false) AS flag_lateral_orphan,
    COALESCE(c.stock_on_hand < 0, false) AS flag_negative_stock,
    COALESCE(c.event_type = 'customer_fulfillment' AND c.prod_sftp_xml AND c.units_sold > 1.10 * m.med, false) AS flag_gst_drift,
    COALESCE(c.product_id IN ('PROD_001_OLD_SKU'), false) AS flag_sku_migration,
    COALESCE(c.units_sold = 999999, false) AS flag_fat_finger,
    COALESCE(c.dev_slow AND c.processing_lag_hours BETWEEN 48 AND 72, false) AS flag_late_arriving,
    false AS flag_out_of_order,
    left(md5(concat_ws('|', coalesce(c.event_id, ''), coalesce(c.node_id, ''), coalesce(c.product_id, ''),
                           coalesce(CAST(c.event_timestamp AS VARCHAR), ''))), 16) AS row_hash
  FROM coh c LEFT JOIN med m ON c.node_id IS NOT DISTINCT FROM m.node_id AND c.product_id IS NOT DISTINCT FROM m.product_id
  WINDOW near_w AS (PARTITION BY c.node_id, c.product_id, c.event_type
                    ORDER BY c.event_timestamp NULLS LAST, c.event_id NULLS FIRST, c.units_sold NULLS FIRST,
                             c.stock_on_hand NULLS FIRST, c.device_id NULLS FIRST))"""

_ANY = " OR ".join(FLAG_NAMES)
_COUNT = " + ".join(f"{f}::INTEGER" for f in FLAG_NAMES)

BRONZE = FLAGGED + f""",
bronze AS (
  SELECT {TYPED_COLS}, {", ".join(FLAG_NAMES)},
    'scan_events' AS source_file, row_hash, ({_ANY}) AS any_flag, ({_COUNT})::INTEGER AS flag_count
  FROM flagged)"""

SILVER = BRONZE + r""",
lagmed AS (
  SELECT node_id, quantile_cont(processing_lag_hours, 0.5) AS lm FROM bronze
  WHERE NOT flag_extreme_lag AND NOT flag_lag_smear AND processing_lag_hours IS NOT NULL GROUP BY node_id),
silver AS (
  SELECT b.* REPLACE (
      CASE WHEN b.flag_utc_drift THEN b.event_timestamp + INTERVAL 330 MINUTE ELSE b.event_timestamp END AS event_timestamp,
      CASE WHEN b.flag_lag_smear THEN COALESCE(l.lm, 1.5) ELSE b.processing_lag_hours END AS processing_lag_hours),
    b.event_timestamp AS event_timestamp_raw,
    CASE WHEN b.flag_utc_drift THEN 'utc_to_ist_plus_5h30m' ELSE 'none' END AS ts_correction_applied,
    (b.flag_future_timestamp OR b.flag_batch_heartbeat OR b.flag_midnight_rollover) AS ts_quarantined
  FROM bronze b LEFT JOIN lagmed l ON b.node_id IS NOT DISTINCT FROM l.node_id)"""

NODES = r"""
nf AS (
  SELECT trim(node_id) AS node_id, trim(node_type) AS node_type, trim(node_name) AS node_name, city,
    trim(zone) AS zone, trim(zone_type) AS zone_type, trim(tier) AS tier, trim(parent_node_id) AS parent_node_id,
    TRY_CAST(capacity_units AS INTEGER) AS capacity_units, TRY_CAST(capacity_cold_units AS INTEGER) AS capacity_cold_units,
    TRY_CAST(capacity_beverage_units AS INTEGER) AS capacity_beverage_units, TRY_CAST(capacity_dry_units AS INTEGER) AS capacity_dry_units,
    TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lon AS DOUBLE) AS lon, trim(timezone) AS timezone,
    CASE WHEN regexp_full_match(operational_since, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(operational_since AS DATE) END AS operational_since
  FROM node_feed),
bnodes AS (
  SELECT nf.*,
    (SELECT min(d.city) FROM dim_node d WHERE d.node_id = nf.node_id) AS city_clean,
    COALESCE(regexp_matches(nf.city, '[^A-Za-z \t\n\r\f\-]'), false) AS flag_city_corrupt,
    COALESCE(nf.node_type IS NOT NULL AND nf.node_type NOT IN ('darkstore', 'regional_hub', 'mother_hub'), false) AS flag_invalid_node_type,
    COALESCE(nf.node_type IS NOT NULL AND nf.node_type <> 'mother_hub' AND nf.parent_node_id IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM dim_node d WHERE d.node_id = nf.parent_node_id), false) AS flag_orphaned_node,
    COALESCE(nf.capacity_cold_units + nf.capacity_beverage_units + nf.capacity_dry_units > nf.capacity_units, false) AS flag_capacity_overflow,
    (nf.lat IS NULL OR nf.lon IS NULL) AS flag_missing_coordinates,
    COALESCE(nf.lat NOT BETWEEN 8.4 AND 37.6 OR nf.lon NOT BETWEEN 68.0 AND 97.5, false) AS flag_out_of_india
  FROM nf),
bronze_nodes AS (
  SELECT *, 'node_feed' AS source_file,
    (flag_city_corrupt OR flag_invalid_node_type OR flag_orphaned_node OR flag_capacity_overflow
     OR flag_missing_coordinates OR flag_out_of_india) AS any_flag
  FROM bnodes)"""

HIERARCHY = r"""
hier AS (
  SELECT ds.node_id AS darkstore_id, COALESCE(ds.zone, '') AS darkstore_zone, ds.city AS darkstore_city, ds.tier,
    rh.node_id AS regional_hub_id, rh.city AS regional_hub_city, mh.node_id AS mother_hub_id, COALESCE(mh.zone, '') AS mother_hub_zone
  FROM dim_node ds
  JOIN dim_node rh ON rh.node_id = ds.parent_node_id AND rh.node_type = 'regional_hub'
  JOIN dim_node mh ON mh.node_id = rh.parent_node_id AND mh.node_type = 'mother_hub'
  WHERE ds.node_type = 'darkstore')"""

STORE_DAYS = r"""
stores AS (
  SELECT node_id, greatest(DATE '2025-12-01', COALESCE(operational_since, DATE '2025-12-01')) AS d0
  FROM dim_node WHERE node_type = 'darkstore'),
expected AS (
  SELECT s.node_id, CAST(g.d AS DATE) AS event_date, (DATE '2026-06-30' - s.d0 + 1)::INTEGER AS days_open
  FROM stores s, generate_series(s.d0, DATE '2026-06-30', INTERVAL 1 DAY) AS g(d)
  WHERE s.d0 <= DATE '2026-06-30')"""


def _with(fragment: str, body: str) -> str:
    return "WITH " + fragment.strip() + "\n" + body


def _flag_query(cols: str) -> str:
    return _with(FLAGGED, f"SELECT {cols} FROM flagged")


# ---------------------------------------------------------------- typing, cohorts and flags

TYPED_EVENTS = _with(TYPED, f"SELECT {TYPED_COLS} FROM typed")

EVENT_LINEAGE = _with(TYPED, r"""
SELECT event_id, node_id, product_id, event_timestamp, 'scan_events' AS source_file,
  left(md5(concat_ws('|', coalesce(event_id, ''), coalesce(node_id, ''), coalesce(product_id, ''),
                         coalesce(CAST(event_timestamp AS VARCHAR), ''))), 16) AS row_hash
FROM typed""")

DEVICE_COHORTS = _with(COHORTS, "SELECT * FROM dev")

PRODUCT_COHORTS = _with(COHORTS, "SELECT product_id, supplier_id, edi_format, email_manual, sftp_xml, sftp_csv FROM prod")

CLOCK_FLAGS = _flag_query(
    "event_id, node_id, device_id, event_timestamp, flag_utc_drift, flag_future_timestamp, flag_batch_heartbeat, flag_midnight_rollover"
)
LAG_FLAGS = _flag_query(
    "event_id, device_id, processing_lag_hours, processing_lag_hours_raw, flag_lag_smear, flag_extreme_lag, flag_decimal_separator, flag_late_arriving"
)
QUANTITY_FLAGS = _flag_query(
    "event_id, event_type, product_id, units_sold, stock_on_hand, flag_schema_poison_units, flag_fat_finger, flag_uom_mismatch, "
    "flag_ghost_inventory, flag_negative_stock, flag_reverse_logistics_void, flag_null_rto_reason, flag_lateral_orphan, flag_sku_migration"
)
DUPLICATE_FLAGS = _flag_query(
    "event_id, node_id, product_id, event_type, event_timestamp, units_sold, flag_exact_duplicate, flag_near_duplicate"
)
GST_DRIFT_FLAG = _flag_query(
    "event_id, node_id, product_id, units_sold, CASE WHEN event_type = 'customer_fulfillment' THEN median_sales END AS median_units_sold, flag_gst_drift"
)

OUT_OF_ORDER_FLAG = _with(FLAGGED, r""",
ordered AS (
  SELECT event_id, node_id, product_id, event_timestamp, stock_on_hand, event_type, units_sold,
    LAG(event_type) OVER w AS prev_type, LAG(stock_on_hand) OVER w AS prev_stock
  FROM flagged
  WHERE product_id IS NOT NULL AND event_timestamp IS NOT NULL AND stock_on_hand IS NOT NULL
  WINDOW w AS (PARTITION BY node_id, product_id ORDER BY event_timestamp, event_id NULLS FIRST, row_hash))
SELECT event_id, node_id, product_id, event_timestamp, stock_on_hand,
  COALESCE(event_type = 'customer_fulfillment' AND prev_type IN ('inbound_transfer', 'lateral_transfer')
           AND stock_on_hand < prev_stock - units_sold, false) AS flag_out_of_order
FROM ordered
UNION ALL
SELECT event_id, node_id, product_id, event_timestamp, stock_on_hand, false
FROM flagged WHERE product_id IS NULL OR event_timestamp IS NULL OR stock_on_hand IS NULL""")

NODE_FLAGS = _with(NODES, """
SELECT node_id, node_type, city, flag_city_corrupt, flag_invalid_node_type, flag_orphaned_node, flag_capacity_overflow,
  flag_missing_coordinates, flag_out_of_india
FROM bronze_nodes""")

# ---------------------------------------------------------------- layers

BRONZE_EVENTS = _with(BRONZE, "SELECT * FROM bronze")

BRONZE_REJECTS = _with(TAGGED, f"SELECT {TYPED_COLS}, rejection_reason, 'scan_events' AS source_file FROM tagged WHERE rejection_reason IS NOT NULL")

_CNT = ", ".join(f"count(*) FILTER (WHERE {f}) AS cnt_{f[5:]}" for f in FLAG_NAMES)
INGESTION_LOG = _with(BRONZE, f""",
rej AS (SELECT count(*) AS n FROM tagged WHERE rejection_reason IS NOT NULL)
SELECT 'scan_events' AS source_file, (SELECT count(*) FROM scan_events) AS input_rows, (SELECT n FROM rej) AS rejected_rows,
  count(*) AS bronze_rows, count(*) FILTER (WHERE any_flag) AS flagged_rows, count(*) FILTER (WHERE flag_count = 0) AS clean_rows,
  {_CNT}
FROM bronze""")

BRONZE_NODES = _with(NODES, """
SELECT node_id, node_type, node_name, city, zone, zone_type, tier, parent_node_id, capacity_units, capacity_cold_units,
  capacity_beverage_units, capacity_dry_units, lat, lon, timezone, operational_since, city_clean, flag_city_corrupt,
  flag_invalid_node_type, flag_orphaned_node, flag_capacity_overflow, flag_missing_coordinates, flag_out_of_india,
  source_file, any_flag
FROM bronze_nodes""")

SILVER_EVENTS = _with(SILVER, "SELECT * FROM silver")

TABLE_SUMMARY = _with(BRONZE, """
SELECT 'bronze.events' AS table_name, count(*) AS total_rows, count(*) FILTER (WHERE any_flag) AS flagged_rows,
  count(*) - count(*) FILTER (WHERE any_flag) AS clean_rows, min(event_timestamp) AS earliest_timestamp,
  max(event_timestamp) AS latest_timestamp
FROM bronze
UNION ALL
SELECT 'bronze.rejected_events', count(*), NULL, NULL, NULL, NULL FROM tagged WHERE rejection_reason IS NOT NULL""")

# ---------------------------------------------------------------- attribution

FIRMWARE_ATTRIBUTION = _with(SILVER, r""",
m AS (
  SELECT s.node_id, s.any_flag, sc.firmware_version,
    EXISTS (SELECT 1 FROM dim_node n WHERE n.node_id = s.node_id AND n.node_type = 'darkstore') AS is_store
  FROM silver s JOIN (SELECT DISTINCT device_id, assigned_node_id, firmware_version FROM dim_scanner) sc
    ON sc.device_id = s.device_id AND sc.assigned_node_id = s.node_id
  WHERE s.event_timestamp >= TIMESTAMP '2026-06-01' AND s.event_timestamp < TIMESTAMP '2026-07-01'),
g AS (
  SELECT firmware_version, count(*) AS events, count(*) FILTER (WHERE any_flag) AS flagged_events,
    list_sort(list_distinct(list(node_id) FILTER (WHERE any_flag AND is_store))) AS stores
  FROM m GROUP BY firmware_version)
SELECT firmware_version, events, flagged_events, flagged_events / events AS flag_rate,
  dense_rank() OVER (ORDER BY flagged_events DESC)::INTEGER AS firmware_rank, len(stores)::INTEGER AS store_count, stores
FROM g""")


def _trace(keys: str, source: str, extra_select: str, join: str) -> str:
    counts = ", ".join(f"count(*) FILTER (WHERE {f}) AS n_{f}" for f in FLAG_NAMES)
    pairs = ", ".join(f"({{'n': n_{f}, 'f': '{f}'}})" for f in FLAG_NAMES)
    return f""",
t AS (
  SELECT {keys}, count(*) AS events, count(*) FILTER (WHERE any_flag) AS flagged_events, {counts}
  FROM {source} GROUP BY {keys} HAVING count(*) FILTER (WHERE any_flag) > 0),
r AS (
  SELECT t.*, (SELECT x.f FROM (VALUES {pairs}) v(x) ORDER BY x.n DESC, x.f LIMIT 1) AS top_flag FROM t)
SELECT {extra_select}, events, flagged_events, flagged_events / events AS flag_rate, top_flag
FROM r {join}"""


DEVICE_DISCREPANCY_TRACE = _with(SILVER, _trace(
    "node_id, device_id", "silver",
    "r.node_id, r.device_id, sc.firmware_version, sc.scanner_zone",
    "LEFT JOIN (SELECT DISTINCT device_id, assigned_node_id, firmware_version, scanner_zone FROM dim_scanner) sc "
    "ON sc.device_id = r.device_id AND sc.assigned_node_id = r.node_id",
))

SUPPLIER_DISCREPANCY_TRACE = _with(SILVER, r""",
sp AS (SELECT s.*, p.supplier_id FROM silver s JOIN (SELECT DISTINCT product_id, supplier_id FROM dim_product) p ON p.product_id = s.product_id)""" + _trace(
    "supplier_id", "sp", "r.supplier_id, su.edi_format",
    "LEFT JOIN (SELECT supplier_id, min(edi_format) AS edi_format FROM dim_supplier GROUP BY supplier_id) su ON su.supplier_id = r.supplier_id",
))


# ---------------------------------------------------------------- node and silver reports

NODE_FLAG_SUMMARY = _with(NODES, """
SELECT node_type, count(*) AS node_count, count(*) FILTER (WHERE any_flag) AS flagged,
  count(*) FILTER (WHERE flag_city_corrupt) AS city_corrupt, count(*) FILTER (WHERE flag_orphaned_node) AS orphaned
FROM bronze_nodes GROUP BY node_type""")

CITY_REPAIR_DETAIL = _with(NODES, """
SELECT node_id, city AS city_chaotic, city_clean AS city_from_dim_node, node_type, tier FROM bronze_nodes WHERE flag_city_corrupt""")

CORRECTION_SUMMARY = _with(SILVER, "SELECT ts_correction_applied, count(*) AS row_count FROM silver GROUP BY 1")

QUARANTINE_SUMMARY = _with(SILVER, """
SELECT ts_quarantined, count(*) AS row_count, min(event_timestamp) AS min_ts, max(event_timestamp) AS max_ts FROM silver GROUP BY 1""")

# ---------------------------------------------------------------- profiles of the delivered feed

DATASET_CHECKS = _with(TYPED, r"""
SELECT count(*) AS total_rows, min(event_timestamp) AS earliest_timestamp, max(event_timestamp) AS latest_timestamp,
  count(DISTINCT node_id) AS distinct_nodes, NULL::BIGINT AS row_delta,
  count(*) FILTER (WHERE stock_on_hand IS NULL) AS null_stock,
  count(*) FILTER (WHERE stock_on_hand < 0) AS negative_stock,
  count(*) FILTER (WHERE event_type = 'rto_return' AND rto_reason IS NULL) AS missing_reasons,
  count(*) FILTER (WHERE event_type = 'customer_fulfillment' AND units_sold > stock_on_hand + 0) AS ghost_rows,
  count(*) FILTER (WHERE units_sold_raw IS NOT NULL AND NOT regexp_full_match(units_sold_raw, '[0-9]+')) AS poisoned_rows,
  count(*) FILTER (WHERE event_timestamp > TIMESTAMP '2026-06-30 23:59:59') AS future_rows,
  count(*) FILTER (WHERE processing_lag_hours > 24) AS extreme_lag_rows,
  count(*) FILTER (WHERE product_id = 'PROD_001_OLD_SKU') AS old_sku_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM scan_events)) AS surplus_duplicates
FROM typed""")

SCAN_EVENT_COLUMNS = [
    "event_id", "event_type", "event_timestamp", "node_id", "device_id", "product_id", "units_sold", "units_rto",
    "units_transferred", "source_node", "destination_node", "stock_on_hand", "rto_reason", "processing_lag_hours",
    "session_id",
]
NULL_PROFILE = "\n UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"round(100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*), 2)::DOUBLE AS null_pct FROM scan_events"
    for c in SCAN_EVENT_COLUMNS
)
NULL_PROFILE = f"SELECT * FROM ({NULL_PROFILE}) WHERE null_count > 0"

VALUE_FREQUENCIES = """
SELECT event_type AS value, count(*) AS frequency, count(*) / (SELECT count(*) FROM scan_events) AS share
FROM scan_events GROUP BY event_type"""

CAST_FAILURE_PROFILE = r"""
WITH f AS (
  SELECT 'units_sold' AS column_name, units_sold AS text FROM scan_events
  WHERE units_sold IS NOT NULL AND TRY_CAST(units_sold AS DOUBLE) IS NULL
  UNION ALL
  SELECT 'processing_lag_hours', processing_lag_hours FROM scan_events
  WHERE processing_lag_hours IS NOT NULL AND TRY_CAST(processing_lag_hours AS DOUBLE) IS NULL),
c AS (SELECT * FROM (VALUES ('units_sold'), ('processing_lag_hours')) v(column_name))
SELECT c.column_name,
  (SELECT count(*) FROM f WHERE f.column_name = c.column_name) AS failure_count,
  (SELECT count(DISTINCT text) FROM f WHERE f.column_name = c.column_name) AS distinct_failures,
  COALESCE((SELECT list(t ORDER BY t) FROM (SELECT DISTINCT text AS t FROM f WHERE f.column_name = c.column_name ORDER BY t LIMIT 10)), []::VARCHAR[]) AS samples
FROM c"""

TIME_BOUNDS_PROFILE = _with(TYPED, """
SELECT count(*) FILTER (WHERE event_timestamp < TIMESTAMP '2025-12-01 00:00:00') AS rows_before_start,
  count(*) FILTER (WHERE event_timestamp > TIMESTAMP '2026-06-30 23:59:59') AS rows_after_end,
  count(*) FILTER (WHERE event_timestamp IS NULL) AS null_times,
  min(event_timestamp) AS earliest, max(event_timestamp) AS latest
FROM typed""")

HOURLY_PROFILE = _with(TYPED, """
SELECT h.hour::INTEGER AS hour,
  (SELECT count(*) FROM typed t WHERE t.event_timestamp IS NOT NULL AND hour(t.event_timestamp) = h.hour) AS events,
  (SELECT count(*) FROM typed t WHERE t.event_timestamp IS NOT NULL AND hour(t.event_timestamp) = h.hour
     AND t.event_type = 'customer_fulfillment') AS sales
FROM range(24) h(hour)""")

LAG_PROFILE = _with(TYPED, """
SELECT count(*) FILTER (WHERE processing_lag_hours_raw IS NULL) AS null_rows,
  count(*) FILTER (WHERE processing_lag_hours_raw IS NOT NULL AND processing_lag_hours IS NULL) AS unparseable_rows,
  count(*) FILTER (WHERE processing_lag_hours_raw LIKE '%,%') AS comma_rows,
  count(*) FILTER (WHERE processing_lag_hours > 24) AS extreme_rows,
  count(*) FILTER (WHERE processing_lag_hours = 155.5) AS smear_rows,
  count(*) FILTER (WHERE processing_lag_hours BETWEEN 48 AND 72) AS late_window_rows
FROM typed""")

LAG_HISTOGRAM = _with(TYPED, """,
v AS (SELECT least(processing_lag_hours, 200.0::DOUBLE) AS v FROM typed WHERE processing_lag_hours IS NOT NULL AND NOT isnan(processing_lag_hours)),
s AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 80 AS w FROM v),
b AS (SELECT g.bin, s.lo + (g.bin - 1) * s.w AS lower, s.lo + g.bin * s.w AS upper, s.lo, s.hi FROM s, range(1, 81) g(bin))
SELECT b.bin::INTEGER AS bin, b.lower, b.upper,
  (SELECT count(*) FROM v WHERE (b.hi = b.lo AND b.bin = 1)
     OR (b.hi > b.lo AND v.v >= b.lower AND (v.v < b.upper OR (b.bin = 80 AND v.v = b.hi)))) AS count
FROM b""")

DESCRIBE_NUMERIC = _with(TYPED, """
SELECT count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25,
  quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT units_transferred::DOUBLE AS v FROM typed WHERE event_type = 'inbound_transfer' AND units_transferred IS NOT NULL)""")

SALES_OUTLIER_PROFILE = _with(TYPED, """,
v AS (SELECT units_sold::DOUBLE AS v FROM typed WHERE event_type = 'customer_fulfillment' AND units_sold IS NOT NULL),
s AS (SELECT count(*) AS n, quantile_cont(v, 0.99) AS p99, quantile_cont(v, 0.999) AS p999, avg(v) AS mean,
        stddev_samp(v) AS std FROM v)
SELECT n, p99, p999, mean, std, mean + 3 * std AS threshold, (SELECT count(*) FROM v WHERE v.v > s.mean + 3 * s.std) AS rows_above
FROM s""")

COHORT_MEDIAN_RATIO = _with(TYPED + "," + COHORTS, """,
s AS (
  SELECT t.units_sold, COALESCE(p.sftp_xml, false) AS inside FROM typed t LEFT JOIN prodc p ON t.product_id = p.product_id
  WHERE t.event_type = 'customer_fulfillment' AND t.units_sold IS NOT NULL),
g AS (
  SELECT count(*) FILTER (WHERE inside) AS inside_rows, count(*) FILTER (WHERE NOT inside) AS outside_rows,
    quantile_cont(units_sold, 0.5) FILTER (WHERE inside) AS inside_median,
    quantile_cont(units_sold, 0.5) FILTER (WHERE NOT inside) AS outside_median FROM s)
SELECT 'sftp_xml' AS cohort, inside_rows, outside_rows, inside_median, outside_median,
  inside_median / NULLIF(outside_median, 0) AS ratio
FROM g""")

SKU_LIFESPAN = _with(TYPED, """
SELECT ids.product_id, count(t.product_id) AS event_count, CAST(min(t.event_timestamp) AS DATE) AS first_date,
  CAST(max(t.event_timestamp) AS DATE) AS last_date
FROM (VALUES ('PROD_001'), ('PROD_001_OLD_SKU')) ids(product_id) LEFT JOIN typed t ON t.product_id = ids.product_id
GROUP BY ids.product_id""")

WEEKLY_SKU_PIVOT = _with(TYPED, """
SELECT CAST(date_trunc('week', event_timestamp) AS DATE) AS week_start,
  count(*) FILTER (WHERE product_id = 'PROD_001') AS "PROD_001",
  count(*) FILTER (WHERE product_id = 'PROD_001_OLD_SKU') AS "PROD_001_OLD_SKU"
FROM typed WHERE event_timestamp IS NOT NULL AND product_id IN ('PROD_001', 'PROD_001_OLD_SKU')
GROUP BY 1""")

SPIKE_DAY_COMPARISON = _with(TYPED, """,
sp AS (SELECT DISTINCT date AS spike_date FROM demand_calendar WHERE scope = 'national' AND date BETWEEN DATE '2025-12-01' AND DATE '2026-06-30'),
daily AS (SELECT CAST(event_timestamp AS DATE) AS d, count(*) AS sales FROM typed
          WHERE event_type = 'customer_fulfillment' AND event_timestamp IS NOT NULL GROUP BY 1),
r AS (
  SELECT sp.spike_date, COALESCE((SELECT sales FROM daily WHERE d = sp.spike_date), 0) AS spike_sales,
    (SELECT avg(sales) FROM daily WHERE date_trunc('month', d) = date_trunc('month', sp.spike_date)) AS month_avg
  FROM sp)
SELECT spike_date, spike_sales, month_avg, spike_sales / month_avg AS ratio, COALESCE(spike_sales / month_avg < 0.7, false) AS masked
FROM r""")

APPROX_SALE_MEDIAN_COUNTS = _with(TAGGED, """
SELECT node_id, product_id, count(*) AS n FROM kept WHERE event_type = 'customer_fulfillment' AND units_sold IS NOT NULL GROUP BY ALL""")

# ---------------------------------------------------------------- repairs

DOUBLE_CONVERSION_REPAIR = _with(SILVER, """,
r AS (
  SELECT s.*, COALESCE(d.old_firmware AND NOT d.dead_clock AND s.event_type <> 'inbound_transfer' AND NOT s.flag_midnight_rollover
    AND hour(s.event_timestamp) * 3600 + minute(s.event_timestamp) * 60 + second(s.event_timestamp) < 21600, false) AS fix
  FROM silver s LEFT JOIN dev d ON d.device_id = s.device_id)
SELECT event_id, device_id, event_type, event_timestamp AS time_before,
  CASE WHEN fix THEN event_timestamp - INTERVAL 11 HOUR ELSE event_timestamp END AS event_timestamp, fix AS double_conversion_fixed
FROM r""")

RTO_REASON_IMPUTATION = _with(BRONZE, """
SELECT event_id, node_id, product_id, CASE WHEN flag_null_rto_reason THEN 'unknown' ELSE rto_reason END AS rto_reason,
  flag_null_rto_reason AS rto_reason_imputed
FROM bronze""")

CASE_TO_UNITS = _with(BRONZE, """
SELECT event_id, units_transferred AS units_transferred_raw,
  CASE WHEN flag_uom_mismatch THEN units_transferred * 24 ELSE units_transferred END AS units_transferred,
  flag_uom_mismatch AS case_converted
FROM bronze""")

EXACT_DEDUPE = _with(BRONZE, """
SELECT node_id, product_id, units_sold, event_timestamp, min(event_id) AS event_id, count(*) - 1 AS copies_dropped,
  coalesce(arg_min(event_type, event_id), min(event_type)) AS event_type
FROM bronze GROUP BY node_id, product_id, units_sold, event_timestamp""")

NEAR_DEDUPE = _with(BRONZE, "SELECT event_id, node_id, product_id, event_type, event_timestamp FROM bronze WHERE NOT flag_near_duplicate")

GST_DEFLATION = _with(BRONZE, """
SELECT event_id, units_sold AS units_sold_before,
  CASE WHEN flag_gst_drift THEN round(units_sold / 1.18::DOUBLE)::BIGINT ELSE units_sold END AS units_sold,
  flag_gst_drift AS gst_deflated
FROM bronze""")

SKU_CANONICALIZE = _with(BRONZE, """
SELECT event_id, product_id AS product_id_raw,
  CASE WHEN product_id = 'PROD_001_OLD_SKU' THEN 'PROD_001' ELSE product_id END AS product_id,
  COALESCE(product_id = 'PROD_001_OLD_SKU', false) AS sku_migrated
FROM bronze""")

SKU_HISTORY = _with(TYPED, """,
ids AS (SELECT * FROM (VALUES ('PROD_001', 'PROD_001'), ('PROD_001', 'PROD_001_OLD_SKU')) v(product_id, source_id)),
f AS (SELECT product_id AS source_id, CAST(min(event_timestamp) AS DATE) AS valid_from FROM typed
      WHERE event_timestamp IS NOT NULL GROUP BY 1),
h AS (SELECT ids.product_id, ids.source_id, f.valid_from FROM ids JOIN f ON f.source_id = ids.source_id)
SELECT product_id, source_id, valid_from,
  lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from, source_id) - 1 AS valid_to,
  lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from, source_id) IS NULL AS is_current
FROM h""")

OUTLIER_CAPPING = _with(BRONZE, """,
th AS (SELECT avg(units_sold) + 3 * stddev_samp(units_sold) AS th FROM bronze
       WHERE event_type = 'customer_fulfillment' AND units_sold IS NOT NULL)
SELECT event_id, event_type, units_sold AS units_sold_before,
  CASE WHEN COALESCE(event_type = 'customer_fulfillment' AND units_sold > th, false) THEN floor(th)::BIGINT ELSE units_sold END AS units_sold,
  COALESCE(event_type = 'customer_fulfillment' AND units_sold > th, false) AS outlier_capped
FROM bronze, th""")

STOCK_FLOOR = _with(BRONZE, """
SELECT event_id, event_type, stock_on_hand AS stock_before,
  CASE WHEN stock_on_hand < 0 THEN 0 ELSE stock_on_hand END AS stock_on_hand,
  COALESCE(stock_on_hand < 0, false) AS stock_adjustment_error
FROM bronze""")

PRECISION_ROUNDING = _with(BRONZE, """,
r AS (
  SELECT event_id, processing_lag_hours AS v,
    round(TRY_CAST(CAST(processing_lag_hours AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS r
  FROM bronze)
SELECT event_id, v AS value_before,
  CASE WHEN NOT isnan(v) AND NOT isinf(v) AND r <> v THEN r ELSE v END AS value,
  COALESCE(NOT isnan(v) AND NOT isinf(v) AND r <> v, false) AS precision_fixed
FROM r""")

EVENT_RESEQUENCE = _with(BRONZE, """,
r AS (
  SELECT event_id, node_id, product_id, event_timestamp,
    rank() OVER (PARTITION BY node_id, product_id ORDER BY event_timestamp NULLS LAST, event_id NULLS LAST)::BIGINT AS seq_by_time,
    rank() OVER (PARTITION BY node_id, product_id ORDER BY event_id NULLS LAST, event_timestamp NULLS LAST)::BIGINT AS seq_by_record
  FROM bronze)
SELECT *, seq_by_time <> seq_by_record AS out_of_sequence FROM r""")

GAP_FILL = _with(SILVER + "," + STORE_DAYS, """,
present AS (SELECT DISTINCT node_id, CAST(event_timestamp AS DATE) AS d FROM silver WHERE event_timestamp IS NOT NULL),
missing AS (SELECT e.node_id, e.event_date FROM expected e
            WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.node_id = e.node_id AND p.d = e.event_date))
SELECT m.node_id, m.event_date,
  (SELECT s.stock_on_hand FROM silver s WHERE s.node_id = m.node_id AND s.event_type = 'snapshot' AND s.stock_on_hand IS NOT NULL
     AND s.event_timestamp < m.event_date ORDER BY s.event_timestamp DESC, s.stock_on_hand DESC LIMIT 1) AS stock_on_hand,
  'inferred' AS row_source
FROM missing m""")

# ---------------------------------------------------------------- detectors

MISSING_NODE_DAYS = _with(SILVER + "," + STORE_DAYS, """
SELECT e.node_id, e.event_date, e.days_open FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM silver s WHERE s.node_id = e.node_id AND CAST(s.event_timestamp AS DATE) = e.event_date)""")

DEAD_HOUR_EVENTS = _with(BRONZE, """
SELECT b.event_id, b.node_id, b.device_id, b.event_type, b.event_timestamp FROM bronze b JOIN dev d ON d.device_id = b.device_id
WHERE d.old_firmware AND b.event_timestamp IS NOT NULL
  AND hour(b.event_timestamp) * 3600 + minute(b.event_timestamp) * 60 + second(b.event_timestamp) < 21600""")

SESSION_DATE_SPAN = _with(BRONZE, """
SELECT session_id, count(DISTINCT CAST(event_timestamp AS DATE))::INTEGER AS date_count,
  CAST(min(event_timestamp) AS DATE) AS first_date, CAST(max(event_timestamp) AS DATE) AS last_date, count(*) AS events
FROM bronze WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY session_id HAVING count(DISTINCT CAST(event_timestamp AS DATE)) >= 2""")

TIMESTAMP_BURSTS = _with(BRONZE, """
SELECT node_id, device_id, event_timestamp, count(*) AS events, list_sort(list_distinct(list(event_type))) AS event_types
FROM bronze WHERE event_timestamp IS NOT NULL GROUP BY node_id, device_id, event_timestamp HAVING count(*) > 10""")

CASE_MULTIPLE_TRANSFERS = _with(BRONZE, """,
t AS (
  SELECT b.*, p.supplier_id FROM bronze b JOIN (SELECT product_id, min(supplier_id) AS supplier_id FROM dim_product GROUP BY 1) p
    ON p.product_id = b.product_id
  WHERE b.event_type IN ('inbound_transfer', 'lateral_transfer') AND b.units_transferred > 0),
g AS (SELECT supplier_id, count(*) AS transfers, count(*) FILTER (WHERE units_transferred % 24 = 0) AS case_multiples FROM t GROUP BY 1)
SELECT g.supplier_id, s.edi_format, transfers, case_multiples, case_multiples / transfers AS share
FROM g LEFT JOIN sup s ON s.supplier_id = g.supplier_id""")

GHOST_WITH_CONTEXT = _with(BRONZE, """,
sales AS (SELECT * FROM bronze WHERE event_type = 'customer_fulfillment' AND units_sold IS NOT NULL),
sd AS (SELECT node_id, product_id, stddev_samp(units_sold) AS std FROM sales GROUP BY ALL),
cand AS (
  SELECT s.*, sd.std FROM sales s JOIN sd ON s.node_id IS NOT DISTINCT FROM sd.node_id AND s.product_id IS NOT DISTINCT FROM sd.product_id
  WHERE s.stock_on_hand IS NOT NULL AND sd.std IS NOT NULL AND s.units_sold > s.stock_on_hand + 3 * sd.std)
SELECT c.event_id, c.node_id, c.product_id, c.event_timestamp, c.units_sold, c.stock_on_hand, c.std,
  ib.event_id AS inbound_event_id, ib.event_timestamp AS inbound_timestamp, ib.units_transferred AS inbound_units
FROM cand c LEFT JOIN LATERAL (
  SELECT b.event_id, b.event_timestamp, b.units_transferred FROM bronze b
  WHERE b.event_type = 'inbound_transfer' AND b.node_id IS NOT DISTINCT FROM c.node_id AND b.product_id IS NOT DISTINCT FROM c.product_id
    AND b.event_timestamp <= c.event_timestamp
  ORDER BY b.event_timestamp DESC, b.event_id DESC NULLS LAST LIMIT 1) ib ON true""")

RETURN_BALANCE_CHECK = _with(BRONZE, """,
o AS (
  SELECT *, LAG(stock_on_hand) OVER (PARTITION BY node_id, product_id
      ORDER BY event_timestamp, event_id NULLS FIRST, event_type NULLS FIRST, stock_on_hand, units_rto NULLS FIRST) AS stock_before
  FROM bronze WHERE product_id IS NOT NULL AND event_timestamp IS NOT NULL AND stock_on_hand IS NOT NULL)
SELECT event_id, node_id, product_id, event_timestamp, stock_before, units_rto, stock_on_hand,
  (stock_before + units_rto - stock_on_hand)::INTEGER AS shortfall
FROM o WHERE event_type = 'rto_return' AND stock_before IS NOT NULL AND units_rto IS NOT NULL AND stock_on_hand < stock_before + units_rto""")

PHANTOM_REPLENISHMENT = _with(SILVER, """,
ev AS (SELECT * FROM silver WHERE event_timestamp IS NOT NULL AND node_id IS NOT NULL),
snaps AS (SELECT DISTINCT node_id, event_timestamp AS t, stock_on_hand AS s FROM ev WHERE event_type = 'snapshot' AND stock_on_hand IS NOT NULL),
seg AS (SELECT node_id, t AS t1, s AS s1, lead(t) OVER w AS t2, lead(s) OVER w AS s2 FROM snaps WINDOW w AS (PARTITION BY node_id ORDER BY t, s)),
moves AS (
  SELECT node_id, event_timestamp AS ts,
    COALESCE(units_rto, 0) + CASE WHEN event_type = 'inbound_transfer' THEN COALESCE(units_transferred, 0) ELSE 0 END
      - COALESCE(units_sold, 0) - CASE WHEN event_type = 'lateral_transfer' THEN COALESCE(units_transferred, 0) ELSE 0 END AS d
  FROM ev WHERE event_type <> 'snapshot'
  UNION ALL
  SELECT destination_node, event_timestamp, COALESCE(units_transferred, 0) FROM ev
  WHERE event_type = 'lateral_transfer' AND destination_node IS NOT NULL),
segm AS (
  SELECT seg.*, s1 + COALESCE((SELECT sum(d) FROM moves m WHERE m.node_id = seg.node_id AND m.ts > seg.t1 AND m.ts <= seg.t2), 0) - s2 AS missing
  FROM seg WHERE t2 IS NOT NULL)
SELECT r.event_id, r.node_id, r.product_id, r.event_timestamp, r.units_transferred, g.t1 AS segment_start, g.t2 AS segment_end,
  g.missing::BIGINT AS missing_units
FROM ev r JOIN segm g ON r.node_id = g.node_id AND r.event_timestamp > g.t1 AND r.event_timestamp <= g.t2
WHERE r.event_type = 'inbound_transfer' AND r.units_transferred > 0 AND g.missing >= r.units_transferred""")

UNMATCHED_TRANSFERS = _with(SILVER, """
SELECT r.event_id, r.node_id, r.source_node, r.product_id, r.event_timestamp, r.units_transferred FROM silver r
WHERE r.event_type = 'inbound_transfer' AND r.event_timestamp IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM dispatch_log d WHERE d.source_node_id = r.source_node AND d.destination_node_id = r.node_id
    AND d.product_id = r.product_id AND d.dispatched_at BETWEEN r.event_timestamp - INTERVAL 48 HOUR AND r.event_timestamp)""")

SKU_SUCCESSION = _with(TYPED, """,
life AS (SELECT product_id, CAST(min(event_timestamp) AS DATE) AS f, CAST(max(event_timestamp) AS DATE) AS l, count(*) AS n
         FROM typed WHERE product_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1)
SELECT o.product_id AS old_id, w.product_id AS new_id, o.l AS old_last_date, w.f AS new_first_date, o.n AS old_events, w.n AS new_events
FROM life o JOIN life w ON (w.f - o.l) IN (0, 1) AND o.product_id <> w.product_id
WHERE o.l < DATE '2026-06-30' - 7 AND w.f > DATE '2025-12-01' + 7""")

ZSCORE_OUTLIERS = _with(BRONZE, """,
s AS (SELECT b.*, p.category FROM bronze b JOIN (SELECT product_id, min(category) AS category FROM dim_product GROUP BY 1) p
        ON p.product_id = b.product_id
      WHERE b.event_type = 'customer_fulfillment' AND b.units_sold IS NOT NULL),
st AS (SELECT node_id, category, avg(units_sold) AS mu, stddev_samp(units_sold) AS sd FROM s GROUP BY ALL),
z AS (
  SELECT s.*, CASE WHEN st.sd IS NULL OR st.sd = 0 THEN NULL ELSE (s.units_sold - st.mu) / st.sd END AS zscore,
    3 * n.capacity_units / 100.0 AS capacity_limit
  FROM s LEFT JOIN st ON s.node_id IS NOT DISTINCT FROM st.node_id AND s.category IS NOT DISTINCT FROM st.category
  LEFT JOIN dim_node n ON n.node_id = s.node_id)
SELECT event_id, node_id, product_id, category, units_sold, zscore, capacity_limit::DOUBLE AS capacity_limit,
  COALESCE(units_sold > capacity_limit, false) AS over_capacity
FROM z WHERE zscore > 4 OR units_sold > capacity_limit""")

PEER_DEMAND_DIVERGENCE = _with(SILVER, """,
st AS (SELECT node_id, parent_node_id AS hub_id FROM dim_node WHERE node_type = 'darkstore'),
wk AS (SELECT CAST(w AS DATE) AS week_start FROM generate_series(DATE '2025-12-01', DATE '2026-06-29', INTERVAL 7 DAY) g(w)),
sales AS (SELECT node_id, CAST(date_trunc('week', event_timestamp) AS DATE) AS ws, sum(units_sold) AS u FROM silver
          WHERE event_type = 'customer_fulfillment' AND units_sold IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY ALL),
g AS (SELECT st.node_id, st.hub_id, wk.week_start, COALESCE(sales.u, 0) AS own FROM st CROSS JOIN wk
      LEFT JOIN sales ON sales.node_id = st.node_id AND sales.ws = wk.week_start),
h AS (SELECT g.*, (SELECT sum(own) FROM g g2 WHERE g2.hub_id = g.hub_id AND g2.week_start = g.week_start AND g2.node_id <> g.node_id) AS peer FROM g),
l AS (SELECT h.*, lag(own) OVER w AS own_prev, lag(peer) OVER w AS peer_prev FROM h WINDOW w AS (PARTITION BY node_id ORDER BY week_start))
SELECT node_id, hub_id, week_start, own::BIGINT AS own_units, own_prev::BIGINT AS own_prev_units, peer::BIGINT AS peer_units,
  peer_prev::BIGINT AS peer_prev_units
FROM l WHERE own_prev IS NOT NULL AND own < own_prev AND peer > peer_prev""")

AS_KNOWN_AT = _with(SILVER, """,
s AS (SELECT *, COALESCE(processing_lag_hours, 0) <= (epoch_us(TIMESTAMP '2026-06-30 23:59:59') - epoch_us(event_timestamp)) / 3.6e9 AS known
      FROM silver WHERE event_type = 'customer_fulfillment' AND event_timestamp IS NOT NULL)
SELECT CAST(event_timestamp AS DATE) AS event_date, count(*) AS final_rows, sum(COALESCE(units_sold, 0))::BIGINT AS final_units,
  count(*) FILTER (WHERE known) AS known_rows, COALESCE(sum(COALESCE(units_sold, 0)) FILTER (WHERE known), 0)::BIGINT AS known_units,
  count(*) FILTER (WHERE processing_lag_hours > 24) AS late_rows, count(*) FILTER (WHERE processing_lag_hours > 48) AS very_late_rows
FROM s GROUP BY 1""")


REFERENCE_SQL = {
    "typed_events": TYPED_EVENTS,
    "device_cohorts": DEVICE_COHORTS,
    "product_cohorts": PRODUCT_COHORTS,
    "clock_flags": CLOCK_FLAGS,
    "lag_flags": LAG_FLAGS,
    "quantity_flags": QUANTITY_FLAGS,
    "duplicate_flags": DUPLICATE_FLAGS,
    "gst_drift_flag": GST_DRIFT_FLAG,
    "out_of_order_flag": OUT_OF_ORDER_FLAG,
    "node_flags": NODE_FLAGS,
    "table_summary": TABLE_SUMMARY,
    "firmware_attribution": FIRMWARE_ATTRIBUTION,
    "device_discrepancy_trace": DEVICE_DISCREPANCY_TRACE,
    "supplier_discrepancy_trace": SUPPLIER_DISCREPANCY_TRACE,
    "node_flag_summary": NODE_FLAG_SUMMARY,
    "city_repair_detail": CITY_REPAIR_DETAIL,
    "correction_summary": CORRECTION_SUMMARY,
    "quarantine_summary": QUARANTINE_SUMMARY,
    "dataset_checks": DATASET_CHECKS,
    "null_profile": NULL_PROFILE,
    "value_frequencies": VALUE_FREQUENCIES,
    "cast_failure_profile": CAST_FAILURE_PROFILE,
    "time_bounds_profile": TIME_BOUNDS_PROFILE,
    "hourly_profile": HOURLY_PROFILE,
    "lag_profile": LAG_PROFILE,
    "lag_histogram": LAG_HISTOGRAM,
    "describe_numeric": DESCRIBE_NUMERIC,
    "sales_outlier_profile": SALES_OUTLIER_PROFILE,
    "cohort_median_ratio": COHORT_MEDIAN_RATIO,
    "sku_lifespan": SKU_LIFESPAN,
    "weekly_sku_pivot": WEEKLY_SKU_PIVOT,
    "spike_day_comparison": SPIKE_DAY_COMPARISON,
    "double_conversion_repair": DOUBLE_CONVERSION_REPAIR,
    "rto_reason_imputation": RTO_REASON_IMPUTATION,
    "case_to_units": CASE_TO_UNITS,
    "exact_dedupe": EXACT_DEDUPE,
    "near_dedupe": NEAR_DEDUPE,
    "gst_deflation": GST_DEFLATION,
    "sku_canonicalize": SKU_CANONICALIZE,
    "sku_history": SKU_HISTORY,
    "outlier_capping": OUTLIER_CAPPING,
    "stock_floor": STOCK_FLOOR,
    "precision_rounding": PRECISION_ROUNDING,
    "event_resequence": EVENT_RESEQUENCE,
    "gap_fill": GAP_FILL,
    "missing_node_days": MISSING_NODE_DAYS,
    "dead_hour_events": DEAD_HOUR_EVENTS,
    "session_date_span": SESSION_DATE_SPAN,
    "timestamp_bursts": TIMESTAMP_BURSTS,
    "case_multiple_transfers": CASE_MULTIPLE_TRANSFERS,
    "ghost_with_context": GHOST_WITH_CONTEXT,
    "return_balance_check": RETURN_BALANCE_CHECK,
    "phantom_replenishment": PHANTOM_REPLENISHMENT,
    "unmatched_transfers": UNMATCHED_TRANSFERS,
    "sku_succession": SKU_SUCCESSION,
    "zscore_outliers": ZSCORE_OUTLIERS,
    "peer_demand_divergence": PEER_DEMAND_DIVERGENCE,
    "as_known_at": AS_KNOWN_AT,
}

# Outputs that carry the run time; compared without their run-time columns.
RUN_STAMPED = {
    "event_lineage": EVENT_LINEAGE,
    "bronze_events": BRONZE_EVENTS,
    "bronze_rejects": BRONZE_REJECTS,
    "ingestion_log": INGESTION_LOG,
    "bronze_nodes": BRONZE_NODES,
    "silver_events": SILVER_EVENTS,
}
