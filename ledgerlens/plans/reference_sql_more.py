"""Reference SQL for the contract checks, key integrity, the store hierarchy
and the demand and return analytics, in the same DuckDB dialect and with the
same shared fragments as ``reference_sql``."""

from ledgerlens.plans.reference_sql import BRONZE, HIERARCHY, MISSING_NODE_DAYS, NODES, REFERENCE_SQL, SILVER, STORE_DAYS, _with


def _rules(key: str, source: str, rules: list[tuple[str, str]]) -> str:
    """One SELECT per rule, unioned; DISTINCT gives one row per (key, rule)."""
    parts = [f"SELECT {key}, '{name}' AS rule FROM {source} WHERE COALESCE({cond}, false)" for name, cond in rules]
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def _required(cols: list[str]) -> list[tuple[str, str]]:
    return [(f"{c}_required", f"{c} IS NULL") for c in cols]


PRODUCT_CONTRACT = _rules("product_id", "dim_product", _required(
    ["product_id", "name", "category", "brand", "unit_of_measure", "base_price", "weight_grams",
     "shelf_life_days", "storage_zone", "reorder_point_units", "supplier_id"]) + [
    ("product_id_format", "NOT regexp_full_match(product_id, 'PROD_[0-9]{3}')"),
    ("name_blank", r"regexp_full_match(name, '[ \t\n\r\f\v]*')"),
    ("category_enum", "category NOT IN ('dairy', 'beverages', 'staples', 'snacks', 'personal_care', 'household', 'frozen')"),
    ("uom_enum", "unit_of_measure NOT IN ('units', 'kg', 'litre')"),
    ("storage_zone_enum", "storage_zone NOT IN ('cold', 'dry', 'beverage')"),
    ("base_price_positive", "NOT base_price > 0"),
    ("weight_positive", "NOT weight_grams > 0"),
    ("shelf_life_positive", "NOT shelf_life_days > 0"),
    ("reorder_point_positive", "NOT reorder_point_units > 0"),
    ("pack_size_positive", "pack_size_ml_or_g IS NOT NULL AND NOT pack_size_ml_or_g > 0"),
    ("storage_zone_matches_category",
     "category IN ('dairy', 'beverages', 'staples', 'snacks', 'personal_care', 'household', 'frozen') AND storage_zone <> "
     "CASE WHEN category IN ('dairy', 'frozen') THEN 'cold' WHEN category = 'beverages' THEN 'beverage' ELSE 'dry' END"),
])

SUPPLIER_CONTRACT = _rules("supplier_id", "dim_supplier", _required(
    ["supplier_id", "supplier_name", "city", "edi_format", "data_quality_score", "onboarded_date",
     "categories_supplied", "serves_mother_hub_ids"]) + [
    ("supplier_id_format", "NOT regexp_full_match(supplier_id, 'SUP_[0-9]{3}')"),
    ("edi_format_enum", "edi_format NOT IN ('API', 'SFTP_CSV', 'SFTP_XML', 'email_manual')"),
    ("score_range", "NOT data_quality_score BETWEEN 0 AND 1"),
    ("onboarded_after_start", "onboarded_date > DATE '2025-12-01'"),
    ("api_score_low", "edi_format = 'API' AND data_quality_score < 0.60"),
    ("manual_score_high", "edi_format = 'email_manual' AND data_quality_score > 0.60"),
])

SCANNER_CONTRACT = _rules("device_id, assigned_node_id", "dim_scanner", _required(
    ["device_id", "assigned_node_id", "scanner_zone", "firmware_version", "firmware_release_date",
     "battery_backed_rtc", "avg_sync_latency_ms", "is_degraded", "chaos_affinity", "last_calibrated",
     "failure_count_30d"]) + [
    ("scanner_zone_enum", "scanner_zone NOT IN ('inbound', 'outbound', 'returns', 'stock_count')"),
    ("firmware_enum", "firmware_version NOT IN ('v1.1.0', 'v1.2.3', 'v2.0.1', 'v2.1.4')"),
    ("affinity_enum", "chaos_affinity NOT IN ('utc_drift', 'duplicate_echo', 'null_rto_reason', 'batch_heartbeat')"),
    ("latency_range", "avg_sync_latency_ms <= 0 OR avg_sync_latency_ms > 2000"),
    ("failures_negative", "failure_count_30d < 0"),
    ("degraded_latency_mismatch", "is_degraded <> (avg_sync_latency_ms >= 400)"),
    ("affinity_zone_mismatch",
     "scanner_zone IN ('inbound', 'outbound', 'returns', 'stock_count') AND chaos_affinity <> CASE scanner_zone "
     "WHEN 'inbound' THEN 'utc_drift' WHEN 'outbound' THEN 'duplicate_echo' WHEN 'returns' THEN 'null_rto_reason' "
     "ELSE 'batch_heartbeat' END"),
    ("calibrated_after_start", "last_calibrated > DATE '2025-12-01'"),
    ("degraded_without_failure", "is_degraded AND failure_count_30d = 0"),
])

_NODE_RULES = _required(
    ["node_id", "node_type", "node_name", "city", "zone_type", "tier", "capacity_units", "capacity_cold_units",
     "capacity_beverage_units", "capacity_dry_units", "lat", "lon", "timezone", "operational_since"]) + [
    ("node_type_enum", "node_type NOT IN ('darkstore', 'regional_hub', 'mother_hub')"),
    ("zone_type_enum", "zone_type NOT IN ('residential', 'commercial', 'it_park_adjacent', 'transit_hub', 'warehouse')"),
    ("tier_enum", "tier NOT IN ('metropolitan', 'tier_1', 'tier_2')"),
    ("capacity_positive", "NOT capacity_units > 0"),
    ("capacity_part_negative", "capacity_cold_units < 0 OR capacity_beverage_units < 0 OR capacity_dry_units < 0"),
    ("capacity_parts_exceed_total", "capacity_cold_units + capacity_beverage_units + capacity_dry_units > capacity_units"),
    ("lat_range", "NOT lat BETWEEN 8.4 AND 37.6"),
    ("lon_range", "NOT lon BETWEEN 68.0 AND 97.5"),
    ("opened_too_late", "NOT operational_since < DATE '2026-06-30'"),
    ("mother_hub_has_parent", "node_type = 'mother_hub' AND parent_node_id IS NOT NULL"),
    ("mother_hub_not_warehouse", "node_type = 'mother_hub' AND zone_type <> 'warehouse'"),
    ("parent_missing", "node_type <> 'mother_hub' AND parent_node_id IS NULL"),
]
NODE_CONTRACT = _with(NODES, "SELECT node_id, rule, count(*)::BIGINT AS rows FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT node_id, '{name}' AS rule FROM bronze_nodes WHERE COALESCE({cond}, false)" for name, cond in _NODE_RULES
) + "\n) GROUP BY node_id, rule")

HIERARCHY_CONTRACT = _with(HIERARCHY, _rules("darkstore_id", "hier", _required(
    ["darkstore_id", "regional_hub_id", "mother_hub_id", "darkstore_city", "tier"]) + [
    ("tier_enum", "tier NOT IN ('metropolitan', 'tier_1', 'tier_2')"),
    ("ids_not_distinct", "darkstore_id = regional_hub_id OR darkstore_id = mother_hub_id OR regional_hub_id = mother_hub_id"),
]))

CALENDAR_CONTRACT = r"""
WITH known AS (SELECT DISTINCT city FROM dim_node WHERE city IS NOT NULL),
unknown_city AS (
  SELECT DISTINCT c.rule_id FROM (SELECT rule_id, unnest(cities) AS city FROM demand_calendar) c
  WHERE c.city IS NULL OR c.city NOT IN (SELECT city FROM known)),
r AS (SELECT *, date_range[1] AS lo, date_range[2] AS hi FROM demand_calendar)
SELECT DISTINCT * FROM (
  SELECT rule_id, 'date_xor_range' AS rule FROM r WHERE (date IS NULL) = (date_range IS NULL)
  UNION ALL SELECT rule_id, 'range_shape' FROM r
    WHERE date_range IS NOT NULL AND NOT COALESCE(len(date_range) = 2 AND lo IS NOT NULL AND hi IS NOT NULL AND lo < hi, false)
  UNION ALL SELECT rule_id, 'outside_window' FROM r
    WHERE COALESCE(date NOT BETWEEN DATE '2025-12-01' AND DATE '2026-06-30', false)
       OR COALESCE(lo NOT BETWEEN DATE '2025-12-01' AND DATE '2026-06-30', false)
       OR COALESCE(hi NOT BETWEEN DATE '2025-12-01' AND DATE '2026-06-30', false)
  UNION ALL SELECT rule_id, 'category_missing' FROM r WHERE product_category IS NULL OR len(product_category) = 0
  UNION ALL SELECT rule_id, 'unknown_category' FROM r
    WHERE len(list_filter(product_category, lambda x: x IS NULL OR x NOT IN
      ('dairy', 'beverages', 'staples', 'snacks', 'personal_care', 'household', 'frozen'))) > 0
  UNION ALL SELECT rule_id, 'unknown_scope' FROM r
    WHERE scope IS NOT NULL AND scope NOT IN ('national', 'metropolitan', 'tier_1', 'tier_2')
  UNION ALL SELECT rule_id, 'unknown_zone_type' FROM r
    WHERE zone_type IS NOT NULL AND zone_type NOT IN ('residential', 'commercial', 'it_park_adjacent', 'transit_hub', 'warehouse')
  UNION ALL SELECT rule_id, 'unknown_city' FROM unknown_city
)"""

STORE_HIERARCHY = _with(HIERARCHY, "SELECT * FROM hier")

KEY_INTEGRITY = r"""
WITH k AS (
  SELECT 'dim_product' AS table_name, 'product_id' AS column_name, product_id AS key_value FROM dim_product
  UNION ALL SELECT 'dim_supplier', 'supplier_id', supplier_id FROM dim_supplier
  UNION ALL SELECT 'dim_node', 'node_id', node_id FROM dim_node
  UNION ALL SELECT 'dim_scanner', 'device_id,assigned_node_id',
    CASE WHEN device_id IS NULL OR assigned_node_id IS NULL THEN NULL ELSE device_id || '|' || assigned_node_id END FROM dim_scanner),
keys AS (
  SELECT table_name, column_name, key_value,
    CASE WHEN key_value IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule, count(*)::BIGINT AS occurrences
  FROM k GROUP BY ALL HAVING key_value IS NULL OR count(*) >= 2),
r AS (
  SELECT 'dim_product' AS table_name, 'supplier_id' AS column_name, supplier_id AS v,
    supplier_id IN (SELECT supplier_id FROM dim_supplier WHERE supplier_id IS NOT NULL) AS ok FROM dim_product
  UNION ALL SELECT 'dim_node', 'parent_node_id', parent_node_id,
    parent_node_id IN (SELECT node_id FROM dim_node WHERE node_id IS NOT NULL) FROM dim_node
  UNION ALL SELECT 'dim_scanner', 'assigned_node_id', assigned_node_id,
    assigned_node_id IN (SELECT node_id FROM dim_node WHERE node_id IS NOT NULL) FROM dim_scanner
  UNION ALL SELECT 'scan_events', 'node_id', node_id, node_id IN (SELECT node_id FROM dim_node WHERE node_id IS NOT NULL) FROM scan_events
  UNION ALL SELECT 'scan_events', 'product_id', product_id,
    product_id IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL) FROM scan_events
  UNION ALL SELECT 'scan_events', 'device_id', device_id,
    device_id IN (SELECT device_id FROM dim_scanner WHERE device_id IS NOT NULL) FROM scan_events),
refs AS (
  SELECT table_name, column_name, v AS key_value, 'dangling_reference' AS rule, count(*)::BIGINT AS occurrences
  FROM r WHERE v IS NOT NULL AND NOT ok GROUP BY ALL)
SELECT * FROM keys UNION ALL SELECT * FROM refs"""

RETURN_RATE_CHECK = _with(BRONZE, r""",
known AS (SELECT product_id, min(category) AS category FROM dim_product GROUP BY product_id),
c AS (
  SELECT k.category,
    count(*) FILTER (WHERE b.event_type = 'customer_fulfillment')::BIGINT AS sales,
    count(*) FILTER (WHERE b.event_type = 'rto_return')::BIGINT AS returns
  FROM bronze b JOIN known k ON k.product_id = b.product_id
  WHERE b.event_type IN ('customer_fulfillment', 'rto_return')
  GROUP BY k.category),
e AS (SELECT * FROM (VALUES ('dairy', 0.08), ('beverages', 0.03), ('staples', 0.02), ('snacks', 0.02),
  ('personal_care', 0.04), ('household', 0.03), ('frozen', 0.06)) AS t(category, expected_rate))
SELECT c.category, c.sales, c.returns,
  CASE WHEN c.sales > 0 THEN c.returns::DOUBLE / c.sales END AS return_rate,
  e.expected_rate::DOUBLE AS expected_rate,
  CASE WHEN c.sales > 0 THEN c.returns::DOUBLE / c.sales END - e.expected_rate::DOUBLE AS deviation
FROM c LEFT JOIN e ON e.category = c.category""")

DM = r"""
stores AS (SELECT node_id, tier, city, zone_type FROM dim_node WHERE node_type = 'darkstore'),
cats AS (SELECT * FROM (VALUES ('dairy'), ('beverages'), ('staples'), ('snacks'), ('personal_care'), ('household'), ('frozen')) t(category)),
days AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2025-12-01', DATE '2026-06-30', INTERVAL 1 DAY) g(d)),
m AS (
  SELECT s.node_id, c.category, d.date, r.rule_id, r.multiplier
  FROM stores s CROSS JOIN cats c CROSS JOIN days d
  JOIN demand_calendar r ON (r.date = d.date OR (r.date_range IS NOT NULL AND d.date BETWEEN r.date_range[1] AND r.date_range[2]))
   AND list_contains(r.product_category, c.category)
   AND (r.scope IS NULL OR r.scope = 'national' OR r.scope = s.tier)
   AND (r.cities IS NULL OR list_contains(r.cities, s.city))
   AND (r.zone_type IS NULL OR r.zone_type = s.zone_type)),
dm AS (
SELECT node_id, category, date, greatest(max(multiplier), 1.0) AS multiplier, list_sort(list(rule_id)) AS rules
FROM m GROUP BY node_id, category, date HAVING greatest(max(multiplier), 1.0) > 1.0)"""

DEMAND_MULTIPLIER = _with(DM, "SELECT * FROM dm")

EXPECTED_DEMAND = _with(DM, r""",
turnover AS (SELECT * FROM (VALUES ('dairy', 0.007), ('beverages', 0.005), ('staples', 0.003), ('snacks', 0.004),
  ('personal_care', 0.002), ('household', 0.002), ('frozen', 0.003)) t(category, turnover)),
scales AS (SELECT * FROM (VALUES ('metropolitan', 1.0), ('tier_1', 0.65), ('tier_2', 0.35)) t(tier, scale)),
grid AS (
  SELECT n.node_id, p.product_id, p.category, d.date,
    greatest(1, floor(n.capacity_units::DOUBLE * COALESCE(t.turnover, 0.003)::DOUBLE * COALESCE(sc.scale, 0.5)::DOUBLE))::INTEGER AS base_units
  FROM dim_node n CROSS JOIN dim_product p CROSS JOIN days d
  LEFT JOIN turnover t ON t.category = p.category
  LEFT JOIN scales sc ON sc.tier = n.tier
  WHERE n.node_type = 'darkstore')
SELECT g.node_id, g.product_id, g.date, g.base_units, COALESCE(dm.multiplier, 1.0)::DOUBLE AS multiplier,
  g.base_units * COALESCE(dm.multiplier, 1.0)::DOUBLE AS expected_units
FROM grid g LEFT JOIN dm ON dm.node_id = g.node_id AND dm.category = g.category AND dm.date = g.date""")



LEDGER = SILVER + r""",
ev AS (
  SELECT * FROM silver WHERE product_id IS NOT NULL AND event_timestamp IS NOT NULL
    AND NOT (event_type = 'lateral_transfer' AND source_node IS NOT DISTINCT FROM 'MISSING_SOURCE')),
legs AS (
  SELECT node_id, product_id, event_id, event_timestamp, 'sale' AS leg, -COALESCE(units_sold, 0) AS delta, stock_on_hand AS reported_stock, 1 AS own
  FROM ev WHERE event_type = 'customer_fulfillment'
  UNION ALL SELECT node_id, product_id, event_id, event_timestamp, 'return', COALESCE(units_rto, 0), stock_on_hand, 1
  FROM ev WHERE event_type = 'rto_return'
  UNION ALL SELECT node_id, product_id, event_id, event_timestamp, 'receipt', COALESCE(units_transferred, 0), stock_on_hand, 1
  FROM ev WHERE event_type = 'inbound_transfer'
  UNION ALL SELECT source_node, product_id, event_id, event_timestamp, 'dispatch', -COALESCE(units_transferred, 0), NULL, 0
  FROM ev WHERE event_type = 'inbound_transfer'
  UNION ALL SELECT node_id, product_id, event_id, event_timestamp, 'dispatch', -COALESCE(units_transferred, 0), stock_on_hand, 1
  FROM ev WHERE event_type = 'lateral_transfer'
  UNION ALL SELECT destination_node, product_id, event_id, event_timestamp, 'receipt', COALESCE(units_transferred, 0), NULL, 0
  FROM ev WHERE event_type = 'lateral_transfer'),
firsts AS (
  SELECT node_id, product_id, reported_stock::BIGINT - delta AS opening FROM (
    SELECT *, row_number() OVER (PARTITION BY node_id, product_id ORDER BY event_timestamp, event_id NULLS FIRST) AS rn
    FROM legs WHERE own = 1) WHERE rn = 1),
led AS (
SELECT l.node_id, l.product_id, l.event_id, l.event_timestamp, l.leg, l.delta::BIGINT AS delta,
  (COALESCE(f.opening, 0) + sum(l.delta) OVER (PARTITION BY l.node_id, l.product_id
     ORDER BY l.event_timestamp, l.event_id NULLS FIRST))::BIGINT AS ledger_stock,
  l.reported_stock
FROM legs l LEFT JOIN firsts f ON f.node_id IS NOT DISTINCT FROM l.node_id AND f.product_id = l.product_id)"""

STOCK_LEDGER = _with(LEDGER, "SELECT * FROM led")

SCHEDULED_SNAPSHOTS = _with(LEDGER + ",\n" + STORE_DAYS.strip(), r""",
sched AS (
  SELECT e.node_id, e.event_date + t.tm AS snapshot_time
  FROM expected e CROSS JOIN (VALUES (TIME '06:00:00'), (TIME '13:00:00'), (TIME '18:00:00'), (TIME '23:30:00')) t(tm)),
opens AS (
  SELECT p.node_id, sum(COALESCE(f.opening, 0)) AS total_opening
  FROM (SELECT DISTINCT node_id, product_id FROM legs) p
  LEFT JOIN firsts f ON f.node_id IS NOT DISTINCT FROM p.node_id AND f.product_id = p.product_id
  GROUP BY p.node_id),
rep AS (
  SELECT node_id, event_timestamp, max(stock_on_hand) AS reported_stock FROM silver
  WHERE event_type = 'snapshot' AND event_timestamp IS NOT NULL GROUP BY node_id, event_timestamp)
SELECT s.node_id, s.snapshot_time,
  (COALESCE(o.total_opening, 0) + COALESCE((SELECT sum(x.delta) FROM legs x
     WHERE x.node_id = s.node_id AND x.event_timestamp <= s.snapshot_time), 0))::BIGINT AS total_stock,
  r.reported_stock
FROM sched s LEFT JOIN opens o ON o.node_id = s.node_id
LEFT JOIN rep r ON r.node_id = s.node_id AND r.event_timestamp = s.snapshot_time""")

LATERAL_REBALANCE = _with(SILVER, r""",
latest AS (
  SELECT node_id, product_id, arg_max(stock_on_hand, (event_timestamp, event_id)) AS stock FROM silver
  WHERE product_id IS NOT NULL AND stock_on_hand IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY node_id, product_id),
s AS (
  SELECT l.node_id, n.parent_node_id AS hub_id, l.product_id, l.stock, p.reorder_point_units AS rp,
    l.stock - 2 * p.reorder_point_units AS surplus
  FROM latest l JOIN dim_node n ON n.node_id = l.node_id AND n.node_type = 'darkstore'
  JOIN dim_product p ON p.product_id = l.product_id),
donors AS (
  SELECT hub_id, product_id, node_id AS donor_id, surplus,
    row_number() OVER (PARTITION BY hub_id, product_id ORDER BY surplus DESC, node_id) AS r
  FROM s WHERE surplus >= 20),
receivers AS (
  SELECT hub_id, product_id, node_id AS receiver_id,
    row_number() OVER (PARTITION BY hub_id, product_id ORDER BY stock, node_id) AS r
  FROM s WHERE stock < rp)
SELECT d.hub_id, d.product_id, d.donor_id, r.receiver_id, floor(d.surplus * 0.5)::BIGINT AS units
FROM donors d JOIN receivers r ON r.hub_id = d.hub_id AND r.product_id = d.product_id AND r.r = d.r""")

STOCK_RECONCILIATION = _with(LEDGER, r"""
SELECT node_id, product_id, CAST(event_timestamp AS DATE) AS stock_date, count(*)::BIGINT AS legs,
  count(*) FILTER (WHERE reported_stock - ledger_stock <> 0)::BIGINT AS mismatched_legs,
  max(abs(reported_stock - ledger_stock))::BIGINT AS max_abs_gap,
  arg_max(reported_stock - ledger_stock, (event_timestamp, COALESCE(event_id, ''), reported_stock - ledger_stock))::BIGINT AS closing_gap
FROM led WHERE reported_stock IS NOT NULL GROUP BY 1, 2, 3""")

WORST_MISSING_STORES = f"""
SELECT node_id, count(*)::BIGINT AS missing_days, min(days_open) AS days_open
FROM ({MISSING_NODE_DAYS}) m GROUP BY node_id ORDER BY missing_days DESC, node_id LIMIT 10"""

MORE_SQL = {
    "product_contract": PRODUCT_CONTRACT,
    "supplier_contract": SUPPLIER_CONTRACT,
    "scanner_contract": SCANNER_CONTRACT,
    "node_contract": NODE_CONTRACT,
    "hierarchy_contract": HIERARCHY_CONTRACT,
    "calendar_contract": CALENDAR_CONTRACT,
    "store_hierarchy": STORE_HIERARCHY,
    "key_integrity": KEY_INTEGRITY,
    "return_rate_check": RETURN_RATE_CHECK,
    "demand_multiplier": DEMAND_MULTIPLIER,
    "stock_ledger": STOCK_LEDGER,
    "scheduled_snapshots": SCHEDULED_SNAPSHOTS,
    "expected_demand": EXPECTED_DEMAND,
    "lateral_rebalance": LATERAL_REBALANCE,
    "stock_reconciliation": STOCK_RECONCILIATION,
    "worst_missing_stores": WORST_MISSING_STORES,
}

# Every query with a SQL statement, apart from those whose output carries the run time.
ALL_SQL = {**REFERENCE_SQL, **MORE_SQL}
