"""Declared schemas of the source tables as delivered.

Dirty feeds keep their text columns as text (``units_sold``,
``processing_lag_hours`` and every column of ``node_feed``); typing happens
once, in the bronze layer.
"""

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
DATE, NTZ = T.DateType(), T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCAN_EVENTS = _schema(
    ("event_id", S), ("event_type", S), ("event_timestamp", NTZ), ("node_id", S), ("device_id", S),
    ("product_id", S), ("units_sold", S), ("units_rto", L), ("units_transferred", L), ("source_node", S),
    ("destination_node", S), ("stock_on_hand", L), ("rto_reason", S), ("processing_lag_hours", S),
    ("session_id", S),
)

NODE_COLUMNS = [
    "node_id", "node_type", "node_name", "city", "zone", "zone_type", "tier", "parent_node_id",
    "capacity_units", "capacity_cold_units", "capacity_beverage_units", "capacity_dry_units",
    "lat", "lon", "timezone", "operational_since",
]

DIM_NODE = _schema(
    ("node_id", S), ("node_type", S), ("node_name", S), ("city", S), ("zone", S), ("zone_type", S),
    ("tier", S), ("parent_node_id", S), ("capacity_units", I), ("capacity_cold_units", I),
    ("capacity_beverage_units", I), ("capacity_dry_units", I), ("lat", D), ("lon", D), ("timezone", S),
    ("operational_since", DATE),
)

NODE_FEED = _schema(*[(name, S) for name in NODE_COLUMNS])

DIM_PRODUCT = _schema(
    ("product_id", S), ("name", S), ("category", S), ("brand", S), ("unit_of_measure", S),
    ("base_price", D), ("pack_size_ml_or_g", I), ("weight_grams", I), ("shelf_life_days", I),
    ("storage_zone", S), ("reorder_point_units", I), ("supplier_id", S),
)

DIM_SUPPLIER = _schema(
    ("supplier_id", S), ("supplier_name", S), ("city", S), ("edi_format", S), ("data_quality_score", D),
    ("onboarded_date", DATE), ("categories_supplied", S), ("serves_mother_hub_ids", S),
)

DIM_SCANNER = _schema(
    ("device_id", S), ("assigned_node_id", S), ("scanner_zone", S), ("firmware_version", S),
    ("firmware_release_date", DATE), ("battery_backed_rtc", B), ("avg_sync_latency_ms", I),
    ("is_degraded", B), ("chaos_affinity", S), ("last_calibrated", DATE), ("failure_count_30d", I),
)

DEMAND_CALENDAR = _schema(
    ("rule_id", L), ("date", DATE), ("date_range", T.ArrayType(DATE)), ("product_category", T.ArrayType(S)),
    ("scope", S), ("cities", T.ArrayType(S)), ("zone_type", S), ("time_window", S), ("multiplier", D),
    ("reason", S),
)

DISPATCH_LOG = _schema(
    ("dispatch_id", L), ("source_node_id", S), ("destination_node_id", S), ("product_id", S),
    ("units_dispatched", I), ("dispatched_at", NTZ), ("carrier_ref", S),
)

DECLARED = {
    "scan_events": SCAN_EVENTS,
    "node_feed": NODE_FEED,
    "dim_node": DIM_NODE,
    "dim_product": DIM_PRODUCT,
    "dim_supplier": DIM_SUPPLIER,
    "dim_scanner": DIM_SCANNER,
    "demand_calendar": DEMAND_CALENDAR,
    "dispatch_log": DISPATCH_LOG,
}
