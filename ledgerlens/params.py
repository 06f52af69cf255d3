"""Thresholds and calendar settings shared by the operators.

All defaults live in one frozen object so a job can override any of them with
``dataclasses.replace(DEFAULTS, ...)`` and keep the rest consistent.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Params:
    # Observation window of the feed (local wall-clock time, no zone).
    start: dt.datetime = dt.datetime(2025, 12, 1, 0, 0, 0)
    end: dt.datetime = dt.datetime(2026, 6, 30, 23, 59, 59)

    # Clock faults.
    drift_offset_minutes: int = 330  # devices without an RTC battery report UTC (IST - 5 h 30 min)
    double_conversion_hours: int = 11
    dead_hour_cut: str = "06:00"

    # Device cohorts.
    old_firmware: str = "v1.1.0"
    slow_latency_ms: int = 500
    high_failure_count: int = 5

    # Lag faults.
    lag_smear_value: float = 155.5
    extreme_lag_hours: float = 24.0
    late_lag_low: float = 48.0
    late_lag_high: float = 72.0
    lag_fallback: float = 1.5

    # Quantity faults.
    ghost_buffer: int = 500
    fat_finger_value: int = 999999
    uom_below: int = 10
    case_size: int = 24
    void_units: int = 100
    void_stock: int = 5
    gst_ratio: float = 1.10
    gst_rate: float = 1.18
    near_duplicate_seconds: float = 1.0
    orphan_source: str = "MISSING_SOURCE"
    sku_aliases: dict = field(default_factory=lambda: {"PROD_001_OLD_SKU": "PROD_001"})

    # Node feed: bounding box of India (inclusive).
    lat_min: float = 8.4
    lat_max: float = 37.6
    lon_min: float = 68.0
    lon_max: float = 97.5

    # Report defaults.
    attribution_month: str = "2026-06"
    masked_ratio: float = 0.7


DEFAULTS = Params()

# Vocabularies of the data model, in the order the product master documents them.
CATEGORIES = ["dairy", "beverages", "staples", "snacks", "personal_care", "household", "frozen"]
UNITS_OF_MEASURE = ["units", "kg", "litre"]
STORAGE_ZONES = ["cold", "dry", "beverage"]
EDI_FORMATS = ["API", "SFTP_CSV", "SFTP_XML", "email_manual"]
NODE_TYPES = ["darkstore", "regional_hub", "mother_hub"]
ZONE_TYPES = ["residential", "commercial", "it_park_adjacent", "transit_hub", "warehouse"]
TIERS = ["metropolitan", "tier_1", "tier_2"]
SCANNER_ZONES = ["inbound", "outbound", "returns", "stock_count"]
FIRMWARE_VERSIONS = ["v1.1.0", "v1.2.3", "v2.0.1", "v2.1.4"]
# Expected chaos affinity of each scanner zone.
ZONE_AFFINITY = {
    "inbound": "utc_drift",
    "outbound": "duplicate_echo",
    "returns": "null_rto_reason",
    "stock_count": "batch_heartbeat",
}
# Daily turnover share of capacity per category (unknown categories use 0.003).
CATEGORY_TURNOVER = {
    "dairy": 0.007,
    "beverages": 0.005,
    "staples": 0.003,
    "snacks": 0.004,
    "personal_care": 0.002,
    "household": 0.002,
    "frozen": 0.003,
}
DEFAULT_TURNOVER = 0.003
# Expected returns per sale per category.
CATEGORY_RETURN_RATE = {
    "dairy": 0.08,
    "beverages": 0.03,
    "staples": 0.02,
    "snacks": 0.02,
    "personal_care": 0.04,
    "household": 0.03,
    "frozen": 0.06,
}
# Demand scale per city tier (unknown tiers use 0.5).
TIER_SCALE = {"metropolitan": 1.0, "tier_1": 0.65, "tier_2": 0.35}
DEFAULT_TIER_SCALE = 0.5

SALE = "customer_fulfillment"
RETURN = "rto_return"
SNAPSHOT = "snapshot"
INBOUND = "inbound_transfer"
LATERAL = "lateral_transfer"
