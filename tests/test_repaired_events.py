"""Repaired events, recovered days, billing and baseline demand on built rows."""

from __future__ import annotations

import datetime as dt

from ledgerlens.operators.billing import invoice_reconciliation
from ledgerlens.operators.repaired import EVENT_COLUMNS, cap_and_round, event_time_recovery, repair_values
from ledgerlens.params import INBOUND, RETURN, SALE, SNAPSHOT

SCHEMA = (
    "event_id string, event_type string, event_timestamp timestamp_ntz, node_id string, device_id string, product_id string, units_sold bigint, "
    "units_rto int, units_transferred int, source_node string, destination_node string, stock_on_hand int, rto_reason string, "
    "processing_lag_hours double, session_id string, ts_quarantined boolean"
)
FLAGS = ["dev_old_firmware", "dev_dead_clock", "flag_midnight_rollover", "flag_null_rto_reason", "flag_uom_mismatch", "flag_gst_drift"]
NOON = dt.datetime(2026, 1, 5, 12)


def events(spark, *rows):
    """Rows given as dictionaries of what differs from a plain sale; flags are false unless named."""
    plain = {"event_type": SALE, "event_timestamp": NOON, "node_id": "S1", "product_id": "P", "stock_on_hand": 50, "session_id": "SES_S1", "ts_quarantined": False}
    data = [tuple({**plain, **r}.get(c) for c in EVENT_COLUMNS) + tuple(f in r.get("flags", ()) for f in FLAGS) for r in rows]
    return spark.createDataFrame(data, SCHEMA + "".join(f", {f} boolean" for f in FLAGS))


def test_each_repair_changes_its_rows_and_marks_them(spark):
    d = events(
        spark,
        {"event_id": "clock", "event_timestamp": dt.datetime(2026, 1, 5, 3), "flags": ["dev_old_firmware"]},
        {"event_id": "dead", "event_timestamp": dt.datetime(2026, 1, 5, 3), "flags": ["dev_old_firmware", "dev_dead_clock"]},
        {"event_id": "reason", "event_type": RETURN, "units_rto": 2, "flags": ["flag_null_rto_reason"]},
        {"event_id": "cases", "event_type": INBOUND, "units_transferred": 3, "flags": ["flag_uom_mismatch"]},
        {"event_id": "tax", "units_sold": 59, "flags": ["flag_gst_drift"]},
        {"event_id": "old id", "product_id": "PROD_001_OLD_SKU", "stock_on_hand": -4},
        {"event_id": "lag", "units_sold": 7, "processing_lag_hours": 1.005001},
    )
    got = {r.event_id: r for r in cap_and_round(repair_values(d)).collect()}
    assert got["clock"].event_timestamp == dt.datetime(2026, 1, 4, 16) and got["clock"].double_conversion_fixed
    assert got["dead"].event_timestamp == dt.datetime(2026, 1, 5, 3) and not got["dead"].double_conversion_fixed
    assert got["reason"].rto_reason == "unknown" and got["reason"].rto_reason_imputed
    assert got["cases"].units_transferred == 72 and got["cases"].case_converted
    assert got["tax"].units_sold == 50 and got["tax"].gst_deflated
    assert (got["old id"].product_id, got["old id"].stock_on_hand) == ("PROD_001", 0)
    assert got["old id"].sku_migrated and got["old id"].stock_adjustment_error
    assert got["lag"].processing_lag_hours == 1.01 and got["lag"].precision_fixed and not got["tax"].precision_fixed


def test_repeats_compare_with_the_row_before_dropped_or_not(spark):
    at = [NOON + dt.timedelta(milliseconds=ms) for ms in (0, 900, 1800, 2800)]
    rows = [{"event_id": str(i), "event_timestamp": t, "units_sold": 1} for i, t in enumerate(at)]
    rows += [{"event_id": "other units", "units_sold": 2}, {"event_id": "same", "units_sold": 3}, {"event_id": "same", "units_sold": 3}]
    rows += [{"event_id": "untimed", "event_timestamp": None}] * 2
    assert sorted(r.event_id for r in repair_values(events(spark, *rows)).collect()) == ["0", "3", "other units", "same", "untimed", "untimed"]


def test_the_outlier_limit_comes_from_repaired_sales(spark):
    rows = [{"event_id": str(i), "units_sold": 10 + i % 2, "session_id": str(i)} for i in range(40)] + [{"event_id": "big", "units_sold": 1000}]
    got = {r.event_id: r for r in cap_and_round(repair_values(events(spark, *rows))).collect()}
    units = [r["units_sold"] for r in rows]
    mean = sum(units) / len(units)
    limit = mean + 3 * (sum((u - mean) ** 2 for u in units) / (len(units) - 1)) ** 0.5
    assert got["big"].units_sold == int(limit) and got["big"].outlier_capped
    assert sum(r.outlier_capped for r in got.values()) == 1


def test_event_time_recovery_trusts_clock_then_slot_then_session(spark):
    day = "SES_DS_A_0001_20260105_"
    rows = [
        {"event_id": "clock", "session_id": day + "POS12"},
        {"event_id": "no session date", "session_id": "SES_DS_A_20260230_x"},
        {"event_id": "other day", "session_id": "SES_20260101_20260106_POS12"},
        {"event_id": "slot", "event_type": SNAPSHOT, "session_id": day + "SNAP_1830", "ts_quarantined": True},
        {"event_id": "no such slot", "event_type": SNAPSHOT, "session_id": day + "SNAP_2430", "event_timestamp": None},
        {"event_id": "sale in a slot", "session_id": day + "SNAP_1830", "ts_quarantined": True},
        {"event_id": "none", "session_id": "", "ts_quarantined": True},
    ]
    got = {r.event_id: (r.time_source, r.recovered_time, r.event_date) for r in event_time_recovery(events(spark, *rows)).collect()}
    monday = dt.date(2026, 1, 5)
    assert got == {
        "clock": ("clock", NOON, monday), "no session date": ("clock", NOON, monday), "other day": ("session", None, dt.date(2026, 1, 6)),
        "slot": ("slot", dt.datetime(2026, 1, 5, 18, 30), monday), "no such slot": ("session", None, monday),
        "sale in a slot": ("session", None, monday), "none": ("none", None, None),
    }


def test_invoice_reconciliation_gives_the_first_status_that_holds(spark):
    sales = events(spark, *[{"event_id": e, "units_sold": u, "product_id": p} for e, u, p in [
        ("agrees", 2, "P"), ("unbilled", 1, "P"), ("units", 2, "P"), ("money", 2, "P"), ("split", 1, "P"), ("split", 2, "P"), (None, 4, "P"), ("free", 3, "unknown")]])
    lines = [(1, "agrees", 2, 3.0), (1, "agrees", 2, 3.0), (2, "units", 3, 3.0), (3, "money", 2, 3.1), (4, "split", 3, 4.5), (5, "unreported", None, None), (6, "free", 3, None)]
    invoices = spark.createDataFrame(lines, "invoice_line_id long, event_id string, units_billed int, revenue double")
    products = spark.createDataFrame([("P", 1.5)], "product_id string, base_price double")
    got = {r.event_id: tuple(r)[1:] for r in invoice_reconciliation(sales, invoices, products).collect()}
    assert got == {
        "unbilled": ("not_billed", 1, 0, 1.5, 0.0), "units": ("units_differ", 2, 3, 3.0, 3.0), "money": ("revenue_differs", 2, 2, 3.0, 3.1),
        "unreported": ("not_reported", 0, 0, 0.0, 0.0), None: ("no_id", 4, 0, 6.0, 0.0),
    }
