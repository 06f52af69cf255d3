"""Boundary rows of the flags and repairs, built by the tests, plus the
properties every ingest must keep and checks on the physical plans."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from ledgerlens.plans import jobs
from ledgerlens.plans.bronze import bronze_ingest
from ledgerlens.plans.silver import silver_events
from ledgerlens.sources.schemas import DIM_PRODUCT, DIM_SCANNER, DIM_SUPPLIER, SCAN_EVENTS
from tests.conftest import data_root

T0 = dt.datetime(2026, 1, 10, 9, 0, 0)
RUN = dt.datetime(2026, 7, 1)


def frame(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([Row(**{n: r.get(n) for n in names}) for r in rows], schema)


def event(i, **kw):
    base = {
        "event_id": f"EVT_{i:010d}", "event_type": "customer_fulfillment", "event_timestamp": T0 + dt.timedelta(hours=i),
        "node_id": "DS_1", "device_id": "SC_FAST", "product_id": "PROD_001", "units_sold": "1", "units_rto": 0,
        "units_transferred": 0, "stock_on_hand": 100, "processing_lag_hours": "1.0", "session_id": "SES_DS_1",
    }
    base.update(kw)
    return base


@pytest.fixture(scope="module")
def dims(spark):
    scanners = frame(spark, DIM_SCANNER, [
        {"device_id": "SC_FAST", "assigned_node_id": "DS_1", "scanner_zone": "outbound", "firmware_version": "v2.1.4",
         "battery_backed_rtc": True, "avg_sync_latency_ms": 500, "is_degraded": True, "failure_count_30d": 1},
        {"device_id": "SC_SLOW", "assigned_node_id": "DS_1", "scanner_zone": "stock_count", "firmware_version": "v2.1.4",
         "battery_backed_rtc": True, "avg_sync_latency_ms": 501, "is_degraded": True, "failure_count_30d": 1},
        {"device_id": "SC_DEAD", "assigned_node_id": "DS_1", "scanner_zone": "inbound", "firmware_version": "v1.2.3",
         "battery_backed_rtc": False, "avg_sync_latency_ms": 100, "is_degraded": False, "failure_count_30d": 0},
        # One device id at two stores: cohorts must not multiply its events.
        {"device_id": "SC_TWIN", "assigned_node_id": "DS_1", "scanner_zone": "returns", "firmware_version": "v1.1.0",
         "battery_backed_rtc": True, "avg_sync_latency_ms": 100, "is_degraded": False, "failure_count_30d": 0},
        {"device_id": "SC_TWIN", "assigned_node_id": "DS_2", "scanner_zone": "returns", "firmware_version": "v1.1.0",
         "battery_backed_rtc": True, "avg_sync_latency_ms": 100, "is_degraded": False, "failure_count_30d": 0},
    ])
    products = frame(spark, DIM_PRODUCT, [
        {"product_id": "PROD_001", "supplier_id": "SUP_001", "category": "dairy"},
        {"product_id": "PROD_002", "supplier_id": "SUP_002", "category": "snacks"},
    ])
    suppliers = frame(spark, DIM_SUPPLIER, [
        {"supplier_id": "SUP_001", "edi_format": "API"},
        {"supplier_id": "SUP_002", "edi_format": "SFTP_XML"},
    ])
    return scanners, products, suppliers


def ingest(spark, dims, rows):
    raw = frame(spark, SCAN_EVENTS, rows)
    return bronze_ingest(raw, *dims, run_ts=RUN)


def by_id(df):
    return {r["event_id"]: r for r in df.collect()}


def test_quantity_and_lag_text(spark, dims):
    rows = [
        event(1, units_sold="9 units"), event(2, units_sold="9"), event(3, units_sold="many"), event(4, units_sold=None),
        event(5, processing_lag_hours="1,23"), event(6, processing_lag_hours="1.234,56"),
        event(7, processing_lag_hours="24"), event(8, processing_lag_hours="24.01"), event(9, processing_lag_hours="155.5"),
    ]
    b = by_id(ingest(spark, dims, rows).events)
    assert (b["EVT_0000000001"]["units_sold"], b["EVT_0000000001"]["flag_schema_poison_units"]) == (9, True)
    assert (b["EVT_0000000002"]["units_sold"], b["EVT_0000000002"]["flag_schema_poison_units"]) == (9, False)
    assert b["EVT_0000000003"]["units_sold"] is None and b["EVT_0000000004"]["units_sold"] is None
    assert (b["EVT_0000000005"]["processing_lag_hours"], b["EVT_0000000005"]["flag_decimal_separator"]) == (1.23, True)
    assert b["EVT_0000000006"]["processing_lag_hours"] is None and b["EVT_0000000006"]["flag_decimal_separator"]
    assert not b["EVT_0000000007"]["flag_extreme_lag"] and b["EVT_0000000008"]["flag_extreme_lag"]
    assert b["EVT_0000000009"]["flag_extreme_lag"] and b["EVT_0000000009"]["flag_lag_smear"]


def test_late_uploads_need_a_slow_device(spark, dims):
    rows = [
        event(1, device_id="SC_SLOW", processing_lag_hours="48"), event(2, device_id="SC_SLOW", processing_lag_hours="72"),
        event(3, device_id="SC_SLOW", processing_lag_hours="72.01"), event(4, device_id="SC_FAST", processing_lag_hours="50"),
    ]
    b = by_id(ingest(spark, dims, rows).events)
    assert [b[f"EVT_000000000{i}"]["flag_late_arriving"] for i in range(1, 5)] == [True, True, False, False]


def test_rejects_and_kept_nodes(spark, dims):
    rows = [event(1, node_id="XX_1"), event(2, node_id="DSX1"), event(3, node_id=None),
            event(4, event_id=None, node_id=None, event_timestamp=None)]
    r = ingest(spark, dims, rows)
    kept = {x["event_id"] for x in r.events.collect()}
    reasons = sorted(((x["event_id"], x["rejection_reason"]) for x in r.rejected.collect()), key=lambda x: (x[0] or "", x[1]))
    assert kept == {"EVT_0000000002", "EVT_0000000003"}
    assert reasons == [(None, "invalid_event_type"), ("EVT_0000000001", "invalid_node_id")]


def test_clock_faults_and_their_repair(spark, dims):
    rows = [
        event(1, device_id="SC_DEAD", event_timestamp=dt.datetime(2025, 11, 30, 22, 0)),
        event(2, device_id="SC_SLOW", event_timestamp=dt.datetime(2026, 1, 5, 23, 59, 59, 500000)),
        event(3, device_id="SC_TWIN", event_timestamp=dt.datetime(2026, 1, 6, 0, 0, 0, 250000)),
        event(4, event_timestamp=dt.datetime(2026, 7, 1, 0, 0, 0)),
    ]
    r = ingest(spark, dims, rows)
    b = by_id(r.events)
    assert b["EVT_0000000001"]["flag_utc_drift"] and b["EVT_0000000002"]["flag_batch_heartbeat"]
    assert b["EVT_0000000003"]["flag_midnight_rollover"] and b["EVT_0000000004"]["flag_future_timestamp"]
    s = by_id(silver_events(r.events))
    assert s["EVT_0000000001"]["event_timestamp"] == dt.datetime(2025, 12, 1, 3, 30)
    assert s["EVT_0000000001"]["event_timestamp_raw"] == dt.datetime(2025, 11, 30, 22, 0)
    assert s["EVT_0000000001"]["ts_correction_applied"] == "utc_to_ist_plus_5h30m"
    assert s["EVT_0000000004"]["ts_quarantined"] and not s["EVT_0000000001"]["ts_quarantined"]


def test_duplicates_in_place(spark, dims):
    t = T0
    rows = [
        event(1, event_timestamp=t), event(1, event_timestamp=t),
        event(2, event_timestamp=t + dt.timedelta(hours=1), units_sold="3"),
        event(3, event_timestamp=t + dt.timedelta(hours=1, milliseconds=999), units_sold="4"),
        event(4, event_timestamp=t + dt.timedelta(hours=1, milliseconds=1999), units_sold="5"),
    ]
    out = ingest(spark, dims, rows).events.collect()
    assert len(out) == 5
    copies = [x for x in out if x["event_id"] == "EVT_0000000001"]
    assert all(x["flag_exact_duplicate"] for x in copies) and sorted(x["flag_near_duplicate"] for x in copies) == [False, True]
    b = {x["event_id"]: x for x in out if x["event_id"] != "EVT_0000000001"}
    assert [b[f"EVT_000000000{i}"]["flag_near_duplicate"] for i in (2, 3, 4)] == [False, True, False]


def test_ghost_and_tax_drift_thresholds(spark, dims):
    rows = [
        event(1, units_sold="510", stock_on_hand=10), event(2, units_sold="511", stock_on_hand=10),
        event(3, product_id="PROD_002", units_sold="10"), event(4, product_id="PROD_002", units_sold="10"),
        event(5, product_id="PROD_002", units_sold="10"), event(6, product_id="PROD_002", units_sold="11"),
        event(7, product_id="PROD_002", units_sold="12"),
    ]
    b = by_id(ingest(spark, dims, rows).events)
    assert not b["EVT_0000000001"]["flag_ghost_inventory"] and b["EVT_0000000002"]["flag_ghost_inventory"]
    assert not b["EVT_0000000006"]["flag_gst_drift"] and b["EVT_0000000007"]["flag_gst_drift"]


def test_all_smeared_node_falls_back(spark, dims):
    rows = [event(1, node_id="DS_9", processing_lag_hours="155.5"), event(2, node_id="DS_9", processing_lag_hours="155.5")]
    s = silver_events(ingest(spark, dims, rows).events).collect()
    assert [x["processing_lag_hours"] for x in s] == [1.5, 1.5]


def test_twin_device_ids_do_not_multiply_events(spark, dims):
    rows = [event(i, device_id="SC_TWIN") for i in range(1, 6)]
    assert ingest(spark, dims, rows).events.count() == 5


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_ingest_properties(spark, dataset):
    data_dir = os.path.join(data_root(), dataset)
    raw = spark.read.parquet(os.path.join(data_dir, "scan_events.parquet"))
    bronze = jobs.bronze_events_job(spark, data_dir, run_ts=RUN)
    rejected = jobs.bronze_rejects_job(spark, data_dir, run_ts=RUN)
    assert bronze.count() + rejected.count() == raw.count()
    assert bronze.filter(F.col("any_flag") != (F.col("flag_count") > 0)).count() == 0
    t = jobs._tables(spark, data_dir)
    again = bronze_ingest(t.scan_events.repartition(7), t.dim_scanner, t.dim_product, t.dim_supplier, run_ts=RUN).events
    cols = [c for c in bronze.columns if c != "ingested_at"]
    assert bronze.select(*cols).exceptAll(again.select(*cols)).count() == 0
    assert again.select(*cols).exceptAll(bronze.select(*cols)).count() == 0


@pytest.mark.parametrize("name", [
    "bronze_events", "silver_events", "duplicate_flags", "out_of_order_flag", "stock_ledger", "event_resequence",
    "near_dedupe", "phantom_replenishment", "firmware_attribution",
])
def test_plans_stay_in_the_jvm_and_partitioned(spark, name):
    data_dir = os.path.join(data_root(), "sf0.001")
    df = getattr(jobs, f"{name}_job")(spark, data_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan
    if name not in ("firmware_attribution",):
        assert "SinglePartition" not in plan
