"""What the bronze and silver layers shuffle and write. The single rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.operators.event_flags import cross_row_flags
from ledgerlens.operators.profiles import dataset_checks
from ledgerlens.operators.typing import typed_events
from ledgerlens.plans import jobs
from ledgerlens.plans.bronze import bronze_ingest
from ledgerlens.plans.silver import impute_lag
from ledgerlens.sources.schemas import DECLARED
from ledgerlens.sources.tables import SourceTables


@pytest.fixture
def large_tables(spark):
    """Joins are planned as if no table were small enough to be sent to every task."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)
    yield
    spark.conf.set(threshold, before)


def test_lag_repair_leaves_events_where_they_are(spark, large_tables, capsys):
    rows = [("DS_1", 2.0, False, False), ("DS_1", 4.0, False, False), ("DS_1", 99.0, False, True), (None, 7.0, False, False), (None, 99.0, False, True)]
    events = spark.createDataFrame(rows, "node_id string, processing_lag_hours double, flag_extreme_lag boolean, flag_lag_smear boolean")
    repaired = impute_lag(events)
    assert sorted(r.processing_lag_hours for r in repaired.collect()) == [2.0, 3.0, 4.0, 7.0, 7.0]
    repaired.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_flags_of_single_rows_are_not_shuffled(spark, capsys):
    names = ("scan_events", "dim_scanner", "dim_product", "dim_supplier")
    row = {"event_id": "e", "event_type": "customer_fulfillment", "node_id": "DS_1", "device_id": "d", "session_id": "s"}
    tables = [spark.createDataFrame([row] if name == "scan_events" else [], DECLARED[name]) for name in names]
    fields = "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(fields)
    spark.conf.set(fields, 1000)
    try:
        bronze_ingest(*tables).events.explain()
    finally:
        spark.conf.set(fields, before)
    plan = capsys.readouterr().out
    assert "flag_utc_drift" in plan and "flag_utc_drift" not in plan[plan.index("Window [") :]


def test_gap_job_writes_silver_only_with_its_gaps(spark, tmp_path, monkeypatch):
    written, labels = jobs._written, []
    monkeypatch.setattr(jobs, "_written", lambda spark, df, label: labels.append(label) or written(spark, df, label))
    rows = {"scan_events": [{"event_id": "e", "event_type": "customer_fulfillment", "node_id": "DS_1", "device_id": "d", "session_id": "s"}]}
    for name, schema in DECLARED.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    jobs.gap_fill_job(spark, str(tmp_path), root=str(tmp_path / "lake"))
    assert labels == ["gaps"]
    assert spark.read.parquet(str(tmp_path / "lake" / "silver" / "events_with_gaps")).count() == 1


def test_bronze_does_not_shuffle_events_for_their_medians(spark, large_tables, capsys):
    events = spark.createDataFrame([], "node_id string, product_id string, event_type string, event_timestamp timestamp_ntz, units_sold bigint, prod_sftp_xml boolean")
    cross_row_flags(events).explain()
    plan = capsys.readouterr().out
    assert "Window [" in plan and "SortMergeJoin" not in plan


def test_sales_by_arrival_are_the_only_rows_written(spark, tmp_path, monkeypatch):
    written, labels = jobs._written, []
    monkeypatch.setattr(jobs, "_written", lambda spark, df, label: labels.append(label) or written(spark, df, label))
    event = {"event_id": "e", "node_id": "DS_1", "device_id": "d", "session_id": "s", "event_timestamp": dt.datetime(2026, 1, 2)}
    rows = {"scan_events": [event | {"event_type": kind} for kind in ("customer_fulfillment", "snapshot")]}
    for name, schema in DECLARED.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    days = jobs.as_known_at_job(spark, str(tmp_path), root=str(tmp_path / "lake"))
    assert labels == [] and [(str(r.event_date), r.final_rows) for r in days.collect()] == [("2026-01-02", 1)]


def test_health_counts_gather_hashes_not_rows(spark, capsys):
    rows = [("e", 1), ("e", 1), ("e", 1), ("f", None), ("f", None), ("g", 2)]
    events = [{"event_id": i, "units_rto": n, "event_type": "snapshot", "device_id": "d", "session_id": "s"} for i, n in rows]
    checks = dataset_checks(typed_events(spark.createDataFrame(events, DECLARED["scan_events"])))
    assert checks.first().surplus_duplicates == 3
    checks.explain()
    assert "keys=[_hash" in capsys.readouterr().out


def test_repairs_shuffle_no_rows_for_duplicates(spark, tmp_path, capsys):
    event = {"event_id": "e", "node_id": "DS_1", "device_id": "d", "session_id": "s", "product_id": "P", "event_timestamp": dt.datetime(2026, 1, 2)}
    rows = {
        "scan_events": [event | {"event_type": "customer_fulfillment", "units_sold": n} for n in ("2", "2", "9")] + [event | {"event_type": "snapshot"}],
        "dim_product": [{"product_id": "P", "supplier_id": "S"}], "dim_supplier": [{"supplier_id": "S", "edi_format": "sftp_xml"}],
    }
    for name, schema in DECLARED.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    events = jobs._repairable(SourceTables(spark, str(tmp_path)))
    assert sorted((r.event_type, r.units_sold or 0, r.flag_gst_drift) for r in events.collect()) == [
        ("customer_fulfillment", 2, False), ("customer_fulfillment", 2, False), ("customer_fulfillment", 9, True), ("snapshot", 0, False)
    ]
    events.explain()
    assert "Window" not in capsys.readouterr().out
