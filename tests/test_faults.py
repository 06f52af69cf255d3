"""Seeded fault injection, the detector scorecard, the anomaly summary and the
price-step detector, checked against brute-force computations in Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F
from ledgerlens.operators.detectors import price_step_change
from ledgerlens.operators.event_flags import EVENT_FLAGS
from ledgerlens.plans import jobs
from ledgerlens.sources.tables import SourceTables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables(spark):
    return SourceTables(spark, os.path.join(data_root(), "sf0.001"))


@pytest.fixture(scope="module")
def clean(tables):
    return jobs._clean_events(tables)


def test_anomaly_summary_counts_equal_the_detectors(spark):
    data_dir = os.path.join(data_root(), "odd")
    summary = {r["fault_id"]: r for r in jobs.anomaly_summary_job(spark, data_dir).collect()}
    assert sorted(summary) == list(range(1, 26))
    bronze = jobs.bronze_events_job(spark, data_dir)
    n = bronze.count()
    assert summary[1]["detected_count"] == bronze.filter("flag_utc_drift").count()
    assert summary[24]["detected_count"] == bronze.filter("flag_late_arriving").count()
    assert summary[2]["detected_count"] == jobs.dead_hour_events_job(spark, data_dir).count()
    assert summary[15]["detected_count"] == jobs.missing_node_days_job(spark, data_dir).count()
    assert summary[21]["detected_count"] == jobs.precision_rounding_job(spark, data_dir).filter("precision_fixed").count()
    assert summary[25]["detected_count"] == jobs.out_of_order_flag_job(spark, data_dir).filter("flag_out_of_order").count()
    assert summary[9]["detected_count"] == jobs.bronze_nodes_job(spark, data_dir).filter("flag_city_corrupt").count()
    assert summary[23]["detected_count"] == jobs.spike_day_comparison_job(spark, data_dir).filter("masked").count()
    assert summary[1]["category"] == "temporal" and summary[9]["category"] == "structural"
    assert summary[12]["category"] == "operational" and summary[20]["category"] == "market" and summary[25]["category"] == "late"
    assert summary[5]["share"] == pytest.approx(summary[5]["detected_count"] / n)


def test_price_step_change_needs_a_lower_day_before(spark):
    def day(n):
        return dt.datetime(2026, 1, n, 9)

    lines = [
        (1, "P1", day(1), 2, 20.0), (2, "P1", day(2), 1, 11.0), (3, "P1", day(3), 2, 24.0), (3, "P1", day(3), 2, 24.0),
        (4, "P1", day(3), 0, 5.0), (5, "P1", day(4), 1, 10.0), (6, "P1", day(5), 1, 13.0),  # 1.1 times the price is no step
        (7, "P2", day(1), 1, 99.0), (8, "P2", day(2), 1, 99.0),  # above from the first day on
        (9, "P3", day(1), 1, 8.0), (10, "P3", day(2), None, 99.0), (11, "P3", day(3), 1, None),
    ]
    invoices = spark.createDataFrame(lines, "invoice_line_id long, product_id string, billed_at timestamp_ntz, units_billed int, revenue double")
    products = spark.createDataFrame([("P1", 10.0), ("P2", 5.0), ("P3", 8.0)], "product_id string, base_price double")
    rows = price_step_change(invoices, products).collect()
    assert [tuple(r) for r in rows] == [("P1", dt.date(2026, 1, 3), 10.0, 11.0, 12.0)]


def test_fault_run_and_scorecard_on_odd_rows(spark, tmp_path):
    data_dir = os.path.join(data_root(), "odd")
    report = jobs.fault_injection_run_job(spark, data_dir, work_dir=str(tmp_path / "run"), root=str(tmp_path / "lake")).collect()
    events, nodes = (spark.read.parquet(str(tmp_path / "lake" / "drill" / name)) for name in ("events", "nodes"))
    labelled = {r.fault: r["count"] for r in events.select(F.explode("injected_faults").alias("fault")).groupBy("fault").count().collect()}
    rows = {r["fault"]: r["rows_affected"] for r in report}
    assert labelled["negative_stock"] == rows["negative_stock"] > 0 and nodes.count() > 0
    assert sorted(r["fault_id"] for r in report) == list(range(1, 26))
    assert all(r["rows_affected"] >= 0 for r in report)
    card = {r["fault"]: r for r in jobs.detector_scorecard_job(spark, data_dir, work_dir=str(tmp_path / "card")).collect()}
    assert set(card) == {f[len("flag_"):] for f in EVENT_FLAGS}
    for r in card.values():
        assert r["hit"] <= min(r["injected"], r["flagged"])
        assert r["recall"] is None or 0.0 <= r["recall"] <= 1.0


def test_the_corrupted_events_are_written_once(tables, tmp_path, monkeypatch):
    written, labels = jobs._written, []
    monkeypatch.setattr(jobs, "_written", lambda spark, df, label: labels.append(label) or written(spark, df, label))
    report, delivered = jobs._fault_run(tables, work_dir=str(tmp_path / "work"), root=str(tmp_path / "lake"))
    assert labels == ["bronze"] and report.count() == 25 and delivered.count() > 0
