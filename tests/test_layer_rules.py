"""Rules on built rows: repairs, demand rules, store reports, safe layer writes, and feeds stored as folders."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.detectors import midnight_share
from ledgerlens.operators.repairs import exact_dedupe
from ledgerlens.plans import jobs
from ledgerlens.plans.layers import LayeredRun, main
from ledgerlens.sources.schemas import SCAN_EVENTS
from ledgerlens.sources.tables import SourceTables, layer_write
from ledgerlens.streaming import jobs as st
from tests.conftest import data_root, normalize


def test_bronze_reads_the_feed_twice_at_most(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    plan = jobs.bronze_events_job(spark, data_dir)._jdf.queryExecution().sparkPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "scan_events" in line]
    assert 1 <= len(scans) <= 2


def test_exact_dedupe_keeps_the_type_of_rows_without_an_id(spark):
    at = dt.datetime(2026, 1, 1)
    rows = [("DS_1", "P", 1, at, None, "sale"), ("DS_1", "P", 1, at, None, "sale"), ("DS_2", "P", 1, at, "b", "x"), ("DS_2", "P", 1, at, None, "a")]
    events = spark.createDataFrame(rows, "node_id string, product_id string, units_sold long, event_timestamp timestamp_ntz, event_id string, event_type string")
    got = {r.node_id: (r.event_id, r.copies_dropped, r.event_type) for r in exact_dedupe(events).collect()}
    assert got == {"DS_1": (None, 1, "sale"), "DS_2": ("b", 1, "x")}


def test_midnight_share_compares_scanners(spark):
    midnight, noon = dt.datetime(2026, 1, 1, 0, 0, 0, 5000), dt.datetime(2026, 1, 1, 12)
    rows = [("A", "d", midnight), ("A", "d", noon), ("B", "d", noon), (None, "d", noon), ("A", "d", None)]
    got = {r.node_id: tuple(r)[2:] for r in midnight_share(spark.createDataFrame(rows, "node_id string, device_id string, event_timestamp timestamp_ntz")).collect()}
    assert got == {"A": (2, 1, 0.5, 2.0), "B": (1, 0, 0.0, 0.0), None: (1, 0, 0.0, 0.0)}


def test_snapshot_blackouts_are_the_missing_days(spark):
    data_dir = os.path.join(data_root(), "odd")
    days = jobs.snapshot_completeness_job(spark, data_dir)
    dark = days.where("status = 'blackout'").select("node_id", "event_date")
    assert normalize(dark.collect()) == normalize(jobs.missing_node_days_job(spark, data_dir).select("node_id", "event_date").collect())
    assert days.where("snapshots + missing_snapshots < 4").count() == 0


def test_gold_discrepancies_lose_and_add_no_row(spark, tmp_path):
    data_dir = os.path.join(data_root(), "odd")
    gold = jobs.gold_discrepancies_job(spark, data_dir, root=str(tmp_path))
    silver = jobs.silver_events_job(spark, data_dir).where("any_flag")
    assert gold.count() == silver.count()
    assert gold.agg(F.sum(F.size("flags"))).first()[0] == silver.agg(F.sum("flag_count")).first()[0]


def test_a_failed_write_leaves_the_old_table_whole(spark, tmp_path):
    path = layer_write(spark.range(10), str(tmp_path), "silver", "t")
    with pytest.raises(Exception, match="stopped on purpose"):
        layer_write(spark.range(100).withColumn("id", F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("stopped on purpose")).cast("long"))), str(tmp_path), "silver", "t")
    assert spark.read.parquet(path).count() == 10
    layer_write(spark.range(3), str(tmp_path), "silver", "t")
    assert spark.read.parquet(path).count() == 3


def test_unknown_layers_are_an_error(spark, tmp_path):
    with pytest.raises(ValueError, match="golden"):
        LayeredRun(spark, "unused", str(tmp_path)).run(["golden"])
    assert main(["unused", str(tmp_path), "golden"]) == 1


def test_appended_gaps_and_late_sales_are_written(spark, tmp_path):
    data_dir, root = os.path.join(data_root(), "odd"), str(tmp_path)
    gaps = jobs.gap_fill_job(spark, data_dir, root=root).count()
    events = spark.read.parquet(f"{root}/silver/events_with_gaps")
    assert events.where("row_source = 'inferred' and event_id is null").count() == gaps > 0
    late = jobs.as_known_at_job(spark, data_dir, root=root).agg(F.sum("very_late_rows")).first()[0]
    written = spark.read.parquet(f"{root}/silver/sales_by_arrival/arrival_class=very_late")
    assert written.where("event_timestamp is not null").count() == late


def test_streams_read_a_feed_stored_as_a_folder(spark, tmp_path):
    source = os.path.join(data_root(), "sf0.001")
    for name in os.listdir(source):
        if name != "scan_events.parquet":
            os.symlink(os.path.join(source, name), tmp_path / name)
    spark.read.schema(SCAN_EVENTS).parquet(os.path.join(source, "scan_events.parquet")).repartition(3).write.parquet(str(tmp_path / "scan_events.parquet"))
    for job in (jobs.stream_flag_events_job, jobs.stream_dedupe_job, jobs.stream_daily_totals_job):
        one, many = job(spark, source), job(spark, str(tmp_path))
        assert one.count() == many.count() > 0
    assert normalize(one.collect()) == normalize(many.collect())


def test_the_first_arriving_copy_is_kept(spark, tmp_path):
    rows = jobs.SourceTables(spark, os.path.join(data_root(), "sf0.001")).scan_events.where("event_id is not null and node_id like 'DS%' and event_timestamp is not null").limit(20)
    rows = spark.createDataFrame(rows.dropDuplicates(["event_id"]).collect(), SCAN_EVENTS)
    for number in range(3):  # made-up copies that differ in the stock only
        rows.withColumn("stock_on_hand", F.lit(number).cast("long")).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
    first = spark.read.parquet(st.run_dedupe_stream(spark, str(tmp_path / "feed"), str(tmp_path / "ws"), max_files=1))
    assert first.count() == rows.count() and {r.stock_on_hand for r in first.collect()} == {0}


def test_jobs_read_written_layers_when_their_folder_is_named(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    LayeredRun(spark, data_dir, str(tmp_path)).run()
    feed = SourceTables(spark, data_dir, layers=str(tmp_path))
    for job in (jobs.firmware_attribution_job, jobs.stock_reconciliation_job, jobs.exact_dedupe_job):
        assert normalize(job(spark, feed).collect()) == normalize(job(spark, data_dir).collect())
    assert "scan_events" not in jobs.firmware_attribution_job(spark, feed)._jdf.queryExecution().sparkPlan().toString()
