"""The streaming jobs give the batch results, whatever the file boundaries,
and a restart from saved progress neither loses nor repeats rows."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.event_flags import ROW_LOCAL_FLAGS
from ledgerlens.plans import jobs
from ledgerlens.plans.silver import correct_clock_drift, quarantine_timestamps
from ledgerlens.sources.schemas import SCAN_EVENTS
from ledgerlens.sources.tables import SourceTables
from ledgerlens.streaming import jobs as st
from tests.conftest import data_root, normalize

DATASETS = ["sf0.001", "odd"]


def _split_feed(source: str, folder: str, parts: int) -> list[str]:
    """Cut the feed into ``parts`` files in table order; returns their paths."""
    table = pq.read_table(source)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("dataset", DATASETS)
def test_flag_stream_equals_bronze_across_files_and_a_restart(spark, tmp_path, dataset):
    data_dir = os.path.join(data_root(), dataset)
    t = SourceTables(spark, data_dir)
    feed, parts = tmp_path / "feed", tmp_path / "parts"
    feed.mkdir()
    parts.mkdir()
    paths = _split_feed(os.path.join(data_dir, "scan_events.parquet"), str(parts), 3)
    for p in paths[:2]:
        shutil.copy(p, feed)
    ws = str(tmp_path / "ws")
    st.run_flag_stream(spark, str(feed), t.dim_scanner, t.dim_product, t.dim_supplier, ws, max_files=1)
    # The last file arrives after a stop; the rerun resumes from the checkpoint.
    shutil.copy(paths[2], feed)
    flagged, rejected = st.run_flag_stream(spark, str(feed), t.dim_scanner, t.dim_product, t.dim_supplier, ws, max_files=1)

    bronze = jobs.bronze_events_job(spark, data_dir)
    any_local = F.lit(False)
    for f in ROW_LOCAL_FLAGS:
        any_local = any_local | F.col(f)
    want = bronze.select("event_id", "node_id", "product_id", "event_timestamp", *ROW_LOCAL_FLAGS, any_local.alias("any_flag"))
    got = spark.read.parquet(flagged).select(*st.FLAG_OUTPUT)
    assert normalize(got.collect()) == normalize(want.collect())
    rej = spark.read.parquet(rejected)
    assert rej.count() == jobs.bronze_rejects_job(spark, data_dir).count()


def test_dedupe_stream_keeps_one_row_per_key(spark, tmp_path):
    data_dir = os.path.join(data_root(), "odd")
    feed = tmp_path / "feed"
    feed.mkdir()
    _split_feed(os.path.join(data_dir, "scan_events.parquet"), str(feed), 2)
    sink = st.run_dedupe_stream(spark, str(feed), str(tmp_path / "ws"), max_files=1)
    got = spark.read.parquet(sink)
    kept = jobs.bronze_events_job(spark, data_dir)
    keys = kept.select(*st.DEDUPE_KEY).distinct()
    assert got.count() == keys.count()
    assert got.select(*st.DEDUPE_KEY).distinct().count() == got.count()


@pytest.mark.parametrize("dataset", DATASETS)
def test_daily_totals_stream_equals_batch(spark, tmp_path, dataset):
    data_dir = os.path.join(data_root(), dataset)
    t = SourceTables(spark, data_dir)
    feed = tmp_path / "feed"
    feed.mkdir()
    _split_feed(os.path.join(data_dir, "scan_events.parquet"), str(feed), 3)
    updates = st.run_daily_totals_stream(spark, str(feed), t.dim_scanner, t.dim_product, t.dim_supplier, str(tmp_path / "ws"), max_files=1)
    got = st.latest_totals(spark, updates)

    b = quarantine_timestamps(correct_clock_drift(jobs.bronze_events_job(spark, data_dir)))
    lag = F.col("processing_lag_hours")
    counted = b.filter(
        (F.col("event_type") == "customer_fulfillment") & ~F.col("ts_quarantined") & F.col("event_timestamp").isNotNull()
        & (lag.isNull() | (lag <= 72.0))
    )
    want = counted.groupBy(F.to_date("event_timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("sales_rows"), F.coalesce(F.sum("units_sold"), F.lit(0)).cast("bigint").alias("units_sold")
    )
    assert normalize(got.collect()) == normalize(want.collect())


def test_dedupe_state_is_on_disk_and_settings_come_back(spark, tmp_path):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    feed = tmp_path / "feed"
    row = {"event_id": "e", "event_type": "customer_fulfillment", "node_id": "DS_1", "device_id": "d", "session_id": "s"}
    spark.createDataFrame([row, row], SCAN_EVENTS).coalesce(1).write.parquet(str(feed))
    sink = st.run_dedupe_stream(spark, str(feed), str(tmp_path / "ws"))
    assert spark.read.parquet(sink).count() == 1
    assert list((tmp_path / "ws" / "checkpoint" / "state").rglob("*.changelog"))
    assert spark.conf.get(provider) == before
