"""Layers loaded batch by batch equal the layers built at once from the same rows."""

import datetime as dt
import os

import pytest

from ledgerlens.plans import jobs
from ledgerlens.plans.bronze import bronze_ingest
from ledgerlens.plans.incremental import IncrementalLayers
from ledgerlens.plans.silver import silver_events
from ledgerlens.sources.commits import CommitLog
from ledgerlens.sources.schemas import DECLARED
from ledgerlens.sources.tables import SourceTables
from tests.conftest import data_root, normalize


def rows_of(df):
    return normalize(df.drop("ingested_at").collect())


def same_as_rebuild(layers, delivered, masters):
    whole = bronze_ingest(delivered, *masters)
    assert rows_of(layers.events()) == rows_of(whole.events)
    assert rows_of(layers.rejected()) == rows_of(whole.rejected)
    assert rows_of(layers.silver()) == rows_of(silver_events(whole.events))


def test_batches_in_any_cut_equal_a_rebuild(spark, tmp_path):
    t = SourceTables(spark, os.path.join(data_root(), "odd"))
    masters = (t.dim_scanner, t.dim_product, t.dim_supplier)
    # Cutting by a hash puts copies of an event into different batches, so every load changes earlier rows.
    feed = t.scan_events.selectExpr("*", "pmod(hash(event_id, units_sold, session_id, monotonically_increasing_id()), 3) as cut")
    feed.write.parquet(str(tmp_path / "feed"))
    feed = spark.read.parquet(str(tmp_path / "feed"))
    layers = IncrementalLayers(spark, str(tmp_path / "lake"), *masters)
    for cut in range(3):
        entry = layers.load(str(cut), feed.where(f"cut = {cut}").drop("cut"))
        same_as_rebuild(layers, feed.where(f"cut <= {cut}").drop("cut"), masters)
        assert entry["bronze_rows"] == layers.events().count()
        assert entry["flagged_rows"] == layers.events().where("any_flag").count()
    assert spark.read.parquet(str(tmp_path / "lake" / "rows")).where("replaces is not null").count() > 0


def test_a_stopped_load_changes_nothing_and_can_be_repeated(spark, tmp_path, monkeypatch):
    t = SourceTables(spark, os.path.join(data_root(), "odd"))
    masters = (t.dim_scanner, t.dim_product, t.dim_supplier)
    early = t.scan_events.where("event_timestamp < '2026-02-01'")
    late = t.scan_events.where("event_timestamp >= '2026-02-01' or event_timestamp is null")
    layers = IncrementalLayers(spark, str(tmp_path), *masters)
    layers.load("early", early, dt.datetime(2026, 2, 1))
    before = rows_of(layers.events())

    def stop(self, entry):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(CommitLog, "add", stop)
        layers.load("late", late)
    (tmp_path / "_commits" / "000000000002.json").write_text('{"batch": "la')  # a commit that stopped half way
    assert rows_of(layers.events()) == before

    layers.load("late", late)
    same_as_rebuild(layers, early.unionByName(late), masters)
    again = layers.load("early", early)
    assert again == layers.batches()[0] and len(layers.batches()) == 2


def test_a_first_batch_without_a_good_row(spark, tmp_path):
    t = SourceTables(spark, os.path.join(data_root(), "odd"))
    layers = IncrementalLayers(spark, str(tmp_path), t.dim_scanner, t.dim_product, t.dim_supplier)
    bad = t.scan_events.limit(5).selectExpr("* except (node_id)", "'made-up node' as node_id")
    entry = layers.load("bad", bad.select(t.scan_events.columns))
    assert (entry["input_rows"], entry["rejected_rows"], entry["bronze_rows"], entry["flagged_rows"]) == (5, 5, 0, 0)
    assert layers.load("good", t.scan_events.where("node_id like 'DS%'").limit(7))["bronze_rows"] == 7 == layers.silver().count()


def test_monthly_run_continues_where_it_was(spark, tmp_path):
    data_dir = os.path.join(data_root(), "odd")
    first = jobs.incremental_run_job(spark, data_dir, str(tmp_path)).collect()
    log = jobs.ingestion_log_job(spark, data_dir).first()
    assert (first[-1].bronze_rows, first[-1].flagged_rows) == (log.bronze_rows, log.flagged_rows)
    assert sum(r.input_rows for r in first) == log.input_rows and sum(r.rejected_rows for r in first) == log.rejected_rows
    assert [r.batch for r in first] == sorted({r.batch for r in first})
    assert jobs.incremental_run_job(spark, data_dir, str(tmp_path)).collect() == first
    assert rows_of(spark.read.parquet(str(tmp_path / "silver" / "events"))) == rows_of(jobs.silver_events_job(spark, data_dir))


def test_few_replaced_rows_are_left_out_without_a_shuffle(spark, tmp_path, capsys):
    masters = [spark.createDataFrame([], DECLARED[name]) for name in ("dim_scanner", "dim_product", "dim_supplier")]
    layers = IncrementalLayers(spark, str(tmp_path), *masters)
    row = {"event_id": "made-up", "event_type": "customer_fulfillment", "node_id": "DS_1", "device_id": "d", "session_id": "s"}
    for batch in ("first", "copy"):
        layers.load(batch, spark.createDataFrame([row | {"event_timestamp": dt.datetime(2026, 1, 5, 12)}], DECLARED["scan_events"]))
    assert [entry["replaced_rows"] for entry in layers.batches()] == [0, 1]
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)  # as if the tables were large
    try:
        rows = layers._rows(layers.batches())
        rows.explain()
        assert rows.count() == 2
    finally:
        spark.conf.set(threshold, before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
