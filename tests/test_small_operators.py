"""Small operators checked on rows the tests build, odd rows included."""

from __future__ import annotations

from ledgerlens.operators.cohorts import lookup_with_fallback
from ledgerlens.operators.profiles import flagged_detail


def test_lookup_prefers_the_first_match_and_falls_back(spark):
    rows = spark.createDataFrame(
        [("n1", "z1", "Pune"), ("n2", "z9", "Pune"), ("n3", None, "Goa"), ("n4", None, None)],
        "node_id string, zone string, city string",
    )
    by_zone = spark.createDataFrame([("z1", 1.5), ("z1", 1.5), ("z2", 2.0)], "zone string, lat double")
    by_city = spark.createDataFrame([("Pune", 18.5), ("Goa", None)], "city string, lat double")
    got = {r["node_id"]: r["lat"] for r in lookup_with_fallback(rows, [(by_zone, ["zone"]), (by_city, ["city"])], "lat", 0.0).collect()}
    assert got == {"n1": 1.5, "n2": 18.5, "n3": 0.0, "n4": 0.0}
    assert lookup_with_fallback(rows, [(by_zone, ["zone"])], "lat").count() == 4


def test_flagged_detail_filters_and_limits(spark):
    df = spark.createDataFrame(
        [("a", True, 3), ("b", None, 1), ("c", True, 2), ("d", False, 0), ("e", True, 1)],
        "event_id string, flag_x boolean, v int",
    )
    assert sorted(r[0] for r in flagged_detail(df, "flag_x", ["event_id"]).collect()) == ["a", "c", "e"]
    top = flagged_detail(df, "flag_x", ["event_id", "v"], n=2, order=["v", "event_id"]).collect()
    assert [r[0] for r in top] == ["e", "c"]


def test_csv_round_trip_keeps_dirty_text(spark, tmp_path):
    import os

    from ledgerlens.sources.schemas import NODE_FEED
    from ledgerlens.sources.tables import csv_scan, csv_write, read_source
    from tests.conftest import data_root, normalize

    feed = read_source(spark, os.path.join(data_root(), "odd"), "node_feed")
    path = str(tmp_path / "node_feed_csv")
    csv_write(feed, path)
    back = csv_scan(spark, path, NODE_FEED)
    assert normalize(back.collect()) == normalize(feed.collect())


def test_cluster_conf_sizes_partitions_from_the_input():
    from ledgerlens.session import cluster_conf

    big = cluster_conf(100 * 10**12)
    assert int(big["spark.sql.shuffle.partitions"]) == -(-100 * 10**12 // (256 * 1024 * 1024))
    assert cluster_conf(10**6)["spark.sql.shuffle.partitions"] == "200"
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_sessions_over_several_days_are_dealt_out_by_rows(spark):
    from ledgerlens.operators.detectors import session_date_span

    at = "timestamp_ntz'2026-01-01 23:00:00' + make_dt_interval(0, cast(id % 3 as int))"
    events = spark.range(600).selectExpr("concat('s', id div 3) session_id", f"if(id < 300, {at}, timestamp_ntz'2026-01-05 10:00:00') event_timestamp")
    found = session_date_span(events, task_rows=20)
    assert "hashpartitioning(session_id" in found._jdf.queryExecution().toString() and found.rdd.getNumPartitions() == 30
    assert {(r.date_count, str(r.first_date), str(r.last_date), r.events) for r in found.collect()} == {(2, "2026-01-01", "2026-01-02", 3)}
    assert found.count() == 100
