"""Damaged CSV files, node coordinates and closed sales days on built rows."""

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from ledgerlens.plans.silver import correct_clock_drift, quarantine_timestamps
from ledgerlens.sources.landing import inferred_schema, land_csv, read_damaged_csv
from ledgerlens.sources.tables import SourceTables
from ledgerlens.streaming import jobs as st
from tests.conftest import data_root

COLUMNS = "id bigint, note string, at timestamp_ntz"
# Made up for the test; the last two records are damaged on purpose.
FILE = '''id,note,at
1,plain,2026-01-05 06:00:00.000001
2," a, ""quoted"" \\ text
on two lines 🙂 ",2026-01-05 06:00:00
3,,
4,"",2026-01-05 06:00:00.5
4,"",2026-01-05 06:00:00.5
5
6,"one, ""too"" many",2026-01-05 06:00:00,x
'''


def test_good_records_are_exact_and_broken_ones_set_aside(spark, tmp_path):
    folder = tmp_path / "feed"
    folder.mkdir()
    (folder / "a.csv").write_text(FILE)
    (folder / "b.csv").write_text("id,note,at\n7,last,\n")
    schema = spark.createDataFrame([], COLUMNS).schema
    rows = land_csv(spark, str(folder), str(tmp_path / "lake"), "feed", schema).collect()
    at = dt.datetime(2026, 1, 5, 6)
    half = at + dt.timedelta(milliseconds=500)
    good = sorted(((r.id, r.note, r.at) for r in rows if r.record_status == "good"), key=lambda r: (r[0], str(r[1])))
    assert good == [
        (1, "plain", at + dt.timedelta(microseconds=1)), (2, ' a, "quoted" \\ text\non two lines 🙂 ', at), (3, None, None), (4, "", half), (4, "", half), (7, "last", None),
    ]
    broken = sorted((r.record_status, r.raw_record) for r in rows if r.record_status != "good")
    assert broken == [("too_few_fields", "5"), ("too_many_fields", '6,"one, ""too"" many",2026-01-05 06:00:00,x')]
    assert all(r.raw_record is None for r in rows if r.record_status == "good")
    assert spark.read.parquet(str(tmp_path / "lake/raw/feed")).count() == 6 and spark.read.parquet(str(tmp_path / "lake/raw/feed_broken")).count() == 2


def test_types_are_inferred_when_asked(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,x,word\n1,1.5,a\n2,,b\n")
    assert [f.dataType.simpleString() for f in inferred_schema(spark, str(tmp_path))] == ["int", "double", "string"]
    assert [tuple(r)[:3] for r in read_damaged_csv(spark, str(tmp_path)).collect()] == [(1, 1.5, "a"), (2, None, "b")]


def test_days_close_once_whatever_the_file_borders(spark, tmp_path):
    t = SourceTables(spark, os.path.join(data_root(), "odd"))
    table = pq.read_table(f"{t.data_dir}/scan_events.parquet")
    feed, ws = tmp_path / "feed", str(tmp_path / "ws")
    feed.mkdir()
    half = table.num_rows // 2
    pq.write_table(table.slice(half), feed / "later.parquet")  # the newer half arrives first

    def run():
        st.run_closed_days_stream(spark, str(feed), t.dim_scanner, t.dim_product, t.dim_supplier, ws)

    run()
    first_day = spark.read.parquet(f"{ws}/sums").agg(F.min("event_date")).first()[0]
    middle = dt.date(2026, 5, 1)
    st.close_days(spark, ws, before=first_day)
    pq.write_table(table.slice(0, half), tmp_path / "earlier.parquet")
    shutil.move(str(tmp_path / "earlier.parquet"), feed / "earlier.parquet")
    run()
    st.close_days(spark, ws, before=middle)
    given = {r.event_date: tuple(r) for r in spark.read.parquet(f"{ws}/closed").collect()}
    assert given and max(given) < middle
    st.close_days(spark, ws)
    st.close_days(spark, ws)
    got = {r.event_date: tuple(r)[1:] for r in st.closed_days(spark, ws).collect()}
    assert all(got[d][:2] == row[1:] for d, row in given.items())

    sales = quarantine_timestamps(correct_clock_drift(st.flag_stream(t.scan_events, t.dim_scanner, t.dim_product, t.dim_supplier).filter("rejection_reason IS NULL")))
    want: dict = {}
    for r in sales.filter("event_type = 'customer_fulfillment' AND NOT ts_quarantined AND event_timestamp IS NOT NULL").collect():
        day, lag = r.event_timestamp.date(), r.processing_lag_hours or 0.0
        closes = dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=48)
        on_time = lag == lag and r.event_timestamp + dt.timedelta(hours=lag) <= closes
        row = want.setdefault(day, [0, 0, 0, 0])
        row[0 if on_time else 2] += 1
        row[1 if on_time else 3] += r.units_sold or 0
    assert got == {day: tuple(row) for day, row in want.items()}
    assert spark.read.parquet(f"{ws}/corrections").count() == sum(row[2] for row in want.values()) > 0
