"""The bucketed window helpers give the plain window's result, whether a key is split or not."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.functions.windows import GK, _with_keys, hour_bucket, last_matching, order_rank, previous_row, running_total
from ledgerlens.operators.event_flags import cross_row_flags, duplicate_flags, gst_drift

KEYS = ["k"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(5)
    start = dt.datetime(2026, 1, 1)
    data = [
        (rng.choice(["a", "a", "a", "b", None]), None if rng.random() < 0.1 else start + dt.timedelta(minutes=rng.randrange(600)), i, rng.randrange(9))
        for i in range(400)
    ]
    return spark.createDataFrame(data, "k string, t timestamp_ntz, i long, v long").filter("t is not null").cache()


@pytest.mark.parametrize("hot_rows", [0, 100, 10_000])
def test_helpers_match_plain_windows(rows, hot_rows):
    w = Window.partitionBy("k").orderBy("t", "i")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = {
        r.i: (r.a, r.b, r.c, r.d)
        for r in rows.select("i", F.lag("v").over(w).alias("a"), F.sum("v").over(so_far).alias("b"), F.rank().over(w).alias("c"),
                             F.last(F.when(F.col("v") == 0, F.col("i")), True).over(so_far).alias("d")).collect()
    }
    order = [F.col("t"), F.col("i")]
    bucket = hour_bucket("t")
    d = previous_row(rows, KEYS, order, ["v"], bucket, hot_rows=hot_rows)
    d = running_total(d, KEYS, order, "v", bucket, "total", hot_rows=hot_rows)
    d = order_rank(d, KEYS, order, bucket, "rank", hot_rows=hot_rows)
    d = last_matching(d, KEYS, order, F.col("v") == 0, ["i"], bucket, hot_rows=hot_rows)
    assert {r.i: (r.prev_v, r.total, r["rank"], r.src_i) for r in d.collect()} == want


def test_only_hot_keys_are_split(rows):
    parts = _with_keys(rows, KEYS, hour_bucket("t"), 150).groupBy(GK).agg(F.count_distinct("_bk").alias("n")).collect()
    assert {r[GK].k: r.n > 1 for r in parts} == {"a": True, "b": False, None: False}


def test_a_repeat_is_seen_across_the_end_of_an_hour(spark):
    end = dt.datetime(2026, 1, 1, 10)
    times = [end - dt.timedelta(milliseconds=600), end + dt.timedelta(milliseconds=300), end + dt.timedelta(milliseconds=1300), None, None]
    events = spark.createDataFrame(
        [("S", "P", "sale", at, str(i), 1) for i, at in enumerate(times)],
        "node_id string, product_id string, event_type string, event_timestamp timestamp_ntz, event_id string, units_sold long",
    )
    got = {r.event_id: (r.flag_near_duplicate, r.flag_exact_duplicate) for r in duplicate_flags(events).collect()}
    assert got == {"0": (False, False), "1": (True, False), "2": (False, False), "3": (False, True), "4": (False, True)}


@pytest.mark.parametrize("hot_rows", [0, 3, 10_000])
def test_flags_found_in_one_shuffle_are_those_found_one_by_one(spark, hot_rows):
    at = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (F.pmod(F.hash("id"), F.lit(9000)) / 2).cast("decimal(18,6)"))
    events = spark.range(600).select(
        F.col("id").cast("string").alias("event_id"),
        F.when(F.col("id") % 7 > 0, F.concat(F.lit("DS_"), (F.col("id") % 3).cast("string"))).alias("node_id"),
        F.when(F.col("id") % 11 > 0, F.concat(F.lit("P"), (F.col("id") % 4).cast("string"))).alias("product_id"),
        F.when(F.col("id") % 5 > 0, "customer_fulfillment").otherwise("snapshot").alias("event_type"),
        F.when(F.col("id") % 13 > 0, F.lit("2026-01-01 22:30:00").cast("timestamp_ntz") + at).alias("event_timestamp"),
        F.when(F.col("id") % 17 > 0, F.pmod(F.hash("id", F.lit(1)), F.lit(6))).cast("bigint").alias("units_sold"),
        (F.col("id") % 4 < 2).alias("prod_sftp_xml"),
    )
    events = events.unionByName(events.filter(F.col("event_id").endswith("8")))
    flags = ["event_id", "flag_exact_duplicate", "flag_near_duplicate", "flag_gst_drift"]
    one_by_one = duplicate_flags(gst_drift(events)).select(*flags)
    together = cross_row_flags(events, hot_rows=hot_rows).select(*flags)
    assert sorted(map(tuple, together.collect())) == sorted(map(tuple, one_by_one.collect()))
    assert all(together.filter(flag).count() > 0 for flag in flags[1:])


def test_duplicates_and_repeats_sort_by_the_hour_first(spark):
    from ledgerlens.operators.repaired import EVENT_COLUMNS, drop_repeats

    event = ", ".join(f"{c} {'timestamp_ntz' if c == 'event_timestamp' else 'string'}" for c in EVENT_COLUMNS)
    events = spark.createDataFrame([], event)
    for found, hour in ((duplicate_flags(events), "_sb"), (drop_repeats(events), "_hour")):
        sorts = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Sort [" in line]
        assert sorts and all(f"Sort [{hour}#" in line for line in sorts)
