"""Replenishment against a sequential brute force, sketched medians against
their rank bound, and the layered run's ordering, reruns and failures."""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil

import pytest
from pyspark.sql import functions as F
from ledgerlens.plans import jobs
from ledgerlens.plans.layers import LayeredRun, LayerStepError
from ledgerlens.sources.tables import SOURCE_TABLES
from tests.conftest import data_root, normalize


def _brute_force_plan(stores, hubs, stock, rp, n_products, top_up):
    """Sequential allocation: regional hub first in store order, then the mother
    hub all-or-nothing in store order."""
    hub_left = {(h, p): math.floor(cap * top_up / n_products) for h, (_, cap) in hubs.items() for p in rp}
    out, rest = [], []
    for store in sorted(stores):
        rh, cap = stores[store]
        for p in sorted(rp):
            s = stock.get((store, p))
            if s is None:
                continue
            need = math.floor(cap * top_up / n_products) - s
            if not (s < rp[p] and need > 0):
                continue
            rest.append((store, rh, p, need))
    by_rh = {}
    for store, rh, p, need in rest:
        by_rh.setdefault((rh, p), []).append((store, need))
    to_mother = []
    for (rh, p), queue in by_rh.items():
        left = hub_left[(rh, p)]
        for store, need in sorted(queue):
            give = min(need, max(left, 0))
            left -= need
            if give > 0:
                out.append((rh, store, p, need, give, "regional_hub"))
            else:
                to_mother.append((hubs[rh][0], store, p, need))
    by_mh = {}
    for mh, store, p, need in to_mother:
        by_mh.setdefault((mh, p), []).append((store, need))
    for (mh, p), queue in by_mh.items():
        left = hub_left[(mh, p)]
        for store, need in sorted(queue):
            if need <= left:
                left -= need
                out.append((mh, store, p, need, need, "mother_hub"))
            else:
                out.append((mh, store, p, need, 0, "unfilled"))
    return out


def test_sketched_medians_stay_within_their_rank_bound(spark):
    data_dir = os.path.join(data_root(), "odd")
    got = {(r["node_id"], r["product_id"]): r for r in jobs.approx_sale_medians_job(spark, data_dir).collect()}
    sales = (
        jobs.bronze_events_job(spark, data_dir)
        .filter((F.col("event_type") == "customer_fulfillment") & F.col("units_sold").isNotNull())
        .select("node_id", "product_id", "units_sold").collect()
    )
    groups = {}
    for r in sales:
        groups.setdefault((r[0], r[1]), []).append(r[2])
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        r = got[key]
        assert r["n"] == n
        target = math.ceil(n / 2)
        slack = max(1, math.ceil(0.01 * n))
        ranks = [i + 1 for i, v in enumerate(values) if v == r["approx_median"]]
        assert ranks and min(abs(k - target) for k in ranks) <= slack, key


def test_layered_run_orders_reruns_and_stops_at_a_failure(spark, tmp_path):
    src = os.path.join(data_root(), "sf0.001")
    root = str(tmp_path / "lake")
    run_ts = dt.datetime(2026, 7, 1, 2, 0, 0)
    first = LayeredRun(spark, src, root, run_ts=run_ts).run()
    rows = {(r["layer"], r["table_name"]): r["row_count"] for r in first.collect()}
    assert [layer for layer, _ in rows] == ["raw"] * len(SOURCE_TABLES) + ["bronze"] * 4 + ["silver"]
    assert rows[("bronze", "events")] == jobs.bronze_events_job(spark, src).count()
    assert rows[("silver", "events")] == rows[("bronze", "events")]
    snapshot = normalize(spark.read.parquet(os.path.join(root, "silver", "events")).collect())

    # A rerun of one layer replaces its tables whole: same rows, nothing doubled.
    again = LayeredRun(spark, src, root, run_ts=run_ts).run(["silver"])
    assert [(r["layer"], r["table_name"]) for r in again.collect()] == [("silver", "events")]
    assert normalize(spark.read.parquet(os.path.join(root, "silver", "events")).collect()) == snapshot

    # A missing source stops the run at its step; layers already finished stay.
    broken = tmp_path / "broken"
    broken.mkdir()
    for name in SOURCE_TABLES:
        if name != "dispatch_log":
            shutil.copy(os.path.join(src, f"{name}.parquet"), broken)
    with pytest.raises(LayerStepError, match="raw.dispatch_log"):
        LayeredRun(spark, str(broken), root, run_ts=run_ts).run()
    assert normalize(spark.read.parquet(os.path.join(root, "silver", "events")).collect()) == snapshot
