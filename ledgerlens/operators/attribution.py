"""Tracing flagged events back to the firmware, scanner or supplier behind them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.event_flags import EVENT_FLAGS


def month_bounds(month: str) -> tuple[dt.datetime, dt.datetime]:
    """'2026-06' -> (2026-06-01 00:00, 2026-07-01 00:00)."""
    year, mon = (int(x) for x in month.split("-"))
    start = dt.datetime(year, mon, 1)
    end = dt.datetime(year + (mon == 12), mon % 12 + 1, 1)
    return start, end


def scanner_keys(scanners: DataFrame, cols: list[str]) -> DataFrame:
    """One row per physical scanner (device id at its node).  Device ids repeat
    across sibling stores, so events must match on both parts."""
    return scanners.select(F.col("device_id"), F.col("assigned_node_id").alias("node_id"), *cols).dropDuplicates(
        ["device_id", "node_id"]
    )


def firmware_attribution(silver: DataFrame, scanners: DataFrame, nodes: DataFrame, month: str) -> DataFrame:
    """Flagged events per firmware version in a calendar month, ranked, with the
    dark stores that had at least one flagged event."""
    lo, hi = month_bounds(month)
    ts = F.col("event_timestamp")
    ev = silver.filter((ts >= F.lit(lo).cast("timestamp_ntz")) & (ts < F.lit(hi).cast("timestamp_ntz")))
    ev = ev.select("device_id", "node_id", "any_flag")
    matched = ev.join(scanner_keys(scanners, ["firmware_version"]), ["device_id", "node_id"], "inner")
    stores = nodes.filter(F.col("node_type") == "darkstore").select("node_id").distinct().withColumn("_store", F.lit(True))
    matched = matched.join(stores, "node_id", "left")
    agg = matched.groupBy("firmware_version").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if("any_flag").alias("flagged_events"),
        F.array_sort(F.collect_set(F.when(F.col("any_flag") & F.col("_store"), F.col("node_id")))).alias("stores"),
    )
    rank = Window.orderBy(F.col("flagged_events").desc())
    return agg.select(
        "firmware_version",
        "events",
        "flagged_events",
        (F.col("flagged_events") / F.col("events")).alias("flag_rate"),
        F.dense_rank().over(rank).alias("firmware_rank"),
        F.size("stores").alias("store_count"),
        "stores",
    )


def _top_flag_column(count_cols: list[str]) -> F.Column:
    # Largest count first, then the smallest name: sort structs of (-count, name).
    structs = [F.struct((-F.col(c)).alias("k"), F.lit(c[len("_n_"):]).alias("flag")) for c in count_cols]
    return F.array_min(F.array(*structs))["flag"]


def discrepancy_trace(ev: DataFrame, keys: list[str], flags: list[str] = EVENT_FLAGS) -> DataFrame:
    """Per key: events, flagged events, flag rate and the most common flag, for
    keys with at least one flagged row."""
    aggs = [F.count(F.lit(1)).alias("events"), F.count_if("any_flag").alias("flagged_events")]
    aggs += [F.count_if(F.col(f)).alias(f"_n_{f}") for f in flags]
    g = ev.groupBy(*keys).agg(*aggs).filter(F.col("flagged_events") > 0)
    return g.select(
        *keys,
        "events",
        "flagged_events",
        (F.col("flagged_events") / F.col("events")).alias("flag_rate"),
        _top_flag_column([f"_n_{f}" for f in flags]).alias("top_flag"),
    )


def device_discrepancy_trace(silver: DataFrame, scanners: DataFrame) -> DataFrame:
    """Flagged events per physical scanner with its firmware and zone."""
    t = discrepancy_trace(silver, ["node_id", "device_id"])
    s = scanner_keys(scanners, ["firmware_version", "scanner_zone"])
    return t.join(s, ["device_id", "node_id"], "left").select(
        "node_id", "device_id", "firmware_version", "scanner_zone", "events", "flagged_events", "flag_rate", "top_flag"
    )


def supplier_discrepancy_trace(silver: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Flagged events per supplier of the product, with its feed format."""
    p = products.select("product_id", "supplier_id").dropDuplicates(["product_id"])
    ev = silver.join(p, "product_id", "inner")
    t = discrepancy_trace(ev, ["supplier_id"])
    s = suppliers.select("supplier_id", "edi_format").dropDuplicates(["supplier_id"])
    return t.join(s, "supplier_id", "left").select(
        "supplier_id", "edi_format", "events", "flagged_events", "flag_rate", "top_flag"
    )
