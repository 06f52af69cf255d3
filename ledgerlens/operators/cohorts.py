"""Device and product cohorts that explain faults.

Cohorts are small dimension-derived tables (one row per device id or product
id).  They are joined to events by plain equi-joins: Spark broadcasts them when
their measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and adaptive
execution re-plans at runtime otherwise, so a large scanner fleet falls back to
a shuffle join instead of overflowing executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.params import DEFAULTS, SCANNER_ZONES, Params

DEVICE_COHORTS = ["dead_clock", "old_firmware", "slow", "degraded", "high_failure"] + [
    f"zone_{z}" for z in SCANNER_ZONES
]
PRODUCT_COHORTS = ["email_manual", "sftp_xml", "sftp_csv"]


def device_cohorts(scanners: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """One row per device id; a device is in a cohort when any scanner row with
    its id qualifies (ids repeat across sibling stores)."""
    s = F.col
    rules = {
        "dead_clock": s("battery_backed_rtc") == F.lit(False),
        "old_firmware": s("firmware_version") == F.lit(params.old_firmware),
        "slow": s("avg_sync_latency_ms") > params.slow_latency_ms,
        "degraded": s("is_degraded") == F.lit(True),
        "high_failure": s("failure_count_30d") > params.high_failure_count,
    }
    for zone in SCANNER_ZONES:
        rules[f"zone_{zone}"] = s("scanner_zone") == F.lit(zone)
    aggs = [F.count(F.lit(1)).cast("int").alias("scanner_rows")]
    aggs += [F.coalesce(F.bool_or(cond), F.lit(False)).alias(name) for name, cond in rules.items()]
    return scanners.filter(s("device_id").isNotNull()).groupBy("device_id").agg(*aggs)


def product_cohorts(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """One row per product with its supplier's feed format, compared without case."""
    fmt = suppliers.select("supplier_id", "edi_format").dropDuplicates(["supplier_id"])
    joined = products.select("product_id", "supplier_id").join(fmt, "supplier_id", "left")
    low = F.lower(F.col("edi_format"))
    return joined.select(
        "product_id",
        "supplier_id",
        "edi_format",
        F.coalesce(low == "email_manual", F.lit(False)).alias("email_manual"),
        F.coalesce(low == "sftp_xml", F.lit(False)).alias("sftp_xml"),
        F.coalesce(low == "sftp_csv", F.lit(False)).alias("sftp_csv"),
    )


def with_device_cohorts(events: DataFrame, cohorts: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Add ``dev_<cohort>`` columns (false for unknown devices)."""
    names = names or DEVICE_COHORTS
    c = cohorts.select("device_id", *[F.col(n).alias(f"dev_{n}") for n in names])
    out = events.join(c, "device_id", "left")
    return out.fillna(False, subset=[f"dev_{n}" for n in names])


def with_product_cohorts(events: DataFrame, cohorts: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Add ``prod_<cohort>`` columns (false for products missing from the master).

    Product ids are unique in the master; duplicates are collapsed first so a
    bad master row can never multiply events.
    """
    names = names or PRODUCT_COHORTS
    c = cohorts.groupBy("product_id").agg(*[F.bool_or(n).alias(f"prod_{n}") for n in names])
    out = events.join(c, "product_id", "left")
    return out.fillna(False, subset=[f"prod_{n}" for n in names])


def lookup_with_fallback(
    df: DataFrame,
    lookups: list[tuple[DataFrame, list[str]]],
    value: str,
    default=None,
    out: str | None = None,
) -> DataFrame:
    """Add ``out`` (default ``value``): the value from the first lookup table whose
    keys match the row, else ``default``.

    Each lookup is a (table, keys) pair holding ``keys`` and ``value``, tried in
    order (for example by zone, then by city).  Lookups are collapsed to one row
    per key first, so a repeated key can never multiply rows, and joined with
    plain left joins, which Spark broadcasts when the lookup is small.
    """
    out = out or value
    d = df
    picks = []
    for i, (table, keys) in enumerate(lookups):
        col = f"_lookup_{i}"
        t = table.filter(F.col(value).isNotNull()).groupBy(*keys).agg(F.min(value).alias(col))
        d = d.join(t, keys, "left")
        picks.append(F.col(col))
    if default is not None:
        picks.append(F.lit(default))
    d = d.withColumn(out, F.coalesce(*picks) if len(picks) > 1 else picks[0])
    return d.drop(*[f"_lookup_{i}" for i in range(len(lookups))])
