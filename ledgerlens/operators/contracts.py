"""Data contracts of the master tables, checked on whole tables.

Each rule is a named Column condition.  A rule that reads a NULL field
evaluates to NULL and is dropped, so a missing required field reports only its
'<column>_required' rule.  Violations are produced in one pass per table with
``explode(array_compact(array(when(bad, rule), ...)))``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import date_lit
from ledgerlens.params import (
    CATEGORIES,
    DEFAULTS,
    EDI_FORMATS,
    FIRMWARE_VERSIONS,
    NODE_TYPES,
    SCANNER_ZONES,
    STORAGE_ZONES,
    TIERS,
    UNITS_OF_MEASURE,
    ZONE_AFFINITY,
    ZONE_TYPES,
    Params,
)

c = F.col


def violations(df: DataFrame, keys: list[str], rules: list[tuple[str, Column]], required: list[str] = ()) -> DataFrame:
    """One row per (key, broken rule)."""
    checks = [F.when(c(col).isNull(), F.lit(f"{col}_required")) for col in required]
    checks += [F.when(cond, F.lit(name)) for name, cond in rules]
    return df.select(*keys, F.explode(F.array_compact(F.array(*checks))).alias("rule"))


def product_contract(products: DataFrame) -> DataFrame:
    zone_for = (
        F.when(c("category").isin("dairy", "frozen"), F.lit("cold"))
        .when(c("category") == "beverages", F.lit("beverage"))
        .when(c("category").isin(CATEGORIES), F.lit("dry"))
    )
    rules = [
        ("product_id_format", ~c("product_id").rlike(r"^PROD_[0-9]{3}\z")),
        ("name_blank", F.regexp_replace(c("name"), r"\s", "") == ""),
        ("category_enum", ~c("category").isin(CATEGORIES)),
        ("uom_enum", ~c("unit_of_measure").isin(UNITS_OF_MEASURE)),
        ("storage_zone_enum", ~c("storage_zone").isin(STORAGE_ZONES)),
        ("base_price_positive", ~(c("base_price") > 0)),
        ("weight_positive", ~(c("weight_grams") > 0)),
        ("shelf_life_positive", ~(c("shelf_life_days") > 0)),
        ("reorder_point_positive", ~(c("reorder_point_units") > 0)),
        ("pack_size_positive", ~(c("pack_size_ml_or_g") > 0)),
        ("storage_zone_matches_category", c("storage_zone") != zone_for),
    ]
    required = ["product_id", "name", "category", "brand", "unit_of_measure", "base_price", "weight_grams",
                "shelf_life_days", "storage_zone", "reorder_point_units", "supplier_id"]
    return violations(products, ["product_id"], rules, required).distinct()


def supplier_contract(suppliers: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    score = c("data_quality_score")
    rules = [
        ("supplier_id_format", ~c("supplier_id").rlike(r"^SUP_[0-9]{3}\z")),
        ("edi_format_enum", ~c("edi_format").isin(EDI_FORMATS)),
        ("score_range", ~score.between(0.0, 1.0)),
        ("onboarded_after_start", c("onboarded_date") > date_lit(params.start)),
        ("api_score_low", (c("edi_format") == "API") & (score < 0.60)),
        ("manual_score_high", (c("edi_format") == "email_manual") & (score > 0.60)),
    ]
    return violations(suppliers, ["supplier_id"], rules, list(suppliers.columns)).distinct()


def node_contract(nodes: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Per (node, rule): how many normalized feed rows break it."""
    parts = c("capacity_cold_units") + c("capacity_beverage_units") + c("capacity_dry_units")
    any_negative = (c("capacity_cold_units") < 0) | (c("capacity_beverage_units") < 0) | (c("capacity_dry_units") < 0)
    mother = c("node_type") == "mother_hub"
    rules = [
        ("node_type_enum", ~c("node_type").isin(NODE_TYPES)),
        ("zone_type_enum", ~c("zone_type").isin(ZONE_TYPES)),
        ("tier_enum", ~c("tier").isin(TIERS)),
        ("capacity_positive", ~(c("capacity_units") > 0)),
        ("capacity_part_negative", any_negative),
        ("capacity_parts_exceed_total", parts > c("capacity_units")),
        ("lat_range", ~c("lat").between(params.lat_min, params.lat_max)),
        ("lon_range", ~c("lon").between(params.lon_min, params.lon_max)),
        ("opened_too_late", ~(c("operational_since") < date_lit(params.end))),
        ("mother_hub_has_parent", mother & c("parent_node_id").isNotNull()),
        ("mother_hub_not_warehouse", mother & (c("zone_type") != "warehouse")),
        ("parent_missing", ~mother & c("parent_node_id").isNull()),
    ]
    from ledgerlens.sources.schemas import NODE_COLUMNS

    required = [x for x in NODE_COLUMNS if x not in ("zone", "parent_node_id")]
    v = violations(nodes, ["node_id"], rules, required)
    return v.groupBy("node_id", "rule").agg(F.count(F.lit(1)).alias("rows"))


def scanner_contract(scanners: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    lat = c("avg_sync_latency_ms")
    expected_affinity = F.create_map(*[F.lit(x) for kv in ZONE_AFFINITY.items() for x in kv])
    rules = [
        ("scanner_zone_enum", ~c("scanner_zone").isin(SCANNER_ZONES)),
        ("firmware_enum", ~c("firmware_version").isin(FIRMWARE_VERSIONS)),
        ("affinity_enum", ~c("chaos_affinity").isin(list(ZONE_AFFINITY.values()))),
        ("latency_range", (lat <= 0) | (lat > 2000)),
        ("failures_negative", c("failure_count_30d") < 0),
        ("degraded_latency_mismatch", c("is_degraded") != (lat >= 400)),
        ("affinity_zone_mismatch", c("chaos_affinity") != F.try_element_at(expected_affinity, c("scanner_zone"))),
        ("calibrated_after_start", c("last_calibrated") > date_lit(params.start)),
        ("degraded_without_failure", c("is_degraded") & (c("failure_count_30d") == 0)),
    ]
    return violations(scanners, ["device_id", "assigned_node_id"], rules, list(scanners.columns)).distinct()


def hierarchy_contract(hierarchy: DataFrame) -> DataFrame:
    ds, rh, mh = c("darkstore_id"), c("regional_hub_id"), c("mother_hub_id")
    rules = [
        ("tier_enum", ~c("tier").isin(TIERS)),
        ("ids_not_distinct", (ds == rh) | (ds == mh) | (rh == mh)),
    ]
    required = ["darkstore_id", "regional_hub_id", "mother_hub_id", "darkstore_city", "tier"]
    return violations(hierarchy, ["darkstore_id"], rules, required).distinct()


def calendar_contract(calendar: DataFrame, nodes: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Demand rules checked for dates, ranges, vocabularies and known cities.

    Unknown cities are found by exploding each rule's city list and anti-joining
    it with the distinct cities of the node master, so neither side is ever
    gathered into one row.
    """
    start, end = date_lit(params.start), date_lit(params.end)
    rng = c("date_range")
    lo, hi = F.get(rng, 0), F.get(rng, 1)
    outside_date = ~c("date").between(start, end)
    outside_range = (~lo.between(start, end)) | (~hi.between(start, end))
    good_shape = (F.size(rng) == 2) & lo.isNotNull() & hi.isNotNull() & (lo < hi)
    known = nodes.filter(c("city").isNotNull()).select(c("city").alias("_city")).distinct()
    listed = calendar.select("rule_id", F.explode("cities").alias("_city"))
    unknown = listed.join(known, "_city", "left_anti").select("rule_id").distinct().withColumn("_unknown_city", F.lit(True))
    d = calendar.join(unknown, "rule_id", "left")
    rules = [
        ("date_xor_range", ~(c("date").isNull() != rng.isNull())),
        ("range_shape", rng.isNotNull() & ~F.coalesce(good_shape, F.lit(False))),
        ("outside_window", F.coalesce(outside_date, F.lit(False)) | F.coalesce(outside_range, F.lit(False))),
        ("category_missing", c("product_category").isNull() | (F.size(c("product_category")) == 0)),
        ("unknown_category", F.size(F.array_except(c("product_category"), F.array(*[F.lit(x) for x in CATEGORIES]))) > 0),
        ("unknown_scope", c("scope").isNotNull() & ~c("scope").isin(["national"] + TIERS)),
        ("unknown_zone_type", c("zone_type").isNotNull() & ~c("zone_type").isin(ZONE_TYPES)),
        ("unknown_city", F.coalesce(c("_unknown_city"), F.lit(False))),
    ]
    v = violations(d, ["rule_id"], rules)
    return v.distinct()


def key_integrity(products: DataFrame, suppliers: DataFrame, nodes: DataFrame, scanners: DataFrame, events: DataFrame) -> DataFrame:
    """Repeated or NULL primary keys and dangling references across the tables."""
    out = []

    def keys(df, table, col_name, value):
        g = df.groupBy(value.alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
        dup = g.filter(c("key_value").isNotNull() & (c("occurrences") >= 2)).withColumn("rule", F.lit("duplicate_key"))
        nul = g.filter(c("key_value").isNull()).withColumn("rule", F.lit("null_key"))
        for part in (dup, nul):
            out.append(part.select(F.lit(table).alias("table_name"), F.lit(col_name).alias("column_name"), "key_value", "rule", "occurrences"))

    def refs(df, table, col_name, target, target_col):
        vals = df.filter(c(col_name).isNotNull()).groupBy(c(col_name).alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
        tgt = target.select(c(target_col).alias("key_value")).filter(c("key_value").isNotNull()).distinct()
        dang = vals.join(tgt, "key_value", "left_anti")
        out.append(dang.select(F.lit(table).alias("table_name"), F.lit(col_name).alias("column_name"), "key_value",
                               F.lit("dangling_reference").alias("rule"), "occurrences"))

    keys(products, "dim_product", "product_id", c("product_id"))
    keys(suppliers, "dim_supplier", "supplier_id", c("supplier_id"))
    keys(nodes, "dim_node", "node_id", c("node_id"))
    scanner_key = F.when(c("device_id").isNull() | c("assigned_node_id").isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws("|", c("device_id"), c("assigned_node_id"))
    )
    keys(scanners, "dim_scanner", "device_id,assigned_node_id", scanner_key)
    refs(products, "dim_product", "supplier_id", suppliers, "supplier_id")
    refs(nodes, "dim_node", "parent_node_id", nodes, "node_id")
    refs(scanners, "dim_scanner", "assigned_node_id", nodes, "node_id")
    refs(events, "scan_events", "node_id", nodes, "node_id")
    refs(events, "scan_events", "product_id", products, "product_id")
    refs(events, "scan_events", "device_id", scanners, "device_id")
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result
