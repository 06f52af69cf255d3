"""Repairs of flagged events.  Each keeps the value it replaces and marks the rows it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import clock_seconds, false_if_null, seconds_of_day
from ledgerlens.functions.windows import hour_bucket, order_rank
from ledgerlens.params import DEFAULTS, INBOUND, RETURN, SALE, SNAPSHOT, Params


def double_converted(params: Params = DEFAULTS) -> F.Column:
    """Whether the clock of an old-firmware event was converted twice."""
    return false_if_null(
        F.col("dev_old_firmware")
        & ~F.col("dev_dead_clock")
        & (F.col("event_type") != INBOUND)
        & ~F.col("flag_midnight_rollover")
        & (seconds_of_day(F.col("event_timestamp")) < clock_seconds(params.dead_hour_cut))
    )


def double_conversion_repair(silver_with_cohorts: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Move back old-firmware events whose clock was converted twice.

    Needs ``dev_old_firmware`` and ``dev_dead_clock``.  Inbound transfers are
    exempt (hub deliveries honestly arrive before dawn), as are midnight
    rollovers, whose time of day is already lost.
    """
    ts = F.col("event_timestamp")
    fix = double_converted(params)
    shift = F.make_dt_interval(F.lit(0), F.lit(params.double_conversion_hours))
    return silver_with_cohorts.select(
        "event_id", "device_id", "event_type", ts.alias("time_before"),
        F.when(fix, ts - shift).otherwise(ts).alias("event_timestamp"),
        fix.alias("double_conversion_fixed"),
    )


def rto_reason_imputation(bronze: DataFrame, products: DataFrame, how: str = "unknown") -> DataFrame:
    """Fill reasons of returns flagged with a missing reason.

    ``how='unknown'`` writes 'unknown'; ``how='mode'`` writes the most frequent
    reason of returns at the same store for the same product category (ties to
    the smallest reason), else 'unknown'.
    """
    flagged = F.col("flag_null_rto_reason")
    if how == "unknown":
        filled = F.lit("unknown")
        d = bronze
    elif how == "mode":
        cat = products.select("product_id", "category").dropDuplicates(["product_id"])
        d = bronze.join(cat, "product_id", "left")
        counts = (
            d.filter((F.col("event_type") == RETURN) & F.col("rto_reason").isNotNull() & F.col("category").isNotNull())
            .groupBy("node_id", "category", "rto_reason")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        modes = counts.groupBy("node_id", "category").agg(
            F.min_by("rto_reason", F.struct((-F.col("n")).alias("k"), F.col("rto_reason"))).alias("_mode")
        )
        d = d.join(modes, ["node_id", "category"], "left")
        filled = F.coalesce(F.col("_mode"), F.lit("unknown"))
    else:
        raise ValueError("how must be 'unknown' or 'mode'")
    return d.select(
        "event_id", "node_id", "product_id",
        F.when(flagged, filled).otherwise(F.col("rto_reason")).alias("rto_reason"),
        flagged.alias("rto_reason_imputed"),
    )


def convert_cases_to_units(bronze: DataFrame, case_size: int = 24) -> DataFrame:
    """Inbound quantities flagged as counted in cases are multiplied by the case size."""
    f = F.col("flag_uom_mismatch")
    return bronze.select(
        "event_id",
        F.col("units_transferred").alias("units_transferred_raw"),
        F.when(f, F.col("units_transferred") * case_size).otherwise(F.col("units_transferred")).alias("units_transferred"),
        f.alias("case_converted"),
    )


def exact_dedupe(bronze: DataFrame) -> DataFrame:
    """One row per (node, product, quantity, time), keeping the smallest event id.

    A group aggregation (partial before the shuffle), so groups of echoed
    copies of any size cost one row each after the map side.
    """
    keys = ["node_id", "product_id", "units_sold", "event_timestamp"]
    return bronze.groupBy(*keys).agg(
        F.min("event_id").alias("event_id"),
        (F.count(F.lit(1)) - 1).alias("copies_dropped"),
        # Rows without an id come last, so a group that has none still gives one of its types.
        F.min_by("event_type", F.struct(F.col("event_id").isNull(), "event_id", "event_type")).alias("event_type"),
    ).select(*keys, "event_id", "copies_dropped", "event_type")


def near_dedupe(bronze: DataFrame) -> DataFrame:
    """Drop rows flagged as sub-second repeats. The flag compares each row with the one before it, dropped or not, so a
    chain keeps only its head."""
    return bronze.filter(~F.col("flag_near_duplicate")).select(
        "event_id", "node_id", "product_id", "event_type", "event_timestamp"
    )


def fill_gaps(silver: DataFrame, nodes: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """One inferred row per store-day without events, carrying the last snapshot stock.

    The expected grid is stores x days (it grows with the store count, not the
    event volume).  The carried stock comes from one row per store-day with
    snapshots, so the per-store window runs over days, not events.
    """
    from ledgerlens.operators.detectors import expected_store_days, present_store_days

    expected = expected_store_days(nodes, params)
    missing = expected.join(present_store_days(silver), ["node_id", "event_date"], "left_anti")
    snaps = silver.filter(
        (F.col("event_type") == SNAPSHOT) & F.col("stock_on_hand").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    daily_last = snaps.groupBy("node_id", F.to_date("event_timestamp").alias("event_date")).agg(
        F.max_by("stock_on_hand", F.struct("event_timestamp", "stock_on_hand")).alias("_stock")
    )
    stores = missing.select("node_id").distinct()
    daily_last = daily_last.join(stores, "node_id", "left_semi")
    u = missing.select("node_id", "event_date", F.lit(True).alias("_gap"), F.lit(None).cast("int").alias("_stock")).unionByName(
        daily_last.withColumn("_gap", F.lit(False))
    )
    w = Window.partitionBy("node_id").orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    u = u.withColumn("stock_on_hand", F.last("_stock", ignorenulls=True).over(w))
    return u.filter("_gap").select("node_id", "event_date", "stock_on_hand", F.lit("inferred").alias("row_source"))


def with_inferred_rows(events: DataFrame, inferred: DataFrame) -> DataFrame:
    """Append inferred gap rows to an event table, every other column NULL.

    The inferred day is stamped at midnight of that day; ``row_source`` tells
    the inferred rows ('inferred') from the observed ones ('observed').
    """
    add = inferred.select(
        "node_id",
        F.col("event_date").cast("timestamp_ntz").alias("event_timestamp"),
        "stock_on_hand",
        "row_source",
    )
    base = events.withColumn("row_source", F.lit("observed"))
    return base.unionByName(add, allowMissingColumns=True)


def deflated(units: F.Column, rate: float) -> F.Column:
    """A quantity without the tax, rounded half away from zero."""
    return F.round(units.cast("double") / F.lit(rate), 0).cast("bigint")


def deflate_gst(bronze: DataFrame, rate: float = 1.18) -> DataFrame:
    """Flagged sale quantities are divided by the tax rate and rounded half away from zero."""
    f = F.col("flag_gst_drift")
    q = F.col("units_sold")
    return bronze.select(
        "event_id", q.alias("units_sold_before"), F.when(f, deflated(q, rate)).otherwise(q).alias("units_sold"), f.alias("gst_deflated")
    )


def _alias_map(aliases: dict) -> F.Column:
    items = []
    for old, new in aliases.items():
        items += [F.lit(old), F.lit(new)]
    return F.create_map(*items)


def current_sku(aliases: dict) -> tuple[F.Column, F.Column]:
    """The current id of ``product_id``, and whether the delivered one is retired."""
    pid = F.col("product_id")
    if not aliases:
        return pid, F.lit(False)
    migrated = false_if_null(pid.isin(list(aliases)))
    return F.when(migrated, F.try_element_at(_alias_map(aliases), pid)).otherwise(pid), migrated


def canonicalize_sku(bronze: DataFrame, aliases: dict | None = None) -> DataFrame:
    """Retired product ids become their current id; ``sku_migrated`` marks them."""
    aliases = DEFAULTS.sku_aliases if aliases is None else aliases
    current, migrated = current_sku(aliases)
    return bronze.select("event_id", F.col("product_id").alias("product_id_raw"), current.alias("product_id"), migrated.alias("sku_migrated"))


def sku_history(typed: DataFrame, aliases: dict | None = None) -> DataFrame:
    """Type-2 history of product ids: which id a product carried from when to when."""
    aliases = DEFAULTS.sku_aliases if aliases is None else aliases
    pairs = [(new, new) for new in sorted(set(aliases.values()))] + [(new, old) for old, new in aliases.items()]
    spark = typed.sparkSession
    ids = spark.createDataFrame(pairs, "product_id string, source_id string")
    firsts = (
        typed.filter(F.col("event_timestamp").isNotNull() & F.col("product_id").isin([p[1] for p in pairs]))
        .groupBy(F.col("product_id").alias("source_id"))
        .agg(F.to_date(F.min("event_timestamp")).alias("valid_from"))
    )
    h = ids.join(firsts, "source_id", "inner")
    w = Window.partitionBy("product_id").orderBy("valid_from", "source_id")
    nxt = F.lead("valid_from").over(w)
    return h.select(
        "product_id", "source_id", "valid_from", F.date_sub(nxt, 1).alias("valid_to"), nxt.isNull().alias("is_current")
    )


def outlier_limit(events: DataFrame, k: float) -> DataFrame:
    """One row: mean + k sample deviations of all sale quantities."""
    sales = events.filter((F.col("event_type") == SALE) & F.col("units_sold").isNotNull())
    return sales.agg((F.avg("units_sold") + F.lit(k) * F.stddev_samp("units_sold")).alias("_th"))


def cap_outliers(bronze: DataFrame, k: float = 3.0) -> DataFrame:
    """Sales above mean + k sample deviations of all sales are capped at the floor of that threshold."""
    d = bronze.crossJoin(outlier_limit(bronze, k))
    capped = false_if_null((F.col("event_type") == SALE) & (F.col("units_sold") > F.col("_th")))
    return d.select(
        "event_id", "event_type", F.col("units_sold").alias("units_sold_before"),
        F.when(capped, F.floor("_th").cast("bigint")).otherwise(F.col("units_sold")).alias("units_sold"),
        capped.alias("outlier_capped"),
    )


def floor_stock(bronze: DataFrame) -> DataFrame:
    """Negative stock becomes 0 and is marked as a stock adjustment error."""
    neg = false_if_null(F.col("stock_on_hand") < 0)
    return bronze.select(
        "event_id", "event_type", F.col("stock_on_hand").alias("stock_before"),
        F.when(neg, F.lit(0)).otherwise(F.col("stock_on_hand")).alias("stock_on_hand"),
        neg.alias("stock_adjustment_error"),
    )


def rounded(value: F.Column, places: int) -> tuple[F.Column, F.Column]:
    """A value with at most ``places`` decimals, rounded half away from zero, and whether that changed it.

    A finite double has more than ``places`` decimals exactly when rounding its
    shortest decimal form to ``places`` digits gives a different number, which
    is what Spark's decimal-based ``round`` computes.
    """
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    fix = false_if_null(finite & (F.round(value, places) != value))
    return F.when(fix, F.round(value, places)).otherwise(value), fix


def round_precision(df: DataFrame, column: str = "processing_lag_hours", places: int = 2) -> DataFrame:
    """Values with more decimals than ``places`` are rounded half away from zero."""
    v = F.col(column).cast("double")
    value, fix = rounded(v, places)
    return df.select("event_id", v.alias("value_before"), value.alias("value"), fix.alias("precision_fixed"))


def resequence(bronze: DataFrame, id_bucket_chars: int = 8) -> DataFrame:
    """Position of each event within its (node, product) by event time and by
    recording order (event id); ``out_of_sequence`` marks rows where they differ.

    Hot keys are ranked bucket by bucket: by hour for the time order and by a
    fixed-length event-id prefix for the recording order (a fixed-length prefix
    never decreases along the id order; 8 characters leave a million ids a bucket).
    """
    ts, eid = F.col("event_timestamp"), F.col("event_id")
    keys = ["node_id", "product_id"]
    d = order_rank(
        bronze, keys, [ts.asc_nulls_last(), eid.asc_nulls_last()],
        hour_bucket("event_timestamp"), "seq_by_time",
    )
    id_bucket = F.struct(eid.isNull().alias("n"), F.substring(eid, 1, id_bucket_chars).alias("p"))
    d = order_rank(d, keys, [eid.asc_nulls_last(), ts.asc_nulls_last()], id_bucket, "seq_by_record")
    return d.select(
        "event_id", "node_id", "product_id", "event_timestamp", "seq_by_time", "seq_by_record",
        (F.col("seq_by_time") != F.col("seq_by_record")).alias("out_of_sequence"),
    )
