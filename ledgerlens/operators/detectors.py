"""Cross-row detectors: gaps, clock tells, bursts, ledger checks and as-of lookups.

Ordered lookups within a store-product go through the bucketed helpers of
``ledgerlens.functions.windows``, so a hot key is spread over its hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import clock_seconds, date_lit, false_if_null, ntz, seconds_of_day
from ledgerlens.functions.windows import group_key, hour_bucket, last_matching, previous_row, running_total
from ledgerlens.params import DEFAULTS, INBOUND, LATERAL, RETURN, SALE, SNAPSHOT, Params


# ---------------------------------------------------------------- store-day coverage

def expected_store_days(nodes: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """(node_id, event_date, days_open) for every dark store and every date from
    the later of the window start and its opening date to the window end."""
    start, end = date_lit(params.start), date_lit(params.end)
    stores = nodes.filter(F.col("node_type") == "darkstore").select(
        "node_id", F.greatest(start, F.coalesce(F.col("operational_since"), start)).alias("_from")
    ).dropDuplicates(["node_id"])
    stores = stores.filter(F.col("_from") <= end)
    return stores.select(
        "node_id",
        F.explode(F.sequence(F.col("_from"), end)).alias("event_date"),
        (F.datediff(end, F.col("_from")) + 1).cast("int").alias("days_open"),
    )


def present_store_days(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_timestamp").isNotNull()).select(
        "node_id", F.to_date("event_timestamp").alias("event_date")
    ).distinct()


def missing_node_days(silver: DataFrame, nodes: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Expected store-days with no event at all."""
    return expected_store_days(nodes, params).join(present_store_days(silver), ["node_id", "event_date"], "left_anti")


def worst_missing_stores(missing: DataFrame, top: int = 10) -> DataFrame:
    """The stores with the most missing days, ties by node id."""
    return (
        missing.groupBy("node_id")
        .agg(F.count(F.lit(1)).alias("missing_days"), F.first("days_open").alias("days_open"))
        .orderBy(F.col("missing_days").desc(), "node_id")
        .limit(top)
    )


# ---------------------------------------------------------------- clock tells

def dead_hour_events(bronze_with_cohorts: DataFrame, cohort: str = "old_firmware", until: str = "06:00") -> DataFrame:
    """Events of a device cohort whose delivered time of day is before ``until``."""
    ts = F.col("event_timestamp")
    return bronze_with_cohorts.filter(
        F.col(f"dev_{cohort}") & ts.isNotNull() & (seconds_of_day(ts) < clock_seconds(until))
    ).select("event_id", "node_id", "device_id", "event_type", "event_timestamp")


def session_date_span(bronze: DataFrame, task_rows: int = 500_000) -> DataFrame:
    """Sessions whose events fall on two or more calendar dates.

    Most sessions have a single event, so adding up before the shuffle would fill the memory of a task with nearly all its
    rows. The rows are dealt out by session first, about ``task_rows`` to a task. This counts the input once more.
    """
    d = bronze.filter(F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull())
    tasks = max(int(d.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-d.count() // task_rows))
    g = d.select("session_id", "event_timestamp").repartition(tasks, "session_id").groupBy("session_id").agg(
        F.count_distinct(F.to_date("event_timestamp")).cast("int").alias("date_count"),
        F.to_date(F.min("event_timestamp")).alias("first_date"),
        F.to_date(F.max("event_timestamp")).alias("last_date"),
        F.count(F.lit(1)).alias("events"),
    )
    return g.filter(F.col("date_count") >= 2)


def timestamp_bursts(bronze: DataFrame, n: int = 10) -> DataFrame:
    """Instants at which one scanner (device at a node) reports more than ``n`` events."""
    g = bronze.filter(F.col("event_timestamp").isNotNull()).groupBy("node_id", "device_id", "event_timestamp").agg(
        F.count(F.lit(1)).alias("events"), F.array_sort(F.collect_set("event_type")).alias("event_types")
    )
    return g.filter(F.col("events") > n)


# ---------------------------------------------------------------- quantity tells

def case_multiple_transfers(bronze: DataFrame, products: DataFrame, suppliers: DataFrame, case_size: int = 24) -> DataFrame:
    """Per supplier: positive transfers, and how many are exact multiples of the case size."""
    p = products.select("product_id", "supplier_id").dropDuplicates(["product_id"])
    t = bronze.filter(F.col("event_type").isin(INBOUND, LATERAL) & (F.col("units_transferred") > 0)).join(p, "product_id", "inner")
    g = t.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_if(F.col("units_transferred") % case_size == 0).alias("case_multiples"),
    )
    s = suppliers.select("supplier_id", "edi_format").dropDuplicates(["supplier_id"])
    return g.join(s, "supplier_id", "left").select(
        "supplier_id", "edi_format", "transfers", "case_multiples", (F.col("case_multiples") / F.col("transfers")).alias("share")
    )


def ghost_with_context(bronze: DataFrame, k: float = 3.0) -> DataFrame:
    """Sales above stock + k deviations of their store-product's sales, each with
    the latest inbound transfer of the same store and product at or before it."""
    keys = ["node_id", "product_id"]
    sales = bronze.filter((F.col("event_type") == SALE) & F.col("units_sold").isNotNull())
    std = sales.groupBy(group_key(keys).alias("_gk")).agg(F.stddev_samp("units_sold").alias("std"))
    cand = sales.withColumn("_gk", group_key(keys)).join(std, "_gk", "inner").filter(
        F.col("stock_on_hand").isNotNull() & F.col("std").isNotNull()
        & (F.col("units_sold") > F.col("stock_on_hand") + F.lit(k) * F.col("std"))
    )
    cols = ["event_id", "node_id", "product_id", "event_timestamp", "units_sold", "stock_on_hand", "std"]
    inbound = bronze.filter((F.col("event_type") == INBOUND) & F.col("event_timestamp").isNotNull()).select(
        "node_id", "product_id", "event_timestamp", F.col("event_id").alias("_ib_id"),
        F.col("event_timestamp").alias("_ib_ts"), F.col("units_transferred").alias("_ib_units"), F.lit(0).alias("_kind"),
    )
    timed = cand.filter(F.col("event_timestamp").isNotNull()).select(*cols, F.lit(1).alias("_kind"))
    u = timed.unionByName(inbound, allowMissingColumns=True)
    # Inbound rows sort before a sale at the same instant, larger event id last so it wins.
    looked = last_matching(
        u, keys, [F.col("event_timestamp"), F.col("_kind"), F.col("_ib_id")], F.col("_kind") == 0,
        ["_ib_id", "_ib_ts", "_ib_units"], hour_bucket("event_timestamp"), prefix="ctx",
    ).filter(F.col("_kind") == 1)
    untimed = cand.filter(F.col("event_timestamp").isNull()).select(
        *cols, *[F.lit(None).cast(t).alias(c) for c, t in (("ctx_ib_id", "string"), ("ctx_ib_ts", "timestamp_ntz"), ("ctx_ib_units", "int"))]
    )
    out = looked.select(*cols, "ctx_ib_id", "ctx_ib_ts", "ctx_ib_units").unionByName(untimed)
    return out.select(
        *cols, F.col("ctx_ib_id").alias("inbound_event_id"), F.col("ctx_ib_ts").alias("inbound_timestamp"),
        F.col("ctx_ib_units").alias("inbound_units"),
    )


def return_balance_check(bronze: DataFrame) -> DataFrame:
    """Returns after which the stock is below the stock before plus the units returned."""
    d = bronze.filter(F.col("product_id").isNotNull() & F.col("event_timestamp").isNotNull() & F.col("stock_on_hand").isNotNull())
    d = previous_row(
        d, ["node_id", "product_id"],
        [F.col("event_timestamp"), F.col("event_id"), F.col("event_type"), F.col("stock_on_hand"), F.col("units_rto")],
        ["stock_on_hand"], hour_bucket("event_timestamp"), prefix="_before_", marker="_has_prev",
    )
    before = F.col("_before_stock_on_hand")
    hit = d.filter(
        (F.col("event_type") == RETURN) & F.col("_has_prev") & before.isNotNull() & F.col("units_rto").isNotNull()
        & (F.col("stock_on_hand") < before + F.col("units_rto"))
    )
    return hit.select(
        "event_id", "node_id", "product_id", "event_timestamp", before.alias("stock_before"), "units_rto", "stock_on_hand",
        (before + F.col("units_rto") - F.col("stock_on_hand")).cast("int").alias("shortfall"),
    )


def _units(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def phantom_replenishment(silver: DataFrame) -> DataFrame:
    """Inbound transfers that the store's next stock count does not reflect.

    Snapshots cut each node's timeline into segments (t1, t2].  Each movement
    is placed in its segment by a running count of the snapshots before it
    (bucketed by hour where a node is hot), segment movements are summed with a group aggregation,
    and the count gap ``s1 + movement - s2`` is compared with each receipt.
    """
    # A row without a node has no timeline to place it in.
    ev = silver.filter(F.col("event_timestamp").isNotNull() & F.col("node_id").isNotNull())
    t = F.col("event_type")
    own_delta = (
        F.when(t == SNAPSHOT, F.lit(0))
        .otherwise(
            _units("units_rto")
            + F.when(t == INBOUND, _units("units_transferred")).otherwise(F.lit(0))
            - _units("units_sold")
            - F.when(t == LATERAL, _units("units_transferred")).otherwise(F.lit(0))
        )
    )
    snaps = ev.filter((t == SNAPSHOT) & F.col("stock_on_hand").isNotNull())
    marks = snaps.select("node_id", "event_timestamp", F.lit(1).alias("_kind"), F.lit(1).alias("_snap"),
                         F.lit(0).cast("bigint").alias("_delta"), F.col("stock_on_hand").cast("bigint").alias("_stock"),
                         F.lit(None).cast("string").alias("event_id"), F.lit(False).alias("_receipt"),
                         F.lit(None).cast("string").alias("product_id"), F.lit(None).cast("int").alias("units_transferred"))
    own = ev.filter(t != SNAPSHOT).select(
        "node_id", "event_timestamp", F.lit(0).alias("_kind"), F.lit(0).alias("_snap"), own_delta.alias("_delta"),
        F.lit(None).cast("bigint").alias("_stock"), "event_id", (t == INBOUND).alias("_receipt"), "product_id", "units_transferred",
    )
    lateral_in = ev.filter((t == LATERAL) & F.col("destination_node").isNotNull()).select(
        F.col("destination_node").alias("node_id"), "event_timestamp", F.lit(0).alias("_kind"), F.lit(0).alias("_snap"),
        _units("units_transferred").alias("_delta"), F.lit(None).cast("bigint").alias("_stock"),
        F.lit(None).cast("string").alias("event_id"), F.lit(False).alias("_receipt"),
        F.lit(None).cast("string").alias("product_id"), F.lit(None).cast("int").alias("units_transferred"),
    )
    # Identical copies of a snapshot close an empty segment; keep one of them.
    marks = marks.dropDuplicates(["node_id", "event_timestamp", "_stock"])
    allr = marks.unionByName(own).unionByName(lateral_in)
    # Movements at the same instant as a snapshot belong to the segment it closes.
    allr = allr.withColumn("_tb", F.coalesce(F.col("_stock"), F.lit(-1)))
    seg = running_total(
        allr, ["node_id"], [F.col("event_timestamp"), F.col("_kind"), F.col("_tb")], "_snap", hour_bucket("event_timestamp"), "_seg"
    )
    # Segment k runs from snapshot k to snapshot k+1; movements with running count k fall in it.
    moves = seg.filter(F.col("_kind") == 0)
    marks_n = seg.filter(F.col("_kind") == 1).select("node_id", F.col("_seg").alias("_k"), "event_timestamp", "_stock")
    movement = moves.groupBy("node_id", F.col("_seg").alias("_k")).agg(F.sum("_delta").alias("_movement"))
    start_m = marks_n.select("node_id", "_k", F.col("event_timestamp").alias("segment_start"), F.col("_stock").alias("_s1"))
    end_m = marks_n.select("node_id", (F.col("_k") - 1).alias("_k"), F.col("event_timestamp").alias("segment_end"), F.col("_stock").alias("_s2"))
    segs = start_m.join(end_m, ["node_id", "_k"], "inner").join(movement, ["node_id", "_k"], "left")
    segs = segs.withColumn("missing_units", F.col("_s1") + F.coalesce("_movement", F.lit(0)) - F.col("_s2"))
    receipts = moves.filter(F.col("_receipt") & (F.col("units_transferred") > 0)).select(
        "event_id", "node_id", "product_id", "event_timestamp", "units_transferred", F.col("_seg").alias("_k")
    )
    hit = receipts.join(segs, ["node_id", "_k"], "inner").filter(F.col("missing_units") >= F.col("units_transferred"))
    return hit.select(
        "event_id", "node_id", "product_id", "event_timestamp", "units_transferred", "segment_start", "segment_end",
        F.col("missing_units").cast("bigint").alias("missing_units"),
    )


def unmatched_transfers(silver: DataFrame, dispatches: DataFrame, window_hours: int = 48) -> DataFrame:
    """Receipts with no dispatch of the same product from the source to the
    receiver within the window before the receipt.

    Instead of a range join, each receipt looks up the latest dispatch of its
    (source, destination, product) at or before its own time; it is matched when
    that dispatch is inside the window.
    """
    keys = ["_src", "_dst", "_pid"]
    rec = silver.filter((F.col("event_type") == INBOUND) & F.col("event_timestamp").isNotNull()).select(
        "event_id", "node_id", "source_node", "product_id", "event_timestamp", "units_transferred",
        F.col("source_node").alias("_src"), F.col("node_id").alias("_dst"), F.col("product_id").alias("_pid"),
        F.lit(1).alias("_kind"),
    )
    dis = dispatches.filter(F.col("dispatched_at").isNotNull()).select(
        F.col("source_node_id").alias("_src"), F.col("destination_node_id").alias("_dst"), F.col("product_id").alias("_pid"),
        F.col("dispatched_at").alias("event_timestamp"), F.col("dispatched_at").alias("_at"), F.lit(0).alias("_kind"),
    )
    u = rec.unionByName(dis, allowMissingColumns=True)
    looked = last_matching(
        u, keys, [F.col("event_timestamp"), F.col("_kind")], F.col("_kind") == 0, ["_at"],
        hour_bucket("event_timestamp"), prefix="_last",
    ).filter(F.col("_kind") == 1)
    lo = F.col("event_timestamp") - F.make_dt_interval(F.lit(0), F.lit(window_hours))
    matched = false_if_null(
        F.col("node_id").isNotNull() & F.col("source_node").isNotNull() & F.col("product_id").isNotNull() & (F.col("_last_at") >= lo)
    )
    return looked.filter(~matched).select(
        "event_id", "node_id", "source_node", "product_id", "event_timestamp", "units_transferred"
    )


# ---------------------------------------------------------------- id and demand tells

def id_lifespans(typed: DataFrame) -> DataFrame:
    d = typed.filter(F.col("product_id").isNotNull() & F.col("event_timestamp").isNotNull())
    return d.groupBy("product_id").agg(
        F.to_date(F.min("event_timestamp")).alias("first_date"),
        F.to_date(F.max("event_timestamp")).alias("last_date"),
        F.count(F.lit(1)).alias("events"),
    )


def sku_succession(typed: DataFrame, params: Params = DEFAULTS, margin_days: int = 7) -> DataFrame:
    """Pairs of an id that stops and a different id that starts the same or the next day."""
    life = id_lifespans(typed)
    start, end = date_lit(params.start), date_lit(params.end)
    stops = life.filter(F.col("last_date") < F.date_sub(end, margin_days)).select(
        F.col("product_id").alias("old_id"), F.col("last_date").alias("old_last_date"), F.col("events").alias("old_events"),
        F.explode(F.array(F.col("last_date"), F.date_add(F.col("last_date"), 1))).alias("_d"),
    )
    starts = life.filter(F.col("first_date") > F.date_add(start, margin_days)).select(
        F.col("product_id").alias("new_id"), F.col("first_date").alias("new_first_date"), F.col("events").alias("new_events"),
        F.col("first_date").alias("_d"),
    )
    pairs = stops.join(starts, "_d", "inner").filter(F.col("old_id") != F.col("new_id"))
    return pairs.select("old_id", "new_id", "old_last_date", "new_first_date", "old_events", "new_events")


def zscore_outliers(bronze: DataFrame, products: DataFrame, nodes: DataFrame, z: float = 4.0, share: float = 3.0) -> DataFrame:
    """Sales far from their (store, category) norm, or above a share of store capacity."""
    cat = products.select("product_id", "category").dropDuplicates(["product_id"])
    sales = bronze.filter((F.col("event_type") == SALE) & F.col("units_sold").isNotNull()).join(cat, "product_id", "inner")
    sales = sales.withColumn("_gk", group_key(["node_id", "category"]))
    stats = sales.groupBy("_gk").agg(F.avg("units_sold").alias("_mean"), F.stddev_samp("units_sold").alias("_std"))
    cap = nodes.select("node_id", "capacity_units").dropDuplicates(["node_id"])
    d = sales.join(stats, "_gk", "left").join(cap, "node_id", "left")
    zs = F.when(F.col("_std").isNull() | (F.col("_std") == 0), F.lit(None).cast("double")).otherwise(
        (F.col("units_sold") - F.col("_mean")) / F.col("_std")
    )
    limit = F.lit(share) * F.col("capacity_units") / F.lit(100.0)
    d = d.withColumns({"zscore": zs, "capacity_limit": limit})
    over = false_if_null(F.col("units_sold") > F.col("capacity_limit"))
    d = d.withColumn("over_capacity", over)
    return d.filter(false_if_null(F.col("zscore") > z) | F.col("over_capacity")).select(
        "event_id", "node_id", "product_id", "category", "units_sold", "zscore", "capacity_limit", "over_capacity"
    )


def peer_demand_divergence(silver: DataFrame, nodes: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Store-weeks whose sales fell while the other stores of the same hub sold more."""
    from ledgerlens.operators.profiles import week_start

    first_monday = F.trunc(date_lit(params.start), "week")
    last_monday = F.trunc(date_lit(params.end), "week")
    # Stores without a hub have no peers.
    stores = (
        nodes.filter((F.col("node_type") == "darkstore") & F.col("parent_node_id").isNotNull())
        .select("node_id", F.col("parent_node_id").alias("hub_id"))
        .dropDuplicates(["node_id"])
    )
    weeks = silver.sparkSession.range(1).select(
        F.explode(F.sequence(first_monday, last_monday, F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    )
    weeks = weeks.filter(F.col("week_start") >= date_lit(params.start))
    sales = silver.filter((F.col("event_type") == SALE) & F.col("units_sold").isNotNull() & F.col("event_timestamp").isNotNull())
    weekly = sales.groupBy("node_id", week_start(F.col("event_timestamp")).alias("week_start")).agg(F.sum("units_sold").alias("_u"))
    grid = stores.crossJoin(weeks).join(weekly, ["node_id", "week_start"], "left").withColumn(
        "own_units", F.coalesce("_u", F.lit(0)).cast("bigint")
    )
    hub_tot = grid.groupBy("hub_id", "week_start").agg(F.sum("own_units").alias("_hub"))
    g = grid.join(hub_tot, ["hub_id", "week_start"], "left").withColumn("peer_units", F.col("_hub") - F.col("own_units"))
    w = Window.partitionBy("node_id").orderBy("week_start")
    g = g.withColumns({"own_prev_units": F.lag("own_units").over(w), "peer_prev_units": F.lag("peer_units").over(w)})
    hit = g.filter(
        F.col("own_prev_units").isNotNull() & (F.col("own_units") < F.col("own_prev_units")) & (F.col("peer_units") > F.col("peer_prev_units"))
    )
    return hit.select(
        "node_id", "hub_id", "week_start", "own_units", "own_prev_units",
        F.col("peer_units").cast("bigint").alias("peer_units"), F.col("peer_prev_units").cast("bigint").alias("peer_prev_units"),
    )


def _arrival_known(cutoff) -> F.Column:
    """Arrival = event time + lag hours (NULL lag as 0) is not after the cutoff."""
    lag = F.coalesce(F.col("processing_lag_hours"), F.lit(0.0))
    hours_left = F.timestamp_diff("MICROSECOND", F.col("event_timestamp"), ntz(cutoff)) / F.lit(3.6e9)
    return false_if_null(lag <= hours_left)


def as_known_at(silver: DataFrame, cutoff=None, params: Params = DEFAULTS) -> DataFrame:
    """Daily sales as known at a cutoff beside the final totals."""
    cutoff = cutoff or params.end
    s = silver.filter((F.col("event_type") == SALE) & F.col("event_timestamp").isNotNull())
    units = F.coalesce(F.col("units_sold"), F.lit(0))
    known = _arrival_known(cutoff)
    lag = F.col("processing_lag_hours")
    return s.groupBy(F.to_date("event_timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("final_rows"),
        F.sum(units).cast("bigint").alias("final_units"),
        F.count_if(known).alias("known_rows"),
        F.coalesce(F.sum(F.when(known, units)), F.lit(0)).cast("bigint").alias("known_units"),
        F.count_if(lag > 24).alias("late_rows"),
        F.count_if(lag > 48).alias("very_late_rows"),
    )


def arrival_class(params: Params = DEFAULTS) -> F.Column:
    """'on_time', 'late' (lag over 24 h) or 'very_late' (over 48 h)."""
    lag = F.col("processing_lag_hours")
    return F.when(lag > 48, F.lit("very_late")).when(lag > 24, F.lit("late")).otherwise(F.lit("on_time"))


def sales_by_arrival(silver: DataFrame) -> DataFrame:
    """Sales with their ``arrival_class``, the column to partition by so that very late uploads lie apart."""
    return silver.filter(F.col("event_type") == SALE).withColumn("arrival_class", arrival_class())


def price_step_change(invoices: DataFrame, products: DataFrame, ratio: float = 1.10) -> DataFrame:
    """First date on which a product's revenue per unit steps above ``ratio`` times its base price.

    Copies of an invoice line count once; lines without units or revenue are left out. Revenue per unit is taken per
    product and day over all stores. A step is a day above the limit whose previous day with lines was not, so a
    product's first day is never one.
    """
    lines = invoices.filter((F.col("units_billed") > 0) & F.col("revenue").isNotNull()).dropDuplicates(["invoice_line_id"])
    daily = lines.groupBy("product_id", F.to_date("billed_at").alias("step_date")).agg(
        (F.sum("revenue") / F.sum("units_billed")).alias("unit_revenue")
    )
    w = Window.partitionBy("product_id").orderBy("step_date")
    d = daily.join(products.select("product_id", "base_price"), "product_id").withColumn("unit_revenue_before", F.lag("unit_revenue").over(w))
    limit = F.lit(ratio) * F.col("base_price")
    steps = d.filter((F.col("unit_revenue") > limit) & (F.col("unit_revenue_before") <= limit))
    first = F.min(F.struct("step_date", "base_price", "unit_revenue_before", "unit_revenue")).alias("first")
    return steps.groupBy("product_id").agg(first).select("product_id", "first.*")


def midnight_share(bronze: DataFrame) -> DataFrame:
    """Each scanner's share of events stamped at midnight, and how it compares with the share of all scanners."""
    timed = bronze.filter(F.col("event_timestamp").isNotNull())
    at_midnight = F.count_if(F.date_format("event_timestamp", "HH:mm:ss") == "00:00:00")
    each = timed.groupBy("node_id", "device_id").agg(F.count(F.lit(1)).alias("events"), at_midnight.alias("midnight_events"))
    whole = each.agg((F.sum("midnight_events") / F.sum("events")).alias("_all"))
    share = F.col("midnight_events") / F.col("events")
    return each.crossJoin(whole).select(
        "node_id", "device_id", "events", "midnight_events", share.alias("midnight_share"),
        F.try_divide(share, F.col("_all")).alias("lift"),
    )


def snapshot_completeness(silver: DataFrame, nodes: DataFrame, params: Params = DEFAULTS, expected: int = 4) -> DataFrame:
    """Stock counts seen per store and day against those scheduled, telling missed counts from full blackouts."""
    snapshot = F.col("event_type") == SNAPSHOT
    seen = silver.groupBy("node_id", F.to_date("event_timestamp").alias("event_date")).agg(
        (F.count_distinct(F.when(snapshot, F.col("event_id"))) + F.count_if(snapshot & F.col("event_id").isNull())).alias("_seen"),
        F.count_if(~F.coalesce(snapshot, F.lit(False))).alias("_other"),
    )
    days = expected_store_days(nodes, params).select("node_id", "event_date").join(seen, ["node_id", "event_date"], "left")
    counts = F.coalesce("_seen", F.lit(0)).cast("int")
    return days.select(
        "node_id", "event_date", counts.alias("snapshots"),
        F.greatest(F.lit(expected) - counts, F.lit(0)).cast("int").alias("missing_snapshots"),
        F.coalesce("_other", F.lit(0)).cast("bigint").alias("other_events"),
        F.when(F.col("_seen").isNull(), "blackout").when(counts >= expected, "complete").otherwise("incomplete").alias("status"),
    )
