"""Anomaly flags over bronze events.

Row-local flags are pure column expressions.  The cross-row flags are designed
so that no single task has to hold a whole store-product history:

* duplicates shuffle once on (node, product, type, hour); a row's predecessor
  within the gap is either in its own hour or at the very end of the hour
  before, whose last rows are sent along;
* bronze takes the medians behind the tax flag in that same shuffle: the sales
  they need lie together by (node, product), except for pairs with very many;
* elsewhere medians use Spark's exact ``median``, whose partial aggregation keeps a value
  -> count map per group, so a hot key collapses to its distinct quantities
  before the shuffle;
* the out-of-order test uses the bucketed ``previous_row``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import false_if_null, ntz
from ledgerlens.functions.windows import GK, HOT_KEY_ROWS, bucket_with_reach, group_key, hour_bucket, previous_row
from ledgerlens.params import DEFAULTS, INBOUND, LATERAL, RETURN, SALE, Params

EVENT_FLAGS = [
    "flag_utc_drift", "flag_future_timestamp", "flag_batch_heartbeat", "flag_midnight_rollover",
    "flag_lag_smear", "flag_extreme_lag", "flag_schema_poison_units", "flag_decimal_separator",
    "flag_null_rto_reason", "flag_uom_mismatch", "flag_ghost_inventory", "flag_exact_duplicate",
    "flag_near_duplicate", "flag_reverse_logistics_void", "flag_lateral_orphan", "flag_negative_stock",
    "flag_gst_drift", "flag_sku_migration", "flag_fat_finger", "flag_late_arriving", "flag_out_of_order",
]
CROSS_ROW_FLAGS = ["flag_exact_duplicate", "flag_near_duplicate", "flag_gst_drift", "flag_out_of_order"]
ROW_LOCAL_FLAGS = [f for f in EVENT_FLAGS if f not in CROSS_ROW_FLAGS]

CLOCK_FLAGS = ["flag_utc_drift", "flag_future_timestamp", "flag_batch_heartbeat", "flag_midnight_rollover"]
LAG_FLAGS = ["flag_lag_smear", "flag_extreme_lag", "flag_decimal_separator", "flag_late_arriving"]
QUANTITY_FLAGS = [
    "flag_schema_poison_units", "flag_fat_finger", "flag_uom_mismatch", "flag_ghost_inventory",
    "flag_negative_stock", "flag_reverse_logistics_void", "flag_null_rto_reason", "flag_lateral_orphan",
    "flag_sku_migration",
]

# Duplicates are looked for among rows equal in these columns; ``_sb`` is their bucket. It comes first because a number
# that tells most rows apart sorts much faster than text.
NEIGHBOURS = ["_sb", "node_id", "product_id", "event_type"]


def _time_is(ts: Column, h: int, m: int, s: int) -> Column:
    return (F.hour(ts) == h) & (F.minute(ts) == m) & (F.second(ts) == s)


def clock_flag_exprs(params: Params = DEFAULTS) -> dict[str, Column]:
    """Needs ``dev_dead_clock``, ``dev_slow`` and ``dev_old_firmware``."""
    ts = F.col("event_timestamp")
    return {
        "flag_utc_drift": false_if_null(F.col("dev_dead_clock") & (ts < ntz(params.start))),
        "flag_future_timestamp": false_if_null(ts > ntz(params.end)),
        "flag_batch_heartbeat": false_if_null(F.col("dev_slow") & _time_is(ts, 23, 59, 59)),
        "flag_midnight_rollover": false_if_null(F.col("dev_old_firmware") & _time_is(ts, 0, 0, 0)),
    }


def lag_flag_exprs(params: Params = DEFAULTS) -> dict[str, Column]:
    """Needs ``dev_slow``.  NaN lags compare above every number (Spark semantics)."""
    lag = F.col("processing_lag_hours")
    return {
        "flag_lag_smear": false_if_null(lag == F.lit(params.lag_smear_value)),
        "flag_extreme_lag": false_if_null(lag > F.lit(params.extreme_lag_hours)),
        "flag_decimal_separator": false_if_null(F.col("processing_lag_hours_raw").contains(",")),
        "flag_late_arriving": false_if_null(
            F.col("dev_slow") & (lag >= F.lit(params.late_lag_low)) & (lag <= F.lit(params.late_lag_high))
        ),
    }


def quantity_flag_exprs(params: Params = DEFAULTS) -> dict[str, Column]:
    """Needs ``prod_email_manual``."""
    t = F.col("event_type")
    sold, stock, rto = F.col("units_sold"), F.col("stock_on_hand"), F.col("units_rto")
    aliases = list(params.sku_aliases)
    return {
        "flag_schema_poison_units": false_if_null(F.upper(F.col("units_sold_raw")).contains("UNITS")),
        "flag_fat_finger": false_if_null(sold == F.lit(params.fat_finger_value)),
        "flag_uom_mismatch": false_if_null(
            (t == INBOUND) & F.col("prod_email_manual") & (F.col("units_transferred") < params.uom_below)
        ),
        "flag_ghost_inventory": false_if_null(
            (t == SALE) & (F.coalesce(sold, F.lit(0)) > F.coalesce(stock, F.lit(0)) + F.lit(params.ghost_buffer))
        ),
        "flag_negative_stock": false_if_null(stock < 0),
        "flag_reverse_logistics_void": false_if_null(
            (t == RETURN) & (rto >= params.void_units) & (stock <= params.void_stock)
        ),
        "flag_null_rto_reason": false_if_null((t == RETURN) & (rto > 0) & F.col("rto_reason").isNull()),
        "flag_lateral_orphan": false_if_null((t == LATERAL) & (F.col("source_node") == params.orphan_source)),
        "flag_sku_migration": false_if_null(F.col("product_id").isin(aliases)) if aliases else F.lit(False),
    }


def row_local_flags(events: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """The 17 flags that need only the row and its cohorts."""
    exprs = {**clock_flag_exprs(params), **lag_flag_exprs(params), **quantity_flag_exprs(params)}
    return events.withColumns({name: exprs[name] for name in ROW_LOCAL_FLAGS})


def duplicate_flags(events: DataFrame, params: Params = DEFAULTS, tiebreak: list[str] | None = None) -> DataFrame:
    """Add ``flag_exact_duplicate`` and ``flag_near_duplicate`` without dropping rows.

    Exact: two or more rows equal in (node, product, type, time, units_sold),
    NULL equal to NULL.  Near: within (node, product, type) ordered by time, the
    gap to the previous row is under the gap (zero included); the first row and
    rows without a time are false.
    """
    placed = bucket_with_reach(events, "event_timestamp", _gap_us(params), F.col("units_sold"), "_sb", "_self")
    return _duplicates(placed, params, tiebreak).filter(F.col("_self") == 1).drop("_sb", "_self")


def _gap_us(params: Params) -> int:
    return int(round(params.near_duplicate_seconds * 1_000_000))


def _duplicates(placed: DataFrame, params: Params, tiebreak: list[str] | None = None) -> DataFrame:
    """The duplicate flags of rows in their buckets ``_sb``, copies (``_self`` 0) included."""
    tiebreak = tiebreak or [c for c in ("event_id", "units_sold", "stock_on_hand", "device_id") if c in placed.columns]
    ts = F.col("event_timestamp")
    w_near = Window.partitionBy(*NEIGHBOURS).orderBy("event_timestamp", "_self", *tiebreak)
    w_exact = Window.partitionBy(*NEIGHBOURS, "event_timestamp", "units_sold")
    prev_ts = F.lag("event_timestamp").over(w_near)
    return placed.withColumns(
        {
            "flag_near_duplicate": false_if_null(F.timestamp_diff("MICROSECOND", prev_ts, ts) < F.lit(_gap_us(params))),
            "flag_exact_duplicate": F.sum("_self").over(w_exact) > 1,
        }
    )


def cross_row_flags(events: DataFrame, params: Params = DEFAULTS, hot_rows: int | None = None) -> DataFrame:
    """The flags of ``duplicate_flags`` and ``gst_drift`` with one shuffle of the events for both.

    Sales that the tax flag can hit lie together by store and product, so their median is taken where their duplicates are
    found; all other rows lie by hour. Pairs of store and product with more such sales than one task should hold lie by
    hour too. Their medians, at most one per ``hot_rows`` rows, are taken before and sent to every task.
    """
    d = events.withColumns({"_taxable": false_if_null(F.col("event_type") == SALE) & F.col("prod_sftp_xml"), GK: group_key(["node_id", "product_id"])})
    pairs = d.filter("_taxable").groupBy(GK).agg(F.count(F.lit(1)).alias("_rows"), F.median("units_sold").alias("_hot_median"))
    medians = pairs.filter(F.col("_rows") > (HOT_KEY_ROWS if hot_rows is None else hot_rows)).drop("_rows")
    d = d.join(F.broadcast(medians.withColumn("_hot", F.lit(True))), GK, "left").drop(GK)
    d = d.withColumn("_together", F.col("_taxable") & F.col("_hot").isNull())
    placed = bucket_with_reach(d, "event_timestamp", _gap_us(params), F.col("units_sold"), "_sb", "_self", together=F.col("_together"))
    median = F.median(F.when(F.col("_together"), F.col("units_sold"))).over(Window.partitionBy(*NEIGHBOURS))
    above = F.col("units_sold") > F.lit(params.gst_ratio) * F.coalesce(median, F.col("_hot_median"))
    flagged = _duplicates(placed, params).withColumn("flag_gst_drift", false_if_null(F.col("_taxable") & above))
    return flagged.filter(F.col("_self") == 1).drop("_sb", "_self", "_taxable", "_together", "_hot", "_hot_median")


def gst_drift(events: DataFrame, params: Params = DEFAULTS, all_sales: bool = False) -> DataFrame:
    """Add ``flag_gst_drift`` (and ``median_units_sold`` when ``all_sales``).

    The median of a (node, product) is taken over its sales with a quantity.
    Medians are only taken where they are used: for XML-feed sales for the flag
    alone, for every sale when the medians are reported.
    """
    is_sale = false_if_null(F.col("event_type") == SALE)
    need = is_sale if all_sales else is_sale & F.col("prod_sftp_xml")
    d = events.withColumn("_need", need)
    median_rows = is_sale & F.col("units_sold").isNotNull()
    if not all_sales:
        median_rows = median_rows & F.col("prod_sftp_xml")
    medians = (
        d.filter(median_rows)
        .groupBy(group_key(["node_id", "product_id"]).alias("_gk"))
        .agg(F.median("units_sold").alias("median_units_sold"))
    )
    d = d.withColumn("_gk", group_key(["node_id", "product_id"])).join(medians, "_gk", "left")
    above = F.col("prod_sftp_xml") & (F.col("units_sold") > F.lit(params.gst_ratio) * F.col("median_units_sold"))
    out = d.withColumns(
        {
            "flag_gst_drift": false_if_null(F.col("_need") & above),
            "median_units_sold": F.when(F.col("_need"), F.col("median_units_sold")),
        }
    ).drop("_gk", "_need")
    return out if all_sales else out.drop("median_units_sold")


def out_of_order(events: DataFrame) -> DataFrame:
    """Add ``flag_out_of_order``: a sale directly after a transfer of the same
    (node, product) in event time whose stock is below the transfer's stock
    minus the units sold.  Needs ``row_hash`` as the last tie-break."""
    ok = F.col("product_id").isNotNull() & F.col("event_timestamp").isNotNull() & F.col("stock_on_hand").isNotNull()
    d = events.withColumn("_ordered", ok)
    ordered = previous_row(
        d.filter("_ordered"),
        keys=["node_id", "product_id"],
        order=[F.col("event_timestamp"), F.col("event_id"), F.col("row_hash")],
        carry=["event_type", "stock_on_hand"],
        bucket=hour_bucket("event_timestamp"),
        prefix="_prev_",
    )
    ordered = ordered.withColumn(
        "flag_out_of_order",
        false_if_null(
            (F.col("event_type") == SALE)
            & F.col("_prev_event_type").isin(INBOUND, LATERAL)
            & (F.col("stock_on_hand") < F.col("_prev_stock_on_hand") - F.col("units_sold"))
        ),
    ).drop("_prev_event_type", "_prev_stock_on_hand")
    rest = d.filter(~F.col("_ordered")).withColumn("flag_out_of_order", F.lit(False))
    return ordered.unionByName(rest).drop("_ordered")


def flag_rollup(df: DataFrame, flags: list[str]) -> DataFrame:
    """``any_flag`` = OR of the flags, ``flag_count`` = how many are true."""
    any_flag = F.lit(False)
    count = F.lit(0)
    for f in flags:
        any_flag = any_flag | F.col(f)
        count = count + F.col(f).cast("int")
    return df.withColumns({"any_flag": any_flag, "flag_count": count.cast("int")})
