"""The trusted event table: every repair in one fixed order, and the true day of events with broken clocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import false_if_null
from ledgerlens.functions.windows import bucket_with_reach
from ledgerlens.operators.repairs import current_sku, deflated, double_converted, outlier_limit, rounded
from ledgerlens.params import DEFAULTS, SALE, SNAPSHOT, Params

EVENT_COLUMNS = [
    "event_id", "event_type", "event_timestamp", "node_id", "device_id", "product_id", "units_sold", "units_rto",
    "units_transferred", "source_node", "destination_node", "stock_on_hand", "rto_reason", "processing_lag_hours",
    "session_id", "ts_quarantined",
]
VALUE_MARKS = ["double_conversion_fixed", "rto_reason_imputed", "case_converted", "gst_deflated", "sku_migrated", "stock_adjustment_error"]
REPEAT_KEYS = ["node_id", "product_id", "session_id", "units_sold", "units_rto", "units_transferred"]


def drop_repeats(events: DataFrame, gap_seconds: float = 1.0) -> DataFrame:
    """Drop each row less than the gap after the row before it, dropped or not, among rows of the same store, product,
    session and quantities. Of identical rows one stays; rows without a time all stay.
    """
    gap_us = round(gap_seconds * 1_000_000)
    order = ["event_timestamp", "event_id", *[c for c in events.columns if c not in ("event_timestamp", "event_id")]]
    d = bucket_with_reach(events, "event_timestamp", gap_us, F.col("event_id"), "_hour", "_own")
    # The hour comes first because a number that tells most rows apart sorts much faster than text.
    before = F.lag("event_timestamp").over(Window.partitionBy("_hour", *REPEAT_KEYS).orderBy(*order))
    repeat = false_if_null(F.timestamp_diff("MICROSECOND", before, F.col("event_timestamp")) < gap_us)
    return d.withColumn("_repeat", repeat).filter((F.col("_own") == 1) & ~F.col("_repeat")).select(*events.columns)


def repair_values(silver_with_cohorts: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Repair clocks that were converted twice, drop repeats, then repair reasons, case counts, taxed quantities, retired
    product ids and negative stock. A mark column per repair tells the rows it changed.
    """
    twice = double_converted(params)
    ts = F.col("event_timestamp")
    shift = F.make_dt_interval(F.lit(0), F.lit(params.double_conversion_hours))
    flags = ["flag_null_rto_reason", "flag_uom_mismatch", "flag_gst_drift"]
    d = silver_with_cohorts.withColumn("double_conversion_fixed", twice).select(
        *[F.when(F.col("double_conversion_fixed"), ts - shift).otherwise(ts).alias(c) if c == "event_timestamp" else F.col(c) for c in EVENT_COLUMNS],
        "double_conversion_fixed", *flags,
    )
    d = drop_repeats(d, params.near_duplicate_seconds)
    product, migrated = current_sku(params.sku_aliases)
    negative = false_if_null(F.col("stock_on_hand") < 0)
    units, moved, reason = F.col("units_sold"), F.col("units_transferred"), F.col("rto_reason")
    return d.withColumns(
        {
            "rto_reason": F.when(F.col("flag_null_rto_reason"), "unknown").otherwise(reason),
            "units_transferred": F.when(F.col("flag_uom_mismatch"), moved * params.case_size).otherwise(moved),
            "units_sold": F.when(F.col("flag_gst_drift"), deflated(units, params.gst_rate)).otherwise(units),
            "product_id": product,
            "stock_on_hand": F.when(negative, 0).otherwise(F.col("stock_on_hand")),
            "rto_reason_imputed": F.col("flag_null_rto_reason"),
            "case_converted": F.col("flag_uom_mismatch"),
            "gst_deflated": F.col("flag_gst_drift"),
            "sku_migrated": migrated,
            "stock_adjustment_error": negative,
        }
    ).select(*EVENT_COLUMNS, *VALUE_MARKS)


def cap_and_round(repaired: DataFrame, k: float = 3.0, places: int = 2) -> DataFrame:
    """Cap sales above the mean plus ``k`` deviations of all repaired sales and round lags to ``places`` decimals.

    Reads its input twice.
    """
    units, lag = F.col("units_sold"), F.col("processing_lag_hours")
    over = false_if_null((F.col("event_type") == SALE) & (units > F.col("_limit")))
    lag_rounded, lag_fixed = rounded(lag, places)
    return repaired.crossJoin(outlier_limit(repaired, k).toDF("_limit")).withColumns(
        {
            "units_sold": F.when(over, F.floor("_limit").cast("bigint")).otherwise(units),
            "processing_lag_hours": lag_rounded,
            "outlier_capped": over,
            "precision_fixed": lag_fixed,
        }
    ).select(*EVENT_COLUMNS, *VALUE_MARKS, "outlier_capped", "precision_fixed")


def session_day(session_id: Column) -> Column:
    """The date in a session id like ``SES_<node>_<yyyyMMdd>_<tag>``: its last part that is eight digits and a real date."""
    def day(part: Column) -> Column:
        text = F.concat_ws("-", F.substring(part, 1, 4), F.substring(part, 5, 2), F.substring(part, 7, 2))
        return F.when(part.rlike(r"\A[0-9]{8}\z"), text.try_cast("date"))

    return F.try_element_at(F.array_compact(F.transform(F.split(session_id, "_"), day)), F.lit(-1))


def scheduled_slot(session_id: Column) -> Column:
    """The time ``HHmm`` that a stock count was scheduled for, from a session id ending in ``_SNAP_HHmm``; else NULL."""
    slot = F.regexp_extract(session_id, r"_SNAP_((?:[01][0-9]|2[0-3])[0-5][0-9])\z", 1)
    return F.when(slot != "", slot)


def event_time_recovery(silver: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The day of every event, and its time where something tells it.

    ``time_source`` says what was trusted: the ``clock`` when it is not quarantined and agrees with the session's date,
    the scheduled ``slot`` of a stock count, the date of the ``session`` alone, or ``none``. Columns named in ``carry`` are
    kept after the others.
    """
    ts, session = F.col("event_timestamp"), F.col("_session_date")
    slot = scheduled_slot(F.col("session_id"))
    slot_time = F.concat(session.cast("string"), F.lit(" "), F.substring(slot, 1, 2), F.lit(":"), F.substring(slot, 3, 2), F.lit(":00"))
    source = (
        F.when(~F.col("ts_quarantined") & ts.isNotNull() & (session.isNull() | (session == F.to_date(ts))), "clock")
        .when((F.col("event_type") == SNAPSHOT) & session.isNotNull() & slot.isNotNull(), "slot")
        .when(session.isNotNull(), "session")
        .otherwise("none")
    )
    d = silver.withColumn("_session_date", session_day(F.col("session_id"))).withColumn("time_source", source)
    recovered = F.when(F.col("time_source") == "clock", ts).when(F.col("time_source") == "slot", slot_time.try_cast("timestamp_ntz"))
    return d.withColumn("recovered_time", recovered).select(
        "event_id", "event_type", "node_id", "session_id", "event_timestamp", "recovered_time",
        F.coalesce(F.to_date("recovered_time"), session).alias("event_date"), "time_source", *carry,
    )
