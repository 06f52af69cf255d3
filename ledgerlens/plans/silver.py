"""Silver layer: repair drifted clocks and smeared lags, quarantine bad times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.params import DEFAULTS, Params
from ledgerlens.plans.bronze import BRONZE_COLUMNS

SILVER_COLUMNS = BRONZE_COLUMNS + ["event_timestamp_raw", "ts_correction_applied", "ts_quarantined"]
DRIFT_LABEL = "utc_to_ist_plus_5h30m"


def correct_clock_drift(ev: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Drift-flagged rows get the offset added; the original time is kept."""
    drift = F.col("flag_utc_drift")
    shifted = F.col("event_timestamp") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(params.drift_offset_minutes))
    return ev.withColumns(
        {
            "event_timestamp_raw": F.col("event_timestamp"),
            "event_timestamp": F.when(drift, shifted).otherwise(F.col("event_timestamp")),
            "ts_correction_applied": F.when(drift, F.lit(DRIFT_LABEL)).otherwise(F.lit("none")),
        }
    )


def quarantine_timestamps(ev: DataFrame) -> DataFrame:
    """``ts_quarantined``: future, heartbeat or midnight times; the time itself stays."""
    return ev.withColumn(
        "ts_quarantined", F.col("flag_future_timestamp") | F.col("flag_batch_heartbeat") | F.col("flag_midnight_rollover")
    )


def impute_lag(ev: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Smeared lags become the node's median over trustworthy lags, else the fallback.

    The medians table has one row per node and is broadcast. Its size is not known
    when the join is planned, so without the hint all events would be shuffled.
    """
    trusted = ~F.col("flag_extreme_lag") & ~F.col("flag_lag_smear") & F.col("processing_lag_hours").isNotNull()
    medians = ev.filter(trusted).groupBy(F.col("node_id").alias("_node")).agg(F.median("processing_lag_hours").alias("_node_lag"))
    d = ev.join(F.broadcast(medians), F.col("node_id").eqNullSafe(F.col("_node")), "left")
    lag = F.when(F.col("flag_lag_smear"), F.coalesce(F.col("_node_lag"), F.lit(params.lag_fallback))).otherwise(
        F.col("processing_lag_hours")
    )
    return d.withColumn("processing_lag_hours", lag).drop("_node", "_node_lag")


def silver_events(bronze: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Bronze rows with the three repairs applied (46 columns)."""
    ev = quarantine_timestamps(correct_clock_drift(bronze, params))
    return impute_lag(ev, params).select(*SILVER_COLUMNS)
