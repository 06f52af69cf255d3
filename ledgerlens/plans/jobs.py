"""Runnable jobs: each reads the source tables of one data folder and returns a DataFrame.

``data_dir`` holds one ``<table>.parquet`` per source table.  Jobs are lazy:
they build the plan and the caller decides when to run it (``write``,
``collect``).  Each job builds the layers it needs from the sources, so it can
run on its own.  To reuse layers that are already written, pass
``SourceTables(spark, data_dir, layers=root)`` in place of ``data_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import false_if_null
from ledgerlens.operators import cohorts as co
from ledgerlens.operators import event_flags as ef
from ledgerlens.operators import nodes as nd
from ledgerlens.operators.typing import TYPED_COLUMNS, event_lineage, split_rejects, typed_events
from ledgerlens.params import DEFAULTS, SALE, Params
from ledgerlens.plans import bronze as br
from ledgerlens.plans import silver as sv
from ledgerlens.sources.tables import SourceTables, layer_write


def _tables(spark: SparkSession, data_dir: str | SourceTables) -> SourceTables:
    return data_dir if isinstance(data_dir, SourceTables) else SourceTables(spark, data_dir)


def _bronze(t: SourceTables, params: Params = DEFAULTS, run_ts: dt.datetime | None = None) -> br.BronzeResult:
    if t.layers:
        return br.BronzeResult(t.layer("bronze", "events"), t.layer("bronze", "rejected_events"), typed_events(t.scan_events))
    return br.bronze_ingest(t.scan_events, t.dim_scanner, t.dim_product, t.dim_supplier, params, run_ts)


def _silver(t: SourceTables, params: Params = DEFAULTS, run_ts: dt.datetime | None = None) -> DataFrame:
    return t.layer("silver", "events") if t.layers else sv.silver_events(_bronze(t, params, run_ts).events, params)


def _kept(t: SourceTables) -> DataFrame:
    """The rows of bronze with their typed columns only, for jobs that read no flag."""
    return t.layer("bronze", "events") if t.layers else split_rejects(typed_events(t.scan_events))[0]


def _written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in a fresh folder under the shared
    checkpoint folder and read back, for jobs that read it in several branches:
    each branch then scans the table instead of recomputing its shuffles."""
    import os
    import uuid

    from ledgerlens.session import checkpoint_dir

    path = os.path.join(checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def _layer_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ledgerlens"


def _silver_table(t: SourceTables, params: Params = DEFAULTS) -> DataFrame:
    return _silver(t, params) if t.layers else _written(t.spark, _silver(t, params), "silver")


def _movements(t: SourceTables, params: Params = DEFAULTS) -> DataFrame:
    """Silver without its flags, for jobs that follow stock. They cost most of silver, so only the rest is built and written."""
    from ledgerlens.operators.repaired import EVENT_COLUMNS

    if t.layers:
        return _silver(t, params).select(*EVENT_COLUMNS)
    return _written(t.spark, sv.impute_lag(_timed(t, params), params).select(*EVENT_COLUMNS), "movements")


def _timed(t: SourceTables, params: Params = DEFAULTS) -> DataFrame:
    """Kept events with the corrected times of silver and its clock and lag flags. No row is shuffled for them."""
    flagged = _kept_with_cohorts(t, params).withColumns({**ef.clock_flag_exprs(params), **ef.lag_flag_exprs(params)})
    return sv.quarantine_timestamps(sv.correct_clock_drift(flagged, params))


def _repairable(t: SourceTables, params: Params = DEFAULTS) -> DataFrame:
    """Silver with only those flags that repairs go by. No rows are shuffled for them but the sales that the tax flag can hit."""
    from ledgerlens.operators.repaired import EVENT_COLUMNS

    if t.layers:
        return _silver(t, params)
    quantity = ef.quantity_flag_exprs(params)
    marks = ["flag_null_rto_reason", "flag_uom_mismatch"]
    rows = sv.impute_lag(_timed(t, params).withColumns({flag: quantity[flag] for flag in marks}), params)
    taxable = false_if_null(F.col("event_type") == SALE) & F.col("prod_sftp_xml")
    every = ef.gst_drift(rows.filter(taxable), params).unionByName(rows.filter(~taxable).withColumn("flag_gst_drift", F.lit(False)))
    return every.select(*EVENT_COLUMNS, *marks, "flag_gst_drift", "flag_midnight_rollover")


def _repaired(t: SourceTables, silver: DataFrame, params: Params = DEFAULTS, sales_only: bool = False) -> DataFrame:
    """Repaired events. The outlier threshold needs all sales, so the rows are written before it is taken.

    Repeats are told among rows of all types, so only what is written can be limited to sales.
    """
    from ledgerlens.operators.repaired import cap_and_round, repair_values

    rows = repair_values(br.with_cohorts(silver, t.dim_scanner, t.dim_product, t.dim_supplier, params), params)
    rows = rows.filter(F.col("event_type") == SALE) if sales_only else rows
    return cap_and_round(_written(t.spark, rows, "repaired"))


def _kept_with_cohorts(t: SourceTables, params: Params = DEFAULTS) -> DataFrame:
    kept, _ = split_rejects(typed_events(t.scan_events))
    return br.with_cohorts(kept, t.dim_scanner, t.dim_product, t.dim_supplier, params)


# ---------------------------------------------------------------- typing and lineage

def typed_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered event with working types and its raw text beside them."""
    return typed_events(_tables(spark, data_dir).scan_events)


def event_lineage_job(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Run time, source name and content hash of every delivered event."""
    return event_lineage(_tables(spark, data_dir).scan_events, "scan_events", run_ts)


def device_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanner cohorts, one row per device id."""
    return co.device_cohorts(_tables(spark, data_dir).dim_scanner)


def product_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-format cohorts, one row per product."""
    t = _tables(spark, data_dir)
    return co.product_cohorts(t.dim_product, t.dim_supplier)


# ---------------------------------------------------------------- flags

def clock_flags_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Clock drift, future, heartbeat and midnight flags on bronze rows."""
    ev = _kept_with_cohorts(_tables(spark, data_dir), params)
    ev = ev.withColumns(ef.clock_flag_exprs(params))
    return ev.select("event_id", "node_id", "device_id", "event_timestamp", *ef.CLOCK_FLAGS)


def lag_flags_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Smeared, extreme, comma-decimal and late lag flags on bronze rows."""
    ev = _kept_with_cohorts(_tables(spark, data_dir), params)
    ev = ev.withColumns(ef.lag_flag_exprs(params))
    return ev.select("event_id", "device_id", "processing_lag_hours", "processing_lag_hours_raw", *ef.LAG_FLAGS)


def quantity_flags_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Quantity, stock and reference flags on bronze rows."""
    ev = _kept_with_cohorts(_tables(spark, data_dir), params)
    ev = ev.withColumns(ef.quantity_flag_exprs(params))
    return ev.select("event_id", "event_type", "product_id", "units_sold", "stock_on_hand", *ef.QUANTITY_FLAGS)


def duplicate_flags_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Exact and sub-second duplicate flags on bronze rows."""
    kept, _ = split_rejects(typed_events(_tables(spark, data_dir).scan_events))
    ev = ef.duplicate_flags(kept, params)
    return ev.select(
        "event_id", "node_id", "product_id", "event_type", "event_timestamp", "units_sold",
        "flag_exact_duplicate", "flag_near_duplicate",
    )


def gst_drift_flag_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Tax-drift flag with the store-product median of each sale."""
    ev = ef.gst_drift(_kept_with_cohorts(_tables(spark, data_dir), params), params, all_sales=True)
    return ev.select("event_id", "node_id", "product_id", "units_sold", "median_units_sold", "flag_gst_drift")


def out_of_order_flag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales recorded before the transfer that now precedes them."""
    t = _tables(spark, data_dir)
    kept, _ = split_rejects(typed_events(t.scan_events))
    from ledgerlens.functions.parsing import row_hash

    ev = kept.withColumn("row_hash", row_hash(F.col("event_id"), F.col("node_id"), F.col("product_id"), F.col("event_timestamp")))
    return ef.out_of_order(ev).select(
        "event_id", "node_id", "product_id", "event_timestamp", "stock_on_hand", "flag_out_of_order"
    )


def node_flags_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """The six node-feed flags per delivered node row."""
    t = _tables(spark, data_dir)
    n = nd.node_flags(nd.normalize_nodes(t.node_feed), t.dim_node, params)
    return n.select("node_id", "node_type", "city", *nd.NODE_FLAGS)


# ---------------------------------------------------------------- layers

def bronze_events_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS, run_ts: dt.datetime | None = None) -> DataFrame:
    """The bronze events table: typed, flagged and stamped, nothing repaired."""
    return _bronze(_tables(spark, data_dir), params, run_ts).events


def bronze_rejects_job(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Delivered rows that cannot be identified, with the reason."""
    return _bronze(_tables(spark, data_dir), DEFAULTS, run_ts).rejected


def ingestion_log_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS, run_ts: dt.datetime | None = None) -> DataFrame:
    """One audit row for a bronze ingest run."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    t = _tables(spark, data_dir)
    b = _bronze(t, params, run_ts)
    return br.ingestion_log(t.scan_events, b.events, b.rejected, run_ts)


def bronze_nodes_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS, run_ts: dt.datetime | None = None) -> DataFrame:
    """Normalized node feed with trusted city and flags."""
    t = _tables(spark, data_dir)
    return nd.bronze_nodes(t.node_feed, t.dim_node, params, run_ts)


def silver_events_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS, run_ts: dt.datetime | None = None) -> DataFrame:
    """Bronze events with clock drift and lag smears repaired and bad times quarantined."""
    return _silver(_tables(spark, data_dir), params, run_ts)


def table_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze and reject totals after an ingest."""
    b = _bronze(_tables(spark, data_dir))
    return br.table_summary(b.events, b.rejected)


# ---------------------------------------------------------------- attribution

def firmware_attribution_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Which firmware version caused the most flagged events in a month, and which stores."""
    from ledgerlens.operators.attribution import firmware_attribution

    t = _tables(spark, data_dir)
    return firmware_attribution(_silver(t, params), t.dim_scanner, t.dim_node, params.attribution_month)


def device_discrepancy_trace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged events traced to the scanner behind them."""
    from ledgerlens.operators.attribution import device_discrepancy_trace

    t = _tables(spark, data_dir)
    return device_discrepancy_trace(_silver(t), t.dim_scanner)


def supplier_discrepancy_trace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged events traced to the supplier of the product."""
    from ledgerlens.operators.attribution import supplier_discrepancy_trace

    t = _tables(spark, data_dir)
    return supplier_discrepancy_trace(_silver(t), t.dim_product, t.dim_supplier)


# ---------------------------------------------------------------- bronze-layer reports

def node_flag_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node type: delivered rows, flagged rows, corrupt cities, orphaned parents."""
    from ledgerlens.operators.profiles import node_flag_summary

    t = _tables(spark, data_dir)
    return node_flag_summary(nd.bronze_nodes(t.node_feed, t.dim_node))


def city_repair_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrupt delivered cities beside the trusted city."""
    from ledgerlens.operators.profiles import city_repair_detail

    t = _tables(spark, data_dir)
    return city_repair_detail(nd.bronze_nodes(t.node_feed, t.dim_node))


def correction_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows per timestamp correction label."""
    from ledgerlens.operators.profiles import correction_summary

    return correction_summary(_silver(_tables(spark, data_dir)))


def quarantine_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows and time span per quarantine state."""
    from ledgerlens.operators.profiles import quarantine_summary

    return quarantine_summary(_silver(_tables(spark, data_dir)))


# ---------------------------------------------------------------- profiles of the delivered feed

def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_events(_tables(spark, data_dir).scan_events)


def dataset_checks_job(spark: SparkSession, data_dir: str, baseline: int | None = None) -> DataFrame:
    """Health counts of the delivered event table."""
    from ledgerlens.operators.profiles import dataset_checks

    return dataset_checks(_typed(spark, data_dir), baseline)


def null_profile_job(spark: SparkSession, data_dir: str, table: str = "scan_events") -> DataFrame:
    """NULL counts and shares per column of a delivered table."""
    from ledgerlens.operators.profiles import null_profile

    return null_profile(_tables(spark, data_dir).read(table))


def value_frequencies_job(spark: SparkSession, data_dir: str, table: str = "scan_events", column: str = "event_type") -> DataFrame:
    """Frequency table of one column of a delivered table."""
    from ledgerlens.operators.profiles import value_frequencies

    return value_frequencies(_tables(spark, data_dir).read(table), column)


def cast_failure_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-numeric delivered quantity and lag texts."""
    from ledgerlens.operators.profiles import cast_failure_profile

    return cast_failure_profile(_tables(spark, data_dir).scan_events)


def time_bounds_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events outside the observation window."""
    from ledgerlens.operators.profiles import time_bounds_profile

    return time_bounds_profile(_typed(spark, data_dir))


def hourly_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and sales per hour of the delivered time."""
    from ledgerlens.operators.profiles import hourly_profile

    return hourly_profile(_typed(spark, data_dir))


def lag_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each kind of damaged processing lag."""
    from ledgerlens.operators.profiles import lag_profile

    return lag_profile(_typed(spark, data_dir))


def lag_histogram_job(spark: SparkSession, data_dir: str, bins: int = 80, cap: float = 200.0) -> DataFrame:
    """Equal-width histogram of capped processing lags."""
    from ledgerlens.operators.profiles import histogram

    return histogram(_typed(spark, data_dir), "processing_lag_hours", bins, cap)


def describe_numeric_job(spark: SparkSession, data_dir: str, event_type: str = "inbound_transfer", column: str = "units_transferred") -> DataFrame:
    """Summary statistics of one quantity for one event type."""
    from ledgerlens.operators.profiles import describe_numeric

    return describe_numeric(_typed(spark, data_dir), event_type, column)


def sales_outlier_profile_job(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """High percentiles of sale quantities and the outlier threshold."""
    from ledgerlens.operators.profiles import sales_outlier_profile

    return sales_outlier_profile(_typed(spark, data_dir), k)


def cohort_median_ratio_job(spark: SparkSession, data_dir: str, cohort: str = "sftp_xml") -> DataFrame:
    """Median sale inside and outside a product cohort."""
    from ledgerlens.operators.profiles import cohort_median_ratio

    t = _tables(spark, data_dir)
    return cohort_median_ratio(typed_events(t.scan_events), t.dim_product, t.dim_supplier, cohort)


SKU_IDS = ["PROD_001", "PROD_001_OLD_SKU"]


def sku_lifespan_job(spark: SparkSession, data_dir: str, ids: list[str] | None = None) -> DataFrame:
    """Event count and first and last date of each listed product id."""
    from ledgerlens.operators.profiles import sku_lifespan

    return sku_lifespan(_typed(spark, data_dir), ids or SKU_IDS)


def weekly_sku_pivot_job(spark: SparkSession, data_dir: str, ids: list[str] | None = None) -> DataFrame:
    """Weekly events per listed product id, one column per id."""
    from ledgerlens.operators.profiles import weekly_sku_pivot

    return weekly_sku_pivot(_typed(spark, data_dir), ids or SKU_IDS)


def spike_day_comparison_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Sales on demand-spike dates against the month's average day."""
    from ledgerlens.operators.profiles import spike_day_comparison

    t = _tables(spark, data_dir)
    return spike_day_comparison(typed_events(t.scan_events), t.demand_calendar, params)


def approx_sale_medians_job(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Sketched median sale per store and product."""
    from ledgerlens.operators.profiles import approx_sale_medians

    kept, _ = split_rejects(_typed(spark, data_dir))
    return approx_sale_medians(kept, accuracy)


# ---------------------------------------------------------------- repairs

def double_conversion_repair_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Old-firmware events moved back by the double-conversion offset."""
    from ledgerlens.operators.repairs import double_conversion_repair

    t = _tables(spark, data_dir)
    s = br.with_cohorts(_silver(t, params), t.dim_scanner, t.dim_product, t.dim_supplier, params)
    return double_conversion_repair(s, params)


def rto_reason_imputation_job(spark: SparkSession, data_dir: str, how: str = "unknown") -> DataFrame:
    """Missing return reasons filled."""
    from ledgerlens.operators.repairs import rto_reason_imputation

    t = _tables(spark, data_dir)
    return rto_reason_imputation(_bronze(t).events, t.dim_product, how)


def case_to_units_job(spark: SparkSession, data_dir: str, case_size: int = 24) -> DataFrame:
    """Case-counted inbound quantities turned back into units."""
    from ledgerlens.operators.repairs import convert_cases_to_units

    return convert_cases_to_units(_bronze(_tables(spark, data_dir)).events, case_size)


def exact_dedupe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per store, product, quantity and time."""
    from ledgerlens.operators.repairs import exact_dedupe

    return exact_dedupe(_kept(_tables(spark, data_dir)))


def near_dedupe_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Bronze rows without sub-second repeats."""
    from ledgerlens.operators.repairs import near_dedupe

    return near_dedupe(_bronze(_tables(spark, data_dir), params).events)


def gap_fill_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS, root: str | None = None) -> DataFrame:
    """Inferred rows for store-days without events, also appended to the events in ``silver/events_with_gaps``."""
    from ledgerlens.operators.repairs import fill_gaps, with_inferred_rows

    t = _tables(spark, data_dir)
    silver = _silver(t, params)
    # Gaps depend on times and stocks only, so silver is built once, while it is written with them.
    inferred = _written(spark, fill_gaps(silver if t.layers else _timed(t, params), t.dim_node, params), "gaps")
    layer_write(with_inferred_rows(silver, inferred), root or _layer_root(spark), "silver", "events_with_gaps")
    return inferred


def gst_deflation_job(spark: SparkSession, data_dir: str, rate: float = 1.18) -> DataFrame:
    """Tax removed from flagged sale quantities."""
    from ledgerlens.operators.repairs import deflate_gst

    return deflate_gst(_bronze(_tables(spark, data_dir)).events, rate)


def sku_canonicalize_job(spark: SparkSession, data_dir: str, aliases: dict | None = None) -> DataFrame:
    """Retired product ids replaced by their current id."""
    from ledgerlens.operators.repairs import canonicalize_sku

    return canonicalize_sku(_kept(_tables(spark, data_dir)), aliases)


def sku_history_job(spark: SparkSession, data_dir: str, aliases: dict | None = None) -> DataFrame:
    """Validity periods of each product id."""
    from ledgerlens.operators.repairs import sku_history

    return sku_history(_typed(spark, data_dir), aliases)


def outlier_capping_job(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Sale quantities capped at mean + k deviations."""
    from ledgerlens.operators.repairs import cap_outliers

    return cap_outliers(_kept(_tables(spark, data_dir)), k)


def stock_floor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative stock set to zero and marked."""
    from ledgerlens.operators.repairs import floor_stock

    return floor_stock(_kept(_tables(spark, data_dir)))


def precision_rounding_job(spark: SparkSession, data_dir: str, column: str = "processing_lag_hours", places: int = 2) -> DataFrame:
    """Values with too many decimals rounded."""
    from ledgerlens.operators.repairs import round_precision

    return round_precision(_kept(_tables(spark, data_dir)), column, places)


def event_resequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions by event time and by recording order."""
    from ledgerlens.operators.repairs import resequence

    return resequence(_kept(_tables(spark, data_dir)))


# ---------------------------------------------------------------- detectors

def missing_node_days_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Store-days with no events."""
    from ledgerlens.operators.detectors import missing_node_days

    t = _tables(spark, data_dir)
    return missing_node_days(_silver(t, params), t.dim_node, params)


def dead_hour_events_job(spark: SparkSession, data_dir: str, cohort: str = "old_firmware", until: str = "06:00") -> DataFrame:
    """Cohort events in the hours their clock fault shows."""
    from ledgerlens.operators.detectors import dead_hour_events

    return dead_hour_events(_kept_with_cohorts(_tables(spark, data_dir)), cohort, until)


def session_date_span_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions spanning several calendar dates."""
    from ledgerlens.operators.detectors import session_date_span

    return session_date_span(_kept(_tables(spark, data_dir)))


def timestamp_bursts_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Instants with more events from one scanner than it could record."""
    from ledgerlens.operators.detectors import timestamp_bursts

    return timestamp_bursts(_kept(_tables(spark, data_dir)), n)


def case_multiple_transfers_job(spark: SparkSession, data_dir: str, case_size: int = 24) -> DataFrame:
    """Per supplier, transfers that are exact case multiples."""
    from ledgerlens.operators.detectors import case_multiple_transfers

    t = _tables(spark, data_dir)
    return case_multiple_transfers(_kept(t), t.dim_product, t.dim_supplier, case_size)


def ghost_with_context_job(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Ghost sales with the latest inbound transfer before them."""
    from ledgerlens.operators.detectors import ghost_with_context

    return ghost_with_context(_kept(_tables(spark, data_dir)), k)


def return_balance_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns that the stock does not reflect."""
    from ledgerlens.operators.detectors import return_balance_check

    return return_balance_check(_kept(_tables(spark, data_dir)))


def phantom_replenishment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound transfers missing from the next stock count."""
    from ledgerlens.operators.detectors import phantom_replenishment

    return phantom_replenishment(_movements(_tables(spark, data_dir)))


def unmatched_transfers_job(spark: SparkSession, data_dir: str, window_hours: int = 48) -> DataFrame:
    """Receipts without a matching dispatch."""
    from ledgerlens.operators.detectors import unmatched_transfers

    t = _tables(spark, data_dir)
    return unmatched_transfers(_movements(t), t.dispatch_log, window_hours)


def sku_succession_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Likely product-id renames."""
    from ledgerlens.operators.detectors import sku_succession

    return sku_succession(_typed(spark, data_dir), params)


def zscore_outliers_job(spark: SparkSession, data_dir: str, z: float = 4.0, share: float = 3.0) -> DataFrame:
    """Sales far from their store-category norm or above capacity."""
    from ledgerlens.operators.detectors import zscore_outliers

    t = _tables(spark, data_dir)
    return zscore_outliers(_kept(t), t.dim_product, t.dim_node, z, share)


def peer_demand_divergence_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Store-weeks falling while their hub peers rise."""
    from ledgerlens.operators.detectors import peer_demand_divergence

    t = _tables(spark, data_dir)
    return peer_demand_divergence(_silver(t, params), t.dim_node, params)


def as_known_at_job(spark: SparkSession, data_dir: str, cutoff=None, params: Params = DEFAULTS, root: str | None = None) -> DataFrame:
    """Daily sales as known at the cutoff; the sales go to ``silver/sales_by_arrival``, very late ones in their own partition."""
    from ledgerlens.operators.detectors import as_known_at, sales_by_arrival

    # Only sales are counted, so no other row is brought together or written.
    sales = sales_by_arrival(_silver(_tables(spark, data_dir), params))
    path = layer_write(sales, root or _layer_root(spark), "silver", "sales_by_arrival", ["arrival_class"])
    return as_known_at(spark.read.schema(sales.schema).parquet(path), cutoff, params)


# ---------------------------------------------------------------- contracts

def product_contract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken rules of the product master."""
    from ledgerlens.operators.contracts import product_contract

    return product_contract(_tables(spark, data_dir).dim_product)


def supplier_contract_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Broken rules of the supplier master."""
    from ledgerlens.operators.contracts import supplier_contract

    return supplier_contract(_tables(spark, data_dir).dim_supplier, params)


def node_contract_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Broken rules of the normalized node feed."""
    from ledgerlens.operators.contracts import node_contract

    t = _tables(spark, data_dir)
    return node_contract(nd.bronze_nodes(t.node_feed, t.dim_node, params), params)


def scanner_contract_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Broken rules of the scanner table."""
    from ledgerlens.operators.contracts import scanner_contract

    return scanner_contract(_tables(spark, data_dir).dim_scanner, params)


def hierarchy_contract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken rules of the flattened store hierarchy."""
    from ledgerlens.operators.contracts import hierarchy_contract
    from ledgerlens.operators.inventory import store_hierarchy

    return hierarchy_contract(store_hierarchy(_tables(spark, data_dir).dim_node))


def calendar_contract_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Broken rules of the demand calendar."""
    from ledgerlens.operators.contracts import calendar_contract

    t = _tables(spark, data_dir)
    return calendar_contract(t.demand_calendar, t.dim_node, params)


def key_integrity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys and dangling references."""
    from ledgerlens.operators.contracts import key_integrity

    t = _tables(spark, data_dir)
    return key_integrity(t.dim_product, t.dim_supplier, t.dim_node, t.dim_scanner, t.scan_events)


# ---------------------------------------------------------------- inventory

def stock_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running stock per node and product from signed legs."""
    from ledgerlens.operators.inventory import stock_ledger

    return stock_ledger(_movements(_tables(spark, data_dir)))


def stock_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported stock against ledger stock per store, product and day."""
    from ledgerlens.operators.inventory import stock_ledger, stock_reconciliation

    return stock_reconciliation(stock_ledger(_movements(_tables(spark, data_dir))))


def worst_missing_stores_job(spark: SparkSession, data_dir: str, top: int = 10, params: Params = DEFAULTS) -> DataFrame:
    """The stores with the most days without any event (a top-k report)."""
    from ledgerlens.operators.detectors import missing_node_days, worst_missing_stores

    t = _tables(spark, data_dir)
    return worst_missing_stores(missing_node_days(_silver(t, params), t.dim_node, params), top)


def scheduled_snapshots_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Ledger stock of each store at its scheduled count times."""
    from ledgerlens.operators.inventory import scheduled_snapshots, stock_ledger

    t = _tables(spark, data_dir)
    silver = _movements(t, params)
    ledger = _written(spark, stock_ledger(silver, params, with_opening=True), "ledger")
    return scheduled_snapshots(ledger, t.dim_node, silver, params)


def expected_demand_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS, uplift: bool = False) -> DataFrame:
    """Expected daily units per store and product."""
    from ledgerlens.operators.inventory import expected_demand

    t = _tables(spark, data_dir)
    return expected_demand(t.dim_node, t.dim_product, t.demand_calendar, params, uplift)


def demand_multiplier_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Calendar multiplier per store, category and day."""
    from ledgerlens.operators.inventory import demand_multiplier

    t = _tables(spark, data_dir)
    return demand_multiplier(t.demand_calendar, t.dim_node, params)


def return_rate_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rate per category against its expected rate."""
    from ledgerlens.operators.inventory import return_rate_check

    t = _tables(spark, data_dir)
    return return_rate_check(_kept(t), t.dim_product)


def lateral_rebalance_job(spark: SparkSession, data_dir: str, min_surplus: int = 20, share: float = 0.5) -> DataFrame:
    """Surplus moves between sibling stores."""
    from ledgerlens.operators.inventory import lateral_rebalance

    t = _tables(spark, data_dir)
    return lateral_rebalance(_silver(t), t.dim_node, t.dim_product, min_surplus, share)


def replenishment_plan_job(spark: SparkSession, data_dir: str, top_up: float = 0.8) -> DataFrame:
    """Top-up orders for stores below their reorder point."""
    from ledgerlens.operators.inventory import replenishment_plan

    t = _tables(spark, data_dir)
    return replenishment_plan(_silver(t), t.dim_node, t.dim_product, top_up)


def store_hierarchy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dark stores with their regional and mother hubs."""
    from ledgerlens.operators.inventory import store_hierarchy

    return store_hierarchy(_tables(spark, data_dir).dim_node)


def hub_chain_breaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dark stores of the delivered node feed without a chain to a mother hub."""
    from ledgerlens.operators.inventory import hub_chain_breaks

    t = _tables(spark, data_dir)
    return hub_chain_breaks(nd.bronze_nodes(t.node_feed, t.dim_node), t.dim_node)


def node_coordinates_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Coordinates of every delivered node; nodes that can't be placed are also listed in ``gold/unplaced_nodes``."""
    t = _tables(spark, data_dir)
    placed = nd.node_coordinates(nd.bronze_nodes(t.node_feed, t.dim_node), t.dim_node)
    layer_write(placed.filter("coordinate_source = 'none'").select("node_id"), root or _layer_root(spark), "gold", "unplaced_nodes")
    return placed


def midnight_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of events stamped at midnight per scanner."""
    from ledgerlens.operators.detectors import midnight_share

    return midnight_share(_kept(_tables(spark, data_dir)))


def snapshot_completeness_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Stock counts seen per store and day against the four scheduled."""
    from ledgerlens.operators.detectors import snapshot_completeness

    t = _tables(spark, data_dir)
    return snapshot_completeness(_silver(t, params), t.dim_node, params)


def price_step_change_job(spark: SparkSession, data_dir: str, ratio: float = 1.10) -> DataFrame:
    """First date on which a product's billed revenue per unit steps above its base price."""
    from ledgerlens.operators.detectors import price_step_change

    t = _tables(spark, data_dir)
    return price_step_change(t.sale_invoice, t.dim_product, ratio)


def gold_discrepancies_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Flagged events with everything behind them, written as ``gold/discrepancies``."""
    from ledgerlens.operators.gold import gold_discrepancies

    t = _tables(spark, data_dir)
    rows = gold_discrepancies(_silver(t), t.dim_scanner, t.dim_node, t.dim_product, t.dim_supplier)
    return spark.read.parquet(layer_write(rows, root or _layer_root(spark), "gold", "discrepancies"))


def repaired_events_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS, root: str | None = None) -> DataFrame:
    """Silver events with every value repair applied and repeats removed, written as ``gold/repaired_events``."""
    t = _tables(spark, data_dir)
    return spark.read.parquet(layer_write(_repaired(t, _repairable(t, params), params), root or _layer_root(spark), "gold", "repaired_events"))


def gold_run_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS, root: str | None = None) -> DataFrame:
    """Build the gold tables ``discrepancies``, ``sales`` and ``sku_history``; rows written per table and partition."""
    from ledgerlens.operators.gold import gold_discrepancies, gold_sales
    from ledgerlens.operators.repaired import EVENT_COLUMNS
    from ledgerlens.operators.repairs import sku_history

    t = _tables(spark, data_dir)
    # Hashes, delivered texts and run data are in no gold table.
    silver = _silver(t, params).select(*EVENT_COLUMNS, *ef.EVENT_FLAGS, "any_flag")
    silver = silver if t.layers else _written(spark, silver, "silver")
    builds = {
        "discrepancies": gold_discrepancies(silver, t.dim_scanner, t.dim_node, t.dim_product, t.dim_supplier),
        "sales": gold_sales(_repaired(t, silver, params, sales_only=True), params),
        "sku_history": sku_history(typed_events(t.scan_events), params.sku_aliases),
    }
    rows = []
    for name, df in builds.items():
        parts = ["arrival"] if name == "sales" else None
        table = spark.read.schema(df.schema).parquet(layer_write(df, root or _layer_root(spark), "gold", name, parts))
        if parts:
            found = {r.arrival: r["count"] for r in table.groupBy("arrival").count().collect()}
            rows += [(name, part, found.get(part, 0)) for part in ("late", "regular")]
        else:
            rows.append((name, "all", table.count()))
    return spark.createDataFrame(rows, "table_name string, partition_name string, row_count bigint")


def invoice_reconciliation_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Reported sales against billed lines, per event id; only what does not agree."""
    from ledgerlens.operators.billing import invoice_reconciliation

    t = _tables(spark, data_dir)
    return invoice_reconciliation(_repaired(t, _repairable(t, params), params, sales_only=True), t.sale_invoice, t.dim_product)


def event_time_recovery_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """The day, and where possible the time, of every event from its clock or its session."""
    from ledgerlens.operators.repaired import event_time_recovery

    return event_time_recovery(_silver(_tables(spark, data_dir), params))


def baseline_demand_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Daily units per store and product without the spike days that a throttled feed hid."""
    from ledgerlens.operators.inventory import baseline_demand

    t = _tables(spark, data_dir)
    return baseline_demand(_repaired(t, _repairable(t, params), params), t.demand_calendar, params)


# ---------------------------------------------------------------- streaming and layers

def stream_flag_events_job(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Row-local flags of the event feed read as a file stream; returns the flagged sink."""
    from ledgerlens.streaming import jobs as st

    t = _tables(spark, data_dir)
    ws = workspace or st.stream_workspace(spark, "stream_flag_events")
    flagged, _ = st.run_flag_stream(spark, f"{t.data_dir}/scan_events.parquet", t.dim_scanner, t.dim_product, t.dim_supplier, ws)
    return spark.read.parquet(flagged).select(*st.FLAG_OUTPUT)


def stream_dedupe_job(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """The event feed read as a file stream without repeated submissions."""
    from ledgerlens.streaming import jobs as st

    t = _tables(spark, data_dir)
    ws = workspace or st.stream_workspace(spark, "stream_dedupe")
    return spark.read.parquet(st.run_dedupe_stream(spark, f"{t.data_dir}/scan_events.parquet", ws)).select(*st.DEDUPE_OUTPUT)


def stream_daily_totals_job(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Daily sales totals kept up to date from the event feed read as a stream."""
    from ledgerlens.streaming import jobs as st

    t = _tables(spark, data_dir)
    ws = workspace or st.stream_workspace(spark, "stream_daily_totals")
    updates = st.run_daily_totals_stream(spark, f"{t.data_dir}/scan_events.parquet", t.dim_scanner, t.dim_product, t.dim_supplier, ws)
    return st.latest_totals(spark, updates)


def stream_closed_days_job(spark: SparkSession, data_dir: str, workspace: str | None = None, delay_hours: float = 24.0) -> DataFrame:
    """Each day's sales in time for its report, and the late ones, from the feed read as a stream."""
    from ledgerlens.streaming import jobs as st

    t = _tables(spark, data_dir)
    ws = workspace or st.stream_workspace(spark, "closed_days")
    st.run_closed_days_stream(spark, f"{t.data_dir}/scan_events.parquet", t.dim_scanner, t.dim_product, t.dim_supplier, ws, delay_hours=delay_hours)
    st.close_days(spark, ws)
    return st.closed_days(spark, ws)


def raw_landing_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land the eight source tables unchanged in the raw layer; rows per table."""
    from ledgerlens.plans.layers import raw_landing

    return raw_landing(spark, data_dir, root or _layer_root(spark))


def layered_run_job(spark: SparkSession, data_dir: str, root: str | None = None, layers: list[str] | None = None) -> DataFrame:
    """Build raw, bronze and silver in order; rows written per table."""
    from ledgerlens.plans.layers import LayeredRun

    return LayeredRun(spark, data_dir, root or _layer_root(spark)).run(layers)


def incremental_run_job(spark: SparkSession, data_dir: str, root: str | None = None, params: Params = DEFAULTS) -> DataFrame:
    """Load the feed month by month into bronze and silver; rows read, rejected, kept and flagged after each batch.

    Name a ``root`` to continue an earlier run there: batches that it has are left as they are. Without one, every run
    starts a new folder in the warehouse.
    """
    import uuid

    from ledgerlens.plans.incremental import IncrementalLayers, delivery_month
    from ledgerlens.session import checkpoint_dir

    t = _tables(spark, data_dir)
    feed = t.scan_events.withColumn("batch", delivery_month(F.col("session_id")))
    deliveries = f"{checkpoint_dir(spark)}/deliveries-{uuid.uuid4().hex[:12]}"
    feed.write.partitionBy("batch").parquet(deliveries)
    months = sorted(r.batch for r in spark.read.schema(feed.schema).parquet(deliveries).select("batch").distinct().collect())  # one row a month
    layers = IncrementalLayers(spark, root or f"{_layer_root(spark)}/batches-{uuid.uuid4().hex[:12]}", t.dim_scanner, t.dim_product, t.dim_supplier, params)
    for month in months:
        layers.load(month, spark.read.schema(t.scan_events.schema).parquet(f"{deliveries}/batch={month}"))
    if months:
        layers.publish()
    return layers.summary()


def scanner_clock_offsets_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """How far each scanner's clock was off on each day, and how sure that is."""
    from ledgerlens.operators.clocks import scanner_clock_offsets

    t = _tables(spark, data_dir)
    return scanner_clock_offsets(_bronze(t, params).events, t.dim_scanner, params)


def clock_repaired_events_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS, root: str | None = None) -> DataFrame:
    """Every event with its true time, written as ``silver/clock_repaired_events``."""
    from ledgerlens.operators.clocks import UNTRUSTED, repair_clocks, scanner_clock_offsets

    t = _tables(spark, data_dir)
    columns = ["event_id", "event_type", "node_id", "device_id", "product_id", "session_id", "event_timestamp", *UNTRUSTED]
    bronze = _written(spark, _bronze(t, params).events.select(*columns), "clocks")
    rows = repair_clocks(bronze, scanner_clock_offsets(bronze, t.dim_scanner, params), params)
    return spark.read.parquet(layer_write(rows, root or _layer_root(spark), "silver", "clock_repaired_events"))


def fault_causes_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """The hardware, firmware or supplier feed that each kind of fault is tied to most."""
    from ledgerlens.operators.causes import fault_causes

    t = _tables(spark, data_dir)
    return fault_causes(_silver(t, params), t.dim_scanner, co.product_cohorts(t.dim_product, t.dim_supplier))


def scanner_fault_forecast_job(spark: SparkSession, data_dir: str, month: str = DEFAULTS.attribution_month, params: Params = DEFAULTS) -> DataFrame:
    """Scanners by the share of faulty events to expect in a month, learned from the months before."""
    from ledgerlens.operators.causes import scanner_fault_forecast

    t = _tables(spark, data_dir)
    return scanner_fault_forecast(_silver(t, params), t.dim_scanner, month)


def settled_sales_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS, root: str | None = None) -> DataFrame:
    """Every sale once, from scanners and bills, written as ``gold/settled_sales``."""
    from ledgerlens.operators.billing import settled_sales

    t = _tables(spark, data_dir)
    sales = _repaired(t, _repairable(t, params), params, sales_only=True)
    repaired = _written(spark, sales.select("event_type", "event_id", "node_id", "product_id", "session_id", "event_timestamp", "units_sold"), "settling")
    return spark.read.parquet(layer_write(settled_sales(repaired, t.sale_invoice, t.dim_product), root or _layer_root(spark), "gold", "settled_sales"))


def taxed_sales_audit_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS, root: str | None = None) -> DataFrame:
    """The tax flag against the bills, sale by sale; its precision and recall per supplier go to ``gold/tax_flag_accuracy``."""
    from ledgerlens.operators.billing import tax_flag_accuracy, taxed_sales_audit

    t = _tables(spark, data_dir)
    cohorts = co.product_cohorts(t.dim_product, t.dim_supplier)
    audit = _written(spark, taxed_sales_audit(_bronze(t, params).events, t.sale_invoice, cohorts, params), "taxed-sales")
    layer_write(tax_flag_accuracy(audit), root or _layer_root(spark), "gold", "tax_flag_accuracy")
    return audit.drop("supplier_id")


def transfer_settlement_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Every recorded transfer with the dispatch that settles it, and dispatches that nobody recorded."""
    from ledgerlens.operators.settlement import first_dispatches, settle_transfers, transfers

    t = _tables(spark, data_dir)
    return settle_transfers(transfers(_silver(t, params), params), first_dispatches(t.dispatch_log, params), lambda df, name: _written(spark, df, name))


# ---------------------------------------------------------------- fault drills and audits

def _clean_events(t: SourceTables, params: Params = DEFAULTS) -> DataFrame:
    from ledgerlens.operators.faults import clean_events

    # The order detector reads bronze in several branches. Run data and single flags are not needed any more.
    kept = [*TYPED_COLUMNS, "flag_sku_migration", "flag_midnight_rollover", "row_hash", "flag_count"]
    bronze = _bronze(t, params).events.select(*kept)
    bronze = bronze if t.layers else _written(t.spark, bronze, "bronze")
    return clean_events(br.with_cohorts(bronze, t.dim_scanner, t.dim_product, t.dim_supplier, params), params)


def _fault_run(t: SourceTables, plan=None, params: Params = DEFAULTS, work_dir: str | None = None, root: str | None = None):
    """Corrupt the clean part of the feed. Returns the report and the corrupted event table.

    The clean table is every bronze row without known damage; the clean node table is the trusted node master. Both
    corrupted tables are left as ``drill/events``, with the faults that touched each row, and ``drill/nodes``.
    """
    from ledgerlens.operators import faults as fl

    plan, root = plan or fl.FAULT_DEFAULTS, root or _layer_root(t.spark)
    clean = _clean_events(t, params)
    events = fl.inject_event_faults(
        clean, t.dim_scanner, t.dim_product, t.dim_supplier, t.dim_node, t.demand_calendar, plan, params, work_dir
    )
    nodes = t.spark.read.parquet(layer_write(fl.inject_node_faults(t.dim_node, t.dim_scanner, plan), root, "drill", "nodes"))
    delivered = t.spark.read.parquet(layer_write(fl.labelled_events(events), root, "drill", "events"))
    return fl.fault_report(events, nodes), delivered


def fault_injection_run_job(spark: SparkSession, data_dir: str, plan=None, work_dir: str | None = None, root: str | None = None) -> DataFrame:
    """Apply the 25 seeded faults in order to the clean events and leave the corrupted tables; rows touched per fault."""
    return _fault_run(_tables(spark, data_dir), plan, DEFAULTS, work_dir, root)[0]


def detector_scorecard_job(
    spark: SparkSession, data_dir: str, plan=None, pairs: dict | None = None, work_dir: str | None = None, root: str | None = None
) -> DataFrame:
    """Bronze flags against the injected faults: counts, precision and recall per fault.

    The corrupted feed goes through the same bronze ingest as real data, with
    its answer key carried along. Bronze leaves the out-of-order flag false;
    name the column ``detected_out_of_order`` in ``pairs`` to score its detector.
    """
    from ledgerlens.operators.audit import detector_scorecard

    t = _tables(spark, data_dir)
    _, events = _fault_run(t, plan, DEFAULTS, work_dir, root)
    labelled = br.bronze_ingest(events, t.dim_scanner, t.dim_product, t.dim_supplier, DEFAULTS, carry=("injected_faults",)).events
    if "detected_out_of_order" in (pairs or {}).values():
        labelled = ef.out_of_order(_written(spark, labelled.drop("flag_out_of_order"), "labelled-bronze"))
        labelled = labelled.withColumnRenamed("flag_out_of_order", "detected_out_of_order").withColumn("flag_out_of_order", F.lit(False))
    return detector_scorecard(labelled, pairs)


def anomaly_summary_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Per fault kind: category, how many rows of the delivered data show it, and their share."""
    from ledgerlens.operators.audit import anomaly_summary
    from ledgerlens.operators.detectors import dead_hour_events, missing_node_days
    from ledgerlens.operators.profiles import spike_day_comparison
    from ledgerlens.operators.repairs import round_precision

    t = _tables(spark, data_dir)
    # Six detectors read bronze; it is written once and scanned by each.
    b = _written(spark, _bronze(t, params).events, "bronze")
    silver = sv.silver_events(b, params)
    return anomaly_summary(
        bronze=b,
        out_of_order=ef.out_of_order(b),
        dead_hours=dead_hour_events(br.with_cohorts(b, t.dim_scanner, t.dim_product, t.dim_supplier, params), "old_firmware", params.dead_hour_cut),
        nodes=nd.bronze_nodes(t.node_feed, t.dim_node, params),
        missing_days=missing_node_days(silver, t.dim_node, params),
        rounded=round_precision(b, "processing_lag_hours", 2),
        spikes=spike_day_comparison(typed_events(t.scan_events), t.demand_calendar, params),
    )
