"""Bronze layer: type, reject, flag and stamp every raw event; repair nothing."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.cohorts import device_cohorts, product_cohorts, with_device_cohorts, with_product_cohorts
from ledgerlens.operators.event_flags import (
    EVENT_FLAGS,
    cross_row_flags,
    flag_rollup,
    row_local_flags,
)
from ledgerlens.operators.typing import TYPED_COLUMNS, run_time_literal, split_rejects, stamp_lineage, typed_events
from ledgerlens.params import DEFAULTS, Params

BRONZE_COLUMNS = TYPED_COLUMNS + EVENT_FLAGS + ["ingested_at", "source_file", "row_hash", "any_flag", "flag_count"]
REJECT_COLUMNS = TYPED_COLUMNS + ["rejection_reason", "ingested_at", "source_file"]


@dataclass
class BronzeResult:
    events: DataFrame
    rejected: DataFrame
    typed: DataFrame


def with_cohorts(events: DataFrame, scanners: DataFrame, products: DataFrame, suppliers: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Events with ``dev_*`` and ``prod_*`` cohort columns."""
    ev = with_device_cohorts(events, device_cohorts(scanners, params))
    return with_product_cohorts(ev, product_cohorts(products, suppliers))


def bronze_ingest(
    raw: DataFrame,
    scanners: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    params: Params = DEFAULTS,
    run_ts: dt.datetime | None = None,
    source: str = "scan_events",
    carry: tuple[str, ...] = (),
) -> BronzeResult:
    """Bronze events (43 columns) and rejected events (20 columns).

    Duplicate groups and medians are taken over kept rows only.  The
    out-of-order flag needs the settled event order and stays false here.
    Columns named in ``carry`` are kept after the bronze columns.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    typed = typed_events(raw, carry)
    kept, rejected = split_rejects(typed)
    ev = with_product_cohorts(kept, product_cohorts(products, suppliers))
    # Flags that need only the row come last: their columns, and those of the
    # scanner cohorts, are never shuffled.
    ev = cross_row_flags(ev, params)
    ev = row_local_flags(with_device_cohorts(ev, device_cohorts(scanners, params)), params)
    ev = ev.withColumn("flag_out_of_order", F.lit(False))
    ev = stamp_lineage(ev, source, run_ts)
    ev = flag_rollup(ev, EVENT_FLAGS).select(*BRONZE_COLUMNS, *carry)
    rej = rejected.withColumns({"ingested_at": run_time_literal(run_ts), "source_file": F.lit(source)}).select(*REJECT_COLUMNS, *carry)
    return BronzeResult(events=ev, rejected=rej, typed=typed)


def ingestion_log(raw: DataFrame, bronze: DataFrame, rejected: DataFrame, run_ts: dt.datetime, source: str = "scan_events") -> DataFrame:
    """One audit row: counts read, rejected, kept, flagged and clean, and per flag.

    Each table is scanned once with conditional counts; the three one-row
    results are combined with cross joins of single rows.
    """
    per_flag = [F.count_if(F.col(f)).alias("cnt_" + f[len("flag_"):]) for f in EVENT_FLAGS]
    b = bronze.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(F.col("any_flag")).alias("flagged_rows"),
        F.count_if(F.col("flag_count") == 0).alias("clean_rows"),
        *per_flag,
    )
    r = rejected.agg(F.count(F.lit(1)).alias("rejected_rows"))
    i = raw.agg(F.count(F.lit(1)).alias("input_rows"))
    out = i.crossJoin(r).crossJoin(b)
    cnt = ["cnt_" + f[len("flag_"):] for f in EVENT_FLAGS]
    return out.select(
        run_time_literal(run_ts).alias("run_timestamp"),
        F.lit(source).alias("source_file"),
        "input_rows", "rejected_rows", "bronze_rows", "flagged_rows", "clean_rows", *cnt,
    )


def table_summary(bronze: DataFrame, rejected: DataFrame) -> DataFrame:
    """Two sanity rows: bronze totals with the time span, and the reject count."""
    b = bronze.agg(
        F.lit("bronze.events").alias("table_name"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if("any_flag").alias("flagged_rows"),
        F.min("event_timestamp").alias("earliest_timestamp"),
        F.max("event_timestamp").alias("latest_timestamp"),
    ).withColumn("clean_rows", F.col("total_rows") - F.col("flagged_rows"))
    r = rejected.agg(F.lit("bronze.rejected_events").alias("table_name"), F.count(F.lit(1)).alias("total_rows"))
    cols = ["table_name", "total_rows", "flagged_rows", "clean_rows", "earliest_timestamp", "latest_timestamp"]
    return b.select(*cols).unionByName(r, allowMissingColumns=True).select(*cols)
