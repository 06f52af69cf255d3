"""Typing, rejection and lineage of raw scanner events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import parse_decimal_comma, parse_quantity, row_hash

TYPED_COLUMNS = [
    "event_id", "event_type", "event_timestamp", "node_id", "device_id", "product_id", "units_sold",
    "units_rto", "units_transferred", "source_node", "destination_node", "stock_on_hand", "rto_reason",
    "processing_lag_hours", "session_id", "units_sold_raw", "processing_lag_hours_raw",
]

# Node ids the feed accepts: a known prefix, any one character, then anything (SQL LIKE).
NODE_PATTERNS = ["DS_%", "RH_%", "MH_%"]


def typed_events(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Working types for every delivered event, text columns unchanged.

    ``units_sold`` is parsed from text that may carry a ``units`` suffix and
    ``processing_lag_hours`` from text that may use a decimal comma; the
    delivered strings stay beside them in ``*_raw``.  Quantities and stock are
    narrowed to int.  Columns named in ``carry`` (such as an answer key of
    injected faults) pass through unchanged at the end.
    """
    return raw.select(
        "event_id",
        "event_type",
        "event_timestamp",
        "node_id",
        "device_id",
        "product_id",
        parse_quantity(F.col("units_sold")).alias("units_sold"),
        F.col("units_rto").try_cast("int").alias("units_rto"),
        F.col("units_transferred").try_cast("int").alias("units_transferred"),
        "source_node",
        "destination_node",
        F.col("stock_on_hand").try_cast("int").alias("stock_on_hand"),
        "rto_reason",
        parse_decimal_comma(F.col("processing_lag_hours")).alias("processing_lag_hours"),
        "session_id",
        F.col("units_sold").alias("units_sold_raw"),
        F.col("processing_lag_hours").alias("processing_lag_hours_raw"),
        *carry,
    )


def rejection_reason(node_patterns: list[str] = NODE_PATTERNS) -> Column:
    """First matching rule wins; NULL means the row is kept.

    Rows with id, node and time all missing cannot be identified
    ('invalid_event_type' is the name the feed's consumers know it by).  A node
    id outside the accepted patterns is 'invalid_node_id'; a NULL node with an
    id or time present is kept.
    """
    unidentifiable = F.col("event_id").isNull() & F.col("node_id").isNull() & F.col("event_timestamp").isNull()
    known_node = None
    for pattern in node_patterns:
        cond = F.col("node_id").like(pattern)
        known_node = cond if known_node is None else known_node | cond
    return F.when(unidentifiable, F.lit("invalid_event_type")).when(~known_node, F.lit("invalid_node_id"))


def split_rejects(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected) from typed events; rejected rows carry ``rejection_reason``.

    Both halves come from one projected column, so every input row lands in
    exactly one of them.
    """
    tagged = typed.withColumn("rejection_reason", rejection_reason())
    kept = tagged.filter(F.col("rejection_reason").isNull()).drop("rejection_reason")
    rejected = tagged.filter(F.col("rejection_reason").isNotNull())
    return kept, rejected


def run_time_literal(run_ts: dt.datetime | None) -> Column:
    """The run time as one literal for every row of a run."""
    if run_ts is None:
        run_ts = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    return F.lit(run_ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f+00:00")).cast("timestamp")


def stamp_lineage(df: DataFrame, source: str = "scan_events", run_ts: dt.datetime | None = None) -> DataFrame:
    """Add ``ingested_at``, ``source_file`` and the content hash ``row_hash``."""
    return df.withColumns(
        {
            "ingested_at": run_time_literal(run_ts),
            "source_file": F.lit(source),
            "row_hash": row_hash(F.col("event_id"), F.col("node_id"), F.col("product_id"), F.col("event_timestamp")),
        }
    )


def event_lineage(raw: DataFrame, source: str = "scan_events", run_ts: dt.datetime | None = None) -> DataFrame:
    """Lineage columns for every delivered event."""
    return stamp_lineage(raw, source, run_ts).select(
        "event_id", "node_id", "product_id", "event_timestamp", "ingested_at", "source_file", "row_hash"
    )
