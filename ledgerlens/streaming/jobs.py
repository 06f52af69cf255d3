"""Structured Streaming versions of the row-local ingest.

The feed is a folder of arriving Parquet files.  Each query runs with a
checkpoint so that a restart resumes from saved progress, and every sink write
is keyed by the micro-batch id, so a replayed batch overwrites its own output
instead of adding to it: each input row lands in the result exactly once.

* ``stream_flag_events``: typing, rejection and the 17 row-local flags (a
  stream-static join against the device and product cohorts).
* ``stream_dedupe``: keeps the first arriving row of each event key.  No
  event-time watermark is used: a single far-future timestamp would move it
  and drop good rows, so the state holds one entry per distinct key. It is
  kept on disk (RocksDB), as it outgrows the memory of the executors.
* ``stream_daily_totals``: daily sales of drift-corrected, unquarantined
  rows, in update mode; the state is one row per calendar day.
* ``stream_closed_days``: the same days closed once each, with later uploads
  as corrections. Whether a row is in time depends on the row alone, so no
  watermark is needed that a far-future clock could move.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.cohorts import device_cohorts, product_cohorts, with_device_cohorts, with_product_cohorts
from ledgerlens.operators.event_flags import ROW_LOCAL_FLAGS, row_local_flags
from ledgerlens.operators.typing import TYPED_COLUMNS, split_rejects, typed_events
from ledgerlens.params import DEFAULTS, SALE, Params
from ledgerlens.plans.silver import correct_clock_drift, quarantine_timestamps
from ledgerlens.sources.schemas import SCAN_EVENTS

FLAG_OUTPUT = ["event_id", "node_id", "product_id", "event_timestamp", *ROW_LOCAL_FLAGS, "any_flag"]
MAX_FILES = 64
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A batch then saves its changes only, not whole files of state.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One memory budget for all state on an executor.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
CLOSED_DAYS = "event_date date, closed_rows bigint, closed_units bigint"
DEDUPE_KEY = ["event_id", "node_id", "product_id", "event_timestamp"]
DEDUPE_OUTPUT = DEDUPE_KEY + ["event_type", "device_id", "units_sold", "stock_on_hand", "processing_lag_hours"]


def read_event_stream(spark: SparkSession, feed: str, max_files: int = MAX_FILES) -> DataFrame:
    """The scanner feed as a stream of Parquet files: those arriving in the folder ``feed``, or one file of that name.

    At most ``max_files`` files make up a batch, so a backlog is worked off in steps of bounded size.
    """
    # Spark streams from a single file only by a pattern; this one matches just the given name.
    feed = feed.rstrip("/")
    return spark.readStream.schema(SCAN_EVENTS).option("maxFilesPerTrigger", max_files).parquet(f"{feed[:-1]}[{feed[-1]}]")


def stream_workspace(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh folder for a stream's checkpoint and sinks under ``root``, or under
    the cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    from ledgerlens.session import checkpoint_dir

    base = root or checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def flag_stream(stream: DataFrame, scanners: DataFrame, products: DataFrame, suppliers: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Typed stream rows with ``rejection_reason`` and, for kept rows, the row-local flags."""
    from ledgerlens.operators.typing import rejection_reason

    typed = typed_events(stream).withColumn("rejection_reason", rejection_reason())
    ev = with_product_cohorts(with_device_cohorts(typed, device_cohorts(scanners, params)), product_cohorts(products, suppliers))
    ev = row_local_flags(ev, params)
    any_flag = F.lit(False)
    for f in ROW_LOCAL_FLAGS:
        any_flag = any_flag | F.col(f)
    return ev.withColumn("any_flag", any_flag)


def _batch_writer(outputs: dict[str, tuple[str, callable]]):
    """foreachBatch function writing each output of a batch to ``<path>/batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if len(outputs) > 1:
            batch.persist()
        try:
            for path, select in outputs.values():
                select(batch).write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))
        finally:
            batch.unpersist()

    return write


def run_flag_stream(
    spark: SparkSession, feed_folder: str, scanners: DataFrame, products: DataFrame, suppliers: DataFrame,
    workspace: str, params: Params = DEFAULTS, max_files: int = MAX_FILES,
) -> tuple[str, str]:
    """Run the flagging stream until the available files are processed; returns
    the (flagged, rejected) sink folders."""
    flagged_path, rejected_path = os.path.join(workspace, "flagged"), os.path.join(workspace, "rejected")
    s = flag_stream(read_event_stream(spark, feed_folder, max_files), scanners, products, suppliers, params)
    outputs = {
        "flagged": (flagged_path, lambda b: b.filter(F.col("rejection_reason").isNull()).select(*FLAG_OUTPUT)),
        "rejected": (rejected_path, lambda b: b.filter(F.col("rejection_reason").isNotNull()).select(*TYPED_COLUMNS, "rejection_reason")),
    }
    q = (
        s.writeStream.foreachBatch(_batch_writer(outputs))
        .option("checkpointLocation", os.path.join(workspace, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return flagged_path, rejected_path


def dedupe_stream(stream: DataFrame) -> DataFrame:
    """Kept typed rows, the first to arrive of each (event_id, node_id, product_id, event_timestamp).

    Rows arrive in the order of batches, files and rows. The state keeps the first row of each key; a key is passed on
    only in the batch in which it first appeared.
    """
    arrival = F.struct(F.current_timestamp().alias("batch"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    kept, _ = split_rejects(typed_events(stream.withColumn("arrival", arrival), ("arrival",)))
    rest = DEDUPE_OUTPUT[len(DEDUPE_KEY) :]
    first = kept.groupBy(*DEDUPE_KEY).agg(F.min(F.struct("arrival", *rest)).alias("first"))
    return first.where(F.col("first.arrival.batch") == F.current_timestamp()).select(*DEDUPE_KEY, *(F.col(f"first.{c}").alias(c) for c in rest))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that start inside keep their state in RocksDB. The session's own settings come back afterwards."""
    before = {key: spark.conf.get(key, None) for key in DISK_STATE}
    try:
        for key, value in DISK_STATE.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_dedupe_stream(spark: SparkSession, feed_folder: str, workspace: str, max_files: int = MAX_FILES) -> str:
    """Write the first rows of each micro-batch to ``<workspace>/deduped/batch_id=<n>``."""
    sink = os.path.join(workspace, "deduped")
    writer = (
        dedupe_stream(read_event_stream(spark, feed_folder, max_files))
        .writeStream.outputMode("update")
        .foreachBatch(_batch_writer({"deduped": (sink, lambda b: b)}))
        .option("checkpointLocation", os.path.join(workspace, "checkpoint"))
        .trigger(availableNow=True)
    )
    with state_on_disk(spark):
        q = writer.start()
    q.awaitTermination()
    return sink


def timed_sales(stream: DataFrame, scanners: DataFrame, products: DataFrame, suppliers: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Kept sales with a drift-corrected time that is not quarantined."""
    flagged = flag_stream(stream, scanners, products, suppliers, params).filter(F.col("rejection_reason").isNull())
    silver = quarantine_timestamps(correct_clock_drift(flagged, params))
    return silver.filter((F.col("event_type") == SALE) & ~F.col("ts_quarantined") & F.col("event_timestamp").isNotNull())


def daily_totals_stream(stream: DataFrame, scanners: DataFrame, products: DataFrame, suppliers: DataFrame, params: Params = DEFAULTS, delay_hours: float = 72.0) -> DataFrame:
    """Running daily totals of sales uploaded within ``delay_hours``."""
    lag = F.col("processing_lag_hours")
    counted = timed_sales(stream, scanners, products, suppliers, params).filter(lag.isNull() | (lag <= delay_hours))
    return counted.groupBy(F.to_date("event_timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("sales_rows"), F.coalesce(F.sum("units_sold"), F.lit(0)).cast("bigint").alias("units_sold")
    )


def run_daily_totals_stream(
    spark: SparkSession, feed_folder: str, scanners: DataFrame, products: DataFrame, suppliers: DataFrame,
    workspace: str, params: Params = DEFAULTS, delay_hours: float = 72.0, max_files: int = MAX_FILES,
) -> str:
    """Emit updated day totals per micro-batch to ``<workspace>/updates/batch_id=<n>``."""
    updates = os.path.join(workspace, "updates")
    agg = daily_totals_stream(read_event_stream(spark, feed_folder, max_files), scanners, products, suppliers, params, delay_hours)
    q = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_batch_writer({"updates": (updates, lambda b: b)}))
        .option("checkpointLocation", os.path.join(workspace, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return updates


def latest_totals(spark: SparkSession, updates: str) -> DataFrame:
    """Current day totals: for each day, its row from the latest batch that updated it."""
    u = spark.read.parquet(updates)
    return u.groupBy("event_date").agg(
        F.max_by(F.struct("sales_rows", "units_sold"), F.col("batch_id")).alias("t")
    ).select("event_date", "t.sales_rows", "t.units_sold")


def _daily(rows: DataFrame, *keys: str) -> DataFrame:
    units = F.coalesce(F.sum("units_sold"), F.lit(0)).cast("bigint")
    return rows.groupBy("event_date", *keys).agg(F.count(F.lit(1)).alias("sales_rows"), units.alias("units_sold"))


def run_closed_days_stream(
    spark: SparkSession, feed_folder: str, scanners: DataFrame, products: DataFrame, suppliers: DataFrame,
    workspace: str, params: Params = DEFAULTS, delay_hours: float = 24.0, max_files: int = MAX_FILES,
) -> None:
    """Sort the arriving sales into those in time for their day's report and late ones.

    A day closes ``delay_hours`` after its last midnight, and a sale arrives at its corrected time plus its lag. Each batch
    adds its daily sums to ``<workspace>/sums`` and its late sales to ``<workspace>/corrections``.
    """
    day = F.to_date("event_timestamp")
    left = F.timestamp_diff("MICROSECOND", F.col("event_timestamp"), F.date_add(day, 1).cast("timestamp_ntz")) + F.lit(delay_hours * 3.6e9)
    in_time = F.coalesce("processing_lag_hours", F.lit(0.0)) * 3.6e9 <= left  # NaN is larger than any number
    sales = timed_sales(read_event_stream(spark, feed_folder, max_files), scanners, products, suppliers, params)
    sales = sales.withColumns({"event_date": day, "in_time": in_time})
    late = ["event_id", "node_id", "product_id", "event_date", "event_timestamp", "processing_lag_hours", "units_sold"]
    outputs = {
        "sums": (os.path.join(workspace, "sums"), lambda b: _daily(b, "in_time")),
        "corrections": (os.path.join(workspace, "corrections"), lambda b: b.filter(~F.col("in_time")).select(*late)),
    }
    q = (
        sales.writeStream.foreachBatch(_batch_writer(outputs))
        .option("checkpointLocation", os.path.join(workspace, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def close_days(spark: SparkSession, workspace: str, before: dt.date = dt.date.max) -> None:
    """Give out the figures of all days before ``before`` that were not given out yet, in ``<workspace>/closed``.

    Hold a day back for as long as files with its sales may be under way: its figures never change afterwards, and whatever
    comes in for it is late. Every day is one row, so a run that stopped halfway can be repeated.
    """
    path = os.path.join(workspace, "closed")
    spark.createDataFrame([], CLOSED_DAYS).write.mode("ignore").parquet(path)
    given = spark.read.schema(CLOSED_DAYS).parquet(path).select("event_date")
    in_time = [F.sum(F.when(F.col("in_time"), F.col(c)).otherwise(0)) for c in ("sales_rows", "units_sold")]
    days = spark.read.parquet(os.path.join(workspace, "sums")).filter(F.col("event_date") < F.lit(before)).groupBy("event_date")
    days = days.agg(in_time[0].alias("closed_rows"), in_time[1].alias("closed_units"))
    days.join(given, "event_date", "left_anti").write.mode("append").parquet(path)


def closed_days(spark: SparkSession, workspace: str) -> DataFrame:
    """The closed days as they were given out, with the late sales that came in for them so far."""
    closed = spark.read.schema(CLOSED_DAYS).parquet(os.path.join(workspace, "closed"))
    totals = spark.read.parquet(os.path.join(workspace, "sums")).groupBy("event_date").agg(F.sum("sales_rows").alias("rows"), F.sum("units_sold").alias("units"))
    late = [(F.col("rows") - F.col("closed_rows")).alias("late_rows"), (F.col("units") - F.col("closed_units")).alias("late_units")]
    return closed.join(totals, "event_date").select("event_date", "closed_rows", "closed_units", *late)
