"""Bronze and silver kept up to date batch by batch, equal to a full rebuild from all rows delivered so far.

A new batch can change earlier rows: a late copy makes an older event a duplicate, and new sales move the medians behind
the tax flag and the lag repair. Both are handled without building the layers again:

* Duplicates lie close together in time. Only earlier rows in the hours that the batch touches are judged again. Those
  whose flags change are written once more, beside the batch, with the address of the row that they replace.
* Medians depend on all rows, so no flag that needs them is stored. ``events`` and ``silver`` add them while reading.

A batch becomes visible with one commit (``ledgerlens.sources.commits``). A load that stops before it has changed
nothing and can be repeated; the folder that it leaves behind is never read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.windows import group_key
from ledgerlens.operators.event_flags import EVENT_FLAGS, ROW_LOCAL_FLAGS, duplicate_flags, flag_rollup, gst_drift, row_local_flags
from ledgerlens.operators.repaired import session_day
from ledgerlens.operators.typing import TYPED_COLUMNS, run_time_literal, split_rejects, stamp_lineage, typed_events
from ledgerlens.params import DEFAULTS, SALE, Params
from ledgerlens.plans.bronze import BRONZE_COLUMNS, REJECT_COLUMNS, with_cohorts
from ledgerlens.plans.silver import silver_events
from ledgerlens.sources.commits import CommitLog
from ledgerlens.sources.schemas import DECLARED
from ledgerlens.sources.tables import layer_write

PAIR_FLAGS = ["flag_exact_duplicate", "flag_near_duplicate"]
STORED = [*TYPED_COLUMNS, *ROW_LOCAL_FLAGS, *PAIR_FLAGS, "prod_sftp_xml", "ingested_at", "source_file", "row_hash"]
ADDRESS = ["part", "row"]
BATCH_COLUMNS = "batch string, input_rows bigint, rejected_rows bigint, bronze_rows bigint, flagged_rows bigint"
HOUR_US = 3_600_000_000
UNTIMED = "none"
FEW = 1_000_000  # addresses that are sent to every task


def _hour() -> Column:
    """Hours since 1900. Rows without a time are spread by quantity, which equal copies share."""
    hour = F.floor(F.timestamp_diff("MICROSECOND", F.lit("1900-01-01 00:00:00").cast("timestamp_ntz"), F.col("event_timestamp")) / F.lit(HOUR_US))
    return F.coalesce(hour, F.lit(-1_000_000_000) - F.pmod(F.xxhash64("units_sold"), F.lit(1024)))


def _month(at: Column) -> Column:
    """Folder label of a month, written so that Spark reads it back as text and not as a date."""
    return F.coalesce(F.date_format(at, "yyyy_MM"), F.lit(UNTIMED))


def delivery_month(session_id: Column) -> Column:
    """The calendar month of the scanning session that an event came with, or ``none``."""
    return F.coalesce(F.date_format(session_day(session_id), "yyyy-MM"), F.lit(UNTIMED))


class IncrementalLayers:
    """Layers under ``root`` that grow by one batch at a time. One writer at a time; readers need no lock."""

    def __init__(self, spark: SparkSession, root: str, scanners: DataFrame, products: DataFrame, suppliers: DataFrame, params: Params = DEFAULTS):
        self.spark, self.root, self.params = spark, root.rstrip("/"), params
        self._masters = (scanners, products, suppliers)
        self._log = CommitLog(spark, f"{self.root}/_commits")

    def batches(self) -> list[dict]:
        """What each loaded batch brought, oldest first."""
        return self._log.entries()

    def _stored_schema(self) -> T.StructType:
        """Stated, because a batch whose rows are all rejected leaves no file to take it from."""
        schema = typed_events(self.spark.createDataFrame([], DECLARED["scan_events"])).schema
        for name in [*ROW_LOCAL_FLAGS, *PAIR_FLAGS, "prod_sftp_xml"]:
            schema = schema.add(name, "boolean")
        schema = schema.add("ingested_at", "timestamp").add("source_file", "string").add("row_hash", "string")
        address = T.StructType().add("part", "string").add("row", "long")
        return schema.add("replaces", address).add("row", "long").add("part", "string").add("month", "string")

    def _stored(self, entries: list[dict]) -> DataFrame:
        folder = f"{self.root}/rows"
        return self.spark.read.schema(self._stored_schema()).option("basePath", folder).parquet(*[f"{folder}/part={e['part']}" for e in entries])

    def _rows(self, entries: list[dict]) -> DataFrame:
        """Stored rows that no later row replaces.

        Commits tell how many rows each batch replaced. If they are few, the other rows need no shuffle to leave them out.
        """
        rows = self._stored(entries).drop("replaces")
        replacing = [e for e in entries if e.get("replaced_rows") != 0]
        if not replacing:
            return rows
        replaced = self._stored(replacing).where(F.col("replaces").isNotNull()).select("replaces.*")
        few = sum(e.get("replaced_rows", FEW + 1) for e in replacing) <= FEW
        return rows.join(F.broadcast(replaced) if few else replaced, ADDRESS, "left_anti")

    def _counts(self, entries: list[dict]) -> tuple[int, int]:
        """Rows and flagged rows of bronze. Only sales that the tax flag can hit are brought together for their medians."""
        flagged = F.greatest(*ROW_LOCAL_FLAGS, *PAIR_FLAGS).alias("_flagged")
        rows = self._rows(entries).select("node_id", "product_id", "event_type", "units_sold", "prod_sftp_xml", flagged)
        total, known = rows.agg(F.count(F.lit(1)), F.count_if("_flagged")).first()
        taxed = gst_drift(rows.where((F.col("event_type") == SALE) & F.col("prod_sftp_xml")), self.params)
        return total, known + taxed.where(F.col("flag_gst_drift") & ~F.col("_flagged")).count()

    def events(self) -> DataFrame:
        """Bronze events of all loaded batches."""
        rows = gst_drift(self._rows(self.batches()), self.params).withColumn("flag_out_of_order", F.lit(False))
        return flag_rollup(rows, EVENT_FLAGS).select(*BRONZE_COLUMNS)

    def rejected(self) -> DataFrame:
        """Rejected events of all loaded batches."""
        return self.spark.read.parquet(*[f"{self.root}/rejected/{entry['part']}" for entry in self.batches()])

    def silver(self) -> DataFrame:
        """Silver events of all loaded batches."""
        return silver_events(self.events(), self.params)

    def _judged_again(self, fresh: DataFrame, loaded: list[dict]) -> DataFrame:
        """Earlier rows in the hours of ``fresh`` and one hour around, with their address in ``replaces``.

        ``_settled`` tells rows whose neighbours are all present from those that are only here as neighbours.
        """
        key = group_key(["node_id", "product_id", "event_type"]).alias("_key")
        hour = F.make_dt_interval(F.lit(0), F.lit(1))
        at = F.col("event_timestamp")
        # Files are split by month. There are as many months as the clocks of one batch show.
        months = [r[0] for r in fresh.select(F.explode(F.array(_month(at - hour), _month(at), _month(at + hour)))).distinct().collect()]
        around = F.explode(F.array(*[F.struct((_hour() + k).alias("_hour"), F.lit(k >= 0).alias("settled")) for k in (-1, 0, 1)]))
        touched = fresh.select(key, around.alias("near")).groupBy("_key", F.col("near._hour").alias("_hour")).agg(F.max("near.settled").alias("_settled"))
        old = self._rows(loaded).where(F.col("month").isin(months)).withColumns({"_key": key, "_hour": _hour()})
        was = F.struct(*PAIR_FLAGS).alias("_was")
        return old.join(touched, ["_key", "_hour"]).select(*STORED, F.struct(*ADDRESS).alias("replaces"), was, "_settled").drop(*PAIR_FLAGS)

    def load(self, batch: str, raw: DataFrame, run_ts: dt.datetime | None = None, source: str = "scan_events") -> dict:
        """Add the delivered rows ``raw`` as ``batch``; a batch that is already loaded changes nothing.

        Returns the batch's own input and rejected rows, and the rows and flagged rows of all bronze after it.
        """
        loaded = self.batches()
        if known := [entry for entry in loaded if entry["batch"] == batch]:
            return known[0]
        run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        part = f"load-{uuid.uuid4().hex}"

        kept, rejected = split_rejects(typed_events(raw))
        stamps = {"ingested_at": run_time_literal(run_ts), "source_file": F.lit(source)}
        rejected.withColumns(stamps).select(*REJECT_COLUMNS).write.parquet(f"{self.root}/rejected/{part}")

        fresh = stamp_lineage(row_local_flags(with_cohorts(kept, *self._masters, self.params), self.params), source, run_ts)
        fresh = fresh.select(*[c for c in STORED if c not in PAIR_FLAGS])
        rows = fresh.withColumn("_settled", F.lit(True))
        if loaded:
            rows = rows.unionByName(self._judged_again(fresh, loaded), allowMissingColumns=True)
        else:
            nothing = F.lit(None)
            rows = rows.withColumns({"replaces": nothing.cast("struct<part:string,row:bigint>"), "_was": nothing.cast("struct<e:boolean,n:boolean>")})
        judged = duplicate_flags(rows, self.params)
        news = F.col("replaces").isNull() | (F.struct(*PAIR_FLAGS) != F.col("_was"))
        address = {"row": F.monotonically_increasing_id(), "month": _month(F.col("event_timestamp"))}
        out = judged.where(F.col("_settled") & news).select(*STORED, "replaces").withColumns(address)
        out.write.partitionBy("month").parquet(f"{self.root}/rows/part={part}")

        entry = {
            "batch": batch, "part": part, "input_rows": raw.count(), "rejected_rows": self.spark.read.parquet(f"{self.root}/rejected/{part}").count(),
            "replaced_rows": self._stored([{"part": part}]).where(F.col("replaces").isNotNull()).count(),
        }
        entry["bronze_rows"], entry["flagged_rows"] = self._counts([*loaded, entry])
        self._log.add(entry)
        return entry

    def publish(self) -> str:
        """Write the three tables plainly, where jobs that take ``SourceTables(..., layers=root)`` read them."""
        layer_write(self.events(), self.root, "bronze", "events")
        layer_write(self.rejected(), self.root, "bronze", "rejected_events")
        layer_write(silver_events(self.spark.read.parquet(f"{self.root}/bronze/events"), self.params), self.root, "silver", "events")
        return self.root

    def summary(self) -> DataFrame:
        """One row per loaded batch."""
        names = [field.split()[0] for field in BATCH_COLUMNS.split(", ")]
        return self.spark.createDataFrame([tuple(entry[n] for n in names) for entry in self.batches()], BATCH_COLUMNS)
