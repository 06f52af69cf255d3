"""Raw, bronze and silver layers written as whole tables.

Every table is written beside the one it replaces and takes its place when it is
complete, so a run that stops leaves whole tables, and a rerun never doubles one.
A layer starts only after the one before it has finished.
"""

from __future__ import annotations

import datetime as dt
import os
import sys
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.nodes import bronze_nodes
from ledgerlens.params import DEFAULTS, Params
from ledgerlens.plans.bronze import bronze_ingest, ingestion_log
from ledgerlens.plans.silver import silver_events
from ledgerlens.sources.tables import SOURCE_TABLES, layer_write, read_source

LAYERS = ["raw", "bronze", "silver"]


class LayerStepError(RuntimeError):
    """A step of a layered run failed; the message names the step."""


def _publish(spark: SparkSession, df: DataFrame, root: str, layer: str, name: str) -> int:
    """Replace table ``<root>/<layer>/<name>`` and return its row count, read from the written files."""
    return spark.read.parquet(layer_write(df, root, layer, name)).count()


def raw_landing(spark: SparkSession, source_dir: str, root: str | None = None, tables: list[str] | None = None) -> DataFrame:
    """Read each source with its declared schema and land it unchanged.

    Returns (table_name, row_count) with the rows read.  When ``root`` is given
    each table is written to ``<root>/raw/<table>``, replacing earlier copies.
    A missing source fails the job.
    """
    counts = []
    for name in tables or SOURCE_TABLES:
        df = read_source(spark, source_dir, name)
        if root is None:
            counts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
        else:
            n = _publish(spark, df, root, "raw", name)
            counts.append(spark.createDataFrame([(name, n)], "table_name string, row_count bigint"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("table_name", F.col("row_count").cast("bigint").alias("row_count"))


@dataclass
class LayeredRun:
    """Builds the layers in order from a source folder into ``root``."""

    spark: SparkSession
    source_dir: str
    root: str
    params: Params = DEFAULTS
    run_ts: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc).replace(microsecond=0))

    def _raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/raw/{name}")

    def _step(self, layer: str, name: str, build) -> tuple[str, str, int]:
        try:
            return layer, name, _publish(self.spark, build(), self.root, layer, name)
        except Exception as exc:
            raise LayerStepError(f"step {layer}.{name} failed: {exc}") from exc

    def run_raw(self) -> list[tuple[str, str, int]]:
        return [self._step("raw", n, lambda n=n: read_source(self.spark, self.source_dir, n)) for n in SOURCE_TABLES]

    def run_bronze(self) -> list[tuple[str, str, int]]:
        raw = self._raw("scan_events")
        b = bronze_ingest(raw, self._raw("dim_scanner"), self._raw("dim_product"), self._raw("dim_supplier"), self.params, self.run_ts)
        out = [self._step("bronze", "events", lambda: b.events), self._step("bronze", "rejected_events", lambda: b.rejected)]
        # The log reads the published tables, so its counts are those of the written rows.
        events = self.spark.read.parquet(f"{self.root.rstrip('/')}/bronze/events")
        rejected = self.spark.read.parquet(f"{self.root.rstrip('/')}/bronze/rejected_events")
        out.append(self._step("bronze", "ingestion_log", lambda: ingestion_log(raw, events, rejected, self.run_ts)))
        out.append(self._step("bronze", "nodes", lambda: bronze_nodes(self._raw("node_feed"), self._raw("dim_node"), self.params, self.run_ts)))
        return out

    def run_silver(self) -> list[tuple[str, str, int]]:
        events = self.spark.read.parquet(f"{self.root.rstrip('/')}/bronze/events")
        return [self._step("silver", "events", lambda: silver_events(events, self.params))]

    def run(self, layers: list[str] | None = None) -> DataFrame:
        """Run the named layers (default all three) in layer order; returns
        (layer, table_name, row_count) of every table written. An unknown layer name is an error."""
        if unknown := set(layers or []) - set(LAYERS):
            raise ValueError(f"unknown layers: {', '.join(sorted(unknown))}; there are {', '.join(LAYERS)}")
        wanted = [x for x in LAYERS if x in (layers or LAYERS)]
        rows = []
        for layer in wanted:
            rows += getattr(self, f"run_{layer}")()
        return self.spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def main(argv: list[str] | None = None) -> int:
    """``python -m ledgerlens.plans.layers SOURCE_DIR ROOT [layer ...]``; exit status 1 names the failed step.

    Under ``spark-submit`` it runs in the cluster's session, otherwise in a local one.
    """
    from ledgerlens.session import local_session

    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) < 2:
        print("usage: python -m ledgerlens.plans.layers SOURCE_DIR ROOT [raw|bronze|silver ...]", file=sys.stderr)
        return 2
    spark = SparkSession.builder.getOrCreate() if SparkSession.getActiveSession() or "PYSPARK_GATEWAY_PORT" in os.environ else local_session()
    try:
        LayeredRun(spark, args[0], args[1]).run(args[2:] or None).show(truncate=False)
    except (LayerStepError, ValueError) as exc:
        print(str(exc), file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
