"""Source scans and layer sinks.

Sources are Parquet (``<dir>/<name>.parquet``) or headed CSV, always read with
the declared schema so nothing is inferred and dirty text survives.  Layer
tables are written whole with overwrite semantics, so a rerun replaces a table
instead of appending to it.
"""

from __future__ import annotations

import os
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.sources.schemas import DECLARED

SOURCE_TABLES = list(DECLARED)


def read_source(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source table with its declared schema.

    A missing path raises (Spark fails at analysis), so a missing source never
    turns into an empty table.
    """
    schema = DECLARED[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(os.path.join(data_dir, f"{name}.parquet"))
    if fmt == "csv":
        return csv_scan(spark, os.path.join(data_dir, f"{name}.csv"), schema)
    raise ValueError(f"unknown source format {fmt!r}")


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Load a headed CSV file.  With a schema, values that do not parse become NULL;
    without one every column is read as text (dirty feeds) unless types are inferred
    by the caller afterwards."""
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def csv_write(df: DataFrame, path: str) -> None:
    """Write CSV with a header, keeping leading and trailing white space."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def layer_write(df: DataFrame, root: str, layer: str, name: str, partition_by: list[str] | None = None) -> str:
    """Replace table ``name`` of ``layer`` under ``root`` with ``df``; returns its path.

    The rows are written beside the table and take its place only when all of them are there, so a write that stops
    leaves the old table whole. The replaced table moves to ``<root>/_replaced``, where it stays until you remove it.
    """
    root, run = root.rstrip("/"), uuid.uuid4().hex[:12]
    path, fresh, aside = f"{root}/{layer}/{name}", f"{root}/_writing/{layer}-{name}-{run}", f"{root}/_replaced/{layer}-{name}-{run}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(fresh)
    spark = df.sparkSession
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = at(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    moves = [(path, aside)] if files.exists(at(path)) else []
    for old, new in [*moves, (fresh, path)]:
        files.mkdirs(at(new).getParent())
        if not files.rename(at(old), at(new)):
            raise OSError(f"cannot move {old} to {new}")
    return path


class SourceTables:
    """Lazy accessor for the source tables of one data folder.

    ``layers`` names a folder where ``ledgerlens.plans.layers`` has built the layers from these tables. Jobs then read
    bronze and silver from there instead of building them again.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet", layers: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self.layers = layers.rstrip("/") if layers else None

    def read(self, name: str) -> DataFrame:
        return read_source(self.spark, self.data_dir, name, self.fmt)

    def layer(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.layers}/{layer}/{name}")

    @cached_property
    def sale_invoice(self) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.data_dir, "sale_invoice.parquet"))

    @cached_property
    def scan_events(self) -> DataFrame:
        return self.read("scan_events")

    @cached_property
    def node_feed(self) -> DataFrame:
        return self.read("node_feed")

    @cached_property
    def dim_node(self) -> DataFrame:
        return self.read("dim_node")

    @cached_property
    def dim_product(self) -> DataFrame:
        return self.read("dim_product")

    @cached_property
    def dim_supplier(self) -> DataFrame:
        return self.read("dim_supplier")

    @cached_property
    def dim_scanner(self) -> DataFrame:
        return self.read("dim_scanner")

    @cached_property
    def demand_calendar(self) -> DataFrame:
        return self.read("demand_calendar")

    @cached_property
    def dispatch_log(self) -> DataFrame:
        return self.read("dispatch_log")
