"""Landing CSV feeds that arrive damaged: good records stay exact, broken ones are set aside with their text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.tables import layer_write

RAW = "raw_record"
#: Headed files with quotes doubled inside quoted text. Blank fields are NULL, quoted empty ones are empty text.
CSV_FORM = {
    "header": True, "multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    # Stands for blank fields while reading, so that they differ from empty text. A private character no feed contains.
    "nullValue": "\uf8ff",
}


def inferred_schema(spark: SparkSession, path: str) -> T.StructType:
    """The columns of the files in ``path`` with the types that their values suggest. Reads the files once."""
    return spark.read.options(**CSV_FORM).option("inferSchema", True).option("preferDate", False).csv(path).schema


def read_damaged_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Every record of the CSV files in ``path``, with its columns, ``record_status`` and ``raw_record``.

    A record with as many fields as the schema is ``good``. Others are ``too_few_fields`` or ``too_many_fields``: their
    columns are NULL and ``raw_record`` holds their text. Text may contain commas, quotes and line breaks, so a file is read
    in one piece; many files are read in parallel. Without a schema, types are inferred.
    """
    schema = schema or inferred_schema(spark, path)
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema] + [T.StructField(RAW, T.StringType())])
    # Without column pruning the reader counts the fields of every record.
    records = spark.read.options(**CSV_FORM).options(columnNameOfCorruptRecord=RAW, columnPruning=False).schema(text).csv(path)
    fields = F.length(F.regexp_replace(F.regexp_replace(RAW, '"[^"]*"', ""), "[^,]", "")) + 1
    status = F.when(F.col(RAW).isNull(), "good").when(fields < len(schema), "too_few_fields").otherwise("too_many_fields")
    good = F.col(RAW).isNull()
    columns = [F.when(good, F.col(f.name).try_cast(f.dataType)).alias(f.name) for f in schema]
    return records.select(*columns, status.alias("record_status"), F.regexp_replace(RAW, r"\r?\n\z", "").alias(RAW))


def land_csv(spark: SparkSession, path: str, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Land the CSV files in ``path`` as table ``name`` of the raw layer, its broken records as ``<name>_broken``.

    Returns all records, read back from both tables.
    """
    records = read_damaged_csv(spark, path, schema)
    columns = records.columns[:-2]
    good = F.col("record_status") == "good"
    # One pass over the files writes both; the tables are then cut from its result.
    staged = spark.read.parquet(layer_write(records, root, "landing", name, ["record_status"]))
    kept = spark.read.parquet(layer_write(staged.filter(good).select(*columns), root, "raw", name))
    broken = spark.read.parquet(layer_write(staged.filter(~good).select("record_status", RAW), root, "raw", f"{name}_broken"))
    every = kept.withColumns({"record_status": F.lit("good"), RAW: F.lit(None).cast("string")})
    return every.unionByName(broken, allowMissingColumns=True)
