"""Ready-made jobs over the corpus tables of one folder: ``<data_dir>/documents.parquet`` and the tables beside it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.language import fit_languages, identify_languages
from ledgerlens.llm.licenses import notice_table, scan_licenses
from ledgerlens.llm.mixing import words_taken
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.neighbours import nearest_neighbours
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.simhash import simhash_components
from ledgerlens.llm.toxicity import fit_toxicity, score_toxicity

FOLDS, HELD_OUT_FOLD = 4, 2
QUERY_STEP = 50


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, so that accuracy can be measured on it."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a model fitted on the labelled documents that are not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from statistics of the documents that are not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "byte_bits")


def license_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices inside the documents."""
    return scan_licenses(_table(spark, data_dir, "documents"), notice_table(spark))


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences."""
    return pack_documents(_table(spark, data_dir, "documents"))


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the sources takes from each document."""
    return words_taken(_table(spark, data_dir, "documents"))


def neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every fiftieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are copies or near copies of each other."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def simhash_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies that it belongs to."""
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return simhash_components(_table(spark, data_dir, "documents")).withColumn("fingerprint", digits)
