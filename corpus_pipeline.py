"""From raw documents to training sequences: language, toxicity, near duplicates, source mix, packing.

Each stage takes the documents that the one before it kept. Its result is written as Parquet under the session's shared
checkpoint folder and read again, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.jobs import held_out
from ledgerlens.llm.language import UNDETERMINED, LanguageParams, fit_languages, identify_languages
from ledgerlens.llm.mixing import mixed_documents
from ledgerlens.llm.near_duplicates import drop_near_duplicates
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.toxicity import fit_toxicity, score_toxicity
from ledgerlens.session import checkpoint_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that no learned language codes better than plain bytes."""
    params = LanguageParams()
    found = identify_languages(docs, fit_languages(docs.where(~held_out(F.col("doc_id"))), params))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("byte_bits") < params.reject_bits)).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are predicted to be toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return score_toxicity(docs, fit_toxicity(docs, labels)).where("predicted = 0").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("mixing sources to target weights", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
