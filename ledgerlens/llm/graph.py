"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """For each node of the links ``(a long, b long)`` its ``component``: the smallest node it is connected to.

    Each round ties every node to the smallest one in its neighbourhood, first among larger nodes and then among
    smaller ones, which leaves a star around the smallest node of each component after a few rounds, also for long
    chains. The links stay in Spark; only a row count and a checksum reach its driver. Links with a null end or from
    a node to itself tie nothing.
    """
    edges = saved(_ordered(links.select("a", "b")))
    before = None
    while (state := _checksum(edges)) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        outward = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        outward = saved(_ordered(outward))
        lowest = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(_ordered(inward.unionByName(lowest.withColumnRenamed("low", "b"))))
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()


def _ordered(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
