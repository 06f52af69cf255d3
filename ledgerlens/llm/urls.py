"""Allow and block rules for URLs, matched by host and path with joins on short hashes.

A rule holds for its host and all subdomains, and for every path that starts with the rule's. Each URL is expanded into
the expressions under which a rule could list it: an ending of its host followed by a beginning of its path. These meet
the rules on the first digits of their digests; the full digest then confirms the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SHORT_DIGITS = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _CAPITALS, _CAPITALS.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The rows of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of their ``url`` added.

    ``rules`` has ``host``, ``path`` and ``verdict``. The longest rule that fits decides; of equally long ones that
    with the longer host, then ``block`` before ``allow``. Without a fitting rule, ``rule`` is null and the verdict is
    ``otherwise``, so also for null URLs and for those without a host. Columns of ``pages`` with these names are
    replaced. The combinations of host labels and path length that occur in the rules are read by Spark's driver.
    """
    rules = rules.where("host is not null and path is not null").select(
        F.concat("host", "path").alias("rule"),
        F.col("verdict").alias("decided"),
        F.length("host").alias("host_length"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("path_length"),
    )
    shapes = [(r[0], r[1]) for r in rules.select("labels", "path_length").distinct().collect()]
    pages = pages.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url"))).drop("rule", "verdict")

    listed = F.array(*(F.struct(F.lit(labels).alias("labels"), F.lit(length).alias("length")) for labels, length in shapes))
    digest = F.sha2("expression", 256)
    expressions = (
        pages.select("host", "path")
        .distinct()
        .withColumn("shape", F.explode(listed) if shapes else F.lit(None).cast("struct<labels:int,length:int>"))
        .where((F.size(F.split("host", r"\.")) >= F.col("shape.labels")) & (F.length("path") >= F.col("shape.length")))
        .withColumn("expression", F.concat(F.expr("substring_index(host, '.', -shape.labels)"), F.expr("left(path, shape.length)")))
        .select("host", "path", digest.alias("digest"), F.substring(digest, 1, SHORT_DIGITS).alias("short"))
    )
    known = F.sha2("rule", 256)
    known_rules = rules.select("rule", "decided", "host_length", known.alias("known"), F.substring(known, 1, SHORT_DIGITS).alias("short"))
    rank = F.struct(F.length("rule").alias("length"), "host_length", (F.col("decided") == "block").alias("blocks"), "rule", "decided")
    found = (
        expressions.join(known_rules, "short")
        .where("digest = known")
        .groupBy(F.col("host").alias("at_host"), F.col("path").alias("at_path"))
        .agg(F.max(rank).alias("best"))
    )
    judged = pages.join(found, (F.col("host") == F.col("at_host")) & (F.col("path") == F.col("at_path")), "left")
    return judged.withColumns({"rule": F.col("best.rule"), "verdict": F.coalesce("best.decided", F.lit(otherwise))}).drop("at_host", "at_path", "best")
