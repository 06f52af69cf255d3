"""Finding licenses inside documents, in Spark SQL expressions: notices, file headers and whole license texts.

Every text is read in overlapping windows, and a window is two to four times as long as the templates looked for in it. The
hash of a shingle puts it into one of many bands, and the least hash of each band stands for the window. A window and a
template meet when they agree in a band. Their shingles are then compared exactly: a license counts as found when the window
contains enough of the whole template.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.fingerprints import SHINGLE_WORDS, shingle_hashes, text_words
from ledgerlens.llm.license_texts import NOTICES


@dataclass(frozen=True)
class ScanParams:
    shortest: int = 64  # shingles in the shortest window, where each shingle is a band of its own
    band_bits: int = 6  # leading bits of a hash that tell its band in longer windows: 64 bands
    containment: float = 0.8  # part of a template's shingles that a window has to hold


def _least_by_band(shingles: Column, bits: int) -> Column:
    """The smallest hash of every band that has one."""

    def band(h: Column) -> Column:
        return F.shiftright(h, 64 - bits)

    def firsts(ordered: Column) -> Column:
        return F.filter(ordered, lambda h, i: (i == 0) | (band(h) != band(F.get(ordered, i - 1))))

    # Going through a list of one binds the sorted hashes to a name, so they are sorted once.
    return F.get(F.transform(F.array(F.sort_array(shingles)), firsts), F.lit(0))


def _bands(shingles: Column, params: ScanParams) -> Column:
    return F.when(F.col("width") <= params.shortest, F.array_distinct(shingles)).otherwise(_least_by_band(shingles, params.band_bits))


def notice_table(spark: SparkSession, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """The notices as ``(license, notice)``, the input that scan_licenses expects."""
    return spark.createDataFrame(list(notices), "license string, notice string")


def license_files(spark: SparkSession, folder: str) -> DataFrame:
    """Whole license texts from a folder with one file each, named by license (``GPL-3.0.txt``), as ``(license, notice)``."""
    name = F.regexp_extract(F.col("_metadata.file_name"), r"\A(.*?)(?:\.txt)?\z", 1)
    return spark.read.text(folder, wholetext=True).select(name.alias("license"), F.col("value").alias("notice"))


def _templates(notices: DataFrame, params: ScanParams) -> DataFrame:
    """Distinct shingles of each notice, those of them with a number, and the length of the windows to search."""
    numbered = F.transform(
        shingle_hashes(F.col("notice")),
        lambda h, i: F.when(F.exists(F.slice(F.col("words"), i + 1, SHINGLE_WORDS), lambda w: w.rlike(r"\A[0-9]+\z")), h),
    )
    found = notices.select("license", "notice", text_words(F.col("notice")).alias("words")).where(F.size("words") > 0)
    found = found.select("license", F.array_distinct(shingle_hashes(F.col("notice"))).alias("wanted"), F.array_compact(numbered).alias("numbered"))
    width = F.expr(f"cast(greatest({params.shortest}, 2 * pow(2, ceil(log2(size(wanted))))) as int)")
    return found.withColumn("width", width)


def scan_licenses(docs: DataFrame, notices: DataFrame, params: ScanParams = ScanParams()) -> DataFrame:
    """The licenses whose notices occur in ``docs (doc_id, text)``.

    Returns a row for each document and license found: ``doc_id``, ``license``, ``containment`` (the largest part of a
    notice's shingles in one window) and ``first_word`` (where that window begins, from 0). A notice with numbers, such as
    a version, needs a place that has one of them too: version 1 is not taken for version 2. Of notices that share words,
    only the one with most shingles at a place is reported, so a license that contains a shorter one is told from it.
    Documents without a notice, null and empty texts give no row; rows that repeat a doc_id are reported once. The notices
    are a small table that every task holds.

    Windows begin at every half, so some window holds the whole notice. In a long window at least 0.19 of all shingles then
    agree where a notice is found, and so does each of 64 bands with that probability: one in 700,000 is missed.
    """
    templates = _templates(notices, params)
    widths = templates.agg(F.collect_set("width").alias("widths"))
    banded = templates.select("*", F.explode(_bands(F.col("wanted"), params)).alias("least"))

    starts = "sequence(0, greatest(0, size(own) - 1 - width div 2), width div 2)"
    windows = (
        docs.select("doc_id", shingle_hashes(F.col("text")).alias("own"))
        .where(F.size("own") > 0)
        .crossJoin(F.broadcast(widths))  # one row
        .select("doc_id", "own", F.explode("widths").alias("width"))
        .select("doc_id", "width", F.posexplode(F.expr(f"transform({starts}, at -> slice(own, at + 1, width))")).alias("nth", "held"))
        .withColumn("bands", _bands(F.col("held"), params))
    )
    met = windows.select("doc_id", "width", "nth", "held", F.explode("bands").alias("least")).join(F.broadcast(banded), ["width", "least"])
    shared = F.size(F.array_intersect("wanted", "held"))
    same_number = (F.size("numbered") == 0) | F.arrays_overlap("numbered", "held")
    matches = (
        met.where(same_number)
        .select("doc_id", "license", "wanted", "width", shared.alias("shared"), F.expr("nth * (width div 2)").alias("place"))
        .where(F.col("shared") >= params.containment * F.size("wanted"))
        .groupBy("doc_id", "license", "wanted", "width")
        .agg(F.max(F.struct("shared", (-F.col("place")).alias("place"))).alias("best"))
    )
    fits_better = (
        "b.license <> a.license and b.shared > a.shared and arrays_overlap(a.wanted, b.wanted)"
        " and -a.place < b.width - b.place and -b.place < a.width - a.place"
    )
    return (
        matches.groupBy("doc_id")
        .agg(F.collect_list(F.struct("license", "wanted", "width", "best.*")).alias("seen"))
        .select("doc_id", F.inline(F.expr(f"filter(seen, a -> not exists(seen, b -> {fits_better}))")))
        .groupBy("doc_id", "license")
        .agg(F.max(F.col("shared") / F.size("wanted")).alias("containment"), F.min(-F.col("place")).alias("first_word"))
    )
