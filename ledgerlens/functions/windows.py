"""Ordered-window primitives that survive hot keys.

A plain ``Window.partitionBy(keys).orderBy(...)`` puts every row of a key into
one task.  A store-product pair (or all snapshots of a store, whose product is
NULL) can hold a large share of the feed, so these helpers count the rows of
each key first.  Keys above ``HOT_KEY_ROWS`` are split into buckets that are
monotone in the ordering (by default the hour); every other key is one bucket.
The window runs inside each (key, bucket), and a summary table with one row per
key and bucket stitches the buckets together: the last row of each bucket for
``lag``, the bucket totals for running sums and counts for ranks.

The helpers read their input several times, so give them a written table or a
cheap projection of one.

Keys are packed into a struct so that NULL key values group and join as equals
without rewriting the join condition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GK, BK = "_gk", "_bk"
# A key with more rows than this is split. A task sorts this many rows with ease.
HOT_KEY_ROWS = 1_000_000


def group_key(cols: Sequence[str]) -> Column:
    """NULL-safe grouping key: a struct of the key columns."""
    return F.struct(*[F.col(c) for c in cols])


def hour_bucket(ts: str) -> Column:
    """Hour of a timestamp; NULL times go to a bucket after every hour."""
    return F.coalesce(F.substring(F.col(ts).cast("string"), 1, 13), F.lit("9999-12-31 24"))


def _with_keys(df: DataFrame, keys: Sequence[str], bucket: Column, hot_rows: int | None) -> DataFrame:
    """Add the key, ``_hot`` (true or NULL) and the bucket, which is the same for all rows of a key unless the key is hot.

    There is at most one hot key per ``hot_rows`` rows of input, which bounds the broadcast.
    """
    d = df.withColumn(GK, group_key(keys))
    counts = d.groupBy(GK).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.filter(F.col("_rows") > (HOT_KEY_ROWS if hot_rows is None else hot_rows)).select(GK, F.lit(True).alias("_hot"))
    # A struct, because the buckets of the other keys are NULL and have to join as equals.
    d = d.join(F.broadcast(hot), GK, "left").withColumn(BK, F.struct(F.when(F.col("_hot"), bucket).alias("part")))
    return d


def bucket_with_reach(
    df: DataFrame, ts: str, reach_us: int, untimed: Column, out: str, own: str, width_us: int = 3_600_000_000, together: Column | None = None
) -> DataFrame:
    """Put each row into the time bucket ``out`` and rows near its end also into the next one.

    Within a bucket every row then meets all rows up to ``reach_us`` before it. ``own`` is 1 for a row in its own bucket
    and 0 for a copy, which the caller drops. Rows without a time are never copied; ``untimed`` spreads them. Rows for
    which ``together`` is true all share one bucket and are never copied.
    """
    together = F.lit(False) if together is None else together
    start = F.lit("1900-01-01 00:00:00").cast("timestamp_ntz")
    at = F.timestamp_diff("MICROSECOND", start, F.col(ts))
    bucket, reached = F.floor(at / F.lit(width_us)), F.floor((at + F.lit(reach_us)) / F.lit(width_us))
    places = F.when((reached > bucket) & ~together, F.array(F.lit(1), F.lit(0))).otherwise(F.array(F.lit(1)))
    d = df.withColumn(out, bucket).withColumn(own, F.explode(places))
    spread = F.lit(-1_000_000) - F.pmod(F.xxhash64(untimed), F.lit(1024))
    return d.withColumn(out, F.when(~together, F.coalesce(F.col(out) + 1 - F.col(own), spread)))


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    carry: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
    marker: str | None = None,
    hot_rows: int | None = None,
) -> DataFrame:
    """Add ``prefix + c`` holding column ``c`` of the row directly before each row,
    ordered by ``order`` (ascending) within ``keys``.  The first row of a key gets
    NULLs.  If ``marker`` is given, a boolean column of that name tells whether a
    previous row exists.  ``bucket`` must not decrease along ``order``, and
    ``order`` should be a total order (end it with a full tie-break)."""
    d = _with_keys(df, keys, bucket, hot_rows)
    w = Window.partitionBy(GK, BK).orderBy(*order)
    d = d.withColumn("_pos", F.row_number().over(w))
    for c in carry:
        d = d.withColumn(f"_lag_{c}", F.lag(c).over(w))

    # Last row of every non-empty bucket, then the tail of the bucket before it. Only hot keys have more than one bucket.
    order_struct = F.struct(*order)
    tails = d.filter("_hot").groupBy(GK, BK).agg(F.max_by(F.struct(*carry), order_struct).alias("_tail"))
    wb = Window.partitionBy(GK).orderBy(BK)
    tails = tails.select(GK, BK, F.lag("_tail").over(wb).alias("_ptail"))
    d = d.join(tails, [GK, BK], "left")
    first = F.col("_pos") == 1
    for c in carry:
        d = d.withColumn(prefix + c, F.when(first, F.col("_ptail")[c]).otherwise(F.col(f"_lag_{c}")))
    if marker:
        d = d.withColumn(marker, ~first | F.col("_ptail").isNotNull())
    return d.drop(GK, BK, "_hot", "_pos", "_ptail", *[f"_lag_{c}" for c in carry])


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: str,
    bucket: Column,
    out: str,
    hot_rows: int | None = None,
) -> DataFrame:
    """``out`` = sum of ``value`` over rows of the same key whose ordering values are
    not after this row's (peers included, so equal rows share one total)."""
    d = _with_keys(df, keys, bucket, hot_rows)
    w = Window.partitionBy(GK, BK).orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_in_bucket", F.sum(value).over(w))
    totals = d.groupBy(GK, BK).agg(F.sum(value).alias("_bucket_total"))
    wb = Window.partitionBy(GK).orderBy(BK).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(GK, BK, F.coalesce(F.sum("_bucket_total").over(wb), F.lit(0)).alias("_before"))
    d = d.join(totals, [GK, BK], "left")
    return d.withColumn(out, F.col("_before") + F.col("_in_bucket")).drop(GK, BK, "_hot", "_in_bucket", "_before")


def order_rank(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    out: str,
    hot_rows: int | None = None,
) -> DataFrame:
    """``out`` = 1 + number of rows of the same key strictly before this row in
    ``order`` (SQL ``rank``), computed bucket by bucket."""
    d = _with_keys(df, keys, bucket, hot_rows)
    w = Window.partitionBy(GK, BK).orderBy(*order)
    d = d.withColumn("_rank_in_bucket", F.rank().over(w))
    counts = d.groupBy(GK, BK).agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(GK).orderBy(BK).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(GK, BK, F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_before"))
    d = d.join(counts, [GK, BK], "left")
    return d.withColumn(out, (F.col("_before") + F.col("_rank_in_bucket")).cast("bigint")).drop(
        GK, BK, "_hot", "_rank_in_bucket", "_before"
    )


def last_matching(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    is_source: Column,
    carry: Sequence[str],
    bucket: Column,
    prefix: str = "src_",
    hot_rows: int | None = None,
) -> DataFrame:
    """As-of lookup: ``prefix + c`` = column ``c`` of the last row with
    ``is_source`` true at or before each row in ``order`` within ``keys`` (the row
    itself included).  Source rows that should win ties must sort later.

    Within a (key, bucket) this is ``last(..., ignorenulls)`` over a running
    frame; the last source row of each earlier bucket comes from a small
    per-bucket table carried forward over the buckets.
    """
    d = _with_keys(df, keys, bucket, hot_rows).withColumn("_is_src", F.coalesce(is_source, F.lit(False)))
    src = F.when(F.col("_is_src"), F.struct(*carry))
    w = Window.partitionBy(GK, BK).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_in_bucket", F.last(src, ignorenulls=True).over(w))
    order_struct = F.struct(*order)
    tails = (
        d.filter("_is_src")
        .groupBy(GK, BK)
        .agg(F.max_by(F.struct(*carry), order_struct).alias("_tail"))
    )
    # Every bucket that holds rows needs the tail of the latest earlier source bucket.
    buckets = d.select(GK, BK).distinct().join(tails, [GK, BK], "left")
    wb = Window.partitionBy(GK).orderBy(BK).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(GK, BK, F.last("_tail", ignorenulls=True).over(wb).alias("_carried"))
    d = d.join(buckets, [GK, BK], "left")
    found = F.coalesce(F.col("_in_bucket"), F.col("_carried"))
    d = d.withColumn("_found", found)
    for c in carry:
        d = d.withColumn(prefix + c, F.col("_found")[c])
    return d.drop(GK, BK, "_hot", "_is_src", "_in_bucket", "_carried", "_found")
