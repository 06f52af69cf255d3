"""Mixing document sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end, over and over, and the source gives exactly its target from the
beginning of that stream. What it gives is cut into blocks of equally many words, and all blocks are lined up by source.
The mix is a row of slots: slot i takes the block at the point i * golden ratio modulo 1 of that line. The points cover
every part of the line evenly, so any stretch of the mix has the target weights. The ratio is rounded to a fraction of
two Fibonacci numbers, which gives every block one slot of its own, worked out from the block's number alone.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixParams:
    weights: tuple[float, ...] = (5, 2, 1)  # of the sources by name, null last, over and over
    share: float = 1.5  # words in the mix for each word in the sources
    repeats: float = 2.0  # no source and no document is taken more often than this; a whole number
    slots: int = 1 << 18  # slots of a mix, about, as long as blocks stay under block_words
    block_words: int = 4096
    rows: int = 1024  # documents that are ordered in one step


def mix_targets(sizes: dict[str | None, int], params: MixParams = MixParams()) -> dict[str | None, float]:
    """Words to take from each source: its weight's part of the whole, with what exceeds the cap shared out anew."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: params.weights[i % len(params.weights)] for i, s in enumerate(names)}
    rest, open_, targets = params.share * sum(sizes.values()), list(names), {}
    while open_:
        unit = rest / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit > params.repeats * sizes[s]]
        for s in full or open_:
            targets[s] = params.repeats * sizes[s] if full else weight[s] * unit
            rest -= targets[s] if full else 0
        open_ = [s for s in open_ if s not in targets]
    return targets


def _starts(df: DataFrame, group: str, bucket: str, order: list[str], value: Column) -> DataFrame:
    """Adds ``start``, the sum of value over all earlier rows of the group. Rows are ordered by bucket, then order.

    Only the rows of one bucket are ordered in one step, so a group with most of the rows spreads over many tasks.
    """
    df = df.withColumn("amount", value)
    sums = df.groupBy(group, bucket).agg(F.sum("amount").alias("held"))
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(group, bucket, F.coalesce(F.sum("held").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = df.withColumn("inside", F.coalesce(F.sum("amount").over(within), F.lit(0)))
    return inside.join(sums, [group, bucket]).withColumn("start", F.col("earlier") + F.col("inside")).drop("earlier", "inside", "amount", bucket)


def _slot(place: Column, blocks: int) -> Column:
    """The slot of the block at a place in the line of all blocks."""
    step, size = 1, 1
    while size < blocks:
        step, size = size, step + size
    # Slot i takes place i * step modulo size; the inverse of step leads back from the place to the slot.
    back = F.lit(pow(step, -1, size)).cast("decimal(19,0)")
    return (place.cast("decimal(19,0)") * back % F.lit(size).cast("decimal(19,0)")).cast("long")


@dataclass(frozen=True)
class Mix:
    documents: DataFrame  # doc_id, number (of its source), size, source_size, target
    pieces: DataFrame  # slot, doc_id, size (of the document), turn (0 when it is taken first), first_word, words


def mix_sources(docs: DataFrame, params: MixParams = MixParams()) -> Mix:
    """Schedule the documents ``(doc_id, text, source)``.

    A null text counts as empty, and empty texts are never taken. A null source is a source of its own. Rows that
    repeat a doc_id count once. One row per source reaches Spark's driver; documents stay in Spark.
    """
    sizes = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = saved(sizes.groupBy("doc_id").agg(F.max(F.struct("size", "source")).alias("one")).select("doc_id", "one.*"))
    rows = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    held = {r["source"]: r["size"] for r in rows}
    targets = mix_targets(held, params)
    quotas = {s: min(round(targets[s]), int(params.repeats * held[s])) for s in targets}
    total = sum(quotas.values())
    block = int(min(max(1, -(-total // params.slots)), params.block_words))
    plan, blocks = [], 0
    for number, s in enumerate(targets):
        plan.append((s, number, held[s], float(targets[s]), quotas[s], blocks))
        blocks += -(-quotas[s] // block)
    schema = "source string, number int, source_size long, target double, quota long, first_block long"
    plan = docs.sparkSession.createDataFrame(plan, schema)
    numbered = sizes.join(plan, sizes["source"].eqNullSafe(plan["source"])).drop(plan["source"])

    buckets = max(1, sum(r["n"] for r in rows) // params.rows)
    draw = F.xxhash64("doc_id", F.lit("mix"))
    ordered = numbered.withColumn("draw", draw).withColumn("bucket", F.pmod(F.xxhash64("draw"), F.lit(buckets)))
    ordered = _starts(ordered, "number", "bucket", ["draw", "doc_id"], F.col("size"))
    turns = F.expr("sequence(0, cast((quota - 1 - start) div source_size as int))")
    taken = ordered.where("size > 0 and start < quota").withColumn("turn", F.explode(turns))
    taken = taken.withColumn("start", F.col("turn") * F.col("source_size") + F.col("start"))
    taken = taken.withColumn("end", F.least(F.col("start") + F.col("size"), "quota"))
    cut = taken.withColumn("block", F.explode(F.expr(f"sequence(start div {block}, (end - 1) div {block})")))
    begin = F.greatest("start", F.col("block") * block)
    end = F.least("end", (F.col("block") + 1) * block)
    slot = _slot(F.col("first_block") + F.col("block"), blocks)
    pieces = cut.select(slot.alias("slot"), "doc_id", "size", "turn", (begin - F.col("start")).alias("first_word"), (end - begin).alias("words"))
    return Mix(numbered, pieces)


def _first_slot() -> Column:
    return F.min_by("slot", F.struct("turn", "first_word"))


def words_taken(docs: DataFrame, params: MixParams = MixParams()) -> DataFrame:
    """For each doc_id its ``size``, ``source_size``, the ``target`` of its source, the words ``taken`` from it, and
    ``first_slot``, the place of its first word in the mix, null if nothing is taken.
    """
    mix = mix_sources(docs, params)
    taken = mix.pieces.groupBy(F.col("doc_id").alias("id")).agg(F.sum("words").alias("taken"), _first_slot().alias("first_slot"))
    found = mix.documents.join(taken, F.col("doc_id").eqNullSafe(F.col("id")), "left")
    return found.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot")


def mixed_documents(docs: DataFrame, params: MixParams = MixParams()) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, in the order of their slots and the columns of ``docs``.

    Any stretch of the rows that is long against ``block_words`` has about the target weights. Texts stay whole: a document
    goes where its first word goes. The one in which a source reaches its target is kept or left out, whichever is nearer
    to the target.
    """
    pieces = mix_sources(docs, replace(params, slots=1)).pieces  # full blocks, which hold several documents
    turns = pieces.groupBy(F.col("doc_id").alias("taken_id"), "turn").agg(F.sum("words").alias("taken"), F.max("size").alias("held"), _first_slot().alias("first"))
    turns = turns.where("2 * taken >= held").select("taken_id", "first")
    found = docs.join(turns, docs["doc_id"].eqNullSafe(turns["taken_id"])).orderBy(turns["first"], docs["doc_id"])
    return found.select(*[docs[c] for c in docs.columns])
