"""Similarity join of documents on shared word shingles, through MinHash banding.

Each text gets several bands of min-hashes, called trees here. Two texts meet in a tree when all its min-hashes agree.
Their number is the same for all texts and follows from the parameters: the largest with which a pair at the similarity
threshold meets in at least one tree with the target recall. Every pair that meets is then checked on the full sets.

Texts with equal shingle sets are handled once. Pairs are counted where they are checked and never written out, so a
group of thousands of near copies costs rows in proportion to its texts, and large groups are split over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.graph import components
from ledgerlens.llm.storage import saved
from ledgerlens.llm.words import SHINGLE_WORDS, mix, shingles


@dataclass(frozen=True)
class JoinParams:
    words: int = SHINGLE_WORDS
    threshold: float = 0.8
    trees: int = 16
    depth: int = 8  # min-hashes in each tree, at most
    recall: float = 0.995  # chance that a pair at the threshold meets in some tree
    block: int = 512  # texts that are compared in one step; larger groups are split


def matched_depth(params: JoinParams) -> int:
    """How many min-hashes have to agree: the most that reach the target recall."""
    depth = params.depth
    while depth > 1 and 1 - (1 - params.threshold**depth) ** params.trees < params.recall:
        depth -= 1
    return depth


def trie_keys(sets: np.ndarray, begin: np.ndarray, params: JoinParams) -> np.ndarray:
    """For each text with shingles, a row of keys: one per tree, equal where all its min-hashes agree."""
    depth = matched_depth(params)
    draws = np.random.default_rng(7).integers(1, 1 << 63, size=(2, params.trees, depth), dtype=np.uint64)
    draws[0] |= np.uint64(1)
    keys = np.empty((len(begin), params.trees), dtype=np.uint64)
    for tree in range(params.trees):
        key = np.full(len(begin), tree, dtype=np.uint64)
        for level in range(depth):
            least = np.minimum.reduceat(sets * draws[0, tree, level] + draws[1, tree, level], begin)
            key = mix(key * np.uint64(31) + least)
        keys[:, tree] = key
    return keys


def _sketch(params: JoinParams):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo in range(0, len(batch), 256):
                part = batch.iloc[lo : lo + 256]
                found, at = shingles(part["text"].tolist(), params.words)
                full = np.flatnonzero(np.diff(at))
                content: list = [None] * len(part)
                keys: list = [None] * len(part)
                if len(full):
                    for i, row in zip(full, trie_keys(found, at[full], params).view(np.int64), strict=True):
                        own = np.unique(found[at[i] : at[i + 1]])
                        content[i] = int(np.bitwise_xor.reduce(mix(own)).view(np.int64)), int(own.sum().view(np.int64)), len(own)
                        keys[i] = row
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "content": [str(c) if c else None for c in content], "keys": keys})

    return sketch


def _whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The groups of rows that follow each other with an equal key, across batches."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[key].to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]])
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            if rest and rest[0][key].iloc[0] != values[lo]:
                yield pd.concat(rest) if len(rest) > 1 else rest[0]
                rest = []
            rest.append(batch.iloc[lo:hi])
    if rest:
        yield pd.concat(rest)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each pair of sets has in common."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(counts > 1)
    column = np.full(len(values), -1)
    column[shared] = np.arange(len(shared))
    column = column[inverse]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    column, owners = column[order], owners[order]
    for lo in range(0, len(shared), 4096):
        a, b = np.searchsorted(column, [lo, min(lo + 4096, len(shared))])
        part = np.zeros((len(sets), min(4096, len(shared) - lo)), dtype=np.float32)
        part[owners[a:b], column[a:b] - lo] = 1
        total += part @ part.T
    return total


def _check(params: JoinParams):
    """Links within each group of texts that met: for each text how many documents it is linked to, and one tie."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nodes, ties, linked = [], [], []
        for group in _whole_groups(batches, "cell"):
            group = group.drop_duplicates("rep")
            if len(group) < 2:
                continue
            sets = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]]
            sizes = np.array([len(s) for s in sets])
            both = shared_counts(sets)
            similar = both >= params.threshold * (sizes[:, None] + sizes[None, :] - both) - 1e-9
            np.fill_diagonal(similar, False)
            if group["crossing"].iloc[0]:  # two parts of a split group: pairs within a part are checked elsewhere
                side = group["part"].to_numpy()
                similar &= side[:, None] != side[None, :]
            rows = np.flatnonzero(similar.any(1))
            if not len(rows):
                continue
            # A pair that also meets in a group with a smaller number is counted there.
            similar, here = similar[np.ix_(rows, rows)], group["bucket"].iloc[0]
            earlier = [b[b < here] for b in group["buckets"].iloc[rows]]
            known = np.unique(np.concatenate(earlier))
            seen = np.zeros((len(rows), len(known)), dtype=np.float32)
            for i, own in enumerate(earlier):
                seen[i, np.searchsorted(known, own)] = 1
            first = similar & (seen @ seen.T == 0)
            rep, copies = group["rep"].to_numpy()[rows], group["copies"].to_numpy()[rows]
            label = rep.copy()
            while True:
                lower = np.minimum(label, np.where(similar, label[None, :], np.iinfo(np.int64).max).min(1))
                if (lower == label).all():
                    break
                label = lower
            nodes.append(rep)
            ties.append(label)
            linked.append(first @ copies)
        if nodes:
            yield pd.DataFrame({"a": np.concatenate(nodes), "b": np.concatenate(ties), "linked": np.concatenate(linked)})

    return check


def near_duplicates(docs: DataFrame, params: JoinParams = JoinParams()) -> DataFrame:
    """Groups of documents ``(doc_id, text)`` whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    Returns one row per row of ``docs``: ``doc_id``; ``class_id``, the smallest doc_id among the documents connected
    by links; ``links``, the number of other documents that are similar enough, copies included; and ``copies``, the
    number of documents with the same shingles, itself included. A text of fewer than ``words`` words has one
    shingle, all of its words. Null texts and texts without words are linked to nothing. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = saved(docs.mapInPandas(_sketch(params), "doc_id long, content string, keys array<long>"))
    texts = saved(
        sketches.where("content is not null")
        .groupBy("content")
        .agg(F.min(F.struct("doc_id", "keys")).alias("first"), F.count("*").alias("copies"))
        .select("content", F.col("first.doc_id").alias("rep"), "copies", F.col("first.keys").alias("keys"))
    )

    met = texts.select("rep", "copies", F.explode("keys").alias("bucket"))
    # Many trees gather the same texts: one of equal groups is enough.
    groups = (
        met.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(rep))").alias("mark"), F.min("rep").alias("low"))
        .where("n > 1")
        .groupBy("n", "mark", "low")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "n")
    )
    own = met.join(groups, "bucket").groupBy("rep").agg(F.first("copies").alias("copies"), F.collect_list(F.struct("bucket", "n")).alias("own"))

    def pack(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in columns:
            out = []
            for lo in range(0, len(column), 256):
                found, at = shingles(column.iloc[lo : lo + 256].tolist(), params.words)
                out += [np.unique(found[a:b]).tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pd.Series(out)

    packed = F.pandas_udf(pack, "binary")
    parts = F.ceil(F.col("own.n") / params.block).cast("int")
    cells = (
        docs.join(own, docs["doc_id"] == own["rep"])
        .select("rep", "copies", "own", packed("text").alias("shingles"))
        .select("rep", "copies", "shingles", F.col("own.bucket").alias("buckets"), F.explode("own").alias("own"))
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("rep"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            F.xxhash64("own.bucket", F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
            F.col("own.bucket").alias("bucket"),
            (F.col("part") != F.col("other")).alias("crossing"),
            *("part", "rep", "copies", "buckets", "shingles"),
        )
    )
    links = saved(cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(_check(params), "a long, b long, linked double"))
    counted = links.groupBy(F.col("a").alias("rep")).agg(F.sum("linked").cast("long").alias("linked"))
    classes = components(links).withColumnRenamed("node", "rep")
    found = texts.select("content", "rep", "copies").join(counted, "rep", "left").join(classes, "rep", "left")
    return sketches.join(found, "content", "left").select(
        "doc_id",
        F.coalesce("component", "rep", "doc_id").alias("class_id"),
        (F.coalesce("linked", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("links"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )


def drop_near_duplicates(docs: DataFrame, params: JoinParams = JoinParams()) -> DataFrame:
    """One document of each group, the one with the smallest doc_id. Rows that repeat its doc_id stay with it."""
    extra = near_duplicates(docs, params).where("class_id <> doc_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
