"""Near copies by SimHash: documents whose 64-bit fingerprints differ in a few bits, through a Gray-order hierarchical index.

Every shingle of a text votes on each bit with its hash; the majority decides. Similar texts get similar fingerprints, so
near copies are found by comparing 8 bytes a document.

If two fingerprints differ in at most three bits, one of four equal parts of the bits is the same in both (one part more
than bits that may differ). Fingerprints that share such a part meet in one group, and groups are spread over the tasks; a
crowded group is split again by the bits that are not shared yet. Inside the groups, fingerprints are sorted by Gray rank, which puts those with few differing bits
side by side. Runs of neighbours become nodes of a tree. A node keeps the bits that all fingerprints below it share and its
parent doesn't have, so a search adds up differences on the way down and drops a whole node once there are too many.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import starts, whole_groups
from ledgerlens.llm.graph import components
from ledgerlens.llm.joins import looked_up
from ledgerlens.llm.storage import saved

BITS = 64
SPLITS = 4
GROUP = ["mask", "shared"]
_SPACE = re.compile(rb"[ \t-\r]")


@dataclass(frozen=True)
class SimHashParams:
    words: int = 3  # words in a shingle
    seed: int = 42
    crowd: int = 1 << 18  # fingerprints in a group from which on it is split
    fanout: int = 8  # children of a node of the index
    piece_bytes: int = 1 << 20  # text that is worked through at once
    differing: int = 3  # fingerprints are linked at this many differing bits or fewer


def _pieces(text: bytes, size: int) -> Iterator[list[bytes]]:
    """The words of a text in lower case, in lists made from about ``size`` bytes each. Only A to Z change."""
    at = 0
    while at < len(text):
        end = _SPACE.search(text, at + size)
        end = end.start() if end else len(text)
        yield text[at:end].lower().split()
        at = end


def shingle_hashes(text: bytes, params: SimHashParams = SimHashParams()) -> Iterator[np.ndarray]:
    """XXH64 of every run of ``words`` words, repeats included; of all words if there are fewer, of nothing without any."""
    digest, seed, n = xxhash.xxh64_intdigest, params.seed, params.words
    words: list[bytes] = []
    hashed = False
    for more in _pieces(text, params.piece_bytes):
        words += more
        if len(words) >= n:
            joined = b" ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words])
            starts = [0, *ends[:-n].tolist()]
            yield np.array([digest(joined[a:b], seed) for a, b in zip(starts, (ends[n - 1 :] - 1).tolist(), strict=True)], dtype=np.uint64)
            words, hashed = words[len(words) - n + 1 :], True
    if words and not hashed:
        yield np.array([digest(b" ".join(words), seed)], dtype=np.uint64)


def simhash(text: bytes | None, params: SimHashParams = SimHashParams()) -> int:
    """Bit by bit whether more than half of the shingle hashes have it set; 0 for a text without words."""
    votes, total = np.zeros(BITS, dtype=np.int64), 0
    for hashes in shingle_hashes(text or b"", params):
        for part in np.split(hashes, range(1 << 14, len(hashes), 1 << 14)):
            votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.uint64)[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence, in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A tree over fingerprints in Gray order. Each group's fingerprints follow each other and meet only each other."""

    def __init__(self, codes: np.ndarray, groups: np.ndarray, fanout: int):
        self.codes, self.groups, self.fanout = codes, groups, fanout
        ones = zeros = codes  # the bits that are 1 in all codes below a node, and those that are 1 in any
        low = high = groups
        levels = [(np.full(len(codes), ~np.uint64(0)), ones, low, high)]
        while len(ones) > 1:
            at = np.arange(0, len(ones), fanout)
            ones, zeros = np.bitwise_and.reduceat(ones, at), np.bitwise_or.reduceat(zeros, at)
            low, high = low[at], np.maximum.reduceat(high, at)
            levels.append((~(ones ^ zeros), ones, low, high))
        self.levels = []  # from the root down: own bits, their values, first and last group
        for depth, (shared, values, first, last) in enumerate(levels):
            above = levels[depth + 1][0][np.arange(len(values)) // fanout] if depth + 1 < len(levels) else np.uint64(0)
            self.levels.insert(0, (shared & ~above, values, first, last))

    def pairs(self, lo: int, hi: int, differing: int, most: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of each code from ``lo`` to ``hi`` and a later one that differ in at most ``differing`` bits."""
        asked = np.arange(lo, hi)
        open_nodes = [(0, asked, np.zeros(len(asked), dtype=np.int64), np.zeros(len(asked), dtype=np.uint8))]
        while open_nodes:
            depth, query, node, so_far = open_nodes.pop()
            if len(query) > most:
                half = len(query) // 2
                open_nodes += [(depth, query[:half], node[:half], so_far[:half]), (depth, query[half:], node[half:], so_far[half:])]
                continue
            own, values, first, last = self.levels[depth]
            so_far = so_far + np.bitwise_count((self.codes[query] ^ values[node]) & own[node])
            group = self.groups[query]
            near = (so_far <= differing) & (first[node] <= group) & (group <= last[node])
            query, node, so_far = query[near], node[near], so_far[near]
            if depth + 1 == len(self.levels):
                later = node > query
                yield query[later], node[later]
                continue
            below = self.fanout ** (len(self.levels) - depth - 2)  # codes under each child
            child = (node[:, None] * self.fanout + np.arange(self.fanout)).ravel()
            query, so_far = np.repeat(query, self.fanout), np.repeat(so_far, self.fanout)
            left = (child < len(self.levels[depth + 1][1])) & ((child + 1) * below > query)
            open_nodes.append((depth + 1, query[left], child[left], so_far[left]))


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Put both ends of every pair in one class; ``root`` names each class by its smallest position."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def linked(codes: np.ndarray, groups: np.ndarray, params: SimHashParams = SimHashParams()) -> np.ndarray:
    """For each code the position of the smallest one that it is tied to by links within its group."""
    index, root = GrayIndex(codes, groups, params.fanout), np.arange(len(codes))
    for lo in range(0, len(codes), 1 << 15):
        for a, b in index.pairs(lo, min(lo + (1 << 15), len(codes)), params.differing):
            _unite(root, a, b)
    return root


def finer_masks(mask: int, parts: int) -> list[int]:
    """The mask with one of ``parts`` equal parts of its open bits added, for each part."""
    open_bits = [b for b in range(BITS) if not mask >> b & 1]
    return [mask | sum(1 << int(b) for b in part) for part in np.array_split(open_bits, parts)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _long(value: int) -> Column:
    return F.lit(_signed(value)).cast("long")


def _grouped(codes: DataFrame, params: SimHashParams) -> DataFrame:
    """``(mask, shared, fingerprint)``: each fingerprint with every group it belongs to, those with equal bits under a mask.

    A pair within reach meets in at least one group. Four splits leave 20 of 64 bits open, so no group can hold more than
    about a million fingerprints, however many there are.
    """
    parts = params.differing + 1
    masks, open_groups, groups = [0], codes.select("fingerprint", F.lit(0).cast("long").alias("mask")), None
    for _ in range(SPLITS):
        finer = {m: finer_masks(m, parts) for m in masks}
        masks = [f for own in finer.values() for f in own]
        known = F.create_map(*(x for m, own in finer.items() for x in (_long(m), F.array(*map(_long, own)))))
        split = open_groups.select("fingerprint", F.explode(known[F.col("mask")]).alias("mask"))
        split = split.withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask")))
        crowded = saved(split.groupBy(*GROUP).count().where(F.col("count") > params.crowd).drop("count"))
        if crowded.isEmpty():
            return split if groups is None else groups.unionByName(split)
        calm = split.join(crowded, GROUP, "left_anti")
        groups = calm if groups is None else groups.unionByName(calm)
        open_groups = split.join(crowded, GROUP, "left_semi")
    return groups.unionByName(open_groups)


def _ties(params: SimHashParams):
    def ties(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in whole_groups(batches, GROUP, params.crowd):
            groups = np.cumsum(starts(part, GROUP))
            codes = part["fingerprint"].to_numpy().view(np.uint64)
            order = np.lexsort((gray_rank(codes), groups))
            codes = codes[order]
            root = linked(codes, groups[order], params)
            tied = np.flatnonzero(root != np.arange(len(root)))
            yield pd.DataFrame({"a": codes[tied].view(np.int64), "b": codes[root[tied]].view(np.int64)})

    return ties


def fingerprints(docs: DataFrame, params: SimHashParams = SimHashParams()) -> DataFrame:
    """``(doc_id, fingerprint)`` of each row of ``docs (doc_id, text)``; the 64 bits are held in a signed long."""

    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(simhash(text, params)) for text in texts], dtype="int64")

    # Bytes instead of strings: nothing is decoded, and text that is not valid UTF-8 passes as it is.
    text = F.col("text").cast("binary")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.pandas_udf(found, "long")(text).alias("fingerprint"))


def simhash_components(docs: DataFrame, params: SimHashParams = SimHashParams()) -> DataFrame:
    """Near copies among ``docs (doc_id, text)``: one row per row of ``docs`` with its fingerprint and component.

    Returns ``doc_id``, ``fingerprint`` (a signed long) and ``component_id``, the smallest doc_id that can be reached
    over links between fingerprints with at most ``differing`` unequal bits. Null texts and texts without words have
    fingerprint 0 and are linked like any other. Rows that repeat a doc_id, also with another text, are documents of
    their own. Rows without a doc_id are linked too, but give no component its name. Other columns are not read.
    """
    found = saved(fingerprints(docs, params))
    codes = saved(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))
    grouped = _grouped(codes, params).repartition(*GROUP).sortWithinPartitions(*GROUP)
    classes = components(saved(grouped.mapInPandas(_ties(params), "a long, b long")))
    members = saved(codes.join(classes.withColumnRenamed("node", "fingerprint"), "fingerprint"))
    names = saved(members.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("copies")))
    named = looked_up(members.select("fingerprint", "component"), names, "component").select("fingerprint", "component_id")
    codes = saved(codes.join(named, "fingerprint", "left").select("fingerprint", "copies", F.coalesce("component_id", "first_id").alias("component_id")))
    return looked_up(found, codes, "fingerprint").select("doc_id", "fingerprint", "component_id")
