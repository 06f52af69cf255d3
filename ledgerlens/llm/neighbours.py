"""Nearest neighbours by cosine, through multi-index hashing of learned binary codes.

Vectors are turned by learned rotations and reduced to the signs of their components. A code is cut into substrings,
and each block of vectors keeps one index per substring. If two codes differ in at most r bits, some substring of theirs
differs in at most r divided by the number of substrings (pigeonhole), so looking up the near values of each substring
finds every code within r bits. These are ranked by their exact cosine. The first radius holds enough neighbours; it then
grows until the angle to the last neighbour found makes a nearer vector outside of it unlikely.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchParams:
    neighbours: int = 5
    rotations: int = 4  # each gives a bit for every dimension
    sample_rows: int = 4_000  # vectors that the rotations are learned from, at most
    steps: int = 20
    pilot: int = 512  # codes of a block that are compared outright, to choose the first radius
    spread: float = 2.0  # standard deviations between the expected distance of a neighbour and the last radius
    block: int = 8_192  # vectors in a block
    queries: int = 2_048  # queries that are taken through a block together


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def learn_rotations(sample: np.ndarray, params: SearchParams) -> np.ndarray:
    """Rotations side by side, each turned until the signs of the rotated sample lie close to its components."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    draws, learned = np.random.default_rng(11), []
    for _ in range(params.rotations):
        turn = np.linalg.qr(draws.normal(size=(unit.shape[1], unit.shape[1])))[0]
        for _ in range(params.steps):
            left, _, right = np.linalg.svd(unit.T @ np.where(unit @ turn >= 0, 1.0, -1.0))
            turn = left @ right
        learned.append(turn)
    return np.hstack(learned)


class MultiIndex:
    """A block of vectors with one index of their codes per 16-bit substring."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotations: np.ndarray):
        self.ids, self.vectors, self.rotations = ids, vectors, rotations
        self.norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        self.codes = self.encode(vectors)
        self.bits = rotations.shape[1]
        self.tables = []
        for column in self.codes.T:
            order = np.argsort(column, kind="stable")
            values, begin = np.unique(column[order], return_index=True)
            self.tables.append((values, np.append(begin, len(order)), order))

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        signs = np.packbits(vectors @ self.rotations >= 0, axis=1)
        return np.pad(signs, ((0, 0), (0, signs.shape[1] % 2))).view(np.uint16)

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose codes differ from code in at most radius bits."""
        each, met = radius // len(self.tables), np.zeros(len(self.ids), dtype=bool)
        for (values, begin, order), part in zip(self.tables, code, strict=True):
            near = np.flatnonzero(np.bitwise_count(values ^ part) <= each)
            lengths = begin[near + 1] - begin[near]
            at = np.arange(lengths.sum()) + np.repeat(begin[near] - np.cumsum(lengths) + lengths, lengths)
            met[order[at]] = True
        rows = np.flatnonzero(met)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1, dtype=np.int64) <= radius]

    def nearest(self, query_id: int, query: np.ndarray, code: np.ndarray, params: SearchParams) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the nearest rows, nearest first, ties to the smaller id; never the query's own id."""
        norm = np.sqrt(np.einsum("i,i->", query, query))
        pilot = np.sort(np.bitwise_count(self.codes[: params.pilot] ^ code).sum(1, dtype=np.int64))
        radius = int(pilot[params.neighbours]) if len(pilot) > params.neighbours else self.bits
        while True:
            rows = self.within(code, radius)
            rows = rows[self.ids[rows] != query_id]
            cosines = np.einsum("ij,j->i", self.vectors[rows], query) / (self.norms[rows] * norm)
            best = np.lexsort((self.ids[rows], -cosines))[: params.neighbours]
            if radius >= self.bits:
                break
            part = np.arccos(np.clip(cosines[best[-1]], -1, 1)) / np.pi
            needed = self.bits * part + params.spread * np.sqrt(self.bits * part * (1 - part))
            if radius >= needed:
                break
            radius = min(self.bits, int(np.ceil(needed)))
        return self.ids[rows[best]], cosines[best]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, params: SearchParams = SearchParams()) -> DataFrame:
    """For each row of ``queries`` its nearest rows of ``vectors``, both ``(vec_id, embedding)``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in double precision; equal scores go
    to the smaller vec_id. A query is never its own neighbour. Vectors without a direction (null, zero, or with a null
    or non-finite component) take no part, nor do those whose length differs from that of most vectors in the sample.
    Rows that repeat a vec_id count once. Every vector is indexed; queries go to all blocks.
    """
    vectors, queries = (t.select(F.col("vec_id").cast("long"), "embedding").where(usable(F.col("embedding"))).where("vec_id is not null") for t in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(params.sample_rows).toPandas()["embedding"]
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = int(sample.map(len).mode()[0])
    rotations = learn_rotations(np.stack([v for v in sample if len(v) == length]).astype(np.float64), params)
    vectors, queries = (t.where(F.size("embedding") == length).dropDuplicates(["vec_id"]) for t in (vectors, queries))
    blocks, sets = (-(-t.count() // size) or 1 for t, size in ((vectors, params.block), (queries, params.queries)))

    def dealt(t: DataFrame, own: int, other: int, crossed: bool) -> DataFrame:
        t = t.withColumn("mine", F.pmod(F.xxhash64("vec_id"), F.lit(own))).withColumn("theirs", F.explode(F.sequence(F.lit(0), F.lit(other - 1))))
        cell = F.col("theirs") * own + F.col("mine") if crossed else F.col("mine") * other + F.col("theirs")
        return t.select("vec_id", "embedding", cell.alias("cell"))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            index = MultiIndex(rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(np.float64), rotations)
            points = np.stack(asked["embedding"]).astype(np.float64)
            for query_id, point, code in zip(asked["vec_id"], points, index.encode(points), strict=True):
                ids, cosines = index.nearest(query_id, point, code, params)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": cosines}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    rows, asked = dealt(vectors, blocks, sets, True), dealt(queries, sets, blocks, False)
    found = rows.groupBy("cell").cogroup(asked.groupBy("cell")).applyInPandas(search, _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= params.neighbours).select("query_id", "rank", "vec_id", "score")
