"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

Training is online FTRL-proximal: each weight has its own learning rate, and the L1 term keeps most weights at zero, so
the fitted model is a short list of weights that every task can hold. Words count as themselves and by their stems
(their first three to six letters), since inflected languages spell one abusive stem with many endings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import joined, pieces


_SALTS = np.arange(1, 4, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)  # keep kinds of features apart


@dataclass(frozen=True)
class ToxicityParams:
    sample_rows: int = 8_000  # labelled documents that the model is fitted on, at most
    passes: int = 4
    bits: int = 22  # features are hashed into 2**bits weights
    stems: tuple[int, ...] = (3, 4, 5, 6)
    rate: float = 0.3
    smoothing: float = 1.0
    l1: float = 8.0
    l2: float = 1.0
    threshold: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    slots: np.ndarray  # hashed features whose weight is not zero, ascending
    weights: np.ndarray
    bias: float
    params: ToxicityParams


def _features(texts: list[str | None], params: ToxicityParams) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of (text number, hashed feature), repeats included, in pieces of bounded size."""
    shift = np.uint64(64 - params.bits)
    for p in pieces(texts):
        words = p.hashes(p.starts, p.ends)
        yield p.owners, words >> shift
        for k in params.stems:
            long = p.ends - p.starts > k
            stem = p.hashes(p.starts[long], p.starts[long] + k)
            yield p.owners[long], stem + _SALTS[2] >> shift
        for gap in (1, 2):  # neighbours, and pairs that skip one word
            first = np.flatnonzero(p.owners[:-gap] == p.owners[gap:]) if len(words) > gap else np.zeros(0, dtype=np.int64)
            yield p.owners[first], joined(words, first, 2, gap) + _SALTS[gap - 1] >> shift


class _Ftrl:
    """FTRL-proximal state: for each weight the shifted gradient sum and the sum of squared gradients."""

    def __init__(self, params: ToxicityParams):
        self.p = params
        self.z = np.zeros((1 << params.bits) + 1)  # the last one is the bias
        self.n = np.zeros_like(self.z)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, p = self.z[at], self.p
        w = -(z - np.sign(z) * p.l1) / ((p.smoothing + np.sqrt(self.n[at])) / p.rate + p.l2)
        return np.where(np.abs(z) > p.l1, w, 0.0)

    def learn(self, features: np.ndarray, label: int) -> None:
        at = np.append(features, len(self.z) - 1)
        w = self.weights(at)
        g = _sigmoid(w.sum()) - label
        grown = self.n[at] + g * g
        self.z[at] += g - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.p.rate * w
        self.n[at] = grown


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, params: ToxicityParams = ToxicityParams()) -> ToxicityModel:
    """Fit on documents ``(doc_id, text)`` with labels ``(doc_id, toxic)``.

    At most ``sample_rows`` labelled documents take part, those whose hashed ids are smallest. Their features are
    found in parallel and then stream through one task in a fixed order, so reruns give the same model. Null labels are left out; of several labels
    for one id the highest counts. Without any labelled document every score is one half.
    """
    chosen = (
        labels.where(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
        .select("doc_id", "label", F.xxhash64("doc_id").alias("draw"))
        .orderBy("draw", "doc_id")
        .limit(params.sample_rows)
    )
    # The chosen ids are bounded by sample_rows, so they are safe to broadcast.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rounds = F.explode(F.sequence(F.lit(1), F.lit(params.passes))).alias("round")

    def features(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in columns:
            found = ([slots for _, slots in _features([text], params)] for text in texts)
            yield pd.Series([np.unique(np.concatenate(own)).astype(np.int32) if own else np.zeros(0, np.int32) for own in found], dtype=object)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = _Ftrl(params)
        for batch in batches:
            for own, label in zip(batch["features"], batch["label"], strict=True):
                state.learn(own, label)
        w = state.weights(slice(None))
        kept = np.flatnonzero(w)
        yield pd.DataFrame({"slot": kept, "weight": w[kept]})

    rows = (
        sample.select("draw", "doc_id", F.pandas_udf(features, "array<int>")("text").alias("features"), F.col("label").cast("int").alias("label"))
        .repartition(1)
        .select(rounds, "*")
        .sortWithinPartitions("round", "draw", "doc_id", "features")
        .select("features", "label")
        .mapInPandas(train, "slot long, weight double")
        .toPandas()
        .sort_values("slot")
    )
    bias = rows.loc[rows["slot"] == 1 << params.bits, "weight"].sum()
    rows = rows[rows["slot"] < 1 << params.bits]
    return ToxicityModel(rows["slot"].to_numpy(), rows["weight"].to_numpy(), float(bias), params)


def toxicity_scores(texts: list[str | None], table: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """Probability that each text is toxic; table holds a weight for every hashed feature."""
    found = []
    for owners, slots in _features(texts, model.params):
        own = np.flatnonzero(table[slots])
        found.append((owners[own].astype(np.int64) << model.params.bits) | slots[own].astype(np.int64))
    total = np.full(len(texts), model.bias)
    if found:
        each = np.unique(np.concatenate(found))
        total += np.bincount(each >> model.params.bits, weights=table[each & ((1 << model.params.bits) - 1)], minlength=len(texts))
    return _sigmoid(total)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from the threshold on) added.

    Whole texts are scored. Null and empty texts, and texts without words, get the score of no evidence. Columns of
    ``docs`` that are already called score or predicted are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m = shared.value
        table = np.zeros(1 << m.params.bits, dtype=np.float32)
        table[m.slots] = m.weights
        for texts in columns:
            yield pd.Series(toxicity_scores(texts.tolist(), table, m))

    scored = docs.withColumn("score", F.pandas_udf(score, "double")("text"))
    return scored.withColumn("predicted", (F.col("score") >= model.params.threshold).cast("int"))
