"""Language identification by compression: the language whose statistics code a text shortest wins.

Each language has a tree of byte contexts of up to ``order`` bytes with the counts of the bytes that followed them. A
byte is predicted from the longest context that is known; a byte never seen there costs an escape and is then predicted
from the next shorter context, among the bytes not yet ruled out (prediction by partial matching, method C). The
statistics are frozen after training, so the cost of each byte in each context is worked out once, and the code length
of a text is a sum of table entries.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
_SLICE = 1 << 20


@dataclass(frozen=True)
class LanguageParams:
    sample_rows: int = 600  # different texts a language is learned from, about
    order: int = 3
    least: int = 3  # contexts seen less often in a language are cut from its tree
    reject_bits: float = 8.0  # from this cost of a byte on, no learned language explains the text


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    symbol: np.ndarray  # of each byte; all bytes never seen in training share one symbol
    follow: np.ndarray  # context reached from each context by each symbol, flat
    bits: np.ndarray  # cost of each symbol in each context, a column for each language
    width: int  # number of symbols
    order: int


def _slices(text: str, order: int) -> Iterator[bytes]:
    """The bytes of a text in slices, each with the order bytes before it, which only set its first contexts."""
    data = b"\n" * order + text.encode("utf-8", "replace")
    for at in range(0, len(data) - order, _SLICE):
        yield data[at : at + _SLICE + order]


def _count_contexts(order: int):
    """For each language, how often each byte follows each context of up to order bytes."""

    def add_up(lang: str, parts: list[bytes]) -> Iterator[pd.DataFrame]:
        b = np.frombuffer(b"".join(parts), dtype=np.uint8).astype(np.int64)
        starts = np.cumsum([0] + [len(p) for p in parts[:-1]])
        at = np.delete(np.arange(len(b)), (starts[:, None] + np.arange(order)).ravel())
        key = b[at]
        for length in range(order + 1):
            if length:
                key |= b[at - length] << (8 * length)
            keys, counts = np.unique(key, return_counts=True)
            yield pd.DataFrame({"lang": lang, "length": length, "key": keys, "n": counts})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                parts, held = [], 0
                for part in (p for text in own["text"] for p in _slices(text, order)):
                    parts.append(part)
                    held += len(part)
                    if held >= _SLICE:
                        yield from add_up(lang, parts)
                        parts, held = [], 0
                if parts:
                    yield from add_up(lang, parts)

    return count


def fit_languages(docs: DataFrame, params: LanguageParams = LanguageParams()) -> LanguageModel:
    """Learn every non-null ``lang`` of ``docs`` from its ``text``.

    About ``sample_rows`` different texts of each language take part, chosen by their hash, and all of them where there
    are no more. Copies count once, so a text that fills a third of all rows weighs no more than a rare one. Only
    context counts reach Spark's driver.
    """
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "text")
    sizes = known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = known.join(F.broadcast(sizes), "lang").where(draw * F.col("n") < params.sample_rows).select("lang", "text").distinct()
    counts = (
        sample.mapInPandas(_count_contexts(params.order), "lang string, length int, key long, n long")
        .groupBy("lang", "length", "key")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    return build_languages(counts, params)


def build_languages(counts: pd.DataFrame, params: LanguageParams) -> LanguageModel:
    """Turn context counts (lang, length, key, n) into tables of next contexts and byte costs."""
    languages = sorted(counts["lang"].unique())
    seen = np.union1d(counts.loc[counts["length"] == 0, "key"].to_numpy(dtype=np.int64), [ord("\n")])  # texts begin as after line breaks
    symbol = np.full(256, len(seen), dtype=np.int64)
    symbol[seen] = np.arange(len(seen))
    width = len(seen) + 1

    # A context is named by its length and bytes, the latest byte lowest. Suffixes of kept contexts are kept as well:
    # they are seen at least as often.
    key, length = counts["key"].to_numpy(dtype=np.int64), counts["length"].to_numpy(dtype=np.int64)
    counts = counts.assign(context=(key >> 8) | (length << 32), byte=key & 255)
    enough = counts.groupby(["lang", "context"])["n"].transform("sum") >= params.least
    counts = counts[enough | (counts["length"] == 0)]
    names = np.unique(np.append(counts["context"].to_numpy(dtype=np.int64), 0))
    lengths, bytes_of = names >> 32, names & 0xFFFFFFFF

    def find(wanted: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(names, wanted), len(names) - 1)
        return np.where(names[at] == wanted, at, -1)

    follow = np.zeros((len(names), width), dtype=np.int32)
    for s, byte in enumerate(seen):
        after = (bytes_of << 8) | byte
        for keep in range(1, params.order + 1):  # the longest known context wins, so it comes last
            target = find((after & ((1 << (8 * keep)) - 1)) | (keep << 32))
            fits = (lengths + 1 >= keep) & (target >= 0)
            follow[fits, s] = target[fits]

    bits = np.empty((len(names) * width, len(languages)), dtype=np.float32)
    shorter = find(np.where(lengths > 0, (bytes_of & ((1 << (8 * np.maximum(lengths - 1, 0))) - 1)) | ((lengths - 1) << 32), 0))
    uniform = np.full(width, 1 / 256)
    uniform[-1] = max(256 - len(seen), 1) / 256
    for column, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        n = np.zeros((len(names), width))
        n[find(own["context"].to_numpy(dtype=np.int64)), symbol[own["byte"].to_numpy(dtype=np.int64)]] = own["n"]
        p = np.empty_like(n)
        for length in range(params.order + 1):
            at = np.flatnonzero(lengths == length)
            base = p[shorter[at]] if length else np.tile(uniform, (len(at), 1))
            total, kinds = n[at].sum(1, keepdims=True), (n[at] > 0).sum(1, keepdims=True)
            left = np.where(n[at] > 0, 0.0, base)
            rest = left.sum(1, keepdims=True)
            escape = np.where(rest > 0, kinds / np.maximum(total + kinds, 1), 0.0)
            scale = np.where(rest > 0, total + kinds, np.maximum(total, 1))
            p[at] = np.where(total > 0, n[at] / np.maximum(scale, 1) + escape * left / np.maximum(rest, 1e-300), base)
        p[:, -1] /= max(256 - len(seen), 1)
        bits[:, column] = -np.log2(np.maximum(p, 1e-12)).ravel()
    return LanguageModel(list(languages), symbol, follow.ravel(), bits, width, params.order)


def code_lengths(texts: list[str | None], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Bits that each language needs for each text, and the number of bytes of each text."""
    total = np.zeros((len(texts), len(model.languages)))
    sizes = np.zeros(len(texts), dtype=np.int64)
    width = model.width
    batch, owners, held = [], [], 0

    def add() -> None:
        b = model.symbol[np.frombuffer(b"".join(batch), dtype=np.uint8)]
        context = np.zeros(len(b) - model.order, dtype=np.int64)
        for back in range(model.order, 0, -1):
            context = model.follow[context * width + b[model.order - back : len(b) - back]]
        cost = model.bits[context.astype(np.int64) * width + b[model.order :]]
        starts = np.cumsum([0] + [len(x) for x in batch])
        for k, i in enumerate(owners):  # the first bytes of each part only set its context
            total[i] += cost[starts[k] : starts[k + 1] - model.order].sum(0, dtype=np.float64)

    for i, text in enumerate(texts):
        for part in _slices(text or "", model.order):
            sizes[i] += len(part) - model.order
            batch.append(part)
            owners.append(i)
            held += len(part)
            if held >= _SLICE:
                add()
                batch, owners, held = [], [], 0
    if batch:
        add()
    return total, sizes


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` with ``lang_pred``, ``score`` and ``byte_bits`` added.

    ``lang_pred`` is the language that codes the whole text shortest (ties: the first by name), or ``und`` where the
    text is null or has no letter. ``score`` is that language's probability among all learned ones, 0 for ``und``.
    ``byte_bits`` is the cost of a byte in that language, null for ``und``. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for column in columns:
            texts = column.tolist()
            known = np.array([bool(m.languages and t and any(map(str.isalpha, t))) for t in texts], dtype=bool)
            total, sizes = code_lengths(texts, m)
            best = total.argmin(1) if m.languages else np.zeros(len(texts), dtype=int)
            least = total[np.arange(len(texts)), best] if m.languages else np.zeros(len(texts))
            chance = 1 / np.exp2(np.maximum(least[:, None] - total, -1000.0)).sum(1) if m.languages else least
            yield pd.DataFrame(
                {
                    "lang_pred": [m.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)],
                    "score": np.where(known, chance, 0.0),
                    "byte_bits": pd.Series(least / np.maximum(sizes, 1)).where(known, None),
                }
            )

    found = F.pandas_udf(identify, "lang_pred string, score double, byte_bits double")
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "byte_bits")]
    return docs.select(*kept, found("text").alias("language_found")).select(*kept, "language_found.*")
