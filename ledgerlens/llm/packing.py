"""Packing tokenized documents into sequences of a fixed length with little padding.

Documents are placed one after another by the sum-of-squares rule: of all open sequences, and a new one, take the place
after which the squared numbers of open sequences for each remaining gap add up to the least. Gaps of all sizes then
stay available, so later documents find a place that they fill exactly.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import saved
from ledgerlens.llm.tokens import make_encoder, token_ids

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = _PIECES + ", sequence_id long, offset long"


@dataclass(frozen=True)
class PackParams:
    capacity: int = 2048  # tokens of a sequence
    end: int = 0  # the id that ends each document
    group: int = 100_000  # pieces that are placed in one step, about


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset for each length (1 to capacity), by the sum-of-squares rule.

    The rule leaves the order open. Two are tried: the longest first, which suits few lengths, and the given order
    with only the lengths up to an eighth of the capacity put last, which suits many. The one with fewer sequences wins.
    """
    return min((_pack(lengths, capacity, short) for short in (capacity, capacity // 8)), key=lambda placed: placed[0].max(initial=-1))


def _pack(lengths: np.ndarray, capacity: int, short_to: int) -> tuple[np.ndarray, np.ndarray]:
    """Place the lengths over short_to in the order given, then the others from the longest down."""
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    short = lengths <= short_to
    order = np.concatenate([np.flatnonzero(~short), np.flatnonzero(short)[np.argsort(-lengths[short], kind="stable")]])
    count = np.zeros(capacity + 1)  # open sequences for each gap
    closed = np.where(np.arange(capacity + 1) == 0, -0.5, 0)  # a full sequence adds no square
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    for i in order:
        size = int(lengths[i])
        change = count[: capacity - size + 1] + closed[: capacity - size + 1] - count[size:] + 1
        change[count[size:] == 0] = np.inf
        left = int(change.argmin())
        if change[left] <= (count[capacity - size] + 0.5 if size < capacity else 0):
            chosen = waiting[size + left].pop()
            count[size + left] -= 1
        else:
            chosen, left, made = made, capacity - size, made + 1
        sequence[i], offset[i] = chosen, capacity - left - size
        if left:
            waiting[left].append(chosen)
            count[left] += 1
    return sequence, offset


def cut_document(ids: np.ndarray, capacity: int) -> Iterator[tuple[int, np.ndarray]]:
    """Start and ids of each piece: a document over the capacity has its short piece first, then full ones."""
    first = len(ids) % capacity or capacity
    for start in [0, *range(first, len(ids), capacity)]:
        yield start, ids[start : start + (capacity if start else first)]


def pack_documents(docs: DataFrame, vocabulary: str | None = None, params: PackParams = PackParams()) -> DataFrame:
    """Where each piece of each document ``(doc_id, text)`` goes.

    A document's ids are those of its whole text followed by the ``end`` id; a null text counts as empty. Returns per
    piece ``doc_id``, ``piece`` (from 0), ``start`` (its place among the document's ids), ``length``, ``ids_crc32``
    (of its ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset`` (its place there). Each row of
    ``docs`` is packed, also when it repeats a doc_id.

    ``vocabulary`` is the path of a byte-level BPE vocabulary on the machine that calls; by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names. Its text travels with the job.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = make_encoder(shared.value)
        for batch in batches:
            rows = [
                (doc_id, k, start, len(part), zlib.crc32(part.tobytes()))
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                for k, (start, part) in enumerate(cut_document(np.append(token_ids(text, encoder), np.uint32(params.end)), params.capacity))
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["draw", "doc_id", "piece", "start", "ids_crc32"])
        sequence, offset = pack(group["length"].to_numpy(), params.capacity)
        number = group["part"].to_numpy(dtype=np.int64) << 40
        return group.drop(columns=["draw", "part"]).assign(sequence_id=number + sequence, offset=offset)

    pieces = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(tokenize, _PIECES))
    parts = -(-pieces.count() // params.group) or 1
    draw = F.xxhash64("doc_id", "piece", F.lit("pack"))
    dealt = pieces.withColumn("draw", draw).withColumn("part", F.pmod("draw", F.lit(parts)))
    return dealt.groupBy("part").applyInPandas(place, _PLACED)
