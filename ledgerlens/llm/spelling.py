"""Spelling variants of words: which words are one letter apart, and which of them is the usual form.

Two words are near if one inserted, deleted or replaced character turns one into the other. Such an edit changes the
counts of at most two characters, so the squared distance of the two count vectors is two at most. Matrix products of
blocks of count vectors (Gram matrices) give these distances for whole blocks at once; only the few pairs that remain are
compared letter by letter.

A single edit also leaves the first or the second half of a word as it is. Words therefore meet only in groups that share
a half and have equal or adjacent lengths. Crowded groups are cut into parts, and every two parts meet in a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import starts, whole_groups
from ledgerlens.llm.storage import saved

LETTERS = "A-Za-zÀ-ÿ"
CELL = ["length", "side", "half", "low", "high"]


@dataclass(frozen=True)
class SpellingParams:
    shortest: int = 7  # characters in a word
    rarest: int = 2  # occurrences in all texts
    ratio: int = 10  # how many times as frequent as a word its usual form is, at least
    block: int = 512  # words whose distances are worked out in one matrix product
    crowd: int = 1 << 14  # words in a part of a group
    piece_chars: int = 1 << 20  # text that is worked through at once


def count_words(docs: DataFrame, params: SpellingParams = SpellingParams()) -> DataFrame:
    """``(word, n)``: how often each word occurs in the texts of ``docs``, with A to Z in lower case.

    A word is a run of Latin letters (code points C0 to FF included), as long as it goes. Null texts have none.
    """
    # A piece ends where its last word ends.
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{params.piece_chars}}}+[{LETTERS}]*+"), F.lit(0))
    pieces = F.when(F.length("text") > params.piece_chars, pieces).otherwise(F.array("text"))
    words = F.regexp_extract_all("piece", F.lit(f"[{LETTERS}]{{{params.shortest},}}+"), F.lit(0))
    found = docs.select(F.explode(pieces).alias("piece")).select(F.explode(words).alias("word"))
    lower = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", ascii_uppercase, ascii_lowercase)).otherwise(F.col("word"))
    return found.groupBy(lower.alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= params.rarest)


def _half(length: Column, side: str) -> Column:
    """The part of a word that an edit in its other half leaves alone, for words of this length and the next."""
    first = F.floor(length / 2).cast("int")
    return F.left("word", first) if side == "first" else F.right("word", (length - first).cast("int"))


def _meetings(words: DataFrame, params: SpellingParams) -> DataFrame:
    """Each word with the cells it belongs to: a group of words that share a half, or two parts of a crowded one.

    ``longer`` marks words with one character more than the group's length. They are compared with its other words only;
    among themselves they meet in the group of their own length.
    """
    size = F.length("word")
    places = [
        F.struct((size - longer).alias("length"), F.lit(side).alias("side"), _half(size - longer, side).alias("half"), F.lit(bool(longer)).alias("longer"))
        for side in ("first", "second")
        for longer in (0, 1)
    ]
    key = ["length", "side", "half"]
    placed = words.select("word", "n", F.explode(F.array(*places)).alias("place")).select("word", "n", "place.*")
    groups = placed.groupBy(*key).agg(F.count("*").alias("size"), F.count_if(~F.col("longer")).alias("own"))
    groups = groups.where("own > 0 and size > 1").select(*key, F.ceil(F.col("size") / params.crowd).cast("int").alias("parts"))
    return (
        placed.join(groups, key)
        .withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(*key, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "longer", "word", "n")
    )


def letter_counts(words: list[str]) -> np.ndarray:
    """For each word how often it has each letter."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.int64)
    letters, column = np.unique(points, return_inverse=True)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(row * len(letters) + column, minlength=len(words) * len(letters))
    return counts.reshape(len(words), len(letters)).astype(np.float32)


def one_edit(a: str, b: str) -> bool:
    """Whether two different words, the second as long or one longer, differ by one edit."""
    same = 0
    while same < len(a) and a[same] == b[same]:
        same += 1
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _close_pairs(part: pd.DataFrame, block: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of words in one cell whose letter counts have a squared distance of two at most."""
    cell, longer, side = np.cumsum(starts(part, CELL)), part["longer"].to_numpy(), part["part"].to_numpy()
    crossing = (part["low"] != part["high"]).to_numpy()
    end = np.searchsorted(cell, cell, side="right")
    words = part["word"].tolist()
    for lo in range(0, len(part), block):
        hi = min(lo + block, len(part))
        for at in range(lo, end[hi - 1], block):
            to = min(at + block, end[hi - 1])
            counts = letter_counts(words[lo:hi] + words[at:to])
            a, b = counts[: hi - lo], counts[hi - lo :]
            distance = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
            i, j = np.nonzero((distance <= 2) & (cell[lo:hi, None] == cell[at:to]))
            i, j = i + lo, j + at
            meet = (i < j) & ~(longer[i] & longer[j]) & (~crossing[i] | (side[i] != side[j]))
            yield i[meet], j[meet]


def _compare(params: SpellingParams):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in whole_groups(batches, CELL, params.block):
            words, n = part["word"].to_numpy(), part["n"].to_numpy()
            half = np.where(part["side"] == "second", part["length"] // 2, 0)
            for i, j in _close_pairs(part, params.block):
                near = np.zeros(len(i), dtype=bool)
                for k, (x, y, first) in enumerate(zip(words[i], words[j], half[i], strict=True)):
                    # A pair that shares both halves has met by its first one.
                    near[k] = (not first or x[:first] != y[:first]) and one_edit(*sorted((x, y), key=len))
                i, j = i[near], j[near]
                a, b = np.concatenate([i, j]), np.concatenate([j, i])
                yield pd.DataFrame({"word": words[a], "near_word": words[b], "near_n": n[b]})

    return compare


def near_words(words: DataFrame, params: SpellingParams = SpellingParams()) -> DataFrame:
    """``(word, near_word, near_n)`` for every pair of ``words (word, n)`` that are one edit apart, in both directions."""
    cells = _meetings(words, params).repartition(*CELL).sortWithinPartitions(*CELL)
    return cells.mapInPandas(_compare(params), "word string, near_word string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms of each word with one lead. Every round doubles the steps taken."""
    reached = saved(forms.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = saved(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if stepped.where("next is not null").isEmpty():
            return reached
        reached = stepped.drop("next")


def spelling_variants(docs: DataFrame, params: SpellingParams = SpellingParams()) -> DataFrame:
    """The words of ``docs (text)`` with their usual forms: one row for each word that is long and frequent enough.

    Returns ``word`` and ``n``, its occurrences in all texts; ``n_near``, the number of other words one edit away;
    ``form``, the most frequent of these if it is ``ratio`` times as frequent as the word or more, and ``form_n``, its
    occurrences (else null; ties go to the first in code-point order); and ``root``, the word at the end of the chain of
    forms, the word itself without one. Null and empty texts have no words. Other columns are not read.
    """
    words = saved(count_words(docs, params))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near_word"))
    near = near_words(words, params).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.rank") >= params.ratio * F.col("n")
    forms = saved(
        words.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near_word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.rank")).alias("form_n"),
        )
    )
    return forms.join(_roots(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
