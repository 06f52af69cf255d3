"""Hashed words, stems and shingles of many texts at once, as numpy arrays.

A word is a run of letters and digits, compared in lower case. Every word gets a 64-bit hash that depends on its
letters alone, so hashes agree between tasks, machines and runs. Texts are worked through in pieces of bounded size:
memory follows the piece, not the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

PIECE_CHARS = 1 << 20
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=1)
def _word_letters() -> np.ndarray:
    """For each code point of the basic plane whether it belongs to a word; all later code points do."""
    return np.array([chr(i).isalnum() for i in range(0x10000)] + [True])


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64, for each position of a piece."""
    both = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(2 * PIECE_CHARS + 2, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all their bits; a one-to-one map."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


class Piece:
    """Whole words of one or more texts: where they start and end, the text each belongs to, and hashes of spans."""

    def __init__(self, owners: list[int], texts: list[str]):
        points = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        inside = np.zeros(len(points) + 2, dtype=bool)
        inside[1:-1] = _word_letters()[np.minimum(points, 0x10000)]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        limits = np.cumsum([len(t) + 1 for t in texts])
        self.owners = np.asarray(owners)[np.searchsorted(limits, self.starts, side="right")]
        self._sums = np.zeros(len(points) + 1, dtype=np.uint64)
        np.cumsum((points.astype(np.uint64) + np.uint64(1)) * _powers()[0][: len(points)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * _powers()[1][starts])


def _cut(text: str) -> Iterator[str]:
    """The text in parts of at most PIECE_CHARS, cut between words; a longer single word is cut inside."""
    at = 0
    while len(text) - at > PIECE_CHARS:
        end = at + PIECE_CHARS
        space = max(text.rfind(" ", at, end), text.rfind("\n", at, end))
        end = space if space > at else end
        yield text[at:end]
        at = end
    yield text[at:]


def pieces(texts: Iterable[str | None]) -> Iterator[Piece]:
    """All words of the texts in order; a null text has none."""
    owners: list[int] = []
    parts: list[str] = []
    size = 0
    for i, text in enumerate(texts):
        for part in _cut((text or "").lower()):
            if parts and size + len(part) + 1 > PIECE_CHARS:
                yield Piece(owners, parts)
                owners, parts, size = [], [], 0
            owners.append(i)
            parts.append(part)
            size += len(part) + 1
    if parts:
        yield Piece(owners, parts)


def hashed_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts, and where the words of each text begin (one entry more than texts)."""
    found = [(p.hashes(p.starts, p.ends), p.owners) for p in pieces(texts)]
    hashes = np.concatenate([h for h, _ in found]) if found else np.zeros(0, dtype=np.uint64)
    counts = np.zeros(len(texts) + 1, dtype=np.int64)
    for _, owners in found:
        counts[1:] += np.bincount(owners, minlength=len(texts))
    return hashes, np.cumsum(counts)


def joined(words: np.ndarray, first: np.ndarray, n: int, gap: int = 1) -> np.ndarray:
    """Hash of the n words that begin at each position in first, taking every gap-th word."""
    total = words[first]
    for k in range(1, n):
        total = total * _STEP + words[first + k * gap]
    return mix(total + np.uint64(n))


def shingles(texts: list[str | None], n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words of each text, repeats included, and where those of each text begin.

    A text of fewer words has one shingle made of all of them; a text without words has none.
    """
    words, at = hashed_words(texts)
    lengths = np.diff(at)
    counts = np.where(lengths >= n, lengths - n + 1, np.minimum(lengths, 1))
    begin = np.concatenate([[0], np.cumsum(counts)])
    first = np.arange(begin[-1]) + np.repeat(at[:-1] - begin[:-1], counts)
    out = np.empty(begin[-1], dtype=np.uint64)
    size = np.repeat(np.minimum(lengths, n), counts)
    for k in range(1, n + 1):
        own = size == k if k < n else size >= n
        out[own] = joined(words, first[own], k)
    return out, begin
