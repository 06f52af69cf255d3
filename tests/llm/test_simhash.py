"""Fingerprints and components against plain versions of both. All texts are made up for the tests."""

import re

import numpy as np
import pytest
import xxhash

from ledgerlens.llm.simhash import GrayIndex, SimHashParams, gray_rank, simhash, simhash_components

SCHEMA = "doc_id long, text string"


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints):
    """Smallest doc_id reachable from each row ``(doc_id, fingerprint)``."""
    label = [doc_id for doc_id, _ in prints]
    while True:
        lower = [min(label[j] for j, (_, q) in enumerate(prints) if (p ^ q).bit_count() <= 3) for _, p in prints]
        if lower == label:
            return label
        label = lower


@pytest.mark.parametrize("text", [None, "", " \n\t", "One", "one TWO", "É É é a b", "a b c a b c a b c", "x\x0by z\x1fw  q r s", "lang " * 9])
def test_fingerprint_equals_a_plain_count_of_bits(text):
    for piece in (1, 5, 1 << 20):
        assert simhash(text and text.encode(), SimHashParams(piece_bytes=piece)) == plain_simhash(text)


def test_long_text_is_read_whole():
    rng = np.random.default_rng(3)
    text = " ".join(map(str, rng.integers(0, 500, 40_000))) + " " + "w" * 3000 + " end of it"
    assert simhash(text.encode(), SimHashParams(piece_bytes=1000)) == plain_simhash(text)


def clustered(rng, n, groups):
    centres = rng.integers(0, 1 << 63, groups, dtype=np.uint64)
    codes = centres[rng.integers(0, groups, n)]
    for _ in range(5):
        codes = codes ^ (rng.integers(0, 2, n, dtype=np.uint64) << rng.integers(0, 64, n, dtype=np.uint64))
    return np.unique(codes)


@pytest.mark.parametrize("n", [1, 2, 9, 700])
def test_index_finds_the_pairs_that_a_full_comparison_finds(n):
    rng = np.random.default_rng(n)
    codes = clustered(rng, n, 12)
    groups = rng.integers(0, 2, len(codes))
    order = np.lexsort((gray_rank(codes), groups))
    codes, groups = codes[order], groups[order]
    found = [p for a, b in GrayIndex(codes, groups, 8).pairs(0, len(codes), 3, most=50) for p in zip(a.tolist(), b.tolist(), strict=True)]
    near = (np.bitwise_count(codes[:, None] ^ codes) <= 3) & (groups[:, None] == groups)
    assert sorted(found) == list(zip(*(x.tolist() for x in np.nonzero(np.triu(near, 1))), strict=True))


def texts():
    rng = np.random.default_rng(11)
    rows = [(-4, None), (7, ""), (3, "..."), (9, "..."), (9, "..."), (2, "One two"), (1, "one  two")]
    for group in range(12):
        words = [f"w{x}" for x in rng.integers(0, 900, 150)]
        for copy in range(6):
            rows.append((100 + 10 * group + copy, " ".join(words)))
            words[rng.integers(0, 150)] = "changed"
    return rows


@pytest.mark.parametrize("crowd", [2, 1 << 18])
def test_components_equal_those_of_a_full_comparison(spark, crowd):
    rows = texts()
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS fingerprint", "2 AS component_id", "3 AS mask")
    found = simhash_components(docs, SimHashParams(crowd=crowd)).collect()
    prints = [(doc_id, plain_simhash(text)) for doc_id, text in rows]
    want = sorted((d, p, c) for (d, p), c in zip(prints, plain_components(prints), strict=True))
    assert sorted((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found) == want
    assert len({c for _, _, c in want}) < len(want) - 20


def test_empty_table(spark):
    assert simhash_components(spark.createDataFrame([], SCHEMA)).collect() == []
