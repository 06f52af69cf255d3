"""Near words, forms and roots against a comparison of all pairs. All words are made up for the tests."""

import itertools
import random
import re
from collections import Counter

import pytest

from ledgerlens.llm.spelling import SpellingParams, count_words, one_edit, spelling_variants

SCHEMA = "doc_id long, text string"


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (near | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def plain_variants(texts, shortest=7, rarest=2, ratio=10):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= shortest)
    n = {w: c for w, c in n.items() if c >= rarest}
    letters = set("".join(n))
    near = {w: edits(w, letters) & n.keys() for w in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: f for w, f in form.items() if n[f] >= ratio * n[w]}
    rows = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return sorted(rows, key=str)


def test_one_edit_agrees_with_all_edits():
    words = ["".join(w) for k in (2, 3, 4) for w in itertools.product("ab", repeat=k)]
    for a in words:
        for b in words:
            if a != b and 0 <= len(b) - len(a) <= 1:
                assert one_edit(a, b) == (b in edits(a, "ab")), (a, b)


def texts():
    rng = random.Random(5)
    bases = ["".join(rng.choice("abcé") for _ in range(rng.randint(6, 11))) for _ in range(40)] + ["shareds" + c for c in "abcdefghij"]
    words = []
    for base in bases:
        words += [base] * rng.choice([1, 2, 40, 400])
        for other in rng.sample(sorted(edits(base, "abcé")), 8):
            words += [other] * rng.choice([1, 2, 3, 30])
    rng.shuffle(words)
    odd = [None, "", "\n", "short", "WORDING Wording wording", "×÷abcdef Étendue étendue Étendue", "ab-cdefghi x" * 3]
    return odd + [rng.choice(" -,9\n").join(words[i : i + 500]) for i in range(0, len(words), 500)]


@pytest.mark.parametrize("params", [SpellingParams(), SpellingParams(block=3, crowd=4, piece_chars=50)])
def test_variants_equal_those_of_all_edits(spark, params):
    rows = texts()
    docs = spark.createDataFrame(list(enumerate(rows)), SCHEMA).selectExpr("*", "'x' AS word", "1 AS n", "'y' AS form")
    found = spelling_variants(docs, params)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = plain_variants(rows)
    assert sorted((tuple(r) for r in found.collect()), key=str) == want
    assert any(r[2] != (r[1] or r[0]) for r in want), "some chain has two steps"


def test_counting_words_starts_no_python_worker(spark, capsys):
    count_words(spark.createDataFrame([(1, "wording")], SCHEMA)).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Pandas" not in plan and "EvalPython" not in plan


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
