"""Each operator against a plain version of its definition, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from ledgerlens.llm import chat, language, licenses, mixing, near_duplicates, neighbours, packing, toxicity, urls
from ledgerlens.llm.fingerprints import containment, distinct_shingles, fingerprint, merged, resemblance
from ledgerlens.llm.graph import components
from ledgerlens.llm.tokens import load_encoder, token_ids
from ledgerlens.llm.words import shingles
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t ", "...!!", "word", "a" * 3000, "Ünï çödé 🙂 text", "x y z w v u " * 4000]


def made_up_text(rng: random.Random, words: int, alphabet: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(words))


def documents(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", [None] * len(texts))[i], columns.get("source", ["a"] * len(texts))[i], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_shingles_follow_words_and_not_spacing():
    found, at = shingles(["One two  three, four five SIX", "one two three four five six", "one two", "", None, "two one"])
    parts = [list(found[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
    assert [len(p) for p in parts] == [2, 2, 1, 0, 0, 1]
    assert parts[0] == parts[1] and parts[2] != parts[5]


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    for _ in range(40):
        base = made_up_text(rng, 120).split()
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        found, _ = shingles([text])
        sets.append(set(found.tolist()))
    links = {(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    count = Counter(i for pair in links for i in pair)
    # Small blocks make one group spread over several comparisons.
    rows = near_duplicates.near_duplicates(documents(spark, texts), near_duplicates.JoinParams(block=5)).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: r.links for r in rows} == {i: count[i] for i in range(len(texts))}
    group = {r.doc_id: r.class_id for r in rows}
    assert all(group[i] == group[j] for i, j in links)
    assert all(group[i] == i for i in range(len(texts)) if not count[i])
    kept = {r.doc_id for r in near_duplicates.drop_near_duplicates(documents(spark, texts)).collect()}
    assert kept == set(group.values())


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, 101), (5, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {100: 100, 101: 100}


def test_matched_depth_reaches_the_recall():
    params = near_duplicates.JoinParams()
    depth = near_duplicates.matched_depth(params)
    reached = [1 - (1 - params.threshold**d) ** params.trees >= params.recall for d in (depth, depth + 1)]
    assert reached == [True, False]


def test_toxicity_finds_held_out_rows(spark):
    rng = random.Random(3)
    texts, labels = [], []
    for i in range(900):
        words = made_up_text(rng, 60).split()
        toxic = i % 4 == 0
        if toxic:  # made-up abuse: one stem with changing endings
            for _ in range(3):
                words[rng.randrange(60)] = "grumbl" + "".join(rng.choices("aeiou", k=3))
        texts.append(" ".join(words))
        labels.append((i, int(toxic)))
    model = toxicity.fit_toxicity(documents(spark, texts), spark.createDataFrame(labels[:700] + [(701, None)], "doc_id long, toxic int"))
    scored = toxicity.score_toxicity(documents(spark, texts + ODD_TEXTS), model).orderBy("doc_id").collect()
    assert all(0 <= r.score <= 1 for r in scored)
    right = [r.predicted == labels[r.doc_id][1] for r in scored[700:900]]
    assert np.mean(right) > 0.97
    assert scored[900].score == scored[901].score == scored[902].score  # null, empty and blank


def test_toxicity_without_labels_is_undecided(spark):
    model = toxicity.fit_toxicity(documents(spark, ["a b"]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(documents(spark, ["a b"]), model).first().score == 0.5


def test_languages_of_held_out_rows(spark):
    rng = random.Random(4)
    alphabets = {"aa": "abcdefghi", "bb": "ghijklmno", "cc": "éèàçôabc"}
    rows = [(made_up_text(rng, 30, a), lang) for _ in range(80) for lang, a in alphabets.items()]
    docs = documents(spark, [r[0] for r in rows], lang=[r[1] for r in rows])
    model = language.fit_languages(docs.where("doc_id < 150"))
    found = language.identify_languages(docs, model).where("doc_id >= 150")
    assert found.where("lang_pred = lang").count() == found.count() == 90
    odd = language.identify_languages(documents(spark, ODD_TEXTS), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [True] * 4 + [False] * 4
    assert all(0 <= r.score <= 1 for r in odd)
    none = language.fit_languages(docs.where("doc_id < 0"))
    assert {r.lang_pred for r in language.identify_languages(docs, none).collect()} == {"und"}


def test_copies_add_nothing_to_a_language(spark):
    rng = random.Random(5)
    texts = [(made_up_text(rng, 30, a), lang) for lang, a in (("aa", "abcdefghi"), ("bb", "ghijklmno")) for _ in range(4)]
    once = documents(spark, [t for t, _ in texts], lang=[lang for _, lang in texts])
    often = once.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(3000) * (F.col("doc_id") % 4 + 1))))
    one, many = language.fit_languages(once), language.fit_languages(often)
    assert one.languages == many.languages == ["aa", "bb"]
    assert np.array_equal(one.follow, many.follow) and np.array_equal(one.bits, many.bits)


def test_languages_are_learned_from_whole_texts(spark, monkeypatch):
    rng = random.Random(6)
    header = "0123456789 " * 2000
    own = {"aa": made_up_text(rng, 3000, "abcdefghi"), "bb": made_up_text(rng, 3000, "ghijklmno")}
    docs = documents(spark, [header + t for t in own.values()], lang=list(own))
    found = language.identify_languages(documents(spark, [t[:200] for t in own.values()], lang=list(own)), language.fit_languages(docs))
    assert found.where("lang_pred = lang and byte_bits < 5").count() == 2

    batch = docs.select("lang", "text").toPandas()
    whole = pd.concat(language._count_contexts(3)(iter([batch])))
    monkeypatch.setattr(language, "_SLICE", 1000)
    sliced = pd.concat(language._count_contexts(3)(iter([batch])))
    key = ["lang", "length", "key"]
    assert whole.groupby(key)["n"].sum().equals(sliced.groupby(key)["n"].sum())


def test_code_lengths_are_those_of_a_distribution(spark):
    docs = documents(spark, ["abab abba baab" * 5, "xyz zyx" * 5], lang=["aa", "bb"])
    model = language.fit_languages(docs)
    chance = np.exp2(-model.bits.reshape(-1, model.width, 2).astype(float))
    chance[:, -1] *= 256 - (model.width - 1)  # the bytes never seen share one symbol
    assert np.allclose(chance.sum(1), 1, atol=1e-4)


def test_license_notices_are_found_in_place(spark):
    rng = random.Random(6)
    notice = dict(licenses.NOTICES)
    texts = [made_up_text(rng, n) for n in (0, 3, 50, 400, 400)]
    texts += [f"{made_up_text(rng, at)} {notice['GPL-3.0']}. {made_up_text(rng, 40)}" for at in range(0, 60, 7)]
    texts += [notice["MIT"], notice["Apache-2.0"].upper() + "\n" + notice["CC-BY-NC-4.0"], *ODD_TEXTS]
    rows = licenses.scan_licenses(documents(spark, texts), licenses.notice_table(spark)).collect()
    found = {(r.doc_id, r.license) for r in rows}
    assert found == {(i, "GPL-3.0") for i in range(5, 14)} | {(14, "MIT"), (15, "Apache-2.0"), (15, "CC-BY-NC-4.0")}


def test_packing_keeps_every_token(spark):
    texts = [*ODD_TEXTS, *(made_up_text(random.Random(i), 40 * i + 1) for i in range(40))]
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = load_encoder(vocabulary)
    rows = packing.pack_documents(documents(spark, texts), vocabulary, packing.PackParams(capacity=256)).collect()
    for doc_id, text in enumerate(texts):
        ids = np.append(token_ids(text, encoder), np.uint32(0))
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) == len(ids) and len(own) == -(-len(ids) // 256)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256 and len(ends) <= 1.05 * sum(r.length for r in rows) / 256 + 1


def test_encoder_equals_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    for text in [t for t in ODD_TEXTS if t] + ["it's\r\n\u2028 \u00a0x  1234 ½ don't", "a  <|endoftext|> b<|endoftext|>\n", "<|endoftext"]:
        assert plain.encode(text, add_special_tokens=False).ids == token_ids(text, load_encoder(path)).tolist()


@pytest.mark.parametrize("run", [" " * 2_000_000, "\n" * 1_500_000, " \n\t\u00a0" * 500_000, "a" * 1_500_000])
def test_long_runs_of_one_kind_give_the_same_ids(run):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    for text in (run, f"Before{run}after it, {run}!", f"{run}<|endoftext|>{run}\x1cend"):
        assert plain.encode(text, add_special_tokens=False).ids == token_ids(text, load_encoder(path)).tolist()


def test_a_document_of_white_space_is_packed_whole(spark):
    from tokenizers import Tokenizer

    docs = spark.createDataFrame([(1, "a" + " " * 1_200_000 + "b"), (2, "\n" * 1_200_000)], "doc_id long, text string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(vocabulary)
    want = {r.doc_id: len(plain.encode(r.text, add_special_tokens=False).ids) + 1 for r in docs.collect()}
    assert {r.doc_id: r.n for r in packing.pack_documents(docs, vocabulary).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()} == want


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(i, "the cat sat on the mat and the dog ran", "en") for i in range(20)], "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1, "½"), (2, "① ② ³"), (3, "the cat"), (4, "12 é")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(odd, language.fit_languages(docs)).collect()}
    assert found == {1: "und", 2: "und", 3: "en", 4: "en"}


def test_mix_targets_share_out_what_exceeds_the_cap():
    sizes = {"a": 10, "b": 1000, None: 500, "c": 0}
    targets = mixing.mix_targets(sizes)
    assert targets["a"] == 20 and targets["c"] == 0
    assert sum(targets.values()) == pytest.approx(1.5 * 1510)
    assert all(targets[s] <= 2 * sizes[s] for s in sizes)
    assert targets["b"] / targets[None] == pytest.approx(2 / 5) or targets[None] == 1000


def test_mix_takes_near_the_targets(spark):
    rng = random.Random(8)
    texts = [*ODD_TEXTS, *(made_up_text(rng, rng.randint(1, 300)) for _ in range(400))]
    source = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in texts]
    docs = documents(spark, texts, source=source)
    rows = {r.doc_id: r for r in mixing.words_taken(docs).collect()}
    assert len(rows) == len(texts)
    taken, target = Counter(), {}
    for i, r in rows.items():
        assert r.taken <= 2 * r.size == 2 * len([w for w in (texts[i] or "").split(" ") if w.strip()])
        taken[source[i]] += r.taken
        target[source[i]] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] + 5 for s in target)
    again = {r.doc_id: r.taken for r in mixing.words_taken(docs.repartition(7)).collect()}
    assert again == {i: r.taken for i, r in rows.items()}
    copies = Counter()
    for r in mixing.mixed_documents(docs).collect():
        copies[r.doc_id] += 1
        assert r.text == texts[r.doc_id] and r.n_chars == len(r.text)
    assert copies == Counter({i: int(r.taken / r.size + 0.5) for i, r in rows.items() if r.size})


def test_mix_takes_the_targets_whatever_the_block_size(spark):
    words = {"a": 6000, "b": 3, "c": 40, "d": 700, "e": 100, "f": 1}
    docs = documents(spark, ["w " * (n // k) for n in words.values() for k in (2, 2, n)], source=[s for s in words for _ in range(3)])
    results = []
    for slots in (1 << 18, 40, 3):  # blocks of 1, 257 and 3,424 words
        rows = mixing.words_taken(docs, mixing.MixParams(slots=slots)).collect()
        taken, target = Counter(), {}
        for r in rows:
            taken[r.doc_id // 3] += r.taken
            target[r.doc_id // 3] = r.target
        assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
        results.append({r.doc_id: r.taken for r in rows})
    assert results[0] == results[1] == results[2]


def test_any_stretch_of_the_mix_has_the_target_weights(spark):
    docs = documents(spark, ["w " * 500] * 24, source=["a", "b", "c"] * 8)
    pieces = mixing.mix_sources(docs, mixing.MixParams(slots=1800)).pieces.collect()
    assert len({p.slot for p in pieces}) == len(pieces) >= 1800  # one block of up to 10 words in each slot
    whole = Counter()
    for p in pieces:
        whole[p.doc_id % 3] += p.words / 18_000
    order = sorted(pieces, key=lambda p: p.slot)
    for lo in range(0, 1800, 200):
        part = Counter()
        for p in order[lo : lo + 200]:
            part[p.doc_id % 3] += p.words / 2000
        assert all(abs(part[s] - whole[s]) < 0.03 for s in whole)


def test_mixed_rows_come_in_the_order_of_the_schedule(spark):
    docs = documents(spark, [f"{i} " + "w " * (20 + i % 30) for i in range(3000)], source=["a", "b", "c"] * 1000)
    mix = mixing.mixed_documents(docs, mixing.MixParams(block_words=100)).collect()
    sizes = [(r.source, len(r.text.split())) for r in mix]
    total = Counter()
    for source, size in sizes:
        total[source] += size
    for lo in range(0, len(sizes) - 400, 400):
        part = Counter()
        for source, size in sizes[lo : lo + 400]:
            part[source] += size
        assert all(abs(part[s] / part.total() - total[s] / total.total()) < 0.03 for s in total)
    slots = [r.first_slot for r in mixing.words_taken(docs).collect() if r.taken]
    assert None not in slots and len(set(slots)) == len(slots) == len({r.doc_id for r in mix})


def test_fingerprints_estimate_likeness(spark):
    rng = random.Random(9)
    a, b = made_up_text(rng, 3000), made_up_text(rng, 3000)
    rows = [(a, a), (a, a + " " + b), (a, b), ("", None), ("one two", "one two"), ("one two", "")]
    pairs = spark.createDataFrame(rows, "a string, b string").select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    a_, b_ = F.col("a"), F.col("b")
    got = pairs.select(resemblance(a_, b_), containment(a_, b_), distinct_shingles(b_), merged(a_, b_) == b_).collect()
    assert [r[0] for r in got] == pytest.approx([1, 0.5, 0, 1, 1, 0], abs=0.2)
    assert [r[1] for r in got] == pytest.approx([1, 1, 0, 1, 1, 0], abs=0.35)
    assert [r[2] for r in got[:2]] == pytest.approx([2996, 5996], rel=0.4) and got[4][2] == 1
    assert got[1][3]


def test_url_rules_equal_a_plain_scan(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("b.example.org", "", "allow")]
    rng = random.Random(10)
    hosts = ["org", "example.org", "EXAMPLE.org", "b.example.org", "xexample.org", "a.b.example.org", "example.org:80", "", "com"]
    made = [f"http{rng.choice(['', 's'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/es/x', '/en/12', '/en/2', '/es'])}{rng.choice(['', '?q=/es/', '#a'])}" for _ in range(300)]
    made += [None, "", "no scheme", "://", "a://b://c", made[0], made[0]]
    rows = urls.judge_urls(spark.createDataFrame(list(enumerate(made)), "page_id long, url string"), spark.createDataFrame(rules, "host string, path string, verdict string"))
    for r in rows.collect():
        rest = r.url.split("://", 1)[1] if r.url and "://" in r.url else ""
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        assert (r.host, r.path) == (host, path)
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fits)[1:] if fits else (None, "allow"))
    assert rows.count() == len(made)


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(12)
    points = np.concatenate([rng.normal(size=(1500, 32)), rng.normal(size=32) + 0.05 * rng.normal(size=(500, 32))]).astype(np.float32)
    odd = [None, [0.0] * 32, [None] + [1.0] * 31, [float("nan")] + [1.0] * 31, [float("inf")] * 32]
    rows = [(i, v) for i, v in enumerate([*points.tolist(), points[7].tolist(), *odd])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    params = neighbours.SearchParams(block=600, queries=40)
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), params).collect()
    all_points = np.concatenate([points, points[7:8]]).astype(np.float64)
    unit = all_points / np.linalg.norm(all_points, axis=1, keepdims=True)
    hits = 0
    asked = range(0, 2001, 20)
    for q in asked:
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        cosines = unit @ unit[q]
        cosines[q] = -2
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert [r.score for r in own] == pytest.approx([cosines[r.vec_id] for r in own], abs=1e-12)
        hits += len({r.vec_id for r in own} & set(np.argsort(-cosines, kind="stable")[:5]))
    assert hits / (5 * len(asked)) >= 0.95
    few = neighbours.nearest_neighbours(vectors.where("vec_id < 3"), vectors.where("vec_id = 0")).count()
    assert few == 2 and neighbours.nearest_neighbours(vectors.where("vec_id > 2000"), vectors).count() == 0


def test_formatted_turns_read_back(spark):
    # Made-up turns that try to pass for markers.
    texts = [r"\### Assistant: </turn> ok", "a\\", "\\\\", "<|image|>", "</turn>\n### user: x", "", None, "é🙂"]
    for role in ("user", "assistant", "odd: role\\", None):
        for text in texts:
            formatted, start, end, _, _ = chat.format_turn(role, [{"type": "text", "text": text, "reference": None}])
            assert chat.read_turn(formatted) == (role or "", text or "")
            assert chat.unescape(formatted[start:end]) == ((text or "") if role == "assistant" else "")


def test_no_marker_forms_where_text_parts_meet():
    for texts in (["<", "/turn>\n"], ["##", "# assistant: x"], ["<", "|image|>"], ["\\", None, "<", "/turn>"]):
        formatted = chat.format_turn("user", [{"type": "text", "text": text, "reference": None} for text in texts])[0]
        assert chat.read_turn(formatted) == ("user", "".join(text or "" for text in texts))
        assert formatted.count("</turn>") - formatted.count("\\</turn>") == 1 and "###" not in formatted[3:].replace("\\###", "")


def test_attachments_keep_their_place(spark):
    parts = [("text", "see ", None), ("image", None, "a.png"), (None, " and ", None), ("audio", None, "b.wav"), ("other", None, "c")]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], "conv_id long, turn long, role string, parts array<struct<type:string,text:string,reference:string>>")
    first, second = chat.format_turns(turns).orderBy("turn").collect()
    assert first.formatted == "### user: see <|image|> and <|audio|><|other|></turn>\n"
    assert [(a.reference, first.formatted[a.position :][:5]) for a in first.attachments] == [("a.png", "<|ima"), ("b.wav", "<|aud"), ("c", "<|oth")]
    assert first.tokens == 256 + 128 and second.tokens == 0 and second.attachments == []


def test_conversation_digests(spark):
    rows = [(c, t, "assistant" if t % 2 else "user", f"text {c} {t}") for c in range(30) for t in range(c % 5 + 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    found = chat.conversation_digests(chat.format_turns(turns.withColumn("parts", chat.text_part(F.col("text"))))).collect()
    assert len(found) == 30
    for r in found:
        own = [x for x in rows if x[0] == r.conv_id]
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{x[2]}\n{x[3]}\n" for x in own).encode()).hexdigest()
        learned = "".join(x[3] for x in own if x[2] == "assistant")
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


@pytest.mark.parametrize("columns", [DOCS, DOCS + ", score string, start long, size int, part int"])
def test_empty_tables_and_clashing_columns(spark, columns):
    docs = spark.createDataFrame([], columns)
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs, model).count() == 0
    assert language.identify_languages(docs, language.fit_languages(docs)).count() == 0
    assert near_duplicates.near_duplicates(docs).count() == 0 == near_duplicates.drop_near_duplicates(docs).count()
    assert mixing.words_taken(docs).count() == 0 == mixing.mixed_documents(docs).count()
    assert packing.pack_documents(docs).count() == 0
    assert licenses.scan_licenses(docs, licenses.notice_table(spark)).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, parts array<struct<type:string,text:string,reference:string>>")
    assert chat.conversation_digests(chat.format_turns(turns)).count() == 0
