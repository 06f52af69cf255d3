"""Licenses planted in made-up texts: whole, edited, cut and told from their relatives."""

import random

from ledgerlens.llm.license_texts import NOTICES
from ledgerlens.llm.licenses import license_files, notice_table, scan_licenses
from tests.llm.test_operators import documents, made_up_text


def found(spark, texts, notices=None):
    rows = scan_licenses(documents(spark, texts), notices or notice_table(spark)).collect()
    return {i: {r.license for r in rows if r.doc_id == i} for i in range(len(texts))}


def edited(rng, text, share):
    return " ".join("zzz" if rng.random() < share else word for word in text.split())


def test_every_notice_is_found_in_long_texts_and_told_from_the_others(spark):
    rng = random.Random(1)
    texts = [f"{made_up_text(rng, rng.randint(0, 900))} {notice} {made_up_text(rng, 300)}" for _, notice in NOTICES]
    assert found(spark, texts) == {i: {license} for i, (license, _) in enumerate(NOTICES)}


def test_edited_licenses_are_found_and_parts_of_them_are_not(spark):
    rng = random.Random(2)
    whole = {license: notice for license, notice in NOTICES if len(notice.split()) > 60}
    isc, agpl = whole["ISC"], whole["AGPL-3.0"]
    texts = [edited(rng, isc, 0.02), edited(rng, agpl, 0.02), isc[: len(isc) // 2], agpl[len(agpl) // 2 :]]
    assert found(spark, texts) == {0: {"ISC"}, 1: {"AGPL-3.0"}, 2: set(), 3: set()}


def test_another_version_is_another_license(spark):
    sentence = "This work is licensed under the GNU General Public License, version {}. Made up for the test."
    assert found(spark, [sentence.format(v) for v in (1, 2, 3)]) == {0: set(), 1: {"GPL-2.0"}, 2: {"GPL-3.0"}}


def test_license_texts_come_from_files(spark, tmp_path):
    rng = random.Random(3)
    long = made_up_text(rng, 3000)
    (tmp_path / "House-1.0.txt").write_text(long)
    texts = [f"{made_up_text(rng, 5000)}\n{long}\n{made_up_text(rng, 5000)}", long[: len(long) // 2], None, ""]
    assert found(spark, texts, license_files(spark, str(tmp_path))) == {0: {"House-1.0"}, 1: set(), 2: set(), 3: set()}
