"""Conversation repair against a plain search from the end. All turns are made up for the tests."""

import hashlib
import random

import pytest

from ledgerlens.llm.dialogues import RepairParams, RepairSearch, Turn, audit_conversations, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
NEXT = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "pair"}, "pair": {"u": "user"}}


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        said = text.rstrip(" \t\n\v\f\r")
        found.append("blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def plain_audit(roles, found):
    """The cheapest edits, worked out from the end; each letter leads to one state, so ties need no comparison."""

    def options(i, state):
        for first, to in NEXT[state].items():
            if first in "ua":
                yield "I", 3, i, to
        if i < len(roles):
            yield "D", 4, i + 1, state
            if found[i] not in ("blank", "duplicate"):
                extra = 3 if found[i] == "truncated" else 0
                for first, to in NEXT[state].items():
                    if first in "ua":
                        yield "R", 3 + extra, i + 1, to
                    if roles[i][:1] == first:
                        yield "K", extra, i + 1, to

    cost = {(len(roles), state): 0 if state in ("start", "pair") else 10**9 for state in NEXT}
    for i in range(len(roles), -1, -1):
        for _ in NEXT:
            for state in NEXT:
                cost[i, state] = min([cost.get((i, state), 10**9), *(c + cost.get((j, to), 10**9) for _, c, j, to in options(i, state))])
    i, state, letters = 0, "start", ""
    while (i, state) not in ((len(roles), "start"), (len(roles), "pair")):
        letter, _, i, state = min(o for o in options(i, state) if o[1] + cost[o[2:]] == cost[i, state])
        letters += letter
    return cost[0, "start"], letters


@pytest.mark.parametrize("modulus", [3, (1 << 61) - 1])
@pytest.mark.parametrize("release", [1, 5, 1000])
def test_search_equals_a_plain_one(modulus, release):
    rng = random.Random(release)
    for _ in range(400):
        size = rng.choice([0, 1, 2, 5, 30])
        roles = rng.choices(["user", "assistant", "system", "tool", ""], rng.choice([[5, 5, 1, 1, 1], [1, 1, 8, 1, 1], [0, 0, 0, 1, 1]]), k=size)
        found = rng.choices([None, "blank", "duplicate", "truncated"], [6, 1, 1, 2], k=size)
        search, edits = RepairSearch(RepairParams(modulus=modulus)), []
        for n, (role, fault) in enumerate(zip(roles, found, strict=True)):
            search.add(Turn(n, role, "", fault))
            if (n + 1) % release == 0:
                edits += search.final()
        edits += search.finish()
        assert (sum(e.cost for e in edits), "".join(e.letter for e in edits)) == plain_audit(roles, found), (roles, found)


def test_a_long_conversation_is_not_held():
    search, released = RepairSearch(RepairParams()), 0
    for n in range(20_000):
        search.add(Turn(n, ("user", "assistant")[n % 2], "", None if n % 7 else "truncated"))
        if n % 100 == 99:
            released += len(search.final())
            assert max(edit.depth for _, edit in search.best.values()) < 10
    assert released > 19_990


def conversations():
    rng = random.Random(2)
    rows = [(-1, None, None, None), (-2, 5, "user", ""), (-3, 2**60, "user", "Hello?"), (-3, 2**60 + 3, "assistant", "Hi."), (None, 1, "user", "Lost.")]
    rows += [(-4, n, "user", "Same.") for n in (3, 3, None)]
    for conv in range(60):
        for turn in range(rng.randint(1, 9)):
            text = rng.choice(["", " \n", "Yes", "No.", f"Question {turn}?", f"Answer {turn}. "])
            rows += [(conv, rng.choice([turn, turn, turn + 2, None]), rng.choice(["user", "assistant", "system", None]), text)]
    return rows


def in_order(rows):
    by_conv = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conv is not None:
            by_conv.setdefault(conv, []).append((turn, role or "", text or ""))
    return by_conv


@pytest.mark.parametrize("release", [1, 64])
def test_audits_and_repaired_turns(spark, release):
    rows, params = conversations(), RepairParams(release=release)
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS step", "'x' AS edit", "2 AS numbered")
    audits = {r.conv_id: r for r in audit_conversations(turns, params).collect()}
    repaired = {}
    for r in sorted(repair_conversations(turns, params).collect(), key=lambda r: (r.conv_id, r.step)):
        repaired.setdefault(r.conv_id, []).append(r)
    convs = in_order(rows)
    assert audits.keys() == repaired.keys() == convs.keys()
    for conv, old in convs.items():
        found, audit, edits = faults(old), audits[conv], repaired[conv]
        assert (audit.cost, audit.audit) == plain_audit([role for _, role, _ in old], found)
        assert [audit.blank, audit.duplicate, audit.truncated] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(old, old[1:])]
        assert audit.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        numbers = {turn for turn, _, _ in old if turn is not None}
        assert audit.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [e.step for e in edits] == list(range(len(edits))) and "".join(e.edit for e in edits) == audit.audit
        assert [(e.turn, e.old_role) for e in edits if e.edit != "I"] == [(turn, role) for turn, role, _ in old]
        kept = [e for e in edits if e.edit != "D"]
        roles = [e.role for e in kept if e.role != "system"]
        assert roles == ["user", "assistant"] * (len(roles) // 2) and all(e.role != "system" for e in kept[1:])
        assert audit.repaired_sha256 == hashlib.sha256("\n".join(f"{e.role}:{e.text}" for e in kept).encode()).hexdigest()


def test_empty_table(spark):
    assert audit_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
