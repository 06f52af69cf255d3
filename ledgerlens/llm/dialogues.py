"""Repairing the structure of conversations: the cheapest edits that make roles alternate, as an audit trail.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn. A search goes
through the turns once and keeps, for each state a conversation can be in, the cheapest edits that lead there. Edits are
linked nodes: paths share their beginning, so adding an edit copies nothing. Between equally cheap paths the one whose
letters come first wins. Every node knows its ancestors at distances 1, 2, 4, ... and a hash of all letters up to it, so the
first difference of two long paths is found in a few steps; equal hashes are checked on the letters.

Once all paths agree on their first edits, these are final and leave. A long conversation thus needs memory for the stretch
that is still open, not for all of its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
ROLES = {"u": "user", "a": "assistant"}
SPACE, SENTENCE_ENDS = " \t\n\v\f\r", ".!?"
SOUND_PAIRS = {"su", "ua", "au"}

_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: Where each state may go on to, by the first letter of the next turn's role.
_NEXT = {_START: {"s": _SYSTEM, "u": _USER}, _SYSTEM: {"u": _USER}, _USER: {"a": _ASSISTANT}, _ASSISTANT: {"u": _USER}}

_REPAIRED = "conv_id long, step long, edit string, cost int, fault string, turn long, old_role string, role string, text string"
_AUDIT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


@dataclass(frozen=True)
class RepairParams:
    rerole: int = 3
    delete: int = 4
    insert: int = 3
    keep_truncated: int = 3  # extra cost of a truncated turn that stays
    release: int = 64  # turns after which edits that are final leave
    modulus: int = (1 << 61) - 1  # of the hashes


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit:
    """One edit of a path; the root stands for no edit."""

    __slots__ = ("up", "depth", "hash", "letter", "cost", "role", "turn")

    def __init__(self, before: Edit | None = None, letter: str = "", cost: int = 0, role: str | None = None, turn: Turn | None = None, modulus: int = 1):
        self.letter, self.cost, self.role, self.turn = letter, cost, role, turn
        self.up: list[Edit] = []  # the edits 1, 2, 4, ... steps before
        self.depth, self.hash = 0, 0
        if before is not None:
            self.depth, self.hash = before.depth + 1, (before.hash * 1_000_003 + ord(letter)) % modulus
            step = before
            while True:
                self.up.append(step)
                if len(step.up) < len(self.up):
                    break
                step = step.up[len(self.up) - 1]

    def at(self, depth: int) -> Edit:
        """The edit of this path at a smaller depth."""
        edit = self
        while edit.depth > depth:
            edit = edit.up[(edit.depth - depth).bit_length() - 1]
        return edit

    def path(self, root: Edit) -> list[Edit]:
        """All edits after ``root`` up to this one, in order."""
        found, edit = [], self
        while edit is not root:
            found.append(edit)
            edit = edit.up[0]
        return found[::-1]


def _same_letters(a: Edit, b: Edit) -> bool:
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.up[0], b.up[0]
    return True


def precedes(a: Edit, b: Edit, root: Edit) -> bool:
    """Whether the letters of path ``a`` sort before those of path ``b``."""
    depth = min(a.depth, b.depth)
    x, y = a.at(depth), b.at(depth)
    if x.hash == y.hash:
        if _same_letters(x, y):
            return a.depth < b.depth
    else:
        for k in range(len(x.up) - 1, -1, -1):
            if k < len(x.up) and x.up[k].hash != y.up[k].hash:
                x, y = x.up[k], y.up[k]
        if _same_letters(x.up[0], y.up[0]):
            return x.letter < y.letter
    # Different letters with the same hash: compare them all.
    return [e.letter for e in a.path(root)] < [e.letter for e in b.path(root)]


class RepairSearch:
    """The cheapest edits of one conversation, for every state that it can be in after the turns so far."""

    def __init__(self, params: RepairParams):
        self.params, self.root = params, Edit()
        self.best = {_START: (0, self.root)}
        self._insert()

    def _offer(self, state: int, total: int, before: Edit, letter: str, cost: int, role: str | None, turn: Turn | None) -> bool:
        """Keep one more edit after ``before`` as the way to a state, unless a better way is known."""
        total += cost
        known = self.best.get(state)
        if known and known[0] < total:
            return False
        edit = Edit(before, letter, cost, role, turn, self.params.modulus)
        if known and known[0] == total and not precedes(edit, known[1], self.root):
            return False
        self.best[state] = total, edit
        return True

    def _insert(self) -> None:
        """Reach further states by inserting turns, until that improves nothing."""
        improved = True
        while improved:
            improved = False
            for state, (total, edit) in list(self.best.items()):
                for letter, to in _NEXT[state].items():
                    if letter in ROLES:
                        improved |= self._offer(to, total, edit, INSERT, self.params.insert, ROLES[letter], None)

    def add(self, turn: Turn) -> None:
        before, self.best = self.best, {}
        extra = self.params.keep_truncated if turn.fault == TRUNCATED else 0
        for state, (total, edit) in before.items():
            self._offer(state, total, edit, DELETE, self.params.delete, None, turn)
            if turn.fault in (BLANK, DUPLICATE):
                continue
            for letter, to in _NEXT[state].items():
                if turn.role[:1] == letter:
                    self._offer(to, total, edit, KEEP, extra, turn.role, turn)
                if letter in ROLES:
                    self._offer(to, total, edit, REROLE, self.params.rerole + extra, ROLES[letter], turn)
        self._insert()
        # After a whole pair everything can follow that can follow a start, but for a system turn, which deleting evens out.
        whole = self.best[_ASSISTANT][0]
        for state, lead in ((_START, self.params.delete), (_SYSTEM, 0)):
            if state in self.best and self.best[state][0] > whole + lead:
                del self.best[state]

    def final(self) -> list[Edit]:
        """Edits that all paths have in common and that were not returned before. The paths go on without them."""
        ends = [edit for _, edit in self.best.values()]
        depth = min(edit.depth for edit in ends)
        shared = [edit.at(depth) for edit in ends]
        while any(edit is not shared[0] for edit in shared):
            apart = [k for k, up in enumerate(shared[0].up) if any(edit.up[k] is not up for edit in shared)]
            shared = [edit.up[max(apart, default=0)] for edit in shared]
        done, trunk = shared[0].path(self.root), shared[0]
        if done:
            root, copies = Edit(), {}
            for state, (total, end) in self.best.items():
                edit = root
                for old in end.path(trunk):
                    if id(old) not in copies:
                        copies[id(old)] = Edit(edit, old.letter, old.cost, old.role, old.turn, self.params.modulus)
                    edit = copies[id(old)]
                self.best[state] = total, edit
            self.root = root
        return done

    def finish(self) -> list[Edit]:
        """The rest of the cheapest edits that leave a sound conversation."""
        total, edit = self.best[_ASSISTANT]
        if _START in self.best:
            other, empty = self.best[_START]
            if other < total or other == total and precedes(empty, edit, self.root):
                edit = empty
        return edit.path(self.root)


class _Conversation:
    """The turns of one conversation as they come in, and its edits as they become final."""

    def __init__(self, conv_id: int, params: RepairParams):
        self.conv_id, self.params = conv_id, params
        self.search, self.seen, self.turns, self.steps = RepairSearch(params), set(), 0, 0

    def add(self, turn: int | None, role: str | None, text: str | None) -> list[tuple]:
        role, text = role or "", text or ""
        said = text.rstrip(SPACE)
        # Digests instead of texts: a long conversation would keep all its texts otherwise.
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        fault = BLANK if not said else DUPLICATE if digest in self.seen else TRUNCATED if said[-1] not in SENTENCE_ENDS else None
        self.seen.add(digest)
        self.search.add(Turn(turn, role, text, fault))
        self.turns += 1
        return self.rows(self.search.final()) if self.turns % self.params.release == 0 else []

    def rows(self, edits: list[Edit]) -> list[tuple]:
        found = []
        for edit in edits:
            old = edit.turn or Turn(None, None, "", None)
            text = None if edit.letter == DELETE else old.text
            found.append((self.conv_id, self.steps, edit.letter, edit.cost, old.fault, old.turn, old.role, edit.role, text))
            self.steps += 1
        return found


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    """The rows as a data frame in which whole numbers stay whole beside nulls."""
    kinds = dict(column.split() for column in schema.split(", "))
    frame = pd.DataFrame(rows, columns=list(kinds), dtype=object)
    return frame.astype({name: "Int64" if kind in ("long", "int") else object for name, kind in kinds.items()})


def _repaired(turns: DataFrame, params: RepairParams) -> DataFrame:
    """All edits, those of one conversation in order and in one task."""

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            rows: list[tuple] = []
            for conv_id, numbered, turn, role, text in batch.itertuples(index=False):
                if current is None or current.conv_id != conv_id:
                    if current:
                        rows += current.rows(current.search.finish())
                    current = _Conversation(conv_id, params)
                rows += current.add(turn if numbered else None, role, text)
            yield _frame(rows, _REPAIRED)
        if current:
            yield _frame(current.rows(current.search.finish()), _REPAIRED)

    ordered = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    # A column with nulls would reach Python as floating-point numbers.
    numbers = F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn")
    return ordered.select("conv_id", *numbers, "role", "text").mapInPandas(repair, _REPAIRED)


def repair_conversations(turns: DataFrame, params: RepairParams = RepairParams()) -> DataFrame:
    """The cheapest edits that give each conversation of ``turns (conv_id, turn, role, text)`` a sound structure.

    One row per edit, numbered by ``step`` from 0 within ``conv_id``:

    * ``edit`` is K (keep), R (give another role), D (delete) or I (insert a turn without text), and ``cost`` its price;
    * ``role`` and ``text`` are those of the repaired turn, null if it was deleted;
    * ``turn``, ``old_role`` and ``fault`` come from the turn as it was, and are null if there was none. A fault is
      ``blank`` (no text), ``duplicate`` (role and text came before) or ``truncated`` (no ``.``, ``!`` or ``?`` at the end).

    Blank and duplicate turns are always deleted. Of equally cheap repairs the one whose edits sort first is taken. Turns
    go by number, nulls first, equal ones by role and text; repeated rows are repeated turns. Null roles and texts count as
    empty. Rows without a conv_id belong to no conversation and are left out. Other columns are not read.
    """
    return _repaired(turns, params)


class _Audit:
    """Running totals of one conversation's edits."""

    def __init__(self, conv_id: int):
        self.conv_id, self.letters, self.cost, self.illegal = conv_id, [], 0, 0
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.first = self.last = self.role = None
        self.distinct, self.lines, self.digest = 0, 0, hashlib.sha256()

    def add(self, edit: str, cost: int, fault: str | None, turn: int | None, old_role: str | None, role: str | None, text: str | None) -> None:
        self.letters.append(edit)
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if edit != INSERT:
            if self.role is not None and self.role[:1] + old_role[:1] not in SOUND_PAIRS:
                self.illegal += 1
            self.role = old_role
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        if edit != DELETE:
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.digest.hexdigest()


def audit_conversations(turns: DataFrame, params: RepairParams = RepairParams()) -> DataFrame:
    """One row per conversation: its faults and what :func:`repair_conversations` does about them.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the neighbours whose roles may not
    follow each other; ``blank``, ``duplicate`` and ``truncated`` count faulty turns. ``cost`` is the price of all edits,
    ``audit`` their letters in order, and ``repaired_sha256`` a checksum of the repaired turns, one ``role:text`` a line.
    """

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            rows = []
            for conv_id, numbered, turn, *edit in batch.itertuples(index=False):
                if current is None or current.conv_id != conv_id:
                    if current:
                        rows.append(current.row())
                    current = _Audit(conv_id)
                letter, cost, fault, old_role, role, text = edit
                current.add(letter, cost, fault, turn if numbered else None, old_role, role, text)
            yield _frame(rows, _AUDIT)
        if current:
            yield _frame([current.row()], _AUDIT)

    numbers = F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn")
    edits = _repaired(turns, params).select("conv_id", *numbers, "edit", "cost", "fault", "old_role", "role", "text")
    return edits.mapInPandas(audit, _AUDIT)
