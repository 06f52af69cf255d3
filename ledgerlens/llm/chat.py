"""Formatting conversations for training, with typed content parts and a loss mask.

A turn is a list of parts: text, images, audio and documents. A visitor flattens them in order into one string. Text is
escaped, so it can never pass for a marker; every other part becomes a placeholder, and its reference and the number of
tokens it expands to are recorded. Turns are formatted one by one and a conversation is its turns joined in order, so
conversations of any length are formatted in bounded memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, COLON, CLOSE, PLACEHOLDER = "### ", ": ", "</turn>\n", "<|{}|>"
LEARNED_ROLE = "assistant"
#: Tokens that a model makes of an attachment.
PART_TOKENS = {"image": 256, "audio": 128, "document": 1024}

# In a formatted turn a backslash always means that the next character is plain text.
_CONTROL = re.compile(r"\\|###|</turn>|<\|")
_ROLE_CONTROL = re.compile(r"\\|:")
_TURN = re.compile(r"### ((?:[^\\:]++|\\.)*+): ((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)

_ATTACHMENT = "struct<type:string,reference:string,position:int,tokens:int>"
_FORMATTED = f"formatted string, loss_start int, loss_end int, tokens int, attachments array<{_ATTACHMENT}>"
_DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str, control: re.Pattern = _CONTROL) -> str:
    return control.sub(lambda found: "\\" + found[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


class TurnVisitor:
    """Flattens the parts of one turn and keeps what its attachments need."""

    def __init__(self, role: str | None):
        self.pieces = [OPEN + escape(role or "", _ROLE_CONTROL) + COLON]
        self.length = len(self.pieces[0])
        self.attachments: list[tuple] = []

    def visit(self, kind: str | None, text: str | None, reference: str | None) -> None:
        if kind in (None, "text"):
            self._add(escape(text or ""))
        else:
            self.attachments.append((kind, reference, self.length, PART_TOKENS.get(kind, 0)))
            self._add(PLACEHOLDER.format(escape(kind)))

    def _add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)


def format_turn(role: str | None, parts: list | None) -> tuple:
    """The formatted turn, the span of its text that is learned (empty for other roles), its attachments' tokens, and these."""
    visitor = TurnVisitor(role)
    start = visitor.length
    for is_text, run in groupby(parts if parts is not None else [], lambda part: part["type"] in (None, "text")):
        if is_text:  # escaped as one text, so that no control string can form where two parts meet
            visitor.visit("text", "".join(part["text"] or "" for part in run), None)
            continue
        for part in run:
            visitor.visit(part["type"], part["text"], part["reference"])
    end = visitor.length if role == LEARNED_ROLE else start
    tokens = sum(a[3] for a in visitor.attachments)
    return "".join(visitor.pieces) + CLOSE, start, end, tokens, visitor.attachments


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn; placeholders stay in the text."""
    role, text = _TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(text)


def text_part(text: Column) -> Column:
    """A list with one text part, for turns that are plain text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("reference")))


def format_turns(turns: DataFrame) -> DataFrame:
    """The rows of ``turns (role, parts)`` with their formatted form added.

    ``parts`` is a list of ``(type, text, reference)``; a part without a type is text, and a type without a known size
    counts no tokens. Null texts, roles and lists count as empty. Adds ``formatted``, ``loss_start`` and ``loss_end``
    (the characters of it that are learned), ``tokens`` and ``attachments`` with ``position`` in ``formatted``.
    Columns of these names are replaced.
    """

    def formatted(roles: pd.Series, parts: pd.Series) -> pd.DataFrame:
        rows = [format_turn(role, own) for role, own in zip(roles, parts, strict=True)]
        return pd.DataFrame(rows, columns=["formatted", "loss_start", "loss_end", "tokens", "attachments"])

    added = F.pandas_udf(formatted, _FORMATTED)
    kept = [c for c in turns.columns if c.lower() not in ("formatted", "loss_start", "loss_end", "tokens", "attachments")]
    return turns.select(*kept, added("role", "parts").alias("formatted_turn")).select(*kept, "formatted_turn.*")


class _Digest:
    """Running checksums of one conversation."""

    def __init__(self, conv_id: int):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int) -> None:
        role, text = read_turn(formatted)
        self.all.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
        learned = unescape(formatted[start:end])
        self.loss.update(learned.encode("utf-8", "surrogatepass"))
        self.turns, self.loss_chars, self.chars = self.turns + 1, self.loss_chars + len(learned), self.chars + len(formatted)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Checksums of each conversation, read back from its formatted turns ``(conv_id, turn, formatted, loss_*)``.

    Shows that formatting lost nothing: ``turns_sha256`` covers role and text of every turn, each followed by a line
    end, and ``loss_sha256`` the text that is learned. Turns are taken by number, nulls first, equal ones by their
    text. They stream through their task in order, so a very long conversation needs no more memory than a short one.
    Turns without a conv_id belong to no conversation and are left out.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in _DIGESTS.split(", ")]
        current = None
        for batch in batches:
            rows = []
            for conv_id, text, start, end in batch.itertuples(index=False):
                if current is None or current.conv_id != conv_id:
                    if current:
                        rows.append(current.row())
                    current = _Digest(conv_id)
                current.add(text, start, end)
            yield pd.DataFrame(rows, columns=columns)
        if current:
            yield pd.DataFrame([current.row()], columns=columns)

    ordered = formatted.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInPandas(digest, _DIGESTS)
