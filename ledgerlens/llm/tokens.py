"""Token ids of a byte-level BPE vocabulary in the ``tokenizers`` JSON format."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level BPE vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that is cut out before splitting: the pattern above overflows on runs of several hundred thousand.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


@lru_cache(maxsize=2)
def load_encoder(path: str) -> tiktoken.Encoding:
    """The encoder of a vocabulary file."""
    with open(path, encoding="utf-8") as f:
        return make_encoder(f.read())


@lru_cache(maxsize=2)
def make_encoder(vocabulary: str) -> tiktoken.Encoding:
    """An encoder from the JSON text of a vocabulary; its ids rank the merges, so the ids are all it needs."""
    parsed = json.loads(vocabulary)
    special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
    # The format writes printable bytes as themselves and all others as the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    ranks = {bytes(byte[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str | None, encoder: tiktoken.Encoding) -> np.ndarray:
    """The ids of a text, none for null. The name of a special token gets that token's id, as the vocabulary says."""
    text, ids, at = text or "", [], 0
    for run in _LONG_SPACE.finditer(text):
        # White space is one piece, but for its last character if a word follows: that one belongs to the word.
        alone = run.end() == len(text) or text.startswith(tuple(encoder.special_tokens_set), run.end())
        end = run.end() if alone else run.end() - 1
        ids += encoder.encode(text[at : run.start()], allowed_special="all")
        ids += encoder._encode_single_piece(text[run.start() : end])
        at = end
    return np.array(ids + encoder.encode(text[at:], allowed_special="all"), dtype="<u4")
