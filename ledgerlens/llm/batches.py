"""Sorted rows of a task in parts of bounded size that keep groups together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def starts(part: pd.DataFrame, key: list[str]) -> np.ndarray:
    """For each row whether its key differs from that of the row before; true for the first."""
    first = np.ones(len(part), dtype=bool)
    if len(part):
        first[1:] = np.logical_or.reduce([part[k].to_numpy()[1:] != part[k].to_numpy()[:-1] for k in key])
    return first


def whole_groups(batches: Iterator[pd.DataFrame], key: list[str], rows: int) -> Iterator[pd.DataFrame]:
    """The rows, which come sorted by ``key``, in parts of ``rows`` or more. Rows with an equal key stay in one part."""
    held: list[pd.DataFrame] = []
    size, wanted = 0, rows
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size < wanted:
            continue
        part = pd.concat(held, ignore_index=True)
        begin = int(np.flatnonzero(starts(part, key))[-1])  # the last group may go on
        if begin:
            yield part.iloc[:begin]
        held, size = [part.iloc[begin:]], len(part) - begin
        wanted = max(rows, 2 * size)
    if size:
        yield pd.concat(held, ignore_index=True)
