"""Recompression: a run-length grammar of a sequence, and how far two places in it agree.

Levels alternate between two steps. One replaces every block of equal symbols by one symbol, the
other splits the symbols into a left and a right half and replaces each pair "left, right". Both
decide by neighbours only, so equal stretches are cut alike but for their ends. Two places are
therefore compared by climbing a few levels and stepping down again, in time that follows the
number of levels and not the length on which they agree.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cumulus.llm.words import mix


class Level(NamedTuple):
    """One sequence and how it is cut for the next: symbol k of the next level covers
    ``symbols[first[k]:first[k + 1]]``; ``parent`` is that k for every place."""

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    blocks: bool


def grammar(symbols: np.ndarray, rest: int) -> tuple[list[Level], np.ndarray]:
    """Levels over ``symbols`` (small integers), and the last sequence, of at most ``rest``
    symbols (at least 1)."""
    levels, top, turn = [], int(symbols.max(initial=0)) + 1, 0
    while len(symbols) > rest:
        blocks = turn % 2 == 0
        if blocks:
            joined = symbols[1:] == symbols[:-1]
        else:
            right = (mix(symbols.astype(np.uint64) + np.uint64(turn << 40)) >> np.uint64(17)) & np.uint64(1) == 1
            joined = right[1:] & ~right[:-1]
        if joined.any():
            first = np.flatnonzero(np.concatenate([[True], ~joined]))
            size = np.diff(np.append(first, len(symbols)))
            after = symbols[first]
            many = np.flatnonzero(size > 1)
            second = size[many] if blocks else symbols[first[many] + 1]
            _, names = np.unique(after[many] * (int(second.max()) + 1) + second, return_inverse=True)
            after[many] = top + names
            top += int(names.max()) + 1
            parent = np.repeat(np.arange(len(first)), size)
            levels.append(Level(symbols, parent, np.append(first, len(symbols)), blocks))
            symbols = after
        turn += 1
    return levels, symbols


def agreement(levels: list[Level], last: np.ndarray, one: np.ndarray, other: np.ndarray, back: bool = False) -> np.ndarray:
    """How many symbols agree from places ``one`` and ``other`` on, or to the left if ``back``.

    The places of a pair must differ, and a symbol that occurs nowhere else must stand at both
    ends of the sequence.
    """
    step = -1 if back else 1

    def left(level, at):
        """Places from ``at`` to the end of its block, and whether ``at`` begins the block."""
        block = level.parent[at]
        low, high = level.first[block], level.first[block + 1]
        return (at - low + 1, at == high - 1) if back else (high - at, at == low)

    who, x, y, stopped = np.arange(len(one)), one, other, []
    for level in levels:
        same = level.symbols[x] == level.symbols[y]
        done = [(who[~same], x[~same], y[~same])]
        who, x, y = who[same], x[same], y[same]
        (more_x, whole_x), (more_y, whole_y) = left(level, x), left(level, y)
        go = np.where(whole_x & whole_y, 0, np.minimum(more_x, more_y)) * step
        x, y = x + go, y + go
        ends = (go != 0) & (more_x != more_y)
        done.append((who[ends], x[ends], y[ends]))
        stopped.append(done)
        who, x, y = who[~ends], level.parent[x[~ends]], level.parent[y[~ends]]
    done = []
    while len(who):
        same = last[x] == last[y]
        done.append((who[~same], x[~same], y[~same]))
        who, x, y = who[same], x[same] + step, y[same] + step
    who, x, y = _together(done, who)
    for level, done in zip(reversed(levels), reversed(stopped)):
        x, y = (level.first[x + 1] - 1, level.first[y + 1] - 1) if back else (level.first[x], level.first[y])
        same = level.symbols[x] == level.symbols[y]
        go = (np.minimum(left(level, x)[0], left(level, y)[0]) if level.blocks else 1) * same * step
        who, x, y = _together([(who, x + go, y + go), *done], who)
    out = np.empty(len(one), np.int64)
    out[who] = np.abs(x - one[who])
    return out


def _together(parts, empty):
    return tuple(np.concatenate(column) for column in zip(*parts)) if parts else (empty, empty, empty)
