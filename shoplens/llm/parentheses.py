"""Trees written as balanced parentheses: one opening and one closing per node, in depth-first order."""

from __future__ import annotations

import numpy as np

BLOCK = 64


def excess(parentheses: np.ndarray) -> np.ndarray:
    """Openings (+1) minus closings (-1) up to and including each place."""
    return np.cumsum(parentheses, dtype=np.int64)


def block_minima(level: np.ndarray) -> np.ndarray:
    """Least excess of every ``BLOCK`` places, as the leaves of a binary tree of minima.

    Entry 1 is the root, entries ``2 i`` and ``2 i + 1`` lie below entry ``i``.
    """
    starts = np.arange(0, len(level), BLOCK)
    leaves = 1 << int(len(starts) - 1).bit_length()
    least = np.full(2 * leaves, np.iinfo(np.int64).max)
    least[leaves : leaves + len(starts)] = np.minimum.reduceat(level, starts)
    while leaves > 1:
        leaves //= 2
        least[leaves : 2 * leaves] = np.minimum(least[2 * leaves : 4 * leaves : 2], least[2 * leaves + 1 : 4 * leaves : 2])
    return least


def _scan_block(level: np.ndarray, places: np.ndarray, below: np.ndarray) -> np.ndarray:
    """First place from ``places`` on, within the same block, whose excess is less than ``below``, or -1."""
    found = np.full(len(places), -1)
    left = np.arange(len(places))
    places = places.copy()
    while len(left):
        hit = level[places[left]] < below[left]
        found[left[hit]] = places[left[hit]]
        left = left[~hit]
        places[left] += 1
        left = left[(places[left] % BLOCK != 0) & (places[left] < len(level))]
    return found


def find_close(level: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The closing parenthesis of each opening one: the first later place with less excess.

    Most lie in the block of their opening. For the others the tree of block
    minima is climbed until a block to the right holds a lower excess, then
    descended to the first such block.
    """
    least, below = block_minima(level), level[opens]
    close = _scan_block(level, opens, below)
    far = np.flatnonzero(close < 0)
    node = len(least) // 2 + opens[far] // BLOCK
    climbing = np.arange(len(far))
    while len(climbing):
        at = node[climbing]
        found = (at % 2 == 0) & (least[at + 1] < below[far[climbing]])
        node[climbing] = np.where(found, at + 1, at // 2)
        climbing = climbing[~found]
    while len(inner := np.flatnonzero(node < len(least) // 2)):
        left = 2 * node[inner]
        node[inner] = np.where(least[left] < below[far[inner]], left, left + 1)
    close[far] = _scan_block(level, (node - len(least) // 2) * BLOCK, below[far])
    return close
