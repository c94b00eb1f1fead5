"""Order of suffixes by mergesort, with prefix hashes in place of byte-by-byte comparison."""

from __future__ import annotations

import numpy as np

from shoplens.llm.hashing import PrefixHash

_KEY_BYTES = 8


def common_extension(hashes: PrefixHash, a: np.ndarray, b: np.ndarray, known: int, length: int) -> np.ndarray:
    """How many of the ``length`` bytes from ``a`` and ``b`` on agree, by binary search; the first ``known`` do."""
    low, high = np.full(len(a), known), np.full(len(a), length)
    for _ in range(int(length - known).bit_length()):
        middle = (low + high + 1) // 2
        same = hashes.of(a, a + middle) == hashes.of(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, np.maximum(middle - 1, low))
    return low


def _first_bytes(data: np.ndarray, at: np.ndarray, count: int) -> np.ndarray:
    key = np.zeros(len(at), np.uint64)
    for i in range(count):
        key = key << np.uint64(8) | data[at + i]
    return key


def _merge(data: np.ndarray, hashes: PrefixHash, at: np.ndarray, run: np.ndarray, known: int, length: int) -> np.ndarray:
    """Order of the suffixes ``at`` inside each run of equal ``run``; the first ``known`` bytes agree in a run."""
    new = np.diff(run, prepend=-1) != 0
    begin = np.flatnonzero(new)[np.cumsum(new) - 1]
    end = np.append(np.flatnonzero(new)[1:], len(run))[np.cumsum(new) - 1]
    order, width = np.arange(len(at)), 1
    while (mine := np.flatnonzero(end - begin > width)).size:
        first, last = begin[mine], end[mine]
        block = (mine - first) // width
        left = block % 2 == 0
        own = first + block * width
        low = np.minimum(np.where(left, own + width, own - width), last)
        high = np.minimum(low + width, last)
        start = low.copy()
        while (todo := np.flatnonzero(low < high)).size:
            middle = (low[todo] + high[todo]) // 2
            a, b = at[order[middle]], at[order[mine[todo]]]
            same = common_extension(hashes, a, b, known, length)
            # Of equal suffixes the left block's come first.
            step = np.minimum(same, length - 1)
            before = np.where(same == length, ~left[todo], data[a + step] < data[b + step])
            low[todo] = np.where(before, middle + 1, low[todo])
            high[todo] = np.where(before, high[todo], middle)
        merged = order.copy()
        merged[np.minimum(own, np.where(left, own, start)) + (mine - own) + (low - start)] = order[mine]
        order, width = merged, width * 2
    return order


def sort_suffixes(data: np.ndarray, at: np.ndarray, kind: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes ``at``, and whether each has the same kind and first ``length`` bytes as the one before.

    Suffixes of one ``kind`` stand together, sorted by their first ``length``
    bytes, all of which must lie in ``data``. Ties keep their order. Suffixes
    start out sorted by their first eight bytes. Of those that agree so far, one
    for each hash of ``length`` bytes is merged by hash comparisons. Neighbours
    that seem equal are compared byte by byte, and if two hashes collided the
    bytes themselves are sorted.
    """
    known = min(_KEY_BYTES, length)
    key, hashes = _first_bytes(data, at, known), PrefixHash(data)
    whole = hashes.of(at, at + length)
    order = np.lexsort((whole, key, kind))
    tied = np.ones(len(at), bool)
    tied[1:] = (np.diff(kind[order]) == 0) & (np.diff(key[order]) == 0)
    tied[:1] = False
    equal = tied.copy()
    equal[1:] &= np.diff(whole[order]) == 0
    heads = np.flatnonzero(~equal)
    copies = np.diff(np.append(heads, len(at)))
    merged = _merge(data, hashes, at[order[heads]], np.cumsum(~tied)[heads], known, length)
    begin, copies = heads[merged], copies[merged]
    owner = np.repeat(np.arange(len(begin)), copies)
    place = np.arange(len(at)) + (begin - np.cumsum(copies) + copies)[owner]
    order, equal = order[place], equal[place]
    b = np.flatnonzero(equal)
    a, b = at[order[b - 1]], at[order[b]]
    if all((data[a + i] == data[b + i]).all() for i in range(length)):
        return order, equal
    texts = np.stack([data[at + i] for i in range(length)])
    order = np.lexsort((*texts[::-1], kind))
    equal[1:] = (texts[:, order[1:]] == texts[:, order[:-1]]).all(axis=0) & (kind[order[1:]] == kind[order[:-1]])
    equal[:1] = False
    return order, equal
