"""The order of suffixes, against sorting the bytes themselves."""

import numpy as np
import pytest

from shoplens.llm import suffixes


class CollidingHash:
    """Takes all substrings for equal."""

    def __init__(self, data):
        pass

    def of(self, start, end):
        return np.zeros(len(start), np.uint64)


@pytest.mark.parametrize("hashes", [suffixes.PrefixHash, CollidingHash])
@pytest.mark.parametrize("length", [3, 8, 20, 50])
def test_order_of_suffixes(monkeypatch, hashes, length):
    monkeypatch.setattr(suffixes, "PrefixHash", hashes)
    pick = np.random.default_rng(length)
    block = pick.integers(0, 2, 90)
    data = np.concatenate([pick.integers(0, 2, 400), block, block[:70], np.zeros(120), block]).astype(np.uint8)
    at = pick.permutation(len(data) - length + 1)
    kind = pick.integers(0, 3, len(at))
    order, equal = suffixes.sort_suffixes(data, at, kind, length)
    found = [(kind[i], data[at[i] : at[i] + length].tobytes()) for i in order]
    assert found == sorted(found)
    assert equal.tolist() == [False] + [a == b for a, b in zip(found, found[1:])]
    assert all(a < b for a, b, same in zip(order, order[1:], equal[1:]) if same)


def test_no_suffixes():
    none = np.zeros(0, np.int64)
    order, equal = suffixes.sort_suffixes(np.zeros(0, np.uint8), none, none, 50)
    assert len(order) == len(equal) == 0
