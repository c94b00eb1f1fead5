"""Vectorised hashes of byte strings, words and word shingles."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

_MASK = 2**64 - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD1B54A32D192ED03)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all its bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


@lru_cache(2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class PrefixHash:
    """Polynomial prefix hashes of a byte array: the hash of any substring in constant time.

    Equal substrings have equal hashes. Different ones collide with a chance
    of about 2**-60, so callers that cannot accept that compare the bytes too.
    """

    def __init__(self, data: np.ndarray):
        size = 1 << max(16, int(len(data) + 1).bit_length())
        self.inverse = _powers(_INVERSE, size)
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values()[data] * _powers(_BASE, size)[: len(data)], out=self.prefix[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of ``data[start:end]`` for arrays of positions."""
        return mix((self.prefix[end] - self.prefix[start]) * self.inverse[start])

    def windows(self, length: int) -> np.ndarray:
        """Hash of every substring of ``length`` bytes."""
        n = max(0, len(self.prefix) - length)
        return mix((self.prefix[length:] - self.prefix[:n]) * self.inverse[:n])


def chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Slices of consecutive items whose sizes sum to about ``limit``; a larger item stands alone."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


# Scripts written without spaces between words: Thai to Tibetan, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = re.compile(
    "[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
    "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)


class _Plain(dict):
    """What stands for each character, by its code; found when first asked for."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        kind = unicodedata.category(char)
        if code < 128:
            plain = char
        elif kind[0] in "PSZ" or kind == "Cc":
            plain = " "
        elif kind == "Cf":  # invisible, such as a soft hyphen
            plain = ""
        else:
            plain = f" {char} " if _UNSPACED.match(char) else char
        self[code] = plain
        return plain


_PLAIN = _Plain()


def plain_bytes(text: str) -> bytes:
    """``text`` in lower case as UTF-8, with blanks for non-ASCII punctuation, symbols and spaces.

    Characters of scripts without spaces between words stand alone, as words of their own.
    """
    text = text.lower()
    if not text.isascii():
        text = text.translate(_PLAIN)
    return text.encode("utf-8", "surrogatepass")


@lru_cache(1)
def _is_word_byte() -> np.ndarray:
    """Letters, digits and all bytes of non-ASCII characters."""
    return np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the index of the text each belongs to."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    inside = _is_word_byte()[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    start, end = edges[::2], edges[1::2]
    ends_of_texts = np.cumsum([len(t) + 1 for t in texts])
    return PrefixHash(data).of(start, end), np.searchsorted(ends_of_texts, start, side="right")


def shingle_hashes(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, and the index of the text each belongs to.

    A text with fewer words has one shingle of all of them; one without words has none.
    """
    word, text = word_hashes(texts)
    n = len(word)
    out, complete = word.copy(), np.ones(n, bool)
    first = np.diff(text, prepend=-1) != 0
    for j in range(1, words):
        same = np.zeros(n, bool)
        same[: n - j] = text[j:] == text[: n - j] if n > j else False
        at = np.flatnonzero(same)
        out[at] = out[at] * _STEP + word[at + j]
        complete &= same
    keep = complete | first & ~np.isin(text, text[complete])
    return mix(out[keep]), text[keep]
