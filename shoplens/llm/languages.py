"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. A run of three letters is the
product of their vectors, each shifted by its place in the run; a text is the
sum over all its runs. A language's prototype is the sum of the unit vectors of
its example texts, and a text gets the language whose prototype has the
highest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.hashing import chunks, mix

UNKNOWN = "und"
DIMENSIONS = 512
EXAMPLES_PER_LANGUAGE = 4000
# Characters, and runs of letters, that are turned into vectors at a time.
_CHUNK_LETTERS, _CHUNK_RUNS = 1 << 19, 1 << 12
_LETTER = np.uint64(0x9E3779B97F4A7C15)
_BITS = np.uint64(21)


@lru_cache(1)
def _letters() -> np.ndarray:
    """The lower-case code of every letter of Unicode; 0 for all other characters."""
    out = np.zeros(0x110000, np.uint64)
    for code in range(len(out)):
        char = chr(code)
        if char.isalpha():
            out[code] = ord(char.lower()[0])
    return out


def _letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The random vector of +1 and -1 of each letter, always the same for the same letter."""
    words = np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64)
    bits = np.unpackbits(mix(letters[:, None] * _LETTER + words).view(np.uint8), axis=1)
    return bits.astype(np.int8) * 2 - 1


def _run_vectors(runs: np.ndarray) -> np.ndarray:
    """The product of the three letters' vectors, shifted by their places in the run."""
    mask = np.uint64((1 << 21) - 1)
    places = [runs >> (_BITS + _BITS), (runs >> _BITS) & mask, runs & mask]
    letters, at = np.unique(np.concatenate(places), return_inverse=True)
    vectors, at = _letter_vectors(letters), at.reshape(3, -1)
    return np.roll(vectors, 2, axis=1)[at[0]] * np.roll(vectors, 1, axis=1)[at[1]] * vectors[at[2]]


def text_vectors(texts: list[str]) -> np.ndarray:
    """Unit vector of each text; all zero for a text without letters."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for part in chunks(np.array([len(t) + 4096 for t in texts]), _CHUNK_LETTERS):
        found = []
        for text in texts[part]:
            letter = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
            found.append((letter[:-2] << (_BITS + _BITS)) | (letter[1:-1] << _BITS) | letter[2:])
        runs, at = np.unique(np.concatenate(found), return_inverse=True)
        owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
        counts = np.bincount(owner * len(runs) + at, minlength=len(found) * len(runs)).reshape(len(found), -1)
        counts[:, runs == 0] = 0
        for start in range(0, len(runs), _CHUNK_RUNS):
            some = slice(start, start + _CHUNK_RUNS)
            out[part] += counts[:, some].astype(np.float32) @ _run_vectors(runs[some]).astype(np.float32)
    norm = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(norm == 0, 1, norm)


def learn_prototypes(
    examples: DataFrame, text: str = "text", lang: str = "lang", id_col: str = "doc_id",
    per_language: int = EXAMPLES_PER_LANGUAGE,
) -> dict[str, np.ndarray]:
    """Prototype vector of each non-null language of ``examples``.

    About ``per_language`` texts of each language are used, chosen by a hash of
    their id; a language with fewer texts uses all of them. Texts without
    letters teach nothing.
    """
    labelled = examples.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = labelled.groupBy(F.col(lang).alias("lang")).count()
    share = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_000)) / 1_000_000
    chosen = (
        labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), share.alias("share"))
        .join(F.broadcast(counts), "lang")  # one row per language
        .where(F.col("share") * F.col("count") < per_language)
        .select("lang", "text")
    )

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = text_vectors(batch["text"].tolist())
            for name, rows in batch.groupby("lang").indices.items():
                yield pd.DataFrame({"lang": name, "i": np.arange(DIMENSIONS), "x": vectors[rows].sum(axis=0)})

    sums = chosen.mapInPandas(bundle, "lang string, i int, x double").groupBy("lang", "i").agg(F.sum("x").alias("x"))
    out: dict[str, np.ndarray] = {}
    for row in sums.toLocalIterator():
        out.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["i"]] = row["x"]
    return {name: vector / norm for name, vector in sorted(out.items()) if (norm := np.linalg.norm(vector))}


def language_of(prototypes: dict[str, np.ndarray], text: Column) -> Column:
    """A struct ``lang_pred, score`` for a text column (see :func:`identify_languages`).

    It counts as non-deterministic, though equal texts get equal results: else
    a query that filters by it and also returns it would judge each text twice.
    """
    names = np.array([*prototypes, UNKNOWN], object)
    matrix = np.array([*prototypes.values()], np.float32).reshape(-1, DIMENSIONS)

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = text_vectors(batch.fillna("").tolist())
            cosine = np.concatenate([vectors @ matrix.T, np.full((len(batch), 1), -2, np.float32)], axis=1)
            best = np.where(vectors.any(axis=1), cosine.argmax(axis=1), len(names) - 1)
            score = np.clip(cosine[np.arange(len(batch)), best], 0, 1).astype(float)
            yield pd.DataFrame({"lang_pred": names[best], "score": score})

    return F.pandas_udf(judge, "lang_pred string, score double").asNondeterministic()(text)


def identify_languages(
    docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """``id_col, lang_pred, score`` of every row of ``docs``.

    ``score`` is the cosine with the chosen prototype, cut to 0..1. A null text,
    a text without letters and, if nothing was learned, every text get
    ``und`` and 0. Ties go to the first language by name. Repeated rows are
    judged one by one.
    """
    found = docs.select(F.col(id_col), language_of(prototypes, F.col(text)).alias("found"))
    return found.select(id_col, "found.lang_pred", "found.score")
