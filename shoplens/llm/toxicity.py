"""Severity of toxic language by cumulative-link ordinal regression.

Telling words and word beginnings have a weight each, and their sum places a
text on a line; ordered thresholds cut the line into grades. All thresholds share the weights. The expected severity is the
sum over the grades above 0 of the chance that the text reaches them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXAMPLES = 20_000
FEATURES = 600
BEGINNINGS = (4, 5, 6, 7)
_WORD = re.compile(r"[^\W\d_]+")
_REMEMBERED_WORDS = 500_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class SeverityModel:
    features: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, texts: list[str]) -> np.ndarray:
        """For each text, the chance of reaching grade 1, grade 2 and so on."""
        known: dict[str, list[int]] = {}
        place = np.zeros(len(texts))
        for i, text in enumerate(texts):
            found: set[int] = set()
            for word in set(_WORD.findall(text.lower())):
                ids = known.get(word)
                if ids is None:
                    if len(known) >= _REMEMBERED_WORDS:
                        known.clear()
                    ids = known[word] = [self.features[f] for f in features_of(word) if f in self.features]
                if ids:
                    found.update(ids)
            place[i] = self.weights[sorted(found)].sum()
        return _sigmoid(place[:, None] - self.thresholds[None, :])


def features_of(word: str) -> tuple[str, ...]:
    """A word and how it begins, as inflected and compound words share their stem."""
    return (word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n))


def fit_thresholds(x: np.ndarray, grade: np.ndarray, rounds: int = 500, penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the penalised likelihood of ``grade`` given the rows of ``x``."""
    levels = int(grade.max(initial=1))
    share = np.array([(grade >= j).mean() for j in range(1, levels + 1)]).clip(1e-4, 1 - 1e-4)
    first = np.log((1 - share) / share)
    # Thresholds are the first plus positive gaps, kept positive by their logarithms.
    params = np.concatenate([np.zeros(x.shape[1]), first[:1], np.log(np.maximum(np.diff(first), 1e-2))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    rows = np.arange(len(x))
    for step in range(1, rounds + 1):
        weights, gaps = params[: x.shape[1]].astype(x.dtype), np.exp(params[x.shape[1] + 1 :])
        thresholds = params[x.shape[1]] + np.concatenate([[0], np.cumsum(gaps)])
        reach = np.concatenate(
            [np.ones((len(x), 1)), _sigmoid((x @ weights)[:, None] - thresholds), np.zeros((len(x), 1))], axis=1
        )
        slope = reach * (1 - reach)
        chance = np.maximum(reach[rows, grade] - reach[rows, grade + 1], 1e-12)
        pull = np.zeros_like(reach)
        pull[rows, grade] += slope[rows, grade] / chance
        pull[rows, grade + 1] -= slope[rows, grade + 1] / chance
        by_threshold = pull[:, 1:-1].mean(axis=0)
        tail = by_threshold[::-1].cumsum()[::-1]
        gradient = np.concatenate([
            -(pull.sum(axis=1).astype(x.dtype) @ x) / len(x) + penalty * weights, tail[:1], tail[1:] * gaps,
        ])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        params = params - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    gaps = np.exp(params[x.shape[1] + 1 :])
    return params[: x.shape[1]], params[x.shape[1]] + np.concatenate([[0], np.cumsum(gaps)])


def learn_severity(examples: DataFrame, features: int = FEATURES) -> SeverityModel:
    """Fit a model on ``examples(text, grade)``, a bounded number of rows with grades from 0 up.

    The features are the ``features`` words and word beginnings whose presence
    tells texts of grade 0 from the others best, by the chi-squared test.
    """
    known = examples.where(F.col("text").isNotNull() & F.col("grade").isNotNull())

    def presence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [set(_WORD.findall(t.lower())) for t in batch["text"]]
            found = [sorted({f for word in w for f in features_of(word)}) for w in words]
            yield pd.DataFrame({"found": found, "grade": batch["grade"].astype(int)})

    texts = known.select("text", "grade").mapInPandas(presence, "found array<string>, grade int")
    toxic = (F.col("grade") > 0).cast("long")
    n_toxic, n = texts.agg(F.sum(toxic), F.count("*")).first()
    if not n_toxic or n_toxic == n:
        return SeverityModel({}, np.zeros(0), np.array([-50.0 if n_toxic else 50.0]))
    counts = texts.select(F.explode("found").alias("feature"), toxic.alias("toxic")).groupBy("feature").agg(
        F.sum("toxic").alias("hit"), F.count("*").alias("all")
    )
    expected = F.col("all") * (n_toxic / n)
    chi_squared = (F.col("hit") - expected) ** 2 / (expected * (n + 1 - F.col("all")))
    best = counts.orderBy(chi_squared.desc(), "feature").limit(features)
    place = {name: i for i, name in enumerate(sorted(r["feature"] for r in best.collect()))}
    only = F.array_intersect("found", F.array(*[F.lit(name) for name in place]))
    rows = texts.select(only.alias("found"), "grade").toPandas()
    x = np.zeros((len(rows), len(place)), np.float32)
    for i, found in enumerate(rows["found"]):
        x[i, [place[name] for name in found]] = 1
    return SeverityModel(place, *fit_thresholds(x, rows["grade"].to_numpy()))


def grade_texts(docs: DataFrame, model: SeverityModel, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``id_col, severity, grade, toxic`` of every row.

    ``severity`` is the expected grade, ``grade`` the highest grade the text
    reaches with a chance above a half, and ``toxic`` whether that is above 0.
    A null or empty text has severity 0.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            reach = model.reach(batch["text"].fillna("").tolist()) * (batch["text"].fillna("") != "").to_numpy()[:, None]
            grade = (reach > 0.5).sum(axis=1)
            yield pd.DataFrame({id_col: batch[id_col], "severity": reach.sum(axis=1), "grade": grade, "toxic": grade > 0})

    rows = docs.select(F.col(id_col), F.col(text).alias("text"))
    return rows.mapInPandas(judge, f"`{id_col}` {kind}, severity double, grade int, toxic boolean")
