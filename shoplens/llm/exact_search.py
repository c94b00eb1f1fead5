"""Exact search for the largest inner products with a three-phase uniform threshold.

The score of a pair is the sum of its scores over two lists, one for each half
of the components. First the best entries of the lists are gathered from a
share of the rows and scored in full; a query's k-th best score among them is a
safe cutoff, since more rows can only raise it. An entry that reaches the cutoff must reach half of it in at
least one list, so next only those are collected from all rows, and last their
scores are resolved in full.

Of B blocks of rows, about the square root of B take part in the first phase.
Each of them sends up to k entries for a query. The cutoff they give lets about
k times the square root of B entries through in the second phase, so both
phases send about as much, and far less than k entries a block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.vectors import BLOCK_ROWS, best_pairs, cutoffs, first_k, matrix, meet, ranked

_FOUND = "query_id long, vec_id long, score long"


def _lists(queries: pd.DataFrame, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Scores over the first and the second half of the components; a query's own row never scores."""
    q, r = matrix(queries["vector"]), matrix(rows["vector"])
    half = (q.shape[1] + 1) // 2
    own = queries["id"].to_numpy()[:, None] == rows["id"].to_numpy()[None, :]
    return tuple(np.where(own, -np.inf, q[:, part] @ r[:, part].T) for part in (slice(half), slice(half, None)))


def _entries(queries: pd.DataFrame, rows: pd.DataFrame, at: tuple, total: np.ndarray, k: int) -> pd.DataFrame:
    ids, score = rows["id"].to_numpy()[at[1]], total[at]
    best = first_k(at[0], score, ids, k)
    return pd.DataFrame(
        {"query_id": queries["id"].to_numpy()[at[0][best]], "vec_id": ids[best], "score": score[best].astype(np.int64)}
    )


def first_rows(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows of the first phase: one in the square root of the number of blocks, by a hash of ``id``."""
    share = max(1, math.isqrt(rows.count() // block_rows))
    return rows.where(F.pmod(F.xxhash64("id", F.lit("first")), F.lit(share)) == 0)


def largest_products(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` rows with the largest inner product.

    Both tables have ``id, vector`` with whole-number components of one length.
    Ties go to the lower id, a row with the query's id is not a candidate, and
    a query with fewer than ``k`` candidates gets all. Scores are exact below
    2**53.
    """

    def gather(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        lists = _lists(q, r)
        total = lists[0] + lists[1]
        chosen = np.zeros(total.shape, bool)
        for scores in lists:
            at = best_pairs(scores, k, np.full(len(q), -np.inf))
            best = first_k(at[0], scores[at], r["id"].to_numpy()[at[1]], k)
            chosen[at[0][best], at[1][best]] = True
        return _entries(q, r, np.nonzero(chosen), total, k)

    def resolve(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        lists = _lists(q, r)
        cutoff = q["cutoff"].astype(float).fillna(-np.inf).to_numpy()
        share = (cutoff / 2)[:, None]
        enough = (lists[0] >= share) | (lists[1] >= share)
        total = np.where(enough, lists[0] + lists[1], -np.inf)
        return _entries(q, r, best_pairs(total, k, cutoff), total, k)

    queries, rows = queries.withColumn("cell", F.lit(0)), rows.withColumn("cell", F.lit(0))
    cutoff = cutoffs(meet(queries, first_rows(rows), gather, _FOUND), k)
    return ranked(meet(queries.join(cutoff, "id", "left"), rows, resolve, _FOUND), k)
