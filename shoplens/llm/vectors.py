"""Scoring of query vectors against all rows of a table, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1024


def usable_vectors(table: DataFrame, vector: str, id_col: str, zero: bool = True) -> DataFrame:
    """``id, vector`` of the rows whose vector has the table's usual length and only finite components.

    ``zero=False`` leaves out zero vectors too.
    """
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(v.isNotNull() & (F.size(v) > 0) & F.coalesce(finite, F.lit(False)))
    if not zero:
        rows = rows.where(F.exists(v, lambda x: x != 0))
    length = rows.agg(F.mode(F.size(v))).first()[0]
    return rows.where(F.size(v) == F.lit(length)).select(F.col(id_col).alias("id"), v.alias("vector"))


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float)


def meet(
    queries: DataFrame, rows: DataFrame, score: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply ``score(queries, rows)`` to every block of queries and block of rows that share a ``cell``.

    Cells with many rows or queries are split by id, so no block holds much
    more than ``BLOCK_ROWS`` of either, however uneven the cells are. The table
    of cell sizes has one short row per cell and is broadcast; callers bound
    the number of cells.
    """
    blocks = F.ceil(F.col("count") / BLOCK_ROWS)
    sizes = rows.groupBy("cell").count().select("cell", blocks.alias("row_blocks")).join(
        queries.groupBy("cell").count().select("cell", blocks.alias("query_blocks")), "cell"
    )

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)).alias(other)
        mine = F.pmod(F.xxhash64("id"), F.col(f"{own}s")).alias(own)
        own_columns = [F.col(c).alias(c) for c in side.columns]
        return side.join(F.broadcast(sizes), "cell").select(*own_columns, mine, every)

    keys = ["cell", "row_block", "query_block"]
    left = dealt(queries, "query_block", "row_block").groupBy(*keys)
    right = dealt(rows, "row_block", "query_block").groupBy(*keys)

    def both(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        return score(q, r) if len(q) and len(r) else pd.DataFrame()

    return left.cogroup(right).applyInPandas(both, schema)


def best_pairs(scores: np.ndarray, k: int, least: np.ndarray, slack: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest scores, ties and near ties included, from ``least`` up."""
    if scores.shape[1] > k:
        kth = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
        least = np.maximum(least, kth)
    return np.nonzero((scores >= (least - slack)[:, None]) & (scores > -np.inf))


def first_k(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` best entries: highest score first, ties to the lower id."""
    order = np.lexsort((ids, -score, query))
    new = np.diff(query[order], prepend=-1) != 0
    rank = np.arange(len(order)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return order[rank < k]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` best entries."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def cutoffs(found: DataFrame, k: int) -> DataFrame:
    """``id, cutoff``: the ``k``-th best score of each query that has ``k`` entries in ``found``."""
    return (
        ranked(found, k).groupBy(F.col("query_id").alias("id"))
        .agg(F.min("score").alias("cutoff"), F.count("*").alias("n")).where(F.col("n") == k).drop("n")
    )
