"""Approximate nearest neighbours with a hierarchical k-means tree.

A tree of cluster centres is fitted on a bounded sample; every row belongs to
the leaf it reaches by stepping to the nearest centre. A query visits leaves
best bin first: a priority queue holds all centres seen so far, and the nearest
is opened next. How many leaves it takes to find the wanted share of true
neighbours is measured on some queries against an exact search.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.vectors import best_pairs, cutoffs, first_k, matrix, meet, ranked

SAMPLE_ROWS = 20_000
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.96
_BRANCHES = 8
_SLACK = 1e-9
_FOUND = "query_id long, vec_id long, score double"


class KMeansTree:
    """Nested k-means clusters. Nodes are numbered; ``children`` of a leaf are empty."""

    def __init__(self, sample: np.ndarray, leaf_rows: int, seed: int = 11):
        self.centres, self.children = [sample.mean(axis=0)], [[]]
        self._random = np.random.default_rng(seed)
        waiting = [(0, sample)]
        while waiting:
            node, rows = waiting.pop()
            if len(rows) <= leaf_rows:
                continue
            centres, nearest = self._cluster(rows)
            if len(centres) < 2:
                continue
            for i, centre in enumerate(centres):
                self.children[node].append(len(self.centres))
                waiting.append((len(self.centres), rows[nearest == i]))
                self.centres.append(centre)
                self.children.append([])
        self.centres = np.array(self.centres)

    def _cluster(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centres = np.unique(rows[self._random.choice(len(rows), min(_BRANCHES, len(rows)), replace=False)], axis=0)
        for _ in range(12):
            nearest = _distances(rows, centres).argmin(axis=1)
            used = np.unique(nearest)
            centres = np.array([rows[nearest == i].mean(axis=0) for i in used])
        return centres, np.searchsorted(used, nearest) if len(used) < 2 else _distances(rows, centres).argmin(axis=1)

    def leaves_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that each row belongs to."""
        out = np.zeros(len(rows), np.int64)
        waiting = [(0, np.arange(len(rows)))]
        while waiting:
            node, mine = waiting.pop()
            if not self.children[node]:
                out[mine] = node
            elif len(mine):
                nearest = _distances(rows[mine], self.centres[self.children[node]]).argmin(axis=1)
                waiting += [(child, mine[nearest == i]) for i, child in enumerate(self.children[node])]
        return out

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, in the order in which a best-bin-first search reaches them."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if below := self.children[node]:
                for distance, child in zip(_distances(query[None], self.centres[below])[0].tolist(), below):
                    heapq.heappush(queue, (distance, child))
            else:
                yield node


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less the squared length of each row."""
    return (centres**2).sum(axis=1) - 2 * rows @ centres.T


def _lifted(rows: np.ndarray, longest: float) -> np.ndarray:
    """Rows with one more component that gives all the same length, so the nearest has the largest product."""
    rest = np.sqrt(np.maximum(longest**2 - (rows**2).sum(axis=1), 0))
    return np.concatenate([rows, rest[:, None]], axis=1)


def _score(k: int):
    def score(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        q, r, ids = matrix(queries["vector"]), matrix(rows["vector"]), rows["id"].to_numpy()
        rough = np.where(queries["id"].to_numpy()[:, None] == ids[None, :], -np.inf, q @ r.T)
        least = queries["cutoff"].astype(float).fillna(-np.inf).to_numpy()
        at = best_pairs(rough, k, least, _SLACK * max(1.0, float(np.abs(q).max() * np.abs(r).max()) * q.shape[1]))
        # Summed pair by pair, so that equal vectors get equal scores.
        exact = np.concatenate(
            [np.zeros(0)] + [(q[at[0][i : i + 4096]] * r[at[1][i : i + 4096]]).sum(axis=1) for i in range(0, len(at[0]), 4096)]
        )
        best = first_k(at[0], exact, ids[at[1]], k)
        return pd.DataFrame(
            {"query_id": queries["id"].to_numpy()[at[0][best]], "vec_id": ids[at[1][best]], "score": exact[best]}
        )

    return score


def nearest_neighbours(
    queries: DataFrame, rows: DataFrame, k: int, recall: float = TARGET_RECALL, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """``query_id, rank, vec_id, score``: about each query's ``k`` rows with the largest inner product.

    Both tables have ``id, vector`` with finite components of one length. At
    least a share ``recall`` of the true neighbours is found on the calibration
    queries. Scores are exact; ties go to the lower id. A row with the query's
    id is not a candidate; every query gets ``k`` rows, or all candidates if there
    are fewer. Rows with equal ids are candidates of their own.

    The tree is fitted on about ``sample_rows`` rows chosen by a hash of their
    id. The number of leaves grows with the square root of the number of rows,
    up to an eighth of the sample.
    """
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    count, longest = rows.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    blank = queries.withColumn("cutoff", F.lit(None).cast("double"))
    if count <= k + 1:
        return ranked(meet(blank.withColumn("cell", F.lit(0)), rows.withColumn("cell", F.lit(0)), _score(k), _FOUND), k)

    def chosen(table: DataFrame, number: int, total: int) -> DataFrame:
        return table.where(F.pmod(F.xxhash64("id", F.lit(5)), F.lit(total)) < number)

    sample = matrix(chosen(rows, sample_rows, count).select("vector").toPandas()["vector"])
    tree = KMeansTree(_lifted(sample, longest), max(8, int(len(sample) / np.sqrt(count))))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cell=tree.leaves_of(_lifted(matrix(batch["vector"]), longest)) if len(batch) else 0)

    kind = rows.schema["vector"].dataType.simpleString()
    placed = rows.select("id", "vector").mapInPandas(assign, f"id long, vector {kind}, cell long")

    # Calibrate: at which visit does the search reach the leaf of each true neighbour?
    asked = chosen(blank, CALIBRATION_QUERIES, max(1, queries.count()))
    one = F.lit(0).alias("cell")
    truth = ranked(meet(asked.select("*", one), rows.select("*", one), _score(k), _FOUND), k)
    leaves = truth.join(placed.select(F.col("id").alias("vec_id"), "cell"), "vec_id").groupBy("query_id").agg(
        F.collect_list("cell").alias("cells")
    )
    visits = []
    for row in leaves.join(asked.select(F.col("id").alias("query_id"), "vector"), "query_id").toLocalIterator():
        wanted, order = set(row["cells"]), {}
        for place, leaf in enumerate(tree.best_bins(np.append(np.array(row["vector"], float), 0)), 1):
            if leaf in wanted:
                order[leaf] = place
                if len(order) == len(wanted):
                    break
        visits += [order[cell] for cell in row["cells"]]
    widest = int(np.quantile(visits, recall, method="higher")) if visits else len(tree.children)
    held = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}  # one row per leaf

    def leaves_for(query: np.ndarray) -> list[int]:
        """The first ``widest`` leaves, and more until they hold ``k`` rows besides the query."""
        cells, rows_held = [], 0
        for leaf in tree.best_bins(np.append(query, 0)):
            if len(cells) >= widest and rows_held > k:
                break
            cells.append(leaf)
            rows_held += held.get(leaf, 0)
        return cells

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cells=[leaves_for(v) for v in batch["vector"]])

    routed = queries.select("id", "vector").mapInPandas(visit, f"id long, vector {kind}, cells array<long>")
    # The nearest leaf gives each query a cutoff that the other leaves have to reach.
    near = meet(
        routed.select("id", "vector", F.lit(None).cast("double").alias("cutoff"), F.get("cells", F.lit(0)).alias("cell")),
        placed, _score(k), _FOUND,
    )
    others = routed.join(cutoffs(near, k), "id", "left").select(
        "id", "vector", "cutoff", F.explode(F.slice("cells", F.lit(2), F.size("cells"))).alias("cell")
    )
    return ranked(near.unionByName(meet(others, placed, _score(k), _FOUND)), k)
