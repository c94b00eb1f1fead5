"""The tree of shared conversation openings, for reusing what a model computed for a common prefix.

A node is a distinct sequence of first turns. Conversations are sorted by
their turns, so that every subtree is one run of neighbours, and cut into
pieces of bounded size. Each piece writes its part of the tree as balanced
parentheses (see :mod:`shoplens.llm.parentheses`): the closing parenthesis of a
node delimits its subtree, and sums over a subtree are differences of running
sums. Only the nodes on the way to the first or last conversation of a piece
can also lie in another piece; their parts are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.parentheses import excess, find_close

# A turn within a path: 16 bytes of hash of role and text, then its number of words.
TURN = np.dtype([("key", "V16"), ("words", ">u4")])
WORD = r"[^\x20\x09-\x0D]+"
IDS_PER_CHUNK = 256
# Turns and conversations that a piece of the tree holds before it is built.
PIECE_SIZE = 1 << 18
NOTHING = hashlib.sha256(b"").hexdigest()

_NODE_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, node string, parent_node string"
)


def turn_lists(
    table: DataFrame, id_col: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``conv_id, turns``: the turns of each conversation in order, as codes that are equal for equal turns.

    Null turn numbers come first; turns with the same number are ordered by
    their code. A null role or text is empty. Rows without a conversation id
    are left out, and other columns are ignored.
    """
    said, what = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    key = F.md5(F.concat(F.length(said).cast("string"), F.lit(":"), said, what))
    code = F.concat(key, F.lpad(F.hex(F.regexp_count(what, F.lit(WORD))), 8, "0"))
    rows = table.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"), F.col(turn).alias("turn"), code.alias("code")
    )
    ordered = F.sort_array(F.collect_list(F.struct("turn", "code")))
    return rows.groupBy("conv_id").agg(ordered.getField("code").alias("turns"))


def distinct_paths(lists: DataFrame) -> DataFrame:
    """``path, n, first, ends``: each distinct conversation, how many there are, the lowest id and a digest of the ids.

    The ids of equal conversations are joined in short runs first, which
    spreads a conversation that very many share. The digest needs them in
    order, so it then reads the runs one after the other.
    """
    path = F.unhex(F.array_join("turns", ""))
    runs = (
        lists.select("conv_id", path.alias("path"))
        .groupBy(F.md5("path").alias("same"), F.floor(F.col("conv_id") / IDS_PER_CHUNK).alias("run"))
        .agg(
            F.any_value("path").alias("path"), F.count("*").alias("n"), F.min("conv_id").alias("first"),
            F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"),
        )
    )

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        same = None
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if row.same != same:
                    if same is not None:
                        done.append((path, n, first, ids.hexdigest()))
                    same, path, n, first, ids = row.same, row.path, 0, row.first, hashlib.sha256()
                else:
                    ids.update(b",")
                ids.update(row.ids.encode())
                n += row.n
            if done:
                yield pd.DataFrame(done, columns=["path", "n", "first", "ends"])
        if same is not None:
            yield pd.DataFrame([(path, n, first, ids.hexdigest())], columns=["path", "n", "first", "ends"])

    columns = runs.select("same", "run", "path", "n", "first", "ids")
    in_order = columns.repartition("same").sortWithinPartitions("same", "run")
    return in_order.mapInPandas(digest, "path binary, n long, first long, ends string")


def _common_turns(paths: list[bytes]) -> np.ndarray:
    """Number of first turns that each path shares with the one before it."""
    sizes = np.array([len(p) // TURN.itemsize for p in paths])
    turns = np.frombuffer(b"".join(paths), TURN)["key"]
    starts = np.cumsum(sizes) - sizes
    both = np.minimum(sizes[1:], sizes[:-1])
    pair = np.repeat(np.arange(len(both)), both)
    step = np.arange(len(pair)) - np.repeat(np.cumsum(both) - both, both)
    differs = turns[starts[pair] + step] != turns[starts[pair + 1] + step]
    common = both.copy()
    np.minimum.at(common, pair[differs], step[differs])
    return common


def tree_piece(
    paths: list[bytes], n: np.ndarray, first: np.ndarray, ends: np.ndarray, before: bytes | None, after: bytes | None
) -> pd.DataFrame:
    """The nodes over distinct, sorted ``paths``, given the paths just before and after them.

    ``node`` names the nodes that the neighbours may hold too; their numbers
    count what this piece adds, so the sum over all pieces is right.
    ``parent_node`` names a parent of that kind.
    """
    common = _common_turns([before or b"", *paths, after or b""])
    shared_before = -1 if before is None else common[0]
    shared_after = -1 if after is None else common[-1]
    sizes = np.array([len(p) // TURN.itemsize for p in paths])
    common = np.concatenate([[-1], common[1:-1]])

    # Each path closes what it doesn't share with the one before it, then opens the rest.
    closed = np.concatenate([[0], sizes[:-1] - common[1:], [sizes[-1] + 1]])
    opened = sizes - common
    runs = np.empty(2 * len(paths) + 1, np.int64)
    runs[::2], runs[1::2] = closed, opened
    signs = np.where(np.arange(len(runs)) % 2, 1, -1)
    parentheses = np.repeat(signs, runs)
    level = excess(parentheses)
    opens = np.flatnonzero(parentheses > 0)
    close = find_close(level, opens)
    last = np.cumsum(parentheses > 0)[close] - 1

    count = len(opens)
    depth = level[opens] - 1
    owner = np.repeat(np.arange(len(paths)), opened)
    until = owner[last]
    turns = np.frombuffer(b"".join(paths), TURN)["words"].astype(np.int64)
    words = np.zeros(count, np.int64)
    words[depth > 0] = turns[(np.cumsum(sizes) - sizes)[owner] + depth - 1][depth > 0] if len(turns) else 0

    total = np.concatenate([[0], np.cumsum(n)])
    members = total[until + 1] - total[owner]
    ids = np.append(first, np.iinfo(np.int64).max)
    lowest = np.minimum.reduceat(ids, np.column_stack([owner, until + 1]).ravel())[::2]

    on_left = (owner == 0) & (depth <= shared_before)
    on_right = (last == count - 1) & (depth <= shared_after)
    new = (~on_left).astype(np.int64)
    leaf = parentheses[opens + 1] < 0
    leaf[-1] &= shared_after < sizes[-1]

    def below(values: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(values)])
        return running[last + 1] - running[:-1]

    # The parent is the last earlier node one level up.
    by_level = np.argsort(depth, kind="stable")
    place = depth[by_level] * count + by_level
    parent = by_level[np.searchsorted(place, (depth - 1) * count + np.arange(count)) - 1]
    parent[0] = 0
    children = np.bincount(parent[1:], new[1:], count).astype(np.int64)

    shared = on_left | on_right
    names = np.full(count, None, object)
    for k in np.flatnonzero(shared):
        names[k] = hashlib.md5(paths[owner[k]][: depth[k] * TURN.itemsize]).hexdigest()
    finals = np.full(count, None, object)
    finals[np.cumsum(opened) - 1] = ends
    parent_names = names[parent]
    parent_names[0] = None
    return pd.DataFrame(
        {
            "conv_id": lowest, "depth": depth,
            "parent_conv_id": pd.array(lowest[parent], "Int64"),
            "n_convs": members, "n_children": children, "n_leaves": below(leaf),
            "saved_tokens": below((members - new) * words), "ends_sha256": finals,
            "node": names, "parent_node": parent_names,
        }
    )


def prefix_tree(lists: DataFrame, piece_size: int = PIECE_SIZE) -> DataFrame:
    """One row per node of the tree of first turns of ``lists`` (``conv_id, turns``, see :func:`turn_lists`).

    ``conv_id`` is the lowest id of the ``n_convs`` conversations that begin with
    the node's turns, and ``depth`` the number of these turns; together they
    identify the node. ``parent_conv_id`` is the parent's ``conv_id``, null for the
    root, which every conversation passes, one without turns too.
    ``n_children`` counts the next turns, ``n_leaves`` the nodes of the subtree
    without any, itself included. ``saved_tokens`` is the number of words that need not be read
    again if each turn of the subtree is read once. ``ends_sha256`` is the digest of
    the ascending, comma-joined ids of the conversations that end here.

    No conversations give no nodes. A task holds ``piece_size`` turns and
    conversations, and at least one whole conversation at 20 bytes a turn.
    """
    paths = distinct_paths(lists).repartitionByRange("path").sortWithinPartitions("path").checkpoint()
    part = F.spark_partition_id().alias("part")
    # One row per partition, so small enough to broadcast.
    edges = paths.select("path", part).groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    in_order = Window.orderBy("low")
    edges = edges.select(
        "part", "low", "high", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after")
    )
    rows = paths.select("*", part).join(F.broadcast(edges), "part").select(
        "path", "n", "first", "ends",
        F.when(F.col("path") == F.col("low"), F.col("before")).alias("before"),
        F.when(F.col("path") == F.col("high"), F.col("after")).alias("after"),
    )

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def piece(parts: list[pd.DataFrame], before: bytes | None, after: bytes | None) -> pd.DataFrame:
            held = pd.concat(parts)
            return tree_piece(
                held["path"].tolist(), held["n"].to_numpy(), held["first"].to_numpy(), held["ends"].to_numpy(), before, after
            )

        held, size, before = [], 0, None
        for batch in batches:
            if not len(batch):
                continue
            if not held:
                before = batch["before"].iloc[0]
            elif size >= piece_size:
                yield piece(held, before, batch["path"].iloc[0])
                held, size, before = [], 0, held[-1]["path"].iloc[-1]
            held.append(batch)
            size += len(batch) + batch["path"].str.len().sum() // TURN.itemsize
        if held:
            yield piece(held, before, held[-1]["after"].iloc[-1])

    nodes = rows.mapInPandas(build, _NODE_SCHEMA)
    added = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = nodes.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_conv_id").alias("parent_conv_id"),
        *added, F.max("ends_sha256").alias("ends_sha256"), F.max("parent_node").alias("parent_node"),
    )
    heads = shared.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("head"))
    whole = nodes.where(F.col("node").isNull()).drop("node").unionByName(shared.drop("node"))
    # Most parents lie within their piece; an own key each spreads these rows if the join shuffles.
    key = F.coalesce("parent_node", F.concat(F.lit("-"), F.col("conv_id").cast("string")))
    return whole.withColumn("parent_node", key).join(heads, "parent_node", "left").select(
        "conv_id", "depth",
        F.when(F.col("depth") > 0, F.coalesce("head", "parent_conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"),
    )
