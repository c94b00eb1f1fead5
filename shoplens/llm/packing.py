"""Packing of documents into training sequences of fixed length."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CAPACITY = 2048
ROWS_PER_SHARD = 1000
BYTES_PER_TOKEN = 4


def token_estimate(text: F.Column) -> F.Column:
    """Tokens of a text at four UTF-8 bytes each, rounded up; 0 for a null text."""
    return F.coalesce(F.ceil(F.octet_length(text) / BYTES_PER_TOKEN), F.lit(0))


def best_fit(sizes: Iterable[int], conflicts: Iterable[int], capacity: int) -> list[int]:
    """Bin number of each item, longest items first by the caller's order.

    Bins are kept in order of the room left. An item goes to the bin with the
    least sufficient room whose conflict bits it doesn't share; the search goes
    on from one bin to the next until such a bin is found, else a new one opens.
    """
    rooms: list[tuple[int, int]] = []
    marks: list[int] = []
    out = []
    for size, bits in zip(sizes, conflicts):
        at = bisect_left(rooms, (size, -1))
        while at < len(rooms) and marks[rooms[at][1]] & bits:
            at += 1
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room, number = capacity, len(marks)
            marks.append(0)
        marks[number] |= bits
        insort(rooms, (room - size, number))
        out.append(number)
    return out


def _pack_shard(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Bin number of each piece; pieces as long as a sequence have one of their own."""
    rows = rows.sort_values(["size", "doc", "piece"], ascending=[False, True, True], ignore_index=True)
    source = pd.factorize(rows["source"])[0]
    clusters = rows["clusters"].explode()
    cluster = pd.factorize(clusters)[0]
    # Only what two pieces have in common can keep them apart, so nothing else needs a bit.
    shared = [np.flatnonzero(np.bincount(kind[kind >= 0]) > 1) for kind in (source, cluster)]
    bit = {(kind, value): 1 << i for i, (kind, value) in enumerate((k, v) for k in (0, 1) for v in shared[k].tolist())}
    conflicts = [bit.get((0, s), 0) for s in source.tolist()]
    for row, c in zip(clusters.index.tolist(), cluster.tolist()):
        conflicts[row] |= bit.get((1, c), 0)
    return rows.assign(bin=np.array(best_fit(rows["size"].tolist(), conflicts, capacity), np.int64))


def pack_documents(
    docs: DataFrame, size: str, source: str = "source", cluster: str = "cluster", id_col: str = "doc_id",
    capacity: int = CAPACITY, rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """``id_col, piece, start, size, bin_id``: where each document goes in sequences of ``capacity`` tokens.

    A document longer than a sequence is cut into full sequences and a rest.
    Pieces of the same source or the same duplicate cluster never share a bin;
    a null source or cluster conflicts with nothing. ``cluster`` may be an array
    of the clusters that a document belongs to. Rows are dealt by id into
    shards of about ``rows_per_shard`` documents, each packed on its own by
    best fit, longest pieces first. Documents of size 0 or null have one piece
    and a null ``bin_id``. Repeated rows are packed as often as they occur.
    """
    shards = max(1, -(-docs.count() // rows_per_shard))
    length = F.coalesce(F.col(size).cast("long"), F.lit(0))
    last = F.greatest(F.ceil(length / capacity) - 1, F.lit(0)).cast("int")
    several = isinstance(docs.schema[cluster].dataType, T.ArrayType)
    clusters = F.col(cluster) if several else F.array(cluster)
    pieces = (
        docs.select(
            F.col(id_col).alias("doc"), F.col(source).alias("source"), clusters.alias("clusters"),
            length.alias("length"), F.explode(F.sequence(F.lit(0), last)).alias("piece"),
        )
        .withColumn("start", F.col("piece").cast("long") * capacity)
        .withColumn("size", F.least(F.col("length") - F.col("start"), F.lit(capacity)))
        .withColumn("shard", F.pmod(F.xxhash64("doc"), F.lit(shards)))
    )
    # Full pieces fill a bin alone, so only the rests have to meet in a shard.
    rest = pieces.where((F.col("size") > 0) & (F.col("size") < capacity))
    kind = {f.name: f.dataType.simpleString() for f in rest.schema}

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        return _pack_shard(rows, capacity)[["doc", "piece", "start", "size", "shard", "bin"]]

    packed = rest.groupBy("shard").applyInPandas(
        pack, f"doc {kind['doc']}, piece int, start long, size long, shard long, bin long"
    )
    name = F.concat_ws("-", "shard", "bin")
    full = F.when(F.col("size") > 0, F.concat_ws("-", F.lit("full"), "doc", "piece"))
    columns = [F.col("doc").alias(id_col), "piece", "start", "size"]
    return packed.select(*columns, name.alias("bin_id")).unionByName(
        pieces.where((F.col("size") == 0) | (F.col("size") == capacity)).select(*columns, full.alias("bin_id"))
    )
