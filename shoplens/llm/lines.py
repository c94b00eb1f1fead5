"""Removal of lines that many sites share (menus, notices, licence lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SITES = 10
# Relative error of a sketch with 2**10 registers is about 3%; five times that
# around the threshold is settled by exact counts.
_SKETCH_BITS = 10
_MARGIN = 0.15
# What doesn't count at the ends of a line; texts with CRLF line ends leave a carriage return there.
_BLANKS = " \t\r"


def split_lines(text: F.Column) -> F.Column:
    return F.split(text, "\n")


def line_keys(docs: DataFrame, text: str, source: str, id_col: str) -> DataFrame:
    """``doc, pos, source, line``: one row per line; ``line`` is a hash of the trimmed line, or null if blank."""
    bare = F.transform(split_lines(F.col(text)), lambda x: F.btrim(x, F.lit(_BLANKS)))
    key = F.transform(bare, lambda x: F.when(x != "", F.xxhash64(x)))
    return docs.select(
        F.col(id_col).alias("doc"), F.col(source).alias("source"), F.posexplode(key).alias("pos", "line")
    )


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line, first``: the lines found on at least ``min_sites`` distinct sources, and their first place.

    Sources are counted by a HyperLogLog sketch per line, merged by
    aggregation. Lines whose estimate is near the threshold are counted
    exactly. Null sources are not counted.
    """
    known = lines.where(F.col("line").isNotNull())
    spread = (
        known.groupBy("line")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("source", F.lit(_SKETCH_BITS))).alias("sites"),
            F.min(F.struct("doc", "pos")).alias("first"),
        )
        .where(F.col("sites") >= min_sites * (1 - _MARGIN))
    )
    near = spread.where(F.col("sites") <= min_sites * (1 + _MARGIN)).select("line", "first")
    exact = (
        known.select("line", "source").join(near, "line")
        .groupBy("line", "source").agg(F.min("first").alias("first"))
        .groupBy("line").agg(F.count("source").alias("sites"), F.min("first").alias("first"))
        .where(F.col("sites") >= min_sites)
    )
    sure = spread.where(F.col("sites") > min_sites * (1 + _MARGIN))
    return sure.select("line", "first").unionByName(exact.select("line", "first"))


def remove_shared_lines(
    docs: DataFrame, text: str = "text", source: str = "source", id_col: str = "doc_id", min_sites: int = MIN_SITES
) -> DataFrame:
    """``docs`` without the lines that stand on ``min_sites`` or more sources, plus ``removed_lines``.

    The first occurrence of each such line (lowest id, then position) stays, so
    one full copy of a text that many sites repeat survives. Lines are compared
    without surrounding spaces, tabs and carriage returns; blank lines stay. Null texts stay null with 0
    removed. ``id_col`` must identify the rows; all other columns pass through.
    """
    lines = line_keys(docs, text, source, id_col)
    drop = (
        lines.select("doc", "pos", "line").join(shared_lines(lines, min_sites), "line")
        .where(F.struct("doc", "pos") != F.col("first"))
        .groupBy("doc").agg(F.sort_array(F.collect_list("pos")).alias("drop"))
    )
    # Walk the removed places in order: what lies between two of them is kept as one slice.
    parts = split_lines(F.col(f"d.{text}"))
    places = F.col("r.drop")
    starts = F.concat(F.array(F.lit(0)), F.transform(places, lambda p: p + 1))
    ends = F.concat(places, F.array(F.size(parts)))
    kept = F.flatten(
        F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda s: F.slice(parts, s["a"] + 1, s["b"] - s["a"]))
    )
    cleaned = F.when(places.isNull(), F.col(f"d.{text}")).otherwise(F.array_join(kept, "\n"))
    joined = docs.alias("d").join(drop.alias("r"), F.col(f"d.{id_col}") == F.col("r.doc"), "left")
    return joined.select(
        *[(cleaned if c == text else F.col(f"d.`{c}`")).alias(c) for c in docs.columns if c != "removed_lines"],
        F.when(places.isNull(), 0).otherwise(F.size(places)).alias("removed_lines"),
    )
