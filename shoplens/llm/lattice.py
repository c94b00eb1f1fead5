"""Best splits of words into known pieces: a relational lattice and a Viterbi fold.

The substrings of every word are joined to the piece table; what matches are
the edges of the word's lattice. An aggregate over the edges, in order of where
they end, keeps the best way to reach each place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEP = "struct<score:double,start:int>"


def _best_path(edges: Column, length: Column) -> Column:
    """``end, start`` of each piece on the best path. ``edges`` are sorted by ``end``; every place is an end."""
    none = F.lit(None).cast(_STEP)
    begin = F.struct(
        F.array(F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("start"))).alias("done"),
        F.lit(0).alias("end"), none.alias("best"),
    )

    def follow(state: Column, edge: Column) -> Column:
        moved = edge["end"] > state["end"] + 1
        done = F.when(moved, F.concat(state["done"], F.array(state["best"]))).otherwise(state["done"])
        # A new end closes the one before it; edges into it may start there.
        start_score = F.when(moved & (edge["start"] == edge["end"] - 1), state["best"]["score"]).otherwise(
            F.get(state["done"], edge["start"])["score"]
        )
        score = start_score + edge["score"]
        better = moved | state["best"].isNull() | (score > state["best"]["score"])
        step = F.struct(score.alias("score"), edge["start"].alias("start"))
        return F.struct(
            done.alias("done"), (edge["end"] - 1).alias("end"), F.when(better, step).otherwise(state["best"]).alias("best")
        )

    reached = F.aggregate(edges, begin, follow, lambda s: F.concat(s["done"], F.array(s["best"])))

    def back(state: Column, _: Column) -> Column:
        start = F.get(state["reached"], state["at"])["start"]
        piece = F.struct(start.alias("start"), state["at"].alias("end"))
        more = state["at"] > 0
        return F.struct(
            state["reached"].alias("reached"), F.when(more, start).otherwise(state["at"]).alias("at"),
            F.when(more, F.concat(F.array(piece), state["path"])).otherwise(state["path"]).alias("path"),
        )

    walk = F.struct(
        reached.alias("reached"), length.alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("path")
    )
    return F.aggregate(F.sequence(F.lit(1), length), walk, back, lambda s: s["path"])


def split_words(words: DataFrame, pieces: DataFrame, longest: int, unknown: Column) -> DataFrame:
    """``word, pieces``: the split of each distinct ``word`` with the highest total score.

    ``pieces`` has ``piece, score``, each piece once. A substring of up to
    ``longest`` characters that is no piece scores ``unknown``, a column that
    may use ``piece``; where that is null it is no edge, but single characters
    always need a score. Null and empty words are left out. Ties go to the
    longer last piece.
    """
    distinct = words.where(F.length("word") > 0).select("word").distinct()
    size = F.length("word")
    starts = distinct.select("word", F.explode(F.sequence(F.lit(0), size - 1)).alias("start"))
    ends = F.explode(F.sequence(F.col("start") + 1, F.least(F.col("start") + longest, size))).alias("end")
    parts = starts.select("word", "start", ends)
    parts = parts.withColumn("piece", F.substring("word", F.col("start") + 1, F.col("end") - F.col("start")))
    edges = (
        parts.join(pieces.select("piece", "score"), "piece", "left")
        .withColumn("score", F.coalesce("score", unknown).cast("double")).where(F.col("score").isNotNull())
        .groupBy("word").agg(F.sort_array(F.collect_list(F.struct("end", "start", "score"))).alias("edges"))
    )
    path = _best_path(F.col("edges"), size)
    return edges.select(
        "word", F.transform(path, lambda p: F.substring("word", p["start"] + 1, p["end"] - p["start"])).alias("pieces")
    )
