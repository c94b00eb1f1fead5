"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _link_to_least(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the least node around it."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (
        both.where("b > a").join(least, "a")
        .select(F.col("least").alias("a"), "b").where("a < b").distinct()
    )


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them (``a < b`` in every link)."""
    least = links.groupBy("b").agg(F.min("a").alias("least"))
    lifted = links.join(least, "b").select(F.col("least"), F.col("a"))
    return (
        lifted.select(F.col("least").alias("a"), F.col("a").alias("b"))
        .unionByName(least.select(F.col("least").alias("a"), "b"))
        .where("a < b").distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)`` but the roots; the root is the component's least node.

    Alternates two linking steps until the links form stars. The number of
    rounds grows with the logarithm of the longest path. Every round is cut by
    a checkpoint in the shared folder. Nulls and loops are ignored.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    links, seen = links.checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root"))
        seen = state
        links = _link_smaller(_link_to_least(links)).checkpoint()
