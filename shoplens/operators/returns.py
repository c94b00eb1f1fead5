"""How long customers take to come back to a shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Size parameter of the quantile sketches: ranks are off by about 0.7 % of a group at most.
SKETCH_SIZE = 400
DAY_SECONDS = 86_400
# The loader writes this time when it has none.
UNKNOWN_TIME = "1970-01-01 00:00:00"


def payment_gaps(pays: DataFrame, shops: DataFrame) -> DataFrame:
    """``shop_id, days``: the time from each payment to the same user's next one at the same shop.

    Payments with a missing value or the loader's default time and those of
    unknown shops are ignored; equal rows are one payment.
    """
    known = pays.where(
        F.col("user_id").isNotNull() & F.col("time_stamp").isNotNull()
        & (F.col("time_stamp") != F.lit(UNKNOWN_TIME).cast("timestamp_ntz"))
    ).join(shops.select("shop_id"), "shop_id", "left_semi")
    visits = known.select("user_id", "shop_id", "time_stamp").distinct()
    before = F.lag("time_stamp").over(Window.partitionBy("user_id", "shop_id").orderBy("time_stamp"))
    apart = (F.col("time_stamp") - before).cast("interval second").cast("decimal(18,6)").cast("double")
    return visits.select("shop_id", (apart / DAY_SECONDS).alias("days")).where(F.col("days").isNotNull())


def gap_summaries(gaps: DataFrame) -> DataFrame:
    """``shop_id, gap_count, sketch``: each shop's gaps as a quantile sketch of a few kilobytes.

    Sketches of any shops can be merged, so quantiles of any group follow from this table alone.
    """
    return gaps.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("gap_count"), F.kll_sketch_agg_double("days", SKETCH_SIZE).alias("sketch")
    )


def gap_quantiles(summaries: DataFrame, shops: DataFrame) -> DataFrame:
    """``scope, name, gap_count, median_days, p90_days`` for each shop, each second-level category and all shops together."""
    groups = F.array(
        F.struct(F.lit("shop").alias("scope"), F.col("shop_id").cast("string").alias("name")),
        F.struct(F.lit("category").alias("scope"), F.col("cate_2_name").alias("name")),
        F.struct(F.lit("all").alias("scope"), F.lit("").alias("name")),
    )
    placed = summaries.join(shops.select("shop_id", "cate_2_name"), "shop_id")
    merged = (
        placed.select(F.explode(groups).alias("g"), "gap_count", "sketch").groupBy("g.scope", "g.name")
        .agg(F.sum("gap_count").alias("gap_count"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    )
    at = {"median_days": 0.5, "p90_days": 0.9}
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in at.items()]
    return merged.select("scope", "name", "gap_count", *quantiles)
