"""Trade of the whole platform, split further and further down to a city's categories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.text import strip_name
from shoplens.functions.timefmt import month_label

# Each level splits the one before by one more of these columns.
SPLITS = ["city_name", "cate_1_name", "cate_2_name", "cate_3_name"]
LEVELS = ["all", "city", "cate_1", "cate_2", "cate_3"]
_UNKNOWN_TIME = dt.datetime(1970, 1, 1)


def trade_with_subtotals(pays: DataFrame, shops: DataFrame) -> DataFrame:
    """``month, level, city_name, cate_1_name, cate_2_name, cate_3_name, pay_count, payers, revenue``.

    One row per month, level and names down to that level; the names below it
    are null. A missing name is a group of its own, which ``level`` tells from
    a subtotal. ``payers`` counts different users, so it doesn't add up over
    groups. ``revenue`` is the shops' spend per head over all payments, a
    missing one taken as 0. Payments of unknown shops or without a time don't count.

    A user's payments of a month are put in the order of the levels, so that
    each level's new names show by comparing neighbours. No task holds more
    than numbers for a payment, and no payment is repeated for the levels.
    """
    named = shops.select(
        "shop_id", strip_name("city_name").alias("city_name"), *SPLITS[1:], F.coalesce("per_pay", F.lit(0.0)).alias("per_pay")
    )
    # In payments, the lowest shop id with the same names down to a level stands for the names.
    firsts = [F.min("shop_id").over(Window.partitionBy(*SPLITS[:depth])).alias(LEVELS[depth]) for depth in range(1, len(LEVELS))]
    numbered = named.select("shop_id", "per_pay", *firsts)
    timed = pays.where(F.col("time_stamp") != F.lit(_UNKNOWN_TIME).cast("timestamp_ntz"))
    # Payments without a user are never compared, so they needn't meet.
    dealt = F.when(F.col("user_id").isNull(), F.xxhash64("time_stamp", "shop_id")).alias("dealt")
    paid = timed.select(F.trunc("time_stamp", "month").alias("month"), "user_id", "shop_id", dealt)
    rows = paid.join(F.broadcast(numbered), "shop_id").withColumn("all", F.lit(0))  # a few numbers per shop
    one_user = Window.partitionBy("month", "user_id", "dealt").orderBy(*LEVELS)
    new = [(~F.lag(level).over(one_user).eqNullSafe(F.col(level)) & F.col("user_id").isNotNull()).alias(f"new_{level}") for level in LEVELS]
    per_place = rows.select("month", LEVELS[-1], "per_pay", *new).groupBy("month", F.col(LEVELS[-1]).alias("shop_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("per_pay").alias("spent"), *[F.count_if(f"new_{level}").alias(level) for level in LEVELS]
    )
    places = per_place.join(named.drop("per_pay"), "shop_id").withColumn("month", month_label(F.col("month")))
    sets = [["month", *SPLITS[:depth]] for depth in range(len(LEVELS))]
    # Each column that a set leaves out sets one bit, from the right.
    depth = len(SPLITS) - F.bit_count(F.grouping_id())
    totals = places.groupingSets(sets, "month", *SPLITS).agg(
        depth.alias("depth"), F.sum("n").alias("pay_count"), F.array(*[F.sum(level) for level in LEVELS]).alias("payers"),
        F.sum("spent").alias("revenue"),
    )
    level = F.get(F.array(*[F.lit(name) for name in LEVELS]), F.col("depth"))
    payers = F.get("payers", F.col("depth")).alias("payers")
    return totals.select("month", level.alias("level"), *SPLITS, "pay_count", payers, "revenue")
