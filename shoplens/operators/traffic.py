"""View series of one shop and the day-by-day comparison of payments and views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.codes import with_city_code
from shoplens.functions.timefmt import bucket_label, day_label
from shoplens.operators.activity import daily_pay_counts, daily_view_counts, located

DEFAULT_SHOP = 1003


def shop_view_buckets(views: DataFrame, shop_id: int, grain: int | str) -> DataFrame:
    """``time_stamp, view_count``: one shop's views per non-empty bucket, unordered.

    ``time_stamp`` is the bucket label (day ``yyyy-MM-dd``, week
    ``year-isoweek``, month ``yyyy-MM`` or ISO week ``YYYY-Www``). The shop
    filter is an equality on the stored id column, which Parquet skips row
    groups on. An unknown grain raises ``ValueError`` before any work starts.
    """
    label = bucket_label(F.to_date("time_stamp"), grain)
    mine = views.where((F.col("shop_id") == F.lit(shop_id)) & F.col("time_stamp").isNotNull())
    return mine.groupBy(label.alias("time_stamp")).agg(F.count(F.lit(1)).alias("view_count"))


def shop_views(views: DataFrame, shop_id: int = DEFAULT_SHOP, grain: int | str = "day") -> DataFrame:
    """One shop's views per bucket, sorted by label as text."""
    return shop_view_buckets(views, shop_id, grain).orderBy("time_stamp")


def daily_pay_vs_view(pays: DataFrame, views: DataFrame) -> DataFrame:
    """``everydays, pay_count, view_count`` for every day with payments, sorted by day.

    Both sides are reduced to one row per day before the left join.
    """
    joined = daily_pay_counts(pays).join(daily_view_counts(views), "day", "left")
    return joined.select(
        day_label(F.col("day")).alias("everydays"),
        "pay_count",
        F.coalesce(F.col("view_count"), F.lit(0).cast("bigint")).alias("view_count"),
    ).orderBy("everydays")


def shop_daily_pay_vs_view(pays: DataFrame, views: DataFrame) -> DataFrame:
    """``shop_id, day, pay_count, view_count`` for each shop and day with payments."""
    day = F.to_date("time_stamp").alias("day")
    pay = located(pays).groupBy("shop_id", day).agg(F.count(F.lit(1)).alias("pay_count"))
    view = located(views).groupBy("shop_id", day).agg(F.count(F.lit(1)).alias("view_count"))
    joined = pay.join(view, ["shop_id", "day"], "left")
    return joined.select(
        "shop_id", "day", "pay_count", F.coalesce(F.col("view_count"), F.lit(0).cast("bigint")).alias("view_count")
    )


def city_daily_payments(shops: DataFrame, pays: DataFrame, city_codes: DataFrame) -> DataFrame:
    """``city_code, day, pay_count``: payments of known shops per city code and day.

    Payments are first counted per shop and day, then joined to the shops'
    codes and summed, so the join carries one row per shop-day.
    """
    per_shop = (
        located(pays)
        .groupBy("shop_id", F.to_date("time_stamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    codes = with_city_code(shops.select("shop_id", "city_name"), city_codes).where(F.col("city_code").isNotNull())
    joined = per_shop.join(codes.select("shop_id", "city_code"), "shop_id")
    return joined.groupBy("city_code", "day").agg(F.sum("n").alias("pay_count"))
