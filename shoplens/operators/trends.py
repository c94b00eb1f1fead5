"""How trade develops: category shares, view trends, returning payers and payments after views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.text import strip_name

# The loader writes this time where it could not read one.
LOADER_DEFAULT_TIME = dt.datetime(1970, 1, 1)
VIEW_WINDOW_DAYS = 7


def _month_number() -> Column:
    return F.year("time_stamp") * 12 + F.month("time_stamp") - 1


def _month_label(number: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1)


def _timed(events: DataFrame) -> DataFrame:
    """Events with a real time."""
    default = F.lit(str(LOADER_DEFAULT_TIME)).cast("timestamp_ntz")
    return events.where(F.col("time_stamp").isNotNull() & (F.col("time_stamp") != default))


def category_share_by_city(pays: DataFrame, shops: DataFrame) -> DataFrame:
    """``city_name, cate_3_name, pay_count, share``: payments per city and category, and their share of the city's.

    Payments of unknown shops are left out. Null cities and categories form groups of their own.
    """
    per_shop = pays.groupBy("shop_id").agg(F.count("*").alias("n"))
    known = per_shop.join(shops.select("shop_id", strip_name("city_name").alias("city_name"), "cate_3_name"), "shop_id")
    counts = known.groupBy("city_name", "cate_3_name").agg(F.sum("n").alias("pay_count"))
    share = F.col("pay_count") / F.sum("pay_count").over(Window.partitionBy("city_name"))
    return counts.withColumn("share", share)


def shop_view_trend(views: DataFrame) -> DataFrame:
    """``shop_id, month, view_count, previous_count, change, change_rate, falling``: views against the month before.

    A shop without views in the month after one with views has a row too, up
    to the latest month in which any shop was viewed.
    """
    monthly = _timed(views.where(F.col("shop_id").isNotNull())).groupBy("shop_id", _month_number().alias("m")).count()
    not_yet = monthly.agg((F.max("m") + 1).alias("m"))
    zero = F.lit(0).cast("long")
    both = monthly.select("shop_id", "m", F.col("count").alias("now"), zero.alias("before")).unionByName(
        monthly.select("shop_id", (F.col("m") + 1).alias("m"), zero.alias("now"), F.col("count").alias("before"))
    )
    change = F.col("view_count") - F.col("previous_count")
    return (
        both.groupBy("shop_id", "m").agg(F.sum("now").alias("view_count"), F.sum("before").alias("previous_count"))
        .join(F.broadcast(not_yet), "m", "left_anti")
        .select(
            "shop_id", _month_label(F.col("m")).alias("month"), "view_count", "previous_count", change.alias("change"),
            F.when(F.col("previous_count") > 0, change / F.col("previous_count")).alias("change_rate"),
            (change < 0).alias("falling"),
        )
    )


def payer_retention_by_month(pays: DataFrame) -> DataFrame:
    """``first_month, months_later, new_payers, active_payers, retention`` of users by the month of their first payment."""
    active = _timed(pays.where(F.col("user_id").isNotNull())).select("user_id", _month_number().alias("m")).distinct()
    months = active.groupBy("user_id").agg(F.min("m").alias("first"), F.collect_list("m").alias("months"))
    counts = (
        months.select("first", F.explode("months").alias("m"))
        .groupBy("first", (F.col("m") - F.col("first")).alias("months_later")).agg(F.count("*").alias("active_payers"))
    )
    # All users of a first month paid in it, so its own count is the largest.
    new = F.max("active_payers").over(Window.partitionBy("first"))
    return counts.withColumn("new_payers", new).select(
        _month_label(F.col("first")).alias("first_month"), F.col("months_later").cast("int").alias("months_later"),
        "new_payers", "active_payers", (F.col("active_payers") / F.col("new_payers")).alias("retention"),
    )


def payments_after_views(pays: DataFrame, views: DataFrame, shops: DataFrame, days: int = VIEW_WINDOW_DAYS) -> DataFrame:
    """``shop_id, pay_count, after_view_count, after_view_share`` of known shops.

    A payment follows a view if the same user viewed the shop at the time of
    payment or up to ``days`` times 24 hours before.
    """
    columns = ["user_id", "shop_id", "time_stamp"]
    events = pays.select(*columns, F.lit(True).alias("paid")).unionByName(views.select(*columns, F.lit(False).alias("paid")))
    viewed = F.when(~F.col("paid"), F.col("time_stamp"))
    # A range frame takes in all events of the same time, so their order doesn't matter.
    so_far = Window.partitionBy("shop_id", "user_id").orderBy("time_stamp").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    recent = F.col("last_view") >= F.col("time_stamp") - F.expr(f"INTERVAL {int(days)} DAYS")
    per_shop = (
        events.dropna(subset=columns).withColumn("last_view", F.max(viewed).over(so_far)).where("paid")
        .groupBy("shop_id").agg(F.count("*").alias("pay_count"), F.count(F.when(recent, 1)).alias("after_view_count"))
    )
    return per_shop.join(shops.select("shop_id"), "shop_id", "left_semi").withColumn(
        "after_view_share", F.col("after_view_count") / F.col("pay_count")
    )
