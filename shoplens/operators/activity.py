"""Event counts per shop, per day and per time bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import strip_name
from shoplens.functions.timefmt import bucket_label, month_label


def located(events: DataFrame) -> DataFrame:
    """Events with both a shop and a time."""
    return events.where(F.col("shop_id").isNotNull() & F.col("time_stamp").isNotNull())


def pay_counts_by_day_shop(pays: DataFrame) -> DataFrame:
    """``shop_id, day, pay_count``: payments per shop and calendar day; unknown shops kept."""
    return (
        located(pays)
        .groupBy("shop_id", F.to_date("time_stamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("pay_count"))
    )


def shop_pay_activity(pays: DataFrame) -> DataFrame:
    """``shop_id, pay_times, date_times``: payments and distinct payment days per shop.

    Spark plans the distinct count as two aggregations, the first keyed by
    (shop, day), so even the busiest shop is spread over its days.
    """
    return located(pays).groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("pay_times"),
        F.count_distinct(F.to_date("time_stamp")).alias("date_times"),
    )


def shop_view_counts(views: DataFrame) -> DataFrame:
    """``shop_id, view_count``: all rows of a shop, including those without a time."""
    return views.where(F.col("shop_id").isNotNull()).groupBy("shop_id").agg(F.count(F.lit(1)).alias("view_count"))


def shop_event_counts(events: DataFrame, name: str = "pay_count") -> DataFrame:
    """``shop_id, <name>``: rows per non-null shop id, repeats and rows without a time included."""
    return events.where(F.col("shop_id").isNotNull()).groupBy("shop_id").agg(F.count(F.lit(1)).alias(name))


def daily_counts(events: DataFrame, name: str) -> DataFrame:
    """``day, <name>``: per calendar day with any row, the rows that name a shop (may be 0)."""
    return (
        events.where(F.col("time_stamp").isNotNull())
        .groupBy(F.to_date("time_stamp").alias("day"))
        .agg(F.count("shop_id").alias(name))
    )


def daily_pay_counts(pays: DataFrame) -> DataFrame:
    return daily_counts(pays, "pay_count")


def daily_view_counts(views: DataFrame) -> DataFrame:
    return daily_counts(views, "view_count")


def monthly_payments_all_shops(pays: DataFrame) -> DataFrame:
    """``shop_id, month, pay_count``: payments per shop and ``yyyy-MM`` month."""
    return (
        located(pays)
        .groupBy("shop_id", month_label(F.col("time_stamp")).alias("month"))
        .agg(F.count(F.lit(1)).alias("pay_count"))
    )


def views_all_shops(views: DataFrame, grain: int | str) -> DataFrame:
    """``shop_id, label, view_count``: views of every shop per day, week or month bucket."""
    day = F.to_date("time_stamp")
    return (
        located(views)
        .groupBy("shop_id", bucket_label(day, grain).alias("label"))
        .agg(F.count(F.lit(1)).alias("view_count"))
    )


def shop_revenue_estimate(shops: DataFrame, pays: DataFrame) -> DataFrame:
    """``shop_id, pay_count, pay_total`` for every shop of the dimension.

    ``pay_count`` counts the shop's payments (0 if none); ``pay_total`` is
    ``pay_count × per_pay``, NULL when ``per_pay`` is missing.
    """
    counts = shop_event_counts(pays, "pay_count")
    joined = shops.select("shop_id", "per_pay").join(counts, "shop_id", "left")
    pay_count = F.coalesce(F.col("pay_count"), F.lit(0).cast("bigint"))
    return joined.select("shop_id", pay_count.alias("pay_count"), (pay_count * F.col("per_pay")).alias("pay_total"))


def city_activity(shops: DataFrame, pays: DataFrame, views: DataFrame) -> DataFrame:
    """``city_name, shop_count, pay_count, view_count`` for each trimmed city name of ``shops``, NULL included.

    A repeated shop row counts once; a shop listed under two cities counts, with its events, in both.
    """
    listed = shops.select(strip_name("city_name").alias("city_name"), "shop_id").distinct()
    joined = listed.join(shop_event_counts(pays, "pays"), "shop_id", "left").join(shop_event_counts(views, "views"), "shop_id", "left")
    return joined.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("shop_count"),
        F.coalesce(F.sum("pays"), F.lit(0)).alias("pay_count"),
        F.coalesce(F.sum("views"), F.lit(0)).alias("view_count"),
    )


def activity_summary(pays: DataFrame) -> DataFrame:
    """``shop_id, days_from, pay_times, days``: payments per shop with their days as a bitmap.

    Summaries of different payments can be merged without these. ``days_from``
    numbers the stretches of 32,768 days that one bitmap covers.
    """
    day = F.datediff("time_stamp", F.lit("1970-01-01"))
    return located(pays).groupBy("shop_id", F.bitmap_bucket_number(day).alias("days_from")).agg(
        F.count(F.lit(1)).alias("pay_times"), F.bitmap_construct_agg(F.bitmap_bit_position(day)).alias("days")
    )


def merge_summaries(one: DataFrame, other: DataFrame) -> DataFrame:
    """The summary of the payments behind both summaries."""
    return one.unionByName(other).groupBy("shop_id", "days_from").agg(
        F.sum("pay_times").alias("pay_times"), F.bitmap_or_agg("days").alias("days")
    )


def summarized_activity(summary: DataFrame) -> DataFrame:
    """``shop_id, pay_times, date_times`` as :func:`shop_pay_activity` gives them, from a summary."""
    return summary.groupBy("shop_id").agg(
        F.sum("pay_times").alias("pay_times"), F.sum(F.bitmap_count("days")).alias("date_times")
    )
