"""Engagement measures built from payments and page views: conversion from
views to payments, the hour-of-day payment profile, and repeat payers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.codes import with_city_code
from shoplens.functions.timefmt import bucket_label, month_label
from shoplens.operators.activity import located


def shop_conversion_rate(pays: DataFrame, views: DataFrame) -> DataFrame:
    """``shop_id, month, pay_count, view_count, conversion`` per shop and month.

    One row per shop and ``yyyy-MM`` month with a payment or a view (rows
    without a shop or a time are ignored). Counts are 0 when absent;
    ``conversion`` is payments ÷ views, NULL for a month without views.
    Both sides are counted per shop and month before the outer join.
    """
    month = month_label(F.col("time_stamp")).alias("month")
    pay = located(pays).groupBy("shop_id", month).agg(F.count(F.lit(1)).alias("pay_count"))
    view = located(views).groupBy("shop_id", month_label(F.col("time_stamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("view_count")
    )
    zero = F.lit(0).cast("bigint")
    joined = pay.join(view, ["shop_id", "month"], "full")
    pay_count = F.coalesce(F.col("pay_count"), zero)
    view_count = F.coalesce(F.col("view_count"), zero)
    return joined.select(
        "shop_id",
        "month",
        pay_count.alias("pay_count"),
        view_count.alias("view_count"),
        F.try_divide(pay_count.cast("double"), view_count.cast("double")).alias("conversion"),
    )


def hourly_payment_profile(shops: DataFrame, pays: DataFrame, city_codes: DataFrame) -> DataFrame:
    """``city_code, hour, pay_count``: payments of known shops per city code and hour of day (0-23)."""
    per_shop = (
        located(pays)
        .groupBy("shop_id", F.hour("time_stamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    codes = with_city_code(shops.select("shop_id", "city_name"), city_codes).where(F.col("city_code").isNotNull())
    joined = per_shop.join(codes.select("shop_id", "city_code"), "shop_id")
    return joined.groupBy("city_code", "hour").agg(F.sum("n").alias("pay_count"))


def repeat_payer_share(pays: DataFrame) -> DataFrame:
    """``shop_id, payers, repeat_payers, repeat_share`` per shop.

    ``payers`` counts distinct known users with a payment; ``repeat_payers``
    those who paid on at least two calendar days; ``repeat_share`` is their
    ratio. Paying on two or more days is the same as the first and last
    payment days differing, so each (shop, user) needs only its earliest and
    latest day: one aggregation of fixed-width values, combined map-side,
    instead of a distinct count of days. A busy shop is spread over its users
    before the per-shop count.
    """
    day = F.to_date("time_stamp")
    per_user = (
        located(pays)
        .where(F.col("user_id").isNotNull())
        .groupBy("shop_id", "user_id")
        .agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    )
    repeat = F.col("first_day") < F.col("last_day")
    per_shop = per_user.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("payers"), F.count(F.when(repeat, F.lit(1))).alias("repeat_payers")
    )
    return per_shop.withColumn("repeat_share", F.col("repeat_payers") / F.col("payers"))


def city_views_by_bucket(
    shops: DataFrame, views: DataFrame, city_codes: DataFrame, grain: int | str = "week"
) -> DataFrame:
    """``city_code, label, view_count``: views of known shops per city code and time bucket.

    Views are counted per shop and bucket first, then joined to the shops'
    codes and summed, so the join carries one row per shop and bucket.
    """
    label = bucket_label(F.to_date("time_stamp"), grain).alias("label")
    per_shop = located(views).groupBy("shop_id", label).agg(F.count(F.lit(1)).alias("n"))
    codes = with_city_code(shops.select("shop_id", "city_name"), city_codes).where(F.col("city_code").isNotNull())
    joined = per_shop.join(codes.select("shop_id", "city_code"), "shop_id")
    return joined.groupBy("city_code", "label").agg(F.sum("n").alias("view_count"))
