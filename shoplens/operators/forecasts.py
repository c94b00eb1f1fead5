"""Expected payments of the coming days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weeks of payments that a forecast looks back on, and how much less each earlier week counts.
WEEKS = 12
WEEKLY_WEIGHT = 0.85
# The weekday profile of a shop's category counts as much as this many weeks of the shop's own.
CATEGORY_WEEKS = 8.0
WEEKDAYS = range(7)
_UNKNOWN_DAY = dt.date(1970, 1, 1)


def weekday_levels(pays: DataFrame, first_day: dt.date) -> DataFrame:
    """``shop_id, weeks, d0 .. d6``: weighted payments per weekday over the last weeks before ``first_day``.

    ``weeks`` is the summed weight of the weeks since the shop's first payment.
    ``d0`` is the weekday of ``first_day``. Shops whose payments are all older
    have zeros. Payments combine per shop before the shuffle.
    """
    day = F.to_date("time_stamp")
    age = F.floor((F.datediff(F.lit(first_day), day) - 1) / 7)
    weekday = F.pmod(F.datediff(day, F.lit(first_day)), F.lit(7))
    weight = F.when(age < WEEKS, F.pow(F.lit(WEEKLY_WEIGHT), age)).otherwise(0.0)
    before = pays.where(F.col("shop_id").isNotNull() & (F.col("time_stamp") < F.lit(first_day).cast("timestamp_ntz")))
    levels = before.groupBy("shop_id").agg(
        F.max(F.when(day > F.lit(_UNKNOWN_DAY), age)).alias("oldest"),
        *[F.sum(F.when(weekday == d, weight).otherwise(0.0)).alias(f"d{d}") for d in WEEKDAYS],
    )
    known = F.least(F.coalesce("oldest", F.lit(WEEKS)) + 1, F.lit(WEEKS))
    weeks = (1 - F.pow(F.lit(WEEKLY_WEIGHT), known)) / (1 - WEEKLY_WEIGHT)
    return levels.select("shop_id", weeks.alias("weeks"), *[f"d{d}" for d in WEEKDAYS])


def forecast_shop_payments(
    pays: DataFrame, shops: DataFrame, first_day: dt.date, days: int = 14
) -> DataFrame:
    """``shop_id, day, forecast, pay_count``: expected and actual payments of each shop on ``days`` days from ``first_day``.

    The forecast is the shop's recent level on that weekday, newer weeks
    counting more, drawn towards what its second-level category's weekday profile makes of the
    shop's overall level; that steadies shops with few payments. Only payments
    before ``first_day`` enter it. Known shops with an earlier payment are
    forecast; payments without a shop or time are ignored.
    """
    levels = weekday_levels(pays, first_day).join(shops.select("shop_id", F.col("cate_2_name").alias("category")), "shop_id")
    sums = [F.sum(f"d{d}").alias(f"c{d}") for d in WEEKDAYS]
    category = levels.groupBy(F.col("category").alias("of")).agg(*sums)
    joined = levels.join(category, F.col("category").eqNullSafe(F.col("of")))
    own, whole = sum(F.col(f"d{d}") for d in WEEKDAYS), sum(F.col(f"c{d}") for d in WEEKDAYS)
    expected = [
        (F.col(f"d{d}") + CATEGORY_WEEKS * own / F.col("weeks") * F.coalesce(F.try_divide(f"c{d}", whole), F.lit(0.0)))
        / (F.col("weeks") + CATEGORY_WEEKS)
        for d in WEEKDAYS
    ]
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    forecast = joined.select("shop_id", F.array(*expected).alias("expected"), ahead).select(
        "shop_id", F.date_add(F.lit(first_day), F.col("ahead")).alias("day"), F.get("expected", F.col("ahead") % 7).alias("forecast")
    )
    start, end = (F.lit(d).cast("timestamp_ntz") for d in (first_day, first_day + dt.timedelta(days=days)))
    actual = (
        pays.where((F.col("time_stamp") >= start) & (F.col("time_stamp") < end))
        .groupBy("shop_id", F.to_date("time_stamp").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    )
    return forecast.join(actual, ["shop_id", "day"], "left").select(
        "shop_id", "day", "forecast", F.coalesce("n", F.lit(0)).cast("long").alias("pay_count")
    )
