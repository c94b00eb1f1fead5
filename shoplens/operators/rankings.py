"""Shop and category rankings.

Global top-k is ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k followed by one small merge (``TakeOrderedAndProject``). Per-group top-k
filters ``row_number() <= k``, which Spark turns into a partial group limit
before the shuffle (``WindowGroupLimit``), so a huge group sends at most k
rows per input partition. Ties go to the lower key and NULL measures rank last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.scoring import category_popularity, shop_popularity
from shoplens.functions.text import strip_name
from shoplens.operators.activity import shop_event_counts, shop_pay_activity, shop_view_counts

# The four first-tier cities the popularity rankings compare.
FIRST_TIER_CITIES = ("北京", "上海", "广州", "深圳")
MILK_TEA = "奶茶"
CHINESE_FAST_FOOD = "中式快餐"


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows by ``order``, in that order."""
    return df.orderBy(*order).limit(k)


def ranked_within(df: DataFrame, group: str | Column, k: int, *order: Column, name: str = "rank") -> DataFrame:
    """Rows ranked 1..k inside each group by ``order``; fewer if the group is smaller."""
    window = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window)).where(F.col(name) <= k)


def ranked(df: DataFrame, k: int, *order: Column, name: str = "rank") -> DataFrame:
    """The top ``k`` rows with their rank 1..k (a top-k, then a rank over at most k rows)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order))).where(F.col(name) <= k)


def revenue_per_active_day(shops: DataFrame, pays: DataFrame) -> DataFrame:
    """``shop_id, city_name, avg_total`` for shops in both tables.

    ``avg_total = pay_times × per_pay ÷ date_times`` with a missing
    ``per_pay`` taken as 0. Payments are aggregated per shop before the join.
    """
    activity = shop_pay_activity(pays)
    joined = activity.join(shops.select("shop_id", "city_name", "per_pay"), "shop_id")
    avg_total = (F.col("pay_times") * F.coalesce(F.col("per_pay"), F.lit(0.0))) / F.col("date_times")
    return joined.select("shop_id", strip_name("city_name").alias("city_name"), avg_total.alias("avg_total"))


def top_shops_by_daily_revenue(shops: DataFrame, pays: DataFrame, k: int = 10) -> DataFrame:
    """``shop_id, avg_total``: the ``k`` shops with the highest revenue per active day."""
    scored = revenue_per_active_day(shops, pays).select("shop_id", "avg_total")
    return top_k(scored, k, F.desc_nulls_last("avg_total"), F.asc("shop_id"))


def top_revenue_shops_per_city(shops: DataFrame, pays: DataFrame, k: int = 3) -> DataFrame:
    """``city_name, rank, shop_id, avg_total``: the ``k`` best shops of each trimmed city."""
    scored = revenue_per_active_day(shops, pays)
    out = ranked_within(scored, "city_name", k, F.desc_nulls_last("avg_total"), F.asc("shop_id"))
    return out.select("city_name", "rank", "shop_id", "avg_total")


def _popularity_candidates(shops: DataFrame, cities: Sequence[str]) -> DataFrame:
    """Shops of any category with their category maximum spend and popularity.

    ``max_pay`` is the highest ``per_pay`` of the category over every city,
    missing values as 0; it is one row per category, joined back by key.
    Candidates are then restricted to ``cities`` (trimmed names).
    """
    maxima = shops.groupBy("cate_3_name").agg(F.max(F.coalesce(F.col("per_pay"), F.lit(0.0))).alias("max_pay"))
    city = strip_name("city_name")
    candidates = shops.where(city.isin(list(cities))).select(
        "shop_id", city.alias("city_name"), "cate_3_name", "score", "per_pay"
    )
    joined = candidates.join(maxima, "cate_3_name")
    popularity = shop_popularity(
        F.coalesce(F.col("score"), F.lit(0.0)), F.coalesce(F.col("per_pay"), F.lit(0.0)), F.col("max_pay")
    )
    return joined.select("shop_id", "city_name", "cate_3_name", popularity.alias("popularity"))


def popular_shops(
    shops: DataFrame, category: str, cities: Sequence[str] = FIRST_TIER_CITIES, k: int = 5
) -> DataFrame:
    """``shop_id, city_name, cate_3_name, popularity``: top ``k`` shops of one third-level category.

    popularity = score ÷ 5 × 0.7 + per_pay ÷ max_pay × 0.3 with missing score
    and per_pay as 0; NULL (ranked last) when the category's max_pay is 0.
    """
    scored = _popularity_candidates(shops.where(F.col("cate_3_name") == F.lit(category)), cities)
    return top_k(scored, k, F.desc_nulls_last("popularity"), F.asc("shop_id"))


def popular_shops_every_category(
    shops: DataFrame, cities: Sequence[str] = FIRST_TIER_CITIES, k: int = 5
) -> DataFrame:
    """``cate_3_name, rank, shop_id, city_name, popularity``: top ``k`` per non-empty category."""
    named = shops.where(F.col("cate_3_name").isNotNull() & (F.col("cate_3_name") != F.lit("")))
    scored = _popularity_candidates(named, cities)
    out = ranked_within(scored, "cate_3_name", k, F.desc_nulls_last("popularity"), F.asc("shop_id"))
    return out.select("cate_3_name", "rank", "shop_id", "city_name", "popularity")


def category_max_per_pay(shops: DataFrame) -> DataFrame:
    """``cate_3_name, max_pay``: highest spend per head per stored category ('' and NULL included)."""
    return shops.groupBy("cate_3_name").agg(F.max("per_pay").alias("max_pay"))


def city_spend(shops: DataFrame, trim: bool = True) -> DataFrame:
    """``city_name, pay``: summed spend per head of each city's shops; NULLs skipped.

    With ``trim`` cities are compared without surrounding white space.
    """
    city = strip_name("city_name") if trim else F.col("city_name")
    return shops.groupBy(city.alias("city_name")).agg(F.sum("per_pay").alias("pay"))


def category_popularity_by_price(shops: DataFrame, k: int = 10) -> DataFrame:
    """``cate_2_name, popularity, avg_pay``: second-level categories by rating and relative spend.

    Means and maximum skip NULLs; missing values are never taken as 0.
    """
    stats = shops.groupBy("cate_2_name").agg(
        F.avg("score").alias("_score"), F.avg("per_pay").alias("avg_pay"), F.max("per_pay").alias("_max")
    )
    scored = stats.select(
        "cate_2_name",
        category_popularity(F.col("_score"), F.col("avg_pay"), F.col("_max")).alias("popularity"),
        "avg_pay",
    )
    return top_k(scored, k, F.desc_nulls_last("popularity"), F.asc_nulls_last("cate_2_name"))


def category_popularity_by_revenue(shops: DataFrame, pays: DataFrame, k: int = 10) -> DataFrame:
    """``cate_2_name, popularity, avg_pay``: as by price, with shop revenue in the spend term.

    A shop without payments has revenue 0 and lowers its category's mean;
    ``avg_pay`` stays the mean spend per head.
    """
    counts = shop_event_counts(pays, "pay_count")
    joined = shops.select("shop_id", "cate_2_name", "score", "per_pay").join(counts, "shop_id", "left")
    pay_count = F.coalesce(F.col("pay_count"), F.lit(0).cast("bigint"))
    joined = joined.withColumn("pay_total", pay_count * F.col("per_pay"))
    stats = joined.groupBy("cate_2_name").agg(
        F.avg("score").alias("_score"),
        F.avg("pay_total").alias("_mean_total"),
        F.max("pay_total").alias("_max_total"),
        F.avg("per_pay").alias("avg_pay"),
    )
    scored = stats.select(
        "cate_2_name",
        category_popularity(F.col("_score"), F.col("_mean_total"), F.col("_max_total")).alias("popularity"),
        "avg_pay",
    )
    return top_k(scored, k, F.desc_nulls_last("popularity"), F.asc_nulls_last("cate_2_name"))


def top_viewed_shops(shops: DataFrame, views: DataFrame, k: int = 50) -> DataFrame:
    """``shop_id, city_name, per_pay, view_count``: the ``k`` most-viewed known shops.

    Views are counted per shop first; the inner join then drops unknown shops
    before the limit, so an unknown shop never takes a place.
    """
    counts = shop_view_counts(views)
    joined = counts.join(shops.select("shop_id", strip_name("city_name").alias("city_name"), "per_pay"), "shop_id")
    out = joined.select("shop_id", "city_name", "per_pay", "view_count")
    return top_k(out, k, F.desc("view_count"), F.asc("shop_id"))
