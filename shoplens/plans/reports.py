"""Batch reports over the warehouse tables ``shop_info``, ``user_pay``,
``user_view`` and ``city_codes``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens import session
from shoplens.operators import (
    activity,
    counters,
    customers,
    engagement,
    forecasts,
    quality,
    rankings,
    returns,
    series,
    sessions,
    shops,
    sketches,
    subtotals,
    traffic,
    trends,
)
from shoplens.sources import messages
from shoplens.tables import read_table

# DuckDB spelling of the white space trimmed around city names: space, tab, U+3000.
_WS = "(' ' || chr(9) || chr(12288))"
_CITY = f"trim(city_name, {_WS})"
_S_CITY = f"trim(s.city_name, {_WS})"


def _shops(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "shop_info")


def _pays(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "user_pay")


def _views(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "user_view")


def _codes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "city_codes")


PAY_COUNTS_BY_DAY_SHOP_SQL = """
SELECT shop_id, CAST(time_stamp AS DATE) AS day, count(*) AS pay_count
FROM user_pay WHERE shop_id IS NOT NULL AND time_stamp IS NOT NULL
GROUP BY 1, 2
"""


def pay_counts_by_day_shop(spark: SparkSession, tables: str) -> DataFrame:
    """Payments per shop and calendar day, unknown shops kept."""
    return activity.pay_counts_by_day_shop(_pays(spark, tables))


SHOP_PAY_ACTIVITY_SQL = """
SELECT shop_id, count(*) AS pay_times, count(DISTINCT CAST(time_stamp AS DATE)) AS date_times
FROM user_pay WHERE shop_id IS NOT NULL AND time_stamp IS NOT NULL
GROUP BY shop_id
"""


def shop_pay_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Payments and distinct payment days per shop."""
    return activity.shop_pay_activity(_pays(spark, tables))


CATEGORY_MAX_PER_PAY_SQL = """
SELECT cate_3_name, max(per_pay) AS max_pay FROM shop_info GROUP BY cate_3_name
"""


def category_max_per_pay(spark: SparkSession, tables: str) -> DataFrame:
    """Highest spend per head of each third-level category over all cities."""
    return rankings.category_max_per_pay(_shops(spark, tables))


SHOP_VIEW_COUNTS_SQL = """
SELECT shop_id, count(*) AS view_count FROM user_view WHERE shop_id IS NOT NULL GROUP BY shop_id
"""


def shop_view_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Page views per shop over the whole history."""
    return activity.shop_view_counts(_views(spark, tables))


DAILY_PAY_COUNTS_SQL = """
SELECT CAST(time_stamp AS DATE) AS day, count(shop_id) AS pay_count
FROM user_pay WHERE time_stamp IS NOT NULL GROUP BY 1
"""


def daily_pay_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Payments per calendar day over all shops."""
    return activity.daily_pay_counts(_pays(spark, tables))


DAILY_VIEW_COUNTS_SQL = """
SELECT CAST(time_stamp AS DATE) AS day, count(shop_id) AS view_count
FROM user_view WHERE time_stamp IS NOT NULL GROUP BY 1
"""


def daily_view_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Page views per calendar day over all shops."""
    return activity.daily_view_counts(_views(spark, tables))


SHOP_CITY_CODES_SQL = f"""
SELECT s.shop_id, {_S_CITY} AS city_name, coalesce(c.city_code, {_S_CITY}) AS city_code
FROM shop_info s LEFT JOIN city_codes c ON c.city_name = {_S_CITY}
"""


def shop_city_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Each shop's trimmed city and its counter code."""
    return counters.shop_city_codes(_shops(spark, tables), _codes(spark, tables))


SHOP_REVENUE_ESTIMATE_SQL = """
SELECT s.shop_id, coalesce(p.n, 0) AS pay_count, coalesce(p.n, 0) * s.per_pay AS pay_total
FROM shop_info s
LEFT JOIN (SELECT shop_id, count(*) AS n FROM user_pay WHERE shop_id IS NOT NULL GROUP BY shop_id) p
  ON p.shop_id = s.shop_id
"""


def shop_revenue_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """Payments and estimated revenue (payments times spend per head) of every shop."""
    return activity.shop_revenue_estimate(_shops(spark, tables), _pays(spark, tables))


TRADE_COUNTERS_FROM_PAYMENTS_SQL = f"""
WITH counts AS (SELECT shop_id, count(*) AS n FROM user_pay WHERE shop_id IS NOT NULL GROUP BY shop_id),
codes AS (
  SELECT s.shop_id, coalesce(c.city_code, {_S_CITY}) AS code
  FROM shop_info s LEFT JOIN city_codes c ON c.city_name = {_S_CITY}
)
SELECT 'shop' AS scope, 'Trade<' || CAST(shop_id AS VARCHAR) || '>' AS counter_key, n AS total FROM counts
UNION ALL
SELECT 'city', 'Trade<' || code || '>', sum(n)::BIGINT
FROM counts JOIN codes USING (shop_id) WHERE code IS NOT NULL GROUP BY code
"""


def backfill_trade_counters(spark: SparkSession, tables: str) -> DataFrame:
    """The live counters rebuilt in batch from the payment table, to seed or check them."""
    return counters.backfill_trade_counters(_shops(spark, tables), _pays(spark, tables), _codes(spark, tables))


SHOPS_WITHOUT_PAYMENTS_SQL = f"""
SELECT shop_id, {_CITY} AS city_name, cate_2_name, cate_3_name FROM shop_info s
WHERE NOT EXISTS (SELECT 1 FROM user_pay p WHERE p.shop_id = s.shop_id)
"""


def shops_without_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Shops of the dimension that no payment names."""
    return quality.shops_without_payments(_shops(spark, tables), _pays(spark, tables))


TOP_SHOPS_BY_DAILY_REVENUE_SQL = """
SELECT a.shop_id, (a.pay_times * coalesce(s.per_pay, 0.0)) / a.date_times AS avg_total
FROM (SELECT shop_id, count(*) AS pay_times, count(DISTINCT CAST(time_stamp AS DATE)) AS date_times
      FROM user_pay WHERE shop_id IS NOT NULL AND time_stamp IS NOT NULL GROUP BY shop_id) a
JOIN shop_info s ON s.shop_id = a.shop_id
ORDER BY avg_total DESC NULLS LAST, a.shop_id LIMIT 10
"""


def top_shops_by_daily_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """The ten shops with the highest estimated revenue per active day."""
    return rankings.top_shops_by_daily_revenue(_shops(spark, tables), _pays(spark, tables))


TOP_REVENUE_SHOPS_PER_CITY_SQL = f"""
SELECT city_name, rank, shop_id, avg_total FROM (
  SELECT city_name, shop_id, avg_total,
         CAST(row_number() OVER (PARTITION BY city_name ORDER BY avg_total DESC NULLS LAST, shop_id) AS INTEGER) AS rank
  FROM (SELECT a.shop_id, trim(s.city_name, {_WS}) AS city_name,
               (a.pay_times * coalesce(s.per_pay, 0.0)) / a.date_times AS avg_total
        FROM (SELECT shop_id, count(*) AS pay_times, count(DISTINCT CAST(time_stamp AS DATE)) AS date_times
              FROM user_pay WHERE shop_id IS NOT NULL AND time_stamp IS NOT NULL GROUP BY shop_id) a
        JOIN shop_info s ON s.shop_id = a.shop_id))
WHERE rank <= 3
"""


def top_revenue_shops_per_city(spark: SparkSession, tables: str) -> DataFrame:
    """The three shops of each city with the highest revenue per active day."""
    return rankings.top_revenue_shops_per_city(_shops(spark, tables), _pays(spark, tables))


def _popular_sql(category: str) -> str:
    return f"""
SELECT s.shop_id, {_CITY} AS city_name, s.cate_3_name,
       (coalesce(s.score, 0.0) / 5.0) * 0.7
       + (CASE WHEN m.max_pay = 0 THEN NULL ELSE coalesce(s.per_pay, 0.0) / m.max_pay END) * 0.3 AS popularity
FROM shop_info s
JOIN (SELECT max(coalesce(per_pay, 0.0)) AS max_pay FROM shop_info WHERE cate_3_name = '{category}') m ON TRUE
WHERE s.cate_3_name = '{category}' AND {_CITY} IN ('北京', '上海', '广州', '深圳')
ORDER BY popularity DESC NULLS LAST, s.shop_id LIMIT 5
"""


POPULAR_MILK_TEA_SHOPS_SQL = _popular_sql(rankings.MILK_TEA)
POPULAR_FAST_FOOD_SHOPS_SQL = _popular_sql(rankings.CHINESE_FAST_FOOD)


def popular_milk_tea_shops(spark: SparkSession, tables: str) -> DataFrame:
    """Top five milk-tea shops of the four first-tier cities by rating and relative spend."""
    return rankings.popular_shops(_shops(spark, tables), rankings.MILK_TEA)


def popular_fast_food_shops(spark: SparkSession, tables: str) -> DataFrame:
    """Top five Chinese fast-food shops of the four first-tier cities by rating and relative spend."""
    return rankings.popular_shops(_shops(spark, tables), rankings.CHINESE_FAST_FOOD)


POPULAR_SHOPS_EVERY_CATEGORY_SQL = f"""
SELECT cate_3_name, rank, shop_id, city_name, popularity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY cate_3_name ORDER BY popularity DESC NULLS LAST, shop_id) AS INTEGER) AS rank
  FROM (
    SELECT s.cate_3_name, s.shop_id, {_CITY} AS city_name,
           (coalesce(s.score, 0.0) / 5.0) * 0.7
           + (CASE WHEN m.max_pay = 0 THEN NULL ELSE coalesce(s.per_pay, 0.0) / m.max_pay END) * 0.3 AS popularity
    FROM shop_info s
    JOIN (SELECT cate_3_name, max(coalesce(per_pay, 0.0)) AS max_pay FROM shop_info GROUP BY cate_3_name) m
      ON m.cate_3_name = s.cate_3_name
    WHERE s.cate_3_name IS NOT NULL AND s.cate_3_name <> '' AND {_CITY} IN ('北京', '上海', '广州', '深圳')))
WHERE rank <= 5
"""


def popular_shops_every_category(spark: SparkSession, tables: str) -> DataFrame:
    """Top five shops of every third-level category in the four first-tier cities."""
    return rankings.popular_shops_every_category(_shops(spark, tables))


TOP_VIEWED_SHOPS_SQL = f"""
SELECT v.shop_id, {_CITY} AS city_name, s.per_pay, v.view_count
FROM (SELECT shop_id, count(*) AS view_count FROM user_view WHERE shop_id IS NOT NULL GROUP BY shop_id) v
JOIN shop_info s ON s.shop_id = v.shop_id
ORDER BY v.view_count DESC, v.shop_id LIMIT 50
"""


def top_viewed_shops(spark: SparkSession, tables: str) -> DataFrame:
    """The fifty most-viewed known shops with city and spend per head."""
    return rankings.top_viewed_shops(_shops(spark, tables), _views(spark, tables))


TOP_VIEWED_BY_CITY_SQL = f"""
SELECT city_name AS name, 'scatter' AS type,
       list([CAST(view_count AS DOUBLE), per_pay] ORDER BY view_count, per_pay NULLS FIRST) AS data
FROM ({TOP_VIEWED_SHOPS_SQL}) GROUP BY city_name
"""


def top_viewed_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """The fifty most-viewed shops as one scatter series per city."""
    return series.city_scatter(rankings.top_viewed_shops(_shops(spark, tables), _views(spark, tables)))


CITY_SPEND_SQL = f"""
SELECT {_CITY} AS city_name, sum(per_pay) AS pay FROM shop_info GROUP BY 1
"""


def city_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Summed spend per head of each city's shops."""
    return rankings.city_spend(_shops(spark, tables))


DAILY_PAY_VS_VIEW_SQL = """
SELECT strftime(up.day, '%Y-%m-%d') AS everydays, up.pay_count, coalesce(uv.view_count, 0) AS view_count
FROM (SELECT CAST(time_stamp AS DATE) AS day, count(shop_id) AS pay_count FROM user_pay
      WHERE time_stamp IS NOT NULL GROUP BY 1) up
LEFT JOIN (SELECT CAST(time_stamp AS DATE) AS day, count(shop_id) AS view_count FROM user_view
           WHERE time_stamp IS NOT NULL GROUP BY 1) uv ON up.day = uv.day
ORDER BY everydays
"""


def daily_pay_vs_view(spark: SparkSession, tables: str) -> DataFrame:
    """Payments and views of every day with payments."""
    return traffic.daily_pay_vs_view(_pays(spark, tables), _views(spark, tables))


CATEGORY_POPULARITY_BY_PRICE_SQL = """
SELECT cate_2_name,
       0.7 * (avg(score) / 5.0) + 0.3 * (CASE WHEN max(per_pay) = 0 THEN NULL ELSE avg(per_pay) / max(per_pay) END)
         AS popularity,
       avg(per_pay) AS avg_pay
FROM shop_info GROUP BY cate_2_name
ORDER BY popularity DESC NULLS LAST, cate_2_name NULLS LAST LIMIT 10
"""


def category_popularity_by_price(spark: SparkSession, tables: str) -> DataFrame:
    """Top ten second-level categories by mean rating and relative mean spend."""
    return rankings.category_popularity_by_price(_shops(spark, tables))


CATEGORY_POPULARITY_BY_REVENUE_SQL = """
SELECT cate_2_name,
       0.7 * (avg(score) / 5.0)
       + 0.3 * (CASE WHEN max(pay_total) = 0 THEN NULL ELSE avg(pay_total) / max(pay_total) END) AS popularity,
       avg(per_pay) AS avg_pay
FROM (SELECT s.shop_id, s.cate_2_name, s.score, s.per_pay, coalesce(p.n, 0) * s.per_pay AS pay_total
      FROM shop_info s
      LEFT JOIN (SELECT shop_id, count(*) AS n FROM user_pay WHERE shop_id IS NOT NULL GROUP BY shop_id) p
        ON p.shop_id = s.shop_id)
GROUP BY cate_2_name
ORDER BY popularity DESC NULLS LAST, cate_2_name NULLS LAST LIMIT 10
"""


def category_popularity_by_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Top ten second-level categories by mean rating and relative mean shop revenue."""
    return rankings.category_popularity_by_revenue(_shops(spark, tables), _pays(spark, tables))


LIST_SHOPS_SQL = """
SELECT shop_id, city_name, location_id, per_pay, score, comment_cnt, shop_level, cate_1_name, cate_2_name, cate_3_name
FROM shop_info
"""


def list_shops(spark: SparkSession, tables: str) -> DataFrame:
    """The whole shop dimension for display."""
    return shops.list_shops(_shops(spark, tables))


def shop_list_json(spark: SparkSession, tables: str) -> DataFrame:
    """The shop dimension as one JSON object per shop."""
    return shops.shop_list_json(_shops(spark, tables))


def _shop_views_sql(label: str) -> str:
    return f"""
SELECT {label} AS time_stamp, count(*) AS view_count
FROM (SELECT CAST(time_stamp AS DATE) AS d FROM user_view WHERE shop_id = 1003 AND time_stamp IS NOT NULL)
GROUP BY 1 ORDER BY 1
"""


SHOP_VIEWS_DAILY_SQL = _shop_views_sql("strftime(d, '%Y-%m-%d')")
SHOP_VIEWS_WEEKLY_SQL = _shop_views_sql("CAST(year(d) AS VARCHAR) || '-' || CAST(weekofyear(d) AS VARCHAR)")
SHOP_VIEWS_MONTHLY_SQL = _shop_views_sql("strftime(d, '%Y-%m')")
SHOP_VIEWS_ISO_WEEKLY_SQL = _shop_views_sql("CAST(isoyear(d) AS VARCHAR) || '-W' || lpad(CAST(weekofyear(d) AS VARCHAR), 2, '0')")


def shop_views_daily(spark: SparkSession, tables: str, shop_id: int = traffic.DEFAULT_SHOP) -> DataFrame:
    """One shop's views per day, in label order."""
    return traffic.shop_views(_views(spark, tables), shop_id, "day")


def shop_views_weekly(spark: SparkSession, tables: str, shop_id: int = traffic.DEFAULT_SHOP) -> DataFrame:
    """One shop's views per calendar-year week label, in label order."""
    return traffic.shop_views(_views(spark, tables), shop_id, "week")


def shop_views_monthly(spark: SparkSession, tables: str, shop_id: int = traffic.DEFAULT_SHOP) -> DataFrame:
    """One shop's views per month, in label order."""
    return traffic.shop_views(_views(spark, tables), shop_id, "month")


def shop_views_iso_weekly(spark: SparkSession, tables: str, shop_id: int = traffic.DEFAULT_SHOP) -> DataFrame:
    """One shop's views per ISO week, in label order."""
    return traffic.shop_views(_views(spark, tables), shop_id, "iso_week")


VIEW_SERIES_SQL = f"""
SELECT coalesce(list(time_stamp ORDER BY time_stamp), []) AS x, coalesce(list(view_count ORDER BY time_stamp), []) AS y
FROM ({SHOP_VIEWS_MONTHLY_SQL})
"""


def view_series(spark: SparkSession, tables: str, shop_id: int = traffic.DEFAULT_SHOP) -> DataFrame:
    """One shop's monthly views as two aligned arrays for a chart."""
    return series.view_series(_views(spark, tables), shop_id)


VIEW_SUMMARY_SQL = f"""
SELECT arg_min(time_stamp, (view_count, time_stamp)) AS min_label, min(view_count) AS min_views,
       arg_min(time_stamp, (-view_count, time_stamp)) AS max_label, max(view_count) AS max_views,
       avg(view_count) AS avg_views
FROM ({SHOP_VIEWS_MONTHLY_SQL})
"""


def view_summary(spark: SparkSession, tables: str, shop_id: int = traffic.DEFAULT_SHOP) -> DataFrame:
    """Trough, peak and mean of one shop's monthly views."""
    return series.view_summary(_views(spark, tables), shop_id)


def _views_all_shops_sql(label: str) -> str:
    return f"""
SELECT shop_id, {label} AS label, count(*) AS view_count
FROM (SELECT shop_id, CAST(time_stamp AS DATE) AS d FROM user_view
      WHERE shop_id IS NOT NULL AND time_stamp IS NOT NULL)
GROUP BY 1, 2
"""


DAILY_VIEWS_ALL_SHOPS_SQL = _views_all_shops_sql("strftime(d, '%Y-%m-%d')")
WEEKLY_VIEWS_ALL_SHOPS_SQL = _views_all_shops_sql("CAST(year(d) AS VARCHAR) || '-' || CAST(weekofyear(d) AS VARCHAR)")
MONTHLY_VIEWS_ALL_SHOPS_SQL = _views_all_shops_sql("strftime(d, '%Y-%m')")


def daily_views_all_shops(spark: SparkSession, tables: str) -> DataFrame:
    """Views of every shop per day."""
    return activity.views_all_shops(_views(spark, tables), "day")


def weekly_views_all_shops(spark: SparkSession, tables: str) -> DataFrame:
    """Views of every shop per calendar-year week label."""
    return activity.views_all_shops(_views(spark, tables), "week")


def monthly_views_all_shops(spark: SparkSession, tables: str) -> DataFrame:
    """Views of every shop per month."""
    return activity.views_all_shops(_views(spark, tables), "month")


VIEW_SUMMARY_ALL_SHOPS_SQL = f"""
SELECT shop_id,
       arg_min(label, (view_count, label)) AS min_label, min(view_count) AS min_views,
       arg_min(label, (-view_count, label)) AS max_label, max(view_count) AS max_views,
       avg(view_count) AS avg_views, count(*) AS months
FROM ({MONTHLY_VIEWS_ALL_SHOPS_SQL}) GROUP BY shop_id
"""


def view_summary_all_shops(spark: SparkSession, tables: str) -> DataFrame:
    """Trough, peak, mean and month count of every shop's monthly views."""
    return series.view_summary_all_shops(_views(spark, tables))


MONTHLY_PAYMENTS_ALL_SHOPS_SQL = """
SELECT shop_id, strftime(time_stamp, '%Y-%m') AS month, count(*) AS pay_count
FROM user_pay WHERE shop_id IS NOT NULL AND time_stamp IS NOT NULL GROUP BY 1, 2
"""


def monthly_payments_all_shops(spark: SparkSession, tables: str) -> DataFrame:
    """Payments of every shop per month."""
    return activity.monthly_payments_all_shops(_pays(spark, tables))


SHOP_DAILY_PAY_VS_VIEW_SQL = """
SELECT p.shop_id, p.day, p.pay_count, coalesce(v.view_count, 0) AS view_count
FROM (SELECT shop_id, CAST(time_stamp AS DATE) AS day, count(*) AS pay_count FROM user_pay
      WHERE shop_id IS NOT NULL AND time_stamp IS NOT NULL GROUP BY 1, 2) p
LEFT JOIN (SELECT shop_id, CAST(time_stamp AS DATE) AS day, count(*) AS view_count FROM user_view
           WHERE shop_id IS NOT NULL AND time_stamp IS NOT NULL GROUP BY 1, 2) v
  ON v.shop_id = p.shop_id AND v.day = p.day
"""


def shop_daily_pay_vs_view(spark: SparkSession, tables: str) -> DataFrame:
    """Payments and views of each shop on each day it has payments."""
    return traffic.shop_daily_pay_vs_view(_pays(spark, tables), _views(spark, tables))


CITY_DAILY_PAYMENTS_SQL = f"""
SELECT code AS city_code, CAST(p.time_stamp AS DATE) AS day, count(*) AS pay_count
FROM user_pay p
JOIN (SELECT s.shop_id, coalesce(c.city_code, {_S_CITY}) AS code
      FROM shop_info s LEFT JOIN city_codes c ON c.city_name = {_S_CITY}) k ON k.shop_id = p.shop_id
WHERE p.time_stamp IS NOT NULL AND code IS NOT NULL
GROUP BY 1, 2
"""


def city_daily_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Payments of known shops per city code and day."""
    return traffic.city_daily_payments(_shops(spark, tables), _pays(spark, tables), _codes(spark, tables))


ORPHAN_FACT_REPORT_SQL = """
SELECT 'pay' AS source, shop_id, count(*) AS row_count, min(time_stamp) AS first_seen, max(time_stamp) AS last_seen
FROM user_pay p WHERE shop_id IS NOT NULL AND shop_id NOT IN (SELECT shop_id FROM shop_info) GROUP BY shop_id
UNION ALL
SELECT 'view', shop_id, count(*), min(time_stamp), max(time_stamp)
FROM user_view v WHERE shop_id IS NOT NULL AND shop_id NOT IN (SELECT shop_id FROM shop_info) GROUP BY shop_id
"""


def orphan_fact_report(spark: SparkSession, tables: str) -> DataFrame:
    """Shop ids named by payments or views but missing from the dimension."""
    return quality.orphan_fact_report(_pays(spark, tables), _views(spark, tables), _shops(spark, tables))


def _quality_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*) AS row_count,
       count(*) - count(user_id) AS null_user_id, count(*) - count(shop_id) AS null_shop_id,
       count(*) - count(time_stamp) AS null_time_stamp,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, shop_id, time_stamp FROM {table})) AS repeated_rows,
       count(*) FILTER (WHERE shop_id IS NOT NULL AND shop_id NOT IN (SELECT shop_id FROM shop_info)) AS unknown_shop_rows,
       count(*) FILTER (WHERE time_stamp < TIMESTAMP '2015-10-01 00:00:00' OR time_stamp >= TIMESTAMP '2017-01-01 00:00:00')
         AS out_of_span_rows
FROM {table}
"""


FACT_QUALITY_REPORT_SQL = _quality_sql("user_pay") + "UNION ALL" + _quality_sql("user_view")


def fact_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Nulls, repeats, unknown shops and out-of-span times of both fact tables."""
    return quality.fact_quality_report(_pays(spark, tables), _views(spark, tables), _shops(spark, tables))


def approx_distinct_payers_per_shop(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct paying users per shop from a mergeable sketch."""
    return sketches.approx_distinct_payers_per_shop(_pays(spark, tables))


PAYMENT_MESSAGES_SQL = """
SELECT CAST(user_id AS VARCHAR) AS key, CAST(shop_id AS VARCHAR) || ',' || strftime(time_stamp, '%Y-%m-%d %H:%M:%S') AS value
FROM user_pay WHERE shop_id IS NOT NULL AND time_stamp IS NOT NULL
"""


def payment_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The payment table as keyed topic messages."""
    return messages.payment_messages(_pays(spark, tables))


SHOP_CONVERSION_RATE_SQL = """
SELECT coalesce(p.shop_id, v.shop_id) AS shop_id, coalesce(p.month, v.month) AS month,
       coalesce(p.n, 0) AS pay_count, coalesce(v.n, 0) AS view_count,
       CASE WHEN coalesce(v.n, 0) = 0 THEN NULL ELSE CAST(coalesce(p.n, 0) AS DOUBLE) / CAST(v.n AS DOUBLE) END AS conversion
FROM (SELECT shop_id, strftime(time_stamp, '%Y-%m') AS month, count(*) AS n FROM user_pay
      WHERE shop_id IS NOT NULL AND time_stamp IS NOT NULL GROUP BY 1, 2) p
FULL OUTER JOIN (SELECT shop_id, strftime(time_stamp, '%Y-%m') AS month, count(*) AS n FROM user_view
                 WHERE shop_id IS NOT NULL AND time_stamp IS NOT NULL GROUP BY 1, 2) v
  ON p.shop_id = v.shop_id AND p.month = v.month
"""


def shop_conversion_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Payments, views and payments per view for each shop and month."""
    return engagement.shop_conversion_rate(_pays(spark, tables), _views(spark, tables))


HOURLY_PAYMENT_PROFILE_SQL = f"""
SELECT code AS city_code, CAST(hour(p.time_stamp) AS INTEGER) AS hour, count(*) AS pay_count
FROM user_pay p
JOIN (SELECT s.shop_id, coalesce(c.city_code, {_S_CITY}) AS code
      FROM shop_info s LEFT JOIN city_codes c ON c.city_name = {_S_CITY}) k ON k.shop_id = p.shop_id
WHERE p.time_stamp IS NOT NULL AND code IS NOT NULL
GROUP BY 1, 2
"""


def hourly_payment_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Payments of known shops per city code and hour of day."""
    return engagement.hourly_payment_profile(_shops(spark, tables), _pays(spark, tables), _codes(spark, tables))


REPEAT_PAYER_SHARE_SQL = """
SELECT shop_id, count(*) AS payers, count(*) FILTER (WHERE days >= 2) AS repeat_payers,
       CAST(count(*) FILTER (WHERE days >= 2) AS DOUBLE) / count(*) AS repeat_share
FROM (SELECT shop_id, user_id, count(DISTINCT CAST(time_stamp AS DATE)) AS days FROM user_pay
      WHERE shop_id IS NOT NULL AND time_stamp IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2)
GROUP BY shop_id
"""


def repeat_payer_share(spark: SparkSession, tables: str) -> DataFrame:
    """Payers, payers on two or more days, and their share per shop."""
    return engagement.repeat_payer_share(_pays(spark, tables))


CITY_WEEKLY_VIEWS_SQL = f"""
SELECT code AS city_code, CAST(year(d) AS VARCHAR) || '-' || CAST(weekofyear(d) AS VARCHAR) AS label,
       count(*) AS view_count
FROM (SELECT shop_id, CAST(time_stamp AS DATE) AS d FROM user_view WHERE time_stamp IS NOT NULL) v
JOIN (SELECT s.shop_id, coalesce(c.city_code, {_S_CITY}) AS code
      FROM shop_info s LEFT JOIN city_codes c ON c.city_name = {_S_CITY}) k ON k.shop_id = v.shop_id
WHERE code IS NOT NULL
GROUP BY 1, 2
"""


def city_weekly_views(spark: SparkSession, tables: str) -> DataFrame:
    """Views of known shops per city code and week label, for comparing city traffic."""
    return engagement.city_views_by_bucket(_shops(spark, tables), _views(spark, tables), _codes(spark, tables), "week")


CATEGORY_SHARE_BY_CITY_SQL = f"""
WITH c AS (
  SELECT {_S_CITY} AS city_name, s.cate_3_name, count(*) AS pay_count
  FROM user_pay p JOIN shop_info s ON s.shop_id = p.shop_id GROUP BY 1, 2
)
SELECT *, pay_count / sum(pay_count) OVER (PARTITION BY city_name) AS share FROM c
"""


def category_share_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Each third-level category's share of a city's payments."""
    return trends.category_share_by_city(_pays(spark, tables), _shops(spark, tables))


SHOP_VIEW_TREND_SQL = """
WITH v AS (
  SELECT shop_id, date_trunc('month', time_stamp) AS m, count(*) AS n FROM user_view
  WHERE shop_id IS NOT NULL AND time_stamp <> TIMESTAMP '1970-01-01' GROUP BY 1, 2
), k AS (
  SELECT shop_id, m FROM v UNION SELECT shop_id, m + INTERVAL 1 MONTH FROM v
), t AS (
  SELECT k.shop_id, k.m, coalesce(a.n, 0) AS n, coalesce(b.n, 0) AS p
  FROM k LEFT JOIN v a ON a.shop_id = k.shop_id AND a.m = k.m
  LEFT JOIN v b ON b.shop_id = k.shop_id AND b.m = k.m - INTERVAL 1 MONTH
  WHERE k.m <= (SELECT max(m) FROM v)
)
SELECT shop_id, strftime(m, '%Y-%m') AS month, n AS view_count, p AS previous_count, n - p AS change,
       CASE WHEN p > 0 THEN (n - p) / p END AS change_rate, n < p AS falling
FROM t
"""


def shop_view_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Month-over-month change of each shop's views, to flag shops whose traffic falls."""
    return trends.shop_view_trend(_views(spark, tables))


PAYER_RETENTION_BY_MONTH_SQL = """
WITH p AS (
  SELECT DISTINCT user_id, date_trunc('month', time_stamp) AS m FROM user_pay
  WHERE user_id IS NOT NULL AND time_stamp <> TIMESTAMP '1970-01-01'
), f AS (SELECT user_id, min(m) AS f FROM p GROUP BY 1),
n AS (SELECT f, count(*) AS new_payers FROM f GROUP BY 1)
SELECT strftime(f.f, '%Y-%m') AS first_month, CAST(date_diff('month', f.f, p.m) AS INTEGER) AS months_later,
       any_value(n.new_payers) AS new_payers, count(*) AS active_payers, count(*) / any_value(n.new_payers) AS retention
FROM p JOIN f USING (user_id) JOIN n ON n.f = f.f GROUP BY 1, 2
"""


def payer_retention_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each month's new payers who pay again in later months."""
    return trends.payer_retention_by_month(_pays(spark, tables))


PAYMENTS_AFTER_VIEWS_SQL = """
WITH p AS (
  SELECT shop_id, EXISTS (
    SELECT 1 FROM user_view v WHERE v.user_id = p.user_id AND v.shop_id = p.shop_id
      AND v.time_stamp <= p.time_stamp AND v.time_stamp >= p.time_stamp - INTERVAL 7 DAY) AS after_view
  FROM user_pay p
  WHERE user_id IS NOT NULL AND time_stamp IS NOT NULL AND shop_id IN (SELECT shop_id FROM shop_info)
)
SELECT shop_id, count(*) AS pay_count, count(*) FILTER (after_view) AS after_view_count,
       count(*) FILTER (after_view) / count(*) AS after_view_share
FROM p GROUP BY 1
"""


def payments_after_views(spark: SparkSession, tables: str) -> DataFrame:
    """How many of each shop's payments follow a view of its page by the same user."""
    return trends.payments_after_views(_pays(spark, tables), _views(spark, tables), _shops(spark, tables))


RELATED_SHOPS_SQL = """
WITH v AS (
  SELECT DISTINCT user_id, shop_id FROM user_pay
  WHERE user_id IS NOT NULL AND shop_id IN (SELECT shop_id FROM shop_info)
), n AS (SELECT shop_id, count(*) AS payers FROM v GROUP BY 1),
s AS (
  SELECT a.shop_id, b.shop_id AS related_shop_id, count(*) AS shared_payers
  FROM v a JOIN v b ON a.user_id = b.user_id AND a.shop_id <> b.shop_id GROUP BY 1, 2
), t AS (
  SELECT s.*, shared_payers / (x.payers + y.payers - shared_payers) AS similarity
  FROM s JOIN n x ON x.shop_id = s.shop_id JOIN n y ON y.shop_id = s.related_shop_id
)
SELECT shop_id, CAST(row_number() OVER (PARTITION BY shop_id ORDER BY similarity DESC, related_shop_id) AS INTEGER) AS rank,
       related_shop_id, shared_payers, similarity
FROM t QUALIFY rank <= 10
"""


def related_shops(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """For every shop, the ten shops that share its customers most, to recommend on its page."""
    return customers.related_shops(_pays(spark, tables), _shops(spark, tables), k)


def forecast_shop_payments(spark: SparkSession, tables: str, first_day: str = "2016-12-18", days: int = 14) -> DataFrame:
    """Expected payments of every shop on each of the next 14 days, beside what happened."""
    day = dt.date.fromisoformat(first_day)
    return forecasts.forecast_shop_payments(_pays(spark, tables), _shops(spark, tables), day, days)


def payment_gap_quantiles(spark: SparkSession, tables: str, summaries: str | None = None) -> DataFrame:
    """Median and 90 % quantile of the days until customers come back, per shop, per category and overall.

    ``summaries`` is a new folder for the per-shop sketches, by default one under
    the shared folder; quantiles of other groups follow from it with
    :func:`shoplens.operators.returns.gap_quantiles`.
    """
    folder = summaries or session.run_folder(spark, "payment_gap_quantiles")
    known = _shops(spark, tables)
    returns.gap_summaries(returns.payment_gaps(_pays(spark, tables), known)).write.parquet(folder)
    return returns.gap_quantiles(spark.read.parquet(folder), known)


VIEW_SESSIONS_SQL = """
WITH v AS (
  SELECT * FROM user_view
  WHERE user_id IS NOT NULL AND shop_id IS NOT NULL AND time_stamp <> TIMESTAMP '1970-01-01'
), b AS (
  SELECT *, coalesce(time_stamp - lag(time_stamp) OVER w >= INTERVAL 30 MINUTE, true) AS begins
  FROM v WINDOW w AS (PARTITION BY user_id ORDER BY time_stamp)
), n AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY user_id ORDER BY time_stamp ROWS UNBOUNDED PRECEDING) AS visit FROM b
)
SELECT user_id, min(time_stamp) AS session_start, max(time_stamp) AS session_end, count(*) AS view_count,
       count(DISTINCT shop_id) AS shop_count
FROM n GROUP BY user_id, visit
"""


def view_sessions(spark: SparkSession, tables: str, gap_minutes: int = sessions.GAP_MINUTES) -> DataFrame:
    """Each user's page views grouped into visits, with their length, views and shops."""
    return sessions.view_sessions(_views(spark, tables), gap_minutes)


TRADE_REPORT_WITH_SUBTOTALS_SQL = f"""
WITH p AS (
  SELECT strftime(p.time_stamp, '%Y-%m') AS month, p.user_id, {_S_CITY} AS city, s.cate_1_name AS c1, s.cate_2_name AS c2,
         s.cate_3_name AS c3, coalesce(s.per_pay, 0) AS per_pay
  FROM user_pay p JOIN shop_info s ON s.shop_id = p.shop_id WHERE p.time_stamp <> TIMESTAMP '1970-01-01'
)
SELECT month, CASE grouping(city, c1, c2, c3) WHEN 15 THEN 'all' WHEN 7 THEN 'city' WHEN 3 THEN 'cate_1' WHEN 1 THEN 'cate_2'
       ELSE 'cate_3' END AS level, city AS city_name, c1 AS cate_1_name, c2 AS cate_2_name, c3 AS cate_3_name,
       count(*) AS pay_count, count(DISTINCT user_id) AS payers, sum(per_pay) AS revenue
FROM p GROUP BY GROUPING SETS ((month), (month, city), (month, city, c1), (month, city, c1, c2), (month, city, c1, c2, c3))
"""


def trade_report_with_subtotals(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly payments, payers and estimated revenue, from the whole platform down to a city's third-level categories."""
    return subtotals.trade_with_subtotals(_pays(spark, tables), _shops(spark, tables))
