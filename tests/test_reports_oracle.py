"""Every batch report against its reference SQL, on generated and on odd tables."""

import pytest

from shoplens.plans import reports
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    ("pay_counts_by_day_shop", False),
    ("shop_pay_activity", False),
    ("category_max_per_pay", False),
    ("shop_view_counts", False),
    ("daily_pay_counts", False),
    ("daily_view_counts", False),
    ("shop_city_codes", False),
    ("shop_revenue_estimate", False),
    ("shops_without_payments", False),
    ("top_shops_by_daily_revenue", True),
    ("top_revenue_shops_per_city", False),
    ("popular_milk_tea_shops", True),
    ("popular_fast_food_shops", True),
    ("popular_shops_every_category", False),
    ("top_viewed_shops", True),
    ("top_viewed_by_city", False),
    ("city_spend", False),
    ("daily_pay_vs_view", True),
    ("category_popularity_by_price", True),
    ("category_popularity_by_revenue", True),
    ("list_shops", False),
    ("shop_views_daily", True),
    ("shop_views_weekly", True),
    ("shop_views_monthly", True),
    ("shop_views_iso_weekly", True),
    ("view_series", False),
    ("view_summary", False),
    ("daily_views_all_shops", False),
    ("weekly_views_all_shops", False),
    ("monthly_views_all_shops", False),
    ("view_summary_all_shops", False),
    ("monthly_payments_all_shops", False),
    ("shop_daily_pay_vs_view", False),
    ("city_daily_payments", False),
    ("orphan_fact_report", False),
    ("fact_quality_report", False),
    ("payment_messages", False),
    ("shop_conversion_rate", False),
    ("hourly_payment_profile", False),
    ("repeat_payer_share", False),
    ("city_weekly_views", False),
    ("category_share_by_city", False),
    ("shop_view_trend", False),
    ("payer_retention_by_month", False),
    ("payments_after_views", False),
    ("related_shops", False),
    ("view_sessions", False),
    ("trade_report_with_subtotals", False),
]

SQL_NAMES = {"backfill_trade_counters": "TRADE_COUNTERS_FROM_PAYMENTS_SQL"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,ordered", CASES)
def test_report_matches_sql(spark, folder, name, ordered):
    tables = data_dir(folder)
    sql = getattr(reports, f"{name.upper()}_SQL")
    df = getattr(reports, name)(spark, tables)
    assert_same(df, duck(tables), sql, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_counters_match_sql(spark, folder):
    tables = data_dir(folder)
    assert_same(reports.backfill_trade_counters(spark, tables), duck(tables), reports.TRADE_COUNTERS_FROM_PAYMENTS_SQL)


@pytest.fixture(scope="module")
def catalog_tables(spark, tmp_path_factory):
    """The sf0.01 tables copied into a catalog database."""
    from shoplens.sources.warehouse import Warehouse
    from shoplens.tables import read_table

    wh = Warehouse(spark, str(tmp_path_factory.mktemp("catalog")), database="report_dw")
    for name in ("shop_info", "user_pay", "user_view", "city_codes"):
        wh.replace(name, read_table(spark, data_dir("sf0.01"), name))
    return "catalog:report_dw"


@pytest.mark.parametrize("name,ordered", [("top_shops_by_daily_revenue", True), ("city_daily_payments", False),
                                          ("daily_pay_vs_view", True), ("backfill_trade_counters", False)])
def test_reports_read_catalog_tables(spark, catalog_tables, name, ordered):
    sql = SQL_NAMES.get(name) or f"{name.upper()}_SQL"
    df = getattr(reports, name)(spark, catalog_tables)
    assert_same(df, duck(data_dir("sf0.01")), getattr(reports, sql), ordered=ordered)
