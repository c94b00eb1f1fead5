"""Operators on the hand-made data set, with results worked out by hand."""

import datetime as dt

import pytest

from shoplens.operators import activity, counters, rankings, series, traffic
from tests import fixtures as fx


def rows(df, rounding=6):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, rounding) if isinstance(v, float) else v for v in r))
    return out


def test_top_shops_by_daily_revenue(spark):
    df = rankings.top_shops_by_daily_revenue(fx.shops(spark), fx.pays(spark))
    assert rows(df) == [(4, 24.0), (1, 15.0), (2, 8.0), (6, 5.0), (7, 0.0)]


def test_popular_milk_tea_uses_the_maximum_of_every_city(spark):
    df = rankings.popular_shops(fx.shops(spark), "奶茶")
    assert rows(df) == [(2, "上海", "奶茶", 0.82), (1, "北京", "奶茶", 0.71)]


def test_popular_fast_food_takes_missing_score_as_zero(spark):
    df = rankings.popular_shops(fx.shops(spark), "中式快餐")
    assert rows(df) == [(5, "深圳", "中式快餐", 0.71), (4, "广州", "中式快餐", 0.3)]


@pytest.mark.parametrize(
    "grain,expected",
    [
        ("day", [("2015-12-31", 1), ("2016-01-01", 2), ("2016-01-11", 1), ("2016-03-07", 1)]),
        ("week", [("2015-53", 1), ("2016-10", 1), ("2016-2", 1), ("2016-53", 2)]),
        ("month", [("2015-12", 1), ("2016-01", 3), ("2016-03", 1)]),
        (3, [("2015-12", 1), ("2016-01", 3), ("2016-03", 1)]),
        ("iso_week", [("2015-W53", 3), ("2016-W02", 1), ("2016-W10", 1)]),
    ],
)
def test_shop_views_by_grain(spark, grain, expected):
    assert rows(traffic.shop_views(fx.views(spark), 1, grain)) == expected


def test_unknown_grain_is_an_error(spark):
    with pytest.raises(ValueError):
        traffic.shop_views(fx.views(spark), 1, 4)


def test_view_series_and_summary(spark):
    assert rows(series.view_series(fx.views(spark), 1)) == [(["2015-12", "2016-01", "2016-03"], [1, 3, 1])]
    assert rows(series.view_summary(fx.views(spark), 1)) == [("2015-12", 1, "2016-01", 3, 1.666667)]


def test_view_series_of_a_shop_without_views(spark):
    assert rows(series.view_series(fx.views(spark), 12345)) == [([], [])]
    assert rows(series.view_summary(fx.views(spark), 12345)) == [(None, None, None, None, None)]


def test_top_viewed_shops_and_city_scatter(spark):
    top = rankings.top_viewed_shops(fx.shops(spark), fx.views(spark))
    assert rows(top) == [(1, "北京", 10.0, 5), (2, "上海", 8.0, 2), (6, "北京", 5.0, 1)]
    scatter = sorted(rows(series.city_scatter(top)))
    assert scatter == [("上海", "scatter", [[2.0, 8.0]]), ("北京", "scatter", [[1.0, 5.0], [5.0, 10.0]])]


def test_city_spend_keeps_null_for_a_city_without_spend(spark):
    got = sorted(rows(rankings.city_spend(fx.shops(spark))))
    assert got == [("上海", 8.0), ("北京", 15.0), ("广州", 12.0), ("杭州", 20.0), ("深圳", 6.0), ("重庆", None)]


def test_daily_pay_vs_view(spark):
    got = rows(traffic.daily_pay_vs_view(fx.pays(spark), fx.views(spark)))
    assert got == [("2015-12-31", 2, 1), ("2016-01-01", 2, 2), ("2016-01-04", 2, 4), ("2016-01-05", 3, 0)]


def test_category_popularity_by_price_skips_missing_values(spark):
    got = rows(rankings.category_popularity_by_price(fx.shops(spark)))
    assert got == [("快餐", 0.785, 9.0), ("休闲茶饮", 0.75, 12.666667), ("超市", 0.58, 5.0), ("火锅", None, None)]


def test_category_popularity_by_revenue_counts_shops_without_payments(spark):
    got = rows(rankings.category_popularity_by_revenue(fx.shops(spark), fx.pays(spark)))
    assert got == [("快餐", 0.71, 9.0), ("休闲茶饮", 0.686667, 12.666667), ("超市", 0.58, 5.0), ("火锅", None, None)]


def test_backfill_counters(spark):
    got = sorted(rows(counters.backfill_trade_counters(fx.shops(spark), fx.pays(spark), fx.city_codes(spark))))
    assert got == sorted(
        [
            ("shop", "Trade<1>", 3), ("shop", "Trade<2>", 1), ("shop", "Trade<4>", 2), ("shop", "Trade<6>", 1),
            ("shop", "Trade<7>", 1), ("shop", "Trade<99>", 1),
            ("city", "Trade<BEIJING>", 4), ("city", "Trade<CHONGQING>", 1), ("city", "Trade<GUANGZHOU>", 2),
            ("city", "Trade<SHANGHAI>", 1),
        ]
    )


def test_shop_activity_and_daily_counts(spark):
    assert sorted(rows(activity.shop_pay_activity(fx.pays(spark)))) == [
        (1, 3, 2), (2, 1, 1), (4, 2, 1), (6, 1, 1), (7, 1, 1), (99, 1, 1)
    ]
    assert rows(activity.daily_pay_counts(fx.pays(spark)).orderBy("day"))[0] == (dt.date(2015, 12, 31), 2)
