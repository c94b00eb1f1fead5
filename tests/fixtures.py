"""A small hand-made shop, payment and view data set (made up for the tests).

Shop 3 sets the milk-tea maximum from outside the four cities; shops 3 and 5
have no payments; shop 4 has no score, shop 6 no third category and shop 7
no spend per head. Payments hold a repeated row, both ends of a day, an
unknown shop (99) and a day without views. Views hold a week across New
Year, weeks 2 and 10, an unknown shop and two days without payments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.tables import CITY_CODE_SCHEMA, EVENT_SCHEMA, SHOP_SCHEMA

SHOPS = [
    (1, "北京", 101, 10.0, 4.0, 3, 1, "美食", "休闲茶饮", "奶茶"),
    (2, "上海", 102, 8.0, 5.0, 7, 2, "美食", "休闲茶饮", "奶茶"),
    (3, "杭州", 103, 20.0, 3.0, 1, 0, "美食", "休闲茶饮", "奶茶"),
    (4, "广州", 104, 12.0, None, None, 0, "美食", "快餐", "中式快餐"),
    (5, "深圳", 105, 6.0, 4.0, 2, 1, "美食", "快餐", "中式快餐"),
    (6, "北京", 106, 5.0, 2.0, 0, 0, "超市便利店", "超市", ""),
    (7, "重庆", 107, None, 3.0, 1, 0, "美食", "火锅", "川味火锅"),
]


def _t(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


PAYS = [
    (11, 1, _t("2015-12-31 09:00:00")),
    (11, 1, _t("2015-12-31 09:00:00")),
    (12, 1, _t("2016-01-01 10:00:00")),
    (13, 2, _t("2016-01-01 23:59:59")),
    (14, 4, _t("2016-01-04 00:00:00")),
    (15, 4, _t("2016-01-04 12:00:00")),
    (16, 6, _t("2016-01-05 08:00:00")),
    (17, 7, _t("2016-01-05 19:00:00")),
    (18, 99, _t("2016-01-05 20:00:00")),
]

VIEWS = [
    (11, 1, _t("2015-12-31 08:00:00")),
    (12, 1, _t("2016-01-01 09:00:00")),
    (12, 1, _t("2016-01-01 09:30:00")),
    (13, 1, _t("2016-01-11 10:00:00")),
    (14, 1, _t("2016-03-07 11:00:00")),
    (15, 2, _t("2016-01-04 12:00:00")),
    (16, 2, _t("2016-01-04 13:00:00")),
    (17, 6, _t("2016-01-04 14:00:00")),
    (18, 99, _t("2016-01-04 15:00:00")),
]

CITY_CODES = [
    ("北京", "BEIJING"),
    ("上海", "SHANGHAI"),
    ("广州", "GUANGZHOU"),
    ("深圳", "SHENZHEN"),
    ("杭州", "HANGZHOU"),
    ("南京", "NANJING"),
    ("重庆", "CHONGQING"),
]


def shops(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else SHOPS, SHOP_SCHEMA)


def pays(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else PAYS, EVENT_SCHEMA)


def views(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else VIEWS, EVENT_SCHEMA)


def city_codes(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else CITY_CODES, CITY_CODE_SCHEMA)


def messages_of(pay_rows) -> list[tuple]:
    """Topic messages for payments, one partition, offsets in table order."""
    out = []
    for i, (user, shop, ts) in enumerate(pay_rows):
        out.append((str(user), f"{shop},{ts:%Y-%m-%d %H:%M:%S}", "user_pay", 0, i, ts))
    return out
