"""Hand-worked trend reports and cases that once lost data, on made-up rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shoplens.functions.text import parse_integer
from shoplens.operators import quality, trends
from shoplens.plans import files
from shoplens.streaming.counters import start_trade_counters
from shoplens.streaming.source import CATCH_UP_TRIGGER, read_topic_folder
from shoplens.streaming.stores import SEED_BATCH, CounterTable
from shoplens.tables import MESSAGE_SCHEMA, SHOP_COLUMNS
from tests import fixtures
from tests.conftest import data_dir


def at(text):
    return dt.datetime.fromisoformat(text)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_category_shares_of_a_city_sum_to_one(spark):
    got = rows(trends.category_share_by_city(fixtures.pays(spark), fixtures.shops(spark)))
    assert got == sorted([
        ("北京", "奶茶", 3, 0.75), ("北京", "", 1, 0.25), ("上海", "奶茶", 1, 1.0), ("广州", "中式快餐", 2, 1.0), ("重庆", "川味火锅", 1, 1.0),
    ], key=repr)


def test_view_trend_has_a_row_for_a_month_without_views(spark):
    got = trends.shop_view_trend(fixtures.views(spark).where("shop_id = 1"))
    assert rows(got) == sorted([
        (1, "2015-12", 1, 0, 1, None, False), (1, "2016-01", 3, 1, 2, 2.0, False),
        (1, "2016-02", 0, 3, -3, -1.0, True), (1, "2016-03", 1, 0, 1, None, False),
    ], key=repr)


def test_retention_counts_each_payer_once_a_month(spark):
    pays = fixtures.pays(spark, [
        (1, 1, at("2015-12-31 09:00:00")), (1, 1, at("2016-02-01 09:00:00")), (1, 2, at("2016-02-02 09:00:00")),
        (2, 1, at("2015-12-01 09:00:00")), (3, None, at("2016-02-01 00:00:00")), (4, 1, at("1970-01-01 00:00:00")),
    ])
    assert rows(trends.payer_retention_by_month(pays)) == [
        ("2015-12", 0, 2, 2, 1.0), ("2015-12", 2, 2, 1, 0.5), ("2016-02", 0, 1, 1, 1.0),
    ]


def test_payments_after_views_take_both_ends_of_the_window(spark):
    view = at("2016-01-01 10:00:00")
    pays = fixtures.pays(spark, [(1, 1, view), (1, 1, view + dt.timedelta(days=7)), (1, 1, view + dt.timedelta(days=7, seconds=1)),
                                 (1, 1, view - dt.timedelta(seconds=1)), (2, 1, view), (1, 99, view)])
    got = trends.payments_after_views(pays, fixtures.views(spark, [(1, 1, view), (1, 1, view)]), fixtures.shops(spark))
    assert rows(got) == [(1, 5, 2, 0.4)]


def test_quality_report_is_the_same_in_every_time_zone(spark):
    pays = fixtures.pays(spark, [(1, 1, at("2015-10-01 00:00:00")), (1, 1, at("2016-12-31 23:59:59")), (1, 99, at("2017-01-01 00:00:00")),
                                 (None, None, None), (1, 1, at("2015-10-01 00:00:00"))])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Asia/Shanghai", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", name)
            got = quality.fact_quality_report(pays, pays.where("false"), fixtures.shops(spark)).collect()
            assert [tuple(r) for r in got] == [("user_pay", 5, 1, 1, 1, 1, 1, 1), ("user_view", 0, 0, 0, 0, 0, 0, 0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_line_break_is_no_part_of_an_integer(spark):
    table = spark.createDataFrame([("1003",), ("1003\n",)], "x string")
    assert [r[0] for r in table.select(parse_integer(F.col("x"))).collect()] == [1003, None]


def deliver(spark, folder, name, shops, age_days=0):
    """One delivery of messages as a single file, dated ``age_days`` back."""
    data = [("1", f"{s},2016-01-01 10:00:00", "user_pay", 0, i, at("2016-01-01 10:00:00")) for i, s in enumerate(shops)]
    spark.createDataFrame(data, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")
    then = dt.datetime.now().timestamp() - age_days * 86400
    for entry in os.scandir(f"{folder}/{name}"):
        os.utime(entry.path, (then, then))


def test_late_files_and_shared_keys_are_counted(spark, tmp_path):
    topic, opening = str(tmp_path / "topic"), spark.createDataFrame([("Trade<1>", "10"), ("Trade<8>", "4")], "counter_key string, total string")
    shops = fixtures.shops(spark).where("shop_id = 2").withColumn("city_name", F.lit("1"))
    codes = fixtures.city_codes(spark, [("1", "1")])
    # An interrupted run left half of the opening totals.
    opening.limit(1).write.parquet(str(tmp_path / f"store/batch_id={SEED_BATCH}"))
    store = CounterTable(spark, str(tmp_path / "store"), opening=opening)
    for name, sold, age in (("a", [1, 1, 2], 0), ("b", [1, 2], 10)):
        deliver(spark, topic, name, sold, age)
        query = start_trade_counters(
            read_topic_folder(spark, topic + "/*"), store, str(tmp_path / "checkpoint"), shops, codes, trigger=CATCH_UP_TRIGGER
        )
        query.awaitTermination()
    # Shop 1 sold three times and city "1" (shop 2) twice: 10 + 3 + 2.
    assert rows(store.totals()) == [("Trade<1>", "15"), ("Trade<2>", "2"), ("Trade<8>", "4")]


def test_a_standing_warehouse_keeps_each_table_s_columns(spark, tmp_path):
    tables, warehouse = data_dir("sf0.001"), f"{tmp_path}/dw,standing_dw"
    assert files.ingest_shop_file(spark, tables, warehouse=warehouse).columns == ["file_name", "line_no", *SHOP_COLUMNS]
    assert files.clean_staged_shops(spark, tables, warehouse=warehouse).columns == SHOP_COLUMNS
    assert files.ingest_shop_file(spark, tables, warehouse=warehouse).columns == ["file_name", "line_no", *SHOP_COLUMNS]
    once = files.load_pay_file_overwrite(spark, tables, warehouse=warehouse).count()
    assert files.ingest_pay_file(spark, tables, warehouse=warehouse).count() == once
    assert spark.table("standing_dw.user_pay").count() == once
