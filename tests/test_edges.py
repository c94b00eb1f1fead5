"""Edge cases: dirty lines, ties, zero maxima, homophone cities, repeated loads."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shoplens.functions.timefmt import bucket_label
from shoplens.operators import counters, rankings, shops
from shoplens.sources import lines
from shoplens.sources.messages import message_report, parse_payment_messages
from shoplens.sources.warehouse import Warehouse
from shoplens.tables import LINE_SCHEMA, MESSAGE_SCHEMA
from tests import fixtures as fx


def line_rows(spark, texts):
    return spark.createDataFrame([("f.txt", i + 1, t) for i, t in enumerate(texts)], LINE_SCHEMA)


def test_shop_lines_trim_ignore_extra_fields_and_reject_bad_lines(spark):
    # Made-up shop lines, deliberately malformed for the test.
    texts = [
        " 1 ,北京\u3000,101,10,4,3,1,美食,休闲茶饮,奶茶,extra",  # padded id, ideographic space, extra field
        "2,上海,102,,,,2,美食,休闲茶饮,\r",  # empty measures and an empty last category, trailing CR
        "3,杭州,103,20,3,1",  # short line
        "n/a,杭州,103,20,3,1,0,美食,休闲茶饮,奶茶",  # non-numeric id
        "4,广州,104,1e3,4,2,1,美食,快餐,中式快餐",  # exponent is not a plain decimal number
        "",
    ]
    parsed = lines.parse_shop_lines(line_rows(spark, texts))
    ok = lines.accepted(parsed).orderBy("line_no").collect()
    assert [(r.shop_id, r.city_name, r.per_pay, r.score, r.comment_cnt, r.cate_3_name) for r in ok] == [
        (1, "北京", 10.0, 4.0, 3, "奶茶"),
        (2, "上海", None, None, None, ""),
    ]
    bad = {r.line_no: r.reason for r in lines.rejected(parsed).collect()}
    assert sorted(bad) == [3, 4, 5, 6]
    zero = lines.accepted(lines.parse_shop_lines(line_rows(spark, texts[:2]), missing="zero")).orderBy("line_no")
    assert [(r.per_pay, r.score, r.comment_cnt) for r in zero.collect()][1] == (0.0, 0.0, 0)


def test_event_lines_strict_time_and_bom(spark):
    # Made-up payment lines, deliberately malformed for the test.
    texts = [
        "\ufeff1,1003,2016-01-01 10:00:00",
        " 2 , 1004 ,2016-01-02 11:00:00 ,extra",
        "3,1005,2016-02-30 10:00:00",
        "4,1006,2016/03/01 12:00",
        "5,1007号,2016-01-03 10:00:00",
        "6,1008",
        "7,1009,null",
        "x,1010,2016-01-04 10:00:00",
    ]
    pays = lines.accepted(lines.parse_event_lines(line_rows(spark, texts))).orderBy("line_no").collect()
    assert [(r.user_id, r.shop_id, r.time_stamp) for r in pays] == [
        (1, 1003, dt.datetime(2016, 1, 1, 10)),
        (2, 1004, dt.datetime(2016, 1, 2, 11)),
    ]
    views = lines.accepted(lines.parse_event_lines(line_rows(spark, texts), parse_user=False)).collect()
    assert sorted(r.shop_id for r in views) == [1003, 1004, 1010]


def test_staged_quotes_are_removed_everywhere(spark):
    staged = fx.shops(spark, [(1, "'北京'", 1, 1.0, 1.0, 1, 1, "'a'b'", "' x '", None)])
    r = shops.clean_staged_shops(staged).first()
    assert (r.city_name, r.cate_1_name, r.cate_2_name, r.cate_3_name) == ("北京", "ab", " x ", None)


def test_zero_maximum_gives_null_popularity_ranked_last_and_ties_go_to_lower_id(spark):
    rows = [
        (10, "北京", 1, 0.0, 5.0, 0, 0, "美食", "c", "free"),
        (11, "上海", 1, 0.0, 1.0, 0, 0, "美食", "c", "free"),
        (20, "北京", 1, 5.0, 4.0, 0, 0, "美食", "d", "tie"),
        (21, "北京", 1, 5.0, 4.0, 0, 0, "美食", "d", "tie"),
    ]
    df = rankings.popular_shops(fx.shops(spark, rows), "free")
    assert [(r.shop_id, r.popularity) for r in df.collect()] == [(10, None), (11, None)]
    tie = rankings.popular_shops(fx.shops(spark, rows), "tie", k=1)
    assert [r.shop_id for r in tie.collect()] == [20]


def test_unknown_shop_with_most_views_never_takes_a_place(spark):
    views = fx.views(spark, [(1, 99, dt.datetime(2016, 1, 1))] * 5 + [(1, 2, dt.datetime(2016, 1, 1))])
    top = rankings.top_viewed_shops(fx.shops(spark), views, k=1).collect()
    assert [(r.shop_id, r.view_count) for r in top] == [(2, 1)]


def test_week_label_merges_iso_years_iso_week_does_not(spark):
    df = spark.createDataFrame([(dt.date(2018, 1, 1),), (dt.date(2018, 12, 31),)], "d date")
    assert {r[0] for r in df.select(bucket_label(F.col("d"), "week")).collect()} == {"2018-1"}
    assert {r[0] for r in df.select(bucket_label(F.col("d"), "iso_week")).collect()} == {"2018-W01", "2019-W01"}


def test_homophone_cities_share_one_counter(spark):
    shop_rows = [
        (1, "苏州", 1, 1.0, 1.0, 1, 1, "a", "b", "c"),
        (2, " 宿州\t", 1, 1.0, 1.0, 1, 1, "a", "b", "c"),
        (3, "某地", 1, 1.0, 1.0, 1, 1, "a", "b", "c"),
        (4, None, 1, 1.0, 1.0, 1, 1, "a", "b", "c"),
    ]
    codes = fx.city_codes(spark, [("苏州", "SUZHOU"), ("宿州", "SUZHOU")])
    pay_rows = [(1, s, dt.datetime(2016, 1, 1)) for s in (1, 2, 2, 3, 4)]
    got = counters.backfill_trade_counters(fx.shops(spark, shop_rows), fx.pays(spark, pay_rows), codes)
    city = {r.counter_key: r.total for r in got.where("scope = 'city'").collect()}
    assert city == {"Trade<SUZHOU>": 3, "Trade<某地>": 1}


def test_unreadable_message_shop_ids_are_skipped_and_reported(spark):
    msgs = [
        ("1", "1003,2016-01-01 10:00:00", "user_pay", 0, 0, dt.datetime(2016, 1, 1)),
        ("2", " 1004 ,2016-01-01 10:00:00,retry", "user_pay", 0, 1, dt.datetime(2016, 1, 1)),
        ("3", "shop1005,2016-01-01 10:00:00", "user_pay", 0, 2, dt.datetime(2016, 1, 1)),
        ("4", "1006.0,2016-01-01 10:00:00", "user_pay", 0, 3, dt.datetime(2016, 1, 1)),
        (None, "1007", "user_pay", 0, 4, dt.datetime(2016, 1, 1)),
        ("6", "", "user_pay", 0, 5, dt.datetime(2016, 1, 1)),
        ("7", None, "user_pay", 0, 6, dt.datetime(2016, 1, 1)),
        ("x", "1008,", "user_pay", 0, 7, dt.datetime(2016, 1, 1)),
    ]
    df = spark.createDataFrame(msgs, MESSAGE_SCHEMA)
    parsed = parse_payment_messages(df).orderBy("offset").collect()
    assert [(r.user_id, r.shop_id, r.event_time) for r in parsed] == [
        (1, 1003, dt.datetime(2016, 1, 1, 10)),
        (2, 1004, dt.datetime(2016, 1, 1, 10)),
        (None, 1007, None),
        (None, 1008, None),
    ]
    assert tuple(message_report(df).first()) == (8, 4, 4)


def test_loading_the_same_file_twice_keeps_one_copy(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), database="edge_dw")
    delivered = line_rows(spark, ["1,1003,2016-01-01 10:00:00", "1,1003,2016-01-01 10:00:00", "bad"])
    for _ in range(2):
        parsed = lines.parse_event_lines(delivered)
        table = wh.load_parsed(parsed, "user_pay", ["user_id", "shop_id", "time_stamp"], quarantine="user_pay_bad")
        assert table.count() == 2
        assert wh.read("user_pay_bad").count() == 1
        assert [tuple(r) for r in wh.rejection_summary("user_pay_bad").collect()] == [("fewer than 3 fields", 1)]
    assert wh.read("user_pay").columns == ["user_id", "shop_id", "time_stamp"]


def test_line_files_get_exact_line_numbers(spark, tmp_path):
    folder = tmp_path / "delivered"
    folder.mkdir()
    (folder / "a.txt").write_text("\n".join(f"{i},1003,2016-01-01 10:00:00" for i in range(1, 5001)) + "\n")
    (folder / "b.txt").write_text("x\ny\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = lines.read_line_files(spark, str(folder)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    a = sorted((r.line_no, r.line) for r in got if r.file_name == "a.txt")
    assert a == [(i, f"{i},1003,2016-01-01 10:00:00") for i in range(1, 5001)]
    assert sorted((r.line_no, r.line) for r in got if r.file_name == "b.txt") == [(1, "x"), (2, "y")]


def test_shop_json_round_trips(spark):
    out = {r.shop_id: json.loads(r.json) for r in shops.shop_list_json(fx.shops(spark)).collect()}
    assert out[4] == {
        "shop_id": 4, "city_name": "广州", "location_id": 104, "per_pay": 12.0, "shop_level": 0,
        "cate_1_name": "美食", "cate_2_name": "快餐", "cate_3_name": "中式快餐",
    }
    assert out[6]["cate_3_name"] == ""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payer_estimates_are_within_five_percent(spark, folder):
    from shoplens.operators.sketches import approx_distinct_payers_per_shop
    from tests.conftest import data_dir
    from shoplens.tables import read_table

    pays = read_table(spark, data_dir(folder), "user_pay")
    exact = pays.where("shop_id IS NOT NULL").groupBy("shop_id").agg(F.count_distinct("user_id").alias("exact"))
    est = approx_distinct_payers_per_shop(pays)
    joined = exact.join(est, "shop_id", "full").collect()
    assert joined and all(r.exact is not None and r.payers_estimate is not None for r in joined)
    for r in joined:
        assert abs(r.payers_estimate - r.exact) <= 0.05 * r.exact


def test_shop_without_known_payers_gets_zero(spark):
    from shoplens.operators.sketches import approx_distinct_payers_per_shop

    pays = fx.pays(spark, [(None, 5, None), (None, 5, None), (1, 6, None), (1, 6, None), (2, 6, None)])
    got = {r.shop_id: r.payers_estimate for r in approx_distinct_payers_per_shop(pays).collect()}
    assert got == {5: 0.0, 6: 2.0}


def test_labels_do_not_depend_on_the_session_time_zone(spark):
    from shoplens.sources.messages import payment_messages

    pays = fx.pays(spark, [(1, 7, dt.datetime(2016, 3, 13, 2, 30))])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert [tuple(r) for r in payment_messages(pays).collect()] == [("1", "7,2016-03-13 02:30:00")]
        label = bucket_label(F.to_date(F.lit(dt.datetime(2016, 3, 13, 2, 30)).cast("timestamp_ntz")), "month")
        assert spark.range(1).select(label).first()[0] == "2016-03"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shop_json_matches_the_table_on_generated_data(spark, folder):
    from tests.conftest import data_dir
    from shoplens.plans import reports
    from shoplens.tables import SHOP_COLUMNS, read_table

    table = {r.shop_id: {c: r[c] for c in SHOP_COLUMNS if r[c] is not None}
             for r in read_table(spark, data_dir(folder), "shop_info").collect()}
    served = {r.shop_id: json.loads(r.json) for r in reports.shop_list_json(spark, data_dir(folder)).collect()}
    assert served == table


def test_warehouse_tables_are_created_empty_with_fixed_schemas(spark, tmp_path):
    from shoplens.tables import EVENT_SCHEMA, SHOP_SCHEMA

    wh = Warehouse(spark, str(tmp_path / "wh"), database="created_dw")
    wh.create_shop_tables()
    wh.create_shop_tables()
    assert wh.read("shop_info").schema == SHOP_SCHEMA and wh.read("shop_info").count() == 0
    assert wh.read("user_pay").schema == EVENT_SCHEMA and wh.read("user_view").count() == 0


def test_sizing_grows_with_cores_and_data():
    from shoplens.session import sizing_conf

    small = sizing_conf(8)
    assert small["spark.sql.shuffle.partitions"] == "24"
    big = sizing_conf(4000, largest_shuffle_bytes=100 * 1024**4)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.files.maxPartitionBytes"] == "256m"


def test_delivered_text_files_load_into_the_warehouse(spark, tmp_path):
    from shoplens.plans.files import load_event_file

    folder = tmp_path / "delivered"
    folder.mkdir()
    # Made-up delivery files with a byte-order mark, CRLF endings and bad lines.
    (folder / "user_pay_201601.txt").write_bytes(
        "\ufeff1,1003,2016-01-01 10:00:00\r\n2,1004,2016-01-02 11:00:00\r\nbad line\r\n3,1005,2016-02-30 10:00:00\r\n".encode()
    )
    (folder / "user_pay_201602.txt").write_text("4,1003,2016-02-01 09:00:00\n4,1003,2016-02-01 09:00:00\n\n")
    delivered = lines.read_line_files(spark, str(folder))
    wh = Warehouse(spark, str(tmp_path / "wh"), database="files_dw")
    table = load_event_file(wh, "user_pay", delivered)
    assert sorted((r.user_id, r.shop_id) for r in table.collect()) == [(1, 1003), (2, 1004), (4, 1003), (4, 1003)]
    bad = sorted((r.file_name, r.line_no) for r in wh.read("user_pay_rejected").collect())
    assert bad == [("user_pay_201601.txt", 3), ("user_pay_201601.txt", 4), ("user_pay_201602.txt", 3)]


def test_a_failed_replacement_leaves_the_old_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), database="atomic_dw")
    wh.replace("t", spark.createDataFrame([(1,), (2,)], "v bigint"))
    failing = spark.range(10).select(
        F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error(F.lit("load failed"))).cast("bigint").alias("v")
    )
    with pytest.raises(Exception):
        wh.replace("t", failing)
    assert sorted(r.v for r in wh.read("t").collect()) == [1, 2]
    wh.replace("t", spark.createDataFrame([(3,)], "v bigint"))
    assert [r.v for r in wh.read("t").collect()] == [3]


def test_work_folders_live_under_the_session_checkpoint_folder(spark):
    from shoplens.session import run_folder, shared_folder

    root = shared_folder(spark)
    assert root.rstrip("/").endswith(spark.conf.get("spark.checkpoint.dir").rstrip("/").split("/")[-1])
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second and first.startswith(root + "/shoplens/job-")
