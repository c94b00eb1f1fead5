"""Ingest, warehouse and topic jobs against their reference SQL."""

import pytest

from shoplens.plans import files, streams
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

FILE_CASES = [
    ("ingest_shop_file", False),
    ("ingest_shop_file_narrow", False),
    ("ingest_pay_file", False),
    ("ingest_view_file", False),
    ("load_pay_file_overwrite", False),
    ("load_view_file_overwrite", False),
    ("import_shop_table", False),
    ("clean_staged_shops", False),
    ("city_spend_from_staged", False),
    ("shop_views_from_files", True),
    ("revenue_report_from_files", False),
    ("top_viewed_from_files", True),
    ("refresh_warehouse", False),
    ("incremental_shop_activity", False),
]

STREAM_CASES = [
    ("parse_payment_messages", False),
    ("skipped_message_report", False),
    ("publish_payment_messages", False),
    ("stream_trade_counters", False),
    ("stream_shop_counters", False),
    ("stream_city_counters", False),
    ("upsert_counter_store", False),
    ("land_payment_stream", False),
    ("live_top_shops", True),
    ("live_city_trade_by_hour", False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,ordered", FILE_CASES)
def test_file_job_matches_sql(spark, folder, name, ordered):
    tables = data_dir(folder)
    df = getattr(files, name)(spark, tables)
    assert_same(df, duck(tables), getattr(files, f"{name.upper()}_SQL"), ordered=ordered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,ordered", STREAM_CASES)
def test_stream_job_matches_sql(spark, folder, name, ordered):
    tables = data_dir(folder)
    df = getattr(streams, name)(spark, tables)
    assert_same(df, duck(tables), getattr(streams, f"{name.upper()}_SQL"), ordered=ordered)


@pytest.fixture(scope="module")
def folder_tables(spark, tmp_path_factory):
    """The sf0.01 tables rewritten as Spark folders of several part files."""
    from shoplens.tables import read_table

    out = tmp_path_factory.mktemp("folder_tables")
    for name in ("pay_messages", "shop_info", "city_codes", "opening_totals", "user_pay"):
        read_table(spark, data_dir("sf0.01"), name).repartition(3).write.parquet(str(out / f"{name}.parquet"))
    return str(out)


@pytest.mark.parametrize("name", ["stream_trade_counters", "upsert_counter_store", "land_payment_stream", "live_top_shops"])
def test_stream_jobs_read_tables_stored_as_folders(spark, folder_tables, name):
    df = getattr(streams, name)(spark, folder_tables)
    assert df.count() > 0
    assert_same(df, duck(folder_tables), getattr(streams, f"{name.upper()}_SQL"), ordered=name == "live_top_shops")


@pytest.fixture(scope="module")
def five_deliveries(spark, tmp_path_factory):
    """The sf0.01 topic split into five files, to be read one file per micro-batch."""
    from shoplens.tables import read_table

    out = tmp_path_factory.mktemp("deliveries")
    messages = read_table(spark, data_dir("sf0.01"), "pay_messages")
    messages.repartitionByRange(5, "timestamp", "partition", "offset").write.parquet(str(out / "topic"))
    return str(out / "topic")


def test_counters_over_many_batches_match_sql(spark, five_deliveries, tmp_path):
    from shoplens.streaming.counters import start_trade_counters
    from shoplens.streaming.source import CATCH_UP_TRIGGER, read_topic_folder
    from shoplens.streaming.stores import CounterTable
    from shoplens.tables import read_table

    tables = data_dir("sf0.01")
    store = CounterTable(spark, str(tmp_path / "store"))
    query = start_trade_counters(
        read_topic_folder(spark, five_deliveries, max_files_per_trigger=1), store, str(tmp_path / "cp"),
        shops=read_table(spark, tables, "shop_info"), city_codes=read_table(spark, tables, "city_codes"),
        trigger=CATCH_UP_TRIGGER,
    )
    streams.run_until_caught_up(query)
    assert store.history().select("batch_id").distinct().count() == 5
    assert_same(store.totals().select("scope", "counter_key", "total"), duck(tables), streams.STREAM_TRADE_COUNTERS_SQL)


def test_live_ranking_over_many_batches_matches_sql(spark, five_deliveries, tmp_path):
    from shoplens.streaming.ranking import start_live_top_shops
    from shoplens.streaming.source import CATCH_UP_TRIGGER, read_topic_folder
    from shoplens.streaming.stores import RankingTable

    ranking = RankingTable(spark, str(tmp_path / "ranking"))
    query = start_live_top_shops(
        read_topic_folder(spark, five_deliveries, max_files_per_trigger=1), ranking, str(tmp_path / "cp"),
        trigger=CATCH_UP_TRIGGER,
    )
    streams.run_until_caught_up(query)
    assert_same(ranking.current(), duck(data_dir("sf0.01")), streams.LIVE_TOP_SHOPS_SQL, ordered=False)


def test_stream_jobs_read_a_catalog_database(spark, tmp_path_factory):
    from shoplens.sources.warehouse import Warehouse
    from shoplens.tables import read_table

    wh = Warehouse(spark, str(tmp_path_factory.mktemp("catalog")), database="topic_dw")
    for name in ("pay_messages", "shop_info", "city_codes"):
        wh.replace(name, read_table(spark, data_dir("sf0.01"), name))
    df = streams.stream_trade_counters(spark, "catalog:topic_dw")
    assert_same(df, duck(data_dir("sf0.01")), streams.STREAM_TRADE_COUNTERS_SQL)
