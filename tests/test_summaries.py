"""Summaries that grow with each delivery or micro-batch: shop activity, visits, return times, counters rebuilt from state."""

import datetime as dt

from pyspark.sql import functions as F

from shoplens.operators import returns, sessions
from shoplens.plans import files
from shoplens.sources.warehouse import Warehouse
from shoplens.streaming.__main__ import start_job
from shoplens.streaming.audit import differing_counters, rebuild_store
from shoplens.streaming.stores import CounterTable
from shoplens.streaming.visits import start_view_slots, stored_sessions, visit_store
from shoplens.tables import EVENT_SCHEMA, MESSAGE_SCHEMA, read_table
from tests import fixtures as fx
from tests.conftest import data_dir


def at(text):
    return dt.datetime.fromisoformat(f"2016-01-{text}")


def test_activity_does_not_depend_on_the_order_of_deliveries(spark, tmp_path):
    """Made-up files: a day in two of them counts once, a file delivered again changes nothing."""
    texts = {
        "a": ["1,5,2016-01-01 10:00:00", "1,5,2016-01-01 10:00:00", "bad"],
        "b": ["2,5,2016-01-01 23:59:59", "2,5,2016-01-02 00:00:00", "2,6,1969-12-31 00:00:00"],
        "c": ["x,5,2016-01-03 00:00:00"],
    }

    def delivery(names):
        rows = [(name, i + 1, line) for name in names for i, line in enumerate(texts[name])]
        return spark.createDataFrame(rows, "file_name string, line_no long, line string")

    for name, order in (("one", ["a", "b", "c"]), ("two", ["cb", "b", "ba", "a"])):
        wh = Warehouse(spark, f"{tmp_path}/{name}", f"activity_{name}")
        for names in order:
            found = files.merge_deliveries(wh, delivery(names))
        assert sorted(tuple(r) for r in found.collect()) == [(5, 4, 2), (6, 1, 1)]
        rejected = spark.read.schema(files.REJECTED_SCHEMA).parquet(files.rejected_folder(wh))
        assert {(r["file_name"], r["line_no"], r["line"]) for r in rejected.collect()} == {("a", 3, "bad"), ("c", 1, texts["c"][0])}


VIEWS = [
    (1, 10, at("01 23:50:00")), (1, 11, at("02 00:19:59")), (1, 10, at("02 00:19:59")), (1, 10, at("02 00:49:59")),
    (2, 10, at("01 10:00:00")), (2, 12, at("01 10:50:00")), (2, 12, at("01 10:25:00")),
    (3, 10, dt.datetime(1970, 1, 1)), (None, 10, at("01 10:00:00")), (3, None, at("01 10:00:00")), (3, 10, None),
]
VISITS = [
    (1, at("01 23:50:00"), at("02 00:19:59"), 3, 2), (1, at("02 00:49:59"), at("02 00:49:59"), 1, 1),
    (2, at("01 10:00:00"), at("01 10:50:00"), 3, 2),
]


def test_visits_from_a_table_and_from_a_stream_are_the_same(spark, tmp_path):
    """The last view of user 2 arrives late and joins two visits."""
    assert sorted(tuple(r) for r in sessions.view_sessions(fx.views(spark, VIEWS)).collect()) == VISITS
    store = visit_store(spark, str(tmp_path / "store"))
    for part in (VIEWS[:6], VIEWS[6:]):
        fx.views(spark, part).write.mode("append").parquet(str(tmp_path / "views"))
        stream = spark.readStream.schema(EVENT_SCHEMA).parquet(str(tmp_path / "views"))
        start_view_slots(stream, store, str(tmp_path / "checkpoint"), trigger={"availableNow": True}).awaitTermination()
        if part[0] == VIEWS[0]:
            assert stored_sessions(store).where("user_id = 2").count() == 2
    assert sorted(tuple(r) for r in stored_sessions(store).collect()) == VISITS


def test_visits_are_the_same_for_busy_and_other_users(spark):
    """Made-up views: user 0 has half of them, a quarter have no user or shop, every view comes twice."""
    views = spark.range(8000).selectExpr(
        "if(id % 2 = 0, 0, if(id % 8 = 1, null, id div 16)) as user_id", "if(id % 8 = 3, null, id % 7) as shop_id",
        "timestamp_ntz '2016-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, id * 7 % 1000) as time_stamp",
    )
    views = views.unionByName(views)
    assert sessions.count_views(views) == (16_000, [0])
    found = sessions.view_sessions(views).collect()
    assert sorted(found) == sorted(sessions.sessions_of_slots(sessions.view_slots(views)).collect())
    assert len({r["user_id"] for r in found}) == 500 and sum(r["view_count"] for r in found) == 12_000


def test_gaps_are_between_payments_of_one_user_at_one_shop(spark):
    pays = fx.pays(spark, [
        (1, 1, at("01 00:00:00")), (1, 1, at("01 00:00:00")), (1, 1, at("03 12:00:00")), (1, 2, at("02 00:00:00")), (2, 1, at("09 00:00:00")),
        (1, 99, at("01 00:00:00")), (1, 99, at("02 00:00:00")), (2, 1, dt.datetime(1970, 1, 1)), (None, 1, at("04 00:00:00")),
    ])
    assert [tuple(r) for r in returns.payment_gaps(pays, fx.shops(spark)).collect()] == [(1, 2.5)]


def test_quantiles_of_merged_sketches_have_the_promised_ranks(spark):
    pays, shops = (read_table(spark, data_dir("sf0.01"), t) for t in ("user_pay", "shop_info"))
    gaps = returns.payment_gaps(pays, shops).cache()
    values = {}
    for r in gaps.join(shops, "shop_id").select("shop_id", "cate_2_name", "days").collect():
        for group in (("shop", str(r["shop_id"])), ("category", r["cate_2_name"]), ("all", "")):
            values.setdefault(group, []).append(r["days"])
    found = returns.gap_quantiles(returns.gap_summaries(gaps), shops).collect()
    assert {(r["scope"], r["name"]): r["gap_count"] for r in found} == {g: len(v) for g, v in values.items()}
    for r in found:
        days = values[r["scope"], r["name"]]
        for q, value in ((0.5, r["median_days"]), (0.9, r["p90_days"])):
            assert sum(d < value for d in days) <= (q + 0.02) * len(days)
            assert sum(d <= value for d in days) >= (q - 0.02) * len(days)


def test_a_damaged_store_is_found_and_rebuilt_from_the_stream_s_state(spark, tmp_path):
    topic, tables, work = (str(tmp_path / n) for n in ("topic", "tables", "work"))
    fx.shops(spark).write.parquet(f"{tables}/shop_info.parquet")
    fx.city_codes(spark).write.parquet(f"{tables}/city_codes.parquet")

    def count(messages):
        spark.createDataFrame(messages, MESSAGE_SCHEMA).write.mode("append").parquet(topic)
        query, store = start_job(spark, "trade_counters", topic, tables, work, catch_up=True, state_partitions=2)
        query.awaitTermination()
        return store

    messages = fx.messages_of(fx.PAYS)
    store, checkpoint = count(messages[:5]), f"{work}/checkpoint"
    assert differing_counters(store, checkpoint).collect() == []
    whole = {tuple(r) for r in store.totals().collect()}

    damaged = CounterTable(spark, f"{work}/store")
    damaged.write_batch(spark.createDataFrame([("shop", "Trade<1>", 1), ("shop", "Trade<77>", 5)], "scope string, counter_key string, total long"), 0)
    lost = {tuple(r) for r in differing_counters(damaged, checkpoint).collect()}
    assert ("shop", "Trade<1>", 3, 1) in lost and ("shop", "Trade<77>", None, 5) in lost and ("shop", "Trade<2>", 1, None) in lost

    deleted = CounterTable(spark, str(tmp_path / "new_store"))
    for broken in (damaged, deleted):
        rebuild_store(broken, checkpoint)
        assert differing_counters(broken, checkpoint).collect() == []
        assert {tuple(r) for r in broken.totals().collect()} == whole
    # The stream goes on with the rebuilt store.
    store = count(messages[5:])
    assert differing_counters(store, checkpoint).collect() == []
    assert store.totals().where(F.col("counter_key") == "Trade<4>").first()["total"] == 2
