"""Live counters, landing and ranking on the hand-made payments."""

import pytest
from pyspark.sql import functions as F

from shoplens.operators.counters import backfill_trade_counters
from shoplens.streaming.counters import start_trade_counters
from shoplens.streaming.landing import start_payment_landing
from shoplens.streaming.ranking import start_live_top_shops
from shoplens.streaming.source import CATCH_UP_TRIGGER, read_topic_folder
from shoplens.streaming.stores import CounterTable, RankingTable
from shoplens.tables import MESSAGE_SCHEMA
from tests import fixtures as fx


def deliver(spark, folder, pay_rows, offset=0):
    rows = [m[:4] + (m[4] + offset,) + m[5:] for m in fx.messages_of(pay_rows)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def run_counters(spark, topic, store, checkpoint):
    query = start_trade_counters(
        read_topic_folder(spark, topic), store, checkpoint, shops=fx.shops(spark), city_codes=fx.city_codes(spark),
        trigger=CATCH_UP_TRIGGER,
    )
    query.awaitTermination()
    assert query.exception() is None
    return query


def as_dict(df):
    return {(r.scope, r.counter_key): r.total for r in df.collect()}


def test_counters_survive_a_restart_and_emit_only_changes(spark, tmp_path):
    topic, checkpoint = str(tmp_path / "topic"), str(tmp_path / "cp")
    store = CounterTable(spark, str(tmp_path / "store"))
    deliver(spark, topic, fx.PAYS[:5])
    run_counters(spark, topic, store, checkpoint)
    deliver(spark, topic, fx.PAYS[5:], offset=5)
    run_counters(spark, topic, store, checkpoint)
    batches = sorted(r[0] for r in store.history().select("batch_id").distinct().collect())
    second = store.history().where(F.col("batch_id") == batches[-1])
    assert as_dict(second) == {
        ("shop", "Trade<4>"): 2, ("shop", "Trade<6>"): 1, ("shop", "Trade<7>"): 1, ("shop", "Trade<99>"): 1,
        ("city", "Trade<GUANGZHOU>"): 2, ("city", "Trade<BEIJING>"): 4, ("city", "Trade<CHONGQING>"): 1,
    }
    expected = as_dict(backfill_trade_counters(fx.shops(spark), fx.pays(spark), fx.city_codes(spark)))
    assert as_dict(store.totals()) == expected
    run_counters(spark, topic, store, checkpoint)
    assert sorted(r[0] for r in store.history().select("batch_id").distinct().collect()) == batches


def test_a_batch_written_twice_leaves_totals_unchanged(spark, tmp_path):
    store = CounterTable(spark, str(tmp_path / "store"))
    batch = spark.createDataFrame([("shop", "Trade<1>", 3), ("city", "Trade<BEIJING>", 3)], "scope string, counter_key string, total long")
    store.write_batch(batch, 0)
    store.write_batch(batch, 0)
    assert as_dict(store.totals()) == {("shop", "Trade<1>"): 3, ("city", "Trade<BEIJING>"): 3}


def test_opening_totals_are_seeded_once_and_added(spark, tmp_path):
    opening = spark.createDataFrame([("Trade<1>", "100"), ("Trade<X>", "7")], "counter_key string, total string")
    path = str(tmp_path / "store")
    store = CounterTable(spark, path, opening=opening)
    batch = spark.createDataFrame([("shop", "Trade<1>", 3), ("shop", "Trade<2>", 1)], "scope string, counter_key string, total long")
    store.write_batch(batch, 0)
    store.write_batch(batch, 0)
    CounterTable(spark, path, opening=opening)
    got = {r.counter_key: r.total for r in store.totals().collect()}
    assert got == {"Trade<1>": "103", "Trade<2>": "1", "Trade<X>": "7"}


def test_skipped_messages_are_reported(spark, tmp_path):
    topic = str(tmp_path / "topic")
    rows = fx.messages_of(fx.PAYS[:3])
    # A message with an unreadable shop id, made up for the test.
    rows.append(("9", "shop1,2016-01-01 10:00:00", "user_pay", 0, 3, rows[0][5]))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(topic)
    store = CounterTable(spark, str(tmp_path / "store"))
    run_counters(spark, topic, store, str(tmp_path / "cp"))
    assert store.message_counts() == {"messages": 4, "skipped": 1}
    deliver(spark, topic, fx.PAYS[3:], offset=4)
    run_counters(spark, topic, store, str(tmp_path / "cp"))
    assert store.message_counts() == {"messages": 4 + len(fx.PAYS) - 3, "skipped": 1}


def test_landing_is_exactly_once_across_restarts(spark, tmp_path):
    topic, table, checkpoint = str(tmp_path / "topic"), str(tmp_path / "table"), str(tmp_path / "cp")
    for part, offset in ((fx.PAYS[:4], 0), (fx.PAYS[4:], 4)):
        deliver(spark, topic, part, offset)
        q = start_payment_landing(read_topic_folder(spark, topic), table, checkpoint, trigger=CATCH_UP_TRIGGER)
        q.awaitTermination()
    landed = spark.read.parquet(table)
    assert landed.count() == len(fx.PAYS)
    assert landed.select("partition", "offset").distinct().count() == len(fx.PAYS)


@pytest.mark.parametrize("k", [1, 3])
def test_live_ranking_matches_a_full_recount(spark, tmp_path, k):
    topic, checkpoint = str(tmp_path / "topic"), str(tmp_path / "cp")
    ranking = RankingTable(spark, str(tmp_path / "ranking"), k=k)
    for part, offset in ((fx.PAYS[:4], 0), (fx.PAYS[4:], 4)):
        deliver(spark, topic, part, offset)
        q = start_live_top_shops(read_topic_folder(spark, topic), ranking, checkpoint, trigger=CATCH_UP_TRIGGER)
        q.awaitTermination()
    got = [tuple(r) for r in ranking.current().orderBy("rank").collect()]
    assert got == [(1, 1, 3), (2, 4, 2), (3, 2, 1)][:k]


def test_key_value_sink_upserts_absolute_totals(spark, tmp_path):
    from shoplens.streaming.stores import KeyValueCounterSink
    from tests.kv_client import FileClientFactory, read_store

    folder = tmp_path / "kv"
    folder.mkdir()
    opening = spark.createDataFrame([("Trade<1>", "100")], "counter_key string, total string")
    sink = KeyValueCounterSink(FileClientFactory(str(folder)), opening=opening, chunk_size=1)
    sink.seed()
    batch = spark.createDataFrame([("shop", "Trade<1>", 3), ("shop", "Trade<2>", 1)], "scope string, counter_key string, total long")
    sink.write_batch(batch, 0)
    sink.write_batch(batch, 0)
    store = read_store(str(folder))
    assert store == {"Trade<1>": "103", "Trade<2>": "1"}


def test_published_messages_replay_each_key_in_table_order(spark, tmp_path):
    from shoplens.sources.messages import publish_payment_messages
    from shoplens.tables import read_table
    from tests.conftest import data_dir

    pays = read_table(spark, data_dir("sf0.01"), "user_pay").select(
        "*", F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("r")
    )
    target = str(tmp_path / "topic")
    publish_payment_messages(pays, target, order_by=["f", "r"])
    published = spark.read.parquet(target)

    def per_key(df, order):
        seqs = {}
        for row in df.orderBy(*order).collect():
            seqs.setdefault(row["key"], []).append(row["value"])
        return seqs

    expected_rows = pays.where("shop_id IS NOT NULL AND time_stamp IS NOT NULL").select(
        F.col("user_id").cast("string").alias("key"),
        F.concat_ws(",", F.col("shop_id").cast("string"), F.substring(F.col("time_stamp").cast("string"), 1, 19)).alias("value"),
        "r",
    )
    assert per_key(published, ["position.f", "position.r"]) == per_key(expected_rows, ["r"])


def test_messages_without_a_key_spread_and_the_others_keep_their_order(spark):
    from shoplens.sources.messages import in_key_order

    rows = [(None if i % 2 else str(i % 6), i) for i in range(400)]
    # Spark would join partitions as small as these.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sent = in_key_order(spark.createDataFrame(rows, "key string, r int").repartition(3), ["r"])
        placed = sent.select("key", "r", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r["r"] for r in placed) == list(range(400))
    tasks = {key: {r["task"] for r in placed if r["key"] == key} for key in (None, "0", "2", "4")}
    assert len(tasks[None]) > 1 and all(len(tasks[key]) == 1 for key in ("0", "2", "4"))
    for key in ("0", "2", "4"):
        order = [r["r"] for r in placed if r["key"] == key]
        assert order == sorted(order)


def test_compaction_keeps_the_latest_totals(spark, tmp_path):
    store = CounterTable(spark, str(tmp_path / "store"))
    schema = "scope string, counter_key string, total long"
    store.write_batch(spark.createDataFrame([("shop", "Trade<1>", 3), ("shop", "Trade<2>", 1)], schema), 0)
    store.write_batch(spark.createDataFrame([("shop", "Trade<1>", 5)], schema), 1)
    store.write_batch(spark.createDataFrame([("shop", "Trade<2>", 9)], schema), 2)
    snap = store.compact(1)
    assert as_dict(snap) == {("shop", "Trade<1>"): 5, ("shop", "Trade<2>"): 1}
    assert as_dict(store.totals()) == {("shop", "Trade<1>"): 5, ("shop", "Trade<2>"): 9}
    store.write_batch(spark.createDataFrame([("shop", "Trade<3>", 2)], schema), 3)
    assert as_dict(store.compact(3)) == {("shop", "Trade<1>"): 5, ("shop", "Trade<2>"): 9, ("shop", "Trade<3>"): 2}
    assert as_dict(store.totals_as_of(2)) == {("shop", "Trade<1>"): 5, ("shop", "Trade<2>"): 9}
    assert as_dict(store.totals()) == {("shop", "Trade<1>"): 5, ("shop", "Trade<2>"): 9, ("shop", "Trade<3>"): 2}


def test_live_one_second_batches_pick_up_new_deliveries(spark, tmp_path):
    topic, checkpoint = str(tmp_path / "topic"), str(tmp_path / "cp")
    store = CounterTable(spark, str(tmp_path / "store"))
    deliver(spark, topic, fx.PAYS[:5])
    query = start_trade_counters(
        read_topic_folder(spark, topic), store, checkpoint, shops=fx.shops(spark), city_codes=fx.city_codes(spark)
    )
    try:
        query.processAllAvailable()
        assert as_dict(store.totals())[("shop", "Trade<1>")] == 3
        deliver(spark, topic, fx.PAYS[5:], offset=5)
        query.processAllAvailable()
    finally:
        query.stop()
    expected = as_dict(backfill_trade_counters(fx.shops(spark), fx.pays(spark), fx.city_codes(spark)))
    assert as_dict(store.totals()) == expected
    assert query.lastProgress is not None


def test_an_empty_topic_folder_is_watched_until_messages_arrive(spark, tmp_path):
    from shoplens.streaming.source import read_topic_table

    topic = tmp_path / "topic"
    topic.mkdir()
    store = CounterTable(spark, str(tmp_path / "store"))
    query = start_trade_counters(
        read_topic_table(spark, str(topic)), store, str(tmp_path / "cp"), scopes=("shop",)
    )
    try:
        query.processAllAvailable()
        assert store.totals().count() == 0
        deliver(spark, str(topic), fx.PAYS)
        query.processAllAvailable()
    finally:
        query.stop()
    assert as_dict(store.totals())[("shop", "Trade<1>")] == 3


def test_counter_stream_writes_into_a_key_value_store(spark, tmp_path):
    from shoplens.streaming.stores import KeyValueCounterSink
    from tests.kv_client import FileClientFactory, read_store

    topic, kv = str(tmp_path / "topic"), tmp_path / "kv"
    kv.mkdir()
    deliver(spark, topic, fx.PAYS[:5])
    sink = KeyValueCounterSink(FileClientFactory(str(kv)))
    for part, offset in ((None, None), (fx.PAYS[5:], 5)):
        if part:
            deliver(spark, topic, part, offset)
        q = start_trade_counters(read_topic_folder(spark, topic), sink, str(tmp_path / "cp"), shops=fx.shops(spark),
                                 city_codes=fx.city_codes(spark), trigger=CATCH_UP_TRIGGER)
        q.awaitTermination()
    expected = {k: str(v) for (_, k), v in as_dict(backfill_trade_counters(fx.shops(spark), fx.pays(spark),
                                                                          fx.city_codes(spark))).items()}
    assert read_store(str(kv)) == expected


def test_state_partitions_are_fixed_at_start_and_the_session_is_restored(spark, tmp_path):
    import glob
    import json

    topic, checkpoint = str(tmp_path / "topic"), str(tmp_path / "cp")
    deliver(spark, topic, fx.PAYS)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    store = CounterTable(spark, str(tmp_path / "store"))
    q = start_trade_counters(read_topic_folder(spark, topic), store, checkpoint, scopes=("shop",),
                             trigger=CATCH_UP_TRIGGER, state_partitions=3)
    q.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    offsets = open(sorted(glob.glob(checkpoint + "/offsets/*"))[0]).read().splitlines()
    meta = json.loads(offsets[1])
    assert meta["conf"]["spark.sql.shuffle.partitions"] == "3"
    assert as_dict(store.totals())[("shop", "Trade<1>")] == 3
