"""The standing live jobs: started from the command line, stopped and started again; stores that stay small."""

import os
import signal
import subprocess
import sys
import time

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shoplens.streaming.__main__ import start_job
from shoplens.streaming.city_trade import STORE_KEYS
from shoplens.streaming.stores import CounterTable
from shoplens.tables import MESSAGE_SCHEMA
from tests import fixtures as fx

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def deliver(spark, topic, messages, offset):
    """Append one file of ``(key, value)`` messages, made up for the test."""
    stamp = fx.PAYS[0][2]
    rows = [(key, value, "user_pay", 0, offset + i, stamp) for i, (key, value) in enumerate(messages)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)


def write_tables(spark, folder):
    fx.shops(spark).write.parquet(f"{folder}/shop_info.parquet")
    fx.city_codes(spark).write.parquet(f"{folder}/city_codes.parquet")


def chart(store):
    return {(r["city_code"], str(r["hour"])): r["total"] for r in store.totals().collect()}


FIRST = [
    ("11", "1,2016-01-01 09:00:00"), ("11", "1,2016-01-01 09:00:00"), ("12", "1,2016-01-01 09:59:59"), (None, "2,2016-01-01 10:00:00"),
    ("13", "99,2016-01-01 10:00:00"), ("13", "shop1,2016-01-01 10:00:00"), ("13", "1"), ("13", "1,2016-02-30 10:00:00"), ("13", None),
]
# The first two were sent before; a late one, the same shop and time of another user, and padded fields are payments of their own.
SECOND = [
    ("11", "1,2016-01-01 09:00:00"), (None, "2,2016-01-01 10:00:00"), ("14", "6,2015-12-31 23:00:00"), ("15", "1,2016-01-01 09:00:00"),
    ("15", " 1 , 2016-01-01 09:00:00 ,x"),
]
EXPECTED = {("BEIJING", "2016-01-01 09:00:00"): 4, ("SHANGHAI", "2016-01-01 10:00:00"): 1, ("BEIJING", "2015-12-31 23:00:00"): 1}


def test_the_job_runs_until_stopped_and_resumes(spark, tmp_path):
    topic, tables, work = (str(tmp_path / n) for n in ("topic", "tables", "work"))
    write_tables(spark, tables)
    deliver(spark, topic, FIRST, 0)
    command = [sys.executable, "-m", "shoplens.streaming", "city_trade_by_hour", topic, tables, work, "--state-partitions", "2"]
    store = CounterTable(spark, f"{work}/store", key_columns=STORE_KEYS)

    def run_until(expected, extra=None):
        """Start the job, wait for ``expected``, stop it as an operator would."""
        job = subprocess.Popen(command, cwd=ROOT, env={**os.environ, "PYTHONPATH": ROOT})
        try:
            deadline = time.time() + 300
            while time.time() < deadline and job.poll() is None:
                try:
                    if chart(store) == expected:
                        break
                except AnalysisException:
                    pass
                time.sleep(1)
            assert job.poll() is None, "the job must keep running"
            assert chart(store) == expected
        finally:
            job.send_signal(signal.SIGTERM)
            assert job.wait(60) == 0

    run_until({("BEIJING", "2016-01-01 09:00:00"): 2, ("SHANGHAI", "2016-01-01 10:00:00"): 1})
    deliver(spark, topic, SECOND, len(FIRST))
    run_until(EXPECTED)


def test_batches_and_restarts_do_not_change_the_chart(spark, tmp_path):
    topic, tables, work = (str(tmp_path / n) for n in ("topic", "tables", "work"))
    write_tables(spark, tables)
    for i, message in enumerate(FIRST + SECOND):
        deliver(spark, topic, [message], i)
        if i % 5 == 4 or i == len(FIRST + SECOND) - 1:
            query, store = start_job(spark, "city_trade_by_hour", topic, tables, work, catch_up=True, state_partitions=2)
            query.awaitTermination()
    assert chart(store) == EXPECTED


def test_message_counts_cover_more_batches_than_progress_reports(spark, tmp_path):
    """Counts span restarts and more batches than Spark keeps progress reports of."""
    topic, tables, work = (str(tmp_path / n) for n in ("topic", "tables", "work"))
    write_tables(spark, tables)
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "3")
    try:
        for part in range(2):
            for i in range(4):
                deliver(spark, topic, [("1", "1,2016-01-01 10:00:00"), ("1", "x")], part * 8 + 2 * i)
                query, store = start_job(spark, "trade_counters", topic, tables, work, catch_up=True, state_partitions=2, compact_every=2)
                query.awaitTermination()
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert store.message_counts() == {"messages": 16, "skipped": 8}
    assert {r["counter_key"]: r["total"] for r in store.totals().collect()} == {"Trade<1>": 8, "Trade<BEIJING>": 8}


def test_a_standing_store_stays_small(spark, tmp_path):
    store = CounterTable(spark, str(tmp_path / "store"), key_columns=("counter_key",), compact_every=3)
    for batch in range(20):
        rows = [(f"Trade<{batch % 4}>", batch), ("Trade<9>", 100 + batch)]
        store.write_batch(spark.createDataFrame(rows, "counter_key string, total long"), batch)
        found = {r["counter_key"]: r["total"] for r in store.totals().collect()}
        assert found == {f"Trade<{b % 4}>": b for b in range(max(0, batch - 3), batch + 1)} | {"Trade<9>": 100 + batch}
    assert len([n for n in os.listdir(tmp_path / "store") if n.startswith("batch_id")]) <= 6
    assert len(os.listdir(tmp_path / "store_snapshots")) == 2
    # Another run's folders are left alone.
    again = CounterTable(spark, str(tmp_path / "store"), key_columns=("counter_key",), compact_every=3)
    before = set(os.listdir(tmp_path / "store"))
    again.write_batch(spark.createDataFrame([("Trade<9>", 200)], "counter_key string, total long"), 21)
    assert before < set(os.listdir(tmp_path / "store"))
    assert again.totals().where(F.col("counter_key") == "Trade<9>").first()["total"] == 200


def test_an_unfinished_snapshot_is_not_read(spark, tmp_path):
    store = CounterTable(spark, str(tmp_path / "store"), key_columns=("counter_key",))
    schema = "counter_key string, total long"
    store.write_batch(spark.createDataFrame([("Trade<1>", 3), ("Trade<2>", 4)], schema), 0)
    broken = tmp_path / "store_snapshots" / "upto=0"
    spark.createDataFrame([("Trade<1>", 3)], schema).write.parquet(str(broken))
    (broken / "_SUCCESS").unlink()
    assert store.totals().count() == 2
    assert store.compact(0).count() == 2 and store.totals().count() == 2
