"""Run a live job until it is stopped.

    python -m shoplens.streaming JOB TOPIC TABLES WORK [--catch-up] [--state-partitions N]

``JOB`` is ``trade_counters`` (payments per shop and per city) or
``city_trade_by_hour``. ``TOPIC`` is a folder of message files, or
``kafka:SERVERS/NAME``. ``TABLES`` holds ``shop_info`` and ``city_codes``. The
totals go to ``WORK/store`` and the stream's progress to ``WORK/checkpoint``, on a
shared file system. The job processes the topic every second until it gets
SIGTERM or SIGINT; the same command goes on where it stopped. With
``--catch-up`` it ends once it has processed what is there.
"""

from __future__ import annotations

import argparse
import signal

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplens.session import build_session
from shoplens.streaming.city_trade import STORE_KEYS, start_city_trade
from shoplens.streaming.counters import start_trade_counters
from shoplens.streaming.source import CATCH_UP_TRIGGER, LIVE_TRIGGER, read_kafka_topic, read_topic_table
from shoplens.streaming.stores import CounterTable
from shoplens.tables import read_table

JOBS = ("trade_counters", "city_trade_by_hour")
KAFKA_PREFIX = "kafka:"
# Batches between two snapshots of the store: ten minutes of one-second batches.
COMPACT_EVERY = 600


def start_job(
    spark: SparkSession, job: str, topic: str, tables: str, work: str,
    catch_up: bool = False, state_partitions: int | None = None, compact_every: int = COMPACT_EVERY,
) -> tuple[StreamingQuery, CounterTable]:
    """Start ``job``; return its query and the store it writes to."""
    if topic.startswith(KAFKA_PREFIX):
        servers, _, name = topic[len(KAFKA_PREFIX) :].partition("/")
        messages = read_kafka_topic(spark, servers, name)
    else:
        messages = read_topic_table(spark, topic)
    keys = {"key_columns": STORE_KEYS} if job == "city_trade_by_hour" else {}
    store = CounterTable(spark, f"{work.rstrip('/')}/store", compact_every=compact_every, **keys)
    start = start_city_trade if job == "city_trade_by_hour" else start_trade_counters
    query = start(
        messages, store, f"{work.rstrip('/')}/checkpoint",
        shops=read_table(spark, tables, "shop_info"), city_codes=read_table(spark, tables, "city_codes"),
        trigger=CATCH_UP_TRIGGER if catch_up else LIVE_TRIGGER, state_partitions=state_partitions,
    )
    return query, store


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shoplens.streaming", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("topic", help="folder of message files, or kafka:SERVERS/NAME")
    parser.add_argument("tables", help="folder holding shop_info.parquet and city_codes.parquet, or catalog:DB")
    parser.add_argument("work", help="shared folder for the store and the checkpoint")
    parser.add_argument("--catch-up", action="store_true", help="stop when everything there is has been processed")
    parser.add_argument("--state-partitions", type=int, help="parts of the stream's state, fixed at its first start")
    args = parser.parse_args(argv)
    stopped = []
    for name in (signal.SIGTERM, signal.SIGINT):
        signal.signal(name, lambda *_: stopped.append(True))
    spark = build_session(f"shoplens-{args.job}")
    query, _ = start_job(spark, args.job, args.topic, args.tables, args.work, args.catch_up, args.state_partitions)
    while query.isActive and not stopped:
        query.awaitTermination(1)
    query.stop()
    if query.exception() is not None:
        raise query.exception()


if __name__ == "__main__":
    main()
