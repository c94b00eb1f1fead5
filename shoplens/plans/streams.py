"""Jobs over the payment topic.

The topic is read as a stream from the ``pay_messages`` table's file; on a
cluster the same jobs take :func:`shoplens.streaming.source.read_kafka_topic`.
Each job runs its stream until everything available is processed, then
returns the resulting store or table as a DataFrame.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.codes import CITY_SCOPE, SHOP_SCOPE
from shoplens.session import run_folder
from shoplens.sources import messages as topic
from shoplens.streaming.city_trade import STORE_KEYS, start_city_trade
from shoplens.streaming.counters import start_trade_counters
from shoplens.streaming.landing import start_payment_landing
from shoplens.streaming.ranking import start_live_top_shops
from shoplens.streaming.source import CATCH_UP_TRIGGER, read_topic_table
from shoplens.streaming.stores import CounterTable, RankingTable
from shoplens.tables import CATALOG_PREFIX, MESSAGE_SCHEMA, read_table, table_path

_WS = "(' ' || chr(9) || chr(12288))"
log = logging.getLogger("shoplens.streams")


def _message_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The ``pay_messages`` table of a table folder or catalog database, read as a stream."""
    if tables.startswith(CATALOG_PREFIX):
        return spark.readStream.table(f"{tables[len(CATALOG_PREFIX):]}.pay_messages").select(*MESSAGE_SCHEMA.names)
    return read_topic_table(spark, table_path(tables, "pay_messages"))


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for a catch-up run to finish; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# Readable messages: shop id before the first comma, trimmed of spaces and tabs, an integer.
PARSED_MESSAGES_SQL = r"""
WITH m AS (
  SELECT partition, "offset", key, value,
         trim(split_part(value, ',', 1), ' ' || chr(9)) AS sid,
         trim(CASE WHEN len(string_split(value, ',')) >= 2 THEN string_split(value, ',')[2] END,
              ' ' || chr(9) || chr(13) || chr(10) || chr(12288)) AS ts
  FROM pay_messages
)
SELECT partition, "offset",
       CASE WHEN regexp_full_match(trim(key, ' ' || chr(9)), '[+-]?[0-9]+') THEN TRY_CAST(trim(key, ' ' || chr(9)) AS BIGINT) END AS user_id,
       CAST(sid AS BIGINT) AS shop_id,
       CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS event_time
FROM m
WHERE regexp_full_match(sid, '[+-]?[0-9]+') AND TRY_CAST(sid AS BIGINT) IS NOT NULL
"""
PARSE_PAYMENT_MESSAGES_SQL = PARSED_MESSAGES_SQL
LAND_PAYMENT_STREAM_SQL = (
    "SELECT partition, \"offset\", user_id, shop_id, event_time AS time_stamp FROM (" + PARSED_MESSAGES_SQL + ")"
)

SKIPPED_MESSAGE_REPORT_SQL = (
    "SELECT count(*) AS messages, (SELECT count(*) FROM (" + PARSED_MESSAGES_SQL + ")) AS parsed, "
    "count(*) - (SELECT count(*) FROM (" + PARSED_MESSAGES_SQL + ")) AS skipped FROM pay_messages"
)

STREAM_SHOP_COUNTERS_SQL = (
    "SELECT 'Trade<' || CAST(shop_id AS VARCHAR) || '>' AS counter_key, count(*) AS total FROM ("
    + PARSED_MESSAGES_SQL
    + ") GROUP BY shop_id"
)

STREAM_CITY_COUNTERS_SQL = f"""
SELECT 'Trade<' || code || '>' AS counter_key, count(*) AS total
FROM ({PARSED_MESSAGES_SQL}) m
JOIN (SELECT s.shop_id, coalesce(c.city_code, trim(s.city_name, {_WS})) AS code
      FROM shop_info s LEFT JOIN city_codes c ON c.city_name = trim(s.city_name, {_WS})) k ON k.shop_id = m.shop_id
WHERE code IS NOT NULL GROUP BY code
"""

STREAM_TRADE_COUNTERS_SQL = (
    "SELECT 'shop' AS scope, * FROM (" + STREAM_SHOP_COUNTERS_SQL + ") UNION ALL "
    "SELECT 'city' AS scope, * FROM (" + STREAM_CITY_COUNTERS_SQL + ")"
)

UPSERT_COUNTER_STORE_SQL = f"""
SELECT coalesce(o.counter_key, s.counter_key) AS counter_key,
       CAST(coalesce(CAST(o.total AS DECIMAL(38, 0)), 0) + coalesce(s.total, 0) AS VARCHAR) AS total
FROM opening_totals o FULL OUTER JOIN (SELECT counter_key, total FROM ({STREAM_TRADE_COUNTERS_SQL})) s
  ON o.counter_key = s.counter_key
"""

LIVE_TOP_SHOPS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY payments DESC, shop_id) AS INTEGER) AS rank, shop_id, payments FROM ("
    "SELECT shop_id, count(*) AS payments FROM (" + PARSED_MESSAGES_SQL + ") GROUP BY shop_id) "
    "ORDER BY payments DESC, shop_id LIMIT 10"
)

LIVE_CITY_TRADE_BY_HOUR_SQL = rf"""
WITH m AS (
  SELECT DISTINCT key, value, trim(split_part(value, ',', 1), ' ' || chr(9)) AS sid,
         trim(string_split(value, ',')[2], ' ' || chr(9)) AS ts
  FROM pay_messages
), p AS (
  SELECT CAST(sid AS BIGINT) AS shop_id, date_trunc('hour', try_strptime(ts, '%Y-%m-%d %H:%M:%S')) AS hour
  FROM m WHERE regexp_full_match(sid, '[+-]?[0-9]+') AND TRY_CAST(sid AS BIGINT) IS NOT NULL
    AND regexp_full_match(ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
)
SELECT coalesce(c.city_code, trim(s.city_name, {_WS})) AS city_code, CAST(hour AS TIMESTAMP) AS hour, count(*) AS pay_count
FROM p JOIN shop_info s ON s.shop_id = p.shop_id LEFT JOIN city_codes c ON c.city_name = trim(s.city_name, {_WS})
WHERE hour IS NOT NULL AND s.city_name IS NOT NULL GROUP BY 1, 2
"""

PUBLISH_PAYMENT_MESSAGES_SQL = """
SELECT CAST(user_id AS VARCHAR) AS key, CAST(shop_id AS VARCHAR) || ',' || strftime(time_stamp, '%Y-%m-%d %H:%M:%S') AS value
FROM user_pay WHERE shop_id IS NOT NULL AND time_stamp IS NOT NULL
"""


def parse_payment_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Readable payment messages with shop id, event time and user id."""
    return topic.parse_payment_messages(read_table(spark, tables, "pay_messages"))


def skipped_message_report(spark: SparkSession, tables: str) -> DataFrame:
    """Messages seen, parsed and skipped for an unreadable shop id."""
    return topic.message_report(read_table(spark, tables, "pay_messages"))


def publish_payment_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the payment table to a folder standing in for the topic; return what was published."""
    target = run_folder(spark, "publish_payment_messages") + "/user_pay"
    pays = read_table(spark, tables, "user_pay").select(
        "*", F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.row_index").alias("source_row")
    )
    topic.publish_payment_messages(pays, target, order_by=["source_file", "source_row"])
    return spark.read.parquet(target).select("key", "value")


def run_trade_counters(
    spark: SparkSession,
    tables: str,
    scopes: Sequence[str] = (SHOP_SCOPE, CITY_SCOPE),
    with_opening: bool = False,
    trigger: dict | None = None,
) -> CounterTable:
    """Run the counters over the topic until caught up; return the store.

    This is the catch-up form, used for backfills and checks: it processes
    what the topic holds and stops. The standing job is
    :func:`shoplens.streaming.counters.start_trade_counters` with its default
    one-second micro-batches.
    """
    folder = run_folder(spark, "trade_counters")
    opening = read_table(spark, tables, "opening_totals") if with_opening else None
    store = CounterTable(spark, folder + "/store", opening=opening)
    shops = read_table(spark, tables, "shop_info") if CITY_SCOPE in scopes else None
    codes = read_table(spark, tables, "city_codes") if CITY_SCOPE in scopes else None
    query = start_trade_counters(
        _message_stream(spark, tables),
        store,
        folder + "/checkpoint",
        shops=shops,
        city_codes=codes,
        scopes=scopes,
        trigger=trigger or CATCH_UP_TRIGGER,
    )
    run_until_caught_up(query)
    seen = store.message_counts()
    log.info("trade counters: %d messages, %d skipped for an unreadable shop id", seen["messages"], seen["skipped"])
    return store


def stream_trade_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Running payment counters per shop and per city code from the topic."""
    return run_trade_counters(spark, tables).totals().select("scope", "counter_key", "total")


def stream_shop_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Running payment counter per shop from the topic."""
    return run_trade_counters(spark, tables, scopes=(SHOP_SCOPE,)).totals().select("counter_key", "total")


def stream_city_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Running payment counter per city code from the topic."""
    return run_trade_counters(spark, tables, scopes=(CITY_SCOPE,)).totals().select("counter_key", "total")


def upsert_counter_store(spark: SparkSession, tables: str) -> DataFrame:
    """Counters merged into a store seeded once with the opening totals."""
    return run_trade_counters(spark, tables, with_opening=True).totals().select("counter_key", "total")


def live_city_trade_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Payments per city and hour of the live trade chart, each payment counted once.

    This run ends when the topic has been read; ``python -m shoplens.streaming
    city_trade_by_hour`` keeps the chart up to date.
    """
    folder = run_folder(spark, "live_city_trade_by_hour")
    store = CounterTable(spark, folder + "/store", key_columns=STORE_KEYS)
    query = start_city_trade(
        _message_stream(spark, tables), store, folder + "/checkpoint", read_table(spark, tables, "shop_info"),
        read_table(spark, tables, "city_codes"), trigger=CATCH_UP_TRIGGER,
    )
    run_until_caught_up(query)
    return store.totals().withColumnRenamed("total", "pay_count")


def land_payment_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Readable messages appended to a payment table, exactly once."""
    folder = run_folder(spark, "land_payment_stream")
    query = start_payment_landing(
        _message_stream(spark, tables), folder + "/user_pay", folder + "/checkpoint", trigger=CATCH_UP_TRIGGER
    )
    run_until_caught_up(query)
    return spark.read.parquet(folder + "/user_pay").select("partition", "offset", "user_id", "shop_id", "time_stamp")


def live_top_shops(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The live top-k ranking after the topic has been read."""
    folder = run_folder(spark, "live_top_shops")
    ranking = RankingTable(spark, folder + "/ranking", k=k)
    query = start_live_top_shops(
        _message_stream(spark, tables), ranking, folder + "/checkpoint", trigger=CATCH_UP_TRIGGER
    )
    run_until_caught_up(query)
    return ranking.current()
