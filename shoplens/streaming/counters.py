"""Running payment counters per shop and per city code.

One streaming query reads the topic, parses each message's shop id, looks
up the shop's city code with a stream-static join, turns each message into
a shop row and (for known shops with a code) a city row, and counts rows
per ``(scope, counter_key)`` with Spark's stateful aggregation in update
mode. Spark keeps one total per counter in its state store, checkpointed
with the offsets, so a restart neither loses nor double-counts a message.
Each batch emits only the counters it changed, as absolute totals, and the
sink stores them by batch id (see :mod:`shoplens.streaming.stores`).

Counting is combined map-side before the state shuffle, so a shop that
takes a third of all messages sends one partial count per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.codes import CITY_SCOPE, SHOP_SCOPE, counter_key
from shoplens.operators.counters import shop_city_codes
from shoplens.sources.messages import parse_payment_messages
from shoplens.streaming.source import LIVE_TRIGGER, start_with_state_partitions
from shoplens.streaming.stores import MESSAGES_KEY, SKIPPED_KEY, CounterTable

STREAM_SCOPE = "stream"
# Parts into which the messages of one shop split when the city lookup shuffles.
SHOP_PARTS = 16


def shop_code_map(shops: DataFrame, city_codes: DataFrame) -> DataFrame:
    """``shop_id, part, city_code`` of shops with a code, for the stream-static join.

    Each shop has a row for every part, so a busy shop's messages spread over
    several tasks where Spark finds the map too large to broadcast.
    """
    codes = shop_city_codes(shops, city_codes).where(F.col("city_code").isNotNull())
    parts = F.explode(F.sequence(F.lit(0), F.lit(SHOP_PARTS - 1))).alias("part")
    return codes.select("shop_id", parts, "city_code")


def counter_updates(
    messages: DataFrame,
    shops: DataFrame | None = None,
    city_codes: DataFrame | None = None,
    scopes: Sequence[str] = (SHOP_SCOPE, CITY_SCOPE),
    keys: Sequence[str] = ("scope", "counter_key"),
) -> DataFrame:
    """Streaming ``scope, counter_key, total``: running count per counter.

    Shop counters cover every readable shop id, known or not. City counters
    count messages of shops in ``shops`` by their city code; shops sharing a
    code share a counter. ``keys`` are the columns that tell counters apart; by
    ``counter_key`` alone, equal keys of a shop and a city are one counter.

    Two more counters, of scope ``stream``, count the messages read and those
    skipped for an unreadable shop id. Like all totals they are part of the
    stream's state and so span restarts.
    """
    parsed = parse_payment_messages(messages, keep_unreadable=True).select(
        "shop_id", F.pmod("offset", F.lit(SHOP_PARTS)).cast("int").alias("part")
    )
    shop_row = F.struct(F.lit(SHOP_SCOPE).alias("scope"), counter_key(F.col("shop_id")).alias("counter_key"))
    if CITY_SCOPE in scopes:
        if shops is None or city_codes is None:
            raise ValueError("city counters need shops and city_codes")
        parsed = parsed.join(shop_code_map(shops, city_codes), ["shop_id", "part"], "left")
        city_row = F.struct(F.lit(CITY_SCOPE).alias("scope"), counter_key(F.col("city_code")).alias("counter_key"))
        rows = [shop_row, city_row] if SHOP_SCOPE in scopes else [city_row]
    else:
        rows = [shop_row]
    skipped = F.when(F.col("shop_id").isNull(), SKIPPED_KEY)
    rows += [F.struct(F.lit(STREAM_SCOPE).alias("scope"), key.alias("counter_key")) for key in (F.lit(MESSAGES_KEY), skipped)]
    events = parsed.select(F.explode(F.array(*rows)).alias("r")).select("r.*").where(F.col("counter_key").isNotNull())
    return events.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"))


def start_trade_counters(
    messages: DataFrame,
    store: CounterTable,
    checkpoint: str,
    shops: DataFrame | None = None,
    city_codes: DataFrame | None = None,
    scopes: Sequence[str] = (SHOP_SCOPE, CITY_SCOPE),
    trigger: dict | None = None,
    query_name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the counters; each batch writes its changed counters to ``store``.

    ``trigger`` defaults to one-second micro-batches. The checkpoint fixes
    the state's partitioning on the first run (``state_partitions``, else
    the session's shuffle partitions); use a new checkpoint, and a new
    store, to start counting afresh.
    """
    updates = counter_updates(messages, shops, city_codes, scopes, store.key_columns)
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(store.write_batch)
        .trigger(**(trigger or LIVE_TRIGGER))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return start_with_state_partitions(writer, messages.sparkSession, state_partitions)
