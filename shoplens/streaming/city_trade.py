"""Live trade chart: payments per city and hour, each payment counted once.

A producer that gets no answer sends a payment again, so the topic holds some
messages twice, minutes or days apart. The stream remembers every message it
has counted, without a time limit; its state grows with the number of
different messages and is split over all state partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.text import MESSAGE_WHITESPACE, strip_chars
from shoplens.functions.timefmt import strict_timestamp
from shoplens.sources.messages import message_shop_id
from shoplens.streaming.counters import SHOP_PARTS, shop_code_map
from shoplens.streaming.source import LIVE_TRIGGER, start_with_state_partitions
from shoplens.streaming.stores import CounterTable

# Keys of the store that the stream writes to.
STORE_KEYS = ("city_code", "hour timestamp_ntz")


def city_trade_by_hour(messages: DataFrame, shops: DataFrame, city_codes: DataFrame) -> DataFrame:
    """``city_code, hour, total``: payments of known shops by the clock hour in which they were made.

    A message counts if it begins with a shop id and a real time. Equal
    messages (key and value, null keys too) are one payment. Late messages
    count in their own hour, however late.
    """
    time = strict_timestamp(strip_chars(F.get(F.split("value", ","), 1), MESSAGE_WHITESPACE))
    hour = time - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(time), F.second(time))
    read = messages.select(
        "key", "value", message_shop_id().alias("shop_id"), hour.alias("hour"),
        F.pmod("offset", F.lit(SHOP_PARTS)).cast("int").alias("part"),
    )
    paid = read.where(F.col("shop_id").isNotNull() & F.col("hour").isNotNull()).dropDuplicates(["key", "value"])
    in_city = paid.join(shop_code_map(shops, city_codes), ["shop_id", "part"])
    return in_city.groupBy("city_code", "hour").agg(F.count(F.lit(1)).alias("total"))


def start_city_trade(
    messages: DataFrame, store: CounterTable, checkpoint: str, shops: DataFrame, city_codes: DataFrame,
    trigger: dict | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the chart's stream; each batch writes the hours it changed to ``store`` (keys :data:`STORE_KEYS`) as whole totals.

    Stop it at any time and start it again with the same store and checkpoint.
    """
    writer = (
        city_trade_by_hour(messages, shops, city_codes)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(store.write_batch)
        .trigger(**(trigger or LIVE_TRIGGER))
    )
    return start_with_state_partitions(writer, messages.sparkSession, state_partitions)
