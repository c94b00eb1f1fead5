"""The payment topic: building keyed messages from the payment table,
publishing them, and parsing them back.

A message's key is the user id as text and its value is
``shop_id,yyyy-MM-dd HH:mm:ss``. Parsing works the same on a batch DataFrame
and on a streaming one, so the live counters and every batch check read
messages by one rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import MESSAGE_WHITESPACE, parse_integer, strip_chars, strip_field
from shoplens.functions.timefmt import second_label, strict_timestamp

TOPIC = "user_pay"


def payment_messages(pays: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One ``key, value`` message per payment with a shop and a time.

    ``key`` is the user id as decimal text (NULL when unknown); ``value`` is
    the shop id, a comma and the time as ``yyyy-MM-dd HH:mm:ss``. Repeated
    payments give repeated messages. A pure projection: no shuffle.
    ``carry`` names extra columns of ``pays`` to keep after the message.
    """
    return pays.where(F.col("shop_id").isNotNull() & F.col("time_stamp").isNotNull()).select(
        F.col("user_id").cast("string").alias("key"),
        F.concat_ws(",", F.col("shop_id").cast("string"), second_label(F.col("time_stamp"))).alias("value"),
        *carry,
    )


def message_shop_id():
    """Shop id of a message: text before the first comma, trimmed of spaces and tabs."""
    head = F.substring_index(F.col("value"), ",", 1)
    return parse_integer(strip_chars(head, MESSAGE_WHITESPACE))


def parse_payment_messages(messages: DataFrame, keep_unreadable: bool = False) -> DataFrame:
    """Parse messages into ``partition, offset, user_id, shop_id, event_time``.

    The shop id must be a decimal integer; other messages, and NULL or empty
    values, are dropped unless ``keep_unreadable`` (then their ``shop_id`` is
    NULL). ``event_time`` is the text between the first and second comma,
    trimmed and read strictly, NULL when absent or invalid. ``user_id`` is the
    key as a decimal integer, else NULL. Producer re-sends stay as separate
    rows: they have their own offsets.
    """
    parts = F.split(F.col("value"), ",", -1)
    parsed = messages.select(
        "partition",
        "offset",
        parse_integer(strip_chars(F.col("key"), MESSAGE_WHITESPACE)).alias("user_id"),
        message_shop_id().alias("shop_id"),
        strict_timestamp(strip_field(F.get(parts, 1))).alias("event_time"),
    )
    return parsed if keep_unreadable else parsed.where(F.col("shop_id").isNotNull())


def message_report(messages: DataFrame) -> DataFrame:
    """One row: ``messages`` seen, ``parsed`` with a readable shop id, ``skipped`` the rest."""
    readable = message_shop_id().isNotNull()
    return messages.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(readable, F.lit(1))).alias("parsed"),
        F.count(F.when(~readable, F.lit(1))).alias("skipped"),
    )


def in_key_order(messages: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Each key's messages in one partition, sorted by ``order_by``; those without a key spread over all."""
    spread = F.when(F.col("key").isNull(), F.xxhash64(*order_by))
    return messages.repartition("key", spread).sortWithinPartitions(*order_by)


def publish_payment_messages(
    pays: DataFrame,
    target: str,
    fmt: str = "parquet",
    topic: str = TOPIC,
    options: dict | None = None,
    order_by: Sequence[str] = (),
) -> None:
    """Publish the payment table as keyed messages.

    ``order_by`` names columns of ``pays`` giving table order, for a file
    scan ``_metadata.file_path`` and ``_metadata.row_index``.

    With ``fmt='kafka'`` ``target`` is the broker list; every send waits for
    all in-sync replicas (``acks=all``) and messages go to ``topic``. Given
    ``order_by``, each key's messages are sent by one task in table order,
    as Kafka keeps order only per key and partition; a key with a large
    share of the table then publishes from one task, which is the order
    guarantee's price. Messages without a key need no order and go out from
    all tasks.

    Any other format writes a folder standing in for the topic, committed by
    Spark's output protocol so a failed task never leaves a half-sent file.
    Each message carries its table ``position`` (a struct of ``order_by``),
    so a reader replays any key in table order; no shuffle is needed.
    """
    messages = payment_messages(pays, carry=order_by)
    if fmt == "kafka":
        if order_by:
            messages = in_key_order(messages, order_by)
        opts = {"kafka.bootstrap.servers": target, "topic": topic, "kafka.acks": "all", **(options or {})}
        messages.select("key", "value").write.format("kafka").options(**opts).save()
        return
    columns = [F.col("key"), F.col("value"), F.lit(topic).alias("topic")]
    if order_by:
        columns.append(F.struct(*order_by).alias("position"))
    messages.select(*columns).write.format(fmt).options(**(options or {})).mode("errorifexists").save(target)
