"""Landing readable payment messages into a payment table, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.sources.messages import parse_payment_messages
from shoplens.streaming.source import LIVE_TRIGGER


def landed_rows(messages: DataFrame) -> DataFrame:
    """``partition, offset, user_id, shop_id, time_stamp`` of readable messages."""
    parsed = parse_payment_messages(messages)
    return parsed.select("partition", "offset", "user_id", "shop_id", F.col("event_time").alias("time_stamp"))


def start_payment_landing(
    messages: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append landed rows to the Parquet table at ``table``.

    The file sink records each batch's files in a log inside the table
    folder and readers only see logged files, so after a restart a batch
    is neither lost nor written twice.
    """
    return (
        landed_rows(messages)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or LIVE_TRIGGER))
        .start()
    )
