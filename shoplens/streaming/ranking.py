"""Live ranking of the shops with the most payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.sources.messages import parse_payment_messages
from shoplens.streaming.source import LIVE_TRIGGER, start_with_state_partitions
from shoplens.streaming.stores import RankingTable


def payments_per_shop(messages: DataFrame) -> DataFrame:
    """Streaming ``shop_id, payments``: running messages per readable shop id."""
    return parse_payment_messages(messages).groupBy("shop_id").agg(F.count(F.lit(1)).alias("payments"))


def start_live_top_shops(messages: DataFrame, ranking: RankingTable, checkpoint: str,
                         trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Refresh the whole top-k ranking after each batch."""
    writer = (
        payments_per_shop(messages)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(ranking.write_batch)
        .trigger(**(trigger or LIVE_TRIGGER))
    )
    return start_with_state_partitions(writer, messages.sparkSession, state_partitions)
