"""Visits from a stream of page views, the same as from a table of them.

The stream keeps one slot row per user and half hour and writes those that
changed; visits are read from the stored slots. So a view that arrives days late
still lengthens its visit or joins two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators.sessions import GAP_MINUTES, sessions_of_slots, view_slots
from shoplens.streaming.source import LIVE_TRIGGER, start_with_state_partitions
from shoplens.streaming.stores import CounterTable


def visit_store(spark: SparkSession, path: str, compact_every: int | None = None) -> CounterTable:
    """A store for the slots of :func:`start_view_slots`."""
    slot = "struct<first:timestamp_ntz,last:timestamp_ntz,views:bigint,shops:array<bigint>>"
    return CounterTable(spark, path, ("user_id bigint", "slot bigint"), compact_every=compact_every, total_type=slot)


def start_view_slots(
    views: DataFrame, store: CounterTable, checkpoint: str, gap_minutes: int = GAP_MINUTES,
    trigger: dict | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Start keeping the slots of a stream of views (``user_id, shop_id, time_stamp``)."""
    slots = view_slots(views, gap_minutes).select(
        "user_id", "slot", F.struct("first", "last", "views", "shops").alias("total")
    )
    writer = (
        slots.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(store.write_batch).trigger(**(trigger or LIVE_TRIGGER))
    )
    return start_with_state_partitions(writer, views.sparkSession, state_partitions)


def stored_sessions(store: CounterTable, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """The visits in the views that the stream has read so far."""
    return sessions_of_slots(store.totals().select("user_id", "slot", "total.*"), gap_minutes)
