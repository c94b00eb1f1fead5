"""Visits: page views of one user with short gaps between them.

Views are first reduced to one row per user and slot, a stretch of clock time
as long as the gap that ends a visit. Two views in one slot always belong to one visit,
so slots lose nothing, and a user with very many views has few of them. Slots
can be added up in any order, which lets a stream keep them (see
:mod:`shoplens.streaming.visits`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.returns import UNKNOWN_TIME

GAP_MINUTES = 30
BUSY_SHARE = 0.001
VIEWS_PER_TASK = 100_000


def _slot(time: Column, gap_minutes: int) -> Column:
    """Number of the slot that holds a zone-less time."""
    minutes = F.datediff(time, F.lit("1970-01-01")).cast("long") * 1440 + F.hour(time) * 60 + F.minute(time)
    return F.floor(minutes / gap_minutes)


def view_slots(views: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """``user_id, slot, first, last, views, shops`` from batch or streaming ``views``.

    Views with a missing value or the loader's default time are ignored.
    """
    time = F.col("time_stamp")
    complete = F.col("user_id").isNotNull() & F.col("shop_id").isNotNull() & (time != F.lit(UNKNOWN_TIME).cast("timestamp_ntz"))
    return views.where(complete).groupBy("user_id", _slot(time, gap_minutes).alias("slot")).agg(
        F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("views"), F.collect_set("shop_id").alias("shops")
    )


def sessions_of_slots(slots: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """``user_id, session_start, session_end, view_count, shop_count``: one row per visit.

    A visit ends when no view follows for ``gap_minutes``.
    """
    in_order = Window.partitionBy("user_id").orderBy("slot")
    apart = F.col("first") - F.lag("last").over(in_order)
    begins = F.coalesce(apart >= F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes)), F.lit(True))
    numbered = slots.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(in_order))
    return numbered.groupBy("user_id", "visit").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("views").alias("view_count"),
        F.size(F.array_distinct(F.flatten(F.collect_list("shops")))).cast("long").alias("shop_count"),
    ).drop("visit")


def count_views(views: DataFrame) -> tuple[int, list[int]]:
    """The number of views, and the users with about ``BUSY_SHARE`` of them or more."""
    most = round(1 / BUSY_SHARE)
    top = F.call_function("approx_top_k", F.col("user_id"), F.lit(most), F.lit(4 * most))
    number, found = views.agg(F.count("*"), top).first()
    return number, [user["item"] for user in found if user["item"] is not None and user["count"] >= number * BUSY_SHARE]


def view_sessions(views: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """The visits of all users in a table of views.

    Most users have hardly more views than slots, so it is cheapest to bring a
    user's views together first. Those of busy users, too many for one task,
    are reduced to slots where they are read.
    """
    number, busy = count_views(views)
    is_busy = F.col("user_id").isin(busy)
    by_user = views.where(~is_busy).repartition(1 + number // VIEWS_PER_TASK, "user_id")
    visits = [sessions_of_slots(view_slots(part, gap_minutes), gap_minutes) for part in (by_user, views.where(is_busy))]
    return visits[0].unionByName(visits[1])
