"""Data quality reports over the payment and view facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import strip_name

# The span the facts are expected to cover: [start, end).
SPAN_START = dt.datetime(2015, 10, 1)
SPAN_END = dt.datetime(2017, 1, 1)


def _table_quality(name: str, events: DataFrame, shops: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    # Distinct rows with their multiplicity, then one row per shop; grouping treats NULLs as equal.
    rows = events.groupBy("user_id", "shop_id", "time_stamp").agg(F.count(F.lit(1)).alias("n"))
    t = F.col("time_stamp")
    first, last = (F.lit(str(bound)).cast("timestamp_ntz") for bound in (start, end))

    def total(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0))

    per_shop = rows.groupBy("shop_id").agg(
        F.sum("n").alias("row_count"),
        total(F.col("user_id").isNull()).alias("null_user_id"),
        total(t.isNull()).alias("null_time_stamp"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
        total((t < first) | (t >= last)).alias("out_of_span_rows"),
    )
    known = shops.select("shop_id", F.lit(True).alias("known"))
    of_shop = F.col("row_count")
    counts = per_shop.join(known, "shop_id", "left").select(
        "*",
        F.when(F.col("shop_id").isNull(), of_shop).otherwise(0).alias("null_shop_id"),
        F.when(F.col("shop_id").isNotNull() & F.col("known").isNull(), of_shop).otherwise(0).alias("unknown_shop_rows"),
    )
    columns = [c for c in counts.columns if c not in ("shop_id", "known")]
    return counts.agg(*[F.coalesce(F.sum(c), F.lit(0).cast("bigint")).alias(c) for c in columns]).select(
        F.lit(name).alias("table_name"), "*"
    )


def fact_quality_report(
    pays: DataFrame,
    views: DataFrame,
    shops: DataFrame,
    start: dt.datetime = SPAN_START,
    end: dt.datetime = SPAN_END,
) -> DataFrame:
    """One row per fact table: row count, NULLs per column, repeated rows,
    rows of unknown shops and rows timed outside ``[start, end)``."""
    columns = [
        "table_name",
        "row_count",
        "null_user_id",
        "null_shop_id",
        "null_time_stamp",
        "repeated_rows",
        "unknown_shop_rows",
        "out_of_span_rows",
    ]
    return (
        _table_quality("user_pay", pays, shops, start, end)
        .select(columns)
        .unionByName(_table_quality("user_view", views, shops, start, end).select(columns))
    )


def orphan_fact_report(pays: DataFrame, views: DataFrame, shops: DataFrame) -> DataFrame:
    """``source, shop_id, row_count, first_seen, last_seen`` for shop ids missing from the dimension."""

    def orphans(source: str, events: DataFrame) -> DataFrame:
        per_shop = (
            events.where(F.col("shop_id").isNotNull())
            .groupBy("shop_id")
            .agg(
                F.count(F.lit(1)).alias("row_count"),
                F.min("time_stamp").alias("first_seen"),
                F.max("time_stamp").alias("last_seen"),
            )
        )
        missing = per_shop.join(shops.select("shop_id"), "shop_id", "left_anti")
        return missing.select(F.lit(source).alias("source"), "shop_id", "row_count", "first_seen", "last_seen")

    return orphans("pay", pays).unionByName(orphans("view", views))


def shops_without_payments(shops: DataFrame, pays: DataFrame) -> DataFrame:
    """``shop_id, city_name, cate_2_name, cate_3_name`` of shops no payment names.

    Payment shop ids are reduced to distinct values before the anti-join.
    """
    paid = pays.where(F.col("shop_id").isNotNull()).select("shop_id").distinct()
    return shops.join(paid, "shop_id", "left_anti").select(
        "shop_id", strip_name("city_name").alias("city_name"), "cate_2_name", "cate_3_name"
    )
