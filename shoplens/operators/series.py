"""Chart-ready shapes: aligned label and count arrays, series statistics and
per-city scatter series.

Arrays are only ever built over buckets or ranked rows (months of a series,
the fifty top shops), never over raw events, so their size is bounded by the
calendar or by k rather than by data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.timefmt import month_label
from shoplens.operators.activity import located
from shoplens.operators.traffic import DEFAULT_SHOP, shop_view_buckets


def series_arrays(buckets: DataFrame, label: str = "time_stamp", value: str = "view_count") -> DataFrame:
    """One row ``x, y``: labels ascending and their values, aligned; no buckets gives two empty arrays."""
    points = F.sort_array(F.collect_list(F.struct(F.col(label).alias("l"), F.col(value).alias("v"))))
    return buckets.agg(points.alias("_p")).select(
        F.transform("_p", lambda p: p["l"]).alias("x"), F.transform("_p", lambda p: p["v"]).alias("y")
    )


def view_series(views: DataFrame, shop_id: int = DEFAULT_SHOP) -> DataFrame:
    """``x, y``: one shop's monthly view counts as two aligned arrays."""
    return series_arrays(shop_view_buckets(views, shop_id, "month"))


def _summary_columns(label: Column, value: Column) -> list[Column]:
    """Trough, peak and mean of a series; ties go to the earliest label."""
    return [
        F.min_by(label, F.struct(value, label)).alias("min_label"),
        F.min(value).alias("min_views"),
        F.min_by(label, F.struct(-value, label)).alias("max_label"),
        F.max(value).alias("max_views"),
        F.avg(value).alias("avg_views"),
    ]


def view_summary(views: DataFrame, shop_id: int = DEFAULT_SHOP) -> DataFrame:
    """``min_label, min_views, max_label, max_views, avg_views`` of one shop's monthly series.

    The mean is over non-empty months only; no views gives one row of NULLs.
    """
    buckets = shop_view_buckets(views, shop_id, "month")
    return buckets.agg(*_summary_columns(F.col("time_stamp"), F.col("view_count")))


def view_summary_all_shops(views: DataFrame) -> DataFrame:
    """Trough, peak, mean and number of non-empty months of every shop's monthly series."""
    monthly = (
        located(views)
        .groupBy("shop_id", month_label(F.col("time_stamp")).alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return monthly.groupBy("shop_id").agg(
        *_summary_columns(F.col("label"), F.col("n")), F.count(F.lit(1)).alias("months")
    )


def city_scatter(top: DataFrame) -> DataFrame:
    """``name, type, data``: one scatter series per city of ranked shops.

    Each point is ``[view_count, per_pay]`` as doubles (a missing per_pay
    stays NULL); points sort by view_count, then per_pay with NULLs first. A
    NULL city forms its own series.
    """
    point = F.struct(F.col("view_count").cast("double").alias("v"), F.col("per_pay").cast("double").alias("p"))

    points = F.sort_array(F.collect_list(point))
    return top.groupBy(F.col("city_name").alias("name")).agg(points.alias("_p")).select(
        "name", F.lit("scatter").alias("type"), F.transform("_p", lambda p: F.array(p["v"], p["p"])).alias("data")
    )
