"""Payment counters per shop and per city code, computed in batch.

The same keys and totals the live counters keep (see
:mod:`shoplens.streaming.counters`), rebuilt from the payment table to seed
or check them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.codes import CITY_SCOPE, SHOP_SCOPE, counter_key, with_city_code
from shoplens.operators.activity import shop_event_counts


def shop_city_codes(shops: DataFrame, city_codes: DataFrame) -> DataFrame:
    """``shop_id, city_name, city_code``: each shop's trimmed city and its counter code."""
    return with_city_code(shops.select("shop_id", "city_name"), city_codes).select("shop_id", "city_name", "city_code")


def counters_from_shop_counts(counts: DataFrame, shops: DataFrame, city_codes: DataFrame) -> DataFrame:
    """``scope, counter_key, total`` from per-shop counts ``shop_id, n``.

    Shop counters cover every shop id; city counters cover shops of the
    dimension with a city code, and shops sharing a code share a counter.
    """
    shop_rows = counts.select(
        F.lit(SHOP_SCOPE).alias("scope"), counter_key(F.col("shop_id")).alias("counter_key"), F.col("n").alias("total")
    )
    codes = shop_city_codes(shops, city_codes).where(F.col("city_code").isNotNull()).select("shop_id", "city_code")
    city_rows = (
        counts.join(codes, "shop_id")
        .groupBy("city_code")
        .agg(F.sum("n").alias("total"))
        .select(F.lit(CITY_SCOPE).alias("scope"), counter_key(F.col("city_code")).alias("counter_key"), "total")
    )
    return shop_rows.unionByName(city_rows)


def backfill_trade_counters(shops: DataFrame, pays: DataFrame, city_codes: DataFrame) -> DataFrame:
    """``scope, counter_key, total`` over the payment table: every payment with a shop counts."""
    counts = shop_event_counts(pays, "n")
    return counters_from_shop_counts(counts, shops, city_codes)
