"""Counter keys and the city code lookup of the payment counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import strip_name

SHOP_SCOPE = "shop"
CITY_SCOPE = "city"


def counter_key(c: Column) -> Column:
    """``Trade<value>`` with literal angle brackets; NULL stays NULL."""
    return F.concat(F.lit("Trade<"), c.cast("string"), F.lit(">"))


def with_city_code(shops: DataFrame, city_codes: DataFrame) -> DataFrame:
    """Add ``city_code`` to each shop row, keyed by its trimmed city name.

    The code is the listed ``city_code`` of the trimmed ``city_name``; an
    unlisted city keeps its trimmed name; a NULL name gives a NULL code.
    ``city_name`` is returned trimmed. ``city_codes`` holds one row per city
    name, so the left join never multiplies shop rows; it is a small fixed
    table that Spark broadcasts by its size check.
    """
    codes = city_codes.select(F.col("city_name").alias("_code_city"), F.col("city_code").alias("_code"))
    trimmed = shops.withColumn("city_name", strip_name("city_name"))
    joined = trimmed.join(codes, trimmed["city_name"] == codes["_code_city"], "left")
    return joined.withColumn("city_code", F.coalesce(F.col("_code"), F.col("city_name"))).drop(
        "_code_city", "_code"
    )
