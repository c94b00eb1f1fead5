"""The shop dimension as served and as rebuilt from staging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import remove_single_quotes
from shoplens.tables import SHOP_COLUMNS

QUOTED_COLUMNS = ("city_name", "cate_1_name", "cate_2_name", "cate_3_name")


def list_shops(shops: DataFrame) -> DataFrame:
    """The whole dimension, all ten columns unchanged."""
    return shops.select(*SHOP_COLUMNS)


def shop_list_json(shops: DataFrame) -> DataFrame:
    """``shop_id, json``: one JSON object per shop with the ten columns; NULL fields omitted."""
    return shops.select("shop_id", F.to_json(F.struct(*SHOP_COLUMNS)).alias("json"))


def clean_staged_shops(staged: DataFrame) -> DataFrame:
    """Staged shops with every ASCII single quote removed from the city and category names.

    Nothing else changes: no trimming, and repeated rows stay repeated.
    """
    return staged.select(
        *[remove_single_quotes(c).alias(c) if c in QUOTED_COLUMNS else F.col(c) for c in SHOP_COLUMNS]
    )
