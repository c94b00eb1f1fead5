"""Every version of a shop's record, with the days on which it held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.tables import SHOP_COLUMNS, SHOP_SCHEMA

HISTORY_SCHEMA = T.StructType(
    [*SHOP_SCHEMA.fields, T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())]
)


def shops_with_differing_rows(imported: DataFrame) -> DataFrame:
    """The different rows of each shop that has more than one in ``imported``."""
    rows = imported.select(*SHOP_COLUMNS).distinct()
    several = rows.groupBy("shop_id").count().where("count > 1")
    return rows.join(several, "shop_id", "left_semi")


def next_versions(history: DataFrame, imported: DataFrame, day: dt.date) -> DataFrame:
    """``history`` after a full import of all shops that is valid from ``day``.

    A changed record ends the shop's version and begins a new one; a shop
    missing from the import ends, and a new one begins. Null fields equal each
    other. Repeated rows count once, and a shop with differing rows stays as it
    was. What an earlier import for the same day did is undone first, so
    importing again never adds versions. Rows without a shop id are left out.
    """
    today = F.lit(day)
    record = F.struct(*SHOP_COLUMNS)
    before = history.where(F.col("valid_from") < today).withColumn("valid_to", F.when(F.col("valid_to") < today, F.col("valid_to")))
    current = before.where("valid_to IS NULL").select("shop_id", record.alias("old"), "valid_from")
    new = (
        imported.where("shop_id IS NOT NULL").select(*SHOP_COLUMNS).distinct()
        .groupBy("shop_id").agg(F.min(record).alias("new"), (F.count(F.lit(1)) > 1).alias("unclear"))
    )
    unclear = F.coalesce("unclear", F.lit(False))
    changed = ~unclear & ~F.col("old").eqNullSafe(F.col("new"))
    version = lambda row, start, end: F.struct(row.alias("shop"), start.alias("valid_from"), end.cast("date").alias("valid_to"))
    old_version = F.when(F.col("old").isNotNull(), version(F.col("old"), F.col("valid_from"), F.when(changed, today)))
    new_version = F.when(changed & F.col("new").isNotNull(), version(F.col("new"), today, F.lit(None)))
    versions = current.join(new, "shop_id", "full").select(
        F.explode(F.array_compact(F.array(old_version, new_version))).alias("v")
    ).select("v.shop.*", "v.valid_from", "v.valid_to")
    return before.where("valid_to IS NOT NULL").unionByName(versions)


def payments_per_version(history: DataFrame, pays: DataFrame) -> DataFrame:
    """``history`` with ``pay_count``, the shop's payments while each version held.

    Payments combine per shop and day before they meet the versions.
    """
    daily = pays.groupBy("shop_id", F.to_date("time_stamp").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    within = (F.col("day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    counts = (
        daily.join(history.select("shop_id", "valid_from", "valid_to"), "shop_id").where(within)
        .groupBy("shop_id", "valid_from").agg(F.sum("n").alias("n"))
    )
    return history.join(counts, ["shop_id", "valid_from"], "left").select(
        *HISTORY_SCHEMA.names, F.coalesce("n", F.lit(0)).cast("long").alias("pay_count")
    )
