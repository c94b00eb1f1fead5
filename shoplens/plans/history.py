"""The dated history of the shop table, kept in the warehouse."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.history import HISTORY_SCHEMA, next_versions, payments_per_version, shops_with_differing_rows
from shoplens.operators.shops import QUOTED_COLUMNS, clean_staged_shops
from shoplens.plans.files import warehouse_for
from shoplens.sources.warehouse import Warehouse
from shoplens.tables import SHOP_COLUMNS, SHOP_SCHEMA, read_table

log = logging.getLogger("shoplens.history")

REJECTED_SCHEMA = T.StructType([*SHOP_SCHEMA.fields, T.StructField("import_day", T.DateType())])


def import_shops(wh: Warehouse, shops: DataFrame, day: dt.date) -> None:
    """Bring the table ``shop_history`` of ``wh`` up to date with a full import of shops valid from ``day``.

    Shops with differing rows keep their record, and their rows go to
    ``shop_history_rejected``. Both tables change together. Repeating an import
    changes nothing; one dated before the latest change is refused.
    """
    wh.create_table("shop_history", HISTORY_SCHEMA)
    wh.create_table("shop_history_rejected", REJECTED_SCHEMA)
    history, rejected = wh.read("shop_history"), wh.read("shop_history_rejected")
    latest = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    if latest and latest > day:
        raise ValueError(f"shops valid from {day} can't be imported after those of {latest}")
    unclear = shops_with_differing_rows(shops).withColumn("import_day", F.lit(day))
    kept = rejected.where(F.col("import_day") != F.lit(day)).unionByName(unclear)
    wh.switch([wh.stage("shop_history", next_versions(history, shops, day)), wh.stage("shop_history_rejected", kept)])
    if number := wh.read("shop_history_rejected").where(F.col("import_day") == F.lit(day)).count():
        log.warning("import of %s: %d differing rows set aside in shop_history_rejected", day, number)


_CLEAN = ", ".join(f"replace({c}, '''', '') AS {c}" if c in QUOTED_COLUMNS else c for c in SHOP_COLUMNS)
_COLUMNS = ", ".join(SHOP_COLUMNS)

TRACK_SHOP_HISTORY_SQL = f"""
WITH imported AS (SELECT DISTINCT {_CLEAN} FROM shop_staged),
unclear AS (SELECT shop_id FROM imported GROUP BY shop_id HAVING count(*) > 1),
clear AS (SELECT * FROM imported WHERE shop_id NOT IN (FROM unclear)),
same AS (SELECT {_COLUMNS} FROM shop_info INTERSECT SELECT {_COLUMNS} FROM clear),
kept AS (SELECT shop_id FROM same UNION FROM unclear),
versions AS (
  SELECT {_COLUMNS}, DATE '2015-10-01' AS valid_from,
         CASE WHEN shop_id NOT IN (FROM kept) THEN DATE '2016-07-01' END AS valid_to FROM shop_info
  UNION ALL
  SELECT {_COLUMNS}, DATE '2016-07-01', NULL FROM clear WHERE shop_id NOT IN (FROM kept)
)
SELECT v.*, (SELECT count(*) FROM user_pay p WHERE p.shop_id = v.shop_id AND CAST(p.time_stamp AS DATE) >= v.valid_from
             AND CAST(p.time_stamp AS DATE) < coalesce(v.valid_to, DATE '9999-12-31')) AS pay_count
FROM versions v
"""


def track_shop_history(
    spark: SparkSession, tables: str, warehouse: Warehouse | str | None = None,
    first_day: str = "2015-10-01", import_day: str = "2016-07-01",
) -> DataFrame:
    """Every version of each shop's record with its dates and the payments made while it held.

    An empty history begins with the shop table, valid from ``first_day``. The
    staged shops are then imported as of ``import_day``.
    """
    wh = warehouse_for(spark, "track_shop_history", warehouse)
    if not wh.exists("shop_history") or wh.read("shop_history").isEmpty():
        import_shops(wh, read_table(spark, tables, "shop_info"), dt.date.fromisoformat(first_day))
    import_shops(wh, clean_staged_shops(read_table(spark, tables, "shop_staged")), dt.date.fromisoformat(import_day))
    return payments_per_version(wh.read("shop_history"), read_table(spark, tables, "user_pay"))
