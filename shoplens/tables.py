"""Table schemas and where jobs find their tables.

A table folder holds one Parquet file or folder per table, ``NAME.parquet``.
Alternatively ``catalog:DB`` names a catalog database whose tables are read
as ``DB.NAME`` (for example a warehouse loaded by the file jobs).
Schemas are fixed and bound by name; nothing is inferred from text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHOP_COLUMNS = [
    "shop_id",
    "city_name",
    "location_id",
    "per_pay",
    "score",
    "comment_cnt",
    "shop_level",
    "cate_1_name",
    "cate_2_name",
    "cate_3_name",
]

SHOP_SCHEMA = T.StructType(
    [
        T.StructField("shop_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("location_id", T.IntegerType()),
        T.StructField("per_pay", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("comment_cnt", T.IntegerType()),
        T.StructField("shop_level", T.IntegerType()),
        T.StructField("cate_1_name", T.StringType()),
        T.StructField("cate_2_name", T.StringType()),
        T.StructField("cate_3_name", T.StringType()),
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("time_stamp", T.TimestampNTZType()),
    ]
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)

CITY_CODE_SCHEMA = T.StructType(
    [T.StructField("city_name", T.StringType()), T.StructField("city_code", T.StringType())]
)

COUNTER_TOTAL_SCHEMA = T.StructType(
    [T.StructField("counter_key", T.StringType()), T.StructField("total", T.StringType())]
)


CATALOG_PREFIX = "catalog:"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of a table folder, or of a catalog database given as ``catalog:DB``."""
    if folder.startswith(CATALOG_PREFIX):
        return spark.table(f"{folder[len(CATALOG_PREFIX):]}.{name}")
    return spark.read.parquet(table_path(folder, name))
