"""Import of a relational table over JDBC in parallel ranges of a numeric key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_in_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read a whole database table, one task per range of ``column``.

    ``lower`` and ``upper`` only set the width of the ranges: the first also
    takes NULL and smaller keys, the last all greater ones.
    """
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=num_partitions,
        properties=properties or {},
    )
