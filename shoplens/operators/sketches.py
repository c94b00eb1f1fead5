"""Approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the number of buckets of the HyperLogLog sketch (Apache DataSketches).
# At 2^14 buckets the relative standard error is about 0.8%, so a 5% miss is
# about six standard deviations away. Small sets are kept as exact coupon
# lists, so a shop with a handful of payers is counted exactly; a full sketch
# is a fixed ~8 KB whatever the number of payers, and sketches merge map-side.
DEFAULT_LG_BUCKETS = 14


def approx_distinct_payers_per_shop(pays: DataFrame, lg_buckets: int = DEFAULT_LG_BUCKETS) -> DataFrame:
    """``shop_id, payers_estimate``: estimated distinct paying users per shop.

    NULL user ids are not counted, so a shop whose payments all lack a user
    gets 0; repeated payments change nothing.
    """
    sketch = F.hll_sketch_agg("user_id", lg_buckets)
    return (
        pays.where(F.col("shop_id").isNotNull())
        .groupBy("shop_id")
        .agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("payers_estimate"))
    )
