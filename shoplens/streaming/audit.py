"""Checking a counter store against the state of the stream that feeds it, and rebuilding it.

Spark saves every counter in the stream's checkpoint. A store that was
restored from a backup, damaged or deleted can be made whole from there
without reading the topic again. The checkpoint is only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.streaming.stores import CounterTable, payment_counters


def saved_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The counters as the stream last saved them: its key columns and ``total``."""
    return spark.read.format("statestore").load(checkpoint).select("key.*", F.col("value.count").alias("total"))


def last_batch(spark: SparkSession, checkpoint: str) -> int:
    """The last batch whose state the checkpoint holds."""
    return spark.read.format("state-metadata").load(checkpoint).agg(F.max("maxBatchId")).first()[0]


def differing_counters(store: CounterTable, checkpoint: str) -> DataFrame:
    """``saved_total, store_total`` of every counter, by its key columns, whose two totals differ; null where one side lacks it."""
    saved = payment_counters(store.rows_to_write(saved_totals(store.spark, checkpoint))).withColumnRenamed("total", "saved_total")
    stored = store.totals().withColumnRenamed("total", "store_total")
    both = saved.join(stored, store.key_columns, "full")
    return both.where(~F.col("saved_total").eqNullSafe(F.col("store_total")))


def rebuild_store(store: CounterTable, checkpoint: str) -> None:
    """Make ``store`` hold exactly the saved totals; the stream can go on writing to it.

    Stop the stream first, so that the store isn't behind when it starts again.
    """
    store.restore(saved_totals(store.spark, checkpoint), last_batch(store.spark, checkpoint))
