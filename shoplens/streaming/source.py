"""Reading the payment topic as a stream."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.messages import TOPIC
from shoplens.tables import MESSAGE_SCHEMA

# One-second micro-batches, the pace of the live counters.
LIVE_TRIGGER = {"processingTime": "1 second"}
# Process everything available now, in as many batches as needed, then stop.
CATCH_UP_TRIGGER = {"availableNow": True}


def read_topic_folder(spark: SparkSession, folder: str, glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages landed as Parquet files in ``folder`` (``key, value, topic,
    partition, offset, timestamp``). New files are picked up as they arrive;
    ``glob`` restricts which file names count. Files delivered late count
    however old they are."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFileAge", "36500d")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_topic_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A message table, one Parquet file or a folder of files, read as a stream.

    A folder, empty or not yet created, is watched for new files; a single
    file is read through its parent folder restricted to that file name.
    """
    path = path.rstrip("/")
    try:
        files = spark.read.schema(MESSAGE_SCHEMA).parquet(path).inputFiles()
    except AnalysisException:
        files = []  # not there yet: watch it as a folder
    name = path.rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        parent = path.rsplit("/", 1)[0] if "/" in path else "."
        return read_topic_folder(spark, parent, glob=name, max_files_per_trigger=max_files_per_trigger)
    return read_topic_folder(spark, path, max_files_per_trigger=max_files_per_trigger)


def read_kafka_topic(spark: SparkSession, servers: str, topic: str = TOPIC,
                     starting_offsets: str = "latest", options: dict | None = None) -> DataFrame:
    """Messages of a Kafka topic in the same shape as :func:`read_topic_folder`.

    Offsets are tracked by the query's checkpoint, not committed to Kafka.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .options(**(options or {}))
        .load()
    )
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
    )


def start_with_state_partitions(writer, spark: SparkSession, state_partitions: int | None):
    """Start a stream whose state is split into ``state_partitions`` parts.

    A stateful stream fixes its number of state partitions at its first
    start, from ``spark.sql.shuffle.partitions``, and keeps it in the
    checkpoint. Batch jobs on a large cluster want many shuffle partitions
    and a one-second stream wants few, so the setting is applied only while
    the stream starts (the query copies the session's settings then) and
    restored afterwards. ``None`` keeps the session's value.
    """
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)
