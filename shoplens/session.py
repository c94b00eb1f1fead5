"""Session settings and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or counter stores put
them under the folder the cluster names in ``spark.checkpoint.dir``: a shared
file system every executor can reach, so a lost executor never takes data
with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job of this library expects; a cluster profile may override any.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Shuffle partitions are sized by AQE at run time: start high on a
    # cluster (spark.sql.shuffle.partitions of a few per core) and let AQE
    # coalesce towards this size and split skewed partitions.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}


def sizing_conf(total_cores: int, largest_shuffle_bytes: int | None = None,
                target_partition_bytes: int = 256 * 1024**2) -> dict:
    """Partition settings for a cluster of ``total_cores`` executor cores.

    Shuffles start with enough partitions for every core to take about three
    waves and for the largest expected shuffle to split into pieces of about
    ``target_partition_bytes``; adaptive execution then coalesces small
    shuffles and splits skewed partitions. File splits are sized the same
    way, so a scan task and a shuffle task hold similar amounts of data and
    fit executor memory with room to spill.
    """
    partitions = 3 * total_cores
    if largest_shuffle_bytes:
        partitions = max(partitions, -(-largest_shuffle_bytes // target_partition_bytes))
    size = f"{target_partition_bytes // 1024**2}m"
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.files.maxPartitionBytes": size,
    }


def build_session(
    app_name: str = "shoplens", master: str | None = None, conf: dict | None = None, ui: bool = False
) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` applied, plus ``conf`` on top.

    The web UI stays off unless ``ui`` is set; batch jobs report through
    their results and the event log.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", str(ui).lower())
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or a folder set with
    ``SparkContext.setCheckpointDir``). An unset folder is an error, because a
    machine-local one would not survive the loss of that machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder such as hdfs:///checkpoints")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder name under the shared folder, unique to one run of ``job``."""
    return f"{shared_folder(spark)}/shoplens/{job}-{uuid.uuid4().hex[:12]}"
