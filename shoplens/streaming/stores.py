"""Sinks for micro-batch results that are safe to replay.

A micro-batch may be delivered twice (a task or the driver fails after
writing, before committing). Each store therefore writes a batch's rows as
absolute values into a folder named after the batch id, replacing that
folder if it exists: writing a batch twice leaves the same store. Readers
take, per key, the row of the highest batch id.

Stores grow by one small folder per batch that changed anything. A standing
job sets ``compact_every``: the store then folds its batches into a snapshot
that readers start from, and removes the folders that the same job wrote and
an earlier snapshot covers, so a store that runs for years stays small.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.folders import finished_folders, remove_folder

SEED_BATCH = -1
# Counters of the stream itself, kept beside the payment counters: messages read, and those without a readable shop id.
MESSAGES_KEY, SKIPPED_KEY = "messages", "skipped"


def decimal_text(total):
    """Counter text in plain decimal form ('007' becomes '7'); text that is not a number is kept."""
    return F.coalesce(total.try_cast("decimal(38,0)").cast("string"), total.cast("string"))


def payment_counters(rows: DataFrame) -> DataFrame:
    """``rows`` without the counters of the stream itself."""
    if "counter_key" not in rows.columns:
        return rows
    return rows.where(~F.col("counter_key").isin(MESSAGES_KEY, SKIPPED_KEY))


class CounterTable:
    """Counter totals keyed by ``key_columns``, one partition per batch.

    A key column is text unless its type follows its name (``hour timestamp_ntz``).
    With ``opening`` (``counter_key, total`` as decimal text) the store is
    seeded once with those totals, and every written total is the opening
    total plus the stream's count, as decimal text.

    ``total_type`` is the type of the totals; it can be a struct of several.

    With ``compact_every``, each batch whose number is a multiple of it first
    folds the batches before it into a snapshot.
    """

    def __init__(self, spark: SparkSession, path: str, key_columns=("scope", "counter_key"),
                 opening: DataFrame | None = None, compact_every: int | None = None, total_type: str = "bigint"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key_types = dict((c.split(" ", 1) + ["string"])[:2] for c in key_columns)
        self.key_columns = list(self.key_types)
        self.opening = opening
        self.compact_every = compact_every
        self.total_type = "string" if opening is not None else total_type
        # Folders this object wrote, by the last batch they hold.
        self._own_batches: dict[int, str] = {}
        self._own_snapshots: dict[int, str] = {}
        if opening is not None:
            self.key_columns = ["counter_key"]
            seed = opening.select("counter_key", decimal_text(F.col("total")).alias("total"))
            if not self._is_seeded(seed):
                seed.write.mode("overwrite").parquet(self._batch_path(SEED_BATCH))

    def _is_seeded(self, seed: DataFrame) -> bool:
        """Whether the whole seed is there; an interrupted run may have left part of it."""
        try:
            there = self.spark.read.schema(seed.schema).parquet(self._batch_path(SEED_BATCH)).count()
        except AnalysisException:
            return False
        return there == seed.count()

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def _schema(self) -> T.StructType:
        keys = "".join(f"{c} {self.key_types.get(c, 'string')}, " for c in self.key_columns)
        return T.StructType.fromDDL(f"{keys}total {self.total_type}, batch_id bigint")

    def rows_to_write(self, batch: DataFrame) -> DataFrame:
        """The absolute totals a batch of changed counters stores."""
        changed = batch.select(*self.key_columns, "total")
        if self.opening is None:
            return changed
        opening = self.opening.select("counter_key", F.col("total").try_cast("decimal(38,0)").alias("_open"))
        joined = changed.join(opening, "counter_key", "left")
        total = (F.coalesce(F.col("_open"), F.lit(0).cast("decimal(38,0)")) + F.col("total")).cast("string")
        return joined.select("counter_key", total.alias("total"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch's changed counters; idempotent for a given ``batch_id``."""
        if self.compact_every and batch_id and batch_id % self.compact_every == 0:
            self.compact(batch_id - 1)
            self._remove_covered()
        self.rows_to_write(batch).write.mode("overwrite").parquet(self._batch_path(batch_id))
        self._own_batches[batch_id] = self._batch_path(batch_id)

    def _remove_covered(self) -> None:
        """Remove own batch folders and snapshots that the snapshot before the latest makes needless.

        The latest one may be too new for readers that have just begun, so
        what it alone covers stays until the next.
        """
        if len(self._own_snapshots) < 2:
            return
        previous = sorted(self._own_snapshots)[-2]
        for own, covered in ((self._own_batches, previous + 1), (self._own_snapshots, previous)):
            for last in [b for b in own if b < covered]:
                remove_folder(self.spark, own.pop(last))

    def _stored(self) -> DataFrame:
        try:
            return self.spark.read.schema(self._schema()).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], self._schema())

    def history(self) -> DataFrame:
        """Every stored row with its ``batch_id``."""
        return payment_counters(self._stored())

    def _snapshot_root(self) -> str:
        return f"{self.path}_snapshots"

    def _latest_snapshot(self, upto: int | None = None) -> tuple[int | None, DataFrame | None]:
        """The latest finished snapshot, of those that end with batch ``upto`` or earlier if given."""
        found = [int(name.split("=")[1]) for name in finished_folders(self.spark, self._snapshot_root())]
        found = [last for last in found if upto is None or last <= upto]
        if not found:
            return None, None
        schema = T.StructType([f for f in self._schema().fields if f.name != "batch_id"])
        return max(found), self.spark.read.schema(schema).parquet(f"{self._snapshot_root()}/upto={max(found)}")

    def _all_totals(self, upto: int | None = None) -> DataFrame:
        last, snapshot = self._latest_snapshot(upto)
        history = self._stored()
        if upto is not None:
            history = history.where(F.col("batch_id") <= upto)
        if last is not None:
            history = history.where(F.col("batch_id") > last).unionByName(
                snapshot.withColumn("batch_id", F.lit(last).cast("long"))
            )
        latest = F.max_by(F.col("total"), F.col("batch_id")).alias("total")
        return history.groupBy(*self.key_columns).agg(latest)

    def totals(self) -> DataFrame:
        """Current total per key: the value of its latest batch.

        Reading starts from the latest snapshot written by :meth:`compact`
        and adds only the batches after it (their folders are pruned by
        batch id, so older batch files are not read).
        """
        return payment_counters(self._all_totals())

    def message_counts(self) -> dict[str, int]:
        """Messages the stream has read since it first started, and those it skipped for an unreadable shop id."""
        stored = self._all_totals().where(F.col("counter_key").isin(MESSAGES_KEY, SKIPPED_KEY)).collect()
        return {MESSAGES_KEY: 0, SKIPPED_KEY: 0} | {r["counter_key"]: int(r["total"]) for r in stored}

    def compact(self, upto_batch: int) -> DataFrame:
        """Fold every batch up to ``upto_batch`` into a snapshot that readers start from.

        Pass a batch the stream has committed. The snapshot is written once
        per ``upto_batch`` into a folder beside the store; one that an
        interrupted run left unfinished is written again. The batch folders
        it covers are no longer read and may be removed by the store's owner.
        """
        target = f"{self._snapshot_root()}/upto={upto_batch}"
        if f"upto={upto_batch}" not in finished_folders(self.spark, self._snapshot_root()):
            self._all_totals(upto_batch).write.mode("overwrite").parquet(target)
            self._own_snapshots[upto_batch] = target
        return payment_counters(self.spark.read.parquet(target))

    def restore(self, totals: DataFrame, batch_id: int) -> None:
        """Make the store hold exactly ``totals``, as they stood after ``batch_id``."""
        target = f"{self._snapshot_root()}/upto={batch_id}"
        self.rows_to_write(totals).write.mode("overwrite").parquet(target)
        self._own_snapshots[batch_id] = target

    def totals_as_of(self, batch_id: int) -> DataFrame:
        """Totals as they stood after ``batch_id``, if its batches or a snapshot up to it are still there."""
        return payment_counters(self._all_totals(batch_id))


class RankingTable:
    """The top ``k`` shops by running payments, one full ranking per batch.

    A batch holds the shops whose totals changed, with their new totals.
    Totals only grow, so a shop outside the previous top k that did not
    change cannot enter it: the new ranking is the top k of the previous
    ranking and the changed shops. Every batch writes a full ranking, so
    batch N reads only batch N-1's folder: at most k old rows and no
    listing of the history.
    """

    SCHEMA = T.StructType(
        [
            T.StructField("rank", T.IntegerType()),
            T.StructField("shop_id", T.LongType()),
            T.StructField("payments", T.LongType()),
        ]
    )

    def __init__(self, spark: SparkSession, path: str, k: int = 10):
        self.spark = spark
        self.path = path.rstrip("/")
        self.k = k

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.SCHEMA)

    def _history(self) -> DataFrame:
        schema = T.StructType(self.SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
        try:
            return self.spark.read.schema(schema).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def ranking_before(self, batch_id: int) -> DataFrame:
        """The ranking written by the batch before ``batch_id`` (empty for the first)."""
        if batch_id <= 0:
            return self._empty()
        try:
            return self.spark.read.schema(self.SCHEMA).parquet(self._batch_path(batch_id - 1))
        except AnalysisException:
            history = self._history().where(F.col("batch_id") < batch_id)
            latest = history.agg(F.max("batch_id")).first()[0]
            return self._empty() if latest is None else history.where(F.col("batch_id") == latest).drop("batch_id")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        previous = self.ranking_before(batch_id).select("shop_id", "payments")
        merged = batch.select("shop_id", "payments").unionByName(previous)
        best = merged.groupBy("shop_id").agg(F.max("payments").alias("payments"))
        order = Window.orderBy(F.desc("payments"), F.asc("shop_id"))
        ranking = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= self.k)
        ranking.select("rank", "shop_id", "payments").write.mode("overwrite").parquet(self._batch_path(batch_id))

    def current(self) -> DataFrame:
        """The latest ranking."""
        history = self._history()
        latest = history.agg(F.max("batch_id")).first()[0]
        if latest is None:
            return self._empty()
        return self.spark.read.schema(self.SCHEMA).parquet(self._batch_path(latest))


class KeyValueCounterSink:
    """Writes changed counters to an external key-value store from the executors.

    ``client_factory`` is a picklable callable returning a client with a
    ``set_many(mapping)`` method (for Redis, a thin wrapper over ``MSET``);
    each task opens one client and sends its rows in chunks of
    ``chunk_size``. Totals are absolute, so a replayed batch rewrites the
    same values. With ``opening`` totals the written value is the opening
    total plus the stream's count, as in :class:`CounterTable`; seed the
    store with the opening totals once with :meth:`seed`.
    """

    key_columns = ("counter_key",)

    def __init__(self, client_factory, opening: DataFrame | None = None, chunk_size: int = 500):
        self.client_factory = client_factory
        self.opening = opening
        self.chunk_size = chunk_size

    def _send(self, rows: DataFrame) -> None:
        factory, chunk_size = self.client_factory, self.chunk_size

        def send(partition):
            client = None
            chunk = {}
            for row in partition:
                chunk[row["counter_key"]] = str(row["total"])
                if len(chunk) >= chunk_size:
                    client = client or factory()
                    client.set_many(chunk)
                    chunk = {}
            if chunk:
                client = client or factory()
                client.set_many(chunk)
            if client is not None and hasattr(client, "close"):
                client.close()

        rows.select("counter_key", "total").foreachPartition(send)

    def seed(self) -> None:
        """Write the opening totals; call once when the store is created."""
        if self.opening is not None:
            self._send(self.opening)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        changed = batch.where(~F.col("counter_key").isin(MESSAGES_KEY, SKIPPED_KEY)).select("counter_key", "total")
        if self.opening is not None:
            opening = self.opening.select("counter_key", F.col("total").try_cast("decimal(38,0)").alias("_open"))
            total = F.coalesce(F.col("_open"), F.lit(0).cast("decimal(38,0)")) + F.col("total")
            changed = changed.join(opening, "counter_key", "left").select(
                "counter_key", total.cast("string").alias("total")
            )
        self._send(changed)
