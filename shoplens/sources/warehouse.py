"""Warehouse tables with atomic replacement.

A table is a catalog table over a Parquet folder. Replacing its contents
writes a new folder and then repoints the table at it with one
``ALTER TABLE ... SET LOCATION``: readers see either the old rows or the new
ones, never a half-written mix, and a failed load leaves the old rows in
place. Loading the same input twice leaves the same rows, not twice as many.

Several tables can be replaced as one unit: all new folders are written
first, then the tables are repointed one right after the other, and back
again if one of them refuses.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.folders import finished_folders
from shoplens.tables import EVENT_SCHEMA, SHOP_SCHEMA

log = logging.getLogger("shoplens.warehouse")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Staged(NamedTuple):
    """Rows written for ``table`` that it doesn't show yet."""

    table: str
    folder: str
    schema: T.StructType


class Warehouse:
    """Tables of one database whose data lives under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "shop_dw"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_database'")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def _new_folder(self, table: str) -> str:
        return f"{self.root}/{table}/load-{uuid.uuid4().hex[:12]}"

    def create_table(self, table: str, schema: T.StructType) -> None:
        """Create ``table`` with ``schema`` if it does not exist yet (empty)."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl(schema)}) USING parquet "
            f"LOCATION '{self.root}/{table}/empty'"
        )

    def create_shop_tables(self) -> None:
        """Create the three warehouse tables, empty, if they are missing:
        ``shop_info``, ``user_pay`` and ``user_view`` with their fixed schemas."""
        self.create_table("shop_info", SHOP_SCHEMA)
        self.create_table("user_pay", EVENT_SCHEMA)
        self.create_table("user_view", EVENT_SCHEMA)

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def location(self, table: str) -> str:
        """The folder that ``table`` shows."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}")
        return described.where("col_name = 'Location'").first()["data_type"]

    def _repoint(self, table: str, folder: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{folder}'")
        self.spark.sql(f"REFRESH TABLE {self.name(table)}")

    def switch(self, staged: Sequence[Staged]) -> None:
        """Let the tables show their staged rows, all of them or none.

        Missing tables are created. If a table has other columns or can't be
        repointed, those already repointed go back to their old rows. (A driver that is
        lost between two of these short steps leaves the rest to the next load.)
        """
        for table, _, schema in staged:
            self.create_table(table, schema)
            there = self.read(table).columns
            if there != schema.names:
                raise ValueError(f"table {table} has the columns {there}, not {schema.names}")
        before = {s.table: self.location(s.table) for s in staged} if len(staged) > 1 else {}
        done = []
        try:
            for table, folder, _ in staged:
                done.append(table)
                self._repoint(table, folder)
        except Exception:
            for table in done:
                if table in before:
                    self._repoint(table, before[table])
            raise

    def stage(self, table: str, rows: DataFrame) -> Staged:
        """Write the next contents of ``table`` without showing them."""
        folder = self._new_folder(table)
        rows.write.mode("errorifexists").parquet(folder)
        return Staged(table, folder, rows.schema)

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace the contents of ``table`` with ``rows`` in one commit."""
        self.switch([self.stage(table, rows)])
        return self.read(table)

    def replaced_loads(self, table: str) -> list[str]:
        """Folders of earlier loads that ``table`` no longer shows, for the warehouse's owner to remove.

        Wait until the queries that began before the last load have ended.
        """
        shown = self.location(table)
        loads = sorted(name for name in finished_folders(self.spark, f"{self.root}/{table}") if name.startswith("load-"))
        return [f"{self.root}/{table}/{name}" for name in loads if name not in shown]

    def stage_parsed(
        self, parsed: DataFrame, table: str, columns: list[str], quarantine: str | None = None,
        cluster_by: list[str] | None = None,
    ) -> list[Staged]:
        """Write accepted and rejected lines of one parse in a single pass, without showing them (see :meth:`load_parsed`)."""
        folder = self._new_folder(table)
        out = parsed.withColumn("outcome", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))
        if cluster_by:
            out = out.sortWithinPartitions("outcome", *cluster_by)
        out.write.mode("errorifexists").partitionBy("outcome").parquet(folder)
        staged = [Staged(table, f"{folder}/outcome=accepted", T.StructType([parsed.schema[c] for c in columns]))]
        if quarantine:
            schema = T.StructType([parsed.schema[c] for c in ("file_name", "line_no", "line", "reason")])
            staged.append(Staged(quarantine, f"{folder}/outcome=rejected", schema))
        return staged

    def report_rejected(self, table: str, quarantine: str) -> None:
        if rejected := self.rejected_lines(quarantine):
            log.warning("%s: %d lines rejected into %s", table, rejected, quarantine)

    def load_parsed(
        self,
        parsed: DataFrame,
        table: str,
        columns: list[str],
        quarantine: str | None = None,
        cluster_by: list[str] | None = None,
        returned: list[str] | None = None,
    ) -> DataFrame:
        """Write accepted and rejected lines of one parse in a single pass.

        ``parsed`` carries a ``reason`` column (NULL for accepted lines, see
        :mod:`shoplens.sources.lines`). Rows are written once, split by outcome
        into two sub-folders; ``table`` is repointed at the accepted rows
        (its columns are ``columns``) and ``quarantine``, if given, at the
        rejected ones (``file_name, line_no, line, reason``).

        ``cluster_by`` sorts each task's rows by those columns before writing
        (no shuffle), so Parquet's per-row-group minimum and maximum let a
        filter on the first column skip most of the file.

        ``returned`` names other columns of ``parsed`` to return, such as the
        place of each line, which the table itself doesn't have.
        """
        staged = self.stage_parsed(parsed, table, columns, quarantine, cluster_by)
        self.switch(staged)
        if quarantine:
            self.report_rejected(table, quarantine)
        if not returned:
            return self.read(table)
        if self.read(table).isEmpty():
            return self.spark.createDataFrame([], T.StructType([parsed.schema[c] for c in returned]))
        return self.spark.read.parquet(staged[0].folder).select(*returned)

    def rejected_lines(self, quarantine: str) -> int:
        """Number of quarantined lines (answered from Parquet footers)."""
        return self.read(quarantine).count()

    def rejection_summary(self, quarantine: str) -> DataFrame:
        """``reason, lines``: quarantined lines per reason."""
        return self.read(quarantine).groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{table}")
