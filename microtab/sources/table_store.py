"""Stored tables that grow run by run, each run being applied whole or not at all.

A table is a set of parts, each a folder of Parquet files. A keyed table has one
part for each bucket of its key, and merging into it rewrites only the buckets
that the new rows fall into. An appended table gets one more part in each run.

Every run writes new folders and then one small row file that says which parts
it replaced. Only that file makes them visible. A run that stops before it
leaves the tables as they were, and can simply be repeated under its number. No
file is changed or removed afterwards; parts replaced by later runs stay until
the folder's owner clears them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "run long, table_name string, part long, path string"


class TableStore:
    """Tables below ``folder``, which every executor must reach.

    ``schemas`` names the tables and their columns. ``buckets`` is how many parts
    keyed tables have: so many that one fits a task. It must stay the same for
    the life of a store.
    """

    def __init__(self, spark: SparkSession, folder: str, schemas: Mapping[str, str], buckets: int = 16):
        self.spark, self.folder, self.schemas, self.buckets = spark, folder.rstrip("/"), schemas, buckets

    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMITS).parquet(f"{self.folder}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COMMITS)

    def runs(self) -> list[int]:
        """Numbers of the runs that are stored whole, ascending."""
        return sorted(row.run for row in self._commits().select("run").distinct().collect())

    def parts(self) -> dict[str, dict[int, str]]:
        """Where each part of each table lies now."""
        found: dict[str, dict[int, str]] = {table: {} for table in self.schemas}
        latest = self._commits().where("path IS NOT NULL").groupBy("table_name", "part").agg(F.max_by("path", "run").alias("path"))
        for row in latest.collect():
            found[row.table_name][row.part] = row.path
        return found

    def read_parts(self, table: str, paths: Iterable[str]) -> DataFrame:
        paths = [f"{self.folder}/{path}" for path in paths]
        if not paths:
            return self.spark.createDataFrame([], self.schemas[table])
        return self.spark.read.schema(self.schemas[table]).parquet(*paths)

    def read(self, table: str) -> DataFrame:
        """The table as the last whole run left it; empty before the first."""
        return self.read_parts(table, self.parts()[table].values())

    def begin(self, run: int | None = None) -> "StoreRun":
        """Start run number ``run``, or the next one."""
        return StoreRun(self, max(self.runs(), default=-1) + 1 if run is None else run)


class StoreRun:
    """Changes of one run; other readers see them after :meth:`commit`, this run sees them at once."""

    def __init__(self, store: TableStore, run: int):
        self.store, self.run = store, run
        self.parts = store.parts()
        self.changed: list[tuple[int, str | None, int | None, str | None]] = []
        self.place = f"data/{run}-{uuid.uuid4().hex}"

    def read(self, table: str) -> DataFrame:
        return self.store.read_parts(table, self.parts[table].values())

    def _put(self, table: str, part: int, path: str) -> None:
        self.parts[table][part] = path
        self.changed.append((self.run, table, part, path))

    def split(self, rows: DataFrame, by: str, tables: Iterable[str]) -> DataFrame:
        """Write ``rows`` once, divided by the column ``by``; where it names one of ``tables``, that table gains them.

        Returns the stored rows, for what else the run derives from them.
        """
        rows.write.partitionBy(by).parquet(f"{self.store.folder}/{self.place}/rows")
        stored = self.store.spark.read.schema(rows.schema).parquet(f"{self.store.folder}/{self.place}/rows")
        for table in tables:
            if stored.where(F.col(by) == table).select(by).take(1):
                self._put(table, self.run, f"{self.place}/rows/{by}={table}")
        return stored

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Store ``rows`` as the whole of a small table."""
        path = f"{self.place}/{table}"
        rows.write.parquet(f"{self.store.folder}/{path}")
        self._put(table, 0, path)
        return self.read(table)

    def merge(self, table: str, updates: DataFrame, key: str, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Merge ``updates`` into a keyed table and return the buckets that this rewrote.

        ``combine`` makes the new rows of a key from its old ones and the updates.
        Both have the table's columns. The keys of the updates are looked up first
        only if there are stored rows to merge them with.
        """
        bucket: Column = F.pmod(F.xxhash64(key), F.lit(self.store.buckets))
        touched = [row[0] for row in updates.select(bucket).distinct().collect()] if self.parts[table] else []
        old = self.store.read_parts(table, [self.parts[table][b] for b in touched if b in self.parts[table]])
        merged = combine(old.unionByName(updates.select(old.columns))).select(old.columns)
        path = f"{self.place}/{table}"
        merged.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{self.store.folder}/{path}")
        files = self.store.spark.read.schema(merged.schema).parquet(f"{self.store.folder}/{path}").inputFiles()
        written = {int(re.findall(r"/bucket=(\d+)/", file)[-1]) for file in files}
        for b in written:
            self._put(table, b, f"{path}/bucket={b}")
        return self.store.read_parts(table, [self.parts[table][b] for b in written])

    def commit(self) -> None:
        """Make the run's changes the tables' current state, all at once."""
        rows = self.changed or [(self.run, None, None, None)]
        self.store.spark.createDataFrame(rows, COMMITS).coalesce(1).write.mode("append").parquet(f"{self.store.folder}/commits")
