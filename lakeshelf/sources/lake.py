"""Layered lake storage: bronze, silver, gold and mart tables under one root."""

from __future__ import annotations

import hashlib
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeshelf.session import run_folder, shared_dir
from lakeshelf.sources.files import parquet_overwrite, parquet_scan

LAYERS = ("bronze", "silver", "gold", "marts", "quarantine", "reports", "state", "stream")
_MARK = "_current-"


@dataclass(frozen=True)
class Lake:
    """Tables addressed as ``<root>/<layer>/<table>``.

    Every write replaces the whole table by writing a new version folder
    ``v-<id>`` and then committing it: an empty marker file
    ``_current-<time>-<version>`` is created next to it (file creation is
    atomic), and readers take the newest marker.  The time is that of the
    commit, so of two overlapping writes the one that ends last wins, and every
    read looks for the newest commit of any writer.  A DataFrame still reading
    the previous version keeps a consistent snapshot, a job never writes into
    the folder it reads, and a write that fails before its marker exists
    leaves the previous version in force, so rerunning recovers.  ``write``
    returns the new version read back, which cuts the lineage that produced
    it.  Replaced versions stay on disk; nothing here deletes them.
    """

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "lake") -> "Lake":
        """A new, empty lake below the session's shared folder."""
        return cls(spark, run_folder(spark, purpose))

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Lake") -> "Lake":
        """The lake that belongs to a landing folder, below the session's
        shared folder; a lake is returned as it is."""
        if isinstance(source, Lake):
            return source
        name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
        return cls(spark, f"{shared_dir(spark)}/lakeshelf/lake-{name}")

    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def _hadoop(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def _newest_mark(self, layer: str, table: str) -> tuple[int, str] | None:
        """Commit time and version of the newest commit."""
        fs, pattern = self._hadoop(f"{self.table_dir(layer, table)}/{_MARK}*")
        marks = fs.globStatus(pattern)
        names = [m.getPath().getName() for m in marks] if marks else []
        if not names:
            return None
        _, stamp, version = max(names).split("-", 2)
        return int(stamp), version.replace("+", "/")

    def path(self, layer: str, table: str) -> str:
        """Folder of the table's committed version."""
        newest = self._newest_mark(layer, table)
        if newest is None:
            raise FileNotFoundError(f"no committed version of {layer}/{table}")
        return f"{self.table_dir(layer, table)}/{newest[1]}"

    def read(self, layer: str, table: str) -> DataFrame:
        return parquet_scan(self.spark, self.path(layer, table))

    def save(self, df: DataFrame, layer: str, table: str,
             partition_by: list[str] | None = None) -> str:
        """Write a version that nobody reads before it is published."""
        version = f"v-{uuid.uuid4().hex}"
        parquet_overwrite(df, f"{self.table_dir(layer, table)}/{version}", partition_by)
        return version

    def publish(self, layer: str, table: str, version: str) -> None:
        """Make a saved version the current one, or one partition folder of it,
        ``<version>/<column>=<value>``, which is then a table without that column."""
        newest = self._newest_mark(layer, table)
        stamp = max(time.time_ns(), newest[0] + 1 if newest else 0)
        fs, mark = self._hadoop(f"{self.table_dir(layer, table)}/{_MARK}{stamp:020d}-{version.replace('/', '+')}")
        if not fs.createNewFile(mark):
            raise FileExistsError(f"{mark} exists already; {layer}/{table} was not replaced")

    def write(self, df: DataFrame, layer: str, table: str,
              partition_by: list[str] | None = None) -> DataFrame:
        version = self.save(df, layer, table, partition_by)
        self.publish(layer, table, version)
        return parquet_scan(self.spark, f"{self.table_dir(layer, table)}/{version}")

    def exists(self, layer: str, table: str) -> bool:
        return self._newest_mark(layer, table) is not None
