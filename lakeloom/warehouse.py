"""A layered Parquet warehouse with atomic, versioned table replacement.

Each table lives in ``<root>/<layer>/<name>/`` as numbered version folders.
A write goes to a new version folder; the version becomes current only when
Spark has committed it (its ``_SUCCESS`` marker exists). Readers always take
the newest committed version, so a failed or interrupted write leaves the
previous table readable, and a merge can read the current version while it
writes the next one. This stands in for ``MERGE INTO``, which plain Parquet
tables do not support; with a table format such as Delta or Iceberg the same
jobs would call ``DataFrame.mergeInto`` instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class Warehouse:
    """Bronze, silver and gold tables below one root folder (any Hadoop file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(self.root).getFileSystem(self._conf)
        self.row_counts: dict[str, int] = {}

    def _path(self, *parts: str):
        return self._jvm.org.apache.hadoop.fs.Path("/".join((self.root,) + parts))

    def _versions(self, table: str, committed: bool = True) -> list[int]:
        """Numbers of the table's versions; with ``committed`` false, also those whose write failed."""
        base = self._path(*table.split("."))
        if not self._fs.exists(base):
            return []
        out = []
        for status in self._fs.listStatus(base):
            name = status.getPath().getName()
            if name.startswith("v") and name[1:].isdigit():
                if not committed or self._fs.exists(self._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    out.append(int(name[1:]))
        return sorted(out)

    def location(self, table: str) -> str | None:
        versions = self._versions(table)
        if not versions:
            return None
        return f"{self.root}/{table.replace('.', '/')}/v{versions[-1]:08d}"

    def exists(self, table: str) -> bool:
        return self.location(table) is not None

    def read(self, table: str) -> DataFrame:
        loc = self.location(table)
        if loc is None:
            raise KeyError(f"table {table} does not exist in {self.root}")
        return self.spark.read.parquet(loc)

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Replace ``table`` with ``df`` atomically; returns the committed table.

        The row count is gathered by an observation during the write, so no
        second pass over the data is made; it is kept in ``row_counts``. A failed
        write leaves its folder behind, so the next one takes a number beyond it.
        """
        versions = self._versions(table, committed=False)
        nxt = (versions[-1] + 1) if versions else 1
        loc = f"{self.root}/{table.replace('.', '/')}/v{nxt:08d}"
        obs = Observation(f"rows_{table.replace('.', '_')}_{nxt}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(loc)
        self.row_counts[table] = int(obs.get["rows"])
        return self.spark.read.parquet(loc)

    def write_versions(self, table: str, df: DataFrame, by: str, values: Sequence[int]) -> None:
        """Replace ``table`` once per value of ``by``, in the order of ``values``, each time with that value's rows.

        Spark writes all rows in one job, in a folder per value; each folder then becomes
        a version and gets its marker. A value without rows gives an empty version.
        """
        staged = f"staged-{uuid.uuid4().hex}"
        base = table.replace(".", "/")
        df.hint("rebalance", by).write.partitionBy(by).parquet(f"{self.root}/{base}/{staged}")
        nxt = max(self._versions(table, committed=False), default=0) + 1
        for value in values:
            rows, version = self._path(base, staged, f"{by}={value}"), self._path(base, f"v{nxt:08d}")
            if not self._fs.exists(rows):
                self.write(table, self.spark.createDataFrame([], df.drop(by).schema))
            elif self._fs.rename(rows, version):
                self._fs.create(self._jvm.org.apache.hadoop.fs.Path(version, "_SUCCESS")).close()
            else:
                raise OSError(f"{rows} could not be moved to {version}")
            nxt += 1

    def create_if_absent(self, table: str, schema: StructType) -> DataFrame:
        """``CREATE TABLE IF NOT EXISTS``: an empty committed version with ``schema``."""
        if not self.exists(table):
            self.write(table, self.spark.createDataFrame([], schema))
        return self.read(table)
