"""The current customer table as a versioned Parquet table with upserts.

Each merge reads the latest committed version, upserts the arriving
snapshots (``merge_snapshots``: newest per customer, ties to the larger
record_id) and writes the result as the next version. A version counts as
committed once Spark's job commit has written its ``_SUCCESS`` marker, so a
run stopped half-way leaves at most an uncommitted folder that readers
ignore and the next merge overwrites. Because the merge is associative,
commutative and idempotent, batches can arrive in any grouping or order, or
twice, and the table ends the same.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnwise.operators.snapshots import merge_snapshots
from churnwise.schema import RECORD_SCHEMA, SNAPSHOT_COLUMNS

SNAPSHOT_SCHEMA = T.StructType([f for f in RECORD_SCHEMA.fields if f.name in SNAPSHOT_COLUMNS])
_PREFIX = "version="


class CurrentCustomerTable:
    """Latest snapshot per customer, stored as numbered versions under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), root, jvm

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        fs, root, jvm = self._fs()
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    found.append(int(name[len(_PREFIX):]))
        return sorted(found)

    def _version_path(self, version: int) -> str:
        return os.path.join(self.path, f"{_PREFIX}{version:08d}")

    def read(self, version: int | None = None) -> DataFrame:
        """The table at ``version`` (default: latest committed); empty if none."""
        versions = self.versions()
        if version is None and not versions:
            return self.spark.createDataFrame([], SNAPSHOT_SCHEMA)
        chosen = versions[-1] if version is None else version
        return self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(self._version_path(chosen))

    def merge(self, arriving: DataFrame) -> int:
        """Upsert ``arriving`` snapshots; returns the new committed version."""
        versions = self.versions()
        merged = merge_snapshots(self.read(), arriving.select(*SNAPSHOT_COLUMNS))
        new_version = (versions[-1] + 1) if versions else 1
        merged.write.mode("overwrite").parquet(self._version_path(new_version))
        return new_version
