"""Persisted tables of the pipeline (raw, quarantine, staging, marts, logs).

Two kinds of table, both plain Parquet folders on shared storage:

* append-only (raw fires and observations, quarantine, run log, alerts):
  new rows are appended; loads append only keys not yet present, so a replay
  adds nothing;
* versioned (merged raw tables, staging, marts): each write goes to a new
  ``v=NNNNNN`` folder and readers take the newest folder whose write
  committed (a marker file is added once the write job has finished). A
  table is never overwritten while it is read, and a failed write leaves the
  previous version in place.

One writer at a time is assumed; there is no transaction log.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from terrapulse.session import work_root

_VERSION_PREFIX = "v="
# Written after a version's files are complete; clusters may turn _SUCCESS off.
_COMMIT_MARKER = "_COMMITTED"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _committed(self, folder: str) -> bool:
        return self._fs.exists(self._Path(f"{folder}/{_COMMIT_MARKER}"))

    # ----------------------------------------------------------- versioned

    def _folders(self, name: str) -> list[int]:
        """Numbers of all version folders, those of failed writes included."""
        base = self._Path(self.path(name))
        if not self._fs.exists(base):
            return []
        leaves = [s.getPath().getName() for s in self._fs.listStatus(base) if s.isDirectory()]
        return sorted(int(leaf[len(_VERSION_PREFIX):]) for leaf in leaves
                      if leaf.startswith(_VERSION_PREFIX))

    def versions(self, name: str) -> list[int]:
        return [v for v in self._folders(name)
                if self._committed(f"{self.path(name)}/{_VERSION_PREFIX}{v:06d}")]

    def latest(self, name: str) -> DataFrame | None:
        """The newest committed version of a versioned table, or None."""
        v = self.versions(name)
        if not v:
            return None
        return self.spark.read.parquet(f"{self.path(name)}/{_VERSION_PREFIX}{v[-1]:06d}")

    def publish(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write a new version and return it read back from storage."""
        nxt = max(self._folders(name), default=0) + 1
        target = f"{self.path(name)}/{_VERSION_PREFIX}{nxt:06d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        self._fs.create(self._Path(f"{target}/{_COMMIT_MARKER}")).close()
        return self.spark.read.parquet(target)

    # --------------------------------------------------------- append-only

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._Path(self.path(name)))

    def read(self, name: str) -> DataFrame | None:
        """An append-only table, or None before its first append."""
        if not self.exists(name):
            return None
        schema = self.spark.read.text(f"{self.path(name)}-schema", wholetext=True).first()[0]
        return self.spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(self.path(name))

    def _keep_schema(self, name: str, df: DataFrame) -> None:
        # A first write without rows may leave no file to take the columns from.
        if not self.exists(f"{name}-schema"):
            self.spark.createDataFrame([(df.schema.json(),)], "schema string").coalesce(1).write.text(
                f"{self.path(name)}-schema")

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        self._keep_schema(name, df)
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def replace_partitions(self, name: str, df: DataFrame, partition: str) -> None:
        """Overwrite the partitions that ``df`` has rows in and leave the others alone.

        ``df`` is stored first: it may read the table, and a partition must not
        vanish before its new rows exist.
        """
        ready = materialize(df, f"{work_root(self.spark, 'partitions')}/table")
        self._keep_schema(name, ready)
        (ready.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition).parquet(self.path(name)))


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write a frame to a new Parquet folder and read it back (lineage cut).

    Used where one computed table feeds many downstream aggregates: they read
    columnar files instead of re-running its plan. ``folder`` must not exist;
    take it from the shared work folder so executors and retries can read it.
    """
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)
