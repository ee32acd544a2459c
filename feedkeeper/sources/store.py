"""A folder of versioned tables and append-only logs.

Merged tables are written as a new version in a fresh folder, never over the
version being read; the previous version stays readable until the new one is
complete, and a small pointer log names the versions.  Logs (quarantine
entries, run events, raw archive) are only appended to.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedkeeper.session import fresh_location

POINTERS = "_versions"
#: Session setting: a folder on shared storage where jobs keep their tables from one call to the next.
STORE_CONF = "spark.feedkeeper.store"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._last_version = 0

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def next_version(self) -> int:
        """A version number above those of earlier runs on this folder."""
        self._last_version = max(self._last_version + 1, int(time.time() * 1000))
        return self._last_version

    def write_version(self, name: str, df: DataFrame, version: int | None = None,
                      partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a version of ``name`` and record it; returns its folder.

        Every write has a folder of its own, so a version written again (a
        replayed micro-batch) never touches the files that are being read; the
        last folder written counts.
        """
        if version is None:
            version = self.next_version()
        path = f"{self.path(name)}/v{version:015d}-{self.run_id()}"
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        pointer = self.spark.createDataFrame([(int(version), time.time_ns(), path)],
                                             "version bigint, written bigint, path string")
        pointer.write.mode("append").parquet(f"{self.path(name)}/{POINTERS}")
        return path

    def latest(self, name: str, before: int | None = None) -> str | None:
        """Folder of the newest recorded version (older than ``before`` if given)."""
        try:
            p = self.spark.read.parquet(f"{self.path(name)}/{POINTERS}")
        except AnalysisException:
            return None
        if before is not None:
            p = p.where(F.col("version") < before)
        row = p.orderBy(F.col("version").desc(), F.col("written").desc()).select("path").first()
        return row["path"] if row else None

    def read_latest(self, name: str, schema: str, before: int | None = None) -> DataFrame | None:
        path = self.latest(name, before)
        return None if path is None else self.spark.read.schema(schema).parquet(path)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def read(self, name: str, schema: str | StructType) -> DataFrame:
        """Read an appended log; an absent log reads as empty."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    @staticmethod
    def run_id() -> str:
        return uuid.uuid4().hex


def job_store(spark: SparkSession, name: str) -> TableStore:
    """The lasting store ``name`` below the folder in ``STORE_CONF``; a new one where that is not set."""
    root = spark.conf.get(STORE_CONF, None)
    return TableStore(spark, f"{root.rstrip('/')}/{name}" if root else fresh_location(spark, name))
