"""Tables kept as numbered, immutable Parquet versions.

Every write goes to a new, uniquely named version folder and nothing is ever deleted or
overwritten. A version counts only once Spark has written its ``_SUCCESS`` marker, so a
writer that stops half-way leaves the last complete version in place; readers always take
the newest complete version. This gives rerun-safe landing (a rerun
adds a new version instead of rows) on any shared store, through the Hadoop FileSystem API.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_for(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm, fs = _fs_for(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path)))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm, self._fs = _fs_for(spark, self.path)
        self._Path = jvm.org.apache.hadoop.fs.Path

    def _versions(self) -> list[tuple[int, str]]:
        root = self._Path(self.path)
        if not self._fs.exists(root):
            return []
        out = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v=") and is_complete(self.spark, f"{self.path}/{name}"):
                out.append((int(name[2:].split("-", 1)[0]), name))
        return sorted(out)

    def latest(self) -> str | None:
        """Folder of the newest complete version, or None."""
        versions = self._versions()
        return f"{self.path}/{versions[-1][1]}" if versions else None

    def read(self) -> DataFrame | None:
        latest = self.latest()
        return None if latest is None else self.spark.read.parquet(latest)

    def commit(self, df: DataFrame, *partition_by: str) -> str:
        """Write ``df`` as a new version (never over an existing folder) and return its folder."""
        versions = self._versions()
        number = versions[-1][0] + 1 if versions else 1
        target = f"{self.path}/v={number:06d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(target)
        return target
