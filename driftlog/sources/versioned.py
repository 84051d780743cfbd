"""A Parquet table kept as numbered, immutable versions.

Plain Parquet has no MERGE, so a table that is upserted keeps each result as
a new version folder ``v=<n>``; readers take the newest complete one (it has
a ``_SUCCESS`` marker). Writing version n again replaces it, so replaying a
step that writes a known version number is idempotent.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, root, root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _numbers(self) -> list[int]:
        """All version numbers, newest first, complete or not."""
        _, root, fs = self._fs()
        names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
        return sorted((int(m.group(1)) for m in map(_VERSION.match, names) if m), reverse=True)

    def _complete(self, version: int) -> bool:
        jvm, _, fs = self._fs()
        return fs.exists(jvm.org.apache.hadoop.fs.Path(self.path(version), "_SUCCESS"))

    def versions(self) -> list[int]:
        return [v for v in reversed(self._numbers()) if self._complete(v)]

    def latest(self, before: int | None = None) -> int | None:
        """The newest complete version, of those below ``before`` if given."""
        return next((v for v in self._numbers() if (before is None or v < before) and self._complete(v)), None)

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:010d}"

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest() if version is None else version
        if version is None or not self._complete(version):
            return None
        return self.spark.read.parquet(self.path(version))

    def write(self, df: DataFrame, version: int) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(version))
        return self.spark.read.parquet(self.path(version))

    def commit(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return it as read back."""
        latest = self.latest()
        return self.write(df, 1 if latest is None else latest + 1)
