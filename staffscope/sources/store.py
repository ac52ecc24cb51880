"""Versioned Parquet tables with atomic replace.

Each table is a folder of versions ``v00000001-<run>``; a version counts once
Spark's job commit has written its ``_SUCCESS`` marker. Readers take the
highest committed version, so they see either the old or the new content,
never a mix. A writer stopped half-way leaves an uncommitted folder that
readers ignore; running it again writes a fresh version with the same
content, because every writer here is a pure function of its inputs.

Paths go through Hadoop's FileSystem API, so the same code works on a local
disk, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from staffscope.sources.scratch import shared_folder

_VERSION = re.compile(r"^v(\d{8})-[0-9a-f]+$")


class TableStore:
    """A folder of versioned tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # file system helpers -------------------------------------------------------
    def _fs(self, path: str):
        return self._Path(path).getFileSystem(self._conf)

    def _exists(self, path: str) -> bool:
        return self._fs(path).exists(self._Path(path))

    def _children(self, path: str) -> list[str]:
        if not self._exists(path):
            return []
        return [s.getPath().getName() for s in self._fs(path).listStatus(self._Path(path)) if s.isDirectory()]

    # versions ------------------------------------------------------------------
    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def committed_versions(self, table: str) -> list[tuple[int, str]]:
        base = self.table_path(table)
        out = []
        for name in self._children(base):
            m = _VERSION.match(name)
            if m and (self._exists(f"{base}/{name}/_SUCCESS") or self._exists(f"{base}/{name}/_COMMITTED")):
                out.append((int(m.group(1)), f"{base}/{name}"))
        return sorted(out)

    def latest_path(self, table: str) -> str | None:
        versions = self.committed_versions(table)
        return versions[-1][1] if versions else None

    def read(self, table: str) -> DataFrame | None:
        path = self.latest_path(table)
        return None if path is None else self.spark.read.parquet(path)

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version of ``table`` and return its path."""
        versions = self.committed_versions(table)
        number = versions[-1][0] + 1 if versions else 1
        path = f"{self.table_path(table)}/v{number:08d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path


    def write_many(self, name: str, parts: dict[str, DataFrame]) -> str:
        """Write several tables as one version of ``name``, committed together.

        Each part is written under the version folder; a ``_COMMITTED`` marker
        created last makes the version visible, so readers never see some
        parts updated and others not.
        """
        versions = self.committed_versions(name)
        number = versions[-1][0] + 1 if versions else 1
        path = f"{self.table_path(name)}/v{number:08d}-{uuid.uuid4().hex[:12]}"
        for part, df in parts.items():
            df.write.mode("errorifexists").parquet(f"{path}/{part}")
        self._fs(path).create(self._Path(f"{path}/_COMMITTED")).close()
        return path

    def read_part(self, name: str, part: str) -> DataFrame | None:
        path = self.latest_path(name)
        return None if path is None else self.spark.read.parquet(f"{path}/{part}")


def default_store_root(spark: SparkSession, source_dir: str, purpose: str) -> str:
    """A stable folder for outputs derived from ``source_dir``, under the cluster's
    shared checkpoint folder (``spark.checkpoint.dir``)."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_folder(spark)}/staffscope/{purpose}/{digest}"
