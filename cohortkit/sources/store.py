"""Where loads and exports write: versioned folders under a shared root, nothing ever deleted.

A rerun writes a new version next to the old ones; readers take the newest published one. That gives
"a rerun replaces earlier output" without removing files, and a half-written or rejected version never
becomes visible because only published versions are listed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortkit.session import checkpoint_dir
from cohortkit.sources.tables import read_parquet

STORE_CONF = "spark.cohortkit.store"


def new_run_id() -> str:
    """Sortable by time: UTC timestamp with microseconds plus a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def default_root(spark: SparkSession) -> str:
    """``spark.cohortkit.store`` if set, else a folder inside the shared checkpoint folder."""
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root
    return os.path.join(checkpoint_dir(spark), "cohortkit-store")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, empty output folder for one run of a job."""
    return os.path.join(default_root(spark), f"{name}-{new_run_id()}")


def list_folders(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


PUBLISHED = "_PUBLISHED"
SCHEMA = "_SCHEMA.json"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class Store:
    """Versioned tables under one root folder.

    A version becomes visible to readers only when it is published (a marker file in its folder), so a
    load can write its tables, validate the written copies, and publish them together; a load that
    fails validation leaves versions nobody reads.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.pending: list[str] = []

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def versions(self, name: str) -> list[str]:
        """Published versions of a table, oldest first."""
        out = []
        for child in list_folders(self.spark, self.path(name)):
            if child.startswith("version="):
                hpath, fs = _fs(self.spark, os.path.join(self.path(name), child, PUBLISHED))
                if fs.exists(hpath):
                    out.append(child.split("=", 1)[1])
        return sorted(out)

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str] | None = None,
        sort_by: list[str] | None = None,
        publish: bool = True,
    ) -> DataFrame:
        """Write a new version of a table and return it as read back from storage.

        With ``publish=False`` the version waits in :attr:`pending` until :meth:`publish_pending`.
        """
        target = os.path.join(self.path(name), f"version={new_run_id()}")
        out = df
        if partition_by:
            # Range partitioning on the partition columns and then the sort keys: a hot partition value
            # (one field holding a third of all events) is split over several tasks, and each task still
            # writes a few contiguous, sorted files per partition value.
            out = out.repartitionByRange(*partition_by, *(sort_by or []))
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        self._write_text(os.path.join(target, SCHEMA), df.schema.json())
        if publish:
            self._mark(target)
        else:
            self.pending.append(target)
        return read_parquet(self.spark, target, df.schema).select(*[f"`{c}`" for c in df.columns])

    def publish_pending(self) -> None:
        """Publish every version written with ``publish=False``."""
        for target in self.pending:
            self._mark(target)
        self.pending = []

    def _mark(self, target: str) -> None:
        hpath, fs = _fs(self.spark, os.path.join(target, PUBLISHED))
        fs.create(hpath, False).close()

    def _write_text(self, path: str, text: str) -> None:
        hpath, fs = _fs(self.spark, path)
        out = fs.create(hpath, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _read_text(self, path: str) -> str | None:
        hpath, fs = _fs(self.spark, path)
        if not fs.exists(hpath):
            return None
        stream = fs.open(hpath)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def read(self, name: str) -> DataFrame:
        """The newest published version of a table."""
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"no stored table {name} under {self.root}")
        target = os.path.join(self.path(name), f"version={versions[-1]}")
        text = self._read_text(os.path.join(target, SCHEMA))
        if text is None:
            return read_parquet(self.spark, target)
        schema = T.StructType.fromJson(json.loads(text))
        return read_parquet(self.spark, target, schema).select(*[f"`{f.name}`" for f in schema.fields])

    def append(self, df: DataFrame, name: str) -> None:
        """Append rows to an append-only table (no versions)."""
        df.write.mode("append").parquet(self.path(name))

    def read_appended(self, name: str, schema: str) -> DataFrame:
        if not list_folders(self.spark, self.path(name)) and not self._has_files(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def _has_files(self, name: str) -> bool:
        hpath, fs = _fs(self.spark, self.path(name))
        return bool(fs.exists(hpath))


def study_store(spark: SparkSession, folder: str, part: str = "tables") -> Store:
    """The one store of the study in ``folder``: each load adds versions there, and readers take the newest."""
    study = f"{os.path.basename(folder.rstrip('/'))}-{hashlib.sha256(folder.encode()).hexdigest()[:12]}"
    return Store(spark, os.path.join(default_root(spark), "studies", study, part))
