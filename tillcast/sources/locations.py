"""Path and scratch space utilities for the cluster's shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def qualified(self) -> Location:
        """Return the fully qualified location, including its scheme, so the catalog and readers resolve it identically."""
        return Location(self.spark, self._files.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def publish_as(self, target: Location) -> None:
        """Rename this fully written file or directory to ``target``, which must not exist yet."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not publish {self.path} as {target.path}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to this file, which must not exist yet."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a UUID suffix, making it unique across runs and attempts."""
    return f"{prefix}_{uuid.uuid4().hex}"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@cache
def _temporary_folder() -> str:
    return tempfile.mkdtemp(prefix="tillcast-")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session that runs in a single process may leave that setting unset; it then works in a temporary folder.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not is_single_process(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = _temporary_folder()
    return f"{base_dir.rstrip('/')}/tillcast/{unique_name(purpose)}"


def materialize(
    df: DataFrame, purpose: str, write_options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write ``df`` to shared scratch space and read it back, so it is computed once and survives executor loss."""
    path = scratch_folder(df.sparkSession, purpose)
    df.write.options(**write_options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
