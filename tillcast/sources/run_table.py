"""Append-only Parquet tables that commit each run atomically."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillcast.schemas import TEXT
from tillcast.sources.inputs import empty_dataframe
from tillcast.sources.locations import Location, unique_name

_PREFIX = "run_id="


class RunTable:
    """A directory of ``run_id=<id>`` partitions that any Parquet reader or file stream can consume.

    Each run is written to a hidden staging directory and renamed into place. Readers never see a partial run, provided
    that directory renames are atomic. Appends are idempotent: a restarted writer skips runs that already exist.
    """

    def __init__(self, folder: Location, schema: StructType):
        self.folder = folder
        self.schema = schema

    def runs(self) -> list[str]:
        """Return the sorted IDs of the stored runs."""
        return _list_run_ids(self.folder)

    def has(self, run_id: str) -> bool:
        return self._folder_of(run_id).exists()

    def read(self, run_ids: Iterable[str] | None = None) -> DataFrame:
        """Read the given runs (all by default), including the ``run_id`` partition column."""
        schema = StructType([*self.schema, StructField("run_id", TEXT)])
        folders = [self.folder] if run_ids is None else map(self._folder_of, run_ids)
        paths = [folder.path for folder in folders if folder.exists()]
        if not paths:
            return empty_dataframe(self.folder.spark, schema)
        return (
            self.folder.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def append(self, run_id: str, df: DataFrame) -> DataFrame:
        """Append a run unless it already exists, and return its stored rows."""
        if not self.has(run_id):
            staging_dir = self.folder / unique_name("_staging/attempt")
            df.select(self.schema.names).write.parquet(staging_dir.path)
            staging_dir.publish_as(self._folder_of(run_id))
        return self.read([run_id]).drop("run_id")

    def append_runs(self, df: DataFrame) -> list[str]:
        """Append all rows whose ``run_id`` is not stored yet in a single write, and return the new run IDs."""
        new_runs_df = df.filter(~F.col("run_id").isin(self.runs())).select(
            *self.schema.names, "run_id"
        )
        staging_dir = self.folder / unique_name("_staging/attempt")
        # The rebalance hint coalesces small runs and splits large ones across tasks.
        new_runs_df.hint("rebalance", "run_id").write.partitionBy("run_id").parquet(
            staging_dir.path
        )
        new_run_ids = _list_run_ids(staging_dir)
        for run_id in new_run_ids:
            (staging_dir / f"{_PREFIX}{run_id}").publish_as(self._folder_of(run_id))
        return new_run_ids

    def _folder_of(self, run_id: str) -> Location:
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", run_id):
            raise ValueError(
                f"a run id may hold only letters, digits, '_', '.' and '-': {run_id!r}"
            )
        return self.folder / f"{_PREFIX}{run_id}"


def _list_run_ids(folder: Location) -> list[str]:
    return [
        name.removeprefix(_PREFIX)
        for name in folder.names()
        if name.startswith(_PREFIX)
    ]
