"""Snapshot-based Parquet tables with atomic overwrites and upserts."""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.sources.inputs import empty_dataframe
from tillcast.sources.locations import Location, unique_name

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_UNPARTITIONED = "all"
_NULL_PARTITION = "none"


@dataclass
class _Snapshot:
    """The manifest of a table version: partition directories, partition expression and last committed micro-batch ID."""

    version: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    part_of: str | None = None
    batch_id: int | None = None

    @classmethod
    def read(cls, file: Location) -> Self:
        return cls(**json.loads(file.read_text()))


class SnapshotTable:
    """A table that commits changes by writing new data directories, then a small manifest listing the current ones.

    Overwriting Parquet in place loses data if a job fails mid-write, and cannot read from the path it overwrites. Here a
    failure leaves either the old or the new snapshot, and a merge rewrites only the affected partitions. Concurrent
    writers are not supported.

    ``partition_expr`` is a SQL expression for a row's partition, such as its month, with at most a few thousand distinct
    values. Rows are rebalanced before a write to coalesce small partitions and split large ones across tasks; disable
    ``rebalance`` to skip that shuffle if the input is already distributed this way.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType | None = None,
        partition_expr: str | None = None,
        rebalance: bool = True,
    ):
        self.folder = folder
        self.schema = None if schema is None else schema.toNullable()
        self._part_of = partition_expr
        self._rebalance = rebalance
        self._seen: _Snapshot | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed snapshot."""
        return self._current().version > 0

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(_Snapshot(), {})

    def parts(self) -> list[str]:
        """Return the sorted names of the current partitions."""
        return sorted(self._current().parts)

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the plain Parquet directories that currently hold the given partitions (all by default)."""
        dirs = self._current().parts
        return [
            f"{self.folder.path}/{dirs[partition]}"
            for partition in dirs
            if partitions is None or partition in partitions
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) from the current snapshot. Later commits don't affect the result."""
        paths = self.folders(partitions)
        if self.schema is None:
            if not paths:
                raise FileNotFoundError(
                    f"{self.folder.path} holds no rows for {partitions or 'any part'}"
                )
            return self.folder.spark.read.parquet(*paths)
        if not paths:
            return empty_dataframe(self.folder.spark, self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partitions that the rows of ``df`` belong to."""
        if self._part_of is None:
            return [_UNPARTITIONED]
        return [
            row.part for row in self._with_part(df).select("part").distinct().collect()
        ]

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._commit(self._current(), self._write(df))

    def put(self, partition: str, df: DataFrame) -> DataFrame:
        """Overwrite a single partition with ``df`` and return the stored rows."""
        dir_name = self._write_folder(df)
        # Load the snapshot after the write, so it includes any partition that another job committed in the meantime.
        snapshot = self._current()
        self._commit(snapshot, snapshot.parts | {partition: dir_name})
        return self.folder.spark.read.schema(self.schema or df.schema).parquet(
            f"{self.folder.path}/{dir_name}"
        )

    def merge(
        self, changes: DataFrame, merge_fn: MergeFunction, batch_id: int | None = None
    ) -> list[str]:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(stored, changes)``; return those written.

        Pass the streaming ``batch_id`` when ``merge_fn`` is not idempotent, so that a replayed micro-batch is skipped.
        """
        snapshot = self._current()
        if snapshot.parts and snapshot.part_of != self._part_of:
            raise ValueError(
                f"{self.folder.path} is divided by {snapshot.part_of}, not by {self._part_of}"
            )
        if batch_id is not None and batch_id == snapshot.batch_id:
            return []
        affected_partitions = self.parts_of(changes) if snapshot.parts else []
        unchanged_dirs = {
            partition: path
            for partition, path in snapshot.parts.items()
            if partition not in affected_partitions
        }
        written_dirs = self._write(merge_fn(self.read(affected_partitions), changes))
        self._commit(snapshot, unchanged_dirs | written_dirs, batch_id)
        return list(written_dirs)

    def superseded(self) -> list[str]:
        """Return the data directories not in the current snapshot. A retention job may delete them while the table is idle."""
        live_dirs = set(self._current().parts.values())
        data_dirs = []
        for name in (name for name in self.folder.names() if name.startswith("rows_")):
            data_dirs += self._parts_under(name).values() or [name]
        return [
            f"{self.folder.path}/{name}" for name in data_dirs if name not in live_dirs
        ]

    def _with_part(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "part",
            F.expr(
                f"coalesce(nullif(CAST({self._part_of} AS STRING), ''), '{_NULL_PARTITION}')"
            ),
        )

    def _declared(self, df: DataFrame) -> DataFrame:
        return df if self.schema is None else df.to(self.schema)

    def _write(self, df: DataFrame) -> dict[str, str]:
        if self._part_of is None:
            return {_UNPARTITIONED: self._write_folder(df)}
        dir_name = unique_name("rows")
        partitioned_df = self._with_part(self._declared(df))
        if self._rebalance:
            partitioned_df = partitioned_df.hint("rebalance", "part")
        partitioned_df.write.partitionBy("part").parquet(
            f"{self.folder.path}/{dir_name}"
        )
        return self._parts_under(dir_name)

    def _write_folder(self, df: DataFrame) -> str:
        dir_name = unique_name("rows")
        self._declared(df).write.parquet(f"{self.folder.path}/{dir_name}")
        return dir_name

    def _parts_under(self, dir_name: str) -> dict[str, str]:
        children = [
            child
            for child in (self.folder / dir_name).names()
            if child.startswith("part=")
        ]
        return {
            unquote(child.removeprefix("part=")): f"{dir_name}/{child}"
            for child in children
        }

    def _current(self) -> _Snapshot:
        """Return the latest snapshot. Only the first call lists the directory; later calls probe for the next version."""
        if self._seen is None:
            names = [
                name
                for name in (self.folder / "_snapshots").names()
                if name.endswith(".json")
            ]
            self._seen = (
                _Snapshot.read(self.folder / f"_snapshots/{names[-1]}")
                if names
                else _Snapshot()
            )
        while (next_file := self._snapshot_file(self._seen.version + 1)).exists():
            self._seen = _Snapshot.read(next_file)
        return self._seen

    def _snapshot_file(self, version: int) -> Location:
        return self.folder / f"_snapshots/{version:012d}.json"

    def _commit(
        self,
        previous: _Snapshot,
        partition_dirs: dict[str, str],
        batch_id: int | None = None,
    ) -> None:
        last_batch_id = previous.batch_id if batch_id is None else batch_id
        snapshot = _Snapshot(
            previous.version + 1, partition_dirs, self._part_of, last_batch_id
        )
        staging_file = self.folder / f"_snapshots/{unique_name('draft')}"
        staging_file.write_text(json.dumps(asdict(snapshot), indent=1))
        staging_file.publish_as(self._snapshot_file(snapshot.version))
        self._seen = snapshot


def overwrite_parts(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge by overwriting the affected partitions with ``changes`` (dynamic partition overwrite)."""
    return changes


def upsert_by(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that upserts on ``keys`` using null-safe equality."""

    def upsert(stored: DataFrame, changes: DataFrame) -> DataFrame:
        join_condition = [
            F.col(f"stored.{key}").eqNullSafe(F.col(f"changes.{key}")) for key in keys
        ]
        return (
            stored.alias("stored")
            .join(changes.alias("changes"), join_condition, "left_anti")
            .unionByName(changes)
        )

    return upsert


def reduce_by(keys: Sequence[str], merge_fn: MergeFunction) -> MergeFunction:
    """Return a merge function that applies ``merge_fn`` only to the changed keys and keeps all other stored rows."""

    def merge_changed_keys(stored: DataFrame, changes: DataFrame) -> DataFrame:
        changed_keys = changes.select(*keys).distinct()
        merged_df = merge_fn(
            stored.join(changed_keys, list(keys), "left_semi"), changes
        )
        return stored.join(changed_keys, list(keys), "left_anti").unionByName(merged_df)

    return merge_changed_keys


def sum_by(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that sums the non-key columns of the stored rows and changes, grouped by ``keys``."""

    def merge_totals(stored: DataFrame, changes: DataFrame) -> DataFrame:
        totals = [
            F.sum(name).alias(name) for name in stored.columns if name not in keys
        ]
        return stored.unionByName(changes).groupBy(*keys).agg(*totals)

    return merge_totals
