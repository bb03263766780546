"""Skew-tolerant aggregation, joins and row numbering.

For most keys, the cheapest plan is a single shuffle by key. A quick count detects the *hot* keys that would overload a
task, and only their rows take a more expensive path. Both paths give the same result, so hot key detection affects only
performance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.session import with_setting
from tillcast.sources.locations import materialize

Transform = Callable[[DataFrame], DataFrame]

# A key must exceed this row count to be considered hot. The session config overrides the default.
HOT_ROWS_SETTING = "spark.tillcast.hotKeyRows"
DEFAULT_HOT_ROWS = 100_000

# A key is hot if it exceeds a quarter of the average rows per task, which is four times the average bucket size.
_PIECES_PER_TASK = 4
_BUCKETS_PER_TASK = 16

COPIES_PER_BUNDLE = 16

# A task that aggregates and joins holds several copies of each row in hash tables and sort buffers.
ROWS_PER_TASK = 500_000


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def partition_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return the partition count that gives about ``ROWS_PER_TASK`` rows each, with a minimum of one per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )


@contextmanager
def tasks_sized_for(rows: DataFrame) -> Iterator[None]:
    """Count ``rows`` eagerly and temporarily set scan and shuffle parallelism using ``partition_count_for_rows``.

    Spark sizes partitions by compressed bytes, which can put millions of narrow rows in each. Unlike ``repartition``,
    this preserves map-side aggregation of hot keys. It has no effect if one partition per core is enough.
    """
    spark = rows.sparkSession
    n_partitions = partition_count_for_rows(spark, rows.count())
    with ExitStack() as stack:
        if n_partitions > spark.sparkContext.defaultParallelism:
            stack.enter_context(
                with_setting(spark, "spark.sql.files.minPartitionNum", n_partitions)
            )
            stack.enter_context(
                with_setting(spark, "spark.sql.shuffle.partitions", n_partitions)
            )
            stack.enter_context(
                with_setting(
                    spark, "spark.sql.adaptive.coalescePartitions.enabled", False
                )
            )
        yield


@dataclass(frozen=True)
class HotKeys:
    """Hash buckets that contain hot keys. Falsy if there are none.

    ``pieces`` maps each hot bucket to its number of splits. ``total_rows`` is the row count across all keys.
    """

    bucket: Column
    pieces: dict[int, int]
    total_rows: int

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], count: str | None = None
    ) -> HotKeys:
        """Detect hot keys by eagerly counting the rows in each hash bucket.

        Reads only the key columns and collects a few counts per partition. For pre-aggregated input, pass the name of
        its row count column as ``count``.
        """
        n_partitions = shuffle_partition_count(rows.sparkSession)
        bucket = F.pmod(F.xxhash64(*keys), _BUCKETS_PER_TASK * n_partitions).cast("int")
        counts = dict(rows.groupBy(bucket).agg(F.sum(count or F.lit(1))).collect())
        min_hot_rows = int(
            rows.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))
        )
        total = sum(counts.values())
        limit = max(total / (_PIECES_PER_TASK * n_partitions), min_hot_rows)
        return cls(
            bucket,
            {
                bucket_id: math.ceil(n / limit)
                for bucket_id, n in counts.items()
                if n > limit
            },
            total,
        )

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into non-hot and hot rows. The key columns must have the same names and types as during detection."""
        is_hot = self.bucket.isin(list(self.pieces))
        return rows.filter(~is_hot), rows.filter(is_hot)

    def route(
        self,
        rows: DataFrame,
        ordinary: Transform = _identity,
        hot: Transform = _identity,
    ) -> DataFrame:
        """Apply ``hot`` to rows with hot keys and ``ordinary`` to the rest, then union the results."""
        if not self:
            return ordinary(rows)
        ordinary_rows, hot_rows = self.split(rows)
        return ordinary(ordinary_rows).unionByName(hot(hot_rows))

    def pieces_of_row(self) -> Column:
        """Return the number of splits for each row's key, or 1 if the key is not hot."""
        lookup = F.map_from_arrays(
            F.lit(list(self.pieces)), F.lit(list(self.pieces.values()))
        )
        return F.coalesce(F.try_element_at(lookup, self.bucket), F.lit(1))


def keep_max_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values. Null sorts lowest and NaN highest.

    Uses an aggregate rather than a window, so duplicates are reduced map-side before the shuffle.
    """
    value_cols = [
        name for name in rows.columns if name not in keys and name not in order_by
    ]
    deduplicated = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("kept")
    )
    return deduplicated.select(
        [name if name in keys else f"kept.{name}" for name in rows.columns]
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Equi-join (inner or left) potentially skewed ``rows`` to a ``lookup`` table with few rows per key.

    Hot keys are salted with a hash of ``salt_cols``, and only their lookup rows are replicated. Pass ``hot`` if the
    hot keys can be detected from a table that is cheaper to scan than ``rows``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how}")
    if any(rows.schema[key].dataType != lookup.schema[key].dataType for key in keys):
        raise TypeError(
            "the keys of a salted join must have the same types on both sides, or they hash differently"
        )
    output_cols = [
        *rows.columns,
        *(name for name in lookup.columns if name not in keys),
    ]
    hot = HotKeys.of(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(lookup, list(keys), how).select(output_cols)
    salted_rows = rows.withColumn(
        "salt", F.pmod(F.hash(*salt_cols), hot.pieces_of_row())
    )
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), hot.pieces_of_row() - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, "salt"], how).select(output_cols)


def join_aggregated(
    left: DataFrame,
    right: DataFrame,
    key: str,
    agg_left: Transform,
    agg_right: Transform,
) -> DataFrame:
    """Aggregate both tables, then inner-join them on ``key``. Each aggregation groups by ``key`` and other columns.

    Non-hot keys share one shuffle for the aggregations and the join. Keys that are hot on either side are aggregated
    without repartitioning first, then joined with salting.

    The partition count scales with the row count, so larger tables use more tasks rather than more memory per task.
    """
    hot = HotKeys.of(
        left.select(key).unionByName(right.select(key)).filter(F.col(key).isNotNull()),
        [key],
    )
    (left, hot_left), (right, hot_right) = hot.split(left), hot.split(right)
    n_partitions = partition_count_for_rows(left.sparkSession, hot.total_rows)
    left = left.repartition(n_partitions, key)
    right = right.repartition(n_partitions, key)
    # Both sides are already co-partitioned, so broadcasting does not help even if one is small.
    joined = agg_left(left).join(agg_right(right).hint("merge"), key)
    if not hot:
        return joined
    hot_left_agg = agg_left(hot_left)
    return joined.unionByName(
        salted_join(
            hot_left_agg, agg_right(hot_right), [key], hot_left_agg.columns, hot=hot
        )
    )


def collapse_hot_duplicates(rows: DataFrame, hot: HotKeys, name: str) -> DataFrame:
    """Collapse identical hot-key rows, which salting cannot separate, into one row with a count in column ``name``."""
    return hot.route(
        rows,
        ordinary=lambda df: df.withColumn(name, F.lit(1)),
        hot=lambda df: df.groupBy(rows.columns).agg(F.count("*").alias(name)),
    )


def sort_and_expand_duplicates(
    rows: DataFrame, order_by: Sequence[str], copies: Column
) -> DataFrame:
    """Sort rows and repeat each ``copies`` times. Copies are shuffled in batches, so one row can span many tasks."""
    batches = rows.withColumn(
        "first_copy", F.explode(F.sequence(F.lit(1), copies, F.lit(COPIES_PER_BUNDLE)))
    )
    last_copy = F.least(copies, F.col("first_copy") + COPIES_PER_BUNDLE - 1)
    expanded = batches.orderBy(*order_by, "first_copy").withColumn(
        "copy", F.explode(F.sequence("first_copy", last_copy))
    )
    return expanded.select(rows.columns)


def assign_range_blocks(rows: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range-partition the rows by ``order_by`` and add the partition ID as ``block``.

    The result is materialized because Spark samples the range boundaries, so they could change on recomputation.
    """
    partitioned = rows.repartitionByRange(
        shuffle_partition_count(rows.sparkSession), *order_by
    )
    return materialize(
        partitioned.withColumn("block", F.spark_partition_id()), "blocks"
    )


def with_row_number(
    rows: DataFrame, group: str, order_by: Sequence[Column], name: str
) -> DataFrame:
    """Add a 1-based row number within each non-null group, without shuffling a hot group to a single task.

    Hot groups are numbered within range-partitioned blocks, then offset by the row count of the preceding blocks.
    """

    def add_row_number(df: DataFrame, *keys: str) -> DataFrame:
        return df.withColumn(
            name,
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(*order_by))
            .cast("bigint"),
        )

    def add_row_number_by_block(df: DataFrame) -> DataFrame:
        blocks = assign_range_blocks(df, [group, *order_by])
        preceding_count = F.sum("count").over(
            Window.partitionBy(group).orderBy("block")
        ) - F.col("count")
        offsets = (
            blocks.groupBy(group, "block")
            .count()
            .select(group, "block", preceding_count.alias("shift"))
        )
        numbered = add_row_number(blocks, group, "block").join(
            offsets, [group, "block"]
        )
        return numbered.select(
            *rows.columns, (F.col(name) + F.col("shift")).alias(name)
        )

    return HotKeys.of(rows, [group]).route(
        rows, lambda df: add_row_number(df, group), add_row_number_by_block
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition round-robin so that compute-heavy work on a small input uses all cores rather than a few tasks."""
    return rows.repartition(shuffle_partition_count(rows.sparkSession))
