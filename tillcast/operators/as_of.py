"""As-of joins: match each row to the latest version of its key at or before the row's timestamp.

``versions`` contains the join keys, the effective timestamp ``since``, and any value columns. Ties on key and timestamp
are broken by the greatest values, compared in column order. Values are selected as a single struct, so a null field is
never filled from an older version. Rows and versions are unioned and forward-filled, which avoids a range join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.values import all_not_null
from tillcast.operators.skew import (
    HotKeys,
    assign_range_blocks,
    partition_count_for_rows,
)


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    at: str,
    since: str,
    row_id: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the ``version`` struct in effect at each row's ``at`` timestamp; null for no match or a null key or timestamp.

    Non-skewed keys need one shuffle. Hot keys, those with very many rows or versions, are range-partitioned into blocks,
    so ``row_id`` must be unique within a key and timestamp. Pass ``hot`` if hot keys are cheaper to detect from other
    tables. Otherwise the full timeline is counted, and its row count also determines the number of partitions.
    """
    value_cols = [
        name for name in versions.columns if name not in keys and name != since
    ]
    version_rows = versions.filter(all_not_null(*keys, since)).select(
        *keys, F.col(since).alias(at), F.struct(since, *value_cols).alias("version")
    )
    timeline = df.withColumn("asks", F.lit(True)).unionByName(
        version_rows, allowMissingColumns=True
    )
    num_partitions = None
    if hot is None:
        hot = HotKeys.of(timeline, keys)
        num_partitions = partition_count_for_rows(df.sparkSession, hot.total_rows)
    joined = hot.route(
        timeline,
        ordinary=lambda subset: _forward_fill_versions(
            subset.repartition(num_partitions, *keys) if num_partitions else subset,
            keys,
            at,
        ),
        hot=lambda subset: _forward_fill_versions_by_block(subset, keys, at, row_id),
    )
    return joined.select(*df.columns, "version")


def _forward_fill_versions(
    timeline: DataFrame, partition_cols: Sequence[str], at: str
) -> DataFrame:
    """Forward-fill ``version`` and return the lookup rows. At equal timestamps, versions sort first, in ascending order."""
    return timeline.withColumn(
        "version", _last_non_null_version(partition_cols, [at, "asks", "version"])
    ).filter("asks")


def _forward_fill_versions_by_block(
    timeline: DataFrame, keys: Sequence[str], at: str, row_id: Sequence[str]
) -> DataFrame:
    """Run ``_forward_fill_versions`` on parallel blocks, seeding each with the last version of the preceding blocks."""
    deduplicated_versions = (
        timeline.filter("asks IS NULL")
        .groupBy(*keys, at)
        .agg(F.max("version").alias("version"))
    )
    deduplicated_timeline = timeline.filter("asks").unionByName(
        deduplicated_versions, allowMissingColumns=True
    )
    blocks = assign_range_blocks(deduplicated_timeline, [*keys, at, "asks", *row_id])
    seed_versions = (
        blocks.groupBy(*keys, "block")
        .agg(F.max("version").alias("version"))
        .withColumn("version", _last_non_null_version(keys, ["block"], last_row=-1))
    )
    # Seed rows have a null timestamp, so they sort to the start of their block.
    return _forward_fill_versions(
        blocks.unionByName(seed_versions, allowMissingColumns=True),
        [*keys, "block"],
        at,
    ).drop("block")


def _last_non_null_version(
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    last_row: int = Window.currentRow,
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, last_row)
    )
    return F.last("version", ignorenulls=True).over(window)
