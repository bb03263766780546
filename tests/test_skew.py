"""Test that skew-aware operators match their standard equivalents and distribute hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.building import at, day, collect_sorted_rows
from tests.comparing import assert_equal_tables
from tillcast.operators.as_of import as_of_join
from tillcast.operators.sales import (
    preaggregate_hot_series,
    sales_days,
    deduplicate_sales,
)
from tillcast.operators.skew import (
    HotKeys,
    assign_range_blocks,
    keep_max_per_key,
    with_row_number,
    salted_join,
)


def create_skewed_df(spark, num_rows):
    """Create a DataFrame with a third of its rows on key 0 and the rest spread over 500 keys."""
    return spark.range(num_rows).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500 + 1)
    )


@pytest.fixture
def plain_shuffles(spark):
    """Disable broadcast joins and adaptive query execution so that tasks reflect the plan's own partitioning."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def get_max_partition_fraction(df, partition_col):
    counts = [count for _, count in df.groupBy(partition_col).count().collect()]
    return max(counts) / sum(counts)


def test_detects_only_large_dominant_keys_as_hot(spark):
    assert not HotKeys.of(create_skewed_df(spark, 3000), ["key"])
    assert not HotKeys.of(spark.range(600_000), ["id"])
    assert not HotKeys.of(spark.range(0), ["id"])

    df = create_skewed_df(spark, 600_000)
    hot_df = HotKeys.of(df, ["key"]).route(
        df, ordinary=lambda non_hot_df: non_hot_df.limit(0)
    )
    assert hot_df.filter("key = 0").count() == 200_000
    assert hot_df.count() < 210_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, either_way, how):
    df = create_skewed_df(spark, 3000).unionByName(
        spark.createDataFrame([(-1, None)], "id long, key long")
    )
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (7, "c"), (None, "d"), (999, "e")],
        "key long, label string",
    )
    expected = df.join(lookup_df, "key", how).select("id", "key", "label")
    assert_equal_tables(salted_join(df, lookup_df, ["key"], ["id"], how), expected)


def test_salted_join_distributes_hot_key_across_partitions(
    spark, hot_keys, plain_shuffles
):
    df = create_skewed_df(spark, 30_000)
    lookup_df = spark.range(501).toDF("key")
    assert (
        get_max_partition_fraction(df.join(lookup_df, "key"), F.spark_partition_id())
        > 1 / 3
    )
    assert (
        get_max_partition_fraction(
            salted_join(df, lookup_df, ["key"], ["id"]), F.spark_partition_id()
        )
        < 1 / 4
    )


def test_salted_join_rejects_key_type_mismatch_and_full_join(spark):
    df = create_skewed_df(spark, 10)
    with pytest.raises(TypeError):
        salted_join(df, df.select(F.col("key").cast("int")), ["key"], ["id"])
    with pytest.raises(ValueError):
        salted_join(df, df.select("key"), ["key"], ["id"], "full")


def test_range_blocks_are_balanced_and_ordered(spark):
    blocks_df = assign_range_blocks(create_skewed_df(spark, 30_000), ["key", "id"])
    block_ids = [
        block for *_, block in collect_sorted_rows(blocks_df, "key", "id", "block")
    ]
    assert block_ids == sorted(block_ids)
    assert get_max_partition_fraction(blocks_df, "block") < 1 / 5


def test_with_row_number_matches_window_function(spark, either_way):
    df = create_skewed_df(spark, 3000).withColumn(
        "rank", F.nullif(F.col("id") % 7, F.lit(3))
    )
    order_by = [F.asc_nulls_last("rank"), F.desc("id")]
    expected = df.withColumn(
        "position",
        F.row_number().over(Window.partitionBy("key").orderBy(order_by)).cast("long"),
    )
    assert_equal_tables(with_row_number(df, "key", order_by, "position"), expected)


def test_keep_max_per_key_preserves_entire_row(spark):
    rows = [(1, None, "old"), (1, 2, None), (1, 1, "middle"), (None, None, "keyless")]
    result = keep_max_per_key(
        spark.createDataFrame(rows, "key int, version int, value string"),
        ["key"],
        ["version"],
    )
    assert collect_sorted_rows(result) == [(None, None, "keyless"), (1, 2, None)]


@pytest.mark.parametrize("seed", range(2))
def test_as_of_join_matches_brute_force_search(spark, either_way, seed):
    rng = random.Random(seed)
    keys = [0] * 60 + [*range(60), None]
    times = [25] * 20 + [*range(50), None]
    lookups = [(row_id, rng.choice(keys), rng.choice(times)) for row_id in range(900)]
    versions = [
        (rng.choice(keys), rng.choice(times), rng.choice([None, 1, 2]))
        for _ in range((8, 600)[seed])
    ]

    def get_latest_version(key, as_of):
        if key is None or as_of is None:
            return None, None
        candidates = [
            (since, value)
            for row_key, since, value in versions
            if row_key == key and since in range(as_of + 1)
        ]
        return max(
            candidates,
            key=lambda version: (version[0], version[1] or 0),
            default=(None, None),
        )

    joined_df = as_of_join(
        spark.createDataFrame(lookups, "id int, key int, moment int"),
        spark.createDataFrame(versions, "key int, since int, value int"),
        keys=["key"],
        at="moment",
        since="since",
        row_id=["id"],
    )
    assert collect_sorted_rows(joined_df, "id", "version.*") == [
        (row_id, *get_latest_version(key, as_of)) for row_id, key, as_of in lookups
    ]


def test_hot_series_is_preaggregated_by_day_before_shuffle(spark):
    sales_df = create_skewed_df(spark, 450_000).selectExpr(
        "date_add(DATE '2025-01-01', int(id % 100)) AS date",
        "key AS store",
        "1L AS item",
        "id % 11 AS sales",
        "timestampadd(SECOND, id % 1001, TIMESTAMP_NTZ '2025-06-01 00:00:00') AS processing_timestamp",
    )
    daily_df = deduplicate_sales(sales_df)
    assert preaggregate_hot_series(sales_df).filter("store = 0").count() == 100
    assert collect_sorted_rows(
        daily_df.filter("store = 0").select("history_rows").distinct()
    ) == [(150_000,)]
    assert_equal_tables(
        daily_df.drop("history_rows"), sales_days(sales_df).drop("reports")
    )
