"""Test snapshot tables, run tables and scratch storage, including write atomicity and idempotency."""

from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.building import create_input_df, collect_sorted_rows, series
from tests.failing import Stop, stop_at
from tillcast.schemas import BIGINT, SALES, TEXT, table
from tillcast.sources.locations import Location, materialize, scratch_folder
from tillcast.sources.snapshot_table import sum_by, upsert_by
from tillcast.sources.warehouse import Warehouse

COUNTS_SCHEMA = table(shelf=TEXT, key=BIGINT, units=BIGINT)


def counts(spark, *rows):
    return spark.createDataFrame(list(rows), COUNTS_SCHEMA)


def create_failing_df(spark):
    """Create a DataFrame whose last task fails after the other tasks have written their output."""
    units = F.when(F.col("id") == 7, F.raise_error("disk full")).otherwise(F.col("id"))
    return spark.range(0, 8, 1, 8).select(
        F.lit("a").alias("shelf"), F.col("id").alias("key"), units.alias("units")
    )


@pytest.fixture
def shelves(spark, warehouse):
    counts_table = warehouse.snapshot_table("counts", COUNTS_SCHEMA, "shelf")
    counts_table.replace(counts(spark, ("a", 1, 10), ("b", 2, 20), (None, 3, 30)))
    return counts_table


def test_merge_rewrites_only_affected_partitions(spark, shelves):
    before = shelves.read()
    unaffected_files = shelves.read(["b"]).inputFiles()
    shelves.merge(
        counts(spark, ("a", 1, 11), (None, 4, 40), ("c", 5, 50)), upsert_by(["key"])
    )

    assert collect_sorted_rows(shelves.read(), "key", "units") == [
        (1, 11),
        (2, 20),
        (3, 30),
        (4, 40),
        (5, 50),
    ]
    assert collect_sorted_rows(before, "key", "units") == [(1, 10), (2, 20), (3, 30)]
    assert shelves.read(["b"]).inputFiles() == unaffected_files
    assert len(shelves.superseded()) == 2
    assert not any(
        folder in file
        for folder in shelves.superseded()
        for file in shelves.read().inputFiles()
    )


@pytest.mark.parametrize("shelf", ["12:30", "a/b", "50%", ""])
def test_merge_supports_path_unsafe_partition_values(spark, shelves, shelf):
    for key in (8, 9):
        shelves.merge(counts(spark, (shelf, key, 1)), upsert_by(["key"]))
    assert collect_sorted_rows(shelves.read(), "key") == [(1,), (2,), (3,), (8,), (9,)]


@pytest.mark.parametrize(
    ("period", "parts"),
    [
        ("day", ["2025-06-29", "2025-06-30"]),
        ("week", ["2025-06-23", "2025-06-30"]),
        ("month", ["2025-06-01"]),
    ],
)
def test_dated_table_rejects_partition_granularity_change(
    spark, tmp_path, period, parts
):
    df = create_input_df(spark, "raw_sales_data", series(1, 1, [5, 6]))
    sales_table = Warehouse(spark, str(tmp_path), period=period).dated_table(
        "days", SALES, "date"
    )
    sales_table.merge(df, upsert_by(["date"]))
    assert sales_table.parts() == parts

    reconfigured = Warehouse(
        spark, str(tmp_path), period="week" if period == "day" else "day"
    )
    with pytest.raises(ValueError, match="is divided by"):
        reconfigured.dated_table("days", SALES, "date").merge(df, upsert_by(["date"]))


def test_failed_write_or_commit_leaves_table_unchanged(spark, shelves):
    before = collect_sorted_rows(shelves.read())
    with pytest.raises(SparkRuntimeException):
        shelves.replace(create_failing_df(spark))
    with stop_at(Location, "publish_as"), pytest.raises(Stop):
        shelves.merge(counts(spark, ("a", 1, 11), ("b", 2, 21)), upsert_by(["key"]))
    assert collect_sorted_rows(shelves.read()) == before


def test_merge_is_idempotent_for_replayed_batch(spark, warehouse, shelves):
    reopened = warehouse.snapshot_table("counts", COUNTS_SCHEMA, "shelf")
    for counts_table, batch_id in ((shelves, 0), (reopened, 0), (reopened, 1)):
        counts_table.merge(
            counts(spark, ("a", 1, 1)), sum_by(["shelf", "key"]), batch_id
        )
    assert collect_sorted_rows(shelves.read(["a"])) == [("a", 1, 12)]


def test_merge_fails_on_write_conflict_without_data_loss(spark, warehouse, shelves):
    def merge_with_concurrent_put(existing_df, updates_df):
        warehouse.snapshot_table("counts", COUNTS_SCHEMA, "shelf").put(
            "z", counts(spark, ("z", 9, 90))
        )
        return updates_df

    with pytest.raises(OSError):
        shelves.merge(counts(spark, ("a", 1, 11)), merge_with_concurrent_put)
    assert collect_sorted_rows(shelves.read(), "units") == [(10,), (20,), (30,), (90,)]


def test_concurrent_puts_to_different_partitions_succeed(spark, warehouse, monkeypatch):
    slow_writer, fast_writer = (
        warehouse.snapshot_table("counts", COUNTS_SCHEMA) for _ in range(2)
    )
    original_write = slow_writer._write_folder

    def write_with_concurrent_put(df):
        fast_writer.put("b", counts(spark, ("b", 2, 20)))
        return original_write(df)

    monkeypatch.setattr(slow_writer, "_write_folder", write_with_concurrent_put)
    slow_writer.put("a", counts(spark, ("a", 1, 10)))
    assert collect_sorted_rows(fast_writer.read(), "units") == [(10,), (20,)]


def test_run_append_is_atomic_and_idempotent(spark, warehouse):
    runs = warehouse.run_table("runs", COUNTS_SCHEMA)
    with pytest.raises(Exception, match="disk full"):
        runs.append("first", create_failing_df(spark))
    assert runs.runs() == [] and runs.read().isEmpty()

    for units in (10, 11):
        runs.append("first", counts(spark, ("a", 1, units)))
    assert collect_sorted_rows(spark.read.parquet(runs.folder.path)) == [
        ("a", 1, 10, "first")
    ]
    with pytest.raises(ValueError):
        runs.append("../elsewhere", counts(spark))


def test_scratch_storage_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in materialize(spark.range(3), "test").inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=cluster_context, conf={}), "test")
