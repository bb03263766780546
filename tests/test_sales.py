"""Tests for sales loads, upserts and history validation rules. The malformed feed records are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.building import at, day, collect_sorted_rows, series, write_tables
from tests.comparing import assert_equal_tables
from tests.failing import Stop, stop_at
from tillcast.operators import sales as sales_operators
from tillcast.plans import sales
from tillcast.schemas import SALES
from tillcast.sources.inputs import SchemaMismatchError, read_table
from tillcast.sources.warehouse import Warehouse


def test_readiness_uses_date_span_and_training_uses_row_count(spark, tmp_path):
    rows = (
        series(1, 1, [1] * 89)
        + series(1, 2, [1] * 90)
        + series(1, 3, [1, *[None] * 88, 1])
    )
    inputs = write_tables(tmp_path, raw_sales_data=rows + series(2, 4, [1] * 45) * 2)

    readiness_df = sales.series_readiness_report(spark, inputs)
    assert collect_sorted_rows(readiness_df, "item", "ready") == [
        (1, False),
        (2, True),
        (3, True),
        (4, False),
    ]
    assert collect_sorted_rows(
        sales.training_frames(spark, inputs).groupBy("item").count()
    ) == [(2, 90), (4, 45)]
    filtered_df = sales.series_readiness_report(spark, inputs, max_store=1, max_item=2)
    assert collect_sorted_rows(filtered_df, "item", "ready_series", "total_series") == [
        (1, 1, 2),
        (2, 1, 2),
    ]


def test_trailing_window_bounds_are_inclusive(spark, tmp_path):
    inputs = write_tables(tmp_path, raw_sales_data=series(1, 1, range(1, 11)))
    assert collect_sorted_rows(
        sales.trailing_window_summary(spark, inputs, as_of=day(-1), lookback_days=2)
    ) == [(3, 8.0, 7, 9)]


def test_reload_overwrites_table_and_preserves_column_comments(spark, odd, warehouse):
    for hour in (1, 2):
        loaded_df = sales.sales_history_load(
            spark, odd, clock=at(day(1), hour), warehouse=warehouse
        )

    quarantined_df = warehouse.snapshot_table("sales_feed_quarantine").read()
    assert (
        loaded_df.count() + quarantined_df.count()
        == read_table(spark, odd, "sales_feed").count()
    )
    assert collect_sorted_rows(loaded_df.select("processing_timestamp").distinct()) == [
        (at(day(1), 2),)
    ]
    columns = spark.catalog.listColumns(warehouse.catalog_name("raw_sales_data"))
    assert [column.description for column in columns] == [
        field.metadata["comment"] for field in SALES
    ]
    assert spark.catalog.tableExists(warehouse.catalog_name("forecast_results"))


def test_failed_load_preserves_existing_rows_in_current_and_reopened_catalogs(
    spark, odd, warehouse
):
    original_rows = collect_sorted_rows(
        sales.sales_history_load(spark, odd, warehouse=warehouse)
    )
    with pytest.raises(SparkRuntimeException):
        warehouse.overwrite_sales(
            warehouse.sales().withColumn(
                "sales", F.raise_error("disk full").cast("bigint")
            )
        )

    assert collect_sorted_rows(warehouse.sales()) == original_rows
    assert (
        collect_sorted_rows(
            Warehouse(spark, warehouse.root.path, database="reopened").sales()
        )
        == original_rows
    )


def test_feed_with_mismatched_schema_is_rejected(spark, tmp_path):
    pq.write_table(
        pa.table({"line_id": ["1"], "date": ["2025-06-30"]}),
        tmp_path / "sales_feed.parquet",
    )
    with pytest.raises(
        SchemaMismatchError,
        match="line_id should be bigint but is string.*store .* is missing",
    ):
        sales.sales_history_load(spark, str(tmp_path))


def test_feed_upsert_is_idempotent(spark, odd, warehouse):
    first_result = sales.sales_history_upsert(spark, odd, warehouse=warehouse)
    snapshots = {
        name: warehouse.snapshot_table(name).read()
        for name in ("sales_history", "sales_feed_quarantine")
    }
    rerun_result = sales.sales_history_upsert(spark, odd, warehouse=warehouse)

    assert collect_sorted_rows(first_result.select("action").distinct()) == [
        ("inserted",),
        ("kept",),
        ("updated",),
    ]
    assert collect_sorted_rows(rerun_result.select("action").distinct()) == [("kept",)]
    for name, snapshot_df in snapshots.items():
        assert_equal_tables(warehouse.snapshot_table(name).read(), snapshot_df)


def test_failed_upsert_preserves_history_and_can_be_retried(spark, tmp_path, warehouse):
    inputs = write_tables(
        tmp_path,
        raw_sales_data=series(1, 1, [5, 6]),
        sales_feed=[(1, at(day(3)), "2025-06-30", "1", "1", "9")],
    )
    with stop_at(sales_operators, "merge_offers"), pytest.raises(Stop):
        sales.sales_history_upsert(spark, inputs, warehouse=warehouse)
    assert collect_sorted_rows(
        warehouse.snapshot_table("sales_history").read(), "sales"
    ) == [(5,), (6,)]

    merged_df = sales.sales_history_upsert(spark, inputs, warehouse=warehouse)
    assert collect_sorted_rows(merged_df, "sales", "action") == [
        (5, "kept"),
        (9, "updated"),
    ]


def test_spike_report_flags_data_entry_errors_but_not_holidays_or_level_shifts(
    spark, tmp_path
):
    baseline_week = [35] * 7
    rows = (
        series(
            1, 1, [*baseline_week, 395, *baseline_week, 90, *baseline_week, *[400] * 7]
        )
        + series(1, 2, [0, 0, 9, 0])
        + series(1, 3, [500])
    )
    result = sales.sales_spike_report(
        spark, write_tables(tmp_path, raw_sales_data=rows)
    )
    assert collect_sorted_rows(result) == [(1, 1, day(-22), 395, 35, 6, 60)]


def test_spike_report_detects_clustered_negative_and_low_volume_spikes(spark, tmp_path):
    baseline = [20] * 10
    rows = series(1, 1, [*baseline, 2000, 20, 20, 2100, *baseline]) + series(
        1, 2, [*baseline, -2000, *baseline]
    )
    inputs = write_tables(tmp_path, raw_sales_data=rows + series(1, 3, [1] * 10 + [30]))
    actual = collect_sorted_rows(
        sales.sales_spike_report(spark, inputs), "item", "sales"
    )
    assert actual == [(1, 2000), (1, 2100), (2, -2000), (3, 30)]


def test_outage_report_includes_ongoing_outages_and_counts_any_row_as_activity(
    spark, tmp_path
):
    rows = (
        series(1, 1, [5, None, None, None, 5])
        + series(2, 1, [5], last=-3)
        + series(2, 1, [5], last=4)
    )
    inputs = write_tables(
        tmp_path,
        raw_sales_data=[
            *rows,
            (day(-1), 1, None, None, None),
            *series(3, 1, [5], last=2),
        ],
    )
    expected = [(1, day(-3), day(-2), 2, False), (2, day(-2), day(0), 3, True)]
    assert collect_sorted_rows(sales.store_outage_report(spark, inputs)) == expected


def test_returns_rejected_records_for_current_feed_only(spark, tmp_path, warehouse):
    for line_id, units, expected_rejects in (
        (1, "many", [(1,)]),
        (2, "3", []),
        (3, "", [(3,)]),
    ):
        feed = write_tables(
            tmp_path / str(line_id),
            sales_feed=[(line_id, at(day(0)), "2025-06-29", "1", "1", units)],
        )
        assert (
            collect_sorted_rows(
                sales.sales_feed_rejects(spark, feed, warehouse=warehouse), "line_id"
            )
            == expected_rejects
        )
    assert collect_sorted_rows(warehouse.read("sales_feed_quarantine"), "line_id") == [
        (1,),
        (3,),
    ]
