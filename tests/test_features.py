"""Tests for window features, point-in-time lookups and feature tables. The malformed CSV lines are synthetic."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.building import (
    at,
    day,
    demand,
    create_input_df,
    collect_sorted_rows,
    series,
    write_tables,
)
from tests.comparing import assert_equal_tables
from tillcast.plans import features
from tillcast.schemas import FEATURE_EXPORTS, WINDOW_FEATURES
from tillcast.sources.feature_files import write_feature_files
from tillcast.sources.inputs import read_table


def make_feature_row(event_timestamp, lag_1, restaurant_id="1"):
    return restaurant_id, "1", event_timestamp, lag_1, 7.0, 1.0, 1.0, 1.0, 1.0, 0, 0


def test_missing_dates_do_not_shift_windows(spark, tmp_path):
    inputs = write_tables(
        tmp_path,
        raw_sales_data=series(1, 1, [10, 20, 30, None, 50, None, None, 80, 90]),
    )
    assert collect_sorted_rows(
        features.demand_window_features(spark, inputs), "sales", *WINDOW_FEATURES
    ) == [
        (10, None, None, None, None),
        (20, 10, None, 10, None),
        (30, 20, None, 15, pytest.approx(7.0711, abs=1e-4)),
        (50, None, None, 20, 10),
        (80, None, 10, 27.5, pytest.approx(17.0783, abs=1e-4)),
        (90, 80, 20, 45, pytest.approx(26.4575, abs=1e-4)),
    ]


def test_point_in_time_lookup_returns_latest_row_within_ttl(spark, tmp_path):
    lookup_timestamps = [
        "2023-12-31",
        "2024-01-01",
        "2024-02-15",
        "2025-03-01",
        "2025-03-01 00:00:00.000001",
    ]
    inputs = write_tables(
        tmp_path,
        demand_features=[
            make_feature_row(at("2024-01-01"), 1.0),
            make_feature_row(at("2024-02-01"), None),
            make_feature_row(at("2024-03-01"), 3.0),
        ],
        feature_lookups=[
            (lookup_id, "1", "1", at(timestamp))
            for lookup_id, timestamp in enumerate(lookup_timestamps)
        ],
    )
    assert collect_sorted_rows(
        features.point_in_time_features(spark, inputs),
        "lookup_id",
        "demand_lag_1",
        "demand_lag_7",
    ) == [
        (0, None, None),
        (1, 1.0, 7.0),
        (2, None, 7.0),
        (3, 3.0, 7.0),
        (4, None, None),
    ]


def test_backfill_matches_full_rebuild(spark, odd, warehouse):
    assert not features.feature_backfill(spark, odd, warehouse=warehouse).isEmpty()
    assert_equal_tables(
        warehouse.snapshot_table("sales_features").read(),
        features.demand_window_features(spark, odd),
    )
    assert features.feature_backfill(spark, odd, warehouse=warehouse).isEmpty()


def test_correction_rewrites_only_affected_month_partitions(spark, tmp_path, warehouse):
    inputs = write_tables(tmp_path, raw_sales_data=series(1, 1, demand(150)))
    features.feature_backfill(spark, inputs, warehouse=warehouse)
    feature_table = warehouse.snapshot_table("sales_features")
    files_by_month = {
        month: feature_table.read([month]).inputFiles()
        for month in feature_table.parts()
    }

    write_tables(tmp_path, raw_sales_data=[(day(-62), 1, 1, 999, at(day(5)))])
    changes_df = features.feature_backfill(
        spark, inputs, since=at(day(4)), warehouse=warehouse
    )
    assert collect_sorted_rows(changes_df, "date") == [
        (day(offset),) for offset in range(-62, -54)
    ]
    rewritten_months = [
        month
        for month in files_by_month
        if feature_table.read([month]).inputFiles() != files_by_month[month]
    ]
    assert rewritten_months == ["2025-04-01", "2025-05-01"]
    assert_equal_tables(
        feature_table.read(), features.demand_window_features(spark, inputs)
    )


def test_feature_table_build_is_idempotent(spark, odd, warehouse):
    first_build_df = features.feature_table_build(spark, odd, warehouse=warehouse)
    assert_equal_tables(
        features.feature_table_build(spark, odd, warehouse=warehouse), first_build_df
    )


def test_online_snapshot_upserts_rows_and_drops_expired_keys(
    spark, tmp_path, warehouse
):
    def refresh_snapshot(run_name, as_of, export_rows):
        inputs = write_tables(tmp_path / run_name, demand_features=export_rows)
        snapshot_df = features.online_feature_snapshot(
            spark, inputs, as_of=as_of, warehouse=warehouse
        )
        return collect_sorted_rows(snapshot_df, "restaurant_id", "demand_lag_1")

    initial_rows = [
        make_feature_row(at(day(-360)), 1.0, "old"),
        make_feature_row(at(day(-9)), 2.0, "kept"),
        make_feature_row(at(day(-9)), 3.0, "updated"),
    ]
    assert refresh_snapshot("first", day(0), initial_rows) == [
        ("kept", 2.0),
        ("old", 1.0),
        ("updated", 3.0),
    ]
    for attempt in ("second", "again"):
        assert refresh_snapshot(
            attempt, day(9), [make_feature_row(at(day(5)), 4.0, "updated")]
        ) == [("kept", 2.0), ("updated", 4.0)]


def test_exports_round_trip_through_csv(spark, odd, tmp_path, warehouse):
    edge_case_ids = [
        'say "1"',
        "a,b",
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        "#1",
        " ",
        '""',
        "null",
        "﻿1",
    ]
    edge_case_df = create_input_df(
        spark,
        "demand_features",
        [
            make_feature_row(at(day(0)), 0.1, restaurant_id)
            for restaurant_id in edge_case_ids
        ],
    )
    exports_df = read_table(spark, odd, "demand_features").unionByName(edge_case_df)
    write_feature_files(exports_df, str(tmp_path / "csv"))
    for _ in range(2):
        features.load_feature_files(warehouse, str(tmp_path / "csv"), "monday")

    has_complete_key = F.expr(
        "restaurant_id IS NOT NULL AND item_id IS NOT NULL AND event_timestamp IS NOT NULL"
    )
    quarantined_df = warehouse.snapshot_table("demand_features_quarantine").read()
    assert_equal_tables(
        warehouse.snapshot_table("demand_features").read(),
        exports_df.filter(has_complete_key),
    )
    assert quarantined_df.count() == exports_df.filter(~has_complete_key).count() > 0


def test_quarantines_malformed_line_and_rejects_mismatched_header(
    spark, tmp_path, warehouse
):
    header = ",".join(FEATURE_EXPORTS.names)
    line_template = "1,1,2025-06-30 00:00:00,{},1,1,1,1,1,0,0\n"
    (tmp_path / "good.csv").write_text(
        f"{header}\n{line_template.format(2.5)}{line_template.format('many')}"
    )
    (tmp_path / "renamed.csv").write_text(
        f"{header.replace('item_id', 'sku')}\n{line_template.format(2.5)}"
    )

    loaded_df = features.load_feature_files(
        warehouse, str(tmp_path / "good.csv"), "good"
    )
    quarantined_df = warehouse.snapshot_table("demand_features_quarantine").read()
    assert collect_sorted_rows(loaded_df, "demand_lag_1") == [(2.5,)]
    assert collect_sorted_rows(quarantined_df, "reason") == [
        ("the line does not parse",)
    ]
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        features.load_feature_files(warehouse, str(tmp_path / "renamed.csv"), "renamed")
