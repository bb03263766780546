"""Tests for storing, compacting and serving forecasts. The invalid requests are synthetic."""

import logging

import pytest

from tests.building import NAN, at, day, collect_sorted_rows, write_tables
from tillcast.plans import models
from tillcast.sources.inputs import read_table


def make_forecast_run(hour, items=(1, 2), store=1):
    """Build the rows of one forecast run, without IDs, using ``hour`` as every forecast value."""
    return [
        (at(day(0), hour), store, item, day(days_ahead), float(hour), 0.0, 30.0, "v1")
        for item in items
        for days_ahead in range(1, 16)
    ]


def add_row_ids(rows):
    return [(row_id, *row) for row_id, row in enumerate(rows)]


@pytest.fixture
def inputs(tmp_path):
    invalid_row = (at(day(0), 3), 2, 9, None, NAN, 0.0, 1.0, "v1")
    return write_tables(
        tmp_path,
        forecasts=add_row_ids(
            [
                *make_forecast_run(1),
                *make_forecast_run(2),
                *make_forecast_run(3, items=[1], store=2),
                invalid_row,
            ]
        ),
        forecast_requests=add_row_ids(
            [
                (at(day(0), 9), "1", None, None, None),
                (at(day(0), 9), "1", "3", ["2", "5"], "2025-07-02"),
                (at(day(0), 9), "restaurant_123", "7", None, None),
                (at(day(0), 9), None, "7", None, None),
                (at(day(0), 9), "1", "a week", None, None),
                (at(day(0), 9), "1", "7", None, "tomorrow"),
            ]
        ),
    )


def test_loads_saved_models_by_run_id(spark, odd):
    assert collect_sorted_rows(
        models.saved_model_load(spark, odd, run_id=3), "run_id", "store", "status"
    ) == [(3, 3, "usable")]


def test_training_run_summary_keeps_one_row_per_run_on_rerun(spark, odd, warehouse):
    for _ in range(2):
        summaries = models.training_run_summary(spark, odd, warehouse=warehouse)
    assert collect_sorted_rows(summaries, "run_id") == [(1,), (2,), (3,), (4,)]


def test_stored_seasonal_component_bounds_equal_point_estimates(spark, odd, warehouse):
    models.forecast_components(spark, odd, warehouse=warehouse)
    components_df = warehouse.snapshot_table("forecast_components").read()
    for component in (
        "yearly",
        "weekly",
        "daily",
        "additive_terms",
        "multiplicative_terms",
    ):
        assert all(
            len(set(row)) == 1
            for row in collect_sorted_rows(
                components_df, component, f"{component}_lower", f"{component}_upper"
            )
        )
