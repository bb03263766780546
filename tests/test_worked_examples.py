"""Test reports on small inputs against hand-calculated results."""

from hashlib import md5

import pytest

from tests.building import NAN, at, day, collect_sorted_rows, series, write_tables
from tillcast.plans import accuracy, features, prediction


def forecast_rows(*rows):
    """Build store 1 forecasts with bounds of +/- 2 units from (created day, item, target day, yhat) tuples."""
    return [
        (
            row_id,
            at(day(created_day), 2),
            1,
            item,
            day(target_day),
            float(yhat),
            yhat - 2.0,
            yhat + 2.0,
            "v1",
        )
        for row_id, (created_day, item, target_day, yhat) in enumerate(rows)
    ]


@pytest.fixture
def past(tmp_path):
    """Write inputs with sales of 10 and 20 on the last two days, and 4 and 30 on the same weekdays a week earlier."""
    superseded = (-2, 1, 0, 25)
    same_day = (0, 1, 0, 20)
    return write_tables(
        tmp_path,
        raw_sales_data=series(1, 1, [4, 30, *[None] * 5, 10, 20]),
        forecasts=forecast_rows((-2, 1, -1, 11), superseded, (-1, 1, 0, 17), same_day),
    )


def test_accuracy_by_series(spark, past):
    actual = collect_sorted_rows(
        accuracy.forecast_accuracy_by_series(spark, past),
        "days",
        "mae",
        "mse",
        "bias",
        "wape",
    )
    assert actual == [(2, 2, 5, -1, pytest.approx(4 / 30))]


def test_accuracy_by_lead(spark, past):
    actual = collect_sorted_rows(
        accuracy.forecast_accuracy_by_lead(spark, past),
        "lead_days",
        "pairs",
        "mae",
        "mse",
        "coverage",
    )
    assert actual == [(1, 2, 2, 5, 0.5), (2, 1, 5, 25, 0)]


def test_skill_against_seasonal_naive_baseline(spark, past):
    skill_df = accuracy.forecast_skill_by_store(spark, past)
    actual = collect_sorted_rows(
        skill_df, "days", "forecast_mae", "baseline_mae", "error_ratio"
    )
    assert actual == [(2, 2, 8, 0.25)]


@pytest.fixture
def coming(tmp_path):
    """Write inputs with forecasts of 10 and 20 for soup (usual price 4), and 5 and 5 for item 2 (never ordered)."""
    excluded = (-1, 1, 1, 99), (0, 1, 16, 99)
    return write_tables(
        tmp_path,
        raw_order_items=[
            (1, 1, "Soup", 1, 4.0),
            (2, 1, "Soup", 1, 4.0),
            (3, 1, "soup of the day", 9, 6.0),
        ],
        forecasts=forecast_rows(
            *excluded, (0, 1, 1, 10), (0, 1, 2, 20), (0, 2, 1, 5), (0, 2, 2, 5)
        ),
    )


def test_short_series_uses_item_level_weekly_seasonality(spark, tmp_path):
    # The long series ends on its peak weekday, when sales are four times its mean of 20.
    rows = (
        series(1, 1, [10, 10, 10, 10, 10, 10, 80] * 13)
        + series(2, 1, [4, 8])
        + series(2, 9, [3])
    )
    result = prediction.short_series_forecast(
        spark, write_tables(tmp_path, raw_sales_data=rows), horizon=7
    )
    assert collect_sorted_rows(
        result, "item", "forecast_date", "weekday_index", "yhat"
    ) == [
        *((1, day(lead), 0.5, 3) for lead in range(1, 7)),
        (1, day(7), 4, 24),
        *((9, day(lead), 1, 3) for lead in range(1, 8)),
    ]


def test_feature_health(spark, tmp_path):
    def make_feature_row(item, offset, lag_1):
        return "1", item, at(day(offset)), lag_1, 0.0, 0.0, 0.0, 0.0, 0.0, 0, 0

    inputs = write_tables(
        tmp_path,
        raw_sales_data=series(1, 1, [10, 20, 30]) + series(1, 2, [5]),
        demand_features=[
            make_feature_row("1", -1, 12.0),
            make_feature_row("2", -366, 5.0),
        ],
    )
    assert collect_sorted_rows(features.stored_feature_health(spark, inputs)) == [
        (1, 2, 1, 1, 0.5, (2 + 8) / 2)
    ]


def test_prediction_vectors(spark, tmp_path):
    saturday = at("2025-06-28T12:00")
    inputs = write_tables(
        tmp_path,
        feature_lookups=[(1, "7", "3", saturday), (2, None, "3", saturday)],
        demand_features=[
            ("7", "3", at("2025-06-27"), 1.0, 2.0, NAN, None, 5.0, 6.0, 4, 0)
        ],
    )
    buckets = (
        int(md5(key).hexdigest()[:8], 16) % num_buckets
        for key, num_buckets in ((b"7", 100), (b"3", 50))
    )
    expected_vector = [5, 6, 1, 1, 2, 28, 5, 5, 6, 100]
    assert collect_sorted_rows(features.prediction_feature_vectors(spark, inputs)) == [
        (1, *buckets, expected_vector)
    ]


def test_lookups_return_stored_features(spark, tmp_path, warehouse):
    units_by_day = {-9: 2, -8: 3, -1: 4}
    order_inputs = write_tables(
        tmp_path / "orders",
        raw_orders=[
            (offset, 1, None, at(day(offset), 12), 1.0) for offset in units_by_day
        ],
        raw_order_items=[
            (offset, 5, "Soup", quantity, 1.0)
            for offset, quantity in units_by_day.items()
        ],
    )
    features.feature_table_build(spark, order_inputs, warehouse=warehouse)
    lookup_rows = [
        (1, "1", "5", at(day(-5))),
        (2, "1", "5", None),
        (3, "01", "5", at(day(0))),
    ]
    lookup_inputs = write_tables(tmp_path, feature_lookups=lookup_rows)
    result = features.stored_feature_lookups(spark, lookup_inputs, warehouse=warehouse)
    online_features = (at(day(-1)), None, 3)
    assert collect_sorted_rows(
        result.drop("restaurant_id", "item_id", "event_timestamp")
    ) == [
        (1, at(day(-8)), 2, None, *online_features),
        (2, None, None, None, *online_features),
        (3, *[None] * 6),
    ]
