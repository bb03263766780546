"""Tests comparing the small per-series regressions with a reference ridge fit on each series' rows."""

from datetime import timedelta

import numpy as np
import pytest

from tests import brute_force
from tests.building import collect_sorted_rows
from tillcast.plans.prediction import recursive_lag_forecast
from tillcast.plans.training import calendar_effect_regression

pytestmark = pytest.mark.parametrize("inputs", ["sample", "odd"])


def test_calendar_effects(spark, request, inputs):
    inputs = request.getfixturevalue(inputs)
    expected = []
    for key, history in brute_force.histories(inputs).items():
        if len(history) >= 90:
            first_date, y = min(history), list(history.values())
            x = [
                (
                    (sale_date - first_date).days / 365.25,
                    sale_date.weekday() >= 5,
                    brute_force.is_holiday(sale_date)
                    + 0.5 * brute_force.in_season(sale_date),
                    np.sin(2 * np.pi * sale_date.timetuple().tm_yday / 365.25),
                )
                for sale_date in history
            ]
            intercept, *effects = brute_force.fit_ridge(x, y, penalty=0.01)
            rmse = np.sqrt(np.mean((intercept + np.dot(x, effects) - y) ** 2))
            expected.append(
                pytest.approx(
                    (*key, len(y), intercept, *effects, rmse), rel=0, abs=1e-5
                )
            )
    assert (
        expected
        and collect_sorted_rows(calendar_effect_regression(spark, inputs)) == expected
    )


def compute_lag_features(sales, sale_date):
    """Return (lag 1, lag 7, 7-day mean, weekend flag), or None if any of the previous seven days is missing."""
    lags = [sales.get(sale_date - timedelta(days=lag)) for lag in range(1, 8)]
    return (
        None
        if None in lags
        else (lags[0], lags[6], sum(lags) / 7, sale_date.weekday() >= 5)
    )


def test_recursive_lag_forecast(spark, request, inputs):
    inputs = request.getfixturevalue(inputs)
    expected = []
    for key, sales in brute_force.histories(inputs).items():
        training_days = [
            sale_date for sale_date in sales if compute_lag_features(sales, sale_date)
        ]
        horizon_dates = brute_force.get_horizon_dates(max(sales))
        if len(training_days) >= 90 and compute_lag_features(sales, horizon_dates[0]):
            x = [compute_lag_features(sales, sale_date) for sale_date in training_days]
            y = [sales[sale_date] for sale_date in training_days]
            intercept, *weights = brute_force.fit_ridge(x, y, penalty=1)
            for step, sale_date in enumerate(horizon_dates, 1):
                sales[sale_date] = max(
                    0,
                    intercept + np.dot(compute_lag_features(sales, sale_date), weights),
                )
                expected.append(
                    (
                        *key,
                        step,
                        sale_date,
                        pytest.approx(sales[sale_date], rel=1e-9, abs=1e-7),
                    )
                )
    assert (
        expected
        and collect_sorted_rows(recursive_lag_forecast(spark, inputs)) == expected
    )
