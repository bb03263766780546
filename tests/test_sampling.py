"""Tests comparing sampled prediction intervals and stock levels with a path-by-path Monte Carlo simulation."""

import numpy as np
import pytest

from tests.building import collect_sorted_rows, make_model_row, write_tables
from tests.comparing import collect_by_series
from tillcast.operators import registry, scoring
from tillcast.plans.models import horizon_stock_levels, sampled_forecast_intervals
from tillcast.sources.inputs import read_table

LEVEL, Y_SCALE, SPAN = 10.0, 100.0, 90

# Keyed by item: noise only, slope changes only, both, and neither. The slope changes cancel out, so every curve is flat.
SIGMA_AND_DELTA = {
    1: (0.1, []),
    2: (0.0, [2.0, -2.0] * 10),
    3: (-0.1, [1.5, -1.5] * 2),
    4: (0.0, []),
}


def sample_demand_paths(sigma, delta, num_paths=20_000):
    """Simulate 15-day demand paths, returning one path per row."""
    rng = np.random.default_rng(1)
    t = 1 + np.arange(1, 16) / SPAN
    paths = LEVEL + rng.normal(0, abs(sigma), (num_paths, 15))
    for path in paths:
        for _ in range(rng.poisson(len(delta) * (t[-1] - 1))):
            path += rng.laplace(0, np.abs(delta).mean()) * np.maximum(
                t - rng.uniform(1, t[-1]), 0
            )
    return Y_SCALE * paths


@pytest.fixture(scope="module")
def flat_models(tmp_path_factory):
    flat_params = {"y_scale": Y_SCALE, "m": LEVEL, "k": 0.0, "beta": [0.0] * 34}
    models = [
        make_model_row(
            item,
            item=item,
            sigma=sigma,
            delta=delta,
            changepoints_t=[0.5] * len(delta),
            **flat_params,
        )
        for item, (sigma, delta) in SIGMA_AND_DELTA.items()
    ]
    negative_model = make_model_row(8, item=8, m=-50.0)
    unusable_model = make_model_row(9, item=9, beta=None)
    return write_tables(
        tmp_path_factory.mktemp("models"),
        saved_models=[*models, negative_model, unusable_model],
    )


@pytest.fixture(scope="module")
def drawn():
    return {
        item: sample_demand_paths(*params) for item, params in SIGMA_AND_DELTA.items()
    }


def assert_between_quantiles(values, draws, lower_quantile, upper_quantile):
    assert np.all(np.quantile(draws, lower_quantile, axis=0) - 1e-6 <= values)
    assert np.all(values <= np.quantile(draws, upper_quantile, axis=0) + 1e-6)


def test_bounds_match_daily_demand_quantiles(spark, flat_models, drawn):
    result = sampled_forecast_intervals(spark, flat_models, draws=10_000)
    actual = collect_by_series(
        result, "forecast_date", "yhat", "yhat_lower", "yhat_upper"
    )
    assert actual.keys() == {(1, item) for item in (*drawn, 8)}
    assert actual[1, 8][1:] == ([0] * 15,) * 3
    for item, draws in drawn.items():
        _, yhat, lower, upper = actual[1, item]
        assert yhat == pytest.approx([LEVEL * Y_SCALE] * 15)
        assert_between_quantiles(lower, draws, 0.017, 0.033)
        assert_between_quantiles(upper, draws, 0.967, 0.983)


def test_stock_covers_total_demand_at_the_service_level(spark, flat_models, drawn):
    actual = {
        item: totals
        for _, item, *totals in collect_sorted_rows(
            horizon_stock_levels(spark, flat_models)
        )
    }
    assert actual.pop(8) == [0, 0] and actual.keys() == drawn.keys()
    for item, (expected_total, stock_level) in actual.items():
        assert expected_total == pytest.approx(15 * LEVEL * Y_SCALE)
        assert_between_quantiles(stock_level, drawn[item].sum(axis=1), 0.925, 0.975)


def test_same_seed_reproduces_bounds(spark, flat_models):
    first_result, same_seed_result, other_seed_result = (
        collect_sorted_rows(sampled_forecast_intervals(spark, flat_models, seed=seed))
        for seed in (7, 7, 8)
    )
    assert first_result == same_seed_result != other_seed_result


def test_sampled_bounds_approximate_closed_form(spark, larger_sample):
    models = registry.current_models(
        read_table(spark, larger_sample, "saved_models"), *registry.CURVE_COLUMNS
    )
    closed_form, sampled = (
        np.array([row[3:] for row in collect_sorted_rows(result)])
        for result in (
            scoring.forecast(models),
            sampled_forecast_intervals(spark, larger_sample),
        )
    )
    unclipped_mask = closed_form[:, 0] > 0
    std_dev = (closed_form[:, 2:] - closed_form[:, :1]) / 1.96
    np.testing.assert_allclose(sampled[:, 0], closed_form[:, 0])
    assert (
        np.mean((np.abs(sampled - closed_form)[:, 1:] <= 0.3 * std_dev)[unclipped_mask])
        > 0.99
    )
