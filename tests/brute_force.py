"""Brute-force reference implementations of the models, sharing no code or algorithms with the library."""

from datetime import date, timedelta
from typing import NamedTuple

import numpy as np

from tests.comparing import connect_duckdb
from tillcast.plans.shared_sql import SALES_DAYS_CTE

HOLIDAYS = {(1, 1), (7, 4), (11, 24), (12, 25)}


def is_holiday(sold):
    return (sold.month, sold.day) in HOLIDAYS


def in_season(sold):
    return sold.month == 12 and sold.day >= 16 and not is_holiday(sold)


def get_horizon_dates(last_date, horizon=15):
    return [last_date + timedelta(days=step) for step in range(1, horizon + 1)]


def histories(inputs, where="true"):
    """Load daily sales with DuckDB as ``{(store, item): {date: units}}``, in date order."""
    sales_by_series = {}
    query = f"WITH {SALES_DAYS_CTE} SELECT store, item, date, sales FROM sales_days WHERE {where} ORDER BY ALL"
    for store, item, sale_date, units in connect_duckdb(inputs).sql(query).fetchall():
        sales_by_series.setdefault((store, item), {})[sale_date] = units
    return sales_by_series


class AdditiveModel(NamedTuple):
    """A fitted additive model. Call it with a list of dates to get unclipped predictions."""

    columns_of: object
    weights: np.ndarray
    y_scale: float
    sigma: float

    def __call__(self, dates):
        return self.y_scale * self.columns_of(dates) @ self.weights


def fit(history, yearly_order=10, laplace_scale=0.05, indicators=()):
    """Fit the MAP estimate by reweighted least squares, treating the Laplace prior as a normal of varying variance."""
    train_dates = sorted(history)
    y_scale = max(abs(units) for units in history.values()) or 1
    y = np.array([history[day] for day in train_dates]) / y_scale
    last_changepoint_idx = len(train_dates) * 4 // 5 - 1
    n_changepoints = min(25, last_changepoint_idx)
    changepoints = [
        train_dates[round(i * last_changepoint_idx / n_changepoints)]
        for i in range(1, n_changepoints + 1)
    ]
    span_days = (train_dates[-1] - train_dates[0]).days

    def build_design_matrix(dates):
        rows = []
        for day in dates:
            angle = 2 * np.pi * (day - date(1970, 1, 1)).days
            fourier_terms = [
                trig_fn(harmonic * angle / period)
                for period, order in ((365.25, yearly_order), (7, 3), (1, 4))
                for harmonic in range(1, order + 1)
                for trig_fn in (np.sin, np.cos)
            ]
            hinge_terms = [
                max(0, (day - changepoint).days) / span_days
                for changepoint in changepoints
            ]
            rows.append(
                [
                    *hinge_terms,
                    1,
                    (day - train_dates[0]).days / span_days,
                    *fourier_terms,
                    *(fn(day) for fn in indicators),
                ]
            )
        return np.array(rows, dtype=float)

    x = build_design_matrix(train_dates)
    gram, moment = x.T @ x, x.T @ y
    prior_variances = np.array(
        [1.0] * n_changepoints
        + [25.0] * 2
        + [100.0] * (x.shape[1] - n_changepoints - 2)
    )
    variance = 1.0
    for _ in range(1500):
        weights = np.linalg.solve(gram + np.diag(variance / prior_variances), moment)
        prior_variances[:n_changepoints] = (
            laplace_scale * np.abs(weights[:n_changepoints]) + 1e-14
        )
        # Under a half-normal prior with scale 0.5, the optimal variance is the root of 4 v^2 + n v - SSE.
        variance = max(
            np.roots([4, len(y), -np.sum((y - x @ weights) ** 2)]).max(), 1e-6
        )
    return AdditiveModel(build_design_matrix, weights, y_scale, np.sqrt(variance))


def fit_ridge(x, y, penalty):
    """Return the unpenalised intercept and ridge weights, solved by least squares on an augmented design matrix."""
    x = np.column_stack([np.ones(len(x)), np.array(x, dtype=float)])
    penalty_rows = np.sqrt(penalty) * np.eye(x.shape[1])[1:]
    return np.linalg.lstsq(
        np.vstack([x, penalty_rows]), np.concatenate([y, np.zeros(len(penalty_rows))])
    )[0]
