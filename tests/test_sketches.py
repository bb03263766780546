"""Test approximate counts and quantiles against exact results, and calibrated intervals against future sales."""

import numpy as np
import pytest

from tests.building import NAN, at, day, collect_sorted_rows, write_tables
from tests.comparing import connect_duckdb
from tillcast.plans.accuracy import (
    approx_forecast_error_quantiles,
    calibrated_forecast_intervals,
)
from tillcast.plans.sales import approx_item_demand_ranges, approx_sales_profile
from tillcast.plans.shared_sql import SALES_DAYS_CTE


@pytest.fixture(params=["larger_sample", "odd"])
def inputs(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, values, probabilities):
    """Assert that the estimates are sorted, occur in ``values`` and are within one percentile of the target ranks."""
    values = np.array(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert (
            np.mean(values < estimate) <= probability + 0.01
            and np.mean(values <= estimate) >= probability - 0.01
        )


def test_monthly_profile(spark, inputs):
    exact = connect_duckdb(inputs).sql(
        """SELECT date_trunc('month', date)::DATE, count(*), count(DISTINCT store), count(DISTINCT item),
            count(DISTINCT (store, item)) FILTER (store IS NOT NULL AND item IS NOT NULL),
            list(sales) FILTER (sales IS NOT NULL)
        FROM raw_sales_data WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1"""
    )
    for actual, expected in zip(
        collect_sorted_rows(approx_sales_profile(spark, inputs)),
        exact.fetchall(),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:5] == pytest.approx(expected[2:5], rel=0.03, abs=1)
        assert_quantiles(actual[5:], expected[5], (0.5, 0.95, 0.99))


def test_item_demand_ranges(spark, inputs):
    exact = connect_duckdb(inputs).sql(
        f"""WITH {SALES_DAYS_CTE}
        SELECT item, isodow(date) - 1, count(*), list(sales) FROM sales_days GROUP BY 1, 2 ORDER BY 1, 2"""
    )
    for actual, expected in zip(
        collect_sorted_rows(approx_item_demand_ranges(spark, inputs)),
        exact.fetchall(),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert_quantiles(actual[3:], expected[3], (0.025, 0.5, 0.975))


def test_forecast_error_quantiles(spark, inputs, hot_keys):
    exact = connect_duckdb(inputs).sql(f"""WITH {SALES_DAYS_CTE}
        SELECT date - created_at::DATE AS lead, count(*), list((sales - yhat) / greatest(yhat, 1))
        FROM (SELECT *, forecast_date AS date FROM forecasts) JOIN sales_days USING (store, item, date)
        WHERE isfinite(yhat) AND lead >= 1 GROUP BY 1 ORDER BY 1""")
    for actual, expected in zip(
        collect_sorted_rows(approx_forecast_error_quantiles(spark, inputs)),
        exact.fetchall(),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert_quantiles(actual[2:], expected[2], (0.025, 0.5, 0.975))


def test_calibration_widens_narrow_intervals_to_target_coverage(spark, tmp_path):
    # Every interval is +/- 10 units, while the true error has a standard deviation of 10 units per day of lead time.
    rng = np.random.default_rng(0)
    sales = {}
    forecasts = []
    for store in range(400):
        for created_day in (-4, -2, 0):
            for lead in (1, 2):
                sales[store, day(created_day + lead)] = round(
                    500 + rng.normal(0, 10 * lead)
                )
                forecasts.append(
                    (
                        at(day(created_day), 2),
                        store,
                        1,
                        day(created_day + lead),
                        500.0,
                        490.0,
                        510.0,
                        "v1",
                    )
                )
    unseen_lead_row = (at(day(0), 2), 0, 2, day(9), 5.0, -1.0, 11.0, "v1")
    nan_row = (at(day(0), 2), 0, 3, day(1), NAN, 0.0, 1.0, "v1")
    inputs = write_tables(
        tmp_path,
        raw_sales_data=[
            (sale_date, store, 1, units, None)
            for (store, sale_date), units in sales.items()
        ],
        forecasts=[
            (row_id, *row)
            for row_id, row in enumerate([*forecasts, unseen_lead_row, nan_row])
        ],
    )
    result = calibrated_forecast_intervals(spark, inputs)

    # A lead time with no history falls back to the pooled scale factor, here between the factors for leads 1 and 2.
    pooled = pytest.approx(3.3, rel=0.1)
    upper = pytest.approx(5 + 3.3 * 6, rel=0.1)
    assert collect_sorted_rows(result.filter("item > 1")) == [
        (0, 2, day(9), 9, 0, pooled, 5.0, 0.0, upper)
    ]
    for lead in (1, 2):
        rows = result.filter(result.lead_days == lead).collect()
        covered = [
            row.yhat_lower <= sales[row.store, row.forecast_date] <= row.yhat_upper
            for row in rows
        ]
        assert len(rows) == 400 and rows[0].stretch == pytest.approx(
            1.96 * lead, rel=0.1
        )
        assert np.mean(covered) == pytest.approx(0.95, abs=0.03)


def test_calibrates_long_lead_times_with_few_samples(spark, tmp_path):
    def make_forecast(store, created_day, target_day):
        return (
            at(day(created_day), 2),
            store,
            1,
            day(target_day),
            100.0,
            90.0,
            110.0,
            "v1",
        )

    sales = [(day(0), store, 1, 120, None) for store in range(99)] + [
        (day(0), 99, 1, 530, None)
    ]
    rows = [
        *(make_forecast(store, -1, 0) for store in range(99)),
        make_forecast(99, -30, 0),
        make_forecast(99, -29, 1),
    ]
    inputs = write_tables(
        tmp_path,
        raw_sales_data=sales,
        forecasts=[(row_id, *row) for row_id, row in enumerate(rows)],
    )
    result = calibrated_forecast_intervals(spark, inputs)
    assert collect_sorted_rows(result, "lead_days", "pairs", "stretch") == [
        (30, 1, pytest.approx((43 + 40 * 2) / 41))
    ]
