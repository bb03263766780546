"""Tests for per-series model fitting: brute-force comparison, optimality conditions and degenerate series."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.building import (
    NAN,
    TODAY,
    day,
    demand,
    create_input_df,
    collect_sorted_rows,
    make_model_row,
    series,
)
from tests.comparing import collect_by_series
from tillcast.operators import design, fitting, scoring, solver
from tillcast.operators.sales import deduplicate_sales
from tillcast.plans.training import TrainingRun, series_model_fit
from tillcast.settings import DEFAULT_SETTINGS, ModelSettings

# Daily sales from 2025-04-30 to 2025-07-29, and a near-optimal reference fit whose slope changes are all zero.
KNOWN_SALES = [
    *(
        196,
        164,
        193,
        194,
        198,
        216,
        198,
        180,
        185,
        182,
        208,
        210,
        220,
        163,
        190,
        186,
        204,
        209,
        212,
        193,
        173,
        205,
    ),
    *(
        198,
        199,
        218,
        205,
        205,
        188,
        178,
        180,
        179,
        186,
        218,
        182,
        178,
        182,
        220,
        157,
        176,
        167,
        168,
        175,
        163,
        161,
    ),
    *(
        170,
        175,
        186,
        182,
        175,
        177,
        179,
        166,
        174,
        164,
        154,
        151,
        169,
        162,
        166,
        152,
        190,
        147,
        136,
        145,
        188,
        194,
    ),
    *(
        159,
        160,
        144,
        134,
        147,
        160,
        148,
        140,
        151,
        132,
        140,
        159,
        135,
        135,
        178,
        163,
        143,
        163,
        140,
        102,
        143,
        121,
    ),
    *(151, 103, 120),
]
KNOWN_CHANGEPOINT_ROWS = [
    3,
    6,
    9,
    11,
    14,
    17,
    20,
    23,
    26,
    28,
    31,
    34,
    37,
    40,
    43,
    45,
    48,
    51,
    54,
    57,
    60,
    62,
    65,
    68,
    71,
]
KNOWN_FIT = {
    "first_date": date(2025, 4, 30),
    "last_date": date(2025, 7, 29),
    "y_scale": 220.0,
    "k": 0.173092,
    "m": 0.0450342,
    "sigma": 0.0626067,
    "changepoints_t": [],
    "delta": [],
    "beta": [
        *(
            -0.658303,
            -0.20798,
            0.417327,
            0.0226583,
            0.337065,
            0.499319,
            -0.567274,
            -0.629503,
            0.166708,
            -0.241005,
        ),
        *(
            0.11065,
            1.03755,
            -0.258601,
            -0.132223,
            0.566613,
            -1.14736,
            0.677082,
            -0.418693,
            0.121173,
            0.0371533,
        ),
        *(0.0245351, -0.0160183, -0.0185366, 0.00995853, 0.00533199, -0.00586214),
        *(
            4.23584e-08,
            0.182585,
            8.48875e-08,
            0.182585,
            -1.73044e-07,
            0.182585,
            1.69665e-07,
            0.182585,
        ),
    ],
}


def build_histories(spark, rows, **options):
    return fitting.histories(
        deduplicate_sales(create_input_df(spark, "raw_sales_data", rows)), **options
    )


@pytest.mark.parametrize("inputs", ["sample", "odd"])
def test_fitted_history_matches_brute_force(spark, warehouse, request, inputs):
    inputs = request.getfixturevalue(inputs)
    expected = {
        key: history
        for key, history in brute_force.histories(inputs).items()
        if len(history) >= 90
    }
    actual = collect_by_series(
        series_model_fit(spark, inputs, warehouse=warehouse), "date", "sales", "fitted"
    )
    saved_models = collect_by_series(
        TrainingRun.load(warehouse, "fit-2025-06-30").models(), "status", "sigma"
    )

    assert actual.keys() == expected.keys()
    for key, (dates, sales, fitted) in actual.items():
        curve = brute_force.fit(expected[key])
        assert dict(zip(dates, sales)) == expected[key]
        np.testing.assert_allclose(
            fitted, curve(dates), rtol=0, atol=0.001 * curve.y_scale
        )
        assert saved_models[key] == (
            ["fitted"],
            [pytest.approx(curve.sigma, rel=0.002)],
        )


def test_fit_matches_reference_model(spark):
    sales = series(1, 1, KNOWN_SALES, last=(KNOWN_FIT["last_date"] - TODAY).days)
    trained_df = fitting.train(build_histories(spark, sales))
    reference_df = create_input_df(
        spark, "saved_models", [make_model_row(1, **KNOWN_FIT)]
    )
    training_days = scoring.scoring_days(F.sequence("first_date", "last_date"))
    trained_yhat, reference_yhat = (
        np.array(
            collect_by_series(scoring.score(model, training_days), "date", "yhat")[
                1, 1
            ][1]
        )
        for model in (trained_df, reference_df)
    )

    history = {row[0]: row[3] for row in sales}
    reference_weights = np.array(
        [*[0] * 25, KNOWN_FIT["m"], KNOWN_FIT["k"], *KNOWN_FIT["beta"]]
    )
    np.testing.assert_allclose(
        reference_yhat,
        brute_force.fit(history)._replace(weights=reference_weights)(history),
    )
    np.testing.assert_allclose(trained_yhat, reference_yhat, rtol=0, atol=0.005 * 220)
    model = trained_df.first()
    assert model.rmse <= np.sqrt(np.mean((reference_yhat - KNOWN_SALES) ** 2))
    assert model.sigma == pytest.approx(KNOWN_FIT["sigma"], rel=0.005)
    assert [round(t * 90) for t in model.changepoints_t] == KNOWN_CHANGEPOINT_ROWS


def test_fit_reduces_to_least_squares_without_seasonality_changepoints_or_priors(spark):
    linear_settings = ModelSettings(
        yearly_order=0,
        weekly_order=0,
        daily_order=0,
        changepoints=0,
        trend_prior_scale=1e6,
    )
    units = demand(100)
    model = fitting.train(
        build_histories(spark, series(1, 1, units)), linear_settings
    ).first()

    slope, intercept = np.polyfit(np.linspace(0, 1, 100), units, 1)
    assert (model.k * model.y_scale, model.m * model.y_scale) == pytest.approx(
        (slope, intercept)
    )
    assert model.delta == model.beta == []


def test_degenerate_series_get_a_status_without_affecting_other_series(spark):
    normal_rows = series(1, 1, demand(120))
    degenerate_rows = [
        *series(1, 2, [7] * 95),
        *series(1, 3, [0] * 95),
        *series(1, 4, [3]) * 95,
        *series(1, 5, [3, 9]) * 50,
        *series(1, 6, demand(89)),
    ]
    models = fitting.train(
        build_histories(
            spark, normal_rows + degenerate_rows, history_rows=F.max("history_rows")
        )
    )
    forecasts = collect_by_series(
        scoring.forecast(models.filter("sigma IS NOT NULL")), "forecast_date", "yhat"
    )
    baseline = collect_by_series(
        scoring.forecast(fitting.train(build_histories(spark, normal_rows[::-1]))),
        "forecast_date",
        "yhat",
    )

    assert collect_sorted_rows(models, "item", "status", "reason") == [
        (1, "fitted", None),
        (2, "fitted", None),
        (3, "fitted", None),
        (4, "failed", "fewer than two dates"),
        (5, "fitted", None),
        (6, "short", "has 89 of 90 rows needed"),
    ]
    assert forecasts[1, 1][1] == pytest.approx(baseline[1, 1][1])
    assert forecasts[1, 2][1] == pytest.approx([7] * 15, abs=0.01)
    assert forecasts[1, 3][1] == [0] * 15


def test_numerical_failure_is_isolated_to_its_series(spark):
    nan_regressor = F.when(F.col("item") == 2, NAN).otherwise(0.0)
    sales = (
        series(1, 1, demand(95)) + series(1, 2, demand(95)) + series(1, 3, demand(95))
    )
    models = fitting.train(
        build_histories(spark, sales, regressors=[nan_regressor]).coalesce(1)
    )
    assert collect_sorted_rows(models, "item", "status") == [
        (1, "fitted"),
        (2, "failed"),
        (3, "fitted"),
    ]


def test_fit_is_marked_unconverged_at_iteration_limit(spark, monkeypatch):
    monkeypatch.setattr(solver, "MAX_TURNS", 1)
    model = fitting.train(build_histories(spark, series(1, 1, demand(95)))).first()
    assert (model.status, model.reason) == (
        "unconverged",
        "reached the iteration limit",
    )


def test_fitted_changepoints_match_design_table(spark):
    sales = series(
        1, 1, [units if index % 5 else None for index, units in enumerate(demand(160))]
    )
    sales += series(1, 2, demand(9)) + series(1, 3, [1, 2])
    daily_sales_df = deduplicate_sales(create_input_df(spark, "raw_sales_data", sales))
    expected = collect_by_series(design.changepoints(daily_sales_df), "j", "t")
    for model in fitting.fit(fitting.histories(daily_sales_df)).collect():
        assert model.changepoints_t == pytest.approx(
            expected.get((1, model.item), ([], []))[1]
        )
        assert model.last_date == day(0)


@pytest.mark.parametrize("seed", range(5))
def test_lasso_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(20, 60, 25)).cumsum(axis=2)
    gram = x.mT @ x
    moment = (x.mT @ rng.normal(size=(20, 60, 1)))[..., 0]
    penalty = rng.uniform(0.01, 30, 20)
    weights, converged = solver.solve_lasso(
        gram, moment, penalty, rng.normal(size=(20, 25)) * (seed % 2)
    )

    subgradient = (moment - (gram @ weights[..., None])[..., 0]) / penalty[:, None]
    assert converged.all()
    assert np.abs(subgradient).max() <= 1 + 1e-6
    np.testing.assert_allclose(
        subgradient[weights != 0], np.sign(weights[weights != 0]), atol=1e-6
    )


@pytest.mark.parametrize(
    "change",
    [{"yearly_order": -1}, {"interval_width": 1.0}, {"changepoint_prior_scale": 0.0}],
)
def test_invalid_settings_are_rejected(change):
    with pytest.raises(ValueError):
        replace(DEFAULT_SETTINGS, **change)


def test_history_batches_sent_to_workers_are_limited_to_a_few_megabytes(
    spark, largest_batch
):
    history_expr = "transform(sequence(1, 700), back -> struct(date_from_unix_date(back) AS date, id + back % 7 AS sales))"
    histories_df = spark.range(800, numPartitions=1).selectExpr(
        "id AS item", f"{history_expr} AS history"
    )
    assert collect_sorted_rows(fitting.fit(histories_df), "item", "n_obs") == [
        (item, 700) for item in range(800)
    ]
    assert 0 < largest_batch.value < 3 << 20


def test_lasso_solves_only_for_the_active_set(monkeypatch):
    system_sizes, original_solve = [], np.linalg.solve
    monkeypatch.setattr(
        np.linalg,
        "solve",
        lambda matrix, rhs: system_sizes.append(len(matrix.T))
        or original_solve(matrix, rhs),
    )
    moment = np.zeros((2, 25))
    moment[0, [3, 20]], moment[1, 7] = (4, -3), 2
    weights, converged = solver.solve_lasso(
        np.stack([np.eye(25)] * 2), moment, np.ones(2), np.zeros((2, 25))
    )

    assert converged.all() and max(system_sizes) == 2
    np.testing.assert_array_equal(weights, moment - np.sign(moment))
