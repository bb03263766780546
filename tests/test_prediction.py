"""End-to-end tests for the training and prediction jobs: forecasts, persisted outputs and restart behaviour."""

import logging

import numpy as np
import pytest

from tests import brute_force
from tests.building import (
    at,
    day,
    demand,
    collect_sorted_rows,
    make_model_row,
    series,
    write_tables,
)
from tests.comparing import (
    assert_equal_tables,
    assert_forecasts_match_curves,
    collect_by_series,
    connect_duckdb,
)
from tests.failing import Stop, stop_at
from tillcast.operators.forecasts import latest
from tillcast.plans import prediction, replay, training
from tillcast.plans.orders_sql import DAILY_SALES_FROM_ORDERS
from tillcast.plans.sales_sql import SALES_HISTORY_UPSERT
from tillcast.plans.training import TrainingRun
from tillcast.settings import ModelSettings
from tillcast.sources.run_table import RunTable
from tillcast.sources.warehouse import Warehouse

DATE_RANGE_FILTER = "date BETWEEN '2025-04-01' AND '2025-06-30'"


def get_eligible_histories(inputs):
    """Return recent daily sales for series with at least 90 non-null sales rows across two or more dates."""
    eligible_keys = (
        connect_duckdb(inputs)
        .sql(
            f"""SELECT store, item FROM raw_sales_data WHERE {DATE_RANGE_FILTER} AND sales IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 90 AND count(DISTINCT date) > 1"""
        )
        .fetchall()
    )
    return {
        key: history
        for key, history in brute_force.histories(inputs, DATE_RANGE_FILTER).items()
        if key in eligible_keys
    }


def assert_forecasts_match_fitted_models(result, histories):
    curves = {key: brute_force.fit(history) for key, history in histories.items()}
    assert_forecasts_match_curves(
        result,
        curves,
        {
            key: brute_force.get_horizon_dates(max(daily_sales))
            for key, daily_sales in histories.items()
        },
    )


@pytest.fixture
def small(tmp_path):
    sales = (
        series(1, 1, demand(120))
        + series(1, 2, demand(120, seed=1), last=-1)
        + series(2, 1, demand(30))
    )
    return write_tables(
        tmp_path / "inputs", raw_sales_data=sales, saved_models=[make_model_row(1)]
    )


@pytest.mark.parametrize("inputs", ["sample", "odd"])
def test_startup_forecasts_every_eligible_series(spark, request, inputs):
    inputs = request.getfixturevalue(inputs)
    assert_forecasts_match_fitted_models(
        prediction.startup_train_and_forecast(spark, inputs),
        get_eligible_histories(inputs),
    )


def test_startup_persists_sales_reports_models_and_run_log(spark, small, warehouse):
    settings = ModelSettings(yearly_order=0, model_version="weekly_only")
    result = prediction.startup_train_and_forecast(
        spark, small, horizon=3, settings=settings, warehouse=warehouse
    )
    (log_entry,) = warehouse.run_log.read().collect()
    run = TrainingRun.load(warehouse, log_entry.run_id)

    assert collect_sorted_rows(result.groupBy("item", "model_version").count()) == [
        (1, "weekly_only", 3),
        (2, "weekly_only", 3),
    ]
    assert warehouse.sales().count() == 91 + 90 + 30
    assert collect_sorted_rows(
        warehouse.snapshot_table("quality_reports").read(), "row_count"
    ) == [(211,)]
    assert collect_sorted_rows(
        warehouse.snapshot_table("readiness_reports").read(), "ready"
    ) == [(False,), (True,), (True,)]
    assert run.settings == settings
    assert collect_sorted_rows(run.outcomes(), "store", "item", "status") == [
        (1, 1, "fitted"),
        (1, 2, "fitted"),
        (2, 1, "short"),
    ]
    assert (
        log_entry.params["yearly_seasonality"],
        log_entry.params["interval_width"],
    ) == ("False", "0.95")
    assert (log_entry.metrics["fitted_series"], log_entry.metrics["short_series"]) == (
        2,
        1,
    )
    assert spark.table(warehouse.catalog_name("forecast_results")).count() == 6


def test_startup_resumes_after_failure_without_duplicating_forecasts(
    spark, small, warehouse
):
    with stop_at(RunTable, "append"), pytest.raises(Stop):
        prediction.startup_train_and_forecast(spark, small, warehouse=warehouse)
    assert warehouse.forecasts.read().isEmpty()

    first_result = prediction.startup_train_and_forecast(
        spark, small, warehouse=warehouse
    ).toArrow()
    rerun_result = prediction.startup_train_and_forecast(
        spark, small, warehouse=Warehouse(spark, warehouse.root.path)
    )
    assert_equal_tables(rerun_result, first_result)
    assert warehouse.forecasts.read().count() == first_result.num_rows == 30
    assert warehouse.models.read().count() == 3


def test_shared_model_forecasts_every_eligible_series_on_the_model_dates(
    spark, tmp_path
):
    units_with_gap = [
        units if index != 88 else None for index, units in enumerate(demand(91))
    ]
    sales = (
        series(1, 1, demand(30))
        + series(1, 5, units_with_gap)
        + series(2, 1, demand(45), last=-4) * 2
    )
    inputs = write_tables(tmp_path, raw_sales_data=sales + series(0, 0, [5]) * 90)
    result = prediction.startup_shared_model_forecast(spark, inputs)

    curve = brute_force.fit(brute_force.histories(inputs)[1, 5])
    horizon_dates = brute_force.get_horizon_dates(day(0))
    dates = {(1, 5): horizon_dates, (2, 1): [day(-3), day(-1), day(0), *horizon_dates]}
    assert_forecasts_match_curves(result, dict.fromkeys(dates, curve), dates)
    assert set(collect_sorted_rows(result, "model_store", "model_item")) == {(1, 5)}


def test_weekly_training_returns_metadata_for_each_model(spark, odd):
    histories = get_eligible_histories(odd)
    models = training.weekly_training_run(spark, odd).collect()
    assert {(model.store, model.item) for model in models} == histories.keys()
    for model in models:
        history = histories[model.store, model.item]
        curve = brute_force.fit(history)
        rmse = np.sqrt(np.mean((curve(history) - list(history.values())) ** 2))
        assert (model.n_obs, model.first_date, model.last_date) == (
            len(history),
            min(history),
            max(history),
        )
        assert [tuple(row) for row in model.input_example] == list(history.items())[:5]
        assert (model.y_scale, model.rmse) == (
            curve.y_scale,
            pytest.approx(rmse, abs=1e-4 * curve.y_scale),
        )


def test_training_rerun_overwrites_only_its_own_models(spark, small, warehouse):
    training.weekly_training_run(spark, small, as_of=day(-7), warehouse=warehouse)
    previous_models = warehouse.models.read().drop("history").toArrow()
    for _ in range(2):
        training.weekly_training_run(spark, small, warehouse=warehouse)

    counts = warehouse.models.read().groupBy("run_id").count()
    assert collect_sorted_rows(counts) == [
        ("training-2025-06-23", 3),
        ("training-2025-06-30", 3),
    ]
    assert_equal_tables(
        TrainingRun.load(warehouse, "training-2025-06-23").outcomes().drop("history"),
        previous_models,
    )
    assert TrainingRun.load(warehouse, "latest").run_id == "training-2025-06-30"
    with pytest.raises(LookupError):
        TrainingRun.load(warehouse, "training-2025-06-16")


def test_refits_only_series_with_drift_or_no_model(spark, tmp_path, warehouse):
    flat_params = {
        "y_scale": 100.0,
        "m": 1.0,
        "k": 0.0,
        "delta": [],
        "changepoints_t": [],
        "beta": [0.0] * 34,
    }
    sales_since_training = {1: [105] * 7, 2: [130] * 7, 3: [100] * 7}
    sales = [
        row
        for item, recent_sales in sales_since_training.items()
        for row in series(1, item, [100] * 90 + recent_sales)
    ]
    inputs = write_tables(
        tmp_path,
        raw_sales_data=sales
        + series(1, 4, [100] * 50, last=-7) * 2
        + series(1, 5, [100] * 20),
        saved_models=[
            make_model_row(item, item=item, **flat_params) for item in (1, 2, 4)
        ],
    )
    result = training.drifted_model_refit(spark, inputs, warehouse=warehouse)

    assert collect_sorted_rows(result.drop("rmse")) == [
        (1, 2, 2, 30.0, 91),
        (1, 3, None, None, 91),
    ]
    outcomes = TrainingRun.load(warehouse, "refit-2025-06-30").outcomes()
    assert collect_sorted_rows(outcomes, "item", "status") == [
        (2, "fitted"),
        (3, "fitted"),
        (5, "short"),
    ]


def test_refitted_models_become_active_and_drift_covers_all_days_since_training(
    spark, tmp_path, warehouse
):
    flat_params = {
        "y_scale": 100.0,
        "m": 1.0,
        "k": 0.0,
        "delta": [],
        "changepoints_t": [],
        "beta": [0.0] * 34,
    }
    stale_window = {"first_date": day(-300), "last_date": day(-200)}
    inputs = write_tables(
        tmp_path,
        raw_sales_data=series(1, 1, [160] * 50 + [100] * 150)
        + series(1, 2, [100] * 200),
        saved_models=[
            make_model_row(item, item=item, **flat_params, **stale_window)
            for item in (1, 2)
        ],
    )
    options = {
        "settings": ModelSettings(yearly_order=0, model_version="refitted"),
        "warehouse": warehouse,
    }
    for _ in range(2):
        refitted_df = training.drifted_model_refit(spark, inputs, **options)
        assert collect_sorted_rows(refitted_df, "item", "replaced_rmse") == [(1, 30.0)]
    assert training.drifted_model_refit(
        spark, inputs, as_of=day(1), **options
    ).isEmpty()

    result = prediction.batch_prediction_run(
        spark, inputs, training_run="latest", horizon=1, warehouse=warehouse
    )
    expected = [(1, "refitted", pytest.approx(100, abs=0.1)), (2, "v2", 100)]
    assert collect_sorted_rows(result, "item", "model_version", "yhat") == expected


def test_latest_run_is_served_and_different_options_create_a_new_run(
    spark, small, warehouse
):
    for horizon in (3, 15, 3):
        result = prediction.startup_train_and_forecast(
            spark, small, horizon=horizon, warehouse=warehouse
        )
        assert result.count() == 2 * horizon
    assert len(warehouse.forecasts.runs()) == 2

    def get_served_run_prefixes():
        served_rows = collect_sorted_rows(
            latest(warehouse.forecasts.read()).filter("item = 1"),
            "forecast_date",
            "run_id",
        )
        return [run_id.split("-")[0] for _, run_id in served_rows]

    prediction.batch_prediction_run(spark, small, warehouse=warehouse)
    assert get_served_run_prefixes() == ["prediction"] * 15
    # The shared model's forecast horizon ends eight days ahead.
    prediction.shared_model_prediction_run(spark, small, warehouse=warehouse)
    assert get_served_run_prefixes() == ["shared"] * 8 + ["prediction"] * 7


def test_feed_is_merged_before_training_and_rerun_is_idempotent(spark, odd, warehouse):
    merged_histories = {}
    for store, item, sale_date, units, *_ in (
        connect_duckdb(odd).sql(SALES_HISTORY_UPSERT).fetchall()
    ):
        merged_histories.setdefault((store, item), {})[sale_date] = units
    merged_histories = {
        key: history for key, history in merged_histories.items() if len(history) >= 90
    }
    result = prediction.feed_to_forecast(spark, odd, warehouse=warehouse)
    stored_sales = warehouse.read("sales_history").toArrow()

    assert_forecasts_match_fitted_models(result, merged_histories)
    expected = [
        (*key, len(history), pytest.approx(np.mean(list(history.values()))))
        for key, history in sorted(merged_histories.items())
    ]
    assert (
        collect_sorted_rows(
            result.select("store", "item", "n_obs", "mean_sales").distinct()
        )
        == expected
    )
    assert_equal_tables(
        prediction.feed_to_forecast(spark, odd, warehouse=warehouse), result
    )
    assert_equal_tables(warehouse.read("sales_history"), stored_sales)
    assert warehouse.forecasts.read().count() == result.count()


def test_prediction_reports_skipped_series_and_appends_once_per_run_timestamp(
    spark, small, warehouse
):
    for hour in (2, 2, 3):
        prediction.batch_prediction_run(
            spark, small, clock=at(day(1), hour), warehouse=warehouse
        )

    forecasts_df = warehouse.forecasts.read()
    assert collect_sorted_rows(forecasts_df.groupBy("created_at").count()) == [
        (at(day(1), 2), 15),
        (at(day(1), 3), 15),
    ]
    assert forecasts_df.select("id").distinct().count() == 30
    skipped_df = warehouse.read("skipped_series").filter(
        "run_id LIKE 'prediction-2025-07-01T020000-%'"
    )
    assert collect_sorted_rows(skipped_df, "store", "item", "status") == [
        (1, 2, "no_model"),
        (2, 1, "short"),
    ]
    assert [run.metrics for run in warehouse.run_log.read().collect()] == [
        {"forecast_rows": 15, "series": 1}
    ] * 2


def test_prediction_uses_models_from_specified_training_run(spark, small, warehouse):
    settings = ModelSettings(yearly_order=0)
    training.weekly_training_run(
        spark, small, as_of=day(-7), settings=settings, warehouse=warehouse
    )
    result = prediction.batch_prediction_run(
        spark, small, training_run="training-2025-06-23", warehouse=warehouse
    )

    training_histories = brute_force.histories(
        small, "store = 1 AND date BETWEEN '2025-03-25' AND '2025-06-23'"
    )
    curves = {
        key: brute_force.fit(history, yearly_order=0)
        for key, history in training_histories.items()
    }
    dates = {
        (1, 1): brute_force.get_horizon_dates(day(0)),
        (1, 2): brute_force.get_horizon_dates(day(-1)),
    }
    assert_forecasts_match_curves(result, curves, dates)


def test_shared_prediction_warns_when_no_model_is_usable(
    spark, tmp_path, warehouse, caplog
):
    inputs = write_tables(
        tmp_path,
        raw_sales_data=series(1, 1, demand(95)),
        saved_models=[make_model_row(1, beta=None)],
    )
    with caplog.at_level(logging.WARNING, "tillcast"):
        assert prediction.shared_model_prediction_run(
            spark, inputs, warehouse=warehouse
        ).isEmpty()
    assert "No saved model is usable" in caplog.text
    assert warehouse.run_log.read().first().metrics["forecast_rows"] == 0


def test_full_history_forecast(spark, odd, hot_keys):
    histories = {
        key: history
        for key, history in brute_force.histories(odd).items()
        if len(history) >= 90
    }
    result = prediction.full_history_forecast(spark, odd)
    assert_forecasts_match_fitted_models(result, histories)
    assert set(collect_sorted_rows(result, "store", "item", "n_obs")) == {
        (*key, len(daily_sales)) for key, daily_sales in histories.items()
    }


def test_orders_forecast_zero_fills_days_without_orders(spark, sample):
    sales_by_series = {}
    for date, store, item, units in (
        connect_duckdb(sample).sql(DAILY_SALES_FROM_ORDERS).fetchall()
    ):
        if date <= day(0):
            sales_by_series.setdefault((store, item), {})[date] = units
    dense_histories = {
        key: {
            date: daily_sales.get(date, 0)
            for date in map(day, range((min(daily_sales) - day(0)).days, 1))
        }
        for key, daily_sales in sales_by_series.items()
        if len(daily_sales) >= 90
    }
    assert_forecasts_match_fitted_models(
        prediction.orders_to_forecast(spark, sample), dense_histories
    )


def test_holiday_effects_are_learned(spark, tmp_path):
    sales = [
        (
            sale_date,
            store,
            item,
            units
            + 80 * brute_force.is_holiday(sale_date)
            + 30 * brute_force.in_season(sale_date),
            loaded_at,
        )
        for end_offset, item in ((0, 1), (-192, 2))
        for sale_date, store, item, units, loaded_at in series(
            1, item, demand(500, seed=item), end_offset
        )
    ]
    inputs = write_tables(tmp_path, raw_sales_data=sales + series(2, 1, demand(364)))
    actual = collect_by_series(
        prediction.holiday_model_forecast(spark, inputs),
        "forecast_date",
        "holiday_effect",
        "yhat",
    )

    assert actual.keys() == {(1, 1), (1, 2)}
    for key, (dates, effects, yhat) in actual.items():
        history = brute_force.histories(inputs)[key]
        curve = brute_force.fit(
            history, indicators=(brute_force.is_holiday, brute_force.in_season)
        )
        assert dates == brute_force.get_horizon_dates(max(history))
        assert effects == pytest.approx(
            curve.y_scale * curve.columns_of(dates)[:, -2:] @ curve.weights[-2:],
            rel=1e-3,
        )
        assert yhat == pytest.approx(curve(dates), rel=1e-3)
        assert max(effects) == pytest.approx(80, abs=20)


@pytest.fixture
def late_uploads(tmp_path):
    """Write three series: one on time, one whose last week arrives on the final night, and one too late for training."""
    on_time_rows = series(1, 1, demand(110))
    delayed_rows = [
        (*row[:4], at(day(0), 2) if row[0] > day(-7) else row[4])
        for row in series(1, 2, demand(110, seed=1))
    ]
    missed_cutoff_rows = [
        (*row[:4], at(day(-6), 2.001) if row[0] > day(-9) else row[4])
        for row in series(1, 3, demand(110))
    ]
    corrected_after_training = [(day(-10), 1, 1, 5000, at(day(-5)))]
    return write_tables(
        tmp_path / "inputs",
        raw_sales_data=on_time_rows
        + delayed_rows
        + missed_cutoff_rows
        + corrected_after_training,
    )


def test_replay_uses_point_in_time_data_for_each_run(spark, late_uploads):
    result = replay.scheduled_run_replay(spark, late_uploads)
    curves = {
        (1, item): brute_force.fit(
            dict(zip(map(day, range(-97, -6)), demand(110, seed=item - 1)[12:]))
        )
        for item in (1, 2)
    }
    assert result.count() == 7 * 2 * 15
    for run_offset in range(-6, 1):
        last_sale_dates = {
            (1, 1): day(run_offset - 1),
            (1, 2): day(-1 if run_offset == 0 else -7),
        }
        dates = {
            key: brute_force.get_horizon_dates(last_date)
            for key, last_date in last_sale_dates.items()
        }
        assert_forecasts_match_curves(
            result.filter(result.run_date == day(run_offset)), curves, dates
        )


def test_replay_skips_finished_runs(spark, late_uploads, warehouse):
    replay.scheduled_run_replay(
        spark, late_uploads, last_day=day(-4), warehouse=warehouse
    )
    runs_before = collect_sorted_rows(warehouse.run_log.read(), "run_id", "finished_at")
    with stop_at(TrainingRun, "save"):
        result = replay.scheduled_run_replay(spark, late_uploads, warehouse=warehouse)

    runs_after = collect_sorted_rows(warehouse.run_log.read(), "run_id", "finished_at")
    assert (len(runs_before), len(runs_after)) == (4, 8) and set(runs_before) < set(
        runs_after
    )
    assert result.count() == warehouse.forecasts.read().count() == 7 * 2 * 15
