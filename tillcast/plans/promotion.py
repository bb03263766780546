"""Model promotion job: select each series' best model by backtesting, register it and generate forecasts."""

from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import fitting, promotion, registry, scoring
from tillcast.operators.boosting import DEFAULT_BOOSTING, BoostingSettings
from tillcast.operators.evaluation import fit_with_holdout
from tillcast.operators.promotion import BOOSTED, CANDIDATE_MODELS, PER_SERIES, SAVED
from tillcast.operators.sales import preaggregate_hot_series, select_latest_reports
from tillcast.plans.evaluation import validate_and_forecast_holdout, train_boosted
from tillcast.plans.training import TrainingRun
from tillcast.schemas import FORECAST_KEY, FORECAST_VALUE_COLUMNS, SERIES_KEY
from tillcast.session import run_concurrently
from tillcast.settings import (
    DEFAULT_AS_OF,
    DEFAULT_SETTINGS,
    HORIZON_DAYS,
    ModelSettings,
)
from tillcast.sources.inputs import Inputs, read_table
from tillcast.sources.locations import materialize
from tillcast.sources.warehouse import Warehouse, make_run_id


def model_promotion(
    spark: SparkSession,
    inputs: Inputs,
    *,
    as_of: date = DEFAULT_AS_OF,
    test_days: int | None = None,
    horizon: int = HORIZON_DAYS,
    settings: ModelSettings = DEFAULT_SETTINGS,
    boosting: BoostingSettings = DEFAULT_BOOSTING,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Backtest three candidate models per series, register the best one and store its forecasts.

    The holdout is the last ``test_days`` days (default: ``horizon``). To prevent leakage, each candidate forecasts the
    entire holdout from the day before it starts. A saved model is therefore eligible only if its run finished and its
    training range ends before the holdout.
    Returns the forecasts with the ``winner`` and its ``backtest_mae``. The ``model_registry`` table lists every
    series, with each candidate's error or the reason no model was selected.
    """
    warehouse, test_days = warehouse or Warehouse(spark), test_days or horizon
    run = TrainingRun(
        warehouse,
        make_run_id("promotion", as_of, test_days, horizon, settings, boosting),
        settings,
    )
    registry_table = warehouse.snapshot_table("model_registry")
    cutoff = as_of - timedelta(days=test_days)

    if not warehouse.forecasts.has(run.run_id):
        sales = preaggregate_hot_series(
            read_table(spark, inputs, "raw_sales_data").filter(F.col("date") <= as_of)
        )
        training_sales = select_latest_reports(sales.filter(F.col("date") <= cutoff))
        (boosted_model, model_path), series, saved_models = run_concurrently(
            spark,
            lambda: train_boosted(warehouse, run.run_id, training_sales, boosting),
            lambda: materialize(
                fitting.histories(select_latest_reports(sales)), "histories"
            ),
            lambda: materialize(
                _read_models_as_of(spark, inputs, cutoff), "saved_models"
            ),
        )
        fits = fit_with_holdout(series, F.lit([cutoff]), [settings], test_days)
        holdout_forecasts, boosted_paths = run_concurrently(
            spark,
            lambda: validate_and_forecast_holdout(
                warehouse, run.run_id, fits, [settings]
            ),
            lambda: promotion.predict_boosted_paths(
                series, boosted_model, cutoff, max(test_days, horizon)
            ),
        )
        errors = promotion.backtest_errors(
            series, saved_models, holdout_forecasts, boosted_paths, cutoff, test_days
        )
        best_models = registry_table.put(
            run.run_id, promotion.select_best_models(series, saved_models, errors)
        )
        forecasts = _forecast_best_models(
            best_models, run, series, saved_models, boosted_paths, horizon
        )

        win_counts = [
            F.count_if(F.col("winner") == name).alias(f"{name}_wins")
            for name in CANDIDATE_MODELS
        ]
        params = (
            settings.to_params()
            | asdict(boosting)
            | {"cutoff": cutoff, "boosted_model_path": model_path}
        )
        warehouse.log_run(
            run.run_id,
            params,
            best_models.agg(*win_counts, F.avg("backtest_mae").alias("mae")),
        )
        warehouse.append_forecasts(run.run_id, forecasts)

    stored_forecasts = warehouse.forecasts.read([run.run_id]).join(
        registry_table.read([run.run_id]), SERIES_KEY
    )
    return stored_forecasts.select(
        *FORECAST_KEY, *FORECAST_VALUE_COLUMNS, "winner", "backtest_mae"
    )


def _read_models_as_of(spark: SparkSession, inputs: Inputs, cutoff: date) -> DataFrame:
    """Return each series' latest usable model from a finished run, excluding models trained on post-cutoff data."""
    finished_runs = registry.finished_runs(read_table(spark, inputs, "training_runs"))
    models = read_table(spark, inputs, "saved_models").filter(
        F.col("last_date") <= cutoff
    )
    return registry.current_models(
        registry.filter_by_runs(models, finished_runs),
        *registry.CURVE_COLUMNS,
        "model_version",
    )


def _forecast_best_models(
    best_models: DataFrame,
    run: TrainingRun,
    series: DataFrame,
    saved_models: DataFrame,
    boosted_paths: DataFrame,
    horizon: int,
) -> DataFrame:
    """Forecast past each series' last date with its best model, first refitting per-series models on full history."""
    winners_by_type = {
        name: best_models.filter(F.col("winner") == name) for name in CANDIDATE_MODELS
    }
    run.save_models(
        fitting.train(
            series.join(winners_by_type[PER_SERIES], SERIES_KEY, "left_semi"),
            run.settings,
        )
    )
    return (
        scoring.forecast(
            winners_by_type[SAVED].join(saved_models, SERIES_KEY),
            "model_version",
            after="last_sales_date",
            horizon=horizon,
        )
        .unionByName(
            scoring.forecast(
                run.models(), "model_version", horizon=horizon, settings=run.settings
            )
        )
        .unionByName(
            promotion.boosted_forecast(
                winners_by_type[BOOSTED], boosted_paths, horizon, run.settings.z_score
            )
        )
    )
