"""Jobs that evaluate models on held-out sales data."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import date, timedelta

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import boosting, evaluation
from tillcast.operators.accuracy import error_metrics
from tillcast.operators.boosting import DEFAULT_BOOSTING, BoostingSettings
from tillcast.operators.features import WINDOW_DAYS, with_window_features
from tillcast.operators.fitting import histories
from tillcast.operators.sales import (
    preaggregate_hot_series,
    filter_lookback_window,
    select_latest_reports,
)
from tillcast.operators.skew import spread
from tillcast.plans.readers import read_series_days
from tillcast.plans.training import validate_fits
from tillcast.schemas import SALES_KEY, SERIES_KEY
from tillcast.session import run_concurrently
from tillcast.settings import (
    DEFAULT_AS_OF,
    DEFAULT_SETTINGS,
    HORIZON_DAYS,
    ModelSettings,
)
from tillcast.sources.inputs import Inputs, read_table
from tillcast.sources.locations import unique_name
from tillcast.sources.warehouse import Warehouse, make_run_id


def validate_and_forecast_holdout(
    warehouse: Warehouse,
    run_id: str,
    fits: DataFrame,
    candidates: Sequence[ModelSettings],
) -> DataFrame:
    """Report invalid fits from ``evaluation.fit_with_holdout`` and return the holdout forecasts."""
    return evaluation.forecast_holdout(
        validate_fits(warehouse, run_id, fits), candidates
    )


def holdout_metrics(
    spark: SparkSession,
    inputs: Inputs,
    *,
    run_date: date = DEFAULT_AS_OF,
    horizon: int = HORIZON_DAYS,
    settings: ModelSettings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Evaluate each series' model on a trailing holdout period and log the overall error metrics.

    A series needs 90 sales days before the holdout. Its row lists the holdout actuals and forecasts in date order.
    """
    warehouse = warehouse or Warehouse(spark)
    run_id = make_run_id("holdout", run_date)
    fits = evaluation.fit_with_trailing_holdout(
        histories(read_series_days(spark, inputs)), [settings], horizon
    )
    forecasts = validate_and_forecast_holdout(warehouse, run_id, fits, [settings])
    errors = warehouse.save_report(
        "holdout_metrics", run_id, evaluation.holdout_errors(forecasts)
    )
    num_days = F.size("actual")
    weighted_errors = [
        F.try_divide(F.sum(F.col(name) * num_days), F.sum(num_days)).alias(name)
        for name in ("mae", "mse")
    ]
    metrics = errors.agg(F.count("*").alias("series"), *weighted_errors)
    warehouse.log_run(run_id, settings.to_params() | {"horizon": horizon}, metrics)
    return errors


def rolling_backtest(
    spark: SparkSession,
    inputs: Inputs,
    *,
    as_of: date = DEFAULT_AS_OF,
    folds: int = 3,
    horizon: int = HORIZON_DAYS,
    settings: ModelSettings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run a rolling-origin backtest with cutoffs spaced one horizon apart.

    Each series with at least 90 sales days by a cutoff is refitted on data up to that cutoff. Returns one row per sales
    day in the horizon after each cutoff, so results do not depend on a single test period. Invalid fits are reported.
    """
    cutoffs = F.lit(
        [as_of - timedelta(days=horizon * fold) for fold in range(folds, 0, -1)]
    )
    fits = evaluation.fit_with_holdout(
        histories(read_series_days(spark, inputs)), cutoffs, [settings], horizon
    )
    forecasts = validate_and_forecast_holdout(
        warehouse or Warehouse(spark), make_run_id("backtest", as_of), fits, [settings]
    )
    return forecasts.drop("candidate")


def model_settings_search(
    spark: SparkSession,
    inputs: Inputs,
    *,
    run_date: date = DEFAULT_AS_OF,
    prior_scales: Sequence[float] = (0.05, 0.5),
    yearly_orders: Sequence[int] = (0, 3, 10),
    horizon: int = HORIZON_DAYS,
    settings: ModelSettings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Grid search changepoint prior scale and yearly order per series, and save all trials and the best settings.

    Every candidate is scored on the series' trailing holdout period. Ties go to the simpler model.
    """
    warehouse, run_id = warehouse or Warehouse(spark), make_run_id("search", run_date)
    candidates = [
        replace(settings, changepoint_prior_scale=float(scale), yearly_order=order)
        for scale in prior_scales
        for order in yearly_orders
    ]
    fits = evaluation.fit_with_trailing_holdout(
        histories(read_series_days(spark, inputs)), candidates, horizon
    )
    forecasts = validate_and_forecast_holdout(warehouse, run_id, fits, candidates)
    trials = warehouse.save_report(
        "settings_trials", run_id, evaluation.rank_candidates(forecasts, candidates)
    )
    best_trials = trials.filter("chosen").select(
        *SERIES_KEY, "changepoint_prior_scale", "yearly_order", "mae"
    )
    params = settings.to_params() | {
        "prior_scales": prior_scales,
        "yearly_orders": yearly_orders,
        "horizon": horizon,
    }
    run_concurrently(
        spark,
        lambda: warehouse.save_report("chosen_settings", run_id, best_trials),
        lambda: warehouse.log_run(
            run_id,
            params,
            best_trials.agg(F.count("*").alias("series"), F.avg("mae").alias("mae")),
        ),
    )
    return trials


def train_boosted(
    warehouse: Warehouse,
    run_id: str,
    days: DataFrame,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> tuple[GBTRegressionModel | None, str | None]:
    """Train and save a gradient-boosted tree model on daily sales. Return the reloaded model and its path."""
    model = boosting.train(with_window_features(days), settings)
    if model is None:
        return None, None
    path = f"{warehouse.root.path}/boosted_models/{unique_name(run_id)}"
    model.save(path)
    return GBTRegressionModel.load(path), path


def boosted_demand_model(
    spark: SparkSession,
    inputs: Inputs,
    *,
    as_of: date = DEFAULT_AS_OF,
    test_days: int = HORIZON_DAYS,
    settings: BoostingSettings = DEFAULT_BOOSTING,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Train one GBT model across all series and evaluate its one-day-ahead predictions on the last ``test_days``.

    The model is trained only on data before the test period, and is saved and reloaded before scoring.
    ``demand_lag_7`` is the seasonal naive baseline.
    """
    warehouse = warehouse or Warehouse(spark)
    run_id = make_run_id("boosted", as_of)
    cutoff = as_of - timedelta(days=test_days)
    sales_reports = preaggregate_hot_series(read_table(spark, inputs, "raw_sales_data"))
    model, path = train_boosted(
        warehouse,
        run_id,
        select_latest_reports(sales_reports.filter(F.col("date") <= cutoff)),
        settings,
    )

    recent_sales = select_latest_reports(
        filter_lookback_window(sales_reports, as_of, test_days + WINDOW_DAYS)
    )
    test_features = spread(
        with_window_features(recent_sales).filter(F.col("date") > cutoff)
    )
    predictions = boosting.predict(model, test_features).select(
        *SALES_KEY, "sales", F.col("demand_lag_7").cast("bigint"), "predicted"
    )
    saved_predictions = warehouse.save_report(
        "boosted_predictions", run_id, predictions
    )
    metrics = saved_predictions.agg(*error_metrics(F.col("predicted") - F.col("sales")))
    warehouse.log_run(
        run_id, asdict(settings) | {"cutoff": cutoff, "model_path": path}, metrics
    )
    return saved_predictions
