"""Forecasting jobs that score saved models or run end to end from sales or orders.

Each job appends its forecasts as one run, with an ID built from its date or timestamp and a hash of its options.
Reruns are idempotent: an existing run is returned unchanged, while different options create a new run.
"""

import logging
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions import dates
from tillcast.functions.values import all_not_null, clip_at_zero
from tillcast.operators import fitting, registry, regression, scoring
from tillcast.operators.forecasts import forecast_counts
from tillcast.operators.sales import (
    fill_missing_days,
    summarize_series_history,
    repartition_for_gap_fill,
)
from tillcast.plans.orders import daily_sales_from_orders
from tillcast.plans.readers import read_series_days
from tillcast.plans.sales import SALES_HISTORY, sales_history_upsert
from tillcast.plans.training import (
    TrainingRun,
    validate_fits,
    models_in_force,
    train_with_selected_settings,
    train_on_window,
)
from tillcast.schemas import FORECAST_KEY, FORECAST_VALUE_COLUMNS, SERIES_KEY
from tillcast.session import run_concurrently
from tillcast.settings import (
    DEFAULT_AS_OF,
    DEFAULT_SETTINGS,
    HORIZON_DAYS,
    MIN_HISTORY,
    ModelSettings,
)
from tillcast.sources.inputs import Inputs, read_table
from tillcast.sources.locations import materialize
from tillcast.sources.warehouse import Warehouse, make_run_id

log = logging.getLogger(__name__)

FORECAST = [*FORECAST_KEY, *FORECAST_VALUE_COLUMNS]

# Fit holiday effects only on series long enough to cover every holiday.
MIN_HOLIDAY_HISTORY = 365


def _train_and_forecast(
    run: TrainingRun, train_fn: Callable[[], object], horizon: int
) -> DataFrame:
    """Train models, reload them and append their forecasts.

    Training is skipped if the run already exists, so its models stay consistent with its stored forecasts.
    """
    if run.warehouse.forecasts.has(run.run_id):
        log.info("Run %s is already stored", run.run_id)
    else:
        train_fn()
    forecasts = scoring.forecast(
        run.models(), "model_version", horizon=horizon, settings=run.settings
    )
    return run.warehouse.append_forecasts(run.run_id, forecasts)


def startup_train_and_forecast(
    spark: SparkSession,
    inputs: Inputs,
    *,
    as_of: date = DEFAULT_AS_OF,
    horizon: int = HORIZON_DAYS,
    settings: ModelSettings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Bootstrap a new warehouse by training on raw sales and storing the forecasts.

    Loads and profiles the last 91 days. Each series with at least 90 records across two or more dates is fitted, then
    forecast from its reloaded model. Failed series are recorded and skipped.
    """
    sales = read_table(spark, inputs, "raw_sales_data")
    run = TrainingRun(
        warehouse or Warehouse(spark),
        make_run_id("startup", as_of, horizon, settings),
        settings,
    )
    stored_forecasts = _train_and_forecast(
        run, lambda: train_on_window(run, sales, as_of), horizon
    )
    return stored_forecasts.select(*FORECAST, "model_version")


def startup_shared_model_forecast(
    spark: SparkSession,
    inputs: Inputs,
    *,
    as_of: date = DEFAULT_AS_OF,
    horizon: int = HORIZON_DAYS,
    settings: ModelSettings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Bootstrap a warehouse with one model, fitted on the first eligible series and applied to all eligible series.

    All series get the same predictions, so this is only suitable for smoke tests or very similar series. Each series
    receives the model's forecast dates that fall after its own last sales date.
    """
    warehouse = warehouse or Warehouse(spark)
    run = TrainingRun(
        warehouse, make_run_id("startup-shared", as_of, horizon, settings), settings
    )
    if not warehouse.forecasts.has(run.run_id):
        series = train_on_window(
            run, read_table(spark, inputs, "raw_sales_data"), as_of, shared=True
        )
        model_dates = F.concat(
            "history.date", dates.horizon_dates("last_date", horizon)
        )
        shared_forecast = scoring.forecast_days(
            run.models(), model_dates, "model_version", settings=settings
        )
        warehouse.append_forecasts(
            run.run_id,
            scoring.apply_shared_forecast(
                shared_forecast, series.filter(fitting.is_eligible())
            ),
        )

    stored_forecasts = warehouse.forecasts.read([run.run_id])
    model = run.models()
    return stored_forecasts.select(
        *FORECAST,
        *(model.select(key).scalar().alias(f"model_{key}") for key in SERIES_KEY),
    )


def full_history_forecast(
    spark: SparkSession,
    inputs: Inputs,
    *,
    run_date: date = DEFAULT_AS_OF,
    horizon: int = HORIZON_DAYS,
    search_run: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Train on the full history of each series with at least 90 sales days, and store the models and forecasts.

    More than a year of history lets the model learn yearly seasonality, which a 91-day window cannot. Pass the run ID
    of a ``model_settings_search`` as ``search_run`` to fit each series with the settings selected by that search.
    """
    warehouse = warehouse or Warehouse(spark)
    series = fitting.histories(read_series_days(spark, inputs))
    if search_run:
        selected_settings = warehouse.snapshot_table("chosen_settings").read(
            [search_run]
        )
        training_results, run_settings = train_with_selected_settings(
            series, selected_settings, settings
        )
    else:
        training_results, run_settings = fitting.train(series, settings), settings
    run = TrainingRun(
        warehouse,
        make_run_id("full-history", run_date, horizon, search_run, settings),
        run_settings,
    )
    stored_forecasts = _train_and_forecast(
        run, lambda: run.save(training_results), horizon
    )
    return stored_forecasts.join(
        run.models().select(*SERIES_KEY, "n_obs"), SERIES_KEY
    ).select(*FORECAST, "n_obs")


def feed_to_forecast(
    spark: SparkSession,
    inputs: Inputs,
    *,
    run_date: date = DEFAULT_AS_OF,
    horizon: int = HORIZON_DAYS,
    settings: ModelSettings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Upsert the sales feed into ``sales_history``, train on that table and store the forecasts.

    Series with at least 90 sales days are fitted on their full history; the rest are saved with a skip reason.
    ``n_obs`` and ``mean_sales`` summarize the training data for each forecast.
    """
    warehouse = warehouse or Warehouse(spark)
    run = TrainingRun(
        warehouse, make_run_id("feed", run_date, horizon, settings), settings
    )
    sales_history_upsert(spark, inputs, warehouse=warehouse)

    def train_models() -> None:
        # The table already has one row per series and date, so no deduplication is needed.
        daily_sales = warehouse.snapshot_table("sales_history", SALES_HISTORY).read()
        series_means = daily_sales.groupBy(*SERIES_KEY).agg(
            F.count("*").alias("n_obs"), F.avg("sales").alias("mean_sales")
        )
        training_results = fitting.train(fitting.histories(daily_sales), settings)
        run_concurrently(
            spark,
            lambda: run.save(training_results),
            lambda: warehouse.save_report("series_means", run.run_id, series_means),
        )

    stored_forecasts = _train_and_forecast(run, train_models, horizon)
    forecasts_with_stats = stored_forecasts.join(
        warehouse.snapshot_table("series_means").read([run.run_id]), SERIES_KEY
    )
    return forecasts_with_stats.select(
        *FORECAST_KEY, "n_obs", "mean_sales", *FORECAST_VALUE_COLUMNS
    )


def orders_to_forecast(
    spark: SparkSession,
    inputs: Inputs,
    *,
    as_of: date = DEFAULT_AS_OF,
    horizon: int = HORIZON_DAYS,
    settings: ModelSettings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Aggregate order lines to daily sales, zero-fill missing days, train models and store the forecasts.

    Omitting days without orders would bias the forecast upward, but only observed days count toward minimum history.
    """
    run = TrainingRun(
        warehouse or Warehouse(spark),
        make_run_id("orders", as_of, horizon, settings),
        settings,
    )

    def train_models() -> None:
        daily_sales = daily_sales_from_orders(spark, inputs, warehouse=run.warehouse)
        filled_sales = fill_missing_days(
            repartition_for_gap_fill(daily_sales, as_of), as_of
        )
        run.save(
            fitting.train(
                fitting.histories(filled_sales, F.count_if("observed")), settings
            )
        )

    return _train_and_forecast(run, train_models, horizon).select(FORECAST)


def predict(
    warehouse: Warehouse,
    run_id: str,
    models: DataFrame,
    sales: DataFrame,
    clock: datetime | None = None,
    horizon: int = HORIZON_DAYS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast each series with sufficient history using its latest usable model.

    Forecasts are timestamped with ``clock``, or the current time if omitted. All other series are written to
    ``skipped_series`` with their status. Row and series counts are recorded in the run log.
    """
    series_status = registry.with_forecast_status(
        summarize_series_history(sales),
        models,
        *registry.CURVE_COLUMNS,
        "model_version",
        settings=settings,
    )
    series = materialize(series_status, "series_status")
    is_ready = F.col("status") == "ready"
    forecasts = scoring.forecast(
        series.filter(is_ready),
        "model_version",
        after="last_sales_date",
        horizon=horizon,
        settings=settings,
    )
    skipped_series = series.filter(~is_ready).select(
        *SERIES_KEY, "history_rows", "status"
    )
    stored_forecasts, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.append_forecasts(run_id, forecasts, clock),
        lambda: warehouse.save_report("skipped_series", run_id, skipped_series),
    )
    warehouse.log_run(run_id, {"horizon": horizon}, forecast_counts(stored_forecasts))
    return stored_forecasts.select(*FORECAST, "model_version")


def batch_prediction_run(
    spark: SparkSession,
    inputs: Inputs,
    *,
    clock: datetime | None = None,
    training_run: str | None = None,
    horizon: int = HORIZON_DAYS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Append forecasts for every series that has at least 90 records and a usable saved model.

    Models are read from the input table, or from the warehouse if ``training_run`` is set. Pass "latest" to use each
    series' latest usable model from the last weekly training run and any subsequent refits.
    If ``clock`` is omitted, rows get the current timestamp and a restart within the same hour resumes the same run.
    """
    warehouse = warehouse or Warehouse(spark)
    if training_run is None:
        models = read_table(spark, inputs, "saved_models")
        settings = DEFAULT_SETTINGS
    elif training_run == "latest":
        models, settings = models_in_force(warehouse, inputs)
    else:
        run = TrainingRun.load(warehouse, training_run)
        models, settings = run.outcomes(), run.settings
    run_id = make_run_id(
        "prediction", clock or dates.current_hour_start(), horizon, training_run
    )
    return predict(
        warehouse,
        run_id,
        models,
        read_table(spark, inputs, "raw_sales_data"),
        clock,
        horizon,
        settings,
    )


def shared_model_prediction_run(
    spark: SparkSession,
    inputs: Inputs,
    *,
    clock: datetime | None = None,
    horizon: int = HORIZON_DAYS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Forecast all series with sufficient history using the first usable saved model, ordered by series key.

    Each series receives the dates in the model's training range and horizon that fall after its own last sale. If no
    model is usable, the job logs a warning and stores no forecasts.
    """
    warehouse = warehouse or Warehouse(spark)
    model = materialize(
        registry.first_usable_model(read_table(spark, inputs, "saved_models")),
        "shared_model",
    )
    model_row = model.select("model_id").first()
    if model_row is None:
        log.warning("No saved model is usable, so the run stores no forecasts")

    shared_forecast = scoring.forecast_days(
        model, scoring.training_and_horizon_days(horizon), "model_version"
    )
    series = summarize_series_history(
        read_table(spark, inputs, "raw_sales_data")
    ).filter(F.col("history_rows") >= MIN_HISTORY)
    run_id = make_run_id(
        "shared-prediction", clock or dates.current_hour_start(), horizon
    )
    stored_forecasts = warehouse.append_forecasts(
        run_id, scoring.apply_shared_forecast(shared_forecast, series), clock
    )
    warehouse.log_run(
        run_id,
        {"horizon": horizon, "model_id": model_row and model_row.model_id},
        forecast_counts(stored_forecasts),
    )
    return stored_forecasts.select(*FORECAST, "model_version")


def holiday_model_forecast(
    spark: SparkSession,
    inputs: Inputs,
    *,
    run_date: date = DEFAULT_AS_OF,
    horizon: int = HORIZON_DAYS,
    settings: ModelSettings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Forecast series with at least a year of history, using regressors for holidays and the December season.

    ``holiday_effect`` is the regressors' contribution to the forecast, and is 0 on regular days. Fits that fail
    validation are reported.
    """
    indicators = [dates.is_holiday("date"), dates.in_holiday_season("date")]
    series = fitting.histories(read_series_days(spark, inputs), regressors=indicators)
    fits = fitting.fit(
        series.filter(F.size("history") >= MIN_HOLIDAY_HISTORY), settings
    )
    fits = validate_fits(
        warehouse or Warehouse(spark), make_run_id("holiday", run_date), fits
    )
    future_days = scoring.scoring_days(dates.horizon_dates("last_date", horizon))
    return scoring.score(
        fits.filter(all_not_null("sigma")), future_days, settings, indicators
    ).select(
        *SERIES_KEY,
        F.col("date").alias("forecast_date"),
        F.col("regressor_effect").alias("holiday_effect"),
        clip_at_zero("yhat").alias("yhat"),
    )


def recursive_lag_forecast(
    spark: SparkSession, inputs: Inputs, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast each series recursively from its previous seven days, as a baseline for the curve model.

    Each prediction is fed back as a lag for later days. A series needs at least 90 days with all seven lags present,
    and must end with seven consecutive days.
    """
    return regression.lag_forecast(read_series_days(spark, inputs), horizon)


def short_series_forecast(
    spark: SparkSession, inputs: Inputs, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return fallback forecasts for series with too little history to fit a model, such as newly launched items.

    The forecast is the series mean multiplied by the item's ``weekday_index`` from stores with sufficient history.
    """
    return regression.fallback_forecast(read_series_days(spark, inputs), horizon)
