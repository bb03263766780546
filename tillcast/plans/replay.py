"""Point-in-time backfill of missed nightly runs, using only the rows loaded by each run's scheduled time."""

from datetime import date, datetime, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import to_calendar_date, horizon_dates, timestamp
from tillcast.operators import fitting, scoring
from tillcast.operators.forecasts import forecast_counts
from tillcast.operators.sales import (
    filter_complete_rows,
    deduplicate_sales,
    filter_lookback_window,
)
from tillcast.operators.skew import spread
from tillcast.plans.training import TrainingRun
from tillcast.schemas import FORECAST_KEY, FORECAST_VALUE_COLUMNS, SERIES_KEY
from tillcast.settings import (
    DEFAULT_AS_OF,
    DEFAULT_SETTINGS,
    HORIZON_DAYS,
    LOOKBACK_DAYS,
    NIGHTLY_RUN_TIME,
    ModelSettings,
    training_day,
)
from tillcast.sources.inputs import Inputs, read_table
from tillcast.sources.warehouse import Warehouse, make_run_id, with_run_metadata


def scheduled_run_replay(
    spark: SparkSession,
    inputs: Inputs,
    *,
    first_day: date | None = None,
    last_day: date = DEFAULT_AS_OF,
    horizon: int = HORIZON_DAYS,
    settings: ModelSettings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Backfill weekly training and nightly prediction runs for a date range, by default from the last training day.

    Runs already logged as finished are skipped. Returns the forecasts for every run date in the range.
    """
    warehouse, first_day = warehouse or Warehouse(spark), first_day or training_day(
        last_day
    )
    sales = filter_complete_rows(read_table(spark, inputs, "raw_sales_data"))
    run_dates = [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    finished_run_ids = set(warehouse.finished_runs())

    for training_date, pending_dates in groupby(
        (day for day in run_dates if _prediction_run_id(day) not in finished_run_ids),
        training_day,
    ):
        run = TrainingRun(
            warehouse, make_run_id("scheduled-training", training_date), settings
        )
        if run.run_id in finished_run_ids:
            run = TrainingRun.load(warehouse, run.run_id)
        else:
            training_sales = filter_lookback_window(
                sales.filter(_is_available_on(training_date)),
                training_date - timedelta(days=1),
            )
            run.save(
                fitting.train(
                    fitting.histories(deduplicate_sales(training_sales)), settings
                )
            )
        recent_sales = sales.filter(
            F.col("date") >= training_date - timedelta(days=1 + LOOKBACK_DAYS)
        )
        _predict_nights(run, recent_sales, list(pending_dates), horizon)

    stored_forecasts = warehouse.forecasts.read(
        _prediction_run_id(day) for day in run_dates
    )
    return stored_forecasts.select(
        to_calendar_date("created_at").alias("run_date"),
        *FORECAST_KEY,
        *FORECAST_VALUE_COLUMNS,
    )


def _predict_nights(
    run: TrainingRun, sales: DataFrame, run_dates: list[date], horizon: int
) -> None:
    """Store and log a prediction run per date, finding each run's latest available sales date in a single scan."""
    run_structs = [
        F.struct(
            F.lit(_prediction_run_id(day)).alias("night"),
            _nightly_run_timestamp(day).alias("clock"),
            F.max(F.when(_is_available_on(day), F.col("date"))).alias("last_seen"),
        )
        for day in run_dates
    ]
    runs_by_series = sales.groupBy(*SERIES_KEY).agg(
        F.array(*run_structs).alias("nights")
    )
    models = spread(run.models().join(runs_by_series, SERIES_KEY))
    # Horizons overlap across runs, so score each date once and then explode to the runs that cover it.
    forecast_dates = F.array_distinct(
        F.flatten(
            F.transform("nights.last_seen", lambda day: horizon_dates(day, horizon))
        )
    )
    forecasts = (
        scoring.forecast_days(
            models, forecast_dates, "model_version", "nights", settings=run.settings
        )
        .select("*", F.inline("nights"))
        .filter(F.datediff("forecast_date", "last_seen").between(1, horizon))
    )

    warehouse = run.warehouse
    run_ids = [_prediction_run_id(day) for day in run_dates]
    warehouse.append_forecast_runs(
        with_run_metadata(forecasts, F.col("night"), F.col("clock"))
    )
    all_runs = warehouse.spark.range(1).select(
        F.explode(F.lit(run_ids)).alias("run_id")
    )
    counts = all_runs.join(
        forecast_counts(warehouse.forecasts.read(run_ids), "run_id"), "run_id", "left"
    ).fillna(0)
    warehouse.log_runs({"horizon": horizon, "training_run": run.run_id}, counts)


def _prediction_run_id(day: date) -> str:
    return make_run_id("scheduled-prediction", day)


def _nightly_run_timestamp(day: date) -> Column:
    return timestamp(datetime.combine(day, NIGHTLY_RUN_TIME))


def _is_available_on(day: date) -> Column:
    return (F.col("date") < day) & (
        F.col("processing_timestamp") <= _nightly_run_timestamp(day)
    )
