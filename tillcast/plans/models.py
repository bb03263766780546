"""Jobs that report the status, components, uncertainty and drift of saved models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import registry, sampling, scoring
from tillcast.operators.fitting import histories
from tillcast.operators.sales import deduplicate_sales, summarize_series_history
from tillcast.operators.skew import spread
from tillcast.schemas import FORECAST_VALUE_COLUMNS, SERIES_KEY
from tillcast.settings import DEFAULT_AS_OF, HORIZON_DAYS
from tillcast.sources.inputs import Inputs, read_table
from tillcast.sources.snapshot_table import upsert_by
from tillcast.sources.warehouse import Warehouse, make_run_id


def _read_current_models(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return registry.current_models(
        read_table(spark, inputs, "saved_models"), *registry.CURVE_COLUMNS
    )


def saved_model_load(
    spark: SparkSession, inputs: Inputs, *, run_id: int | None = None
) -> DataFrame:
    """Validate a training run's models before use. Defaults to the latest finished run.

    ``status`` is usable or the model's first validation failure: no_key, failed_fit, bad_range, bad_shape or not_finite.
    """
    models = read_table(spark, inputs, "saved_models")
    runs = read_table(spark, inputs, "training_runs")
    return registry.get_run_models(models, runs, run_id).select(
        "model_id", "run_id", *SERIES_KEY, "status"
    )


def training_run_summary(
    spark: SparkSession, inputs: Inputs, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert one summary row per training run so that runs can be compared.

    Each row holds the run's duration, its six settings as typed columns, and counts of models, series and failed fits.
    Missing or unparseable settings are null.
    """
    models = read_table(spark, inputs, "saved_models")
    runs = read_table(spark, inputs, "training_runs")
    summaries = registry.summarize_runs(runs, models)
    summary_table = (warehouse or Warehouse(spark)).snapshot_table(
        "training_run_summaries", summaries.schema
    )
    summary_table.merge(summaries, upsert_by(["run_id"]))
    return summary_table.read()


def series_forecast_status(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report whether each series is ready for a prediction run.

    ``status`` is short, no_model, bad_model or ready. Ready series include the ID of the model that would be used.
    """
    series = summarize_series_history(
        read_table(spark, inputs, "raw_sales_data")
    ).select(*SERIES_KEY, "history_rows")
    return registry.with_forecast_status(
        series, read_table(spark, inputs, "saved_models")
    )


def series_due_for_retraining(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Select the series with a missing or stale model, so that training can skip the rest.

    ``reason`` is no_model, revised (sales in the training range were reloaded after training) or new_data.
    """
    daily_sales = deduplicate_sales(read_table(spark, inputs, "raw_sales_data"))
    return registry.due_for_retraining(
        daily_sales, read_table(spark, inputs, "saved_models")
    )


def saved_model_drift(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Detect drift by evaluating each series' model on sales after its training range.

    A model is flagged as ``drifted`` if its RMSE exceeds the 95% margin of its fitted observation noise.
    """
    min_training_end = read_table(spark, inputs, "saved_models").agg(F.min("last_date"))
    recent_sales = read_table(spark, inputs, "raw_sales_data").filter(
        F.col("date") > min_training_end.scalar()
    )
    return scoring.detect_drift(
        _read_current_models(spark, inputs), histories(deduplicate_sales(recent_sales))
    )


def forecast_components(
    spark: SparkSession,
    inputs: Inputs,
    *,
    run_date: date = DEFAULT_AS_OF,
    horizon: int = HORIZON_DAYS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Decompose each series' model into trend and seasonality over its training range and horizon, with bounds.

    The saved table also has bounds for the seasonal components. These equal the component values and are not returned.
    """
    components = scoring.decompose(spread(_read_current_models(spark, inputs)), horizon)
    report = (warehouse or Warehouse(spark)).save_report(
        "forecast_components", make_run_id("components", run_date), components
    )
    return report.select(
        *SERIES_KEY,
        "ds",
        "trend",
        "trend_lower",
        "trend_upper",
        *scoring.COMPONENTS,
        *FORECAST_VALUE_COLUMNS,
    )


def sampled_forecast_intervals(
    spark: SparkSession,
    inputs: Inputs,
    *,
    seed: int = 0,
    horizon: int = HORIZON_DAYS,
    draws: int = sampling.DEFAULT_DRAWS,
) -> DataFrame:
    """Forecast each series with Monte Carlo prediction intervals.

    Unlike the closed-form intervals of the other jobs, these capture the heavy tails caused by sudden trend changes.
    Results are reproducible for a given ``seed``.
    """
    return sampling.sampled_intervals(
        _read_current_models(spark, inputs), seed, horizon, draws
    )


def horizon_stock_levels(
    spark: SparkSession,
    inputs: Inputs,
    *,
    service_level: float = sampling.DEFAULT_SERVICE_LEVEL,
    seed: int = 0,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Estimate the stock needed per store and item to avoid a stockout over the horizon.

    ``stock_level`` covers total demand with probability ``service_level``. The safety stock is ``stock_level`` minus
    ``expected_total``.
    """
    return sampling.stock_levels(
        _read_current_models(spark, inputs), seed, service_level, horizon
    )
