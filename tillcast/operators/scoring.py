"""Generate forecasts from fitted models. Scoring uses only column expressions, with no shuffle or Python worker."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import curve
from tillcast.functions.dates import horizon_dates
from tillcast.functions.values import clip_at_zero
from tillcast.operators.forecasts import floored
from tillcast.schemas import FORECAST_KEY, FORECAST_VALUE_COLUMNS, SERIES_KEY
from tillcast.settings import DEFAULT_SETTINGS, HORIZON_DAYS, ModelSettings

COMPONENTS = ["yearly", "weekly", "daily", "additive_terms", "multiplicative_terms"]


def scoring_days(dates: Column) -> Column:
    """Explode an array of dates into a ``date`` column, for use as the ``date_generator`` of ``score``."""
    return F.explode(dates).alias("date")


def score(
    models: DataFrame,
    date_generator: Column,
    settings: ModelSettings = DEFAULT_SETTINGS,
    regressors: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``yhat``, its components and their bounds for each usable model and date, without clipping at zero.

    ``date_generator`` expands each model into rows with a ``date``: use ``scoring_days`` on an array of dates, or
    ``F.inline`` on history entries. The bounds are deterministic, as they use a normal approximation of the noise and
    future slope changes. ``regressors`` holds the per-date values of the extra regressors the model was fitted with.
    """
    terms = (
        F.col("regressor_weights")[index] * value.cast("double")
        for index, value in enumerate(regressors)
    )
    return (
        models.withColumns(curve.model_constants())
        .select("*", date_generator)
        .withColumns(
            {
                "t": curve.scaled_time(),
                "regressor_effect": F.col("y_scale") * sum(terms, F.lit(0.0)),
            }
        )
        .withColumns(curve.parts(settings))
        .withColumns(curve.forecast_totals(settings))
    )


def forecast_days(
    models: DataFrame,
    dates: Column,
    *extra_cols: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast each date in the ``dates`` array, clipping at zero and passing through the model's ``extra_cols``."""
    scored = score(models, scoring_days(dates), settings).withColumnRenamed(
        "date", "forecast_date"
    )
    return floored(scored).select(*FORECAST_KEY, *FORECAST_VALUE_COLUMNS, *extra_cols)


def forecast(
    models: DataFrame,
    *extra_cols: str,
    after: str = "last_date",
    horizon: int = HORIZON_DAYS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast the ``horizon`` days following each model's date in the column named by ``after``."""
    return forecast_days(
        models, horizon_dates(after, horizon), *extra_cols, settings=settings
    )


def training_and_horizon_days(horizon: int = HORIZON_DAYS) -> Column:
    """Return an array of all dates in a model's training range and the ``horizon`` days after it."""
    return F.concat(
        F.sequence("first_date", "last_date"), horizon_dates("last_date", horizon)
    )


def apply_shared_forecast(shared_forecast: DataFrame, series: DataFrame) -> DataFrame:
    """Apply a single model's forecast to every series, for the dates after that series' ``last_sales_date``.

    ``shared_forecast`` has one row per date, so it is small enough to broadcast.
    """
    lookup = shared_forecast.drop(*SERIES_KEY)
    date_range = lookup.agg(
        F.struct(
            F.min("forecast_date").alias("first"), F.max("forecast_date").alias("last")
        )
    )
    start = F.greatest(F.date_add("last_sales_date", 1), "span.first")
    end = F.col("span.last")
    return (
        series.withColumn("span", date_range.scalar())
        .select(
            *SERIES_KEY,
            F.explode(F.when(start <= end, F.sequence(start, end))).alias(
                "forecast_date"
            ),
        )
        .join(F.broadcast(lookup), "forecast_date")
        .select(shared_forecast.columns)
    )


def decompose(
    models: DataFrame,
    horizon: int = HORIZON_DAYS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each model's trend and seasonal components per date ``ds`` over its training range and horizon.

    The lower and upper bounds of a seasonal component equal its value.
    """
    scored = score(
        models, scoring_days(training_and_horizon_days(horizon)), settings
    ).withColumnRenamed("date", "ds")
    bound_cols = [
        F.col(name).alias(f"{name}_{side}")
        for name in COMPONENTS
        for side in ("lower", "upper")
    ]
    return scored.select(
        *SERIES_KEY,
        "ds",
        "trend",
        "trend_lower",
        "trend_upper",
        *COMPONENTS,
        *FORECAST_VALUE_COLUMNS,
        *bound_cols,
    )


def detect_drift(
    models: DataFrame, series: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each model's RMSE on post-training ``history``, and set ``drifted`` if it exceeds the noise margin."""
    out_of_sample = F.filter(
        "history", lambda entry: entry["date"] > F.col("last_date")
    )
    error = F.col("sales") - clip_at_zero("yhat")
    rmse = F.sqrt(F.avg(error**2))
    threshold = settings.z_score * F.max(F.abs(F.col("sigma") * F.col("y_scale")))
    return (
        score(series.join(models, SERIES_KEY), F.inline(out_of_sample), settings)
        .groupBy(*SERIES_KEY, "model_id")
        .agg(
            F.count("*").alias("days"),
            rmse.alias("rmse"),
            (rmse > threshold).alias("drifted"),
        )
    )
